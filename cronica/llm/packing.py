"""Documents packed into token sequences of a fixed length, with as little empty room as possible.

Documents are dealt to tasks by a hash, so that each task sees the mix of lengths even if the table is sorted.
Every task fits its own documents first: the longest goes first, each into the fullest sequence that
still has room.  Sequences that are nearly full are done.  The others become items
themselves and meet in fewer, larger sets, round after round, until one set is left or
another round no longer helps.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from cronica.llm.tokens import encoder
from cronica.session import ship_package, stored

# Empty room up to which a sequence counts as full: one part in so many.
SLACK = 128
# Tokens one task holds while it fits, and underfull sequences that meet in one task.
HELD = 1 << 23
MEET = 20_000
# A round must save one sequence in so many to be followed by another.
WORTHWHILE = 500

Bin = tuple[bytes, list[dict]]


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Indices of the items in each bin: longest first, each into the fullest bin with room for it."""
    bins: list[list[int]] = []
    by_room: list[list[list[int]]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if some bin has exactly r places left
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        fitting = rooms >> sizes[i]
        if fitting:
            room = sizes[i] + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, []
            bins.append(chosen)
        chosen.append(i)
        by_room[room - sizes[i]].append(chosen)
        rooms |= 1 << (room - sizes[i])
    return bins


def _joined(items: list[Bin]) -> Bin:
    """Several partly filled sequences as one."""
    pieces, offset = [], 0
    for ids, own in items:
        pieces += [p | {"offset": p["offset"] + offset} for p in own]
        offset += len(ids) // 4
    return b"".join(ids for ids, _ in items), pieces


def _fitted(items: Iterator[Bin], capacity: int) -> Iterator[Bin]:
    """The items as fuller sequences, holding a bounded number of tokens at a time."""
    held: list[Bin] = []
    size = 0

    def fit() -> list[Bin]:
        return [_joined([held[i] for i in b]) for b in best_fit([len(ids) // 4 for ids, _ in held], capacity)]

    for item in items:
        held.append(item)
        size += len(item[0]) // 4
        if size >= HELD:
            held = sorted(fit(), key=lambda b: len(b[0]))
            # The emptier half of what fits in memory waits for more; full sequences never wait.
            size, wait = 0, 0
            while wait < len(held) and size < HELD // 2 and len(held[wait][0]) // 4 < capacity - capacity // SLACK:
                size += len(held[wait][0]) // 4
                wait += 1
            yield from held[wait:]
            held = held[:wait]
    yield from fit()


def _pieces(key: object, ids: bytes, capacity: int) -> Iterator[Bin]:
    """A document, cut only if it is longer than a sequence; then the first piece takes the remainder."""
    n, start, piece = len(ids) // 4, 0, 0
    while start < n:
        length = (n - start - 1) % capacity + 1
        yield ids[4 * start:4 * (start + length)], [
            {"key": key, "piece": piece, "start": start, "length": length, "offset": 0}]
        start, piece = start + length, piece + 1


def packed(docs: DataFrame, tokenizer: bytes, end: int, capacity: int = 1024, key: str = "doc_id",
           text: str = "text") -> DataFrame:
    """(sequence_id, ids, pieces): ids as packed unsigned 32-bit integers, at most ``capacity`` of them.

    A piece tells the key of its document, its number there, the ids before it in the document, its length and its
    offset in the sequence.  Every document ends with the id ``end``; a null or empty text is that id alone.
    Rows with equal or null keys are packed one by one; an empty table has no sequences.
    """
    spark = docs.sparkSession
    ship_package(spark)
    content = spark.sparkContext.broadcast(tokenizer)
    schema = (f"ids binary, pieces array<struct<key:{docs.schema[key].dataType.simpleString()},"
              "piece:int,start:bigint,length:bigint,offset:bigint>>")
    pieces = pa.list_(pa.struct([("key", to_arrow_type(docs.schema[key].dataType)), ("piece", pa.int32()),
                                 *((c, pa.int64()) for c in ("start", "length", "offset"))]))

    def fitted(read: Callable[[Iterator[pa.RecordBatch]], Iterator[Bin]]) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            out: list[Bin] = []
            for found in _fitted(read(batches), capacity):
                out.append(found)
                if len(out) == 1000:
                    yield batch(out)
                    out = []
            yield batch(out)
        return run

    def batch(bins: list[Bin]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([b[0] for b in bins], pa.binary()),
                                           pa.array([b[1] for b in bins], pieces)], ["ids", "pieces"])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Bin]:
        coder, last = encoder(content.value), np.array([end], "<u4").tobytes()
        for rows in batches:
            for low in range(0, len(rows), 256):
                part = rows.slice(low, 256)
                texts = [t or "" for t in part.column(1).to_pylist()]
                for name, ids in zip(part.column(0).to_pylist(), coder.encode(texts)):
                    yield from _pieces(name, ids + last, capacity)

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[Bin]:
        for rows in batches:
            yield from zip(rows.column(0).to_pylist(), rows.column(1).to_pylist())

    full = F.length("ids") >= 4 * (capacity - capacity // SLACK)
    dealt = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).repartition(F.xxhash64("key", "text"))
    found = stored(dealt.mapInArrow(fitted(documents), schema), "sequences")
    done, rest = found.where(full), found.where(~full)
    count = rest.count()
    while count > 1:
        tasks = -(-count // MEET)
        merged = stored(rest.repartition(tasks).mapInArrow(fitted(sequences), schema), "sequences")
        before, count = count, merged.count()
        if tasks == 1 or before - count < before / WORTHWHILE:
            rest = merged
            break
        done, rest = done.union(merged.where(full)), merged.where(~full)
        count = rest.count()
    return done.union(rest).select(F.monotonically_increasing_id().alias("sequence_id"), "ids", "pieces")
