"""Token ids on disk in Simple-8b words: files of blocks that hold whole documents in key order.

A 64-bit word has a selector in its top four bits, which says how many ids follow and how wide they
are: 60 ids of one bit to one id of 60 bits.  A wider id is written as an escape: its low 60 bits,
then a word without ids of its own that adds the top four.  No word spans two documents, and every
block lists where its documents end, in words and in ids; so a block is decoded with a few array
operations, and a single document without the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from cronica.llm.tokens import encoder
from cronica.session import ship_package

# Ids in a word and bits of each, by selector; selector 0 marks the top bits of an escaped id.
COUNTS = np.array([0, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([60, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
# Ids after which a block is closed.
BLOCK_IDS = 1 << 18
BLOCK = "part int, block int, keys array<{}>, word_ends array<bigint>, id_ends array<bigint>, words binary"


def pack(ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Simple-8b words of documents that end at ``ends`` in ``ids`` (uint64), and their ends in words."""
    n = len(ids)
    left = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(n)
    best, largest, width = np.full(n, 14, np.int64), ids.copy(), 1
    for selector in range(13, 0, -1):  # the largest of the next ``count`` ids decides
        count = int(COUNTS[selector])
        while width < count:
            step = min(width, count - width)
            inner = max(n - step, 0)
            largest[:inner] = np.maximum(largest[:inner], largest[step:step + inner])
            width += step
        best[(left >= count) & (largest >> np.uint64(BITS[selector]) == 0)] = selector
    steps, at, starts = COUNTS[best].tolist(), 0, []
    while at < n:
        starts.append(at)
        at += steps[at]
    starts = np.array(starts, np.int64)
    chosen = best[starts] if n else starts
    words = chosen.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(chosen):
        mine = np.flatnonzero(chosen == selector)
        for i in range(COUNTS[selector]):
            words[mine] |= (ids[starts[mine] + i] & np.uint64(2**60 - 1)) << np.uint64(i * BITS[selector])
    high = ids[starts] >> np.uint64(60) if n else words
    wide = np.flatnonzero((chosen == 14) & (high > 0))
    word_ends = np.searchsorted(starts, ends)
    return np.insert(words, wide + 1, high[wide]), word_ends + np.searchsorted(wide, word_ends)


def unpack(words: np.ndarray) -> np.ndarray:
    """The ids (uint64) in a stretch of Simple-8b words."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selectors]
    starts = np.cumsum(counts) - counts
    ids = np.zeros(int(counts.sum()), np.uint64)
    for selector in np.unique(selectors):
        mine, bits = selectors == selector, int(BITS[selector])
        for i in range(COUNTS[selector]):
            ids[starts[mine] + i] = (words[mine] >> np.uint64(i * bits)) & np.uint64((1 << bits) - 1)
    top = selectors == 0
    ids[starts[top] - 1] |= words[top] << np.uint64(60)
    return ids


def write(docs: DataFrame, path: str, tokenizer: bytes, end: int, key: str = "doc_id", text: str = "text") -> None:
    """Encodes every text, appends the id ``end`` to each, and writes them under ``path`` in key order.

    File by file and block by block, keys ascend (null keys first).  A null or empty text is its end id
    alone; rows with equal keys stay separate rows; an empty table writes no blocks.
    """
    ship_package(docs.sparkSession)
    content = docs.sparkSession.sparkContext.broadcast(tokenizer)
    kind = docs.schema[key].dataType.simpleString()

    def block(part: int, number: int, keys: list, ids: list[bytes]) -> pa.RecordBatch:
        id_ends = np.cumsum([len(x) // 4 for x in ids])
        words, word_ends = pack(np.frombuffer(b"".join(ids), "<u4").astype(np.uint64), id_ends)
        columns = [[part], [number], [keys], [word_ends], [id_ends], [words.astype("<u8").tobytes()]]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)], ["part", "block", "keys", "word_ends", "id_ends", "words"])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part, number = encoder(content.value), TaskContext.get().partitionId(), 0
        last, keys, ids, size = np.array([end], "<u4").tobytes(), [], [], 0
        for batch in batches:
            for low in range(0, len(batch), 256):
                rows = batch.slice(low, 256)
                keys += rows.column(0).to_pylist()
                new = [x + last for x in coder.encode([t or "" for t in rows.column(1).to_pylist()])]
                ids += new
                size += sum(map(len, new)) // 4
                if size >= BLOCK_IDS:
                    yield block(part, number, keys, ids)
                    number, keys, ids, size = number + 1, [], [], 0
        if keys:
            yield block(part, number, keys, ids)

    types = [pa.int32(), pa.int32(), pa.list_(to_arrow_type(docs.schema[key].dataType)), *[pa.list_(pa.int64())] * 2, pa.binary()]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
     .repartitionByRange(parts, "key").sortWithinPartitions("key")
     .mapInArrow(encoded, BLOCK.format(kind)).write.parquet(path))


def read(spark: SparkSession, path: str) -> DataFrame:
    """(key, start, ids) of every document in the files: ids as packed unsigned 32-bit integers, and
    the number of ids before the document."""
    blocks = spark.read.parquet(path)
    sizes = blocks.select("part", "block", F.element_at("id_ends", -1).alias("size"))
    before = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    files = sizes.groupBy("part").agg(F.sum("size").alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sizes.withColumn("inside", F.coalesce(F.sum("size").over(before), F.lit(0)))
               .join(files.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("ahead")), "part")
               .select("part", "block", (F.col("inside") + F.col("ahead")).alias("start")))
    kind = blocks.schema["keys"].dataType.elementType.simpleString()

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, ends, words, start in zip(*batch.columns):
                ids = unpack(np.frombuffer(words.as_buffer(), "<u8")).astype("<u4")
                ends = ends.values.to_numpy()
                starts = np.concatenate([[0], ends[:-1]])
                yield pa.RecordBatch.from_arrays(
                    [keys.values, pa.array(starts + start.as_py()),
                     pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())], ["key", "start", "ids"])

    return (blocks.join(offsets, ["part", "block"]).select("keys", "id_ends", "words", "start")
            .mapInArrow(decoded, f"key {kind}, start bigint, ids binary"))
