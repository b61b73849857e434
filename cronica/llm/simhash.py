"""Near-duplicate texts by SimHash: one 64-bit fingerprint per text, linked at a few differing bits.

Fingerprints are compared through an embedding.  Each is cut into segments of one, one and two bits
in turn, and the number of set bits in each segment is a coordinate.  Two fingerprints that
differ in d bits lie at most d apart in Manhattan distance, so only points that close need an
exact check.  The coordinates are split into bands: with a total distance of at most 3 over
two bands, one band differs by at most 1.  A band is a grid of unit cells; each point enters
its own cell and the cells one step up, which brings every such pair together in one cell.
Wider segments need fewer cells per point, but unrelated points then meet more often.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cronica.llm.links import linked_within, spread
from cronica.llm.words import LOWER
from cronica.operators.graph import groups
from cronica.session import ship_package, stored

SEED = 42
# Shingles whose bits are counted at one time.
CHUNK = 1 << 16
# In every four bits, two segments of one bit and the low bit of a segment of two.
SINGLES, PAIRS = 0x3333333333333333, 0x4444444444444444


def fingerprint(text: str | None, words: int) -> int:
    """The SimHash of one text as a signed 64-bit integer; 0 if the text has no words.

    Words are runs of bytes other than ASCII white space, with A-Z in lower case; shingles are
    ``words`` consecutive words, counted as often as they occur.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not parts:
        return 0
    shingles = zip(*(parts[i:] for i in range(words))) if len(parts) > words else [parts]
    n, ones = max(len(parts) - words + 1, 1), np.zeros(64, np.int64)
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles), ">u8", n)
    for i in range(0, n, CHUNK):
        ones += np.unpackbits(hashes[i:i + CHUNK].view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n).view(">i8")[0])


def fingerprints(docs: DataFrame, key: str, text: str, words: int = 3) -> DataFrame:
    """(key, fingerprint) of every row; a null text counts as empty."""
    ship_package(docs.sparkSession)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array([fingerprint(t.as_py(), words) for t in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), prints], ["key", "fingerprint"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(hashed, f"key {kind}, fingerprint bigint"))


def _near(items: list[dict], bits: int) -> list[tuple[int, int]]:
    if len(items) == 2:
        return [(0, 1)] if ((items[0]["id"] ^ items[1]["id"]) & (2**64 - 1)).bit_count() <= bits else []
    prints = np.array([x["id"] for x in items], np.int64).view(np.uint64)

    def near(i: int, rest: list[int]) -> list[int]:
        rest = np.array(rest)
        return rest[np.bitwise_count(prints[rest] ^ prints[i]) <= bits].tolist()

    return spread(len(items), near)


def near_fingerprints(prints: DataFrame, bits: int = 3) -> DataFrame:
    """Links (a, b) that connect all fingerprints (column ``id``) with at most ``bits`` differing bits."""
    bands = bits // 2 + 1  # one band of a pair then differs by one step at most
    high = F.shiftrightunsigned("id", 1)
    counts = (F.col("id").bitwiseAND(F.lit(SINGLES))
              .bitwiseOR(F.col("id").bitwiseXOR(high).bitwiseAND(F.lit(PAIRS)))
              .bitwiseOR(F.shiftleft(F.col("id").bitwiseAND(high).bitwiseAND(F.lit(PAIRS)), 1)))

    def in_band(band: int) -> Callable[[Column], Column]:
        return lambda cell: F.struct(F.lit(band).alias("band"), cell.alias("cell"))

    def step_up(own: Column, place: int) -> Column | None:
        if place % 4 == 3:
            return None
        held = F.shiftright(own, place).bitwiseAND(F.lit(3 if place % 4 == 2 else 1))
        return F.when(held < (2 if place % 4 == 2 else 1), own + F.lit(1 << place))

    cells, edges = [], [4 * round(16 * i / bands) for i in range(bands + 1)]
    for band, (low, end) in enumerate(zip(edges, edges[1:])):
        own = F.shiftrightunsigned("counts", low).bitwiseAND(F.lit((1 << (end - low)) - 1 if end - low < 64 else -1))
        up = [c for c in (step_up(own, place) for place in range(end - low)) if c is not None]
        cells.append(F.transform(F.array_compact(F.array(own, *up)), in_band(band)))
    points = (prints.select("id").distinct().withColumn("counts", counts)
              .select(F.explode(F.concat(*cells)).alias("cell"), F.struct("id").alias("item")))
    return linked_within(points, "cell", lambda items: _near(items, bits))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3,
                    bits: int = 3) -> DataFrame:
    """(key, fingerprint, component_id) of every row.

    Rows whose fingerprints are linked, directly or through others, share a component, named by
    the smallest key in it.  Texts without words (null, empty, blank) have fingerprint 0 and are
    linked like any other; repeated rows stay repeated; an empty table gives an empty result.
    Other columns of ``docs`` are not read.
    """
    prints = stored(fingerprints(docs, key, text, words), "fingerprints")
    roots = groups(near_fingerprints(prints.select(F.col("fingerprint").alias("id")), bits))
    rooted = (prints.join(roots.withColumnRenamed("id", "fingerprint"), "fingerprint", "left")
              .withColumn("root", F.coalesce("root", "fingerprint")))
    first = rooted.groupBy("root").agg(F.min("key").alias("component_id"))
    return rooted.join(first, "root").select(F.col("key").alias(key), "fingerprint", "component_id")
