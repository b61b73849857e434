"""Shards of nearly equal size by histogram sort.

Rows are ordered by a key, and the shards are consecutive ranges of it.  The borders are found
without sorting: each round counts the exact bytes between evenly spaced probes around every
border, over all partitions at once, and goes on between the two probes where the border must lie.
When every border is close enough to its target, the rows are exchanged once.

The key is a hash of the text, then one of the row's own key.  So equal texts share a shard: a border goes to the
nearer end of their group.  Only a group larger than one part in ``WHOLE`` of a shard is cut where a border falls.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cronica.session import stored


# Each round looks at 2**PROBE_BITS ranges around every border; keys are hashes of KEY_BITS bits.
PROBE_BITS = 8
KEY_BITS = 62
# How far a border may be off: one part in so many of a shard.
TOLERANCE = 1000
# Groups of equal texts up to one part in so many of a shard are never cut.
WHOLE = 10
# Parts of a shard whose rows are numbered independently.
STRIPES = 64


class Range(NamedTuple):
    """Rows whose text hash lies in [low, low + 2**bits), or their row hash if ``text`` names one text hash."""

    text: int | None
    low: int
    bits: int

    def probe(self) -> Column:
        """Which part of the range a row lies in; null outside."""
        value = F.col("text_hash" if self.text is None else "row_hash") - F.lit(self.low)
        inside = (value >= 0) & (F.shiftright(value, self.bits) == 0)
        if self.text is not None:
            inside &= F.col("text_hash") == self.text
        return F.when(inside, F.shiftright(value, self.step()).cast("int"))

    def step(self) -> int:
        return max(self.bits - PROBE_BITS, 0)

    def at(self, part: int) -> tuple[int, int]:
        """The key at which a part begins."""
        value = self.low + (part << self.step())
        return (value, 0) if self.text is None else (self.text, value)


def borders(keys: DataFrame, shards: int) -> list[tuple[int, int]]:
    """The keys (text hash, row hash) at which shards 1, 2, ... begin, from stored (text_hash, row_hash, size)."""
    total = keys.agg(F.sum("size")).first()[0] or 0
    spare = total / shards / TOLERANCE
    found: dict[int, tuple[int, int]] = {}
    open_ = {i: (Range(None, 0, KEY_BITS), 0) for i in range(1, shards)}  # border: range, bytes below it
    while open_:
        ranges = sorted({r for r, _ in open_.values()}, key=str)
        hits = F.array_compact(F.array(*(F.when(r.probe().isNotNull(), F.struct(
            F.lit(i).alias("range"), r.probe().alias("part"))) for i, r in enumerate(ranges))))
        counts: dict[Range, list[tuple[int, int]]] = {r: [] for r in ranges}
        for i, part, size in (keys.select(F.explode(hits).alias("hit"), "size").groupBy("hit.range", "hit.part")
                              .agg(F.sum("size")).collect()):
            counts[ranges[i]].append((part, size))
        for border, (r, below) in list(open_.items()):
            target, key = total * border / shards, r.at(0)
            for part, size in sorted(counts[r]):
                if below + size <= target:
                    below, key = below + size, r.at(part + 1)
                    continue
                single = r.step() == 0 and (r.text is not None or size <= total / shards / WHOLE)
                if target - below <= spare or single and target - below <= size / 2:
                    break
                if below + size - target <= spare or single:
                    key = r.at(part + 1)
                    break
                low = r.low + (part << r.step())
                open_[border] = (Range(r.text, low, r.step()) if r.step() else Range(low, 0, KEY_BITS), below)
                key = None
                break
            if key:
                found[border] = key
                del open_[border]
    return [found[i] for i in range(1, shards)]


def sharded(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text", size: Column | None = None) -> DataFrame:
    """Every row of ``docs`` with its shard (from 0) and its slot there (from 0, without gaps).

    ``size`` is what the shards share out evenly, by default the UTF-8 bytes of the text plus 8.
    Shards differ by little more than the longest text and the groups of equal texts allow.  Null texts count as having no bytes and are
    one group; rows equal in key and text stay together; columns called shard or slot are replaced.
    """
    size = F.coalesce(F.octet_length(text), F.lit(0)) + 8 if size is None else size
    added = {"text_hash": F.shiftrightunsigned(F.xxhash64(text), 64 - KEY_BITS),
             "row_hash": F.shiftrightunsigned(F.xxhash64(F.lit("row"), key), 64 - KEY_BITS)}
    keys = stored(docs.select(*(c.alias(n) for n, c in added.items()), size.cast("long").alias("size")), "keys")
    starts = borders(keys, shards)
    past = [(F.col("text_hash") > a) | ((F.col("text_hash") == a) & (F.col("row_hash") >= b)) for a, b in starts]
    shard = sum((p.cast("int") for p in past), F.lit(0))
    stripe = F.pmod(F.col("row_hash"), F.lit(STRIPES)).cast("int")
    before = Window.partitionBy("shard").orderBy("stripe").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (keys.groupBy(shard.alias("shard"), stripe.alias("stripe")).count()
               .select("shard", "stripe", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("ahead")))
    row = F.struct(*(c for c in docs.columns if c not in ("shard", "slot"))).alias("row")
    placed = docs.select(row, *(c.alias(n) for n, c in added.items())).select(
        "row", "text_hash", "row_hash", shard.alias("shard"), stripe.alias("stripe"))
    order = Window.partitionBy("shard", "stripe").orderBy("text_hash", "row_hash")
    return (placed.withColumn("place", F.row_number().over(order) - 1)
            .join(F.broadcast(offsets), ["shard", "stripe"])  # at most STRIPES rows a shard
            .select("row.*", "shard", (F.col("place") + F.col("ahead")).alias("slot")))
