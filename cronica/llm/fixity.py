"""Fixity audit of web archives: which records of two replicas differ.

Every record is hashed where its archive keeps it, at a byte offset.  Records in one range of offsets form a
node, ``FAN`` neighbouring ranges the next node, up to one node per archive and one root for all
archives.  If two roots agree, so does every record.  If not, only the children of nodes that differ are
compared, down to the records.  A very large archive has many ranges, so no task ever holds it whole.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cronica.session import stored


# Offsets in a range of the lowest level, and ranges that make the next one, as powers of two.
RANGE_BITS = 16
FAN_BITS = 6
# Levels of ranges; the top one spans a whole archive of up to 2**(16 + 6 * 5) bytes.
LEVELS = 6
# Archives meet in so many groups below the root.
GROUPS = 4096


def warc_records(pages: DataFrame, key: str = "page_id", url: str = "url", body: str = "html",
                 per_archive: int = 1000) -> DataFrame:
    """(archive, offset, content, key): pages as WARC response records, ``per_archive`` consecutive keys a file.

    Null addresses and bodies are written as empty ones; rows without a key share an archive.
    """
    text = lambda c: F.coalesce(F.col(c), F.lit(""))
    content = F.encode(F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: "), text(url), F.lit("\r\nContent-Length: "),
        F.octet_length(text(body)).cast("string"), F.lit("\r\n\r\n"), text(body), F.lit("\r\n\r\n")), "UTF-8")
    rows = pages.select(F.format_string("pages-%s.warc", F.floor(F.col(key) / per_archive)).alias("archive"),
                        F.col(key).alias("key"), content.alias("content"))
    before = Window.partitionBy("archive").orderBy("key", "content").rowsBetween(Window.unboundedPreceding, -1)
    return rows.select("archive", F.coalesce(F.sum(F.length("content")).over(before), F.lit(0)).cast("long").alias("offset"),
                       "content", "key")


class Tree(NamedTuple):
    """Hashes of one replica: records first, then each level of ranges, groups of archives, and the root."""

    levels: list[DataFrame]
    root: str | None


def _combined(child: Column) -> Column:
    """One hash for all children of a node, in their order."""
    ordered = F.array_sort(F.collect_list(F.struct(child.cast("string").alias("child"), "hash")))
    return F.sha2(F.to_json(ordered), 256)


def hash_tree(records: DataFrame) -> Tree:
    """Tree over records (archive, offset, content); a null content is hashed as an empty one.

    Several records at one offset count as one place that holds all of them; an empty replica has no root.
    """
    levels = [stored(records.select("archive", F.col("offset").alias("node"), F.sha2(
        F.coalesce("content", F.lit(b"")), 256).alias("hash")), "hashes")]
    for level in range(LEVELS):
        bits = FAN_BITS if level else RANGE_BITS
        levels.append(stored(levels[-1].groupBy("archive", F.shiftright("node", bits).alias("up"))
                             .agg(_combined(F.col("node")).alias("hash")).withColumnRenamed("up", "node"), "hashes"))
    group = F.pmod(F.xxhash64("archive"), F.lit(GROUPS))
    top = (levels[-1].groupBy(group.alias("group")).agg(_combined(F.struct("archive", "node")).alias("hash"))
           .agg(F.count("*").alias("n"), _combined(F.col("group")).alias("hash")).first())
    return Tree(levels, top["hash"] if top["n"] else None)


def differences(one: Tree, two: Tree) -> DataFrame:
    """(archive, offset, status) of every record that differs: changed, or missing in replica one or two."""
    suspects = None
    for level in range(LEVELS, -1, -1):
        sides = [t.levels[level] for t in (one, two)]
        if one.root == two.root:
            sides = [s.limit(0) for s in sides]
        if suspects is not None:
            bits = FAN_BITS if level else RANGE_BITS
            up = suspects.select("archive", F.col("node").alias("up"))
            sides = [s.withColumn("up", F.shiftright("node", bits)).join(up, ["archive", "up"], "left_semi") for s in sides]
        if not level:  # several records may claim one place
            sides = [s.groupBy("archive", "node").agg(F.array_sort(F.collect_list("hash")).alias("hash")) for s in sides]
        a, b = (s.select("archive", "node", F.col("hash").alias(n)) for s, n in zip(sides, ("one", "two")))
        suspects = stored(a.join(b, ["archive", "node"], "full").where(~F.col("one").eqNullSafe(F.col("two"))), "suspects")
    return suspects.select("archive", F.col("node").alias("offset"), F.when(F.col("one").isNull(), "missing in one").when(
        F.col("two").isNull(), "missing in two").otherwise("changed").alias("status"))
