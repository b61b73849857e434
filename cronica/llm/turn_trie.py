"""Prefix trie of conversations: which openings are shared, and what sharing them would save.

A node is a sequence of first turns, and it is named by a hash that is put together from one hash per
turn and place.  So the names of all prefixes of a conversation are running totals, and a very
long conversation is worked on in chunks like any other rows.

Totals over a node's whole subtree are rolled up in bands of ``HEIGHT`` depths.  Every node adds its
values to its ancestors inside its own band only.  Then the tops of the bands are taken as a
smaller tree of their own and rolled up in the same way, and their complete totals are added
to the band above them.  A tree of depth d takes log(d) / log(HEIGHT) levels, and no node is ever
added to more than ``HEIGHT`` others at one level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cronica.session import ship_package, stored

# Depths in a band.
HEIGHT = 16
# Conversation ids whose text is hashed in one piece.
PIECE = 4096
WORD = r"[^\x20\x09-\x0D]+"


def _name(a: Column, b: Column) -> Column:
    return F.struct(a.alias("a"), b.alias("b"))


def numbered_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, at, a, b, words, chunk): every turn's place in its conversation (from 0) and hashes of its content.

    Turns are ordered by number, null first; turns with one number by role and then by a hash of the text.
    """
    text, role = (F.coalesce(c, F.lit("")) for c in ("text", "role"))
    slim = turns.where("conv_id is not null").select("conv_id", "turn", role.alias("role"), F.xxhash64(role, text).alias("a"),
                        F.xxhash64(F.lit(1), role, text).alias("b"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    order = ["turn", "role", "a", "b"]
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = stored(slim.repartitionByRange(parts, "conv_id", *order).withColumn("chunk", F.spark_partition_id()), "turns")
    place = F.row_number().over(Window.partitionBy("conv_id", "chunk").orderBy(*order)) - 1
    rows = chunks.select("conv_id", place.cast("long").alias("at"), "a", "b", "words", "chunk")
    return stored(_with_earlier(rows, {"at": F.count("*")}, F.sum, lambda own, earlier: own + earlier), "turns")


def _with_earlier(rows: DataFrame, totals: dict[str, Column], combine: Callable[[str], Column],
                  add: Callable[[Column, Column], Column]) -> DataFrame:
    """``rows`` with each named column put together with the total of the conversation's earlier chunks.

    ``totals`` are the aggregates of one chunk, ``combine`` puts those of several chunks together.
    """
    window = Window.partitionBy("conv_id")
    before = window.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("conv_id", "chunk").agg(*(c.alias(f"_{n}") for n, c in totals.items()))
    # Chunks are ranges, so only the two conversations at the ends of a chunk can lie in others too.
    split = (sums.withColumn("chunks", F.count("*").over(window))
             .select("conv_id", "chunk", "chunks", *(combine(f"_{n}").over(before).alias(f"_{n}") for n in totals)).where("chunks > 1"))
    joined = rows.join(F.broadcast(split.drop("chunks")), ["conv_id", "chunk"], "left")
    return joined.select(*(add(F.col(c), F.coalesce(f"_{c}", F.lit(0))).alias(c) if c in totals else F.col(c) for c in rows.columns))


def rebuilt(turns: DataFrame, family: int = 20, most: int = 4) -> DataFrame:
    """Conversations that open like the first one of their family: numbered turns as from ``numbered_turns``.

    Conversation c takes over the first h turns of conversation c - c % ``family``, where h is
    crc32(c) % ``most``, and goes on with its own turns after its first h.  The result has one row
    with ``at`` = -1 for every conversation besides, so that those left without turns are not lost.
    """
    h = (F.crc32(F.col("conv_id").cast("string")) % most).cast("int")
    first = F.col("conv_id") - F.pmod("conv_id", F.lit(family))
    openings = (turns.where((F.col("at") < most - 1) & (F.pmod("conv_id", F.lit(family)) == 0)).groupBy(F.col("conv_id").alias("first"))
                .agg(F.array_sort(F.collect_list(F.struct("at", "a", "b", "words"))).alias("opening")))
    taken = F.slice(F.coalesce("opening", F.array().cast(openings.schema["opening"].dataType)), 1, F.col("h"))
    heads = stored(turns.groupBy("conv_id").agg(F.min("chunk").alias("chunk")).select("conv_id", "chunk", h.alias("h"), first.alias("first"))
                   .join(openings, "first", "left").select("conv_id", "chunk", "h", taken.alias("opening")), "openings")
    own = (turns.join(heads.select("conv_id", "h", F.size("opening").alias("n")), "conv_id").where("at >= h")
           .select("conv_id", (F.col("at") - F.col("h") + F.col("n")).alias("at"), "a", "b", "words", "chunk"))
    start = heads.select("conv_id", F.lit(-1).cast("long").alias("at"), *(F.lit(0).cast("long").alias(c) for c in ("a", "b", "words")), "chunk")
    return own.union(heads.select("conv_id", F.explode("opening").alias("o"), "chunk").select("conv_id", "o.*", "chunk")).union(start)


def prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, node, parent, words) for every prefix of every conversation, the empty one included.

    ``turns`` are numbered turns with one row at -1 for every conversation.
    """
    placed = stored(turns.select("conv_id", (F.col("at") + 1).alias("depth"), "words", "chunk",
                          *(F.when(F.col("at") < 0, 0).otherwise(F.xxhash64(c, "at")).alias(c) for c in "ab")), "placed-turns")
    running = Window.partitionBy("conv_id", "chunk").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    rows = placed.select("conv_id", "depth", "words", "chunk", F.col("a").alias("own_a"), F.col("b").alias("own_b"),
                         *(F.bit_xor(c).over(running).alias(c) for c in "ab"))
    rows = _with_earlier(rows, {c: F.bit_xor(f"own_{c}") for c in "ab"}, F.bit_xor, lambda own, earlier: own.bitwiseXOR(earlier))
    up = _name(*(F.col(c).bitwiseXOR(F.col(f"own_{c}")) for c in "ab"))
    return rows.select("conv_id", "depth", _name(F.col("a"), F.col("b")).alias("node"), F.when(F.col("depth") > 0, up).alias("parent"), "words")


def subtree_totals(nodes: DataFrame, paths: DataFrame, values: list[str], deepest: int, height: int = HEIGHT) -> DataFrame:
    """(node, values): sums over each node and all below it.

    ``nodes`` has node, depth, the values and conv_id, a conversation that runs through the node;
    ``paths`` has (conv_id, depth, node) for at least those conversations.
    """
    band = F.floor(F.col("depth") / height)
    steps = (paths.groupBy("conv_id", band.alias("band"))
             .agg(F.collect_list(F.struct("depth", "node")).alias("steps")))  # one per depth of the band
    sums = [F.sum(v).alias(v) for v in values]

    def added(rows: DataFrame, into: Column) -> DataFrame:
        """Values of ``rows`` for each ancestor in a band, the node itself included if it is in there."""
        up = F.filter("steps", lambda s: s["depth"] <= F.col("depth"))
        return (rows.withColumn("band", into).join(steps, ["conv_id", "band"])
                .select(F.explode(up).alias("up"), *values).groupBy(F.col("up.node").alias("node")).agg(*sums))

    inside = stored(added(nodes, band), "band-totals")
    if deepest < height:
        return inside
    tops = F.col("depth") % height == 0
    fewer = (F.col("depth") / height).cast("long").alias("depth")
    heads = nodes.where(tops).select("node", "conv_id", "depth")
    complete = subtree_totals(heads.join(inside, "node").select("node", "conv_id", fewer, *values),
                              paths.where(tops).select("conv_id", fewer, "node"), values, deepest // height, height)
    passed = added(heads.where("depth > 0").join(complete, "node"), band - 1)
    return stored(inside.unionByName(passed).groupBy("node").agg(*sums), "totals")


def _end_hashes(ends: DataFrame) -> DataFrame:
    """(node, hash): SHA-256 of the ids of the conversations that end in each node, in order and joined by commas.

    Ids are joined in pieces first; a node's pieces then pass one task in a stream, as this hash has to be
    computed in order, and no task ever holds all of them.
    """
    ship_package(ends.sparkSession)
    pieces = (ends.groupBy("node", F.floor(F.col("conv_id") / PIECE).alias("piece"))
              .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
              .repartition("node").sortWithinPartitions("node", "piece").select("node.a", "node.b", "ids"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if (a, b) == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (a, b), hashlib.sha256(ids.encode())
            yield packed(done)
        if node:
            yield packed([(*node, state.hexdigest())])

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))], ["a", "b", "hash"])

    return pieces.mapInArrow(hashed, "a bigint, b bigint, hash string").select(_name(F.col("a"), F.col("b")).alias("node"), "hash")


def trie(turns: DataFrame) -> DataFrame:
    """One row per node of the prefix trie of numbered turns (with one row at -1 for every conversation).

    conv_id is the smallest member, a conversation that starts with the node; with depth it names the
    node.  Further columns: parent_conv_id (null for the root), n_convs, n_children, n_leaves and
    saved_tokens (words that need not be read again, over the node and all below it), and
    ends_sha256 over the conversations that end there.  Null roles and texts count as empty; repeated
    turns stay repeated; turns without a conversation are left out; without conversations there is no node, not even a root; columns other
    than conv_id, turn, role and text are never read; a text is only hashed and counted, whatever its length.
    """
    paths = stored(prefixes(turns), "prefixes")
    nodes = stored(paths.groupBy("node", "parent", "depth", "words").agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")), "nodes")
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))), "nodes")
    valued = nodes.select("node", "depth", "conv_id", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                          ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    totals = subtree_totals(valued, paths.select("conv_id", "depth", "node"), ["n_leaves", "saved_tokens"], deepest)
    ends = _end_hashes(paths.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node")))
    above = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(totals, "node").join(ends, "node", "left").join(above, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("hash", F.sha2(F.lit(b""), 256)).alias("ends_sha256")))
