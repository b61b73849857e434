"""Text features for crime-type models: tokens, stop words, hashed counts, TF-IDF, word
vectors, label indices, one-hot labels, scaling and a stable train/test split.

Word vectors are learned in Python tasks; all other stages are MLlib transformers and estimators, which
run in the JVM.  Outputs meant for reports are turned from vectors into arrays with ``vector_to_array``
and exploded, never collected.  The split hashes the news id, so it does not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.feature import (IDF, HashingTF, OneHotEncoder, StandardScaler, StopWordsRemover,
                                StringIndexer, Tokenizer)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cronica.functions.skipgram import SkipGram, known_words, mean_vectors
from cronica.operators.reports import hash_bucket
from cronica.session import ship_package
from cronica.sources.tables import small_values

NUM_BUCKETS = 100
SPLIT_SALT = "123:"
# Words whose vectors are averaged as one group.
WORDS_AVERAGED = 4096
# Words that a task should learn from at least: vectors learned from few words are poor, also when averaged.
WORDS_PER_TASK = 1 << 20

SPLIT_TRAIN_TEST_SQL = """
SELECT news_id,
       CASE WHEN CAST(('0x' || substr(md5('123:' || CAST(news_id AS VARCHAR)), 1, 8)) AS UBIGINT) % 100 < 80
            THEN 'train' ELSE 'test' END AS part
FROM incidents WHERE tipo_delito IS NOT NULL
"""

INDEX_LABELS_SQL = """
SELECT tipo_delito, CAST(row_number() OVER (ORDER BY count(*) DESC, tipo_delito) - 1 AS DOUBLE) AS label_index,
       count(*) AS cantidad
FROM incidents WHERE tipo_delito IS NOT NULL GROUP BY tipo_delito
"""


TOKENIZE_TEXT_SQL = r"""
WITH t AS (SELECT news_id, lower(coalesce(titulo, '')) AS a, lower(coalesce(descripcion, '')) AS b FROM incidents),
s AS (SELECT news_id, a, b, regexp_split_to_array(a, '[ \t\n\x0B\f\r]') AS sa,
             regexp_split_to_array(b, '[ \t\n\x0B\f\r]') AS sb FROM t)
SELECT news_id,
       CASE WHEN a = '' THEN [''] ELSE
         sa[1:coalesce(list_max(list_filter(range(1, len(sa) + 1), lambda i: sa[i] <> '')), 0)] END AS token_titulo,
       CASE WHEN b = '' THEN [''] ELSE
         sb[1:coalesce(list_max(list_filter(range(1, len(sb) + 1), lambda i: sb[i] <> '')), 0)] END AS token_descripcion
FROM s
"""

REMOVE_STOP_WORDS_SQL = "WITH tok AS (" + TOKENIZE_TEXT_SQL + """),
sw AS (SELECT list(lower(word)) AS words FROM stop_words)
SELECT news_id, list_filter(token_descripcion, lambda t: NOT list_contains(words, lower(t))) AS filtered FROM tok, sw
"""

ONE_HOT_LABELS_SQL = "WITH idx AS (" + INDEX_LABELS_SQL + """),
n AS (SELECT count(*) AS labels FROM idx)
SELECT i.news_id,
       list_transform(range(0, n.labels - 1), lambda k: CASE WHEN k = idx.label_index THEN 1.0 ELSE 0.0 END) AS onehot
FROM incidents i JOIN idx USING (tipo_delito), n
"""


def tokenize(df: DataFrame, cols: dict[str, str]) -> DataFrame:
    """Lower-cased tokens split at each white-space character (``Tokenizer``); NULL is ''."""
    for src, out in cols.items():
        tmp = f"__{out}_text"
        df = df.withColumn(tmp, F.coalesce(F.col(src), F.lit("")))
        df = Tokenizer(inputCol=tmp, outputCol=out).transform(df).drop(tmp)
    return df


def stop_words(table: DataFrame, col: str = "word") -> list[str]:
    return sorted(r[0] for r in small_values(table, [col]))


def remove_stop_words(df: DataFrame, col: str, words: list[str], out: str = "filtered") -> DataFrame:
    """Drops tokens equal to a stop word, ignoring case; order and repeats stay."""
    return StopWordsRemover(inputCol=col, outputCol=out, stopWords=words, caseSensitive=False).transform(df)


def hashed_counts(df: DataFrame, col: str, out: str = "tf", buckets: int = NUM_BUCKETS) -> DataFrame:
    """Token counts in hash buckets: MurmurHash3 (x86, 32-bit, seed 42) of the UTF-8 bytes."""
    return HashingTF(inputCol=col, outputCol=out, numFeatures=buckets).transform(df)


def explode_vector(df: DataFrame, col: str, keys: list[str], idx: str = "idx", value: str = "value",
                   nonzero: bool = True) -> DataFrame:
    """One row per vector index (only non-zero entries when ``nonzero``)."""
    exploded = df.select(*keys, F.posexplode(vector_to_array(F.col(col))).alias(idx, value))
    exploded = exploded.withColumn(idx, F.col(idx).cast("int"))
    return exploded.where(F.col(value) != 0) if nonzero else exploded


def explode_vectors(df: DataFrame, columns: dict[str, str], keys: list[str], idx: str = "idx",
                    nonzero: str | None = None) -> DataFrame:
    """One row per index of several same-length vectors at once ({output name: vector column}).

    The vectors are turned into arrays once per row and zipped, so each is read once;
    ``nonzero`` names the output whose zero entries are dropped.
    """
    names = list(columns)
    zipped = F.arrays_zip(*[vector_to_array(F.col(v)).alias(n) for n, v in columns.items()])
    exploded = df.select(*keys, F.posexplode(zipped).alias(idx, "__z"))
    out = exploded.select(*keys, F.col(idx).cast("int").alias(idx), *[F.col(f"__z.{n}").alias(n) for n in names])
    return out.where(F.col(nonzero) != 0) if nonzero else out


def fit_idf(train: DataFrame, col: str = "tf", out: str = "tfidf"):
    """Inverse document frequency ln((D + 1) / (df + 1)) fitted on the given rows."""
    return IDF(inputCol=col, outputCol=out).fit(train)


def scale(df: DataFrame, col: str, out: str = "scaled"):
    """Each dimension divided by its sample standard deviation, not centred (0 when s = 0)."""
    model = StandardScaler(inputCol=col, outputCol=out, withMean=False, withStd=True).fit(df)
    return model.transform(df)


class WordTable:
    """Words and their vectors, at hand on every executor."""

    def __init__(self, spark: SparkSession, words: list[str], vectors: np.ndarray) -> None:
        self.spark, self.words, self.vectors = spark, words, vectors
        self.shared = spark.sparkContext.broadcast(({w: i for i, w in enumerate(words)}, vectors))

    def getVectors(self) -> DataFrame:
        """(word, vector), named as in MLlib's ``Word2VecModel``."""
        lists = pa.FixedSizeListArray.from_arrays(self.vectors.ravel(), self.vectors.shape[1]).cast(pa.list_(pa.float32()))
        return self.spark.createDataFrame(pa.table({"word": pa.array(self.words, pa.string()), "vector": lists}))


class WordVectors:
    """Skip-gram word vectors and per-document means of the known tokens' vectors.

    A document's vector is the mean over tokens that are in the vocabulary (zeros when none).

    Every task learns from its share of the documents with vectors of its own, and the tasks' vectors are
    averaged by how often each used a word.  MLlib's ``Word2Vec`` lets all tasks of an executor write to
    the same vectors, so its time hardly falls with more cores.
    """

    def __init__(self, size: int, min_count: int = 5, window: int = 5, iterations: int = 1,
                 seed: int = 123, partitions: int | None = None):
        self.size, self.min_count, self.window = size, min_count, window
        self.iterations, self.seed, self.partitions = iterations, seed, partitions
        self.model = None

    def fit(self, df: DataFrame, col: str) -> "WordVectors":
        """Trains on ``partitions`` tasks, ``iterations`` times over all rows.

        By default there are as many tasks as the cluster runs at once, fewer for few words.
        """
        spark = df.sparkSession
        ship_package(spark)
        # The vocabulary lives on the driver, as it does in MLlib.
        found = (df.select(F.explode(col).alias("word")).where("word is not null").groupBy("word").count()
                 .where(F.col("count") >= self.min_count).toArrow().sort_by([("count", "descending"), ("word", "ascending")]))
        words, counts = found["word"].to_pylist(), found["count"].to_numpy()
        if not words:
            raise ValueError(f"no word occurs {self.min_count} times in {col}")
        enough = -(-int(counts.sum()) // WORDS_PER_TASK)
        parts = self.partitions or min(spark.sparkContext.defaultParallelism, enough)
        start = (np.random.default_rng(self.seed).random((len(words), self.size), np.float32) - np.float32(0.5)) / self.size
        tables = np.stack([start, np.zeros_like(start)])
        rows = df.select(col).repartition(parts)
        for turn in range(self.iterations):
            tables = self._pass(rows, words, counts, tables, turn)
        self.model = WordTable(spark, words, tables[0])
        return self

    def _pass(self, rows: DataFrame, words: list[str], counts: np.ndarray, tables: np.ndarray, turn: int) -> np.ndarray:
        """Both tables of vectors after one pass over all rows."""
        shared = rows.sparkSession.sparkContext.broadcast(({w: i for i, w in enumerate(words)}, counts, tables))
        window, seed, size = self.window, self.seed, self.size

        def learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            numbers, counts, tables = shared.value
            model = SkipGram(tables, counts, window, (seed, turn, TaskContext.get().partitionId()))
            for batch in batches:
                model.learn(*known_words(batch.column(0), numbers))
            for low in range(0, len(counts), WORDS_AVERAGED):
                uses = model.uses[low:low + WORDS_AVERAGED]
                if uses.any():
                    both = np.stack([t[:-1][low:low + WORDS_AVERAGED] for t in model.tables])
                    yield pa.RecordBatch.from_pydict({"first": [low], "uses": [uses.tobytes()], "vectors": [both.tobytes()]})

        def averaged(tasks: pa.Table) -> pa.Table:
            total = weights = 0
            for uses, vectors in zip(tasks["uses"], tasks["vectors"]):
                uses = np.frombuffer(uses.as_py(), np.int64)
                total = total + np.frombuffer(vectors.as_py(), np.float32).reshape(2, -1, size) * uses[:, None].astype(float)
                weights = weights + uses
            mean = (total / weights[:, None]).astype(np.float32)
            return pa.table({"first": tasks["first"][:1], "vectors": pa.array([mean.tobytes()], pa.binary())})

        parts = (rows.mapInArrow(learned, "first long, uses binary, vectors binary")
                 .groupBy("first").applyInArrow(averaged, "first long, vectors binary").toArrow().sort_by("first"))
        shared.unpersist()
        return np.concatenate([np.frombuffer(v.as_py(), np.float32).reshape(2, -1, size) for v in parts["vectors"]], axis=1)

    def transform(self, df: DataFrame, col: str, out: str) -> DataFrame:
        ship_package(df.sparkSession)
        shared = self.model.shared

        def means(texts: pa.Array) -> pa.Array:
            return mean_vectors(texts, *shared.value)

        return df.withColumn(out, F.arrow_udf(means, "array<double>")(col))

    def save(self, path: str) -> None:
        self.model.getVectors().write.parquet(f"{path}/vectors")

    @classmethod
    def load(cls, path: str, spark: SparkSession) -> "WordVectors":
        saved = spark.read.parquet(f"{path}/vectors").toArrow().combine_chunks()
        vectors = np.array(saved["vector"].to_pylist(), np.float32)
        obj = cls(size=vectors.shape[1])
        obj.model = WordTable(spark, saved["word"].to_pylist(), vectors)
        return obj


def split_train_test(df: DataFrame, key: str = "news_id", train_percent: int = 80,
                     salt: str = SPLIT_SALT) -> DataFrame:
    """Adds ``part``: 'train' when the key's MD5 bucket is below ``train_percent``, else 'test'."""
    bucket = hash_bucket(F.col(key), salt)
    return df.withColumn("part", F.when(bucket < train_percent, F.lit("train")).otherwise(F.lit("test")))


def label_indices(df: DataFrame, col: str = "tipo_delito") -> DataFrame:
    """Each label's index by row count descending, ties by label ascending, from 0.0.

    Counted with one aggregation; the ranking window runs over one row per label.
    """
    counts = (df.where(F.col(col).isNotNull()).groupBy(col)
              .agg(F.count(F.lit(1)).alias("cantidad")))
    order = Window.orderBy(F.col("cantidad").desc(), F.col(col).asc())
    return counts.select(col, (F.row_number().over(order) - 1).cast("double").alias("label_index"), "cantidad")


def fit_label_indexer(df: DataFrame, col: str = "tipo_delito", out: str = "label", keep_unseen: bool = True):
    """``StringIndexer`` ordered by frequency (ties alphabetical); NULL labels are skipped."""
    return StringIndexer(inputCol=col, outputCol=out, stringOrderType="frequencyDesc",
                         handleInvalid="keep" if keep_unseen else "skip").fit(df.where(F.col(col).isNotNull()))


def one_hot(df: DataFrame, index_col: str = "label", out: str = "onehot") -> DataFrame:
    """Indicator vector of the label index; the last index is all zeros (``dropLast``)."""
    model = OneHotEncoder(inputCol=index_col, outputCol="__onehot", dropLast=True).fit(df)
    return model.transform(df).withColumn(out, vector_to_array(F.col("__onehot"))).drop("__onehot")
