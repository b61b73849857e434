"""Text quality from a regularised quadratic discriminant over document statistics.

Each text is summed up in a few statistics of its characters, words and lines.  Good and bad texts get
one normal distribution each, with their own mean and covariance.  The covariances are shrunk
towards the one of all texts and towards its diagonal, so that they stay invertible with few
labels.  A text's score is the share of the good class in the two densities; the densities use
Mahalanobis distances through Cholesky factors that are computed once, when the model is fitted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from cronica.llm.links import carried, unpacked
from cronica.llm.words import bitmap, marked
from cronica.session import ship_package

# A text is accepted from this score on.
ACCEPTED = 0.3
# Bits of the bitmap that keeps texts without a label from being summed up.
MARK_BITS = 24
# Byte classes whose shares are statistics.
CLASSES = [b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)), b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
           b".,;:'\"-()", b"!?", b" ", b"\t\r\n", b"#$%&*+/<=>@[\\]^_`{|}~"]
OF_CLASS = np.zeros((256, len(CLASSES)))
for number, members in enumerate(CLASSES):
    OF_CLASS[list(members), number] = 1
SENTENCE = re.compile(rb"[.!?\n]+")


def statistics(text: str | None) -> np.ndarray:
    """The transformed statistics of one text; a null text counts as empty."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words, lines = data.split(), [x for x in data.split(b"\n") if x.strip()]
    n, m = max(len(data), 1), max(len(words), 1)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    shares = counts[counts > 0] / n
    small = [w.lower() for w in words]
    pairs = set(zip(small, small[1:]))
    lengths = np.fromiter(map(len, words), float, len(words)) if words else np.zeros(1)
    return np.concatenate([
        np.sqrt(counts @ OF_CLASS / n),
        [np.log1p(len(words)), np.log1p(len(words) / max(len(SENTENCE.findall(data)), 1)), np.log1p(lengths.mean()),
         np.log1p(lengths.std()), len(set(small)) / m, (len(pairs) + 1) / m, np.log1p(m) * len(pairs) / m,
         len(set(lines)) / max(len(lines), 1), -(shares * np.log(shares)).sum(), np.log1p(len(lines))]])


SIZE = len(statistics(""))


class QualityModel(NamedTuple):
    """Per class: log share of the rows, mean, and inverse Cholesky factor of the covariance."""

    centre: np.ndarray
    scale: np.ndarray
    logs: np.ndarray
    means: np.ndarray
    factors: np.ndarray
    heat: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Chance of the good class (0 to 1) for each row of statistics."""
        x = (rows - self.centre) / self.scale
        density = np.stack([
            log + np.log(np.abs(np.diag(factor))).sum() - 0.5 * (((x - mean) @ factor.T) ** 2).sum(1)
            for log, mean, factor in zip(self.logs, self.means, self.factors)])
        return 1 / (1 + np.exp(np.clip((density[0] - density[1]) / self.heat, -700, 700)))


def described(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns in ``keep`` (by default none) and the statistics of every text, as an array of doubles."""
    ship_package(docs.sparkSession)

    def summed_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [statistics(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["row", "statistics"])

    rows = docs.select(carried(keep or []).alias("row"), F.col(text).alias("text"))
    return (rows.mapInArrow(summed_up, rows.select("row").schema.add("statistics", ArrayType(DoubleType())))
            .select(*unpacked("row", keep or []).values(), "statistics"))


def _sums(labelled: DataFrame, label: str) -> np.ndarray:
    """Count, sums and sums of products of the statistics for each class (0, 1), added up on the executors."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, SIZE + 1, SIZE + 1))
        for batch in batches:
            rows, labels = batch.column(0).flatten().to_numpy().reshape(-1, SIZE), batch.column(1).to_numpy()
            rows = np.column_stack([rows, np.ones(len(rows))])
            for good in (0, 1):
                total[good] += rows[labels == good].T @ rows[labels == good]
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["at", "value"])

    found = (labelled.where(F.col(label).isin(0, 1)).select("statistics", F.col(label).cast("int").alias("label"))
             .mapInArrow(summed, "at int, value double").groupBy("at").agg(F.sum("value").alias("value")).toArrow())
    total = np.zeros(2 * (SIZE + 1) ** 2)
    total[found["at"].to_numpy()] = found["value"].to_numpy()
    return total.reshape(2, SIZE + 1, SIZE + 1)


def fit_from(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> QualityModel:
    """Model from the documents that ``labels`` (key, label) names.

    Texts are summed up where they lie, and only their statistics are exchanged to meet the labels.
    """
    mark = F.xxhash64(key).alias("mark")
    known = bitmap(labels.select(mark), "mark", MARK_BITS)
    named = marked(docs.select(key, text, mark), "mark", known, MARK_BITS).where("marked")
    return fit(described(named, text, [key]).join(labels.select(key, label), key), label)


def fit(labelled: DataFrame, label: str = "quality", pooled: float = 0.05,
        diagonal: float = 0.01, heat: float = 4.0) -> QualityModel:
    """Model from all described rows with label 0 (bad) or 1 (good); other and null labels are left out.

    ``pooled`` and ``diagonal`` say how far each covariance shrinks towards that of all rows and
    towards its own diagonal.  ``heat`` tempers the densities, whose statistics are not independent.
    A class without rows gets the distribution of all rows, so that only the class shares decide.
    """
    ship_package(labelled.sparkSession)
    total = _sums(labelled, label)
    counts, everything = total[:, -1, -1], total.sum(0)
    n = max(everything[-1, -1], 1.0)
    centre = everything[-1, :-1] / n
    joint = everything[:-1, :-1] / n - np.outer(centre, centre)
    scale = np.sqrt(np.maximum(np.diag(joint), 1e-6))
    joint /= np.outer(scale, scale)
    means, factors = [], []
    for own in total:
        rows = own[-1, -1]
        mean = own[-1, :-1] / rows if rows else centre
        spread = (own[:-1, :-1] / rows - np.outer(mean, mean)) / np.outer(scale, scale) if rows else joint
        spread = (1 - pooled) * spread + pooled * joint
        spread = (1 - diagonal) * spread + diagonal * np.diag(np.diag(spread)) + 1e-3 * np.eye(SIZE)
        means.append((mean - centre) / scale)
        factors.append(np.linalg.inv(np.linalg.cholesky(spread)))
    logs = np.log((counts + 1) / (counts.sum() + 2))
    return QualityModel(centre, scale, logs, np.array(means), np.array(factors), heat)


def scored(docs: DataFrame, model: QualityModel, text: str = "text", score: str = "score",
           keep: list[str] | None = None) -> DataFrame:
    """Every row of ``docs`` with its score; ``keep`` names the columns to return, by default all.

    Null and empty texts are scored as empty texts, very long ones as a whole.  A column of ``docs`` called like the score is replaced.
    """
    ship_package(docs.sparkSession)

    def rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([statistics(t.as_py()) for t in batch.column(1)]).reshape(-1, SIZE)
            kept = [batch.column(i) for i in range(len(names) - 1)]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(model.scores(rows))], names)

    columns = [c for c in keep or docs.columns if c != score]
    others = [c for c in columns if c != text]
    # A text crosses to Python once, and back only if it is kept.
    names = ["row", "text", "score"] if text in columns else ["row", "score"]
    rows = docs.select(carried(others).alias("row"), F.col(text).alias("text"))
    values = unpacked("row", others) | {text: F.col("text").alias(text)}
    return (rows.mapInArrow(rated, rows.select(*names[:-1]).schema.add("score", DoubleType()))
            .select(*(values[c] for c in columns), F.col("score").alias(score)))
