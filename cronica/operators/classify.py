"""Crime-type classifiers: feature fitting, training, scoring and hold-out metrics.

Feature stages are fitted on training rows only (word vectors, vocabulary, IDF, label
index), so nothing about the test rows leaks into the model.  Metrics come from one
confusion matrix (``groupBy(label, prediction).count()``), which has at most classes^2
rows, instead of one pass over the predictions per metric.
"""

from __future__ import annotations

import json

from pyspark.ml.classification import (LogisticRegression, LogisticRegressionModel,
                                       RandomForestClassificationModel, RandomForestClassifier)
from pyspark.ml.feature import IDFModel, StringIndexerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cronica.operators import features as fx
from cronica.session import checkpointed

REPORT_COLUMNS = ["n_train", "n_test", "majority_accuracy", "accuracy", "weighted_precision",
                  "weighted_recall", "weighted_f1"]


def evaluate(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Accuracy and class-weighted precision, recall and F1 in one row.

    Weights are true-class sizes; a class never predicted has precision 0, and F1 is 0
    when precision and recall are both 0.  Labels may be strings or numbers.
    """
    conf = (predictions.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction"))
            .agg(F.count(F.lit(1)).alias("n")))
    truth = conf.groupBy(F.col("label").alias("cls")).agg(
        F.sum("n").alias("support"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0)).alias("tp"))
    predicted = conf.groupBy(F.col("prediction").alias("cls")).agg(F.sum("n").alias("predicted"))
    per_class = (truth.join(predicted, "cls", "left")
                 .withColumn("predicted", F.coalesce("predicted", F.lit(0)))
                 .withColumn("prec", F.when(F.col("predicted") == 0, F.lit(0.0))
                             .otherwise(F.col("tp") / F.col("predicted")))
                 .withColumn("rec", F.col("tp") / F.col("support"))
                 .withColumn("f1", F.when(F.col("prec") + F.col("rec") == 0, F.lit(0.0))
                             .otherwise(2 * F.col("prec") * F.col("rec") / (F.col("prec") + F.col("rec")))))
    total = F.sum("support")
    return per_class.agg(
        (F.sum("tp") / total).alias("accuracy"),
        (F.sum(F.col("prec") * F.col("support")) / total).alias("weighted_precision"),
        (F.sum(F.col("rec") * F.col("support")) / total).alias("weighted_recall"),
        (F.sum(F.col("f1") * F.col("support")) / total).alias("weighted_f1"))


class TextFeaturizer:
    """Fits and applies the feature stages of a crime-type model.

    ``kind`` is 'word2vec' (50-d body and 5-d title vectors, 55 values), 'tfidf' (100 TF-IDF
    weights of the body's non-stop-word tokens) or 'both' (TF-IDF then word vectors, 155).
    """

    def __init__(self, kind: str = "word2vec", stop_words: list[str] | None = None, seed: int = 123):
        if kind not in ("word2vec", "tfidf", "both"):
            raise ValueError(f"unknown feature kind {kind}")
        self.kind = kind
        self.stop_words = stop_words or []
        self.seed = seed
        self.body_vectors = self.title_vectors = self.idf = None

    def _tokens(self, df: DataFrame) -> DataFrame:
        out = fx.tokenize(df, {"titulo": "token_titulo", "descripcion": "token_descripcion"})
        if self.kind in ("tfidf", "both"):
            out = fx.remove_stop_words(out, "token_descripcion", self.stop_words, out="filtered")
            out = fx.hashed_counts(out, "filtered", out="tf")
        return out

    def fit(self, train: DataFrame) -> "TextFeaturizer":
        tokens = self._tokens(train)
        if self.kind in ("word2vec", "both"):
            self.body_vectors = fx.WordVectors(50, seed=self.seed).fit(tokens, "token_descripcion")
            self.title_vectors = fx.WordVectors(5, seed=self.seed).fit(tokens, "token_titulo")
        if self.kind in ("tfidf", "both"):
            self.idf = fx.fit_idf(tokens, "tf", "tfidf")
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        out = self._tokens(df)
        parts = []
        if self.kind in ("tfidf", "both"):
            out = self.idf.setInputCol("tf").setOutputCol("tfidf").transform(out)
            parts.append(vector_to_array(F.col("tfidf")))
        if self.kind in ("word2vec", "both"):
            out = self.body_vectors.transform(out, "token_descripcion", "vec_descripcion")
            out = self.title_vectors.transform(out, "token_titulo", "vec_titulo")
            parts += [F.col("vec_descripcion"), F.col("vec_titulo")]
        return out.withColumn("features", array_to_vector(F.concat(*parts)))

    def save(self, path: str, spark) -> None:
        meta = {"kind": self.kind, "seed": self.seed, "stop_words": self.stop_words}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").write.mode("error").json(f"{path}/meta")
        if self.body_vectors:
            self.body_vectors.save(f"{path}/body")
            self.title_vectors.save(f"{path}/title")
        if self.idf:
            self.idf.write().save(f"{path}/idf")

    @classmethod
    def load(cls, path: str, spark) -> "TextFeaturizer":
        meta = json.loads(spark.read.json(f"{path}/meta").first()["meta"])
        obj = cls(meta["kind"], meta["stop_words"], meta["seed"])
        if obj.kind in ("word2vec", "both"):
            obj.body_vectors = fx.WordVectors.load(f"{path}/body", spark)
            obj.title_vectors = fx.WordVectors.load(f"{path}/title", spark)
        if obj.kind in ("tfidf", "both"):
            obj.idf = IDFModel.load(f"{path}/idf")
        return obj


class CrimeTypeModel:
    """Featurizer, label index and classifier, trained together and saved together."""

    def __init__(self, featurizer: TextFeaturizer, indexer: StringIndexerModel, classifier):
        self.featurizer = featurizer
        self.indexer = indexer
        self.classifier = classifier

    @classmethod
    def train(cls, train: DataFrame, featurizer: TextFeaturizer, algorithm: str = "logistic",
              trees: int = 100, seed: int = 123, partitions: int = 32) -> "CrimeTypeModel":
        """Fits all stages; ``partitions`` fixes how the rows are dealt out, whatever the cluster's size."""
        labelled = train.where(F.col("tipo_delito").isNotNull())
        featurizer.fit(labelled)
        indexer = fx.fit_label_indexer(labelled, "tipo_delito", "label", keep_unseen=False)
        rows = indexer.transform(featurizer.transform(labelled)).select("features", "label")
        # Training passes over the rows again and again: the features are computed once.
        rows = checkpointed(rows.repartition(partitions))
        if algorithm == "logistic":
            estimator = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.0,
                                           family="multinomial")
        elif algorithm == "forest":
            estimator = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=trees,
                                               maxDepth=5, impurity="gini", seed=seed)
        else:
            raise ValueError(f"unknown algorithm {algorithm}")
        return cls(featurizer, indexer, estimator.fit(rows))

    def predict(self, df: DataFrame, out: str = "tipo_delito_predicho") -> DataFrame:
        """Scores rows from their raw title and body; no label is needed."""
        scored = self.classifier.transform(self.featurizer.transform(df))
        labels = F.array(*[F.lit(v) for v in self.indexer.labels])
        return scored.withColumn(out, F.get(labels, F.col("prediction").cast("int")))

    def save(self, path: str, spark) -> None:
        self.featurizer.save(f"{path}/features", spark)
        self.indexer.write().save(f"{path}/labels")
        self.classifier.write().save(f"{path}/classifier")

    @classmethod
    def load(cls, path: str, spark, algorithm: str = "logistic") -> "CrimeTypeModel":
        loader = LogisticRegressionModel if algorithm == "logistic" else RandomForestClassificationModel
        return cls(TextFeaturizer.load(f"{path}/features", spark), StringIndexerModel.load(f"{path}/labels"),
                   loader.load(f"{path}/classifier"))


def holdout_report(model: CrimeTypeModel, train: DataFrame, test: DataFrame) -> DataFrame:
    """Counts, majority-class accuracy and weighted metrics of the model on the test rows."""
    majority = model.indexer.labels[0]
    # Scored once and stored: the metrics read the pairs several times.
    scored = checkpointed(model.predict(test).select("tipo_delito", "tipo_delito_predicho"))
    metrics = evaluate(scored, "tipo_delito", "tipo_delito_predicho")
    n_test, majority_share = test.agg(
        F.count(F.lit(1)), F.avg((F.col("tipo_delito") == F.lit(majority)).cast("double"))).first()
    n_train = train.count()
    return metrics.select(F.lit(n_train).cast("bigint").alias("n_train"),
                          F.lit(n_test).cast("bigint").alias("n_test"),
                          F.lit(majority_share).cast("double").alias("majority_accuracy"),
                          "accuracy", "weighted_precision", "weighted_recall", "weighted_f1")
