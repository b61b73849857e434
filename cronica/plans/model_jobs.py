"""Jobs for crime-type models: feature tables, label indices, splits, training and scoring.

Feature jobs run over every incident row (repeats are separate documents) and return long
tables (one row per document and index) rather than vectors.  Training jobs split the
labelled rows by a hash of the news id, fit every feature stage on the training rows only,
save the fitted model under the shared folder and report hold-out metrics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cronica.operators import features as fx
from cronica.operators.articles import extract_articles
from cronica.operators.classify import CrimeTypeModel, TextFeaturizer, holdout_report
from cronica.session import fresh_path
from cronica.sources.tables import read_table


def _incidents(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "incidents")


def _stop_words(spark: SparkSession, tables: str) -> list[str]:
    return fx.stop_words(read_table(spark, tables, "stop_words"))


def _tokens(spark: SparkSession, tables: str) -> DataFrame:
    return fx.tokenize(_incidents(spark, tables).select("news_id", "titulo", "descripcion"),
                       {"titulo": "token_titulo", "descripcion": "token_descripcion"})


def _counts(spark: SparkSession, tables: str) -> DataFrame:
    filtered = fx.remove_stop_words(_tokens(spark, tables), "token_descripcion", _stop_words(spark, tables))
    return fx.hashed_counts(filtered, "filtered", "tf")


def tokenize_text(spark: SparkSession, tables: str) -> DataFrame:
    """Lower-cased title and body tokens split at each white-space character."""
    return _tokens(spark, tables).select("news_id", "token_titulo", "token_descripcion")


def remove_stop_words(spark: SparkSession, tables: str) -> DataFrame:
    """Body tokens without stop words (case ignored)."""
    filtered = fx.remove_stop_words(_tokens(spark, tables), "token_descripcion", _stop_words(spark, tables))
    return filtered.select("news_id", "filtered")


def hashed_term_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Each body's non-stop-word tokens counted in 100 hash buckets, one row per non-empty bucket."""
    return fx.explode_vector(_counts(spark, tables), "tf", ["news_id"], "bucket", "cnt")


def tfidf_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Hashed term counts weighted by inverse document frequency over all rows."""
    counts = _counts(spark, tables).select("news_id", "tf")
    weighted = fx.fit_idf(counts).transform(counts)
    present = fx.explode_vectors(weighted, {"cnt": "tf", "weight": "tfidf"}, ["news_id"], "bucket", nonzero="cnt")
    return present.select("news_id", "bucket", "weight")


def vector_components(spark: SparkSession, tables: str) -> DataFrame:
    """Every index (zeros included) of each body's hashed count vector, with the vector size."""
    exploded = fx.explode_vector(_counts(spark, tables), "tf", ["news_id"], "idx", "value", nonzero=False)
    return exploded.select("news_id", F.lit(fx.NUM_BUCKETS).alias("size"), "idx", "value")


def scale_features(spark: SparkSession, tables: str) -> DataFrame:
    """Hashed count vectors divided per index by the sample standard deviation (not centred)."""
    scaled = fx.scale(_counts(spark, tables).select("news_id", "tf"), "tf", "scaled")
    present = fx.explode_vectors(scaled, {"value": "tf", "scaled": "scaled"}, ["news_id"], "idx", nonzero="value")
    return present.select("news_id", "idx", "scaled")


def _embeddings(spark: SparkSession, tables: str) -> DataFrame:
    tokens = _tokens(spark, tables)
    body = fx.WordVectors(50).fit(tokens, "token_descripcion")
    title = fx.WordVectors(5).fit(tokens, "token_titulo")
    out = body.transform(tokens, "token_descripcion", "vec_descripcion")
    return title.transform(out, "token_titulo", "vec_titulo")


def word_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Skip-gram vectors averaged per document: 50 values for bodies, 5 for titles."""
    return _embeddings(spark, tables).select("news_id", "vec_descripcion", "vec_titulo")


def assemble_features(spark: SparkSession, tables: str) -> DataFrame:
    """Body vector then title vector as one 55-value feature array."""
    out = _embeddings(spark, tables)
    return out.select("news_id", F.concat("vec_descripcion", "vec_titulo").alias("features"))


def index_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Numeric index of each crime label, most frequent first."""
    return fx.label_indices(_incidents(spark, tables))


def one_hot_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Indicator vector per labelled incident; the last label is all zeros."""
    labelled = _incidents(spark, tables).select("news_id", "tipo_delito").where(F.col("tipo_delito").isNotNull())
    indexed = fx.fit_label_indexer(labelled, keep_unseen=False).transform(labelled)
    return fx.one_hot(indexed, "label", "onehot").select("news_id", "onehot")


def _labelled_split(spark: SparkSession, tables: str) -> DataFrame:
    labelled = _incidents(spark, tables).where(F.col("tipo_delito").isNotNull())
    return fx.split_train_test(labelled)


def split_train_test(spark: SparkSession, tables: str) -> DataFrame:
    """Labelled incidents split 80/20 by a hash of the news id."""
    return _labelled_split(spark, tables).select("news_id", "part")


def train_and_report(spark: SparkSession, tables: str, kind: str, algorithm: str) -> DataFrame:
    split = _labelled_split(spark, tables).select("news_id", "titulo", "descripcion", "tipo_delito", "part")
    train = split.where(F.col("part") == "train")
    test = split.where(F.col("part") == "test")
    stops = _stop_words(spark, tables) if kind in ("tfidf", "both") else []
    model = CrimeTypeModel.train(train, TextFeaturizer(kind, stops), algorithm)
    model.save(fresh_path(spark, f"model-{algorithm}-{kind}"), spark)
    return holdout_report(model, train, test)


def train_logistic_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Logistic regression on word vectors, with hold-out metrics."""
    return train_and_report(spark, tables, "word2vec", "logistic")


def train_logistic_tfidf(spark: SparkSession, tables: str) -> DataFrame:
    """Logistic regression on TF-IDF weights, with hold-out metrics."""
    return train_and_report(spark, tables, "tfidf", "logistic")


def train_logistic_both(spark: SparkSession, tables: str) -> DataFrame:
    """Logistic regression on TF-IDF weights and word vectors, with hold-out metrics."""
    return train_and_report(spark, tables, "both", "logistic")


def train_forest_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """A 100-tree random forest on word vectors, with hold-out metrics."""
    return train_and_report(spark, tables, "word2vec", "forest")


def save_scoring_model(spark: SparkSession, tables: str) -> tuple[CrimeTypeModel, str]:
    """The model trained on all labelled rows, and the folder it was saved to."""
    labelled = _incidents(spark, tables).where(F.col("tipo_delito").isNotNull())
    labelled = labelled.select("titulo", "descripcion", "tipo_delito")
    model = CrimeTypeModel.train(labelled, TextFeaturizer("word2vec"), "logistic")
    path = fresh_path(spark, "model-scoring")
    model.save(path, spark)
    return model, path


def _predicted(spark: SparkSession, tables: str, model: CrimeTypeModel) -> DataFrame:
    out = fresh_path(spark, "scored_articles")
    articles = extract_articles(read_table(spark, tables, "web_pages"))
    articles.write.parquet(out)
    return model.predict(spark.read.parquet(out)).select("page_id", "tipo_delito_predicho")


def score_articles(spark: SparkSession, tables: str) -> DataFrame:
    """Crime type predicted for every extracted article by a model trained on all labelled rows."""
    return _predicted(spark, tables, save_scoring_model(spark, tables)[0])


def score_with_saved_model(spark: SparkSession, tables: str) -> DataFrame:
    """The same predictions from the saved model: the scoring step loads it and fits nothing."""
    _, path = save_scoring_model(spark, tables)
    return _predicted(spark, tables, CrimeTypeModel.load(path, spark))
