"""Tokens, stop words, hashed counts, IDF, label indices, one-hot, split, metrics, word vectors."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from cronica.functions.skipgram import mean_vectors
from cronica.operators import features as fx
from cronica.operators.classify import evaluate


def test_tokenizer_cases(spark):
    df = spark.createDataFrame([("Robo  en Lima. ",), ("",), ("  ",), (None,)], "titulo string")
    out = [r.t for r in fx.tokenize(df, {"titulo": "t"}).collect()]
    assert out == [["robo", "", "en", "lima."], [""], [], [""]]


def test_stop_words_ignore_case(spark):
    df = spark.createDataFrame([(["El", "robo", "", "de", "la,", "robo"],)], "t array<string>")
    out = fx.remove_stop_words(df, "t", ["el", "de", "la"]).first().filtered
    assert out == ["robo", "", "la,", "robo"]


def test_hash_buckets(spark):
    df = spark.createDataFrame([(["robo"],), (["lima"],), (["robar"],), (["policía"],), (["homicidio"],)],
                               "t array<string>")
    tf = fx.hashed_counts(df, "t")
    buckets = [r.idx for r in fx.explode_vector(tf, "tf", [], "idx", "value").collect()]
    assert buckets == [12, 89, 27, 85, 45]


def test_counts_sum_to_tokens(spark):
    df = spark.createDataFrame([(1, ["a", "b", "a", ""]), (2, [])], "id long, t array<string>")
    tf = fx.hashed_counts(df, "t")
    sums = {r.id: r.s for r in fx.explode_vector(tf, "tf", ["id"], "idx", "v").groupBy("id").agg(
        F.sum("v").alias("s")).collect()}
    assert sums == {1: 4.0}


def test_idf(spark):
    df = spark.createDataFrame([(["robo", "robo", "lima"],), (["lima"],), (["lima", "robar"],)], "t array<string>")
    tf = fx.hashed_counts(df, "t")
    idf = fx.fit_idf(tf).idf.toArray()
    assert math.isclose(idf[12], math.log(4 / 2)) and idf[89] == 0.0 and math.isclose(idf[27], math.log(4 / 2))


def test_label_indices_and_one_hot(spark):
    df = spark.createDataFrame([(1, "ROBO"), (2, "ROBO"), (3, "HOMICIDIO"), (4, "ESTAFA"), (5, None)],
                               "news_id long, tipo_delito string")
    idx = {r.tipo_delito: r.label_index for r in fx.label_indices(df).collect()}
    assert idx == {"ROBO": 0.0, "ESTAFA": 1.0, "HOMICIDIO": 2.0}
    labelled = df.where("tipo_delito IS NOT NULL")
    indexed = fx.fit_label_indexer(labelled, keep_unseen=False).transform(labelled)
    onehot = {r.news_id: r.onehot for r in fx.one_hot(indexed).collect()}
    assert onehot == {1: [1.0, 0.0], 2: [1.0, 0.0], 3: [0.0, 0.0], 4: [0.0, 1.0]}


def test_split_is_stable_disjoint_and_complete(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "news_id")
    a = fx.split_train_test(df).collect()
    b = fx.split_train_test(df.repartition(7)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    parts = {r.part for r in a}
    assert parts == {"train", "test"} and len(a) == 2000
    share = sum(r.part == "train" for r in a) / len(a)
    assert 0.75 < share < 0.85


def test_metrics_example(spark):
    rows = [(0.0, 0.0), (0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 0.0), (2.0, 0.0)]
    m = evaluate(spark.createDataFrame(rows, "label double, prediction double")).first()
    assert math.isclose(m.accuracy, 0.5)
    assert math.isclose(m.weighted_precision, 0.416667, abs_tol=1e-6)
    assert math.isclose(m.weighted_recall, 0.5)
    assert math.isclose(m.weighted_f1, 0.452381, abs_tol=1e-6)


def test_word_vectors_laws(spark):
    words = ["robo", "lima", "policía", "banco", "calle", "noche"]
    docs = [([words[(i + j) % 6] for j in range(8)],) for i in range(60)] + [(["zzz"],), ([],), (["robo", "zzz"],)]
    df = spark.createDataFrame(docs, "t array<string>")
    model = fx.WordVectors(5, partitions=1).fit(df, "t")
    out = model.transform(df, "t", "v").collect()
    assert all(len(r.v) == 5 for r in out)
    assert out[-3].v == [0.0] * 5 and out[-2].v == [0.0] * 5
    vectors = {r.word: list(r.vector) for r in model.model.getVectors().collect()}
    assert all(math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9) for a, b in zip(out[-1].v, vectors["robo"]))
    assert out[0].v == out[6].v


def test_word_vectors_from_several_tasks(spark):
    # Made-up texts: each uses the words of one topic only.
    topics = [["robo", "celular", "moto", "ladron"], ["fiesta", "musica", "baile", "cantante"]]
    docs = [([topics[i % 2][(i // 2 + j * (1 + i % 3)) % 4] for j in range(12)],) for i in range(3000)]
    df = spark.createDataFrame(docs, "t array<string>").coalesce(1)
    first, second = ({r.word: np.array(r.vector) for r in fx.WordVectors(8, partitions=4).fit(df, "t").model.getVectors().collect()}
                     for _ in range(2))
    # Tasks do not disturb each other, so the same rows give the same vectors.
    assert first.keys() == second.keys() == set(sum(topics, []))
    assert all(np.allclose(first[w], second[w], atol=1e-5) for w in first)

    def near(a, b):
        return first[a] @ first[b] / np.linalg.norm(first[a]) / np.linalg.norm(first[b])

    assert min(near("robo", w) for w in topics[0]) > max(near("robo", w) for w in topics[1])


def test_mean_vectors_of_null_empty_and_unknown_texts():
    texts = pa.array([None, ["a", None, "b"], [], ["x"], ["b"]] * 200, pa.list_(pa.string()))
    means = mean_vectors(texts, {"a": 0, "b": 1}, np.array([[1, 2], [3, 6]], np.float32)).to_pylist()
    assert means == [[0, 0], [2, 4], [0, 0], [0, 0], [3, 6]] * 200


def test_far_slice_matches_near_slice(spark):
    from cronica.operators.reports import slice_rows
    df = spark.range(0, 5000).selectExpr("(id * 7919) % 5000 AS k", "id").repartition(6)
    near = sorted(tuple(r) for r in slice_rows(df, ["k"], 1200, 300).collect())
    far = sorted(tuple(r) for r in slice_rows(df, ["k"], 1200, 300, pieces=3).select("k", "id", "rn").collect())
    assert near == far and len(far) == 300 and far[0][2] == 1201


def test_model_save_and_load_round_trip(spark, scratch):
    from cronica.operators.classify import CrimeTypeModel, TextFeaturizer
    # Made-up short reports, enough for a vocabulary.
    rows = []
    for i in range(120):
        kind = ["ROBO", "HOMICIDIO", "ESTAFA"][i % 3]
        word = {"ROBO": "roban celular", "HOMICIDIO": "matan vecino", "ESTAFA": "estafan banco"}[kind]
        rows.append((f"Sujetos {word} en Lomas", f"Los sujetos {word} cerca del parque {i % 7}", kind))
    df = spark.createDataFrame(rows, "titulo string, descripcion string, tipo_delito string")
    for kind in ("word2vec", "both"):
        model = CrimeTypeModel.train(df, TextFeaturizer(kind, ["los", "del", "en"]), "logistic")
        path = f"{scratch}/{kind}"
        model.save(path, spark)
        loaded = CrimeTypeModel.load(path, spark, "logistic")
        a = [r.tipo_delito_predicho for r in model.predict(df).collect()]
        b = [r.tipo_delito_predicho for r in loaded.predict(df).collect()]
        assert a == b and set(a) <= {"ROBO", "HOMICIDIO", "ESTAFA"}
        unlabelled = df.drop("tipo_delito").limit(3)
        assert loaded.predict(unlabelled).count() == 3
