"""Crime-word filter, lemmas, district tags and punctuation stripping on hand-built rows."""

import re

from pyspark.sql import functions as F

from cronica.operators import crime
from cronica.functions.text import strip_punctuation

# A made-up slice of a crime lexicon and a made-up places list, for the test.
LEXICON = [("robo", "robar"), ("roban", "robar"), ("Robo", "robar"), ("homicidio", "homicidio"),
           ("temor", "miedo inseguro"), ("cobro de cupos", "extorsionar"), ("fraudes", "fraude"),
           ("fraude", "defraudar"), ("extorsión", "extorsionar")]
PLACES = ["San Juan de Lomas", "Lomas", "Oro", "Puerto Oro", "Río Seco", "Santa Ana", "Santa Ana del Mar",
          "Peña Blanca", "Ñandú"]


def lexicon(spark):
    return spark.createDataFrame(LEXICON, "form string, lemma string")


def places(spark):
    return spark.createDataFrame([(p,) for p in PLACES], "name string")


def titles(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "news_id long, titulo string")


def kept(df):
    return sorted(r.news_id for r in df.collect())


def test_triggers_are_one_word_forms_and_lemmas(spark):
    words = crime.crime_triggers(lexicon(spark))
    assert "cobro de cupos" not in words and "miedo inseguro" not in words
    assert {"robo", "robar", "Robo", "temor", "extorsionar", "fraude", "defraudar"} <= set(words)


def test_exact_filter(spark):
    df = titles(spark, ["Sujetos roban una bodega", "Temen temor", "Indagan homicidio, dice",
                        "Robo en un banco", "ROBO en un banco", None, "  robo", "cobro de cupos", "",
                        "Extorsión en Lomas"])
    out = crime.filter_crime_titles(df, lexicon(spark))
    assert kept(out) == [0, 1, 3, 6]


def test_normalized_filter_ignores_case_accents_and_punctuation(spark):
    df = titles(spark, ["Indagan homicidio, dice", "ROBO en un banco", "EXTORSION en Lomas", "nada aquí",
                        None, "¡Robó!"])
    out = crime.filter_crime_titles(df, lexicon(spark), normalize=True)
    assert kept(out) == [0, 1, 2, 5]


def test_normalized_filter_law_case_does_not_matter(spark):
    base = ["Sujetos roban", "Indagan homicidio, dice", "Extorsión aquí", "Nada"]
    lower = crime.filter_crime_titles(titles(spark, base), lexicon(spark), normalize=True)
    upper = crime.filter_crime_titles(titles(spark, [t.upper() for t in base]), lexicon(spark), normalize=True)
    assert kept(lower) == kept(upper)


def test_lemmatize_one_lookup(spark):
    df = titles(spark, ["Sujetos roban fraudes", "  fraude  Robo ", "sin nada"])
    out = {r.news_id: r.lemmas for r in crime.lemmatize(df, lexicon(spark)).collect()}
    assert out[0] == ["Sujetos", "robar", "fraude"]
    assert out[1] == ["defraudar", "robar"]
    assert out[2] == ["sin", "nada"]


def bodies(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "news_id long, descripcion string")


def test_substring_tags(spark):
    df = bodies(spark, ["Hubo un tesoro", "Fue en San Juan de Lomas", "COMAS y LOMAS y lomas", None,
                        "Fue en Rio Seco", "Santa Ana del Mar"])
    out = {r.news_id: r.ubicacion for r in crime.tag_districts(df, places(spark)).collect()}
    assert out[0] == ["Oro"]
    assert out[1] == ["Lomas", "San Juan de Lomas"]
    assert out[2] == ["Lomas"]
    assert out[3] == []
    assert out[4] == []
    assert out[5] == ["Santa Ana", "Santa Ana del Mar"]


def test_token_tags(spark):
    df = bodies(spark, ["Hubo un tesoro", "Fue en San Juan de Lomas.", "RIO SECO, y Lomas", None,
                        "Santa Ana del Mar y Santa Ana", "Puerto Oro", "peña blanca", "ÑANDÚ"])
    out = {r.news_id: r.ubicacion for r in crime.tag_districts_token(df, places(spark)).collect()}
    assert out[0] == []
    assert out[1] == ["San Juan de Lomas"]
    assert out[2] == ["Lomas", "Río Seco"]
    assert out[3] == []
    assert out[4] == ["Santa Ana", "Santa Ana del Mar"]
    assert out[5] == ["Puerto Oro"]
    assert out[6] == ["Peña Blanca"]
    assert out[7] == ["Ñandú"]


def test_join_locations(spark):
    df = spark.createDataFrame([(["A", "B"],), ([],)], "u array<string>")
    assert [r[0] for r in df.select(crime.join_locations(F.col("u"))).collect()] == ["A,B", ""]


def test_strip_punctuation(spark):
    df = spark.createDataFrame([("¡Extorsión en Breña! S/ 1,500_x",), ("a\nb. ½ ²",), (None,)], "t string")
    once = df.select(strip_punctuation(F.col("t")).alias("t"))
    twice = once.select(strip_punctuation(F.col("t")).alias("t"))
    values = [r.t for r in once.collect()]
    assert values == ["Extorsión en Breña S 1500_x", "a\nb ½ ²", None]
    assert [r.t for r in twice.collect()] == values
    no_newline = df.select(strip_punctuation(F.col("t"), drop_newlines=True).alias("t")).collect()
    assert no_newline[1].t == "ab ½ ²"


def test_lemmas_with_fallback_table(spark):
    fallback = spark.createDataFrame([("robaron", "robar"), ("Indagan", "indagar"), ("homicidio,", "homicidio")],
                                     "form string, lemma string")
    df = titles(spark, ["Sujetos robaron fraudes", "Indagan homicidio, dice", None, "  ", "Sujetos robaron fraudes"])
    out = {r.news_id: r.lemmas for r in crime.lemmatize_with_fallback(df, lexicon(spark), fallback).collect()}
    assert out == {0: ["Sujetos", "robar", "fraude"], 1: ["indagar", "homicidio", "dice"], 2: None, 3: [],
                   4: ["Sujetos", "robar", "fraude"]}
    kept_rows = crime.filter_with_fallback(df, lexicon(spark), fallback)
    assert kept(kept_rows) == [0, 1, 4]


def test_feed_requests_and_fields(spark):
    from cronica.operators.feed import feed_requests
    from cronica.operators.reports import select_fields
    urls = [r.url for r in feed_requests(spark, "https://d.pe/feed?q=%7B%22s%22%7D&from={offset}", 3).collect()]
    assert urls == ["https://d.pe/feed?q=%7B%22s%22%7D&from=0", "https://d.pe/feed?q=%7B%22s%22%7D&from=100",
                    "https://d.pe/feed?q=%7B%22s%22%7D&from=200"]
    df = spark.createDataFrame([((1, "t"),)], "result struct<id:int,titulo:string>")
    assert select_fields(df, {"result.titulo": "titulo"}).columns == ["titulo"]


def test_token_tags_match_a_left_to_right_scan_on_random_texts(spark):
    import random

    from test_brute_force import scan_places
    rng = random.Random(7)
    pieces = PLACES + [p.upper() for p in PLACES] + ["Rio Seco", "tesoro", "de", "San Juan", "Lomasz", "x"]
    seps = [" ", "  ", ", ", ".", "-", "\n", "¡", "", "1"]
    texts = ["".join(rng.choice(pieces) + rng.choice(seps) for _ in range(rng.randint(0, 6))) for _ in range(400)]
    df = bodies(spark, texts)
    got = {r.news_id: r.ubicacion for r in crime.tag_districts_token(df, places(spark)).collect()}
    for i, text in enumerate(texts):
        assert got[i] == scan_places(text, PLACES), text


def python_date(text):
    import datetime as dt
    if text is None:
        return None
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", text)
    iso = re.match(r"([0-9]{4})-([0-9]{2})-([0-9]{2})", text)
    parts = (m.group(3), m.group(2), m.group(1)) if m else (iso.groups() if iso else None)
    if not parts:
        return None
    try:
        return dt.date(int(parts[0]), int(parts[1]), int(parts[2]))
    except ValueError:
        return None


def test_publication_dates_match_calendar_rules(spark):
    from cronica.functions.dates import parse_publication_date
    texts = [f"{d}/{m}/{y}" for d in ("0", "1", "01", "29", "30", "31", "32") for m in ("0", "2", "02", "12", "13")
             for y in ("2019", "2020", "2024", "0999")]
    texts += ["2021-12-19T15:23:20-05:00", "2024-02-30T00:00:00Z", "2024-02-29", "2023-13-01", "20240101",
              "ayer", "", None, " 01/02/2020", "01/02/2020 ", "1/1/20", "2020/01/02", "01-02-2020"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_publication_date(F.col("t"))).collect()]
    assert got == [python_date(t) for t in texts]


def test_clean_incidents_and_quarantine(spark):
    from cronica.operators.clean import clean_incidents, quarantined
    rows = [(1, " robo ", " LOMAS ", "05/08/2021"), (1, " robo ", " LOMAS ", "05/08/2021"),
            (2, "Extorsión", "rio seco", "2021-12-19T15:23:20-05:00"), (3, "", "Atlantis", "ayer"),
            (4, None, None, None), (5, "HURTO ", "peña blanca", "31/02/2020")]
    df = spark.createDataFrame(rows, "news_id long, tipo_delito string, distrito string, fecha_publicacion string")
    clean = clean_incidents(df, places(spark), keep=["distrito", "fecha_publicacion"])
    got = {r.news_id: (r.tipo_delito_norm, r.distrito_norm, str(r.fecha) if r.fecha else None) for r in clean.collect()}
    assert got == {1: ("ROBO", "Lomas", "2021-08-05"), 2: ("EXTORSION", "Río Seco", "2021-12-19"),
                   3: (None, None, None), 4: (None, None, None), 5: ("HURTO", "Peña Blanca", None)}
    reasons = {r.news_id: r.reason for r in quarantined(clean).collect()}
    assert reasons == {3: "district and date", 4: "district and date", 5: "date"}


def test_every_acute_accent_and_diaeresis_is_folded(spark):
    from cronica.functions import text
    words = {"Röbo": "robo", "extorsión": "extorsion", "Ÿ Ý ä": "y y a", "pingüino": "pinguino", "AÑO": "año"}
    rows = spark.createDataFrame([(w,) for w in words], "w string").select("w", text.fold(F.col("w")).alias("f")).collect()
    assert {r.w: r.f for r in rows} == words and all(text.fold_text(w) == f for w, f in words.items())


def test_places_that_fold_alike_are_one_place(spark):
    from cronica.operators.crime import tag_districts_token
    places = spark.createDataFrame([("Rímac",), ("Rimac",)], "name string")
    rows = spark.createDataFrame([("en el RIMAC",)], "descripcion string")
    assert tag_districts_token(rows, places).first()["ubicacion"] == ["Rimac"]
