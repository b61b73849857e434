"""Long place lists against a plain search for every name, and addresses against every other address."""

import os
import random
import re

from pyspark.sql import functions as F

from cronica.functions.text import fold_text
from cronica.operators import crime, geo
from cronica.plans import incident_jobs

TEXTS = "id long, descripcion string"


def made_up(n):
    """Made-up place names of one to three words, some inside others, and texts that name some of them."""
    rng = random.Random(8)
    part = lambda: "".join(rng.choice("abdeilmnorstuñá") for _ in range(rng.randint(2, 7)))
    names = sorted({" ".join(part() for _ in range(rng.randint(1, 3))).title() for _ in range(n)} | {"Z", "Xy", "San (Juan)", "LIMA", "Lima"})
    texts = [" ".join(rng.choice([part(), rng.choice(names), rng.choice(names).upper()]) for _ in range(25)) for _ in range(30)]
    return names, [*enumerate([*texts, texts[0], None, "", "z", "xy lima", "en san (juan)."])]


def test_long_place_list_finds_every_substring(spark):
    names, texts = made_up(200_000)
    places = spark.createDataFrame([(n,) for n in names], "name string")
    tagged = crime.tag_districts(spark.createDataFrame(texts, TEXTS), places)
    assert len(tagged._jdf.queryExecution().optimizedPlan().toString()) < 100_000
    small = [(n, n.lower()) for n in names]
    want = {i: [n for n, low in small if low in (t or "").lower()] for i, t in texts}
    assert {r.id: r.ubicacion for r in tagged.collect()} == want


def test_long_place_list_finds_whole_words_longest_first(spark):
    names, texts = made_up(3000)
    tagged = crime.tag_districts_token(spark.createDataFrame(texts, TEXTS), spark.createDataFrame([(n,) for n in names], "name string"))
    spelled = {fold_text(n): n for n in reversed(names)}
    letters = re.compile(r"[^\W_]")

    def plain(text):
        text, at, found = fold_text(text or ""), 0, set()
        by_length = sorted(spelled, key=len, reverse=True)
        while at < len(text):
            fits = lambda n: text.startswith(n, at) and not letters.match(text[at + len(n):at + len(n) + 1])
            hit = None if at and letters.match(text[at - 1]) else next((n for n in by_length if fits(n)), None)
            found |= {spelled[hit]} if hit else set()
            at += len(hit) if hit else 1
        return sorted(found)

    assert {r.id: r.ubicacion for r in tagged.collect()} == {i: plain(t) for i, t in texts}


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def nearest(address, known):
    """The nearest known address by comparing it with all of them."""
    plain = lambda a: re.sub(r"\s+", "", a.lower().translate(str.maketrans("áéíóúý", "aeiouy", "́")))
    numbers = lambda a: re.findall("[0-9]+", a)
    fits = [(edits(plain(address), plain(k)), k) for k in known
            if numbers(k) == numbers(address) and abs(len(plain(k)) - len(plain(address))) <= 2]
    best = min((f for f in fits if f[0] <= 2), default=None)
    return (best[1], best[0], *known[best[1]]) if best else (None,) * 4


def test_respelled_addresses_match_a_full_comparison(spark):
    rng, known = random.Random(3), {}
    for i in range(300):  # made-up addresses
        street = "".join(rng.choice("aeilmñ ") for _ in range(rng.randint(1, 9)))
        known[f"Av. {street} {rng.randint(1, 4)}, Lima,Perú"] = (float(i), -float(i))
    wanted = {"", "a", "AV.LIMÁ 1, lima,PERU"}
    for address in known:
        letters = list(address)
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(letters))
            letters[at:at + rng.randint(0, 1)] = rng.choice(["", "x", "É", "é", " "])
        wanted.add("".join(letters))
    answers = spark.createDataFrame([(a, *p) for a, p in known.items()] + [("no answer", None, None)], "address string, lat double, lng double")
    rows = geo.respelled(spark.createDataFrame([(w,) for w in wanted], "address string"), answers).collect()
    want = {w: nearest(w, known) for w in wanted}
    assert {r.address: tuple(r)[1:] for r in rows} == {w: n for w, n in want.items() if n[0]}
    assert len(rows) > 100


def test_stored_addresses_are_recovered(spark, odd, sf001):
    for tables in (odd, sf001):
        located = incident_jobs.geocode_incidents(spark, tables).join(
            spark.read.parquet(os.path.join(tables, "incidents.parquet")).select("news_id", "direccion").distinct(), "news_id").collect()
        answers = geo.latest_answers(geo.parse_geocodes(spark.read.parquet(os.path.join(tables, "geocode_responses.parquet"))))
        known = {r.address: (r.lat, r.lng) for r in answers.where(F.col("lat").isNotNull()).collect()}
        lost = {}
        for r in located:
            if r.lat is None and r.direccion.strip():
                lost.setdefault(r.direccion_completa, set()).add(r.news_id)
        got = {r[0]: tuple(r)[1:] for r in incident_jobs.recover_coordinates(spark, tables).collect()}
        assert got == {a: (len(ids), *nearest(a, known)) for a, ids in lost.items()}
