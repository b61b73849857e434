"""Events against a comparison of every pair of reports."""

import os
import random
import re
import unicodedata
from collections import defaultdict
from datetime import date, timedelta

import pytest

from cronica.operators import events
from cronica.plans import incident_jobs

CLEAN = "news_id long, distrito_norm string, fecha date, titulo string, fuente string"


def plain_events(rows):
    """(evento, n_noticias, n_fuentes) by news_id."""
    def words(title):
        parts = unicodedata.normalize("NFD", (title or "").lower())
        return frozenset(re.findall(r"[^\W_]+", unicodedata.normalize("NFC", re.sub("[́̈]", "", parts))))

    root = {r[0]: r[0] for r in rows}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    by_day = defaultdict(list)
    for i, district, day, title, _ in rows:
        if district is not None and day is not None and words(title):
            by_day[district, day].append((i, words(title)))
    for (district, day), own in by_day.items():
        for i, a in own:
            for j, b in own + by_day.get((district, day + timedelta(days=1)), []):
                if 10 * len(a & b) >= 7 * len(a | b):
                    low, high = sorted((top(i), top(j)))
                    root[high] = low
    members = defaultdict(list)
    for i, *_, source in rows:
        members[top(i)].append((i, source))
    return {i: (e, len(m), len({s for _, s in m if s is not None})) for e, m in members.items() for i, _ in m}


def found_events(df):
    rows = df.collect()
    found = {r.news_id: tuple(r)[1:] for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_events_of_stored_incidents(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    clean = incident_jobs._clean(spark, tables, keep=["titulo", "fuente"])
    rows = [tuple(r) for r in clean.select("news_id", "distrito_norm", "fecha", "titulo", "fuente").collect()]
    assert found_events(incident_jobs.group_incident_events(spark, tables)) == plain_events(rows)


def test_events_of_made_up_titles(spark):
    rng = random.Random(2)
    stock = "robo asalto en la avenida Perú bus niño pingüino ÁREA 12 policía detiene banda de tres".split()
    rows = []
    for i in range(600):
        title = " ".join(rng.sample(stock, rng.randint(1, 12)))
        title = rng.choice([title, title.upper(), unicodedata.normalize("NFD", title) if "ñ" not in title else title, title + "!"])
        rows.append((i * 7 % 601, rng.choice(["Lima", "Oro"]), date(2024, 2, 27) + timedelta(days=rng.randrange(12)), title, f"f{i % 3}"))
    rows += [(1000, None, date(2024, 3, 1), "robo", "f1"), (1001, "Lima", None, "robo", "f1"), (1002, "Lima", date(2024, 3, 1), None, None),
             (1003, "Lima", date(2024, 3, 1), "¡...!", "f1"), (1004, "Lima", date(2024, 3, 1), "", "f1")]
    assert found_events(events.group_events(spark.createDataFrame(rows, CLEAN))) == plain_events(rows)
    assert events.group_events(spark.createDataFrame([], CLEAN)).collect() == []
