"""Density clusters against a plain search over all pairs, and address estimates against exact counts."""

import math
import os
import random
from datetime import date, timedelta

import pytest

from cronica.operators import active, clusters
from cronica.plans import incident_jobs


def plain_clusters(points, radius, least):
    """(es_nucleo, grupo) by news_id, from the distance of every pair."""
    items = sorted(points.items())

    def far(a, b):
        (la, ga), (lb, gb) = ([math.radians(v) for v in p] for p in (a, b))
        h = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((ga - gb) / 2) ** 2
        return 2 * clusters.EARTH * math.asin(math.sqrt(h))

    spots = sorted(set(points.values()))
    close = {p: {q for q in spots if abs(p[0] - q[0]) < radius / 1e5 and far(p, q) <= radius} for p in spots}
    ids = {p: [i for i, q in items if q == p] for p in spots}
    cores = {p for p in spots if sum(len(ids[q]) for q in close[p]) >= least}
    group = {}
    for start in sorted(cores, key=lambda p: min(ids[p])):
        front = [] if start in group else [start]
        while front:
            p = front.pop()
            if p not in group:
                group[p] = min(ids[start])
                front += close[p] & cores
    edge = {p: min((group[q] for q in close[p] & cores), default=None) for p in spots}
    return {i: (p in cores, group.get(p, edge[p])) for i, p in items}


def found_clusters(df):
    rows = df.collect()
    assert len({r.news_id for r in rows}) == len(rows)
    return {r.news_id: (r.es_nucleo, r.grupo) for r in rows}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clusters_of_stored_incidents(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    points = {r.news_id: (r.lat, r.lng) for r in incident_jobs.incident_map_points(spark, tables).collect()}
    assert found_clusters(incident_jobs.incident_clusters(spark, tables)) == plain_clusters(points, 200, 5)


@pytest.mark.parametrize("block", [4, 2000])
@pytest.mark.parametrize("lat, lng", [(-12.05, -77.03), (0.0, 180.0), (89.999, 10.0)])
def test_clusters_of_made_up_points(spark, monkeypatch, block, lat, lng):
    monkeypatch.setattr(clusters, "BLOCK", block)
    rng = random.Random(3)
    wide = 1 / math.cos(math.radians(lat))
    points = {}
    for i in range(500):
        turn, part = rng.random() * 2 * math.pi, i % 3
        away = [0.004 + rng.random() * 0.0004, rng.random() * 0.0015, rng.random() * 0.012][part]  # a ring, a crowd in it, strays
        there = lng + away * math.sin(turn) * wide
        points[rng.randrange(10**9)] = (min(lat + away * math.cos(turn), 90.0), (there + 180) % 360 - 180)
    same = next(iter(points.values()))
    points.update({-i: same for i in range(1, 8)})
    rows = [(i, *p) for i, p in points.items()]
    df = spark.createDataFrame(rows + rows[:50], "news_id long, lat double, lng double")
    assert found_clusters(clusters.clusters(df)) == plain_clusters(points, 200, 5)


def test_no_incidents_give_no_clusters(spark):
    assert clusters.clusters(spark.createDataFrame([], "news_id long, lat double, lng double")).collect() == []


def test_address_estimates_for_any_range(spark, scratch):
    rng = random.Random(5)
    day = lambda n: date(2024, 1, 1) + timedelta(days=n)
    rows = [(day(rng.randrange(60)), f"calle {rng.randrange(9000)}") for _ in range(30_000)] + [(None, "calle")]
    rows += [(day(200), "calle 1"), (day(200), "calle 2")]
    table = f"{scratch}/summaries"
    make = lambda part: spark.createDataFrame(part, "fecha date, direccion_completa string")
    active.summarize(spark, table, make(rows[:20_000]))
    active.summarize(spark, table, make(rows[15_000:]))  # a part of them again

    def exact(first, last):
        return len({a for d, a in rows if d and first <= d <= last})

    close = lambda got, want: abs(got - want) <= max(1, want * 0.05)
    found = {r.fecha: r.n_est for r in active.active_addresses(spark, table).collect()}
    assert set(found) == {d for d, _ in rows if d}
    assert all(close(n, exact(d - timedelta(days=29), d)) for d, n in found.items())
    assert close(active.between(spark, table, day(3), day(50)), exact(day(3), day(50)))
    assert active.between(spark, table, day(300), day(301)) == 0


def test_active_addresses_of_stored_incidents(spark, sf001):
    dates = {r.news_id: r.fecha for r in incident_jobs.clean_incidents(spark, sf001).collect()}
    rows = [(dates[r.news_id], r.direccion_completa) for r in incident_jobs.geocode_incidents(spark, sf001).collect()]
    found = {r.fecha: r.n_est for r in incident_jobs.active_addresses_30d(spark, sf001).collect()}
    assert set(found) == {d for d, _ in rows if d}
    for d in sorted(found)[::20]:
        want = len({a for e, a in rows if e and timedelta(0) <= d - e < timedelta(days=30)})
        assert abs(found[d] - want) <= max(1, want * 0.05)
