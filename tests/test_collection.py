"""Polite fetching with a transport that records every request, and exports compared with their source."""

import glob
import os
import time
from collections import Counter

import pytest

from cronica.operators.articles import compared_export
from cronica.plans import article_jobs
from cronica.sources.fetch import collect_politely


def recording(folder):
    """A made-up transport: notes when each request runs; pages named 'late' answer the second time, 'never' not at all."""
    def transport(request):
        began = time.time()
        time.sleep(0.05)
        host, page = request["url"].split("/")[2:4]
        with open(f"{folder}/{os.getpid()}-{time.time_ns()}", "w") as f:
            f.write(f"{host.lower()} {page} {began} {time.time()}")
        if page.startswith("never"):
            raise TimeoutError("timed out")
        if page.startswith("late") and request["n_intentos"] < 2:
            return 503, b"busy"
        return 200, f"page {page}".encode()
    return transport


def requests_in(folder):
    found = [open(f).read().split() for f in glob.glob(f"{folder}/*")]
    return [(host, page, float(a), float(b)) for host, page, a, b in found]


@pytest.mark.parametrize("per_host", [1, 3])
def test_requests_to_one_host_stay_within_the_limit(spark, scratch, tmp_path, per_host):
    pages = [f"{kind}{i}" for kind, n in [("good", 30), ("late", 6), ("never", 3)] for i in range(n)]
    urls = [f"https://{host}/{p}" for host in ("one.example", "two.example:8080") for p in pages] + ["https://ONE.example/good-x"]
    df = spark.createDataFrame([(u,) for u in urls + urls[:5] + [None]], "url string")
    log = tmp_path / "log"
    log.mkdir()
    found = {r.url: r for r in collect_politely(df, recording(str(log)), f"{scratch}/answers", per_host, parts=2).collect()}
    assert set(found) == set(urls)
    tries = {"good": (1, 200, None), "late": (2, 200, None), "never": (3, None, "timed out")}
    for url, r in found.items():
        assert (r.n_intentos, r.status, r.error) == tries[url.split("/")[3].rstrip("0123456789-x")]
    made = requests_in(log)
    assert len(made) == sum(r.n_intentos for r in found.values())
    most = Counter()
    for name in {m[0].split(":")[0] for m in made}:
        own = [m for m in made if m[0].split(":")[0] == name]
        most[name] = max(sum(a <= m[2] < b for _, _, a, b in own) for m in own)
    assert 0 < max(most.values()) <= per_host
    # A second run with the same answers has nothing left to ask.
    again = collect_politely(df, recording(str(log)), f"{scratch}/answers", per_host, parts=2).collect()
    assert {r.url: r for r in again} == found and len(requests_in(log)) == len(made)


def test_a_transport_gets_plain_values(spark, scratch):
    def transport(request):
        return 200, repr(sorted(request.items()))

    df = spark.createDataFrame([("http://one.example/a", ["x", "y"], None), ("http://one.example/b", None, 7)],
                               "url string, tags array<string>, wait int")
    found = {r.url[-1]: r.html for r in collect_politely(df, transport, f"{scratch}/answers").collect()}
    assert found == {
        "a": "[('n_intentos', 1), ('tags', ['x', 'y']), ('url', 'http://one.example/a'), ('wait', None)]",
        "b": "[('n_intentos', 1), ('tags', None), ('url', 'http://one.example/b'), ('wait', 7)]"}


def test_export_of_crime_articles_reads_back_the_same(spark, data_root):
    for scale in ("sf0.01", "odd"):
        tables = os.path.join(data_root, scale)
        rows = article_jobs.export_crime_articles_csv(spark, tables).collect()
        assert all(r.igual for r in rows)
        assert sorted(repr(tuple(r)[:-1]) for r in rows) == sorted(
            repr(tuple(r)) for r in article_jobs.tag_crime_articles(spark, tables).collect())


def test_changed_exports_are_noticed(spark):
    make = lambda rows: spark.createDataFrame(rows, "page_id long, a string, b string")
    own = make([(1, "x", None), (2, "x", ""), (3, "x", "y"), (4, "x", "y"), (5, None, None)])
    read = make([(1, "x", None), (2, "x", None), (3, "x", "y"), (3, "x", "y"), (5, None, None), (6, "z", "z")])
    found = {r.page_id: tuple(r)[1:] for r in compared_export(own, read).collect()}
    assert found == {1: ("x", None, True), 2: ("x", None, False), 3: ("x", "y", False), 4: (None, None, False),
                     5: (None, None, True), 6: ("z", "z", False)}
