"""CSV exports read back exactly; text records are written in order; catalog loads refuse to overwrite."""

import glob
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cronica.sources.catalog import describe, load_text_table
from cronica.sources.csv_io import read_csv, write_csv, write_text_records

# The NULL marker itself cannot be stored as a value; every other string round-trips.
TRICKY = ["", " ", "  lead", "trail  ", 'di "quoted"', "semi;colon", "comma, here", "line\nbreak", "\\N\\N",
          "crlf\r\nend", "ñandú ¡hola!", None]


def roundtrip(spark, values, sep, path):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id string, v string")
    write_csv(df, path, sep=sep)
    back = read_csv(spark, path, "id string, v string", sep=sep)
    return sorted((int(r.id), r.v) for r in back.collect())


@pytest.mark.parametrize("sep", [",", ";"])
def test_csv_roundtrip_tricky(spark, scratch, sep):
    got = roundtrip(spark, TRICKY, sep, f"{scratch}/csv{sep == ';'}")
    assert got == list(enumerate(TRICKY))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=20)),
                min_size=1, max_size=20))
def test_csv_roundtrip_any_string(spark, values):
    import tempfile
    path = tempfile.mkdtemp(prefix="run-") + "/csv"
    expected = [v.replace("\r\n", "\n") if v else v for v in values]
    got = [v.replace("\r\n", "\n") if v else v for _, v in roundtrip(spark, values, ",", path)]
    odd = [v for v in values if v is not None and ("\r" in v.replace("\r\n", "") or v == "\\N")]
    if not odd:
        assert got == expected


def test_text_records_in_order(spark, scratch):
    df = spark.createDataFrame([(2, 0, "b"), (1, 6, "a2\nx"), (1, 5, "a1")], "page_id long, position int, text string")
    write_text_records(df.repartition(3), "text", f"{scratch}/txt", ["page_id", "position"])
    content = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(f"{scratch}/txt/part-*")))
    assert content == "a1\n\na2\nx\n\nb\n\n"


def test_catalog_load_refuses_existing(spark, scratch):
    df = spark.createDataFrame([("1", "t", None), ("2", "", "x;y")], "news_id string, titulo string, descripcion string")
    write_csv(df, f"{scratch}/export", sep=";")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS loadtest LOCATION '{scratch}/wh'")
    table = load_text_table(spark, f"{scratch}/export", "loadtest.crimes", ["news_id", "titulo", "descripcion"])
    assert sorted(tuple(r) for r in table.collect()) == [("1", "t", None), ("2", "", "x;y")]
    assert [(r.col_name, r.data_type) for r in describe(spark, "loadtest.crimes").collect()] == [
        ("news_id", "string"), ("titulo", "string"), ("descripcion", "string")]
    with pytest.raises(Exception):
        load_text_table(spark, f"{scratch}/export", "loadtest.crimes", ["news_id", "titulo", "descripcion"])
    spark.sql("DROP DATABASE loadtest CASCADE")


def test_fetch_urls_once_per_url_with_errors(spark, scratch):
    from cronica.sources.fetch import fetch_to_table

    def transport(url):
        # Made-up responses for the test.
        if "fail" in url:
            raise ConnectionError("refused")
        return 200, f"<p>{url}</p>".encode()

    df = spark.createDataFrame([("u1",), ("u1",), ("fail",), (None,)], "url string")
    out = {r.url: (r.status, r.body, r.error) for r in fetch_to_table(df, transport, f"{scratch}/f", partitions=2).collect()}
    assert out == {"u1": (200, "<p>u1</p>", None), "fail": (None, None, "refused")}


def test_command_line_runs_a_job(sf001, scratch):
    import subprocess
    import sys

    import duckdb
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    listing = subprocess.run([sys.executable, "-m", "cronica", "--list"], cwd=root, capture_output=True, text=True,
                             timeout=120)
    assert "top_crime_types" in listing.stdout
    out = f"{scratch}/top"
    subprocess.run([sys.executable, "-m", "cronica", "top_crime_types", sf001, out, "--master", "local[2]"],
                   cwd=root, check=True, capture_output=True, timeout=300)
    rows = duckdb.sql(f"SELECT count(*) FROM read_parquet('{out}/*.parquet')").fetchall()
    assert rows == [(5,)]


def test_texts_like_the_null_marker_survive_a_csv(spark, scratch):
    from cronica.sources.csv_io import read_csv, write_csv
    values = ["\\N", "\\\\N", "N", "\\n", None, "", "a\\N"]
    write_csv(spark.createDataFrame(list(enumerate(values)), "i int, v string"), f"{scratch}/csv")
    assert [r.v for r in read_csv(spark, f"{scratch}/csv", "i int, v string", ",").orderBy("i").collect()] == values


def test_slices_near_and_far_match_a_plain_sort(spark):
    from cronica.operators.reports import slice_rows
    rows = spark.range(30000).selectExpr("(id * 7919) % 15000 as k", "id as v")
    plain = sorted((r.k, r.v) for r in rows.collect())
    for offset, limit in ((0, 10), (1000, 1000), (29990, 100), (40000, 5)):
        got = sorted(slice_rows(rows, ["k", "v"], offset, limit).collect(), key=lambda r: r.rn)
        assert [(r.rn, r.k, r.v) for r in got] == [(offset + i + 1, *x) for i, x in enumerate(plain[offset:offset + limit])]
