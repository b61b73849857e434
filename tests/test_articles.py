"""Article extraction, current-article merges, title changes and listing records."""

import gc
import json
import os
from datetime import datetime

from pyspark.sql import functions as F

from cronica.operators import articles as art
from cronica.plans.article_jobs import current_articles, merge_articles

# Made-up article pages in the layout of the news site.
PAGE = ('<div class="f just-center"><h1 itemprop="name" class="sht__title">Sujetos <b>roban</b> una bodega</h1>'
        '<div class="s-aut__time"><time datetime="2023-06-15T10:30:00-05:00">hoy</time></div></div>'
        '<div class="story-contents w-full"><p itemprop="description">Fue en Bre&ntilde;a.<p>Publicidad'
        '<p itemprop="description">Huyeron.</div><script>var x="</p>";</script>')


def test_article_as_shown():
    assert art.extract_article(PAGE) == ("Sujetos roban una bodega", "Fue en Breña.Huyeron.",
                                         "2023-06-15T10:30:00-05:00")


def test_parsed_pages_leave_no_work_for_the_garbage_collector():
    art.extract_article(PAGE)
    gc.collect()
    gc.disable()
    try:
        for _ in range(20):
            art.extract_article(PAGE)
        assert gc.collect() == 0
    finally:
        gc.enable()


def test_pages_are_parsed_once_and_in_small_batches(spark):
    pages = spark.createDataFrame([(i, "u", 200, PAGE) for i in range(3)], "page_id long, url string, status int, html string")
    found = art.extract_articles(pages).where(F.contains("titulo", F.lit("roban")) & F.contains("descripcion", F.lit("Fue")))
    plan = found._jdf.queryExecution().executedPlan().toString()
    # Plain Python functions get a hundred rows at a time; Arrow ones get ten thousand.
    assert plan.count("BatchEvalPython") == 1 and "InPandas" not in plan and "Arrow" not in plan
    assert found.count() == 3


def test_missing_and_odd_containers():
    no_head = PAGE.replace('class="f just-center"', 'class="other"')
    assert art.extract_article(no_head) == ("none", "Fue en Breña.Huyeron.", None)
    empty_first = '<div class="f just-center"></div>' + PAGE
    assert art.extract_article(empty_first) == ("none", "Fue en Breña.Huyeron.", None)
    reordered = PAGE.replace('class="f just-center"', 'class="just-center f"')
    assert art.extract_article(reordered)[0] == "none"
    empty_h1 = PAGE.replace("Sujetos <b>roban</b> una bodega", "")
    assert art.extract_article(empty_h1)[0] == ""
    no_itemprop = PAGE.replace(' itemprop="description"', "")
    assert art.extract_article(no_itemprop)[1] == "none"
    no_datetime = PAGE.replace(' datetime="2023-06-15T10:30:00-05:00"', "")
    assert art.extract_article(no_datetime)[2] is None
    assert art.extract_article("") == ("none", "none", None)


def test_title_keeps_spaces_and_entities():
    page = PAGE.replace("Sujetos <b>roban</b> una bodega", "  Robo &amp; fuga <i>en</i> Lomas ")
    assert art.extract_article(page)[0] == "  Robo & fuga en Lomas "


def fetch_rows(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp, status int, html string")


def page(title):
    return PAGE.replace("Sujetos <b>roban</b> una bodega", title)


def test_extract_skips_failed_fetches(spark):
    t = datetime(2024, 1, 1)
    df = fetch_rows(spark, [(1, "u1", t, 200, page("A")), (2, "u1", t, 404, page("B")), (3, "u2", t, None, None),
                            (4, "u3", t, 200, None)])
    out = art.extract_articles(df).collect()
    assert [(r.page_id, r.titulo) for r in out] == [(1, "A")]


def test_merge_latest_wins_in_any_order_and_twice(spark, scratch):
    t1, t2, t3 = datetime(2024, 1, 1), datetime(2024, 2, 1), datetime(2024, 3, 1)
    batches = [
        fetch_rows(spark, [(1, "u1", t1, 200, page("old")), (2, "u2", t1, 200, page("x"))]),
        fetch_rows(spark, [(3, "u1", t3, 200, page("new")), (4, "u1", t3, 500, page("bad"))]),
        fetch_rows(spark, [(5, "u1", t2, 200, page("middle")), (6, "u2", t1, 200, page("tie"))]),
    ]
    results = []
    for order in ([0, 1, 2], [2, 1, 0], [1, 0, 2, 1]):
        table = f"{scratch}/t{len(results)}"
        for i in order:
            merge_articles(spark, table, batches[i])
        results.append(sorted((r.url, r.page_id, r.titulo) for r in current_articles(spark, table).collect()))
    assert results[0] == [("u1", 3, "new"), ("u2", 6, "tie")]
    assert results[0] == results[1] == results[2]


def test_merging_one_url_writes_one_bucket(spark, scratch):
    from cronica.sources.committed import markers
    t1, t2 = datetime(2024, 1, 1), datetime(2024, 2, 1)
    first = fetch_rows(spark, [(i, f"u{i}", t1, 200, page(f"t{i}")) for i in range(300)])
    assert merge_articles(spark, scratch, first) == 0
    assert merge_articles(spark, scratch, first) == 0  # nothing is newer, so nothing is written
    assert merge_articles(spark, scratch, fetch_rows(spark, [(900, "u7", t2, 200, page("new")), (901, "u8", t2, 404, None)])) == 1
    before, after = (json.loads(x) for x in markers(spark, scratch).values())
    changed = [k for k in after if after[k] != before.get(k)]
    assert len(changed) == 1 and len(after) > 50
    assert os.listdir(f"{scratch}/data/{after[changed[0]]}").count(f"bucket={changed[0]}") == 1
    assert len([x for x in os.listdir(f"{scratch}/data/{after[changed[0]]}") if x.startswith("bucket=")]) == 1
    rows = {r.url: r.titulo for r in current_articles(spark, scratch).collect()}
    assert rows == {f"u{i}": "new" if i == 7 else f"t{i}" for i in range(300)}


def test_merge_starts_again_when_another_comes_first(spark, scratch, monkeypatch):
    from cronica.sources import bucketed
    t, publish, calls = datetime(2024, 1, 1), bucketed.publish, []

    def slow(*args):
        calls.append(args[2])
        if len(calls) == 1:  # another writer commits just before this one
            merge_articles(spark, scratch, fetch_rows(spark, [(2, "u2", t, 200, page("other"))]))
        publish(*args)

    monkeypatch.setattr(bucketed, "publish", slow)
    assert merge_articles(spark, scratch, fetch_rows(spark, [(1, "u1", t, 200, page("own"))])) == 1
    assert sorted(r.url for r in current_articles(spark, scratch).collect()) == ["u1", "u2"]


def test_title_changes(spark):
    t = [datetime(2024, 1, d) for d in range(1, 5)]
    df = spark.createDataFrame([("u", 1, t[0], "A"), ("u", 2, t[1], "A"), ("u", 3, t[2], "B"), ("u", 4, t[2], "C"),
                                ("v", 5, t[0], "X")], "url string, page_id long, fetched_at timestamp, titulo string")
    out = sorted(tuple(r) for r in art.title_changes(df).collect())
    assert out == [("u", 3, "A", "B"), ("u", 4, "B", "C")]


def listing_page(n_cards):
    cards = "".join(f'<div class="card"><span>0{i % 9}/10/2020</span>\n<a><h3>¡Robo {i}!</h3></a></div>'
                    for i in range(1, n_cards + 1))
    blocks = "".join(f"<div>b{i}</div>" for i in range(8))
    return (f"<html><body>{blocks}<div><section>top</section><section><div>{cards}</div></section></div>"
            "</body></html>")


def story_page():
    blocks = "".join(f"<div>b{i}</div>" for i in range(8))
    return (f"<html><body>{blocks}<div><section><article><div><section><div><div>01/01/2020</div>"
            "<div><p>¡Hola, mundo!</p>\n<p>S/ 1,500_x &amp; más</p></div></div></section></div></article>"
            "</section></div></body></html>")


def test_listing_positions():
    rows = art.listing_texts(listing_page(31), "listing")
    assert [p for p, _ in rows] == list(range(5, 31))
    assert rows[0][1] == "05/10/2020\n¡Robo 5!"
    short = art.listing_texts(listing_page(10), "listing")
    assert [t for p, t in short if p > 10] == [""] * 20


def test_listing_records_strip(spark):
    df = spark.createDataFrame([(1, "listing", listing_page(6)), (2, "story", story_page())],
                               "page_id long, kind string, html string")
    out = {(r.page_id, r.position): r.text for r in art.listing_records(df).collect()}
    assert out[(1, 5)] == "05102020\nRobo 5"
    assert out[(1, 7)] == ""
    assert out[(2, 0)] == "Hola mundoS 1500_x  más"


def test_title_changes_with_one_hot_url_over_many_chunks(spark):
    from cronica.operators.sequence import with_previous
    rows = [("hot", i, datetime(2024, 1, 1 + i % 28, i % 24), f"T{i // 3}") for i in range(300)]
    rows += [("cold", 1000 + i, datetime(2024, 1, 1), "same") for i in range(3)]
    df = spark.createDataFrame(rows, "url string, page_id long, fetched_at timestamp, titulo string")
    got = sorted(tuple(r) for r in art.title_changes(df.repartition(5)).collect())
    ordered = sorted(rows, key=lambda r: (r[0], r[2], r[1]))
    want = sorted((b[0], b[1], a[3], b[3]) for a, b in zip(ordered, ordered[1:]) if a[0] == b[0] and a[3] != b[3])
    assert got == want
    paired = with_previous(df, "url", ["fetched_at", "page_id"], ["titulo"], partitions=7)
    assert paired.count() == len(rows)
    assert paired.where("NOT has_previous").count() == 2


def test_an_unclosed_paragraph_before_the_body_does_not_swallow_it(spark):
    from cronica.operators.articles import extract_articles
    # Made-up page with a paragraph left open ahead of the body container.
    html = '<p>Menu<div class="story-contents w-full"><p itemprop="description">Uno<p itemprop="description">Dos</div>'
    page = spark.createDataFrame([(1, "u", 200, html)], "page_id long, url string, status int, html string")
    assert "Uno" in extract_articles(page).first()["descripcion"] and "Dos" in extract_articles(page).first()["descripcion"]


def test_card_fields(spark):
    # Made-up cards in the layout of the second site.
    cards = ["<p>05/03/2023</p>\n Robo en <b>Lima</b>: &iexcl;dos heridos! ", "5/3/2023 \nMuere", "31/02/2023\nFecha imposible", "2023-03-05\nOtra", "sin fecha", "", "\n01/02/2023\nX"]
    html = ("<html><body>" + "<div></div>" * 8 + "<div><section></section><section><div>" + "".join(f"<div>{c}</div>" for c in cards)
            + "</div></section></div></body></html>")
    pages = spark.createDataFrame([(1, "listing", html), (2, "story", html), (3, "listing", "<p>none</p>"), (4, "listing", None)],
                                  "page_id long, kind string, html string")
    rows = {r.position: (str(r.fecha), r.titular) for r in art.card_fields(pages).collect() if r.page_id == 1}
    assert art.card_fields(pages).count() == len(cards)
    assert rows == {1: ("2023-03-05", "Robo en Lima dos heridos"), 2: ("2023-03-05", "Muere"), 3: ("None", "31022023\nFecha imposible"),
                    4: ("None", "20230305\nOtra"), 5: ("None", "sin fecha"), 6: ("None", ""), 7: ("2023-02-01", "X")}


def test_combined_crime_news(spark, sf001, odd):
    from cronica.functions.dates import parse_publication_date
    from cronica.plans import article_jobs
    for tables in (sf001, odd):
        read = lambda name: spark.read.parquet(f"{tables}/{name}.parquet").collect()
        triggers = {w for r in read("crime_lexicon") for w in (r.form, r.lemma) if len(w.split()) == 1 and w == w.strip()}
        names = sorted(r.name for r in read("places"))
        named = lambda text: [n for n in names if n.lower() in (text or "").lower()]
        crime = lambda title: title is not None and not triggers.isdisjoint(title.split())
        articles = article_jobs.upsert_articles(spark, tables)
        dated = articles.withColumn("fecha", parse_publication_date(articles.fecha_publicacion)).collect()
        want = [("diario", r.url, r.fecha, r.titulo, named(r.descripcion)) for r in dated if crime(r.titulo)]
        cards = {(r.fecha, r.titular) for r in article_jobs.listing_card_fields(spark, tables).collect()}
        want += [("tv", None, day, title, named(title)) for day, title in cards if crime(title)]
        got = [tuple(r) for r in article_jobs.combine_crime_news(spark, tables).collect()]
        assert sorted(got, key=str) == sorted(want, key=str) and {r[0] for r in got} == {"diario", "tv"}
