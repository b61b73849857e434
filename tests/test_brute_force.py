"""Jobs without a SQL statement, checked against plain-Python versions over the stored tables."""

import json
import math
import os
import re
from collections import Counter, defaultdict

import duckdb
import pytest

from cronica.plans import feed_jobs, incident_jobs, model_jobs

SCALES = ["sf0.01", "odd"]


def rows(tables, sql):
    con = duckdb.connect()
    for name in ["incidents", "feed_pages", "crime_lexicon", "places", "stop_words"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    return con.sql(sql).fetchall()


def fold(text):
    return text.lower().translate(str.maketrans("áéíóúü", "aeiouu"))


def feed_items(tables):
    out = []
    for fetch_id, offset, body in rows(tables, "SELECT fetch_id, feed_offset, body FROM feed_pages"):
        try:
            page = json.loads(body)
        except ValueError:
            continue
        if not isinstance(page, dict) or not isinstance(page.get("content_elements"), list):
            continue
        for pos, item in enumerate(page["content_elements"]):
            item = item if isinstance(item, dict) else {}
            site = ((item.get("websites") or {}).get("diario") or {})
            out.append((fetch_id, offset, pos, item.get("_id"), site.get("website_url"),
                        (item.get("headlines") or {}).get("basic")))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_feed_items(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    got = Counter(tuple(r) for r in feed_jobs.ingest_feed_items(spark, tables).collect())
    assert got == Counter(feed_items(tables))


@pytest.mark.parametrize("scale", SCALES)
def test_article_urls_and_repeats(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    items = feed_items(tables)
    urls = defaultdict(list)
    for _, _, _, sid, path, _ in items:
        if path is not None:
            urls[feed_jobs.BASE_URL + path].append(sid)
    want = {u: (min((s for s in ids if s is not None), default=None), len(ids)) for u, ids in urls.items()}
    got = {r.url: (r.story_id, r.n_items) for r in feed_jobs.collect_article_urls(spark, tables).collect()}
    assert got == want
    pages = defaultdict(set)
    offsets = defaultdict(set)
    for fetch_id, offset, _, sid, _, _ in items:
        if sid is not None:
            pages[sid].add(fetch_id)
            offsets[sid].add(offset)
    want = {s: (len(p), sorted(offsets[s])) for s, p in pages.items() if len(p) >= 2}
    got = {r.story_id: (r.n_pages, r.offsets) for r in feed_jobs.feed_story_repeats(spark, tables).collect()}
    assert got == want
    assert feed_jobs.union_feed_batches(spark, tables).count() == len(items)


def scan_places(text, names):
    folded_names = sorted({fold(n): n for n in names}.items(), key=lambda kv: -len(kv[0]))
    body, found, i = fold(text or ""), set(), 0
    while i < len(body):
        if i > 0 and body[i - 1].isalnum():
            i += 1
            continue
        for key, name in folded_names:
            end = i + len(key)
            if body.startswith(key, i) and (end == len(body) or not body[end].isalnum()):
                found.add(name)
                i = end
                break
        else:
            i += 1
    return sorted(found)


@pytest.mark.parametrize("scale", SCALES)
def test_token_tags(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    names = [r[0] for r in rows(tables, "SELECT name FROM places")]
    want = Counter((nid, tuple(scan_places(d, names))) for nid, d in rows(tables, "SELECT news_id, descripcion FROM incidents"))
    got = Counter((r.news_id, tuple(r.ubicacion)) for r in incident_jobs.tag_districts_token(spark, tables).collect())
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_normalized_filter(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    triggers = set()
    for form, lemma in rows(tables, "SELECT form, lemma FROM crime_lexicon"):
        for w in (fold(form), fold(lemma)):
            if re.fullmatch(r"[^\W_]+", w):
                triggers.add(w)
    want = Counter((nid, t) for nid, t in rows(tables, "SELECT news_id, titulo FROM incidents")
                   if t is not None and set(re.findall(r"[^\W_]+", fold(t))) & triggers)
    got = Counter(tuple(r) for r in incident_jobs.filter_crime_titles_normalized(spark, tables).collect())
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_approximations_within_bounds(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    lengths = defaultdict(list)
    for tipo, desc in rows(tables, "SELECT tipo_delito, descripcion FROM incidents"):
        lengths[tipo].append(len(desc))
    for r in incident_jobs.approx_body_length_quantiles(spark, tables).collect():
        values = sorted(lengths[r.tipo_delito])
        n = len(values)
        for p, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)):
            lo = sum(v < got for v in values)
            hi = sum(v <= got for v in values)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
    exact = defaultdict(set)
    for street, district in rows(tables, "SELECT direccion, distrito FROM incidents"):
        if street is not None and district is not None:
            exact[district].add(f"{street}, {district},Perú")
    got = {r.distrito: r.n_est for r in incident_jobs.approx_distinct_addresses(spark, tables).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - len(a)) <= 0.06 * len(a) + 1 for d, a in exact.items())


def test_word_embedding_laws(spark, sf001):
    out = model_jobs.assemble_features(spark, sf001).collect()
    assert all(len(r.features) == 55 for r in out)
    vectors = model_jobs.word_embeddings(spark, sf001).collect()
    assert all(len(r.vec_descripcion) == 50 and len(r.vec_titulo) == 5 for r in vectors)


@pytest.mark.parametrize("job", ["train_logistic_classifier", "train_forest_classifier"])
def test_training_laws(spark, sf001, job):
    r = getattr(model_jobs, job)(spark, sf001).first()
    assert abs(r.weighted_recall - r.accuracy) < 1e-9
    assert all(0 <= v <= 1 for v in (r.accuracy, r.weighted_precision, r.weighted_recall, r.weighted_f1))
    assert r.accuracy > r.majority_accuracy
    assert r.n_train > 0 and r.n_test > 0


def test_tfidf_and_scaling_follow_their_formulas(spark, sf001):
    counts = [(r.news_id, r.bucket, r.cnt) for r in model_jobs.hashed_term_counts(spark, sf001).collect()]
    docs = rows(sf001, "SELECT count(*) FROM incidents")[0][0]
    df = Counter(b for _, b, _ in counts)
    weights = Counter((r.news_id, r.bucket, round(r.weight, 9)) for r in model_jobs.tfidf_weights(spark, sf001).collect())
    want = Counter((n, b, round(c * math.log((docs + 1) / (df[b] + 1)), 9)) for n, b, c in counts)
    assert weights == want
    sums, squares = defaultdict(float), defaultdict(float)
    for _, b, c in counts:
        sums[b] += c
        squares[b] += c * c
    std = {b: math.sqrt((squares[b] - sums[b] ** 2 / docs) / (docs - 1)) for b in sums}
    scaled = Counter((r.news_id, r.idx, round(r.scaled, 6)) for r in model_jobs.scale_features(spark, sf001).collect())
    want = Counter((n, b, round(c / std[b] if std[b] else 0.0, 6)) for n, b, c in counts)
    assert scaled == want


def _strip_python(text, story):
    """Python's Unicode \\w keeps letters, digits and '_'; \\s keeps white space."""
    kept = re.sub(r"[^\w\s]", "", text)
    return kept.replace("\n", "") if story else kept


@pytest.mark.parametrize("scale", SCALES)
def test_listing_records_against_regex_reading(spark, data_root, scale):
    import html as htmllib
    from cronica.plans import article_jobs
    tables = os.path.join(data_root, scale)
    con = duckdb.connect()
    pages = con.sql(f"SELECT page_id, kind, html FROM read_parquet('{tables}/listing_pages.parquet')").fetchall()
    want = {}
    for page_id, kind, markup in pages:
        plain = lambda s: htmllib.unescape(re.sub(r"<[^>]+>", "", s))
        if kind == "listing":
            grid = re.search(r'<section class="grid"><div>(.*)</div></section>', markup, re.S)
            cards = re.findall(r'<div class="card">(.*?)</div>', grid.group(1), re.S) if grid else []
            for pos in range(5, 31):
                text = plain(cards[pos - 1]) if len(cards) >= pos else ""
                want[(page_id, pos)] = _strip_python(text, False)
        else:
            block = re.search(r'<div class="txt">(.*?)</div>', markup, re.S)
            want[(page_id, 0)] = _strip_python(plain(block.group(1)) if block else "", True)
    got = {(r.page_id, r.position): r.text for r in article_jobs.scrape_listing_records(spark, tables).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_article_titles_and_dates_against_regex_reading(spark, data_root, scale):
    import html as htmllib
    from cronica.plans import article_jobs
    tables = os.path.join(data_root, scale)
    con = duckdb.connect()
    pages = con.sql(f"SELECT page_id, html FROM read_parquet('{tables}/web_pages.parquet') "
                    "WHERE status = 200 AND html IS NOT NULL").fetchall()
    want = {}
    for page_id, markup in pages:
        head = re.search(r'<div class="f just-center">(.*?)</div>\s*(?:<div class="(?:story|f |just)|$)',
                         markup, re.S)
        title, date = "none", None
        if head:
            h1 = re.search(r'<h1 (?=[^>]*itemprop="name")(?=[^>]*class="[^"]*\bsht__title\b)[^>]*>(.*?)</h1>',
                           head.group(1), re.S)
            if h1:
                title = htmllib.unescape(re.sub(r"<[^>]+>", "", h1.group(1)))
            clock = re.search(r'<div class="[^"]*\bs-aut__time\b[^"]*">(.*?)</div>', head.group(1), re.S)
            if clock:
                stamp = re.search(r'<time [^>]*datetime="([^"]*)"', clock.group(1))
                date = htmllib.unescape(stamp.group(1)) if stamp else None
        want[page_id] = (title, date)
    got = {r.page_id: (r.titulo, r.fecha_publicacion) for r in article_jobs.extract_articles(spark, tables).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_article_bodies_against_regex_reading(spark, data_root, scale):
    import html as htmllib
    from cronica.plans import article_jobs
    tables = os.path.join(data_root, scale)
    con = duckdb.connect()
    pages = con.sql(f"SELECT page_id, html FROM read_parquet('{tables}/web_pages.parquet') "
                    "WHERE status = 200 AND html IS NOT NULL").fetchall()
    want = {}
    for page_id, markup in pages:
        box = re.search(r'<div class="story-contents w-full">(.*?)</div>', markup, re.S)
        parts = []
        if box:
            for m in re.finditer(r"<p( [^>]*)?>(.*?)(?=<p[ >]|</p>|$)", box.group(1), re.S):
                if 'itemprop="description"' in (m.group(1) or ""):
                    parts.append(htmllib.unescape(re.sub(r"<[^>]+>", "", m.group(2))))
        want[page_id] = "".join(parts) if parts else "none"
    got = {r.page_id: r.descripcion for r in article_jobs.extract_articles(spark, tables).collect()}
    bad = [p for p in want if got[p] != want[p]]
    assert not bad, (bad[:3], [(got[p][:120], want[p][:120]) for p in bad[:2]])
