"""Whole results of jobs that SQL cannot state, against plain Python over the same tables."""

from collections import Counter

from cronica.plans import article_jobs, model_jobs
from cronica.streaming import jobs as streams


def murmur3(data, seed=42):
    """The 32-bit x86 MurmurHash3 as a signed integer."""
    mask, h = 2**32 - 1, seed
    turn = lambda x, r: (x << r | x >> (32 - r)) & mask
    mixed = lambda k: turn(k * 0xCC9E2D51 & mask, 15) * 0x1B873593 & mask
    whole = len(data) // 4 * 4
    for i in range(0, whole, 4):
        h = (turn(h ^ mixed(int.from_bytes(data[i:i + 4], "little")), 13) * 5 + 0xE6546B64) & mask
    h ^= mixed(int.from_bytes(data[whole:], "little")) if data[whole:] else 0
    h ^= len(data)
    h = (h ^ h >> 16) * 0x85EBCA6B & mask
    h = (h ^ h >> 13) * 0xC2B2AE35 & mask
    h ^= h >> 16
    return h - 2**32 if h >= 2**31 else h


def test_vector_components_hold_every_bucket_of_every_row(spark, odd):
    want = Counter()
    for r in model_jobs.remove_stop_words(spark, odd).collect():
        buckets = Counter(murmur3(t.encode()) % 100 for t in r.filtered or [])
        want.update((r.news_id, 100, i, float(buckets[i])) for i in range(100))
    got = Counter(map(tuple, model_jobs.vector_components(spark, odd).collect()))
    assert got == want and max(want.values()) > 1  # some rows are repeated


def test_tagged_crime_articles_match_the_rules(spark, odd, sf001):
    for tables in (odd, sf001):
        read = lambda name: spark.read.parquet(f"{tables}/{name}.parquet").collect()
        triggers = {w for r in read("crime_lexicon") for w in (r.form, r.lemma) if len(w.split()) == 1}
        names = sorted(r.name for r in read("places"))
        want = sorted((r.page_id, r.titulo, r.descripcion, r.fecha_publicacion, ",".join(n for n in names if n.lower() in r.descripcion.lower()))
                      for r in article_jobs.extract_articles(spark, tables).collect() if not triggers.isdisjoint(r.titulo.split()))
        for job in (article_jobs.tag_crime_articles, streams.stream_crime_articles):
            assert sorted(map(tuple, job(spark, tables).collect()), key=lambda r: r[0]) == want
        assert want
