"""Distances between sources against sums over every term, in plain Python."""

import collections
import re

import pytest

from cronica.llm import divergence, jobs

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "text string, lang string, source string, value string, term string"


def plain(docs):
    counts, having = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for text, lang, source in docs:
        terms = TERM.findall((text or "").translate(SMALL))
        counts[lang or "", source or ""].update(terms)
        having[lang or ""].update(set(terms))
    rows = []
    for lang in {g[0] for g in counts}:
        kept = [t for t, n in having[lang].items() if n >= 10]
        own = {s: [counts[lang, s][t] for t in kept] for (x, s) in list(counts) if x == lang}
        share = lambda c: [1 + 1_000_000_000 * (n + 2) // (sum(c) + 2 * len(kept)) for n in c]
        p, q = {s: share(c) for s, c in own.items()}, share([sum(c) for c in zip(*own.values())])
        gap = lambda a, b: (a - b)**2 // (a + b)
        for s in own:
            pairs = [(-sum(map(gap, p[s], p[o])), o.encode()) for o in own if o != s]
            terms = [(-gap(a, b), t.encode()) for t, n, a, b in zip(kept, own[s], p[s], q) if n and a > b]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                rows += [(lang, s, part, name.decode(), -v, i + 1) for i, (v, name) in enumerate(items)]
    return sorted(rows)


def test_divergence_of_odd_rows(spark):
    # Made-up texts: copies within and across sources, nulls, no terms at all, a source that is alone in its language.
    docs = [("The cat é sat. THE cat", "en", f"s{i % 3}") for i in range(40)] + [("cat dog, dog", "en", "s1")] * 12
    docs += [(None, "en", "s9"), ("", None, None), ("12 34 !", None, "x"), ("only one", "fr", "s1"), ("dog " * 30000, "en", "s2")]
    docs += [(f"word{chr(97 + i % 20)} cat", "en", None) for i in range(250)]
    table = spark.createDataFrame([(*d, "v", "t") for d in docs], SCHEMA).repartition(4)
    assert sorted(map(tuple, divergence.divergence(table).collect())) == plain(docs)
    assert divergence.divergence(table.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_divergence_of_stored_documents(spark, folder, request):
    tables = request.getfixturevalue(folder)
    docs = [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("text", "lang", "source").collect()]
    assert sorted(map(tuple, jobs.source_divergence(spark, tables).collect())) == plain(docs)
