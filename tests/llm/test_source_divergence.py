"""Differences between sources, against a plain count of every term."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np

from lumenfold.llm.source_divergence import compare_sources, shares, skyband

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_comparison(rows, top, least_docs):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = TERM.findall((text or "").translate(LOWER))
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))

    def share(count, terms):
        held = sum(count[t] for t in terms)
        return {t: 1 + 10**9 * (count[t] + 1) // (held + len(terms)) for t in terms}

    result = set()
    for lang, seen in documents.items():
        terms = [t for t, n in seen.items() if n >= least_docs]
        of = {s: c for (own, s), c in counts.items() if own == lang}
        shared = {s: share(c, terms) for s, c in of.items()}
        whole = share(sum(of.values(), Counter()), terms)
        for source, p in shared.items():
            pairs = [(s, sum((p[t] - q[t]) ** 2 // q[t] for t in terms)) for s, q in shared.items() if s != source]
            marks = [(t, (p[t] - whole[t]) ** 2 // whole[t]) for t in terms if of[source][t] and p[t] > whole[t]]
            for part, found, limit in (("pair", pairs, None), ("term", marks, top)):
                ranked = sorted(found, key=lambda f: (-f[1], f[0].encode()))[:limit]
                result |= {(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)}
    return result


def test_matches_plain_counts(spark):
    # Made-up texts: rare and common words, ties, nulls, repeated rows, a group without terms, characters beyond the basic plane.
    generator = np.random.default_rng(5)
    pool = ["Word", "ÄRGER", "\U0001f600", "￦x", *[f"{a}{b}" for a in "abcdefgh" for b in "klmnop"]]
    rows = []
    for i in range(300):
        picked = generator.choice(pool, generator.integers(0, 60), p=None if i % 3 else np.arange(1, len(pool) + 1) / sum(range(1, len(pool) + 1)))
        rows.append(((None, "en", "de")[i % 3], (None, "web", "books", "news")[i % 4], " ".join(picked) if i % 17 else None))
    rows += [("en", "web", "once only"), ("xx", "lonely", "a a a"), ("xx", "digits", "12 34"), rows[5], rows[5]]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, rank int")
    found = {tuple(r) for r in compare_sources(spark, docs, top=5).collect()}
    assert found == plain_comparison(rows, 5, 3)


def test_empty_table(spark):
    assert compare_sources(spark, spark.createDataFrame([], "lang string, source string, text string")).collect() == []


def test_shares_do_not_overflow():
    counts, size = [0, 5, 4 * 10**12], 5 * 10**12
    assert shares(np.array(counts), np.array(size)).tolist() == [1 + 10**9 * (c + 1) // size for c in counts]


def test_skyband_holds_rows_with_few_dominators():
    generator = np.random.default_rng(1)
    high, low = generator.integers(0, 12, (2, 900))
    place = generator.permutation(900)
    dominated = [int(((high >= high[i]) & (low <= low[i]) & (place < place[i])).sum()) for i in range(900)]
    assert sorted(skyband(high, low, place, 7).tolist()) == [i for i in range(900) if dominated[i] < 7]
