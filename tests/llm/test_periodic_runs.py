"""Periodic runs, against a comparison of each text with itself at every distance."""

from __future__ import annotations

import numpy as np
import pytest

from lumenfold.llm.periodic_runs import find_runs, repeated_runs, run_digests


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i + period < len(words) and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                if i + period - start >= max(12, 2 * period):
                    found.setdefault((start, i + period), period)
                start = None
    return sorted((a, b, p) for (a, b), p in found.items())


def fibonacci(n):
    a, b = [0], [0, 1]
    while len(b) < n:
        a, b = b, b + a
    return b[:n]


def repeats(seed):
    """Made-up sequences of few words with nested, meeting and broken repeats."""
    generator = np.random.default_rng(seed)
    short = generator.integers(0, 2, generator.integers(1, 12)).tolist()
    unit = (short * 60)[: generator.integers(70, 260)] + generator.integers(0, 3, generator.integers(0, 3)).tolist()
    words = (unit * 6)[generator.integers(0, 60) :][: generator.integers(100, 1100)]
    for at in generator.integers(0, len(words), generator.integers(0, 3)).tolist():
        words[at] = 5
    return words


@pytest.mark.parametrize("words", [[], [1], [3] * 700, list(range(90)) * 4, fibonacci(700), *[repeats(seed) for seed in range(25)]])
def test_every_run_is_found(words):
    with np.errstate(over="ignore"):
        found = find_runs(np.array([*words, -1], np.int64), len(words))
    assert [tuple(r) for r in found.tolist()] == sorted(plain_runs(words), key=lambda r: (r[0], r[2]))


def test_rows_and_collapsed_texts(spark):
    long = " ".join(map(str, range(40_000)))
    texts = ["a b\tc " * 5 + "end", "a  b", "", None, "same " * 12, "same " * 11, f"{long} {long} {long}", "a b\tc " * 5 + "end"]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, runs long")
    rows = {r.doc.doc_id: r for r in repeated_runs(docs).collect()}
    assert [(r.start, r.length, r.period) for r in rows[0].runs] == [(0, 15, 3)]
    assert [rows[i].collapsed for i in range(8)] == ["a b c end", "a b", "", "", "same", "same " * 10 + "same", long, "a b c end"]
    assert [(r.start, r.length, r.period) for r in rows[6].runs] == [(0, 120_000, 40_000)]
    assert [rows[i].n_words for i in range(6)] == [16, 2, 0, 0, 12, 11]
    assert rows[2].doc.runs == 2


def test_digests(spark):
    docs = spark.createDataFrame([(1, "x y " * 7 + "x " * 13), (2, None)], "doc_id long, text string")
    first, second = run_digests(docs).orderBy("doc_id").collect()
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (2, 0, 15, 2, 7500)
    assert (second.n_runs, second.start, second.exponent_milli) == (0, None, None)
    assert run_digests(docs.limit(0)).collect() == []
