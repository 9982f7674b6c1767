"""Benchmark passages in documents, against a plain search for every window."""

from __future__ import annotations

import re

import numpy as np

from lumenfold.llm import decontamination
from lumenfold.llm.decontamination import find_passages, longest_passages, remove_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split(text):
    return WORD.findall((text or "").translate(LOWER))


def plain_search(text, items, window):
    words, hit, found = split(text), set(), set()
    for item_id, item in items:
        item = split(item)
        size = min(window, len(item))
        passages = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else set()
        at = [i for i in range(len(words) - size + 1) if tuple(words[i : i + size]) in passages]
        hit |= {j for i in at for j in range(i, i + size)}
        found |= {str(item_id or "")} if at else set()
    return len(words), len(hit), sorted(found)


def made_up(spark):
    """Texts over a small vocabulary, so that many passages are shared, with nulls, repeated rows and very short items."""
    generator = np.random.default_rng(3)

    def text(n):
        return " ".join(generator.choice(["a", "B", "c,", "é", "7"], n))

    items = [(i, text(n)) for i, n in enumerate([0, 1, 3, 4, 4, 9, 30])]
    items[1] = (1, "rare")
    items += [(7, None), (None, "Rare words"), (5, items[5][1]), (5, items[3][1])]
    docs = [text(int(generator.integers(0, 80))) + (" rare-words" if i % 9 == 0 else "") for i in range(60)]
    docs += [None, "", "...", docs[3], docs[3], items[6][1], "x " * 3000 + items[6][1] + " y" * 3000]
    frame = spark.createDataFrame([(i // 2, t, "kept") for i, t in enumerate(docs)], "doc_id long, text string, items string")
    return docs, items, frame, spark.createDataFrame(items, "item_id long, text string")


def test_matches_plain_search(spark):
    docs, items, frame, benchmark = made_up(spark)
    found = find_passages(spark, frame, benchmark, window=4).select("doc.text", "n_words", "n_hit", "items", "spans").collect()
    assert sorted((r.text or "", r.n_words, r.n_hit, r["items"]) for r in found) == sorted((t or "", *plain_search(t, items, 4)) for t in docs)
    for row in found:
        assert sum(s.end - s.start for s in row.spans) == row.n_hit


def test_blocks_of_items_add_up(spark, monkeypatch):
    docs, items, frame, benchmark = made_up(spark)
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 40)
    found = find_passages(spark, frame, benchmark, window=4).select("doc.text", "n_words", "n_hit", "items").collect()
    assert sorted((r.text or "", r.n_words, r.n_hit, r["items"]) for r in found) == sorted((t or "", *plain_search(t, items, 4)) for t in docs)


def test_contaminated_rows_are_removed(spark):
    docs, items, frame, benchmark = made_up(spark)
    left = remove_contaminated(spark, frame, benchmark, window=10)
    assert left.columns == frame.columns
    assert sorted(r.text or "" for r in left.collect()) == sorted(t or "" for t in docs if not plain_search(t, items, 10)[1])


def test_longest_passages(spark):
    docs = spark.createDataFrame([(1, "one two three four"), (2, "x two three four five"), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, "Zero one two three four five"), (8, "nowhere"), (9, "")], "item_id long, text string")
    found = longest_passages(spark, docs, items).collect()
    assert [(r.item_id, r.item_word, r.doc_id, r.doc_word, r.n_words) for r in found] == [("7", 1, 1, 0, 4)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert find_passages(spark, docs.limit(0), items).collect() == []
    assert [(r.n_words, r.n_hit) for r in find_passages(spark, docs, items.limit(0)).collect()] == [(2, 0)]
