"""Jobs over posts against plain Python written from their rules."""

from __future__ import annotations

import hashlib
import math
import os
from collections import Counter, defaultdict

import pandas as pd
import pytest
import regex

from lexicon_plain import label, score_text
from lumenfold.operators import terms
from lumenfold.operators.terms import STOP_WORDS
from lumenfold.plans import text


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    posts = pd.read_parquet(os.path.join(folder, "posts.parquet")).astype(object)
    posts = posts.where(posts.notna(), None)
    lexicon = {r.term: (r.kind, r.weight) for r in pd.read_parquet(os.path.join(folder, "lexicon_terms.parquet")).itertuples()}
    return folder, list(posts[["post_id", "topic", "text"]].itertuples(index=False)), lexicon


def is_test(post_id):
    return int(hashlib.md5(f"42:{post_id}".encode()).hexdigest()[:8], 16) / 2**32 < 0.2


def term_bag(body):
    return Counter(regex.findall(r"[\p{L}\p{N}_]{2,}", (body or "").lower()))


def plain_topics(posts):
    training = [(p.topic, term_bag(p.text)) for p in posts if p.topic is not None and not is_test(p.post_id)]
    classes = sorted({topic for topic, _ in training})
    counts = {c: sum((bag for topic, bag in training if topic == c), Counter()) for c in classes}
    vocabulary = set().union(*counts.values())
    prior = {c: math.log(sum(topic == c for topic, _ in training) / len(training)) for c in classes}
    size = {c: sum(counts[c].values()) + len(vocabulary) for c in classes}
    found = {}
    for post in posts:
        bag = {t: n for t, n in term_bag(post.text).items() if t in vocabulary}
        scores = {c: prior[c] + sum(n * math.log((counts[c][t] + 1) / size[c]) for t, n in bag.items()) for c in classes}
        found[post.post_id] = scores
    return found


@pytest.mark.parametrize("common", [5, 10_000])
def test_topics_follow_naive_bayes(spark, tables, monkeypatch, common):
    folder, posts, _ = tables
    monkeypatch.setattr(terms, "COMMON_TERMS", common)
    expected = plain_topics(posts)
    found = text.topic_classifier(spark, folder).collect()
    assert len(found) == len(posts)
    for row in found:
        scores = expected[row.post_id]
        assert row.is_test == is_test(row.post_id)
        assert scores[row.predicted_topic] >= max(scores.values()) - 1e-9


def test_classification_report_counts(spark):
    # Made-up labels: one class is never right, one is predicted only.
    pairs = [("a", "a")] * 3 + [("a", "b")] + [("b", "c")] * 2
    report = {r.label: r for r in text.classification_report_of(spark.createDataFrame(pairs, "actual string, predicted string"), "actual", "predicted").collect()}
    assert (report["a"].precision, report["a"].recall, report["a"].support) == (1.0, 0.75, 4)
    assert report["a"].f1 == pytest.approx(6 / 7)
    assert [(report[c].precision, report[c].recall, report[c].f1, report[c].support) for c in "bc"] == [(0, 0, 0, 2), (0, 0, 0, 0)]
    assert report["accuracy"].f1 == 0.5 and report["accuracy"].support == 6
    assert report["macro avg"].recall == pytest.approx(0.25) and report["weighted avg"].precision == pytest.approx(4 / 6)


def test_monitoring_joins_label_and_topic(spark, tables):
    folder, posts, lexicon = tables
    topics = plain_topics(posts)
    for row in text.post_monitoring(spark, folder).collect():
        post = next(p for p in posts if p.post_id == row.post_id)
        assert (row.topic, row.label) == (post.topic, label(score_text(post.text, lexicon)))
        assert topics[row.post_id][row.predicted_topic] >= max(topics[row.post_id].values()) - 1e-9


def test_topic_counts(spark, tables):
    folder, posts, lexicon = tables
    expected = Counter(("topic", p.topic) for p in posts) + Counter(("sentiment", label(score_text(p.text, lexicon))) for p in posts)
    found = text.topic_counts(spark, folder).collect()
    assert {(r.dimension, r.category): r["count"] for r in found} == expected
    assert all(r.share == pytest.approx(r["count"] / len(posts)) for r in found)


def clean(body):
    body = regex.sub(r"http\S+|www\S+", "", body)
    return regex.sub(r" +", " ", regex.sub(r"[^\p{L}\p{N}_]", " ", body)).strip(" ")


def test_topic_sentiment_summary(spark, tables):
    folder, posts, lexicon = tables
    scores = defaultdict(list)
    for p in posts:
        scores[p.topic].append(None if p.text is None else score_text(clean(p.text), lexicon))
    found = text.topic_sentiment_summary(spark, folder).collect()
    assert {r.topic for r in found} == set(scores)
    for row in found:
        own = [s for s in scores[row.topic] if s is not None]
        assert (row.posts, row.scored) == (len(scores[row.topic]), len(own))
        assert row.mean_score == pytest.approx(sum(own) / len(own))
        shares = [sum(label(s) == name for s in own) / len(own) for name in ("Positive", "Negative", "Neutral")]
        assert [row.positive_share, row.negative_share, row.neutral_share] == pytest.approx(shares)


def frequency_words(body):
    words = [regex.sub(r"['’]s$", "", w) for w in regex.findall(r"[\p{L}\p{N}'’]+", (body or "").lower())]
    return [w for w in words if len(w) >= 2 and not regex.fullmatch(r"\p{N}+", w) and w not in STOP_WORDS]


def test_word_frequencies_fold_plurals(spark, tables):
    folder, posts, _ = tables
    counts = Counter(w for p in posts for w in frequency_words(p.text))
    folded = Counter()
    for word, n in counts.items():
        folded[word[:-1] if word.endswith("s") and not word.endswith("ss") and word[:-1] in counts else word] += n
    expected = sorted(folded.items(), key=lambda f: (-f[1], f[0].encode()))[:200]
    found = sorted(text.post_word_frequencies(spark, folder).collect(), key=lambda r: (-r["count"], r.term.encode()))
    assert [(r.term, r["count"]) for r in found] == expected
    assert all(r.weight == pytest.approx(r["count"] / expected[0][1]) for r in found)


def test_collocations_by_likelihood_ratio(spark, tables):
    folder, posts, _ = tables
    texts = [frequency_words(p.text) for p in posts]
    single, pairs = Counter(w for t in texts for w in t), Counter(p for t in texts for p in zip(t, t[1:]))
    n = sum(single.values())
    expected = {}
    for (a, b), k in pairs.items():
        table = {(1, 1): k, (1, 0): single[a] - k, (0, 1): single[b] - k, (0, 0): n - single[a] - single[b] + k}
        rows, columns = {1: single[a], 0: n - single[a]}, {1: single[b], 0: n - single[b]}
        ratio = 2 * sum(c * math.log(c * n / (rows[i] * columns[j])) for (i, j), c in table.items() if c > 0)
        if ratio > 30:
            expected[a, b] = (k, ratio)
    found = {(r["first"], r["second"]): (r.pair_count, r.llr) for r in text.post_collocations(spark, folder).collect()}
    assert set(found) == set(expected) and len(found) > 0
    assert all(found[p] == pytest.approx(expected[p]) for p in found)


def test_sentiment_from_a_saved_model(spark, small_dir):
    # Made-up training texts; the model has to score the table's posts with what it learned from them.
    rows = [(f"love great {i}", "Positive") for i in range(20)] + [(f"awful broken {i}", "Negative") for i in range(20)]
    path = f"{text.new_output_dir(spark, 'saved-model')}"
    text.fit_sentiment_model(spark.createDataFrame(rows, "clean_text string, label string")).write().save(path)
    posts = spark.createDataFrame([(1, "great love"), (2, "broken and awful"), (3, "")], "post_id long, clean_text string")
    scores = {r.post_id: (r.score, r.label) for r in text.model_sentiment_of(posts, text.PipelineModel.load(path)).collect()}
    assert scores[1][0] > 0.5 and scores[2][0] < -0.5 and (scores[1][1], scores[2][1]) == ("Positive", "Negative")
    scored = text.model_sentiment(spark, small_dir, path)
    assert scored.count() == text.posts_table(spark, small_dir).count()
    assert scored.where("score is null or abs(score) < 0.5 or abs(score) > 1").isEmpty()
