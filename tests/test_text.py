"""Text jobs against plain-Python versions written from their rules."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import regex

from lexicon_plain import label, score_text
from lumenfold.functions.text import clean_text
from lumenfold.operators.lexicon import with_lexicon_score
from lumenfold.plans import text


def _lexicon(data_dir):
    return {r.term: (r.kind, r.weight) for r in pd.read_parquet(os.path.join(data_dir, "lexicon_terms.parquet")).itertuples()}


def test_lexicon_scores_on_handmade_posts(spark, small_dir):
    lex_df = spark.read.parquet(os.path.join(small_dir, "lexicon_terms.parquet"))
    lex = _lexicon(small_dir)
    # Made-up posts covering negation, boosters, the two-word booster, capitals and empty input.
    posts = [
        (1, "The staff was GOOD and very helpful!"),
        (2, "not bad, not bad at all"),
        (3, "kind of slow delivery :("),
        (4, "I never said it was GREAT"),
        (5, "ALL CAPS TERRIBLE"),
        (6, ""),
        (7, None),
        (8, "   "),
        (9, "refund barely ok 😀 спасибо"),
        (10, "no no no no good"),
    ]
    df = spark.createDataFrame(posts, "post_id long, text string")
    got = {r.post_id: r.score for r in with_lexicon_score(df, "text", lex_df).collect()}
    for pid, body in posts:
        expected = score_text(body, lex)
        if expected is None:
            assert got[pid] is None
        else:
            assert math.isclose(got[pid], expected, abs_tol=1e-12), (pid, got[pid], expected)


def test_post_lexicon_sentiment_whole_table(spark, data_root):
    for folder in ("sf0.001", "odd"):
        data_dir = os.path.join(data_root, folder)
        lex = _lexicon(data_dir)
        posts = pd.read_parquet(os.path.join(data_dir, "posts.parquet"))
        got = text.post_lexicon_sentiment(spark, data_dir).toPandas()
        assert len(got) == len(posts)
        expected = {r.post_id: score_text(r.text, lex) for r in posts.itertuples()}
        for r in got.itertuples():
            e = expected[r.post_id]
            if e is None:
                assert r.score is None or math.isnan(r.score)
                assert r.label is None
            else:
                assert math.isclose(r.score, e, abs_tol=1e-12)
                assert r.label == label(e)


def test_clean_text_matches_python(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    posts = pd.read_parquet(os.path.join(data_dir, "posts.parquet"))
    got = dict(text.post_clean_text(spark, data_dir).toPandas()[["post_id", "clean_text"]].itertuples(index=False))
    for r in posts.itertuples():
        if r.text is None:
            assert got[r.post_id] is None
            continue
        s = regex.sub(r"http\S+|www\S+", "", r.text)
        s = regex.sub(r"[^\p{L}\p{N}_]", " ", s)
        s = regex.sub(r" +", " ", s).strip(" ")
        assert got[r.post_id] == s, (r.post_id, r.text)


def test_sentiment_box_matches_numpy(spark, small_dir):
    lex = _lexicon(small_dir)
    posts = pd.read_parquet(os.path.join(small_dir, "posts.parquet"))
    posts = posts[posts.topic.notna() & posts.text.notna()]
    posts = posts.assign(score=[score_text(t, lex) for t in posts.text])
    got = text.sentiment_box_by_topic(spark, small_dir).toPandas().set_index("topic")
    assert set(got.index) == set(posts.topic)
    for topic, grp in posts.groupby("topic"):
        s = grp.score.to_numpy()
        q1, med, q3 = np.percentile(s, [25, 50, 75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        row = got.loc[topic]
        assert row.n == len(s)
        assert np.allclose([row["q1"], row["median"], row["q3"]], [q1, med, q3])
        assert math.isclose(row.whisker_low, s[s >= lo].min())
        assert math.isclose(row.whisker_high, s[s <= hi].max())
        assert row.outliers == int(((s < lo) | (s > hi)).sum())


def test_clean_text_keeps_case_and_unicode_words(spark):
    # Made-up post with a link, an accented word and Cyrillic text.
    df = spark.createDataFrame([("Visit http://x.y/z NOW, café спасибо!!",)], "t string")
    assert df.select(clean_text(df.t)).first()[0] == "Visit NOW café спасибо"
