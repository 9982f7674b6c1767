"""Complaint surges against a plain loop over calendar days."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, timedelta, timezone

import numpy as np
import pandas as pd
import pytest

from lexicon_plain import label, score_text
from lumenfold.plans import text


def plain_surges(posts):
    """(complainers, usual, is_surge) per topic and day from (topic, day, author, complains)."""
    authors = defaultdict(set)
    for topic, day, author, complains in posts:
        authors[topic, day] |= {author} if complains else set()
    start = min(day for _, day in authors)
    found = {}
    for (topic, day), who in authors.items():
        past = [len(authors.get((topic, day - timedelta(days=k)), ())) for k in range(1, 29)]
        early = day < start + timedelta(days=28)
        usual, limit = np.mean(past), np.mean(past) + 3 * np.std(past)
        found[topic, day] = (len(who), None if early else pytest.approx(usual), None if early else bool(len(who) > limit + 1e-9))
    return found


def collected(frame):
    return {(r.topic, r.day): (r.complainers, r.usual, r.is_surge) for r in frame.collect()}


def test_surges_of_made_up_posts(spark):
    generator = np.random.default_rng(5)
    posts = []
    for k in range(60):
        day = date(2026, 1, 1) + timedelta(days=k)
        for topic in ("billing", None):
            crowd = 12 if k in (40, 41) else int(generator.integers(0, 4))
            # Author 1 complains twice; some days have no posts at all.
            posts += [(topic, day, author, True) for author in [*range(crowd), *([1] if crowd > 1 else [])]]
            posts += [(topic, day, 99, False)] if k % 7 else []
    rows = [(t, a, datetime(d.year, d.month, d.day, 23, 59, tzinfo=timezone.utc), "Negative" if c else "Neutral") for t, d, a, c in posts]
    scored = spark.createDataFrame(rows, "topic string, author_id long, posted_at timestamp, label string")
    found = collected(text.surges_of(text.complainers_by_day(scored)))
    assert found == plain_surges(posts)
    assert found["billing", date(2026, 2, 10)][2] is True
    assert collected(text.surges_of(text.complainers_by_day(scored.limit(0)))) == {}


def test_surges_of_posts(spark, small_dir):
    posts = pd.read_parquet(f"{small_dir}/posts.parquet").astype(object)
    posts = posts.where(posts.notna(), None)
    lexicon = {r.term: (r.kind, r.weight) for r in pd.read_parquet(f"{small_dir}/lexicon_terms.parquet").itertuples()}
    marked = [(p.topic, p.posted_at.date(), p.author_id, label(score_text(p.text, lexicon)) == "Negative") for p in posts.itertuples()]
    assert collected(text.complaint_surges(spark, small_dir)) == plain_surges(marked)
