"""Words that mark negative posts against a plain count."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from lumenfold.plans import text


def test_complaint_terms_equal_a_plain_count(spark, mid_dir):
    labels = text.post_lexicon_sentiment(spark, mid_dir)
    posts = text.posts_table(spark, mid_dir).where("text is not null").join(labels, "post_id").select("topic", "text", "label").collect()
    sizes, holding = Counter(), Counter()
    for post in posts:
        negative = post["label"] == "Negative"
        sizes[post["topic"], negative] += 1
        holding.update((post["topic"], term, negative) for term in set(re.findall(r"\w{2,}", post["text"].lower())))
    expected = {}
    for topic, term in {key[:2] for key in holding}:
        k = [[holding[topic, term, mark], sizes[topic, mark] - holding[topic, term, mark]] for mark in (True, False)]
        n = sum(map(sum, k))
        llr = 2 * sum(v * math.log(v * n / (sum(row) * (k[0][i] + k[1][i]))) for row in k for i, v in enumerate(row) if v)
        if llr > 30 and k[0][0] * sizes[topic, False] > k[1][0] * sizes[topic, True]:
            expected[topic, term] = (k[0][0], k[1][0], pytest.approx(llr, rel=1e-9))
    found = {(r["topic"], r["term"]): tuple(r)[2:] for r in text.complaint_terms(spark, mid_dir).collect()}
    assert found == expected and found
