"""Word targets of sources, against handing out the excess step by step."""

from __future__ import annotations

import random

import pytest

from lumenfold.llm.source_mixing import source_targets


def plain_targets(sizes, weights=(5, 2, 1)):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full = set()
    while True:
        level = (sum(sizes.values()) - sum(3 * sizes[s] for s in full)) / max(1, sum(weight[s] for s in names if s not in full))
        over = {s for s in names if s not in full and weight[s] * level > 3 * sizes[s]}
        if not over:
            return {s: 3 * sizes[s] if s in full else weight[s] * level for s in names}
        full |= over


@pytest.mark.parametrize("seed", range(12))
def test_targets_match_plain_sharing(spark, seed):
    draw = random.Random(seed)
    names = [*"abcdefghij"[: draw.randrange(1, 10)], None]
    sizes = {s: draw.choice([0, 1, 20, 50, 125, 1000, draw.randrange(10**6)]) for s in names}
    if seed == 0:
        sizes = {"a": 50, None: 20}  # both reach their limit at the same level
    found = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    expected = plain_targets(sizes)
    assert len(found) == len(sizes)
    for row in found:
        assert row.target == pytest.approx(expected[row.source], rel=1e-9, abs=1e-6)
