"""Scores of an isolation forest against a walk through its nodes."""

from __future__ import annotations

import numpy as np
import pytest

from lumenfold.operators import isolation_forest as iforest


def test_a_leaf_is_carried_down_to_the_last_level(spark):
    # A made-up tree: the root's left child is a leaf, its right child splits once more.
    nodes = [(0, 0, 1, 0.5, 1, 2, 6, 0), (0, 1, -1, 0.0, -1, -1, 3, 1), (0, 2, 0, 2.0, 3, 4, 3, 1), (0, 3, -1, 0.0, -1, -1, 1, 2), (0, 4, -1, 0.0, -1, -1, 2, 2)]
    forest = iforest.forest_arrays(spark.createDataFrame(nodes, iforest.NODE_SCHEMA))
    ((levels, paths),) = forest
    assert [len(feature) for feature, _ in levels] == [1, 2] and len(paths) == 4
    lengths = [1 + iforest.average_path(3), 1 + iforest.average_path(3), 2.0, 2 + iforest.average_path(2)]
    found = iforest.raw_scores(np.array([[1.0, 0.0], [3.0, 0.0], [1.0, 1.0], [3.0, 1.0]]), forest, 2.0)
    assert found.tolist() == pytest.approx([-(2 ** (-length / 2)) for length in lengths])
