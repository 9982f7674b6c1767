"""Summaries of the local searches against the runs themselves."""

from __future__ import annotations

import pandas as pd
import pytest

from lumenfold.plans import selection


@pytest.fixture(scope="module")
def runs(spark, small_dir):
    """The runs of both searches; they are seeded, so every job sees the same ones."""
    parts = {"annealing": selection.store_selection_annealing, "tabu": selection.store_selection_tabu}
    return pd.concat([job(spark, small_dir).toPandas().assign(algorithm=name) for name, job in parts.items()])


def best_of(runs):
    ordered = runs.sort_values(["value", "run"], ascending=[False, True])
    return ordered.drop_duplicates(["store_id", "algorithm"]).set_index(["store_id", "algorithm"])


def test_summary_of_runs(spark, small_dir, runs):
    found = selection.selection_run_summary(spark, small_dir).toPandas().set_index(["store_id", "algorithm"]).sort_index()
    values = runs.groupby(["store_id", "algorithm"]).value
    assert list(found.index) == sorted(values.groups)
    assert (found.best_value == values.max()).all() and (found.worst_value == values.min()).all()
    assert found.mean_value.to_numpy() == pytest.approx(values.mean().to_numpy())
    assert (found.best_run == best_of(runs).run.sort_index()).all() and (found.mean_seconds >= 0).all()


def test_best_run_is_kept_whole(spark, small_dir, runs):
    found = selection.best_run_per_store(spark, small_dir).collect()
    best = best_of(runs)
    assert len(found) == len(best)
    for row in found:
        expected = best.loc[(row.store_id, row.algorithm)]
        assert (row.run, row.value, row.total_weight) == (expected.run, expected.value, expected.total_weight)
        assert list(row.chosen) == list(expected.chosen) and list(row.trace) == list(expected.trace)
