"""Running totals, row numbers and exact percentiles over many small ranges, against plain sorting."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lumenfold.operators import ordering
from lumenfold.operators.quantiles import exact_percentiles


@pytest.fixture(autouse=True)
def small_ranges(monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", 40)


def test_positions_with_ties_and_nulls(spark):
    rows = [(None if i % 7 == 0 else i % 3, i) for i in np.random.default_rng(1).permutation(500).tolist()]
    found = ordering.positions(spark.createDataFrame(rows, "v int, id int"), ["v", "id"]).collect()
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    assert [(r.v, r.id) for r in sorted(found, key=lambda r: r.position)] == expected
    assert sorted(r.position for r in found) == list(range(1, 501))


def test_running_totals_restart_for_each_group(spark):
    rows = [(None if g == 0 else f"g{g}", i, i % 5) for g in range(3) for i in range(150)]
    frame = spark.createDataFrame(rows, "g string, id int, amount int")
    found = {(r.g, r.id): r.total for r in ordering.running_totals(frame, F.col("amount"), ["id"], "total", ["g"]).collect()}
    assert found == {(g, i): sum(j % 5 for j in range(i + 1)) for g, i, _ in rows}


def test_percentiles_equal_numpy(spark):
    generator = np.random.default_rng(8)
    groups = {
        "even": generator.random(30_000),
        "tied": generator.integers(0, 3, 5000).astype(float),
        "mostly one": np.r_[np.zeros(4000), generator.random(1000)],
        "single": np.array([4.5]),
        None: generator.normal(size=777),
    }
    rows = [(name, v) for name, values in groups.items() for v in values.tolist()] + [("even", None), ("empty", None)]
    shares = (0.0, 0.25, 0.5, 0.8, 1.0)
    found = {r.g: r for r in exact_percentiles(spark.createDataFrame(rows, "g string, x double"), "g", "x", shares).collect()}
    assert set(found) == set(groups)
    for name, values in groups.items():
        assert found[name].n == len(values)
        np.testing.assert_allclose(found[name].percentiles, np.quantile(values, shares), atol=1e-12)


def test_no_rows(spark):
    empty = spark.createDataFrame([], "g string, x double")
    assert exact_percentiles(empty, "g", "x", [0.5]).collect() == []
    assert ordering.positions(empty, ["x"]).collect() == []
