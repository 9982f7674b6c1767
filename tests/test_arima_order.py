"""Planted orders are found again, over many small chunks as well as in one."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from lumenfold.operators.arima_order import arima_order_by_unit


def simulated(n: int, ar: list[float], ma: list[float], seed: int) -> np.ndarray:
    shocks = np.random.default_rng(seed).normal(size=n)
    z = np.zeros(n)
    for t in range(n):
        z[t] = shocks[t] + sum(a * z[t - 1 - i] for i, a in enumerate(ar) if t > i) + sum(b * shocks[t - 1 - i] for i, b in enumerate(ma) if t > i)
    return z.cumsum()


def test_planted_orders_are_found(spark):
    series = {
        1: simulated(3000, [], [], 1),
        2: simulated(3000, [0.7], [], 2),
        3: simulated(3000, [], [0.6], 3),
        4: simulated(3000, [0.5, 0.3], [], 4),
        5: np.arange(40.0),
        6: simulated(9, [], [], 6),
        7: simulated(10, [], [], 7),
        8: np.ones(1),
    }
    rows = pd.concat([pd.DataFrame({"unit": u, "pos": np.arange(len(y)), "value": y}) for u, y in series.items()])
    placed = spark.createDataFrame(rows, "unit long, pos long, value double").cache()
    found = {r["unit"]: r for r in arima_order_by_unit(placed, chunk=500).collect()}
    assert set(found) == set(series)
    assert all(found[u]["p"] is None and found[u]["aic"] is None and found[u]["d"] == 1 for u in (5, 6, 8))
    assert found[7]["p"] is not None
    whole = {r["unit"]: r for r in arima_order_by_unit(placed).collect()}
    for unit in (1, 2, 3, 4):
        assert (whole[unit]["p"], whole[unit]["q"]) == (found[unit]["p"], found[unit]["q"])
        assert whole[unit]["aic"] == pytest.approx(found[unit]["aic"], rel=1e-9)
    orders = {u: (found[u]["p"], found[u]["q"]) for u in (1, 2, 3, 4)}
    assert orders == {1: (0, 0), 2: (1, 0), 3: (0, 1), 4: (2, 0)}
