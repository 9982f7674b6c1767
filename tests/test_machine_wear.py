"""Wear of machines against plain least squares, and anomalies per tenth of a machine's life."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest
from lumenfold.plans import sensors
from lumenfold.sources.tables import SENSOR_COLUMNS


def plain_predictions(features, actual, folds):
    """Least squares on the other folds, missing values at their training means."""
    predicted = np.full(len(actual), np.nan)
    for fold in np.unique(folds):
        train, own = folds != fold, folds == fold
        centre = np.nanmean(features[train], axis=0)
        centred = np.nan_to_num(features - centre)
        spread = centred[train].std(axis=0)
        used = centred[:, spread > 1e-9] / spread[spread > 1e-9]
        rows = np.column_stack([np.ones(len(used)), used])
        predicted[own] = rows[own] @ np.linalg.lstsq(rows[train], actual[train], rcond=None)[0]
    return np.clip(predicted, 0, 1)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_wear_equals_plain_least_squares(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    clean = sensors.clean_readings(spark, folder).toPandas()
    found = sensors.unit_wear_model(spark, folder).toPandas()
    assert len(found) == len(clean)
    both = clean.merge(found, on=sensors.KEY)
    assert len(both) == len(clean)
    folds = np.array([int(5 * int(hashlib.md5(f"42:{u}".encode()).hexdigest()[:8], 16) / 2**32) + 1 for u in both.unit])
    actual = (both.cycle / both.groupby("unit").cycle.transform("max")).to_numpy()
    np.testing.assert_array_equal(both.fold, folds)
    np.testing.assert_allclose(both.actual, actual)
    expected = plain_predictions(both[SENSOR_COLUMNS].to_numpy(float), actual, folds)
    np.testing.assert_allclose(both.predicted, expected, atol=1e-6)
    assert np.mean((both.predicted - actual) ** 2) < actual.var() / 2


def test_anomalies_by_life_tenth(spark):
    # Unit 1 has 60 readings, unit 2 has 50 and so a single window.
    scores = [(1, pos, -0.1 if pos >= 58 else 0.2) for pos in range(49, 60)] + [(2, 49, -0.3)]
    found = sensors.anomalies_by_life_tenth(spark.createDataFrame(scores, "unit long, pos long, score double"))
    rows = {r.life_tenth: tuple(r)[1:] for r in found.collect()}
    assert sorted(rows) == list(range(1, 11))
    assert rows[9] == (5, 0, 0.0) and rows[10] == (7, 3, pytest.approx(3 / 7))
    assert all(rows[t] == (0, 0, None) for t in range(1, 9))


def test_alert_timing_covers_all_windows(spark, small_dir):
    found = sensors.anomaly_alert_timing(spark, small_dir).toPandas()
    sizes = sensors.clean_readings(spark, small_dir).groupBy("unit").count().toPandas()["count"]
    assert found.windows.sum() == np.maximum(sizes - 49, 0).sum()
    assert 0 < found.anomalous_windows.sum() < found.windows.sum()
