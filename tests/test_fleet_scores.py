"""Anomaly scores, episodes and forecast errors of the fleet against plain versions on small made-up telemetry."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lumenfold.operators import isolation_forest as iforest
from lumenfold.operators import timeseries
from lumenfold.operators.sequences import halo_chunks
from lumenfold.operators.timeseries import one_step_backtest
from lumenfold.plans import sensors


@pytest.fixture(scope="module")
def telemetry(spark, small_dir, tmp_path_factory):
    """Three units of real readings with a run of made-up spikes in one of them."""
    log = spark.read.parquet(f"{small_dir}/sensor_readings.parquet")
    early = F.count_if(F.col("cycle") <= 140).alias("early")
    units = [r["unit"] for r in log.groupBy("unit").agg(early).orderBy(F.desc("early"), "unit").limit(3).collect()]
    spiked = F.when((F.col("unit") == units[0]) & F.col("cycle").between(80, 84), 1e4)
    folder = str(tmp_path_factory.mktemp("telemetry"))
    names = ["sensor2", "sensor3", "sensor4", "sensor7", "sensor11", "sensor12", "sensor15"]
    log.where(F.col("unit").isin(units)).withColumns({c: F.coalesce(spiked, F.col(c)) for c in names}).write.parquet(f"{folder}/sensor_readings.parquet")
    return folder, units[0]


def test_windows_with_spikes_score_lowest(spark, telemetry):
    folder, unit = telemetry
    scores = sensors.window_anomaly_scores(spark, folder).toPandas()
    assert len(scores) == sensors.sensor_windows(spark, folder).count()
    assert scores["raw"].between(-1, 0).all()
    assert 0.07 <= (scores["score"] < 0).mean() <= 0.13
    spiked = (scores["unit"] == unit) & scores["end_cycle"].between(84, 129)
    assert scores[spiked]["score"].mean() < scores[~spiked]["score"].mean()
    lowest = scores.nsmallest(10, "score")
    assert spiked[lowest.index].mean() >= 0.8


def test_scores_equal_those_of_whole_windows(spark, telemetry, tmp_path):
    folder, _ = telemetry
    placed = sensors.placed_readings(spark, sensors.clean_readings(spark, folder), str(tmp_path))
    model = sensors.fit_forest(spark, placed, str(tmp_path))
    windows = sensors.sensor_windows(spark, folder).toPandas().sort_values(["unit", "end_cycle", "end_ts"])
    values = np.nan_to_num(np.array([[np.nan if v is None else v for v in w] for w in windows["features"]], float))
    expected = iforest.raw_scores(values, iforest.forest_arrays(model.nodes), iforest.average_path(model.sample_size))
    got = model.scores.toPandas().sort_values(["unit", "end_cycle", "end_ts"])
    assert np.allclose(got["raw"], expected, rtol=0, atol=1e-12)
    saved = spark.read.parquet(f"{tmp_path}/parameters").toPandas()
    assert set(saved["feature"]) == set(sensors.MODEL_FEATURES) and (saved["offset"] == model.offset).all()


def test_episodes_are_unbroken_runs(spark):
    signs = {1: "--++-+---", 2: "+++", 3: "-", 4: "-+"}
    rows = [(u, 10 + 3 * i, i + 49, -0.1 * (i + 1) if s == "-" else 0.2) for u, text in signs.items() for i, s in enumerate(text)]
    scores = spark.createDataFrame(rows, "unit long, end_cycle int, pos long, score double").withColumn("end_ts", F.timestamp_seconds("end_cycle"))
    found = sensors.anomaly_episodes_of(scores).orderBy("unit", "start_cycle").collect()
    assert [(r["unit"], r["start_cycle"], r["end_cycle"], r["windows"], round(r["lowest_score"], 6), r["ongoing"]) for r in found] == [
        (1, 10, 13, 2, -0.2, False),
        (1, 22, 22, 1, -0.5, False),
        (1, 28, 34, 3, -0.9, True),
        (3, 10, 10, 1, -0.1, True),
        (4, 10, 10, 1, -0.1, False),
    ]


def test_drift_covers_every_window(spark, telemetry):
    folder, _ = telemetry
    drift = sensors.fleet_window_drift(spark, folder).toPandas()
    windows = sensors.sensor_windows(spark, folder).select("unit", F.to_date("end_ts").alias("day")).toPandas()
    assert drift.set_index(["unit", "day"])["windows"].to_dict() == windows.groupby(["unit", "day"]).size().to_dict()


def plain_backtest(y: np.ndarray) -> tuple:
    n, tests = len(y), -(-len(y) // 5)
    steps = np.diff(y[: n - tests])
    naive = np.abs(np.diff(y)[-tests:]).mean() if n > 1 else None
    if n - tests < 4 or np.ptp(steps[:-1]) == 0:
        return n, tests, None, naive
    phi, c = np.polyfit(steps[:-1], steps[1:], 1)
    d = np.diff(y)
    return n, tests, np.abs(d[-tests:] - c - phi * d[-tests - 1 : -1]).mean(), naive


def test_backtest_equals_plain_fit(spark):
    rng = np.random.default_rng(3)
    series = {1: rng.normal(size=57).cumsum(), 2: np.array([5.0]), 3: np.arange(12.0), 4: rng.normal(size=5), 5: np.array([1.0, 4.0]), 6: rng.normal(size=4)}
    rows = [(u, i + 1, float(v)) for u, y in series.items() for i, v in enumerate(y)]
    frame = spark.createDataFrame(rows, "unit long, cycle int, value double").withColumn("ts", F.timestamp_seconds("cycle"))
    got = {r["unit"]: r for r in one_step_backtest(frame).collect()}
    for unit, y in series.items():
        for value, expected in zip(got[unit][1:], plain_backtest(y), strict=True):
            assert (value is None and expected is None) or value == pytest.approx(expected, abs=1e-9)


def test_chosen_lag_lies_within_the_limit(spark, telemetry):
    folder, _ = telemetry
    lags = sensors.unit_adf_lag_order(spark, folder).toPandas()
    assert len(lags) == 3 and (lags["used_lag"] <= lags["max_lag"]).all()
    expected = np.minimum(np.ceil(12 * (lags["n"] / 100) ** 0.25), (lags["n"] - 4) // 2)
    assert pd.Series(expected, dtype="int64").tolist() == lags["max_lag"].tolist()


def test_windows_reach_over_batches_of_rows(spark, capsys):
    rng = np.random.default_rng(5)
    sizes = {1: 23, 2: 3, 3: 4, 4: 40, 5: 1}
    # Made-up readings and a made-up tree that splits on a window's fourth and last values.
    rows = [(u, i, i + 1, *map(float, rng.normal(size=2))) for u, n in sizes.items() for i in range(n)]
    readings = spark.createDataFrame(rows, "unit long, pos long, cycle int, a double, b double").withColumn("ts", F.timestamp_seconds("cycle"))
    nodes = [(0, 0, 3, 0.0, 1, 2, 9, 0), (0, 1, -1, 0.0, -1, -1, 4, 1), (0, 2, 7, 0.5, 3, 4, 5, 1), (0, 3, -1, 0.0, -1, -1, 2, 2), (0, 4, -1, 0.0, -1, -1, 3, 2)]
    forest = spark.createDataFrame(nodes, iforest.NODE_SCHEMA)
    batch = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        scores = iforest.score_windows(halo_chunks(readings, halo=3, chunk=10), ["a", "b"], 4, forest, 9)
        scores.explain()
        found = {(r["unit"], r["pos"]): r["raw"] for r in scores.collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    values = {(u, i): (a, b) for u, i, _, a, b in rows}

    def path(unit: int, pos: int) -> float:
        if values[unit, pos - 2][1] < 0:
            return 1 + iforest.average_path(4)
        return 2 + iforest.average_path(2 if values[unit, pos][1] < 0.5 else 3)

    expected = {(u, p): -(2 ** (-path(u, p) / iforest.average_path(9))) for u, n in sizes.items() for p in range(3, n)}
    assert found == pytest.approx(expected)
    # Small units share batches instead of being handed to Python one by one.
    assert "FlatMapGroupsInPandas" not in capsys.readouterr().out


def test_sums_of_many_units_are_handed_on_in_pieces(monkeypatch):
    monkeypatch.setattr(timeseries, "SUMS_AT_ONCE", 3)
    units = [1, 1, 2, 3, 1, 4, 4, 5, 1]
    frames = [pd.DataFrame({"unit": units[i : i + 2], "products": [np.full(4, float(u)) for u in units[i : i + 2]]}) for i in range(0, 9, 2)]
    pieces = list(timeseries._add_up(iter(frames)))
    assert max(map(len, pieces)) <= 3
    found = pd.concat(pieces).groupby("unit")["products"].sum()
    assert {u: v.tolist() for u, v in found.items()} == {u: [float(u * units.count(u))] * 4 for u in units}
    assert len(list(timeseries._add_up(iter(frames[:2])))) == 1  # three units fill one piece, and no empty one follows
    assert list(timeseries._add_up(iter([]))) == []


def test_samples_are_drawn_by_compiled_code(spark, capsys):
    keys = spark.range(500).withColumnRenamed("id", "unit")
    sample, size = iforest.draw_samples(keys, ["unit"], trees=5, max_samples=20)
    sample.explain()
    assert "lambda" not in capsys.readouterr().out
    found = sample.toPandas().groupby("tree")["unit"]
    assert size == 20 and (found.nunique() == 20).all() and found.ngroups == 5


def test_only_used_measurements_are_read(spark, telemetry, capsys):
    folder, _ = telemetry
    sensors.sensor_windows(spark, folder).explain()
    plan = capsys.readouterr().out
    assert "sensor15" in plan and "sensor21" not in plan


def test_windows_deal_out_measured_values(spark, telemetry, capsys):
    folder, _ = telemetry
    sensors.sensor_windows(spark, folder).explain()
    plan = capsys.readouterr().out
    # Plans are printed from the last step to the first: the values become z-scores after the chunks are dealt out.
    assert plan.index(" / ") < plan.index("Exchange hashpartitioning(unit")


def test_sampled_windows_find_their_rows_in_place(spark, telemetry, tmp_path):
    folder, _ = telemetry
    placed = sensors.placed_readings(spark, sensors.clean_readings(spark, folder), str(tmp_path))
    z = sensors.standardized(placed, keep=["pos"])
    windows, size = sensors.sampled_windows(z)
    found = windows.toPandas()
    assert (found.groupby("tree").size() == size).all()
    assert set(found["features"].map(len)) == {sensors.SEQUENCE_LENGTH * len(sensors.MODEL_FEATURES)}

    def rounded(windows: pd.Series) -> set:
        return {tuple(np.nan_to_num(np.array(w, float)).round(6) + 0.0) for w in windows}

    assert rounded(found["features"]) <= rounded(sensors.sensor_windows(spark, folder).toPandas()["features"])
