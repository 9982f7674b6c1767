"""Positions, halo chunks and the sensor sequence jobs against plain pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from lumenfold.operators.sequences import chunk_window, halo_chunks, with_positions


def _skewed(spark):
    # One hot key with most rows, skipped cycles, and a few tiny keys.
    rows = [(7, c, float(c) * 0.5) for c in range(1, 400, 2)]
    rows += [(1, c, float(c)) for c in (3, 1, 2)]
    rows += [(2, 10, 1.0)]
    return spark.createDataFrame(rows, "k long, cycle int, x double")


def test_positions_match_rank(spark):
    df = _skewed(spark)
    got = with_positions(df, ["k"], ["cycle"], bucket=F.floor(F.col("cycle") / 16)).toPandas()
    got = got.sort_values(["k", "cycle"])
    expected = got.groupby("k").cumcount()
    assert list(got["pos"]) == list(expected)


def test_lag_over_halo_chunks_matches_pandas(spark):
    df = with_positions(_skewed(spark), ["k"], ["cycle"], bucket=F.floor(F.col("cycle") / 16))
    chunks = halo_chunks(df, halo=3, chunk=10)
    w = chunk_window(["k"])
    got = (
        chunks.select("k", "cycle", "home", (F.col("x") - F.lag("x", 3).over(w)).alias("d"))
        .where("home")
        .drop("home")
        .toPandas()
        .sort_values(["k", "cycle"])
        .reset_index(drop=True)
    )
    pdf = _skewed(spark).toPandas().sort_values(["k", "cycle"]).reset_index(drop=True)
    expected = pdf["x"] - pdf.groupby("k")["x"].shift(3)
    assert len(got) == len(pdf)
    assert np.allclose(got["d"].fillna(-1e9), expected.fillna(-1e9))


def test_first_difference_and_windows(spark, small_dir):
    from lumenfold.plans import sensors

    clean = sensors.sensor_ingest(spark, small_dir).toPandas().sort_values(["unit", "cycle", "ts"])
    diff = sensors.sensor_first_difference(spark, small_dir).toPandas()
    expected = clean.assign(diff=clean.groupby("unit")[sensors.DEFAULT_SIGNAL].diff())
    expected = expected[clean.groupby("unit").cumcount() > 0]
    assert len(diff) == len(expected)
    merged = expected.merge(diff, on=["unit", "cycle", "ts"], suffixes=("_e", "_g"))
    assert len(merged) == len(expected)
    assert np.allclose(merged["diff_e"].fillna(-1e9), merged["diff_g"].fillna(-1e9))

    windows = sensors.sensor_windows(spark, small_dir)
    sizes = clean.groupby("unit").size()
    assert windows.count() == int(np.maximum(sizes - 49, 0).sum())
    assert windows.where(F.size("features") != 550).count() == 0

    latest = sensors.latest_window_per_unit(spark, small_dir).toPandas()
    assert set(latest["unit"]) == set(sizes[sizes >= 50].index)
    last = windows.toPandas().sort_values(["unit", "end_cycle", "end_ts"]).groupby("unit").tail(1)
    merged = last.merge(latest, on="unit", suffixes=("_all", "_new"))
    assert (merged["end_cycle_all"] == merged["end_cycle_new"]).all()
    for a, b in zip(merged["features_all"], merged["features_new"]):
        assert np.allclose(pd.Series(a).fillna(-1e9), pd.Series(b).fillna(-1e9))


def test_adf_from_chunked_sums_matches_single_series(spark, data_root):
    import os

    from lumenfold.operators import timeseries as ts
    from lumenfold.plans import sensors

    for folder in ("sf0.001", "odd"):
        data_dir = os.path.join(data_root, folder)
        series = sensors.signal_series(spark, data_dir)
        got = ts.adf_by_unit(series, chunk=40).toPandas().set_index("unit")
        pdf = series.toPandas().sort_values(["unit", "cycle", "ts"])
        assert set(got.index) == set(pdf["unit"])
        for unit, grp in pdf.groupby("unit"):
            lag, stat, p = ts.adf_test(grp["value"].to_numpy(float))
            row = got.loc[unit]
            assert row.n == len(grp)
            if stat is None:
                assert pd.isna(row.statistic)
            else:
                assert row.used_lag == lag
                assert abs(row.statistic - stat) <= 1e-7 * max(1.0, abs(stat))
                assert abs(row.p_value - p) <= 1e-7


def test_unit_root_sums_get_only_what_they_use(spark, capsys):
    from lumenfold.operators.timeseries import adf_by_unit

    # Made-up series: a line, whose regression has no unique solution, a constant one, a short one and one that varies.
    value = "case unit when 1 then id when 2 then 5 else pmod(hash(id), 100) end"
    series = spark.range(40).selectExpr("explode(array(1L, 2L, 3L, 4L)) unit", "id").where("unit != 3 or id < 9")
    tested = adf_by_unit(series.selectExpr("unit", "int(id) cycle", "timestamp_seconds(id) ts", f"double({value}) value"))
    found = {r.unit: r for r in tested.collect()}
    assert [found[u].n for u in (1, 2, 3, 4)] == [40, 40, 9, 40]
    assert found[1].used_lag is not None and found[1].statistic is None and found[1].p_value is None
    assert found[2].used_lag is None and found[3].used_lag is None and found[4].p_value is not None
    tested.explain()
    sums = next(line for line in capsys.readouterr().out.splitlines() if "_adf_products" in line)
    assert "FlatMapGroupsInArrow" in sums and " value#" in sums and " cycle#" not in sums and " ts#" not in sums
