"""Streaming jobs end equal to the batch jobs over the rows the stream accepts."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pandas as pd

from lumenfold.plans import sensors, streams
from lumenfold.sources.tables import read_table
from lumenfold.sources.versions import find_version, publish
from lumenfold.streaming import jobs


def test_fleet_scores_stream_equals_batch_on_time_rows(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    clean = sensors.latest_arrivals(sensors.on_time(read_table(spark, data_dir, "sensor_readings")))
    batch = sensors.fleet_health_of(spark, clean, tempfile.mkdtemp(prefix="fleet-batch-")).toPandas()
    stream = streams.fleet_scores_stream(spark, data_dir).toPandas()
    joined = batch.set_index("unit").join(stream.set_index("unit"), lsuffix="_b", rsuffix="_s", how="outer")
    assert len(joined) == len(batch) == len(stream)
    for column in ("forecast", "anomaly_score"):
        b, s = joined[f"{column}_b"].astype(float), joined[f"{column}_s"].astype(float)
        assert (b.isna() == s.isna()).all()
        assert np.allclose(b.fillna(0), s.fillna(0), rtol=0, atol=1e-12)


def test_sensor_stream_ingest_quarantines_late_rows(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    got = streams.sensor_stream_ingest(spark, data_dir)
    expected = sensors.latest_arrivals(sensors.on_time(read_table(spark, data_dir, "sensor_readings")))
    assert got.count() == expected.count()


def test_fleet_scores_resume_with_saved_models(spark, small_dir, tmp_path):
    rows = read_table(spark, small_dir, "sensor_readings")
    landing, root = str(tmp_path / "landing"), str(tmp_path / "run")
    rows.write.parquet(f"{tmp_path}/whole/sensor_readings.parquet")
    streams.fit_models(spark, f"{tmp_path}/whole", f"{root}/models")
    once_root = str(tmp_path / "once")
    publish(spark, f"{once_root}/models", find_version(spark, f"{root}/models"))
    for part in (0, 1):
        rows.where(f"cycle % 2 = {part}").coalesce(1).write.mode("append").parquet(f"{landing}/sensor_readings.parquet")
        resumed = streams.fleet_scores_stream(spark, landing, root=root).toPandas()
    once = streams.fleet_scores_stream(spark, f"{tmp_path}/whole", root=once_root).toPandas()
    assert len(once) > 0 and once.forecast.notna().any() and once.anomaly_score.notna().any()
    pd.testing.assert_frame_equal(resumed.sort_values("unit", ignore_index=True), once.sort_values("unit", ignore_index=True), atol=1e-9)


def test_a_busy_unit_sends_few_rows_to_its_state(spark):
    # Made-up readings: one unit has nearly all rows, repeats of old readings among them, and few values of its signal.
    rows = [(1, c % 4000, c, None if c % 300 else float(c)) for c in range(5000)] + [(2, 1, 1, 2.0)]
    ts = "timestamp_seconds(cycle) as ts, timestamp_seconds(received) as received_at"
    frame = spark.createDataFrame(rows, "unit long, cycle int, received int, signal double").selectExpr("unit", "cycle", ts.split(", ")[0], ts.split(", ")[1], "signal")
    cut = jobs.only_newest(frame.coalesce(1), 50, "signal").toPandas()
    busy = cut[cut.unit == 1]
    assert len(cut[cut.unit == 2]) == 1
    assert sorted(busy.cycle)[-50:] == list(range(3950, 4000)) and len(busy) <= 60
    assert busy.signal.notna().sum() == 10


def test_a_rerun_without_new_files_keeps_the_clean_table(spark, small_dir, tmp_path):
    root = str(tmp_path / "run")
    first = streams.sensor_stream_ingest(spark, small_dir, root=root)
    version = find_version(spark, f"{root}/clean")
    again = streams.sensor_stream_ingest(spark, small_dir, root=root)
    assert find_version(spark, f"{root}/clean") == version
    assert first.count() == again.count() > 0


def test_restarted_streams_read_only_new_files(spark, small_dir, tmp_path):
    landing, whole = tmp_path / "landing", tmp_path / "whole"
    halves = {}
    for table, key in (("posts", "post_id"), ("sensor_readings", "cycle")):
        rows = read_table(spark, small_dir, table)
        rows.write.parquet(f"{whole}/{table}.parquet")
        halves[table] = [rows.where(f"{key} % 2 = {i}").coalesce(1) for i in (0, 1)]
    for part in (0, 1):
        for table, parts in halves.items():
            parts[part].write.mode("append").parquet(f"{landing}/{table}.parquet")
        read_table(spark, small_dir, "lexicon_terms").write.mode("overwrite").parquet(f"{landing}/lexicon_terms.parquet")
        results = {
            stream: stream(spark, str(landing), root=f"{tmp_path}/{stream.__name__}")
            for stream in (streams.post_sentiment_stream, streams.sensor_stream_ingest, streams.recent_points_stream)
        }
    read_table(spark, small_dir, "lexicon_terms").write.parquet(f"{whole}/lexicon_terms.parquet")
    for stream, restarted in results.items():
        once = stream(spark, str(whole)).toPandas().round(9)
        again = restarted.toPandas().round(9)
        columns = list(once.columns)
        assert len(once) > 0
        assert sorted(map(repr, again[columns].itertuples(index=False))) == sorted(map(repr, once.itertuples(index=False)))
