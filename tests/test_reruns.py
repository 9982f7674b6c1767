"""A rerun replaces an ingest's output, and new log rows are merged into it."""

from lumenfold.plans import panel, sensors
from lumenfold.sources.versions import current_version


def test_panel_rerun_replaces(spark, small_dir, tmp_path):
    first = panel.run_panel_ingest(spark, small_dir, str(tmp_path))
    second = panel.run_panel_ingest(spark, small_dir, str(tmp_path))
    assert first.clean_path != second.clean_path
    current = spark.read.parquet(f"{current_version(spark, str(tmp_path))}/clean")
    assert current.count() == spark.read.parquet(first.clean_path).count() > 0
    assert second.clean_path.startswith(current_version(spark, str(tmp_path)))


def test_new_log_rows_update_the_clean_table(spark, small_dir, tmp_path):
    log = sensors.readings(spark, small_dir)
    middle = log.selectExpr("timestamp_micros(cast(percentile(unix_micros(received_at), 0.5) as bigint))").first()[0]
    log.where(log.received_at <= middle).write.parquet(f"{tmp_path}/old/sensor_readings.parquet")
    out = f"{tmp_path}/out"
    sensors.run_sensor_ingest(spark, f"{tmp_path}/old", out)
    # The second run repeats some rows that were merged before.
    for share in (2, 1):
        path = sensors.run_sensor_update(spark, log.where(log.received_at > middle).where(f"cycle % {share} = 0"), out)
    merged = spark.read.parquet(path).select(sensors.CLEAN_COLUMNS)
    expected = sensors.clean_readings(spark, small_dir).select(sensors.CLEAN_COLUMNS)
    assert merged.count() == expected.count()
    assert merged.exceptAll(expected).isEmpty()
