"""Sensor, selection-input and post text jobs against their DuckDB statements."""

from __future__ import annotations

import os

import pytest

from lumenfold.plans import selection, selection_sql, sensors, sensors_sql, streams, text, text_sql
from oracle import assert_same_rows, duck

JOBS = [
    (sensors.sensor_ingest, sensors_sql.SENSOR_INGEST_SQL),
    (sensors.sensor_standardize, sensors_sql.SENSOR_STANDARDIZE_SQL),
    (sensors.sensor_first_difference, sensors_sql.SENSOR_FIRST_DIFFERENCE_SQL),
    (sensors.sensor_describe, sensors_sql.SENSOR_DESCRIBE_SQL),
    (sensors.sensor_windows, sensors_sql.SENSOR_WINDOWS_SQL),
    (sensors.latest_window_per_unit, sensors_sql.LATEST_WINDOW_PER_UNIT_SQL),
    (sensors.unit_sensor_shift, sensors_sql.UNIT_SENSOR_SHIFT_SQL),
    (streams.sensor_stream_ingest, sensors_sql.SENSOR_STREAM_INGEST_SQL),
    (streams.recent_points_stream, sensors_sql.RECENT_POINTS_STREAM_SQL),
    (text.post_sample, text_sql.POST_SAMPLE_SQL),
    (selection.store_item_ingest, selection_sql.STORE_ITEM_INGEST_SQL),
    (selection.random_selection_scores, selection_sql.RANDOM_SELECTION_SCORES_SQL),
    (text.post_clean_text, text_sql.POST_CLEAN_TEXT_SQL),
    (text.post_term_counts, text_sql.POST_TERM_COUNTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(job(spark, data_dir), duck(data_dir, sql))
