"""Streaming queries over the post and telemetry tables.

Each function streams the table as its source (a glob over the table's file, so
a landing folder of many files works the same way), runs the stream to the end
of the available input with ``availableNow``, and returns the final state of
its sink. Given the ``root`` of an earlier run, a stream goes on from that run's
checkpoint and reads only files that are new since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from lumenfold.plans import sensors
from lumenfold.plans.text import lexicon_table
from lumenfold.session import new_output_dir
from lumenfold.sources.tables import read_table
from lumenfold.sources.versions import find_version, publish
from lumenfold.streaming import jobs


def table_source(data_dir: str, table: str) -> str:
    """A streaming source path that matches exactly one table's Parquet file or folder."""
    return f"{data_dir.rstrip('/')}/{{{table}.parquet}}"


def post_sentiment_stream(
    spark: SparkSession, data_dir: str, files_per_trigger: int | None = None, root: str | None = None
) -> DataFrame:
    """Running counts and mean lexicon score of posts per topic and sentiment label."""
    run = jobs.stream_run(spark, "post_sentiment_stream", root)
    jobs.run_post_sentiment_stream(
        spark, table_source(data_dir, "posts"), lexicon_table(spark, data_dir), run, files_per_trigger
    )
    return jobs.post_sentiment_counts(spark, run)


def sensor_stream_ingest(
    spark: SparkSession, data_dir: str, files_per_trigger: int | None = None, root: str | None = None
) -> DataFrame:
    """Streamed telemetry ingest: late readings quarantined, on-time readings merged by key."""
    run = jobs.stream_run(spark, "sensor_stream_ingest", root)
    jobs.run_sensor_stream_ingest(spark, table_source(data_dir, "sensor_readings"), run, files_per_trigger)
    clean = jobs.ingested_on_time(spark, run)
    return clean.select(*sensors.KEY, *[c for c in sensors.MODEL_FEATURES if c != "cycle"])


def recent_points_stream(
    spark: SparkSession, data_dir: str, files_per_trigger: int | None = None, root: str | None = None
) -> DataFrame:
    """The newest 50 on-time points of the signal for every unit, position 1 the newest."""
    run = jobs.stream_run(spark, "recent_points_stream", root)
    jobs.run_recent_points_stream(spark, table_source(data_dir, "sensor_readings"), run, files_per_trigger=files_per_trigger)
    return jobs.recent_points(spark, run)


def fleet_scores_stream(
    spark: SparkSession, data_dir: str, files_per_trigger: int | None = None, root: str | None = None
) -> DataFrame:
    """Streaming fleet health: per-unit forecast and newest-window anomaly score as readings arrive.

    The forecaster and the forest are fitted in batch on the on-time readings
    and saved; the stream keeps each unit's newest readings as state. A restart
    goes on with the saved models.
    """
    run = jobs.stream_run(spark, "fleet_scores_stream", root)
    saved = find_version(spark, run.sink("models"))
    models = sensors.load_fleet_models(spark, saved) if saved else fit_models(spark, data_dir, run.sink("models"))
    jobs.run_fleet_scores_stream(spark, table_source(data_dir, "sensor_readings"), run, models, files_per_trigger=files_per_trigger)
    return jobs.fleet_scores(spark, run).select("unit", "forecast", "anomaly_score")


def fit_models(spark: SparkSession, data_dir: str, base: str) -> sensors.FleetModels:
    """Fit the fleet's models on the on-time readings and publish them below ``base`` for streams to load."""
    clean = sensors.latest_arrivals(sensors.on_time(read_table(spark, data_dir, "sensor_readings")))
    root = new_output_dir(spark, "fit", base)
    models = sensors.fit_fleet_models(spark, sensors.placed_readings(spark, clean, root), root)
    publish(spark, base, root)
    return models
