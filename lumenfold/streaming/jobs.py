"""Structured Streaming jobs over a landing folder (or glob) of Parquet files.

Every job checkpoints to a folder below the session's shared folder, so a
restarted query resumes from its last committed micro-batch.  Sinks are made
idempotent: file sinks use Spark's exactly-once commit log, and
``foreachBatch`` sinks tag rows with the batch id so that a replayed batch
only repeats identical rows, which the final read collapses.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import LongType, StructField, StructType

from lumenfold.functions.scoring import sentiment_label
from lumenfold.operators import isolation_forest as iforest
from lumenfold.operators.lexicon import with_lexicon_score
from lumenfold.plans import sensors
from lumenfold.session import new_output_dir
from lumenfold.sources.tables import SCHEMAS
from lumenfold.sources.versions import find_version, publish

LATE_AFTER_HOURS = 6
RECENT_POINTS = 50


@dataclass
class StreamRun:
    """Where a streaming job keeps its checkpoints and sinks."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def sink(self, name: str) -> str:
        return f"{self.root}/{name}"


def stream_run(spark: SparkSession, name: str, root: str | None = None) -> StreamRun:
    return StreamRun(root or new_output_dir(spark, name))


def read_stream(spark: SparkSession, source: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    return reader.parquet(source)


def _append_batches(path: str, by_batch: bool = False):
    def write(batch: DataFrame, batch_id: int) -> None:
        writer = batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append")
        (writer.partitionBy("batch_id") if by_batch else writer).parquet(path)

    return write


def _run(writer, available_now: bool = True):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    query.awaitTermination()
    return query


def latest_per_key(sink: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the newest batch for each key of an update-mode sink."""
    w = Window.partitionBy(*keys)
    return sink.withColumn("__last", F.max("batch_id").over(w)).where(F.col("batch_id") == F.col("__last")).drop("__last")


# ---------------------------------------------------------------------------
# Running post counts per topic and sentiment label


def run_post_sentiment_stream(
    spark: SparkSession, source: str, lexicon: DataFrame, run: StreamRun, files_per_trigger: int | None = None
) -> None:
    posts = read_stream(spark, source, "posts", files_per_trigger)
    scored = with_lexicon_score(posts, "text", lexicon).withColumn("label", sentiment_label(F.col("score")))
    counts = scored.groupBy("topic", "label").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("score").alias("score_sum"), F.count("score").alias("scored")
    )
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", run.checkpoint)
        .foreachBatch(_append_batches(run.sink("counts")))
    )
    _run(writer)


def post_sentiment_counts(spark: SparkSession, run: StreamRun) -> DataFrame:
    sink = spark.read.parquet(run.sink("counts"))
    final = latest_per_key(sink, ["topic", "label"]).dropDuplicates(["topic", "label"])
    return final.select(
        "topic", "label", "posts", F.when(F.col("scored") > 0, F.col("score_sum") / F.col("scored")).alias("mean_score")
    )


# ---------------------------------------------------------------------------
# Telemetry ingest with a lateness rule


def _is_late(hours: int = LATE_AFTER_HOURS):
    return F.col("received_at") > F.col("ts") + F.expr(f"INTERVAL {int(hours)} HOURS")


def run_sensor_stream_ingest(
    spark: SparkSession, source: str, run: StreamRun, files_per_trigger: int | None = None
) -> None:
    """Write late readings to quarantine and on-time ones to a log, then merge what is new into the clean table."""
    log = read_stream(spark, source, "sensor_readings", files_per_trigger)
    late = (
        log.where(_is_late())
        .writeStream.format("parquet")
        .option("path", run.sink("quarantine"))
        .option("checkpointLocation", f"{run.checkpoint}/quarantine")
    )
    on_time = (
        log.where(~_is_late())
        .writeStream.option("checkpointLocation", f"{run.checkpoint}/on_time")
        .foreachBatch(_append_batches(run.sink("on_time"), by_batch=True))
    )
    _run(late)
    _run(on_time)
    merge_on_time(spark, run)


def merge_on_time(spark: SparkSession, run: StreamRun) -> None:
    """Publish a version of the clean table with all batches that the current one lacks.

    A batch that was written twice, or merged twice after a failure, changes nothing, since the latest arrival of a
    reading wins.
    """
    base = run.sink("clean")
    log = spark.read.schema(StructType([*SCHEMAS["sensor_readings"], StructField("batch_id", LongType())])).parquet(run.sink("on_time"))
    last = log.agg(F.max("batch_id")).first()[0]
    current = find_version(spark, base)
    merged = spark.read.parquet(f"{current}/merged").first()[0] if current else None
    if current and (last is None or last <= merged):
        return
    new = log.where(F.col("batch_id") > merged) if merged is not None else log
    rows = sensors.upsert_readings(spark.read.parquet(f"{current}/clean"), new) if current else sensors.latest_arrivals(new)
    root = new_output_dir(spark, "version", base)
    sensors.write_clean(rows, root)
    spark.createDataFrame([(-1 if last is None else last,)], "batch_id long").write.parquet(f"{root}/merged")
    publish(spark, base, root)


def ingested_on_time(spark: SparkSession, run: StreamRun) -> DataFrame:
    """The merged clean table: latest on-time arrival per (unit, cycle, ts), NaN as NULL."""
    return spark.read.parquet(f"{find_version(spark, run.sink('clean'))}/clean").select(*sensors.CLEAN_COLUMNS)


# ---------------------------------------------------------------------------
# Newest points of a signal per unit, with bounded state


RECENT_STATE = "cycles array<int>, ts array<timestamp>, received array<timestamp>, values array<double>"
RECENT_OUT = "unit long, position int, cycle int, ts timestamp, value double"
# Newest values of a forecast's signal that a unit keeps. It needs two; the others stand in for values that resends withdraw.
SIGNAL_VALUES = 10


def newest_readings(rows: pd.DataFrame, keep: int, signal: str | None = None) -> pd.DataFrame:
    """The last ``keep`` readings of each unit in order, one per (cycle, ts), and its last values of ``signal``."""
    rows = rows.sort_values(["unit", "cycle", "ts", "received_at"]).drop_duplicates(["unit", "cycle", "ts"], keep="last")
    wanted = rows.groupby("unit").cumcount(ascending=False) < keep
    if signal:
        valued = rows[rows[signal].notna()]
        wanted |= (valued.groupby("unit").cumcount(ascending=False) < SIGNAL_VALUES).reindex(rows.index, fill_value=False)
    return rows[wanted]


def only_newest(rows: DataFrame, keep: int, signal: str | None = None) -> DataFrame:
    """Cut each task's part of a batch to what ``newest_readings`` keeps, before rows are sent to their unit's state.

    However many readings a unit sends, its state then receives a few from each task.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for frame in frames:
            both = frame if held is None else pd.concat([held, frame])
            held = newest_readings(both.reset_index(drop=True), keep, signal)
        if held is not None:
            yield held

    return rows.mapInPandas(run, rows.schema)


def run_recent_points_stream(
    spark: SparkSession,
    source: str,
    run: StreamRun,
    signal: str = "sensor11",
    keep: int = RECENT_POINTS,
    files_per_trigger: int | None = None,
) -> None:
    log = read_stream(spark, source, "sensor_readings", files_per_trigger).where(~_is_late())
    rows = log.select(
        "unit",
        "cycle",
        "ts",
        "received_at",
        F.when(F.isnan(F.col(signal)), F.lit(None).cast("double")).otherwise(F.col(signal)).alias("value"),
    )

    def update(key, pdfs, state):
        unit = int(key[0])
        if state.exists:
            cycles, ts, received, values = state.get
            pdfs = [pd.DataFrame({"unit": unit, "cycle": cycles, "ts": ts, "received_at": received, "value": values}), *pdfs]
        kept = newest_readings(pd.concat(pdfs, ignore_index=True), keep).reset_index(drop=True)
        state.update(
            (
                [int(c) for c in kept["cycle"]],
                list(pd.to_datetime(kept["ts"])),
                list(pd.to_datetime(kept["received_at"])),
                [None if pd.isna(v) else float(v) for v in kept["value"]],
            )
        )
        newest_first = kept.iloc[::-1].reset_index(drop=True)
        yield pd.DataFrame(
            {
                "unit": unit,
                "position": np.arange(1, len(newest_first) + 1, dtype=np.int32),
                "cycle": newest_first["cycle"].astype("int32"),
                "ts": pd.to_datetime(newest_first["ts"]),
                "value": newest_first["value"].astype(float),
            }
        )

    points = only_newest(rows, keep).groupBy("unit").applyInPandasWithState(
        update, StructType.fromDDL(RECENT_OUT), StructType.fromDDL(RECENT_STATE), "Update", GroupStateTimeout.NoTimeout
    )
    writer = (
        points.writeStream.outputMode("update")
        .option("checkpointLocation", run.checkpoint)
        .foreachBatch(_append_batches(run.sink("points")))
    )
    _run(writer)


def recent_points(spark: SparkSession, run: StreamRun) -> DataFrame:
    sink = spark.read.parquet(run.sink("points"))
    final = latest_per_key(sink, ["unit"]).dropDuplicates(["unit", "position"])
    return final.select("unit", "position", "cycle", "ts", "value")


# ---------------------------------------------------------------------------
# Streaming fleet health with batch-fitted models


FLEET_OUT = "unit long, forecast double, anomaly_score double"


def run_fleet_scores_stream(
    spark: SparkSession,
    source: str,
    run: StreamRun,
    models: sensors.FleetModels,
    signal: str = sensors.DEFAULT_SIGNAL,
    length: int = sensors.SEQUENCE_LENGTH,
    files_per_trigger: int | None = None,
) -> None:
    """Keep each unit's newest readings in state and emit its forecast and newest-window score."""
    features, moments, offset = sensors.MODEL_FEATURES, models.forest.moments, models.forest.offset
    forest = iforest.forest_arrays(models.forest.nodes)
    norm = iforest.average_path(models.forest.sample_size) or 1.0
    log = read_stream(spark, source, "sensor_readings", files_per_trigger).where(~_is_late())
    cols = [c for c in dict.fromkeys(features + [signal]) if c not in ("cycle", "ts")]
    rows = log.select(
        "unit",
        "cycle",
        "ts",
        "received_at",
        *[F.when(F.isnan(F.col(c).cast("double")), F.lit(None).cast("double")).otherwise(F.col(c).cast("double")).alias(c) for c in cols],
    )
    # A stream-static join attaches each unit's forecast coefficients to its readings,
    # so nothing sized by the fleet is shipped with the state function.
    coefficients = models.coefficients.select("unit", F.col("c").alias("__c"), F.col("phi").alias("__phi"))
    rows = only_newest(rows, length, signal).join(coefficients, "unit", "left")
    state_ddl = "cycles array<int>, ts array<timestamp>, received array<timestamp>, " + ", ".join(
        f"v_{c} array<double>" for c in cols
    )

    def update(key, pdfs, state):
        unit = int(key[0])
        fresh = pd.concat(pdfs, ignore_index=True)
        c, phi = (None if pd.isna(v) else float(v) for v in fresh.loc[0, ["__c", "__phi"]])
        parts = [fresh[["unit", "cycle", "ts", "received_at", *cols]]]
        if state.exists:
            s = state.get
            parts.insert(0, pd.DataFrame({"unit": unit, "cycle": s[0], "ts": s[1], "received_at": s[2], **{c: s[3 + i] for i, c in enumerate(cols)}}))
        kept = newest_readings(pd.concat(parts, ignore_index=True), length, signal).reset_index(drop=True)
        state.update(
            (
                [int(c) for c in kept["cycle"]],
                list(pd.to_datetime(kept["ts"])),
                list(pd.to_datetime(kept["received_at"])),
                *[[None if pd.isna(v) else float(v) for v in kept[c]] for c in cols],
            )
        )
        values = kept[signal].dropna().to_numpy(dtype=float)
        forecast = None
        if c is not None and phi is not None and len(values) >= 2:
            forecast = float(values[-1] + c + phi * (values[-1] - values[-2]))
        score = None
        if len(kept) >= length:
            window = kept.iloc[-length:]
            z = []
            for f in features:
                mean, std = moments[f]
                x = window[f].to_numpy(dtype=float)
                z.append(np.where(np.isnan(x), np.nan, 0.0 if std in (None, 0) else (x - mean) / std))
            flat = np.column_stack(z).reshape(1, -1)
            raw = iforest.raw_scores(np.nan_to_num(flat, nan=0.0), forest, norm)[0]
            score = float(raw - offset)
        yield pd.DataFrame({"unit": [unit], "forecast": [forecast], "anomaly_score": [score]})

    scores = rows.groupBy("unit").applyInPandasWithState(
        update, StructType.fromDDL(FLEET_OUT), StructType.fromDDL(state_ddl), "Update", GroupStateTimeout.NoTimeout
    )
    writer = (
        scores.writeStream.outputMode("update")
        .option("checkpointLocation", run.checkpoint)
        .foreachBatch(_append_batches(run.sink("scores")))
    )
    _run(writer)


def fleet_scores(spark: SparkSession, run: StreamRun) -> DataFrame:
    sink = spark.read.parquet(run.sink("scores"))
    return latest_per_key(sink, ["unit"]).dropDuplicates(["unit"]).select("unit", "forecast", "anomaly_score")
