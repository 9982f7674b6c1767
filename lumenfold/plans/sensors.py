"""Fleet telemetry jobs: ingest, describe, standardise, window, test, forecast and score.

Every unit of the fleet is handled at once: windows are partitioned by unit,
statistics are grouped by unit, and fitted models are small tables (ARIMA
coefficients per unit, isolation-forest nodes) applied by projection.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from lumenfold.functions.hashing import md5_uniform
from lumenfold.operators import isolation_forest as iforest
from lumenfold.operators import least_squares as ols
from lumenfold.operators import timeseries as ts
from lumenfold.operators.arima_order import arima_order_by_unit
from lumenfold.operators.quantiles import exact_percentiles
from lumenfold.operators.sequences import DEFAULT_BUCKET_WIDTH, chunk_window, halo_chunks, with_positions
from lumenfold.session import new_output_dir
from lumenfold.sources.files import read_json_lines, read_whitespace_rows, write_json_lines, write_parquet
from lumenfold.sources.tables import SENSOR_COLUMNS, read_table
from lumenfold.sources.versions import current_version, publish

KEY = ["unit", "cycle", "ts"]
# The eleven model features, in window order.
MODEL_FEATURES = [
    "cycle",
    "sensor2",
    "sensor3",
    "sensor4",
    "sensor7",
    "sensor11",
    "sensor12",
    "sensor15",
    "setting1",
    "setting2",
    "setting3",
]
DEFAULT_SIGNAL = "sensor11"
SEQUENCE_LENGTH = 50
UNIT_BUCKETS = 64
FOREST_TREES = 100
FOREST_SAMPLES = 256
CONTAMINATION = 0.1
# Readings that arrive more than this many hours after their event time are late.
LATE_AFTER_HOURS = 6
WEAR_FOLDS = 5
WEAR_SEED = 42
CLEAN_COLUMNS = ["unit", "cycle", "ts", "accepted_at"] + SENSOR_COLUMNS


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings")


def latest_arrivals(log: DataFrame, columns: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
    """One row per (unit, cycle, ts): the latest arrival, with NaN turned into NULL.

    ``columns`` limits the measurements carried (all by default). Each one is
    taken from the latest arrival on its own, so measurements that a job doesn't
    use are neither read nor shuffled. ``keep`` names columns that follow from the key.
    """
    columns = SENSOR_COLUMNS if columns is None else list(columns)
    key = [*KEY, *(keep or [])]
    latest = log.groupBy(*key).agg(F.max("received_at").alias("accepted_at"), *[F.max_by(c, "received_at").alias(c) for c in columns])
    return latest.select(*key, "accepted_at", *[F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(F.col(c)).alias(c) for c in columns])


def clean_readings(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return latest_arrivals(readings(spark, data_dir), columns)


def model_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings with the model's features and ``stretch``, the part of its unit's cycles that a reading lies in.

    The log is laid out by unit and stretch once, which serves both the choice of the latest arrivals and their numbering.
    """
    stretch = F.floor(F.col("cycle") / DEFAULT_BUCKET_WIDTH)
    log = readings(spark, data_dir).select(*KEY, "received_at", *[f for f in MODEL_FEATURES if f not in KEY], stretch.alias("stretch"))
    return latest_arrivals(log.repartition("unit", "stretch"), [f for f in MODEL_FEATURES if f not in KEY], ["stretch"])


def in_order(clean: DataFrame) -> DataFrame:
    """``clean`` with each reading's position in its unit; uses up the ``stretch`` of :func:`model_readings` if there is one."""
    if "stretch" in clean.columns:
        return with_positions(clean, ["unit"], ["cycle", "ts"], F.col("stretch")).drop("stretch")
    return with_positions(clean, ["unit"], ["cycle", "ts"])


@dataclass
class SensorIngestResult:
    path: str
    counts: dict


def run_sensor_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> SensorIngestResult:
    """Write the clean table partitioned by unit bucket and report what was dropped.

    A rerun into the same ``out_dir`` replaces its current version.
    """
    log = readings(spark, data_dir)
    clean = latest_arrivals(log)
    root = new_output_dir(spark, "sensor_ingest", out_dir)
    path = write_clean(clean, root)
    stats = log.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(*KEY, "received_at").alias("distinct_arrivals"),
        F.count_distinct(*KEY).alias("readings"),
    ).first()
    counts = {
        "rows_read": stats["rows"],
        "duplicates_dropped": stats["rows"] - stats["distinct_arrivals"],
        "resends_superseded": stats["distinct_arrivals"] - stats["readings"],
        "rows_written": stats["readings"],
    }
    write_parquet(spark.createDataFrame([tuple(counts.values())], ", ".join(f"{k} bigint" for k in counts)), f"{root}/counts")
    if out_dir:
        publish(spark, out_dir, root)
    return SensorIngestResult(path, counts)


def write_clean(clean: DataFrame, root: str) -> str:
    bucketed = clean.withColumn("unit_bucket", F.pmod(F.col("unit"), F.lit(UNIT_BUCKETS)))
    return write_parquet(bucketed, f"{root}/clean", ["unit_bucket"])


def run_sensor_update(spark: SparkSession, new_log: DataFrame, out_dir: str) -> str:
    """Merge new log rows into the current version of ``out_dir`` and publish the result; returns the clean table's path."""
    current = spark.read.parquet(f"{current_version(spark, out_dir)}/clean")
    root = new_output_dir(spark, "sensor_ingest", out_dir)
    path = write_clean(upsert_readings(current, new_log), root)
    publish(spark, out_dir, root)
    return path


def upsert_readings(current: DataFrame, new_log: DataFrame) -> DataFrame:
    """Merge new log rows into a clean table by (unit, cycle, ts), keeping the latest arrival."""
    incoming = new_log.withColumnRenamed("received_at", "accepted_at").select(*CLEAN_COLUMNS)
    merged = current.select(*CLEAN_COLUMNS).unionByName(incoming)
    return latest_arrivals(merged.withColumnRenamed("accepted_at", "received_at"))


def sensor_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean telemetry: exact duplicates dropped, latest resend kept, NaN as NULL."""
    result = run_sensor_ingest(spark, data_dir)
    return spark.read.parquet(result.path).select(*CLEAN_COLUMNS)


def load_text_log(spark: SparkSession, path: str) -> DataFrame:
    """Load a telemetry log without header, its fields separated by white space and named by position.

    Anything that isn't a number is NULL, blank lines give no row, and repeated lines stay. The loaded table is written
    and read back.
    """
    values = [*[f"sensor{i}" for i in range(1, 22)], *[f"setting{i}" for i in range(1, 4)]]
    schema = StructType([StructField("unit", LongType()), StructField("cycle", IntegerType()), *[StructField(c, DoubleType()) for c in values]])
    rows = read_whitespace_rows(spark, path, schema)
    rows = rows.select("unit", "cycle", *[F.nanvl(c, F.lit(None).cast("double")).alias(c) for c in values])
    return spark.read.schema(schema).parquet(write_parquet(rows, new_output_dir(spark, "sensor_text_log")))


def sensor_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of every numeric column of the clean telemetry."""
    # One narrow row per value; these are counted where they are read.
    named = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in SENSOR_COLUMNS])
    path = write_parquet(clean_readings(spark, data_dir).select(*SENSOR_COLUMNS), new_output_dir(spark, "sensor_describe"))
    values = spark.read.parquet(path).select(F.inline(named))
    stats = values.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quartiles = exact_percentiles(values, "column_name", "value", (0.25, 0.5, 0.75)).drop("n")
    shares = [F.get("percentiles", F.lit(i)).alias(name) for i, name in enumerate(("p25", "p50", "p75"))]
    columns = spark.createDataFrame([(c,) for c in SENSOR_COLUMNS], "column_name string")
    found = columns.join(stats, "column_name", "left").join(quartiles, "column_name", "left").fillna(0, ["count"])
    return found.select("column_name", "count", "mean", "std", "min", *shares, "max")


def feature_moments(clean: DataFrame, features: list[str] = MODEL_FEATURES) -> dict[str, tuple]:
    """Fleet-wide mean and population std of each feature (one aggregate; a few numbers reach the driver)."""
    row = clean.agg(
        *[F.avg(F.col(f).cast("double")).alias(f"{f}__m") for f in features],
        *[F.stddev_pop(F.col(f).cast("double")).alias(f"{f}__s") for f in features],
    ).first()
    return {f: (row[f"{f}__m"], row[f"{f}__s"]) for f in features}


def standardized(
    clean: DataFrame, features: list[str] = MODEL_FEATURES, moments: dict | None = None, keep: list[str] | None = None
) -> DataFrame:
    """z-scores of ``features`` with fleet-wide mean and population std (0 for a constant column), beside the key and ``keep``."""
    moments = moments or feature_moments(clean, features)
    cols = []
    for f in features:
        mean, std = moments[f]
        x = F.col(f).cast("double")
        if std is None or std == 0:
            z = F.when(x.isNotNull(), F.lit(0.0))
        else:
            z = (x - F.lit(mean)) / F.lit(std)
        cols.append(z.alias(f"z_{f}"))
    return clean.select(*KEY, *(keep or []), *cols)


def sensor_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven model features standardised fleet-wide."""
    return standardized(clean_readings(spark, data_dir))


def sensor_first_difference(spark: SparkSession, data_dir: str, signal: str = DEFAULT_SIGNAL) -> DataFrame:
    """First difference of a signal within each unit, ordered by cycle then time.

    Positions and one-row halos keep every window partition bounded, so a
    unit holding a large share of the log is spread over many tasks.
    """
    clean = clean_readings(spark, data_dir, [signal]).select(*KEY, F.col(signal).alias("x"))
    chunks = halo_chunks(with_positions(clean, ["unit"], ["cycle", "ts"]), halo=1)
    w = chunk_window(["unit"])
    return (
        chunks.select(*KEY, "pos", "home", "x", F.lag("x", 1).over(w).alias("prev"))
        .where(F.col("home") & (F.col("pos") > 0))
        .select(*KEY, (F.col("x") - F.col("prev")).alias("diff"))
    )


def windows_of(clean: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Every full window of ``length`` consecutive standardised readings per unit, flattened time-major.

    Windows are evaluated per (unit, chunk of positions) with the previous
    ``length - 1`` rows copied into each chunk, so no task holds a whole unit.
    """
    # Measured values are dealt out and standardised afterwards, since the many digits of z-scores hardly compress.
    chunks = halo_chunks(in_order(clean), halo=length - 1).repartition("unit", "chunk")
    z = standardized(chunks, moments=feature_moments(clean), keep=["pos", "chunk", "home"])
    row = F.array(*[F.col(f"z_{f}") for f in MODEL_FEATURES])
    frame = chunk_window(["unit"]).rowsBetween(1 - length, Window.currentRow)
    return (
        z.select(*KEY, "pos", "chunk", "home", row.alias("row"))
        .select(
            "unit",
            F.col("cycle").alias("end_cycle"),
            F.col("ts").alias("end_ts"),
            "pos",
            "home",
            F.collect_list("row").over(frame).alias("rows"),
        )
        .where(F.col("home") & (F.col("pos") >= length - 1))
        .select("unit", "end_cycle", "end_ts", F.flatten("rows").alias("features"))
    )


def sensor_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every full window of 50 standardised readings per unit (550 values, time-major)."""
    return windows_of(model_readings(spark, data_dir))


def latest_windows_of(z: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """The newest full window of each unit, built from its last ``length`` readings only.

    Positions come from bounded partitions; the per-unit row count picks the
    last ``length`` rows, so the final group per unit holds ``length`` rows.
    """
    row = F.array(*[F.col(f"z_{f}") for f in MODEL_FEATURES])
    staged = with_positions(z.select("unit", "cycle", "ts", row.alias("row")), ["unit"], ["cycle", "ts"])
    sizes = staged.groupBy("unit").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= length)
    last = staged.join(sizes, "unit").where(F.col("pos") >= F.col("n") - length)
    grouped = last.groupBy("unit").agg(
        F.sort_array(F.collect_list(F.struct("pos", "cycle", "ts", "row"))).alias("rows"),
        F.max_by(F.struct("cycle", "ts"), "pos").alias("end"),
    )
    return grouped.select(
        "unit",
        F.col("end.cycle").alias("end_cycle"),
        F.col("end.ts").alias("end_ts"),
        F.flatten(F.transform("rows", lambda r: r["row"])).alias("features"),
    )


def latest_window_per_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest full 50-reading window of each unit; units with fewer readings are absent."""
    return latest_windows_of(standardized(clean_readings(spark, data_dir)))


# ---------------------------------------------------------------------------
# Unit-root test, differencing, ARIMA


def signal_series(spark: SparkSession, data_dir: str, signal: str = DEFAULT_SIGNAL) -> DataFrame:
    return ts.ordered_signal(clean_readings(spark, data_dir, [signal]), signal)


def saved_series(spark: SparkSession, data_dir: str, signal: str) -> DataFrame:
    """The signal's series written once, for jobs that read it several times."""
    path = write_parquet(signal_series(spark, data_dir, signal), new_output_dir(spark, "signal_series"))
    return spark.read.parquet(path)


def every_unit(spark: SparkSession, data_dir: str, results: DataFrame, **constants: int) -> DataFrame:
    """Add a row for each unit of the log that ``results`` lacks because its signal has no value at all.

    ``constants`` names the columns that such a row still fills; the others are null.
    """
    units = readings(spark, data_dir).select("unit").distinct()
    found = units.join(results.withColumn("__found", F.lit(True)), "unit", "left")
    filled = [F.when(F.col("__found"), F.col(c)).otherwise(constants[c]).cast(results.schema[c].dataType).alias(c) if c in constants else c for c in results.columns]
    return found.select(*filled)


def unit_adf_test(spark: SparkSession, data_dir: str, signal: str = DEFAULT_SIGNAL) -> DataFrame:
    """Augmented Dickey-Fuller test with a constant for the signal of every unit."""
    return every_unit(spark, data_dir, ts.adf_by_unit(saved_series(spark, data_dir, signal)), n=0)


def unit_stationary_series(spark: SparkSession, data_dir: str, signal: str = DEFAULT_SIGNAL) -> DataFrame:
    """Each unit's signal, differenced once unless its unit-root test rejects at 5%."""
    series = saved_series(spark, data_dir, signal)
    verdict = ts.adf_by_unit(series).select(
        "unit", (F.col("p_value").isNull() | (F.col("p_value") > 0.05)).alias("differenced")
    )
    chunks = halo_chunks(with_positions(series, ["unit"], ["cycle", "ts"]), halo=1)
    lagged = chunks.select(*KEY, "pos", "home", "value", F.lag("value", 1).over(chunk_window(["unit"])).alias("prev"))
    joined = lagged.where("home").join(verdict, "unit")
    return joined.where(~F.col("differenced") | (F.col("pos") > 0)).select(
        *KEY,
        "differenced",
        F.when(F.col("differenced"), F.col("value") - F.col("prev")).otherwise(F.col("value")).alias("value"),
    )


def unit_arima_order(spark: SparkSession, data_dir: str, signal: str = DEFAULT_SIGNAL) -> DataFrame:
    """Stepwise ARIMA order per unit with one difference, by AIC."""
    placed = with_positions(saved_series(spark, data_dir, signal), ["unit"], ["cycle", "ts"]).select("unit", "pos", "value")
    placed = spark.read.parquet(write_parquet(placed, new_output_dir(spark, "unit_arima_order")))
    return every_unit(spark, data_dir, arima_order_by_unit(placed), d=1)


def unit_forecast(spark: SparkSession, data_dir: str, signal: str = DEFAULT_SIGNAL, steps: int = 1) -> DataFrame:
    """Next-step forecast per unit from ARIMA(1,1,0) fitted by conditional least squares."""
    forecast = ts.ar1_difference_forecast(saved_series(spark, data_dir, signal), steps)
    return every_unit(spark, data_dir, forecast, step=1)


def unit_adf_lag_order(spark: SparkSession, data_dir: str, signal: str = DEFAULT_SIGNAL) -> DataFrame:
    """The largest lag each unit's unit-root test considers and the one it chooses by AIC."""
    limit = F.when(F.col("used_lag").isNotNull(), ts.adf_lag_limit(F.col("n")))
    return unit_adf_test(spark, data_dir, signal).select("unit", "n", limit.alias("max_lag"), "used_lag")


def unit_forecast_backtest(spark: SparkSession, data_dir: str, signal: str = DEFAULT_SIGNAL) -> DataFrame:
    """One-step errors of the forecaster on the newest fifth of each unit's readings, beside a forecast of no change."""
    tested = ts.one_step_backtest(saved_series(spark, data_dir, signal))
    return every_unit(spark, data_dir, tested, n=0, test_points=0)


# ---------------------------------------------------------------------------
# Isolation forest


@dataclass
class ForestModel:
    """A saved forest with all that scoring new windows needs, and the scores of the windows it was fitted on."""

    nodes: DataFrame
    sample_size: int
    offset: float
    moments: dict[str, tuple[float, float]]
    scores: DataFrame


def placed_readings(spark: SparkSession, clean: DataFrame, root: str, signal: str = DEFAULT_SIGNAL) -> DataFrame:
    """Save the model's columns of ``clean`` once, with each reading's position in its unit."""
    columns = [c for c in dict.fromkeys([*MODEL_FEATURES, signal]) if c not in KEY]
    placed = in_order(clean.select(*KEY, *columns, *[c for c in clean.columns if c == "stretch"]))
    return spark.read.parquet(write_parquet(placed, f"{root}/readings"))


def sampled_windows(z: DataFrame, length: int = SEQUENCE_LENGTH) -> tuple[DataFrame, int]:
    """The flattened windows that the forest's trees grow on; only these are ever built."""
    ends = z.where(F.col("pos") >= length - 1).select("unit", F.col("cycle").alias("end_cycle"), F.col("ts").alias("end_ts"), F.col("pos").alias("end_pos"))
    chosen, sample_size = iforest.draw_samples(ends, ["unit", "end_cycle", "end_ts"], FOREST_TREES, FOREST_SAMPLES)
    # At most FOREST_TREES * FOREST_SAMPLES windows are chosen; sent to every task under the one or two stretches of
    # positions that they touch, they find their rows without moving the others.
    stretch = F.explode(F.sequence(F.floor((F.col("end_pos") - (length - 1)) / length), F.floor(F.col("end_pos") / length))).alias("stretch")
    members = F.broadcast(chosen.select("tree", "unit", "end_pos", stretch))
    rows = z.select("unit", "pos", F.floor(F.col("pos") / length).alias("stretch"), F.array(*[F.col(f"z_{f}") for f in MODEL_FEATURES]).alias("row"))
    found = rows.join(members, ["unit", "stretch"]).where(F.col("pos").between(F.col("end_pos") - (length - 1), F.col("end_pos")))
    windows = found.groupBy("tree", "unit", "end_pos").agg(F.sort_array(F.collect_list(F.struct("pos", "row"))).alias("rows"))
    return windows.select("tree", F.flatten(F.transform("rows", lambda r: r["row"])).alias("features")), sample_size


def fit_forest(spark: SparkSession, placed: DataFrame, root: str, length: int = SEQUENCE_LENGTH) -> ForestModel:
    """Fit the forest on the windows of ``placed`` readings, score them all, and save nodes, scores and parameters.

    The parameters are one row per feature: its mean and standard deviation, with the sample size and the offset,
    the 10th percentile of the raw scores.
    """
    moments = feature_moments(placed)
    z = standardized(placed, moments=moments, keep=["pos"])
    sample, sample_size = sampled_windows(z, length)
    nodes = spark.read.parquet(write_parquet(iforest.grow_trees(sample, sample_size), f"{root}/nodes"))
    raw = iforest.score_windows(halo_chunks(z, halo=length - 1), [f"z_{f}" for f in MODEL_FEATURES], length, nodes, sample_size)
    raw = spark.read.parquet(write_parquet(raw, f"{root}/raw"))
    offset = raw.agg(F.percentile_approx("raw", CONTAMINATION, 100000)).first()[0]
    parameters = [(f, *moments[f], sample_size, offset) for f in MODEL_FEATURES]
    write_parquet(spark.createDataFrame(parameters, "feature string, mean double, std double, sample_size int, offset double"), f"{root}/parameters")
    return ForestModel(nodes, sample_size, offset, moments, raw.withColumn("score", F.col("raw") - F.lit(offset)))


def load_forest(spark: SparkSession, root: str) -> ForestModel:
    """Read back what :func:`fit_forest` saved below ``root``."""
    parameters = spark.read.parquet(f"{root}/parameters").collect()
    sample_size, offset = parameters[0].sample_size, parameters[0].offset
    scores = spark.read.parquet(f"{root}/raw").withColumn("score", F.col("raw") - F.lit(offset))
    return ForestModel(spark.read.parquet(f"{root}/nodes"), sample_size, offset, {p.feature: (p.mean, p.std) for p in parameters}, scores)


def fleet_forest(spark: SparkSession, data_dir: str, name: str) -> ForestModel:
    root = new_output_dir(spark, name)
    return fit_forest(spark, placed_readings(spark, model_readings(spark, data_dir), root), root)


def fleet_isolation_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isolation forest of 100 trees on the fleet's 550-value windows; returns the saved node table."""
    return fleet_forest(spark, data_dir, "isolation_forest").nodes


def window_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomaly score of every window: raw isolation score minus its 10th percentile (negative is anomalous)."""
    return fleet_forest(spark, data_dir, "window_anomaly_scores").scores.select("unit", "end_cycle", "end_ts", "raw", "score")


def fleet_window_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean anomaly score of each unit's windows per UTC day of their last reading, to watch units drift."""
    scores = fleet_forest(spark, data_dir, "fleet_window_drift").scores
    day = F.to_date(F.to_utc_timestamp("end_ts", F.current_timezone())).alias("day")
    return scores.groupBy("unit", day).agg(F.count(F.lit(1)).alias("windows"), F.avg("score").alias("mean_score"))


def anomaly_episodes_of(scores: DataFrame) -> DataFrame:
    """Unbroken runs of anomalous windows per unit, from (unit, end_cycle, end_ts, pos, score).

    Within a run, a window's position and its rank among the unit's anomalous windows grow together, so their
    difference names the run and no task holds a whole unit.
    """
    ranked = with_positions(scores.where("score < 0"), ["unit"], ["pos"], pos_col="rank")
    end = F.struct("end_cycle", "end_ts")
    runs = ranked.groupBy("unit", (F.col("pos") - F.col("rank")).alias("run")).agg(
        F.min_by(end, "pos").alias("first"),
        F.max_by(end, "pos").alias("last"),
        F.max("pos").alias("last_pos"),
        F.count(F.lit(1)).alias("windows"),
        F.min("score").alias("lowest_score"),
    )
    newest = scores.groupBy("unit").agg(F.max("pos").alias("newest_pos"))
    return runs.join(newest, "unit").select(
        "unit",
        F.col("first.end_cycle").alias("start_cycle"),
        F.col("first.end_ts").alias("start_ts"),
        F.col("last.end_cycle").alias("end_cycle"),
        F.col("last.end_ts").alias("end_ts"),
        "windows",
        "lowest_score",
        (F.col("last_pos") == F.col("newest_pos")).alias("ongoing"),
    )


def fleet_anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episodes of anomalous windows per unit; those that include a unit's newest window go to an alert table."""
    root = new_output_dir(spark, "fleet_anomaly_episodes")
    episodes = anomaly_episodes_of(fleet_forest(spark, data_dir, "episode_forest").scores)
    episodes = spark.read.parquet(write_parquet(episodes, f"{root}/episodes"))
    write_parquet(episodes.where("ongoing"), f"{root}/alerts")
    return episodes


def anomalies_by_life_tenth(scores: DataFrame) -> DataFrame:
    """Windows and anomalous ones in each tenth of their machines' lives, from (unit, pos, score).

    A unit's newest window ends at its last reading, so the windows alone tell how many readings a unit has.
    """
    lives = scores.groupBy("unit").agg((F.max("pos") + 1).alias("readings"))
    tenth = F.expr("CAST((10 * (pos + 1) + readings - 1) DIV readings AS INT)").alias("life_tenth")
    counts = scores.join(lives, "unit").groupBy(tenth).agg(F.count(F.lit(1)).alias("windows"), F.count_if(F.col("score") < 0).alias("anomalous_windows"))
    tenths = scores.sparkSession.range(1, 11).select(F.col("id").cast("int").alias("life_tenth"))
    found = tenths.join(counts, "life_tenth", "left").fillna(0, ["windows", "anomalous_windows"])
    return found.withColumn("anomalous_share", F.when(F.col("windows") > 0, F.col("anomalous_windows") / F.col("windows")))


def anomaly_alert_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of anomalous windows in each tenth of a machine's life, to see whether the scores warn before a failure."""
    return anomalies_by_life_tenth(fleet_forest(spark, data_dir, "anomaly_alert_timing").scores)


# ---------------------------------------------------------------------------
# Wear of machines


def life_used(clean: DataFrame) -> DataFrame:
    """Readings with ``actual``, the share of its life a unit has used, and ``fold``, the same for all readings of a unit.

    A unit's last cycle counts as the end of its life.
    """
    lives = clean.groupBy("unit").agg(F.max("cycle").alias("last_cycle"))
    fold = (F.floor(md5_uniform(WEAR_SEED, F.col("unit")) * WEAR_FOLDS) + 1).cast("int")
    return clean.join(lives, "unit").select(*clean.columns, fold.alias("fold"), (F.col("cycle") / F.col("last_cycle")).alias("actual"))


def unit_wear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of its life a machine has used, predicted from its sensors by a model of other machines.

    Units are dealt into folds, and each fold is predicted by a least-squares model of the others. A missing value counts
    as its training mean. The models are saved: per fold, each predictor's mean and coefficient, and the target's mean.
    """
    root = new_output_dir(spark, "unit_wear_model")
    rows = life_used(clean_readings(spark, data_dir).select(*KEY, *SENSOR_COLUMNS))
    rows = spark.read.schema(rows.schema).parquet(write_parquet(rows, f"{root}/readings"))
    models = ols.fit_leaving_out(rows, SENSOR_COLUMNS, "actual", "fold")
    terms = [(fold, *term) for fold, m in models.items() for term in [("actual", m.target_mean, None), *zip(m.predictors, m.means, m.coefficients)]]
    write_parquet(spark.createDataFrame(terms, "fold int, term string, mean double, coefficient double"), f"{root}/models")
    predicted = rows.select(*KEY, "fold", "actual", ols.predict_grouped(models, "fold").alias("predicted"))
    within = F.when(F.col("predicted") < 0, 0.0).when(F.col("predicted") > 1, 1.0).otherwise(F.col("predicted"))
    return predicted.withColumn("predicted", within)


def unit_sensor_shift(spark: SparkSession, data_dir: str, recent: int = SEQUENCE_LENGTH) -> DataFrame:
    """How far each sensor's newest readings lie from the unit's earlier ones, in standard deviations of the earlier ones."""
    sensors = [c for c in SENSOR_COLUMNS if c.startswith("sensor")]
    path = write_parquet(clean_readings(spark, data_dir, sensors), new_output_dir(spark, "unit_sensor_shift"))
    clean = spark.read.parquet(path)
    sizes = clean.groupBy("unit").agg(F.count(F.lit(1)).alias("readings"))
    placed = with_positions(clean, ["unit"], ["cycle", "ts"]).join(sizes, "unit")
    named = F.array(*[F.struct(F.lit(c).alias("sensor"), F.col(c).alias("value")) for c in sensors])
    values = placed.select("unit", (F.col("pos") >= F.col("readings") - recent).alias("is_recent"), F.inline(named))
    earlier = F.when(~F.col("is_recent"), F.col("value"))
    moments = values.groupBy("unit", "sensor").agg(
        F.avg(F.when(F.col("is_recent"), F.col("value"))).alias("recent_mean"),
        F.avg(earlier).alias("earlier_mean"),
        F.stddev_samp(earlier).alias("deviation"),
        (F.min(earlier) < F.max(earlier)).alias("varies"),
    )
    shift = F.when(F.col("varies"), (F.col("recent_mean") - F.col("earlier_mean")) / F.col("deviation"))
    return moments.select("unit", "sensor", "recent_mean", "earlier_mean", shift.alias("shift"))


@dataclass
class FleetModels:
    forest: ForestModel
    coefficients: DataFrame


def fit_fleet_models(spark: SparkSession, placed: DataFrame, root: str, signal: str = DEFAULT_SIGNAL) -> FleetModels:
    """Fit the per-unit forecaster and the fleet forest on ``placed`` readings and save both."""
    coefficients = ts.ar1_difference_forecast(ts.ordered_signal(placed, signal), 1).select("unit", "c", "phi", "forecast")
    path = write_parquet(coefficients, f"{root}/forecaster")
    return FleetModels(fit_forest(spark, placed, root), spark.read.parquet(path))


def load_fleet_models(spark: SparkSession, root: str) -> FleetModels:
    """Read back what :func:`fit_fleet_models` saved below ``root``."""
    return FleetModels(load_forest(spark, root), spark.read.parquet(f"{root}/forecaster"))


def fleet_health_of(spark: SparkSession, clean: DataFrame, root: str, signal: str = DEFAULT_SIGNAL) -> DataFrame:
    placed = placed_readings(spark, clean, root, signal)
    models = fit_fleet_models(spark, placed, root, signal)
    newest = models.forest.scores.groupBy("unit").agg(F.max_by("score", "pos").alias("anomaly_score"))
    units = placed.select("unit").distinct()
    out = units.join(models.coefficients.select("unit", "forecast"), "unit", "left").join(newest, "unit", "left")
    return out.select("unit", "forecast", "anomaly_score", (F.col("anomaly_score") < 0).alias("is_anomalous"))


def fleet_health(spark: SparkSession, data_dir: str, signal: str = DEFAULT_SIGNAL) -> DataFrame:
    """One row per unit: next-step forecast and the anomaly score of its newest window."""
    root = new_output_dir(spark, "fleet_health")
    health = fleet_health_of(spark, model_readings(spark, data_dir) if signal in MODEL_FEATURES else clean_readings(spark, data_dir), root, signal)
    path = write_parquet(health, f"{root}/health")
    return spark.read.parquet(path)


SCORE_RECORD_SCHEMA = StructType(
    [
        StructField("unit", LongType()),
        StructField("prediction", DoubleType()),
        StructField("anomaly_score", DoubleType()),
    ]
)


def score_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-unit forecasts and anomaly scores as JSON lines and read them back."""
    health = fleet_health(spark, data_dir)
    records = health.select("unit", F.col("forecast").alias("prediction"), "anomaly_score")
    path = write_json_lines(records, new_output_dir(spark, "score_json"))
    return read_json_lines(spark, path, SCORE_RECORD_SCHEMA)


def on_time(log: DataFrame, hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Readings that arrived at most ``hours`` after their event time."""
    return log.where(F.col("received_at") <= F.col("ts") + F.expr(f"INTERVAL {int(hours)} HOURS"))
