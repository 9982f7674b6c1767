"""Budgeted item selection for every store: ingest, random candidates, local search, summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from lumenfold.functions.hashing import md5_uniform
from lumenfold.operators import selection as sel
from lumenfold.session import new_output_dir
from lumenfold.sources.files import read_csv_with_arrays, write_csv_with_arrays, write_parquet
from lumenfold.sources.tables import read_table

CANDIDATES = 10
CANDIDATE_SHARE = 0.5
SEED = 42
# Sensitivity grids: cooling rates for annealing, tabu list sizes for tabu search.
COOLING_RATES = (0.8, 0.85, 0.9, 0.95, 0.99)
TABU_SIZES = (5, 10, 15, 20, 25)
ITEM_COLUMNS = ["store_id", "item_id", "weight", "value", "capacity"]


def _reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    items = read_table(spark, data_dir, "pack_items").distinct()
    budgets = read_table(spark, data_dir, "pack_budgets")
    joined = items.join(budgets.withColumn("__has_budget", F.lit(True)), "store_id", "left")
    reason = (
        F.when(F.col("weight").isNull(), "null_weight")
        .when(F.col("weight") <= 0, "nonpositive_weight")
        .when(F.col("value").isNull(), "null_value")
        .when(F.col("value") < 0, "negative_value")
        .when(F.col("__has_budget").isNull(), "store_without_budget")
        .when(F.col("capacity").isNull(), "store_null_capacity")
        .when(F.col("capacity") < 0, "store_negative_capacity")
    )
    return joined.withColumn("reason", reason)


def clean_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid items of stores with a valid budget, with the store's capacity."""
    return _reasons(spark, data_dir).where(F.col("reason").isNull()).select(*ITEM_COLUMNS)


def valid_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores with a valid budget (store_id, capacity), whether or not they have valid items."""
    return read_table(spark, data_dir, "pack_budgets").where("store_id is not null and capacity >= 0").distinct()


def store_item_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate items and budgets, write the clean selection input and the quarantine with reasons."""
    tagged = _reasons(spark, data_dir).cache()
    root = new_output_dir(spark, "store_item_ingest")
    path = write_parquet(tagged.where(F.col("reason").isNull()).select(*ITEM_COLUMNS), f"{root}/items")
    write_parquet(
        tagged.where(F.col("reason").isNotNull()).select("store_id", "item_id", "weight", "value", "reason"),
        f"{root}/quarantine_items",
    )
    budgets = read_table(spark, data_dir, "pack_budgets")
    bad_stores = budgets.where(F.col("capacity").isNull() | (F.col("capacity") < 0)).select(
        "store_id",
        "capacity",
        F.when(F.col("capacity").isNull(), "null_capacity").otherwise("negative_capacity").alias("reason"),
    )
    unbudgeted = tagged.join(budgets, "store_id", "left_anti").select(
        "store_id", F.lit(None).cast("long").alias("capacity"), F.lit("no_budget").alias("reason")
    )
    write_parquet(bad_stores.unionByName(unbudgeted.distinct()), f"{root}/quarantine_stores")
    write_parquet(
        tagged.groupBy(F.coalesce(F.col("reason"), F.lit("valid")).alias("reason")).count(), f"{root}/counts"
    )
    tagged.unpersist()
    return spark.read.parquet(path).select(*ITEM_COLUMNS)


def random_selection_scores(spark: SparkSession, data_dir: str, candidates: int = CANDIDATES, seed: int = SEED) -> DataFrame:
    """Score seeded random candidate selections per store: weight, value and feasible value."""
    items = clean_items(spark, data_dir)
    aggs = []
    for c in range(1, candidates + 1):
        pick = md5_uniform(F.lit(seed), F.lit(c), F.col("item_id")) < CANDIDATE_SHARE
        aggs += [
            F.count_if(pick).alias(f"n{c}"),
            F.sum(F.when(pick, F.col("weight")).otherwise(0)).alias(f"w{c}"),
            F.sum(F.when(pick, F.col("value")).otherwise(0)).alias(f"v{c}"),
        ]
    per_store = valid_stores(spark, data_dir).join(items.groupBy("store_id").agg(*aggs), "store_id", "left").fillna(0)
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("candidate"),
                F.col(f"n{c}").cast("long").alias("chosen"),
                F.col(f"w{c}").cast("long").alias("total_weight"),
                F.col(f"v{c}").cast("long").alias("total_value"),
            )
            for c in range(1, candidates + 1)
        ]
    )
    long = per_store.select("store_id", "capacity", F.explode(cells).alias("s")).select("store_id", "capacity", "s.*")
    return long.select(
        "store_id",
        "candidate",
        "chosen",
        "total_weight",
        "total_value",
        F.when(F.col("total_weight") <= F.col("capacity"), F.col("total_value")).otherwise(F.lit(0)).cast("long").alias("fitness"),
    )


RUN_COLUMNS = ["store_id", "run", "chosen", "total_weight", "value", "seconds", "trace"]


def store_selection_annealing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten seeded simulated-annealing runs per store."""
    return sel.solve_runs(clean_items(spark, data_dir), "annealing", stores=valid_stores(spark, data_dir)).select(*RUN_COLUMNS)


def store_selection_tabu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten seeded tabu-search runs per store."""
    return sel.solve_runs(clean_items(spark, data_dir), "tabu", stores=valid_stores(spark, data_dir)).select(*RUN_COLUMNS)


def store_selection_optimum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact best value per store, with the best annealing and tabu values and their share of it.

    The exact value comes from dynamic programming over the store's capacity;
    the shares tell how close ten local-search runs come to it.
    """
    items = clean_items(spark, data_dir).cache()
    stores = valid_stores(spark, data_dir)
    optima = stores.join(sel.exact_optima(items).drop("capacity"), "store_id", "left").fillna(0)
    runs = sel.solve_runs(items, "annealing", stores=stores).select("store_id", F.lit("annealing").alias("algorithm"), "value").unionByName(
        sel.solve_runs(items, "tabu", stores=stores).select("store_id", F.lit("tabu").alias("algorithm"), "value")
    )
    best = runs.groupBy("store_id").pivot("algorithm", ["annealing", "tabu"]).agg(F.max("value"))

    def share(c: str):
        return F.when(F.col("optimum") > 0, F.col(c) / F.col("optimum"))

    return optima.join(best, "store_id", "left").select(
        "store_id",
        "items",
        "total_weight",
        "capacity",
        "optimum",
        F.col("annealing").cast("long").alias("best_annealing"),
        F.col("tabu").cast("long").alias("best_tabu"),
        share("annealing").alias("annealing_share"),
        share("tabu").alias("tabu_share"),
    )


def _all_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    items = clean_items(spark, data_dir).cache()
    stores = valid_stores(spark, data_dir)
    runs = (
        sel.solve_runs(items, "annealing", stores=stores).select(F.lit("annealing").alias("algorithm"), *RUN_COLUMNS)
        .unionByName(sel.solve_runs(items, "tabu", stores=stores).select(F.lit("tabu").alias("algorithm"), *RUN_COLUMNS))
    )
    path = write_parquet(runs, f"{new_output_dir(spark, 'selection_runs')}/runs")
    return spark.read.parquet(path)


def selection_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and algorithm: best, mean and worst value, mean time and the best run."""
    runs = _all_runs(spark, data_dir)
    return runs.groupBy("store_id", "algorithm").agg(
        F.max("value").alias("best_value"),
        F.avg("value").alias("mean_value"),
        F.min("value").alias("worst_value"),
        F.avg("seconds").alias("mean_seconds"),
        F.min_by("run", F.struct(-F.col("value"), F.col("run"))).alias("best_run"),
    )


def best_run_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole record of the best run per store and algorithm (lowest run on ties)."""
    runs = _all_runs(spark, data_dir)
    w = Window.partitionBy("store_id", "algorithm").orderBy(F.desc("value"), "run")
    return runs.withColumn("rk", F.row_number().over(w)).where("rk = 1").select(
        "store_id", "algorithm", "run", "value", "total_weight", "chosen", "trace"
    )


def selection_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean best value of ten runs per store for each cooling rate and each tabu list size."""
    items = clean_items(spark, data_dir).cache()
    stores = valid_stores(spark, data_dir)
    annealing = sel.solve_runs(items, "annealing", param_values=list(COOLING_RATES), stores=stores).select(
        F.lit("annealing").alias("algorithm"), F.lit("cooling_rate").alias("parameter"), "store_id", "param_value", "value"
    )
    tabu = sel.solve_runs(items, "tabu", param_values=[float(s) for s in TABU_SIZES], stores=stores).select(
        F.lit("tabu").alias("algorithm"), F.lit("tabu_size").alias("parameter"), "store_id", "param_value", "value"
    )
    return (
        annealing.unionByName(tabu)
        .groupBy("store_id", "algorithm", "parameter", "param_value")
        .agg(F.avg("value").alias("mean_value"))
    )


RUN_RECORD_SCHEMA = StructType(
    [
        StructField("store_id", LongType()),
        StructField("run", IntegerType()),
        StructField("chosen", ArrayType(LongType())),
        StructField("total_weight", LongType()),
        StructField("value", LongType()),
        StructField("seconds", DoubleType()),
        StructField("trace", ArrayType(LongType())),
    ]
)


def selection_runs_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write annealing run records as CSV with bracketed array cells and read them back."""
    root = new_output_dir(spark, "selection_runs_export")
    runs_path = write_parquet(store_selection_annealing(spark, data_dir), f"{root}/runs")
    runs = spark.read.parquet(runs_path)
    path = write_csv_with_arrays(runs, f"{root}/csv")
    return read_csv_with_arrays(spark, path, RUN_RECORD_SCHEMA)
