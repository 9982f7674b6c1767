"""Explicit schemas for the input tables and a reader that applies them.

Reading with a declared schema means a scan never infers types from data, the
job fails fast on a mismatched file, and Catalyst can prune columns and push
filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SENSOR_COLUMNS = ["setting1", "setting2", "setting3"] + [f"sensor{i}" for i in range(1, 22)]

SCHEMAS: dict[str, StructType] = {
    "mortality_rates": _schema(
        ("record_id", LongType()),
        ("region", StringType()),
        ("area_name", StringType()),
        ("year_text", StringType()),
        ("both_sexes", StringType()),
        ("male", StringType()),
        ("female", StringType()),
    ),
    "nutrition_survey": _schema(
        ("record_id", LongType()),
        ("area_name", StringType()),
        ("year_text", StringType()),
        ("early_initiation_pct", DoubleType()),
        ("exclusive_bf_6m", StringType()),
    ),
    "region_factors": _schema(
        ("region", StringType()),
        ("healthcare_access", DoubleType()),
        ("development_level", IntegerType()),
    ),
    "sensor_readings": _schema(
        ("unit", LongType()),
        ("cycle", IntegerType()),
        ("ts", TimestampType()),
        ("received_at", TimestampType()),
        *[(name, DoubleType()) for name in SENSOR_COLUMNS],
    ),
    "posts": _schema(
        ("post_id", LongType()),
        ("author_id", LongType()),
        ("posted_at", TimestampType()),
        ("text", StringType()),
        ("topic", StringType()),
    ),
    "lexicon_terms": _schema(
        ("term", StringType()),
        ("kind", StringType()),
        ("weight", DoubleType()),
    ),
    "pack_items": _schema(
        ("store_id", LongType()),
        ("item_id", LongType()),
        ("weight", IntegerType()),
        ("value", IntegerType()),
    ),
    "pack_budgets": _schema(
        ("store_id", LongType()),
        ("capacity", LongType()),
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
