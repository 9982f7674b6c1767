"""Distributed running totals and row numbers, without a global window.

A window with ``orderBy`` and no ``partitionBy`` moves every row to one task. Here Spark deals the rows out
into ranges of the whole sort key instead, by a sample of it. Each range is summed on its own and shifted by the
sums of all earlier ranges, which form a small table. The number of ranges grows with the rows, and rows with
equal values are spread over ranges by the columns that break the tie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumenfold.session import new_output_dir
from lumenfold.sources.files import write_parquet

ROWS_PER_RANGE = 200_000


def _saved(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(write_parquet(df, new_output_dir(spark, "ordered")))


def running_totals(df: DataFrame, amount: Column, order: list[str], name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over this row and all before it by ``order``, within each ``partition_by`` value.

    ``order`` has to tell all rows apart, or those it doesn't may come in any order.
    """
    keys = list(partition_by or [])
    saved = _saved(df)
    ranges = -(-saved.count() // ROWS_PER_RANGE) or 1
    # Saved with their range, since sampling again could cut elsewhere.
    ranged = _saved(saved.repartitionByRange(ranges, *keys, *order).withColumn("__range", F.spark_partition_id()))
    earlier = Window.partitionBy(*keys).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy(*keys, "__range").agg(F.sum(amount).alias("__sum"))
    offsets = sums.select(*[F.col(k).alias(f"__{k}") for k in keys], F.col("__range").alias("__at"), F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__offset"))
    same = F.col("__range") == F.col("__at")
    for key in keys:
        same &= F.col(key).eqNullSafe(F.col(f"__{key}"))
    within = Window.partitionBy(*keys, "__range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranged.join(offsets, same).select(*df.columns, (F.col("__offset") + F.sum(amount).over(within)).alias(name))


def positions(df: DataFrame, order: list[str], name: str = "position") -> DataFrame:
    """Add ``name``: the number of each row by ``order``, from 1 without gaps."""
    return running_totals(df, F.lit(1).cast("long"), order, name)
