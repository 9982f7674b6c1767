"""Column expressions and table helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenfold.session import new_output_dir

# Characters that separate words; every other character belongs to a word.
SEPARATORS = " \t\n\x0b\f\r"
SEPARATOR_REGEX = r"[\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    """The words of a text in order; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATOR_REGEX), "")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only, whatever the locale or script."""
    return F.translate(text, UPPER, UPPER.lower())


def hash_unit(*columns: Column) -> Column:
    """A number in (0, 1) that depends only on the given values, so reruns and retries agree."""
    bits = F.shiftrightunsigned(F.xxhash64(*columns), 11)
    return (bits.cast("double") + F.lit(0.5)) / F.lit(float(1 << 53))


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back.

    This cuts the lineage, so a lost executor costs one stage instead of the whole
    job, and gives later joins a measured size to choose their strategy by.
    """
    path = new_output_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def number_rows(spark: SparkSession, docs: DataFrame, name: str) -> DataFrame:
    """Write ``docs`` as the struct column ``doc`` with a key of each row's own, ``row``, since ids can repeat or be null."""
    return materialize(spark, docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), name)


def bounded_sample(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """About ``limit`` rows at most, chosen by a hash of ``key``; all rows if there are fewer."""
    total = rows.count()
    if total <= limit:
        return rows
    return rows.where(hash_unit(F.col(key), F.lit("sample")) < limit / total)
