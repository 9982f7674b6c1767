"""Versions of a job's output below one folder: a rerun adds a version and readers take the current one.

Nothing written earlier is changed, so a reader of the older version is not disturbed and a failed run leaves the
current version as it was.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def publish(spark: SparkSession, base: str, path: str) -> None:
    """Make ``path`` the current version of ``base``; call it when all its tables are written."""
    row = spark.createDataFrame([(path, time.time_ns())], "path string, published_ns long")
    row.coalesce(1).write.mode("append").parquet(f"{base}/versions")


def current_version(spark: SparkSession, base: str) -> str:
    """The folder that was published last."""
    versions = spark.read.schema("path string, published_ns long").parquet(f"{base}/versions")
    return versions.agg(F.max_by("path", "published_ns")).first()[0]


def find_version(spark: SparkSession, base: str) -> str | None:
    """The folder that was published last, or None if none was yet."""
    try:
        return current_version(spark, base)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
