"""File sinks with exact read-back: CSV with header, CSV with array cells, JSON lines.

Each writer puts its output into a folder of its own and each reader applies an
explicit schema, so a round trip reproduces the written rows exactly.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""'}


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as a CSV folder with one header line per file; NULL is an empty field."""
    df.write.options(**CSV_OPTIONS).mode("errorifexists").csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` with an explicit schema."""
    return spark.read.options(**CSV_OPTIONS).option("multiLine", "true").schema(schema).csv(path)


def _bracketed(col: str) -> F.Column:
    # Arrays of numbers as bracketed comma-separated text, such as "[3, 17]".
    return F.concat(F.lit("["), F.array_join(F.col(col).cast("array<string>"), ", "), F.lit("]"))


def write_csv_with_arrays(df: DataFrame, path: str) -> str:
    """Write ``df`` as CSV, rendering array columns as bracketed lists."""
    arrays = {f.name for f in df.schema.fields if isinstance(f.dataType, ArrayType)}
    flat = df.select(*[_bracketed(c).alias(c) if c in arrays else F.col(c) for c in df.columns])
    return write_csv(flat, path)


def read_csv_with_arrays(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv_with_arrays`, restoring the array columns of ``schema``."""
    text_schema = StructType(
        [
            StructField(f.name, StringType() if isinstance(f.dataType, ArrayType) else f.dataType, True)
            for f in schema.fields
        ]
    )
    raw = read_csv(spark, path, text_schema)
    cols = []
    for f in schema.fields:
        if isinstance(f.dataType, ArrayType):
            inner = F.regexp_replace(F.col(f.name), r"^\[|\]$", "")
            parts = F.when(F.trim(inner) == "", F.array().cast("array<string>")).otherwise(F.split(inner, r",\s*"))
            cols.append(F.when(F.col(f.name).isNotNull(), parts.cast(f.dataType)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return raw.select(*cols)


def write_json_lines(df: DataFrame, path: str) -> str:
    """Write one JSON object per row, keeping NULL fields as JSON null."""
    df.write.option("ignoreNullFields", "false").mode("errorifexists").json(path)
    return path


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


@dataclass
class TaggedRows:
    """What a scan of files told apart by their names found."""

    rows: DataFrame
    files: DataFrame


def read_tagged_csv(
    spark: SparkSession, folder: str, columns: list[str], tag: str, tag_pattern: str, expected: DataFrame, out_dir: str
) -> TaggedRows:
    """Read CSV files that carry a note above their header and are told apart by their names.

    ``columns`` are the header's names; white space around them is dropped. What the first group of ``tag_pattern``
    matches in a file's path below ``folder`` goes to column ``tag``, so a tag's rows can be one file or a folder of
    many. Cells stay text and may hold commas, quotes and line breaks. ``expected`` lists the tags to load in a column of
    that name. ``files`` reports on each: its number of files, of readable ones (which have the header) and of rows, and a
    status. The rows of all readable files are there, whatever the state of the others.
    """
    names = [c.strip() for c in columns]
    schema = StructType([StructField(c, StringType()) for c in names])
    everything = {"recursiveFileLookup": "true", "ignoreCorruptFiles": "true"}

    def tagged(files: DataFrame, path: Column) -> DataFrame:
        # Paths of files arrive percent-encoded; a plus sign in them is a plus sign.
        below = F.substring_index(path, folder.rstrip("/").rsplit("/", 1)[-1] + "/", -1)
        return files.withColumn(tag, F.regexp_extract(below, tag_pattern, 1)).where(F.col(tag) != "")

    decoded = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    # With a given schema the first line, here the note, is skipped as the header; the true header is then a row.
    options = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"', **everything}
    scanned = spark.read.options(**options).schema(schema).csv(folder).withColumn("file", decoded)
    is_header = reduce(lambda a, b: a & b, [F.trim(F.col(f"`{name}`")).eqNullSafe(F.lit(name)) for name in names])
    write_parquet(tagged(scanned, F.col("file")).withColumn("is_header", is_header), f"{out_dir}/scanned")
    scanned = spark.read.parquet(f"{out_dir}/scanned")

    found = scanned.groupBy(tag, "file").agg(F.max("is_header").alias("readable"), F.count_if(~F.col("is_header")).alias("rows"))
    listed = tagged(spark.read.format("binaryFile").options(**everything).load(folder).select("path"), F.col("path"))
    listed = listed.groupBy(tag).agg(F.count(F.lit(1)).alias("files"))
    read = found.where("readable").groupBy(tag).agg(F.count(F.lit(1)).alias("readable"), F.sum("rows").alias("rows"))
    files = expected.select(tag).distinct().join(listed, tag, "left").join(read, tag, "left").fillna(0, ["files", "readable", "rows"])
    status = F.when(F.col("files") == 0, "missing").when(F.col("readable") == 0, "unreadable").when(F.col("readable") < F.col("files"), "incomplete")
    rows = scanned.where(~F.col("is_header")).join(found.where("readable").select("file"), "file", "left_semi").join(expected.select(tag), tag, "left_semi")
    return TaggedRows(rows.select(*[f"`{n}`" for n in names], tag), files.withColumn("status", status.otherwise("loaded")))


def read_whitespace_rows(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read values separated by runs of white space, without a header; a missing or unreadable value is NULL."""
    parts = F.split(F.regexp_replace("value", r"^\s+|\s+$", ""), r"\s+")
    lines = spark.read.text(path).where(F.col("value").rlike(r"\S")).select(parts.alias("parts"))
    return lines.select(*[F.get("parts", F.lit(i)).try_cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)])
