"""From raw documents to packed training sequences, one written table per stage.

Each stage reads what the one before it kept, so a failed run can go on from the last
table and no stage repeats earlier work. All stages but the last return the columns
of ``documents``.

A null or empty text fails the quality rules and goes no further; repeated rows are
near duplicates of each other, and one of them stays. Documents without an id, or with
an id that others have too, count as documents of their own. An empty table passes
through every stage as an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenfold.llm import bin_packing, minhash_dedup, personal_data, quality_rules, source_mixing
from lumenfold.llm.common import materialize, number_rows
from lumenfold.llm.queries import WORD_TOKENIZER

# Share of common shingles, in percent, from which two documents are near duplicates.
NEAR_PERCENT = 80


def _sized(docs: DataFrame) -> DataFrame:
    """Bring the stored text length in line with a changed text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    trusted = spark.read.parquet(f"{data_dir}/labels.parquet").where("quality = 1")
    return quality_rules.judge_documents(spark, docs, trusted).where("kept").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate component, that with the smallest id."""
    rows = number_rows(spark, docs, "dedup-rows")
    found = minhash_dedup.near_duplicates(spark, rows.select(F.col("row").alias("doc_id"), "doc.text"), NEAR_PERCENT)
    members = rows.select("row", "doc.doc_id").join(found.select(F.col("doc_id").alias("row"), "component_id"), "row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    kept = members.groupBy("component_id").agg(first.alias("first")).select("first.row")
    return rows.join(kept, "row", "left_semi").select("doc.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return _sized(personal_data.redact_documents(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    return source_mixing.mixed_documents(spark, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the mix and give every document its place in a training sequence, with its ids.

    ``bin_packing.read_sequences`` puts the ids of each sequence together.
    """
    return bin_packing.pack_documents(spark, docs, WORD_TOKENIZER, 0, with_ids=True)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed sequences."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
