"""Jobs over a folder of tables: each applies one training-data operator to a whole table.

``documents`` has doc_id, text, lang and source; ``labels`` marks some of them as
good (quality) or toxic; ``pages`` has addresses and ``embeddings`` labelled vectors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenfold.llm import (
    bin_packing,
    decontamination,
    interpolated_lm,
    lattice_dedup,
    minhash_dedup,
    personal_data,
    quality_rules,
    rans_tokens,
    source_divergence,
    source_mixing,
    toxicity,
    url_filter,
)
from lumenfold.session import new_output_dir

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between the sources of each language, and the 200 terms that mark each source."""
    return source_divergence.compare_sources(spark, _table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items, and a digest of these items' ids."""
    found = decontamination.find_passages(spark, _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    digest = F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    return found.select("doc.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest, (F.col("n_hit") > 0).alias("contaminated"))


def _remainder(divisor: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition, symbols and likelihood ratio of every document, and whether it is kept."""
    trusted = _table(spark, data_dir, "labels").where("quality = 1")
    judged = quality_rules.judge_documents(spark, _table(spark, data_dir, "documents").select("doc_id", "text"), trusted)
    return judged.select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block for every page address, by rule or by the trees trained on the rules' verdicts."""
    judged = url_filter.judge_urls(spark, _table(spark, data_dir, "pages"))
    return judged.select("page.page_id", "host", "path", "rule", "verdict", "score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix with weighted sources takes."""
    taken = source_mixing.take_words(spark, _table(spark, data_dir, "documents"))
    return taken.select("doc_id", "size", "source_size", "target", "taken", "source")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under an n-gram model that has not seen a tenth of them."""
    return interpolated_lm.score_documents(spark, _table(spark, data_dir, "documents"), _remainder(10) != 0)


def coded_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as coded token ids and list what the file gives back."""
    path = new_output_dir(spark, "token-file")
    rans_tokens.write_tokens(spark, _table(spark, data_dir, "documents"), BYTE_TOKENIZER, 2, path)
    return rans_tokens.read_tokens(spark, path)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels."""
    held_out = _remainder(4) == 2
    labels = _table(spark, data_dir, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score_toxicity(spark, _table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every vector among those with its label."""
    return lattice_dedup.similar_vectors(spark, _table(spark, data_dir, "embeddings"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return minhash_dedup.near_duplicates(spark, _table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document, or piece of a long one, in training sequences of 2048 tokens."""
    packed = bin_packing.pack_documents(spark, _table(spark, data_dir, "documents"), WORD_TOKENIZER, 0)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the fixed patterns, and all spans."""
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in ("email", "ip", "card", "phone")]
    fixed = F.filter("spans", lambda s: s["kind"] != "secret")
    return found.select("doc_id", *counts, F.sha2(joined(fixed), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
