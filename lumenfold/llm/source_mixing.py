"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a share of all words in proportion to its weight, but at most
``MAX_EPOCHS`` times what it holds; the excess goes to the other sources by
weight. A source whose target exceeds its size is first taken in complete epochs.
The fraction that remains is drawn by exponential keys: a document's key is an
exponential draw divided by its quality weight, and documents are taken in key
order until the source's word budget is spent. The document that crosses the
budget counts with the words still missing; the mix itself holds whole documents only.

No task sorts a whole source. Keys fall into ``BUCKETS`` ranges of equal
probability; word sums per range find the one range in which a source's budget
ends, and only the documents of that range are ordered.

Defined cases: a null text holds no words; a null source is a source of its own,
last in order. A document without an id is drawn by its text. Equal keys are ordered by
document id and length. An empty table gives an empty result. Input columns travel untouched in the struct column ``doc``
of :func:`mixed_documents`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumenfold.llm.common import SEPARATORS, hash_unit, materialize, number_rows, words

WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
BUCKETS = 1 << 14


def quality_weight(text: Column) -> Column:
    """Between 0.1 and 1: the share of a text's characters that are not symbols or digits."""
    size = F.length(text)
    plain = F.length(F.translate(text, "0123456789#*$%&|<>{}[]=+_~^\\", ""))
    return F.greatest(F.lit(0.1), F.coalesce(F.try_divide(plain, size), F.lit(0.1)))


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Word target of each source from its size: (source, source_size) -> (..., target).

    Filling to a common level per unit of weight, sources that reach their limit
    first are the ones with the smallest limit per weight. The windows here run
    over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("limit_level", "place").rowsBetween(Window.unboundedPreceding, -1)
    all_sources = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing).partitionBy()
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod("place", F.lit(len(weights))))
    rows = sizes.withColumn("place", F.row_number().over(by_name) - 1).withColumn("weight", weight).withColumn("limit", (max_epochs * F.col("source_size")).cast("double"))
    rows = rows.withColumn("limit_level", F.col("limit") / F.col("weight"))
    words_left = F.sum("source_size").over(all_sources) - F.coalesce(F.sum("limit").over(by_limit), F.lit(0.0))
    weight_left = F.sum("weight").over(all_sources) - F.coalesce(F.sum("weight").over(by_limit), F.lit(0.0))
    rows = rows.withColumn("level", words_left / weight_left)
    # The level with the first k sources full is right for the smallest k whose next source stays below its limit.
    free = F.min(F.when(F.col("limit_level") >= F.col("level"), F.struct("limit_level", "place", "level"))).over(all_sources)
    return rows.withColumn("final", free["level"]).select(
        "source", "source_size", F.least("limit", F.coalesce(F.col("weight") * F.col("final"), F.col("limit"))).alias("target")
    )


def take_words(
    spark: SparkSession, docs: DataFrame, weights: Sequence[int] = WEIGHTS, seed: int = 0, ids: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Words the mix takes from each document: its ``ids``, source, size, source_size, target, taken."""
    text = F.coalesce(F.col("text"), F.lit(""))
    draw = hash_unit(F.coalesce(F.col("doc_id"), F.xxhash64("text")), F.lit(seed))
    keyed = docs.select(*ids, "source", F.size(words(text)).cast("long").alias("size"), (-F.log(draw) / quality_weight(text)).alias("key"))
    # 1 - exp(-key) spreads the keys evenly for weight 1; lower weights only fill the upper ranges more.
    keyed = keyed.withColumn("bucket", F.least(F.lit(BUCKETS - 1), F.floor((1 - F.exp(-F.col("key"))) * BUCKETS)).cast("int"))
    keyed = materialize(spark, keyed, "mix-keys")
    ranges = materialize(spark, keyed.groupBy("source", "bucket").agg(F.sum("size").alias("words")), "mix-ranges")
    sizes = ranges.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes, weights).withColumn("epochs", F.floor(F.col("target") / F.greatest("source_size", F.lit(1))))
    targets = materialize(spark, targets.withColumn("budget", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long")), "mix-targets")

    same_source = ranges["source"].eqNullSafe(targets["source"])
    before = F.sum("words").over(Window.partitionBy("source").orderBy("bucket")) - F.col("words")
    ends = ranges.withColumn("before", before).join(targets, same_source).drop(targets["source"])
    # One row per source: the range in which its budget ends, and what earlier ranges hold.
    ends = ends.where((F.col("before") <= F.col("budget")) & (F.col("before") + F.col("words") > F.col("budget")))
    ends = materialize(spark, ends.select("source", F.col("bucket").alias("last"), "before"), "mix-ends")
    plan = targets.join(ends, targets["source"].eqNullSafe(ends["source"]), "left").drop(ends["source"])
    plan = materialize(spark, plan, "mix-plan")

    rows = keyed.join(plan, keyed["source"].eqNullSafe(plan["source"]), "left").drop(plan["source"])
    cut = rows.where(F.col("bucket") == F.col("last"))
    order = Window.partitionBy("source").orderBy("key", *ids, "size").rowsBetween(Window.unboundedPreceding, -1)
    spent = F.col("before") + F.coalesce(F.sum("size").over(order), F.lit(0))
    cut = cut.withColumn("part", F.greatest(F.lit(0), F.least("size", F.col("budget") - spent)))
    whole = rows.where(F.col("last").isNull() | (F.col("bucket") != F.col("last")))
    whole = whole.withColumn("part", F.when(F.col("last").isNull() | (F.col("bucket") < F.col("last")), F.least("size", "budget")).otherwise(0))
    return whole.unionByName(cut).select(
        *ids, "source", "size", "source_size", "target", (F.col("epochs") * F.col("size") + F.col("part")).cast("long").alias("taken")
    )


def mixed_documents(spark: SparkSession, docs: DataFrame, weights: Sequence[int] = WEIGHTS, seed: int = 0) -> DataFrame:
    """The mix itself: each document as often as it is taken, in the columns of ``docs``.

    The document in which a source's budget ends is taken whole or not at all, whichever is nearer to the target.
    """
    rows = number_rows(spark, docs, "mix-rows")
    taken = take_words(spark, rows.select("row", "doc.doc_id", "doc.source", "doc.text"), weights, seed, ("doc_id", "row"))
    rows = rows.join(taken.select("row", "size", "taken").where("taken > 0"), "row")
    copies = F.floor(F.col("taken") / F.col("size") + 0.5).cast("int")
    return rows.select("doc", F.explode(F.array_repeat(F.lit(0), copies))).select("doc.*")
