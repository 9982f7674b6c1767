"""Exact percentiles of groups of any size.

A sketch brackets the rank of each percentile. Only values within a bracket are then counted one by one, and
ordered in ranges, so no task holds all distinct values of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumenfold.operators.ordering import running_totals

# A sketch's rank is off by one in so many rows at most; brackets are twice as wide to either side.
SKETCH_ACCURACY = 10_000


def exact_percentiles(values: DataFrame, group: str, value: str, shares: Sequence[float]) -> DataFrame:
    """Percentiles of ``value`` in each ``group``, between the two nearest values in proportion; null values don't count.

    Returns the group, ``n`` (its number of values) and ``percentiles``, an array in the order of ``shares``. ``values``
    is read three times.
    """
    given = values.select(F.col(group).alias("of_group"), F.col(value).cast("double").alias("v")).where("v is not null")
    margin = 2 / SKETCH_ACCURACY
    edges = [0.0, 1.0] + [edge for share in shares for edge in (max(0.0, share - margin), min(1.0, share + margin))]
    sketched = given.groupBy("of_group").agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("v", edges, SKETCH_ACCURACY).alias("edges"))
    # In a small group, a bracket of that width could miss the neighbours of a rank; there it is the whole group.
    small = F.col("n") <= 2 * SKETCH_ACCURACY

    def edge(at: int, whole: int) -> Column:
        return F.get("edges", F.when(small, F.lit(whole)).otherwise(F.lit(at)))

    brackets = F.array(*[F.struct(F.lit(i).alias("i"), edge(2 * i + 2, 0).alias("low"), edge(2 * i + 3, 1).alias("high")) for i in range(len(shares))])
    sketched = sketched.select("of_group", "n", brackets.alias("brackets"))

    # A value below a bracket counts for it without being kept apart from others.
    met = given.join(sketched.withColumnRenamed("of_group", "g"), F.col("of_group").eqNullSafe(F.col("g")))
    met = met.select("of_group", "n", "v", F.explode(F.filter("brackets", lambda b: F.col("v") <= b["high"])).alias("b"))
    kept = F.when(F.col("v") >= F.col("b.low"), F.col("v"))
    counted = met.groupBy("of_group", "n", F.col("b.i").alias("i"), kept.alias("v")).agg(F.count(F.lit(1)).alias("times"))
    # The null that stands for all lower values comes first.
    placed = running_totals(counted, F.col("times"), ["v"], "upto", ["of_group", "i"])

    at = F.get(F.array(*map(F.lit, map(float, shares))), F.col("i")) * (F.col("n") - 1)
    first = F.col("upto") - F.col("times")
    ends = [F.max(F.when((first <= rank) & (rank < F.col("upto")), F.col("v"))) for rank in (F.floor(at), F.ceil(at))]
    found = placed.groupBy("of_group", "n", "i").agg(ends[0].alias("low"), ends[1].alias("high"))
    between = F.col("low") + (F.col("high") - F.col("low")) * (at - F.floor(at))
    found = found.select("of_group", "n", F.struct("i", between.alias("v")).alias("p")).groupBy("of_group", "n").agg(F.sort_array(F.collect_list("p")).alias("p"))
    return found.select(F.col("of_group").alias(group), "n", F.transform("p", lambda p: p["v"]).alias("percentiles"))
