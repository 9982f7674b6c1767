"""URL filter: allow and block rules, and boosted trees for the addresses that no rule covers.

A rule names a host and the start of a path; it fits the host and all its
subdomains, and the longest fitting rule decides. Addresses that a rule decides
are the labelled examples: gradient-boosted trees learn their verdicts from the
form of the address alone and judge the rest.

Features: lengths of address, host and path, path depth, digit ratio, character
entropy, counts of query parameters, hyphens and subdomains, and how common the
host's last two labels are among all addresses. No feature names a host or a rule.

Defined cases: a null address, or one without ``://``, has an empty host and path
and no rule; the trees still judge it. If the labelled addresses show only one
verdict, that verdict holds for the rest; without any, the rest is allowed.
Repeated addresses get the same verdict. An empty table gives an empty result.
Input columns travel untouched in the struct column ``page``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenfold.llm.common import ascii_lower, bounded_sample, materialize

# (verdict, host and start of path)
DEFAULT_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
# The trees are fitted on at most about this many labelled addresses.
MAX_LABELLED = 20_000
FEATURES = ["url_chars", "host_chars", "path_chars", "depth", "digits", "entropy", "parameters", "hyphens", "labels", "suffix_share"]


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    return ascii_lower(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest fitting rule as a struct (size, rule, verdict), or null."""
    fits = []
    for verdict, rule in rules:
        rule_host, slash, start = rule.partition("/")
        same = (host == rule_host) | host.endswith("." + rule_host)
        entry = F.struct(F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fits.append(F.when(same & path.startswith(slash + start), entry))
    return F.array_max(F.array(*fits))


def entropy(text: Column) -> Column:
    """Shannon entropy, in bits, of the characters of a text."""
    size = F.length(text)

    def part(character: Column) -> Column:
        share = (size - F.length(F.replace(text, character, F.lit("")))) / size
        return -share * F.log2(share)

    return F.aggregate(F.array_distinct(F.array_remove(F.split(text, ""), "")), F.lit(0.0), lambda total, c: total + part(c))


def _features(pages: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    host, path = split_url(F.col("page.url"))
    url = F.coalesce(F.col("page.url"), F.lit(""))
    parts = pages.select(F.struct("*").alias("page")).select("page", host.alias("host"), path.alias("path"), url.alias("url"))
    labels = F.split("host", r"\.")

    def count_of(characters: str) -> Column:
        return (F.length("url") - F.length(F.translate("url", characters, ""))).cast("double")

    return parts.select(
        "page",
        "host",
        "path",
        longest_rule(F.col("host"), F.col("path"), rules).alias("fit"),
        F.array_join(F.slice(F.reverse(labels), 1, 2), ".").alias("suffix"),
        F.length("url").cast("double").alias("url_chars"),
        F.length("host").cast("double").alias("host_chars"),
        F.length("path").cast("double").alias("path_chars"),
        (F.length("path") - F.length(F.translate("path", "/", ""))).cast("double").alias("depth"),
        (count_of("0123456789") / F.greatest(F.length("url"), F.lit(1))).alias("digits"),
        entropy(F.col("url")).alias("entropy"),
        count_of("=").alias("parameters"),
        count_of("-").alias("hyphens"),
        F.size(labels).cast("double").alias("labels"),
    )


def judge_urls(spark: SparkSession, pages: DataFrame, rules: Sequence[tuple[str, str]] = DEFAULT_RULES) -> DataFrame:
    """Verdict for every row of ``pages`` (url, ...): struct ``page``, host, path, rule, verdict and score.

    ``score`` is the trees' probability that the address should be blocked.
    """
    narrow = pages.select("page_id", "url")
    base = materialize(spark, _features(narrow, rules), "url-features")
    suffixes = base.groupBy("suffix").agg(F.count(F.lit(1)).alias("n"))
    total = max(base.count(), 1)
    # Few suffixes hold most addresses, so their counts are written first: the join then knows their size.
    suffixes = materialize(spark, suffixes.select("suffix", (F.col("n") / total).alias("suffix_share")), "url-suffixes")
    rows = base.join(suffixes, "suffix", "left")
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    labelled = rows.where("fit is not null").select("page", *FEATURES, (F.col("fit.verdict") == "block").cast("double").alias("label"))
    training = materialize(spark, bounded_sample(labelled, "page", MAX_LABELLED).drop("page"), "url-training")
    seen = [r["label"] for r in training.select("label").distinct().collect()]
    if len(seen) == 2:
        trees = GBTClassifier(featuresCol="features", labelCol="label", maxIter=15, maxDepth=4, stepSize=0.2, maxBins=64, seed=7)
        model = trees.fit(vectors.transform(training.coalesce(4)))
        scored = model.transform(vectors.transform(rows)).withColumn("score", F.get(vector_to_array("probability"), F.lit(1)))
    else:
        scored = rows.withColumn("score", F.lit(seen[0] if seen else 0.0))
    verdict = F.coalesce(F.col("fit.verdict"), F.when(F.col("score") >= 0.5, "block").otherwise("allow"))
    return scored.select("page", "host", "path", F.col("fit.rule").alias("rule"), verdict.alias("verdict"), "score")
