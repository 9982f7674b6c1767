"""Quality rules: repetition limits and a likelihood ratio between trusted text and the corpus.

Word unigrams and bigrams are hashed into a fixed number of buckets. Two
multinomials over the buckets are counted, one over every document and one over
documents labelled as good. A document's score is the mean log ratio of the two
over its n-grams, so length does not matter, and every document above a fixed
threshold is kept: the same document always gets the same verdict.

The ratio of a bucket is shrunk towards zero by ``PRIOR`` expected counts, so
words that only one document uses say nothing about its quality.

Defined cases: a null or empty text has no words, score 0 and fails the length
rule. Repeated ids are judged row by row. Without trusted documents every score
is 0 and only the repetition and length rules decide. An empty table gives an
empty result. Input columns travel untouched in the struct column ``doc``, so
their names cannot clash with the result's.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenfold.llm.common import SEPARATORS, bounded_sample, materialize, words

BUCKETS = 1 << 14
PRIOR = 20.0
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
THRESHOLD = -0.06
# The trusted multinomial is fitted on at most about this many labelled documents.
MAX_TRUSTED = 20_000
SYMBOLS = "#*$%&|<>"


def repeated_words(tokens: Column, window: int = WINDOW) -> Column:
    """Words inside any ``window``-word passage that the same text holds twice or more."""
    hashes = F.when(
        F.size(tokens) > window,
        F.transform(F.sequence(F.lit(1), F.size(tokens) - (window - 1)), lambda i: F.xxhash64(F.slice(tokens, i, window))),
    ).otherwise(F.array().cast("array<bigint>"))

    def covered(h: Column) -> Column:
        ordered = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        twice = _let(
            ordered,
            lambda s: F.filter(
                s,
                lambda x, k: ((k > 0) & (F.get(s, k - 1)["h"] == x["h"])) | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False)),
            ),
        )
        starts = F.sort_array(F.transform(twice, lambda x: x["i"]))
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda acc, p: F.struct((acc["n"] + p + window - F.greatest(acc["end"], p)).alias("n"), (p + window).alias("end")),
            lambda acc: acc["n"],
        )

    return _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0)).cast("long")


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and hand it to ``body``."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_lines(text: Column) -> Column:
    """Lines with a word in them that equal an earlier line of the text."""
    lines = F.filter(F.split(text, "\n"), lambda x: F.trim(x, F.lit(SEPARATORS)) != "")
    return _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def ngram_buckets(tokens: Column, buckets: int = BUCKETS) -> Column:
    """Bucket of every word and of every pair of neighbours; the last word pairs with the end of the text."""
    single = F.transform(tokens, lambda w: F.pmod(F.xxhash64(w), F.lit(buckets)).cast("int"))
    pairs = F.zip_with(
        tokens, F.slice(tokens, F.lit(2), F.greatest(F.size(tokens), F.lit(1))), lambda a, b: F.pmod(F.xxhash64(a, F.lit(1), b), F.lit(buckets)).cast("int")
    )
    return F.concat(single, pairs)


def bucket_ratios(spark: SparkSession, docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> list[float]:
    """Log ratio of trusted to corpus frequency for each bucket; the list never grows with the corpus."""
    good = bounded_sample(trusted.select("doc_id").where("doc_id is not null").distinct(), "doc_id", MAX_TRUSTED).withColumn("good", F.lit(1))
    grams = (
        docs.select("doc_id", "text")
        .join(F.broadcast(good), "doc_id", "left")
        .select("good", F.explode(ngram_buckets(words(F.col("text")), buckets)).alias("bucket"))
    )
    counts = materialize(
        spark, grams.groupBy("bucket").agg(F.count(F.lit(1)).alias("corpus"), F.count("good").alias("trusted")), "quality-ngrams"
    )
    totals = counts.agg(F.sum("corpus").alias("all_corpus"), F.sum("trusted").alias("all_trusted"))
    share = F.col("all_trusted") / F.col("all_corpus")
    ratio = F.log((F.col("trusted") + PRIOR) / (F.col("corpus") * share + PRIOR))
    rows = counts.join(F.broadcast(totals), F.col("all_trusted") > 0).select("bucket", F.round(ratio, 4).alias("ratio")).collect()
    known = {r["bucket"]: r["ratio"] for r in rows}
    return [known.get(b, 0.0) for b in range(buckets)]


def judge_documents(spark: SparkSession, docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Score and judge every document of ``docs`` (doc_id, text, ...); ``trusted`` holds ids of good ones."""
    ratios = F.lit(np.array(bucket_ratios(spark, docs, trusted)))
    text = F.coalesce(F.col("text"), F.lit(""))

    def signals(tokens: Column) -> Column:
        count = F.size(tokens)
        score = F.aggregate(ngram_buckets(tokens), F.lit(0.0), lambda acc, b: acc + F.get(ratios, b)) / F.greatest(2 * count, F.lit(1))
        return F.struct(
            count.cast("long").alias("n_words"),
            F.length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            repeated_lines(text).alias("n_dup_lines"),
            repeated_words(tokens).alias("n_repeat_words"),
            score.alias("score"),
        )

    def verdict(found: Column) -> Column:
        failed = (found["n_words"] < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEAT_PERCENT * found["n_words"])
        return F.struct(found.alias("signals"), failed.alias("base_failed"), (~failed & (found["score"] >= threshold)).alias("kept"))

    # One expression from text to verdict: a filter on the verdict is pushed below this projection, and there it must
    # not split the text again for every word.
    judged = docs.select(F.struct("*").alias("doc"), _let(_let(words(F.col("text")), signals), verdict).alias("found"))
    return judged.select("doc", "found.signals.*", "found.base_failed", "found.kept")
