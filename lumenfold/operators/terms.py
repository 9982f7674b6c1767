"""Bag-of-words operators: term counts, word frequencies, collocations, naive Bayes.

Counting is a partial-aggregating ``groupBy`` on (document, term) or term; a
model is a table of class priors and per-term counts, and scoring joins a
document's terms to that table and sums log-likelihoods per class.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumenfold.functions.text import frequency_tokens, term_tokens
from lumenfold.session import new_output_dir
from lumenfold.sources.files import write_parquet

# Default stop words of the word-frequency report.
STOP_WORDS = (
    "a an and are at but for i in is it my of on or so the this to was with"
).split()
TOP_WORDS = 200
LLR_THRESHOLD = 30.0


def term_counts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per document and distinct term (two or more word characters, lower-cased) with its count."""
    return (
        docs.select(id_col, F.explode(term_tokens(F.col(text_col))).alias("term"))
        .groupBy(id_col, "term")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def word_frequencies(docs: DataFrame, text_col: str, stop_words=STOP_WORDS, top: int = TOP_WORDS) -> DataFrame:
    """Top words by count after folding plurals, weighted by count relative to the most frequent."""
    counts = (
        docs.select(F.explode(frequency_tokens(F.col(text_col), list(stop_words))).alias("term"))
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    singular = F.expr("substring(term, 1, length(term) - 1)")
    plural = (F.col("term").endswith("s")) & ~F.col("term").endswith("ss") & (F.length("term") > 1)
    candidates = counts.select("term", "count", F.when(plural, singular).otherwise(F.col("term")).alias("singular"))
    known = counts.select(F.col("term").alias("singular"), F.lit(True).alias("exists"))
    folded = candidates.join(known, "singular", "left").select(
        F.when(F.col("exists"), F.col("singular")).otherwise(F.col("term")).alias("term"), "count"
    )
    totals = folded.groupBy("term").agg(F.sum("count").cast("long").alias("count"))
    best = totals.orderBy(F.desc("count"), "term").limit(top)
    return best.select("term", "count", (F.col("count") / F.max("count").over(Window.partitionBy())).alias("weight"))


def collocations(docs: DataFrame, text_col: str, stop_words=STOP_WORDS, threshold: float = LLR_THRESHOLD) -> DataFrame:
    """Adjacent word pairs within a document whose Dunning log-likelihood ratio exceeds ``threshold``."""
    toks = docs.select(frequency_tokens(F.col(text_col), list(stop_words)).alias("t")).where(F.size("t") > 0)
    toks = docs.sparkSession.read.parquet(write_parquet(toks, new_output_dir(docs.sparkSession, "collocation_words")))
    unigrams = toks.select(F.explode("t").alias("w")).groupBy("w").agg(F.count(F.lit(1)).alias("c"))
    n_total = toks.agg(F.sum(F.size("t"))).first()[0] or 0
    pairs = toks.where(F.size("t") > 1).select(
        F.explode(F.arrays_zip(F.slice("t", 1, F.size("t") - 1).alias("a"), F.slice("t", 2, F.size("t") - 1).alias("b"))).alias("p")
    )
    pair_counts = pairs.groupBy(F.col("p.a").alias("first"), F.col("p.b").alias("second")).agg(
        F.count(F.lit(1)).alias("pair_count")
    )
    c1 = unigrams.select(F.col("w").alias("first"), F.col("c").alias("c1"))
    c2 = unigrams.select(F.col("w").alias("second"), F.col("c").alias("c2"))
    joined = pair_counts.join(c1, "first").join(c2, "second")
    n = F.lit(float(n_total))
    k11 = F.col("pair_count").cast("double")
    k12 = F.col("c1") - F.col("pair_count")
    k21 = F.col("c2") - F.col("pair_count")
    k22 = n - F.col("c1") - F.col("c2") + F.col("pair_count")
    r1, r2 = F.col("c1").cast("double"), n - F.col("c1")
    s1, s2 = F.col("c2").cast("double"), n - F.col("c2")

    def cell(k: Column, row: Column, col: Column) -> Column:
        expected = row * col / n
        return F.when(k > 0, k * F.log(k / expected)).otherwise(F.lit(0.0))

    llr = 2.0 * (cell(k11, r1, s1) + cell(k12, r1, s2) + cell(k21, r2, s1) + cell(k22, r2, s2))
    out = joined.select("first", "second", F.col("pair_count").cast("long"), llr.alias("llr")).where(
        F.col("llr") > threshold
    )
    return out


def marked_term_counts(docs: DataFrame, text_col: str, group: str, mark: Column) -> DataFrame:
    """Per group and term, the marked and other documents that hold it; the empty term counts all documents."""
    terms = F.array_append(F.array_distinct(term_tokens(F.col(text_col))), F.lit(""))
    return (
        docs.select(group, mark.alias("marked"), F.explode(terms).alias("term"))
        .groupBy(group, "term")
        .agg(F.count_if("marked").alias("marked"), F.count_if(~F.col("marked")).alias("other"))
    )


def marking_terms(counts: DataFrame, group: str, threshold: float = LLR_THRESHOLD) -> DataFrame:
    """Terms that marked documents of a group hold more often than its others, by log-likelihood ratio."""
    totals = counts.where("term = ''").select(F.col(group).alias("of_group"), F.col("marked").alias("all_marked"), F.col("other").alias("all_other"))
    both = counts.where("term <> ''").join(totals, F.col(group).eqNullSafe(F.col("of_group")))
    n = F.col("all_marked") + F.col("all_other")
    holding = F.col("marked") + F.col("other")

    def cell(k: Column, row: Column, col: Column) -> Column:
        return F.when(k > 0, k * F.log(k * n / (row.cast("double") * col))).otherwise(0.0)

    llr = 2.0 * (
        cell(F.col("marked"), F.col("all_marked"), holding)
        + cell(F.col("other"), F.col("all_other"), holding)
        + cell(F.col("all_marked") - F.col("marked"), F.col("all_marked"), n - holding)
        + cell(F.col("all_other") - F.col("other"), F.col("all_other"), n - holding)
    )
    more_often = F.col("marked") * F.col("all_other") > F.col("other") * F.col("all_marked")
    return both.where(more_often).select(group, "term", "marked", "other", llr.alias("llr")).where(F.col("llr") > threshold)


# ---------------------------------------------------------------------------
# Multinomial naive Bayes with add-one smoothing and unsmoothed priors


# The most frequent terms of a model are sent to every task, so that their many uses stay where they are. This many take
# about 5 MB; any other term makes up less than one in as many uses and is joined.
COMMON_TERMS = 10_000


@dataclass
class NaiveBayesModel:
    """Priors and smoothed term likelihoods of a multinomial naive Bayes model, held as saved tables."""

    priors: DataFrame
    likelihoods: DataFrame

    def score(self, doc_terms: DataFrame, docs: DataFrame, id_col: str) -> DataFrame:
        """Predicted class of every document of ``docs`` (ties go to the smallest class name).

        ``doc_terms`` (document, term, count) is read twice and should be a saved table.
        """
        classes = self.priors.orderBy("cls").collect()
        if not classes:
            return docs.select(id_col, F.lit(None).cast("string").alias("predicted"))
        known = self.likelihoods.select("term", "uses", "log_counts")
        common = known.orderBy(F.desc("uses"), "term").limit(COMMON_TERMS).select("term", "log_counts")
        rare = known.join(F.broadcast(common.select("term")), "term", "left_anti").select("term", "log_counts")
        rest = doc_terms.join(F.broadcast(common.select("term")), "term", "left_anti")
        in_vocab = doc_terms.join(F.broadcast(common), "term").unionByName(rest.join(rare, "term"))
        likelihood = [F.sum(F.col("count") * F.coalesce(F.get("log_counts", F.lit(i)), F.lit(0.0))).alias(f"class{i}") for i in range(len(classes))]
        per_doc = in_vocab.groupBy(id_col).agg(F.sum("count").alias("terms"), *likelihood)
        scored = docs.select(id_col).join(per_doc, id_col, "left")
        terms = F.coalesce(F.col("terms"), F.lit(0)).cast("double")
        # The classes are in order, so the first of the best scores has the smallest name.
        scores = F.array(*[F.lit(c.log_prior) + F.coalesce(f"class{i}", F.lit(0.0)) - terms * F.lit(c.log_denominator) for i, c in enumerate(classes)])
        best = scored.select(id_col, scores.alias("scores"))
        names = F.array(*[F.lit(c.cls) for c in classes])
        return best.select(id_col, F.get(names, F.array_position("scores", F.array_max("scores")).cast("int") - 1).alias("predicted"))


def fit_naive_bayes(doc_terms: DataFrame, labels: DataFrame, id_col: str, label_col: str, root: str) -> NaiveBayesModel:
    """Fit from (document, term, count) rows of training documents and their labels; saves the model below ``root``.

    ``priors`` has a row per class. ``likelihoods`` has a row per term: its uses in training, and for each class, in order
    of their names, the logarithm of its count there plus one.
    """
    spark = doc_terms.sparkSession
    labelled = labels.select(id_col, F.col(label_col).alias("cls"))
    class_docs = {r.cls: r.docs for r in labelled.groupBy("cls").agg(F.count(F.lit(1)).alias("docs")).collect()}
    names = sorted(class_docs)
    counts = doc_terms.join(labelled, id_col).groupBy("term", "cls").agg(F.sum("count").alias("n"))
    per_class = [F.coalesce(F.sum(F.when(F.col("cls") == name, F.col("n"))), F.lit(0)) for name in names]
    by_term = counts.groupBy("term").agg(F.sum("n").alias("uses"), F.array(*per_class).cast("array<long>").alias("counts"))
    likelihoods = by_term.select("term", "uses", "counts", F.transform("counts", lambda n: F.log(n + 1.0)).alias("log_counts"))
    likelihoods = spark.read.parquet(write_parquet(likelihoods, f"{root}/term_likelihoods"))
    totals = likelihoods.agg(F.count(F.lit(1)), *[F.sum(F.get("counts", F.lit(i))) for i in range(len(names))]).first()
    vocabulary, documents = totals[0], sum(class_docs.values())
    rows = [
        (name, class_docs[name], math.log(class_docs[name] / documents), math.log(max(1, (total or 0) + vocabulary)))
        for name, total in zip(names, totals[1:], strict=True)
    ]
    priors = spark.createDataFrame(rows, "cls string, docs bigint, log_prior double, log_denominator double")
    return NaiveBayesModel(spark.read.parquet(write_parquet(priors, f"{root}/priors")), likelihoods)
