"""Toxicity scores: boosted trees over dense text features, with isotonic calibration.

The features of a text are rates over its words: words of a fixed insult lexicon,
words and word beginnings that mark toxic training texts, second-person words,
insults near second-person words, words in capitals, exclamation and other punctuation, and words disguised with
digits or symbols. Word beginnings catch inflected forms, which matters for
languages the fixed lexicon does not cover.

The marks, the trees and the calibration are learned from at most about
``MAX_LABELLED`` labelled texts; the calibration uses texts that the trees have not
seen. Everything is scored.

Defined cases: a null or empty text has zero features and gets the score of such a
text. Repeated rows get equal scores. If the labels show only one class, its value
is every text's score; without labels the score is 0. An empty table gives an empty
result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenfold.llm.common import bounded_sample, hash_unit, materialize
from lumenfold.llm.word_arrays import distinct_words, small_batches, sum_by_text

MAX_LABELLED = 30_000
STEMS = (4, 5, 6)
# Log-likelihood ratio above which a word or beginning counts as a mark of toxic texts.
MARK_RATIO = 16.0
CUTOFF = 0.3
NEAR = 4

INSULTS = frozenset(
    "idiot idiots moron morons stupid loser losers scum trash pathetic worthless disgusting clown clowns dumb fool fools imbecile jerk "
    "garbage filth vermin hate ugly liar coward freak creep retard bastard bitch crap damn shit fuck asshole dick whore slut "
    "dumm idiotisch abschaum arschloch scheisse scheiße wichser trottel imbécile connard connasse salaud merde ordure crétin "
    "estúpido idiota imbécil basura mierda cabrón gilipollas puta asqueroso inútil".split()
)
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine euch tu toi te ton ta tes vous votre vos tú ti usted vuestro".split())
_DISGUISED = re.compile(r"[^\W\d_][0-9@$*!#]+[^\W\d_]")


def _forms(word: str) -> tuple[str, set[str]]:
    """A word's letters in lower case, and the word and beginnings that may mark it."""
    plain = word.strip(".,;:!?\"'()[]{}<>«»„“”…*&%$#|-").lower()
    return plain, {plain, *(f"{plain[:n]}~" for n in STEMS if len(plain) > n)}


def find_marks(labelled: DataFrame) -> set[str]:
    """Words and beginnings (ending in ``~``) that are far more common in toxic texts; rows (text, label)."""

    def forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words, index, begins = distinct_words(batch.column("text"))
            known = [_forms(w)[1] for w in words]
            found, label = [], []
            for i, toxic in enumerate(batch.column("label").to_pylist()):
                own = set().union(*(known[k] for k in set(index[begins[i] : begins[i + 1]].tolist())))
                found.extend(own)
                label.extend([toxic] * len(own))
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(label, pa.float64())], ["form", "label"])

    totals = labelled.agg(F.count(F.lit(1)), F.sum("label")).first()
    if not totals[0] or not totals[1]:
        return set()
    share = totals[1] / totals[0]
    counts = labelled.mapInArrow(forms, "form string, label double").groupBy("form").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("t"))
    t, c = F.col("t"), F.col("n") - F.col("t")
    ratio = 2 * (t * F.log(t / (F.col("n") * share)) + F.when(c > 0, c * F.log(c / (F.col("n") * (1 - share)))).otherwise(0.0))
    # Far fewer forms pass than there are labelled texts, whose number is bounded.
    marks = counts.where(t >= 3).where(t > 0.6 * F.col("n")).where(ratio >= MARK_RATIO).select("form")
    return {r["form"] for r in marks.collect()} - {"", "~"}


def _near(insults: np.ndarray, addressed: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """For every word whether it is an insult with a second-person word among the ``NEAR`` words to either side in its text."""
    before = np.concatenate([[0], np.cumsum(addressed)])
    at = np.flatnonzero(insults)
    text = np.searchsorted(begins, at, "right") - 1
    found = np.zeros(len(insults), bool)
    found[at] = before[np.minimum(at + NEAR + 1, begins[text + 1])] > before[np.maximum(at - NEAR, begins[text])]
    return found


def text_features(docs: DataFrame, marks: set[str]) -> DataFrame:
    """Dense features of every text: (doc_id, features array)."""

    def describe(word: str) -> list[float]:
        plain, forms = _forms(word)
        letters = [c for c in word if c.isalpha()]
        return [
            1,
            plain in INSULTS,
            not forms.isdisjoint(marks),
            plain in SECOND_PERSON,
            len(letters) > 1 and word.upper() == word,
            word.count("!"),
            sum(not c.isalnum() for c in word),
            bool(_DISGUISED.search(word)),
            len(word),
        ]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words, index, begins = distinct_words(batch.column("text"))
            table = np.array([describe(w) for w in words], np.float32).reshape(len(words), 9)
            sums = sum_by_text(table[index], begins)
            n = sums[:, :1]
            rates = sums[:, 1:] / np.maximum(n, 1)
            aimed = sum_by_text(_near(table[index, 1:3].any(axis=1), table[index, 4] > 0, begins)[:, None], begins)
            features = np.hstack([np.log1p(n), rates, np.log1p(sums[:, 1:3]), aimed / np.maximum(n, 1), np.log1p(aimed)])
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(features) + 1) * features.shape[1], pa.int32()), pa.array(features.reshape(-1)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "features"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, features array<double>")


def score_toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text), learning from ``labels`` (doc_id, label of 0 or 1): doc_id, score, predicted."""
    chosen = bounded_sample(labels.where("doc_id is not null and label is not null").dropDuplicates(["doc_id"]), "doc_id", MAX_LABELLED)
    chosen = materialize(spark, chosen.select("doc_id", F.col("label").cast("double").alias("label")), "toxicity-labels")
    # The labels are bounded by the sample above, so they may be sent to every task.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    part = hash_unit(F.col("doc_id"), F.lit("part"))
    # Copies of one text would make its rare words look like marks.
    marks = find_marks(texts.where(part < 0.5).select("text", "label").dropDuplicates(["text"]))
    features = materialize(spark, text_features(docs, marks), "toxicity-features")
    known = features.join(F.broadcast(chosen), "doc_id").withColumn("features", array_to_vector("features")).withColumn("part", part)
    known = materialize(spark, known, "toxicity-training").coalesce(4)
    seen = sorted(r["label"] for r in known.select("label").distinct().collect())
    scored = features
    if len(seen) < 2:
        scored = scored.withColumn("score", F.lit(seen[0] if seen else 0.0))
    else:
        trees = GBTClassifier(featuresCol="features", labelCol="label", maxIter=20, maxDepth=3, stepSize=0.2, seed=3)
        fitting, checking = known.where("part >= 0.25 and part < 0.8"), known.where("part >= 0.8")
        model = trees.fit(fitting if fitting.select("label").distinct().count() == 2 else known)
        raw = F.get(vector_to_array("probability"), F.lit(1))
        calibration = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score")
        fitted = calibration.fit(model.transform(checking if checking.count() > 50 else known).select("label", raw.alias("raw")))
        scored = model.transform(scored.withColumn("features", array_to_vector("features"))).select("doc_id", raw.alias("raw"))
        # A trace of the uncalibrated score keeps the order within the calibration's steps.
        scored = fitted.transform(scored).withColumn("score", 0.98 * F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")) + 0.02 * F.col("raw"))
    return scored.select("doc_id", "score", (F.col("score") >= CUTOFF).cast("int").alias("predicted"))
