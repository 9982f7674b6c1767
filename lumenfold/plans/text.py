"""Social-post jobs: cleaning, lexicon and model sentiment, topic model, summaries.

Posts are scored row-locally (no shuffle); summaries are partial-aggregating
``groupBy``s; the topic model is a table of counts built by aggregation and
applied with a join on term.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumenfold.functions.hashing import md5_uniform
from lumenfold.functions.scoring import sentiment_label
from lumenfold.functions.text import clean_text
from lumenfold.operators.lexicon import with_lexicon_score
from lumenfold.operators.quantiles import exact_percentiles
from lumenfold.operators.terms import (
    STOP_WORDS,
    collocations,
    fit_naive_bayes,
    marked_term_counts,
    marking_terms,
    term_counts,
    word_frequencies,
)
from lumenfold.session import new_output_dir
from lumenfold.sources.files import write_csv, write_parquet
from lumenfold.sources.tables import read_table

DEFAULT_SEED = 42
TEST_FRACTION = 0.2
SAMPLE_SIZE = 5
# A day is compared with this many calendar days before it.
SURGE_DAYS = 28
# Words share this many hashed features, so the sentiment model needs no vocabulary.
SENTIMENT_FEATURES = 1 << 20


def posts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts")


def lexicon_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lexicon_terms")


# ---------------------------------------------------------------------------
# Cleaning and sentiment


def post_clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts with links removed, non-word characters turned into spaces, spaces collapsed; case kept."""
    return posts_table(spark, data_dir).select("post_id", clean_text(F.col("text")).alias("clean_text"))


def scored_posts(posts: DataFrame, lexicon: DataFrame, text_col: str = "text") -> DataFrame:
    """Posts with lexicon score and label of ``text_col``."""
    return with_lexicon_score(posts, text_col, lexicon).withColumn("label", sentiment_label(F.col("score")))


def post_lexicon_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon sentiment score and label of each raw post (negation, boosters, capitals)."""
    scored = scored_posts(posts_table(spark, data_dir), lexicon_table(spark, data_dir))
    return scored.select("post_id", "score", "label")


def topic_summary_of(scored: DataFrame) -> DataFrame:
    out = scored.groupBy("topic").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count("score").alias("scored"),
        F.avg("score").alias("mean_score"),
        F.count_if(F.col("label") == "Positive").alias("__pos"),
        F.count_if(F.col("label") == "Negative").alias("__neg"),
        F.count_if(F.col("label") == "Neutral").alias("__neu"),
    )

    def share(c: str):
        return F.when(F.col("scored") > 0, F.col(c) / F.col("scored"))

    return out.select(
        "topic",
        "posts",
        "scored",
        "mean_score",
        share("__pos").alias("positive_share"),
        share("__neg").alias("negative_share"),
        share("__neu").alias("neutral_share"),
    )


def topic_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, score and label posts; write them as CSV; summarise score and label shares per topic."""
    posts = posts_table(spark, data_dir).withColumn("clean_text", clean_text(F.col("text")))
    scored = scored_posts(posts, lexicon_table(spark, data_dir), "clean_text")
    scored = scored.select("post_id", "topic", "text", "clean_text", "score", "label")
    root = new_output_dir(spark, "scored_posts")
    scored = spark.read.schema(scored.schema).parquet(write_parquet(scored, f"{root}/scores"))
    write_csv(scored, f"{root}/csv")
    return topic_summary_of(scored)


def sentiment_box_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of post sentiment per topic: quartiles, whiskers and outlier count.

    Scores are computed once and checkpointed, so the quartile pass and the
    whisker pass read a narrow (topic, score) table instead of rescoring the
    text.  Outliers are the scores outside the fences, which are exactly the
    scores outside the whiskers.  The per-topic fence table is small (one row
    per topic) and joined by key; adaptive execution broadcasts it at runtime.
    """
    # A score is NULL exactly when the text is, so the filter runs on the scan, before scoring.
    posts = posts_table(spark, data_dir).where(F.col("text").isNotNull() & F.col("topic").isNotNull())
    scores = scored_posts(posts.select("topic", "text"), lexicon_table(spark, data_dir)).select("topic", "score")
    scores = scores.checkpoint()
    quartiles = exact_percentiles(scores, "topic", "score", (0.25, 0.5, 0.75)).select(
        "topic", "n", *[F.get("percentiles", F.lit(i)).alias(name) for i, name in enumerate(("q1", "median", "q3"))]
    )
    iqr = F.col("q3") - F.col("q1")
    fences = quartiles.select(
        "topic", "n", "q1", "median", "q3", (F.col("q1") - 1.5 * iqr).alias("lo"), (F.col("q3") + 1.5 * iqr).alias("hi")
    )
    return (
        scores.join(fences, "topic")
        .groupBy("topic", "n", "q1", "median", "q3")
        .agg(
            F.min(F.when(F.col("score") >= F.col("lo"), F.col("score"))).alias("whisker_low"),
            F.max(F.when(F.col("score") <= F.col("hi"), F.col("score"))).alias("whisker_high"),
            F.count_if((F.col("score") < F.col("lo")) | (F.col("score") > F.col("hi"))).alias("outliers"),
        )
        .select("topic", "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")
    )


def distribution(df: DataFrame, column: str, dimension: str) -> DataFrame:
    """Count and share of rows per value of ``column`` (NULL as its own category)."""
    counts = df.groupBy(F.col(column).alias("category")).agg(F.count(F.lit(1)).alias("count"))
    total = df.count()
    return counts.select(
        F.lit(dimension).alias("dimension"), "category", "count", (F.col("count") / F.lit(float(total))).alias("share")
    )


def topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of posts per topic and per lexicon sentiment label."""
    scored = scored_posts(posts_table(spark, data_dir), lexicon_table(spark, data_dir)).select("topic", "label")
    scored = spark.read.parquet(write_parquet(scored, new_output_dir(spark, "topic_counts")))
    return distribution(scored, "topic", "topic").unionByName(distribution(scored, "label", "sentiment"))


# ---------------------------------------------------------------------------
# Terms


def post_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bag-of-words counts per post: lower-cased terms of two or more word characters."""
    return term_counts(posts_table(spark, data_dir), "post_id", "text")


def complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic, the words that mark negative posts, to find what customers complain about."""
    posts = posts_table(spark, data_dir).select("topic", "text").where("text is not null")
    scored = scored_posts(posts, lexicon_table(spark, data_dir))
    counts = marked_term_counts(scored, "text", "topic", F.col("label") == "Negative")
    counts = spark.read.parquet(write_parquet(counts, new_output_dir(spark, "complaint_terms")))
    return marking_terms(counts, "topic").withColumnsRenamed({"marked": "negative_posts", "other": "other_posts"})


def complainers_by_day(scored: DataFrame) -> DataFrame:
    """Per topic and UTC day with posts, how many authors complained, from (topic, author_id, posted_at, label)."""
    day = F.to_date(F.to_utc_timestamp("posted_at", F.current_timezone())).alias("day")
    authors = scored.where("posted_at is not null").groupBy("topic", day, "author_id").agg(F.max(F.col("label") == "Negative").alias("complained"))
    return authors.groupBy("topic", "day").agg(F.count_if(F.col("complained") & F.col("author_id").isNotNull()).alias("complainers"))


def surges_of(daily: DataFrame) -> DataFrame:
    """Mark days on which a topic's complainers exceed the mean of the days before by three standard deviations.

    Days without posts count as days without complaints. The table's first days have too short a past and get no verdict.
    """
    past = Window.partitionBy("topic").orderBy(F.unix_date("day")).rangeBetween(-SURGE_DAYS, -1)
    now = F.col("complainers").cast("double")
    first_day = daily.agg(F.min("day")).first()[0]
    compared = daily.select("topic", "day", "complainers", *[F.coalesce(F.sum(x).over(past), F.lit(0.0)).alias(name) for name, x in (("total", now), ("squares", now * now))])
    # Both sides are multiplied by the number of days, so whole numbers are compared and ties are exact.
    excess = SURGE_DAYS * now - F.col("total")
    surge = (excess > 0) & (excess * excess > 9 * (SURGE_DAYS * F.col("squares") - F.col("total") * F.col("total")))
    judged = F.col("day") >= F.date_add(F.lit(first_day).cast("date"), SURGE_DAYS)
    return compared.select("topic", "day", "complainers", F.when(judged, F.col("total") / SURGE_DAYS).alias("usual"), F.when(judged, surge).alias("is_surge"))


def complaint_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaining authors per topic and day, and whether they far exceed the four weeks before; surges go to an alert table."""
    root = new_output_dir(spark, "complaint_surges")
    posts = posts_table(spark, data_dir).select("topic", "author_id", "posted_at", "text")
    daily = complainers_by_day(scored_posts(posts, lexicon_table(spark, data_dir)))
    surges = surges_of(spark.read.schema(daily.schema).parquet(write_parquet(daily, f"{root}/daily")))
    surges = spark.read.schema(surges.schema).parquet(write_parquet(surges, f"{root}/surges"))
    write_parquet(surges.where("is_surge"), f"{root}/alerts")
    return surges


def post_word_frequencies(spark: SparkSession, data_dir: str, stop_words=STOP_WORDS) -> DataFrame:
    """Top 200 words of all posts, plurals folded, weighted relative to the most frequent."""
    return word_frequencies(posts_table(spark, data_dir), "text", stop_words)


def post_collocations(spark: SparkSession, data_dir: str, stop_words=STOP_WORDS) -> DataFrame:
    """Adjacent word pairs within posts whose log-likelihood ratio exceeds 30."""
    return collocations(posts_table(spark, data_dir), "text", stop_words)


def post_sample(spark: SparkSession, data_dir: str, n: int = SAMPLE_SIZE, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly ``n`` posts drawn without replacement by a seeded hash of the post id."""
    posts = posts_table(spark, data_dir)
    keyed = posts.select("post_id", md5_uniform(F.lit(seed), F.col("post_id")).alias("u"), "text", "topic")
    return keyed.orderBy("u", "post_id").limit(n)


# ---------------------------------------------------------------------------
# Topic model


def _test_flag(seed: int = DEFAULT_SEED, fraction: float = TEST_FRACTION):
    return md5_uniform(F.lit(seed), F.col("post_id")) < fraction


def topic_predictions(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every post with its topic as a model trained on 80% of the labelled posts predicts it; the model is saved."""
    root = root or new_output_dir(spark, "topic_model")
    posts = posts_table(spark, data_dir).withColumn("is_test", _test_flag())
    terms = spark.read.parquet(write_parquet(term_counts(posts, "post_id", "text"), f"{root}/post_terms"))
    training = posts.where(~F.col("is_test") & F.col("topic").isNotNull()).select("post_id", "topic")
    model = fit_naive_bayes(terms, training, "post_id", "topic", root)
    predicted = model.score(terms, posts, "post_id")
    return posts.select("post_id", "topic", "text", "is_test").join(predicted, "post_id", "left")


def topic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial naive Bayes topic model trained on 80% of labelled posts, applied to every post."""
    preds = topic_predictions(spark, data_dir)
    return preds.select("post_id", "is_test", F.col("predicted").alias("predicted_topic"))


def classification_report_of(pairs: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Per-label precision, recall, F1 and support, with accuracy and macro and weighted means."""
    confusion = pairs.groupBy(actual, predicted).agg(F.count(F.lit(1)).alias("n")).collect()
    labels = sorted({r[actual] for r in confusion} | {r[predicted] for r in confusion if r[predicted] is not None})
    total = sum(r["n"] for r in confusion)
    rows = []
    for lab in labels:
        tp = sum(r["n"] for r in confusion if r[actual] == lab and r[predicted] == lab)
        pred_n = sum(r["n"] for r in confusion if r[predicted] == lab)
        true_n = sum(r["n"] for r in confusion if r[actual] == lab)
        p = tp / pred_n if pred_n else 0.0
        rc = tp / true_n if true_n else 0.0
        f1 = 2 * p * rc / (p + rc) if p + rc else 0.0
        rows.append((lab, p, rc, f1, true_n))
    correct = sum(r["n"] for r in confusion if r[actual] == r[predicted])
    acc = correct / total if total else 0.0
    k = len(rows)
    macro = tuple(sum(r[i] for r in rows) / k if k else 0.0 for i in (1, 2, 3))
    weighted = tuple(sum(r[i] * r[4] for r in rows) / total if total else 0.0 for i in (1, 2, 3))
    out = rows + [("accuracy", acc, acc, acc, total), ("macro avg", *macro, total), ("weighted avg", *weighted, total)]
    return pairs.sparkSession.createDataFrame(out, "label string, precision double, recall double, f1 double, support bigint")


def topic_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per topic on held-out labelled posts."""
    preds = topic_predictions(spark, data_dir)
    held = preds.where(F.col("is_test") & F.col("topic").isNotNull())
    return classification_report_of(held, "topic", "predicted")


def post_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon label on raw text, topic predicted for every post, distributions and holdout report."""
    root = new_output_dir(spark, "post_monitoring")
    preds = topic_predictions(spark, data_dir, f"{root}/topic_model")
    scored = scored_posts(preds, lexicon_table(spark, data_dir)).select("post_id", "topic", "label", "predicted", "is_test")
    scored = spark.read.parquet(write_parquet(scored, f"{root}/posts"))
    write_parquet(distribution(scored, "label", "sentiment"), f"{root}/sentiment_distribution")
    write_parquet(distribution(scored, "predicted", "predicted_topic"), f"{root}/predicted_topic_distribution")
    held = scored.where(F.col("is_test") & F.col("topic").isNotNull())
    write_parquet(classification_report_of(held, "topic", "predicted"), f"{root}/classification_report")
    write_parquet(post_sample(spark, data_dir), f"{root}/sample")
    return scored.select("post_id", "topic", "label", F.col("predicted").alias("predicted_topic"), "is_test")


# ---------------------------------------------------------------------------
# Model sentiment


def model_sentiment_of(posts: DataFrame, model: PipelineModel, positive_label: float = 1.0) -> DataFrame:
    """Score cleaned posts with a binary classifier: its confidence, negated unless the label is positive."""
    scored = model.transform(posts)
    confidence = F.array_max(vector_to_array("probability"))
    signed = F.when(F.col("prediction") == positive_label, confidence).otherwise(-confidence)
    return scored.select("post_id", "clean_text", signed.alias("score")).withColumn(
        "label", sentiment_label(F.col("score"))
    )


def fit_sentiment_model(training: DataFrame) -> PipelineModel:
    """A bag-of-words naive Bayes sentiment classifier fitted on posts labelled Positive or Negative."""
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="label", outputCol="target", stringOrderType="alphabetAsc"),
            RegexTokenizer(inputCol="clean_text", outputCol="words", pattern=r"[\p{L}\p{N}_]{2,}", gaps=False),
            HashingTF(inputCol="words", outputCol="features", numFeatures=SENTIMENT_FEATURES),
            NaiveBayes(featuresCol="features", labelCol="target"),
        ]
    )
    return pipeline.fit(training)


def model_sentiment(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Score each cleaned post with a binary sentiment model, signed by its predicted label.

    ``model_path`` is a saved pipeline that turns ``clean_text`` into ``probability`` and ``prediction``, with 1 for
    positive texts. Without one, a model is trained on the posts that the lexicon finds clearly positive or negative,
    and saved.
    """
    posts = posts_table(spark, data_dir).withColumn("clean_text", F.coalesce(clean_text(F.col("text")), F.lit("")))
    return model_sentiment_of(posts, PipelineModel.load(model_path or train_sentiment_model(spark, posts, lexicon_table(spark, data_dir))))


def train_sentiment_model(spark: SparkSession, posts: DataFrame, lexicon: DataFrame) -> str:
    """Train a sentiment model on what the lexicon says of ``posts`` (clean_text) and return the path of the saved pipeline."""
    root = new_output_dir(spark, "sentiment_model")
    labelled = scored_posts(posts.select("clean_text"), lexicon, "clean_text").where(F.col("label").isin("Positive", "Negative"))
    # The fit reads its training rows several times.
    labelled = spark.read.parquet(write_parquet(labelled.select("clean_text", "label"), f"{root}/training"))
    # With alphabetical indexing, "Negative" is 0 and "Positive" is 1.
    fit_sentiment_model(labelled).write().save(f"{root}/model")
    return f"{root}/model"
