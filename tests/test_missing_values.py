"""Regions and units without any value keep their row, and odd tokens do not stop a job."""

from types import SimpleNamespace

import pytest

from lumenfold.operators.group_stats import group_moments, one_way_anova, pooled_t_tests
from lumenfold.operators.lexicon import with_lexicon_score
from lumenfold.operators.panel import impute_modes
from lumenfold.plans import sensors
from lumenfold.session import ensure_checkpoint_dir


def test_region_without_values_keeps_its_pairs(spark):
    rows = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("b", 4.0), ("b", 7.0), ("c", None)], "region string, exposure double")
    moments = group_moments(rows, "region", "exposure")
    pairs = {(r["region_a"], r["region_b"]): r["p_value"] for r in pooled_t_tests(moments, "region").collect()}
    assert set(pairs) == {("a", "b"), ("a", "c"), ("b", "c")}
    assert pairs["a", "b"] is not None and pairs["a", "c"] is None
    assert one_way_anova(moments).count() == 1


def test_text_gaps_take_the_most_frequent_value(spark):
    rows = spark.createDataFrame([(1, "b", None), (2, "a", None), (3, None, None), (4, "b", None), (5, "a", None)], "id int, kind string, empty string")
    filled = impute_modes(rows, ["kind", "empty"])
    assert [tuple(r) for r in filled.orderBy("id").collect()] == [(1, "b", None), (2, "a", None), (3, "a", None), (4, "b", None), (5, "a", None)]


def test_unit_without_a_signal_keeps_its_row(spark, tmp_path, small_dir):
    log = spark.read.parquet(f"{small_dir}/sensor_readings.parquet")
    full, empty = (r["unit"] for r in log.groupBy("unit").count().where("count > 20").orderBy("unit").limit(2).collect())
    silent = log.where(f"unit = {empty}").selectExpr("* except (sensor11)", "cast(null as double) as sensor11")
    log.where(f"unit = {full}").unionByName(silent).write.parquet(f"{tmp_path}/sensor_readings.parquet")
    tested = {r["unit"]: r for r in sensors.unit_adf_test(spark, str(tmp_path)).collect()}
    assert set(tested) == {full, empty} and tested[empty]["n"] == 0 and tested[empty]["p_value"] is None
    forecast = {r["unit"]: r for r in sensors.unit_forecast(spark, str(tmp_path)).collect()}
    assert set(forecast) == {full, empty} and forecast[empty]["forecast"] is None


def test_very_long_token_in_capitals(spark, small_dir):
    lexicon = spark.read.parquet(f"{small_dir}/lexicon_terms.parquet")
    posts = spark.createDataFrame([(1, "A" * 40_000 + " good"), (2, "it is GOOD"), (3, "it is good"), (4, "it is gOOD")], "post_id long, text string")
    scores = {r["post_id"]: r["score"] for r in with_lexicon_score(posts, "text", lexicon).collect()}
    assert scores[2] > scores[3] == scores[4] == scores[1] > 0


def test_large_lexicon_on_a_table_and_a_stream(spark, small_dir, tmp_path):
    lexicon = spark.read.parquet(f"{small_dir}/lexicon_terms.parquet")
    posts = spark.read.parquet(f"{small_dir}/posts.parquet").select("post_id", "text")
    expected = with_lexicon_score(posts, "text", lexicon).orderBy("post_id").collect()
    # Made-up terms that no post has.
    large = lexicon.unionByName(spark.range(100_000).selectExpr("concat('unused-', id) term", "'valence' kind", "1.0D weight"))
    assert with_lexicon_score(posts, "text", large).orderBy("post_id").collect() == expected
    posts.write.parquet(f"{tmp_path}/posts")
    scored = with_lexicon_score(spark.readStream.schema(posts.schema).parquet(f"{tmp_path}/posts"), "text", large)
    sink = scored.writeStream.option("checkpointLocation", f"{tmp_path}/checkpoint").format("parquet").option("path", f"{tmp_path}/scored")
    sink.trigger(availableNow=True).start().awaitTermination()
    assert spark.read.parquet(f"{tmp_path}/scored").orderBy("post_id").collect() == expected


def test_cluster_session_needs_a_shared_folder():
    conf = SimpleNamespace(get=lambda key, default=None: default)
    cluster = SimpleNamespace(conf=conf, sparkContext=SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(cluster)
