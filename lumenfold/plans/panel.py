"""Panel study jobs: ingest, align, profile, describe and test an area-year panel.

Each public function takes ``(spark, data_dir)`` (a folder holding the input
tables) and returns a DataFrame.  Jobs that persist their results write them
into a fresh folder below the session's shared folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from lumenfold.functions.hashing import md5_uniform, python_md5_uniform
from lumenfold.functions.scoring import confidence_score, priority_band, quality_band
from lumenfold.functions.stats import pearson
from lumenfold.operators import panel as ops
from lumenfold.operators.group_stats import group_moments, one_way_anova, pooled_t_tests, tukey_hsd
from lumenfold.operators.ordering import positions
from lumenfold.session import new_output_dir
from lumenfold.sources.files import read_csv, write_csv, write_parquet
from lumenfold.sources.tables import read_table
from lumenfold.sources.versions import publish

# Named periods, inclusive year ranges.
PERIODS = (("historical", 1986, 1999), ("transitional", 2000, 2009), ("modern", 2010, 2020))
# Economic value of one averted death: 20 years times 10,000 per year.
VALUE_PER_LIFE = 20 * 10_000
DEFAULT_SEED = 42
TEST_FRACTION = 0.2
# Default wording of the recommended action for each priority band.
DEFAULT_ACTIONS = {
    "High": "Scale up exclusive breastfeeding support and newborn care urgently",
    "Medium": "Strengthen breastfeeding promotion and monitor outcomes",
    "Low": "Maintain current programmes and keep collecting data",
}

ALIGNED_SCHEMA = StructType(
    [
        StructField("mortality_record_id", LongType()),
        StructField("nutrition_record_id", LongType()),
        StructField("region", StringType()),
        StructField("area", StringType()),
        StructField("year", IntegerType()),
        StructField("outcome", DoubleType()),
        StructField("exposure", DoubleType()),
    ]
)


# ---------------------------------------------------------------------------
# Inputs


def raw_panels(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "mortality_rates"), read_table(spark, data_dir, "nutrition_survey")


def clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.clean_panel(*raw_panels(spark, data_dir))


def aligned_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.align_panels(clean_rows(spark, data_dir))


def factor_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "region_factors")


# ---------------------------------------------------------------------------
# Ingest and alignment


@dataclass
class IngestResult:
    clean_path: str
    quarantine_path: str
    counts: DataFrame


def run_panel_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> IngestResult:
    """Parse both panels, write the clean table partitioned by source and the quarantine.

    A rerun into the same ``out_dir`` replaces its current version.
    """
    mortality, nutrition = raw_panels(spark, data_dir)
    root = new_output_dir(spark, "panel_ingest", out_dir)
    parsed = ops.parsed_rows(mortality, nutrition)
    clean_path = write_parquet(
        parsed.where(F.col("year").isNotNull()).select(*ops.CLEAN_COLUMNS), f"{root}/clean", ["source"]
    )
    quarantine_path = write_parquet(ops.quarantined_panel(mortality, nutrition), f"{root}/quarantine")
    counts = parsed.groupBy("source").agg(
        F.count(F.lit(1)).alias("read"),
        F.count("year").alias("kept"),
        F.count_if(F.col("year").isNull()).alias("quarantined"),
    )
    write_parquet(counts, f"{root}/counts")
    if out_dir:
        publish(spark, out_dir, root)
    return IngestResult(clean_path, quarantine_path, spark.read.parquet(f"{root}/counts"))


def panel_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean long table of area-year estimates from both panels (rows with a readable year)."""
    result = run_panel_ingest(spark, data_dir)
    return spark.read.parquet(result.clean_path).select(*ops.CLEAN_COLUMNS)


def estimate_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every estimate cell of the outcome panel split into value, bounds and certainty weight."""
    return ops.estimate_cells(read_table(spark, data_dir, "mortality_rates"))


def panel_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome rows joined to exposure rows on area and year, written and read back."""
    path = write_parquet(aligned_rows(spark, data_dir), new_output_dir(spark, "panel_align"))
    return spark.read.schema(ALIGNED_SCHEMA).parquet(path)


def area_mortality_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast each area's child mortality falls, beside its region, to find areas that lag behind."""
    return ops.area_progress(clean_rows(spark, data_dir).where("source = 'mortality' and value > 0"))


def complete_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every area-year of either panel, matched or not, with all gaps filled and marked.

    The joined rows are written once, since the fill values need passes of their own.
    """
    joined = ops.align_panels(clean_rows(spark, data_dir), "full")
    path = write_parquet(joined, new_output_dir(spark, "complete_panel"))
    return ops.complete_gaps(spark.read.schema(ALIGNED_SCHEMA).parquet(path))


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the exposure panel found a match: the ratio per region loaded, and the plain share."""
    clean = clean_rows(spark, data_dir)
    return join_coverage_of(clean, ops.align_panels(clean))


def join_coverage_of(clean: DataFrame, aligned: DataFrame) -> DataFrame:
    sides = clean.agg(
        F.count_if(F.col("source") == "nutrition").alias("nutrition_rows"),
        F.count_distinct(F.when(F.col("source") == "mortality", F.col("region"))).alias("regions_loaded"),
    )
    joined = aligned.agg(
        F.count(F.lit(1)).alias("joined_rows"),
        F.count_distinct("nutrition_record_id").alias("matched"),
    )
    row_s, row_j = sides.first(), joined.first()
    n_rows, regions = int(row_s["nutrition_rows"]), int(row_s["regions_loaded"])
    joined_rows, matched = int(row_j["joined_rows"]), int(row_j["matched"])
    schema = "joined_rows bigint, nutrition_rows bigint, regions_loaded bigint, reference_ratio double, matched_share double"
    ratio = joined_rows / (regions * n_rows) if regions * n_rows else None
    share = matched / n_rows if n_rows else None
    return clean.sparkSession.createDataFrame([(joined_rows, n_rows, regions, ratio, share)], schema)


# ---------------------------------------------------------------------------
# Profiles of the aligned panel


def null_profile_of(df: DataFrame) -> DataFrame:
    """Missing count and percent for each column of ``df`` that has any NULL, in one pass."""
    counts = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    long = counts.unpivot("__rows", df.columns, "column_name", "missing")
    return long.where(F.col("missing") > 0).select(
        "column_name",
        F.col("missing").cast("long").alias("missing"),
        (F.lit(100.0) * F.col("missing") / F.col("__rows")).alias("missing_pct"),
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the aligned panel (columns without NULLs left out)."""
    return null_profile_of(aligned_rows(spark, data_dir))


def range_violations_of(df: DataFrame, outcome: str = "outcome", exposure: str = "exposure") -> DataFrame:
    counts = df.agg(
        F.count_if(F.col(outcome) < 0).alias("outcome_negative"),
        F.count_if(F.col(exposure) > 100).alias("exposure_over_100"),
    )
    long = counts.unpivot([], ["outcome_negative", "exposure_over_100"], "rule", "violations")
    return long.select("rule", F.col("violations").cast("long"), (F.col("violations") > 0).alias("any_violation"))


def panel_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a negative outcome or an exposure above 100; no row is dropped."""
    return range_violations_of(aligned_rows(spark, data_dir))


def exposure_coverage_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of aligned rows per region that carry an exposure value."""
    return (
        aligned_rows(spark, data_dir)
        .groupBy("region")
        .agg(F.count(F.lit(1)).alias("rows"), F.count("exposure").alias("with_exposure"))
        .select("region", "rows", "with_exposure", (F.col("with_exposure") / F.col("rows")).alias("coverage"))
    )


def distinct_regions_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct regions and years present in the aligned panel, as (kind, value) rows."""
    aligned = aligned_rows(spark, data_dir)
    regions = aligned.select(F.lit("region").alias("kind"), F.col("region").alias("value")).distinct()
    years = aligned.select(F.lit("year").alias("kind"), F.col("year").cast("string").alias("value")).distinct()
    return regions.unionByName(years)


def yearly_mean_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean outcome per year over the aligned panel."""
    return (
        aligned_rows(spark, data_dir)
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("rows"), F.avg("outcome").alias("mean_outcome"))
    )


def region_year_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean outcome and mean exposure per region and year."""
    return (
        aligned_rows(spark, data_dir)
        .groupBy("region", "year")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("outcome").alias("mean_outcome"),
            F.avg("exposure").alias("mean_exposure"),
        )
    )


def panel_abs_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute Pearson correlation of outcome and exposure over the whole aligned panel."""
    return aligned_rows(spark, data_dir).agg(
        F.count_if(F.col("outcome").isNotNull() & F.col("exposure").isNotNull()).alias("pairs"),
        F.abs(pearson("outcome", "exposure")).alias("abs_correlation"),
    )


# ---------------------------------------------------------------------------
# Regional statistics


def with_factors(aligned: DataFrame, factors: DataFrame) -> DataFrame:
    return aligned.join(factors.select("region", "healthcare_access", "development_level"), "region", "left")


def aligned_with_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_factors(aligned_rows(spark, data_dir), factor_table(spark, data_dir))


def region_patterns_of(df: DataFrame) -> DataFrame:
    """Per region: counts, coverage, mean outcome, raw and factor-adjusted correlation, confidence."""
    both = F.col("outcome").isNotNull() & F.col("exposure").isNotNull()
    adjusted_outcome = F.col("outcome") / (F.col("healthcare_access") * F.col("development_level"))
    out = df.groupBy("region").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(both).alias("valid_rows"),
        (F.count("exposure") / F.count(F.lit(1))).alias("coverage"),
        F.avg("outcome").alias("mean_outcome"),
        pearson("outcome", "exposure").alias("correlation"),
        pearson(adjusted_outcome, F.col("exposure")).alias("adjusted_correlation"),
    )
    return out.withColumn("confidence", confidence_score(F.col("valid_rows"), F.col("coverage")))


def region_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which regions have the worst outcome, how it correlates with exposure, and is there enough data."""
    return region_patterns_of(aligned_with_factors(spark, data_dir))


def region_exposure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: correlation of exposure, raw and access-weighted, with the outcome."""
    return exposure_impact_of(aligned_with_factors(spark, data_dir))


def exposure_impact_of(df: DataFrame) -> DataFrame:
    both = F.col("outcome").isNotNull() & F.col("exposure").isNotNull()
    out = df.groupBy("region").agg(
        F.count_if(both).alias("data_points"),
        (F.count("exposure") / F.count(F.lit(1))).alias("coverage"),
        pearson("exposure", "outcome").alias("correlation"),
        pearson(F.col("exposure") * F.col("healthcare_access"), F.col("outcome")).alias("adjusted_correlation"),
    )
    return out.withColumn("confidence", confidence_score(F.col("data_points"), F.col("coverage")))


def region_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: mean outcome, mean exposure and their correlation."""
    return aligned_rows(spark, data_dir).groupBy("region").agg(
        F.avg("outcome").alias("mean_outcome"),
        F.avg("exposure").alias("mean_exposure"),
        pearson("outcome", "exposure").alias("correlation"),
    )


def period_analysis(spark: SparkSession, data_dir: str, periods=PERIODS) -> DataFrame:
    """Rows, means and correlation per named period; every period appears, empty ones with 0 rows."""
    return periods_of(aligned_rows(spark, data_dir), periods)


def periods_of(aligned: DataFrame, periods=PERIODS) -> DataFrame:
    label = F.lit(None).cast("string")
    for name, start, end in reversed(periods):
        label = F.when(F.col("year").between(start, end), F.lit(name)).otherwise(label)
    stats = (
        aligned
        .withColumn("period", label)
        .where(F.col("period").isNotNull())
        .groupBy("period")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("outcome").alias("mean_outcome"),
            F.avg("exposure").alias("mean_exposure"),
            pearson("outcome", "exposure").alias("correlation"),
        )
    )
    table = aligned.sparkSession.createDataFrame(list(periods), "period string, start_year int, end_year int")
    return table.join(F.broadcast(stats), "period", "left").select(
        "period",
        "start_year",
        "end_year",
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        "mean_outcome",
        "mean_exposure",
        "correlation",
    )


def interval_width_by_region_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean width of the outcome's uncertainty interval per region and year (long form)."""
    return (
        clean_rows(spark, data_dir)
        .where((F.col("source") == "mortality") & F.col("lower").isNotNull() & F.col("upper").isNotNull())
        .groupBy("region", "year")
        .agg(F.count(F.lit(1)).alias("intervals"), F.avg(F.col("upper") - F.col("lower")).alias("mean_width"))
    )


def pairwise_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled-variance t-test of exposure for every pair of regions."""
    tests = pooled_t_tests(group_moments(aligned_rows(spark, data_dir), "region", "exposure"), "region")
    return tests.select(
        "region_a",
        "region_b",
        F.concat_ws(" vs ", "region_a", "region_b").alias("label"),
        "n_a",
        "n_b",
        "mean_a",
        "mean_b",
        "df",
        "t",
        "p_value",
    )


def ttest_pair_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symmetric region-by-region matrix of t-test p-values; diagonal and gaps are 1."""
    aligned = aligned_rows(spark, data_dir)
    regions = aligned.select("region").distinct()
    tests = pooled_t_tests(group_moments(aligned, "region", "exposure"), "region")
    mirrored = tests.select(
        F.col("region_a").alias("row_region"), F.col("region_b").alias("col_region"), "p_value"
    ).unionByName(tests.select(F.col("region_b").alias("row_region"), F.col("region_a").alias("col_region"), "p_value"))
    # The matrix itself holds every pair, so its frame is the product of the distinct regions.
    grid = regions.select(F.col("region").alias("row_region")).crossJoin(regions.select(F.col("region").alias("col_region")))
    return grid.join(mirrored, ["row_region", "col_region"], "left").select(
        "row_region",
        "col_region",
        F.when(F.col("row_region") == F.col("col_region"), F.lit(1.0))
        .otherwise(F.coalesce(F.col("p_value"), F.lit(1.0)))
        .alias("p_value"),
    )


def region_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-way analysis of variance of outcome across regions."""
    return one_way_anova(group_moments(aligned_rows(spark, data_dir), "region", "outcome"))


def region_tukey_hsd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tukey-Kramer comparison of mean outcome between every pair of regions at family level 0.05."""
    return tukey_hsd(group_moments(aligned_rows(spark, data_dir), "region", "outcome"), "region")


# ---------------------------------------------------------------------------
# Reports built on the regional patterns


def priority_regions(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """The regions with the highest mean outcome (top three by default)."""
    return priority_regions_of(region_patterns(spark, data_dir), top)


def priority_regions_of(patterns: DataFrame, top: int = 3) -> DataFrame:
    best = (
        patterns
        .where(F.col("mean_outcome").isNotNull())
        .orderBy(F.desc("mean_outcome"), "region")
        .limit(top)
    )
    return best.select(
        F.row_number().over(Window.orderBy(F.desc("mean_outcome"), "region")).cast("int").alias("rank"),
        "region",
        "mean_outcome",
    )


def region_insights_of(patterns: DataFrame) -> DataFrame:
    corr_pct = F.round(F.col("adjusted_correlation") * 100, 1)
    return patterns.select(
        "region",
        F.format_string("%.2f", F.round("mean_outcome", 2)).alias("mean_text"),
        F.when(F.col("adjusted_correlation").isNull(), F.lit("Insufficient data"))
        .otherwise(F.concat(F.format_string("%.1f", corr_pct), F.lit("%")))
        .alias("correlation_text"),
        priority_band(F.col("mean_outcome")).alias("priority"),
        quality_band(F.col("coverage")).alias("quality"),
    )


def region_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-region insight: rounded mean, correlation as a percent, priority and data-quality bands."""
    return region_insights_of(region_patterns(spark, data_dir))


def region_actions(spark: SparkSession, data_dir: str, actions: dict[str, str] | None = None) -> DataFrame:
    """One recommended action per region, looked up by its priority band."""
    return region_actions_of(region_insights(spark, data_dir), actions)


def region_actions_of(insights: DataFrame, actions: dict[str, str] | None = None) -> DataFrame:
    wording = DEFAULT_ACTIONS if actions is None else actions
    lookup = F.create_map(*[x for k, v in wording.items() for x in (F.lit(k), F.lit(v))]) if wording else None
    action = F.element_at(lookup, F.col("priority")) if lookup is not None else F.lit(None).cast("string")
    return insights.select("region", "priority", action.alias("action"))


def _counted(patterns: DataFrame) -> DataFrame:
    return patterns.where(F.col("mean_outcome").isNotNull() & F.col("adjusted_correlation").isNotNull())


def potential_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heuristic impact: sum over regions of mean outcome times adjusted correlation."""
    return _counted(region_patterns(spark, data_dir)).agg(
        F.sum(F.col("mean_outcome") * F.col("adjusted_correlation")).alias("potential_impact"),
        F.count(F.lit(1)).alias("regions_counted"),
    )


def estimated_benefit_of(patterns: DataFrame) -> DataFrame:
    counted = _counted(patterns).agg(
        F.sum("mean_outcome").alias("s_mean"),
        F.sum("adjusted_correlation").alias("s_corr"),
        F.count(F.lit(1)).alias("regions_counted"),
    )
    return counted.select(
        (F.col("s_mean") * F.abs(F.col("s_corr")) * 0.01).alias("estimated_benefit"), "regions_counted"
    )


def estimated_benefit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heuristic averted deaths: (sum of means) x |sum of adjusted correlations| x 0.01."""
    return estimated_benefit_of(region_patterns(spark, data_dir))


def economic_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monetary value of the benefit estimate, overall and per region."""
    return economic_impact_of(region_patterns(spark, data_dir))


def economic_impact_of(patterns: DataFrame) -> DataFrame:
    overall = estimated_benefit_of(patterns).select(F.lit("overall").alias("scope"), F.col("estimated_benefit").alias("benefit"))
    per_region = patterns.select(
        F.col("region").alias("scope"), (F.col("mean_outcome") * F.abs(F.col("adjusted_correlation"))).alias("benefit")
    )
    both = overall.unionByName(per_region)
    return both.select("scope", "benefit", (F.col("benefit") * VALUE_PER_LIFE).alias("economic_value"))


# ---------------------------------------------------------------------------
# Noise, shuffles and splits


def holdout_flags(df: DataFrame, seed: int = DEFAULT_SEED, fraction: float = TEST_FRACTION) -> DataFrame:
    u = md5_uniform(F.lit(seed), F.col("mortality_record_id"), F.col("nutrition_record_id"))
    return df.withColumn("u", u).withColumn("is_test", F.col("u") < fraction)


def holdout_split(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, fraction: float = TEST_FRACTION) -> DataFrame:
    """Seeded hash split of the feature rows into training and test (20% test)."""
    keys = aligned_rows(spark, data_dir).select("mortality_record_id", "nutrition_record_id")
    return holdout_flags(keys, seed, fraction).select("mortality_record_id", "nutrition_record_id", "u", "is_test")


def panel_row_shuffle(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A seeded permutation of the aligned panel, renumbered 1..n without gaps."""
    keyed = holdout_flags(aligned_rows(spark, data_dir).select("mortality_record_id", "nutrition_record_id"), seed)
    numbered = positions(keyed, ["u", "mortality_record_id", "nutrition_record_id"])
    return numbered.select("mortality_record_id", "nutrition_record_id", "position")


def jitter_factor(seed: int, step, *ids) -> F.Column:
    """Noise factor ``1 + (2h - 1) * 0.01`` from the hash of seed, step and row ids."""
    h = md5_uniform(F.lit(seed), step if isinstance(step, F.Column) else F.lit(step), *ids)
    return F.lit(1.0) + (F.lit(2.0) * h - 1.0) * 0.01


def panel_jitter(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, step: int = 1, column: str = "exposure"
) -> DataFrame:
    """Multiply one measure of every aligned row by its own seeded noise factor; keys and gaps untouched."""
    if column not in ("outcome", "exposure"):
        raise ValueError("column must be 'outcome' or 'exposure'")
    aligned = aligned_rows(spark, data_dir)
    factor = jitter_factor(seed, step, F.col("mortality_record_id"), F.col("nutrition_record_id"))
    return aligned.select(
        "mortality_record_id",
        "nutrition_record_id",
        F.col(column).alias("value"),
        factor.alias("factor"),
    ).withColumn("jittered", F.col("value") * F.col("factor"))


def correlation_noise_sensitivity(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, steps: int = 1000, rate: float = 0.1
) -> DataFrame:
    """Absolute correlation after each step of occasional cumulative jitter of the exposure, and the best step.

    Only steps that jitter change the data, so the rows are expanded once per
    jittering step (about ``rate * steps`` of them); the correlation's
    sufficient statistics are then aggregated per step and carried forward.
    """
    schedule = spark.range(1, steps + 1).select(F.col("id").cast("int").alias("step"))
    schedule = schedule.withColumn("jittered", md5_uniform(F.lit(seed), F.col("step")) < rate)
    # The jitter schedule depends only on the parameters, so it is a literal list.
    jitter_steps = [s for s in range(1, steps + 1) if python_md5_uniform(seed, s) < rate]
    aligned = aligned_rows(spark, data_dir).where(F.col("outcome").isNotNull() & F.col("exposure").isNotNull())
    ids = (F.col("mortality_record_id"), F.col("nutrition_record_id"))
    # Each row accumulates the running product of its own factors with array
    # functions, then is expanded once per jittering step.
    step_list = F.array(*[F.lit(s) for s in jitter_steps]).cast("array<int>")
    factors = F.transform(step_list, lambda s: jitter_factor(seed, s, *ids))
    running = F.aggregate(
        factors,
        F.array().cast("array<double>"),
        lambda acc, f: F.concat(acc, F.array(F.coalesce(F.try_element_at(acc, F.lit(-1)), F.lit(1.0)) * f)),
    )
    expanded = aligned.select(
        "outcome",
        "exposure",
        F.explode(F.arrays_zip(step_list.alias("step"), running.alias("product"))).alias("z"),
    ).select(F.col("z.step").alias("step"), "outcome", (F.col("exposure") * F.col("z.product")).alias("x"))
    per_step = expanded.groupBy("step").agg(F.abs(pearson("outcome", "x")).alias("corr_at_step"))
    baseline = aligned.agg(F.abs(pearson("outcome", "exposure")).alias("c")).first()["c"]
    carried = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = schedule.join(F.broadcast(per_step), "step", "left").select(
        "step",
        "jittered",
        F.coalesce(F.last("corr_at_step", ignorenulls=True).over(carried), F.lit(baseline).cast("double")).alias(
            "abs_corr"
        ),
    )
    best = Window.orderBy(F.desc_nulls_last("abs_corr"), "step")
    return out.select(
        "step",
        "jittered",
        "abs_corr",
        ((F.row_number().over(best) == 1) & F.col("abs_corr").isNotNull()).alias("is_best"),
    )


# ---------------------------------------------------------------------------
# Export


def panel_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the aligned panel as CSV with a header and read it back with an explicit schema."""
    path = write_csv(aligned_rows(spark, data_dir), new_output_dir(spark, "panel_csv"))
    return read_csv(spark, path, ALIGNED_SCHEMA)


def region_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator columns for region, without the first region in code-point order, in long form."""
    mortality = clean_rows(spark, data_dir).where(F.col("source") == "mortality").select("record_id", "region")
    categories = mortality.where(F.col("region").isNotNull()).select(F.col("region").alias("category")).distinct()
    first = categories.agg(F.min("category").alias("first"))
    categories = categories.join(first, F.col("category") > F.col("first")).select("category")
    # The long form holds every record once per category.
    return mortality.crossJoin(categories).select(
        "record_id", "category", F.when(F.col("region") == F.col("category"), F.lit(1.0)).otherwise(F.lit(0.0)).alias("indicator")
    )
