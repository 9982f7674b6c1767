"""The end-to-end panel study assembled into one report row.

Each part is an existing job whose result is small (one row, or one row per
region or model): join coverage, the analysis of variance, the model
comparison, the priority regions, the named periods, and per region the impact of
exposure with its confidence, the insight, the recommended action and the economic
value, with the mean correlation over the regions.  Every part is packed into one struct or one
list of structs and the parts are joined on a constant key.  The panels are parsed and joined once, for all parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenfold.operators import panel as ops
from lumenfold.operators.group_stats import group_moments, one_way_anova
from lumenfold.plans import panel, panel_models
from lumenfold.session import new_output_dir
from lumenfold.sources.files import write_parquet


def _packed(df: DataFrame, name: str, many: bool) -> DataFrame:
    row = F.struct(*[F.col(c) for c in df.columns])
    value = F.collect_list(row) if many else F.first(row)
    return df.agg(value.alias(name)).withColumn("__report", F.lit(1))


def panel_study_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: coverage, ANOVA, model comparison, priority regions and the per-region findings."""
    root = new_output_dir(spark, "panel_study")

    def saved(df: DataFrame, name: str) -> DataFrame:
        return spark.read.schema(df.schema).parquet(write_parquet(df, f"{root}/{name}"))

    clean = saved(panel.clean_rows(spark, data_dir), "clean")
    aligned = saved(ops.align_panels(clean), "aligned")
    for side, name in zip(ops.split_aligned(aligned), ("outcome_side", "exposure_side"), strict=True):
        saved(side, name)  # each panel's part of the joined rows, for work on one of them
    factors = panel.factor_table(spark, data_dir)
    joined = panel.with_factors(aligned, factors)
    patterns = saved(panel.region_patterns_of(joined), "patterns")
    impact = saved(panel.exposure_impact_of(joined), "exposure_impact")
    insights = panel.region_insights_of(patterns)
    features = panel.holdout_flags(panel_models.imputed(ops.panel_features(aligned, factors)))
    parts = [
        _packed(panel.periods_of(aligned), "periods", many=True),
        _packed(impact, "exposure_impact", many=True),
        _packed(impact.agg(F.avg("correlation").alias("mean_correlation")), "overall", many=False),
        _packed(panel.join_coverage_of(clean, aligned), "coverage", many=False),
        _packed(one_way_anova(group_moments(aligned, "region", "outcome")), "anova", many=False),
        _packed(panel_models.compare_models(features), "models", many=True),
        _packed(panel.priority_regions_of(patterns), "priority_regions", many=True),
        _packed(insights, "insights", many=True),
        _packed(panel.region_actions_of(insights), "actions", many=True),
        _packed(panel.economic_impact_of(patterns), "economic_impact", many=True),
    ]
    report = parts[0]
    for part in parts[1:]:
        report = report.join(part, "__report")
    return report.drop("__report")
