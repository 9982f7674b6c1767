"""Each panel job against its DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import os

import pytest

from lumenfold.plans import panel, panel_sql
from oracle import assert_same_rows, duck

JOBS = [
    "panel_ingest",
    "estimate_parse",
    "panel_align",
    "join_coverage",
    "null_profile",
    "panel_range_violations",
    "exposure_coverage_by_region",
    "distinct_regions_years",
    "yearly_mean_outcome",
    "region_year_trends",
    "panel_abs_correlation",
    "region_patterns",
    "region_exposure_impact",
    "region_comparison",
    "period_analysis",
    "interval_width_by_region_year",
    "region_one_hot",
    "holdout_split",
    "panel_row_shuffle",
    "panel_jitter",
    "priority_regions",
    "region_insights",
    "potential_impact",
    "estimated_benefit",
    "economic_impact",
    "panel_csv_export",
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", JOBS)
def test_panel_job_matches_sql(spark, data_root, folder, job):
    data_dir = os.path.join(data_root, folder)
    got = getattr(panel, job)(spark, data_dir)
    expected = duck(data_dir, getattr(panel_sql, f"{job.upper()}_SQL"))
    assert_same_rows(got, expected)
