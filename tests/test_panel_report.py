"""The assembled panel report carries exactly what the standalone jobs return."""

from __future__ import annotations

from lumenfold.operators.panel import split_aligned
from lumenfold.plans import panel, panel_report


def test_report_parts_equal_standalone_jobs(spark, small_dir):
    row = panel_report.panel_study_report(spark, small_dir).collect()
    assert len(row) == 1
    report = row[0]
    assert report["coverage"].asDict() == panel.join_coverage(spark, small_dir).first().asDict()
    assert report["anova"].asDict() == panel.region_anova(spark, small_dir).first().asDict()
    insights = sorted((r.asDict() for r in report["insights"]), key=lambda d: str(d["region"]))
    expected = sorted((r.asDict() for r in panel.region_insights(spark, small_dir).collect()), key=lambda d: str(d["region"]))
    assert insights == expected
    assert {m["model"] for m in report["models"]} and len(report["models"]) == 2
    assert [r["region"] for r in sorted(report["priority_regions"], key=lambda r: r["rank"])] == [
        r["region"] for r in panel.priority_regions(spark, small_dir).orderBy("rank").collect()
    ]
    periods = {r["period"]: r["rows"] for r in panel.period_analysis(spark, small_dir).collect()}
    assert {r["period"]: r["rows"] for r in report["periods"]} == periods
    known = [r["correlation"] for r in report["exposure_impact"] if r["correlation"] is not None]
    assert abs(report["overall"]["mean_correlation"] - sum(known) / len(known)) < 1e-12


def test_sides_of_the_aligned_panel_join_back(spark, data_root):
    aligned = panel.aligned_rows(spark, f"{data_root}/odd")
    outcome, exposure = split_aligned(aligned)
    assert "exposure" not in outcome.columns and "outcome" not in exposure.columns
    keys = ["mortality_record_id", "nutrition_record_id"]
    again = outcome.join(exposure.drop("area", "year"), keys).select(aligned.columns)
    assert aligned.count() == again.count() > 0
    assert aligned.exceptAll(again).isEmpty()
