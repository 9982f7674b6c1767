"""Tests of differences between groups: worked examples, table values and plain sums over the panel."""

from __future__ import annotations

import math

import numpy as np
import pytest

from lumenfold.operators import group_stats
from lumenfold.plans import panel


def moments_of(spark, groups):
    rows = [(name, float(x)) for name, values in groups.items() for x in values]
    return group_stats.group_moments(spark.createDataFrame(rows, "g string, x double"), "g", "x")


def test_two_groups_agree_in_all_tests(spark):
    moments = moments_of(spark, {"a": (1, 2, 3), "b": (4, 5, 6)})
    anova = group_stats.one_way_anova(moments).first()
    assert (anova.groups, anova.n, anova.df_between, anova.df_within) == (2, 6, 1, 4)
    assert (anova.ss_between, anova.ss_within, anova.f) == pytest.approx((13.5, 4, 13.5))
    assert anova.p_value == pytest.approx(0.0213, abs=5e-5)
    t_test = group_stats.pooled_t_tests(moments, "g").first()
    assert t_test.df == 4 and t_test.t == pytest.approx(-math.sqrt(13.5)) and t_test.p_value == pytest.approx(anova.p_value)
    tukey = group_stats.tukey_hsd(moments, "g").first()
    assert tukey.meandiff == 3 and tukey.p_adj == pytest.approx(anova.p_value, abs=1e-5) and tukey.reject


def test_tukey_intervals(spark):
    groups = {"a": (1, 2, 3, 4), "b": (3, 4, 5, 6, 7), "c": (10, 11, 12, 13)}
    found = {(r.group_a, r.group_b): r for r in group_stats.tukey_hsd(moments_of(spark, groups), "g").collect()}
    assert set(found) == {("a", "b"), ("a", "c"), ("b", "c")}
    within = sum(((np.array(v) - np.mean(v)) ** 2).sum() for v in groups.values()) / 10
    for (a, b), row in found.items():
        difference = np.mean(groups[b]) - np.mean(groups[a])
        reach = 3.877 * math.sqrt(within / 2 * (1 / len(groups[a]) + 1 / len(groups[b])))
        assert (row.meandiff, row.lower, row.upper) == pytest.approx((difference, difference - reach, difference + reach), abs=2e-3)
        assert row.reject == (row.p_adj < 0.05) == (abs(difference) > reach)


@pytest.mark.parametrize(("groups", "freedom", "expected"), [(3, 10, 3.877), (4, 20, 3.958), (2, 10, 3.151)])
def test_quantiles_of_the_studentized_range(groups, freedom, expected):
    found = group_stats.studentized_range_quantile(0.95, groups, freedom)
    assert found == pytest.approx(expected, abs=2e-3)
    assert group_stats.studentized_range_cdf(found, groups, freedom) == pytest.approx(0.95, abs=1e-6)


def test_no_verdict_without_spread_or_groups(spark):
    flat = group_stats.one_way_anova(moments_of(spark, {"a": (1, 1), "b": (2, 2)})).first()
    assert flat.f is None and flat.p_value is None
    single = moments_of(spark, {"a": (1, 2, 3)})
    assert group_stats.one_way_anova(single).first().f is None
    assert group_stats.tukey_hsd(single, "g").count() == 0 and group_stats.pooled_t_tests(single, "g").count() == 0


def test_regions_of_the_panel(spark, small_dir):
    rows = panel.panel_align(spark, small_dir).toPandas().dropna(subset=["outcome"])
    by_region = rows.groupby("region").outcome
    within = ((rows.outcome - by_region.transform("mean")) ** 2).sum()
    between = ((by_region.transform("mean") - rows.outcome.mean()) ** 2).sum()
    found = panel.region_anova(spark, small_dir).first()
    k, n = by_region.ngroups, len(rows)
    assert (found.groups, found.n, found.df_between, found.df_within) == (k, n, k - 1, n - k)
    assert (found.ss_between, found.ss_within) == pytest.approx((between, within))
    assert found.f == pytest.approx(between / (k - 1) / (within / (n - k)))
    means = by_region.mean()
    pairs = panel.region_tukey_hsd(spark, small_dir).collect()
    assert len(pairs) == k * (k - 1) // 2
    for row in pairs:
        assert row.group_a < row.group_b and row.meandiff == pytest.approx(means[row.group_b] - means[row.group_a])
