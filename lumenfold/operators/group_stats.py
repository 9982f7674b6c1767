"""Group statistics and tests reduced to per-group moments.

Every test here first reduces the data to ``(n, mean, sum of squared
deviations)`` per group in one partial-aggregating pass; the pairwise work then
runs on that small per-group table, never on the rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from lumenfold.functions.stats import f_upper_p, t_two_sided_p


def group_moments(df: DataFrame, group: str, value: str) -> DataFrame:
    """Per group: count, mean and sum of squared deviations of the non-null values; a group without any has count 0."""
    return (
        df.groupBy(group)
        .agg(
            F.count(value).alias("n"),
            F.avg(value).alias("mean"),
            (F.var_pop(value) * F.count(value)).alias("m2"),
        )
    )


def pooled_t_tests(moments: DataFrame, group: str) -> DataFrame:
    """Two-sample pooled-variance t-test for every unordered pair of groups (a < b)."""
    a = moments.select(*[F.col(c).alias(f"{c}_a") for c in moments.columns])
    b = moments.select(*[F.col(c).alias(f"{c}_b") for c in moments.columns])
    pairs = a.join(b, F.col(f"{group}_a") < F.col(f"{group}_b"), "inner")
    df = F.col("n_a") + F.col("n_b") - 2
    s2 = (F.col("m2_a") + F.col("m2_b")) / df
    t = (F.col("mean_a") - F.col("mean_b")) / F.sqrt(s2 * (1.0 / F.col("n_a") + 1.0 / F.col("n_b")))
    ok = (df >= 1) & (s2 > 0)
    return pairs.select(
        F.col(f"{group}_a"),
        F.col(f"{group}_b"),
        "n_a",
        "n_b",
        "mean_a",
        "mean_b",
        df.cast("long").alias("df"),
        F.when(ok, t).alias("t"),
    ).withColumn("p_value", F.when(F.col("t").isNotNull(), t_two_sided_p(F.col("t"), F.col("df"))))


def one_way_anova(moments: DataFrame) -> DataFrame:
    """One-way ANOVA from per-group moments: sums of squares, degrees of freedom, F and p."""
    moments = moments.where("n > 0")
    totals = moments.agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum("n").alias("n"),
        F.sum(F.col("n") * F.col("mean")).alias("s1"),
        F.sum(F.col("n") * F.col("mean") * F.col("mean")).alias("s2"),
        F.sum("m2").alias("ss_within"),
    )
    out = totals.select(
        F.col("groups").cast("long").alias("groups"),
        F.col("n").cast("long").alias("n"),
        F.greatest(F.col("s2") - F.col("s1") * F.col("s1") / F.col("n"), F.lit(0.0)).alias("ss_between"),
        "ss_within",
        (F.col("groups") - 1).cast("long").alias("df_between"),
        (F.col("n") - F.col("groups")).cast("long").alias("df_within"),
    )
    ok = (F.col("df_between") > 0) & (F.col("df_within") > 0) & (F.col("ss_within") > 0)
    f = (F.col("ss_between") / F.col("df_between")) / (F.col("ss_within") / F.col("df_within"))
    out = out.withColumn("f", F.when(ok, f))
    return out.withColumn(
        "p_value", F.when(F.col("f").isNotNull(), f_upper_p(F.col("f"), F.col("df_between"), F.col("df_within")))
    )


# ---------------------------------------------------------------------------
# Studentized range distribution (Tukey's test), by Gauss-Legendre quadrature.

_GL_X, _GL_W = np.polynomial.legendre.leggauss(64)


def _norm_cdf(x: np.ndarray) -> np.ndarray:
    x = np.asarray(x, dtype=float)
    flat = [math.erf(v) for v in (x.ravel() / math.sqrt(2.0)).tolist()]
    return 0.5 * (1.0 + np.array(flat, dtype=float).reshape(x.shape))


def _range_cdf(w: np.ndarray, k: int) -> np.ndarray:
    """P(range of k standard normals < w), for an array of w."""
    lo, hi = -8.0, 8.0
    z = 0.5 * (hi - lo) * _GL_X + 0.5 * (hi + lo)
    wz = 0.5 * (hi - lo) * _GL_W
    phi = np.exp(-0.5 * z * z) / math.sqrt(2 * math.pi)
    cz = _norm_cdf(z)
    w = np.atleast_1d(np.asarray(w, dtype=float))
    inner = np.clip(cz[None, :] - _norm_cdf(z[None, :] - w[:, None]), 0.0, 1.0)
    return np.clip(k * (inner ** (k - 1) * phi[None, :] * wz[None, :]).sum(axis=1), 0.0, 1.0)


def studentized_range_cdf(q: float, k: int, df: float) -> float:
    """P(Q < q) for the studentized range with k groups and df degrees of freedom."""
    if q <= 0:
        return 0.0
    if df > 50000:
        return float(_range_cdf(np.array([q]), k)[0])
    # Integrate over s = S/sigma, whose density is that of chi(df)/sqrt(df).
    sd = 1.0 / math.sqrt(2.0 * df)
    lo = max(1e-6, 1.0 - 12 * sd) if df > 10 else 1e-6
    hi = 1.0 + 12 * sd if df > 10 else 1.0 + 12 * math.sqrt(1.0 / df) + 4
    pieces = 8
    edges = np.linspace(lo, hi, pieces + 1)
    total = 0.0
    log_norm = (df / 2) * math.log(df) - math.lgamma(df / 2) - (df / 2 - 1) * math.log(2)
    for a, b in zip(edges[:-1], edges[1:]):
        s = 0.5 * (b - a) * _GL_X + 0.5 * (b + a)
        ws = 0.5 * (b - a) * _GL_W
        dens = np.exp(log_norm + (df - 1) * np.log(s) - df * s * s / 2)
        total += float((ws * dens * _range_cdf(q * s, k)).sum())
    return min(max(total, 0.0), 1.0)


def studentized_range_quantile(p: float, k: int, df: float) -> float:
    """The p-quantile of the studentized range, by bisection on the CDF."""
    lo, hi = 0.0, 1.0
    while studentized_range_cdf(hi, k, df) < p:
        hi *= 2
    for _ in range(60):
        mid = 0.5 * (lo + hi)
        if studentized_range_cdf(mid, k, df) < p:
            lo = mid
        else:
            hi = mid
    return 0.5 * (lo + hi)


@pandas_udf(DoubleType())
def _tukey_upper_tail(q: pd.Series, k: pd.Series, df: pd.Series) -> pd.Series:
    out = []
    for qi, ki, di in zip(q, k, df):
        if pd.isna(qi) or pd.isna(ki) or pd.isna(di):
            out.append(None)
        else:
            out.append(1.0 - studentized_range_cdf(float(qi), int(ki), float(di)))
    return pd.Series(out, dtype="float64")


def tukey_hsd(moments: DataFrame, group: str, alpha: float = 0.05) -> DataFrame:
    """Tukey-Kramer comparison of every pair of group means (a < b)."""
    moments = moments.where("n > 0")
    stats = moments.agg(
        F.count(F.lit(1)).alias("k"),
        (F.sum("n") - F.count(F.lit(1))).alias("df_within"),
        F.sum("m2").alias("ss_within"),
    ).first()
    k, df_within, ss_within = int(stats["k"]), int(stats["df_within"] or 0), stats["ss_within"]
    cols = ["group_a", "group_b", "meandiff", "p_adj", "lower", "upper", "reject"]
    if k < 2 or df_within < 1:
        return moments.sparkSession.createDataFrame(
            [], "group_a string, group_b string, meandiff double, p_adj double, lower double, upper double, reject boolean"
        )
    mse = ss_within / df_within
    q_crit = studentized_range_quantile(1.0 - alpha, k, df_within)
    a = moments.select(*[F.col(c).alias(f"{c}_a") for c in moments.columns])
    b = moments.select(*[F.col(c).alias(f"{c}_b") for c in moments.columns])
    pairs = a.join(b, F.col(f"{group}_a") < F.col(f"{group}_b"), "inner")
    se = F.sqrt(F.lit(mse) / 2.0 * (1.0 / F.col("n_a") + 1.0 / F.col("n_b")))
    diff = F.col("mean_b") - F.col("mean_a")
    out = pairs.select(
        F.col(f"{group}_a").alias("group_a"),
        F.col(f"{group}_b").alias("group_b"),
        diff.alias("meandiff"),
        F.when(se > 0, F.abs(diff) / se).alias("q"),
        se.alias("se"),
    )
    out = out.withColumn("p_adj", _tukey_upper_tail(F.col("q"), F.lit(k), F.lit(float(df_within))))
    return out.select(
        "group_a",
        "group_b",
        "meandiff",
        "p_adj",
        (F.col("meandiff") - F.lit(q_crit) * F.col("se")).alias("lower"),
        (F.col("meandiff") + F.lit(q_crit) * F.col("se")).alias("upper"),
        (F.col("p_adj") < alpha).alias("reject"),
    ).select(*cols)
