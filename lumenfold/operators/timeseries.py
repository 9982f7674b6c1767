"""Per-unit time-series routines: unit-root test, forecasts and their errors on past readings.

All of them need only sums over a unit's readings, formed per chunk of positions
and added up, so no task holds a unit's whole series.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumenfold.operators.sequences import DEFAULT_CHUNK, chunk_window, halo_chunks, with_positions

# MacKinnon (1994) response-surface coefficients for the ADF test with a
# constant and one variable: maximum, minimum and switch points of the
# statistic, then the small-p and large-p polynomial coefficients.
ADF_TAU_MAX = 2.74
ADF_TAU_MIN = -18.83
ADF_TAU_STAR = -1.61
ADF_SMALL_P = (2.1659, 1.4412, 0.038269)
ADF_LARGE_P = (1.7339, 0.93202, -0.12745, -0.010368)


def _norm_cdf(x: float) -> float:
    return 0.5 * math.erfc(-x / math.sqrt(2.0))


def mackinnon_p(stat: float) -> float:
    """Approximate p-value of an ADF statistic, regression with a constant."""
    if stat > ADF_TAU_MAX:
        return 1.0
    if stat < ADF_TAU_MIN:
        return 0.0
    coefs = ADF_SMALL_P if stat <= ADF_TAU_STAR else ADF_LARGE_P
    return _norm_cdf(sum(c * stat**i for i, c in enumerate(coefs)))


def _ols(x: np.ndarray, y: np.ndarray):
    beta, _, rank, _ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    return beta, float(resid @ resid), rank


def adf_test(y: np.ndarray) -> tuple[int | None, float | None, float | None]:
    """(used lag, statistic, p-value) of the ADF test with a constant and AIC lag choice."""
    n = len(y)
    if n < 10 or np.ptp(y) == 0:
        return None, None, None
    dy = np.diff(y)
    pmax = int(math.ceil(12.0 * (n / 100.0) ** 0.25))
    pmax = max(0, min(pmax, (n - 4) // 2))

    def design(p: int, start: int):
        # Rows t = start .. n-1 (0-based on y), regress dy[t-1] on 1, y[t-1], dy[t-2..t-1-p].
        rows = np.arange(start, n)
        cols = [np.ones(len(rows)), y[rows - 1]]
        for i in range(1, p + 1):
            cols.append(dy[rows - 1 - i])
        return np.column_stack(cols), dy[rows - 1]

    best_p, best_aic = 0, None
    common = pmax + 1
    for p in range(pmax + 1):
        x, target = design(p, common)
        _, sse, _ = _ols(x, target)
        nobs = len(target)
        if sse <= 0:
            aic = -np.inf
        else:
            aic = nobs * math.log(sse / nobs) + 2 * (p + 2)
        if best_aic is None or aic < best_aic:
            best_p, best_aic = p, aic
    x, target = design(best_p, best_p + 1)
    beta, sse, rank = _ols(x, target)
    dof = len(target) - x.shape[1]
    if dof <= 0 or rank < x.shape[1] or sse <= 0:
        return best_p, None, None
    s2 = sse / dof
    cov = s2 * np.linalg.inv(x.T @ x)
    stat = float(beta[1] / math.sqrt(cov[1, 1]))
    return best_p, stat, mackinnon_p(stat)


# ---------------------------------------------------------------------------
# Grouped jobs

# Units whose sums a task of the unit-root test holds at a time.
SUMS_AT_ONCE = 1000
ADF_SUMS = pa.schema({"unit": pa.int64(), "products": pa.list_(pa.float64())})
ADF_RESULT = pa.schema({"unit": pa.int64(), "n": pa.int64(), "used_lag": pa.int32(), "statistic": pa.float64(), "p_value": pa.float64()})


def ordered_signal(clean: DataFrame, signal: str) -> DataFrame:
    """(unit, cycle, ts, value) of the non-null signal readings."""
    return clean.where(F.col(signal).isNotNull()).select("unit", "cycle", "ts", F.col(signal).alias("value"))


def adf_lag_limit(n: Column) -> Column:
    """Largest lag the test considers for a series of ``n`` points: ceil(12 (n/100)^(1/4)), at most (n-4)/2."""
    return F.greatest(
        F.lit(0), F.least(F.ceil(F.lit(12.0) * F.pow(n / F.lit(100.0), 0.25)), F.floor((n - 4) / 2))
    ).cast("int")


def _adf_products(rows: pa.Table) -> pa.Table:
    """Cross products of the ADF design over one chunk of one unit, as one array.

    Design row for position t: [1, y[t-1], dy[t-1], ..., dy[t-pmax], dy[t]] with
    dy[t] = y[t] - y[t-1] and y centred on the unit mean (the test is invariant to
    a shift of y).  Rows with t > pmax go into the summed matrix. The few rows 1 <= t <= pmax
    stand below it whole, for the refit on the longer sample; other chunks have zeros there, so arrays add up.
    """
    pos = rows["pos"].to_numpy()
    order = np.argsort(pos)
    pos = pos[order]
    pmax = rows["pmax"][0].as_py()
    k = pmax + 3
    y = rows["value"].to_numpy()[order] - rows["mean"][0].as_py()
    dy = np.diff(y, prepend=np.nan)
    # Positions are consecutive within a chunk, so local index j holds position pos[0] + j.
    idx = np.flatnonzero(rows["home"].to_numpy()[order] & (pos >= 1))
    idx = idx[idx >= 1]
    lags = [np.where(idx - i >= 1, dy[np.maximum(idx - i, 0)], np.nan) for i in range(1, pmax + 1)]
    z = np.column_stack([np.ones(len(idx)), y[idx - 1], *lags, dy[idx]])
    t = pos[idx]
    products = np.zeros((k + pmax, k))
    products[:k] = z[t > pmax].T @ z[t > pmax]
    products[k + t[t <= pmax] - 1] = z[t <= pmax]
    return pa.table({"unit": rows["unit"][:1], "products": [products.ravel()]}, schema=ADF_SUMS)


def _add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sum the arrays of each unit within a task, and hand the sums on whenever there are many units."""

    def handed_on(sums: dict[int, np.ndarray]) -> pd.DataFrame:
        return pd.DataFrame({"unit": pd.Series(list(sums), dtype="int64"), "products": list(sums.values())})

    sums: dict[int, np.ndarray] = {}
    for frame in frames:
        for unit, products in zip(frame["unit"], frame["products"], strict=True):
            sums[unit] = sums[unit] + products if unit in sums else products
            if len(sums) == SUMS_AT_ONCE:
                yield handed_on(sums)
                sums = {}
    if sums:
        yield handed_on(sums)


def _adf_from_sums(sums: pa.Table) -> pa.Table:
    """Lag choice by AIC on the common sample, then the refit and its statistic, from summed cross products."""
    unit, n, pmax = (sums[c][0].as_py() for c in ("unit", "n", "pmax"))
    k = pmax + 3
    products = np.sum(np.stack(sums["products"].to_pandas()), axis=0).reshape(k + pmax, k)
    m, head = products[:k], products[k:]

    def fit(mat: np.ndarray, p: int):
        xtx, xty = mat[: p + 2, : p + 2], mat[: p + 2, k - 1]
        beta, _, rank, _ = np.linalg.lstsq(xtx, xty, rcond=None)
        sse = float(mat[k - 1, k - 1] - 2 * beta @ xty + beta @ xtx @ beta)
        return beta, max(sse, 0.0), rank, xtx

    def result(lag, stat, p_value):
        values = zip([unit, n, lag, stat, p_value], ADF_RESULT.types, strict=True)
        return pa.table([pa.array([v], kind, from_pandas=True) for v, kind in values], schema=ADF_RESULT)  # NaN becomes NULL

    nobs = n - (pmax + 1)
    best_p, best_aic = 0, None
    for p in range(pmax + 1):
        _, sse, _, _ = fit(m, p)
        aic = -np.inf if sse <= 0 else nobs * math.log(sse / nobs) + 2 * (p + 2)
        if best_aic is None or aic < best_aic:
            best_p, best_aic = p, aic
    cols = list(range(best_p + 2)) + [k - 1]
    refit = np.zeros((k, k))
    refit[np.ix_(cols, cols)] = m[np.ix_(cols, cols)]
    longer = head[best_p:, cols]  # the rows from t = best_p + 1 on have all the lags in use
    refit[np.ix_(cols, cols)] += longer.T @ longer
    beta, sse, rank, xtx = fit(refit, best_p)
    dof = n - (best_p + 1) - (best_p + 2)
    if dof <= 0 or rank < best_p + 2 or sse <= 0:
        return result(best_p, None, None)
    cov = (sse / dof) * np.linalg.inv(xtx)
    stat = float(beta[1] / math.sqrt(cov[1, 1]))
    return result(best_p, stat, mackinnon_p(stat))


def adf_by_unit(series: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """ADF test with a constant per unit of a (unit, cycle, ts, value) series.

    No task ever holds a unit's whole series: the design's cross products are
    formed per (unit, chunk of positions) with the previous ``pmax + 1`` rows
    copied in, summed per unit within each task, and only these sums reach the
    final per-unit step.
    Units with fewer than 10 points or a constant series get NULL results.
    """
    sizes = series.groupBy("unit").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), (F.max("value") - F.min("value")).alias("range")
    )
    sizes = sizes.withColumn("pmax", adf_lag_limit(F.col("n")))
    testable = sizes.where((F.col("n") >= 10) & (F.col("range") > 0))
    halo = (testable.agg(F.max("pmax")).first()[0] or 0) + 1
    positioned = with_positions(series.select("unit", "cycle", "ts", "value"), ["unit"], ["cycle", "ts"])
    # A grouped function gets every column that is left, so the order goes once the positions are known.
    staged = positioned.select("unit", "pos", "value").join(testable.select("unit", "pmax", "mean"), "unit")
    chunks = halo_chunks(staged, halo=halo, chunk=max(chunk, 2 * halo))
    sums = chunks.groupBy("unit", "chunk").applyInArrow(_adf_products, "unit long, products array<double>")
    sums = sums.mapInPandas(_add_up, sums.schema)
    tested = sums.join(testable.select("unit", "n", "pmax"), "unit").groupBy("unit").applyInArrow(
        _adf_from_sums, "unit long, n long, used_lag int, statistic double, p_value double"
    )
    untested = sizes.where(~((F.col("n") >= 10) & (F.col("range") > 0)) | F.col("range").isNull()).select(
        "unit",
        "n",
        F.lit(None).cast("int").alias("used_lag"),
        F.lit(None).cast("double").alias("statistic"),
        F.lit(None).cast("double").alias("p_value"),
    )
    return tested.unionByName(untested)


def ar1_difference_forecast(series: DataFrame, steps: int = 1) -> DataFrame:
    """ARIMA(1,1,0) by conditional least squares per unit, forecast ``steps`` ahead.

    Differences z_t = y_t - y_{t-1}; z_t = c + phi z_{t-1} is fitted from
    the sums of consecutive differences, so no unit's series is ever gathered.
    """
    chunks = halo_chunks(with_positions(series.select("unit", "cycle", "ts", "value"), ["unit"], ["cycle", "ts"]), halo=2)
    w = chunk_window(["unit"])
    lagged = chunks.select(
        "unit",
        "cycle",
        "ts",
        "value",
        "home",
        (F.col("value") - F.lag("value", 1).over(w)).alias("z"),
        (F.lag("value", 1).over(w) - F.lag("value", 2).over(w)).alias("z_prev"),
    ).where("home")
    order = F.struct("cycle", "ts")
    stats = lagged.groupBy("unit").agg(
        F.count(F.lit(1)).alias("points"),
        F.regr_count("z", "z_prev").alias("pairs"),
        F.regr_sxx("z", "z_prev").alias("sxx"),
        F.regr_slope("z", "z_prev").alias("slope"),
        F.regr_intercept("z", "z_prev").alias("intercept"),
        F.max_by("value", order).alias("last_value"),
        F.max_by("z", order).alias("last_diff"),
    )
    ok = (F.col("points") >= 4) & (F.col("sxx") > 0)
    fitted = stats.select(
        "unit",
        F.when(ok, F.col("intercept")).alias("c"),
        F.when(ok, F.col("slope")).alias("phi"),
        "last_value",
        "last_diff",
    )
    step_list = F.sequence(F.lit(1), F.lit(steps))
    # Recursive forecast: z_h = c + phi z_{h-1}; y_h = y_{h-1} + z_h.
    path = F.aggregate(
        step_list,
        F.array().cast("array<struct<y:double,z:double>>"),
        lambda acc, _: F.concat(
            acc,
            F.array(
                F.struct(
                    (
                        F.coalesce(F.try_element_at(acc, F.lit(-1)).getField("y"), F.col("last_value"))
                        + F.col("c")
                        + F.col("phi") * F.coalesce(F.try_element_at(acc, F.lit(-1)).getField("z"), F.col("last_diff"))
                    ).alias("y"),
                    (
                        F.col("c")
                        + F.col("phi") * F.coalesce(F.try_element_at(acc, F.lit(-1)).getField("z"), F.col("last_diff"))
                    ).alias("z"),
                )
            ),
        ),
    )
    out = fitted.select("unit", "c", "phi", F.posexplode(path).alias("i", "f"))
    return out.select(
        "unit",
        (F.col("i") + 1).cast("int").alias("step"),
        "c",
        "phi",
        F.when(F.col("c").isNotNull(), F.col("f.y")).alias("forecast"),
    )


def one_step_backtest(series: DataFrame) -> DataFrame:
    """Mean absolute one-step error of ARIMA(1,1,0) on the newest fifth of each unit's points, fitted on the others.

    ``naive_mae`` is the error of forecasting the value before. ``mae`` is NULL with fewer than four points to fit on
    or if their lagged differences are all equal.
    """
    placed = with_positions(series.select("unit", "cycle", "ts", "value"), ["unit"], ["cycle", "ts"])
    sizes = series.groupBy("unit").agg(F.count(F.lit(1)).alias("n")).withColumn("test_points", F.ceil(F.col("n") / 5))
    w = chunk_window(["unit"])
    lagged = halo_chunks(placed, halo=2).select(
        "unit", "pos", "home", "value", F.lag("value", 1).over(w).alias("before"), F.lag("value", 2).over(w).alias("earlier")
    )
    z, z_prev = F.col("value") - F.col("before"), F.col("before") - F.col("earlier")
    steps = lagged.where("home").join(sizes, "unit").select("*", z.alias("z"), z_prev.alias("z_prev"), (F.col("pos") >= F.col("n") - F.col("test_points")).alias("test"))
    fitted = steps.where(~F.col("test") & F.col("z_prev").isNotNull()).groupBy("unit").agg(
        F.count(F.lit(1)).alias("pairs"),
        (F.max("z_prev") > F.min("z_prev")).alias("varies"),
        F.regr_slope("z", "z_prev").alias("phi"),
        F.regr_intercept("z", "z_prev").alias("c"),
    )
    usable = fitted.where((F.col("pairs") >= 2) & F.col("varies")).select("unit", "c", "phi")
    error = F.abs(F.col("z") - F.col("c") - F.col("phi") * F.col("z_prev"))
    return (
        steps.where("test")
        .join(usable, "unit", "left")
        .groupBy("unit")
        .agg(F.first("n").alias("n"), F.first("test_points").alias("test_points"), F.avg(error).alias("mae"), F.avg(F.abs("z")).alias("naive_mae"))
    )
