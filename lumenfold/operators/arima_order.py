"""Order search for ARIMA(p, 1, q) per unit by two regressions (Hannan and Rissanen 1982).

A long autoregression of the differences estimates the shocks; a second regression
on lagged differences and lagged shocks then gives every order at once, since all
candidate models are fitted from parts of one matrix of cross products. The matrices
are formed per chunk of a unit's readings and summed, so no task holds a whole unit,
and every order is judged on the same sample.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenfold.operators.sequences import DEFAULT_CHUNK, halo_chunks

MAX_ORDER = 5
LONG_LAGS = 12
HALO = LONG_LAGS + MAX_ORDER + 1
LONG_SIZE = LONG_LAGS + 2
ORDER_SIZE = 2 * MAX_ORDER + 2


def _lags(x: np.ndarray, at: np.ndarray, used: int, width: int) -> np.ndarray:
    """The ``used`` values before each position, in ``width`` columns; the others are 0."""
    out = np.zeros((len(at), width))
    for i in range(used):
        out[:, i] = x[at - 1 - i]
    return out


def _long_design(z: np.ndarray, at: np.ndarray, long: int) -> np.ndarray:
    return np.column_stack([np.ones(len(at)), _lags(z, at, long, LONG_LAGS), z[at]])


def _order_design(z: np.ndarray, at: np.ndarray, long: int, order: int, fit: np.ndarray) -> np.ndarray:
    shocks = np.full(len(z), np.nan)
    known = np.arange(long + 1, len(z))
    design = _long_design(z, known, long)
    shocks[known] = design[:, -1] - design[:, :-1] @ fit
    return np.column_stack([np.ones(len(at)), _lags(z, at, order, MAX_ORDER), _lags(shocks, at, order, MAX_ORDER), z[at]])


def _summed_products(chunks: DataFrame, size: int, design: Callable[[pd.DataFrame, np.ndarray, np.ndarray], tuple[int, Callable]]) -> DataFrame:
    """Per unit: rows of the design, range of the differences, and the upper triangle of the design's cross products."""
    upper = np.triu_indices(size)

    def products(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("pos", ignore_index=True)
        z = np.diff(pdf["value"].to_numpy(float), prepend=np.nan)
        home = np.flatnonzero(pdf["home"] & (pdf["pos"] > 0))
        first, build = design(pdf, z, home)
        at = home[pdf["pos"].to_numpy()[home] >= first]
        x = build(at)
        differences = z[home] if len(home) else np.array([np.nan])
        return pd.DataFrame({"unit": [pdf["unit"].iloc[0]], "n_rows": [len(at)], "low": [differences.min()], "high": [differences.max()], "products": [(x.T @ x)[upper]]})

    parts = chunks.groupBy("unit", "chunk").applyInPandas(products, "unit long, n_rows long, low double, high double, products array<double>")
    sums = parts.groupBy("unit").agg(
        F.sum("n_rows").alias("n_rows"),
        F.min("low").alias("low"),
        F.max(F.nanvl("high", F.lit(None).cast("double"))).alias("high"),
        *[F.sum(F.get("products", F.lit(i))).alias(f"p{i}") for i in range(len(upper[0]))],
    )
    return sums.select("unit", "n_rows", "low", "high", F.array(*[f"p{i}" for i in range(len(upper[0]))]).alias("products"))


def _matrix(products: np.ndarray, size: int) -> np.ndarray:
    m = np.zeros((size, size))
    m[np.triu_indices(size)] = products
    return m + np.triu(m, 1).T


def _solve(m: np.ndarray, columns: list[int]) -> tuple[np.ndarray, float]:
    """Least-squares coefficients of the last column on ``columns``, and the squared error."""
    target = m[columns, -1]
    beta = np.linalg.lstsq(m[np.ix_(columns, columns)], target, rcond=None)[0]
    return beta, float(m[-1, -1] - beta @ target)


def _stable(coefficients: np.ndarray) -> bool:
    """Whether 1 - c1 x - c2 x^2 - ... has all its roots outside the unit circle."""
    return bool(np.all(np.abs(np.roots(np.append(1.0, -coefficients))) < 1 - 1e-6))


def stepwise_search(m: np.ndarray, n_rows: int, order: int = MAX_ORDER) -> tuple[int, int, float] | None:
    """From (0, 0), move to the neighbouring (p, q) of lowest AIC as long as that lowers it."""
    seen: dict[tuple[int, int], float] = {}

    def aic(p: int, q: int) -> float:
        if (p, q) not in seen:
            beta, sse = _solve(m, [0, *range(1, p + 1), *range(MAX_ORDER + 1, MAX_ORDER + 1 + q)]) if n_rows > p + q + 2 else (None, 0.0)
            fits = sse > 1e-12 * m[-1, -1] and _stable(beta[1 : p + 1]) and _stable(-beta[p + 1 :])
            seen[p, q] = n_rows * (math.log(2 * math.pi * sse / n_rows) + 1) + 2 * (p + q + 2) if fits else math.inf
        return seen[p, q]

    best = (aic(0, 0), 0, 0)
    while True:
        _, p, q = best
        near = [(a, b) for a in range(max(p - 1, 0), min(p + 1, order) + 1) for b in range(max(q - 1, 0), min(q + 1, order) + 1)]
        found = min((aic(a, b), a, b) for a, b in near)
        if found >= best:
            return (p, q, best[0]) if math.isfinite(best[0]) else None
        best = found


def arima_order_by_unit(placed: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Order (p, 1, q) and AIC per unit of (unit, pos, value), ``pos`` counting a unit's points from 0.

    Units with fewer than 10 points or a constant difference get NULL. ``placed`` is read three times; pass a saved table.
    """
    sizes = placed.groupBy("unit").agg(F.count(F.lit(1)).alias("n"))
    quarter = F.floor((F.col("n") - 1) / 4)
    limits = sizes.where("n >= 10").select("unit", F.least(quarter, F.lit(LONG_LAGS)).cast("int").alias("long"), F.least(quarter, F.lit(MAX_ORDER)).cast("int").alias("order"))
    chunks = halo_chunks(placed.select("unit", "pos", "value"), halo=HALO, chunk=chunk)

    def long_rows(pdf: pd.DataFrame, z: np.ndarray, home: np.ndarray) -> tuple[int, Callable]:
        long = int(pdf["long"].iloc[0])
        return long + 1, lambda at: _long_design(z, at, long)

    def order_rows(pdf: pd.DataFrame, z: np.ndarray, home: np.ndarray) -> tuple[int, Callable]:
        long, order, fit = int(pdf["long"].iloc[0]), int(pdf["order"].iloc[0]), np.asarray(pdf["fit"].iloc[0], float)
        return long + order + 1, lambda at: _order_design(z, at, long, order, fit)

    def fit_long(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            fits = [_solve(_matrix(p, LONG_SIZE), list(range(LONG_SIZE - 1)))[0] for p in pdf["products"]]
            yield pd.DataFrame({"unit": pdf["unit"], "fit": fits})

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found = []
            for row in pdf.itertuples():
                constant = not row.high - row.low > 1e-12 * max(abs(row.high), abs(row.low))
                found.append((None if constant else stepwise_search(_matrix(row.products, ORDER_SIZE), row.n_rows, row.order)) or (None, None, None))
            p, q, aic = zip(*found, strict=True) if found else ((), (), ())
            yield pd.DataFrame({"unit": pdf["unit"], "p": pd.array(p, "Int32"), "q": pd.array(q, "Int32"), "aic": pd.array(aic, "Float64")})

    long_fits = _summed_products(chunks.join(limits, "unit"), LONG_SIZE, long_rows).select("unit", "products").mapInPandas(fit_long, "unit long, fit array<double>")
    fitted = limits.join(long_fits, "unit")
    sums = _summed_products(chunks.join(fitted, "unit"), ORDER_SIZE, order_rows).join(limits.select("unit", "order"), "unit")
    orders = sums.mapInPandas(search, "unit long, p int, q int, aic double")
    return sizes.join(orders, "unit", "left").select("unit", "p", F.lit(1).alias("d"), "q", "aic")
