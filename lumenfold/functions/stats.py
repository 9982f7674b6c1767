"""Aggregate and scalar expressions for correlations and distribution tails.

``pearson`` is built from the regression aggregates so that a constant column
or fewer than two complete pairs give NULL instead of a divide-by-zero error.
Tails of Student's t and the F distribution call the regularised incomplete
beta function of commons-math3 (shipped with Spark) through ``reflect``, so the
p-values are computed inside the JVM without a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA_CLASS = "org.apache.commons.math3.special.Beta"


def pearson(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation over rows where both are non-null; NULL when undefined."""
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """``I_x(a, b)``, evaluated in the JVM; NULL when any argument is NULL."""
    value = F.reflect(
        F.lit(_BETA_CLASS),
        F.lit("regularizedBeta"),
        x.cast("double"),
        a.cast("double"),
        b.cast("double"),
    )
    return F.when(x.isNotNull() & a.isNotNull() & b.isNotNull(), value.try_cast("double"))


def t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided p-value of Student's t with ``df`` degrees of freedom."""
    dfd = df.cast("double")
    return regularized_beta(dfd / (dfd + t * t), dfd / 2.0, F.lit(0.5))


def f_upper_p(f: Column, d1: Column, d2: Column) -> Column:
    """Upper-tail p-value of the F distribution with ``(d1, d2)`` degrees of freedom."""
    d1d = d1.cast("double")
    d2d = d2.cast("double")
    return regularized_beta(d2d / (d2d + d1d * f), d2d / 2.0, d1d / 2.0)
