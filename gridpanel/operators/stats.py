"""Guarded statistical aggregates.

Spark's ``corr`` divides by zero on a constant column, which fails under
ANSI mode; these helpers return null instead, following the usual
conventions: a correlation needs two rows and two non-constant columns, a
slope needs two rows and a non-constant regressor. All of them are plain
aggregate expressions, so they run with partial aggregation inside any
``groupBy``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation of complete pairs; null when n < 2 or either column is constant."""
    x, y = _c(x), _c(y)
    sx, sy = F.stddev_samp(x), F.stddev_samp(y)
    return F.when(
        (F.count(F.when(x.isNotNull() & y.isNotNull(), 1)) >= 2) & (sx > 0) & (sy > 0),
        F.try_divide(F.covar_samp(x, y), sx * sy),
    )


def ols_slope(y: str | Column, x: str | Column) -> Column:
    """Least-squares slope of ``y`` on ``x``; null when n < 2 or ``x`` is constant."""
    y, x = _c(y), _c(x)
    return F.when(F.var_pop(x) > 0, F.regr_slope(y, x))


def r_squared(y: str | Column, x: str | Column) -> Column:
    """Coefficient of determination of the simple fit: the squared correlation."""
    r = pearson(x, y)
    return r * r
