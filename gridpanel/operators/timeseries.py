"""Per-entity time-series operators over panel data.

All of them are windows partitioned by the entity key, so the work for one
country stays in one task and nothing is joined back: a window partition
holds one entity's periods, which is bounded by the calendar, not by the
data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    value: str,
    name: str,
) -> DataFrame:
    """Add ``name``: ``value`` of the previous row per ``keys`` in ``order`` (null on the first).

    Missing periods are skipped over, not filled: "previous" is the previous
    reported row.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.lag(value).over(w))


def value_at_offset(keys: Sequence[str], period: str | Column, value: str | Column, offset: int) -> Column:
    """``value`` of the row of the same ``keys`` whose integer ``period`` is exactly ``period - offset``.

    Null when that period is absent; an earlier row is never substituted.
    Keys plus period must be unique.
    """
    p = F.col(period) if isinstance(period, str) else period
    v = F.col(value) if isinstance(value, str) else value
    w = Window.partitionBy(*keys).orderBy(p).rangeBetween(-offset, -offset)
    return F.first(v).over(w)


def trailing_sum(keys: Sequence[str], period: str | Column, value: str, span: int) -> tuple[Column, Column]:
    """Sum and count of non-null ``value`` over the ``span`` periods ending at this row's period."""
    p = F.col(period) if isinstance(period, str) else period
    w = Window.partitionBy(*keys).orderBy(p).rangeBetween(-(span - 1), 0)
    return F.sum(value).over(w), F.count(value).over(w)
