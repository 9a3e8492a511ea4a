"""Row filters and key reduction used to conform raw feeds.

``latest_per_key`` is the workhorse: it keeps one whole row per business
key, the one with the greatest load time. It is a single ``groupBy`` whose
aggregate is the maximum of a struct that starts with the ordering columns,
so Spark combines partially on the map side before the shuffle: a key that
is resent by many loads (or one very large country) is reduced to one row
per task before anything crosses the network, and no group is ever
collected into one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpanel.session import checkpoint_root


def countries_only(df: DataFrame, flag: str = "is_aggregate_entity") -> DataFrame:
    """Keep rows whose aggregate-entity flag is false; a null flag is dropped too."""
    return df.filter(F.col(flag) == F.lit(False))


def leaf_series(df: DataFrame, flag: str = "is_aggregate_series") -> DataFrame:
    """Keep rows whose aggregate-series flag is false; a null flag is dropped too."""
    return df.filter(F.col(flag) == F.lit(False))


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    tiebreak: Sequence[Column] | None = None,
) -> DataFrame:
    """One whole row per ``keys`` (nulls equal): the greatest ``order``.

    Rows tied on ``order`` are resolved by ``tiebreak`` expressions (greatest
    wins), and then by the remaining columns, so the result is deterministic
    whatever the input order or partitioning.
    """
    keys = list(keys)
    cols = df.columns
    payload = [c for c in cols if c not in keys]
    order_exprs = [F.col(o) if isinstance(o, str) else o for o in order]
    packed = [o.alias(f"__o{i}") for i, o in enumerate(order_exprs)]
    packed += [t.alias(f"__t{i}") for i, t in enumerate(tiebreak or [])]
    packed += [F.col(c) for c in payload]
    best = F.max(F.struct(*packed)).alias("__best")
    return df.groupBy(*keys).agg(best).select(
        *[F.col(c) if c in keys else F.col(f"__best.{c}").alias(c) for c in cols]
    )


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` written to the session's checkpoint folder, for results that are read several times."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stamp(
    df: DataFrame,
    at_col: str = "_ingested_at",
    at: Column | None = None,
    source_col: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Add lineage columns: the load time (``at``, default the query's start time) and a source label.

    ``current_timestamp`` is fixed once per query, so every row of one load
    carries the same time.
    """
    cols = {at_col: at if at is not None else F.current_timestamp()}
    if source_col is not None:
        cols[source_col] = F.lit(source)
    return df.withColumns(cols)


def fill_zero(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace null (and NaN) with 0 in the given numeric columns."""
    return df.fillna(0, subset=list(cols))
