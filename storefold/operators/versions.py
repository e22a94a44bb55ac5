"""Collapse landing logs to one row per key.

A landing log delivers a record again each time it changes, so a key repeats.
The *current* version of a key is its row with the greatest ordering columns
(for example ``updated_at`` then the load stamp). The top-1 window is planned
with a partial ``WindowGroupLimit`` before the shuffle, so each map task ships
at most one row per key it saw; the key itself is high-cardinality, so no task
receives a hot group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__version_rank"


def _cols(xs: Sequence[Column | str] | Column | str) -> list[Column]:
    if isinstance(xs, (str, Column)):
        xs = [xs]
    return [F.col(x) if isinstance(x, str) else x for x in xs]


def latest_per_key(df: DataFrame, keys: Sequence[str] | str, order_by: Sequence[Column | str] | Column | str) -> DataFrame:
    """Keep the row with the greatest ``order_by`` (compared left to right) per ``keys``.

    Ordering columns are compared descending with NULL last. Rows tied on every
    ordering column are expected to be identical copies; one of them is kept.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = [c.desc_nulls_last() for c in _cols(order_by)]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def one_per_key(df: DataFrame, keys: Sequence[str] | str) -> DataFrame:
    """One row per key of a log whose repeated keys are exact copies."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.dropDuplicates(keys)


def versions_with_counts(df: DataFrame, key: str, order_by: Sequence[str], count_col: str = "versions") -> DataFrame:
    """Latest row per ``key`` plus the number of distinct rows delivered for it.

    Exact copies collapse map-side (``distinct`` aggregates partially before
    its shuffle); the count and the pick of the latest row are one more
    aggregation that also combines map-side, so neither a burst of copies nor
    a key with very many versions lands whole on one task.
    """
    columns = df.columns
    latest = F.max_by(F.struct(*columns), F.struct(*order_by)).alias("__latest")
    return (df.distinct()
            .groupBy(key).agg(latest, F.count(F.lit(1)).alias(count_col))
            .select(*[F.col(f"__latest.{c}").alias(c) for c in columns], count_col))
