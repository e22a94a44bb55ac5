"""Data-quality checks. Each returns the rows that violate it; an empty result passes.

Counting variants aggregate every check of one table in a single pass, so a
suite over a wide table costs one scan, not one scan per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefold.functions.dates import wall_micros


def unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` seen in more than one row, with their number of rows."""
    return (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Values of ``col`` outside ``values`` (exact match; NULL passes), with their number of rows."""
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
            .groupBy(col).agg(F.count(F.lit(1)).alias("rows")))


def relationships(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Non-NULL child values with no parent row, with the number of child rows carrying each.

    The child is aggregated per value before the anti join, so a hot foreign
    key is one partial count per task rather than a skewed join partition.
    """
    counts = (child.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows")))
    parents = parent.select(F.col(field).alias("__parent")).where(F.col("__parent").isNotNull()).distinct()
    return counts.join(parents, counts[col] == parents["__parent"], "left_anti")


def expression_is_true(df: DataFrame, condition: str | Column) -> DataFrame:
    """Rows where ``condition`` is false; a NULL condition passes."""
    cond = F.expr(condition) if isinstance(condition, str) else condition
    return df.where(~cond)


def count_nulls(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column: ``column_name``, ``null_rows``, in a single pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return _unpivot(counts, list(cols), "column_name", "null_rows")


def count_false(df: DataFrame, conditions: Sequence[str]) -> DataFrame:
    """One row per condition: ``condition``, ``failing_rows`` (NULL passes), in a single pass."""
    aliases = [f"c{i}" for i in range(len(conditions))]
    counts = df.agg(*[F.count_if(~F.expr(c)).alias(a) for c, a in zip(conditions, aliases)])
    stacked = _unpivot(counts, aliases, "__alias", "failing_rows")
    names = F.create_map(*[x for a, c in zip(aliases, conditions) for x in (F.lit(a), F.lit(c))])
    return stacked.select(names[F.col("__alias")].alias("condition"), "failing_rows")


def recency(df: DataFrame, col: str, as_of: Column, max_age: str = "1 day") -> DataFrame:
    """``newest`` value of ``col`` and ``passed`` = newest within ``max_age`` of ``as_of``.

    An empty or all-NULL column fails.
    """
    newest = F.max(col)
    return df.agg(newest.alias("newest")).select(
        "newest", F.coalesce(F.col("newest") >= as_of - F.expr(f"INTERVAL {max_age}"), F.lit(False)).alias("passed"))


def freshness(df: DataFrame, load_col: str, as_of: Column, warn_hours: int, error_hours: int) -> DataFrame:
    """Age of the latest load: ``max_loaded_at``, ``age_seconds`` and ``status`` pass, warn or error.

    Limits are exclusive ("warn above 12 hours"); an empty table is ``error``.
    """
    newest = df.agg(F.max(load_col).alias("max_loaded_at"))
    age_us = wall_micros(as_of) - wall_micros("max_loaded_at")
    hour_us = 3_600_000_000
    status = (F.when(F.col("max_loaded_at").isNull(), "error")
              .when(age_us > error_hours * hour_us, "error")
              .when(age_us > warn_hours * hour_us, "warn")
              .otherwise("pass"))
    return newest.select("max_loaded_at",
                         (age_us / 1_000_000).cast("long").alias("age_seconds"),
                         status.alias("status"))


def _unpivot(wide: DataFrame, cols: list[str], name_col: str, value_col: str) -> DataFrame:
    return wide.unpivot([], cols, name_col, value_col)
