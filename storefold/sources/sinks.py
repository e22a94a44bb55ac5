"""Sinks: publish a model as a view, or write it as a Parquet table.

Parquet tables cannot be updated in place, so every job writes a *new*
location and never reads and overwrites the same path in one plan. Partition
overwrite is the exception: it replaces only the partitions present in a batch,
and only after the whole batch has been written.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The column that says which part of a table a row is in.
PART = "part"


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a model to SQL under ``name`` without storing it."""
    df.createOrReplaceTempView(name)
    return df


def _partition_cols(partition_by: Sequence[str] | str) -> list[str]:
    return [partition_by] if isinstance(partition_by, str) else list(partition_by)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] | str | None = None) -> str:
    """Replace the whole table at ``path`` with ``df``.

    A partitioned write first rebalances rows by the partition columns:
    adaptive execution then gives each partition value a few well-sized files,
    splitting a hot value over several tasks instead of one file per task and
    value.
    """
    if not partition_by:
        df.write.mode("overwrite").parquet(path)
        return path
    cols = _partition_cols(partition_by)
    df.hint("rebalance", *cols).write.mode("overwrite").partitionBy(*cols).parquet(path)
    return path


def overwrite_partitions(batch: DataFrame, path: str, partition_col: str) -> str:
    """Replace only the partitions of ``path`` whose ``partition_col`` values occur in ``batch``.

    Uses dynamic partition overwrite, so an empty batch changes nothing and the
    other partitions are untouched. ``batch`` may depend on the stored table: Spark
    writes the new partitions aside and replaces old ones only once all are complete.
    """
    (batch.hint("rebalance", partition_col).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path))
    return path


def replace_partitions_from(batch: DataFrame, path: str, partition_col: str, start: str) -> str:
    """Replace all partitions of ``path`` from the date ``start`` on: those that ``batch`` lacks are left without rows.

    ``batch`` holds dates from ``start`` on only, and must not read ``path`` itself.
    """
    def dates(df: DataFrame) -> set:
        return {row[0] for row in df.select(partition_col).distinct().collect()}

    stored = batch.sparkSession.read.parquet(path)
    gone = dates(stored.where(F.col(partition_col) >= F.lit(start).cast("date"))) - dates(batch)
    overwrite_partitions(batch, path, partition_col)
    for day in sorted(gone):
        batch.drop(partition_col).where(F.lit(False)).write.mode("overwrite").parquet(f"{path}/{partition_col}={day}")
    return path


def _part(key: str, width: int) -> Column:
    return F.coalesce(F.expr(f"`{key}` div {int(width)}"), F.lit(-1)).alias(PART)


def write_in_parts(df: DataFrame, path: str, key: str, width: int) -> str:
    """Write a table in parts of ``width`` neighbouring values of its integer ``key``, so that later runs can replace some of them."""
    return write_table(df.select("*", _part(key, width)), path, PART)


def merge_in_parts(batch: DataFrame, path: str, key: str, width: int, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> str:
    """Merge a written ``batch`` into a table of :func:`write_in_parts` and replace only the parts whose keys it holds.

    ``merge`` gets the stored rows of these parts and the batch, and returns their new rows. Ids that
    grow with time keep the parts of settled rows out of most runs. ``width`` is that of the first write.
    """
    spark = batch.sparkSession
    touched = [row[0] for row in batch.select(_part(key, width)).distinct().collect()]
    if not touched:
        return path
    stored = spark.read.parquet(path).where(F.col(PART).isin(touched)).drop(PART)
    return overwrite_partitions(merge(stored, batch).select("*", _part(key, width)), path, PART)


def store_failures(violations: DataFrame, path: str) -> str:
    """Save the violating rows of a data test for inspection."""
    return write_table(violations, path)
