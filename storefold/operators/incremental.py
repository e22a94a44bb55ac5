"""Incremental load operators.

A stored table is its own state: the next run reads it to find its cursor and
merges a batch into it. Parquet has no in-place update, so every operator
returns the *new* table as a DataFrame and the caller writes it to a fresh
location (or, for date partitions, overwrites only the partitions the batch
holds).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _lit(value) -> Column:
    if isinstance(value, datetime):
        return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
    if isinstance(value, date):
        return F.lit(value.isoformat()).cast("date")
    return F.lit(value)


def high_water_mark(target: DataFrame | None, target_col: str):
    """Largest ``target_col`` of the stored table (None for a missing or empty table).

    A single scalar reaches the driver; the column's Parquet statistics let the
    scan answer it cheaply.
    """
    if target is None:
        return None
    return target.agg(F.max(target_col)).first()[0]


def new_rows(source: DataFrame, target: DataFrame | None, source_col: str, target_col: str | None = None) -> DataFrame:
    """Source rows whose cursor is strictly above the stored table's maximum.

    With no stored table, or an empty one, every row loads. The mark is
    applied as a literal so the filter reaches the Parquet scan.
    """
    mark = high_water_mark(target, target_col or source_col)
    if mark is None:
        return source
    return source.where(F.col(source_col) > _lit(mark))


def lookback(df: DataFrame, date_col: str, as_of: str | date | datetime, days: int = 3) -> DataFrame:
    """Rows dated on or after the run date minus ``days`` (no upper bound)."""
    run_day = F.to_date(_lit(as_of) if not isinstance(as_of, str) else F.lit(as_of).cast("timestamp_ntz"))
    return df.where(F.col(date_col) >= F.date_sub(run_day, days))


def dev_window(df: DataFrame, ts_col: str, run_date: str | date, days: int | None = None) -> DataFrame:
    """Development window: rows whose ``ts_col`` is on or after midnight ``days`` before ``run_date``.

    ``days=None`` (a production run) keeps every row. NULL times drop out.
    """
    if days is None:
        return df
    start = F.date_sub(F.lit(str(run_date)[:10]).cast("date"), days).cast("timestamp_ntz")
    return df.where(F.col(ts_col) >= start)


def evolve(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Append the batch's new columns to the stored table; old rows hold NULL. Nothing is dropped."""
    return target.unionByName(batch.where(F.lit(False)), allowMissingColumns=True)


def delete_insert(target: DataFrame, batch: DataFrame, keys: Sequence[str] | str) -> DataFrame:
    """Remove stored rows whose key occurs in the batch, then add the whole batch.

    Columns new in the batch are appended to the stored schema (NULL in old
    rows); stored columns missing from the batch are NULL in its rows.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    kept = target.join(batch.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(batch, allowMissingColumns=True)


def merge_update_columns(target: DataFrame, batch: DataFrame, keys: Sequence[str] | str,
                         update_cols: Sequence[str]) -> DataFrame:
    """Merge a batch on ``keys``: insert new keys whole; on a match change only ``update_cols``.

    Values are chosen by a match flag rather than ``coalesce``, so a batch can
    set a column to NULL. Nothing is deleted. The batch must hold one row per
    key; a repeated key raises an error when the plan runs.

    The stored table is only ever the left side of a join with the batch, so
    Spark can broadcast a small batch and leave the stored rows where they are.
    The batch is read three times: pass a written table.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    rows_per_key = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    one_row = F.assert_true(rows_per_key == 1, F.lit("merge batch repeats a key"))
    checked = batch.withColumn("__in_batch", F.coalesce(one_row.cast("boolean"), F.lit(True)))
    changes = checked.select(*keys, "__in_batch", *[F.col(c).alias(f"__new_{c}") for c in update_cols if c in batch.columns])
    updated = target.join(changes, keys, "left").select(*[
        F.when(F.col("__in_batch"), F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c) if f"__new_{c}" in changes.columns else F.col(c)
        for c in target.columns])
    known = target.select(*keys).join(batch.select(*keys), keys, "left_semi")
    added = checked.join(known, keys, "left_anti").where("__in_batch")
    return updated.unionByName(added.select(*[c for c in target.columns if c in batch.columns]), allowMissingColumns=True)
