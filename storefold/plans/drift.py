"""Where a stored table differs from a full rebuild of it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefold.functions.money import money


def differing_rows(stored: DataFrame, rebuilt: DataFrame, key: str, ignored: Sequence[str] = ()) -> DataFrame:
    """Rows of ``rebuilt`` that ``stored`` lacks or holds with another value in a column that isn't ``ignored``.

    Both have one row per ``key`` and the same columns. Two NULLs are equal. Adds ``state`` (``missing`` or
    ``stale``), ``stale_columns`` (the differing columns' names, in order, with commas; NULL for missing
    rows) and ``stored``, the stored row as a struct.
    """
    old = stored.select(F.col(key).alias("__key"), F.struct(*stored.columns).alias("stored"))
    compared = [c for c in rebuilt.columns if c != key and c not in ignored]
    stale = F.concat_ws(",", *[F.when(~F.col(c).eqNullSafe(F.col("stored")[c]), c) for c in compared])
    missing = F.col("stored").isNull()
    joined = rebuilt.join(old, F.col(key) == F.col("__key"), "left").drop("__key")
    marked = joined.withColumn("state", F.when(missing, "missing").otherwise("stale")).withColumn("stale_columns", F.when(~missing, stale))
    return marked.where(missing | (F.col("stale_columns") != ""))


def order_fact_drift(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Missing and stale orders of a stored order fact, with what each adds to or takes from the sum of prices.

    No rows means that a full refresh would change nothing.
    """
    found = differing_rows(stored, rebuilt, "order_id", ["_loaded_at"])
    difference = F.when(F.col("state") == "missing", F.col("total_price")).otherwise(F.col("total_price") - F.col("stored.total_price"))
    return found.select("order_id", "state", "stale_columns", money(difference).alias("price_difference"))
