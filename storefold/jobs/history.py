"""Jobs for type-2 histories and point-in-time views.

A stored history is partitioned by the run that closed a version. Open versions
share one partition, which each run replaces; the files of closed ones are never
written again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefold.plans import history
from storefold.jobs.tables import read_back
from storefold.session import new_location
from storefold.sources.raw import Sources
from storefold.sources.sinks import overwrite_partitions, write_table

POINT_IN_TIME = "2025-01-01 00:00:00"


#: The partition column of stored histories, and its value for open versions.
CLOSED_BY, OPEN = "closed_by", "open"


def _by_closing_run(versions: DataFrame, run_at: str) -> DataFrame:
    return versions.withColumn(CLOSED_BY, F.when(F.col("valid_to").isNull(), OPEN).otherwise(f"run {run_at}"))


def write_history(versions: DataFrame, path: str, run_at: str) -> str:
    """Store a whole history at ``path``, written by the run at ``run_at``."""
    return write_table(_by_closing_run(versions, run_at), path, CLOSED_BY)


def extend_history(path: str, apply: Callable[[DataFrame], DataFrame], run_at: str, spark: SparkSession | None = None) -> str:
    """Extend the history at ``path``: ``apply`` gets its open versions and returns them with what later loads make of them.

    Versions closed by this run are added and the open ones replaced. ``run_at`` must be later than that of earlier runs.
    Pass ``spark`` from a thread that has no active session.
    """
    spark = spark or SparkSession.active()
    open_versions = spark.read.parquet(path).where(F.col(CLOSED_BY) == OPEN).drop(CLOSED_BY)
    return overwrite_partitions(_by_closing_run(apply(open_versions), run_at), path, CLOSED_BY)


def _stored(spark: SparkSession, versions: DataFrame, name: str) -> DataFrame:
    return read_back(spark, write_history(versions, new_location(spark, name), "first"), versions.columns)


def scd2_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer history replayed from the whole customer log, written as a table."""
    return _stored(spark, history.scd2_customers(Sources(spark, source_dir).shop_customers), "scd_customers")


def scd2_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product history replayed from every ERP batch, written as a table."""
    return _stored(spark, history.scd2_products(Sources(spark, source_dir).erp_products), "scd_products")


def price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price and cost changes of every product."""
    return history.price_history(history.scd2_products(Sources(spark, source_dir).erp_products))


def products_as_of(spark: SparkSession, source_dir: str, at: str = POINT_IN_TIME) -> DataFrame:
    """The product master as valid at ``at``."""
    return history.products_as_of(history.scd2_products(Sources(spark, source_dir).erp_products), at)


def customers_as_of(spark: SparkSession, source_dir: str, at: str = POINT_IN_TIME) -> DataFrame:
    """Customer attributes as valid at ``at``."""
    return history.customers_as_of(history.scd2_customers(Sources(spark, source_dir).shop_customers), at)
