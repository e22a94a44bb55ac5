"""Full builds of the star schema: dimensions and facts written as tables.

Each build reads its sources with explicit schemas, writes the table to a
fresh location in the shared workspace (a full refresh replaces the table as
a whole) and returns it as read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefold.plans import marts, metrics
from storefold.jobs.tables import written
from storefold.sources.raw import Sources

# Clock of the nightly build; every model reads the run time from here, never
# from the wall clock, so a rerun reproduces the same table.
NIGHTLY_RUN_AT = "2025-07-01 00:00:00"
CALENDAR_START = "2024-01-01"


def dim_customers_model(s: Sources, as_of: str) -> DataFrame:
    """The customer dimension over the sources ``s``."""
    return marts.dim_customers(s.shop_customers, s.pay_customers, metrics.current_order_facts(s.shop_orders),
                               s.payments, as_of)


def build_dim_customers(spark: SparkSession, source_dir: str, as_of: str = NIGHTLY_RUN_AT,
                        target: str | None = None) -> DataFrame:
    """Full build of ``dim_customers`` (at ``target`` if given, replacing it)."""
    return written(spark, dim_customers_model(Sources(spark, source_dir), as_of), "dim_customers", target=target)


def build_dim_products(spark: SparkSession, source_dir: str, as_of: str = NIGHTLY_RUN_AT,
                       target: str | None = None) -> DataFrame:
    """Full build of ``dim_products`` (at ``target`` if given, replacing it)."""
    s = Sources(spark, source_dir)
    return written(spark, marts.dim_products(s.erp_products, s.shop_products, as_of), "dim_products", target=target)


def build_dim_date(spark: SparkSession, source_dir: str, start_date: str | None = None,
                   as_of: str = NIGHTLY_RUN_AT, target: str | None = None) -> DataFrame:
    """Full build of ``dim_date``.

    Without ``start_date`` the calendar starts on the first day of the year of
    the earliest order in the landing folder, so every order date has a key.
    """
    if start_date is None:
        first = Sources(spark, source_dir).shop_orders.agg(F.min("created_at")).first()[0]
        start_date = f"{first.year}-01-01" if first is not None else CALENDAR_START
    return written(spark, marts.dim_date(spark, start_date, as_of), "dim_date", target=target)


def fct_orders_model(s: Sources, as_of: str) -> DataFrame:
    items = metrics.current_order_items(s.shop_orders, s.shop_order_lines)
    return marts.fct_orders(items, s.shop_customers, s.pay_customers, as_of)


def build_fct_orders(spark: SparkSession, source_dir: str, as_of: str = NIGHTLY_RUN_AT,
                     target: str | None = None) -> DataFrame:
    """Full refresh of ``fct_orders`` (at ``target`` if given, replacing it)."""
    return written(spark, fct_orders_model(Sources(spark, source_dir), as_of), "fct_orders", target=target)


def build_fct_order_items(spark: SparkSession, source_dir: str, as_of: str = NIGHTLY_RUN_AT,
                          target: str | None = None) -> DataFrame:
    """Full refresh of ``fct_order_items``, one row for each order line (at ``target`` if given, replacing it)."""
    s = Sources(spark, source_dir)
    model = marts.fct_order_items(s.shop_orders, s.shop_order_lines, s.shop_customers, s.pay_customers, s.shop_products, s.erp_products, as_of)
    return written(spark, model, "fct_order_items", target=target)


def build_fct_payments(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Full refresh of ``fct_payments`` (at ``target`` if given, replacing it)."""
    s = Sources(spark, source_dir)
    model = marts.current_fct_payments(s.payments, s.invoices, s.shop_customers, s.pay_customers)
    return written(spark, model, "fct_payments", target=target)


def build_fct_returns(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Full refresh of ``fct_returns``, one row for each refund (at ``target`` if given, replacing it)."""
    s = Sources(spark, source_dir)
    return written(spark, marts.fct_returns(s.payments, s.shop_customers, s.pay_customers), "fct_returns", target=target)


def build_fct_inventory_snapshots(spark: SparkSession, source_dir: str, as_of: str = NIGHTLY_RUN_AT,
                                  target: str | None = None) -> DataFrame:
    """Full refresh of ``fct_inventory_snapshots``, partitioned by snapshot date (at ``target`` if given)."""
    s = Sources(spark, source_dir)
    model = marts.fct_inventory_snapshots(s.stock_snapshots, s.erp_products, s.shop_products, as_of)
    return written(spark, model, "fct_inventory_snapshots", partition_by="snapshot_date", target=target)
