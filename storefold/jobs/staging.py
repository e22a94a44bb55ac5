"""Staging jobs: each reads one raw table with its explicit schema and publishes the staged model.

``stage_payments``, ``stage_invoices`` and ``stage_inventory`` also have
incremental runners in ``storefold.jobs.loads``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storefold.operators.incremental import dev_window
from storefold.plans import staging
from storefold.sources.raw import read_raw
from storefold.sources.sinks import publish_view


def _staged(spark: SparkSession, source_dir: str, table: str, fn, view: str) -> DataFrame:
    return publish_view(fn(read_raw(spark, source_dir, table)), view)


def stage_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged shop orders, published as ``stg_orders``."""
    return _staged(spark, source_dir, "shop_orders", staging.stage_orders, "stg_orders")


def stage_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged order lines, published as ``stg_order_items``."""
    return _staged(spark, source_dir, "shop_order_lines", staging.stage_order_items, "stg_order_items")


def stage_shop_customers(spark: SparkSession, source_dir: str, dev_days: int | None = None,
                         run_date: str | None = None) -> DataFrame:
    """Staged shop customers, published as ``stg_shop_customers``.

    ``dev_days`` (with ``run_date``) keeps only customers created in that many
    days before the run date, for quick development runs.
    """
    raw = read_raw(spark, source_dir, "shop_customers")
    if dev_days is not None:
        raw = dev_window(raw, "created_at", run_date, dev_days)
    return publish_view(staging.stage_shop_customers(raw), "stg_shop_customers")


def dev_window_customers(spark: SparkSession, source_dir: str, run_date: str = "2025-06-30",
                         dev_days: int = 3) -> DataFrame:
    """A development run of the customer staging: customers created in the last ``dev_days`` days."""
    return stage_shop_customers(spark, source_dir, dev_days=dev_days, run_date=run_date)


def stage_shop_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged shop listings, published as ``stg_shop_products``."""
    return _staged(spark, source_dir, "shop_products", staging.stage_shop_products, "stg_shop_products")


def stage_payment_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged payment-system customers, published as ``stg_payment_customers``."""
    return _staged(spark, source_dir, "pay_customers", staging.stage_payment_customers, "stg_payment_customers")


def stage_erp_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged ERP products, published as ``stg_erp_products``."""
    return _staged(spark, source_dir, "erp_products", staging.stage_erp_products, "stg_erp_products")


def stage_suppliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged ERP suppliers, published as ``stg_suppliers``."""
    return _staged(spark, source_dir, "erp_suppliers", staging.stage_suppliers, "stg_suppliers")
