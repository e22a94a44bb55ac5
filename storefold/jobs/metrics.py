"""Jobs for the order, customer, revenue and stock metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storefold.plans import current, metrics
from storefold.sources.raw import Sources


def current_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order log collapsed to the current version of each order, with its version count."""
    return current.current_orders_with_versions(Sources(spark, source_dir).shop_orders)


def orders_with_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per current shop order with its line totals."""
    s = Sources(spark, source_dir)
    return metrics.current_order_items(s.shop_orders, s.shop_order_lines)


def daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue of current, non-cancelled shop orders."""
    s = Sources(spark, source_dir)
    return metrics.daily_revenue(metrics.current_order_units(s.shop_orders, s.shop_order_lines))


def customer_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order metrics per current shop customer."""
    s = Sources(spark, source_dir)
    orders = metrics.current_order_units(s.shop_orders, s.shop_order_lines)
    return metrics.customer_order_summary(s.shop_customers, orders)


def customer_payment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Charge metrics per payment-system customer."""
    s = Sources(spark, source_dir)
    return metrics.customer_payment_summary(s.pay_customers, s.payments)


def stock_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest stock count of every warehouse position."""
    s = Sources(spark, source_dir)
    return metrics.stock_levels(s.stock_snapshots, s.erp_products)
