"""Current records of the landing logs.

Each raw log repeats a key once per delivered version. These functions pick
the version every model agrees on: the greatest change time, ties broken by
the greatest load stamp (rows tied on both are exact copies).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefold.operators.versions import latest_per_key, one_per_key, versions_with_counts


def current_orders(shop_orders: DataFrame) -> DataFrame:
    """Current version of every shop order (latest ``updated_at``, then ``_fivetran_synced``)."""
    return latest_per_key(shop_orders, "id", ["updated_at", "_fivetran_synced"])


def current_orders_with_versions(shop_orders: DataFrame) -> DataFrame:
    """Current version of every order plus ``versions``, its number of distinct delivered rows."""
    return versions_with_counts(shop_orders, "id", ["updated_at", "_fivetran_synced"], "versions")


def current_shop_customers(shop_customers: DataFrame) -> DataFrame:
    """Current version of every shop customer."""
    return latest_per_key(shop_customers, "id", ["updated_at", "_fivetran_synced"])


def current_payments(payments: DataFrame) -> DataFrame:
    """Current version of every charge: the latest loaded row."""
    return latest_per_key(payments, "id", ["_fivetran_synced"])


def current_invoices(invoices: DataFrame) -> DataFrame:
    """Current version of every invoice: the latest loaded row."""
    return latest_per_key(invoices, "id", ["_fivetran_synced"])


def current_erp_products(erp_products: DataFrame) -> DataFrame:
    """Current ERP record per product code (latest ``updated_date``, then batch load)."""
    return latest_per_key(erp_products, "product_code", ["updated_date", "_batch_loaded_at"])


def distinct_lines(shop_order_lines: DataFrame) -> DataFrame:
    """One row per order line id (repeated ids are exact copies)."""
    return one_per_key(shop_order_lines, "id")


def distinct_listings(shop_products: DataFrame) -> DataFrame:
    """One row per shop listing id."""
    return one_per_key(shop_products, "id")


def distinct_pay_customers(pay_customers: DataFrame) -> DataFrame:
    """One row per payment-system customer id."""
    return one_per_key(pay_customers, "id")


def settled_stock_counts(stock_snapshots: DataFrame) -> DataFrame:
    """One count per warehouse, product code and date: the latest restatement wins."""
    return latest_per_key(stock_snapshots, ["warehouse_id", "product_code", "snapshot_date"], ["_batch_loaded_at"])


def revenue_orders(orders: DataFrame, status_col: str = "status") -> DataFrame:
    """Orders that count as revenue: status present and not exactly ``cancelled``.

    Other spellings (``Cancelled``, ``cancelled ``) are kept, as delivered.
    """
    return orders.where(F.col(status_col).isNotNull() & (F.col(status_col) != "cancelled"))


def customer_ids(shop_customers: DataFrame, pay_customers: DataFrame) -> DataFrame:
    """Every customer id known to the shop or the payment system, once."""
    return (shop_customers.select(F.col("id").alias("customer_id"))
            .unionByName(pay_customers.select(F.col("id").alias("customer_id")))
            .distinct())
