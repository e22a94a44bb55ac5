"""Staging: one projection per raw table, renamed to warehouse names.

Staging keeps every source row (versions and exact copies alike); it only
renames, converts cents to currency units and derives row-local columns.
Every staged table ends with ``_loaded_at``, the source's load stamp.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefold.functions.money import cents_to_units, line_net_cents


def _full_name(first: str = "first_name", last: str = "last_name") -> Column:
    # concat is NULL when either part is NULL, which is the rule we want
    return F.trim(F.concat(F.col(first), F.lit(" "), F.col(last)))


def stage_orders(raw: DataFrame) -> DataFrame:
    """Shop orders. Amounts are already in currency units and stay untouched.

    ``item_count`` carries ``total_line_items_price``: a price kept under its
    historical name; count lines with ``line_items_count`` instead.
    """
    return raw.select(
        F.col("id").alias("order_id"), "customer_id",
        F.col("status").alias("order_status"),
        F.col("financial_status").alias("payment_status"),
        "fulfillment_status", "cancel_reason",
        F.col("subtotal_price").alias("subtotal"),
        F.col("total_tax").alias("tax"),
        F.col("total_shipping_price_set").alias("shipping"),
        "total_price",
        F.col("total_discounts").alias("total_discount"),
        F.col("total_line_items_price").alias("item_count"),
        "created_at", "updated_at", "cancelled_at", "closed_at",
        F.col("_fivetran_synced").alias("_loaded_at"),
    )


def stage_order_items(raw: DataFrame) -> DataFrame:
    """Order lines with unit price, discount and net amount in currency units."""
    return raw.select(
        F.col("id").alias("order_item_id"), "order_id", "product_id", "variant_id",
        F.col("title").alias("item_title"), "vendor", "sku", "quantity",
        cents_to_units("price").alias("unit_price"),
        cents_to_units("total_discount").alias("item_discount"),
        cents_to_units(line_net_cents("quantity", "price", "total_discount")).alias("net_amount"),
        "fulfillment_status", "requires_shipping", "taxable",
        F.col("_fivetran_synced").alias("_loaded_at"),
    )


def stage_shop_customers(raw: DataFrame) -> DataFrame:
    """Shop customers: lower-cased e-mail (blanks kept), full name, total spent in units."""
    return raw.select(
        F.col("id").alias("customer_id"),
        F.lower("email").alias("email"),
        "first_name", "last_name",
        _full_name().alias("full_name"),
        "phone", "city", "province", "country", "country_code", "orders_count",
        cents_to_units("total_spent").alias("total_spent"),
        "accepts_marketing", "verified_email", "tax_exempt",
        F.col("tags").alias("customer_tags"),
        "created_at", "updated_at",
        F.col("_fivetran_synced").alias("_loaded_at"),
    )


def stage_shop_products(raw: DataFrame) -> DataFrame:
    """Shop listings under the warehouse's product column names."""
    return raw.select(
        F.col("id").alias("product_id"),
        F.col("title").alias("product_title"),
        "vendor", "product_type",
        F.col("handle").alias("product_handle"),
        F.col("status").alias("product_status"),
        F.col("tags").alias("product_tags"),
        "created_at", "updated_at", "published_at",
        F.col("_fivetran_synced").alias("_loaded_at"),
    )


def stage_payment_customers(raw: DataFrame) -> DataFrame:
    """Payment-system customers with a lower-cased e-mail."""
    return raw.select(
        F.col("id").alias("customer_id"),
        F.lower("email").alias("email"),
        F.col("name").alias("customer_name"),
        F.col("created").alias("created_at"),
        F.col("_fivetran_synced").alias("_loaded_at"),
    )


def stage_payments(raw: DataFrame) -> DataFrame:
    """Charges in currency units.

    Columns the source adds later are carried through after the known ones,
    so an incremental load can append them to the stored table.
    """
    known = ["id", "customer_id", "invoice_id", "amount", "amount_refunded", "status", "created", "_fivetran_synced"]
    cols = [
        F.col("id").alias("payment_id"), F.col("customer_id"), F.col("invoice_id"),
        cents_to_units("amount").alias("amount"),
    ]
    if "amount_refunded" in raw.columns:
        cols.append(cents_to_units("amount_refunded").alias("amount_refunded"))
    cols += [
        F.col("status").alias("payment_status"),
        F.col("created").alias("created_at"),
        F.col("_fivetran_synced").alias("_loaded_at"),
    ]
    extra = [F.col(c) for c in raw.columns if c not in known]
    return raw.select(*cols, *extra)


def stage_invoices(raw: DataFrame) -> DataFrame:
    """Invoices in currency units; new source columns are carried through."""
    known = ["id", "customer_id", "subscription_id", "amount_due", "amount_paid", "amount_remaining", "status",
             "currency", "created", "period_start", "period_end", "due_date", "paid_at", "_fivetran_synced"]
    cols = [
        F.col("id").alias("invoice_id"), "customer_id", "subscription_id",
        cents_to_units("amount_due").alias("amount_due"),
        cents_to_units("amount_paid").alias("amount_paid"),
        cents_to_units("amount_remaining").alias("amount_remaining"),
        F.col("status").alias("invoice_status"), "currency",
        F.col("created").alias("created_at"),
        "period_start", "period_end", "due_date", "paid_at",
        F.col("_fivetran_synced").alias("_loaded_at"),
    ]
    extra = [F.col(c) for c in raw.columns if c not in known]
    return raw.select(*cols, *extra)


def stage_erp_products(raw: DataFrame) -> DataFrame:
    """ERP product master: ``unit_price`` becomes ``list_price``; dates renamed."""
    return raw.select(
        "product_code", "product_id", "product_name", "category_code", "subcategory_code", "brand",
        "unit_cost", F.col("unit_price").alias("list_price"), "weight_kg", "is_active",
        F.col("created_date").alias("created_at"),
        F.col("updated_date").alias("updated_at"),
        F.col("_batch_loaded_at").alias("_loaded_at"),
    )


def stage_inventory(raw: DataFrame) -> DataFrame:
    """Stock counts with availability (on hand − reserved) and value (on hand × the count's cost)."""
    return raw.select(
        "warehouse_id", "product_code", "snapshot_date", "quantity_on_hand", "quantity_reserved",
        (F.col("quantity_on_hand") - F.col("quantity_reserved")).alias("quantity_available"),
        "reorder_point", "reorder_quantity", "unit_cost",
        (F.col("quantity_on_hand").cast("decimal(18,0)") * F.col("unit_cost")).cast("decimal(18,2)")
        .alias("inventory_value"),
        F.col("_batch_loaded_at").alias("_loaded_at"),
    )


def stage_suppliers(raw: DataFrame) -> DataFrame:
    """ERP suppliers with the creation date and load time renamed."""
    return raw.select(
        "supplier_id", "supplier_name", "country_code", "lead_time_days", "payment_terms_days", "is_active",
        F.col("created_date").alias("created_at"),
        F.col("_batch_loaded_at").alias("_loaded_at"),
    )
