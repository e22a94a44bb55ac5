"""The star schema: customer, product and date dimensions; order, payment and inventory facts.

Dimension lookups from the facts (customer keys, invoices, product keys) grow
with the data, so they are ordinary shuffled joins that adaptive execution may
turn into broadcasts when a side is measured small. The date dimension is a
bounded calendar and is always broadcast.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storefold.functions.dates import day_of, ts_literal, wall_hour, whole_days_between
from storefold.functions.keys import hash_key
from storefold.functions.labels import customer_lifecycle, customer_tier, gross_margin, margin_pct, stock_status
from storefold.functions.money import cents_to_units, mean_as_double, money
from storefold.operators.history import join_valid_version
from storefold.operators.joins import left_join_spreading_nulls
from storefold.operators.ordered import neighbour
from storefold.operators.versions import latest_per_key
from storefold.plans.analyses import listed_codes
from storefold.plans.current import (
    current_erp_products,
    current_invoices,
    current_orders,
    current_payments,
    current_shop_customers,
    customer_ids,
    distinct_lines,
    distinct_listings,
    settled_stock_counts,
)
from storefold.plans.history import scd2_customers, scd2_products
from storefold.plans.staging import stage_order_items


def _as_of(as_of: str | datetime | Column) -> Column:
    return as_of if isinstance(as_of, Column) else ts_literal(as_of)


# ---------------------------------------------------------------- customers

def dim_customers(shop_customers: DataFrame, pay_customers: DataFrame, order_items: DataFrame,
                  payments: DataFrame, as_of: str | datetime) -> DataFrame:
    """Customers of both systems merged on id, with order and payment metrics, tier and lifecycle.

    Shop attributes come from the current shop record (NULL for payment-only
    customers). Orders of every status count. Each side is aggregated per
    customer before the full outer join, so the join is one-to-one.
    """
    at = _as_of(as_of)
    shop = current_shop_customers(shop_customers).select(
        F.col("id").alias("customer_id"), F.lower("email").alias("email"),
        F.trim(F.concat("first_name", F.lit(" "), "last_name")).alias("full_name"),
        "country_code", F.col("created_at").alias("customer_created_at"))
    ids = customer_ids(shop_customers, pay_customers)

    orders = (order_items.where(F.col("customer_id").isNotNull())
              .groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("total_orders"),
                   F.count_if(F.col("order_status") == "closed").alias("completed_orders"),
                   (F.sum("total_price") - F.sum("total_discount")).alias("orders_net_revenue"),
                   mean_as_double("total_price").alias("avg_order_value"),
                   F.min("created_at").alias("first_order_at"),
                   F.max("created_at").alias("last_order_at")))

    succeeded = F.col("status") == "succeeded"
    pays = (current_payments(payments).where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("total_payments"),
                 F.count_if(succeeded).alias("successful_payments"),
                 F.sum(F.when(succeeded, F.col("amount")).otherwise(F.lit(0))).alias("value_cents"),
                 F.min("created").alias("first_payment_at"),
                 F.max("created").alias("last_payment_at")))

    merged = ids.join(shop, "customer_id", "left").join(orders, "customer_id", "left").join(pays, "customer_id", "left")
    zero = F.lit(0)
    value = cents_to_units(F.coalesce("value_cents", zero))
    return merged.select(
        hash_key("customer_id").alias("customer_key"),
        "customer_id", "email", "full_name", "country_code", "customer_created_at",
        F.coalesce("total_payments", zero).cast("long").alias("total_payments"),
        F.coalesce("successful_payments", zero).cast("long").alias("successful_payments"),
        value.alias("payments_lifetime_value"),
        "first_payment_at", "last_payment_at",
        F.coalesce("total_orders", zero).cast("long").alias("total_orders"),
        F.coalesce("completed_orders", zero).cast("long").alias("completed_orders"),
        money(F.coalesce("orders_net_revenue", zero)).alias("orders_net_revenue"),
        "avg_order_value", "first_order_at", "last_order_at",
        whole_days_between("first_order_at", "last_order_at").alias("customer_lifespan_days"),
        customer_tier(value).alias("customer_tier"),
        customer_lifecycle("last_order_at", at).alias("customer_lifecycle"),
        at.alias("_loaded_at"),
    )


# ---------------------------------------------------------------- products

def dim_products(erp_products: DataFrame, shop_products: DataFrame, as_of: str | datetime) -> DataFrame:
    """Current ERP products matched to shop listings whose handle equals the code exactly.

    A product without a listing keeps one row with NULL listing fields; a
    handle shared by two listings gives two rows.
    """
    products = current_erp_products(erp_products)
    listings = distinct_listings(shop_products).select(
        F.col("id").alias("shopify_product_id"), F.col("handle"),
        "product_type", F.col("status").alias("product_status"))
    joined = products.join(listings, products["product_code"] == listings["handle"], "left")
    return joined.select(
        hash_key("product_code").alias("product_key"),
        "product_code", F.col("product_id").alias("erp_product_id"), "shopify_product_id",
        "product_name", "category_code", "subcategory_code", "brand", "product_type", "product_status",
        "unit_cost", F.col("unit_price").alias("list_price"),
        money(gross_margin("unit_price", "unit_cost")).alias("gross_margin"),
        margin_pct("unit_price", "unit_cost").alias("margin_pct"),
        "weight_kg", "is_active", F.col("created_date").alias("created_at"),
        _as_of(as_of).alias("_loaded_at"),
    )


# ---------------------------------------------------------------- calendar

def date_spine(spark: SparkSession, start: str | date, end: str | date) -> DataFrame:
    """One row per day from ``start`` (included) to ``end`` (excluded), as ``date_day``."""
    start_d = date.fromisoformat(str(start)[:10])
    end_d = date.fromisoformat(str(end)[:10])
    n_days = max((end_d - start_d).days, 0)
    return spark.range(n_days).select(
        F.date_add(F.lit(start_d.isoformat()).cast("date"), F.col("id").cast("int")).alias("date_day"))


def dim_date(spark: SparkSession, start_date: str | date, as_of: str | datetime, years_ahead: int = 2) -> DataFrame:
    """The calendar from ``start_date`` to the run date plus ``years_ahead`` years.

    ``day_of_week`` counts from Sunday = 0; ``week_of_year`` is the ISO week;
    ``year_quarter`` is year × 100 + quarter.
    """
    run_day = date.fromisoformat(str(as_of)[:10])
    try:
        end = run_day.replace(year=run_day.year + years_ahead)
    except ValueError:  # 29 February
        end = run_day.replace(year=run_day.year + years_ahead, day=28)
    d = F.col("date_day")
    dow = F.dayofweek(d) - 1
    return date_spine(spark, start_date, end).select(
        d, F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        F.weekofyear(d).alias("week_of_year"), dow.alias("day_of_week"),
        F.dayofmonth(d).alias("day_of_month"), F.dayofyear(d).alias("day_of_year"),
        F.date_format(d, "MMMM").alias("month_name"), F.date_format(d, "EEEE").alias("day_name"),
        dow.isin(0, 6).alias("is_weekend"),
        F.trunc(d, "month").alias("first_day_of_month"), F.last_day(d).alias("last_day_of_month"),
        F.trunc(d, "quarter").alias("first_day_of_quarter"), F.trunc(d, "year").alias("first_day_of_year"),
        (F.year(d) * 100 + F.quarter(d)).alias("year_quarter"),
        (F.year(d) * 100 + F.month(d)).alias("year_month"),
    )


# ---------------------------------------------------------------- facts

def _customer_key(df: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Add ``customer_key``: the hash of ``customer_id`` when the id is a known customer, else NULL."""
    known = known_ids.select(F.col("customer_id").alias("_known_id"))
    joined = left_join_spreading_nulls(df, known, "customer_id", "_known_id")
    return joined.withColumn("customer_key", F.when(F.col("_known_id").isNotNull(), hash_key("customer_id"))) \
        .drop("_known_id")


def fct_orders(order_items: DataFrame, shop_customers: DataFrame, pay_customers: DataFrame,
               as_of: str | datetime) -> DataFrame:
    """One row per current order, any status, with line totals and customer and date keys.

    ``order_date_key`` is the order's creation date. Guest orders are
    spread over the tasks of the customer lookup (a NULL id never matches and would be a hot key).
    """
    keyed = _customer_key(order_items, customer_ids(shop_customers, pay_customers))
    return keyed.select(
        "order_id", "customer_key", "customer_id", day_of("created_at").alias("order_date_key"),
        "order_status", "payment_status", "fulfillment_status", "cancel_reason",
        "subtotal", "tax", "shipping", "total_price", "total_discount",
        "line_items_count", "total_units", "items_net_amount", "distinct_products",
        "created_at", "updated_at", "cancelled_at", "closed_at",
        _as_of(as_of).alias("_loaded_at"),
    )


FCT_ORDERS_COLUMNS = [
    "order_id", "customer_key", "customer_id", "order_date_key", "order_status", "payment_status",
    "fulfillment_status", "cancel_reason", "subtotal", "tax", "shipping", "total_price", "total_discount",
    "line_items_count", "total_units", "items_net_amount", "distinct_products", "created_at", "updated_at",
    "cancelled_at", "closed_at", "_loaded_at",
]


def fct_payments(charges: DataFrame, invoices: DataFrame, shop_customers: DataFrame,
                 pay_customers: DataFrame) -> DataFrame:
    """One row per charge of ``charges`` (already one per id) with refund figures, invoice status and keys.

    NULL inputs stay NULL: a NULL refund makes ``net_amount`` and ``has_refund``
    NULL, a NULL status makes ``is_successful`` NULL.
    """
    inv = current_invoices(invoices).select(F.col("id").alias("_invoice_id"), F.col("status").alias("invoice_status"))
    with_invoice = left_join_spreading_nulls(charges, inv, "invoice_id", "_invoice_id")
    keyed = _customer_key(with_invoice, customer_ids(shop_customers, pay_customers))
    amount = cents_to_units("amount")
    refunded = cents_to_units("amount_refunded")
    return keyed.select(
        F.col("id").alias("payment_id"), "customer_key", "customer_id", "invoice_id",
        day_of("created").alias("payment_date_key"),
        amount.alias("amount"), refunded.alias("amount_refunded"),
        money(amount - refunded).alias("net_amount"),
        F.col("status").alias("payment_status"), "invoice_status",
        (F.col("status") == "succeeded").alias("is_successful"),
        (F.col("amount_refunded") > 0).alias("has_refund"),
        F.col("created").alias("created_at"),
        F.col("_fivetran_synced").alias("_loaded_at"),
    )


def current_fct_payments(payments: DataFrame, invoices: DataFrame, shop_customers: DataFrame,
                         pay_customers: DataFrame) -> DataFrame:
    """``fct_payments`` over the current version of every charge."""
    return fct_payments(current_payments(payments), invoices, shop_customers, pay_customers)


def fct_returns(payments: DataFrame, shop_customers: DataFrame, pay_customers: DataFrame) -> DataFrame:
    """One row for each change of a charge's refunded amount from one load to the next, dated by the load that made it known.

    ``refund_amount`` is negative where a refund was taken back; a charge's amounts add up to what was
    refunded at last. Loads without a refunded amount are passed over, and copies count once.
    """
    known = payments.where(F.col("amount_refunded").isNotNull()).dropDuplicates(["id", "_fivetran_synced"])
    chunked = known.withColumn("__hour", wall_hour("_fivetran_synced"))
    loads = neighbour(chunked, ["id"], "__hour", "_fivetran_synced", ["amount_refunded"], "__prev_")
    change = F.col("amount_refunded") - F.coalesce("__prev_amount_refunded", F.lit(0))
    keyed = _customer_key(loads.withColumn("change", change).where("change <> 0"), customer_ids(shop_customers, pay_customers))
    return keyed.select(
        F.col("id").alias("payment_id"), "customer_key", "customer_id", "invoice_id", day_of("_fivetran_synced").alias("refund_date_key"),
        cents_to_units("change").alias("refund_amount"), cents_to_units("amount_refunded").alias("refunded_total"),
        (F.col("amount_refunded") >= F.col("amount")).alias("is_full_refund"), F.col("created").alias("charged_at"), F.col("_fivetran_synced").alias("_loaded_at"))


def fct_order_items(shop_orders: DataFrame, shop_order_lines: DataFrame, shop_customers: DataFrame, pay_customers: DataFrame,
                    shop_products: DataFrame, erp_products: DataFrame, as_of: str | datetime, spread: int = 32) -> DataFrame:
    """One row per order line of a known order, any status, with the customer and product versions valid when it was ordered.

    Later changes of a customer or product leave a line's versions alone. Lines without a listed product or a known
    customer keep NULL there. Product versions are copied ``spread`` times, so no task gets all lines of one product.
    """
    orders = current_orders(shop_orders).select(F.col("id").alias("order_id"), "customer_id", F.col("status").alias("order_status"), "created_at")
    customers = scd2_customers(shop_customers).select("customer_id", F.col("scd_id").alias("customer_scd_id"), "valid_from", "valid_to")
    keyed = join_valid_version(_customer_key(orders, customer_ids(shop_customers, pay_customers)), customers, "customer_id", "created_at")
    items = stage_order_items(distinct_lines(shop_order_lines)).select(
        "order_item_id", "order_id", "product_id", "quantity", "unit_price", "item_discount", "net_amount")
    products = listed_codes(shop_products, erp_products).join(scd2_products(erp_products), "product_code").select(
        "product_id", hash_key("product_code").alias("product_key"), F.col("scd_id").alias("product_scd_id"), "unit_cost", "valid_from", "valid_to")
    return join_valid_version(items.join(keyed, "order_id"), products, "product_id", "created_at", spread).select(
        "order_item_id", "order_id", day_of("created_at").alias("order_date_key"), "customer_key", "customer_id", "customer_scd_id",
        "product_key", "product_id", "product_scd_id", "order_status", "quantity", "unit_price", "item_discount", "net_amount", "unit_cost",
        "created_at", _as_of(as_of).alias("_loaded_at"))


def inventory_positions(stock_snapshots: DataFrame, erp_products: DataFrame, shop_products: DataFrame | None,
                        as_of: str | datetime | Column, history: bool = False) -> DataFrame:
    """Inventory fact rows: the latest count of each position (every count with ``history=True``).

    ``unit_cost`` is the current master cost, ``inventory_value`` uses the
    count's own cost. ``product_key`` repeats once per product-dimension row
    of the code (a handle shared by two listings doubles the row) and is NULL
    for unknown codes. Without ``shop_products`` each count gives one row.
    """
    counts = settled_stock_counts(stock_snapshots)
    if not history:
        counts = latest_per_key(counts, ["warehouse_id", "product_code"], ["snapshot_date"])
    products = current_erp_products(erp_products)
    if shop_products is not None:
        # one row per product-dimension row of each code: codes times matching listings
        listings = distinct_listings(shop_products).select(F.col("handle"))
        products = products.join(listings, products["product_code"] == listings["handle"], "left")
    dim_rows = products.select(F.col("product_code").alias("_code"), F.col("unit_cost").alias("master_unit_cost"))
    joined = counts.join(dim_rows, counts["product_code"] == dim_rows["_code"], "left")
    available = F.col("quantity_on_hand") - F.col("quantity_reserved")
    return joined.select(
        F.when(F.col("_code").isNotNull(), hash_key("product_code")).alias("product_key"),
        "product_code", "warehouse_id", "snapshot_date", "quantity_on_hand",
        available.alias("quantity_available"), "quantity_reserved",
        F.col("master_unit_cost").alias("unit_cost"),
        (F.col("quantity_on_hand").cast("decimal(18,0)") * F.col("unit_cost")).cast("decimal(18,2)")
        .alias("inventory_value"),
        "reorder_point", "reorder_quantity",
        stock_status(available, "reorder_point").alias("stock_status"),
        _as_of(as_of).alias("_loaded_at"),
    )


def fct_inventory_snapshots(stock_snapshots: DataFrame, erp_products: DataFrame, shop_products: DataFrame,
                            as_of: str | datetime) -> DataFrame:
    """Latest count of each warehouse position with value and stock status."""
    return inventory_positions(stock_snapshots, erp_products, shop_products, as_of, history=False)


__all__ = [
    "FCT_ORDERS_COLUMNS", "current_fct_payments", "date_spine", "dim_customers", "dim_date", "dim_products",
    "fct_inventory_snapshots", "fct_order_items", "fct_orders", "fct_payments", "fct_returns", "inventory_positions",
]
