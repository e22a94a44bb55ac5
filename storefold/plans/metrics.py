"""Intermediate metrics: order rollups, customer summaries, daily revenue and stock levels.

Aggregations always run before joins (lines are rolled up per order, orders
per customer), so each join sees at most one row per key on its right side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefold.functions.dates import day_of, whole_days_between
from storefold.functions.labels import stock_status
from storefold.functions.money import cents_to_units, line_net_cents, mean_as_double, money
from storefold.operators.versions import latest_per_key
from storefold.plans.current import (
    current_erp_products,
    current_orders,
    current_payments,
    current_shop_customers,
    distinct_pay_customers,
    revenue_orders,
    settled_stock_counts,
)


def order_columns() -> list:
    """Current-order columns under their warehouse names, in fact-table order."""
    return [
        F.col("id").alias("order_id"), F.col("customer_id"),
        F.col("status").alias("order_status"), F.col("financial_status").alias("payment_status"),
        F.col("fulfillment_status"), F.col("cancel_reason"),
        F.col("subtotal_price").alias("subtotal"), F.col("total_tax").alias("tax"),
        F.col("total_shipping_price_set").alias("shipping"), F.col("total_price"),
        F.col("total_discounts").alias("total_discount"),
        F.col("created_at"), F.col("updated_at"), F.col("cancelled_at"), F.col("closed_at"),
    ]


def line_rollup(shop_order_lines: DataFrame) -> DataFrame:
    """Per order id: lines, units, net amount, discount and distinct products.

    Line copies collapse map-side on the narrow projection; lines are then
    summed per order and product, and those partial rows per order, so the
    distinct-product count needs no separate pass. Every level aggregates
    before its shuffle, so a hot order or a burst of copies never lands whole
    on one task.
    """
    lines = (shop_order_lines
             .select("id", "order_id", "product_id", "quantity", "price", "total_discount")
             .dropDuplicates(["id"]))
    per_product = lines.groupBy("order_id", "product_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("quantity").alias("units"),
        F.sum(line_net_cents("quantity", "price", "total_discount")).alias("net_cents"),
        F.sum("total_discount").alias("discount_cents"))
    return per_product.groupBy("order_id").agg(
        F.sum("n").alias("line_items_count"),
        F.sum("units").alias("total_units"),
        cents_to_units(F.sum("net_cents")).alias("items_net_amount"),
        cents_to_units(F.sum("discount_cents")).alias("items_total_discount"),
        F.count("product_id").alias("distinct_products"),
    )


def line_units(shop_order_lines: DataFrame) -> DataFrame:
    """Per order id: units on its distinct lines (copies collapse map-side before the shuffle)."""
    lines = shop_order_lines.select("id", "order_id", "quantity").dropDuplicates(["id"])
    return lines.groupBy("order_id").agg(F.sum("quantity").alias("total_units"))


def orders_with_units(orders: DataFrame, shop_order_lines: DataFrame) -> DataFrame:
    """Current orders under warehouse names with their units (0 without lines).

    For models that need no other line totals: it skips the per-product level
    of ``line_rollup``.
    """
    units = line_units(shop_order_lines)
    joined = orders.join(units, orders["id"] == units["order_id"], "left")
    return joined.select(*order_columns(), F.coalesce("total_units", F.lit(0)).cast("long").alias("total_units"))


def orders_with_items(orders: DataFrame, shop_order_lines: DataFrame) -> DataFrame:
    """One row per current order with its line totals (all 0 for an order without lines).

    ``orders`` are current orders in raw column names; lines of orders that
    are not among them are dropped by the left join.
    """
    rollup = line_rollup(shop_order_lines)
    joined = orders.join(rollup, orders["id"] == rollup["order_id"], "left")
    return joined.select(
        *order_columns(),
        F.coalesce("line_items_count", F.lit(0)).cast("long").alias("line_items_count"),
        F.coalesce("total_units", F.lit(0)).cast("long").alias("total_units"),
        F.coalesce("items_net_amount", F.lit(0)).cast("decimal(18,2)").alias("items_net_amount"),
        F.coalesce("items_total_discount", F.lit(0)).cast("decimal(18,2)").alias("items_total_discount"),
        F.coalesce("distinct_products", F.lit(0)).cast("long").alias("distinct_products"),
    )


def daily_revenue(order_items: DataFrame) -> DataFrame:
    """Revenue per creation date of revenue orders (see ``revenue_orders``).

    ``order_items`` is ``orders_with_items`` or the lighter ``orders_with_units``.

    ``net_revenue`` is gross less the sum of discounts, so it is NULL on a day
    whose discounts are all NULL. Days without orders are absent.
    """
    kept = revenue_orders(order_items, "order_status")
    return (kept.groupBy(day_of("created_at").alias("revenue_date"))
            .agg(F.count(F.lit(1)).alias("orders_count"),
                 F.count_distinct("customer_id").alias("unique_customers"),
                 money(F.sum("total_price")).alias("gross_revenue"),
                 money(F.sum("total_discount")).alias("total_discounts"),
                 money(F.sum("total_price") - F.sum("total_discount")).alias("net_revenue"),
                 F.sum("total_units").cast("long").alias("units_sold"),
                 mean_as_double("total_price").alias("avg_order_value")))


def customer_order_summary(shop_customers: DataFrame, order_items: DataFrame) -> DataFrame:
    """Per current shop customer: order counts, revenue, units and order span.

    ``order_items`` is ``orders_with_items`` or the lighter ``orders_with_units``.

    Orders of every status count. Counts and sums are 0 without orders (net
    revenue too, even when every discount is NULL); the average, the times and
    the lifespan stay NULL. Guest orders (NULL customer) are dropped before
    the aggregation: they never join and would form one hot group.
    """
    customers = current_shop_customers(shop_customers)
    per_customer = (order_items.where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("total_orders"),
                         F.count_if(F.col("order_status") == "closed").alias("completed_orders"),
                         F.count_if(F.col("order_status") == "cancelled").alias("cancelled_orders"),
                         F.sum("total_price").alias("gross_revenue"),
                         F.sum("total_discount").alias("total_discounts"),
                         (F.sum("total_price") - F.sum("total_discount")).alias("net_revenue"),
                         mean_as_double("total_price").alias("avg_order_value"),
                         F.sum("total_units").alias("total_units_purchased"),
                         F.min("created_at").alias("first_order_at"),
                         F.max("created_at").alias("last_order_at")))
    joined = customers.join(per_customer, customers["id"] == per_customer["customer_id"], "left")
    zero = F.lit(0)
    return joined.select(
        customers["id"].alias("customer_id"),
        F.lower("email").alias("email"),
        F.trim(F.concat("first_name", F.lit(" "), "last_name")).alias("full_name"),
        "country_code",
        customers["created_at"].alias("shopify_created_at"),
        F.coalesce("total_orders", zero).cast("long").alias("total_orders"),
        F.coalesce("completed_orders", zero).cast("long").alias("completed_orders"),
        F.coalesce("cancelled_orders", zero).cast("long").alias("cancelled_orders"),
        money(F.coalesce("gross_revenue", zero)).alias("gross_revenue"),
        money(F.coalesce("total_discounts", zero)).alias("total_discounts"),
        money(F.coalesce("net_revenue", zero)).alias("net_revenue"),
        "avg_order_value",
        F.coalesce("total_units_purchased", zero).cast("long").alias("total_units_purchased"),
        "first_order_at", "last_order_at",
        whole_days_between("first_order_at", "last_order_at").alias("customer_lifespan_days"),
    )


def customer_payment_summary(pay_customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Per payment-system customer: charges, successful charges, lifetime value and charge span.

    Lifetime value is the sum of succeeded charges, refunds ignored. Charges
    with a NULL customer are dropped before aggregating.
    """
    payers = distinct_pay_customers(pay_customers)
    charges = current_payments(payments).where(F.col("customer_id").isNotNull())
    succeeded = F.col("status") == "succeeded"
    per_customer = charges.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_payments"),
        F.count_if(succeeded).alias("successful_payments"),
        F.sum(F.when(succeeded, F.col("amount")).otherwise(F.lit(0))).alias("value_cents"),
        F.min("created").alias("first_payment_at"),
        F.max("created").alias("last_payment_at"),
    )
    joined = payers.join(per_customer, payers["id"] == per_customer["customer_id"], "left")
    zero = F.lit(0)
    return joined.select(
        payers["id"].alias("customer_id"),
        F.lower("email").alias("email"),
        F.col("created").alias("customer_created_at"),
        F.coalesce("total_payments", zero).cast("long").alias("total_payments"),
        F.coalesce("successful_payments", zero).cast("long").alias("successful_payments"),
        cents_to_units(F.coalesce("value_cents", zero)).alias("lifetime_value"),
        "first_payment_at", "last_payment_at",
    )


def stock_positions(stock_snapshots: DataFrame, erp_products: DataFrame, history: bool = False) -> DataFrame:
    """Settled stock counts joined to the current ERP product, with availability, value and status.

    With ``history=False`` only each position's latest counted date is kept
    (the ranking runs on the settled counts, clustered by position). The
    product master is one row per code and joins on the code as stored.
    """
    counts = settled_stock_counts(stock_snapshots)
    if not history:
        counts = latest_per_key(counts, ["warehouse_id", "product_code"], ["snapshot_date"])
    products = current_erp_products(erp_products).select(
        F.col("product_code").alias("_code"), "product_id", "product_name", "category_code", "brand",
        F.col("unit_cost").alias("master_unit_cost"))
    joined = counts.join(products, counts["product_code"] == products["_code"], "left")
    available = F.col("quantity_on_hand") - F.col("quantity_reserved")
    return joined.select(
        "warehouse_id", "product_code", "product_id", "product_name", "category_code", "brand",
        "snapshot_date", "quantity_on_hand",
        available.alias("quantity_available"),
        "quantity_reserved", "reorder_point", "reorder_quantity",
        (F.col("quantity_on_hand").cast("decimal(18,0)") * F.col("unit_cost")).cast("decimal(18,2)")
        .alias("inventory_value"),
        F.col("master_unit_cost").alias("unit_cost"),
        stock_status(available, "reorder_point").alias("stock_status"),
    )


def stock_levels(stock_snapshots: DataFrame, erp_products: DataFrame) -> DataFrame:
    """Latest stock count of every warehouse position with product attributes and status."""
    return stock_positions(stock_snapshots, erp_products, history=False)


def inventory_daily_history(stock_snapshots: DataFrame, erp_products: DataFrame) -> DataFrame:
    """Every counted date of every position, with availability, value and status."""
    rows = stock_positions(stock_snapshots, erp_products, history=True)
    return rows.select(
        "warehouse_id", "product_code", "snapshot_date", "quantity_on_hand", "quantity_reserved",
        "quantity_available", "reorder_point", "inventory_value", "stock_status", "product_id")


def current_order_facts(shop_orders: DataFrame) -> DataFrame:
    """Current orders under warehouse column names, without line totals."""
    return current_orders(shop_orders).select(*order_columns())


def current_order_units(shop_orders: DataFrame, shop_order_lines: DataFrame) -> DataFrame:
    """``orders_with_units`` over the current version of every order."""
    return orders_with_units(current_orders(shop_orders), shop_order_lines)


def current_order_items(shop_orders: DataFrame, shop_order_lines: DataFrame) -> DataFrame:
    """``orders_with_items`` over the current version of every order."""
    return orders_with_items(current_orders(shop_orders), shop_order_lines)
