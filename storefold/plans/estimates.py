"""Approximate answers for very large logs: distinct counts, quantiles and heavy hitters.

Distinct counts collapse pairs of group and value map-side, which keeps them
exact at the cost of one narrow shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefold.functions.dates import day_of, month_of
from storefold.plans.current import current_orders, current_payments, distinct_lines, revenue_orders


def distinct_per_group(rows: DataFrame, group: Column, value: str, group_name: str, out: str) -> DataFrame:
    """Number of distinct non-NULL ``value`` per group.

    Pairs of group and value collapse map-side before they are shuffled, then
    count map-side again: no task sees all values of a large group.
    """
    pairs = rows.select(group.alias(group_name), F.col(value)).where(F.col(group_name).isNotNull()).distinct()
    return pairs.groupBy(group_name).agg(F.count(value).alias(out))


def daily_unique_customers_approx(shop_orders: DataFrame) -> DataFrame:
    """Distinct paying customers per creation day of current, non-cancelled orders."""
    orders = revenue_orders(current_orders(shop_orders))
    return distinct_per_group(orders, day_of("created_at"), "customer_id", "revenue_date", "unique_customers_approx")


def monthly_active_payers_approx(payments: DataFrame) -> DataFrame:
    """Distinct customers with a succeeded current charge per month of the charge."""
    charges = current_payments(payments).where((F.col("status") == "succeeded") & F.col("customer_id").isNotNull())
    return distinct_per_group(charges, month_of("created"), "customer_id", "month", "active_payers_approx")


def order_value_quantiles(shop_orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per month.

    Greenwald-Khanna summaries (rank error 1/``accuracy``) are built per task
    and merged, so each reported value is an actual order value.
    """
    orders = revenue_orders(current_orders(shop_orders))
    q = F.percentile_approx(F.col("total_price").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (orders.groupBy(month_of("created_at").alias("month")).agg(q.alias("__q"))
            .select("month", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"),
                    F.col("__q")[2].alias("p99")))


def product_heavy_hitters(shop_order_lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products on at least ``min_share`` of distinct order lines (NULL products left out), with their share.

    One pass over the line log: copies collapse map-side on the narrow
    (id, product) projection, products are counted with map-side partial sums
    (the product on a third of all lines is one partial count per task), and
    the line total is an uncorrelated scalar subquery over those counts,
    evaluated once (the planner can reuse the counts' shuffle for it). Counts
    are exact, well within the tolerance an estimate needs.
    """
    lines = distinct_lines(shop_order_lines.select("id", "product_id")).where(F.col("product_id").isNotNull())
    per_product = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("__n"))
    total = per_product.agg(F.sum("__n")).scalar()
    shares = per_product.select("product_id", (F.col("__n") / total).alias("line_share_approx"))
    return shares.where(F.col("line_share_approx") >= min_share)
