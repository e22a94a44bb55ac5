"""What to reorder, from whom, and how long the stock lasts."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefold.functions.dates import date_literal, day_of, ts_literal
from storefold.functions.money import money
from storefold.operators.versions import latest_per_key
from storefold.plans.analyses import listed_codes, revenue_lines


def chosen_suppliers(links: DataFrame, suppliers: DataFrame) -> DataFrame:
    """One supplier for each product code: of its current, active links to active suppliers the one with the least priority.

    Links without a priority come last; ties go to the smaller supplier_id. Codes without such a link have no row.
    """
    current = latest_per_key(links, ["product_code", "supplier_id"], ["updated_date", "_batch_loaded_at"]).where("is_active")
    active = latest_per_key(suppliers, "supplier_id", ["_batch_loaded_at"]).where("is_active")
    offers = current.select("product_code", "supplier_id", "priority", "purchase_price", "min_order_quantity").join(
        active.select("supplier_id", "supplier_name", "lead_time_days"), "supplier_id")
    return latest_per_key(offers, "product_code", [-F.col("priority"), -F.col("supplier_id")])


def reorder_plan(stock_alerts: DataFrame, links: DataFrame, suppliers: DataFrame, order_date: str | date) -> DataFrame:
    """For every low or empty position: the supplier, the quantity (its minimum at least), the value and the day it would arrive.

    Positions without a supplier stay, with their own reorder quantity and no other supplier columns.
    """
    offers = chosen_suppliers(links, suppliers)
    quantity = F.greatest("reorder_quantity", "min_order_quantity")
    return stock_alerts.join(offers, "product_code", "left").select(
        "warehouse_id", "product_code", "stock_status", "supplier_id", "supplier_name", quantity.alias("order_quantity"),
        money(quantity * F.col("purchase_price")).alias("order_value"),
        F.date_add(date_literal(order_date), F.col("lead_time_days").cast("int")).alias("expected_arrival"))


def units_sold(shop_orders: DataFrame, shop_order_lines: DataFrame, shop_products: DataFrame, erp_products: DataFrame, as_of: str | datetime, days: int) -> DataFrame:
    """Units of each ERP product on non-cancelled orders created in the ``days`` before ``as_of``: product_code, units_sold.

    Lines are summed for each listing first, so a product on very many orders is one row for each task.
    """
    end = ts_literal(as_of)
    recent = revenue_lines(shop_orders, shop_order_lines).where((F.col("created_at") >= end - F.make_interval(days=F.lit(days))) & (F.col("created_at") < end))
    listed = recent.groupBy("product_id").agg(F.sum("quantity").alias("units")).join(listed_codes(shop_products, erp_products), "product_id")
    return listed.groupBy("product_code").agg(F.sum("units").alias("units_sold"))


def daily_units(shop_orders: DataFrame, shop_order_lines: DataFrame, shop_products: DataFrame, erp_products: DataFrame) -> DataFrame:
    """Units of each ERP product on non-cancelled orders by day of creation: product_code, day, units."""
    listed = revenue_lines(shop_orders, shop_order_lines).groupBy("product_id", day_of("created_at").alias("day")).agg(F.sum("quantity").alias("units"))
    return listed.join(listed_codes(shop_products, erp_products), "product_id").groupBy("product_code", "day").agg(F.sum("units").alias("units"))


def demand_forecast(daily: DataFrame, as_of: str | date, days: int, fading: float = 0.9) -> DataFrame:
    """Expected units of every product in the ``days`` from ``as_of`` on, and the same forecast made ``days`` earlier with what then sold.

    Few products sell often enough for their last ``days`` to tell much. So the whole shop is expected to sell as
    much as in the last ``days``, and each product to have its long-run share of that. In this share, sales count
    ``fading`` times as much for every ``days`` that they are older. Only sales from before a forecast's date count.
    """
    last = date_literal(as_of)
    age = F.datediff("forecast_date", "day")
    total = lambda condition, value: F.coalesce(F.sum(F.when(condition, value)), F.lit(0))
    sums = daily.withColumn("forecast_date", F.explode(F.array(F.date_sub(last, days), last))).groupBy("forecast_date", "product_code").agg(
        F.max(age).alias("oldest"), total(age.between(1, days), F.col("units")).alias("units_previous"),
        total(age > 0, F.col("units") * F.pow(F.lit(fading), F.floor((age - 1) / days))).alias("weight"),
        total(age.between(1 - days, 0), F.col("units")).alias("units_actual")).where("oldest > 0")
    shop = sums.groupBy("forecast_date").agg(F.sum("units_previous").alias("shop_units"), F.sum("weight").alias("shop_weight"))
    expected = F.when(F.col("shop_weight") > 0, F.col("shop_units") * F.col("weight") / F.col("shop_weight"))
    return sums.join(shop, "forecast_date").select(
        "forecast_date", "product_code", "units_previous", F.greatest(F.coalesce(expected, F.lit(0.0)), F.lit(0.0)).alias("units_forecast"),
        F.when(F.col("forecast_date") < last, F.col("units_actual")).alias("units_actual"))


def stock_cover(stock_levels: DataFrame, sold: DataFrame, links: DataFrame, suppliers: DataFrame, days: int) -> DataFrame:
    """Days that each product's available stock lasts if it sells as in the last ``days``, against the lead time of its supplier.

    ``sold`` is ``units_sold`` over these days. Cover is NULL for products that didn't sell.
    """
    stock = stock_levels.groupBy("product_code").agg(F.coalesce(F.sum("quantity_available"), F.lit(0)).cast("long").alias("units_available"))
    lead = chosen_suppliers(links, suppliers).select("product_code", "lead_time_days")
    joined = stock.join(sold, "product_code", "left").join(lead, "product_code", "left").withColumn("units_sold", F.coalesce("units_sold", F.lit(0)).cast("long"))
    cover = F.when(F.col("units_sold") > 0, F.col("units_available") * F.lit(days).cast("double") / F.col("units_sold"))
    return joined.select("product_code", "units_available", "units_sold", cover.alias("days_of_cover"), "lead_time_days", (cover < F.col("lead_time_days")).alias("sells_out_first"))
