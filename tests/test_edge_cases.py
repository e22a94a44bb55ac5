"""Hand-computed cases for the staging rules, labels, metrics and incremental operators.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal as D

from pyspark.sql import functions as F

from rows import raw_rows
from storefold.functions.labels import customer_lifecycle, customer_tier, margin_pct, stock_status
from storefold.functions.dates import ts_literal
from storefold.operators.incremental import delete_insert, evolve, lookback, merge_update_columns, new_rows
from storefold.plans import marts, metrics, staging
from storefold.plans.audit import source_freshness

T = dt.datetime


def test_line_money_is_exact(spark):
    lines = raw_rows(spark, "shop_order_lines", [
        {"id": 1, "order_id": 10, "quantity": 3, "price": 1999, "total_discount": 500},
        {"id": 2, "order_id": 10, "quantity": 1, "price": 100, "total_discount": None}])
    got = {r.order_item_id: r for r in staging.stage_order_items(lines).collect()}
    assert (got[1].unit_price, got[1].item_discount, got[1].net_amount) == (D("19.99"), D("5.00"), D("54.97"))
    assert got[2].net_amount is None and got[2].item_discount is None


def test_full_name_is_null_when_a_part_is_null(spark):
    customers = raw_rows(spark, "shop_customers", [
        {"id": 1, "email": " Ana@X.org", "first_name": "Ana", "last_name": None},
        {"id": 2, "email": "B@x.ORG", "first_name": "Bø", "last_name": "Lee "}])
    got = {r.customer_id: r for r in staging.stage_shop_customers(customers).collect()}
    assert got[1].full_name is None and got[1].email == " ana@x.org"
    assert got[2].full_name == "Bø Lee"


def _order(i, **kw):
    base = {"id": i, "customer_id": 7, "status": "closed", "total_price": D("10.00"), "total_discounts": D("0.00"),
            "subtotal_price": D("10.00"), "total_tax": D("0"), "total_line_items_price": D("10.00"),
            "created_at": T(2024, 1, 1, 12), "updated_at": T(2024, 1, 1, 12), "_fivetran_synced": T(2024, 1, 1, 13)}
    base.update(kw)
    return base


def test_order_rollup_zeros_and_distinct_products(spark):
    orders = raw_rows(spark, "shop_orders", [_order(1), _order(2)])
    lines = raw_rows(spark, "shop_order_lines", [
        {"id": 1, "order_id": 2, "product_id": 5, "quantity": 1, "price": 100, "total_discount": 0},
        {"id": 2, "order_id": 2, "product_id": 5, "quantity": 2, "price": 100, "total_discount": 0},
        {"id": 2, "order_id": 2, "product_id": 5, "quantity": 2, "price": 100, "total_discount": 0},
        {"id": 3, "order_id": 99, "product_id": 5, "quantity": 9, "price": 100, "total_discount": 0}])
    got = {r.order_id: r for r in metrics.current_order_items(orders, lines).collect()}
    assert len(got) == 2
    assert (got[1].line_items_count, got[1].total_units, got[1].items_net_amount, got[1].distinct_products) == (
        0, 0, D("0.00"), 0)
    assert (got[2].line_items_count, got[2].total_units, got[2].distinct_products) == (2, 3, 1)


def test_current_version_ignores_stale_redelivery(spark):
    orders = raw_rows(spark, "shop_orders", [
        _order(1, status="open", updated_at=T(2024, 1, 1), _fivetran_synced=T(2024, 1, 1, 1)),
        _order(1, status="closed", updated_at=T(2024, 1, 3), _fivetran_synced=T(2024, 1, 3, 1)),
        _order(1, status="open", updated_at=T(2024, 1, 1), _fivetran_synced=T(2024, 1, 9))])
    from storefold.plans.current import current_orders_with_versions

    (row,) = current_orders_with_versions(orders).collect()
    assert row.status == "closed" and row.versions == 3


def test_lifespan_counts_midnights(spark):
    customers = raw_rows(spark, "shop_customers", [{"id": 7, "created_at": T(2023, 1, 1), "updated_at": T(2023, 1, 1),
                                                    "_fivetran_synced": T(2023, 1, 1)}])
    orders = raw_rows(spark, "shop_orders", [_order(1, created_at=T(2024, 1, 1, 23, 59)),
                                             _order(2, created_at=T(2024, 1, 2, 0, 1))])
    lines = raw_rows(spark, "shop_order_lines", [])
    (row,) = metrics.customer_order_summary(customers, metrics.current_order_items(orders, lines)).collect()
    assert row.customer_lifespan_days == 1


def test_null_discounts_give_zero_for_customers_and_null_per_day(spark):
    customers = raw_rows(spark, "shop_customers", [{"id": 7, "created_at": T(2023, 1, 1), "updated_at": T(2023, 1, 1),
                                                    "_fivetran_synced": T(2023, 1, 1)}])
    orders = raw_rows(spark, "shop_orders", [_order(1, total_price=D("100.00"), total_discounts=None)])
    items = metrics.current_order_items(orders, raw_rows(spark, "shop_order_lines", []))
    (summary,) = metrics.customer_order_summary(customers, items).collect()
    (day,) = metrics.daily_revenue(items).collect()
    assert summary.net_revenue == D("0.00")
    assert day.net_revenue is None and day.gross_revenue == D("100.00")


def test_daily_revenue_drops_cancelled_and_null_status(spark):
    orders = raw_rows(spark, "shop_orders", [
        _order(1, status="open", total_price=D("10.00")), _order(2, status="cancelled", total_price=D("20.00")),
        _order(3, status=None, total_price=D("40.00")), _order(4, status="Cancelled", total_price=D("5.00"))])
    items = metrics.current_order_items(orders, raw_rows(spark, "shop_order_lines", []))
    (day,) = metrics.daily_revenue(items).collect()
    assert (day.orders_count, day.gross_revenue) == (2, D("15.00"))


def test_payment_summary_ignores_refunds_and_counts_failures(spark):
    payers = raw_rows(spark, "pay_customers", [{"id": 7, "email": "A@B.c", "created": T(2024, 1, 1),
                                                "_fivetran_synced": T(2024, 1, 1)}])
    payments = raw_rows(spark, "payments", [
        {"id": 1, "customer_id": 7, "amount": 10000, "amount_refunded": 4000, "status": "succeeded",
         "created": T(2024, 2, 1), "_fivetran_synced": T(2024, 2, 1)},
        {"id": 2, "customer_id": 7, "amount": 5000, "amount_refunded": 0, "status": "failed",
         "created": T(2024, 1, 5), "_fivetran_synced": T(2024, 1, 5)},
        {"id": 3, "customer_id": None, "amount": 5000, "status": "succeeded", "created": T(2024, 1, 5),
         "_fivetran_synced": T(2024, 1, 5)}])
    (row,) = metrics.customer_payment_summary(payers, payments).collect()
    assert (row.total_payments, row.successful_payments, row.lifetime_value) == (2, 1, D("100.00"))
    assert row.first_payment_at == T(2024, 1, 5) and row.email == "a@b.c"


def test_labels(spark):
    df = spark.createDataFrame([(D("99.99"),), (D("100"),), (D("999.99"),), (D("1000"),), (None,)], "v decimal(18,2)")
    assert [r[0] for r in df.select(customer_tier("v")).collect()] == ["low", "medium", "medium", "high", "low"]
    at = ts_literal("2024-06-30 00:00:00")
    last = spark.createDataFrame([(T(2024, 4, 1),), (T(2024, 3, 31),), (T(2023, 7, 1),), (T(2023, 6, 30),), (None,)],
                                 "t timestamp_ntz")
    assert [r[0] for r in last.select(customer_lifecycle("t", at)).collect()] == [
        "active", "at_risk", "at_risk", "churned", "no_orders"]
    stock = spark.createDataFrame([(0, 5), (5, 5), (6, 5), (None, 5), (3, None)], "a long, r long")
    assert [r[0] for r in stock.select(stock_status("a", "r")).collect()] == [
        "out_of_stock", "low_stock", "in_stock", "in_stock", "in_stock"]
    prices = spark.createDataFrame([(D("60"), D("40")), (D("0"), D("40")), (D("3"), D("1")), (D("-3"), D("1")),
                                    (None, D("1"))], "p decimal(18,2), c decimal(18,2)")
    assert [r[0] for r in prices.select(margin_pct("p", "c")).collect()] == [
        D("33.33"), None, D("66.67"), D("133.33"), None]


def test_calendar(spark):
    (row,) = marts.dim_date(spark, "2023-01-01", "2023-01-01").where(F.col("date_day") == "2023-01-01").collect()
    assert (row.day_of_week, row.is_weekend, row.week_of_year, row.year, row.year_quarter) == (0, True, 52, 2023, 202301)
    assert row.month_name == "January" and row.day_name == "Sunday"
    assert marts.dim_date(spark, "2024-01-01", "2024-01-01").count() == 731


def test_payment_fact_null_refund_stays_null(spark):
    payments = raw_rows(spark, "payments", [{"id": 1, "customer_id": 7, "amount": 1000, "amount_refunded": None,
                                             "status": None, "created": T(2024, 1, 1),
                                             "_fivetran_synced": T(2024, 1, 1)}])
    empty_customers = raw_rows(spark, "shop_customers", [])
    payers = raw_rows(spark, "pay_customers", [{"id": 7, "created": T(2024, 1, 1), "_fivetran_synced": T(2024, 1, 1)}])
    (row,) = marts.current_fct_payments(payments, raw_rows(spark, "invoices", []), empty_customers, payers).collect()
    assert row.net_amount is None and row.has_refund is None and row.is_successful is None
    assert row.customer_key == "8f14e45fceea167a5a36dedd4bea2543"


def test_cursor_equal_to_mark_is_not_loaded(spark):
    target = spark.createDataFrame([(1, T(2024, 1, 2))], "k long, ts timestamp_ntz")
    source = spark.createDataFrame([(2, T(2024, 1, 2)), (3, T(2024, 1, 3))], "k long, ts timestamp_ntz")
    assert [r.k for r in new_rows(source, target, "ts").collect()] == [3]
    empty = target.limit(0)
    assert new_rows(source, empty, "ts").count() == 2


def test_lookback_keeps_run_date_minus_three(spark):
    df = spark.createDataFrame([(dt.date(2024, 6, 26),), (dt.date(2024, 6, 27),), (dt.date(2024, 7, 3),)], "d date")
    assert [r.d for r in lookback(df, "d", "2024-06-30 00:00:00", 3).collect()] == [dt.date(2024, 6, 27),
                                                                                    dt.date(2024, 7, 3)]


def test_delete_insert_and_evolve(spark):
    target = spark.createDataFrame([(1, "old"), (2, "old")], "k long, v string")
    batch = spark.createDataFrame([(2, "new", 9), (3, "new", 9)], "k long, v string, extra long")
    got = sorted(tuple(r) for r in delete_insert(target, batch, "k").collect())
    assert got == [(1, "old", None), (2, "new", 9), (3, "new", 9)]
    assert evolve(target, batch).columns == ["k", "v", "extra"]


def test_merge_updates_only_listed_columns(spark):
    target = spark.createDataFrame([(1, "open", "fulfilled", None)],
                                   "order_id long, order_status string, fulfillment_status string, "
                                   "cancelled_at timestamp_ntz")
    batch = spark.createDataFrame([(1, "cancelled", None, T(2024, 1, 5)), (2, "open", None, None)],
                                  "order_id long, order_status string, fulfillment_status string, "
                                  "cancelled_at timestamp_ntz")
    got = {r.order_id: r for r in merge_update_columns(
        target, batch, ["order_id"], ["order_status", "fulfillment_status"]).collect()}
    assert (got[1].order_status, got[1].fulfillment_status, got[1].cancelled_at) == ("cancelled", None, None)
    assert got[2].order_status == "open"


def test_merge_rejects_repeated_batch_keys(spark):
    import pytest

    target = spark.createDataFrame([(1, "a")], "k long, v string")
    batch = spark.createDataFrame([(2, "b"), (2, "c")], "k long, v string")
    with pytest.raises(Exception):
        merge_update_columns(target, batch, ["k"], ["v"]).collect()


def test_freshness_grades(spark):
    def loads(table, *hours_old):
        stamp = "_batch_loaded_at" if table.startswith("erp") or table == "stock_snapshots" else "_fivetran_synced"
        return raw_rows(spark, table, [{stamp: T(2024, 6, 30) - dt.timedelta(hours=h)} for h in hours_old])

    from storefold.sources.schemas import RAW_SCHEMAS

    tables = {t: loads(t, 1) for t in RAW_SCHEMAS}
    tables["shop_orders"] = loads("shop_orders", 11)
    tables["shop_customers"] = loads("shop_customers", 13)
    tables["payments"] = loads("payments", 25)
    tables["erp_products"] = loads("erp_products", 25)
    tables["invoices"] = raw_rows(spark, "invoices", [])
    got = {r.table_name: r.status for r in source_freshness(tables, "2024-06-30 00:00:00").collect()}
    assert (got["shop_orders"], got["shop_customers"], got["payments"], got["erp_products"], got["invoices"]) == (
        "pass", "warn", "error", "pass", "error")


def test_dataframe_helpers(spark):
    from storefold.functions.keys import with_surrogate_key
    from storefold.functions.labels import with_margin, with_stock_status, with_tier
    from storefold.functions.money import normalize_money

    df = spark.createDataFrame([(1999, 12345, 5, 3, D("60"), D("40"))],
                               "price long, spent long, avail long, rp long, lp decimal(18,2), uc decimal(18,2)")
    row = with_margin(with_stock_status(with_tier(with_surrogate_key(normalize_money(df, ["price", "spent"], 1),
                                                                     ["price"], "k"), "spent"),
                                        "avail", "rp"), "lp", "uc").first()
    assert (row.price, row.spent, row.customer_tier, row.stock_status) == (D("20.00"), D("123.50"), "medium",
                                                                           "in_stock")
    assert (row.gross_margin, row.margin_pct) == (D("20.00"), D("33.33"))
    assert row.k == hashlib.md5(b"20.00").hexdigest()


def test_wall_clock_helpers_ignore_the_session_zone(spark):
    from storefold.functions.dates import from_wall_micros, wall_hour, wall_micros

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on this day does not exist in New York; wall-clock values must survive unchanged
        df = spark.createDataFrame([(T(2024, 3, 10, 2, 30, 0, 123456),), (T(1969, 12, 31, 23, 59, 59, 500000),)],
                                   "t timestamp_ntz")
        rows = df.select("t", wall_micros("t").alias("us"), wall_hour("t").alias("h")) \
            .withColumn("back", from_wall_micros("us")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert [r.back for r in rows] == [r.t for r in rows]
    assert rows[0].us == 1710037800123456 and rows[1].us == -500000 and rows[1].h == -1
