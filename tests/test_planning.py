"""Margins at sale, lifecycle transitions, order to cash and replenishment on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from rows import raw_rows
from storefold.jobs import analyses as jobs
from storefold.operators.history import join_valid_version
from storefold.plans import analyses, history, marts, replenishment
from storefold.session import new_location
from storefold.sources.lookups import order_status_reference, payment_status_reference
from storefold.sources.schemas import PRODUCT_SUPPLIERS

T = dt.datetime


def orders(spark, rows):
    base = {"status": "closed", "financial_status": "paid", "total_price": D(10), "total_discounts": D(0), "updated_at": T(2024, 1, 1), "_fivetran_synced": T(2024, 1, 1)}
    return raw_rows(spark, "shop_orders", [base | r for r in rows])


def lines(spark, rows):
    return raw_rows(spark, "shop_order_lines", [{"id": i, "product_id": 1, "quantity": 1, "price": 1000, "total_discount": 0} | r for i, r in enumerate(rows)])


def product(code, cost, changed, **more):
    return {"product_code": code, "category_code": "C", "unit_cost": cost, "unit_price": D(10), "is_active": True, "updated_date": changed, "_batch_loaded_at": changed} | more


def test_a_later_cost_change_leaves_earlier_months_alone(spark):
    sold = orders(spark, [{"id": i, "created_at": t} for i, t in enumerate([T(2023, 12, 31), T(2024, 1, 5), T(2024, 2, 9, 23, 59), T(2024, 2, 10), T(2024, 3, 1)])])
    order_lines = lines(spark, [{"order_id": i} for i in range(5)] + [{"order_id": 1, "total_discount": None}, {"order_id": 1, "product_id": 2}])
    listings = raw_rows(spark, "shop_products", [{"id": 1, "handle": "P1"}, {"id": 2, "handle": "unlisted"}])

    def margins(products):
        erp = raw_rows(spark, "erp_products", products)
        return {r.month: r for r in analyses.margin_at_sale_monthly(sold, order_lines, listings, erp, history.scd2_products(erp)).collect()}

    old = [product("P1", D(4), T(2024, 1, 1))]
    before, after = margins(old), margins([*old, product("P1", D(7), T(2024, 2, 10)), product("P1", None, T(2024, 3, 1))])
    # the order of December is older than the first version and takes it
    assert [before[m].cost_of_goods for m in sorted(before)] == [D(4), D(4), D(8), D(4)]
    assert [after[m].cost_of_goods for m in sorted(after)] == [D(4), D(4), D(11), D(0)]
    assert [after[m].uncosted_lines for m in sorted(after)] == [0, 1, 0, 1] and after[dt.date(2024, 3, 1)].gross_margin == 0


def test_rows_of_a_hot_key_meet_their_version_in_many_tasks(spark):
    rows = spark.range(4000).select(F.lit(1).cast("long").alias("product"), (F.lit("2024-01-01").cast("timestamp_ntz") + F.make_interval(hours=(F.col("id") % 96).cast("int"))).alias("at"), "id")
    rows = rows.union(spark.sql("select null, timestamp_ntz'2024-01-01', 9999l"))
    versions = spark.createDataFrame([(1, "a", T(2024, 1, 2), T(2024, 1, 3)), (1, "b", T(2024, 1, 3), None), (2, "c", T(2024, 1, 1), None)],
                                     "product long, name string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    conf = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "16"}
    kept = {k: spark.conf.get(k) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        got = join_valid_version(rows, versions, "product", "at", spread=64).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in kept.items():
            spark.conf.set(k, v)
    assert len(got) == 4001
    early = sum(i % 96 < 48 for i in range(4000))
    assert Counter(r.name for r in got) == {"a": early, "b": 4000 - early, None: 1}
    assert max(Counter(r.task for r in got).values()) < 1000


def test_transitions_equal_states_recomputed_at_each_month_start(spark):
    rng = random.Random(6)
    rows = [{"id": i, "customer_id": rng.choice([None, *range(40), 99]), "created_at": T(2023, 1, 1) + dt.timedelta(minutes=rng.randint(0, 1_200_000))} for i in range(90)]
    rows += [{"id": 900, "customer_id": 40, "created_at": T(2024, 3, 1)}, {"id": 901, "customer_id": 41, "created_at": T(2024, 5, 31, 23, 59)}]
    shop = raw_rows(spark, "shop_customers", [{"id": i} for i in range(30)])
    payers = raw_rows(spark, "pay_customers", [{"id": i} for i in range(25, 42)])
    got = {(r.month_start, r.previous_state, r.state): r.customers
           for r in analyses.lifecycle_transitions_monthly(orders(spark, rows), shop, payers, "2024-02-01", "2025-07-01").collect()}

    def state(customer, at):
        known = [r["created_at"] for r in rows if r["customer_id"] == customer and r["created_at"] < at]
        if not known:
            return "no_orders"
        return "active" if max(known) >= at - dt.timedelta(days=90) else "at_risk" if max(known) >= at - dt.timedelta(days=365) else "churned"

    starts = [T(2024 + m // 12, m % 12 + 1, 1) for m in range(19)]
    expected = Counter((at.date(), state(c, before), state(c, at)) for before, at in zip(starts, starts[1:], strict=False) for c in range(42) if state(c, at) != "no_orders")
    assert got == expected


def test_a_changed_reference_file_changes_what_counts(spark):
    sold = orders(spark, [{"id": 1, "created_at": T(2024, 1, 1)}, {"id": 2, "created_at": T(2024, 1, 2), "status": "open"}, {"id": 3, "created_at": T(2024, 1, 2), "status": "Open"}])
    folder = new_location(spark, "references")
    for name, lines_ in {"order_status": ["order_status,order_status_label,is_terminal,is_revenue", "open,Open,true,true"],
                         "payment_status": ["payment_status,payment_status_label,is_successful,is_terminal", "paid,Paid,false,true"]}.items():
        spark.createDataFrame([(line,) for line in lines_], "value string").coalesce(1).write.text(f"{folder}/{name}.csv")

    def row(*where):
        return analyses.order_to_cash_monthly(sold, order_status_reference(spark, *where), payment_status_reference(spark, *where)).first()

    values = lambda r: (r.orders_count, r.order_value, r.open_value, r.recognised_revenue, r.collected_revenue, r.unlabelled_orders)
    assert values(row()) == (3, 30, 10, 10, 10, 1)
    assert values(row(folder)) == (3, 30, 0, 10, 0, 2)
    assert [r.is_terminal for r in analyses.order_status_labels(sold, order_status_reference(spark, folder)).orderBy("order_id").collect()] == [None, True, None]


def suppliers(spark):
    made = {"payment_terms_days": 30, "_batch_loaded_at": T(2024, 1, 1)}
    rows = [{"supplier_id": i, "supplier_name": f"S{i}", "is_active": i != 3, "lead_time_days": None if i == 4 else i} | made for i in range(1, 6)]
    links = [("A", 2, 1, D(3), 50, True), ("A", 1, 1, D(2), None, True), ("A", 3, 0, D(1), 1, True),  # tie of 1 and 2; 3 is inactive
             ("B", 5, None, D(1), 500, True), ("B", 4, 9, None, 7, True),  # no priority comes last
             ("C", 9, 1, D(1), 1, True), ("C", 1, 1, D(1), 1, False)]  # unknown supplier, ended link
    links = spark.createDataFrame([(*link, T(2024, 1, 1), T(2024, 1, 1), T(2024, 1, 1)) for link in links], PRODUCT_SUPPLIERS)
    return raw_rows(spark, "erp_suppliers", rows), links


def test_each_position_is_reordered_from_one_supplier(spark):
    known, links = suppliers(spark)
    alerts = spark.createDataFrame([(11, c, "low_stock", 20) for c in "ABCD"], "warehouse_id long, product_code string, stock_status string, reorder_quantity long")
    got = {r.product_code: tuple(r)[3:] for r in replenishment.reorder_plan(alerts, links, known, "2024-12-31").collect()}
    assert got == {"A": (1, "S1", 20, D(40), dt.date(2025, 1, 1)), "B": (4, "S4", 20, None, None), "C": (None, None, 20, None, None), "D": (None, None, 20, None, None)}


@pytest.mark.parametrize("days", [28])
def test_cover_counts_sales_of_the_last_days(spark, days):
    known, links = suppliers(spark)
    at = T(2025, 7, 1)
    edges = [at - dt.timedelta(days=days, microseconds=1), at - dt.timedelta(days=days), at - dt.timedelta(microseconds=1), at]
    sold = orders(spark, [{"id": i, "created_at": t} for i, t in enumerate(edges)] + [{"id": 9, "created_at": edges[1], "status": "cancelled"}])
    order_lines = lines(spark, [{"order_id": i, "quantity": 10**i} for i in range(4)] + [{"order_id": 9}])
    erp = raw_rows(spark, "erp_products", [product("A", D(1), T(2024, 1, 1)), product("B", D(1), T(2024, 1, 1))])
    units = replenishment.units_sold(sold, order_lines, raw_rows(spark, "shop_products", [{"id": 1, "handle": "A"}]), erp, str(at), days)
    levels = spark.createDataFrame([("A", 2), ("A", None), ("A", 1), ("B", None)], "product_code string, quantity_available long")
    got = {r.product_code: tuple(r)[1:] for r in replenishment.stock_cover(levels, units, links, known, days).collect()}
    assert got == {"A": (3, 110, 3 * 28 / 110, 1, True), "B": (0, 0, None, None, None)}


def test_net_revenue_is_null_where_all_discounts_are(spark):
    sold = orders(spark, [{"id": 1, "created_at": T(2024, 1, 1), "total_discounts": None}, {"id": 2, "created_at": T(2024, 2, 1), "total_discounts": None}, {"id": 3, "created_at": T(2024, 2, 1), "total_discounts": D(1)}])
    got = {r.month.month: (r.gross_revenue, r.net_revenue) for r in analyses.revenue_by_country(sold, raw_rows(spark, "shop_customers", [])).collect()}
    assert got == {1: (10, None), 2: (20, 19)}


def test_refunds_are_dated_by_the_load_that_made_them_known(spark):
    charge = {"id": 1, "customer_id": 7, "amount": 1000, "created": T(2024, 1, 1)}
    loads = [(1, 0), (2, 400), (2, 400), (3, None), (4, 400), (5, 1000), (6, 300)]  # a copy, an unknown amount, a refund taken back
    payments = raw_rows(spark, "payments", [charge | {"_fivetran_synced": T(2024, 1, day), "amount_refunded": cents} for day, cents in loads])
    rows = marts.fct_returns(payments, raw_rows(spark, "shop_customers", []), raw_rows(spark, "pay_customers", [])).collect()
    assert {(r.refund_date_key.day, r.refund_amount, r.refunded_total, r.is_full_refund, r.customer_key) for r in rows} == {
        (2, 4, 4, False, None), (5, 6, 10, True, None), (6, -7, 3, False, None)} and len(rows) == 3


def test_order_lines_keep_the_versions_of_their_sale(spark):
    sold = orders(spark, [{"id": 1, "customer_id": 7, "created_at": T(2024, 1, 5)}, {"id": 2, "created_at": T(2024, 3, 1), "status": "cancelled"}])
    order_lines = lines(spark, [{"order_id": 1}, {"order_id": 2}, {"order_id": 2, "product_id": None}, {"order_id": 3}])
    listings = raw_rows(spark, "shop_products", [{"id": 1, "handle": "P1"}])
    payers = raw_rows(spark, "pay_customers", [])

    def items(products, people):
        customers = raw_rows(spark, "shop_customers", [{"id": 7, "updated_at": t, "_fivetran_synced": t} for t in people])
        model = marts.fct_order_items(sold, order_lines.union(order_lines), customers, payers, listings, raw_rows(spark, "erp_products", products), "2025-07-01")
        return {r.order_item_id: r for r in model.collect()}

    old = [product("P1", D(4), T(2024, 1, 1))]
    before = items(old, [T(2024, 1, 2)])
    after = items([*old, product("P1", D(7), T(2024, 2, 10))], [T(2024, 1, 2), T(2024, 1, 6)])
    assert sorted(before) == sorted(after) == [0, 1, 2]
    assert before[0] == after[0] and before[0].customer_scd_id and before[0].customer_key
    assert (before[1].unit_cost, after[1].unit_cost) == (D(4), D(7)) and before[1].product_scd_id != after[1].product_scd_id
    assert after[1].customer_scd_id is None and (after[2].product_key, after[2].product_scd_id, after[2].unit_cost) == (None, None, None)


def test_products_bought_together_count_once_an_order(spark):
    sold = orders(spark, [{"id": i, "created_at": T(2024, 1, 5)} for i in range(4)] + [{"id": 4, "created_at": T(2024, 1, 5), "status": "cancelled"}])
    bought = [(0, 1), (0, 2), (0, 2), (1, 2), (1, 1), (2, 1), (3, 3), (3, None), (4, 1), (4, 3)]
    baskets = analyses.baskets(sold, lines(spark, [{"order_id": o, "product_id": p} for o, p in bought]))
    assert [tuple(r) for r in analyses.products_bought_together(baskets).collect()] == [(1, 2, 2, 3, 2, 2 * 4 / 6)]


def test_forecasts_know_only_earlier_sales(spark):
    def forecast(rows):
        daily = spark.createDataFrame([(p, dt.date.fromisoformat(d), n) for p, d, n in rows], "product_code string, day date, units long")
        return {(str(r.forecast_date), r.product_code): r[2:] for r in replenishment.demand_forecast(daily, "2024-03-01", 28).collect()}

    old = [("a", "2024-02-01", 6), ("a", "2024-01-04", 4), ("b", "2024-01-05", 5), ("c", "2023-12-01", 8)]
    one, more = forecast(old), forecast([*old, ("a", "2024-02-02", 50), ("d", "2024-03-01", 9)])
    tested = {k: v for k, v in one.items() if k[0] == "2024-02-02"}
    assert {k: v[:2] for k, v in more.items() if k[0] == "2024-02-02"} == {k: v[:2] for k, v in tested.items()}
    assert tested["2024-02-02", "a"][0] == 6 and tested["2024-02-02", "c"][0] == 0
    assert sum(v[1] for v in tested.values()) == pytest.approx(sum(v[0] for v in tested.values()))
    assert more["2024-02-02", "a"][2] == 50 and more["2024-03-01", "a"][2] is None and ("2024-03-01", "d") not in more
    # nothing sold in the last days: nothing is expected
    assert one["2024-03-01", "a"] == (0, 0.0, None)


def test_forecasts_beat_repeating_the_last_days(spark, small_dir):
    tested = jobs.demand_forecast(spark, small_dir).where("units_actual is not null")
    errors = tested.agg(F.sum(F.abs(F.col("units_forecast") - F.col("units_actual"))), F.sum(F.abs(F.col("units_previous") - F.col("units_actual")))).first()
    assert errors[0] < errors[1]
