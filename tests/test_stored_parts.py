"""Later runs leave settled files of facts and histories alone; drift and repair of the order fact. All rows are made up."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from rows import raw_rows
from storefold.jobs.history import extend_history, write_history
from storefold.jobs.loads import repair_orders, run_fct_inventory_daily, run_fct_orders
from storefold.jobs.tables import read_back
from storefold.plans import history, marts
from storefold.plans.drift import order_fact_drift
from storefold.session import new_location
from storefold.sources.sinks import merge_in_parts

T = dt.datetime


def files(path: str) -> dict[str, int]:
    """Every data file below ``path`` with the time of its last change."""
    path = path.removeprefix("file:")
    found = [os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")]
    return {name.removeprefix(path): os.stat(name).st_mtime_ns for name in found}


def order(i, changed, **more):
    return {"id": i, "customer_id": 1, "status": "open", "total_price": D(10), "created_at": T(2024, 1, 1), "updated_at": changed, "_fivetran_synced": changed} | more


def sources(spark, orders):
    return SimpleNamespace(shop_orders=raw_rows(spark, "shop_orders", orders), shop_order_lines=raw_rows(spark, "shop_order_lines", [{"id": 1, "order_id": 1, "quantity": 2, "price": 5, "total_discount": 0}]),
                           shop_customers=raw_rows(spark, "shop_customers", [{"id": 1}]), pay_customers=raw_rows(spark, "pay_customers", []))


def test_a_small_batch_of_orders_replaces_only_its_parts(spark):
    old = [order(i, T(2024, 1, 2)) for i in (1, 11, 12, 21, 35)]
    path = run_fct_orders(sources(spark, old), None, "2024-01-03 00:00:00", new_location(spark, "orders"), width=10)
    before = files(path)
    run_fct_orders(sources(spark, [*old, order(12, T(2024, 1, 5), status="closed"), order(41, T(2024, 1, 5))]), path, "2024-01-06 00:00:00", width=10)
    after = files(path)
    parts = lambda names: {name.split("/")[1] for name in names}
    assert parts(before) == {"part=0", "part=1", "part=2", "part=3"}
    assert {name for name in after if before.get(name) == after[name]} == {name for name in before if "part=1/" not in name}
    assert parts(set(after) - set(before)) == {"part=1", "part=4"}
    assert {r.order_id: (r.order_status, r._loaded_at.day) for r in spark.read.parquet(path).collect()} == {
        1: ("open", 3), 11: ("open", 3), 12: ("closed", 6), 21: ("open", 3), 35: ("open", 3), 41: ("open", 6)}


def test_a_merge_that_fails_leaves_the_stored_orders_alone(spark):
    path = run_fct_orders(sources(spark, [order(i, T(2024, 1, 2)) for i in (1, 11)]), None, "2024-01-03 00:00:00", new_location(spark, "orders"), width=10)
    before = files(path)
    batch = spark.read.parquet(path).drop("part")
    with pytest.raises(Exception, match="bad row"):
        merge_in_parts(batch, path, "order_id", 10, lambda old, new: new.where(F.when(F.col("order_id") == 1, True).otherwise(F.raise_error(F.lit("bad row")).cast("boolean"))))
    assert files(path) == before


def test_drift_names_missing_and_stale_orders_and_repair_ends_it(spark):
    now = [order(1, T(2024, 1, 2)), order(2, T(2024, 1, 2), total_price=None), order(13, T(2024, 1, 2)), order(25, T(2024, 1, 2))]
    build = lambda rows, at: run_fct_orders(sources(spark, rows), None, at, new_location(spark, "orders"), width=10)
    read = lambda path: read_back(spark, path, marts.FCT_ORDERS_COLUMNS)
    path = build([now[0], now[1], order(13, T(2024, 1, 2), total_price=D(7), cancel_reason="fraud")], "2024-01-03 00:00:00")
    rebuilt = read(build(now, "2024-02-01 00:00:00"))
    assert {tuple(r) for r in order_fact_drift(read(path), rebuilt).collect()} == {(13, "stale", "cancel_reason,total_price", D(3)), (25, "missing", None, D(10))}

    settled = {name: at for name, at in files(path).items() if "part=0/" in name}
    repair_orders(path, rebuilt, "2024-02-02 00:00:00", width=10)
    repaired = files(path)
    assert settled.items() <= repaired.items() and order_fact_drift(read(path), rebuilt).isEmpty()
    assert {r.order_id: (r._loaded_at.month, r._loaded_at.day) for r in read(path).collect()} == {1: (1, 3), 2: (1, 3), 13: (2, 2), 25: (2, 2)}
    repair_orders(path, rebuilt, "2024-03-01 00:00:00", width=10)
    assert files(path) == repaired


def test_closed_versions_are_never_written_again(spark):
    def log(*rows):
        return raw_rows(spark, "shop_customers", [{"id": i, "email": email, "updated_at": T(2024, 1, day), "_fivetran_synced": T(2024, 1, day)} for i, email, day in rows])

    loads = [[(1, "a", 1), (1, "b", 2), (2, "x", 1)], [(1, "c", 5), (3, "n", 5)], [(2, "y", 9)]]
    path = write_history(history.scd2_customers(log(*loads[0])), new_location(spark, "history"), "2024-01-03")
    for run_at, batch in (("2024-01-06", loads[1]), ("2024-01-10", loads[2])):
        closed = {name: at for name, at in files(path).items() if "open" not in name}
        extend_history(path, lambda versions, batch=batch: history.apply_customer_loads(versions, log(*batch)), run_at)
        assert closed and closed.items() <= files(path).items()
    columns = ["customer_id", "email", "valid_from", "valid_to"]
    replayed = history.scd2_customers(log(*[row for batch in loads for row in batch])).select(columns)
    assert sorted(map(str, spark.read.parquet(path).select(columns).collect())) == sorted(map(str, replayed.collect()))


def test_recent_dates_of_the_daily_stock_fact_are_replaced_even_if_they_are_gone(spark):
    def count(day, loaded, quantity):
        return {"warehouse_id": 1, "product_code": "P", "snapshot_date": dt.date(2024, 1, day), "quantity_on_hand": quantity, "quantity_reserved": 0, "reorder_point": 0, "_batch_loaded_at": T(2024, 1, loaded)}

    def seen(*rows):
        return SimpleNamespace(stock_snapshots=raw_rows(spark, "stock_snapshots", rows), erp_products=raw_rows(spark, "erp_products", [{"product_code": "P"}]))

    path = run_fct_inventory_daily(seen(count(5, 6, 1), count(8, 9, 2), count(9, 10, 3)), None, "2024-01-10 00:00:00", new_location(spark, "stock"))
    later = seen(count(5, 20, 100), count(8, 20, 200), count(20, 21, 4))
    stored = lambda: {r.snapshot_date.day: (r.quantity_on_hand, r._loaded_at.day) for r in spark.read.parquet(path).collect()}
    run_fct_inventory_daily(later, path, "2024-01-25 00:00:00")
    # the 5th is before the three days that are looked back; the 9th is no longer counted
    assert stored() == {5: (1, 10), 8: (200, 25), 20: (4, 25)}
    run_fct_inventory_daily(later, path, "2024-01-25 00:00:00")
    assert stored() == {5: (1, 10), 8: (200, 25), 20: (4, 25)}
