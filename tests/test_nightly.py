"""The nightly run agrees with the single-purpose jobs it is made of."""

from __future__ import annotations

from datetime import datetime
from threading import Barrier

import pytest

from frames import assert_frames_equal, sf_dir
from rows import raw_rows
from storefold.jobs import loads, nightly
from storefold.jobs.nightly import last_manifest, manifest_summary, nightly_run, run_next_night
from storefold.plans import history, marts
from storefold.session import new_location
from storefold.sources.raw import read_raw, table_location
from storefold.sources.schemas import RAW_SCHEMAS


def test_two_nights_match_the_incremental_jobs(spark):
    folder = sf_dir("odd")
    first = nightly_run(spark, folder, "2025-06-01 00:00:00")
    second = nightly_run(spark, folder, "2025-07-01 00:00:00", previous=first, see_all=True)

    orders = spark.read.parquet(second["fct_orders"]).select(*marts.FCT_ORDERS_COLUMNS)
    expected = loads.load_fct_orders_incremental(spark, folder)
    assert_frames_equal(orders.toPandas(), expected.toPandas())

    payments = spark.read.parquet(second["fct_payments"]).select(*loads.FCT_PAYMENTS_COLUMNS)
    assert_frames_equal(payments.toPandas(), loads.load_fct_payments_incremental(spark, folder).toPandas())

    customers = spark.read.parquet(second["scd_customers"]).drop("closed_by")
    replay = history.scd2_customers(read_raw(spark, folder, "shop_customers")).select(*customers.columns)
    assert_frames_equal(customers.toPandas(), replay.toPandas())

    products = spark.read.parquet(second["scd_products"]).drop("closed_by")
    replay = history.scd2_products(read_raw(spark, folder, "erp_products")).select(*products.columns)
    assert_frames_equal(products.toPandas(), replay.toPandas())

    stock = {r[0] for r in spark.read.parquet(second["stg_inventory"]).select("snapshot_date").distinct().collect()}
    assert stock == {r[0] for r in read_raw(spark, folder, "stock_snapshots").select("snapshot_date").distinct().collect()}
    failing = {(r.test_type, r.target) for r in spark.read.parquet(second["mart_quality_report"]).where("status = 'fail'").collect()}
    assert ("unique", "customer_key") not in failing and ("unique", "order_id") not in failing

    summary = {r.table_name: r.rows for r in manifest_summary(spark, second).collect()}
    assert summary["quality_report"] == 46 and summary["dim_date"] > 0


def test_the_next_process_goes_on_from_the_stored_manifest(spark):
    state = new_location(spark, "nightly_state")
    assert last_manifest(spark, state) is None
    for run_at in ("2025-06-01 00:00:00", "2025-07-01 00:00:00"):
        run_next_night(spark, sf_dir("sf0.001"), run_at, state)
        assert last_manifest(spark, state)["_loaded_through"] == run_at
    staged = spark.read.parquet(last_manifest(spark, state)["stg_inventory"])
    assert staged.count() == read_raw(spark, sf_dir("sf0.001"), "stock_snapshots").where("_batch_loaded_at < '2025-07-01'").count()


@pytest.fixture(scope="module")
def landing(spark):
    """A landing folder with one made-up order, charge and stock count, and no other rows."""
    folder = new_location(spark, "landing")
    at = datetime(2025, 6, 1)
    rows = {"shop_orders": [{"id": 1, "status": "open", "created_at": at, "updated_at": at, "_fivetran_synced": at}],
            "payments": [{"id": 1, "amount": 5, "created": at, "_fivetran_synced": at}],
            "stock_snapshots": [{"warehouse_id": 1, "product_code": "A", "snapshot_date": at.date(), "_batch_loaded_at": at}]}
    for table in RAW_SCHEMAS:
        raw_rows(spark, table, rows.get(table, [])).write.parquet(table_location(folder, table))
    return folder


def test_tables_that_do_not_need_each_other_are_built_at_once(spark, landing, monkeypatch):
    both_run = Barrier(2)

    def waiting_for_the_other(build):
        def run(*args):
            both_run.wait(timeout=60)
            return build(*args)
        return run

    for name in ("run_fct_orders", "run_fct_payments"):
        monkeypatch.setattr(nightly, name, waiting_for_the_other(getattr(nightly, name)))
    stored = nightly_run(spark, landing, "2025-07-01 00:00:00")
    assert set(nightly.TABLES) == {name for name in stored if not name.startswith("_")}
    assert [r.order_id for r in spark.read.parquet(stored["fct_orders"]).collect()] == [1]


def test_a_failed_build_ends_the_run(spark, landing, monkeypatch):
    def fail(*args):
        raise ValueError("no room")

    monkeypatch.setattr(nightly, "run_fct_orders", fail)
    with pytest.raises(ValueError, match="no room"):
        nightly_run(spark, landing, "2025-07-01 00:00:00")
