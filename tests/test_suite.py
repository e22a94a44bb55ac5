"""Declared tests over tables with known faults, and loads across time zones and new columns; all rows are made up."""

from __future__ import annotations

import datetime as dt

from frames import assert_frames_equal, sf_dir
from rows import raw_rows
from storefold.jobs import loads
from storefold.plans.analyses import invoice_aging
from storefold.plans.suite import Check, run_checks
from storefold.session import new_location
from storefold.sources.raw import read_raw


def test_each_kind_of_check_finds_its_fault(spark):
    fact = spark.sql("SELECT * FROM VALUES (1, 'a', 5, timestamp_ntz'2025-01-01'), (1, 'x', -1, NULL), (NULL, NULL, NULL, NULL) t(id, label, n, at)")
    dim = spark.sql("SELECT 2 AS id")
    declared = [Check("unique", "fact", "id"), Check("not_null", "fact", "id"), Check("accepted_values", "fact", "label", ("a",)),
                Check("relationships", "fact", "id", parent=("dim", "id")), Check("expression", "fact", "n >= 0"),
                Check("recency", "fact", "at"), Check("unique", "dim", "id"), Check("not_null", "dim", "id")]
    report = {(r.test_type, r.table_name): (r.target, r.failures, r.status)
              for r in run_checks({"fact": fact, "dim": dim}, declared, "2025-01-03 00:00:00").collect()}
    assert report == {("unique", "fact"): ("id", 1, "fail"), ("not_null", "fact"): ("id", 1, "fail"),
                      ("accepted_values", "fact"): ("label", 1, "fail"), ("relationships", "fact"): ("id -> dim.id", 1, "fail"),
                      ("expression", "fact"): ("n >= 0", 1, "fail"), ("recency", "fact"): ("at", 1, "fail"),
                      ("unique", "dim"): ("id", 0, "pass"), ("not_null", "dim"): ("id", 0, "pass")}


def test_the_order_cursor_ignores_the_session_time_zone(spark):
    results = []
    for zone in ("UTC", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            results.append(loads.load_fct_orders_incremental(spark, sf_dir("sf0.001")).toPandas())
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_frames_equal(*results)


def test_a_column_that_the_source_adds_reaches_the_staged_table(spark):
    folder = new_location(spark, "landing_with_new_column")
    read_raw(spark, sf_dir("sf0.001"), "payments").selectExpr("*", "'card' AS method").write.parquet(f"{folder}/payments.parquet")
    staged = loads.stage_payments(spark, folder)
    assert staged.columns[-1] == "method" and staged.where("method = 'card'").count() == staged.count() > 0


def test_amounts_owed_stay_apart_by_currency(spark):
    at = dt.datetime(2025, 5, 1)
    bill = lambda i, currency: {"id": i, "customer_id": i, "status": "open", "amount_remaining": 1000 * i, "currency": currency, "due_date": at, "_fivetran_synced": at}
    rows = invoice_aging(raw_rows(spark, "invoices", [bill(1, "usd"), bill(2, "USD"), bill(3, "eur")]), "2025-05-02 00:00:00").collect()
    assert {(r.currency, r.invoices, float(r.amount_remaining)) for r in rows} == {("USD", 2, 30.0), ("EUR", 1, 30.0)}
