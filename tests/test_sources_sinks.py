"""Readers, lookups and sinks; the two-night inventory case. Rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

from pyspark.sql import functions as F

from rows import raw_rows
from storefold.jobs.loads import FCT_INVENTORY_COLUMNS, run_fct_inventory
from storefold.session import new_location
from storefold.sources.lookups import ORDER_STATUS_SCHEMA, order_status_reference, read_lookup
from storefold.sources.raw import added_columns, read_raw
from storefold.sources.sinks import overwrite_partitions, publish_view, write_table

T = dt.datetime


def test_lookup_csv_with_explicit_schema(spark):
    folder = tempfile.mkdtemp(prefix="lookup-", dir="/tmp")
    path = os.path.join(folder, "order_status.csv")
    with open(path, "w") as handle:
        handle.write("order_status,order_status_label,is_terminal,is_revenue\nopen,Open,false,false\n"
                     "closed,Closed,true,true\n")
    got = read_lookup(spark, path, ORDER_STATUS_SCHEMA).orderBy("order_status").collect()
    assert [(r.order_status, r.is_terminal, r.is_revenue) for r in got] == [("closed", True, True),
                                                                          ("open", False, False)]
    assert order_status_reference(spark).count() == 4


def test_publish_view_exposes_the_model(spark):
    publish_view(spark.range(3), "three_rows")
    assert spark.sql("SELECT count(*) AS n FROM three_rows").first().n == 3


def test_partition_overwrite_replaces_only_present_dates(spark):
    path = new_location(spark, "parts")
    rows = spark.createDataFrame([(1, dt.date(2024, 6, 28)), (2, dt.date(2024, 6, 29))], "k long, d date")
    write_table(rows, path, "d")
    overwrite_partitions(spark.createDataFrame([(3, dt.date(2024, 6, 29))], "k long, d date"), path, "d")
    overwrite_partitions(spark.createDataFrame([], "k long, d date"), path, "d")
    got = sorted((r.k, r.d) for r in spark.read.parquet(path).collect())
    assert got == [(1, dt.date(2024, 6, 28)), (3, dt.date(2024, 6, 29))]


class _Visible:
    def __init__(self, tables):
        self.tables = tables

    def __getattr__(self, name):
        return self.tables[name]


def test_inventory_position_moving_to_a_new_date(spark):
    def count(wh, code, day, loaded):
        return {"warehouse_id": wh, "product_code": code, "snapshot_date": day, "quantity_on_hand": 10,
                "quantity_reserved": 1, "reorder_point": 2, "reorder_quantity": 5, "unit_cost": D("1.00"),
                "_batch_loaded_at": loaded}

    products = raw_rows(spark, "erp_products", [])
    listings = raw_rows(spark, "shop_products", [])
    first = raw_rows(spark, "stock_snapshots", [count(1, "A", dt.date(2024, 6, 28), T(2024, 6, 29, 2)),
                                                count(1, "B", dt.date(2024, 6, 28), T(2024, 6, 29, 2))])
    second = first.unionByName(raw_rows(spark, "stock_snapshots", [count(1, "A", dt.date(2024, 6, 29),
                                                                         T(2024, 6, 30, 2))]))
    def two_nights(days):
        path = run_fct_inventory(_Visible({"stock_snapshots": first, "erp_products": products,
                                           "shop_products": listings}), None, "2024-06-29 06:00:00",
                                 new_location(spark, "inv"))
        run_fct_inventory(_Visible({"stock_snapshots": second, "erp_products": products,
                                    "shop_products": listings}), path, "2024-06-30 06:00:00", days=days)
        return spark.read.parquet(path).select(*FCT_INVENTORY_COLUMNS)

    # both dates are rewritten: the old count of A goes with its partition
    got = sorted((r.product_code, r.snapshot_date) for r in two_nights(3).collect())
    assert got == [("A", dt.date(2024, 6, 29)), ("B", dt.date(2024, 6, 28))]
    # only the newer date is rewritten: A keeps its old row as well
    got = sorted((r.product_code, r.snapshot_date) for r in two_nights(1).collect())
    assert got == [("A", dt.date(2024, 6, 28)), ("A", dt.date(2024, 6, 29)), ("B", dt.date(2024, 6, 28))]
    # the product is unknown to the master, so it has no key but keeps its row
    assert two_nights(3).where(F.col("product_key").isNotNull()).count() == 0


def test_full_build_replaces_a_named_table(spark):
    from frames import sf_dir
    from storefold.jobs import marts

    target = new_location(spark, "named_dim_products")
    first = marts.build_dim_products(spark, sf_dir("odd"), target=target).count()
    again = marts.build_dim_products(spark, sf_dir("odd"), target=target).count()
    assert first == again == spark.read.parquet(target).count()


def test_only_new_files_are_opened_for_columns_that_the_source_adds(spark):
    folder = new_location(spark, "landing")
    location = f"{folder}/payments.parquet"
    spark.sql("select 1l as id, 'card' as method").write.parquet(location)
    for name in os.listdir(location):
        os.utime(os.path.join(location, name), (10**9, 10**9))
    assert added_columns(spark, folder, "payments") == ("`method` string", "2001-09-09T01:46:39")
    spark.sql("select 2l as id, 3 as attempt").write.mode("append").parquet(location)
    # the old file's column is only known because the last load passed it on
    assert added_columns(spark, folder, "payments", "", "2001-09-09T01:46:40")[0] == "`attempt` int"
    added, seen = added_columns(spark, folder, "payments", "`method` string", "2001-09-09T01:46:40")
    assert added == "`method` string, `attempt` int" and added_columns(spark, folder, "payments", added, seen) == (added, seen)
    assert {(r.id, r.method, r.attempt) for r in read_raw(spark, folder, "payments", added).collect()} == {(1, "card", None), (2, None, 3)}
