"""Landing audits on hand-built logs; every row is made up for the test."""

from __future__ import annotations

import datetime as dt

from rows import raw_rows
from storefold.plans.audit import duplicate_deliveries, late_arrivals
from storefold.sources.schemas import RAW_SCHEMAS

T = dt.datetime


def _empty_tables(spark):
    return {t: raw_rows(spark, t, []) for t in RAW_SCHEMAS}


def test_copies_and_versions(spark):
    tables = _empty_tables(spark)
    v1 = {"id": 1, "status": "open", "updated_at": T(2024, 1, 1), "_fivetran_synced": T(2024, 1, 1, 1)}
    v2 = {"id": 1, "status": "closed", "updated_at": T(2024, 1, 2), "_fivetran_synced": T(2024, 1, 2, 1)}
    other = {"id": 2, "status": "open", "updated_at": T(2024, 1, 1), "_fivetran_synced": T(2024, 1, 1, 1)}
    keyless = {"id": None, "status": "open", "updated_at": T(2024, 1, 1), "_fivetran_synced": T(2024, 1, 1, 1)}
    tables["shop_orders"] = raw_rows(spark, "shop_orders", [v1, v1, v2, other, keyless, keyless])
    got = {r.table_name: r for r in duplicate_deliveries(tables).collect()}
    row = got["shop_orders"]
    assert (row.total_rows, row.distinct_rows, row.copy_rows, row.keys, row.versioned_keys) == (6, 4, 2, 2, 1)
    assert got["payments"].total_rows == 0 and got["payments"].keys == 0


def test_late_rows_per_load_day(spark):
    tables = _empty_tables(spark)
    tables["shop_customers"] = raw_rows(spark, "shop_customers", [
        {"id": 1, "updated_at": T(2024, 1, 1, 0), "_fivetran_synced": T(2024, 1, 3, 0)},          # exactly 48 h
        {"id": 2, "updated_at": T(2024, 1, 1, 0), "_fivetran_synced": T(2024, 1, 3, 0, 0, 1)},    # just over
        {"id": 3, "updated_at": T(2024, 1, 2, 23), "_fivetran_synced": T(2024, 1, 3, 1)}])
    tables["stock_snapshots"] = raw_rows(spark, "stock_snapshots", [
        {"warehouse_id": 1, "product_code": "A", "snapshot_date": dt.date(2024, 1, 1),
         "_batch_loaded_at": T(2024, 1, 4, 2)}])  # counted for the end of 01-01: 50 h later
    got = {(r.table_name, r.load_date): r for r in late_arrivals(tables).collect()}
    day = got[("shop_customers", dt.date(2024, 1, 3))]
    assert (day.rows, day.late_rows, day.max_delay_hours) == (3, 1, 48)
    stock = got[("stock_snapshots", dt.date(2024, 1, 4))]
    assert (stock.rows, stock.late_rows, stock.max_delay_hours) == (1, 1, 50)
