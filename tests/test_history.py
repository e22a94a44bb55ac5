"""Type-2 history: the replay against a brute-force loop, incremental runs against a full replay."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from frames import assert_frames_equal, sf_dir
from storefold.plans import history
from storefold.sources.raw import read_raw


def brute_force_versions(rows):
    """Replay (key, changed, loaded, attrs) rows one load at a time with plain Python."""
    out = {}
    open_version = {}
    for key, changed, loaded, attrs in sorted(set(rows), key=lambda r: (r[0], r[2])):
        current = open_version.get(key)
        if current is not None and changed <= current[0]:
            continue
        if current is not None:
            out[(key, current[0])] = (key, current[1], current[0], changed)
        open_version[key] = (changed, attrs)
        out[(key, changed)] = (key, attrs, changed, None)
    return sorted(out.values(), key=lambda v: (v[0], v[2]))


def test_product_history_matches_brute_force(spark):
    raw = read_raw(spark, sf_dir("odd"), "erp_products")
    rows = [(r.product_code, r.updated_date, r._batch_loaded_at, (r.product_name, r.unit_price))
            for r in raw.select("product_code", "updated_date", "_batch_loaded_at", "product_name",
                                "unit_price").collect()]
    expected = brute_force_versions(rows)
    got = (history.scd2_products(raw).select("product_code", "product_name", "list_price", "valid_from", "valid_to")
           .orderBy("product_code", "valid_from").collect())
    assert [(g.product_code, (g.product_name, g.list_price), g.valid_from, g.valid_to) for g in got] == expected


def test_history_is_one_open_version_per_key_without_overlaps(spark):
    h = history.scd2_customers(read_raw(spark, sf_dir("odd"), "shop_customers"))
    assert h.where(F.col("valid_to").isNull()).groupBy("customer_id").count().where("count <> 1").count() == 0
    assert h.where(F.col("valid_to").isNotNull() & (F.col("valid_to") <= F.col("valid_from"))).count() == 0
    assert h.select("scd_id").distinct().count() == h.count()


def test_incremental_runs_equal_one_replay(spark):
    raw = read_raw(spark, sf_dir("sf0.01"), "shop_customers")
    cuts = ["2024-09-01 00:00:00", "2025-03-01 00:00:00"]
    stamp = F.col("_fivetran_synced")
    built = history.scd2_customers(raw.where(stamp < F.lit(cuts[0]).cast("timestamp_ntz")))
    built = spark.createDataFrame(built.collect(), built.schema)
    lower = cuts[0]
    for upper in cuts[1:] + [None]:
        batch = raw.where(stamp >= F.lit(lower).cast("timestamp_ntz"))
        if upper:
            batch = batch.where(stamp < F.lit(upper).cast("timestamp_ntz"))
        built = history.apply_customer_loads(built, batch)
        built = spark.createDataFrame(built.collect(), built.schema)
        lower = upper
    full = history.scd2_customers(raw)
    assert_frames_equal(built.toPandas(), full.select(*built.columns).toPandas())


def test_equal_or_older_change_is_ignored(spark):
    # made-up product log: 50 at 01-01, 60 at 06-15, a restated 70 still stamped 06-15
    t = dt.datetime
    rows = [("P1", "Lamp", "C1", D(10), D(50), True, t(2024, 1, 1), t(2024, 1, 2)),
            ("P1", "Lamp", "C1", D(10), D(60), True, t(2024, 6, 15), t(2024, 6, 16)),
            ("P1", "Lamp", "C1", D(10), D(70), True, t(2024, 6, 15), t(2024, 6, 20))]
    df = spark.createDataFrame(rows, "product_code string, product_name string, category_code string, "
                                     "unit_cost decimal(18,2), unit_price decimal(18,2), is_active boolean, "
                                     "updated_date timestamp_ntz, _batch_loaded_at timestamp_ntz")
    got = history.scd2_products(df).orderBy("valid_from").collect()
    assert [(int(r.list_price), r.valid_from, r.valid_to) for r in got] == [
        (50, t(2024, 1, 1), t(2024, 6, 15)), (60, t(2024, 6, 15), None)]
