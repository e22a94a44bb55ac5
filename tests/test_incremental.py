"""Multi-run properties of the incremental loads."""

from __future__ import annotations

from pyspark.sql import functions as F

from frames import assert_frames_equal, sf_dir
from storefold.jobs.loads import (
    FCT_INVENTORY_COLUMNS,
    FCT_PAYMENTS_COLUMNS,
    VisibleSources,
    run_fct_inventory,
    run_fct_orders,
    run_fct_payments,
    run_staged_table,
)
from storefold.jobs.tables import read_back
from storefold.plans import marts, staging
from storefold.session import new_location
from storefold.sources.raw import read_raw

FIRST, SECOND = "2025-06-01 00:00:00", "2025-07-01 00:00:00"


def test_rerunning_the_order_merge_changes_nothing(spark):
    folder = sf_dir("odd")
    cols = marts.FCT_ORDERS_COLUMNS
    first = run_fct_orders(VisibleSources(spark, folder, FIRST), None, FIRST, new_location(spark, "o"))
    everything = VisibleSources(spark, folder, None)
    run_fct_orders(everything, first, SECOND)
    second = read_back(spark, first, cols).toPandas()
    run_fct_orders(everything, first, SECOND)
    stored = read_back(spark, first, cols)
    assert_frames_equal(stored.toPandas(), second)
    assert stored.count() == stored.select("order_id").distinct().count()


def test_rerunning_the_payment_load_changes_nothing(spark):
    folder = sf_dir("odd")
    cols = FCT_PAYMENTS_COLUMNS
    first = run_fct_payments(VisibleSources(spark, folder, FIRST), None, new_location(spark, "p"))
    everything = VisibleSources(spark, folder, None)
    run_fct_payments(everything, first)
    second = read_back(spark, first, cols).toPandas()
    run_fct_payments(everything, first)
    assert_frames_equal(read_back(spark, first, cols).toPandas(), second)


def test_rerunning_the_inventory_lookback_changes_nothing(spark):
    folder = sf_dir("odd")
    path = run_fct_inventory(VisibleSources(spark, folder, "2025-06-27 00:00:00"), None, "2025-06-27 00:00:00",
                             new_location(spark, "i"))
    everything = VisibleSources(spark, folder, None)
    run_fct_inventory(everything, path, SECOND)
    once = read_back(spark, path, FCT_INVENTORY_COLUMNS).toPandas()
    run_fct_inventory(everything, path, SECOND)
    assert_frames_equal(read_back(spark, path, FCT_INVENTORY_COLUMNS).toPandas(), once)


def test_an_empty_lookback_batch_changes_nothing(spark):
    folder = sf_dir("odd")
    path = run_fct_inventory(VisibleSources(spark, folder, SECOND), None, SECOND, new_location(spark, "i"))
    before = read_back(spark, path, FCT_INVENTORY_COLUMNS).toPandas()
    run_fct_inventory(VisibleSources(spark, folder, "2020-01-01 00:00:00"), path, "2020-01-01 00:00:00", days=0)
    assert_frames_equal(read_back(spark, path, FCT_INVENTORY_COLUMNS).toPandas(), before)


def test_split_staged_loads_equal_one_load(spark):
    """Charges loaded in three cuts by delete-then-insert equal one load, once each key's copies are set aside."""
    raw = read_raw(spark, sf_dir("odd"), "payments")
    stamp = F.col("_fivetran_synced")
    cuts = ["2024-09-01 00:00:00", "2025-03-01 00:00:00", None]
    path = run_staged_table(raw.where(stamp < F.lit(cuts[0]).cast("timestamp_ntz")), staging.stage_payments,
                            None, "payment_id", new_location(spark, "s"))
    for upper in cuts[1:]:
        visible = raw if upper is None else raw.where(stamp < F.lit(upper).cast("timestamp_ntz"))
        path = run_staged_table(visible, staging.stage_payments, spark.read.parquet(path), "payment_id",
                                new_location(spark, "s"))
    split = spark.read.parquet(path)
    # each key keeps the rows of its latest load, exactly what one load followed by that rule gives
    full = staging.stage_payments(raw)
    latest_load = full.groupBy("payment_id").agg(F.max("_loaded_at").alias("_last"))
    split_keys = split.groupBy("payment_id").agg(F.max("_loaded_at").alias("_last"))
    assert_frames_equal(split_keys.toPandas(), latest_load.toPandas())
