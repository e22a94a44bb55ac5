"""Physical plans: no Python in batch models, no cartesian products, cursors and lookbacks reach the scan."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from frames import sf_dir
from storefold.jobs import analyses, audit, metrics
from storefold.operators.incremental import delete_insert, lookback, merge_update_columns, new_rows
from storefold.operators.joins import left_join_spreading_nulls
from storefold.sources.raw import read_raw

BATCH_MODELS = [metrics.daily_revenue, metrics.customer_order_summary, metrics.stock_levels,
                analyses.revenue_by_segment, analyses.product_profitability, analyses.top_products_monthly,
                analyses.customer_system_coverage, analyses.invoice_payment_reconciliation, audit.quality_report,
                audit.duplicate_deliveries]


def _plan(df) -> str:
    """The physical plan as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue()


@pytest.mark.parametrize("job", BATCH_MODELS, ids=lambda j: j.__name__)
def test_no_python_or_cartesian(spark, job):
    plan = _plan(job(spark, sf_dir("sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert marker not in plan, marker


def test_current_version_limits_before_the_shuffle(spark):
    from storefold.plans.current import current_orders

    plan = _plan(current_orders(read_raw(spark, sf_dir("sf0.001"), "shop_orders")))
    partial = plan.index("WindowGroupLimit")
    assert "Partial" in plan and plan.rfind("Exchange") < plan.rfind("WindowGroupLimit")
    assert partial >= 0


def test_version_counts_aggregate_map_side(spark):
    plan = _plan(metrics.current_orders(spark, sf_dir("sf0.001")))
    assert "partial_max_by" in plan and "partial_count" in plan


def test_cursor_reaches_the_scan(spark):
    raw = read_raw(spark, sf_dir("sf0.001"), "payments")
    target = raw.select(F.col("_fivetran_synced").alias("_loaded_at")).where("_loaded_at < '2025-01-01'")
    plan = _plan(new_rows(raw, target, "_fivetran_synced", "_loaded_at"))
    assert "PushedFilters: [IsNotNull(_fivetran_synced), GreaterThan(_fivetran_synced" in plan


def test_lookback_reaches_the_scan(spark):
    raw = read_raw(spark, sf_dir("sf0.001"), "stock_snapshots")
    plan = _plan(lookback(raw, "snapshot_date", "2025-06-30 00:00:00", 3))
    assert "GreaterThanOrEqual(snapshot_date" in plan


def test_scan_reads_only_needed_columns(spark):
    df = read_raw(spark, sf_dir("sf0.001"), "shop_orders").select("id", "total_price")
    assert "ReadSchema: struct<id:bigint,total_price:decimal(18,2)>" in _plan(df)


def test_lookback_prunes_date_partitions(spark):
    from storefold.session import new_location
    from storefold.sources.sinks import write_table

    path = write_table(read_raw(spark, sf_dir("sf0.001"), "stock_snapshots"), new_location(spark, "stock"),
                       "snapshot_date")
    plan = _plan(lookback(spark.read.parquet(path), "snapshot_date", "2025-06-30 00:00:00", 3))
    assert "PartitionFilters: [isnotnull(snapshot_date" in plan and ">= 2025-06-27" in plan


@pytest.mark.parametrize("merge", [lambda t, b: merge_update_columns(t, b, "id", ["v"]), lambda t, b: delete_insert(t, b, "id")],
                         ids=["merge", "delete_insert"])
def test_small_batch_leaves_the_stored_table_unshuffled(spark, tmp_path, merge):
    spark.range(1_000_000).selectExpr("id", "uuid() as v").write.parquet(f"{tmp_path}/stored")
    spark.range(5).selectExpr("id * 300000 as id", "'new' as v").write.parquet(f"{tmp_path}/batch")
    merged = merge(spark.read.parquet(f"{tmp_path}/stored"), spark.read.parquet(f"{tmp_path}/batch"))
    assert "SortMergeJoin Left" not in _plan(merged) and "ShuffledHashJoin" not in _plan(merged)
    assert merged.count() == 1_000_001 and merged.where("v = 'new'").count() == 5


def test_rows_without_a_key_are_spread_and_match_nothing(spark):
    left = spark.createDataFrame([(1, None), (2, 7), (3, 8), (3, None)], "a long, k long")
    hashes = left.where("k is null").select(F.xxhash64("a", "k").alias("id"))
    right = hashes.union(spark.createDataFrame([(7,), (None,)], "id long"))
    joined = left_join_spreading_nulls(left, right, "k", "id")
    assert sorted(map(tuple, joined.collect()), key=str) == [(1, None, None), (2, 7, 7), (3, 8, None), (3, None, None)]
    assert "coalesce(k" in _plan(joined).split("Physical Plan")[1]
