"""The nightly warehouse run.

One run stages the ten sources, rebuilds the dimensions, loads the three facts
incrementally, extends the two type-2 histories with the loads that arrived
since the last run, and runs the declared test suite. Its state is the
previous run's manifest (table name to stored location). Staged tables and
dimensions are written to a fresh location; of the facts and histories a run
replaces only what changes: parts with changed orders or charges, dates within the
lookback, and open versions.

No table but the tests of dimensions and facts needs another one of the run, so
several are built at once: one's last tasks and its planning leave no cores idle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefold.jobs.history import extend_history, write_history
from storefold.jobs.loads import (
    VisibleSources,
    lookback_days,
    run_fct_inventory,
    run_fct_orders,
    run_fct_payments,
    run_staged_inventory,
    run_staged_table,
)
from storefold.plans import audit, history, marts, metrics, staging
from storefold.plans.suite import MART_CHECKS, MART_TABLES, run_checks
from storefold.session import new_location
from storefold.sources.raw import EVOLVING, added_columns
from storefold.sources.schemas import RAW_SCHEMAS
from storefold.sources.sinks import publish_view, write_table

VIEWS = {
    "stg_orders": ("shop_orders", staging.stage_orders),
    "stg_order_items": ("shop_order_lines", staging.stage_order_items),
    "stg_shop_customers": ("shop_customers", staging.stage_shop_customers),
    "stg_shop_products": ("shop_products", staging.stage_shop_products),
    "stg_payment_customers": ("pay_customers", staging.stage_payment_customers),
    "stg_erp_products": ("erp_products", staging.stage_erp_products),
    "stg_suppliers": ("erp_suppliers", staging.stage_suppliers),
}

#: The tables that a run stores.
TABLES = ("stg_payments", "stg_invoices", "stg_inventory", *MART_TABLES, "scd_customers", "scd_products", "quality_report", "mart_quality_report")
#: How many of them are built at a time.
AT_ONCE = 4


def nightly_run(spark: SparkSession, source_dir: str, run_at: str, previous: dict[str, str] | None = None,
                start_date: str = "2024-01-01", see_all: bool = False) -> dict[str, str]:
    """Run the warehouse once at ``run_at``; return the manifest of stored tables.

    The run sees the rows loaded before ``run_at`` (all rows with
    ``see_all``). ``previous`` is the manifest of the last run, or None for a
    first, full build.
    """
    prev = previous or {}
    out: dict[str, str] = {}
    for table in EVOLVING:
        out[f"_added_{table}"], out[f"_files_{table}"] = added_columns(
            spark, source_dir, table, prev.get(f"_added_{table}") or "", prev.get(f"_files_{table}"))
    s = VisibleSources(spark, source_dir, None if see_all else run_at, {table: out[f"_added_{table}"] for table in EVOLVING})

    days = lookback_days(run_at, prev.get("_loaded_through"))

    def stored(name: str) -> DataFrame | None:
        return spark.read.parquet(prev[name]) if name in prev else None

    for view, (table, fn) in VIEWS.items():
        publish_view(fn(s[table]), view)

    since = prev.get("_loaded_through")
    at = {name: new_location(spark, name) for name in TABLES}
    # those that take longest come first, so that none of them is left over at the end
    builds = {
        "fct_orders": lambda: run_fct_orders(s, prev.get("fct_orders"), run_at, at["fct_orders"]),
        "dim_customers": lambda: write_table(
            marts.dim_customers(s.shop_customers, s.pay_customers, metrics.current_order_facts(s.shop_orders), s.payments, run_at), at["dim_customers"]),
        "fct_payments": lambda: run_fct_payments(s, prev.get("fct_payments"), at["fct_payments"]),
        "fct_inventory_snapshots": lambda: run_fct_inventory(
            s, prev.get("fct_inventory_snapshots"), run_at, at["fct_inventory_snapshots"], days),
        "dim_products": lambda: write_table(marts.dim_products(s.erp_products, s.shop_products, run_at), at["dim_products"]),
        "dim_date": lambda: write_table(marts.dim_date(spark, start_date, run_at), at["dim_date"]),
        "quality_report": lambda: write_table(audit.quality_report({t: s[t] for t in RAW_SCHEMAS}, run_at), at["quality_report"]),
        "scd_customers": lambda: _snapshot(prev.get("scd_customers"), s.shop_customers, "_fivetran_synced", since, run_at,
                                           history.scd2_customers, history.apply_customer_loads, at["scd_customers"]),
        "scd_products": lambda: _snapshot(prev.get("scd_products"), s.erp_products, "_batch_loaded_at", since, run_at,
                                          history.scd2_products, history.apply_product_loads, at["scd_products"]),
        "stg_inventory": lambda: run_staged_inventory(s.stock_snapshots, prev.get("stg_inventory"), run_at, at["stg_inventory"], days),
        "stg_payments": lambda: run_staged_table(s.payments, staging.stage_payments, stored("stg_payments"), "payment_id", at["stg_payments"]),
        "stg_invoices": lambda: run_staged_table(s.invoices, staging.stage_invoices, stored("stg_invoices"), "invoice_id", at["stg_invoices"]),
    }

    def test_marts(paths: dict[str, str]) -> str:
        built = {name: spark.read.parquet(path) for name, path in paths.items()}
        return write_table(run_checks(built, MART_CHECKS, run_at), at["mart_quality_report"])

    out |= _build(spark, builds, MART_TABLES, "mart_quality_report", test_marts)
    out["_loaded_through"] = run_at
    return out


def _build(spark: SparkSession, builds: dict[str, Callable[[], str]], first: Sequence[str], last: str, then: Callable[[dict[str, str]], str]) -> dict[str, str]:
    """Run ``builds``, AT_ONCE at a time in their order, and ``then`` as ``last`` once those named ``first`` are stored; where each table is.

    After a failure no further build starts.
    """
    with ThreadPoolExecutor(AT_ONCE) as pool:
        running = {name: pool.submit(inheritable_thread_target(spark)(build)) for name, build in builds.items()}
        try:
            tested = then({name: running[name].result() for name in first})
            return {name: build.result() for name, build in running.items()} | {last: tested}
        except BaseException:
            pool.shutdown(wait=False, cancel_futures=True)
            raise


def _snapshot(table_path: str | None, log: DataFrame, load_col: str, since: str | None, run_at: str, replay, apply, out_path: str) -> str:
    """Build a history from the whole log, or extend the stored one with the loads since the last run.

    The last run saw every row loaded before its run time ``since``; the
    batch is what was loaded from then on.
    """
    if table_path is None or since is None:
        return write_history(replay(log), out_path, run_at)
    batch = log.where(F.col(load_col) >= F.lit(since).cast("timestamp_ntz"))
    return extend_history(table_path, lambda open_versions: apply(open_versions, batch), run_at, log.sparkSession)


MANIFEST = "name string, location string"


def run_next_night(spark: SparkSession, source_dir: str, run_at: str, state_dir: str) -> DataFrame:
    """The next run of the warehouse whose runs are recorded in ``state_dir``; its stored tables.

    The manifest of each run is stored there under its run time, so tomorrow's
    process goes on where today's stopped. The first run is a full build.
    """
    previous = last_manifest(spark, state_dir)
    manifest = nightly_run(spark, source_dir, run_at, previous)
    rows = spark.createDataFrame(list(manifest.items()), MANIFEST).withColumn("run_at", F.lit(run_at))
    rows.coalesce(1).write.mode("append").parquet(state_dir)
    return manifest_summary(spark, manifest)


def last_manifest(spark: SparkSession, state_dir: str) -> dict[str, str] | None:
    """The manifest of the newest run recorded in ``state_dir``, or None before the first."""
    try:
        runs = spark.read.schema(f"{MANIFEST}, run_at string").parquet(state_dir)
    except AnalysisException:
        return None
    newest = runs.agg(F.max("run_at")).first()[0]
    return {r.name: r.location for r in runs.where(F.col("run_at") == newest).collect()} or None


def manifest_summary(spark: SparkSession, manifest: dict[str, str]) -> DataFrame:
    """One row per stored table of a run: name, location and row count (counted from storage)."""
    parts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("table_name"), F.lit(path).alias("location"), "rows")
             for name, path in sorted(manifest.items()) if not name.startswith("_")]
    return reduce(lambda a, b: a.unionByName(b), parts)


def daily_warehouse_run(spark: SparkSession, source_dir: str, first_run_at: str = "2025-06-01 00:00:00",
                        second_run_at: str = "2025-07-01 00:00:00") -> DataFrame:
    """Two consecutive nightly runs (the second sees every row); the second run's stored tables."""
    first = nightly_run(spark, source_dir, first_run_at)
    second = nightly_run(spark, source_dir, second_run_at, previous=first, see_all=True)
    return manifest_summary(spark, second)
