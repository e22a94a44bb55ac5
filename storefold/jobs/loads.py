"""Incremental runs of the staged tables and facts.

Each ``run_*`` function is one nightly run: given the sources as visible at
the run and the stored table of the previous run (or None), it writes the
new table to ``out_path`` and returns it. A missing previous table means a
full build. Of the stored facts a run replaces only the parts that it changes:
the order and payment facts lie in parts of neighbouring ids, the inventory facts
in dates. A keyed batch is written before it is merged: it is computed once, and
its known size lets Spark broadcast a small one instead of shuffling stored rows.

The ``load_*`` jobs run two consecutive nights over one landing folder: the
first sees only rows loaded before its run time, the second sees everything.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefold.functions.dates import ts_literal
from storefold.jobs import marts as marts_jobs
from storefold.jobs.tables import read_back, written
from storefold.operators.incremental import (
    delete_insert,
    high_water_mark,
    lookback,
    merge_update_columns,
    new_rows,
)
from storefold.operators.versions import latest_per_key
from storefold.plans import drift, marts, metrics, staging
from storefold.session import new_location
from storefold.sources.raw import Sources, added_columns, read_raw, visible_at
from storefold.sources.schemas import LOAD_STAMP
from storefold.sources.sinks import merge_in_parts, overwrite_partitions, replace_partitions_from, write_in_parts, write_table

# Columns a changed order may update in the order fact; all others keep the
# values of the run that first loaded the order.
ORDER_UPDATE_COLUMNS = ["order_status", "fulfillment_status", "payment_status", "total_price", "total_discount",
                        "updated_at", "_loaded_at"]

FIRST_RUN_AT = "2025-06-01 00:00:00"
SECOND_RUN_AT = "2025-07-01 00:00:00"
INVENTORY_FIRST_RUN_AT = "2025-06-27 00:00:00"
LOOKBACK_DAYS = 3
#: Neighbouring order or charge ids in one part of a stored fact: some 100 MB.
IDS_PER_PART = 1 << 20


class VisibleSources:
    """The raw tables of a landing folder as a run at ``run_at`` saw them (None: every row), with the columns ``added`` to some."""

    def __init__(self, spark: SparkSession, source_dir: str, run_at: str | None, added: dict[str, str] | None = None):
        self._all = Sources(spark, source_dir, added)
        self.run_at = run_at

    def __getitem__(self, table: str) -> DataFrame:
        df = self._all[table]
        return df if self.run_at is None else visible_at(df, LOAD_STAMP[table], self.run_at)

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_"):
            raise AttributeError(table)
        return self[table]


# ---------------------------------------------------------------- staged tables

def run_staged_table(raw: DataFrame, stage_fn, stored: DataFrame | None, key: str, out_path: str) -> str:
    """One run of a staged table loaded by load-time cursor with delete-then-insert on ``key``.

    The batch is every staged row loaded strictly after the stored table's
    newest ``_loaded_at``; stored rows whose key is in the batch are removed,
    the batch is added, and columns new to the source are appended.
    """
    staged = stage_fn(raw)
    if stored is None:
        return write_table(staged, out_path)
    batch = written(raw.sparkSession, new_rows(staged, stored, "_loaded_at"), "staged_batch")
    return write_table(delete_insert(stored, batch, key), out_path)


def stage_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full load of the staged charge table."""
    raw = read_raw(spark, source_dir, "payments", added_columns(spark, source_dir, "payments")[0])
    path = run_staged_table(raw, staging.stage_payments, None, "payment_id", new_location(spark, "stg_payments"))
    return spark.read.parquet(path)


def stage_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full load of the staged invoice table."""
    raw = read_raw(spark, source_dir, "invoices", added_columns(spark, source_dir, "invoices")[0])
    path = run_staged_table(raw, staging.stage_invoices, None, "invoice_id", new_location(spark, "stg_invoices"))
    return spark.read.parquet(path)


def lookback_days(run_at: str, previous_run_at: str | None) -> int:
    """Days that a run looks back, so that it starts LOOKBACK_DAYS before the previous run, however long ago that was."""
    gap = date.fromisoformat(run_at[:10]) - date.fromisoformat((previous_run_at or run_at)[:10])
    return LOOKBACK_DAYS + max(0, gap.days)


def run_staged_inventory(raw: DataFrame, table_path: str | None, run_at: str | None, out_path: str | None = None,
                         days: int = LOOKBACK_DAYS) -> str:
    """One run of the staged stock table, partitioned by ``snapshot_date``.

    The first run (``table_path`` None) writes every row to ``out_path``.
    Later runs stage only rows dated within the lookback and replace exactly
    those dates' partitions of ``table_path``; the filter reaches the scan.
    """
    if table_path is None:
        return write_table(staging.stage_inventory(raw), out_path, "snapshot_date")
    batch = staging.stage_inventory(lookback(raw, "snapshot_date", run_at, days))
    return overwrite_partitions(batch, table_path, "snapshot_date")


def stage_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full load of the staged stock table, partitioned by snapshot date."""
    s = Sources(spark, source_dir)
    path = run_staged_inventory(s.stock_snapshots, None, None, new_location(spark, "stg_inventory"))
    return read_back(spark, path, staging.stage_inventory(s.stock_snapshots).columns)


# ---------------------------------------------------------------- order fact

def run_fct_orders(s, table_path: str | None, as_of: str, out_path: str | None = None, width: int = IDS_PER_PART) -> str:
    """One run of the order fact: a full build, or a cursor batch merged with the seven-column rule.

    The first run (``table_path`` None) writes every order to ``out_path``. The batch of a later run holds
    current orders changed after the stored table's newest ``updated_at``. The cursor filter is applied to
    the raw rows before the current version is picked (the newest version of a changed order is necessarily
    above the cursor), and lines are semi-joined to the batch's orders before they are rolled up, so a run
    reads only what changed. It replaces only the parts of the stored table that hold orders of the batch.
    """
    if table_path is None:
        items = metrics.current_order_items(s.shop_orders, s.shop_order_lines)
        return write_in_parts(marts.fct_orders(items, s.shop_customers, s.pay_customers, as_of), out_path, "order_id", width)
    spark = s.shop_orders.sparkSession
    stored = spark.read.parquet(table_path)
    changed = latest_per_key(new_rows(s.shop_orders, stored, "updated_at"), "id", ["updated_at", "_fivetran_synced"])
    lines = s.shop_order_lines.join(changed.select(F.col("id").alias("order_id")), "order_id", "left_semi")
    batch = marts.fct_orders(metrics.orders_with_items(changed, lines), s.shop_customers, s.pay_customers, as_of)
    return merge_in_parts(written(spark, batch, "orders_batch"), table_path, "order_id", width,
                          lambda old, new: merge_update_columns(old, new, ["order_id"], ORDER_UPDATE_COLUMNS))


def stored_fct_orders(spark: SparkSession, source_dir: str, first_run_at: str = FIRST_RUN_AT, second_run_at: str = SECOND_RUN_AT) -> str:
    """Two nightly runs of the order fact, a first build and a merge of changed orders: where the table is."""
    path = run_fct_orders(VisibleSources(spark, source_dir, first_run_at), None, first_run_at, new_location(spark, "fct_orders"))
    return run_fct_orders(VisibleSources(spark, source_dir, None), path, second_run_at)


def load_fct_orders_incremental(spark: SparkSession, source_dir: str, first_run_at: str = FIRST_RUN_AT,
                                second_run_at: str = SECOND_RUN_AT) -> DataFrame:
    """The order fact after two nightly runs."""
    return read_back(spark, stored_fct_orders(spark, source_dir, first_run_at, second_run_at), marts.FCT_ORDERS_COLUMNS)


def order_fact_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders that the incrementally loaded fact lacks or holds otherwise than a full rebuild."""
    rebuilt = marts_jobs.build_fct_orders(spark, source_dir)
    return drift.order_fact_drift(load_fct_orders_incremental(spark, source_dir), rebuilt)


def repair_orders(table_path: str, rebuilt: DataFrame, at: str, width: int = IDS_PER_PART) -> str:
    """Bring a stored order fact in line with ``rebuilt``: only missing and stale orders are written, stamped with the time ``at``."""
    spark = rebuilt.sparkSession
    wrong = drift.differing_rows(read_back(spark, table_path, marts.FCT_ORDERS_COLUMNS), rebuilt, "order_id", ["_loaded_at"])
    batch = wrong.withColumn("_loaded_at", ts_literal(at)).select(*marts.FCT_ORDERS_COLUMNS)
    return merge_in_parts(written(spark, batch, "orders_repaired"), table_path, "order_id", width, lambda old, new: delete_insert(old, new, "order_id"))


def repair_fct_orders(spark: SparkSession, source_dir: str, at: str = "2025-07-02 00:00:00") -> DataFrame:
    """The incrementally loaded order fact after a repair."""
    path = repair_orders(stored_fct_orders(spark, source_dir), marts_jobs.build_fct_orders(spark, source_dir), at)
    return read_back(spark, path, marts.FCT_ORDERS_COLUMNS)


# ---------------------------------------------------------------- payment fact

FCT_PAYMENTS_COLUMNS = [
    "payment_id", "customer_key", "customer_id", "invoice_id", "payment_date_key", "amount", "amount_refunded",
    "net_amount", "payment_status", "invoice_status", "is_successful", "has_refund", "created_at", "_loaded_at",
]


def run_fct_payments(s, table_path: str | None, out_path: str | None = None, width: int = IDS_PER_PART) -> str:
    """One run of the payment fact: a full build at ``out_path``, or a load-time cursor batch replacing charges by id.

    A later run replaces only the parts of the stored table that hold charges of its batch.
    """
    if table_path is None:
        model = marts.current_fct_payments(s.payments, s.invoices, s.shop_customers, s.pay_customers)
        return write_in_parts(model, out_path, "payment_id", width)
    spark = s.payments.sparkSession
    raw_batch = new_rows(s.payments, spark.read.parquet(table_path), "_fivetran_synced", "_loaded_at")
    charges = latest_per_key(raw_batch, "id", ["_fivetran_synced"])
    batch = written(spark, marts.fct_payments(charges, s.invoices, s.shop_customers, s.pay_customers), "payments_batch")
    return merge_in_parts(batch, table_path, "payment_id", width, lambda old, new: delete_insert(old, new, "payment_id"))


def load_fct_payments_incremental(spark: SparkSession, source_dir: str, first_run_at: str = FIRST_RUN_AT) -> DataFrame:
    """Two nightly runs of the payment fact: a first build, then delete-then-insert of reloaded charges."""
    path = run_fct_payments(VisibleSources(spark, source_dir, first_run_at), None, new_location(spark, "fct_payments"))
    return read_back(spark, run_fct_payments(VisibleSources(spark, source_dir, None), path), FCT_PAYMENTS_COLUMNS)


# ---------------------------------------------------------------- inventory fact

FCT_INVENTORY_COLUMNS = [
    "product_key", "product_code", "warehouse_id", "snapshot_date", "quantity_on_hand", "quantity_available",
    "quantity_reserved", "unit_cost", "inventory_value", "reorder_point", "reorder_quantity", "stock_status",
    "_loaded_at",
]


def run_fct_inventory(s, table_path: str | None, as_of: str, out_path: str | None = None,
                      days: int = LOOKBACK_DAYS) -> str:
    """One run of the inventory fact, partitioned by ``snapshot_date``.

    The first run writes the latest count of every position. Later runs keep
    only counts dated within the lookback (the date bound is pushed below the
    ranking, where it prunes the scan and selects the same rows) and replace
    exactly the date partitions present in that batch.
    """
    if table_path is None:
        model = marts.fct_inventory_snapshots(s.stock_snapshots, s.erp_products, s.shop_products, as_of)
        return write_table(model, out_path, "snapshot_date")
    recent = lookback(s.stock_snapshots, "snapshot_date", as_of, days)
    batch = marts.fct_inventory_snapshots(recent, s.erp_products, s.shop_products, as_of)
    return overwrite_partitions(batch, table_path, "snapshot_date")


def load_fct_inventory_incremental(spark: SparkSession, source_dir: str,
                                   first_run_at: str = INVENTORY_FIRST_RUN_AT,
                                   second_run_at: str = SECOND_RUN_AT) -> DataFrame:
    """Two nightly runs of the inventory fact: a first build, then a three-day lookback overwrite."""
    path = run_fct_inventory(VisibleSources(spark, source_dir, first_run_at), None, first_run_at,
                             new_location(spark, "fct_inventory_snapshots"))
    run_fct_inventory(VisibleSources(spark, source_dir, None), path, second_run_at)
    return read_back(spark, path, FCT_INVENTORY_COLUMNS)


def run_fct_inventory_daily(s, table_path: str | None, run_at: str, out_path: str | None = None) -> str:
    """One run of the daily inventory fact: every counted date of every position, partitioned by ``snapshot_date``.

    The first run writes all dates. A later one finds the previous run's time in the stored table and replaces
    all dates from LOOKBACK_DAYS before it on, however long ago that was. Earlier dates stay as they were written.
    """
    if table_path is None:
        return write_table(marts.inventory_positions(s.stock_snapshots, s.erp_products, None, run_at, history=True), out_path, "snapshot_date")
    previous = high_water_mark(s.stock_snapshots.sparkSession.read.parquet(table_path), "_loaded_at")
    start = str(previous.date() - timedelta(days=LOOKBACK_DAYS)) if previous else "0001-01-01"
    recent = s.stock_snapshots.where(F.col("snapshot_date") >= F.lit(start).cast("date"))
    batch = written(recent.sparkSession, marts.inventory_positions(recent, s.erp_products, None, run_at, history=True), "inventory_batch")
    return replace_partitions_from(batch, table_path, "snapshot_date", start)


def load_fct_inventory_daily(spark: SparkSession, source_dir: str, first_run_at: str = FIRST_RUN_AT, second_run_at: str = SECOND_RUN_AT) -> DataFrame:
    """Two runs of the daily inventory fact, a month apart."""
    path = run_fct_inventory_daily(VisibleSources(spark, source_dir, first_run_at), None, first_run_at, new_location(spark, "fct_inventory_daily"))
    run_fct_inventory_daily(VisibleSources(spark, source_dir, None), path, second_run_at)
    return read_back(spark, path, FCT_INVENTORY_COLUMNS)
