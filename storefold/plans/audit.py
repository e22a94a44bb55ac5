"""The declared test suite over the raw sources, plus landing-log audits.

The suite mirrors the tests a warehouse declares next to its sources: keys
are unique and present, statuses come from a known list, foreign keys have a
parent, amounts lie in range, and the newest rows are recent. Each check has
its own model returning its findings; ``quality_report`` runs them all and
reports one line per test.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefold.functions.dates import ts_literal, wall_micros
from storefold.operators import quality
from storefold.plans.suite import Check, run_checks
from storefold.sources.schemas import ERP_TABLES, LOAD_STAMP, NATURAL_KEY, RAW_SCHEMAS

# Columns declared unique, per raw table.
UNIQUE_COLUMNS = [
    ("shop_customers", "id"), ("shop_orders", "id"), ("shop_order_lines", "id"), ("shop_products", "id"),
    ("pay_customers", "id"), ("payments", "id"), ("invoices", "id"),
    ("erp_products", "product_code"), ("erp_products", "product_id"), ("erp_suppliers", "supplier_id"),
]

# Columns declared not NULL, per raw table.
NOT_NULL_COLUMNS = [
    ("pay_customers", "id"), ("payments", "id"), ("payments", "customer_id"), ("invoices", "id"),
    ("invoices", "customer_id"), ("shop_orders", "id"), ("shop_customers", "id"), ("shop_customers", "email"),
    ("shop_products", "id"), ("shop_order_lines", "id"), ("shop_order_lines", "order_id"),
    ("erp_products", "product_code"), ("erp_products", "product_id"), ("stock_snapshots", "warehouse_id"),
    ("stock_snapshots", "product_code"), ("stock_snapshots", "snapshot_date"), ("erp_suppliers", "supplier_id"),
]

# Status columns and the values they accept (exact, case and blanks count).
ACCEPTED_VALUES = [
    ("shop_orders", "status", ("open", "closed", "cancelled", "archived")),
    ("shop_products", "status", ("active", "archived", "draft")),
    ("payments", "status", ("succeeded", "pending", "failed", "canceled", "refunded")),
    ("invoices", "status", ("draft", "open", "paid", "uncollectible", "void")),
]

# Foreign keys: (child table, child column, parent table, parent column).
RELATIONSHIPS = [
    ("payments", "customer_id", "pay_customers", "id"),
    ("invoices", "customer_id", "pay_customers", "id"),
    ("shop_order_lines", "order_id", "shop_orders", "id"),
]

# Range conditions per raw table, as SQL over the raw columns.
EXPRESSIONS = [
    ("shop_orders", "total_price >= 0"),
    ("shop_order_lines", "quantity > 0"),
    ("shop_order_lines", "price >= 0"),
    ("payments", "amount >= 0"),
    ("payments", "amount_refunded >= 0"),
    ("invoices", "amount_due >= 0"),
    ("erp_products", "unit_cost > 0"),
    ("erp_products", "unit_price > 0"),
    ("stock_snapshots", "quantity_on_hand >= 0"),
    ("stock_snapshots", "quantity_on_hand - quantity_reserved >= 0"),
]

# Recency checks: the newest row must be at most one day older than the run.
RECENCY = [("shop_orders", "created_at"), ("payments", "created")]

# Freshness limits in hours, (warn above, error above): shop and payment loads
# land continuously, the ERP delivers nightly batches.
FRESHNESS_LIMITS = {"streamed": (12, 24), "batch": (26, 48)}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _at(as_of: str | datetime | Column) -> Column:
    return as_of if isinstance(as_of, Column) else ts_literal(as_of)


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Every non-NULL declared-unique value seen more than once: table, column, value text, occurrences."""
    return _union([
        quality.unique(tables[t], c).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
            F.col(c).cast("string").alias("value"), F.col("occurrences").cast("long").alias("occurrences"))
        for t, c in UNIQUE_COLUMNS])


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL count of every declared column, zero counts included, one scan per table."""
    per_table: dict[str, list[str]] = {}
    for t, c in NOT_NULL_COLUMNS:
        per_table.setdefault(t, []).append(c)
    return _union([
        quality.count_nulls(tables[t], cols).select(
            F.lit(t).alias("table_name"), "column_name", F.col("null_rows").cast("long").alias("null_rows"),
            (F.col("null_rows") == 0).alias("passed"))
        for t, cols in per_table.items()])


def check_accepted_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Each value outside its accepted list, with its number of rows."""
    return _union([
        quality.accepted_values(tables[t], c, values).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).alias("value"),
            F.col("rows").cast("long").alias("rows"))
        for t, c, values in ACCEPTED_VALUES])


def check_relationships(tables: dict[str, DataFrame]) -> DataFrame:
    """Child key values with no parent row, with the number of child rows carrying each."""
    return _union([
        quality.relationships(tables[ct], cc, tables[pt], pc).select(
            F.lit(ct).alias("child_table"), F.lit(cc).alias("child_column"),
            F.col(cc).cast("long").alias("value"), F.col("rows").cast("long").alias("rows"))
        for ct, cc, pt, pc in RELATIONSHIPS])


def check_expression(tables: dict[str, DataFrame]) -> DataFrame:
    """Failing-row count of every range condition, zero counts included, one scan per table."""
    per_table: dict[str, list[str]] = {}
    for t, cond in EXPRESSIONS:
        per_table.setdefault(t, []).append(cond)
    return _union([
        quality.count_false(tables[t], conds).select(
            F.lit(t).alias("table_name"), "condition", F.col("failing_rows").cast("long").alias("failing_rows"),
            (F.col("failing_rows") == 0).alias("passed"))
        for t, conds in per_table.items()])


def check_recency(tables: dict[str, DataFrame], as_of: str | datetime | Column) -> DataFrame:
    """Newest order and charge times and whether each is within a day of ``as_of``."""
    at = _at(as_of)
    return _union([
        quality.recency(tables[t], c, at).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "newest", "passed")
        for t, c in RECENCY])


def source_freshness(tables: dict[str, DataFrame], as_of: str | datetime | Column) -> DataFrame:
    """Age of every source's latest load graded against its system's limits."""
    at = _at(as_of)
    rows = []
    for t in RAW_SCHEMAS:
        warn, error = FRESHNESS_LIMITS["batch" if t in ERP_TABLES else "streamed"]
        rows.append(quality.freshness(tables[t], LOAD_STAMP[t], at, warn, error)
                    .select(F.lit(t).alias("table_name"), "max_loaded_at", "age_seconds", "status"))
    return _union(rows)


SOURCE_CHECKS = [
    *[Check("unique", t, c) for t, c in UNIQUE_COLUMNS],
    *[Check("not_null", t, c) for t, c in NOT_NULL_COLUMNS],
    *[Check("accepted_values", t, c, values) for t, c, values in ACCEPTED_VALUES],
    *[Check("relationships", ct, cc, parent=(pt, pc)) for ct, cc, pt, pc in RELATIONSHIPS],
    *[Check("expression", t, condition) for t, condition in EXPRESSIONS],
    *[Check("recency", t, c) for t, c in RECENCY],
]


def quality_report(tables: dict[str, DataFrame], as_of: str | datetime | Column) -> DataFrame:
    """One line per declared test of the raw sources: type, table, target, failure count and pass or fail."""
    return run_checks(tables, SOURCE_CHECKS, as_of)


def violations(tables: dict[str, DataFrame], as_of: str | datetime | Column) -> dict[tuple[str, str, str], DataFrame]:
    """Violating rows of every declared test, keyed like the report: (test_type, table_name, target)."""
    at = _at(as_of)
    out: dict[tuple[str, str, str], DataFrame] = {}
    for t, c in UNIQUE_COLUMNS:
        dup = quality.unique(tables[t], c).select(c)
        out[("unique", t, c)] = tables[t].join(dup, c, "left_semi")
    for t, c in NOT_NULL_COLUMNS:
        out[("not_null", t, c)] = quality.not_null(tables[t], c)
    for t, c, values in ACCEPTED_VALUES:
        out[("accepted_values", t, c)] = tables[t].where(F.col(c).isNotNull() & ~F.col(c).isin(list(values)))
    for ct, cc, pt, pc in RELATIONSHIPS:
        parents = tables[pt].select(F.col(pc).alias("__parent")).distinct()
        out[("relationships", ct, f"{cc} -> {pt}.{pc}")] = (
            tables[ct].where(F.col(cc).isNotNull()).join(parents, F.col(cc) == F.col("__parent"), "left_anti"))
    for t, cond in EXPRESSIONS:
        out[("expression", t, cond)] = quality.expression_is_true(tables[t], cond)
    for t, c in RECENCY:
        out[("recency", t, c)] = quality.recency(tables[t], c, at).where(~F.col("passed"))
    return out


# ---------------------------------------------------------------- landing audits

def duplicate_deliveries(tables: dict[str, DataFrame]) -> DataFrame:
    """Per source: rows, distinct rows, exact copies, distinct keys and keys with several versions.

    Rows are grouped by every column (NULL equal to NULL), then the distinct
    rows by key; both levels aggregate partially before their shuffle, so a
    hot key or a burst of copies never lands whole on one task.
    """
    parts = []
    for t, df in tables.items():
        keys = list(NATURAL_KEY[t])
        distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
        per_key = distinct_rows.groupBy(*keys).agg(F.sum("__copies").alias("__rows"),
                                                   F.count(F.lit(1)).alias("__versions"))
        key_present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
        parts.append(per_key.agg(
            F.coalesce(F.sum("__rows"), F.lit(0)).cast("long").alias("total_rows"),
            F.coalesce(F.sum("__versions"), F.lit(0)).cast("long").alias("distinct_rows"),
            F.count_if(key_present).alias("keys"),
            F.count_if(key_present & (F.col("__versions") >= 2)).alias("versioned_keys"),
        ).select(F.lit(t).alias("table_name"), "total_rows", "distinct_rows",
                 (F.col("total_rows") - F.col("distinct_rows")).alias("copy_rows"), "keys", "versioned_keys"))
    return _union(parts)


# Change time of the record each row carries, per audited source. A stock
# count describes the end of its day, so it is dated midnight after it.
EVENT_TIME = {
    "shop_customers": "updated_at",
    "shop_orders": "updated_at",
    "erp_products": "updated_date",
    "stock_snapshots": "snapshot_date",
}


def _event_time(table: str) -> Column:
    if table == "stock_snapshots":
        return F.date_add(F.col("snapshot_date"), 1).cast("timestamp_ntz")
    return F.col(EVENT_TIME[table])


def late_arrivals(tables: dict[str, DataFrame], late_hours: int = 48) -> DataFrame:
    """Per source and load day: rows, rows loaded more than ``late_hours`` after their change,
    and the largest delay in whole hours."""
    parts = []
    for t in EVENT_TIME:
        df = tables[t]
        stamp = F.col(LOAD_STAMP[t])
        delay_us = wall_micros(stamp) - wall_micros(_event_time(t))
        parts.append(df.select(F.to_date(stamp).alias("load_date"), delay_us.alias("__delay"))
                     .where(F.col("load_date").isNotNull())
                     .groupBy("load_date")
                     .agg(F.count(F.lit(1)).alias("rows"),
                          F.count_if(F.col("__delay") > late_hours * 3_600_000_000).alias("late_rows"),
                          F.floor(F.max("__delay") / F.lit(3_600_000_000)).cast("long").alias("max_delay_hours"))
                     .select(F.lit(t).alias("table_name"), "load_date", "rows", "late_rows", "max_delay_hours"))
    return _union(parts)
