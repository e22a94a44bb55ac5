"""A suite of data tests that the caller declares, over any tables, with one report line per test.

Tests that look at single rows, and recency, share one aggregate per table. The
others (unique, accepted values, relationships) aggregate by value first, so
a hot value is one partial count per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefold.functions.dates import ts_literal
from storefold.functions.labels import LIFECYCLES, STOCK_STATUSES, TIERS
from storefold.operators import quality


class Check(NamedTuple):
    """One declared test of ``table``: ``target`` is a column, or the condition of an expression test."""

    kind: str
    table: str
    target: str
    values: tuple[str, ...] = ()
    parent: tuple[str, str] | None = None

    @property
    def label(self) -> str:
        return f"{self.target} -> {self.parent[0]}.{self.parent[1]}" if self.parent else self.target


def checks(kind: str, declared: dict[str, str]) -> list[Check]:
    """Tests of one kind on columns named as ``{table: "column column"}``."""
    return [Check(kind, table, column) for table, columns in declared.items() for column in columns.split()]


def run_checks(tables: dict[str, DataFrame], declared: Sequence[Check], as_of: str | datetime | Column) -> DataFrame:
    """Run the declared tests: test_type, table_name, target, failures and status (pass or fail).

    Failures are repeated values (unique), NULL rows (not_null), distinct values
    outside the list (accepted_values), distinct values without a parent
    (relationships), rows where the condition is false (expression), and 1 if
    the newest value is over a day older than ``as_of`` or there is none (recency).
    """
    at = as_of if isinstance(as_of, Column) else ts_literal(as_of)
    by_row = {
        "not_null": lambda c: F.count_if(F.col(c.target).isNull()),
        "expression": lambda c: F.count_if(~F.expr(c.target)),
        "recency": lambda c: F.when(F.max(c.target) >= at - F.expr("INTERVAL 1 day"), 0).otherwise(1).cast("long"),
    }
    by_value = {
        "unique": lambda c: quality.unique(tables[c.table], c.target),
        "accepted_values": lambda c: quality.accepted_values(tables[c.table], c.target, c.values),
        "relationships": lambda c: quality.relationships(tables[c.table], c.target, tables[c.parent[0]], c.parent[1]),
    }
    line = lambda c, failures: F.struct(F.lit(c.kind).alias("test_type"), F.lit(c.table).alias("table_name"),
                                        F.lit(c.label).alias("target"), failures.alias("failures"))
    parts = [by_value[c.kind](c).agg(F.count(F.lit(1)).alias("n")).select(line(c, F.col("n")).alias("line"))
             for c in declared if c.kind in by_value]
    for table in dict.fromkeys(c.table for c in declared if c.kind in by_row):
        own = [c for c in declared if c.table == table and c.kind in by_row]
        counts = tables[table].agg(*[by_row[c.kind](c).alias(f"n{i}") for i, c in enumerate(own)])
        parts.append(counts.select(F.explode(F.array(*[line(c, F.col(f"n{i}")) for i, c in enumerate(own)])).alias("line")))
    report = reduce(DataFrame.unionByName, parts).select("line.*")
    return report.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


_KEYS = {"dim_customers": "customer_key customer_id", "dim_products": "product_key product_code", "dim_date": "date_day",
         "fct_orders": "order_id", "fct_payments": "payment_id"}

# The tests of the star schema: keys, links between facts and dimensions, labels, ranges and recency.
MART_CHECKS = [
    *checks("unique", _KEYS),
    *checks("not_null", _KEYS),
    *checks("not_null", {"fct_orders": "customer_key order_date_key", "fct_payments": "customer_key payment_date_key", "dim_customers": "email",
                         "fct_inventory_snapshots": "product_key product_code warehouse_id snapshot_date"}),
    *[Check("relationships", fact, column, parent=parent) for fact, column, parent in [
        ("fct_orders", "customer_key", ("dim_customers", "customer_key")),
        ("fct_payments", "customer_key", ("dim_customers", "customer_key")),
        ("fct_orders", "order_date_key", ("dim_date", "date_day")),
        ("fct_payments", "payment_date_key", ("dim_date", "date_day")),
        ("fct_inventory_snapshots", "product_key", ("dim_products", "product_key"))]],
    Check("accepted_values", "fct_orders", "order_status", ("open", "closed", "cancelled", "archived")),
    Check("accepted_values", "fct_payments", "payment_status", ("succeeded", "pending", "failed", "canceled", "refunded")),
    Check("accepted_values", "dim_customers", "customer_tier", TIERS),
    Check("accepted_values", "dim_customers", "customer_lifecycle", LIFECYCLES),
    Check("accepted_values", "fct_inventory_snapshots", "stock_status", STOCK_STATUSES),
    *[Check("expression", table, f"{column} >= 0") for table, columns in {
        "dim_customers": "payments_lifetime_value orders_net_revenue", "dim_products": "gross_margin margin_pct",
        "fct_orders": "total_price total_discount", "fct_payments": "amount net_amount",
        "fct_inventory_snapshots": "quantity_on_hand quantity_available inventory_value"}.items() for column in columns.split()],
    *checks("recency", {"dim_customers": "_loaded_at", "fct_orders": "created_at", "fct_payments": "created_at"}),
]
MART_TABLES = ("dim_customers", "dim_products", "dim_date", "fct_orders", "fct_payments", "fct_inventory_snapshots")
