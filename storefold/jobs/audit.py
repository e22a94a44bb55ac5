"""Jobs for the declared data tests, source freshness and landing audits."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefold.jobs import marts
from storefold.plans import audit
from storefold.plans.suite import MART_CHECKS, run_checks
from storefold.session import new_location
from storefold.jobs.tables import written
from storefold.sources.raw import Sources
from storefold.sources.schemas import RAW_SCHEMAS
from storefold.sources.sinks import store_failures as save_rows

TEST_RUN_AT = "2025-07-01 00:00:00"
FRESHNESS_AT = "2025-07-01 06:00:00"


# The calendar that facts are tested against starts before any of their dates.
CALENDAR_START = "2020-01-01"


def raw_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Every raw table of the landing folder, read with its declared schema."""
    s = Sources(spark, source_dir)
    return {t: s[t] for t in RAW_SCHEMAS}


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key values declared unique that occur in more than one raw row, with their counts."""
    return audit.check_unique(raw_tables(spark, source_dir))


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL count of every column declared not NULL, and whether the test passes."""
    return audit.check_not_null(raw_tables(spark, source_dir))


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status values outside their accepted lists, with the rows carrying each."""
    return audit.check_accepted_values(raw_tables(spark, source_dir))


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Foreign-key values with no parent row, with the child rows carrying each."""
    return audit.check_relationships(raw_tables(spark, source_dir))


def check_expression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows failing each declared range condition on amounts and quantities."""
    return audit.check_expression(raw_tables(spark, source_dir))


def check_recency(spark: SparkSession, source_dir: str, as_of: str = TEST_RUN_AT) -> DataFrame:
    """Whether the newest order and charge are at most a day older than the run."""
    return audit.check_recency(raw_tables(spark, source_dir), as_of)


def source_freshness(spark: SparkSession, source_dir: str, as_of: str = FRESHNESS_AT) -> DataFrame:
    """Age of each source's latest load, graded pass, warn or error against its system's limits."""
    return audit.source_freshness(raw_tables(spark, source_dir), as_of)


def quality_report(spark: SparkSession, source_dir: str, as_of: str = TEST_RUN_AT) -> DataFrame:
    """The whole declared suite, one line per test, stored as this run's summary table."""
    return written(spark, audit.quality_report(raw_tables(spark, source_dir), as_of), "quality_report")


def mart_quality_report(spark: SparkSession, source_dir: str, as_of: str = TEST_RUN_AT) -> DataFrame:
    """Build the star schema, run its declared tests on the stored tables, and store the summary."""
    tables = {
        "dim_customers": marts.build_dim_customers(spark, source_dir),
        "dim_products": marts.build_dim_products(spark, source_dir),
        "dim_date": marts.build_dim_date(spark, source_dir, CALENDAR_START),
        "fct_orders": marts.build_fct_orders(spark, source_dir),
        "fct_payments": marts.build_fct_payments(spark, source_dir),
        "fct_inventory_snapshots": marts.build_fct_inventory_snapshots(spark, source_dir),
    }
    return written(spark, run_checks(tables, MART_CHECKS, as_of), "mart_quality_report")


def store_failures(spark: SparkSession, source_dir: str, as_of: str = TEST_RUN_AT) -> DataFrame:
    """Write the violating rows of every failing test to a table of its own; list what was stored.

    The test summary runs first (aggregates only); rows are then written only
    for the tests that failed. Returns one row per stored test: its type,
    table and target as in the report, the stored location and the row count
    read back from storage.
    """
    tables = raw_tables(spark, source_dir)
    failing = [(r.test_type, r.table_name, r.target)
               for r in audit.quality_report(tables, as_of).where(F.col("status") == "fail")
               .select("test_type", "table_name", "target").collect()]
    rows = audit.violations(tables, as_of)
    stored = []
    for test in failing:
        test_type, table_name, target = test
        slug = re.sub(r"[^a-z0-9]+", "_", target.lower()).strip("_")
        label = f"failures/{test_type}__{table_name}__{slug}"
        path = save_rows(rows[test], new_location(spark, label))
        stored.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("failing_rows")).select(
            F.lit(test_type).alias("test_type"), F.lit(table_name).alias("table_name"),
            F.lit(target).alias("target"), F.lit(path).alias("location"), "failing_rows"))
    if not stored:
        return spark.createDataFrame([], "test_type string, table_name string, target string, location string, "
                                         "failing_rows bigint")
    out = stored[0]
    for part in stored[1:]:
        out = out.unionByName(part)
    return out
def duplicate_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source: rows, distinct rows, exact copies, keys and keys delivered in several versions."""
    return audit.duplicate_deliveries(raw_tables(spark, source_dir))


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source and load day: rows loaded more than two days after the change they carry."""
    return audit.late_arrivals(raw_tables(spark, source_dir))
