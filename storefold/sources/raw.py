"""Readers of the raw landing tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storefold.sources.schemas import RAW_SCHEMAS

#: Tables whose staged copies take on columns that the source adds.
EVOLVING = ("payments", "invoices")


def read_source(spark: SparkSession, location: str, schema: T.StructType | str) -> DataFrame:
    """Read one Parquet table in place with an explicit schema."""
    return spark.read.schema(schema).parquet(location)


def table_location(source_dir: str, table: str) -> str:
    """Where a raw table lives inside a landing folder."""
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, source_dir: str, table: str, added: str = "") -> DataFrame:
    """Read raw table ``table`` of the landing folder ``source_dir`` with its declared schema and the columns ``added`` to it (as DDL)."""
    schema = RAW_SCHEMAS[table]
    if added:
        schema = T.StructType([*schema.fields, *T.StructType.fromDDL(added).fields])
    return read_source(spark, table_location(source_dir, table), schema)


def added_columns(spark: SparkSession, source_dir: str, table: str, known: str = "", since: str | None = None) -> tuple[str, str | None]:
    """The columns (as DDL) that the source has added to a table's declared ones, and the time up to which its files were looked at.

    A load passes what the last one returned: ``known`` columns stay, and only files changed after ``since``
    are opened for others. Without it, all files are.
    """
    location = table_location(source_dir, table)
    # times of files come from the listing; no file is opened for them
    newest = spark.read.format("binaryFile").load(location).agg(
        F.date_format(F.max("modificationTime") - F.expr("interval 1 second"), "yyyy-MM-dd'T'HH:mm:ss")).first()[0]
    if newest is None:
        return known, since
    files = spark.read.option("mergeSchema", True)
    found = (files.option("modifiedAfter", min(since, newest)) if since else files).parquet(location).schema
    old = T.StructType.fromDDL(known).fields if known else []
    names = {field.name for field in [*RAW_SCHEMAS[table].fields, *old]}
    new = [field for field in found.fields if field.name not in names]
    return ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in [*old, *new]), newest


def visible_at(df: DataFrame, load_col: str, run_at: Column | str) -> DataFrame:
    """The rows a run at ``run_at`` could see: those loaded strictly before it.

    Replaying a landing log this way reproduces what an earlier daily run read,
    which is how backfills and restated runs are recomputed.
    """
    at = F.lit(run_at).cast("timestamp_ntz") if isinstance(run_at, str) else run_at
    return df.where(F.col(load_col) < at)


class Sources:
    """Lazy access to the raw tables of one landing folder, with the columns ``added`` to some, each read once per job."""

    def __init__(self, spark: SparkSession, source_dir: str, added: dict[str, str] | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.added = added or {}
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._cache:
            self._cache[table] = read_raw(self.spark, self.source_dir, table, self.added.get(table, ""))
        return self._cache[table]

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_") or table not in RAW_SCHEMAS:
            raise AttributeError(table)
        return self[table]
