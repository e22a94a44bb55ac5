"""Builders of small raw tables for tests: full raw schemas, named columns filled in, the rest NULL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storefold.sources.schemas import RAW_SCHEMAS


def raw_rows(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    schema = RAW_SCHEMAS[table]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)
