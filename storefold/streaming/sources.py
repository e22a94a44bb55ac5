"""Streaming reads of landing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storefold.sources.schemas import RAW_SCHEMAS

# Spark passes over files this much older than the newest; a hundred years is longer than any backfill.
MAX_FILE_AGE = "36500d"


def landing_stream(spark: SparkSession, landing_dir: str, table: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files a loader lands in ``landing_dir`` for raw table ``table``.

    Files are taken in arrival order (modification time), so micro-batches
    follow load order; ``max_files_per_trigger`` bounds each micro-batch. A file
    counts whatever its age: one restored or backfilled with an old modification
    time is taken in the next run.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[table]).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)
