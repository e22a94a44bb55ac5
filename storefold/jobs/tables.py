"""Writing a job's result as a table in the shared workspace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storefold.session import new_location
from storefold.sources.sinks import write_table


def written(spark: SparkSession, df: DataFrame, name: str, partition_by: str | None = None,
            target: str | None = None) -> DataFrame:
    """Write ``df`` as table ``name`` and return it as read back.

    ``target`` names the table's location, replaced as a whole; without it
    the table goes to a fresh location in the shared workspace. ``df`` must
    not read ``target`` (full builds read only the sources). Reading the
    stored table back cuts the lineage: consumers start from the files, not
    from a recomputation of the plan.
    """
    path = write_table(df, target or new_location(spark, name), partition_by)
    return spark.read.parquet(path).select(*df.columns)


def read_back(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """A stored table with its columns in model order."""
    return spark.read.parquet(path).select(*columns)
