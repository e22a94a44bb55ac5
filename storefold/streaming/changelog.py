"""Idempotent micro-batch sinks, their compaction and the tables they maintain.

A streaming job appends the rows each micro-batch changes to a changelog
partitioned by batch id. Writing a batch overwrites only its own partition, so
a batch replayed after a failure rewrites identical rows and nothing is
counted twice.

The table a job maintains is a *reduction* of its log (for example the
latest record per key). Compaction stores that reduction as
a base partitioned by the last batch it covers; readers take the newest base
plus the batches after it, so reading cost follows the recent traffic rather
than the whole history. Compaction never deletes: superseded bases and batch
partitions stay until a retention policy outside the job removes them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storefold.operators.versions import latest_per_key

BATCH_COL = "_batch_id"
THROUGH_COL = "_through_batch"


def changes_path(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}/changes"


def base_path(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}/base"


def append_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch's rows as partition ``_batch_id=batch_id`` of the changelog at ``path``."""
    (batch.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COL)
        .parquet(path))


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def read_log(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """The live log of a maintained table: its newest base (as one batch) and every later batch.

    Before the first batch it is an empty table with the columns of ``schema``.
    """
    changes = _read_or_none(spark, changes_path(table_dir))
    if changes is None:
        return spark.createDataFrame([], schema).withColumn(BATCH_COL, F.lit(0).cast("long"))
    base = _read_or_none(spark, base_path(table_dir))
    if base is None:
        return changes
    through = base.agg(F.max(THROUGH_COL)).first()[0]
    newest = (base.where(F.col(THROUGH_COL) == through).drop(THROUGH_COL)
              .withColumn(BATCH_COL, F.lit(through).cast("long")))
    return newest.unionByName(changes.where(F.col(BATCH_COL) > through))


def compact_log(spark: SparkSession, table_dir: str, schema: T.StructType, reduce: Callable[[DataFrame], DataFrame]) -> int | None:
    """Store ``reduce(log)`` as the base through the newest batch; return that batch id.

    ``reduce`` maps the log to rows with the log's columns other than
    ``_batch_id``. Writing the same base again is idempotent.
    """
    log = read_log(spark, table_dir, schema)
    through = log.agg(F.max(BATCH_COL)).first()[0]
    if through is None:
        return None
    (reduce(log).withColumn(THROUGH_COL, F.lit(through).cast("long"))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(THROUGH_COL).parquet(base_path(table_dir)))
    return through


def latest_records(keys: Sequence[str], columns: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Reduction keeping the latest record of each key, by batch id."""
    def reduce(log: DataFrame) -> DataFrame:
        return latest_per_key(log, list(keys), [BATCH_COL]).select(*columns)
    return reduce


def compact(changes: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The latest record of each key, by batch id."""
    return latest_records(keys, columns)(changes)
