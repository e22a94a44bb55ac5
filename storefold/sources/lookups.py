"""The two status references: what a shop order's status and its payment status mean.

They are CSV files with a header. Those in ``reference/`` come with the package;
jobs take the path of a folder with other ones. Both are a handful of rows with
a fixed size, so joining them by broadcast is always safe whatever the size of
the table they label.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ORDER_STATUS_SCHEMA = T.StructType([
    T.StructField("order_status", T.StringType(), False),
    T.StructField("order_status_label", T.StringType(), True),
    T.StructField("is_terminal", T.BooleanType(), True),
    T.StructField("is_revenue", T.BooleanType(), True),
])

PAYMENT_STATUS_SCHEMA = T.StructType([
    T.StructField("payment_status", T.StringType(), False),
    T.StructField("payment_status_label", T.StringType(), True),
    T.StructField("is_successful", T.BooleanType(), True),
    T.StructField("is_terminal", T.BooleanType(), True),
])


def read_lookup(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Load a reference CSV with a header row and an explicit schema."""
    return spark.read.csv(path, header=True, schema=schema, enforceSchema=True)


def _reference(spark: SparkSession, name: str, schema: T.StructType, folder: str | None) -> DataFrame:
    if folder:
        return read_lookup(spark, f"{folder.rstrip('/')}/{name}.csv", schema)
    # the package's own file may not exist where the executors run, so its lines travel with the plan
    lines = resources.files(__package__).joinpath(f"reference/{name}.csv").read_text().splitlines()[1:]
    ddl = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in schema)
    return spark.createDataFrame([(line,) for line in lines], "line string").select(F.from_csv("line", ddl).alias("row")).select("row.*")


def order_status_reference(spark: SparkSession, folder: str | None = None) -> DataFrame:
    """The order-status reference: ``order_status.csv`` of ``folder``, or the package's."""
    return _reference(spark, "order_status", ORDER_STATUS_SCHEMA, folder)


def payment_status_reference(spark: SparkSession, folder: str | None = None) -> DataFrame:
    """The payment-status reference: ``payment_status.csv`` of ``folder``, or the package's."""
    return _reference(spark, "payment_status", PAYMENT_STATUS_SCHEMA, folder)
