"""Session helpers: a tuned local session and the shared folder for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock timestamps, adaptive execution
# (partition coalescing and skew-join splitting) and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "storefold") -> SparkSession:
    """A local session for development and tests (one JVM, ``cores`` task threads)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
    builder = builder.config("spark.driver.memory", "8g")
    # small local inputs: keep a few partitions per shuffle so writers and joins still run in parallel
    builder = builder.config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64KB")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def workspace_dir(spark: SparkSession) -> str:
    """The shared folder that written tables and stream checkpoints live under.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without
    one gets a fresh folder of its own; a cluster without one is an error,
    because a machine-local folder is invisible to the other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="storefold-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, never-used location for one run's table ``name``."""
    return f"{workspace_dir(spark)}/storefold/{name}-{uuid.uuid4().hex[:16]}"


def cluster_conf(total_cores: int) -> dict[str, str]:
    """Settings for running the jobs on a large cluster, to pass to the session builder.

    Shuffles start wide (a few partitions per core) and adaptive execution
    coalesces them to ~256 MB or splits skewed ones; scans read 256 MB splits;
    stream state lives in RocksDB so per-key state can exceed executor memory.
    """
    return {
        **{k: v for k, v in DEFAULT_CONF.items() if k != "spark.ui.showConsoleProgress"},
        "spark.sql.shuffle.partitions": str(max(total_cores * 3, 200)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256MB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512MB",
        "spark.sql.files.maxPartitionBytes": "256MB",
        "spark.sql.autoBroadcastJoinThreshold": "64MB",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
