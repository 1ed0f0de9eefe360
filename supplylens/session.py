"""Spark session settings and shared-storage helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. AQE re-plans joins and coalesces partitions at run
# time; skew handling splits the partitions of hot keys (one dealer places about a
# fifth of all orders); timestamps carry no zone, so the session zone is pinned.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Checkpoints written by ordered numbering are removed once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


# Settings for a large cluster (hundreds of executors, tens of TB per run). Shuffles
# start wide and adaptive execution coalesces them to ~256 MB partitions, so the
# same jobs fit both small and very large inputs; scans read 512 MB splits; a
# partition five times the median and above 512 MB counts as skewed and is split
# (one dealer holds about a fifth of all orders). Spark's own broadcast threshold is
# kept modest because the jobs broadcast reference tables explicitly after checking
# their size. Streaming state lives in RocksDB so de-duplication state can exceed
# executor memory.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64m",
    "spark.sql.files.maxPartitionBytes": "512m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "supplylens",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Jobs that must survive executor loss write intermediate tables, streaming
    checkpoints and staged copies below this folder. Only a session in local mode,
    where executors run on this machine, gets a fresh temporary folder if it has none.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.split("[")[0] == "local":
        path = tempfile.mkdtemp(prefix="supplylens-")
        spark.conf.set("spark.checkpoint.dir", path)
        spark.sparkContext.setCheckpointDir(path)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the shared checkpoint folder for one run."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
