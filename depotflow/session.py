"""Spark session settings and the shared work folder.

Jobs that cut lineage (``DataFrame.checkpoint``), keep streaming state or stage
intermediate tables write under the folder the cluster names in
``spark.checkpoint.dir``. That folder must be shared storage on a cluster. Only
a local-mode session without the setting gets a fresh folder under the system
temporary directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "depotflow",
                  extra: dict | None = None) -> SparkSession:
    """A session tuned for these jobs: UTC, AQE with skew-join splitting, UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def cluster_settings(input_bytes: int, executor_cores: int, partition_bytes: int = 256 << 20) -> dict:
    """Settings for a large cluster, sized from the bytes the biggest job reads.

    Shuffle partitions start at about one per ``partition_bytes`` of input (at
    least two per core) and AQE coalesces the small ones; skewed join partitions
    are split; file splits stay near the same size; streaming state lives in
    RocksDB so it does not have to fit in executor heaps.
    """
    partitions = max(2 * executor_cores, input_bytes // partition_bytes)
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes // 2),
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.session.timeZone": "UTC",
    }


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; on a cluster it must name a shared folder")
    root = tempfile.mkdtemp(prefix="depotflow-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/") if sc.getCheckpointDir() else root


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder for one run of one job under the shared checkpoint root."""
    root = _checkpoint_root(spark)
    path = f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    _checkpoint_root(spark)


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers on every executor.

    Jobs that run Python on executors (the approval fold, the stock stream's
    state function) refer to functions of this package. The package's sources
    are zipped once per application and added with ``addPyFile``, Spark's way of
    distributing Python code, so workers need no installation of their own.
    """
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="depotflow-pkg-"), "depotflow.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    z.write(path, os.path.relpath(path, parent))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
