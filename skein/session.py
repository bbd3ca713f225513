"""Session settings and the shared work folder.

Jobs that write intermediate or published files put them under a folder that
every executor can reach. On a cluster that is the folder named by
``spark.checkpoint.dir``; the same folder backs ``DataFrame.checkpoint()``.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: UTC timestamps, adaptive execution with
# skew splitting, Arrow for the few Python steps, RocksDB for stream state.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (the request-id dedup) lives in RocksDB on local disk
    # instead of executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "skein",
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session for development and tests."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    builder = (builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", "8g"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir is not None and checkpoint_root(spark) is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder configured for checkpoints, or None when unset."""
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    return spark.conf.get("spark.checkpoint.dir", None) or None


def ensure_checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; set one only for a single-machine
    (``local``) session that has none. A cluster session must name its own."""
    root = checkpoint_root(spark)
    if root:
        return root
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that write files need a folder "
            "shared by all executors (set it on the session or cluster)")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="skein-checkpoints-"))
    return checkpoint_root(spark)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``skein`` importable in Python workers (for ``mapInPandas`` steps)
    of a local session by adding a zip of the package once. On a cluster the
    package is shipped with the job (``spark-submit --py-files``), so nothing
    is staged on the driver's disk."""
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED or not (sc.master or "").startswith("local"):
        return
    import shutil

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    stage = tempfile.mkdtemp(prefix="skein-pkg-")
    archive = shutil.make_archive(os.path.join(stage, "skein"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir="skein")
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder.

    Each call returns a new path so reruns never read or clobber an earlier
    run's files.
    """
    root = ensure_checkpoint_root(spark)
    return os.path.join(root.rstrip("/"), f"{name}-{uuid.uuid4().hex[:12]}")
