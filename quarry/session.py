"""Session helpers: building a session and finding the shared work folder.

Jobs that persist results (tables, feeds, models, stream checkpoints) write
under the folder the cluster names in ``spark.checkpoint.dir``.  That folder is
shared by every executor, so a job that loses an executor can resume from
what was written.  A local session without the setting gets a fresh folder of
its own, which is only meant for tests and single-machine runs.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_WORK_ROOT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "quarry") -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE, no web UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir``; a local session without the setting gets one of its own."""
    root = spark.conf.get(_WORK_ROOT_KEY, None) or spark.sparkContext.getConf().get(_WORK_ROOT_KEY, None)
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {_WORK_ROOT_KEY} to a folder that all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="quarry-work-")
        spark.conf.set(_WORK_ROOT_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd-checkpoints")
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/quarry/{job}/{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, job: str) -> str:
    """A stable folder for ``job`` that survives across runs (state, checkpoints, models)."""
    return f"{shared_dir(spark)}/quarry/{job}/current"
