"""Session helpers: the UTC session the jobs expect, and shared scratch space for their outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "stratus", master: str | None = None, **conf: str) -> SparkSession:
    """A session configured for the jobs: UTC, adaptive execution, no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        # The state of streaming aggregations lives in RocksDB, off the JVM heap.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode (tests, a laptop), a fresh local
    folder is created and registered as the checkpoint directory. On a cluster the setting is
    required, because executors must all see the folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not root:
        try:
            root = spark.conf.get(CHECKPOINT_DIR_KEY)
        except Exception:
            root = None
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach")
        root = tempfile.mkdtemp(prefix="stratus-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"
