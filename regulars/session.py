"""Spark session and shared-folder helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app: str = "regulars", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Session with the settings the analyses assume.

    UTC session time zone, adaptive query execution with partition coalescing
    and skew-join splitting, Arrow for the few pandas steps, the RocksDB state
    store (streaming state kept off the JVM heap), and no web UI.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set and Spark runs in local mode, a fresh temporary folder
    is created and registered, which is what tests and laptop runs want; on a
    cluster an unset folder is an error, because a machine-local folder would
    not survive the loss of an executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path:
        return path.rstrip("/")
    registered = spark.sparkContext.getCheckpointDir()
    if registered:
        # The context adds a per-application subfolder; its parent is the configured folder.
        return os.path.dirname(registered.rstrip("/"))
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    path = tempfile.mkdtemp(prefix="regulars-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def job_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of ``job`` under the shared folder.

    Without ``run_id`` every call gets a new folder, so a run never reads what
    an earlier run left behind; pass a stable ``run_id`` to resume a job.
    """
    return os.path.join(shared_dir(spark), job, run_id or uuid.uuid4().hex)


def pickle_by_value(module_name: str) -> None:
    """Ship the functions of ``module_name`` to Python workers by value.

    The pandas functions of the streaming and modelling steps run in Python
    workers, which may not have this package installed (a laptop session, or
    a cluster without it on the executors). Pickling the defining module's
    functions by value makes them self-contained.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
