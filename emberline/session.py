"""Session helpers: a tuned SparkSession and the shared work folder."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

# Session settings the jobs are designed around. AQE re-plans joins at run
# time: a side measured below the broadcast threshold is broadcast, anything
# larger stays a sort-merge join, and skewed partitions (one address can hold
# a large share of all calls) are split.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (every distinct call key, per-day code sets) can outgrow
    # executor heaps; RocksDB keeps it off-heap and on local disk, with
    # snapshots in the checkpoint folder.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def create_session(app_name: str = "emberline", master: str | None = None,
                   shuffle_partitions: int | None = None,
                   extra_conf: dict | None = None) -> SparkSession:
    """Build (or reuse) a SparkSession with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Folder for written tables and checkpoints, shared by all executors.

    It is the session's checkpoint folder (``spark.checkpoint.dir``). Only a
    local-mode session without one gets a fresh temporary folder; a cluster
    session without one is a configuration error, because a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="emberline-"))
    return sc.getCheckpointDir()


def table_path(spark: SparkSession, name: str, source: str | None = None) -> str:
    """Location of a job's written table, the same in every session of a deployment.

    Tables lie in the folder set as ``spark.emberline.tables.dir``, else in that
    of ``spark.checkpoint.dir``. A local session with neither keeps them in its
    own temporary folder. Tables that go on growing with one input folder
    (``source``) have a place for each.
    """
    root = (spark.conf.get("spark.emberline.tables.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
            or shared_dir(spark))
    parts = [root, "tables", name, *([hashlib.sha256(source.encode()).hexdigest()[:16]] if source else [])]
    return "/".join(part.rstrip("/") for part in parts)
