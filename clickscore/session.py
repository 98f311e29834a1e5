"""Spark session and shared working folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "clickscore", rocksdb_state: bool = False, **conf: str) -> SparkSession:
    """Create or reuse a session tuned for the scoring jobs.

    Adaptive execution is on so that shuffle partition counts, join strategies
    and skewed partitions are re-planned from runtime statistics. With
    ``rocksdb_state`` streaming state lives in RocksDB (off-heap, spilling to
    local disk, with changelog checkpoints), for many campaigns or cookies;
    choose it before a query's first start, as the checkpoint fixes it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if rocksdb_state:
        settings["spark.sql.streaming.stateStore.providerClass"] = ROCKSDB_PROVIDER
        settings["spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"] = "true"
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a folder every executor can reach. Only a
    local-mode session without the setting gets a fresh temporary folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running jobs")
        root = tempfile.mkdtemp(prefix="clickscore-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the checkpoint root for one run of ``job``."""
    root = checkpoint_root(spark)
    path = os.path.join(root, "clickscore", job, uuid.uuid4().hex)
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and read it back, cutting
    its lineage. Used for intermediates that several branches of a job read,
    so the input is scanned and parsed once; a lost executor re-reads the
    checkpoint instead of recomputing it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df, job: str):
    """Write ``df`` as compressed Parquet to a new folder under the shared
    checkpoint root and read it back: like ``materialize``, in less space."""
    path = os.path.join(new_work_dir(df.sparkSession, job), "rows")
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
