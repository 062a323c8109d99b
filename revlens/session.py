"""Session helpers: the settings every job relies on, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs assume. UTC matters: stored times are UTC wall clock texts.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (one kept copy per review id, running counts) lives in
    # RocksDB, off the JVM heap, checkpointed with the query.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

BATCH_BYTES = 2 << 20


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName("revlens")
    for key, value in {**RECOMMENDED_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions), **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; dates and stamps are defined in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def ensure_state_store(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB, without which no stateful processor runs."""
    name = "spark.sql.streaming.stateStore.providerClass"
    spark.conf.set(name, RECOMMENDED_CONF[name])


def ensure_small_batches(spark: SparkSession) -> None:
    """Bound what a Python process is handed at once by its bytes, not by ten thousand
    rows alone, which are hundreds of MB where texts are long. A value that is set stays."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, str(BATCH_BYTES))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint
    directory). On a cluster a missing setting is an error: jobs never fall
    back to a machine-local folder there. Only a local-mode session without
    the setting gets a fresh scratch folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir (a shared folder) before running jobs that write")
        root = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext._jsc.sc().getCheckpointDir().get()
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one job run."""
    return os.path.join(checkpoint_root(spark), "revlens", f"{name}-{uuid.uuid4().hex[:12]}")


def shared_dir(spark: SparkSession, name: str) -> str:
    """The folder below the checkpoint root that all runs of a job share."""
    return os.path.join(checkpoint_root(spark), "revlens", name)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a table in a fresh folder below the shared
    checkpoint root and read it back.

    This cuts lineage like a reliable checkpoint (a lost executor never
    forces recomputation of what came before) while computing ``df`` only
    once; ``DataFrame.checkpoint()`` computes an unpersisted input twice.
    """
    path = os.path.join(new_work_dir(df.sparkSession, name), "data")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
