"""Session settings and the shared work folder.

Jobs that write intermediate or layer tables put them under the folder the
cluster names in ``spark.checkpoint.dir``; that folder must be visible to every
executor, so no machine-local temporary directory is ever used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every serieslake job relies on: UTC calendar logic, adaptive
# re-planning (skew splits, partition coalescing, runtime broadcast choice).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Tables with a folder per day cost time per file, so small writes stay parallel too.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(
    master: str = "local[*]", app_name: str = "serieslake", *, rocksdb_state: bool = False, **conf
) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects.

    ``rocksdb_state`` keeps streaming state (candle windows, dedup keys) in
    RocksDB off the JVM heap, which is what large clusters want; on a small
    local run the default in-memory store is faster.  The provider is
    recorded in each new checkpoint, so choose it before a stream first runs.
    """
    extra = {"spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE} if rocksdb_state else {}
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **extra, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_recommended_conf(spark: SparkSession) -> None:
    """Apply the runtime settings above to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Falls back to the directory already set on the SparkContext.  When neither
    is configured, the session's warehouse folder (where the catalog keeps its
    managed tables, so it is shared too) gets a ``_checkpoints`` subfolder,
    which becomes the context's checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/serieslake/{label}-{uuid.uuid4().hex[:12]}"
