"""Session construction and job scratch folders.

Streaming checkpoints, sink folders and exports are durable state, so they live in the shared
folder the cluster names in ``spark.checkpoint.dir``. Jobs read that setting from the session;
they never fall back to a machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(
    app_name: str = "rivulet",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
    rocksdb_state: bool = False,
) -> SparkSession:
    """Return a session set up for these jobs: UTC clock, AQE on, no UI.

    ``shuffle_partitions`` also fixes the state width of stateful streams, which is frozen by
    their first checkpoint, so choose it for the cluster before the first run.
    ``rocksdb_state`` keeps streaming state in RocksDB with changelog checkpoints: state larger
    than executor memory stays off the JVM heap and each batch uploads only its changes. Use it
    on clusters; for small states the default in-memory store is faster.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if rocksdb_state:
        settings["spark.sql.streaming.stateStore.providerClass"] = (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        )
        settings["spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"] = "true"
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared durable folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name a shared folder: a checkpoint in a machine-local folder
    would be lost with its executor, so the call raises if it is unset. A local-mode session
    (one machine, as in tests) with no setting gets its own temporary folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rivulet-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; name a shared folder for checkpoints and job output"
    )


def job_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of the job ``name``."""
    return f"{checkpoint_root(spark)}/rivulet/{name}-{uuid.uuid4().hex[:12]}"
