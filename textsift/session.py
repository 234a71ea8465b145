"""Session settings and the shared working folder.

Jobs that write (models, exports, alert tables, stream checkpoints) need a
folder every executor can reach. On a cluster that is the folder named by
``spark.checkpoint.dir``; it is read from the session and never invented
there. Only a local session without that setting gets a fresh folder of its
own, which is how tests and single-machine runs work.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job of this library expects. AQE re-plans shuffles at run time
# (coalescing small partitions, splitting skewed join partitions); UTC keeps
# timestamps and their rendering independent of the machine.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # shuffle partitions start high and AQE merges them to about this size,
    # so the same setting serves a gigabyte and a hundred terabytes
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app_name: str = "textsift", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``master`` is left to ``spark-submit`` when not given.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). A
    local session without one gets a new folder, which is then also set as
    its checkpoint folder; a cluster session without one is an error.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that write need a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="textsift-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A path that does not exist yet, under the shared folder, for one run."""
    return f"{checkpoint_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def workspace_folder(spark: SparkSession, name: str) -> str:
    """A stable path under the shared folder, the same for every call in a session."""
    return f"{checkpoint_root(spark)}/{name}"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def _file_status(spark: SparkSession, path: str):
    """Hadoop's status of ``path`` in whatever store it names, or None when nothing is there."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return store.getFileStatus(place) if store.exists(place) else None


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is at ``path``; storage faults are raised, not taken for absence."""
    return _file_status(spark, path) is not None


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder."""
    status = _file_status(spark, path)
    return status is not None and status.isDirectory()
