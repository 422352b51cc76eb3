"""Session and scratch-space helpers.

Jobs that must write intermediate tables (sinks, catalog tables, streaming
checkpoints) put them under the folder the session names in
``spark.checkpoint.dir``.  On a cluster that folder must be shared storage;
only a local-mode session without the setting gets a private temporary
folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession


def build_session(app_name: str = "revel", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins from runtime sizes (broadcasting a
    dimension that turns out small, splitting a skewed join partition) and
    coalesces small shuffle partitions.  Structured Streaming state goes to
    RocksDB so large key sets stay off the JVM heap.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               # Plans here are built from many column expressions; recording a
               # Python call site for each one costs more than running small jobs.
               .config("spark.python.sql.dataFrameDebugging.enabled", "false"))
    builder = builder.config("spark.sql.streaming.stateStore.providerClass",
                             "org.apache.spark.sql.execution.streaming.state."
                             "RocksDBStateStoreProvider")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session.  Only when it is unset
    and the session runs in local mode is a fresh temporary folder taken and
    set; a cluster session without the setting is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="revel-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder name under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: dict[str, str] = {}


def ship_package(spark: SparkSession) -> str:
    """Make this package importable by the session's Python workers.

    Zips the installed ``revel`` sources into the checkpoint folder and adds
    the archive with ``addPyFile``; the same effect as submitting with
    ``--py-files``.  Done once per application, and only for a local-mode
    session: on a cluster the package is submitted with ``--py-files`` or
    installed on the workers.  Returns the archive's path ("" if skipped).
    """
    import revel

    if not spark.sparkContext.master.startswith("local"):
        return ""
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return _SHIPPED[app]

    pkg_dir = os.path.dirname(os.path.abspath(revel.__file__))
    target = f"{scratch_path(spark, 'pyfiles')}/revel.zip"
    local = target[len("file:"):] if target.startswith("file:") else target
    if "://" in local:
        raise RuntimeError("ship the package with --py-files on a cluster")
    os.makedirs(os.path.dirname(local), exist_ok=True)
    with zipfile.ZipFile(local, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(local)
    _SHIPPED[app] = local
    return local
