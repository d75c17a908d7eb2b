"""Session settings and the shared folder for checkpoints and staged tables.

Jobs never pick a machine-local folder on their own: stream checkpoints,
reliable DataFrame checkpoints and staged result tables all live under the
folder the cluster names in ``spark.checkpoint.dir``.  Only a local-mode
session without that setting gets a fresh folder under the system temp dir,
which is what tests and single-machine runs need.
"""

from __future__ import annotations

import hashlib
import io
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app: str = "postflow", **conf: str) -> SparkSession:
    """A session tuned for the post workload.

    AQE re-plans joins and coalesces shuffle partitions at run time, and its
    skew handling splits the partitions of hot keys such as one very busy
    author.  Stream state (dedup keys, open windows and sessions) lives in
    RocksDB, so it may grow past executor memory.  The session zone is UTC
    so that timestamps print as stored.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, taken from the session.

    A local session without one gets a fresh temporary folder; on a cluster a
    missing setting is an error, because executors cannot share a local path.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; name a folder that every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="postflow-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint folder.

    Each run gets its own folder, so a run never reuses or removes what an
    earlier run left behind.
    """
    root = ensure_checkpoint_dir(spark)
    return _join(root, f"postflow/{job}/{uuid.uuid4().hex}")


def resumable_dir(spark: SparkSession, job: str, *names: str) -> str:
    """The folder of ``job`` for these inputs and targets, the same in every run.

    A stream with its checkpoint here goes on where its last run ended.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    digest = hashlib.sha256("\n".join(names).encode()).hexdigest()[:32]
    return _join(configured or ensure_checkpoint_dir(spark), f"postflow/{job}/{digest}")


def _join(root: str, rel: str) -> str:
    if "://" in root:
        return root.rstrip("/") + "/" + rel
    return os.path.join(root, rel)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the session.

    Operators that run Python inside tasks (pandas UDFs, ``mapInPandas``,
    stateful pandas functions) refer to functions of this package.  The
    package is zipped once per application into the shared checkpoint
    folder and added with ``addPyFile``, which copies it to every executor.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = ensure_checkpoint_dir(spark)
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.join("postflow", os.path.relpath(full, pkg_dir)))
    # Through Hadoop's file systems, so that the folder may be in any store.
    target = _join(root, f"postflow-{uuid.uuid4().hex}.zip")
    path = sc._jvm.org.apache.hadoop.fs.Path(target)
    out = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path)
    try:
        out.write(packed.getvalue())
    finally:
        out.close()
    sc.addPyFile(target)
    _SHIPPED.add(app)
