"""Session helpers: shared scratch space, lineage cuts and the UTC clock.

Scratch tables and checkpoints live under the session's checkpoint folder
(``spark.checkpoint.dir``), which on a cluster names shared storage that
every executor sees. A local session without one gets a fresh temporary
folder, which is only valid because driver and executors share a machine.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    return spark.sparkContext.getConf().get(key, None)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and scratch tables of this session."""
    sc = spark.sparkContext
    root = _conf(spark, "spark.checkpoint.dir") or sc.getCheckpointDir()
    if not root:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "that every executor can read and write"
            )
        root = tempfile.mkdtemp(prefix="sieve-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder name under the checkpoint root for one job's tables."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"sieve-{label}-{uuid.uuid4().hex[:12]}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably and cut its lineage (never a local checkpoint)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; all stored times are zone-less UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster's file system (any Hadoop scheme)."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty if it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def publish_file(rows: DataFrame, folder: str, name: str) -> bool:
    """Write a few rows as the Parquet file ``name`` of ``folder``, unless it is there already.

    The file is written under a hidden name and renamed, so readers see all
    of it or nothing. Returns whether this call put it in place.
    """
    spark = rows.sparkSession
    attempt = os.path.join(folder, f"_attempt-{uuid.uuid4().hex}")
    rows.coalesce(1).write.parquet(attempt)
    fs, made = _fs(spark, attempt)
    if fs.getUri().getScheme() == "file":
        fs = fs.getRaw()  # checksum files would be renamed one by one
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(folder, name))
    try:
        part = next(s.getPath() for s in fs.listStatus(made) if s.getPath().getName().startswith("part-"))
        return not fs.exists(target) and bool(fs.rename(part, target))
    except Py4JJavaError as error:
        if fs.exists(target):  # some stores refuse to rename onto a file instead of returning false
            return False
        raise error
    finally:
        fs.delete(made, True)


_SHIPPED: set[str] = set()
_SHIP_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Code that runs in Python workers (the SQLite data source, alert senders)
    imports ``sieve``. An installed package needs nothing; a source checkout
    is zipped into the session's scratch space and added with ``addPyFile``,
    which Spark distributes to every executor.
    """
    sc = spark.sparkContext
    with _SHIP_LOCK:
        if sc.applicationId not in _SHIPPED:
            _ship(sc, spark)
            _SHIPPED.add(sc.applicationId)


def _ship(sc, spark: SparkSession) -> None:
    package_dir = os.path.dirname(os.path.abspath(__file__))
    if "site-packages" not in package_dir:
        import zipfile

        # addPyFile reads the archive on the driver and serves it to executors,
        # so it must be a driver path: the scratch folder when that is local.
        scratch = scratch_dir(spark, "pyfiles")
        if "://" in scratch and not scratch.startswith("file:"):
            scratch = tempfile.mkdtemp(prefix="sieve-pyfiles-")
        local = os.path.join(scratch.split("file:", 1)[-1], "sieve.zip")
        os.makedirs(os.path.dirname(local), exist_ok=True)
        with zipfile.ZipFile(local, "w", zipfile.ZIP_DEFLATED) as archive:
            root = os.path.dirname(package_dir)
            for folder, _, files in os.walk(package_dir):
                for name in files:
                    if name.endswith(".py"):
                        path = os.path.join(folder, name)
                        archive.write(path, os.path.relpath(path, root))
        sc.addPyFile(local)
