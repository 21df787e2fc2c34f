"""Small Hadoop file-system helpers (work on HDFS, object stores and local disks alike)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a completely written Spark output (its _SUCCESS marker)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def rename(spark: SparkSession, source: str, target: str) -> bool:
    """Atomically move ``source`` to ``target`` (atomic on HDFS and local file systems)."""
    fs, src = _fs_and_path(spark, source)
    _, dst = _fs_and_path(spark, target)
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(src, dst))


def last_partition(spark: SparkSession, folder: str, column: str) -> int | None:
    """The greatest N of the folders ``column=N`` in ``folder``; None if there is none."""
    if not exists(spark, folder):
        return None
    fs, hpath = _fs_and_path(spark, folder)
    names = [status.getPath().getName() for status in fs.listStatus(hpath)]
    return max((int(x.partition("=")[2]) for x in names if x.startswith(f"{column}=")), default=None)


def attempt_path(target: str) -> str:
    """A fresh sibling folder for one write attempt of ``target``.

    The name starts with '_' so that Spark's readers skip it when listing the parent.
    """
    target = target.rstrip("/")
    parent, name = target.rsplit("/", 1)
    return f"{parent}/_attempt-{name}-{uuid.uuid4().hex[:12]}"
