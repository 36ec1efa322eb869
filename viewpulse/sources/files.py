"""Small file-system helpers over Hadoop's FileSystem, so paths work the same
on local disk, HDFS or object stores."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

RENAMES = 16                 # at the same time


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is absent)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Full paths that match a glob pattern."""
    fs, p = _fs(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(p)]


def rename_all(spark: SparkSession, targets: Mapping[str, str]) -> None:
    """Rename files, several at a time; the folders of the new names must exist."""
    if not targets:
        return
    fs, _ = _fs(spark, next(iter(targets)))
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path

    def rename(names: tuple[str, str]) -> None:
        if not fs.rename(path(names[0]), path(names[1])):
            raise OSError(f"{names[0]} cannot be renamed to {names[1]}")

    with ThreadPoolExecutor(RENAMES) as pool:
        list(pool.map(rename, targets.items()))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file; fails if it already exists."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def publish_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create ``path`` with ``text`` atomically: write a side file, then rename.

    Returns False when ``path`` already exists (another writer won).
    """
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(path + ".tmp-" + jvm.java.util.UUID.randomUUID().toString())
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.rename(tmp, p):
        return True
    fs.delete(tmp, False)
    return False


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job made in this run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)
