"""Stored tables that are replaced whole, never seen half-written.

A stored table is a folder of versions. ``replace_table`` writes the new
rows into a fresh version folder; Spark's commit protocol marks a finished
write with ``_SUCCESS``, and readers take the newest committed version. A
write that fails midway therefore leaves the previous version in place, and
no reader ever sees a partial table. The row count comes from the
committed files' Parquet footers, without a second read of the rows.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "v"
COMMIT_MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def committed_versions(spark: SparkSession, path: str) -> list[str]:
    """Committed version folders of a table, oldest first."""
    fs, hpath, jvm = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), COMMIT_MARKER)
            if fs.exists(marker):
                out.append(name)
    return sorted(out)


def table_exists(spark: SparkSession, path: str) -> bool:
    return bool(committed_versions(spark, path))


def current_version_path(spark: SparkSession, path: str) -> str:
    versions = committed_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no committed version of table {path}")
    return f"{path.rstrip('/')}/{versions[-1]}"


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest committed version of a stored table."""
    return spark.read.parquet(current_version_path(spark, path))


def read_members(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest committed versions of all stored tables in a folder as one table; None if there are none."""
    fs, hpath, _ = _fs(spark, path)
    members = [s.getPath().toString() for s in fs.listStatus(hpath) if s.isDirectory()] if fs.exists(hpath) else []
    current = [current_version_path(spark, m) for m in members if table_exists(spark, m)]
    return spark.read.parquet(*current) if current else None


def replace_table(df: DataFrame, path: str) -> int:
    """Replace a stored table (schema included) with ``df``; returns the rows written.

    The count comes from the Parquet footers of the files just committed
    (row-group metadata only), so the rows are never read a second time.
    """
    spark = df.sparkSession
    version = f"{path.rstrip('/')}/{VERSION_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(version)
    return int(spark.read.schema(df.schema).parquet(version).count())


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows to a plain Parquet table; files appear only when the write commits."""
    df.write.mode("append").parquet(path)


def append_file(df: DataFrame, path: str) -> None:
    """Append few rows as one file that appears when it is complete, however many writers do so at once."""
    fs, folder, jvm = _fs(df.sparkSession, path)
    staging = jvm.org.apache.hadoop.fs.Path(folder, f"_new-{uuid.uuid4().hex}")
    df.coalesce(1).write.parquet(staging.toString())
    for part in fs.listStatus(staging):
        name = part.getPath().getName()
        if name.startswith("part-") and not fs.rename(part.getPath(), jvm.org.apache.hadoop.fs.Path(folder, name)):
            raise OSError(f"cannot move {name} into {path}")
    fs.delete(staging, True)


def append_partitions(spark: SparkSession, written: str, path: str) -> None:
    """Move the partitions of a table written by one integer column into the table at ``path``.

    They go one after another, in ascending order, and each appears as a whole.
    ``path`` must not have a partition of the same value yet.
    """
    fs, source, jvm = _fs(spark, written)
    folders = {int(s.getPath().getName().split("=")[1]): s.getPath() for s in fs.listStatus(source) if s.isDirectory()}
    for _, folder in sorted(folders.items()):
        if not fs.rename(folder, jvm.org.apache.hadoop.fs.Path(path, folder.getName())):
            raise OSError(f"cannot move {folder.getName()} into {path}")


def create_if_absent(spark: SparkSession, path: str) -> bool:
    """Create an empty file; False if it is there already. Of several callers at once, one gets True."""
    fs, hpath, jvm = _fs(spark, path)
    fs.mkdirs(hpath.getParent())
    if fs.getScheme() == "file":  # Hadoop's local file system doesn't create files exclusively
        try:
            os.close(os.open(hpath.toUri().getPath(), os.O_CREAT | os.O_EXCL))
            return True
        except FileExistsError:
            return False
    try:
        fs.create(hpath, False).close()
        return True
    except Exception:
        if fs.exists(hpath):
            return False
        raise
