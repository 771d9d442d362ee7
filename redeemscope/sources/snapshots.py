"""Stored tables that are replaced by merges.

Without a transactional table format, a merged table is written as a new
Parquet folder ``<path>/snapshot=<n>`` and readers take the highest complete
snapshot (one with a ``_SUCCESS`` marker). Numbers always rise and no folder is
ever written twice, so a failed write never damages the current table. Older
snapshots are left in place. A snapshot can carry the name of what was merged
into it, by which a repeated merge is recognised.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

_SNAPSHOT = re.compile(r"snapshot=(\d+)(?:-(.+))?$")


@dataclass(frozen=True)
class Snapshot:
    number: int
    merged: str | None
    complete: bool
    folder: str


def list_snapshots(spark: SparkSession, path: str) -> list[Snapshot]:
    """All snapshots under ``path``, oldest first."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for status in fs.listStatus(root) if fs.exists(root) else []:
        name = status.getPath().getName()
        if match := _SNAPSHOT.match(name):
            complete = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            found.append(Snapshot(int(match[1]), match[2], complete, f"{path}/{name}"))
    return sorted(found, key=lambda snapshot: snapshot.number)


def is_merged(spark: SparkSession, path: str, merged: str) -> bool:
    """Whether a complete snapshot carries this name."""
    return any(snapshot.complete and snapshot.merged == merged for snapshot in list_snapshots(spark, path))


def read_snapshot(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete snapshot, or None."""
    complete = [snapshot for snapshot in list_snapshots(spark, path) if snapshot.complete]
    return spark.read.parquet(complete[-1].folder) if complete else None


def read_all_snapshots(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows of all complete snapshots together, or None: for tables whose snapshots
    each add rows."""
    folders = [snapshot.folder for snapshot in list_snapshots(spark, path) if snapshot.complete]
    return spark.read.parquet(*folders) if folders else None


def write_snapshot(spark: SparkSession, path: str, df: DataFrame, merged: str | None = None) -> None:
    """Write ``df`` as the next snapshot."""
    number = max((snapshot.number for snapshot in list_snapshots(spark, path)), default=-1) + 1
    df.write.parquet(f"{path}/snapshot={number}" + (f"-{merged}" if merged else ""))


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the caller wrote in the same run."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
