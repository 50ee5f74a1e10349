"""A folder-per-version table store on any Hadoop-compatible file system.

``replace`` writes a complete new version folder; Spark's job commit drops a
``_SUCCESS`` marker only once every task has committed, and readers pick the
newest version that has one.  A failed or half-written run therefore never
hides the previous version.  ``append`` writes one folder per batch id, so a
replayed batch overwrites its own folder instead of adding rows twice.

Old versions are left in place: retention is an operations policy, and this
code only removes what it wrote in the same run.
"""

from __future__ import annotations

import os
import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def arrow_uri(spark: SparkSession, path: str) -> str:
    """``path`` as PyArrow opens it in tasks; without a scheme it belongs to the cluster's default file system."""
    fs, jpath = _fs(spark, path.rstrip("/"))
    return re.sub("^file:/+", "file:///", fs.makeQualified(jpath).toString())


def file_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def publish_once(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small file whole unless ``path`` exists; of several runs that try at once, only one gets True.

    Relies on a file system that refuses to rename onto an existing file, as
    HDFS does; on a local disk a hard link does the same.
    """
    fs, target = _fs(spark, path)
    draft = spark._jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{uuid.uuid4().hex}")
    stream = fs.create(draft)
    stream.write(text.encode())
    stream.close()
    if fs.getUri().getScheme() != "file":
        won = fs.rename(draft, target)
    else:
        try:
            os.link(draft.toUri().getPath(), target.toUri().getPath())
            won = True
        except FileExistsError:
            won = False
    fs.delete(draft, False)
    return won


def reserve_ids(spark: SparkSession, folder: str, count: int, above: int) -> int:
    """Reserve ``count`` ids for the caller alone; they follow the returned id, which is at least ``above``.

    ``folder`` holds one numbered file per reservation with the last id it took.
    Runs at the same time try for the same number; who loses looks again.
    """
    fs, jpath = _fs(spark, folder)
    fs.mkdirs(jpath)
    while True:
        taken = sorted(name for name in (s.getPath().getName() for s in fs.listStatus(jpath)) if name.isdigit())
        last = 0
        if taken:
            stream = fs.open(spark._jvm.org.apache.hadoop.fs.Path(jpath, taken[-1]))
            last = int(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
            stream.close()
        start = max(last, above)
        if publish_once(spark, f"{folder}/{len(taken) + 1:012d}", str(start + count)):
            return start


def committed_folders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Sub-folders of ``path`` whose names start with ``prefix`` and hold a ``_SUCCESS`` marker."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    found = []
    for status in fs.listStatus(jpath):
        if not status.isDirectory():
            continue
        name = status.getPath().getName()
        if name.startswith(prefix) and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), SUCCESS)):
            found.append(status.getPath().toString())
    return sorted(found)


class TableStore:
    """Named tables under one root folder, replaced atomically or appended by batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -- full replacement -------------------------------------------------
    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the new current version of ``name`` and return the written table."""
        version = f"v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        target = f"{self.path(name)}/{version}"
        df.write.mode("errorifexists").parquet(target)
        return self.spark.read.parquet(target)

    def current_path(self, name: str) -> str | None:
        versions = committed_folders(self.spark, self.path(name), "v=")
        return versions[-1] if versions else None

    def read(self, name: str) -> DataFrame:
        current = self.current_path(name)
        if current is None:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        return self.spark.read.parquet(current)

    # -- batch appends ------------------------------------------------------
    def append(self, name: str, df: DataFrame, batch_id: str) -> DataFrame:
        """Write ``df`` as batch ``batch_id`` of ``name``; rewriting the same batch replaces it."""
        target = f"{self.path(name)}/batch={batch_id}"
        df.write.mode("overwrite").parquet(target)
        return self.spark.read.schema(df.schema).parquet(target)

    # -- snapshots ------------------------------------------------------------
    def snapshot(self, name: str) -> tuple[str, str] | None:
        """(path, last batch included) of the newest committed snapshot of ``name``, if any."""
        snaps = committed_folders(self.spark, self.path(name), "snapshot=")
        if not snaps:
            return None
        latest = snaps[-1]
        return latest, latest.rsplit("snapshot=", 1)[1].split("-", 1)[0]

    def compact(self, name: str, schema, upto_batch: str) -> None:
        """Fold the latest snapshot and the batches after it into a new snapshot covering ``upto_batch``.

        Readers then combine that snapshot with only the batches after it.
        Older snapshots and batch folders are left in place.
        """
        self.read_appended(name, schema).write.mode("errorifexists").parquet(
            f"{self.path(name)}/snapshot={upto_batch}-{uuid.uuid4().hex[:8]}")

    def paths_before(self, name: str, batch_id: str) -> list[str]:
        """The newest snapshot and committed batches of ``name``, leaving out batch ``batch_id`` itself.

        A micro-batch uses this to see what earlier batches wrote; on a replay
        its own earlier output is ignored (or already folded into a snapshot,
        in which case the replay finds nothing left to add).
        """
        snap = self.snapshot(name)
        earlier = [p for p in self.batches(name) if not p.endswith(f"batch={batch_id}")]
        return ([snap[0]] if snap else []) + earlier

    # -- reading appended tables --------------------------------------------
    def batches(self, name: str) -> list[str]:
        """Committed batch folders after the newest snapshot (all of them when there is none)."""
        paths = committed_folders(self.spark, self.path(name), "batch=")
        snap = self.snapshot(name)
        if snap:
            paths = [p for p in paths if p.rsplit("batch=", 1)[1] > snap[1]]
        return paths

    def read_appended(self, name: str, schema) -> DataFrame:
        """The newest snapshot of ``name`` plus every committed batch after it (empty with ``schema`` when none)."""
        snap = self.snapshot(name)
        paths = ([snap[0]] if snap else []) + self.batches(name)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)
