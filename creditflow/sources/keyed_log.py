"""A growing table that is cheap to search by key: sorted runs, merged as they add up.

Every batch writes its rows as one run, sorted by key and cut into small Parquet
row groups, so a reader that names a few keys opens only the row groups whose key
range holds them.  Once enough runs have gathered at the end of the table, they
are merged into one.  A large run is left alone until as much has been added
after it, so a row is rewritten only as often as the table doubles.

A run names the batches it covers.  A merged run counts as soon as it is written
in full, and readers pass over the runs that it covers.  A batch that is run
again replaces its own run, or writes one that a merged run already covers.
Covered runs stay in place.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditflow.sources.store import TableStore, committed_folders

FEW_KEYS = 200  # keys that are looked up one by one; more are joined
KEYS_IN_FILTER = 10  # Spark hands longer lists to Parquet only as one wide range
ROW_GROUP_BYTES = 4 << 20
SMALL_RUN_BYTES = 1 << 20


class Run(NamedTuple):
    """A folder with the rows of the batches from ``first`` to ``last``."""
    first: int
    last: int
    path: str


def one_of(column: str, values: list) -> Column:
    """Whether ``column`` is one of ``values``, written so that Parquet can test every value by itself."""
    parts = [F.col(column).isin(values[at:at + KEYS_IN_FILTER]) for at in range(0, len(values), KEYS_IN_FILTER)]
    return reduce(or_, parts, F.lit(False))


def only_keys(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """``rows`` whose ``column`` is among ``keys`` (one column, without nulls).

    Up to FEW_KEYS keys become a filter that reaches the scan; nothing is
    shuffled then.
    """
    name = keys.columns[0]
    few = [r[0] for r in keys.limit(FEW_KEYS + 1).collect()]
    if len(few) <= FEW_KEYS:
        return rows.where(one_of(column, few))
    return rows.join(keys.withColumnRenamed(name, column), column, "left_semi").select(*rows.columns)


class KeyedLog:
    """The table ``name`` of ``store``, sorted by ``key``; ``spread`` parts the rows of a very frequent key.

    Merging applies ``shrink``, for example to keep only the newest row per id.
    It starts once ``fan`` runs have gathered; with a ``fan`` of 0 never.
    """

    def __init__(self, store: TableStore, name: str, schema: T.StructType, key: str, spread: str,
                 shrink: Callable[[DataFrame], DataFrame] | None = None, fan: int = 8):
        self.store, self.spark, self.root = store, store.spark, store.path(name)
        self.schema, self.key, self.spread, self.shrink, self.fan = schema, key, spread, shrink, fan

    def runs(self) -> list[Run]:
        """The runs that make up the table, oldest first."""
        found = []
        for path in committed_folders(self.spark, self.root, "run="):
            first, last = path.rsplit("run=", 1)[1].split("-")[:2]
            found.append(Run(int(first), int(last), path))
        live: list[Run] = []
        for run in sorted(found, key=lambda r: (r.first, -r.last, r.path)):
            if not live or run.last > live[-1].last:
                live.append(run)
        return live

    def _write(self, rows: DataFrame, folder: str, mode: str) -> str:
        path = f"{self.root}/run={folder}"
        dealt = rows.select(*self.schema.fieldNames()).repartitionByRange(self.key, self.spread)
        dealt.sortWithinPartitions(self.key, self.spread).write.mode(mode).option(
            "parquet.block.size", ROW_GROUP_BYTES).parquet(path)
        return path

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write the rows of a batch, replacing what an earlier attempt at it wrote, and return them as stored."""
        return self._read([self._write(rows, f"{batch_id:012d}-{batch_id:012d}", "overwrite")])

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read(self, without_batch: int | None = None) -> DataFrame:
        """All rows, leaving out those of a batch as long as it has a run of its own."""
        return self._read([r.path for r in self.runs() if not r.first == r.last == without_batch])

    def rows_of(self, keys: DataFrame, without_batch: int | None = None) -> DataFrame:
        """All rows with one of ``keys`` (one column, without nulls)."""
        return only_keys(self.read(without_batch), self.key, keys)

    def merge(self) -> Run | None:
        """Merge the newest runs if there are enough; call it when a batch has written everything."""
        runs = self.runs()
        if not self.fan or len(runs) < self.fan:
            return None
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        files = path(self.root).getFileSystem(self.spark._jsc.hadoopConfiguration())
        sizes = [files.getContentSummary(path(r.path)).getLength() for r in runs]
        first = next(i for i in range(len(runs)) if sizes[i] <= max(SMALL_RUN_BYTES, sum(sizes[i + 1:])) or i + 1 == len(runs))
        if len(runs) - first < self.fan:
            return None
        merged = self._read([r.path for r in runs[first:]])
        covered = runs[first].first, runs[-1].last
        folder = "{:012d}-{:012d}-{}".format(*covered, uuid.uuid4().hex[:8])
        return Run(*covered, self._write(self.shrink(merged) if self.shrink else merged, folder, "errorifexists"))
