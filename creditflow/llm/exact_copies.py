"""Exact duplicates, found by sorting a corpus by content.

Spark samples splitters and deals the normalised texts into ranges, so equal
texts come to stand side by side.  Splitters see only the head of a text, then
its digest and doc_id: texts of any length stay on the executors, a common
opening does not crowd one range, and a text that a third of all rows share is
spread over as many ranges as its rows fill.  Each range is sorted on disk if
need be, and neighbours are compared in full.

A run of equal texts that reaches the end of a range may go on in the next one.
There are at most two such runs per range, and only those are merged afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.llm.columns import lower_ascii, unused_name
from creditflow.session import ensure_checkpoint_dir, ship_package

HEAD_CHARACTERS = 64
ROWS_TOGETHER = 1 << 16
RUNS = "doc_id long, digest binary, keep_id long, group_size long, kept boolean, part int, open boolean"


def _number_runs(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Run number, doc_id and digest of every row of a sorted range; a run is a stretch of equal texts."""
    starts, ids, digests, last = [], [], [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        text = batch.column("text")
        new = np.ones(len(text), bool)
        new[0] = last is None or text[0].as_py() != last
        if len(text) > 1:
            new[1:] = pc.not_equal(text[1:], text[:-1]).to_numpy(zero_copy_only=False)
        last = text[-1].as_py()
        starts.append(new)
        ids.append(batch.column("doc_id"))
        digests.append(batch.column("digest"))
    if not starts:
        return np.empty(0, np.int64), pa.array([], pa.int64()), pa.array([], pa.binary())
    return np.cumsum(np.concatenate(starts)) - 1, pa.concat_arrays(ids), pa.concat_arrays(digests)


def _judge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every row with the last row and the size of its run, as far as this range goes."""
    run, ids, digests = _number_runs(batches)
    if not len(run):
        return
    sizes = np.bincount(run)
    last = np.cumsum(sizes) - 1
    kept = np.zeros(len(run), bool)
    kept[last] = True
    is_open = (run == 0) | (run == run[-1])
    part = np.full(len(run), TaskContext.get().partitionId(), np.int32)
    table = pa.RecordBatch.from_arrays(
        [ids, digests, ids.take(pa.array(last[run])), pa.array(sizes[run]), pa.array(kept), pa.array(part), pa.array(is_open)],
        ["doc_id", "digest", "keep_id", "group_size", "kept", "part", "open"])
    for at in range(0, len(run), ROWS_TOGETHER):
        yield table.slice(at, ROWS_TOGETHER)


def find_copies(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, digest) for every row: which row of its equals stays.

    Texts are equal if they are identical once A-Z are lower-cased; ``digest``
    is the SHA-256 of that form in UTF-8.  The row with the largest doc_id stays
    and ``keep_id`` names it.  A null text equals an empty one.  A null doc_id
    ranks below all others, so ``keep_id`` is null only if no equal row has an
    id.  Of rows that repeat both text and id exactly one stays.  An empty table
    gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), lower_ascii(F.col("text")).alias("text"))
    placed = texts.select("doc_id", F.substring("text", 1, HEAD_CHARACTERS).alias("head"),
                          F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest"), "text")
    place = ["head", "digest", "doc_id"]
    ordered = placed.repartitionByRange(*place).sortWithinPartitions(*place)
    rows = ordered.select("doc_id", "digest", "text").mapInArrow(_judge_range, RUNS).checkpoint()

    ends = rows.where("open and kept").groupBy("digest").agg(
        F.max(F.struct("keep_id", "part")).alias("best"), F.sum("group_size").alias("whole_size"))
    joined = rows.join(F.broadcast(ends), "digest", "left")  # at most two rows per range
    return joined.select(
        "doc_id", F.when(F.col("best").isNull(), F.col("keep_id")).otherwise(F.col("best.keep_id")).alias("keep_id"),
        F.coalesce("whole_size", "group_size").alias("group_size"),
        (F.col("kept") & (F.col("best").isNull() | (F.col("best.part") == F.col("part")))).alias("kept"), "digest")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns and one row of each group of equal texts, as ``find_copies`` chooses it."""
    name = unused_name(docs, "row_name")
    named = lambda doc_id, digest: F.concat_ws(":", F.coalesce(doc_id.cast("string"), F.lit("")), F.hex(digest))
    digest = F.unhex(F.sha2(lower_ascii(F.col("text")).cast("binary"), 256))
    kept = find_copies(docs).where("kept").select(named(F.col("doc_id"), F.col("digest")).alias(name))
    rows = docs.withColumn(name, named(F.col("doc_id").cast("long"), digest))
    return rows.join(kept, name, "left_semi").dropDuplicates([name]).select(*docs.columns)
