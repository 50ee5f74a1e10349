"""Which keys of a corpus may occur more than once, by count-min sketches that are merged shard by shard.

Texts are dealt into buckets that a task can hold.  Each bucket counts its keys
in a sketch: several rows of counters, one cell of each row per key.  Only cells
in use are kept, sorted and packed, so a sketch is as large as its bucket's
text, however wide the rows are.  The cell range is cut into shards; a shard
adds up its part of all sketches and answers each bucket with one bit per
cell: counted once, or more.  A key is possibly repeated if all its cells are.
Counts can only be too high, so no repeated key is ever missed.

The width of the rows follows the size of the corpus, and no task or broadcast
ever holds a sketch of the whole corpus.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditflow.llm.hashing import BASES, mix
from creditflow.llm.token_files import pack_planes, unpack_planes

BUCKET_BYTES = 6 << 20
SHARD_CELLS = 1 << 22
ROWS = 2
CELLS_PER_KEY = 8

Keys = Callable[[list[bytes]], np.ndarray]


@dataclass(frozen=True)
class Layout:
    """How many buckets of text there are, the bits of a cell number within a row, and the number of shards."""
    buckets: int
    row_bits: int
    shards: int


def plan_layout(docs: DataFrame, keys_per_byte: float) -> Layout:
    """A layout for ``docs`` from the total length of its texts."""
    size = docs.agg(F.sum(F.octet_length("text"))).head()[0] or 0
    keys = max(1, int(size * keys_per_byte))
    return Layout(buckets=size // BUCKET_BYTES + 1, row_bits=max(10, (keys * CELLS_PER_KEY).bit_length()),
                  shards=keys * ROWS // SHARD_CELLS + 1)


def bucket_of(doc_id: Column, layout: Layout) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(layout.buckets)).cast("int")


def bucketed(docs: DataFrame, layout: Layout) -> DataFrame:
    """(bucket, doc_id, text); every use of the result in one plan shares one shuffle of the texts."""
    doc_id = F.col("doc_id").cast("long")
    return docs.select(bucket_of(doc_id, layout).alias("bucket"), doc_id.alias("doc_id"), "text")


def bucket_rows(rows: pa.Table) -> tuple[pa.Table, list[bytes]]:
    """A bucket's rows in an order that does not depend on how they arrived, and their texts."""
    rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return rows, [(t or "").encode("utf-8", "surrogatepass") for t in rows.column("text").to_pylist()]


def _cells(keys: np.ndarray, layout: Layout) -> np.ndarray:
    """Cell numbers of every key, one line per row of the sketch; rows follow each other in the cell range."""
    shift = np.uint64(64 - layout.row_bits)
    return np.stack([(mix(keys + np.uint64(BASES[r])) >> shift) + (np.uint64(r) << np.uint64(layout.row_bits))
                     for r in range(ROWS)])


def _shard_cuts(cells: np.ndarray, layout: Layout) -> np.ndarray:
    """Where each shard begins in sorted ``cells``."""
    edges = [(ROWS << layout.row_bits) * s // layout.shards for s in range(layout.shards + 1)]
    return np.searchsorted(cells, np.array(edges, np.uint64))


def repeated_cells(texts: DataFrame, keys_of: Keys, layout: Layout) -> DataFrame:
    """(bucket, shard, answer): for each cell that a bucket uses in a shard, a bit that tells if it counts over one."""

    def sketch(rows: pa.Table) -> pa.Table:
        bucket = rows.column("bucket")[0].as_py()
        _, raw = bucket_rows(rows)
        cells, counts = np.unique(_cells(keys_of(raw), layout), return_counts=True)
        cuts, out = _shard_cuts(cells, layout).tolist(), []
        for shard, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if a < b:
                gaps = np.diff(cells[a:b], prepend=np.uint64(0))
                halves = np.concatenate([gaps.astype("<u4"), (gaps >> np.uint64(32)).astype("<u4")])
                sizes, planes = pack_planes(halves, b - a)
                out.append((shard, bucket, b - a, sizes, planes, np.packbits(counts[a:b] > 1).tobytes()))
        return pa.Table.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 6, (
                pa.int32(), pa.int32(), pa.int32(), pa.list_(pa.int32()), pa.binary(), pa.binary()))],
            ["shard", "bucket", "n", "sizes", "cells", "several"])

    def merge(parts: pa.Table) -> pa.Table:
        counts = parts.column("n").to_pylist()
        cells, several = [], []
        for n, sizes, planes, bits in zip(counts, *(parts.column(c).to_pylist() for c in ("sizes", "cells", "several"))):
            halves = unpack_planes(sizes, planes).astype(np.uint64)
            cells.append(np.cumsum(halves[:n] + (halves[n:] << np.uint64(32)), dtype=np.uint64))
            several.append(np.unpackbits(np.frombuffer(bits, np.uint8), count=n).astype(bool))
        joined, repeated = np.concatenate(cells), np.concatenate(several)
        order = np.argsort(joined)
        same = joined[order[1:]] == joined[order[:-1]]
        repeated[order[1:][same]] = True
        repeated[order[:-1][same]] = True
        answers = [np.packbits(part).tobytes() for part in np.split(repeated, np.cumsum(counts)[:-1])]
        return pa.Table.from_arrays([parts.column("bucket"), parts.column("shard"), pa.chunked_array([answers], pa.binary())],
                                    ["bucket", "shard", "answer"])

    sketches = texts.groupBy("bucket").applyInArrow(
        sketch, "shard int, bucket int, n int, sizes array<int>, cells binary, several binary")
    return sketches.groupBy("shard").applyInArrow(merge, "bucket int, shard int, answer binary")


def possibly_repeated(keys: np.ndarray, answers: pa.Table, layout: Layout) -> np.ndarray:
    """For every key of a bucket, whether the answers to the bucket allow that it occurs more than once."""
    if not len(keys):
        return np.empty(0, bool)
    cells, place = np.unique(_cells(keys, layout), return_inverse=True)
    cuts = _shard_cuts(cells, layout)
    repeated = np.zeros(len(cells), bool)
    for shard, answer in zip(answers.column("shard").to_pylist(), answers.column("answer").to_pylist()):
        if answer is not None:
            a, b = int(cuts[shard]), int(cuts[shard + 1])
            repeated[a:b] = np.unpackbits(np.frombuffer(answer, np.uint8), count=b - a)
    return repeated[place.reshape(ROWS, -1)].all(axis=0)
