"""Near-duplicate documents by SimHash fingerprints and shared blocks of their bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditflow.llm.columns import unused_name
from creditflow.operators.components import connected_components
from creditflow.session import ensure_checkpoint_dir, ship_package

HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of a text's word shingles, repeats included; 0 for a text without words.

    Words are runs of bytes other than ASCII white space, with A-Z in lower
    case.  A text with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(shingle_words, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(words) - size + 1].tolist()
    stops = ends[size - 1:].tolist()
    digest, set_bits = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        part = slice(at, at + SHINGLES_AT_ONCE)
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts[part], stops[part])], "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, row_key: Column | None = None) -> DataFrame:
    """(doc_id, row_key, bits): the fingerprint of every document as a signed long, and ``row_key`` (text) if given."""
    ship_package(docs.sparkSession)
    keys = [F.col("doc_id").cast("long")] + ([] if row_key is None else [row_key.alias("row_key")])
    kinds = {"doc_id": "long"} | ({} if row_key is None else {"row_key": "string"}) | {"bits": "long"}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(bits.view(np.int64))], list(kinds))

    return docs.select(*keys, "text").mapInArrow(run, ", ".join(f"{name} {kind}" for name, kind in kinds.items()))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def block_masks(distance: int, blocks: int) -> list[int]:
    """Bit masks of which two fingerprints within ``distance`` bits must agree on at least one.

    The 64 bits are split into ``blocks`` blocks.  Close fingerprints differ in
    at most ``distance`` of them, so they agree on some choice of the others.
    """
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    return [_signed(sum(chosen)) for chosen in combinations(parts, blocks - distance)]


def _ball(radius: int) -> list[tuple[int, int]]:
    """(mask, bits set) of every change of at most ``radius`` of 64 bits."""
    return [(_signed(sum(1 << i for i in bits)), r) for r in range(radius + 1) for bits in combinations(range(64), r)]


def close_links(distinct: DataFrame, distance: int = 2, blocks: int = 4, pair_limit: int = 32) -> DataFrame:
    """Links (a, b) that connect all of ``distinct`` (bits, first) within ``distance`` bits.

    Fingerprints that agree on a block choice meet in a bucket, and pairs
    inside are verified by their distance.  A bucket of more than
    ``pair_limit`` fingerprints would give too many pairs: its members are
    instead linked through the points between them.  Two fingerprints are
    within the distance exactly if some point lies within half of it from
    both, and only so many fingerprints can be that near to one point.
    """
    bits = F.col("bits")
    choices = F.array(*[F.struct(F.lit(i).alias("choice"), bits.bitwiseAND(F.lit(m)).alias("block"))
                        for i, m in enumerate(block_masks(distance, blocks))])
    placed = distinct.select("bits", "first", F.inline(choices))
    sizes = placed.groupBy("choice", "block").agg(F.count(F.lit(1)).alias("members")).where("members > 1").checkpoint()
    sizes = sizes.select((F.col("choice") + F.lit(0)).alias("choice"), (F.col("block") + F.lit(0)).alias("block"), "members")
    members = placed.join(sizes, ["choice", "block"])

    small = members.where(F.col("members") <= pair_limit)
    left = small.select("choice", "block", F.col("bits").alias("x"), F.col("first").alias("a"))
    right = small.select("choice", "block", F.col("bits").alias("y"), F.col("first").alias("b"))
    near = F.bit_count(F.col("x").bitwiseXOR(F.col("y"))) <= distance
    pairs = left.join(right, ["choice", "block"]).where((F.col("x") < F.col("y")) & near).select("a", "b")

    half, most = distance // 2, (distance + 1) // 2
    steps = F.array(*[F.struct(F.lit(m).alias("step"), F.lit(n <= half).alias("inner")) for m, n in _ball(most)])
    points = (members.where(F.col("members") > pair_limit).select("bits", "first").distinct()
              .select("bits", "first", F.inline(steps))
              .select("first", "inner", bits.bitwiseXOR(F.col("step")).alias("point")))
    meet = points.groupBy("point").agg(F.min(F.when(F.col("inner"), F.col("first"))).alias("a"),
                                       F.collect_set("first").alias("near"))
    hubs = meet.where(F.col("a").isNotNull() & (F.size("near") > 1)).select("a", F.explode("near").alias("b"))
    return pairs.unionByName(hubs).where("a != b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 2, blocks: int = 4) -> DataFrame:
    """(doc_id, bits, component_id) for every document: its fingerprint and the least doc_id reachable from it.

    Documents link if their fingerprints differ in at most ``distance`` bits.
    Equal fingerprints are reduced to one row before any pair is formed, so a
    group of copies of any size costs one candidate.  A null or empty text
    has fingerprint 0 and links like any other; a null doc_id takes part in
    its group but never names it, so ``component_id`` is null only if no row of
    the group has an id; repeated rows are kept.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle_words).checkpoint()
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("first")).checkpoint()
    found = connected_components(close_links(distinct.select("bits", F.col("bits").alias("first")), distance, blocks))
    groups = distinct.join(found.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "first", F.coalesce("component", "bits").alias("component")).checkpoint()
    least = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = groups.select((F.col("bits") + F.lit(0)).alias("bits"), "component").join(least, "component").drop("component")
    return prints.join(groups, "bits").select("doc_id", "bits", "component_id")


def first_of_each(docs: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` with exactly one row from each group of near duplicates: one of the least doc_id.

    Rows are told apart by their id and text, so an id may be missing or
    repeated.  A row without an id stays only if no row of its group has one.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    name = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    row_key = F.sha2(F.concat(name, F.lit(":"), F.coalesce("text", F.lit(""))).cast("binary"), 256)
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    distinct = fingerprints(docs, shingle_words, row_key).groupBy("bits").agg(F.min(rank).alias("least")).checkpoint()
    found = connected_components(close_links(distinct.select("bits", F.col("bits").alias("first")), distance))
    groups = distinct.join(found.withColumnRenamed("node", "bits"), "bits", "left")
    kept = groups.groupBy(F.coalesce("component", "bits")).agg(F.min("least").alias("least")).select("least.row_key")
    own = unused_name(docs, "row_name")
    rows = docs.withColumn(own, row_key).dropDuplicates([own])
    return rows.join(kept.withColumnRenamed("row_key", own), own, "left_semi").select(*docs.columns)
