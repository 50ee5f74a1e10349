"""Ranked lexical search over a corpus of any size.

``build_index`` cuts the corpus into shards of bounded size and writes, per
shard and term, the list of documents that hold the term.  Lists are packed in
blocks, and each block states the greatest term count and the least document
length in it, which bound every score inside.

``search`` sends each shard the lists of the terms asked for.  A shard keeps the
best documents of every item.  As its worst kept score rises, the terms whose
greatest possible scores add up to less become non-essential: they alone cannot
lift a document among the best, so candidates come from the other lists only.  A
block of a non-essential list is unpacked only if its bound could still lift one
of the candidates that fall into it.  The best of all shards are merged last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditflow.llm.hashing import split_words, text_groups, word_bytes
from creditflow.session import ship_package

LETTERS = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
SHARD_BYTES = 1 << 24
SHARD_DOCUMENTS = 1 << 16
BLOCK = 128
ITEMS_TOGETHER = 512
INDEX = ("shard long, term long, holders long, blocks binary, places binary, counts binary, "
         "doc_ids array<long>, lengths array<long>")
FOUND = "item_id string, doc_id long, score long"
HEADER = np.dtype([("most", np.int64), ("shortest", np.int64), ("first", np.int32), ("last", np.int32),
                   ("places_end", np.int32), ("counts_end", np.int32)])


def _pack(values: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``values`` as bytes, each block as narrow as its greatest value allows, and where each block ends."""
    greatest = np.maximum.reduceat(values, np.flatnonzero(np.diff(block, prepend=-1)))
    width = np.where(greatest < 1 << 8, 1, np.where(greatest < 1 << 16, 2, 4))[block]
    ends = np.cumsum(width)
    packed = np.zeros(ends[-1], np.uint8)
    for byte in range(4):
        wide = width > byte
        packed[(ends - width)[wide] + byte] = (values[wide] >> (8 * byte)) & 255
    return packed, ends[np.flatnonzero(np.diff(block, append=block[-1] + 1))]


def _unpack(packed: memoryview, count: int) -> np.ndarray:
    return np.frombuffer(packed, f"<u{len(packed) // count}").astype(np.int64)


def _shard_rows(shard: int, parts: list, ids: list, lengths: list) -> Iterator[pa.RecordBatch]:
    """The index rows of one shard: one with its documents, then one per term."""
    names = [field.split()[0] for field in INDEX.split(", ")]
    none = lambda kind: pa.nulls(1, kind)
    yield pa.RecordBatch.from_arrays(
        [pa.array([shard]), none(pa.int64()), none(pa.int64()), *[none(pa.binary())] * 3,
         pa.array([ids], pa.list_(pa.int64())), pa.array([lengths], pa.list_(pa.int64()))], names)
    term, place, count = (np.concatenate(column) for column in zip(*parts))
    order = np.argsort(term, kind="stable")
    term, place, count = term[order], place[order], count[order]
    first = np.flatnonzero(np.diff(term, prepend=~term[0]))
    holders = np.diff(first, append=len(term))
    rank = np.arange(len(term)) - np.repeat(first, holders)
    starts = rank % BLOCK == 0
    block, begin = np.cumsum(starts) - 1, np.flatnonzero(starts)
    gap = np.diff(place, prepend=0)
    gap[starts] = 0
    header = np.empty(len(begin), HEADER)
    header["most"] = np.maximum.reduceat(count, begin)
    header["shortest"] = np.minimum.reduceat(np.array(lengths)[place], begin)
    header["first"], header["last"] = place[begin], place[np.append(begin[1:], len(term)) - 1]
    places, places_end = _pack(gap, block)
    counts, counts_end = _pack(count, block)
    last_block = np.append(block[first[1:]], len(begin)) - 1
    slices = []
    for packed, field, ends in ((places, "places_end", places_end), (counts, "counts_end", counts_end)):
        offset = np.concatenate([[0], ends[last_block]])
        header[field] = ends - np.repeat(offset[:-1], np.diff(last_block, prepend=-1))
        slices.append((packed, offset))
    slices.insert(0, (header.view(np.uint8), np.concatenate([[0], last_block + 1]) * HEADER.itemsize))
    lists = [pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offset.astype(np.int32)), pa.py_buffer(data)])
             for data, offset in slices]
    rows = pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(first), shard)), pa.array(term[first].view(np.int64)), pa.array(holders), *lists,
         pa.nulls(len(first), pa.list_(pa.int64())), pa.nulls(len(first), pa.list_(pa.int64()))], names)
    yield from (rows.slice(at, 1 << 14) for at in range(0, len(first), 1 << 14))


def _count_terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Term, text number and count of every term in every text, and the number of terms of each text."""
    words = split_words(texts, word_bytes(letters=LETTERS), lower=True)
    order = np.argsort(words.value, kind="stable")
    term, text = words.value[order], words.text[order]
    new = np.ones(len(term), bool)
    new[1:] = (term[1:] != term[:-1]) | (text[1:] != text[:-1])
    begin = np.flatnonzero(new)
    return term[begin], text[begin], np.diff(begin, append=len(term)), np.diff(words.first)


def _index_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId() << 32
    parts, ids, lengths, held = [], [], [], 0
    for batch in batches:
        for at, texts in text_groups(batch):
            for some in range(0, len(texts), SHARD_DOCUMENTS // 2):
                group = texts[some:some + SHARD_DOCUMENTS // 2]
                term, text, count, length = _count_terms(group)
                size = sum(map(len, group))
                if ids and (held + size > SHARD_BYTES or len(ids) + len(group) > SHARD_DOCUMENTS):
                    yield from _shard_rows(shard, parts, ids, lengths)
                    shard, parts, ids, lengths, held = shard + 1, [], [], [], 0
                filled = length > 0
                if filled.any():
                    place = len(ids) + np.cumsum(filled) - 1
                    parts.append((term, place[text], count))
                    ids += batch.column("doc_id").slice(at + some, len(group)).filter(pa.array(filled)).to_pylist()
                    lengths += length[filled].tolist()
                    held += size
    if ids:
        yield from _shard_rows(shard, parts, ids, lengths)


def build_index(docs: DataFrame, path: str) -> None:
    """Write an index of the whole ``text`` of ``docs`` (with ``doc_id``) as a table at ``path``.

    Terms are runs of letters A-Z, digits and characters beyond ASCII, without
    regard to the case of A-Z.  Null and empty texts have no terms and are never
    found.  Rows with the same or no ``doc_id`` are documents of their own.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows.mapInArrow(_index_shards, INDEX).write.parquet(path)


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in text_groups(batch):
            term, text, count, _ = _count_terms(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("item_id").take(pa.array(at + text)), pa.array(term.view(np.int64)), pa.array(count)],
                ["item_id", "term", "times"])


class _Shard:
    """The lists of one shard that a group of items asks for."""

    def __init__(self, row: dict, documents: int, terms: int):
        self.ids = [np.iinfo(np.int64).max if i is None else i for i in row["doc_ids"]]
        self.known = row["doc_ids"]
        length = np.array(row["lengths"], np.int64)
        self.norm = lambda n: 12 * (75 + (25 * n * documents) // terms)
        self.norms = self.norm(length)
        self.lists: dict[int, tuple] = {}
        self.unpacked: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}

    def add(self, row: dict) -> int:
        """Take a term's list and return the greatest score that one occurrence in an item can add."""
        header = np.frombuffer(row["blocks"], HEADER)
        bound = row["weight"] * ((10**9 * header["most"]) // (1000 * header["most"] + self.norm(header["shortest"])))
        self.lists[row["term"]] = (row, header, bound)
        return int(bound.max())

    def block(self, term: int, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents in a block of a term's list and what one occurrence of the term adds to their scores."""
        if (term, number) not in self.unpacked:
            row, header, _ = self.lists[term]
            count = BLOCK if number + 1 < len(header) else row["holders"] - number * BLOCK
            part = lambda name: memoryview(row[name])[header[f"{name}_end"][number - 1] if number else 0:header[f"{name}_end"][number]]
            place = np.cumsum(_unpack(part("places"), count)) + header["first"][number]
            often = _unpack(part("counts"), count)
            self.unpacked[term, number] = place, row["weight"] * ((10**9 * often) // (1000 * often + self.norms[place]))
        return self.unpacked[term, number]

    def best(self, wanted: list[tuple[int, int, int]], k: int) -> list[tuple[int, int]]:
        """(place, score) of the ``k`` best documents for ``wanted`` (greatest score, term, times) lists."""
        wanted = sorted(wanted)
        reach = np.cumsum([bound for bound, _, _ in wanted])
        least, top = 1, (np.empty(0, np.int64), np.empty(0, np.int64))
        begin, width = 0, 256
        while begin < len(self.ids):
            end = min(begin + width, len(self.ids))
            essential = int(np.searchsorted(reach, least))
            if essential == len(wanted):
                break
            score = np.zeros(end - begin, np.int64)
            for _, term, times in wanted[essential:]:
                header = self.lists[term][1]
                for number in range(np.searchsorted(header["last"], begin), np.searchsorted(header["first"], end)):
                    place, adds = self.block(term, number)
                    a, b = np.searchsorted(place, (begin, end))
                    score[place[a:b] - begin] += times * adds[a:b]
            places = np.flatnonzero(score)
            score = score[places]
            places = places + begin
            for at in reversed(range(essential)):
                places, score = self._add_list(places, score, wanted[at], int(reach[at - 1]) if at else 0, least)
            places, score = np.concatenate([top[0], places]), np.concatenate([top[1], score])
            order = np.lexsort((np.array([self.ids[p] for p in places], np.int64), -score))[:k]
            top = places[order], score[order]
            if len(order) == k:
                least = max(1, int(top[1][-1]))
            begin, width = end, 2 * width
        return list(zip(top[0].tolist(), top[1].tolist()))

    def _add_list(self, places: np.ndarray, score: np.ndarray, wanted: tuple[int, int, int], rest: int,
                  least: int) -> tuple[np.ndarray, np.ndarray]:
        """Add a non-essential list to the candidates that can still reach ``least``, and drop the others."""
        most, term, times = wanted
        able = score + most + rest >= least
        places, score = places[able], score[able]
        _, header, bound = self.lists[term]
        number = np.searchsorted(header["last"], places)
        within = number < len(header)
        within[within] = header["first"][number[within]] <= places[within]
        adds = np.zeros(len(places), np.int64)
        adds[within] = times * bound[number[within]]
        able = score + adds + rest >= least
        places, score, number, within = places[able], score[able].copy(), number[able], within[able]
        for block in np.unique(number[within]):
            here = np.flatnonzero(within & (number == block))
            place, gains = self.block(term, int(block))
            at = np.minimum(np.searchsorted(place, places[here]), len(place) - 1)
            score[here] += times * np.where(place[at] == places[here], gains[at], 0)
        return places, score


def _search_shard(k: int, documents: int, terms: int):
    def run(table: pa.Table) -> pa.Table:
        has_documents = pc.is_valid(table["doc_ids"])
        shard = _Shard(table.filter(has_documents).select(["doc_ids", "lengths"]).to_pylist()[0], documents, terms)
        wanted: dict[str | None, list] = {}
        for row in table.filter(pc.invert(has_documents)).drop_columns(["doc_ids", "lengths"]).to_pylist():
            bound = shard.add(row)
            if bound:
                for asker in row["askers"]:
                    wanted.setdefault(asker["item_id"], []).append((bound * asker["times"], row["term"], asker["times"]))
        found = [(item, shard.known[place], score) for item, lists in wanted.items() for place, score in shard.best(lists, k)]
        items, ids, scores = zip(*found) if found else ((), (), ())
        return pa.table({"item_id": pa.array(items, pa.string()), "doc_id": pa.array(ids, pa.int64()),
                         "score": pa.array(scores, pa.int64())})

    return run


def search(spark: SparkSession, path: str, items: DataFrame, k: int = 20) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents of the index at ``path`` for each of ``items``.

    Only documents with a score above 0 are returned.  Equal scores rank by
    ascending ``doc_id``, documents without one last.  A term's weight falls with
    the number of documents that hold it; what it adds grows with its count in
    the document and falls with the document's length.  Terms that an item
    repeats count as often.  Items without terms find nothing, and rows that
    share an ``item_id``, or have none, are searched as one item.
    """
    ship_package(spark)
    index = spark.read.schema(INDEX).parquet(path)
    shards = index.where("term IS NULL")
    size = shards.select(F.sum(F.size("lengths")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n))).first()
    documents, terms = size[0] or 0, size[1] or 1
    groups = 1 + items.count() // ITEMS_TOGETHER
    rows = items.select(F.col("item_id").cast("string").alias("item_id"), "text")
    asked = rows.mapInArrow(_item_terms, "item_id string, term long, times long").groupBy("item_id", "term").agg(
        F.sum("times").alias("times")).withColumn("items", F.pmod(F.xxhash64("item_id"), F.lit(groups)))
    asked = asked.groupBy("term", "items").agg(F.collect_list(F.struct("item_id", "times")).alias("askers"))
    lists = index.where("term IS NOT NULL")
    holders = lists.join(asked.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("holders").alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * documents + 2) / (2 * F.col("df") + 1))).cast("long")
    asked = asked.join(holders.select("term", weight.alias("weight")), "term")
    wanted = lists.drop("doc_ids", "lengths").join(asked, "term")
    everywhere = shards.select("shard", "doc_ids", "lengths",
                               F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("items"))
    found = wanted.unionByName(everywhere, allowMissingColumns=True).groupBy("shard", "items").applyInArrow(
        _search_shard(k, documents, terms), FOUND)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")
