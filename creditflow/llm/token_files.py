"""Token ids of a corpus as compressed byte planes, with a chunk index.

A token table is a folder of Parquet files, so any file system Spark writes
will hold it and a failed task leaves nothing behind.  Each row is a chunk of
whole documents.  The chunk's ids are cut into blocks of a fixed number; a
block's 4-byte ids are transposed into four planes (all lowest bytes, then all
second bytes, ...), and each plane is compressed with zstandard.  Similar bytes
then stand together: small ids leave the upper planes nearly empty.

The other columns are the chunk index: where the chunk stands (``part``,
``chunk``, ``first_id``), how many ids it has and the documents in it.  Reading
the index alone does not touch the planes.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditflow.llm.bpe import byte_letters, encode_texts, gathered, read_text_file, words_of
from creditflow.session import ship_package

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 18
PIECES_KEPT = 1_000_000
WORDS_TOGETHER = 1 << 15
TEXT_TOGETHER = 16 << 20
# White space as the vocabulary's word pattern knows it.
SPACE = (r"[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
         r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")
SCHEMA = ("part int, chunk int, first_id long, n_ids long, doc_ids array<bigint>, doc_lengths array<bigint>, "
          "block_ids int, plane_sizes array<int>, planes binary")


def pack_planes(ids: np.ndarray, block_ids: int = BLOCK_IDS) -> tuple[list[int], bytes]:
    """Compressed sizes of the byte planes of every block, and the planes one after the other."""
    compress = zstandard.ZstdCompressor(level=3).compress
    planes = [compress(np.ascontiguousarray(plane))
              for at in range(0, len(ids), block_ids)
              for plane in np.ascontiguousarray(ids[at:at + block_ids], "<u4").view(np.uint8).reshape(-1, 4).T]
    return [len(p) for p in planes], b"".join(planes)


def unpack_planes(sizes: list[int], planes: bytes) -> np.ndarray:
    """The ids that ``pack_planes`` was given."""
    expand, ends = zstandard.ZstdDecompressor().decompress, np.cumsum([0, *sizes]).tolist()
    blocks = [np.stack([np.frombuffer(expand(planes[ends[i + k]:ends[i + k + 1]]), np.uint8) for k in range(4)], axis=1)
              for i in range(0, len(sizes), 4)]
    return np.concatenate([b.reshape(-1).view("<u4") for b in blocks]) if blocks else np.empty(0, "<u4")


def joined_ranges(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The given ranges of ``values``, one after the other."""
    shift = starts - np.concatenate([[0], np.cumsum(lengths)[:-1]]) if len(lengths) else starts
    return values[np.repeat(shift, lengths) + np.arange(lengths.sum())]


class LibraryEncoder:
    """Encodes texts with the tokenizers library, each distinct piece between two spaces once.

    A space begins a word unless it stands inside or at the end of a longer run
    of white space, so most texts can be cut at every space.  Arrow cuts and
    numbers the pieces; the library merges the words of those not met before.
    The pieces met are kept for later texts, up to a fixed number.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.special = {t["content"]: t["id"] for t in json.loads(definition)["added_tokens"]}
        self.uneven = "|".join([rf"{SPACE} (?:{SPACE}|\z)", *map(re.escape, self.special)])
        # Words are handed over in the vocabulary's letters, one per line; 0xFF, which no text holds, stands between them.
        self.letters = {byte: letter for letter, byte in byte_letters().items()} | {0xFF: "\n"}
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.pre_tokenizer = pre_tokenizers.Split("\n", "removed")
        vocabulary = self.tokenizer.get_vocab()
        self.n_letters = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.n_letters[list(vocabulary.values())] = list(map(len, vocabulary))
        self.forget()

    def forget(self) -> None:
        """Start again without kept pieces."""
        self.pieces = pa.array([], pa.string())
        self.ids, self.ends = np.empty(0, "<u4"), np.zeros(1, np.int64)

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, and where each word's ids end, with a zero before."""
        ids, n_bytes = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for at in range(0, len(words), WORDS_TOGETHER):
            lines = []
            for first in range(at, min(at + WORDS_TOGETHER, len(words)), 256):
                raw = "\udcff".join(words[first:first + 256]).encode("utf-8", "surrogateescape")
                stops = np.flatnonzero(np.frombuffer(raw + b"\xff", np.uint8) == 0xFF)
                n_bytes.append(np.diff(stops, prepend=-1) - 1)
                lines.append(raw.decode("latin-1").translate(self.letters))
            found = self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)
            ids.append(np.array(list(chain.from_iterable(f.ids for f in found)), np.int64))
        row = np.concatenate(ids)
        ends = np.searchsorted(np.cumsum(self.n_letters[row]), np.cumsum(np.concatenate(n_bytes))) + 1
        return row.astype("<u4"), np.concatenate([[0], ends])

    def merge_packed(self, words: list[str]) -> list[bytes]:
        """Ids of each word as little-endian unsigned 32-bit integers."""
        ids, ends = self.merge(words)
        return [ids[a:b].tobytes() for a, b in zip(ends.tolist(), ends[1:].tolist())]

    def places(self, keys: pa.Array) -> np.ndarray:
        """Where each of the distinct ``keys`` stands among the kept pieces; those not met before are encoded."""
        known = pc.index_in(keys, value_set=self.pieces)
        if len(self.pieces) + known.null_count > PIECES_KEPT:
            self.forget()
            known = pc.index_in(keys, value_set=self.pieces)
        new = keys.filter(known.is_null())
        number: defaultdict[str, int] = defaultdict(count().__next__)
        rows = [[number[w] for w in words_of(key[1:] if key[:1] == " " else " " + key)] if key != " " else []
                for key in new.to_pylist()]
        ids, ends = self.merge(list(number))
        words = np.fromiter(chain.from_iterable(rows), np.int64)
        lengths = np.diff(ends)[words]
        row_ends = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum(np.fromiter(map(len, rows), np.int64))]
        place = known.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        place[place < 0] = np.arange(len(new)) + len(self.pieces)
        self.pieces = pa.concat_arrays([self.pieces, new])
        self.ends = np.concatenate([self.ends, row_ends + len(self.ids)])
        self.ids = np.concatenate([self.ids, joined_ranges(ids, ends[:-1][words], lengths)])
        return place

    def encode_even(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids and number of ids of texts that may be cut at every space."""
        cut = pc.split_pattern(texts, " ")
        pieces, bounds = cut.flatten().dictionary_encode(), cut.offsets.to_numpy().astype(np.int64)
        bounds -= bounds[0]
        # No space stands before a text's first piece.  Its key begins with one instead, which no other key does.
        heads = pa.array([" " + text.split(" ", 1)[0] for text in texts.to_pylist()], pa.string()).dictionary_encode()
        code = pieces.indices.to_numpy().astype(np.int64)
        code[bounds[:-1]] = heads.indices.to_numpy() + len(pieces.dictionary)
        place = self.places(pa.concat_arrays([pieces.dictionary, heads.dictionary]))[code]
        lengths = np.diff(self.ends)[place]
        return (joined_ranges(self.ids, self.ends[:-1][place], lengths),
                np.diff(np.concatenate([[0], np.cumsum(lengths)])[bounds]))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and the number of ids of each; a null text has none."""
        texts = texts.cast(pa.string()).fill_null("")
        uneven = pc.match_substring_regex(texts, self.uneven)
        ids, lengths = self.encode_even(texts.filter(pc.invert(uneven)))
        if not pc.any(uneven).as_py():
            return ids, lengths
        packed = encode_texts(texts.filter(uneven).to_pylist(), self.special, self.merge_packed)
        order = np.argsort(np.argsort(uneven.to_numpy(zero_copy_only=False), kind="stable"))
        lengths = np.concatenate([lengths, [len(p) // 4 for p in packed]]).astype(np.int64)
        starts = np.cumsum(lengths) - lengths
        ids = np.concatenate([ids, np.frombuffer(b"".join(packed), "<u4")])
        return joined_ranges(ids, starts[order], lengths[order]), lengths[order]


_loaded: dict[int, LibraryEncoder] = {}


def write_tokens(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 2) -> None:
    """Encode every text, append ``end_id`` to each document, and write the ids to ``path`` in doc_id order.

    Texts are put in order before they are encoded, so finding the ranges does
    not encode anything twice.  A null text is empty and still gets its end
    id; null ids come first, repeated ids follow each other in order of text.
    An empty table writes an empty token table.  ``path`` must not exist yet.
    """
    spark = docs.sparkSession
    ship_package(spark)
    definition = spark.sparkContext.broadcast(read_text_file(spark, tokenizer_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(definition.value)
        if key not in _loaded:
            _loaded.clear()
            _loaded[key] = LibraryEncoder(definition.value)
        encoder = _loaded[key]
        part, chunk, first = TaskContext.get().partitionId(), 0, 0
        for rows in gathered(batches, TEXT_TOGETHER):
            doc_ids = rows.column("doc_id").to_pylist()
            row, lengths = encoder.encode(rows.column("text").combine_chunks())
            row, lengths = np.insert(row, np.cumsum(lengths), end_id), lengths + 1
            ends = np.concatenate([[0], np.cumsum(lengths)])
            cuts = [0, *(np.flatnonzero(np.diff(ends[1:] // CHUNK_IDS)) + 1).tolist(), len(doc_ids)]
            for a, b in zip(cuts, cuts[1:]):
                ids = row[ends[a]:ends[b]]
                sizes, planes = pack_planes(ids)
                yield pa.RecordBatch.from_pylist([{
                    "part": part, "chunk": chunk, "first_id": first, "n_ids": len(ids), "doc_ids": doc_ids[a:b],
                    "doc_lengths": lengths[a:b].tolist(), "block_ids": BLOCK_IDS, "plane_sizes": sizes, "planes": planes,
                }], schema=pa.schema([("part", pa.int32()), ("chunk", pa.int32()), ("first_id", pa.int64()),
                                      ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                                      ("doc_lengths", pa.list_(pa.int64())), ("block_ids", pa.int32()),
                                      ("plane_sizes", pa.list_(pa.int32())), ("planes", pa.binary())]))
                chunk, first = chunk + 1, first + len(ids)

    ordered = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text"))
    ordered.mapInArrow(run, SCHEMA).write.option("compression", "none").parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token table: doc_id, start (ids before it), n_tokens and the CRC-32 of its ids."""
    ship_package(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, first, doc_ids, lengths, sizes, planes = (c[row].as_py() for c in batch.columns)
                packed, ends = unpack_planes(sizes, planes).tobytes(), np.cumsum([0, *lengths])
                sums = [zlib.crc32(packed[4 * a:4 * b]) for a, b in zip(ends.tolist(), ends[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(sums), pa.int32()), pa.array(doc_ids, pa.int64()), pa.array(ends[:-1] + first),
                     pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())],
                    ["part", "doc_id", "within", "n_tokens", "ids_crc32"])

    chunks = spark.read.schema(SCHEMA).parquet(path)
    docs = chunks.select("part", "first_id", "doc_ids", "doc_lengths", "plane_sizes", "planes").mapInArrow(
        run, "part int, doc_id long, within long, n_tokens long, ids_crc32 long")
    # One row per written file: its ids, and those of all files before it.
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    before = F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    return docs.join(parts, "part").select(
        "doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")
