"""Byte-pair encoding and token files against the tokenizers library."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from creditflow.llm import bpe, token_files
from tests.llm.samples import documents, texts

ODD = ["<|endoftext|> a<|endoftext|>", "don't  stop   we'll\n\n x ", " lead", "tail ", "  wide", "aaaa" * 50, "12345 67,890.",
       "<s>x</s><pad>", "\r\n\t mixed \x0b", "ﬁ ½ Ⅷ", "�‍"]


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def rows():
    found = texts()
    return found + [(10_000 + i, t) for i, t in enumerate(ODD)]


@pytest.fixture(scope="module")
def library(vocabulary):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def test_encoding_and_decoding_match_the_library(spark, vocabulary, rows, library):
    encoded = bpe.encode_documents(documents(spark, rows), vocabulary)
    got = {r["doc_id"]: (np.frombuffer(r["ids"], "<u4").tolist(), r["n_tokens"], r["text"])
           for r in bpe.decode_documents(encoded, vocabulary).collect()}
    for doc, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[doc] == (ids, len(ids), library.decode(ids, skip_special_tokens=False)), text


def test_token_files_give_every_document_back(spark, vocabulary, rows, library, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_tokens(documents(spark, rows), vocabulary, path)
    got = {r["doc_id"]: (r["start"], r["n_tokens"], r["ids_crc32"]) for r in token_files.read_documents(spark, path).collect()}
    start = 0
    for doc, text in sorted(rows):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert got[doc] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_spaces_and_special_tokens_anywhere(vocabulary, library):
    with open(vocabulary, encoding="utf-8") as file:
        encoder = token_files.LibraryEncoder(file.read())
    parts = [" ", "  ", "\n", "\t", "\r\n", "\x1c", "\x85", "\u00a0", "\u200b", "\u3000", "a", "Bc", "é", "漢字", "😀", "12", "'s",
             "don't", "...", ",", "<|endoftext|>"]
    choose = random.Random(5)
    for _ in range(30):
        made = [None, "", *("".join(choose.choices(parts, k=choose.randrange(12))) for _ in range(100))]
        ids, lengths = encoder.encode(pa.array(made))
        for text, end, n in zip(made, np.cumsum(lengths), lengths):
            assert ids[end - n:end].tolist() == library.encode(text or "", add_special_tokens=False).ids, text


def test_kept_pieces_are_bounded(vocabulary, library, monkeypatch):
    monkeypatch.setattr(token_files, "PIECES_KEPT", 4)
    with open(vocabulary, encoding="utf-8") as file:
        encoder = token_files.LibraryEncoder(file.read())
    for text in ("one two three", "two three four", "five six seven eight nine", "one nine"):
        assert encoder.encode(pa.array([text]))[0].tolist() == library.encode(text, add_special_tokens=False).ids


def test_missing_and_repeated_ids(spark, vocabulary, library, tmp_path):
    rows = [(None, "no id"), (None, None), (3, "same row"), (3, "same row"), (3, "another text"), (1, "")]
    path = str(tmp_path / "tokens")
    token_files.write_tokens(documents(spark, rows), vocabulary, path)
    start = 0
    found = token_files.read_documents(spark, path).orderBy("start").collect()
    for (doc, text), got in zip(sorted(rows, key=lambda r: (r[0] or 0, r[1] or "")), found, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert tuple(got) == (doc, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    encoded = bpe.encode_documents(documents(spark, rows), vocabulary).collect()
    assert sorted((r["doc_id"] or 0, r["n_tokens"]) for r in encoded) == sorted(
        (doc or 0, len(library.encode(text or "", add_special_tokens=False).ids)) for doc, text in rows)


def test_planes_round_trip():
    ids = np.random.default_rng(1).integers(0, 1 << 32, 1000).astype("<u4")
    for n in (0, 1, 7, 1000):
        assert (token_files.unpack_planes(*token_files.pack_planes(ids[:n], block_ids=7)) == ids[:n]).all()


def test_empty_table(spark, vocabulary, tmp_path):
    none = documents(spark, [])
    assert bpe.encode_documents(none, vocabulary).count() == 0
    token_files.write_tokens(none, vocabulary, str(tmp_path / "none"))
    assert token_files.read_documents(spark, str(tmp_path / "none")).count() == 0
