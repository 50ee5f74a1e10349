"""The named corpus queries: each applies one operator to a whole table under ``data_dir``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.llm import (
    bpe, decontamination, exact_copies, line_cleaning, page_text, passages, ranked_search, simhash, site_quality,
    suffix_dedup, token_files, toxicity)
from creditflow.session import checkpoint_root


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(read(spark, data_dir, "documents"), shingle_words=3, distance=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def tokenizer_path() -> str:
    """The vocabulary the queries encode with, from the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and return each document's place and checksum, read back from them."""
    path = f"{checkpoint_root(spark)}/token-files/{uuid.uuid4().hex}"
    token_files.write_tokens(read(spark, data_dir, "documents"), tokenizer_path(), path, end_id=2)
    return token_files.read_documents(spark, path)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of its ids and of the decoded text."""
    encoded = bpe.encode_documents(read(spark, data_dir, "documents"), tokenizer_path())
    decoded = bpe.decode_documents(encoded, tokenizer_path())
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents contain benchmark passages, how many of their words, and from which items."""
    found = decontamination.contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in repeated passages, and a digest of the words that remain."""
    cleaned = passages.remove_repeated_passages(read(spark, data_dir, "documents"), window=35)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of each document an earlier one already holds, and a digest of the rest."""
    cleaned = suffix_dedup.remove_earlier_strings(read(spark, data_dir, "documents"), length=50)
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    found = page_text.extract_main_text(read(spark, data_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a network that learns from two thirds of the labelled ones."""
    docs = read(spark, data_dir, "documents")
    scored = toxicity.score_documents(docs, toxicity.train_on(docs, read(spark, data_dir, "labels")))
    return scored.select("doc_id", toxicity.held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document and whether it survives line-by-line cleaning."""
    return line_cleaning.clean_lines(read(spark, data_dir, "documents")).drop("text")


def site_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document from its text, its source and the source's documents in its language."""
    return site_quality.judge_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts, and how many there are."""
    found = exact_copies.find_copies(read(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    path = f"{checkpoint_root(spark)}/lexical-index/{uuid.uuid4().hex}"
    ranked_search.build_index(read(spark, data_dir, "documents"), path)
    return ranked_search.search(spark, path, read(spark, data_dir, "benchmark"), k=20)
