"""A training corpus from raw documents: each stage works on what the one before kept.

Stages take (spark, docs, data_dir) and return a DataFrame.  ``run`` writes
each result as a table in the shared checkpoint folder and reads it back, so a
lost executor never repeats an earlier stage.  All stages but the last return
the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from creditflow.llm import bpe, decontamination, passages, simhash, toxicity
from creditflow.llm.queries import read, tokenizer_path
from creditflow.session import checkpoint_root


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the toxicity network rejects."""
    return toxicity.without_toxic(docs, read(spark, data_dir, "labels"), threshold=0.7)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return simhash.first_of_each(docs, shingle_words=3, distance=2)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 35 words or more that occur more than once; every document stays, even if no text is left."""
    return passages.cut_passages(docs, window=35)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that contain benchmark passages."""
    return decontamination.without_benchmark_text(docs, read(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every remaining document, packed as little-endian unsigned 32-bit integers."""
    return bpe.encode_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_benchmark_text),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``data_dir`` and return the last one's table."""
    docs = read(spark, data_dir, "documents")
    folder = f"{checkpoint_root(spark)}/corpus/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
