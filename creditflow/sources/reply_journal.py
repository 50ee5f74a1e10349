"""Replies of a language model, kept per model name and prompt hash as soon as they arrive.

Tasks write what they have received into small Parquet files, also when the job
then fails.  The next job reads them back and asks only the prompts that are
missing.  A file gets its final name once it is whole.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.sources.store import arrow_uri, file_exists

SCHEMA = "prompt_key string, reply string"


class ReplyJournal:
    """The replies of one model under one shared folder."""

    def __init__(self, spark: SparkSession, root: str, model: str):
        self.spark = spark
        # A model's name may hold characters that paths give a meaning to; its hash keeps such names apart.
        readable, digest = re.sub("[^A-Za-z0-9-]", "-", model), hashlib.sha256(model.encode()).hexdigest()[:8]
        self.folder = f"{arrow_uri(spark, root)}/model-{readable}-{digest}"

    def read(self) -> DataFrame:
        """One reply per prompt key; of several, from jobs at the same time, always the same one."""
        if not file_exists(self.spark, self.folder):
            return self.spark.createDataFrame([], SCHEMA)
        kept = self.spark.read.schema(SCHEMA).parquet(self.folder)
        return kept.groupBy("prompt_key").agg(F.min("reply").alias("reply"))

    def writer(self) -> Callable[[list[str], list[str | None]], None]:
        """A function for tasks that stores keys and their replies; prompts without a reply are left to be asked again."""
        folder = self.folder

        def write(keys: list[str], replies: list[str | None]) -> None:
            import pyarrow.fs as pafs
            import pyarrow.parquet as pq

            rows = [(key, reply) for key, reply in zip(keys, replies) if reply is not None]
            if not rows:
                return
            files, base = pafs.FileSystem.from_uri(folder)
            files.create_dir(base, recursive=True)
            name = uuid.uuid4().hex
            columns = [pa.array(column, pa.string()) for column in zip(*rows)]
            pq.write_table(pa.table(columns, ["prompt_key", "reply"]), f"{base}/.{name}", filesystem=files)
            files.move(f"{base}/.{name}", f"{base}/{name}.parquet")

        return write
