"""Shared pieces of the streaming jobs: sources, locations and draining."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from creditflow.session import checkpoint_root, tables_root
from creditflow.sources.stage import stage_rows
from creditflow.sources.store import TableStore, file_exists
from creditflow.sources.tables import SCHEMAS


BINARY_FILE = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw table read as a stream of what arrives as ``<name>*.parquet`` in ``folder``.

    Each of these is one Parquet file or, as Spark writes tables, a folder of
    part files.  New files dropped into ``folder`` (for example
    ``ocr_ledger-000123.parquet``) or into such a table folder are picked up by
    later micro-batches; files already seen are never read again.
    """
    if not file_exists(spark, folder):  # Spark takes a pattern that matches nothing for a table still to arrive
        raise FileNotFoundError(f"no folder {folder} to watch for {name}")
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def stage_stream(spark: SparkSession, stage_dir: str, stage_name: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stage folder read as a stream of newly landed files, in the stage listing shape.

    Spark's file source remembers every path it has read, so a file overwritten
    under a name already seen is not read again.
    """
    reader = (spark.readStream.format("binaryFile").option("recursiveFileLookup", "true")
              .schema(BINARY_FILE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return stage_rows(reader.load(stage_dir.rstrip("/")), stage_dir, stage_name)


# The layout of each job's stored state, where it is not the first one.
LAYOUTS = {"joined_upsert_stream": 2, "factsheet_incremental_stream": 2, "statement_extraction_stream": 2}


def job_locations(spark: SparkSession, job: str, source: str) -> tuple[str, TableStore]:
    """(checkpoint folder, output table store) of a streaming job reading ``source``.

    Both are derived from the job name, the layout of its state and the source
    location, so running the same job over the same source again resumes from
    its checkpoint, in later releases too.  Raise a job's number in ``LAYOUTS``
    only when its stored state changes shape.
    """
    tag = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:12]
    folder = f"streams/{job}-layout{LAYOUTS.get(job, 1)}-{tag}"
    checkpoint = f"{checkpoint_root(spark)}/{folder}"
    store = TableStore(spark, f"{tables_root(spark)}/{folder}")
    return checkpoint, store


def batch_folder(batch_id: int) -> str:
    """Batch folder names sort in batch order."""
    return f"{batch_id:012d}"


def drain(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything and stop; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
