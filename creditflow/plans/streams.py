"""Named streaming queries: each drains its stream over a data folder and returns the resulting table.

The sources are the raw tables read as streams of arriving Parquet files; the
jobs keep their progress in a checkpoint derived from the folder, so running a
query again resumes instead of starting over and returns the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditflow.operators.extraction import utf8_extractor
from creditflow.plans import common
from creditflow.sources import tables
from creditflow.streaming import extraction, intake, matching, monitor, retention
from creditflow.streaming.common import drain, job_locations, table_stream

DRAIN = {"availableNow": True}


def statement_extraction_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows added by the extraction stream once every staged file has been seen."""
    checkpoint, store = job_locations(spark, "statement_extraction_stream", data_dir)
    files = table_stream(spark, data_dir, "statement_files")
    drain(extraction.stream_extraction(files, tables.ocr_ledger(spark, data_dir), store, checkpoint,
                                       utf8_extractor, DRAIN))
    return extraction.added_rows(store)


def intake_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications appended by the intake stream once every post has been seen."""
    checkpoint, store = job_locations(spark, "intake_stream", data_dir)
    posts = table_stream(spark, data_dir, "submissions")
    drain(intake.stream_intake(posts, tables.applications(spark, data_dir), store, checkpoint,
                               common.stage_dir(spark), DRAIN))
    return intake.added_rows(store).select(
        "post_id", "id", "company_name", "business_type", "loan_amount", "financial_statement_path", "file_hash",
        "created_at")


def extraction_status_monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly extraction outcome counts once every ledger row has been seen."""
    checkpoint, store = job_locations(spark, "extraction_status_monitor_stream", data_dir)
    drain(monitor.stream_status_monitor(table_stream(spark, data_dir, "ocr_ledger"), store, checkpoint, DRAIN))
    return monitor.current_counts(store)


def joined_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current joined table kept by the incremental matching stream."""
    checkpoint, store = job_locations(spark, "joined_upsert_stream", data_dir)
    drain(matching.stream_matching(table_stream(spark, data_dir, "loan_applications"),
                                   table_stream(spark, data_dir, "ocr_ledger"), store, checkpoint, False, DRAIN))
    return matching.current_joined(store)


def factsheet_incremental_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current factsheet kept by the incremental matching and scoring stream."""
    checkpoint, store = job_locations(spark, "factsheet_incremental_stream", data_dir)
    drain(matching.stream_matching(table_stream(spark, data_dir, "loan_applications"),
                                   table_stream(spark, data_dir, "ocr_ledger"), store, checkpoint, True, DRAIN))
    return matching.current_factsheet(store)


def stream_folder_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folders of the streaming jobs' tables that can be removed without changing what readers see."""
    return retention.removable_folders(tables.stream_folders(spark, data_dir))
