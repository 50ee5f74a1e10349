"""Named queries over the document stage and the extraction ledger, and the derived-table refreshes."""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.operators import documents as docs
from creditflow.operators.extraction import ADDED_LEDGER, extraction_batch, run_report, utf8_extractor
from creditflow.operators.identity import identity_transform
from creditflow.plans import common
from creditflow.sources import tables


def run_time() -> dt.datetime:
    """The run's clock reading (UTC, without zone), taken once so every row of a run shares it."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def run_id() -> str:
    return f"{run_time():%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:6]}"


def identity_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the identity table: text ids, renamed contact column, numeric loan amounts."""
    return common.table_store(spark).replace("identity", identity_transform(tables.applications(spark, data_dir)))


def parsed_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the parsed table: ledger rows extracted successfully, times in UTC."""
    return common.table_store(spark).replace("parsed", docs.parsed_documents(tables.ocr_ledger(spark, data_dir)))


def application_statement_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the joined table: each application with its latest statement by the short hash key."""
    return common.table_store(spark).replace("joined", common.matched(spark, data_dir, "first_hex"))


def application_statement_match_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match on the hash written just before ``.pdf``, so digits in company names do not break matching."""
    return common.matched(spark, data_dir, "suffix")


def application_statement_match_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match on the full content hash of the staged file, avoiding short-key collisions."""
    return common.matched(spark, data_dir, "content")


def stage_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged file as the extraction job sees it."""
    return docs.stage_inventory(tables.statement_files(spark, data_dir))


def ledger_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger with real timestamps and without rows written twice."""
    return common.table_store(spark).replace("ledger_normalized", docs.ledger_normalize(tables.ocr_ledger(spark, data_dir)))


def ledger_file_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger attempts per staged file, zero when never attempted."""
    return docs.ledger_file_counts(tables.statement_files(spark, data_dir), tables.ocr_ledger(spark, data_dir))


def extraction_retry_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged files a retry run would extract."""
    return docs.extraction_retry_candidates(tables.statement_files(spark, data_dir), tables.ocr_ledger(spark, data_dir))


def stale_extractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged files changed since their ledger extraction."""
    return docs.stale_extractions(tables.statement_files(spark, data_dir), tables.ocr_ledger(spark, data_dir))


def stage_ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage names by ledger state: processed, failed, unseen, or only in the ledger."""
    return docs.stage_ledger_reconciliation(tables.statement_files(spark, data_dir), tables.ocr_ledger(spark, data_dir))


def extraction_failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extraction failures grouped by error text."""
    return docs.extraction_failure_summary(tables.ocr_ledger(spark, data_dir))


def orphan_statement_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged files no application refers to by content hash."""
    return docs.orphan_statement_files(tables.statement_files(spark, data_dir), tables.applications(spark, data_dir))


def run_table(job: str, data_dir: str) -> str:
    """Name of the table with all rows that a job has added for one source folder."""
    return f"{job}-{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:12]}"


def extraction_run(spark: SparkSession, data_dir: str, job: str, retry_failed: bool = False,
                   files: DataFrame | None = None) -> DataFrame:
    """Extract what neither the ledger nor an earlier run of this job has, and return all rows the job has added."""
    store, name, seen = common.table_store(spark), run_table(job, data_dir), ("file_name", "processing_status")
    ledger = tables.ocr_ledger(spark, data_dir).select(*seen).unionByName(store.read_appended(name, ADDED_LEDGER).select(*seen))
    rows = extraction_batch(files or tables.statement_files(spark, data_dir), ledger, utf8_extractor, run_time(),
                            retry_failed=retry_failed)
    written = store.append(name, rows, run_id())
    logging.getLogger(__name__).info(run_report(written).first()["message"])
    return store.read_appended(name, ADDED_LEDGER)


def statement_extraction_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every staged file that has no ledger row yet; returns the audit rows of all runs so far."""
    return extraction_run(spark, data_dir, "statement_extraction", retry_failed=False)


def extraction_run_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every staged file that the ledger as given does not name, and report the run in one row."""
    rows = extraction_batch(tables.statement_files(spark, data_dir), tables.ocr_ledger(spark, data_dir), utf8_extractor, run_time())
    return run_report(common.table_store(spark).append(run_table("reported_extraction", data_dir), rows, run_id()))


def extraction_retry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract again every staged file that never succeeded; returns the newest retry row of each file."""
    rows = extraction_run(spark, data_dir, "extraction_retry", retry_failed=True)
    newest = F.max(F.struct("processed_at", *[c for c in rows.columns if c != "processed_at"])).alias("row")
    return rows.groupBy("file_name").agg(newest).select(*[F.col(f"row.{c}").alias(c) for c in rows.columns])


def latest_statement_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest successfully extracted document per short document key."""
    return docs.latest_document(docs.parsed_documents(tables.ocr_ledger(spark, data_dir)), "first_hex")

