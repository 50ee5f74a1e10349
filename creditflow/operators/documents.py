"""Stage and extraction-ledger operators: parsed documents, latest document per key,
stage inventory and stage/ledger reconciliation reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.functions.text import (
    first_hex_key, http_time_utc, is_hidden_name, ledger_time_utc, relative_name, suffix_key,
)

LEDGER_COLUMNS = [
    "file_name", "file_url", "reference_hash", "extracted_layout", "processed_at",
    "file_size", "last_modified", "content_length", "processing_status",
]
PROCESSED = "PROCESSED"
FAILED = "FAILED"
KEY_MODES = ("first_hex", "suffix", "content")


def with_ledger_times(ledger: DataFrame) -> DataFrame:
    """The ledger with ``processed_at`` read from its ``-0800`` text into a UTC TIMESTAMP_NTZ."""
    return ledger.withColumn("processed_at", ledger_time_utc(F.col("processed_at")))


def parsed_documents(ledger: DataFrame) -> DataFrame:
    """Ledger rows whose status is exactly ``PROCESSED`` (repeats and empty text kept), times in UTC."""
    return with_ledger_times(ledger.where(F.col("processing_status") == PROCESSED)).select(*LEDGER_COLUMNS)


def ledger_normalize(ledger: DataFrame) -> DataFrame:
    """Distinct ledger rows with real UTC timestamps for the attempt and the listing time."""
    distinct = ledger.select(*LEDGER_COLUMNS).distinct()
    return distinct.select(
        "file_name", "file_url", "reference_hash", "extracted_layout",
        ledger_time_utc(F.col("processed_at")).alias("processed_at"),
        "file_size", "last_modified",
        http_time_utc(F.col("last_modified")).alias("modified_at"),
        "content_length", "processing_status",
    )


def stage_listing(files: DataFrame, stage_address: str = "@") -> DataFrame:
    """The stage as the extraction job lists it: relative name, size, listing time and address.

    ``files`` has ``name`` (``<stage>/<path>``), ``size``, ``last_modified`` and
    ``content``; the content column is carried but only read if a consumer uses it.
    """
    return files.select(
        relative_name(F.col("name")).alias("file_name"),
        F.col("name"),
        F.col("size"),
        F.col("last_modified"),
        F.concat(F.lit(stage_address), F.col("name")).alias("file_url"),
        F.col("content"),
    )


def content_keys(files: DataFrame) -> DataFrame:
    """(relative file name, lower-case hex SHA-256 of the staged bytes)."""
    return files.select(relative_name(F.col("name")).alias("file_name"),
                        F.sha2(F.col("content"), 256).alias("doc_key"))


def with_doc_key(parsed: DataFrame, key_mode: str = "first_hex", files: DataFrame | None = None) -> DataFrame:
    """Attach the document key used to match applications; rows without a key are dropped."""
    if key_mode == "first_hex":
        keyed = parsed.withColumn("doc_key", first_hex_key(F.col("file_name")))
    elif key_mode == "suffix":
        keyed = parsed.withColumn("doc_key", suffix_key(F.col("file_name")))
    elif key_mode == "content":
        if files is None:
            raise ValueError("key_mode='content' needs the staged files")
        keyed = parsed.join(content_keys(files), "file_name", "inner")
    else:
        raise ValueError(f"key_mode must be one of {KEY_MODES}")
    return keyed.where(F.col("doc_key").isNotNull())


def latest_document(parsed: DataFrame, key_mode: str = "first_hex", files: DataFrame | None = None,
                    columns: tuple[str, ...] | None = None) -> DataFrame:
    """Newest parsed row per document key: greatest ``processed_at``, then greatest ``file_name``.

    Written as a max-of-struct aggregate rather than a ranking window, so Spark
    combines candidates map-side before the shuffle and a key held by many rows
    never lands whole in one task.  Exact repeats are the same candidate.
    ``columns`` limits the ledger columns carried (all by default), so the scan
    reads only what the caller needs.
    """
    wanted = list(columns or LEDGER_COLUMNS)
    keyed = with_doc_key(parsed.select(*dict.fromkeys([*wanted, "processed_at", "file_name"])), key_mode, files)
    rest = [c for c in wanted if c not in ("processed_at", "file_name")]
    best = keyed.groupBy("doc_key").agg(
        F.max(F.struct("processed_at", "file_name", *rest)).alias("doc"))
    return best.select("doc_key", *[F.col(f"doc.{c}").alias(c) for c in wanted])


def stage_inventory(files: DataFrame) -> DataFrame:
    """Every staged file as the extraction job sees it, with readability flags and hashes."""
    name = relative_name(F.col("name"))
    return files.select(
        name.alias("file_name"),
        "size",
        "last_modified",
        http_time_utc(F.col("last_modified")).alias("modified_at"),
        F.sha2(F.concat(name, F.col("size").cast("string"), F.col("last_modified")), 256).alias("reference_hash"),
        (F.col("size") == 0).alias("empty"),
        is_hidden_name(F.col("name")).alias("hidden"),
        F.sha2(F.col("content"), 256).alias("content_hash"),
    )


def _ledger_status_by_name(ledger: DataFrame) -> DataFrame:
    """Per ledger file name: attempts, successes and failures (pre-aggregated before any join)."""
    return ledger.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("processing_status") == PROCESSED, 1)).alias("processed"),
        F.count(F.when(F.col("processing_status") == FAILED, 1)).alias("failed"),
    )


def ledger_file_counts(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Ledger attempts per staged file (0 when never attempted), split by outcome."""
    staged = files.select(relative_name(F.col("name")).alias("file_name"))
    counts = _ledger_status_by_name(ledger)
    return staged.join(counts, "file_name", "left").select(
        "file_name",
        F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
        F.coalesce("processed", F.lit(0)).cast("bigint").alias("processed"),
        F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed"),
    )


def extraction_retry_candidates(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Staged files with no successful extraction: never attempted, or attempted only with failures."""
    staged = files.select(relative_name(F.col("name")).alias("file_name"), "size", "last_modified")
    failures = (with_ledger_times(ledger)
                .groupBy("file_name")
                .agg(F.count(F.lit(1)).alias("attempts"),
                     F.count(F.when(F.col("processing_status") == PROCESSED, 1)).alias("processed"),
                     F.max(F.when(F.col("processing_status") == FAILED,
                                  F.struct("processed_at", "extracted_layout"))).alias("last_failure")))
    return (staged.join(failures, "file_name", "left")
            .where(F.coalesce("processed", F.lit(0)) == 0)
            .select("file_name", "size", "last_modified",
                    (F.coalesce("attempts", F.lit(0)) > 0).alias("previously_failed"),
                    F.col("last_failure.extracted_layout").alias("last_error")))


def stale_extractions(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Staged files whose ledger rows all describe another size or listing time than the stage now shows."""
    staged = files.select(relative_name(F.col("name")).alias("file_name"),
                          F.col("size").alias("staged_size"), F.col("last_modified").alias("staged_modified"))
    seen_versions = ledger.select("file_name", F.col("file_size").alias("staged_size"),
                                  F.col("last_modified").alias("staged_modified")).distinct()
    latest = with_ledger_times(ledger).groupBy("file_name").agg(
        F.max(F.struct("processed_at", "reference_hash", "file_size", "last_modified")).alias("latest"))
    return (staged
            .join(seen_versions, ["file_name", "staged_size", "staged_modified"], "left_anti")
            .join(latest, "file_name", "inner")
            .select("file_name", "staged_size", "staged_modified",
                    F.col("latest.file_size").alias("ledger_size"),
                    F.col("latest.last_modified").alias("ledger_modified")))


def stage_ledger_reconciliation(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Counts of names that are processed, failed, unseen (staged only) or only in the ledger."""
    staged = files.select(relative_name(F.col("name")).alias("file_name"), F.col("size"),
                          F.lit(True).alias("staged"))
    counts = _ledger_status_by_name(ledger)
    state = (F.when(F.col("staged").isNull(), F.lit("ledger_only"))
             .when(F.col("attempts").isNull(), F.lit("unseen"))
             .when(F.col("processed") > 0, F.lit("processed"))
             .otherwise(F.lit("failed")))
    return (staged.join(counts, "file_name", "full_outer")
            .groupBy(state.alias("state"))
            .agg(F.count(F.lit(1)).alias("files"),
                 F.sum("size").cast("bigint").alias("staged_bytes")))


def extraction_failure_summary(ledger: DataFrame) -> DataFrame:
    """Failures by error text: attempts, files hit, first and last time, files never fixed."""
    distinct = with_ledger_times(ledger.select(*LEDGER_COLUMNS).distinct())
    ever_processed = (ledger.where(F.col("processing_status") == PROCESSED)
                      .select("file_name").distinct().withColumn("fixed", F.lit(True)))
    failed = distinct.where(F.col("processing_status") == FAILED)
    per_file = (failed.groupBy("extracted_layout", "file_name")
                .agg(F.count(F.lit(1)).alias("attempts"),
                     F.min("processed_at").alias("first_at"),
                     F.max("processed_at").alias("last_at"))
                .join(ever_processed, "file_name", "left"))
    return per_file.groupBy(F.col("extracted_layout").alias("error")).agg(
        F.sum("attempts").cast("bigint").alias("attempts"),
        F.count(F.lit(1)).alias("files"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.count(F.when(F.col("fixed").isNull(), 1)).alias("still_unprocessed"),
    )


def orphan_statement_files(files: DataFrame, applications: DataFrame) -> DataFrame:
    """Staged files whose content hash no application carries."""
    hashes = applications.where(F.col("file_hash").isNotNull()).select(F.col("file_hash").alias("content_hash")).distinct()
    staged = files.select(relative_name(F.col("name")).alias("file_name"), "size", "last_modified",
                          F.sha2(F.col("content"), 256).alias("content_hash"))
    return staged.join(hashes, "content_hash", "left_anti").select("file_name", "size", "last_modified")
