"""Statement extraction: staged bytes to layout text, one audit (ledger) row per attempted file.

The extractor is a plain Python callable ``extractor(content: bytes, mode: str)``
returning the text, ``None`` for "no result", or raising for a bad file.  It runs
inside ``mapInPandas`` on the executors, one Arrow batch of files at a time, and
each file is wrapped in its own ``try`` so one bad file never fails the run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditflow.functions.text import relative_name
from creditflow.operators.documents import FAILED, PROCESSED, stage_listing
from creditflow.session import ship_package
from creditflow.sources.keyed_log import only_keys
from creditflow.sources.tables import OCR_LEDGER

Extractor = Callable[[bytes, str], "str | None"]
ADDED_LEDGER = T.StructType([
    T.StructField(f.name, T.TimestampNTZType() if f.name == "processed_at" else f.dataType)
    for f in OCR_LEDGER.fields
])


def utf8_extractor(content: bytes, mode: str = "layout") -> str:
    """Stand-in extractor for text statements: the bytes decoded as UTF-8.

    Raises ``ValueError('corrupt document')`` when the bytes are not valid UTF-8.
    """
    try:
        return bytes(content).decode("utf-8")
    except UnicodeDecodeError:
        raise ValueError("corrupt document") from None


def pdf_layout_extractor(content: bytes, mode: str = "layout") -> str:
    """Text of a statement that is UTF-8 text, also under a ``.pdf`` name.

    A real PDF raises ``no PDF parser installed`` (a FAILED ledger row, never a
    failed run); pass an extractor of your own to read those.
    """
    data = bytes(content)
    if not data.startswith(b"%PDF"):
        return utf8_extractor(data, mode)
    raise ValueError("no PDF parser installed")


def document_extract(files: DataFrame, extractor: Extractor, mode: str = "layout",
                     carry: tuple[str, ...] = ("file_name",)) -> DataFrame:
    """Rows with ``content`` to the ``carry`` columns plus ``text`` and ``error`` (one of them set, or neither).

    The bytes are dropped as soon as they are read, so only text leaves the task.
    """
    schema = T.StructType([files.schema[c] for c in carry] + [
        T.StructField("text", T.StringType()), T.StructField("error", T.StringType())])

    def extract(batches):
        for pdf in batches:
            texts, errors = [], []
            for content in pdf["content"]:
                try:
                    texts.append(extractor(content, mode) if content is not None else None)
                    errors.append(None)
                except Exception as exc:
                    texts.append(None)
                    errors.append(str(exc))
            out = pdf[list(carry)].copy()
            out["text"] = texts
            out["error"] = errors
            yield out

    ship_package(files.sparkSession)
    return files.select(*carry, "content").mapInPandas(extract, schema)


def ledger_rows(extracted: DataFrame, now: dt.datetime) -> DataFrame:
    """Audit rows for extracted files: status, text or error, size, times, text length and reference hash."""
    status = F.when(F.col("text").isNotNull(), F.lit(PROCESSED)).otherwise(F.lit(FAILED))
    layout = (F.when(F.col("text").isNotNull(), F.col("text"))
              .when(F.col("error").isNotNull(), F.concat(F.lit("Error: "), F.col("error")))
              .otherwise(F.lit("")))
    return extracted.select(
        "file_name", "file_url",
        F.sha2(F.concat(F.col("file_name"), F.col("size").cast("string"), F.col("last_modified")), 256)
        .alias("reference_hash"),
        layout.alias("extracted_layout"),
        F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz").alias("processed_at"),
        F.col("size").alias("file_size"),
        "last_modified",
        F.length(layout).cast("bigint").alias("content_length"),
        status.alias("processing_status"),
    )


def unprocessed_files(listing: DataFrame, ledger: DataFrame, retry_failed: bool = False) -> DataFrame:
    """Staged files to extract: names absent from the ledger, or (``retry_failed``) without a success."""
    seen = ledger.where(F.col("processing_status") == PROCESSED) if retry_failed else ledger
    return listing.join(seen.select("file_name").distinct(), "file_name", "left_anti")


def files_to_extract(files: DataFrame, ledger: DataFrame, retry_failed: bool = False) -> DataFrame:
    """The rows of ``files`` (a stage listing with ``content``) that ``unprocessed_files`` names.

    Names are compared first, without the bytes.  A few new names then become a
    filter on the scan, so neither the bytes of known files nor those of new ones
    are shuffled.
    """
    names = files.where(F.col("name").isNotNull()).select("name", relative_name(F.col("name")).alias("file_name"))
    return only_keys(files, "name", unprocessed_files(names, ledger, retry_failed).select("name"))


def extraction_batch(files: DataFrame, ledger: DataFrame, extractor: Extractor, now: dt.datetime, mode: str = "layout",
                     retry_failed: bool = False, stage_address: str = "@") -> DataFrame:
    """The ledger rows one extraction run appends: list, skip seen names, extract, record at time ``now``."""
    listing = stage_listing(files_to_extract(files, ledger, retry_failed), stage_address)
    extracted = document_extract(listing, extractor, mode, carry=("file_name", "file_url", "size", "last_modified"))
    return ledger_rows(extracted, now)


def run_report(rows: DataFrame) -> DataFrame:
    """One row about a run that added ``rows`` to the ledger: its message, and how many files it read and failed to read.

    Failures count as processed.
    """
    failed = F.count_if(F.col("processing_status") == FAILED)
    return rows.agg(F.count(F.lit(1)).alias("new_files"), failed.alias("failed_files")).select(
        F.format_string("Processed %d new file(s).", "new_files").alias("message"), "new_files", "failed_files")
