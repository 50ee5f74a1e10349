"""Continuous extraction: keep the ledger current as statements land on the stage.

Each micro-batch of newly listed files is compared with the starting ledger and
with what this job already added, then extracted and written.  Added rows are
kept sorted by file name, so the comparison opens only the parts of the table
whose names are near those of the batch.  A replayed batch skips only the
earlier batches and replaces its own rows, so it neither loses a file nor
adds a second row for one; a file overwritten under a name already seen is
never read again, by the file source and by the comparison.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditflow.operators.documents import stage_listing
from creditflow.operators.extraction import ADDED_LEDGER, Extractor, document_extract, ledger_rows, unprocessed_files
from creditflow.sources.keyed_log import KeyedLog, only_keys
from creditflow.sources.store import TableStore

SINK = "ledger_added"


def added_log(store: TableStore, fan: int = 8) -> KeyedLog:
    return KeyedLog(store, SINK, ADDED_LEDGER, "file_name", "reference_hash", fan=fan)


def stream_extraction(files: DataFrame, ledger: DataFrame, store: TableStore, checkpoint: str,
                      extractor: Extractor, trigger: dict | None = None, stage_address: str = "@",
                      fan: int = 8) -> StreamingQuery:
    """Start the extraction stream over ``files`` (a streaming stage listing with content).

    ``trigger`` defaults to polling about every minute; pass ``{"availableNow": True}``
    to process what is there and stop.  ``fan`` is the number of sorted runs
    that gather before they are merged (0 never merges).
    """
    starting_names = ledger.select("file_name")

    def process(batch: DataFrame, batch_id: int) -> None:
        added = added_log(store, fan)
        listing = stage_listing(batch, stage_address).dropDuplicates(["file_name"])
        names = listing.select("file_name").where(F.col("file_name").isNotNull())
        seen = only_keys(starting_names, "file_name", names).unionByName(
            added.rows_of(names, without_batch=batch_id).select("file_name"))
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        extracted = document_extract(unprocessed_files(listing, seen), extractor,
                                     carry=("file_name", "file_url", "size", "last_modified"))
        added.write(ledger_rows(extracted, now), batch_id)
        added.merge()

    return (files.writeStream
            .foreachBatch(process)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 minute"}))
            .start())


def added_rows(store: TableStore) -> DataFrame:
    """Every ledger row the stream has added so far."""
    return added_log(store).read()
