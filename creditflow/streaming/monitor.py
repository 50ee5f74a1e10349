"""Running counts of extraction outcomes per hour as ledger rows arrive.

A stateful streaming aggregation keyed by (hour, status) with no watermark:
a row arriving long after later hours were reported still updates its own
hour.  The state is kept in the checkpoint, so a restart resumes the counts.
Each micro-batch writes the complete, small result table as a new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditflow.functions.text import hour_floor, ledger_time_utc
from creditflow.sources.store import TableStore

SINK = "extraction_status_by_hour"


def hourly_status_counts(ledger: DataFrame) -> DataFrame:
    """(hour in UTC, status) -> ledger rows and extracted characters; works on batch and streaming input."""
    hour = hour_floor(ledger_time_utc(F.col("processed_at")))
    return (ledger.groupBy(hour.alias("hour"), "processing_status")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("content_length").cast("bigint").alias("total_chars")))


def stream_status_monitor(ledger: DataFrame, store: TableStore, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Start the monitor over ``ledger`` (a streaming ledger table)."""

    def publish(counts: DataFrame, batch_id: int) -> None:
        store.replace(SINK, counts)

    return (hourly_status_counts(ledger).writeStream
            .outputMode("complete")
            .foreachBatch(publish)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 minute"}))
            .start())


def current_counts(store: TableStore) -> DataFrame:
    return store.read(SINK)
