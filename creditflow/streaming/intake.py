"""Continuous intake: append accepted form posts as applications exactly once.

Every micro-batch drops posts already ingested by earlier batches (a redelivery
repeats the whole post), validates the rest, lands accepted bytes on the stage,
quarantines rejections and appends accepted rows under ids above every id seen
so far.  Sinks are written per batch folder, so a replayed batch overwrites its
own output; ids are numbered from the batch's inputs only, so a replay assigns
the same ids.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from creditflow.operators.intake import accepted_applications, documents_to_land
from creditflow.sources.stage import land_documents
from creditflow.sources.store import TableStore
from creditflow.sources.tables import LOAN_APPLICATIONS
from creditflow.streaming.common import batch_folder

APPENDED = T.StructType([T.StructField("post_id", T.LongType()), *LOAN_APPLICATIONS.fields])
SINK = "applications_added"


def stream_intake(posts: DataFrame, applications: DataFrame, store: TableStore, checkpoint: str, stage_dir: str,
                  trigger: dict | None = None, compact_every: int = 50) -> StreamingQuery:
    """Start the intake stream over ``posts`` (a streaming submissions table).

    Every ``compact_every`` batches the appended and quarantined rows are folded
    into snapshots, so the redelivery check reads a bounded number of folders.
    """
    starting_max = applications.select(F.max("id").alias("id"))

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        own = batch_folder(batch_id)
        earlier = store.paths_before(SINK, own)
        done = spark.read.schema(APPENDED).parquet(*earlier) if earlier else spark.createDataFrame([], APPENDED)
        fresh = batch.join(done.select("post_id"), "post_id", "left_anti")
        rejected_before = store.paths_before("quarantine", own)
        if rejected_before:
            fresh = fresh.join(spark.read.parquet(*rejected_before).select("post_id"), "post_id", "left_anti")
        known = starting_max.unionByName(done.select("id"))
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows, rejected = accepted_applications(fresh, known, now)
        store.append("quarantine", rejected, own)
        store.append("landed", land_documents(documents_to_land(fresh), stage_dir), own)
        store.append(SINK, rows, own)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            store.compact(SINK, APPENDED, own)
            store.compact("quarantine", rejected.schema, own)

    return (posts.writeStream
            .foreachBatch(process)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 minute"}))
            .start())


def added_rows(store: TableStore) -> DataFrame:
    """Every application row the stream has appended so far."""
    return store.read_appended(SINK, APPENDED)
