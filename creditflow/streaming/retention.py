"""Which folders of the streaming jobs' tables a newer snapshot has made redundant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.operators.matching import join_by_key


def removable_folders(folders: DataFrame) -> DataFrame:
    """Every folder with the batch its store's newest finished snapshot covers, and whether it can go.

    Readers take that snapshot and apply later batches, so batches up to it
    and snapshots before it are never read again.
    """
    covered = folders.where("kind = 'snapshot' AND finished").groupBy("store").agg(F.max("batch_id").alias("covered_by"))
    unread = F.expr("(kind = 'batch' AND batch_id <= covered_by) OR (kind = 'snapshot' AND batch_id < covered_by)")
    return join_by_key(folders, covered, "store", how="left", spread="path").select(
        "path", "store", "covered_by", F.coalesce(unread, F.lit(False)).alias("removable"))
