"""Attach to each application its latest successfully extracted statement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.functions.text import hash_prefix
from creditflow.operators.documents import latest_document

JOINED_COLUMNS = [
    "id", "company_name", "business_name", "business_type", "industry", "incorporation_date",
    "business_address", "phone_number", "num_employees", "key_customers", "main_products",
    "loan_amount_numeric", "loan_purpose", "file_hash", "file_name", "extracted_layout", "processed_at",
]


HOT_KEYS = 64
PARTS = 32


def join_by_key(rows: DataFrame, single: DataFrame, key: str = "doc_key", how: str = "inner",
                spread: str = "id") -> DataFrame:
    """Join ``rows`` to ``single``, which has at most one row per key, with the most frequent keys split.

    One key can hold a large share of ``rows``.  A sketch of fixed size finds
    the HOT_KEYS most frequent ones; their rows are dealt over PARTS tasks by
    ``spread`` and the one row they join to is copied to each.  Which keys are
    split changes the speed only, never the result.
    """
    top = rows.select(F.explode(F.expr(f"approx_top_k({key}, {HOT_KEYS})")).alias("top"))
    hot = F.broadcast(top.select(F.col("top.item").alias(key), F.lit(True).alias("_hot")))
    part = F.pmod(F.xxhash64(spread), F.lit(PARTS)).cast("int")
    parts = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0)))
    dealt = rows.join(hot, key, "left").withColumn("_part", F.when(F.col("_hot"), part).otherwise(0)).drop("_hot")
    copies = single.join(hot, key, "left").withColumn("_part", F.explode(parts)).drop("_hot")
    return dealt.join(copies, [key, "_part"], how).drop("_part")


def application_key(identity: DataFrame, key_mode: str = "first_hex") -> DataFrame:
    """Applications with the key their statement is matched on (NULL hash drops out)."""
    key = F.col("file_hash") if key_mode == "content" else hash_prefix(F.col("file_hash"))
    return identity.where(F.col("file_hash").isNotNull()).withColumn("doc_key", key)


def application_document_join(identity: DataFrame, parsed: DataFrame, key_mode: str = "first_hex",
                              files: DataFrame | None = None) -> DataFrame:
    """Many-to-one inner join of applications to the latest parsed document of their key.

    Applications without a parsed document drop out; several applications may
    share one document.  No broadcast is forced: the document side carries the
    full text and grows with the data, so it is broadcast only when adaptive
    execution measures it under the broadcast threshold at run time.  Keys
    shared by a large share of applications are split over several tasks.
    """
    latest = latest_document(parsed, key_mode, files, columns=("file_name", "extracted_layout", "processed_at"))
    apps = application_key(identity, key_mode)
    return join_by_key(apps, latest).select(*JOINED_COLUMNS)
