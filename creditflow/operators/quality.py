"""Data-quality reports over applications, payloads, statements and document keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from creditflow.functions.text import first_hex_key, hash_prefix, path_file_name
from creditflow.operators.documents import PROCESSED

# The eleven form fields a submission carries, in form order.
FORM_FIELDS = [
    "company_name", "business_type", "industry", "incorporation_date", "business_address", "contact_info",
    "num_employees", "key_customers", "main_products", "loan_amount", "loan_purpose",
]


def _column_text(name: str) -> F.Column:
    col = F.col(name)
    if name == "incorporation_date":
        return F.date_format(col, "yyyy-MM-dd")
    return col.cast("string")


def payload_column_mismatch(applications: DataFrame) -> DataFrame:
    """One row per (application, form field) where the stored JSON payload disagrees with the typed column.

    The payload is parsed once per row as a VARIANT; each field is read back as
    text (strings as they are, numbers in decimal, JSON null or a missing key
    as NULL) and compared NULL-safely with the column rendered the same way.
    """
    parsed = applications.where(F.col("raw_payload").isNotNull()).select(
        "id", *FORM_FIELDS, F.try_parse_json(F.col("raw_payload")).alias("_payload"))
    pairs = F.array(*[
        F.struct(F.lit(field).alias("field"), _column_text(field).alias("column_value"),
                 F.try_variant_get(F.col("_payload"), f"$.{field}", "string").alias("payload_value"))
        for field in FORM_FIELDS
    ])
    exploded = parsed.select("id", F.inline(pairs))
    return exploded.where(~F.col("column_value").eqNullSafe(F.col("payload_value"))).select(
        "id", "field", "column_value", "payload_value")


def shared_statement_companies(applications: DataFrame) -> DataFrame:
    """Statement files (by content hash) submitted under two or more company names."""
    with_hash = applications.where(F.col("file_hash").isNotNull())
    per_name = with_hash.groupBy("file_hash", "company_name").agg(F.count(F.lit(1)).alias("n"))
    per_hash = per_name.groupBy("file_hash").agg(
        F.count(F.lit(1)).alias("companies"),
        F.sum("n").cast("bigint").alias("applications"),
        F.array_sort(F.collect_list("company_name")).alias("company_names"),
    )
    return per_hash.where(F.col("companies") >= 2).select("file_hash", "companies", "applications", "company_names")


def doc_key_collisions(applications: DataFrame) -> DataFrame:
    """Short document keys shared by two or more different statements."""
    with_key = applications.where(F.col("file_hash").isNotNull()).withColumn("doc_key", hash_prefix(F.col("file_hash")))
    return (with_key.groupBy("doc_key")
            .agg(F.countDistinct("file_hash").alias("distinct_hashes"),
                 F.count(F.lit(1)).alias("applications"),
                 F.countDistinct("company_name").alias("companies"))
            .where(F.col("distinct_hashes") >= 2))


def first_hex_mismatches(applications: DataFrame) -> DataFrame:
    """Applications whose staged file name yields another short key than their hash."""
    rows = applications.where(F.col("financial_statement_path").isNotNull() & F.col("file_hash").isNotNull())
    named = rows.select("id", path_file_name(F.col("financial_statement_path")).alias("file_name"),
                        "file_hash")
    keyed = named.select("id", "file_name", first_hex_key(F.col("file_name")).alias("name_key"),
                         hash_prefix(F.col("file_hash")).alias("hash_key"))
    return keyed.where(F.col("name_key").isNull() | (F.col("name_key") != F.col("hash_key")))


def applications_without_statement(applications: DataFrame, joined: DataFrame, ledger: DataFrame) -> DataFrame:
    """For every application missing from the matched table, the first reason it has no statement."""
    missing = applications.join(joined.select(F.col("id").cast("bigint").alias("id")), "id", "left_anti")
    outcome = ledger.groupBy("file_name").agg(
        F.count(F.when(F.col("processing_status") == PROCESSED, 1)).alias("processed"))
    named = missing.select("id", "company_name", "file_hash",
                           path_file_name(F.col("financial_statement_path")).alias("file_name"))
    with_outcome = named.join(outcome, "file_name", "left")
    name_key = first_hex_key(F.col("file_name"))
    reason = (F.when(F.col("file_hash").isNull(), F.lit("no_file"))
              .when(name_key.isNull() | (name_key != hash_prefix(F.col("file_hash"))), F.lit("key_mismatch"))
              .when(F.col("processed").isNull(), F.lit("not_extracted"))
              .when(F.col("processed") == 0, F.lit("failed"))
              .otherwise(F.lit("other")))
    return with_outcome.select("id", "company_name", reason.alias("reason"))


def repeat_applications(applications: DataFrame) -> DataFrame:
    """Companies that sent the same statement bytes more than once, with the span of their repeats."""
    return (applications.where(F.col("file_hash").isNotNull())
            .groupBy("company_name", "file_hash")
            .agg(F.count(F.lit(1)).alias("applications"),
                 F.min("id").alias("first_id"), F.max("id").alias("last_id"),
                 F.min("created_at").alias("first_created"), F.max("created_at").alias("last_created"))
            .where(F.col("applications") >= 2))


def late_application_rows(applications: DataFrame, block_size: int = 1 << 20) -> DataFrame:
    """Applications created earlier than some application with a smaller id.

    A running maximum over the whole id order is computed in two levels so no
    single task sees all rows: ids are cut into fixed blocks, each block's
    maximum ``created_at`` is aggregated (one small row per block), a running
    maximum over the block summaries gives the maximum before each block, and
    a window partitioned by block finishes the job inside each block.
    """
    rows = applications.select("id", "created_at", F.floor(F.col("id") / F.lit(block_size)).alias("_block"))
    blocks = rows.groupBy("_block").agg(F.max("created_at").alias("_block_max"))
    before = blocks.select(
        "_block",
        F.max("_block_max").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)).alias("_prior"))
    within = Window.partitionBy("_block").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    ranked = rows.withColumn("_inside", F.max("created_at").over(within)).join(before, "_block", "left")
    prev = F.greatest(F.col("_inside"), F.col("_prior"))
    return (ranked.withColumn("previous_max_at", prev)
            .where(F.col("created_at") < F.col("previous_max_at"))
            .select("id", "created_at", "previous_max_at",
                    (F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("previous_max_at"))
                     / F.lit(1_000_000.0)).alias("lag_seconds")))
