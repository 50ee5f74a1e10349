"""Named data-quality queries over applications, payloads, statements and keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.operators import quality as q
from creditflow.operators import reuse
from creditflow.operators.clusters import applicant_clusters as clusters_op
from creditflow.operators.identity import loan_amount_rejects as rejects_op
from creditflow.plans import common
from creditflow.sources import tables


def loan_amount_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine applications whose loan amount is not a readable whole rupiah number."""
    return common.table_store(spark).replace("loan_amount_quarantine", rejects_op(tables.applications(spark, data_dir)))


def payload_column_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form fields where the stored JSON payload disagrees with the typed column."""
    return q.payload_column_mismatch(tables.applications(spark, data_dir))


def shared_statement_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement bytes submitted under more than one company name."""
    return q.shared_statement_companies(tables.applications(spark, data_dir))


def doc_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short document keys shared by different statements."""
    return q.doc_key_collisions(tables.applications(spark, data_dir))


def first_hex_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications the short-key match silently drops because of digits in the file name."""
    return q.first_hex_mismatches(tables.applications(spark, data_dir))


def applications_without_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each unmatched application has no statement attached."""
    return q.applications_without_statement(tables.applications(spark, data_dir),
                                            common.matched_documents(spark, data_dir),
                                            tables.ocr_ledger(spark, data_dir))


def repeat_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies that sent the same statement more than once."""
    return q.repeat_applications(tables.applications(spark, data_dir))


def late_application_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications created earlier than an application inserted before them."""
    return q.late_application_rows(tables.applications(spark, data_dir))


def applicant_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications grouped by shared statement bytes or contact details."""
    return clusters_op(tables.applications(spark, data_dir))


def key_mode_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which statement each application with a file matches under the short, suffix and content keys.

    One row per application with a content hash: the matched file name under
    each key (NULL when unmatched) and whether all three agree.  It shows the
    applications the short key drops (digits in the company name) and any it
    attaches to another statement (an 8-character collision).
    """
    apps = tables.applications(spark, data_dir).where(F.col("file_hash").isNotNull()).select(
        F.col("id").cast("string").alias("id"))
    out = apps
    for mode, column in (("first_hex", "first_hex_file"), ("suffix", "suffix_file"), ("content", "content_file")):
        matched = common.matched(spark, data_dir, mode).select("id", F.col("file_name").alias(column))
        out = out.join(matched, "id", "left")
    agree = (F.col("first_hex_file").eqNullSafe(F.col("suffix_file"))
             & F.col("suffix_file").eqNullSafe(F.col("content_file")))
    return out.select("id", "first_hex_file", "suffix_file", "content_file", agree.alias("agree"))


def altered_statement_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged statements whose figures repeat those of another statement with different bytes."""
    return reuse.altered_statement_reuse(tables.statement_files(spark, data_dir))
