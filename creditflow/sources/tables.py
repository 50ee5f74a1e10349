"""Explicit schemas and typed readers for the five raw tables.

Every read goes through an explicit ``StructType`` so that no job depends on
schema inference, and so Catalyst can prune columns and push filters into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOAN_APPLICATIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("business_name", T.StringType()),
    T.StructField("business_type", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("incorporation_date", T.DateType()),
    T.StructField("business_address", T.StringType()),
    T.StructField("contact_info", T.StringType()),
    T.StructField("num_employees", T.LongType()),
    T.StructField("key_customers", T.StringType()),
    T.StructField("main_products", T.StringType()),
    T.StructField("loan_amount", T.StringType()),
    T.StructField("loan_purpose", T.StringType()),
    T.StructField("raw_payload", T.StringType()),
    T.StructField("financial_statement_path", T.StringType()),
    T.StructField("file_hash", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

STATEMENT_FILES = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("md5", T.StringType()),
    T.StructField("last_modified", T.StringType()),
    T.StructField("content", T.BinaryType()),
])

OCR_LEDGER = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("file_url", T.StringType()),
    T.StructField("reference_hash", T.StringType()),
    T.StructField("extracted_layout", T.StringType()),
    T.StructField("processed_at", T.StringType()),
    T.StructField("file_size", T.LongType()),
    T.StructField("last_modified", T.StringType()),
    T.StructField("content_length", T.LongType()),
    T.StructField("processing_status", T.StringType()),
])

FACTSHEET_REPLIES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("key_customers", T.StringType()),
    T.StructField("main_products", T.StringType()),
    T.StructField("loan_request", T.DecimalType(38, 0)),
    T.StructField("loan_purpose", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("result", T.StringType()),
    T.StructField("score", T.StringType()),
    T.StructField("classify_borrower", T.StringType()),
    T.StructField("refreshed_at", T.TimestampNTZType()),
])

SUBMISSIONS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("business_type", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("incorporation_date", T.DateType()),
    T.StructField("business_address", T.StringType()),
    T.StructField("contact_info", T.StringType()),
    T.StructField("num_employees", T.LongType()),
    T.StructField("key_customers", T.StringType()),
    T.StructField("main_products", T.StringType()),
    T.StructField("loan_amount", T.StringType()),
    T.StructField("loan_purpose", T.StringType()),
    T.StructField("upload_name", T.StringType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("submitted_at", T.TimestampNTZType()),
])

STREAM_FOLDERS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("store", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("finished", T.BooleanType()),
])

SCHEMAS = {
    "loan_applications": LOAN_APPLICATIONS,
    "statement_files": STATEMENT_FILES,
    "ocr_ledger": OCR_LEDGER,
    "factsheet_replies": FACTSHEET_REPLIES,
    "submissions": SUBMISSIONS,
    "stream_folders": STREAM_FOLDERS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``data_dir`` with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_applications")


def statement_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "statement_files")


def ocr_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ocr_ledger")


def factsheet_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "factsheet_replies")


def submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "submissions")


def stream_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stream_folders")
