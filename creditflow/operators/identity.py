"""Cleaning of the application table (the "identity" table)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.functions.text import rupiah_amount


def identity_transform(applications: DataFrame, strict: bool = False) -> DataFrame:
    """Text ids, ``contact_info`` renamed ``phone_number``, and numeric loan amounts.

    ``loan_amount`` becomes ``loan_amount_numeric`` (DECIMAL(38,0), NULL when
    unreadable, or an error when ``strict``); ``loan_amount`` and
    ``financial_statement_path`` are dropped; every other column is copied.
    """
    return applications.select(
        F.col("id").cast("string").alias("id"),
        "company_name", "business_name", "business_type", "industry", "incorporation_date",
        "business_address",
        F.col("contact_info").alias("phone_number"),
        "num_employees", "key_customers", "main_products",
        rupiah_amount(F.col("loan_amount"), strict=strict).alias("loan_amount_numeric"),
        "loan_purpose", "raw_payload", "file_hash", "created_at",
    )


def loan_amount_rejects(applications: DataFrame) -> DataFrame:
    """Applications whose requested amount cannot be read as whole rupiah (quarantine rows)."""
    return (applications
            .where(rupiah_amount(F.col("loan_amount")).isNull())
            .select("id", "company_name", "loan_amount"))
