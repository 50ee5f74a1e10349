"""Named portfolio and intake analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.operators import analytics as an
from creditflow.operators import portfolio
from creditflow.operators.documents import parsed_documents
from creditflow.operators.matching import application_key, join_by_key
from creditflow.plans import common
from creditflow.plans.scoring import latest_decisions
from creditflow.sources import tables


def _decided(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.decisions(spark, data_dir, keep=("industry", "num_employees", "loan_amount_numeric"))


def grade_mix_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched applicants and requested totals per industry and risk grade."""
    return an.grade_mix_by_industry(_decided(spark, data_dir))


def monthly_intake_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly applications through the attached, matched, scored, eligible and good stages."""
    return an.monthly_intake_funnel(common.decided_applications(spark, data_dir, keep=("created_at",)))


def loan_exposure_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested totals and terms per risk grade."""
    return an.loan_exposure_by_grade(_decided(spark, data_dir))


def company_application_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per applying company with its latest grade."""
    return an.company_application_history(
        common.decided_applications(spark, data_dir, keep=("company_name", "created_at")))


def top_applicant_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten companies with the most applications."""
    return an.top_applicant_companies(tables.applications(spark, data_dir))


def score_by_employee_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule scores by company size band."""
    return an.score_by_employee_band(_decided(spark, data_dir))


def extraction_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate upload-to-extraction delay percentiles per month."""
    return an.extraction_latency_quantiles(tables.ocr_ledger(spark, data_dir))


def score_quantiles_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate rule-score quartiles per industry."""
    return an.score_quantiles_by_industry(_decided(spark, data_dir))


def distinct_companies_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct applying companies per month."""
    return an.distinct_companies_monthly(tables.applications(spark, data_dir))


def funding_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible companies from the best score down, with a running total showing how far a budget reaches."""
    companies = latest_decisions(spark, data_dir, keep=("loan_amount_numeric",))
    return portfolio.funding_queue(companies.withColumnRenamed("loan_amount_numeric", "requested"))


def key_customer_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies and requested money that depend on each named key customer or supplier."""
    return portfolio.key_customer_exposure(common.identity(spark, data_dir))


def company_financial_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's revenue and net income per fiscal year and their change from the year before."""
    figures = common.document_figures(parsed_documents(tables.ocr_ledger(spark, data_dir)),
                                      fiscal_year=portfolio.fiscal_year(F.col("extracted_layout")))
    apps = application_key(common.identity(spark, data_dir)).select("id", "company_name", "doc_key")
    return portfolio.company_financial_trend(join_by_key(apps, figures))
