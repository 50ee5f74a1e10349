"""Named queries of the rule scorecard: figures, ratios, area points and decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.operators.scoring import (
    DECISION_COLUMNS, financial_ratios as ratios_op, line_item_coverage as coverage_op, literal_credit_score,
    statement_figure_checks as figure_checks_op,
)
from creditflow.plans import common


def statement_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve labelled statement figures of every matched application."""
    return common.line_items(spark, data_dir)


def financial_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine named financial ratios of every matched application, for analysts."""
    return ratios_op(common.line_items(spark, data_dir))


def statement_area_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points in the six scorecard areas for every matched application."""
    return common.areas(spark, data_dir)


def applicant_credit_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score, grade, loan terms and borrower label of every matched applicant (the flagship query)."""
    return common.decisions(spark, data_dir).select(*DECISION_COLUMNS)


def credit_score_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The literal, unnormalised weighting of the area points (tops out at 57)."""
    return literal_credit_score(common.areas(spark, data_dir))


def line_item_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each statement figure is found, and negative, across matched statements."""
    return coverage_op(common.line_items(spark, data_dir))


def latest_decisions(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each company's decision of its matched application with the greatest numeric id, and ``keep`` columns of it."""
    decided = common.decisions(spark, data_dir, keep=keep).where(F.col("company_name").isNotNull())
    latest = decided.groupBy("company_name").agg(
        F.max(F.struct(F.col("id").cast("bigint").alias("n"), "id", "score", "grade", "interest_rate_pct",
                       "term_months", "classify_borrower", *keep)).alias("d"),
        F.count(F.lit(1)).alias("matched_applications"),
    )
    return latest.select("company_name", "d.id", "d.score", "d.grade", "d.interest_rate_pct", "d.term_months",
                         "d.classify_borrower", "matched_applications", *[f"d.{c}" for c in keep])


def company_credit_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's rule decision of its most recent matched application."""
    return latest_decisions(spark, data_dir)


def statement_figure_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounting-identity checks of every matched application's statement figures."""
    return figure_checks_op(common.line_items(spark, data_dir))
