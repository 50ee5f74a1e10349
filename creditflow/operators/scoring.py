"""Rule scorecard over matched statements: figures, ratios, area points, score, grade and terms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.functions import scorecard as sc

DECISION_COLUMNS = [
    "id", "company_name", "score_units", "score", "grade",
    "interest_rate_pct", "loan_to_value_pct", "term_months", "classify_borrower",
]


def statement_line_items(docs: DataFrame, keep: tuple[str, ...] = (), key: str = "id") -> DataFrame:
    """The twelve labelled figures of each matched statement, DECIMAL(38,0) each.

    A line matches a label when it is a table row ``| Label | amount |`` or
    ``Label: amount`` (label compared ignoring case); the first matching line
    wins even when its amount is unreadable.  ``key`` and ``keep`` columns are carried.
    """
    lines = docs.select(key, *keep, sc.statement_lines("extracted_layout").alias("_lines"))
    # The figures leave through a one-row generator: its outputs are plain attributes, so
    # predicates and projections above (area points reference each figure many times)
    # can never inline the text parsing, and every statement is parsed exactly once.
    figures = F.struct(*[sc.figure("_lines", label).alias(column) for label, column in sc.LINE_ITEMS])
    return lines.select(key, *keep, F.inline(F.array(figures)))


def financial_ratios(items: DataFrame) -> DataFrame:
    """The nine named ratios as plain fractions (NULL on a missing figure or a denominator <= 0)."""
    return items.select("id", *[sc.ratio(num, den).alias(name) for name, num, den in sc.RATIOS])


def area_scores(items: DataFrame, keep: tuple[str, ...] = (), key: str = "id") -> DataFrame:
    """Points in the six scorecard areas; all NULL when no figure was readable."""
    return items.select(key, *keep, *[sc.area_points(area).alias(area) for area in sc.AREAS])


def credit_decision(areas: DataFrame, keep: tuple[str, ...] = ("company_name",)) -> DataFrame:
    """Normalised weighted score, grade, loan terms and borrower label per application.

    All columns come from one projection of SQL expressions compiled from the
    scorecard data, so the plan is analysed once rather than once per column.
    """
    units = sc.score_units_sql()
    score = f"CAST(FLOOR({units} / {sc.UNITS_PER_SCORE}) AS INT)"
    return areas.select(
        "id", *keep,
        F.expr(units).alias("score_units"),
        F.expr(score).alias("score"),
        F.expr(sc.grade_sql(score)).alias("grade"),
        F.expr(sc.term_sql(score, 1)).alias("interest_rate_pct"),
        F.expr(sc.term_sql(score, 2)).alias("loan_to_value_pct"),
        F.expr(sc.term_sql(score, 3)).alias("term_months"),
        F.expr(f"CASE WHEN {score} >= 50 THEN 'Good Borrower' WHEN {score} < 50 THEN 'Bad Borrower' END")
        .alias("classify_borrower"),
    )


def literal_credit_score(areas: DataFrame) -> DataFrame:
    """Raw area points weighted directly (tops out at 57), graded on the same bands."""
    scored = areas.withColumn("literal_score", sc.literal_score())
    return scored.select("id", "literal_score", sc.grade_for(F.col("literal_score")).alias("literal_grade"))


def line_item_coverage(items: DataFrame) -> DataFrame:
    """Per figure: statements seen, figures found, negative figures, statements with no figure at all.

    One pass computes all twelve counts as aggregates, then a ``stack`` turns
    the single summary row into one row per figure.
    """
    none_found = ~sc.any_figure()
    aggs = [F.count(F.lit(1)).alias("statements"), F.count(F.when(none_found, 1)).alias("all_missing")]
    for column in sc.FIGURES:
        aggs.append(F.count(F.col(column)).alias(f"found_{column}"))
        aggs.append(F.count(F.when(F.col(column) < 0, 1)).alias(f"negative_{column}"))
    summary = items.agg(*aggs)
    stack_args = ", ".join(f"'{c}', found_{c}, negative_{c}" for c in sc.FIGURES)
    return summary.selectExpr(
        f"stack({len(sc.FIGURES)}, {stack_args}) as (figure, found, negative)",
        "statements", "all_missing",
    ).select("figure", F.col("statements").cast("bigint"), F.col("found").cast("bigint"),
             F.col("negative").cast("bigint"), F.col("all_missing").cast("bigint"))


def statement_figure_checks(items: DataFrame) -> DataFrame:
    """Accounting identities over each statement's figures, to catch misread statements before scoring.

    ``balance_gap`` is total assets minus total liabilities minus equity and
    ``operating_gap`` is gross profit minus operating expenses minus operating
    income; both are 0 on a consistent statement and NULL when a figure is
    missing.  ``current_within_total`` checks that current assets and
    liabilities do not exceed their totals.
    """
    balance_gap = F.try_subtract(F.try_subtract(F.col("total_assets"), F.col("total_liabilities")), F.col("equity"))
    operating_gap = F.try_subtract(F.try_subtract(F.col("gross_profit"), F.col("operating_expenses")),
                                   F.col("operating_income"))
    return items.select(
        "id",
        balance_gap.cast("decimal(38,0)").alias("balance_gap"),
        operating_gap.cast("decimal(38,0)").alias("operating_gap"),
        (balance_gap == 0).alias("balance_ok"),
        (operating_gap == 0).alias("operating_ok"),
        ((F.col("current_assets") <= F.col("total_assets"))
         & (F.col("current_liabilities") <= F.col("total_liabilities"))).alias("current_within_total"),
    )
