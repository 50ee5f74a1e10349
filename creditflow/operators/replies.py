"""Checks of model-written factsheet rows against the rule scorecard."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditflow.functions.scorecard import AREA_MAX, AREA_WEIGHT, AREAS
from creditflow.functions.replies import label_for_score, normalized_label, reply_score, stated_score
from creditflow.operators.factsheet import latest_reply_per_id


def model_score_parse(replies: DataFrame) -> DataFrame:
    """Each reply's score text and the number it holds (DECIMAL(5,2), NULL when unparsable)."""
    return replies.select("id", "refreshed_at", F.col("score").alias("score_text"),
                          reply_score(F.col("score")).alias("score_value"))


def result_score_parse(replies: DataFrame) -> DataFrame:
    """The credit score stated inside each analysis text, as a cross-check on the score reply."""
    return replies.select("id", "refreshed_at", stated_score(F.col("result")).alias("stated_score"))


def _label_columns(replies: DataFrame) -> DataFrame:
    value = reply_score(F.col("score"))
    label = normalized_label(F.col("classify_borrower"))
    expected = label_for_score(value)
    return replies.select(
        "*",
        value.alias("score_value"),
        label.alias("label"),
        expected.alias("expected_label"),
        (label == expected).alias("agrees"),
    )


def model_label_check(replies: DataFrame) -> DataFrame:
    """Normalised borrower label, the label its own score implies, and whether they agree."""
    return _label_columns(replies).select("id", "refreshed_at", "label", "expected_label", "agrees")


def score_validation(replies: DataFrame, decisions: DataFrame, tolerance: float = 10) -> DataFrame:
    """Flag model rows whose score is unusable, out of range, contradicts the label or is far from the rules."""
    checked = _label_columns(replies).join(
        decisions.select("id", F.col("score").alias("rule_score")), "id", "left")
    unparsable = F.col("score_value").isNull()
    out_of_range = (F.col("score_value") < 0) | (F.col("score_value") > 100)
    contradicts = (F.col("agrees") == F.lit(False)) | (F.col("label").isNull() & F.col("classify_borrower").isNotNull())
    far = F.abs(F.col("score_value") - F.col("rule_score")) > F.lit(tolerance)
    flags = checked.select(
        "id", "refreshed_at", "score_value", "rule_score",
        unparsable.alias("score_unparsable"),
        F.coalesce(out_of_range, F.lit(False)).alias("out_of_range"),
        F.coalesce(contradicts, F.lit(False)).alias("label_contradicts"),
        far.alias("far_from_rules"),
    )
    return flags.withColumn(
        "needs_review",
        F.col("score_unparsable") | F.col("out_of_range") | F.col("label_contradicts")
        | F.coalesce(F.col("far_from_rules"), F.lit(False)))


def rule_model_agreement_by_grade(replies: DataFrame, decisions: DataFrame, tolerance: float = 10) -> DataFrame:
    """Per rule grade: how many newest replies there are and how closely their scores track the rules."""
    latest = _label_columns(latest_reply_per_id(replies))
    both = (latest.join(decisions.select("id", F.col("score").alias("rule_score"), "grade"), "id", "inner")
            .where(F.col("score_value").isNotNull() & F.col("rule_score").isNotNull()))
    diff = F.abs(F.col("score_value") - F.col("rule_score"))
    return both.groupBy("grade").agg(
        F.count(F.lit(1)).alias("replies"),
        F.count(F.when(diff <= F.lit(tolerance), 1)).alias("within_tolerance"),
        F.avg(diff.cast("double")).alias("mean_abs_diff"),
        F.try_divide(F.count(F.when(F.col("agrees"), 1)), F.count(F.col("agrees"))).cast("double")
        .alias("label_agreement"),
    )


def model_refresh_drift(replies: DataFrame) -> DataFrame:
    """How score and label moved between each refresh of an application and the one before it."""
    rows = _label_columns(replies.dropDuplicates(["id", "refreshed_at"])).select(
        "id", "refreshed_at", "file_name", "score_value", "label")
    before = F.lag(F.struct("refreshed_at", "file_name", "score_value", "label")).over(
        Window.partitionBy("id").orderBy("refreshed_at"))
    return rows.withColumn("before", before).where("before IS NOT NULL").select(
        "id", "refreshed_at", F.col("before.refreshed_at").alias("previous_refreshed_at"),
        (~F.col("file_name").eqNullSafe(F.col("before.file_name"))).alias("new_document"),
        (F.col("score_value") - F.col("before.score_value")).alias("score_change"),
        (F.col("label") != F.col("before.label")).alias("label_changed"))


def least_squares(products: list[list[int]], targets: list[int]) -> list[Fraction] | None:
    """Solve the normal equations exactly; None when they have no single solution."""
    rows = [[Fraction(v) for v in [*line, target]] for line, target in zip(products, targets)]
    for i in range(len(rows)):
        pivot = next((r for r in range(i, len(rows)) if rows[r][i]), None)
        if pivot is None:
            return None
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [v / rows[i][i] for v in rows[i]]
        for r in range(len(rows)):
            if r != i:
                rows[r] = [a - rows[r][i] * b for a, b in zip(rows[r], rows[i])]
    return [row[-1] for row in rows]


def scorecard_weight_fit(replies: DataFrame, areas: DataFrame) -> DataFrame:
    """The weight that model scores really give each scorecard area, beside the stated weight.

    One aggregate over all newest replies sums the products of area points and
    scores; only those few sums reach the driver, which solves for the weights.
    """
    latest = _label_columns(latest_reply_per_id(replies)).select("id", "score_value")
    seen = latest.join(areas, "id").where(" AND ".join(f"{c} IS NOT NULL" for c in ("score_value", *AREAS)))
    terms = [*[F.col(area).cast("bigint") for area in AREAS], F.lit(1).cast("bigint")]
    hundredths = (F.col("score_value") * 100).cast("bigint")
    sums = seen.agg(*[F.sum(a * b) for a in terms for b in [*terms, hundredths]], F.count(F.lit(1))).first()
    size, count = len(terms), sums[-1]
    lines = [[v or 0 for v in sums[i * (size + 1):(i + 1) * (size + 1)]] for i in range(size)]
    fitted = least_squares([line[:-1] for line in lines], [line[-1] for line in lines])
    names = [(area, AREA_WEIGHT[area], AREA_MAX[area]) for area in AREAS] + [("constant", 0, 1)]
    rows = [(name, stated, float(fitted[i] * most / 100) if fitted else None, count)
            for i, (name, stated, most) in enumerate(names)]
    return replies.sparkSession.createDataFrame(
        rows, "area STRING, stated_weight INT, fitted_weight DOUBLE, observations BIGINT")
