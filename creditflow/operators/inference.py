"""Language-model jobs: prompt building, distributed batch completion and the four factsheet replies.

A *backend factory* is a callable returning a client; it takes the model's name,
or nothing where the job names no model.  A client takes a list of prompts and
returns one reply (or ``None``) per prompt.  The factory runs once per task on the executors, so each partition opens one
connection and sends prompts in small batches; nothing passes through the
driver.  Identical prompts are sent once: many applications share one
statement, so the summary prompt of a resubmitted statement costs one call.
Replies are not reproducible, so jobs write them before anything reuses them.
"""

from __future__ import annotations

import time
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditflow.functions.scorecard import AREA_MAX, AREA_WEIGHT, GRADES, SCORECARD
from creditflow.session import ensure_checkpoint_dir, ship_package
from creditflow.sources.reply_journal import ReplyJournal

Client = Callable[[list[str]], list["str | None"]]
BackendFactory = Callable[..., Client]

# Instructions sent ahead of the statement text.
SUMMARY_INSTRUCTION = (
    "Read the financial statement below.  In at most five sentences, report its main figures and trends, "
    "then state on its own line whether they support granting credit.\n"
)


def scorecard_instruction() -> str:
    """The analysis instruction, with every threshold, weight and term of the scorecard that the rules use."""
    lines = ["Score this company's financial statement.  In each measure the first condition met gives its points."]
    for area, measures in SCORECARD.items():
        lines.append(f"{area.replace('_', ' ')}: weight {AREA_WEIGHT[area]}%, at most {AREA_MAX[area]} points")
        for over, under, rungs in measures:
            name = f"{over} / {under}" if under else over
            steps = ", ".join(f"{'any value' if sign == 'any' else f'{sign} {threshold}'}: {points}" for sign, threshold, points in rungs)
            lines.append(f"- {name.replace('_', ' ')}: {steps}")
    lines.append("The credit score is the sum over areas of weight * points / most points.  Grades and terms:")
    for grade, lowest, interest, value, months in GRADES:
        terms = f"interest {interest}%, loan to value {value}%, {months} months" if interest else "no loan"
        lines.append(f"- {grade} from {lowest}: {terms}")
    lines.append("Give the points of each area with the reason, a line 'Credit Score: N', the grade and its terms.  Amounts are "
                 "in IDR.  Statement, employees, products, requested amount and purpose follow:")
    return "\n".join(lines) + "\n"


ANALYSIS_INSTRUCTION = scorecard_instruction()
SCORE_INSTRUCTION = "From this credit analysis, give only the numeric credit score:\n"
LABEL_INSTRUCTION = (
    "Label this credit score 'Good Borrower' when it is 50 or more and 'Bad Borrower' below 50. "
    "Reply with the label only:\n"
)


def summary_prompt(instruction: str = SUMMARY_INSTRUCTION) -> F.Column:
    """The instruction followed by the statement text."""
    return F.concat(F.lit(instruction), F.col("extracted_layout"))


def analysis_prompt(instruction: str = ANALYSIS_INSTRUCTION) -> F.Column:
    """The instruction, statement, employees, products, amount and purpose, joined with no separator."""
    return F.concat(F.lit(instruction), F.col("extracted_layout"), F.col("num_employees").cast("string"),
                    F.col("main_products"), F.col("loan_amount_numeric").cast("string"), F.col("loan_purpose"))


def prompt_build(joined: DataFrame, summary_instruction: str = SUMMARY_INSTRUCTION,
                 analysis_instruction: str = ANALYSIS_INSTRUCTION) -> DataFrame:
    """Summary and analysis prompts per matched application; NULL when any part is NULL (no call is made)."""
    return joined.select("id", summary_prompt(summary_instruction).alias("summary_prompt"),
                         analysis_prompt(analysis_instruction).alias("analysis_prompt"))


def batch_complete(df: DataFrame, prompt_col: str, backend: BackendFactory, reply_col: str = "reply",
                   batch_size: int = 16, retries: int = 2, backoff_seconds: float = 1.0,
                   max_clients: int | None = None, model: str | None = None,
                   journal_dir: str | None = None) -> DataFrame:
    """Add ``reply_col``: one model reply per row (NULL for a NULL prompt).

    Distinct prompts are keyed by their SHA-256, completed once, and joined
    back; the join is many-to-one, so a prompt shared by a large share of rows
    is split by adaptive skew handling rather than landing in one task.  A
    failed chunk is retried ``retries`` times with exponential backoff; if it
    still fails, so does the job, and no partial result is written.
    ``max_clients`` spreads the distinct prompts over that many tasks, which
    bounds how many clients call the service at once.

    With ``journal_dir``, a shared folder, replies are kept per ``model`` and
    prompt as they arrive.  The prompts are then completed before this returns,
    and only those without a kept reply are sent: after a failure, the next call
    goes on where the last one stopped.  Use another folder to ask all again.
    """
    if journal_dir and not model:
        raise ValueError("kept replies belong to a model: name it")
    reply_schema = T.StructType([T.StructField("_prompt_key", T.StringType()),
                                 T.StructField(reply_col, T.StringType())])

    def complete(client, chunk):
        for attempt in range(retries + 1):
            try:
                return list(client(chunk))
            except Exception:
                if attempt == retries:
                    raise
                time.sleep(backoff_seconds * (2 ** attempt))

    journal = ReplyJournal(df.sparkSession, journal_dir, model) if journal_dir else None
    keep = journal.writer() if journal else lambda keys, replies: None

    def call(batches):
        client = backend(model) if model else backend()
        for pdf in batches:
            prompts = pdf["_prompt"].tolist()
            replies: list = []
            try:
                for start in range(0, len(prompts), batch_size):
                    replies.extend(complete(client, prompts[start:start + batch_size]))
            finally:
                keep(pdf["_prompt_key"].tolist(), replies)
            yield pd.DataFrame({"_prompt_key": pdf["_prompt_key"], reply_col: replies})

    ship_package(df.sparkSession)
    keyed = df.withColumn("_prompt_key", F.sha2(F.col(prompt_col), 256))
    prompts = (keyed.where(F.col("_prompt_key").isNotNull())
               .select("_prompt_key", F.col(prompt_col).alias("_prompt"))
               .dropDuplicates(["_prompt_key"]))
    if journal:
        prompts = prompts.join(journal.read().select(F.col("prompt_key").alias("_prompt_key")), "_prompt_key", "left_anti")
    if max_clients:
        prompts = prompts.repartition(max_clients, "_prompt_key")
    replies = prompts.mapInPandas(call, reply_schema)
    if journal:
        replies.write.format("noop").mode("overwrite").save()
        replies = journal.read().toDF("_prompt_key", reply_col)
    return keyed.join(replies, "_prompt_key", "left").drop("_prompt_key")


def document_summary(joined: DataFrame, backend: BackendFactory, **call) -> DataFrame:
    """``summary``: a brief summary of each matched statement and an eligibility conclusion."""
    return batch_complete(joined.withColumn("_p", summary_prompt()), "_p", backend, "summary", **call).drop("_p")


def credit_analysis(joined: DataFrame, backend: BackendFactory, **call) -> DataFrame:
    """``result``: the scored analysis from the statement, employees, products, amount and purpose."""
    return batch_complete(joined.withColumn("_p", analysis_prompt()), "_p", backend, "result", **call).drop("_p")


def score_extract(df: DataFrame, backend: BackendFactory, **call) -> DataFrame:
    """``score``: the model's own reading of the score in ``result`` (text)."""
    prompts = df.withColumn("_p", F.concat(F.lit(SCORE_INSTRUCTION), F.col("result")))
    return batch_complete(prompts, "_p", backend, "score", **call).drop("_p")


def borrower_classify(df: DataFrame, backend: BackendFactory, **call) -> DataFrame:
    """``classify_borrower``: the model's label for ``score`` (text)."""
    prompts = df.withColumn("_p", F.concat(F.lit(LABEL_INSTRUCTION), F.col("score").cast("string")))
    return batch_complete(prompts, "_p", backend, "classify_borrower", **call).drop("_p")


def model_factsheet(joined: DataFrame, backend: BackendFactory, **call) -> DataFrame:
    """Factsheet rows with four model replies per matched application (summary, analysis, score, label).

    The score and label prompts read earlier replies, so each step's output is
    checkpointed to the shared checkpoint folder before the next step uses it:
    a recomputed task can never pair a reply with a different earlier reply.
    ``call`` holds further arguments of ``batch_complete``, such as the model's name.
    """
    ensure_checkpoint_dir(joined.sparkSession)
    carried = joined.select("id", "file_name", "company_name", "key_customers", "main_products",
                            F.col("loan_amount_numeric").alias("loan_request"), "loan_purpose",
                            "extracted_layout", "num_employees", "loan_amount_numeric")
    with_summary = document_summary(carried, backend, **call).checkpoint()
    with_result = credit_analysis(with_summary, backend, **call).checkpoint()
    with_score = score_extract(with_result, backend, **call).checkpoint()
    labelled = borrower_classify(with_score, backend, **call)
    return labelled.select("id", "file_name", "company_name", "key_customers", "main_products", "loan_request",
                           "loan_purpose", "summary", "result", "score", "classify_borrower")


FACTSHEET_OUTPUT = ["id", "file_name", "company_name", "key_customers", "main_products", "loan_request",
                    "loan_purpose", "summary", "result", "score", "classify_borrower"]


def incremental_model_factsheet(joined: DataFrame, existing_replies: DataFrame, backend: BackendFactory,
                                **call) -> DataFrame:
    """Refresh a model-written factsheet, calling the model only where it is missing or stale.

    Every matched application gets one row: applications whose newest existing
    row is missing, lacks a reply or names another document get four fresh replies; the others
    keep their newest existing row unchanged.  Model calls therefore follow the
    changes, not the size of the table.
    """
    existing = (existing_replies.groupBy("id")
                .agg(F.max(F.struct("refreshed_at", "file_name", "company_name", "key_customers", "main_products",
                                    "loan_request", "loan_purpose", "summary", "result", "score",
                                    "classify_borrower")).alias("r"))
                .select("id", *[F.col(f"r.{c}").alias(c) for c in FACTSHEET_OUTPUT if c != "id"]))
    current = joined.join(existing.where("summary IS NOT NULL AND result IS NOT NULL")
                          .select("id", F.col("file_name").alias("_previous")), "id", "left")
    stale = current.where(~F.col("_previous").eqNullSafe(F.col("file_name"))).drop("_previous")
    fresh = model_factsheet(stale, backend, **call).withColumn("source", F.lit("model"))
    kept = (existing.join(current.where(F.col("_previous").eqNullSafe(F.col("file_name"))).select("id"), "id", "left_semi")
            .withColumn("source", F.lit("existing")))
    return fresh.unionByName(kept)
