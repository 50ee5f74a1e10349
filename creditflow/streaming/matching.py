"""Incremental matching and scoring: keep identity, parsed, joined and factsheet current.

Applications and ledger rows arrive as two streams in any order.  They are
tagged and unioned into one event stream, so micro-batches run one at a time
and each sees everything committed before it.  All four tables are kept sorted
by document key, so a batch opens only the parts that hold the keys it touches.
A batch:

1. adds its cleaned applications to ``identity`` and its successful extractions
   to ``parsed``;
2. matches the applications and documents of the keys it touched anew;
3. compares a digest of each match with the one stored last, and writes only the
   matches that differ;
4. when scoring, writes the factsheet rows of those whose scored inputs differ.

Readers take, per id, the row of the highest batch.  Inputs only grow and an
application's key never changes, so the newest match of a key is its
current state: a document arriving before or after its application, or a
newer document for the key, all settle on the batch result, with no lateness
cutoff.  A replayed batch rewrites its own rows with the same content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from creditflow.functions.scorecard import AREAS
from creditflow.functions.text import first_hex_key, hash_prefix
from creditflow.operators.documents import parsed_documents
from creditflow.operators.factsheet import rule_factsheet
from creditflow.operators.identity import identity_transform
from creditflow.operators.matching import JOINED_COLUMNS, application_document_join
from creditflow.operators.scoring import area_scores, credit_decision, statement_line_items
from creditflow.sources.keyed_log import KeyedLog
from creditflow.sources.store import TableStore
from creditflow.sources.tables import LOAN_APPLICATIONS, OCR_LEDGER
from creditflow.streaming.common import batch_folder

IDENTITY = "identity"
PARSED = "parsed"
JOINED = "joined"
FACTSHEET = "factsheet"
FACTSHEET_CARRIED = ("company_name", "key_customers", "main_products", "loan_amount_numeric", "loan_purpose",
                     "file_name")
SCORED_INPUTS = (*FACTSHEET_CARRIED, "extracted_layout")


def tagged_events(applications: DataFrame, ledger: DataFrame) -> DataFrame:
    """One stream of ``(kind, app, doc)`` events from the two input streams."""
    app_struct = F.struct(*[F.col(f.name) for f in LOAN_APPLICATIONS.fields])
    doc_struct = F.struct(*[F.col(f.name) for f in OCR_LEDGER.fields])
    apps = applications.select(F.lit("app").alias("kind"), app_struct.alias("app"),
                               F.lit(None).cast(OCR_LEDGER).alias("doc"))
    docs = ledger.select(F.lit("doc").alias("kind"), F.lit(None).cast(LOAN_APPLICATIONS).alias("app"),
                         doc_struct.alias("doc"))
    return apps.unionByName(docs)


JOINED_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("company_name", T.StringType()),
    T.StructField("business_name", T.StringType()), T.StructField("business_type", T.StringType()),
    T.StructField("industry", T.StringType()), T.StructField("incorporation_date", T.DateType()),
    T.StructField("business_address", T.StringType()), T.StructField("phone_number", T.StringType()),
    T.StructField("num_employees", T.LongType()), T.StructField("key_customers", T.StringType()),
    T.StructField("main_products", T.StringType()), T.StructField("loan_amount_numeric", T.DecimalType(38, 0)),
    T.StructField("loan_purpose", T.StringType()), T.StructField("file_hash", T.StringType()),
    T.StructField("file_name", T.StringType()), T.StructField("extracted_layout", T.StringType()),
    T.StructField("processed_at", T.TimestampNTZType()),
])
FACTSHEET_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("file_name", T.StringType()),
    T.StructField("company_name", T.StringType()), T.StructField("key_customers", T.StringType()),
    T.StructField("main_products", T.StringType()), T.StructField("loan_request", T.DecimalType(38, 0)),
    T.StructField("loan_purpose", T.StringType()), T.StructField("summary", T.StringType()),
    T.StructField("result", T.StringType()), T.StructField("score", T.DecimalType(5, 2)),
    T.StructField("classify_borrower", T.StringType()),
])
KEY, BATCH = T.StructField("doc_key", T.StringType()), T.StructField("batch", T.LongType())
CHANGES = [T.StructField("digest", T.StringType()), T.StructField("scored_digest", T.StringType()),
           T.StructField("rescore", T.BooleanType())]


def newest_per_id(rows: DataFrame) -> DataFrame:
    """Each id's row from its newest batch (a max-of-struct aggregate, combined map-side)."""
    rest = [c for c in rows.columns if c not in ("id", "batch")]
    best = rows.groupBy("id").agg(F.max(F.struct("batch", *rest)).alias("r"))
    return best.select("id", *[F.col(f"r.{c}").alias(c) for c in rest], F.col("r.batch").alias("batch"))


def joined_log(store: TableStore, fan: int = 8) -> KeyedLog:
    """Every match written so far, with digests of the whole row and of what its factsheet is made from."""
    return KeyedLog(store, JOINED, T.StructType([KEY, *JOINED_SCHEMA.fields, *CHANGES, BATCH]), "doc_key", "id", newest_per_id, fan)


def factsheet_log(store: TableStore, fan: int = 8) -> KeyedLog:
    return KeyedLog(store, FACTSHEET, T.StructType([KEY, *FACTSHEET_SCHEMA.fields, BATCH]), "doc_key", "id", newest_per_id, fan)


def row_digest(columns: tuple[str, ...]) -> F.Column:
    """SHA-256 of the named columns, told apart by name, so a value that moves to another column changes it."""
    return F.sha2(F.to_json(F.struct(*columns)), 256)


def changed_matches(joined: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows of ``joined`` that differ from the newest ``stored`` row of their id; ``rescore`` tells if scored inputs do."""
    known = newest_per_id(stored.select("id", "batch", "digest", "scored_digest")).select(
        "id", F.col("digest").alias("old_digest"), F.col("scored_digest").alias("old_scored_digest"))
    rows = joined.withColumn("digest", row_digest(JOINED_COLUMNS)).withColumn("scored_digest", row_digest(SCORED_INPUTS))
    return (rows.join(known, "id", "left").where(~F.col("digest").eqNullSafe(F.col("old_digest")))
            .withColumn("rescore", ~F.col("scored_digest").eqNullSafe(F.col("old_scored_digest")))
            .drop("old_digest", "old_scored_digest"))


def stream_matching(applications: DataFrame, ledger: DataFrame, store: TableStore, checkpoint: str,
                    score: bool = False, trigger: dict | None = None, fan: int = 8) -> StreamingQuery:
    """Start the incremental matching (and, with ``score``, factsheet) stream.

    What a batch reads follows the keys it touches, and what it writes follows
    the matches that really change.  ``fan`` is the number of sorted runs
    that gather before they are merged (0 never merges).
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        apps = batch.where(F.col("kind") == "app").select("app.*")
        docs = batch.where(F.col("kind") == "doc").select("doc.*")
        new_identity = identity_transform(apps).withColumn("doc_key", hash_prefix(F.col("file_hash")))
        new_parsed = parsed_documents(docs).withColumn("doc_key", first_hex_key(F.col("file_name")))
        identity = KeyedLog(store, IDENTITY, new_identity.schema, "doc_key", "id", fan=fan)
        parsed = KeyedLog(store, PARSED, new_parsed.schema, "doc_key", "file_name", fan=fan)
        matches, sheets = joined_log(store, fan), factsheet_log(store, fan)
        touched = (identity.write(new_identity, batch_id).select("doc_key")
                   .unionByName(parsed.write(new_parsed, batch_id).select("doc_key"))
                   .where(F.col("doc_key").isNotNull()).distinct())

        joined = application_document_join(identity.rows_of(touched).drop("doc_key"), parsed.rows_of(touched).drop("doc_key"))
        stored = matches.rows_of(touched).where(F.col("batch") < batch_id)
        changed = changed_matches(joined, stored).withColumn("batch", F.lit(batch_id).cast("long")).withColumn(
            "doc_key", hash_prefix(F.col("file_hash")))
        written = matches.write(changed, batch_id)
        if score:
            carried = (*FACTSHEET_CARRIED, "doc_key")
            items = statement_line_items(written.where("rescore"), keep=carried)
            scored = credit_decision(area_scores(items, keep=carried), keep=(*carried, *AREAS))
            sheets.write(rule_factsheet(scored, keep=("doc_key",)).withColumn("batch", F.lit(batch_id).cast("long")), batch_id)
        for log in (identity, parsed, matches, *([sheets] if score else [])):
            log.merge()

    return (tagged_events(applications, ledger).writeStream
            .foreachBatch(process)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 minute"}))
            .start())


def current_joined(store: TableStore) -> DataFrame:
    return newest_per_id(joined_log(store).read().select(*JOINED_COLUMNS, "batch")).select(*JOINED_COLUMNS)


def current_factsheet(store: TableStore) -> DataFrame:
    return newest_per_id(factsheet_log(store).read().drop("doc_key")).select(*FACTSHEET_SCHEMA.fieldNames())


def stream_identity(applications: DataFrame, store: TableStore, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Keep the identity table current: a stateless append stream of cleaned applications."""
    return (identity_transform(applications).writeStream
            .foreachBatch(lambda batch, batch_id: store.append(IDENTITY, batch, batch_folder(batch_id)))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start())


def stream_parsed(ledger: DataFrame, store: TableStore, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Keep the parsed table current: a stateless append stream of successful extractions."""
    return (parsed_documents(ledger).writeStream
            .foreachBatch(lambda batch, batch_id: store.append(PARSED, batch, batch_folder(batch_id)))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 minute"}))
            .start())
