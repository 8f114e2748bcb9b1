"""Ingestion of JSON-lines exports: order, event and subscription documents.

The declared schema names a document's fields and leaves each one's type open (VARIANT). A field whose
type drifts therefore never makes a valid document unreadable; it is typed when the document is staged.
A field that is absent reads as NULL, one present with null keeps its JSON null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions import MONEY
from martkit.operators.dedup import latest_per_key
from martkit.operators.quality import check_freshness
from martkit.plans.documents import REQUIRED_PATHS, lenient_decimal, lenient_int, path_state, text
from martkit.sinks import materialize_table
from martkit.sources.files import jsonl_load

ORDER_FIELDS = ("_id", "sale_id", "customer", "order_status", "total_amount", "lines")
EVENT_FIELDS = ("event_id", "user_id", "event_name", "session_id", "platform", "country_code", "event_ts", "ingest_ts")
SUBSCRIPTION_FIELDS = ("_id", "subscription_id", "account", "account_id", "plan", "plan_code", "status", "mrr", "effective_at", "loaded_at_ts")
UNREAD = "_unread"


def read_documents(spark: SparkSession, path: str, fields: Sequence[str]) -> DataFrame:
    """One row per exported line with each field as VARIANT. ``_unread`` has the text of the lines that
    aren't JSON objects."""
    schema = ", ".join(f"`{f}` variant" for f in fields) + f", {UNREAD} string"
    return jsonl_load(spark, path, schema, UNREAD)


def problem(key: str) -> Column:
    """Why a document can't be staged: it isn't valid JSON or lacks its ``key``; NULL when it can."""
    state = F.when(F.col(key).isNull(), "absent").when(F.is_variant_null(key), "null")
    return (F.when(F.col(UNREAD).isNotNull() & F.try_parse_json(UNREAD).isNull(), F.lit("unparsable document"))
            .when(state.isNotNull(), F.concat(F.lit(f"{key} "), state)))


def time(field: str) -> Column:
    return text(F.col(field), "").try_cast("timestamp_ntz")


def quarantined(documents: DataFrame, path: str) -> DataFrame:
    """Store the documents that have a ``reason``, whole, and return the others."""
    fields = [c for c in documents.columns if c not in ("reason", UNREAD)]
    body = F.coalesce(UNREAD, F.to_json(F.struct(*fields)))
    materialize_table(documents.where("reason is not null").select("reason", body.alias("document")), path)
    return documents.where("reason is null")


def ingest_order_docs(spark: SparkSession, export_path: str, out_root: str, loaded_col: str = "loaded_at") -> DataFrame:
    """Ingest order documents from exports whose folders carry the load time
    (``<export_path>/<loaded_col>=<time>/``).

    Reports required fields that are absent or null, and keeps the latest export per ``_id``. Lines
    that aren't valid JSON and documents without ``_id`` or ``sale_id`` go to the quarantine with the
    reason. The rest are written as ``stg_order_docs``, their embedded lines as
    ``stg_order_doc_lines``. Returns the staged documents."""
    lines = F.try_variant_get("lines", "$", "array<variant>")
    states = F.array(*[F.struct(F.lit(p).alias("path"), path_state(F.col(p.split(".")[0]), ".".join(p.split(".")[1:])).alias("problem"))
                       for p in REQUIRED_PATHS])
    documents = read_documents(spark, export_path, ORDER_FIELDS).select(
        text(F.col("_id"), "").alias("raw_document_id"), F.col(loaded_col).cast("timestamp_ntz").alias("loaded_at"),
        F.coalesce(problem("_id"), problem("sale_id")).alias("reason"), problem("_id").isNull().alias("has_id"), UNREAD,
        F.filter(states, lambda s: s["problem"].isNotNull()).alias("lacking"),
        text(F.col("sale_id"), "").alias("sale_id"), text(F.col("customer"), "customer_id").alias("customer_id"),
        F.lower(text(F.col("order_status"), "")).alias("order_status"), lenient_decimal(F.col("total_amount"), "").alias("total_amount"),
        F.transform(lines, lambda line: F.struct(text(line, "sku").alias("sku"), lenient_int(line, "qty").alias("qty"),
                                                 lenient_decimal(line, "unit_price").alias("unit_price"))).alias("lines"))
    typed = materialize_table(documents, f"{out_root}/order_docs")
    materialize_table(typed.select("raw_document_id", "loaded_at", F.inline("lacking")), f"{out_root}/required_field_report")
    latest = latest_per_key(typed.where("has_id"), "raw_document_id", "loaded_at").unionByName(typed.where("not has_id"))
    good = quarantined(latest.drop("has_id", "lacking"), f"{out_root}/quarantine_order_docs")
    materialize_table(good.select("raw_document_id", F.posexplode("lines").alias("line_no", "line"))
                      .select("raw_document_id", F.col("line_no").cast("int"), "line.*"), f"{out_root}/stg_order_doc_lines")
    return materialize_table(good.select(
        "raw_document_id", "sale_id", "customer_id", "order_status", "total_amount",
        F.coalesce(F.array_size("lines"), F.lit(0)).cast("int").alias("line_count"), "loaded_at"), f"{out_root}/stg_order_docs")


def ingest_event_docs(spark: SparkSession, export_path: str, out_root: str, as_of: str) -> DataFrame:
    """Ingest event documents exported from a search index, repeats and redeliveries included.

    Documents without ``event_id`` go to the quarantine; the others are written as ``stg_event_docs``
    with their text as it is. How long before ``as_of`` the newest one was ingested is recorded as
    ``freshness``: a warning after 30 minutes, an error after 90."""
    documents = read_documents(spark, export_path, EVENT_FIELDS).withColumn("reason", problem("event_id"))
    good = quarantined(documents, f"{out_root}/quarantine_event_docs")
    staged = materialize_table(good.select(*[text(F.col(f), "").alias(f) for f in EVENT_FIELDS[:6]],
                                           *[time(f).alias(f) for f in EVENT_FIELDS[6:]]), f"{out_root}/stg_event_docs")
    materialize_table(check_freshness({"event_docs": (staged, "ingest_ts")}, as_of, 30 * 60, 90 * 60), f"{out_root}/freshness")
    return staged


def ingest_subscription_docs(spark: SparkSession, export_path: str, out_root: str, as_of: str) -> DataFrame:
    """Ingest subscription documents, whose account and plan are either objects of their own
    (``account.account_id``) or fields at the top (``account_id``); both forms give the same row.

    Documents without ``subscription_id`` go to the quarantine; the others are written as
    ``stg_subscription_docs``. The age of the newest one at ``as_of`` is recorded as ``freshness``: a
    warning after 6 hours, an error after 24."""
    documents = read_documents(spark, export_path, SUBSCRIPTION_FIELDS).withColumn("reason", problem("subscription_id"))
    good = quarantined(documents, f"{out_root}/quarantine_subscription_docs")
    staged = materialize_table(good.select(
        text(F.col("_id"), "").alias("raw_document_id"), text(F.col("subscription_id"), "").alias("subscription_id"),
        *[F.coalesce(text(F.col(parent), name), text(F.col(name), "")).alias(name) for parent, name in (("account", "account_id"), ("plan", "plan_code"))],
        F.lower(text(F.col("status"), "")).alias("status"), lenient_decimal(F.col("mrr"), "").cast(MONEY).alias("mrr"),
        time("effective_at").alias("effective_at"), time("loaded_at_ts").alias("loaded_at_ts")), f"{out_root}/stg_subscription_docs")
    materialize_table(check_freshness({"subscription_docs": (staged, "loaded_at_ts")}, as_of, 6 * 3600, 24 * 3600), f"{out_root}/freshness")
    return staged
