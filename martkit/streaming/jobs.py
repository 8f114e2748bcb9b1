"""Streaming jobs of the event and billing tracks (see the package docstring for the design)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martkit.functions import clean_lower, fill_session_id, literal, normalize_status
from martkit.operators.dedup import earliest_per_key, latest_per_key
from martkit.operators.sessions import gap_sessions, sessionize
from martkit.sinks import table_exists
from martkit.sinks.changelog import ChangeLog
from martkit.sources.tables import RAW_SCHEMAS

EVENT_SCHEMA, FEED_SCHEMA, ORDER_SCHEMA = (RAW_SCHEMAS[t] for t in ("app_events", "subscription_feed", "shop_orders"))


def read_stream(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A parquet folder (or glob) read as a stream; files are taken oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  processing_time: str | None = None) -> StreamingQuery:
    """Start ``handler`` as a foreachBatch sink. Without ``processing_time`` the query drains
    what is available and stops (``availableNow``); with it the query keeps refreshing on that
    trigger (e.g. "10 minutes" for a ten-minute freshness target)."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    q = writer.start()
    if not processing_time:
        q.awaitTermination()
    return q


def _batch_dates(df: DataFrame, col: str = "event_date") -> list:
    """The dates one micro-batch touches (a short list: a batch spans a bounded arrival time)."""
    return [r[0] for r in df.select(col).distinct().collect() if r[0] is not None]


def _write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ("batch_id",)) -> None:
    """Write one micro-batch's output under its batch id, replacing that batch's earlier output.

    Rows are dealt by range of their partition, so each task writes few folders. There are at most as
    many files as dates and tasks together, and a date with most of the rows is shared by several tasks."""
    by = [c for c in partition_by if c != "batch_id"]
    if by:
        df = df.repartitionByRange(*by, F.xxhash64(*df.columns))
    (df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path))


def new_unique_events(spark: SparkSession, batch: DataFrame, batch_id: int, seen_path: str,
                      cols: list[str]) -> DataFrame:
    """The batch's events not seen in earlier batches, each event_id once (its first delivery),
    recorded in the seen-events table partitioned by event date and batch id."""
    rest = [c for c in cols if c not in ("event_id", "event_ingested_at")]
    first = earliest_per_key(batch.select("event_id", "event_ingested_at", *rest),
                             "event_id", "event_ingested_at").withColumn("event_date", F.to_date("event_at"))
    first = first.cache()
    dates = _batch_dates(first)
    if table_exists(spark, seen_path) and dates:
        seen = (spark.read.parquet(seen_path)
                .where(F.col("event_date").isin(dates) & (F.col("batch_id") != F.lit(batch_id)))
                .select("event_id"))
        fresh = first.join(seen, "event_id", "left_anti")
    else:
        fresh = first
    _write_batch(fresh, seen_path, batch_id, ("event_date", "batch_id"))
    first.unpersist()
    return (spark.read.parquet(seen_path).where(F.col("event_date").isin(dates) & (F.col("batch_id") == batch_id))
            .drop("batch_id") if dates else fresh.limit(0))


# ---------------------------------------------------------------------------------------------
# Event stream ingestion
# ---------------------------------------------------------------------------------------------

def event_stream_ingest(stream: DataFrame, target_path: str, checkpoint: str) -> StreamingQuery:
    """Ingest events into a deduplicated event table: one row per event_id, the copy delivered
    first, all columns unchanged. The table is partitioned by event date and batch id."""
    spark = stream.sparkSession
    cols = [c.split(" ")[0] for c in EVENT_SCHEMA.split(", ")]

    def handle(batch: DataFrame, batch_id: int) -> None:
        new_unique_events(spark, batch, batch_id, target_path, cols)

    return run_available(stream, handle, checkpoint)


def read_event_table(spark: SparkSession, target_path: str) -> DataFrame:
    cols = [c.split(" ")[0] for c in EVENT_SCHEMA.split(", ")]
    return spark.read.parquet(target_path).select(*cols)


# ---------------------------------------------------------------------------------------------
# Additive aggregates: daily counts, DAU, session totals
# ---------------------------------------------------------------------------------------------

def stream_daily_counts(stream: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Event counts per day and cleaned event name (NULL and empty names are groups of their
    own): the number of distinct event ids in each group. Each batch records the (date, name,
    event id) triples it sees for the first time and adds their counts as its own partition of
    partial counts; ``daily_counts`` sums them."""
    spark = stream.sparkSession
    seen_path = f"{root}/seen"

    def handle(batch: DataFrame, batch_id: int) -> None:
        triples = (batch.select(F.to_date("event_at").alias("event_date"), clean_lower("event_name").alias("event_name"),
                                "event_id").distinct().cache())
        dates = _batch_dates(triples)
        if table_exists(spark, seen_path) and dates:
            seen = (spark.read.parquet(seen_path)
                    .where(F.col("event_date").isin(dates) & (F.col("batch_id") != F.lit(batch_id)))
                    .select(*[F.col(c).alias(f"_s_{c}") for c in ("event_date", "event_name", "event_id")]))
            cond = [F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in ("event_date", "event_name", "event_id")]
            fresh = triples.join(seen, cond, "left_anti")
        else:
            fresh = triples
        _write_batch(fresh, seen_path, batch_id, ("event_date", "batch_id"))
        part = (spark.read.parquet(seen_path).where(F.col("event_date").isin(dates) & (F.col("batch_id") == batch_id))
                .groupBy("event_date", "event_name").agg(F.count("*").alias("event_count")))
        _write_batch(part, f"{root}/partial_counts", batch_id)
        triples.unpersist()

    return run_available(stream, handle, checkpoint)


def daily_counts(spark: SparkSession, root: str) -> DataFrame:
    return (spark.read.parquet(f"{root}/partial_counts").groupBy("event_date", "event_name")
            .agg(F.sum("event_count").cast("bigint").alias("event_count")))


def stream_dau(stream: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Exact daily active users: each batch records its (date, user) pairs not seen before and
    adds their number to its day. A late event of any age still corrects its day, because the
    seen pairs of that day are kept as a table rather than expired with a watermark."""
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        pairs = (batch.where(F.col("user_id").isNotNull())
                 .select(F.to_date("event_at").alias("event_date"), "user_id").distinct().cache())
        dates = _batch_dates(pairs)
        seen_path = f"{root}/seen_user_days"
        if table_exists(spark, seen_path) and dates:
            seen = (spark.read.parquet(seen_path)
                    .where(F.col("event_date").isin(dates) & (F.col("batch_id") != F.lit(batch_id)))
                    .select("event_date", "user_id"))
            fresh = pairs.join(seen, ["event_date", "user_id"], "left_anti")
        else:
            fresh = pairs
        _write_batch(fresh, seen_path, batch_id, ("event_date", "batch_id"))
        # Every date the batch touches gets a partial row, so a day whose events all lack a
        # user still appears with 0.
        days = batch.select(F.to_date("event_at").alias("event_date")).distinct()
        added = (spark.read.parquet(seen_path).where(F.col("event_date").isin(dates) & (F.col("batch_id") == batch_id))
                 .groupBy("event_date").agg(F.count("*").alias("dau"))) if dates else None
        part = (days.join(added, "event_date", "left") if added is not None else days.withColumn("dau", F.lit(None)))
        _write_batch(part.select("event_date", F.coalesce(F.col("dau").cast("bigint"), F.lit(0).cast("bigint")).alias("dau")),
                     f"{root}/partial_dau", batch_id)
        pairs.unpersist()

    return run_available(stream, handle, checkpoint)


def dau_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per date with at least one event; dates whose events all lack a user have 0."""
    return (spark.read.parquet(f"{root}/partial_dau").groupBy("event_date")
            .agg(F.sum("dau").cast("bigint").alias("dau")))


def session_log(spark: SparkSession, root: str) -> ChangeLog:
    """Page views per client session and user: each batch adds what it saw first."""
    return ChangeLog(spark, f"{root}/sessions", lambda rows: rows.groupBy("session_id", "user_id").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.sum("views").cast("bigint").alias("views")))


def stream_session_table(stream: DataFrame, root: str, checkpoint: str,
                         processing_time: str | None = None) -> StreamingQuery:
    """Keep page-view totals per client session and user in a table that takes each batch's changed
    sessions (``session_table`` reads it). Give ``processing_time="10 minutes"`` or less to keep it that
    fresh."""
    spark = stream.sparkSession
    log = session_log(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        views = batch.where(clean_lower("event_name") == F.lit("page_view"))
        fresh = new_unique_events(spark, views, batch_id, f"{root}/seen", ["user_id", "event_at", "session_id"])
        log.write(fresh.groupBy(fill_session_id().alias("session_id"), "user_id")
                  .agg(F.min("event_at").alias("first_at"), F.max("event_at").alias("last_at"), F.count("*").alias("views")), batch_id)

    return run_available(stream, handle, checkpoint, processing_time)


def session_table(spark: SparkSession, root: str) -> DataFrame:
    return session_log(spark, root).read().select(
        "session_id", "user_id", F.col("first_at").alias("session_started_at"), F.col("last_at").alias("session_ended_at"),
        F.to_date("first_at").alias("session_date"), F.col("views").alias("page_view_count"))


# ---------------------------------------------------------------------------------------------
# Gap sessions on a live stream
# ---------------------------------------------------------------------------------------------

SESSION = ("user_id", "session_start", "session_end", "event_count")


def gap_session_log(spark: SparkSession, root: str) -> ChangeLog:
    """The latest state of every gap session, without those that late events merged into others."""
    return ChangeLog(spark, f"{root}/sessions", lambda rows: latest_per_key(rows, ["user_id", "session_start"], "changed_in")
                     .where(~F.col("dropped")))


def stream_sessionize(stream: DataFrame, root: str, checkpoint: str, gap_minutes: int = 30) -> StreamingQuery:
    """Cut each user's events into sessions (a gap strictly over ``gap_minutes`` starts a new one) and
    emit every session when it closes.

    A session is closed once events have arrived from later than its end plus the gap. It is then
    emitted once, into ``closed`` under the batch's number; a late event that changes a closed session
    emits its new state, and one that merges two emits the second as ``dropped``. ``gap_sessions_table``
    has the current state of all sessions, open ones too.

    Only users with new events are cut again, from the first session that a new event can touch.
    Batches append what changed."""
    spark = stream.sparkSession
    gap, seen_path, log = F.expr(f"INTERVAL {gap_minutes} MINUTES"), f"{root}/seen", gap_session_log(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = new_unique_events(spark, batch.where(F.col("user_id").isNotNull()), batch_id, seen_path, ["user_id", "event_at"])
        arrived = batch.agg(F.max("event_ingested_at")).first()[0]
        if arrived is None:
            return
        known = log.read(before=batch_id)
        if known is None:
            known = spark.createDataFrame([], "user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, "
                                              "event_count bigint, closed boolean, dropped boolean, changed_in bigint")
        known = known.persist()
        first = fresh.groupBy("user_id").agg(F.min("event_at").alias("_first"))
        touched = (known.join(first, "user_id").where(F.col("session_end") >= F.col("_first") - gap)
                   .groupBy("user_id").agg(F.min("session_start").alias("_start")))
        cut = first.join(touched, "user_id", "left").select("user_id", F.least("_first", "_start").alias("_cut")).persist()
        since = cut.agg(F.min("_cut")).first()[0]
        if since is None:
            since = arrived
        events = (spark.read.parquet(seen_path).where(F.col("event_date") >= literal(since).cast("date"))
                  .select("event_id", "user_id", "event_at").join(cut, "user_id").where(F.col("event_at") >= F.col("_cut")).drop("_cut"))
        closed = F.col("session_end") + gap < literal(arrived)
        now = gap_sessions(sessionize(events, gap_seconds=gap_minutes * 60)).select(*SESSION).withColumn("closed", closed)
        before = known.join(cut, "user_id", "left").withColumn("_again", F.coalesce(F.col("session_start") >= F.col("_cut"), F.lit(False)))
        pairs = now.alias("n").join(before.where("_again").alias("b"), ["user_id", "session_start"], "full_outer")
        same = [F.col(f"n.{c}").eqNullSafe(F.col(f"b.{c}")) for c in (*SESSION[2:], "closed")]
        changed = pairs.where(~(same[0] & same[1] & same[2])).select(
            "user_id", "session_start", *[F.coalesce(f"n.{c}", f"b.{c}").alias(c) for c in (*SESSION[2:], "closed")],
            F.col("n.session_end").isNull().alias("dropped"))
        ended = before.where(~F.col("_again") & ~F.col("closed") & closed).select(*SESSION, F.lit(True).alias("closed"), F.lit(False).alias("dropped"))
        log.write(changed.unionByName(ended).withColumn("changed_in", F.lit(batch_id).cast("long")), batch_id)
        cut.unpersist()
        known.unpersist()
        recorded = log.changes(batch_id)
        if recorded is not None:
            _write_batch(recorded.where("closed").select(*SESSION, "dropped"), f"{root}/closed", batch_id)

    return run_available(stream, handle, checkpoint)


def gap_sessions_table(spark: SparkSession, root: str) -> DataFrame:
    return gap_session_log(spark, root).read().select(*SESSION)


# ---------------------------------------------------------------------------------------------
# Deduplication with a bounded memory
# ---------------------------------------------------------------------------------------------

def stream_dedup_within(stream: DataFrame, target_path: str, checkpoint: str, days: int = 3) -> StreamingQuery:
    """Pass each event on once, in its first delivery, while redeliveries come within ``days`` of it.

    The target itself says which events were seen. It is partitioned by arrival date, and a batch looks
    only at the partitions from ``days`` before its own first arrival, so older events are forgotten. A
    later redelivery may therefore appear again."""
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        first = earliest_per_key(batch, "event_id", "event_ingested_at").withColumn("arrival_date", F.to_date("event_ingested_at"))
        since = first.agg(F.min("arrival_date")).first()[0]
        if since is None:
            return
        if table_exists(spark, target_path):
            window = F.expr(f"INTERVAL {days} DAYS")
            seen = (spark.read.parquet(target_path)
                    .where((F.col("arrival_date") >= F.date_sub(literal(since), days)) & (F.col("batch_id") != batch_id))
                    .select(F.col("event_id").alias("_id"), F.col("event_ingested_at").alias("_at")))
            first = first.join(seen, (F.col("event_id") == F.col("_id")) & (F.col("_at") >= F.col("event_ingested_at") - window), "left_anti")
        _write_batch(first, target_path, batch_id, ("arrival_date", "batch_id"))

    return run_available(stream, handle, checkpoint)


# ---------------------------------------------------------------------------------------------
# Current states
# ---------------------------------------------------------------------------------------------

def current_log(spark: SparkSession, path: str, key: str) -> ChangeLog:
    """The newest row of every key; an older one that comes late never replaces it."""
    return ChangeLog(spark, path, lambda rows: latest_per_key(rows, key, "updated_at"))


def current_mrr_refresh(stream: DataFrame, target_path: str, checkpoint: str) -> StreamingQuery:
    """Keep the current state of every subscription; ``current_mrr_table`` reads it with MRR flags."""
    log = current_log(stream.sparkSession, target_path, "subscription_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.write(latest_per_key(batch.select(
            "subscription_id", "account_id", "plan_id", F.lower("status").alias("subscription_status"), "monthly_amount", "updated_at"),
            "subscription_id", "updated_at"), batch_id)

    return run_available(stream, handle, checkpoint)


def current_mrr_table(spark: SparkSession, path: str) -> DataFrame:
    status = F.col("subscription_status")
    return current_log(spark, path, "subscription_id").read().withColumns({
        "is_active": F.coalesce(status == F.lit("active"), F.lit(False)),
        "is_committed": F.coalesce(status.isin("active", "trialing"), F.lit(False))})


def stream_current_orders(stream: DataFrame, target_path: str, checkpoint: str) -> StreamingQuery:
    """Keep the current state of every order, with its status in the canonical spelling."""
    log = current_log(stream.sparkSession, target_path, "order_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.write(latest_per_key(batch.select(
            "order_id", "customer_id", "order_date", normalize_status("status").alias("order_status"), "total_amount", "updated_at"),
            "order_id", "updated_at"), batch_id)

    return run_available(stream, handle, checkpoint)


def current_orders_table(spark: SparkSession, path: str) -> DataFrame:
    return current_log(spark, path, "order_id").read()
