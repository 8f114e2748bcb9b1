"""Table maintenance jobs: incremental loads, merges, partition replacement, microbatches,
history snapshots, appends, schema evolution, retention and exports.

Every job keeps its tables under a fresh folder of the shared storage root (``spark.checkpoint.dir``)
and returns the resulting table read back, so what it returns is what a reader of the table sees.
Each run is expressed as a pure state transition from ``martkit.operators.incremental`` followed
by a write; cursors are read as single scalars and used as literals so they prune the source scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions import MONEY, clean_lower, fill_session_id, load_stamp
from martkit.operators.dedup import latest_per_key
from martkit.operators.history import replay_check_daily, replay_timestamp_daily
from martkit.operators.incremental import (
    additive_merge,
    delete_insert,
    evolve_schema,
    merge_upsert,
    read_cursor,
    replace_where,
    split_by_age,
    update_where,
)
from martkit.operators.quality import ContractViolation, check_merge_key, check_not_null
from martkit.plans.events import events_daily, unique_events
from martkit.plans.retail import current_orders, line_amount, stg_order_items
from martkit.session import new_run_dir
from martkit.sinks import (
    file_export,
    materialize_table,
    overwrite_partitions,
    partitioned_write,
    path_exists,
    read_table,
    table_exists,
    table_stats,
)
from martkit.sinks.history import FAR_END, load_history, read_history, run_snapshot
from martkit.sources.tables import RAW_SCHEMAS, raw_path, read_raw

EPOCH_FALLBACK = "1900-01-01 00:00:00"


def _ts(value: str) -> F.Column:
    return F.lit(value).cast("timestamp_ntz")


# ---------------------------------------------------------------------------------------------
# Retail: incremental order fact, merge, delete+insert, update
# ---------------------------------------------------------------------------------------------

def order_fact_with_version(order_rows: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Order fact rows for the orders present in ``order_rows``, with the ``updated_at`` of the
    current version among those rows."""
    cur = current_orders(order_rows.select("order_id", "customer_id", "order_date", "updated_at"))
    items = stg_order_items(lines).join(products.select("product_id"), "product_id")
    return (items.join(cur, "order_id")
            .groupBy("order_id", "customer_id", "order_date", "updated_at")
            .agg(F.sum(line_amount()).cast(MONEY).alias("gross_revenue"),
                 F.sum("quantity").cast("bigint").alias("item_count")))


def refresh_order_fact(spark: SparkSession, target_path: str, orders: DataFrame, lines: DataFrame,
                       products: DataFrame) -> DataFrame:
    """One incremental run: reprocess order versions updated at or after the target's newest
    ``updated_at`` and upsert their orders by ``order_id``. A missing target means a full build
    from 1900-01-01. Rerunning changes nothing."""
    target = read_table(spark, target_path)
    cursor = read_cursor(target, "updated_at", EPOCH_FALLBACK)
    batch = order_fact_with_version(orders.where(F.col("updated_at") >= cursor), lines, products)
    state = batch if target is None else merge_upsert(target, batch, "order_id")
    return materialize_table(state.select("order_id", "customer_id", "order_date", "updated_at",
                                          "gross_revenue", "item_count"), target_path)


def retail_orders_incremental(spark: SparkSession, data_dir: str, first_cutoff: str = "2026-01-01 00:00:00") -> DataFrame:
    """Run 1 builds the order fact from versions updated before ``first_cutoff``; run 2 brings it
    current incrementally. The result equals a full rebuild."""
    path = f"{new_run_dir(spark, 'retail_orders_incremental')}/fct_orders"
    orders, lines, products = (read_raw(spark, data_dir, n) for n in ("shop_orders", "shop_order_lines", "shop_products"))
    refresh_order_fact(spark, path, orders.where(F.col("updated_at") < _ts(first_cutoff)), lines, products)
    return refresh_order_fact(spark, path, orders, lines, products)


ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "status", "total_amount", "updated_at"]


def orders_merge_upsert(spark: SparkSession, data_dir: str, cutoff: str = "2026-01-01 00:00:00") -> DataFrame:
    """Merge the latest changes (versions at or after ``cutoff``) into the current-orders table
    built from earlier versions. The key is checked on both sides first."""
    orders = read_raw(spark, data_dir, "shop_orders").select(*ORDER_COLUMNS)
    path = f"{new_run_dir(spark, 'orders_merge_upsert')}/current_orders"
    target = materialize_table(current_orders(orders.where(F.col("updated_at") < _ts(cutoff))), path)
    batch = current_orders(orders.where(F.col("updated_at") >= _ts(cutoff)))
    report = check_merge_key({"source": batch, "target": target}, "order_id").collect()
    if not all(r["has_key"] for r in report):
        raise ValueError("merge key missing on one side")
    return materialize_table(merge_upsert(target, batch, "order_id"), path)


def lines_delete_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the lines of cancelled orders with zero-quantity copies: delete every target row
    of an order present in the batch, then insert the whole batch (repeats included)."""
    lines = read_raw(spark, data_dir, "shop_order_lines")
    path = f"{new_run_dir(spark, 'lines_delete_insert')}/order_lines"
    target = materialize_table(lines, path)
    cancelled = (current_orders(read_raw(spark, data_dir, "shop_orders").select("order_id", "status", "updated_at"))
                 .where(F.lower("status").isin("cancelled", "canceled")).select("order_id"))
    batch = target.join(cancelled, "order_id", "left_semi").withColumn("quantity", F.lit(0).cast("int"))
    return materialize_table(delete_insert(target, batch, "order_id"), path)


def orders_update_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """An in-place correction on current orders: still-open orders from before 2026 are marked
    cancelled and stamped."""
    cur = current_orders(read_raw(spark, data_dir, "shop_orders").select(*ORDER_COLUMNS))
    pred = F.lower("status").isin("placed", "created", "new") & (F.col("order_date") < F.lit("2026-01-01").cast("date"))
    fixed = update_where(cur, pred, {"status": F.lit("cancelled"), "updated_at": _ts("2026-04-01 00:00:00")})
    return materialize_table(fixed, f"{new_run_dir(spark, 'orders_update_where')}/current_orders")


# ---------------------------------------------------------------------------------------------
# History
# ---------------------------------------------------------------------------------------------

def _last_day(df: DataFrame, col: str) -> dt.date:
    return df.agg(F.coalesce(F.max(F.to_date(col)), F.current_date())).first()[0]


def snapshot_orders(spark: SparkSession, path: str, orders: DataFrame, day: dt.date, watched: Sequence[str]) -> int:
    """One snapshot run of the order history at ``path``, for the load day ``day``: the run sees each
    order's newest row up to that day's end and records a new version when a watched value changed."""
    seen = latest_per_key(orders.where(F.to_date("updated_at") <= F.lit(day)), "order_id", "updated_at")
    return run_snapshot(spark, path, seen, "order_id", day, watched)


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history of each order's lower-cased status, as left by one snapshot run per day of
    ``updated_at``. The days before the last are worked out in one pass, equal to running them one by
    one; the last day is a run on the stored history. The table as any day's run left it can be read
    with ``read_history(after=day)``."""
    orders = read_raw(spark, data_dir, "shop_orders").select("order_id", F.lower("status").alias("order_status"), "updated_at")
    path, last = f"{new_run_dir(spark, 'order_status_history')}/orders_status_history", _last_day(orders, "updated_at")
    load_history(replay_check_daily(orders.where(F.to_date("updated_at") < F.lit(last)), "order_id", "updated_at",
                                    ["order_status"], ["order_status"], runs=True), path)
    snapshot_orders(spark, path, orders, last, ["order_status"])
    return read_history(spark, path)


def order_status_snapshot_run(spark: SparkSession, data_dir: str, history_end: str = "2026-03-31", day: str | None = None) -> DataFrame:
    """One snapshot run on top of an existing history: status and amount of every order. The history
    comes from daily runs up to ``history_end``; ``day``, by default the newest in the table, is then
    recorded in one run. Open versions end at 9999-12-31."""
    orders = read_raw(spark, data_dir, "shop_orders").select(
        "order_id", F.lower("status").alias("order_status"), "total_amount", "updated_at")
    watched, path = ["order_status", "total_amount"], f"{new_run_dir(spark, 'order_status_snapshot_run')}/orders_status_snapshot"
    load_history(replay_check_daily(orders.where(F.to_date("updated_at") <= F.lit(history_end).cast("date")), "order_id",
                                    "updated_at", watched, watched, runs=True), path)
    snapshot_orders(spark, path, orders, dt.date.fromisoformat(day) if day else _last_day(orders, "updated_at"), watched)
    history = read_history(spark, path, open_end=FAR_END)
    if not check_not_null(history, "order_id").isEmpty():
        raise ContractViolation("the order history has versions without an order")
    return history


def subscription_status_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history of subscriptions as left by one snapshot run per load day, a new version whenever
    ``updated_at`` advances. All days but the last are worked out in one pass."""
    feed = read_raw(spark, data_dir, "subscription_feed").select(
        "subscription_id", "plan_id", F.lower("status").alias("subscription_status"), "monthly_amount", "updated_at", "loaded_at")
    path, last = f"{new_run_dir(spark, 'subscription_status_snapshot')}/subscription_history", _last_day(feed, "loaded_at")
    load_history(replay_timestamp_daily(feed.where(F.to_date("loaded_at") < F.lit(last)), "subscription_id", "updated_at", "loaded_at",
                                        ["plan_id", "subscription_status", "monthly_amount"], runs=True), path)
    run_snapshot(spark, path, latest_per_key(feed.drop("loaded_at"), "subscription_id", "updated_at"), "subscription_id", last)
    return read_history(spark, path)


# ---------------------------------------------------------------------------------------------
# Events: cursor loads, date replacement, partition overwrite, microbatches
# ---------------------------------------------------------------------------------------------

EVENT_COLUMNS = [f.split(" ")[0] for f in RAW_SCHEMAS["app_events"].split(", ")]


def staged_unique_events(events: DataFrame) -> DataFrame:
    """Each event once with cleaned name and platform, its event date and any columns that the source
    has gained."""
    gained = [c for c in events.columns if c not in EVENT_COLUMNS]
    ev = unique_events(events, ["user_id", "session_id", "event_at", "event_name", "platform", *gained])
    return ev.select("event_id", "user_id", "session_id", "event_at", clean_lower("event_name").alias("event_name"),
                     clean_lower("platform").alias("platform"), F.to_date("event_at").alias("event_date"), *gained)


def load_events_by_cursor(spark: SparkSession, target_path: str, source: DataFrame,
                          lookback_hours: int = 2) -> DataFrame:
    """Read source events at or after the target's newest ``event_at`` minus the lookback and
    upsert them by ``event_id``. New source columns join the target (NULL for old rows)."""
    target = read_table(spark, target_path)
    cursor = read_cursor(target, "event_at", EPOCH_FALLBACK)
    batch = staged_unique_events(source.where(F.col("event_at") >= cursor - F.expr(f"INTERVAL {lookback_hours} HOURS")))
    if target is None:
        return materialize_table(batch, target_path)
    if set(batch.columns) - set(target.columns):
        target = evolve_schema(target, batch.limit(0))
    return materialize_table(merge_upsert(target, batch, "event_id"), target_path)


def events_incremental_cursor(spark: SparkSession, data_dir: str, first_cutoff: str = "2026-02-01 00:00:00") -> DataFrame:
    """Run 1 loads events that arrived before the cutoff; run 2 loads by event-time cursor."""
    events = read_raw(spark, data_dir, "app_events")
    path = f"{new_run_dir(spark, 'events_incremental_cursor')}/fct_events"
    load_events_by_cursor(spark, path, events.where(F.col("event_ingested_at") < _ts(first_cutoff)))
    return load_events_by_cursor(spark, path, events)


def refresh_dau(spark: SparkSession, target_path: str, events: DataFrame, lookback_days: int = 2) -> DataFrame:
    """Recompute whole days from the target's newest date minus the lookback and replace them,
    so late events correct recent counts. An empty target means a full build from 1900-01-01."""
    from martkit.plans.events import daily_active_users
    target = read_table(spark, target_path)
    newest = target.agg(F.max("event_date")).first()[0] if target is not None else None
    start = (newest - dt.timedelta(days=lookback_days)) if newest is not None else dt.date(1900, 1, 1)
    batch = daily_active_users(events.where(F.col("event_at") >= F.lit(start).cast("timestamp_ntz")))
    pred = F.col("event_date") >= F.lit(start)
    state = batch if target is None else replace_where(target, batch, pred)
    return materialize_table(state, target_path)


def dau_incremental_refresh(spark: SparkSession, data_dir: str, first_cutoff: str = "2026-02-01 00:00:00") -> DataFrame:
    """Run 1 builds daily active users from early arrivals; run 2 refreshes the last two days."""
    events = read_raw(spark, data_dir, "app_events")
    path = f"{new_run_dir(spark, 'dau_incremental_refresh')}/fct_daily_active_users"
    refresh_dau(spark, path, events.where(F.col("event_ingested_at") < _ts(first_cutoff)))
    return refresh_dau(spark, path, events)


def events_daily_first_copies(events: DataFrame) -> DataFrame:
    """Events and distinct users per event date; of an event's rows only the first delivery counts."""
    first = unique_events(events, ["user_id", "event_at"])
    return first.groupBy(F.to_date("event_at").alias("event_date")).agg(
        F.count("*").alias("event_count"), F.count_distinct("user_id").alias("dau"))


def drifted_days(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Days that are missing from the stored counts or differ in any of them, with both sides' values."""
    counts = ("event_count", "dau")
    pairs = rebuilt.alias("r").join(stored.alias("s"), "event_date", "left")
    differs = ~(F.col("r.event_count").eqNullSafe(F.col("s.event_count")) & F.col("r.dau").eqNullSafe(F.col("s.dau")))
    return pairs.where(differs).select("event_date", *[F.col(f"{side}.{c}").alias(f"{name}_{c}") for c in counts
                                                       for side, name in (("s", "stored"), ("r", "rebuilt"))])


def repair_daily_counts(spark: SparkSession, target_path: str, events: DataFrame) -> DataFrame:
    """Find the days of a stored mart (partitioned by ``event_date``) that miss late events, and replace
    those partitions alone. Returns the repaired days; repeating the repair finds none."""
    stored = spark.read.parquet(target_path)
    repairs = materialize_table(drifted_days(stored, events_daily_first_copies(events)), f"{target_path}._repairs")
    overwrite_partitions(repairs.select("event_date", F.col("rebuilt_event_count").alias("event_count"),
                                        F.col("rebuilt_dau").alias("dau")).hint("rebalance", "event_date"), target_path, ["event_date"])
    return repairs


def daily_event_rows(events: DataFrame) -> DataFrame:
    """Rows per date, user and filled session, every row counted (no deduplication)."""
    return (events.groupBy(F.to_date("event_at").alias("event_date"), "user_id", fill_session_id().alias("session_id"))
            .agg(F.count("*").alias("event_count")))


def refresh_partitions(spark: SparkSession, target_path: str, events: DataFrame, lookback_days: int = 3) -> None:
    """Recompute dates from the target's newest partition minus the lookback and overwrite only
    those date partitions; older partitions are untouched."""
    if table_exists(spark, target_path):
        newest = spark.read.parquet(target_path).agg(F.max("event_date")).first()[0]
        start = newest - dt.timedelta(days=lookback_days)
        rows = daily_event_rows(events.where(F.col("event_at") >= F.lit(start).cast("timestamp_ntz")))
    else:
        rows = daily_event_rows(events)
    clustered = rows.hint("rebalance", "event_date").sortWithinPartitions("event_date", "user_id", "session_id")
    overwrite_partitions(clustered, target_path, ["event_date"])


def events_daily_partition_overwrite(spark: SparkSession, data_dir: str, first_cutoff: str = "2026-03-01 00:00:00") -> DataFrame:
    """Run 1 builds daily rows from early arrivals; run 2 overwrites the last three days' partitions."""
    events = read_raw(spark, data_dir, "app_events")
    path = f"{new_run_dir(spark, 'events_daily_partition_overwrite')}/events_daily"
    refresh_partitions(spark, path, events.where(F.col("event_ingested_at") < _ts(first_cutoff)))
    refresh_partitions(spark, path, events)
    return spark.read.parquet(path).select("event_date", "user_id", "session_id", "event_count")


def replace_date_range(spark: SparkSession, data_dir: str, start: str = "2026-02-01", end: str = "2026-02-07",
                       target_cutoff: str = "2026-02-15 00:00:00") -> DataFrame:
    """Replace ``start..end`` of the daily events mart with rows recomputed from all events."""
    events = read_raw(spark, data_dir, "app_events")
    path = f"{new_run_dir(spark, 'replace_date_range')}/events_daily"
    target = materialize_table(events_daily(events.where(F.col("event_ingested_at") < _ts(target_cutoff))), path)
    pred = F.col("event_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    batch = events_daily(events.where(F.to_date("event_at").between(F.lit(start).cast("date"), F.lit(end).cast("date"))))
    return materialize_table(replace_where(target, batch, pred), path)


def session_day_rows(events: DataFrame) -> DataFrame:
    """Per event date, filled session and user: first and last event and the number of events."""
    ev = unique_events(events, ["user_id", "event_at", "session_id"])
    return (ev.groupBy(F.to_date("event_at").alias("event_date"), fill_session_id().alias("session_id"), "user_id")
            .agg(F.min("event_at").alias("session_started_at"), F.max("event_at").alias("session_ended_at"),
                 F.count("*").alias("event_count")))


def microbatch(spark: SparkSession, target_path: str, source: DataFrame, model, event_time: str, begin: str,
               end: str | None = None, lookback: int = 1, start: str | None = None, slices_per_job: int = 31,
               partition_col: str = "event_date") -> list[str]:
    """Apply ``model`` to daily event-time slices and replace each slice's partition in the target.

    Slices are half-open UTC days, processed in time order, ``slices_per_job`` at a time (the
    model never mixes slices, so a group of slices is one job). Each run redoes the ``lookback``
    slices before its start; an explicit ``start`` and ``end`` backfill that range. Every finished
    slice is logged next to the target, so a run resumes at the first unfinished slice, also after
    a backfill of later ones.
    A slice that yields no rows is cleared. Returns the slices processed."""
    log_path = f"{target_path}._slices"
    first = dt.date.fromisoformat(begin)
    if end is None:
        last_ts = source.agg(F.max(event_time)).first()[0]
        last = last_ts.date() if last_ts is not None else first
    else:
        last = dt.date.fromisoformat(end)
    if start is not None:
        resume = dt.date.fromisoformat(start)
    elif path_exists(spark, log_path):
        done = {r["slice"] for r in spark.read.parquet(log_path).distinct().collect()}
        resume = first
        while resume in done:
            resume += dt.timedelta(days=1)
    else:
        resume = first
    resume = max(first, resume - dt.timedelta(days=lookback)) if start is None else resume
    processed = []
    day = resume
    while day <= last:
        group_end = min(last, day + dt.timedelta(days=slices_per_job - 1))
        lo = F.lit(day.isoformat()).cast("timestamp_ntz")
        hi = F.lit((group_end + dt.timedelta(days=1)).isoformat()).cast("timestamp_ntz")
        rows = model(source.where((F.col(event_time) >= lo) & (F.col(event_time) < hi)))
        rows = rows.hint("rebalance", partition_col).sortWithinPartitions(partition_col).persist()
        overwrite_partitions(rows, target_path, [partition_col])
        present = {r[0] for r in rows.select(partition_col).distinct().collect()}
        rows.unpersist()
        finished = []
        d = day
        while d <= group_end:
            finished.append((d,))
            part = f"{target_path}/{partition_col}={d.isoformat()}"
            if d not in present and path_exists(spark, part):
                rows.limit(0).drop(partition_col).write.mode("overwrite").parquet(part)
            processed.append(d.isoformat())
            d += dt.timedelta(days=1)
        spark.createDataFrame(finished, "slice date").coalesce(1).write.mode("append").parquet(log_path)
        day = group_end + dt.timedelta(days=1)
    return processed


def session_microbatch_backfill(spark: SparkSession, data_dir: str, begin: str = "2026-01-01") -> DataFrame:
    """Per-day session rows built in daily microbatches from 2026-01-01."""
    events = read_raw(spark, data_dir, "app_events")
    path = f"{new_run_dir(spark, 'session_microbatch_backfill')}/events_sessions"
    microbatch(spark, path, events, session_day_rows, "event_at", begin)
    return spark.read.parquet(path).select("event_date", "session_id", "user_id", "session_started_at",
                                           "session_ended_at", "event_count")


# ---------------------------------------------------------------------------------------------
# Appends, schema evolution, additive totals, retention
# ---------------------------------------------------------------------------------------------

def append_daily_batches(df: DataFrame, target_path: str, batch_col: str, batches_per_job: int = 31) -> None:
    """Append each batch (one date of ``batch_col``) to the target in order, without deduplication.

    Consecutive batches go out together, each into its own folder, and are then logged as loaded. A load
    that was stopped goes on with the first batches that aren't logged and replaces what it left of
    them. Rebalancing spreads a very large batch over several tasks."""
    spark, log_path = df.sparkSession, f"{target_path}._loaded"
    loaded = {r[0] for r in spark.read.parquet(log_path).collect()} if path_exists(spark, log_path) else set()
    waiting = sorted({r[0] for r in df.select(batch_col).distinct().collect()} - loaded)
    for first in range(0, len(waiting), batches_per_job):
        batches = waiting[first:first + batches_per_job]
        rows = df.where(F.col(batch_col).between(F.lit(batches[0]), F.lit(batches[-1])) & F.col(batch_col).isin(batches))
        overwrite_partitions(rows.hint("rebalance", batch_col), target_path, [batch_col])
        spark.createDataFrame([(b,) for b in batches], f"{batch_col} date").coalesce(1).write.mode("append").parquet(log_path)


def events_append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw event table built by appending each arrival day."""
    events = read_raw(spark, data_dir, "app_events")
    path = f"{new_run_dir(spark, 'events_append_load')}/raw_events"
    append_daily_batches(events.withColumn("load_date", F.to_date("event_ingested_at")), path, "load_date")
    return spark.read.parquet(path).select(*EVENT_COLUMNS)


def append_new_columns(spark: SparkSession, data_dir: str, cutoff: str = "2026-02-01 00:00:00") -> DataFrame:
    """A batch with a new column extends the target: old rows read NULL there."""
    events = read_raw(spark, data_dir, "app_events")
    path = f"{new_run_dir(spark, 'append_new_columns')}/raw_events"
    target = materialize_table(events.where(F.col("event_ingested_at") < _ts(cutoff)).drop("properties"), path)
    batch = events.where(~(F.col("event_ingested_at") < _ts(cutoff)))
    return materialize_table(evolve_schema(target, batch), path)


def event_totals(events: DataFrame) -> DataFrame:
    """Rows and rows with a user per event date and raw event name."""
    return (events.groupBy(F.to_date("event_at").alias("event_date"), "event_name")
            .agg(F.count("*").alias("event_count"), F.count("user_id").alias("user_events")))


def additive_counts_merge(spark: SparkSession, data_dir: str, cutoff: str = "2026-03-01 00:00:00") -> DataFrame:
    """Stored totals from earlier rows, then each later arrival day aggregated on its own and
    folded into the totals key by key (NULL event names are a key of their own)."""
    events = read_raw(spark, data_dir, "app_events")
    path = f"{new_run_dir(spark, 'additive_counts_merge')}/event_totals"
    totals = materialize_table(event_totals(events.where(F.col("event_ingested_at") < _ts(cutoff))), path)
    later = events.where(~(F.col("event_ingested_at") < _ts(cutoff)))
    batches = (later.groupBy(F.to_date("event_ingested_at").alias("_batch"), F.to_date("event_at").alias("event_date"),
                             "event_name")
               .agg(F.count("*").alias("event_count"), F.count("user_id").alias("user_events")))
    return materialize_table(additive_merge(totals, batches, ["event_date", "event_name"],
                                            ["event_count", "user_events"]), path)


def roll_up_expired(spark: SparkSession, detail_path: str, summary_path: str, as_of: str, keep_days: int) -> DataFrame:
    """Move events older than ``keep_days`` from the detail table into the daily summary.

    The summary is written first, replacing the dates that expire now, and the detail table only then
    loses them. A run that is stopped in between can be repeated: it finds the same expired rows and
    replaces the same dates. Returns the summary."""
    detail, old = read_table(spark, detail_path), read_table(spark, summary_path)
    kept, expired = split_by_age(detail.withColumn("event_date", F.to_date("event_at")), "event_date", as_of, keep_days)
    summary = (unique_events(expired, ["user_id", "event_at", "event_name"])
               .groupBy(F.to_date("event_at").alias("event_date"), clean_lower("event_name").alias("event_name"))
               .agg(F.count("*").alias("event_count"), F.count_distinct("user_id").alias("user_count")))
    if old is not None:
        summary = old.join(expired.select("event_date").distinct(), "event_date", "left_anti").unionByName(summary)
    out = materialize_table(summary, summary_path)
    materialize_table(kept.drop("event_date"), detail_path)
    return out


def events_retention_rollup(spark: SparkSession, data_dir: str, as_of: str = "2026-04-01", keep_days: int = 30) -> DataFrame:
    """Two runs, a month apart, on one pair of tables: recent events stay in detail, older ones are
    summarised per day and cleaned name."""
    root = new_run_dir(spark, "events_retention_rollup")
    detail, summary = f"{root}/events_detail", f"{root}/events_daily_summary"
    materialize_table(read_raw(spark, data_dir, "app_events"), detail)
    month_ago = (dt.date.fromisoformat(as_of) - dt.timedelta(days=30)).isoformat()
    roll_up_expired(spark, detail, summary, month_ago, keep_days)
    return roll_up_expired(spark, detail, summary, as_of, keep_days)


# ---------------------------------------------------------------------------------------------
# Writers and exports
# ---------------------------------------------------------------------------------------------

def partitioned_events_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw events written partitioned by event date and read back."""
    events = read_raw(spark, data_dir, "app_events").withColumn("event_date", F.to_date("event_at"))
    path = f"{new_run_dir(spark, 'partitioned_events_write')}/events"
    partitioned_write(events, path, "event_date", sort_by=["event_at"])
    return spark.read.parquet(path)


DAILY_MART_SCHEMA = "event_date date, event_count bigint, dau bigint"


def file_export_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the daily events mart as parquet, CSV and JSON lines; return the JSON export read
    back with the declared schema."""
    root = new_run_dir(spark, "file_export_roundtrip")
    mart = events_daily(read_raw(spark, data_dir, "app_events"))
    staged = materialize_table(mart, f"{root}/mart")
    for fmt in ("parquet", "csv", "json"):
        file_export(staged, f"{root}/export_{fmt}", fmt)
    return spark.read.schema(DAILY_MART_SCHEMA).json(f"{root}/export_json")


def table_stats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row, column and file counts of four raw tables, with statistics computed."""
    names = ["shop_orders", "shop_order_lines", "app_events", "subscription_feed"]
    return table_stats(spark, {n: raw_path(data_dir, n) for n in names})


def stamp_load_time(spark: SparkSession, data_dir: str, as_of: str = "2026-04-01 00:00:00",
                    tz: str = "Asia/Seoul") -> DataFrame:
    """Reload the accounts table with every row stamped with the run's wall-clock time in ``tz``."""
    accounts = read_raw(spark, data_dir, "billing_accounts")
    return materialize_table(load_stamp(accounts, as_of, tz), f"{new_run_dir(spark, 'stamp_load_time')}/accounts")



# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) used by the tests: each states the table a job must leave behind
# ---------------------------------------------------------------------------------------------

_CURRENT_ORDERS = """(select * from shop_orders
  qualify row_number() over (partition by order_id order by updated_at desc) = 1)"""

INCREMENTAL_ORDER_FACT_SQL = """
with li as (select distinct * from shop_order_lines)
select c.order_id, c.customer_id, c.order_date, c.updated_at,
       cast(sum(cast(li.quantity * li.unit_price as decimal(18,2))) as decimal(18,2)) as gross_revenue,
       cast(sum(li.quantity) as bigint) as item_count
from li join """ + _CURRENT_ORDERS + """ c on li.order_id = c.order_id
join shop_products p on li.product_id = p.product_id
group by all
"""

ORDER_STATUS_HISTORY_SQL = """
with d as (select order_id, cast(updated_at as date) as day, lower(status) as order_status, updated_at
           from shop_orders
           qualify row_number() over (partition by order_id, cast(updated_at as date) order by updated_at desc) = 1),
k as (select *, lag(order_status) over (partition by order_id order by day) as prev,
             lag(day) over (partition by order_id order by day) as prev_day from d),
v as (select * from k where prev_day is null or prev is distinct from order_status)
select order_id, order_status, updated_at as valid_from,
       lead(updated_at) over (partition by order_id order by updated_at) as valid_to
from v
"""

ORDER_SNAPSHOT_RUN_SQL = """
with runs as (select distinct least(cast(updated_at as date), date '2026-03-31') as day from shop_orders
              union select max(cast(updated_at as date)) from shop_orders),
d as (select order_id, r.day, lower(status) as order_status, total_amount, updated_at
      from shop_orders o join runs r
        on r.day = case when cast(updated_at as date) <= date '2026-03-31' then cast(updated_at as date)
                        else (select max(cast(updated_at as date)) from shop_orders) end
      qualify row_number() over (partition by order_id, r.day order by updated_at desc) = 1),
k as (select *, lag(order_status) over w as prev_status, lag(total_amount) over w as prev_amount, lag(day) over w as prev_day
      from d window w as (partition by order_id order by day)),
v as (select * from k where prev_day is null or prev_status is distinct from order_status or prev_amount is distinct from total_amount)
select order_id, order_status, total_amount, updated_at as valid_from,
       coalesce(lead(updated_at) over (partition by order_id order by updated_at), timestamp '9999-12-31') as valid_to
from v
"""

SUBSCRIPTION_SNAPSHOT_SQL = """
with d as (select subscription_id, cast(loaded_at as date) as day, plan_id, lower(status) as subscription_status,
                  monthly_amount, updated_at
           from subscription_feed
           qualify row_number() over (partition by subscription_id, cast(loaded_at as date)
                                      order by updated_at desc) = 1),
k as (select *, max(updated_at) over (partition by subscription_id order by day
             rows between unbounded preceding and 1 preceding) as seen from d),
v as (select * from k where seen is null or updated_at > seen)
select subscription_id, plan_id, subscription_status, monthly_amount, updated_at as valid_from,
       lead(updated_at) over (partition by subscription_id order by updated_at) as valid_to
from v
"""

DAU_INCREMENTAL_SQL = """
with r1 as (select cast(event_at as date) as event_date, count(distinct user_id) as dau from app_events
            where event_ingested_at < timestamp '2026-02-01' group by 1),
c as (select max(event_date) - interval 2 day as s from r1),
r2 as (select cast(event_at as date) as event_date, count(distinct user_id) as dau from app_events
       where cast(event_at as date) >= (select s from c) group by 1)
select * from r1 where event_date < (select s from c) union all select * from r2
"""

SESSION_DAY_ROWS_SQL = """
with u as (select * from app_events qualify row_number() over (partition by event_id order by event_ingested_at) = 1)
select cast(event_at as date) as event_date,
       coalesce(session_id, 'missing_session_' || cast(user_id as varchar)) as session_id, user_id,
       min(event_at) as session_started_at, max(event_at) as session_ended_at, count(*) as event_count
from u where event_at >= timestamp '2026-01-01' group by 1, 2, 3
"""

EVENTS_CURSOR_SQL = """
with u as (select * from app_events qualify row_number() over (partition by event_id order by event_ingested_at) = 1),
s as (select event_id, user_id, session_id, event_at, lower(trim(event_name, ' ')) as event_name,
             lower(trim(platform, ' ')) as platform, cast(event_at as date) as event_date, event_ingested_at from u),
r1 as (select * from (select * from app_events where event_ingested_at < timestamp '2026-02-01')
       qualify row_number() over (partition by event_id order by event_ingested_at) = 1),
c as (select max(event_at) - interval 2 hour as t from r1),
r2 as (select * from app_events where event_at >= (select t from c)
       qualify row_number() over (partition by event_id order by event_ingested_at) = 1)
select event_id, user_id, session_id, event_at, lower(trim(event_name, ' ')) as event_name,
       lower(trim(platform, ' ')) as platform, cast(event_at as date) as event_date
from (select * from r1 where event_id not in (select event_id from r2) union all select * from r2)
"""

ORDERS_MERGE_SQL = """
select order_id, customer_id, order_date, status, total_amount, updated_at from """ + _CURRENT_ORDERS + """
"""

LINES_DELETE_INSERT_SQL = """
with cx as (select order_id from """ + _CURRENT_ORDERS + """ where lower(status) in ('cancelled', 'canceled'))
select order_item_id, order_id, product_id,
       case when order_id in (select order_id from cx) then 0 else quantity end as quantity, unit_price
from shop_order_lines
"""

PARTITION_OVERWRITE_SQL = """
with r1 as (select cast(event_at as date) as event_date, user_id,
                   coalesce(session_id, 'missing_session_' || cast(user_id as varchar)) as session_id, count(*) as event_count
            from app_events where event_ingested_at < timestamp '2026-03-01' group by all),
c as (select max(event_date) - interval 3 day as s from r1),
r2 as (select cast(event_at as date) as event_date, user_id,
              coalesce(session_id, 'missing_session_' || cast(user_id as varchar)) as session_id, count(*) as event_count
       from app_events where cast(event_at as date) >= (select s from c) group by all)
select * from r1 where event_date < (select s from c) union all select * from r2
"""

REPLACE_DATE_RANGE_SQL = """
with t as (select cast(event_at as date) as event_date, count(distinct event_id) as event_count,
                  count(distinct user_id) as dau from app_events where event_ingested_at < timestamp '2026-02-15' group by 1),
b as (select cast(event_at as date) as event_date, count(distinct event_id) as event_count,
             count(distinct user_id) as dau from app_events
      where cast(event_at as date) between date '2026-02-01' and date '2026-02-07' group by 1)
select * from t where not (event_date between date '2026-02-01' and date '2026-02-07') union all select * from b
"""

UPDATE_WHERE_SQL = """
select order_id, customer_id, order_date,
  case when lower(status) in ('placed','created','new') and order_date < date '2026-01-01' then 'cancelled' else status end
    as status, total_amount,
  case when lower(status) in ('placed','created','new') and order_date < date '2026-01-01'
       then timestamp '2026-04-01 00:00:00' else updated_at end as updated_at
from """ + _CURRENT_ORDERS + """
"""

RAW_EVENTS_SQL = "select * from app_events"

EVOLVED_EVENTS_SQL = """
select * replace (case when event_ingested_at < timestamp '2026-02-01' then null else properties end as properties)
from app_events
"""

ADDITIVE_COUNTS_SQL = """
select cast(event_at as date) as event_date, event_name, count(*) as event_count, count(user_id) as user_events
from app_events group by 1, 2
"""

RETENTION_ROLLUP_SQL = """
with u as (select * from app_events qualify row_number() over (partition by event_id order by event_ingested_at) = 1)
select cast(event_at as date) as event_date, lower(trim(event_name, ' ')) as event_name, count(*) as event_count,
       count(distinct user_id) as user_count
from u where cast(event_at as date) < date '2026-04-01' - interval 30 day group by 1, 2
"""

PARTITIONED_EVENTS_SQL = "select *, cast(event_at as date) as event_date from app_events"

STAMPED_ACCOUNTS_SQL = """
select *, timestamp '2026-04-01 09:00:00' as last_updated from billing_accounts
"""


def truncate_reload(spark: SparkSession, target_path: str, batch: DataFrame) -> DataFrame:
    """Empty the published table at ``target_path`` and reload it from ``batch``, keeping the
    table's declared schema and column order (columns matched by name). The reload is staged
    first, so a failure leaves no mix of old and new rows."""
    from martkit.operators.incremental import truncate_insert
    schema = read_table(spark, target_path).schema
    return materialize_table(truncate_insert(schema, batch), target_path)
