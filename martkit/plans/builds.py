"""Multi-step builds: the daily build of each track, the next-day refresh cycle with its run
log, and debugging helpers that follow one key through the layers.

A build stages its raw tables, publishes its marts (replacing the previous tables), runs the
track's configured tests and records their results next to the marts.
"""

from __future__ import annotations

import datetime as dt
import traceback
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions import surrogate_key
from martkit.operators.dedup import one_per_key
from martkit.operators.history import replay_check_daily, replay_timestamp_daily
from martkit.operators.quality import (
    Check,
    assert_contract,
    check_accepted_values,
    check_expression,
    check_freshness,
    check_not_null,
    check_relationships,
    check_unique,
    enforce_contract,
    quality_report,
)
from martkit.plans import billing, events, retail
from martkit.plans.checks import ACCEPTED_EVENT_NAMES
from martkit.plans.maintenance import refresh_dau, refresh_order_fact
from martkit.session import new_run_dir
from martkit.sinks import append_rows, materialize_table, materialize_view, read_table
from martkit.sinks.history import history_exists, load_history, read_history, run_snapshot
from martkit.sources.tables import read_raw

MRR_V2_CONTRACT = ("metric_date date, plan_id string, committed_subscription_count bigint, "
                   "active_subscription_count bigint, committed_mrr decimal(18,2), active_mrr decimal(18,2)")


# ---------------------------------------------------------------------------------------------
# Daily builds
# ---------------------------------------------------------------------------------------------

def retail_orders_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage orders, lines, products and customers; publish ``dim_customers`` and ``fct_orders``
    (replacing the previous tables); test the order key, the customer relationship and
    non-negative revenue; return the published order fact."""
    root = new_run_dir(spark, "retail_orders_build")
    orders, lines, products, customers = (read_raw(spark, data_dir, n) for n in
                                          ("shop_orders", "shop_order_lines", "shop_products", "shop_customers"))
    dim = materialize_table(retail.dim_customers(customers), f"{root}/dim_customers")
    fct = materialize_table(retail.fct_orders(retail.order_lines(lines, orders, products)), f"{root}/fct_orders")
    report = quality_report([
        Check("fct_orders_order_id_not_null", check_not_null(fct, "order_id")),
        Check("fct_orders_order_id_unique", check_unique(fct, "order_id")),
        Check("fct_orders_customer_id_relationships", check_relationships(fct, "customer_id", dim, "customer_id"),
              severity="warn"),
        Check("fct_orders_gross_revenue_nonnegative", check_expression(fct, F.col("gross_revenue") >= 0),
              severity="warn"),
    ])
    materialize_table(report, f"{root}/test_results")
    return fct


def events_daily_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage events (each event once), publish ``fct_sessions`` and ``fct_daily_active_users``,
    test event id uniqueness and accepted event names; return daily active users."""
    root = new_run_dir(spark, "events_daily_build")
    raw = read_raw(spark, data_dir, "app_events")
    staged = materialize_table(events.stg_events(events.unique_events(
        raw, ["user_id", "event_at", "event_ingested_at", "event_name", "platform", "session_id"])),
        f"{root}/stg_events")
    materialize_table(events.fct_sessions(raw), f"{root}/fct_sessions")
    report = quality_report([
        Check("stg_events_event_id_unique", check_unique(staged, "event_id")),
        Check("stg_events_event_name_accepted",
              check_accepted_values(staged, "event_name", ACCEPTED_EVENT_NAMES),
              severity="warn"),
    ])
    materialize_table(report, f"{root}/test_results")
    return materialize_table(events.daily_active_users(staged), f"{root}/fct_daily_active_users")


def subscription_mrr_build(spark: SparkSession, data_dir: str, as_of: str = "2026-03-31 23:59:59.999999") -> DataFrame:
    """Stage the feed as of ``as_of``, classify committed and active subscriptions, publish MRR
    per plan as version 2 under its enforced contract, with ``fct_mrr`` as the latest-version
    alias."""
    root = new_run_dir(spark, "subscription_mrr_build")
    feed, plans = read_raw(spark, data_dir, "subscription_feed"), read_raw(spark, data_dir, "billing_plans")
    staged = materialize_table(billing.stg_subscriptions(feed), f"{root}/stg_subscriptions")
    states = billing.subscriptions_as_of(
        staged.select("subscription_id", "account_id", "plan_id", F.col("subscription_status").alias("status"),
                      "monthly_amount", "updated_at"), as_of)
    basis = billing.mrr_basis(states, plans)
    v2 = billing.fct_mrr_v2(basis, as_of[:10])
    assert_contract(enforce_contract(v2, MRR_V2_CONTRACT, not_null=["plan_id"]))
    report = quality_report([
        Check("fct_mrr_committed_nonnegative", check_expression(v2, F.col("committed_mrr") >= 0)),
        Check("fct_mrr_active_nonnegative", check_expression(v2, F.col("active_mrr") >= 0)),
    ])
    materialize_table(report, f"{root}/test_results")
    published = materialize_table(v2, f"{root}/fct_mrr_v2")
    materialize_view(published, "fct_mrr_v2", aliases=["fct_mrr"])
    return published


# ---------------------------------------------------------------------------------------------
# Run log
# ---------------------------------------------------------------------------------------------

RUN_EVENT_SCHEMA = ("run_id string, model string, event_type string, status string, message string, "
                    "event_at timestamp_ntz")


class RunLog:
    """Collects start and end events of the steps of one run and appends them to the run-log
    table (a handful of rows per step)."""

    def __init__(self, spark: SparkSession, path: str, run_id: str):
        self.spark, self.path, self.run_id, self.rows = spark, path, run_id, []

    def _now(self) -> dt.datetime:
        return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)

    def step(self, model: str, fn: Callable[[], object]) -> tuple[str, object]:
        self.rows.append((self.run_id, model, "start", None, None, self._now()))
        try:
            out = fn()
            self.rows.append((self.run_id, model, "end", "success", None, self._now()))
            return "success", out
        except Exception as exc:  # the failure is recorded and the step reported, not re-raised
            msg = "".join(traceback.format_exception_only(type(exc), exc)).strip()
            self.rows.append((self.run_id, model, "end", "error", msg, self._now()))
            return "error", None

    def skip(self, model: str, reason: str) -> None:
        self.rows.append((self.run_id, model, "start", None, None, self._now()))
        self.rows.append((self.run_id, model, "end", "skipped", reason, self._now()))

    def flush(self) -> None:
        if self.rows:
            append_rows(self.spark.createDataFrame(self.rows, RUN_EVENT_SCHEMA), self.path)
            self.rows = []


def fold_run_log(run_events: DataFrame, message_chars: int = 500) -> DataFrame:
    """One row per run and model from start and end events. The latest start sets RUNNING and
    clears the end and error; the latest end after it sets the upper-cased status, the message
    cut to ``message_chars`` characters and the duration. An end with no start is ignored."""
    starts = (run_events.where(F.col("event_type") == "start").groupBy("run_id", "model")
              .agg(F.max("event_at").alias("started_at")))
    ends = run_events.where(F.col("event_type") == "end").select(
        "run_id", "model", F.col("event_at").alias("_end_at"), "status", "message")
    latest_end = (starts.join(ends, ["run_id", "model"]).where(F.col("_end_at") >= F.col("started_at"))
                  .groupBy("run_id", "model")
                  .agg(F.max(F.struct("_end_at", "status", "message")).alias("_e")))
    out = starts.join(latest_end, ["run_id", "model"], "left")
    ended = F.col("_e").isNotNull()
    return out.select(
        "run_id", "model",
        F.when(ended, F.upper(F.col("_e.status"))).otherwise(F.lit("RUNNING")).alias("status"),
        "started_at", F.when(ended, F.col("_e._end_at")).alias("ended_at"),
        F.when(ended, F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("_e._end_at")) / F.lit(1e6))
        .alias("duration_seconds"),
        F.when(ended, F.substring(F.col("_e.message"), 1, message_chars)).alias("error_message"))


# ---------------------------------------------------------------------------------------------
# Next-day refresh cycle
# ---------------------------------------------------------------------------------------------

def next_day_refresh_cycle(spark: SparkSession, data_dir: str, day_one_end: str = "2026-03-31 00:00:00",
                           as_of: str = "2026-04-01 06:00:00") -> DataFrame:
    """Build day one from the rows that had arrived by ``day_one_end``, then apply the next
    day's data across the three tracks in order: source freshness, incremental loads (order fact
    by ``updated_at`` cursor, daily active users with a two-day lookback), snapshots (one
    subscription snapshot and one order-status snapshot run), then tests. A source in error
    stops the builds that read it. Returns one row per step; every step is also logged as start
    and end events in the run log (see ``run_log_fold``)."""
    root = new_run_dir(spark, "next_day_refresh_cycle")
    t1 = F.lit(day_one_end).cast("timestamp_ntz")
    orders, lines, products = (read_raw(spark, data_dir, n) for n in ("shop_orders", "shop_order_lines", "shop_products"))
    ev, feed = read_raw(spark, data_dir, "app_events"), read_raw(spark, data_dir, "subscription_feed")
    sub_cols = ["plan_id", "subscription_status", "monthly_amount"]
    subs = feed.select("subscription_id", "plan_id", F.lower("status").alias("subscription_status"), "monthly_amount",
                       "updated_at", "loaded_at")
    ord_status = orders.select("order_id", F.lower("status").alias("order_status"), "updated_at")
    paths = {n: f"{root}/{n}" for n in ("fct_orders", "fct_daily_active_users", "subscription_history",
                                        "orders_status_history")}

    # Day one, as the previous day's runs left it.
    refresh_order_fact(spark, paths["fct_orders"], orders.where(F.col("updated_at") < t1), lines, products)
    refresh_dau(spark, paths["fct_daily_active_users"], ev.where(F.col("event_ingested_at") < t1))
    load_history(replay_timestamp_daily(subs.where(F.col("loaded_at") < t1), "subscription_id", "updated_at",
                                        "loaded_at", sub_cols, runs=True), paths["subscription_history"])
    load_history(replay_check_daily(ord_status.where(F.col("updated_at") < t1), "order_id", "updated_at",
                                    ["order_status"], ["order_status"], runs=True), paths["orders_status_history"])

    log = RunLog(spark, f"{root}/run_log", f"refresh-{as_of}")
    steps = []

    status, fresh = log.step("source_freshness", lambda: check_freshness(
        {"app_events": (ev, "event_ingested_at"), "subscription_feed": (feed, "loaded_at")},
        as_of, 6 * 3600, 24 * 3600).collect())
    source_state = {r["source_name"]: r["status"] for r in (fresh or [])}
    steps.append(("source_freshness", None, status))

    def gated(model: str, source: str, fn):
        if source_state.get(source) == "error":
            log.skip(model, f"source {source} is stale")
            steps.append((model, paths.get(model), "skipped"))
            return
        st, _ = log.step(model, fn)
        steps.append((model, paths.get(model), st))

    st, _ = log.step("fct_orders", lambda: refresh_order_fact(spark, paths["fct_orders"], orders, lines, products))
    steps.append(("fct_orders", paths["fct_orders"], st))
    gated("fct_daily_active_users", "app_events",
          lambda: refresh_dau(spark, paths["fct_daily_active_users"], ev))

    day = dt.date.fromisoformat(day_one_end[:10])

    def sub_snapshot():
        return run_snapshot(spark, paths["subscription_history"], billing.current_subscriptions(subs.drop("loaded_at")),
                            "subscription_id", day)

    def order_snapshot():
        return run_snapshot(spark, paths["orders_status_history"], retail.current_orders(ord_status), "order_id", day, ["order_status"])

    gated("subscription_history", "subscription_feed", sub_snapshot)
    st, _ = log.step("orders_status_history", order_snapshot)
    steps.append(("orders_status_history", paths["orders_status_history"], st))

    def run_tests():
        fct, dau = read_table(spark, paths["fct_orders"]), read_table(spark, paths["fct_daily_active_users"])
        hist = read_history(spark, paths["subscription_history"])
        report = quality_report([
            Check("fct_orders_order_id_unique", check_unique(fct, "order_id")),
            Check("fct_daily_active_users_nonnegative", check_expression(dau, F.col("dau") >= 0)),
            Check("subscription_history_one_open_row",
                  check_unique(hist.where(F.col("valid_to").isNull()), "subscription_id")),
        ])
        return materialize_table(report, f"{root}/test_results").collect()

    st, results = log.step("tests", run_tests)
    steps.append(("tests", f"{root}/test_results", "error" if st == "error" or any(
        r["status"] == "error" for r in (results or [])) else st))
    log.flush()

    report = spark.createDataFrame([(i + 1, s, p, st) for i, (s, p, st) in enumerate(steps)],
                                   "step_no int, step string, table_path string, status string")
    counts = []
    for name, path in paths.items():
        stored = read_history(spark, path) if history_exists(spark, path) else read_table(spark, path)
        if stored is not None:
            counts.append(stored.agg(F.count("*").alias("row_count"))
                          .select(F.lit(name).alias("step"), "row_count"))
    acc = counts[0]
    for c in counts[1:]:
        acc = acc.unionByName(c)
    return report.join(acc, "step", "left").orderBy("step_no").select(
        "step_no", "step", "status", "row_count", "table_path")


def run_log_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the next-day refresh cycle and fold its run log into one row per run and model."""
    report = next_day_refresh_cycle(spark, data_dir)
    root = report.where(F.col("step") == "fct_orders").select("table_path").first()[0].rsplit("/", 1)[0]
    return fold_run_log(spark.read.parquet(f"{root}/run_log"))


# ---------------------------------------------------------------------------------------------
# Debugging and keys
# ---------------------------------------------------------------------------------------------

def trace_order_key(spark: SparkSession, data_dir: str, order_id: int | None = None) -> DataFrame:
    """Follow one order through the layers (raw versions, raw lines, current order, line fact,
    order fact) as ``layer, row_json`` rows. Without a key the order with the most versions is
    traced (ties: smallest id). The key is a literal, so every layer's scan is filtered by it."""
    orders = read_raw(spark, data_dir, "shop_orders")
    if order_id is None:
        order_id = (orders.groupBy("order_id").agg(F.count("*").alias("n"))
                    .orderBy(F.col("n").desc(), "order_id").first()[0])
    key = F.col("order_id") == F.lit(order_id)
    lines, products = read_raw(spark, data_dir, "shop_order_lines"), read_raw(spark, data_dir, "shop_products")
    o, li = orders.where(key), lines.where(key)
    line_fact = retail.order_lines(li, o, products)
    layers = {
        "1_raw_shop_orders": o.orderBy("updated_at"),
        "2_raw_shop_order_lines": li.orderBy("order_item_id"),
        "3_stg_current_order": retail.current_orders(o),
        "4_order_lines": line_fact,
        "5_fct_orders": retail.fct_orders(line_fact),
    }
    out = None
    for layer, df in layers.items():
        part = df.select(F.lit(layer).alias("layer"), F.lit(order_id).cast("bigint").alias("order_id"),
                         F.to_json(F.struct(*df.columns)).alias("row_json"))
        out = part if out is None else out.unionByName(part)
    return out


def line_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stable hashed key per order line over order, product, quantity and price; NULL and
    empty values never collide."""
    lines = one_per_key(read_raw(spark, data_dir, "shop_order_lines"), "order_item_id")
    return lines.select("order_item_id",
                        surrogate_key("order_id", "product_id", "quantity", "unit_price").alias("line_key"))

