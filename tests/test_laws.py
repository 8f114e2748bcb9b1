"""Laws the jobs must keep on the small-scale tables: approximations within their bounds,
history without overlaps, reconciling totals, round trips and equivalences with full rebuilds."""

import datetime as dt
import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from helpers import rows_of_sql
from martkit.plans import billing, builds, checks, events, maintenance
from martkit.plans.events import fct_sessions, session_length_seconds
from martkit.sources.tables import read_raw


def test_approx_dau_within_bounds(spark, sf):
    est = {r.event_date: r.dau_estimate for r in events.build_approx_daily_active_users(spark, sf).collect()}
    exact = {r[0]: r[1] for r in rows_of_sql(sf, events.DAILY_ACTIVE_USERS_SQL)}
    assert est.keys() == exact.keys()
    for d, n in exact.items():
        assert abs(est[d] - n) <= 0.05 * n
        if n < 100:
            assert est[d] == n


def test_approx_quantiles_rank_within_one_percent(spark, sf):
    sessions = fct_sessions(read_raw(spark, sf, "app_events"))
    lengths = defaultdict(list)
    for r in sessions.select("platform", session_length_seconds().alias("s")).collect():
        lengths[r.platform].append(r.s)
    for r in events.build_session_duration_quantiles(spark, sf).collect():
        vals = sorted(lengths[r.platform])
        n = len(vals)
        assert r.session_count == n
        for q, got in ((0.5, r.p50_seconds), (0.9, r.p90_seconds), (0.99, r.p99_seconds)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks, "the quantile must be an actual session length"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("job,key", [(maintenance.order_status_history, "order_id"),
                                     (maintenance.subscription_status_snapshot, "subscription_id")])
def test_history_has_one_open_row_and_no_overlaps(spark, sf, job, key):
    rows = defaultdict(list)
    for r in job(spark, sf).collect():
        rows[r[key]].append((r.valid_from, r.valid_to))
    for versions in rows.values():
        versions.sort()
        assert sum(1 for _, to in versions if to is None) == 1
        for (f1, t1), (f2, _) in zip(versions, versions[1:]):
            assert t1 == f2 and f1 < f2


def test_mrr_movements_reconcile(spark, sf):
    for r in billing.build_mrr_movements(spark, sf).collect():
        parts = r.new_mrr + r.reactivation_mrr + r.expansion_mrr + r.contraction_mrr + r.churned_mrr
        assert parts == r.net_change
    per_sub = defaultdict(list)
    for r in billing.build_subscription_changes(spark, sf).collect():
        per_sub[r.subscription_id].append((r.changed_at, r.mrr_delta, r.active_mrr))
    for changes in per_sub.values():
        changes.sort()
        assert sum(c[1] for c in changes) == changes[-1][2]


def test_weekly_between_daily_and_sum(spark, sf):
    rows = {r.event_date: (r.dau, r.wau) for r in events.build_weekly_active_users(spark, sf).collect()}
    for d, (dau, wau) in rows.items():
        window = sum(rows.get(d - dt.timedelta(days=k), (0, 0))[0] for k in range(7))
        assert dau <= wau <= window


def test_surrogate_keys_equal_exactly_for_equal_values(spark, sf):
    keys = builds.line_surrogate_keys(spark, sf)
    lines = read_raw(spark, sf, "shop_order_lines").dropDuplicates(["order_item_id"])
    joined = lines.join(keys, "order_item_id")
    by_values = joined.groupBy("order_id", "product_id", "quantity", "unit_price").agg(
        F.count_distinct("line_key").alias("k")).agg(F.max("k")).first()[0]
    by_key = joined.groupBy("line_key").agg(F.count_distinct(F.to_json(F.struct(
        "order_id", "product_id", "quantity", "unit_price"))).alias("v")).agg(F.max("v")).first()[0]
    assert by_values == 1 and by_key == 1
    assert builds.line_surrogate_keys(spark, sf).exceptAll(keys).count() == 0


def test_fanout_never_shrinks(spark, sf):
    rows = {r.side: r for r in checks.check_orders_fanout(spark, sf).collect()}
    assert rows["after"].row_count >= rows["before"].row_count
    assert rows["after"].distinct_orders == rows["before"].distinct_orders


def test_partition_holds_exactly_its_date(spark, sf):
    table = maintenance.partitioned_events_write(spark, sf)
    day = table.select(F.min("event_date")).first()[0]
    one = table.where(F.col("event_date") == F.lit(day))
    raw = read_raw(spark, sf, "app_events").where(F.to_date("event_at") == F.lit(day))
    assert one.drop("event_date").exceptAll(raw).count() == 0 and raw.exceptAll(one.drop("event_date")).count() == 0


def test_exports_read_back_equal(spark, sf):
    json_rows = maintenance.file_export_roundtrip(spark, sf)
    root = json_rows.inputFiles()[0].split("/export_json")[0].replace("file://", "")
    pq = spark.read.parquet(os.path.join(root, "export_parquet"))
    csv = spark.read.schema(maintenance.DAILY_MART_SCHEMA).option("header", True).csv(os.path.join(root, "export_csv"))
    for other in (pq, csv):
        assert json_rows.exceptAll(other).count() == 0 and other.exceptAll(json_rows).count() == 0


def test_table_stats_count_rows(spark, sf):
    stats = {r.table_name: r for r in maintenance.table_stats_report(spark, sf).collect()}
    assert stats["app_events"].row_count == read_raw(spark, sf, "app_events").count()
    assert stats["app_events"].column_count == 8 and stats["app_events"].file_count >= 1


def test_trace_follows_every_layer(spark, sf):
    layers = {r.layer for r in builds.trace_order_key(spark, sf).collect()}
    assert {"1_raw_shop_orders", "3_stg_current_order"} <= layers


def test_refresh_cycle_runs_steps_in_order_and_logs_them(spark, sf):
    report = builds.next_day_refresh_cycle(spark, sf).collect()
    assert [r.step for r in report] == ["source_freshness", "fct_orders", "fct_daily_active_users",
                                        "subscription_history", "orders_status_history", "tests"]
    assert all(r.status in ("success", "skipped", "error") for r in report)
    folded = builds.run_log_fold(spark, sf).collect()
    assert {r.model for r in folded} == {r.step for r in report}
    assert all(r.status in ("SUCCESS", "SKIPPED", "ERROR") and r.ended_at >= r.started_at for r in folded)


def test_run_log_fold_rules(spark):
    # made-up run events: a rerun start clears an earlier end, an end without a start is ignored,
    # and a long error message is cut to 500 characters
    def at(m):
        return dt.datetime(2026, 4, 1, 6, m)

    rows = [("r1", "a", "start", None, None, at(0)), ("r1", "a", "end", "success", None, at(1)),
            ("r1", "b", "start", None, None, at(0)), ("r1", "b", "end", "error", "x" * 900, at(3)),
            ("r1", "c", "start", None, None, at(0)), ("r1", "c", "end", "success", None, at(1)),
            ("r1", "c", "start", None, None, at(2)), ("r1", "d", "end", "success", None, at(4))]
    df = spark.createDataFrame(rows, builds.RUN_EVENT_SCHEMA)
    got = {r.model: r for r in builds.fold_run_log(df).collect()}
    assert set(got) == {"a", "b", "c"}
    assert got["a"].status == "SUCCESS" and got["a"].duration_seconds == 60.0
    assert got["b"].status == "ERROR" and len(got["b"].error_message) == 500
    assert got["c"].status == "RUNNING" and got["c"].ended_at is None


def test_monthly_cohorts_start_at_full_retention(spark, sf):
    ev = read_raw(spark, sf, "app_events")
    rows = events.cohort_retention(ev, "month").collect()
    assert all(r.retention == 1.0 for r in rows if r.month_offset == 0)
    sizes = {r.cohort_month: r.cohort_size for r in rows}
    assert sum(sizes.values()) == ev.where("user_id is not null").select("user_id").distinct().count()


def test_session_kpis_by_user(spark, sf):
    sessions = fct_sessions(read_raw(spark, sf, "app_events"))
    per_user = events.session_kpis(sessions, "user_id")
    assert per_user.agg(F.sum("session_count")).first()[0] == sessions.count()


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_incremental_reruns_change_nothing(spark, sf, tmp_path):
    orders, lines, products = (read_raw(spark, sf, n) for n in ("shop_orders", "shop_order_lines", "shop_products"))
    path = str(tmp_path / "fct_orders")
    early = orders.where(F.col("updated_at") < F.lit("2026-01-01").cast("timestamp_ntz"))
    maintenance.refresh_order_fact(spark, path, early, lines, products)
    once = maintenance.refresh_order_fact(spark, path, orders, lines, products)
    once = spark.createDataFrame(once.collect(), once.schema)
    twice = maintenance.refresh_order_fact(spark, path, orders, lines, products)
    assert _same(once, twice)

    ev = read_raw(spark, sf, "app_events")
    dau_path = str(tmp_path / "dau")
    maintenance.refresh_dau(spark, dau_path, ev.where(F.col("event_ingested_at") < F.lit("2026-02-01").cast("timestamp_ntz")))
    first = spark.createDataFrame(maintenance.refresh_dau(spark, dau_path, ev).collect(), "event_date date, dau bigint")
    assert _same(first, maintenance.refresh_dau(spark, dau_path, ev))

    cursor_path = str(tmp_path / "events")
    maintenance.load_events_by_cursor(spark, cursor_path, ev.where(F.col("event_ingested_at") < F.lit("2026-02-01")
                                                                   .cast("timestamp_ntz")))
    loaded = maintenance.load_events_by_cursor(spark, cursor_path, ev)
    snapshot = spark.createDataFrame(loaded.collect(), loaded.schema)
    assert _same(snapshot, maintenance.load_events_by_cursor(spark, cursor_path, ev))
