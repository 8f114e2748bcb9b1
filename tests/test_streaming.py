"""Streaming jobs on a small made-up feed that arrives in three files; the stream is stopped
after the first two and resumed from its checkpoint. The final tables must equal the batch
rule over all rows, with nothing lost or counted twice."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from martkit.sinks.changelog import ChangeLog
from martkit.streaming import jobs


def t(day, h, m=0):
    return dt.datetime(2026, 1, day, h, m)


# made-up events: a redelivery (e2 again, later), a repeat inside one file, late events for
# day 1 in the last file (one of them joins an existing gap session), a NULL user and events
# exactly thirty minutes apart
FILES = [
    [("e1", 1, t(1, 9), t(1, 9, 1), "page_view", "web", "s1"),
     ("e2", 1, t(1, 9, 30), t(1, 9, 31), "Page_View ", "web", "s1"),
     ("e3", 2, t(1, 10), t(1, 10, 1), "purchase", "ios", None),
     ("e3", 2, t(1, 10), t(1, 10, 1), "purchase", "ios", None)],
    [("e2", 1, t(1, 9, 30), t(2, 8), "Page_View ", "web", "s1"),
     ("e4", None, t(2, 11), t(2, 11, 1), "page_view", None, None),
     ("e5", 1, t(2, 12), t(2, 12, 1), "login", "web", "s2")],
    [("e6", 3, t(1, 23), t(3, 9), "page_view", "android", "s3"),
     ("e7", 1, t(2, 12, 30), t(3, 9, 5), "page_view", "web", "s2"),
     ("e8", 1, t(1, 10), t(3, 9, 6), "search", "web", "s1")],
]


def _write(spark, feed_dir, i):
    path = os.path.join(feed_dir, f"part{i}")
    df = spark.createDataFrame([r + (None,) for r in FILES[i]], jobs.EVENT_SCHEMA)
    df.coalesce(1).write.parquet(path)
    stamp = time.time() - 1000 + i * 10
    for f in os.listdir(path):
        os.utime(os.path.join(path, f), (stamp, stamp))


def _run_in_two_parts(spark, tmp_path, start):
    feed, out, ckpt = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    glob = os.path.join(feed, "part*", "*.parquet")
    _write(spark, feed, 0)
    _write(spark, feed, 1)
    start(jobs.read_stream(spark, glob, jobs.EVENT_SCHEMA, 1), out, ckpt)
    _write(spark, feed, 2)
    start(jobs.read_stream(spark, glob, jobs.EVENT_SCHEMA, 1), out, ckpt)
    return out


@pytest.fixture()
def all_rows():
    return [r for f in FILES for r in f]


def test_ingest_keeps_first_delivery_once(spark, tmp_path, all_rows):
    out = _run_in_two_parts(spark, tmp_path, jobs.event_stream_ingest)
    got = {r.event_id: r.event_ingested_at for r in jobs.read_event_table(spark, out).collect()}
    want = {}
    for r in all_rows:
        want[r[0]] = min(want.get(r[0], r[3]), r[3])
    assert got == want


def test_dau_counts_late_events_exactly(spark, tmp_path, all_rows):
    out = _run_in_two_parts(spark, tmp_path, jobs.stream_dau)
    got = {r.event_date: r.dau for r in jobs.dau_table(spark, out).collect()}
    want = {}
    for r in all_rows:
        want.setdefault(r[2].date(), set())
        if r[1] is not None:
            want[r[2].date()].add(r[1])
    assert got == {d: len(u) for d, u in want.items()}


def test_daily_counts_count_each_event_once(spark, tmp_path):
    out = _run_in_two_parts(spark, tmp_path, jobs.stream_daily_counts)
    got = {(r.event_date.day, r.event_name): r.event_count for r in jobs.daily_counts(spark, out).collect()}
    assert got == {(1, "page_view"): 3, (1, "purchase"): 1, (1, "search"): 1, (2, "page_view"): 2, (2, "login"): 1}


def test_session_table_totals_page_views(spark, tmp_path):
    out = _run_in_two_parts(spark, tmp_path, jobs.stream_session_table)
    got = {(r.session_id, r.user_id): r.page_view_count for r in jobs.session_table(spark, out).collect()}
    assert got == {("s1", 1): 2, (None, None): 1, ("s3", 3): 1, ("s2", 1): 1}


def test_sessionize_recuts_with_late_events(spark, tmp_path):
    out = _run_in_two_parts(spark, tmp_path, jobs.stream_sessionize)
    got = sorted((r.user_id, r.session_start, r.session_end, r.event_count)
                 for r in jobs.gap_sessions_table(spark, out).collect())
    assert got == sorted([(1, t(1, 9), t(1, 10), 3), (1, t(2, 12), t(2, 12, 30), 2), (2, t(1, 10), t(1, 10), 1),
                          (3, t(1, 23), t(1, 23), 1)])


def test_current_mrr_keeps_newest_version(spark, tmp_path):
    # made-up subscription feed: the last file brings a late-loaded older version of s1
    files = [
        [("s1", 10, "p1", "Active", dt.date(2026, 1, 1), None, 50, t(1, 9), t(1, 10)),
         ("s2", 11, "p1", "trialing", dt.date(2026, 1, 1), None, 20, t(1, 9), t(1, 10))],
        [("s1", 10, "p2", "active", dt.date(2026, 1, 1), None, 90, t(3, 9), t(3, 10))],
        [("s1", 10, "p1", "canceled", dt.date(2026, 1, 1), "2026-01-02", 50, t(2, 9), t(4, 10)),
         ("s2", 11, "p1", None, dt.date(2026, 1, 1), None, 20, t(4, 9), t(4, 10))],
    ]
    feed, out, ckpt = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for i, rows in enumerate(files):
        path = os.path.join(feed, f"part{i}")
        (spark.createDataFrame(rows, jobs.FEED_SCHEMA.replace("decimal(18,2)", "int"))
         .withColumn("monthly_amount", F.col("monthly_amount").cast("decimal(18,2)")).coalesce(1).write.parquet(path))
        for f in os.listdir(path):
            os.utime(os.path.join(path, f), (time.time() - 1000 + i * 10,) * 2)
        jobs.current_mrr_refresh(jobs.read_stream(spark, os.path.join(feed, "part*", "*.parquet"),
                                                  jobs.FEED_SCHEMA, 1), out, ckpt)
    got = {r.subscription_id: (r.plan_id, r.subscription_status, r.is_active, r.is_committed)
           for r in jobs.current_mrr_table(spark, out).collect()}
    assert got == {"s1": ("p2", "active", True, True), "s2": ("p1", None, False, False)}


def test_sessions_are_emitted_when_they_close(spark, tmp_path):
    out = _run_in_two_parts(spark, tmp_path, jobs.stream_sessionize)
    emitted = sorted(((r.batch_id, r.user_id, r.session_start, r.event_count, r.dropped)
                      for r in spark.read.parquet(f"{out}/closed").collect()), key=str)
    # The late event e8 changes a session that was emitted before.
    assert emitted == [(0, 1, t(1, 9), 2, False), (1, 2, t(1, 10), 1, False), (2, 1, t(1, 9), 3, False),
                       (2, 1, t(2, 12), 2, False), (2, 3, t(1, 23), 1, False)]
    # Nothing new: the same rows again, in a file of their own.
    spark.createDataFrame([r + (None,) for r in FILES[2]], jobs.EVENT_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "feed" / "part9"))
    jobs.stream_sessionize(jobs.read_stream(spark, str(tmp_path / "feed" / "part*" / "*.parquet"), jobs.EVENT_SCHEMA), out, str(tmp_path / "ckpt"))
    assert spark.read.parquet(f"{out}/closed").count() == len(emitted)


def test_dedup_forgets_after_the_delay(spark, tmp_path):
    out = _run_in_two_parts(spark, tmp_path, lambda s, path, ckpt: jobs.stream_dedup_within(s, path, ckpt, days=3))
    assert sorted(r.event_id for r in jobs.read_event_table(spark, out).collect()) == [f"e{i}" for i in range(1, 9)]


def test_change_log_stays_small_and_replays_change_nothing(spark, tmp_path):
    log = ChangeLog(spark, str(tmp_path / "log"), lambda rows: rows.groupBy("k").agg(F.max("v").alias("v")), compact_every=3)
    for batch in range(14):
        rows = spark.createDataFrame([(batch % 2, batch), (9, 0)], "k int, v int")
        log.write(rows, batch)
        log.write(rows, batch)
    assert sorted(map(tuple, log.read().collect())) == [(0, 12), (1, 13), (9, 0)]
    assert len(os.listdir(tmp_path / "log" / "changes")) <= 12


def test_a_batch_writes_few_files_per_date(spark, tmp_path):
    # made-up events: 40 on each of 30 days, and 2,000 more on one of them
    rows = [(f"e{i}", i % 50, t(1 + i % 30 if i < 1200 else 9, 9), t(30, 10), "login", "web", None, None) for i in range(3200)]
    spark.createDataFrame(rows, jobs.EVENT_SCHEMA).write.parquet(str(tmp_path / "feed"))
    jobs.event_stream_ingest(jobs.read_stream(spark, str(tmp_path / "feed"), jobs.EVENT_SCHEMA), str(tmp_path / "out"), str(tmp_path / "ckpt"))
    files = list((tmp_path / "out").rglob("*.parquet"))
    assert len(files) <= 30 + int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert jobs.read_event_table(spark, str(tmp_path / "out")).count() == 3200
