"""Watermark-based streaming forms on a small made-up feed: within their lateness bound they
equal the batch rule."""

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from martkit.streaming import jobs
from martkit.streaming.watermarked import (
    dedup_within_watermark,
    native_gap_sessions,
    windowed_daily_counts,
    write_stream,
)


def t(day, h, m=0):
    return dt.datetime(2026, 1, day, h, m)


# made-up feed: a redelivery within the bound, events exactly thirty minutes apart, and a last
# file far later that moves the watermark past every earlier session
FILES = [
    [("e1", 1, t(1, 9), t(1, 9, 1), "page_view"), ("e2", 1, t(1, 9, 30), t(1, 9, 31), "Page_View "),
     ("e3", 2, t(1, 10), t(1, 10, 1), "purchase")],
    [("e2", 1, t(1, 9, 30), t(1, 12), "Page_View "), ("e4", 1, t(1, 11), t(1, 12, 1), "login"),
     ("e5", None, t(1, 11), t(1, 12, 2), "page_view")],
    [("e9", 9, t(9, 9), t(9, 9), "login")],
]


def _feed(spark, root):
    for i, rows in enumerate(FILES):
        path = os.path.join(root, f"part{i}")
        spark.createDataFrame([r + ("web", "s", None) for r in rows], jobs.EVENT_SCHEMA).coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            os.utime(os.path.join(path, f), (time.time() - 1000 + i * 10,) * 2)
    return jobs.read_stream(spark, os.path.join(root, "part*", "*.parquet"), jobs.EVENT_SCHEMA, 1)


def test_dedup_within_watermark(spark, tmp_path):
    out = str(tmp_path / "out")
    write_stream(dedup_within_watermark(_feed(spark, str(tmp_path / "feed"))), out, str(tmp_path / "ck"))
    ids = sorted(r.event_id for r in spark.read.parquet(out).collect())
    assert ids == ["e1", "e2", "e3", "e4", "e5", "e9"]


def test_windowed_daily_counts_in_update_mode(spark, tmp_path):
    out = str(tmp_path / "out")
    write_stream(windowed_daily_counts(_feed(spark, str(tmp_path / "feed"))), out, str(tmp_path / "ck"), mode="update")
    latest = (spark.read.parquet(out).groupBy("event_date", "event_name")
              .agg(F.max_by("event_count", "batch_id").alias("event_count")))
    got = {(r.event_date.day, r.event_name): r.event_count for r in latest.collect()}
    assert got == {(1, "page_view"): 3, (1, "purchase"): 1, (1, "login"): 1, (9, "login"): 1}


def test_native_gap_sessions_close_after_watermark(spark, tmp_path):
    out = str(tmp_path / "out")
    write_stream(native_gap_sessions(_feed(spark, str(tmp_path / "feed"))), out, str(tmp_path / "ck"))
    got = sorted((r.user_id, r.session_start, r.session_end, r.event_count) for r in spark.read.parquet(out).collect())
    assert got == [(1, t(1, 9), t(1, 9, 30), 2), (1, t(1, 11), t(1, 11), 1), (2, t(1, 10), t(1, 10), 1)]
