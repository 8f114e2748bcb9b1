"""Column functions and type-2 history: the single-pass replays must equal running the snapshot
one day at a time."""

import datetime as dt

from pyspark.sql import functions as F

from martkit.functions import (
    format_duration,
    is_positive_int,
    is_valid_plan_code,
    load_stamp,
    normalize_status,
    register_sql_functions,
    surrogate_key,
)
from martkit.operators.dedup import latest_per_key
from martkit.operators.history import replay_check_daily, replay_timestamp_daily, snapshot_check, snapshot_timestamp


def test_normalize_status_is_case_insensitive_and_untrimmed(spark):
    vals = ["PLACED", "new", "Captured", "canceled", "in_transit", "complete", " shipped", None, "refunded"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(normalize_status("s")).collect()]
    assert got == ["placed", "placed", "paid", "cancelled", "shipped", "delivered", "unknown", "unknown", "unknown"]


def test_surrogate_key_separates_null_empty_and_zero(spark):
    df = spark.createDataFrame([(None, "a"), ("", "a"), ("0", "a"), (None, "a"), ("a", None), ("a|", "")],
                               "x string, y string")
    keys = [r[0] for r in df.select(surrogate_key("x", "y")).collect()]
    assert keys[0] == keys[3]
    assert len({keys[0], keys[1], keys[2], keys[4], keys[5]}) == 5


def test_format_duration_allows_hours_over_a_day(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 1, 0, 0, 0), dt.datetime(2026, 1, 3, 1, 2, 3, 4567))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert df.select(format_duration("a", "b")).first()[0] == "49:02:03.004567"


def test_validators_callable_from_sql(spark):
    register_sql_functions(spark)
    rows = spark.sql("SELECT is_valid_plan_code('STD_01'), is_valid_plan_code('STD_01\\n'), "
                     "is_valid_plan_code('plus-m'), is_positive_int('0'), is_positive_int(''), "
                     "is_positive_int('12a')").first()
    assert tuple(rows) == (True, False, False, True, False, False)
    df = spark.createDataFrame([("AB_12",)], "c string")
    assert df.select(is_valid_plan_code("c"), is_positive_int(F.lit("7"))).first() == (True, True)


def test_load_stamp_is_wall_clock_in_zone(spark):
    df = load_stamp(spark.createDataFrame([(1,)], "a int"), "2026-04-01 00:00:00", "Asia/Seoul")
    assert df.first().last_updated == dt.datetime(2026, 4, 1, 9, 0, 0)


def _feed(spark):
    # made-up change feed: two orders over five days, with same-day changes, NULL statuses,
    # a repeated row and a day where only updated_at moves
    def day(d, h):
        return dt.datetime(2026, 1, d, h)

    rows = [(1, "placed", day(1, 9)), (1, "paid", day(1, 10)), (1, "paid", day(2, 9)), (1, None, day(3, 9)),
            (1, None, day(3, 9)), (1, "shipped", day(5, 8)), (2, None, day(2, 1)), (2, None, day(4, 1)),
            (2, "paid", day(4, 23))]
    return spark.createDataFrame(rows, "order_id int, order_status string, updated_at timestamp_ntz")


def test_check_snapshot_replay_equals_daily_runs(spark):
    feed = _feed(spark)
    hist = None
    for d in range(1, 6):
        end = dt.datetime(2026, 1, d + 1)
        seen = feed.where(F.col("updated_at") < F.lit(end))
        cur = latest_per_key(seen, "order_id", "updated_at")
        if cur.count() == 0:
            continue
        cols = ["order_id", "order_status", "valid_from", "valid_to"]
        hist = snapshot_check(hist, cur, "order_id", ["order_status"], updated_at="updated_at").select(*cols)
        hist = spark.createDataFrame(hist.collect(), hist.schema)
    replay = replay_check_daily(feed, "order_id", "updated_at", ["order_status"], ["order_status"])
    assert sorted(map(tuple, hist.collect()), key=str) == sorted(
        map(tuple, replay.select("order_id", "order_status", "valid_from", "valid_to").collect()), key=str)
    opened = {}
    for r in replay.collect():
        opened[r.order_id] = opened.get(r.order_id, 0) + (r.valid_to is None)
    assert opened == {1: 1, 2: 1}


def test_timestamp_snapshot_replay_equals_daily_runs(spark):
    # made-up subscription feed with a late-loaded older row and a same-value re-export
    rows = [("s1", "basic", dt.datetime(2026, 1, 1, 9), dt.datetime(2026, 1, 1, 10)),
            ("s1", "pro", dt.datetime(2026, 1, 3, 9), dt.datetime(2026, 1, 3, 10)),
            ("s1", "basic", dt.datetime(2026, 1, 2, 9), dt.datetime(2026, 1, 4, 10)),
            ("s1", "pro", dt.datetime(2026, 1, 4, 9), dt.datetime(2026, 1, 4, 11)),
            ("s2", "basic", dt.datetime(2026, 1, 2, 9), dt.datetime(2026, 1, 5, 10))]
    feed = spark.createDataFrame(rows, "sid string, plan string, updated_at timestamp_ntz, loaded_at timestamp_ntz")
    hist = None
    for d in range(1, 6):
        seen = feed.where(F.col("loaded_at") < F.lit(dt.datetime(2026, 1, d + 1)))
        cur = latest_per_key(seen.drop("loaded_at"), "sid", "updated_at")
        hist = snapshot_timestamp(hist, cur, "sid", "updated_at")
        cols = ["sid", "plan", "valid_from", "valid_to"]
        hist = spark.createDataFrame(hist.select(*cols).collect(), hist.select(*cols).schema)
    replay = replay_timestamp_daily(feed, "sid", "updated_at", "loaded_at", ["plan"])
    want = sorted(map(tuple, hist.collect()), key=str)
    assert want == sorted(map(tuple, replay.select("sid", "plan", "valid_from", "valid_to").collect()), key=str)
    assert len([r for r in want if r[0] == "s1"]) == 3  # the late older row is never recorded


def test_scale_conf_sizes_partitions_to_the_input():
    from martkit.session import scale_conf
    assert scale_conf(10 * 1024 ** 4)["spark.sql.shuffle.partitions"] == str(10 * 4096)
    assert scale_conf(100 * 1024 ** 4)["spark.sql.shuffle.partitions"] == str(100 * 4096)
    assert scale_conf(1)["spark.sql.shuffle.partitions"] == "8"
