"""Operators on small rows built here, checked against brute-force Python versions of the same
rule. The rows include the awkward cases: NULLs, ties, exact boundaries and repeated keys."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from martkit.operators.dedup import earliest_per_key, latest_per_key
from martkit.operators.incremental import (
    BatchRejected,
    additive_merge,
    delete_insert,
    evolve_schema,
    merge_upsert,
    replace_where,
    update_where,
)
from martkit.operators.quality import (
    Check,
    check_accepted_values,
    check_expression,
    check_fanout,
    check_not_null,
    check_relationships,
    check_unique,
    enforce_contract,
    join_fanout_profile,
    presence_gate,
    quality_report,
)
from martkit.operators.setops import table_diff, union_relations
from martkit.plans.maintenance import microbatch

T0 = dt.datetime(2026, 1, 1, 0, 0, 0)


def ts(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


# ---------------------------------------------------------------------------------------------
# Sessionization
# ---------------------------------------------------------------------------------------------

def brute_sessions(rows, gap_minutes=30):
    """Reference rule: per user, ordered by (time, id); a gap strictly above the limit starts a
    new session."""
    out = {}
    by_user = {}
    for eid, user, t in rows:
        if user is not None:
            by_user.setdefault(user, []).append((t, eid))
    for user, evs in by_user.items():
        evs.sort()
        n, prev = 0, None
        for t, eid in evs:
            start = prev is None or (t - prev) > dt.timedelta(minutes=gap_minutes)
            n += int(start)
            out[eid] = (user, n, start)
            prev = t
    return out


# ---------------------------------------------------------------------------------------------
# One row per key
# ---------------------------------------------------------------------------------------------

def test_latest_and_earliest_per_key(spark):
    df = spark.createDataFrame(
        [(1, ts(1), "a"), (1, ts(3), "b"), (1, ts(3), "b"), (2, ts(2), None), (2, ts(1), "x"), (3, None, "n")],
        "k int, t timestamp_ntz, v string")
    latest = {r.k: r.v for r in latest_per_key(df, "k", "t").collect()}
    earliest = {r.k: r.v for r in earliest_per_key(df, "k", "t").collect()}
    assert latest == {1: "b", 2: None, 3: "n"}
    assert earliest == {1: "a", 2: "x", 3: "n"}
    assert latest_per_key(df, "k", "t").columns == df.columns


# ---------------------------------------------------------------------------------------------
# Set operations
# ---------------------------------------------------------------------------------------------

def test_table_diff_counts_copies_and_nulls(spark):
    schema = "a int, b string"
    actual = spark.createDataFrame([(1, "x"), (1, "x"), (2, None), (3, "z")], schema)
    expected = spark.createDataFrame([(1, "x"), (2, None), (2, None), (4, "w")], schema)
    got = sorted(tuple(r) for r in table_diff(actual, expected).collect())
    assert got == sorted([("unexpected", 1, 1, "x"), ("missing", 1, 2, None), ("unexpected", 1, 3, "z"),
                          ("missing", 1, 4, "w")])


def test_union_relations_fills_missing_columns(spark):
    a = spark.createDataFrame([(1, "p")], "id int, s string")
    b = spark.createDataFrame([("q", 2.5)], "s string, amt double")
    rows = union_relations({"a": a, "b": b}).collect()
    assert [tuple(r) for r in rows] == [("a", 1, "p", None), ("b", None, "q", 2.5)]


# ---------------------------------------------------------------------------------------------
# Incremental strategies
# ---------------------------------------------------------------------------------------------

@pytest.fixture()
def target(spark):
    return spark.createDataFrame([(1, "a", 10), (2, "b", 20), (3, "c", 30)], "k int, v string, n int")


def test_merge_upsert_updates_inserts_and_is_idempotent(spark, target):
    batch = spark.createDataFrame([(2, "B", 21), (4, "d", 40)], "k int, v string, n int")
    once = merge_upsert(target, batch, "k")
    twice = merge_upsert(once, batch, "k")
    want = {(1, "a", 10), (2, "B", 21), (3, "c", 30), (4, "d", 40)}
    assert {tuple(r) for r in once.collect()} == want
    assert {tuple(r) for r in twice.collect()} == want


@pytest.mark.parametrize("rows", [[(None, "x", 1)], [(5, "x", 1), (5, "y", 2)]])
def test_merge_upsert_refuses_bad_keys(spark, target, rows):
    batch = spark.createDataFrame(rows, "k int, v string, n int")
    with pytest.raises(BatchRejected):
        merge_upsert(target, batch, "k")


def test_delete_insert_replaces_all_rows_of_a_key(spark):
    tgt = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "k int, v string")
    batch = spark.createDataFrame([(1, "z"), (1, "z")], "k int, v string")
    assert sorted(tuple(r) for r in delete_insert(tgt, batch, "k").collect()) == [(1, "z"), (1, "z"), (2, "c")]


def test_replace_where_clears_range_and_refuses_outside_rows(spark):
    tgt = spark.createDataFrame([(d, d * 10) for d in range(1, 8)], "d int, n int")
    empty = spark.createDataFrame([], "d int, n int")
    pred = F.col("d").between(3, 5)
    assert sorted(r.d for r in replace_where(tgt, empty, pred).collect()) == [1, 2, 6, 7]
    with pytest.raises(BatchRejected):
        replace_where(tgt, spark.createDataFrame([(9, 1)], "d int, n int"), pred)


def test_update_where_keeps_rows_where_predicate_is_null(spark):
    tgt = spark.createDataFrame([(1, "new"), (2, None), (3, "paid")], "k int, s string")
    out = update_where(tgt, F.col("s").isin("new"), {"s": F.lit("cancelled")})
    assert sorted(tuple(r) for r in out.collect()) == [(1, "cancelled"), (2, None), (3, "paid")]


def test_evolve_schema_adds_columns_and_refuses_type_change(spark, target):
    batch = spark.createDataFrame([(9, "z", 90, "new")], "k int, v string, n int, extra string")
    out = evolve_schema(target, batch)
    assert out.columns == ["k", "v", "n", "extra"]
    assert out.where("k = 1").first().extra is None
    with pytest.raises(BatchRejected):
        evolve_schema(target, spark.createDataFrame([(9, "z", "90")], "k int, v string, n string"))


def test_additive_merge_equals_one_aggregation(spark):
    totals = spark.createDataFrame([("a", 2), (None, 1)], "key string, n bigint")
    batch = spark.createDataFrame([("a", 3), ("b", 1), (None, 4)], "key string, n bigint")
    got = {r.key: r.n for r in additive_merge(totals, batch, ["key"], ["n"]).collect()}
    assert got == {"a": 5, "b": 1, None: 5}


# ---------------------------------------------------------------------------------------------
# Versioned data
# ---------------------------------------------------------------------------------------------


# ---------------------------------------------------------------------------------------------
# Data quality: planted faults must be caught
# ---------------------------------------------------------------------------------------------

def test_checks_catch_planted_faults(spark):
    df = spark.createDataFrame([(1, "web", 5), (1, "ios", -1), (None, "Web ", 2), (3, None, None)],
                               "id int, platform string, amount int")
    assert check_not_null(df, "id").count() == 1
    assert [tuple(r) for r in check_unique(df, "id").collect()] == [(1, 2)]
    assert [tuple(r) for r in check_accepted_values(df, "platform", ["web", "ios"]).collect()] == [("Web ", 1)]
    assert check_expression(df, F.col("amount") >= 0).count() == 1  # NULL passes
    parent = spark.createDataFrame([(1,)], "id int")
    assert check_relationships(df, "id", parent, "id").count() == 1
    report = {r.test_name: (r.failures, r.status) for r in quality_report([
        Check("unique_id", check_unique(df, "id")),
        Check("positive", check_expression(df, F.col("amount") >= 0), severity="warn"),
        Check("clean", df.where("false")),
    ]).collect()}
    assert report == {"unique_id": (1, "error"), "positive": (1, "warn"), "clean": (0, "pass")}


def test_contract_and_presence_gate(spark):
    df = spark.createDataFrame([(1, None)], "a bigint, b string")
    rules = {r.rule: r.violations for r in enforce_contract(df, "a bigint, b string", ["b"]).collect()}
    assert rules == {"columns": 0, "types": 0, "not_null_b": 1}
    rules = {r.rule: r.violations for r in enforce_contract(df, "b string, a int").collect()}
    assert rules == {"columns": 1, "types": 1}
    assert presence_gate(df, df.where("false")).count() == 0
    assert presence_gate(df, df).count() == 1


def test_join_fanout_profile_equals_the_materialised_join(spark):
    # made-up rows: key 1 repeats on both sides, key 2 only on the left, a NULL key and amount
    left = spark.createDataFrame([(1, 10), (1, 5), (2, 7), (None, 3), (3, None)], "k int, amt int")
    right = spark.createDataFrame([(1,), (1,), (1,), (3,), (None,)], "k int")
    joined = left.join(right, "k")
    want = check_fanout({"after": joined}, "k", F.col("amt")).first()
    got = join_fanout_profile(left, right, "k", F.col("amt")).first()
    assert tuple(got) == tuple(want) == ("after", 7, 2, 45)


def test_microbatch_resumes_backfills_and_clears_empty_slices(spark, tmp_path):
    def day_counts(df):
        return df.groupBy(F.to_date("event_at").alias("event_date")).agg(F.count("*").alias("n"))

    # made-up events over five days; day 3 later loses its rows to test clearing
    rows = [(f"e{d}{i}", dt.datetime(2026, 1, d, 12, i)) for d in range(1, 6) for i in range(d)]
    source = spark.createDataFrame(rows, "event_id string, event_at timestamp_ntz")
    target = str(tmp_path / "daily")

    def state():
        return {r.event_date.day: r.n for r in spark.read.parquet(target).collect()}

    first = microbatch(spark, target, source, day_counts, "event_at", "2026-01-01", end="2026-01-03",
                       slices_per_job=2)
    assert first == ["2026-01-01", "2026-01-02", "2026-01-03"]
    resumed = microbatch(spark, target, source, day_counts, "event_at", "2026-01-01", slices_per_job=2)
    assert resumed[0] == "2026-01-03" and resumed[-1] == "2026-01-05"
    assert state() == {1: 1, 2: 2, 3: 3, 4: 4, 5: 5}
    without_day3 = source.where(F.to_date("event_at") != F.lit(dt.date(2026, 1, 3)))
    microbatch(spark, target, without_day3, day_counts, "event_at", "2026-01-01", start="2026-01-02",
               end="2026-01-04")
    assert state() == {1: 1, 2: 2, 4: 4, 5: 5}
