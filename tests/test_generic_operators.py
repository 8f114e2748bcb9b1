"""Generic document, lookup and cursor operators on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martkit.operators.documents import cast_by_role, explode_items, flatten_documents
from martkit.operators.incremental import incremental_by_cursor
from martkit.operators.quality import Check, quality_report
from martkit.operators.setops import distinct_keys, seed_lookup


def test_flatten_and_explode_documents(spark):
    # made-up documents: a nested object, a missing object and a number stored as text
    docs = spark.createDataFrame([("d1", '{"account": {"account_id": "A1"}, "mrr": "10.5", "items": [1, 2]}'),
                                  ("d2", '{"mrr": "n/a"}')], "doc_id string, body string")
    flat = flatten_documents(docs, "body", {"account_id": "account.account_id", "mrr": "mrr:decimal(18,2)"},
                             keep=["doc_id"])
    got = sorted((r.doc_id, r.account_id, None if r.mrr is None else float(r.mrr)) for r in flat.collect())
    assert got == [("d1", "A1", 10.5), ("d2", None, None)]
    arr = spark.createDataFrame([("p", [3, 4]), ("q", [])], "k string, xs array<int>")
    assert [tuple(r) for r in explode_items(arr, "xs", ["k"]).collect()] == [("p", 0, 3), ("p", 1, 4)]


def test_cast_by_role_is_strict_for_keys_only(spark):
    df = spark.createDataFrame([("1", "100.0", "ACTIVE", "2026-01-01T10:00:00")], "k string, m string, s string, t string")
    out = cast_by_role(df, {"k": ("key", "bigint"), "m": ("measure", "int"), "s": ("status", ""),
                            "t": ("time", "timestamp_ntz")}).first()
    assert (out.k, out.m, out.s, out.t) == (1, 100, "active", dt.datetime(2026, 1, 1, 10))
    bad = spark.createDataFrame([("x1",)], "k string")
    with pytest.raises(Exception):
        cast_by_role(bad, {"k": ("key", "bigint")}).collect()


def test_seed_lookup_and_distinct_keys(spark):
    df = spark.createDataFrame([("ViewItem",), ("search",), (None,)], "raw string")
    seed = spark.createDataFrame([("ViewItem", "view_item")], "raw_name string, canonical string")
    out = seed_lookup(df, seed, "raw", "raw_name", {"canonical": "name"}, {"name": F.lower("raw")})
    assert sorted(map(tuple, out.collect()), key=str) == sorted([("ViewItem", "view_item"), ("search", "search"),
                                                                 (None, None)], key=str)
    keys = distinct_keys(spark.createDataFrame([("a",), ("a",), (None,)], "k string"), "k", "2026-03-31")
    assert [tuple(r) for r in keys.collect()] == [("a", dt.date(2026, 3, 31))]


def test_incremental_by_cursor_reads_from_the_cursor(spark):
    def at(h):
        return dt.datetime(2026, 1, 1, h)

    target = spark.createDataFrame([(1, at(1)), (2, at(5))], "k int, t timestamp_ntz")
    source = spark.createDataFrame([(1, at(1)), (2, at(6)), (3, at(4)), (4, at(2))], "k int, t timestamp_ntz")
    out = incremental_by_cursor(target, source, "t", "k", "INTERVAL 1 HOURS")
    assert sorted(map(tuple, out.collect())) == [(1, at(1)), (2, at(6)), (3, at(4))]
    assert incremental_by_cursor(None, source, "t", "k").count() == 4


def test_check_where(spark):
    df = spark.createDataFrame([(dt.date(2026, 3, 1), True), (dt.date(2026, 3, 30), None)], "d date, is_current boolean")
    rep = quality_report([Check("only_recent", df, where=F.col("d") > F.lit("2026-03-15").cast("date"))]).first()
    assert (rep.failures, rep.status) == (1, "error")
