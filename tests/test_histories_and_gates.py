"""Snapshot runs, table tests and the repair of daily counts, on rows made up here."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows
from martkit.operators.gates import accepted, found_in, run_table_tests, stop_on_errors, unique
from martkit.operators.quality import ContractViolation
from martkit.plans import maintenance, summary
from martkit.sinks import overwrite_partitions
from martkit.sinks.history import FAR_END, read_history, run_snapshot


def at(day, hour=0):
    return dt.datetime(2026, 1, day, hour)


def test_snapshot_runs_leave_closed_versions_alone(spark, tmp_path):
    path = str(tmp_path / "history")

    def run(day, *rows):
        seen = spark.createDataFrame(rows, "id int, status string, updated_at timestamp_ntz")
        return run_snapshot(spark, path, seen, "id", dt.date(2026, 1, day), ["status"])

    def files():
        return {f: os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(f"{path}/changes") for f in names if f.endswith(".parquet")}

    assert run(1, (1, "placed", at(1)), (2, None, at(1))) == 2
    before = files()
    changed = [(1, "paid", at(2)), (2, None, at(2, 5))]  # a moved time alone is no new version
    assert run(2, *changed) == 1
    assert run(2, *changed) == 0
    assert before.items() <= files().items()
    end = dt.datetime.fromisoformat(FAR_END)
    rows = sorted((r.id, str(r.status), r.valid_from, r.valid_to) for r in read_history(spark, path, open_end=FAR_END).collect())
    assert rows == [(1, "paid", at(2), end), (1, "placed", at(1), at(2)), (2, "None", at(1), end)]
    assert {(r.id, r.valid_to) for r in read_history(spark, path, after=dt.date(2026, 1, 1)).collect()} == {(1, None), (2, None)}


def test_rows_are_narrowed_before_they_are_tested(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a", at(1)), (1, "A", at(9)), (2, "b", at(9)), (3, "x", at(9)), (3, "X", at(9)), (None, None, at(9)), (None, None, at(9))],
                                 "id int, kind string, day timestamp_ntz")
    parent = spark.createDataFrame([(1,), (3,), (None,)], "id int")
    report = run_table_tests(rows, [unique("once", "id"), accepted("kinds", "kind", ["a", "b"]), found_in("known", "id", parent, "id", "warn")],
                             str(tmp_path / "failures"), F.col("day") > F.lit("2026-01-05").cast("timestamp_ntz"))
    assert [tuple(r) for r in report.collect()] == [("once", 1, "error"), ("kinds", 1, "error"), ("known", 1, "warn")]
    assert spark.read.parquet(str(tmp_path / "failures")).count() == 3
    with pytest.raises(ContractViolation, match="kinds, once"):
        stop_on_errors(report)
    assert stop_on_errors(report.where("status != 'error'")).count() == 1


def test_only_drifted_days_are_rewritten(spark, tmp_path):
    events = spark.createDataFrame([(f"e{i}", i, at(1 + i % 3), at(1 + i % 3)) for i in range(9)],
                                   "event_id string, user_id int, event_at timestamp_ntz, event_ingested_at timestamp_ntz")
    path = str(tmp_path / "daily")
    overwrite_partitions(maintenance.events_daily_first_copies(events), path, ["event_date"])
    untouched = {d: os.path.getmtime(f"{path}/{d}") for d in os.listdir(path) if d.endswith(("01", "03"))}
    late = events.unionByName(spark.createDataFrame([("late", 99, at(2), at(8))], events.schema))
    assert [tuple(r) for r in maintenance.repair_daily_counts(spark, path, late).collect()] == [(dt.date(2026, 1, 2), 3, 4, 3, 4)]
    assert untouched == {d: os.path.getmtime(f"{path}/{d}") for d in untouched}
    assert maintenance.repair_daily_counts(spark, path, late).isEmpty()


def test_calendar_has_no_gaps(spark, odd):
    assert_same_rows(summary.daily_business_summary(spark, odd), odd, summary.DAILY_BUSINESS_SUMMARY_SQL)
