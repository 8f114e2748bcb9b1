"""Writers and ingests keep every row: backfills leave no gap, months keep their dates, and bad
documents reach the quarantine. All rows are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from martkit.plans.document_ingest import ingest_order_docs
from martkit.plans.maintenance import microbatch
from martkit.sinks import partitioned_write, read_table


def test_microbatch_fills_the_gap_before_a_later_backfill(spark, tmp_path):
    rows = [(d, dt.datetime(2026, 1, d, 12)) for d in range(1, 11)]
    source = spark.createDataFrame(rows, "n int, event_at timestamp_ntz")

    def model(df):
        return df.select(F.to_date("event_at").alias("event_date"), "n")

    target = str(tmp_path / "daily")
    microbatch(spark, target, source, model, "event_at", "2026-01-01", end="2026-01-03")
    microbatch(spark, target, source, model, "event_at", "2026-01-01", start="2026-01-08", end="2026-01-09")
    microbatch(spark, target, source, model, "event_at", "2026-01-01")
    assert sorted(r.n for r in spark.read.parquet(target).collect()) == list(range(1, 11))


def test_month_partitions_keep_each_date(spark, tmp_path):
    days = [(dt.date(2026, m, d),) for m in (1, 2) for d in (1, 15, 28)]
    partitioned_write(spark.createDataFrame(days, "day date"), str(tmp_path / "t"), "day", grain="month")
    assert sorted((r.day,) for r in spark.read.parquet(str(tmp_path / "t")).collect()) == days
    assert sum(name.startswith("day_month=") for name in os.listdir(tmp_path / "t")) == 2


def test_every_bad_document_is_quarantined(spark, tmp_path):
    folder = tmp_path / "export" / "loaded_at=2026-01-01 00%3A00%3A00"
    folder.mkdir(parents=True)
    (folder / "part.json").write_text('{"_id": "a", "sale_id": "1", "total_amount": "1e20"}\n{"sale_id": "2"}\n{"sale_id": "3"}\n{bad\n{worse\n')
    staged = ingest_order_docs(spark, str(tmp_path / "export"), str(tmp_path / "out"))
    assert [(r.raw_document_id, r.total_amount) for r in staged.collect()] == [("a", None)]
    reasons = sorted(r.reason for r in read_table(spark, str(tmp_path / "out" / "quarantine_order_docs")).collect())
    assert reasons == ["_id absent"] * 2 + ["unparsable document"] * 2
