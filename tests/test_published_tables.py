"""Published tables, document ingests, loads that are stopped, and statistics. Rows that aren't from
the test tables are made up here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows
from martkit.operators.quality import ContractViolation, check_freshness
from martkit.plans import maintenance, published
from martkit.plans.document_ingest import ingest_event_docs, ingest_order_docs, ingest_subscription_docs
from martkit.sinks import analyze_table, materialize_table, read_table
from martkit.sources.tables import read_raw


def test_order_fact_is_published_under_its_contract(spark, sf, tmp_path):
    assert_same_rows(published.fct_orders_published(spark, sf), sf, published.PUBLISHED_ORDER_FACT_SQL)
    with pytest.raises(ContractViolation):
        published.publish(spark.range(3), str(tmp_path / "t"), "order_id bigint")
    assert read_table(spark, str(tmp_path / "t")) is None


def test_a_second_refresh_changes_the_time_only(spark, odd, tmp_path):
    feed, plans = read_raw(spark, odd, "subscription_feed"), read_raw(spark, odd, "billing_plans")
    for refreshed in ("2026-04-01 06:00:00", "2026-04-01 07:00:00"):
        current, recent = published.refresh_mrr(feed, plans, str(tmp_path), "2026-03-31", 90, refreshed)
        assert {str(r[0]) for r in current.select("refreshed_at").distinct().collect()} == {refreshed}
        assert_same_rows(current.drop("refreshed_at"), odd, published.CURRENT_MRR_SQL)
        assert_same_rows(recent, odd, published.RECENT_MRR_SQL)


def test_valid_documents_are_staged_whatever_their_types(spark, tmp_path):
    folder = tmp_path / "export" / "loaded_at=2026-01-01 00%3A00%3A00"
    folder.mkdir(parents=True)
    (folder / "part.json").write_text('{"_id": 1, "sale_id": 2, "customer": "x", "lines": "n/a"}\n{"_id": null}\n[1]\n{"_id": "b"}\n')
    staged = ingest_order_docs(spark, str(tmp_path / "export"), str(tmp_path / "out")).collect()
    assert [(r.raw_document_id, r.sale_id, r.customer_id, r.line_count) for r in staged] == [("1", "2", None, 0)]
    bad = read_table(spark, str(tmp_path / "out" / "quarantine_order_docs"))
    assert sorted(r.reason for r in bad.collect()) == ["_id absent", "_id null", "sale_id absent"]


def test_event_and_subscription_documents(spark, tmp_path):
    (tmp_path / "events.json").write_text(
        '{"event_id": "e", "user_id": 7, "platform": "", "event_ts": "2026-01-01T00:00:00.000001", "ingest_ts": "2026-01-01T01:00:00"}\n{"user_id": 8}\n')
    row, = ingest_event_docs(spark, str(tmp_path / "events.json"), str(tmp_path / "e"), "2026-01-01 02:00:00").collect()
    assert tuple(row) == ("e", "7", None, None, "", None, dt.datetime(2026, 1, 1, 0, 0, 0, 1), dt.datetime(2026, 1, 1, 1))
    assert read_table(spark, str(tmp_path / "e" / "freshness")).first().status == "warn"
    assert read_table(spark, str(tmp_path / "e" / "quarantine_event_docs")).first().reason == "event_id absent"
    (tmp_path / "subs.json").write_text(
        '{"_id": "s", "subscription_id": "s", "account": {"account_id": 5}, "plan": {"plan_code": "p"}, "mrr": "9.5", "status": "Active"}\n'
        '{"_id": "s", "subscription_id": "s", "account_id": 5, "plan_code": "p", "mrr": 9.5, "status": "ACTIVE", "account": null}\n{"_id": "t"}\n')
    rows = ingest_subscription_docs(spark, str(tmp_path / "subs.json"), str(tmp_path / "s"), "2026-01-01 02:00:00")
    assert rows.count() == 2 and [(r.account_id, r.plan_code, r.status, float(r.mrr)) for r in rows.distinct().collect()] == [("5", "p", "active", 9.5)]


def test_a_stopped_append_load_goes_on(spark, tmp_path, monkeypatch):
    rows = spark.createDataFrame([(dt.date(2026, 1, d), d) for d in range(1, 8) for _ in range(2)], "day date, n int")
    written, write = [], maintenance.overwrite_partitions

    def stopping(df, *rest):
        write(df, *rest)
        written.append(sorted({r.n for r in df.collect()}))
        if len(written) == 2:
            raise RuntimeError("stopped")

    monkeypatch.setattr(maintenance, "overwrite_partitions", stopping)
    with pytest.raises(RuntimeError):
        maintenance.append_daily_batches(rows, str(tmp_path / "t"), "day", 3)
    maintenance.append_daily_batches(rows, str(tmp_path / "t"), "day", 3)
    assert written == [[1, 2, 3], [4, 5, 6], [4, 5, 6], [7]]
    assert sorted(r.n for r in spark.read.parquet(str(tmp_path / "t")).collect()) == sorted([*range(1, 8)] * 2)


def test_gained_columns_reach_the_event_fact(spark, odd, tmp_path):
    events = read_raw(spark, odd, "app_events")
    maintenance.load_events_by_cursor(spark, str(tmp_path / "t"), events.where("event_at < timestamp_ntz '2026-02-01'"))
    loaded = maintenance.load_events_by_cursor(spark, str(tmp_path / "t"), events.withColumn("region", F.lit("x")))
    assert {r[0] for r in loaded.select("region").distinct().collect()} == {None, "x"}


def test_a_stopped_roll_up_can_be_repeated(spark, odd, tmp_path, monkeypatch):
    detail, summary = str(tmp_path / "detail"), str(tmp_path / "summary")
    materialize_table(read_raw(spark, odd, "app_events"), detail)

    def stop_before_detail(df, path):
        if path == detail:
            raise RuntimeError("stopped")
        return materialize_table(df, path)

    monkeypatch.setattr(maintenance, "materialize_table", stop_before_detail)
    with pytest.raises(RuntimeError):
        maintenance.roll_up_expired(spark, detail, summary, "2026-04-01", 30)
    monkeypatch.undo()
    for _ in range(2):
        assert_same_rows(maintenance.roll_up_expired(spark, detail, summary, "2026-04-01", 30), odd, maintenance.RETENTION_ROLLUP_SQL)
    assert read_table(spark, detail).where("event_at < timestamp_ntz '2026-03-02'").isEmpty()


def test_freshness_is_exact_and_statistics_stay(spark, tmp_path):
    loads = spark.createDataFrame([(dt.datetime(2026, 1, 1, 0, 0, 0, 1),)], "t timestamp_ntz")
    states = [check_freshness({"s": (loads, "t")}, as_of, 60, 3600).first().status for as_of in ("2026-01-01 01:00:00.000001", "2026-01-01 01:00:00.000002")]
    assert states == ["warn", "error"]
    loads.write.parquet(str(tmp_path / "t"))
    name = analyze_table(spark, "loads", str(tmp_path / "t"))
    spark.conf.set("spark.sql.cbo.planStats.enabled", True)
    assert "rowCount=1" in spark.sql(f"explain cost select * from {name}").first()[0]
    spark.conf.unset("spark.sql.cbo.planStats.enabled")
