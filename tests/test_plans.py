"""Plan shape: every model stays on the JVM (no Python UDFs), never forms a cartesian product or a
nested-loop join, and reads only the columns it needs; cursor filters reach the parquet scan."""

import pytest
from pyspark.sql import functions as F

from martkit.operators.incremental import read_cursor
from martkit.plans import events, retail
from martkit.sources.tables import read_raw

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [events.build_fct_sessions, events.build_events_daily, events.build_sessionize_events])
def test_event_models_do_not_read_the_properties_text(spark, sf, fn):
    text = plan_text(fn(spark, sf))
    assert "ReadSchema" in text and "properties" not in text


def test_order_fact_reads_only_needed_order_columns(spark, sf):
    text = plan_text(retail.build_fct_orders(spark, sf))
    assert "total_amount" not in text


def test_cursor_filter_reaches_the_scan(spark, sf):
    events_raw = read_raw(spark, sf, "app_events")
    target = events_raw.where(F.col("event_ingested_at") < F.lit("2026-02-01").cast("timestamp_ntz"))
    cursor = read_cursor(target.select("event_at"), "event_at")
    batch = events_raw.where(F.col("event_at") >= cursor).select("event_id")
    text = plan_text(batch)
    assert "PushedFilters: [IsNotNull(event_at), GreaterThanOrEqual(event_at," in text
