"""Configured data tests of the three tracks, the quality gate, source freshness and the
pre-merge, fan-out and contract checks run around builds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions import MONEY, clean_lower
from martkit.operators.gates import RowTest, accepted, found_in, run_table_tests, stacked, stop_on_errors, unique
from martkit.operators.quality import (
    assert_contract,
    check_accepted_values,
    check_expression,
    check_fanout,
    check_freshness,
    check_merge_key,
    check_not_future,
    check_not_null,
    check_unique,
    enforce_contract,
    join_fanout_profile,
    presence_gate,
)
from martkit.operators.setops import table_diff
from martkit.plans.billing import current_subscriptions
from martkit.plans.events import daily_active_users, events_daily, stg_events
from martkit.plans.retail import build_fct_orders, current_orders, line_amount
from martkit.session import new_run_dir
from martkit.sinks import materialize_table
from martkit.sources.tables import read_raw

ACCEPTED_EVENT_NAMES = ("page_view", "add_to_cart", "checkout", "purchase", "signup")
ACCEPTED_PLATFORMS = ("web", "ios", "android")
ORDER_FACT_CONTRACT = "order_id bigint, customer_id bigint, order_date date, gross_revenue decimal(18,2), item_count bigint"


# ---------------------------------------------------------------------------------------------
# Event track
# ---------------------------------------------------------------------------------------------

def check_not_null_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw event rows lacking a user or a session (before any filling)."""
    ev = read_raw(spark, data_dir, "app_events")
    return check_not_null(ev, ["user_id", "session_id"]).select("event_id", "user_id", "session_id", "event_at")


def check_unique_event_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids on more than one raw row, with their counts."""
    return check_unique(read_raw(spark, data_dir, "app_events"), "event_id")


def check_accepted_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned platform values outside web, ios and android, with row counts."""
    ev = read_raw(spark, data_dir, "app_events")
    return check_accepted_values(ev, clean_lower("platform"), ACCEPTED_PLATFORMS)


def check_event_not_future(spark: SparkSession, data_dir: str, as_of: str = "2026-03-31 23:59:59") -> DataFrame:
    """Raw events stamped after the check time."""
    ev = read_raw(spark, data_dir, "app_events")
    return check_not_future(ev, "event_at", as_of).select("event_id", "user_id", "event_at", "event_ingested_at")


def quality_gate_run(spark: SparkSession, data_dir: str, stop: bool = False) -> DataFrame:
    """Run the event track's tests over staged events, store the failing rows and return one pass / warn
    / error row per test. With ``stop``, as a build calls it, a test in error then ends the run."""
    root, events = new_run_dir(spark, "quality_gate_run"), read_raw(spark, data_dir, "app_events")
    staged = run_table_tests(stg_events(events).select("event_id", "user_id", "event_name", "platform"), [
        RowTest("event_id_not_null", fails=F.col("event_id").isNull()),
        unique("event_id_unique", "event_id"),
        RowTest("user_id_not_null", fails=F.col("user_id").isNull()),
        accepted("event_name_accepted", "event_name", ACCEPTED_EVENT_NAMES),
        accepted("platform_accepted", "platform", ACCEPTED_PLATFORMS),
    ], f"{root}/failures/stg_events")
    daily = run_table_tests(daily_active_users(events), [RowTest("dau_nonnegative", fails=F.col("dau") < 0, severity="warn")],
                            f"{root}/failures/daily_active_users")
    report = materialize_table(stacked(spark, [staged, daily]), f"{root}/test_results")
    return stop_on_errors(report) if stop else report


def source_freshness_check(spark: SparkSession, data_dir: str, as_of: str = "2026-04-01 06:00:00",
                           warn_hours: int = 6, error_hours: int = 24) -> DataFrame:
    """Age of each raw source's newest load time against warn and error ages; the result is
    recorded for the run."""
    sources = {"app_events": (read_raw(spark, data_dir, "app_events"), "event_ingested_at"),
               "subscription_feed": (read_raw(spark, data_dir, "subscription_feed"), "loaded_at"),
               "order_docs": (read_raw(spark, data_dir, "order_docs"), "loaded_at")}
    result = check_freshness(sources, as_of, warn_hours * 3600, error_hours * 3600)
    return materialize_table(result, f"{new_run_dir(spark, 'source_freshness_check')}/sources")


def retail_billing_tests(spark: SparkSession, data_dir: str, root: str, as_of: str = "2026-03-31", days: int = 90) -> DataFrame:
    """Test the orders, invoices and subscriptions of the last ``days`` before ``as_of``; failing rows are
    stored under ``root``, one table per tested table."""
    orders, customers, invoices, feed, plans = (read_raw(spark, data_dir, t) for t in (
        "shop_orders", "shop_customers", "billing_invoices", "subscription_feed", "billing_plans"))

    def recent(column: Column) -> Column:
        return column >= F.date_sub(F.lit(as_of).cast("date"), days)

    return stacked(spark, [
        run_table_tests(current_orders(orders), [
            found_in("order_customer_exists", "customer_id", customers, "customer_id"),
            accepted("order_status_accepted", "status", ["placed", "shipped", "delivered"]),
        ], f"{root}/failures/orders", recent(F.col("order_date"))),
        run_table_tests(invoices, [
            unique("invoice_id_unique", "invoice_id"),
            found_in("invoice_subscription_exists", "subscription_id", feed, "subscription_id"),
        ], f"{root}/failures/invoices", recent(F.col("invoice_date"))),
        run_table_tests(current_subscriptions(feed), [
            found_in("subscription_plan_exists", "plan_id", plans, "plan_id"),
            accepted("subscription_status_accepted", "status", ["trialing", "active", "canceled", "past_due"]),
        ], f"{root}/failures/subscriptions", recent(F.to_date("updated_at"))),
    ])


def retail_billing_quality_gate(spark: SparkSession, data_dir: str, stop: bool = False) -> DataFrame:
    """Test recent retail and billing rows after a build. The report and all failing rows are stored;
    with ``stop``, as a build calls it, a test in error then ends the run."""
    root = new_run_dir(spark, "retail_billing_quality_gate")
    report = materialize_table(retail_billing_tests(spark, data_dir, root), f"{root}/test_results")
    return stop_on_errors(report) if stop else report


def presence_gated_daily(spark: SparkSession, data_dir: str, probe_date: str = "2026-03-31",
                         on_empty: str = "empty") -> DataFrame:
    """The daily events mart, published only when events ingested on ``probe_date`` arrived."""
    ev = read_raw(spark, data_dir, "app_events")
    probe = ev.where(F.to_date("event_ingested_at") == F.lit(probe_date).cast("date"))
    return presence_gate(events_daily(ev), probe, on_empty)


# ---------------------------------------------------------------------------------------------
# Retail track
# ---------------------------------------------------------------------------------------------

def check_line_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines (repeats included) whose order or product does not exist."""
    lines = read_raw(spark, data_dir, "shop_order_lines").select("order_item_id", "order_id", "product_id")
    orders = read_raw(spark, data_dir, "shop_orders").select(F.col("order_id").alias("_o")).distinct()
    products = read_raw(spark, data_dir, "shop_products").select(F.col("product_id").alias("_p")).distinct()
    j = (lines.join(orders, lines.order_id == orders._o, "left")
         .join(products, F.col("product_id") == F.col("_p"), "left"))
    no_o, no_p = F.col("_o").isNull(), F.col("_p").isNull()
    return (j.where(no_o | no_p)
            .select("order_item_id", "order_id", "product_id",
                    F.when(no_o & no_p, "both").when(no_o, "order").otherwise("product").alias("missing_parent")))


def check_revenue_nonnegative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with negative gross revenue; unknown (NULL) revenue passes."""
    fct = build_fct_orders(spark, data_dir)
    return check_expression(fct, F.col("gross_revenue") >= 0).select("order_id", "gross_revenue")


def enforce_orders_contract(spark: SparkSession, data_dir: str, stop: bool = False) -> DataFrame:
    """Check the order fact against its contract, one row per rule, and publish it only if it keeps them
    all. With ``stop``, as a build calls it, a broken rule also ends the run."""
    root = new_run_dir(spark, "enforce_orders_contract")
    candidate = materialize_table(build_fct_orders(spark, data_dir), f"{root}/candidate")
    report = materialize_table(enforce_contract(candidate, ORDER_FACT_CONTRACT, not_null=["order_id", "customer_id", "gross_revenue"]),
                               f"{root}/contract_report")
    if stop:
        assert_contract(report)
    if report.where(~F.col("passed")).isEmpty():
        materialize_table(candidate, f"{root}/fct_orders")
    return report


def check_orders_merge_key(spark: SparkSession, data_dir: str, cutoff: str = "2026-01-01 00:00:00") -> DataFrame:
    """Before merging recent order versions into current orders: counts and key health per side."""
    orders = read_raw(spark, data_dir, "shop_orders")
    t = F.lit(cutoff).cast("timestamp_ntz")
    source = orders.where(F.col("updated_at") >= t)
    target = current_orders(orders.where(F.col("updated_at") < t))
    return check_merge_key({"source": source, "target": target}, "order_id")


def check_orders_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines before and after a join to every order version, which ignores the order grain.
    The 'after' side is profiled from per-order counts, without materialising the pairs."""
    lines = read_raw(spark, data_dir, "shop_order_lines")
    orders = read_raw(spark, data_dir, "shop_orders").select("order_id")
    before = lines.join(orders.distinct(), "order_id", "left_semi")
    return check_fanout({"before": before}, "order_id", line_amount(), MONEY).unionByName(
        join_fanout_profile(lines, orders, "order_id", line_amount(), "after", MONEY))


def table_diff_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines as stored against their distinct rows, compared as multisets."""
    lines = read_raw(spark, data_dir, "shop_order_lines")
    return table_diff(lines, lines.distinct())


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) used by the tests
# ---------------------------------------------------------------------------------------------

NOT_NULL_EVENTS_SQL = """
select event_id, user_id, session_id, event_at from app_events where user_id is null or session_id is null
"""

UNIQUE_EVENT_ID_SQL = """
select event_id, count(*) as n_records from app_events where event_id is not null group by 1 having count(*) > 1
"""

ACCEPTED_PLATFORMS_SQL = """
select lower(trim(platform, ' ')) as value, count(*) as n_records from app_events
where lower(trim(platform, ' ')) not in ('web', 'ios', 'android') group by 1
"""

EVENT_NOT_FUTURE_SQL = """
select event_id, user_id, event_at, event_ingested_at from app_events where event_at > timestamp '2026-03-31 23:59:59'
"""

RETAIL_BILLING_GATE_SQL = """
with o as (select * from (select * from shop_orders qualify row_number() over (partition by order_id order by updated_at desc) = 1)
           where order_date >= date '2025-12-31'),
i as (select * from billing_invoices where invoice_date >= date '2025-12-31'),
s as (select * from (select * from subscription_feed qualify row_number() over (partition by subscription_id order by updated_at desc) = 1)
      where cast(updated_at as date) >= date '2025-12-31'),
r as (select 'order_customer_exists' as test_name, (select count(*) from o where customer_id not in (select customer_id from shop_customers)) as failures
  union all select 'order_status_accepted', (select count(distinct lower(status)) from o where lower(status) not in ('placed', 'shipped', 'delivered'))
  union all select 'invoice_id_unique', (select count(*) from (select invoice_id from i group by 1 having count(*) > 1))
  union all select 'invoice_subscription_exists', (select count(*) from i where subscription_id not in (select subscription_id from subscription_feed))
  union all select 'subscription_plan_exists', (select count(*) from s where plan_id not in (select plan_id from billing_plans))
  union all select 'subscription_status_accepted', (select count(distinct lower(status)) from s
                   where lower(status) not in ('trialing', 'active', 'canceled', 'past_due')))
select test_name, failures, case when failures > 0 then 'error' else 'pass' end as status from r
"""

QUALITY_GATE_SQL = """
with s as (select event_id, user_id, lower(trim(event_name, ' ')) as event_name, lower(trim(platform, ' ')) as platform
           from app_events),
r as (
  select 'event_id_not_null' as test_name, (select count(*) from s where event_id is null) as failures, 'error' as sev
  union all select 'event_id_unique', (select count(*) from (select event_id from s where event_id is not null
                                       group by 1 having count(*) > 1)), 'error'
  union all select 'user_id_not_null', (select count(*) from s where user_id is null), 'error'
  union all select 'event_name_accepted', (select count(distinct event_name) from s where event_name not in
                   ('page_view', 'add_to_cart', 'checkout', 'purchase', 'signup')), 'error'
  union all select 'platform_accepted', (select count(distinct platform) from s where platform not in
                   ('web', 'ios', 'android')), 'error'
  union all select 'dau_nonnegative', 0, 'warn')
select test_name, failures, case when failures > 0 and sev = 'error' then 'error' when failures > 0 then 'warn'
       else 'pass' end as status from r
"""

LINE_RELATIONSHIPS_SQL = """
select l.order_item_id, l.order_id, l.product_id,
  case when o.order_id is null and p.product_id is null then 'both' when o.order_id is null then 'order'
       else 'product' end as missing_parent
from shop_order_lines l
left join (select distinct order_id from shop_orders) o on l.order_id = o.order_id
left join shop_products p on l.product_id = p.product_id
where o.order_id is null or p.product_id is null
"""

MERGE_KEY_SQL = """
with s as (select * from shop_orders where updated_at >= timestamp '2026-01-01'),
t as (select * from shop_orders where updated_at < timestamp '2026-01-01'
      qualify row_number() over (partition by order_id order by updated_at desc) = 1)
select 'source' as side, count(*) as row_count, count(order_id) as non_null_keys,
       count(distinct order_id) as distinct_keys, true as has_key, count(distinct order_id) = count(*) as key_is_unique from s
union all
select 'target', count(*), count(order_id), count(distinct order_id), true, count(distinct order_id) = count(*) from t
"""

FANOUT_SQL = """
with b as (select * from shop_order_lines where order_id in (select order_id from shop_orders)),
a as (select l.* from shop_order_lines l join shop_orders o on l.order_id = o.order_id)
select 'before' as side, count(*) as row_count, count(distinct order_id) as distinct_orders,
       cast(sum(cast(quantity * unit_price as decimal(18,2))) as decimal(18,2)) as revenue_total from b
union all
select 'after', count(*), count(distinct order_id), cast(sum(cast(quantity * unit_price as decimal(18,2))) as decimal(18,2))
from a
"""

TABLE_DIFF_LINES_SQL = """
select 'unexpected' as side, count(*) - 1 as copies, order_item_id, order_id, product_id, quantity, unit_price
from shop_order_lines group by all having count(*) > 1
"""

PRESENCE_GATE_SQL = """
select cast(event_at as date) as event_date, count(distinct event_id) as event_count, count(distinct user_id) as dau
from app_events
where exists (select 1 from app_events where cast(event_ingested_at as date) = date '2026-03-31')
group by 1
"""

FRESHNESS_SQL = """
with m as (select 'app_events' as source_name, max(event_ingested_at) as max_loaded_at from app_events
           union all select 'subscription_feed', max(loaded_at) from subscription_feed
           union all select 'order_docs', max(loaded_at) from order_docs),
a as (select *, cast(trunc((epoch_us(timestamp '2026-04-01 06:00:00') - epoch_us(max_loaded_at)) / 1000000) as bigint)
        as age_seconds from m)
select source_name, max_loaded_at, age_seconds,
  case when max_loaded_at is null or max_loaded_at < timestamp '2026-04-01 06:00:00' - interval 24 hour then 'error'
       when max_loaded_at < timestamp '2026-04-01 06:00:00' - interval 6 hour then 'warn' else 'pass' end as status
from a
"""

REVENUE_NONNEGATIVE_SQL = """
with f as (
  select c.order_id, cast(sum(cast(li.quantity * li.unit_price as decimal(18,2))) as decimal(18,2)) as gross_revenue
  from (select distinct * from shop_order_lines) li
  join (select * from shop_orders qualify row_number() over (partition by order_id order by updated_at desc) = 1) c
    on li.order_id = c.order_id
  join shop_products p on li.product_id = p.product_id group by 1)
select * from f where gross_revenue < 0
"""
