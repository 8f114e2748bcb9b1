"""Tables published for readers outside the team: the order fact with refunds, under its contract, and
the MRR tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions import MONEY, cents_to_currency
from martkit.operators.dedup import latest_per_key
from martkit.operators.quality import assert_contract, enforce_contract
from martkit.plans.billing import active_mrr, daily_mrr
from martkit.plans.retail import build_fct_orders
from martkit.session import new_run_dir
from martkit.sinks import materialize_table
from martkit.sources.tables import read_raw

ORDER_FACT_V2 = ("order_id bigint, customer_id bigint, order_date date, gross_revenue decimal(18,2), item_count bigint, "
                 "refund_amount decimal(18,2), net_revenue decimal(18,2)")


def with_refunds(order_fact: DataFrame, payments: DataFrame) -> DataFrame:
    """Add each order's refunds (its negative payments, as a positive amount) and the revenue left after
    them. Refunds are summed per order before the join, so neither side multiplies the other."""
    refunds = (payments.where("amount_cents < 0").groupBy("order_id")
               .agg(F.sum(-cents_to_currency("amount_cents")).cast(MONEY).alias("refund_amount")))
    refund = F.coalesce("refund_amount", F.lit(0)).cast(MONEY)
    return order_fact.join(refunds, "order_id", "left").select(
        *order_fact.columns, refund.alias("refund_amount"), (F.col("gross_revenue") - refund).cast(MONEY).alias("net_revenue"))


def publish(df: DataFrame, path: str, contract: str) -> DataFrame:
    """Write ``df`` as the next version of the table at ``path``. Column names, types and order must be
    those of the ``contract``, or nothing is written."""
    assert_contract(enforce_contract(df, contract))
    return materialize_table(df, path)


def fct_orders_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the second version of the order fact in a table of its own; readers of the first keep it."""
    fact = with_refunds(build_fct_orders(spark, data_dir), read_raw(spark, data_dir, "order_payments"))
    return publish(fact, f"{new_run_dir(spark, 'fct_orders_published')}/fct_orders_v2", ORDER_FACT_V2)


def current_mrr_table(feed: DataFrame, plans: DataFrame, refreshed_at: str) -> DataFrame:
    """The current state of every subscription with its active MRR and plan name."""
    current = latest_per_key(feed.select("account_id", "subscription_id", "plan_id", "status", "monthly_amount", "updated_at"),
                             "subscription_id", "updated_at")
    return current.join(plans.select("plan_id", "plan_name"), "plan_id", "left").select(
        "account_id", "subscription_id", active_mrr().cast(MONEY).alias("mrr"), F.lower("status").alias("status"),
        F.lower("plan_name").alias("plan_name"), F.to_date("updated_at").alias("effective_date"),
        F.lit(refreshed_at).cast("timestamp_ntz").alias("refreshed_at"))


def refresh_mrr(feed: DataFrame, plans: DataFrame, root: str, as_of: str, days: int, refreshed_at: str) -> tuple[DataFrame, DataFrame]:
    """Write the next versions of ``current_mrr`` and ``recent_mrr`` under ``root``. The recent table has a
    row per day and subscription for the ``days`` before ``as_of`` and that day itself."""
    start = dt.date.fromisoformat(as_of) - dt.timedelta(days=days)
    recent = daily_mrr(feed, start.isoformat(), as_of).select("metric_date", "account_id", "subscription_id",
                                                              F.col("mrr_amount").cast(MONEY).alias("mrr"))
    return (materialize_table(current_mrr_table(feed, plans, refreshed_at), f"{root}/current_mrr"),
            materialize_table(recent, f"{root}/recent_mrr"))


def published_mrr_refresh(spark: SparkSession, data_dir: str, as_of: str = "2026-03-31", days: int = 90) -> DataFrame:
    """Refresh both published MRR tables and return the current one."""
    now = dt.datetime.now(dt.UTC).replace(tzinfo=None).isoformat(sep=" ")
    feed, plans = read_raw(spark, data_dir, "subscription_feed"), read_raw(spark, data_dir, "billing_plans")
    return refresh_mrr(feed, plans, new_run_dir(spark, "published_mrr_refresh"), as_of, days, now)[0]


PUBLISHED_ORDER_FACT_SQL = """
with o as (select * from shop_orders qualify row_number() over (partition by order_id order by updated_at desc) = 1),
l as (select order_id, cast(sum(cast(quantity * unit_price as decimal(18,2))) as decimal(18,2)) as gross_revenue,
             cast(sum(quantity) as bigint) as item_count
      from (select distinct * from shop_order_lines) where product_id in (select product_id from shop_products) group by 1),
r as (select order_id, cast(-sum(amount_cents) / 100.0 as decimal(18,2)) as refund_amount from order_payments where amount_cents < 0 group by 1)
select order_id, customer_id, order_date, gross_revenue, item_count, coalesce(refund_amount, 0) as refund_amount,
       gross_revenue - coalesce(refund_amount, 0) as net_revenue
from o join l using (order_id) left join r using (order_id)
"""

CURRENT_MRR_SQL = """
select account_id, subscription_id, case when lower(status) = 'active' then coalesce(f.monthly_amount, 0) else 0 end as mrr,
       lower(status) as status, lower(plan_name) as plan_name, cast(updated_at as date) as effective_date
from (select * from subscription_feed qualify row_number() over (partition by subscription_id order by updated_at desc) = 1) f
left join billing_plans p using (plan_id)
"""

RECENT_MRR_SQL = """
select cast(metric_date as date) as metric_date, account_id, subscription_id,
       case when lower(status) = 'active' then coalesce(monthly_amount, 0) else 0 end as mrr
from generate_series(timestamp '2025-12-31', timestamp '2026-03-31', interval 1 day) d(metric_date)
join subscription_feed on updated_at < metric_date + interval 1 day
qualify row_number() over (partition by metric_date, subscription_id order by updated_at desc) = 1
"""
