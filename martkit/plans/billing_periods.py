"""Subscriptions charged by the day: billing periods per calendar month, plan and price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.functions import register_sql_functions
from martkit.operators.dedup import latest_per_key
from martkit.session import new_run_dir
from martkit.sinks import materialize_table
from martkit.sources.tables import read_raw

TERMS = ("account_id", "plan_id", "monthly_amount")


def billing_periods(feed: DataFrame, until: str) -> DataFrame:
    """Cut each subscription's active days up to ``until`` into periods of one month, account, plan and
    price, and charge each for its share of the month.

    Only the last version of a day is billed. Days with the same terms are joined before they are cut
    at month ends, so no row per day is built. Needs ``prorated_amount`` from
    ``register_sql_functions``."""
    last = latest_per_key(feed.select("subscription_id", F.to_date("updated_at").alias("day"), "updated_at", *TERMS,
                                      F.coalesce(F.lower("status") == "active", F.lit(False)).alias("billable")),
                          ["subscription_id", "day"], "updated_at").where(F.col("day") <= F.lit(until).cast("date"))
    days = Window.partitionBy("subscription_id").orderBy("day")
    terms = F.struct("billable", *TERMS)
    spells = (last.withColumn("changed", ~terms.eqNullSafe(F.lag(terms).over(days))).where("changed")
              .withColumn("next_day", F.lead("day").over(days)).where("billable")
              .withColumn("last_day", F.coalesce(F.date_sub("next_day", 1), F.lit(until).cast("date"))))
    months = F.explode(F.sequence(F.trunc("day", "month"), F.trunc("last_day", "month"), F.expr("INTERVAL 1 MONTH")))
    return (spells.withColumn("month", months)
            .withColumns({"period_start": F.greatest("day", "month"), "period_end": F.least("last_day", F.last_day("month"))})
            .withColumn("billable_days", F.date_diff("period_end", "period_start") + 1)
            .select("subscription_id", "account_id", "plan_id", "period_start", "period_end", "billable_days", "monthly_amount",
                    F.expr("prorated_amount(monthly_amount, billable_days, month)").alias("prorated_amount")))


def billing_periods_build(spark: SparkSession, data_dir: str, until: str = "2026-03-31") -> DataFrame:
    """Write the billing periods of all subscriptions."""
    register_sql_functions(spark)
    return materialize_table(billing_periods(read_raw(spark, data_dir, "subscription_feed"), until),
                             f"{new_run_dir(spark, 'billing_periods_build')}/billing_periods")


BILLING_PERIODS_SQL = """
with d as (select cast(day as date) as day, subscription_id, account_id, plan_id, monthly_amount, status
           from generate_series(timestamp '2024-01-01', timestamp '2026-03-31', interval 1 day) g(day)
           join subscription_feed on updated_at < day + interval 1 day
           qualify row_number() over (partition by day, subscription_id order by updated_at desc) = 1),
a as (select *, date_trunc('month', day) as month, day - cast(row_number() over (
        partition by subscription_id, account_id, plan_id, monthly_amount, date_trunc('month', day) order by day) as int) as run
      from d where lower(status) = 'active')
select subscription_id, account_id, plan_id, min(day) as period_start, max(day) as period_end, cast(count(*) as int) as billable_days,
       monthly_amount, cast(sign(monthly_amount) * ((cast(abs(monthly_amount) * 100 as bigint) * count(*) * 2 + day(last_day(month)))
                                                    // (2 * day(last_day(month)))) / 100.0 as decimal(18,2)) as prorated_amount
from a group by subscription_id, account_id, plan_id, monthly_amount, month, run
"""
