"""How much of the MRR remains of accounts that began paying in the same month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.functions import MONEY
from martkit.operators.dedup import latest_per_key
from martkit.plans.billing import active_mrr
from martkit.sources.tables import read_raw


def account_mrr(feed: DataFrame, last_month: str) -> DataFrame:
    """Each account's active MRR at the end of every month up to ``last_month`` in which it has any."""
    until, month = F.lit(last_month).cast("date"), F.trunc("updated_at", "month")
    ends = latest_per_key(feed.select("subscription_id", month.alias("month"), "updated_at", "account_id", active_mrr().alias("mrr")),
                          ["subscription_id", "month"], "updated_at").where(F.col("month") <= until)
    following = F.lead("month").over(Window.partitionBy("subscription_id").orderBy("month"))
    return (ends.withColumn("last", F.coalesce(F.add_months(following, -1), until)).where("mrr != 0")
            .select("account_id", "mrr", F.explode(F.sequence("month", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
            .groupBy("account_id", "month").agg(F.sum("mrr").alias("mrr")))


def mrr_cohort_retention(feed: DataFrame, last_month: str) -> DataFrame:
    """One row per cohort and month since it began, up to ``last_month`` without gaps. Net retention
    counts what accounts pay; in gross retention each counts at most what it paid at first."""
    monthly = account_mrr(feed, last_month)
    first = (monthly.where("mrr > 0").groupBy("account_id").agg(F.min(F.struct("month", "mrr")).alias("first"))
             .select("account_id", F.col("first.month").alias("cohort_month"), F.col("first.mrr").alias("starting")))
    offset = F.months_between("month", "cohort_month").cast("int")
    later = (monthly.join(first, "account_id").where("month >= cohort_month").groupBy("cohort_month", offset.alias("month_offset"))
             .agg(F.count_if(F.col("mrr") > 0).alias("retained"), F.sum("mrr").alias("mrr"), F.sum(F.least("mrr", "starting")).alias("kept")))
    reach = F.months_between(F.lit(last_month).cast("date"), "cohort_month").cast("int")
    cohorts = (first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_accounts"), F.sum("starting").cast(MONEY).alias("starting_mrr"))
               .withColumn("month_offset", F.explode(F.sequence(F.lit(0), reach))))
    mrr, kept = (F.coalesce(c, F.lit(0)).cast(MONEY) for c in ("mrr", "kept"))
    share = F.col("starting_mrr").cast("double")
    return cohorts.join(later, ["cohort_month", "month_offset"], "left").select(
        "cohort_month", "month_offset", "cohort_accounts", F.coalesce("retained", F.lit(0)).cast("bigint").alias("retained_accounts"),
        "starting_mrr", mrr.alias("mrr"), (mrr.cast("double") / share).alias("net_retention"), (kept.cast("double") / share).alias("gross_retention"))


def build_mrr_cohort_retention(spark: SparkSession, data_dir: str, last_month: str = "2026-03-01") -> DataFrame:
    """MRR retention over the whole subscription feed."""
    return mrr_cohort_retention(read_raw(spark, data_dir, "subscription_feed"), last_month)


MRR_COHORT_RETENTION_SQL = """
with m as (select cast(month as date) as month from generate_series(timestamp '2023-01-01', timestamp '2026-03-01', interval 1 month) g(month)),
s as (select month, account_id, case when lower(status) = 'active' then coalesce(monthly_amount, 0) else 0 end as mrr
      from m join subscription_feed on updated_at < month + interval 1 month
      qualify row_number() over (partition by month, subscription_id order by updated_at desc) = 1),
a as (select account_id, month, sum(mrr) as mrr from s group by 1, 2),
f as (select account_id, min(month) as cohort_month, arg_min(mrr, month) as starting from a where mrr > 0 group by 1),
j as (select cohort_month, m.month, starting, coalesce(mrr, 0) as mrr from f join m on m.month >= cohort_month
      left join a on a.account_id = f.account_id and a.month = m.month)
select cohort_month, cast(date_diff('month', cohort_month, month) as int) as month_offset, count(*) as cohort_accounts,
       count(*) filter (mrr > 0) as retained_accounts, cast(sum(starting) as decimal(18,2)) as starting_mrr, cast(sum(mrr) as decimal(18,2)) as mrr,
       cast(sum(mrr) as double) / cast(sum(starting) as double) as net_retention,
       cast(sum(least(mrr, starting)) as double) / cast(sum(starting) as double) as gross_retention
from j group by cohort_month, month
"""
