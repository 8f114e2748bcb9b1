"""How many subscription trials become paying subscriptions, and how long that takes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions import epoch_micros, month_start
from martkit.sources.tables import read_raw

DAY = 86_400_000_000  # microseconds


def trial_conversion(feed: DataFrame) -> DataFrame:
    """Trials per month and plan in which they began, and those that converted.

    A trial begins at a subscription's first trialing version and converts at its first active one
    after that. Both are minima, combined before each shuffle, so a subscription with very many
    versions is no burden."""
    status = F.lower("status")
    begun = (feed.where(status == "trialing").groupBy("subscription_id")
             .agg(F.min(F.struct("updated_at", "plan_id")).alias("first"))
             .select("subscription_id", F.col("first.updated_at").alias("began_at"), "first.plan_id"))
    paying = (feed.where(status == "active").select("subscription_id", "updated_at").join(begun, "subscription_id")
              .where("updated_at > began_at").groupBy("subscription_id").agg(F.min("updated_at").alias("converted_at")))
    took = (epoch_micros("converted_at") - epoch_micros("began_at")) / F.lit(DAY)
    return (begun.join(paying, "subscription_id", "left")
            .groupBy(month_start(F.to_date("began_at")).alias("month_start"), "plan_id")
            .agg(F.count(F.lit(1)).alias("trials"), F.count("converted_at").alias("converted"), F.avg(took).alias("avg_days_to_convert"))
            .select("month_start", "plan_id", "trials", "converted", (F.col("converted") / F.col("trials")).alias("conversion_rate"),
                    "avg_days_to_convert"))


def build_trial_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trial conversion over the whole subscription feed."""
    return trial_conversion(read_raw(spark, data_dir, "subscription_feed"))


TRIAL_CONVERSION_SQL = """
with t as (select subscription_id, min(updated_at) as began_at, arg_min(plan_id, updated_at) as plan_id
           from subscription_feed where lower(status) = 'trialing' group by 1),
c as (select subscription_id, began_at, plan_id, (select min(updated_at) from subscription_feed f
             where f.subscription_id = t.subscription_id and lower(status) = 'active' and updated_at > began_at) as converted_at from t)
select cast(date_trunc('month', began_at) as date) as month_start, plan_id, count(*) as trials, count(converted_at) as converted,
       count(converted_at) / count(*) as conversion_rate, avg((epoch_us(converted_at) - epoch_us(began_at)) / 86400000000) as avg_days_to_convert
from c group by 1, 2
"""
