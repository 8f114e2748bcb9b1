"""The calendar table that puts the three tracks side by side, one row per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.functions import MONEY
from martkit.operators.dedup import latest_per_key
from martkit.plans.billing import active_mrr
from martkit.plans.events import daily_active_users, unique_events
from martkit.plans.retail import current_orders, line_amount, stg_order_items
from martkit.session import new_run_dir
from martkit.sinks import materialize_table
from martkit.sources.tables import read_raw


def daily_orders(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Current orders and their gross revenue by order date. Lines without an existing product don't
    count, nor do lines with an unknown quantity or price."""
    current = current_orders(orders.select("order_id", "order_date", "updated_at")).select("order_id", "order_date")
    revenue = (stg_order_items(lines).join(products.select("product_id"), "product_id", "left_semi")
               .groupBy("order_id").agg(F.sum(line_amount()).alias("revenue")))
    return (current.join(revenue, "order_id", "left").groupBy(F.col("order_date").alias("calendar_date"))
            .agg(F.count("*").alias("order_count"), F.sum("revenue").alias("gross_revenue")))


def mrr_steps(feed: DataFrame) -> DataFrame:
    """By how much the active MRR of all subscriptions moves on each day with a change.

    A day's last version of a subscription adds its amount and takes back that of the version before
    it, so summing the steps up to a day gives that day's MRR without a row per subscription and day."""
    versions = latest_per_key(feed.select("subscription_id", F.to_date("updated_at").alias("calendar_date"), "updated_at",
                                          active_mrr().alias("mrr")), ["subscription_id", "calendar_date"], "updated_at")
    before = F.lag("mrr", 1, 0).over(Window.partitionBy("subscription_id").orderBy("calendar_date"))
    return (versions.select("calendar_date", (F.col("mrr") - before).alias("step"))
            .groupBy("calendar_date").agg(F.sum("step").alias("step")))


def business_summary(orders: DataFrame, lines: DataFrame, products: DataFrame, events: DataFrame, feed: DataFrame) -> DataFrame:
    """Orders, revenue, active users and active MRR of every calendar day, from the earliest to the
    latest date found in any track; days without data have zeros."""
    users = daily_active_users(unique_events(events, ["user_id", "event_at"])).withColumnRenamed("event_date", "calendar_date")
    # One row per day and track: from here on the work grows with the calendar, not with the data.
    found = (daily_orders(orders, lines, products).unionByName(users, allowMissingColumns=True)
             .unionByName(mrr_steps(feed), allowMissingColumns=True).groupBy("calendar_date")
             .agg(*[F.sum(c).alias(c) for c in ("order_count", "gross_revenue", "dau", "step")]))
    following = F.lead("calendar_date").over(Window.orderBy("calendar_date"))
    so_far = Window.orderBy("calendar_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = found.where("calendar_date is not null").withColumns({
        "mrr": F.sum("step").over(so_far), "until": F.date_sub(F.coalesce(following, F.date_add("calendar_date", 1)), 1)})
    return (days.select("*", F.posexplode(F.sequence("calendar_date", "until")).alias("later", "day"))
            .select(F.col("day").alias("calendar_date"),
                    *[F.when(F.col("later") == 0, F.coalesce(c, F.lit(0))).otherwise(0).cast(kind).alias(c)
                      for c, kind in (("order_count", "bigint"), ("gross_revenue", MONEY), ("dau", "bigint"))],
                    F.coalesce("mrr", F.lit(0)).cast(MONEY).alias("active_mrr")))


def daily_business_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the calendar table of the three tracks."""
    tables = (read_raw(spark, data_dir, t) for t in ("shop_orders", "shop_order_lines", "shop_products", "app_events", "subscription_feed"))
    return materialize_table(business_summary(*tables), f"{new_run_dir(spark, 'daily_business_summary')}/daily_business_summary")


DAILY_BUSINESS_SUMMARY_SQL = """
with o as (select * from shop_orders qualify row_number() over (partition by order_id order by updated_at desc) = 1),
e as (select * from app_events qualify row_number() over (partition by event_id order by event_ingested_at) = 1),
bounds as (select min(d) as a, max(d) as b from (select order_date as d from o union all select cast(event_at as date) from e
           union all select cast(updated_at as date) from subscription_feed)),
days as (select cast(unnest(generate_series(a, b, interval 1 day)) as date) as calendar_date from bounds),
r as (select order_date, sum(cast(quantity * unit_price as decimal(18,2))) as gross_revenue
      from (select distinct * from shop_order_lines) l join o using (order_id)
      where product_id in (select product_id from shop_products) group by 1),
c as (select order_date, count(*) as order_count from o group by 1),
u as (select cast(event_at as date) as event_date, count(distinct user_id) as dau from e group by 1),
m as (select calendar_date, sum(mrr) as active_mrr from (
        select calendar_date, case when lower(status) = 'active' then coalesce(monthly_amount, 0) else 0 end as mrr
        from days join subscription_feed on updated_at < calendar_date + interval 1 day
        qualify row_number() over (partition by calendar_date, subscription_id order by updated_at desc) = 1) group by 1)
select calendar_date, coalesce(order_count, 0) as order_count, cast(coalesce(gross_revenue, 0) as decimal(18,2)) as gross_revenue,
       coalesce(dau, 0) as dau, cast(coalesce(active_mrr, 0) as decimal(18,2)) as active_mrr
from days left join c on c.order_date = calendar_date left join r on r.order_date = calendar_date
left join u on u.event_date = calendar_date left join m using (calendar_date)
"""
