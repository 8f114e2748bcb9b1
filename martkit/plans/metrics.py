"""Semantic layer: entities, dimensions and measures declared over marts, and metric queries
that assemble the join, filter and aggregation for them.

A ``SemanticModel`` names a DataFrame's grain (its primary entity), the entities it can reach
through foreign keys, its categorical and time dimensions and its measures. ``metric_query``
evaluates measures by dimensions at a day / week / month grain; ``metric_by_entity`` reaches a
dimension of another model through one many-to-one hop (a left join to that model's unique
key, so the fact's rows are never multiplied); ``ratio_metric`` divides two aggregates after
they are computed. Saved queries are named questions that can be exported as tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions import MONEY, clean_lower, clean_upper
from martkit.plans.events import dau_by_platform, fct_sessions, sessions_by_day_platform
from martkit.plans.retail import build_order_lines, fct_orders
from martkit.session import new_run_dir
from martkit.sinks import materialize_table
from martkit.sources.tables import read_raw


@dataclass
class Measure:
    name: str
    agg: str  # sum, count, count_distinct, min, max, avg
    expr: str | Column
    cast: str | None = None

    def column(self) -> Column:
        e = F.col(self.expr) if isinstance(self.expr, str) else self.expr
        out = {"sum": F.sum, "count": F.count, "count_distinct": F.count_distinct, "min": F.min,
               "max": F.max, "avg": F.avg}[self.agg](e)
        return (out.cast(self.cast) if self.cast else out).alias(self.name)


@dataclass
class SemanticModel:
    name: str
    frame: DataFrame
    primary_entity: str
    foreign_entities: dict[str, str] = field(default_factory=dict)  # entity name -> key column
    dimensions: dict[str, str | Column] = field(default_factory=dict)
    time_dimensions: dict[str, str] = field(default_factory=dict)
    measures: dict[str, Measure] = field(default_factory=dict)

    def dim(self, name: str) -> Column:
        d = self.dimensions[name]
        return (F.col(d) if isinstance(d, str) else d).alias(name)


GRAINS = {"day": None, "week": "week", "month": "month", "quarter": "quarter", "year": "year"}


def _time_bucket(col: str, grain: str) -> Column:
    c = F.col(col).cast("date")
    return c if grain == "day" else F.trunc(c, GRAINS[grain])


def metric_query(model: SemanticModel, metrics: Sequence[str], group_by: Sequence[str] = (),
                 time_dimension: str | None = None, grain: str = "day", where: Column | None = None,
                 time_alias: str | None = None) -> DataFrame:
    """Evaluate named measures by categorical dimensions and an optional time dimension at a
    grain. Filters apply before the aggregation, so they reach the scan."""
    df = model.frame if where is None else model.frame.where(where)
    keys = [model.dim(g) for g in group_by]
    if time_dimension is not None:
        keys.append(_time_bucket(model.time_dimensions[time_dimension], grain).alias(
            time_alias or f"{time_dimension}__{grain}"))
    return df.groupBy(*keys).agg(*[model.measures[m].column() for m in metrics])


def metric_by_entity(model: SemanticModel, other: SemanticModel, entity: str, dimension: str,
                     metrics: Sequence[str], group_by: Sequence[str] = (), time_dimension: str | None = None,
                     grain: str = "day", where: Column | None = None) -> DataFrame:
    """Slice a model's measures by a dimension of another model reached through ``entity``:
    a left join from the foreign key to the other model's primary key (one hop, many-to-one)."""
    fk = model.foreign_entities[entity]
    dim = other.frame.select(F.col(other.primary_entity).alias("_pk"), other.dim(dimension))
    joined = model.frame.join(dim, model.frame[fk] == F.col("_pk"), "left").drop("_pk")
    hop = SemanticModel(model.name, joined, model.primary_entity, model.foreign_entities,
                        {**model.dimensions, dimension: dimension}, model.time_dimensions, model.measures)
    return metric_query(hop, metrics, [dimension, *group_by], time_dimension, grain, where)


def ratio_metric(aggregated: DataFrame, numerator: str, denominator: str, name: str) -> DataFrame:
    """Divide two already aggregated measures (a ratio of totals, not a mean of ratios); NULL when
    the denominator is 0 or NULL."""
    return aggregated.withColumn(name, F.try_divide(F.col(numerator).cast("double"), F.col(denominator).cast("double")))


# ---------------------------------------------------------------------------------------------
# The models of the three tracks
# ---------------------------------------------------------------------------------------------

def order_lines_model(spark: SparkSession, data_dir: str) -> SemanticModel:
    """Semantic model over the line fact."""
    lines = build_order_lines(spark, data_dir)
    return SemanticModel(
        "order_lines", lines, "order_item_id", {"order": "order_id", "customer": "customer_id"},
        dimensions={"category_name": "category_name", "order_status": "order_status"},
        time_dimensions={"order_date": "order_date"},
        measures={"revenue": Measure("revenue", "sum", "line_amount", MONEY),
                  "order_count": Measure("order_count", "count_distinct", "order_id"),
                  "units": Measure("units", "sum", "quantity", "bigint")})


def orders_model(spark: SparkSession, data_dir: str) -> SemanticModel:
    """Semantic model over the order fact."""
    orders = fct_orders(build_order_lines(spark, data_dir))
    return SemanticModel(
        "orders", orders, "order_id", {"customer": "customer_id"},
        time_dimensions={"order_date": "order_date"},
        measures={"revenue": Measure("revenue", "sum", "gross_revenue", MONEY),
                  "orders": Measure("orders", "count", F.lit(1)),
                  "order_count": Measure("order_count", "count", F.lit(1))})


def customers_model(spark: SparkSession, data_dir: str) -> SemanticModel:
    """Semantic model over customers (country and segment dimensions)."""
    customers = read_raw(spark, data_dir, "shop_customers")
    return SemanticModel("customers", customers, "customer_id",
                         dimensions={"country_code": clean_upper("country_code"),
                                     "customer_segment": clean_lower("customer_segment")})


def sessions_model(spark: SparkSession, data_dir: str) -> SemanticModel:
    """Semantic model over client sessions."""
    sessions = fct_sessions(read_raw(spark, data_dir, "app_events"))
    return SemanticModel("sessions", sessions, "session_id", {"user": "user_id"},
                         dimensions={"platform": "platform"},
                         time_dimensions={"session_started_at": "session_started_at"},
                         measures={"sessions": Measure("sessions", "count", F.lit(1)),
                                   "users": Measure("users", "count_distinct", "user_id")})


def users_model(spark: SparkSession, data_dir: str) -> SemanticModel:
    """Semantic model over app users (country dimension)."""
    return SemanticModel("users", read_raw(spark, data_dir, "app_users"), "user_id",
                         dimensions={"country_code": clean_upper("country_code")})


# ---------------------------------------------------------------------------------------------
# Metric jobs
# ---------------------------------------------------------------------------------------------

def revenue_by_month_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, orders and units by category and order month."""
    return metric_query(order_lines_model(spark, data_dir), ["revenue", "order_count", "units"],
                        ["category_name"], "order_date", "month", time_alias="order_month")


def revenue_by_customer_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order revenue and count by the customer's country."""
    return metric_by_entity(orders_model(spark, data_dir), customers_model(spark, data_dir), "customer",
                            "country_code", ["revenue", "order_count"])


def average_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue, orders and their ratio."""
    agg = metric_query(orders_model(spark, data_dir), ["revenue", "orders"], [], "order_date", "month",
                       time_alias="order_month")
    return ratio_metric(agg, "revenue", "orders", "average_order_value")


def monthly_revenue_by_segment(orders: SemanticModel, customers: SemanticModel, as_of: str,
                               days: int = 90) -> DataFrame:
    """Monthly revenue by customer segment over the ``days`` before ``as_of``."""
    end = dt.date.fromisoformat(as_of)
    start = end - dt.timedelta(days=days)
    window = F.col("order_date").between(F.lit(start), F.lit(end))
    out = metric_by_entity(orders, customers, "customer", "customer_segment", ["revenue"],
                           time_dimension="order_date", grain="month", where=window)
    return out.select(F.col("order_date__month").alias("order_month"), "customer_segment", "revenue")


SavedQuery = Callable[[SparkSession, str, str], DataFrame]


def _saved_monthly_revenue_by_segment(spark, data_dir, as_of):
    return monthly_revenue_by_segment(orders_model(spark, data_dir), customers_model(spark, data_dir), as_of)


def _saved_sessions_by_day_platform(spark, data_dir, as_of):
    return sessions_by_day_platform(fct_sessions(read_raw(spark, data_dir, "app_events")))


def _saved_dau_28d_by_platform(spark, data_dir, as_of):
    return dau_by_platform(read_raw(spark, data_dir, "app_events"), as_of, 28)


def _saved_mrr_by_plan(spark, data_dir, as_of):
    from martkit.plans.billing import fct_mrr
    return fct_mrr(read_raw(spark, data_dir, "subscription_feed").where(
        F.col("updated_at") < F.date_add(F.lit(as_of).cast("date"), 1).cast("timestamp_ntz")))


SAVED_QUERIES: dict[str, SavedQuery] = {
    "monthly_revenue_by_segment": _saved_monthly_revenue_by_segment,
    "sessions_by_day_platform": _saved_sessions_by_day_platform,
    "dau_28d_by_platform": _saved_dau_28d_by_platform,
    "mrr_by_plan": _saved_mrr_by_plan,
}


def saved_query(spark: SparkSession, data_dir: str, name: str, as_of: str = "2026-03-31",
                export_to: str | None = None) -> DataFrame:
    """Evaluate a saved question; with ``export_to`` it is written there as a table and the
    exported table is returned."""
    df = SAVED_QUERIES[name](spark, data_dir, as_of)
    return materialize_table(df, export_to) if export_to else df


def export_saved_query(spark: SparkSession, data_dir: str, name: str, as_of: str = "2026-03-31") -> DataFrame:
    """Evaluate a saved query and export it as a table."""
    return saved_query(spark, data_dir, name, as_of, f"{new_run_dir(spark, 'exports')}/{name}")


def saved_monthly_revenue_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported saved question: monthly revenue by segment over 90 days."""
    return export_saved_query(spark, data_dir, "monthly_revenue_by_segment")


def saved_sessions_by_day_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported saved question: sessions per day and platform."""
    return export_saved_query(spark, data_dir, "sessions_by_day_platform")


def saved_dau_28d_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported saved question: daily active users per platform over 28 days."""
    return export_saved_query(spark, data_dir, "dau_28d_by_platform")


def semantic_exports_run(spark: SparkSession, data_dir: str, as_of: str = "2026-03-31") -> DataFrame:
    """Evaluate every saved query and export each as a table; returns one row per export with
    its row count and location."""
    root = new_run_dir(spark, "semantic_exports_run")
    rows = []
    for name in SAVED_QUERIES:
        path = f"{root}/{name}"
        exported = saved_query(spark, data_dir, name, as_of, path)
        rows.append(exported.agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("saved_query"), F.lit(as_of).cast("date").alias("as_of_date"), "row_count",
            F.lit(path).alias("export_path")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) used by the tests
# ---------------------------------------------------------------------------------------------

_LINES = """(select li.order_item_id, li.order_id, c.customer_id, c.order_date, lower(p.category_name) as category_name,
   li.quantity, cast(li.quantity * li.unit_price as decimal(18,2)) as line_amount
 from (select distinct * from shop_order_lines) li
 join (select * from shop_orders qualify row_number() over (partition by order_id order by updated_at desc) = 1) c
   on li.order_id = c.order_id
 join shop_products p on li.product_id = p.product_id)"""

_ORDERS = """(select order_id, customer_id, min(order_date) as order_date,
   cast(sum(line_amount) as decimal(18,2)) as gross_revenue from """ + _LINES + """ group by 1, 2)"""

REVENUE_BY_MONTH_CATEGORY_SQL = """
select category_name, cast(date_trunc('month', order_date) as date) as order_month,
       cast(sum(line_amount) as decimal(18,2)) as revenue, count(distinct order_id) as order_count,
       cast(sum(quantity) as bigint) as units
from """ + _LINES + """ group by 1, 2
"""

REVENUE_BY_COUNTRY_SQL = """
select upper(trim(c.country_code, ' ')) as country_code, cast(sum(o.gross_revenue) as decimal(18,2)) as revenue,
       count(*) as order_count
from """ + _ORDERS + """ o left join shop_customers c on o.customer_id = c.customer_id group by 1
"""

AVERAGE_ORDER_VALUE_SQL = """
select cast(date_trunc('month', order_date) as date) as order_month, cast(sum(gross_revenue) as decimal(18,2)) as revenue,
       count(*) as orders, cast(sum(gross_revenue) as double) / count(*) as average_order_value
from """ + _ORDERS + """ group by 1
"""

MONTHLY_REVENUE_BY_SEGMENT_SQL = """
select cast(date_trunc('month', o.order_date) as date) as order_month,
       lower(trim(c.customer_segment, ' ')) as customer_segment, cast(sum(o.gross_revenue) as decimal(18,2)) as revenue
from """ + _ORDERS + """ o left join shop_customers c on o.customer_id = c.customer_id
where o.order_date between date '2026-03-31' - interval 90 day and date '2026-03-31' group by 1, 2
"""

SESSIONS_BY_DAY_PLATFORM_SQL = """
with u as (select * from app_events qualify row_number() over (partition by event_id order by event_ingested_at) = 1),
s as (select coalesce(session_id, 'missing_session_' || cast(user_id as varchar)) as sid, min(event_at) as st,
             min(lower(trim(platform, ' '))) as platform from u
      where coalesce(session_id, 'missing_session_' || cast(user_id as varchar)) is not null group by 1)
select cast(st as date) as session_date, platform, count(*) as sessions from s group by 1, 2
"""

DAU_28D_BY_PLATFORM_SQL = """
select cast(event_at as date) as event_date, lower(trim(platform, ' ')) as platform, count(distinct user_id) as dau
from app_events where cast(event_at as date) between date '2026-03-31' - interval 27 day and date '2026-03-31'
group by 1, 2
"""
