"""Retail orders track: staging, the line and order facts, and the reports built on them.

Raw inputs are the order change feed (``shop_orders``, one row per order version), order lines,
products, customers and payments. Every model keeps a declared grain:

* ``current_orders``  - one row per order: its latest version
* ``order_lines``     - one row per order line that has both an order and a product
* ``fct_orders``      - one row per order with at least one line

Joins run on ``order_id``; the current-order aggregate and the line join share that key, so the
order fact reuses the join's partitioning instead of shuffling again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from martkit.functions import MONEY, cents_to_currency, clean_lower, clean_upper, month_start, normalize_status
from martkit.operators.dedup import latest_per_key, one_per_key
from martkit.sources.tables import read_raw

CANCELLED_STATUSES = ("cancelled", "canceled")


# ---------------------------------------------------------------------------------------------
# Staging
# ---------------------------------------------------------------------------------------------

def current_orders(orders: DataFrame) -> DataFrame:
    """One row per order_id: the version with the greatest ``updated_at``."""
    return latest_per_key(orders, "order_id", "updated_at")


def stg_orders(orders: DataFrame) -> DataFrame:
    """Typed order versions with ``order_status = lower(status)`` (untrimmed)."""
    return orders.select(
        F.col("order_id").cast("bigint"), F.col("customer_id").cast("bigint"),
        F.col("order_date").cast("date"), F.lower("status").alias("order_status"),
        F.col("total_amount").cast(MONEY), F.col("updated_at").cast("timestamp_ntz"))


def stg_order_items(lines: DataFrame) -> DataFrame:
    """One row per order_item_id (repeated loads are identical copies), typed.

    Deduplication is an aggregation on the line id, combined map-side, so even a line loaded a
    great many times is reduced on every task before the shuffle; the later join on
    ``order_id`` is an ordinary shuffle join that adaptive execution can split if one order is
    hot."""
    return one_per_key(lines.select(
        F.col("order_item_id").cast("bigint"), F.col("order_id").cast("bigint"),
        F.col("product_id").cast("bigint"), F.col("quantity").cast("int"),
        F.col("unit_price").cast(MONEY)), "order_item_id")


def stg_products(products: DataFrame) -> DataFrame:
    """Products with the category lower-cased."""
    return products.select("product_id", "product_name", F.lower("category_name").alias("category_name"))


def stg_customers(customers: DataFrame) -> DataFrame:
    """Customers with lower-case segment and upper-case country (surrounding spaces removed).
    ``dim_customers`` publishes the same six columns."""
    return customers.select(
        "customer_id", "first_name", "last_name",
        clean_lower("customer_segment").alias("customer_segment"),
        F.col("signup_date").cast("date"), clean_upper("country_code").alias("country_code"))


dim_customers = stg_customers


def line_amount(quantity: str = "quantity", unit_price: str = "unit_price") -> F.Column:
    """quantity * unit_price as money; NULL when either side is NULL."""
    return (F.col(quantity).cast("decimal(10,0)") * F.col(unit_price)).cast(MONEY)


# ---------------------------------------------------------------------------------------------
# Facts
# ---------------------------------------------------------------------------------------------

def order_lines(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Line-level fact: deduplicated lines inner-joined to products and to current orders.

    Lines whose order or product does not exist drop out; zero and negative quantities stay.
    The product catalogue is joined first (the optimizer broadcasts it while its measured size
    allows), so the order join comes last and the per-order aggregation downstream reuses its
    distribution by ``order_id``."""
    items = stg_order_items(lines)
    cur = current_orders(orders.select("order_id", "customer_id", "order_date", "status", "updated_at")).select(
        "order_id", "customer_id", "order_date", F.lower("status").alias("order_status"))
    prods = stg_products(products).select("product_id", "category_name")
    return (items.join(prods, "product_id").join(cur, "order_id")
            .select("order_item_id", "order_id", "customer_id", "order_date", "order_status",
                    "product_id", "category_name", "quantity", "unit_price",
                    line_amount().alias("line_amount")))


def fct_orders(lines_fact: DataFrame) -> DataFrame:
    """One row per order with lines: first order date, gross revenue and item count.

    Sums skip NULL terms and are NULL only when every term is NULL. Cancelled orders keep their
    revenue (see ``fct_orders_cancel_aware`` for the other rule)."""
    return (lines_fact.groupBy("order_id", "customer_id")
            .agg(F.min("order_date").alias("order_date"),
                 F.sum("line_amount").cast(MONEY).alias("gross_revenue"),
                 F.sum("quantity").cast("bigint").alias("item_count"))
            .select("order_id", "customer_id", "order_date", "gross_revenue", "item_count"))


def fct_orders_cancel_aware(lines_fact: DataFrame) -> DataFrame:
    """The order fact where a cancelled order keeps its row with zero revenue and zero items."""
    cancelled = F.col("order_status").isin(*CANCELLED_STATUSES)
    return (lines_fact.groupBy("order_id", "customer_id", "order_date")
            .agg(F.max(cancelled.cast("int")).cast("boolean").alias("is_cancelled"),
                 F.sum("line_amount").cast(MONEY).alias("_rev"),
                 F.sum("quantity").cast("bigint").alias("_qty"))
            .select("order_id", "customer_id", "order_date", F.coalesce("is_cancelled", F.lit(False)).alias("is_cancelled"),
                    F.when(F.col("is_cancelled"), F.lit(0).cast(MONEY)).otherwise(F.col("_rev")).alias("gross_revenue"),
                    F.when(F.col("is_cancelled"), F.lit(0).cast("bigint")).otherwise(F.col("_qty")).alias("item_count")))


def customer_revenue(orders_fact: DataFrame) -> DataFrame:
    """Gross revenue summed per customer."""
    return (orders_fact.groupBy("customer_id")
            .agg(F.sum("gross_revenue").cast(MONEY).alias("customer_revenue")))


def top_customers(orders_fact: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the highest revenue; ties by smaller customer_id, NULL revenue last.

    ``orderBy().limit()`` plans as a TakeOrderedAndProject: each task keeps its own top k and
    only k rows per task reach the final merge."""
    ranked = (customer_revenue(orders_fact)
              .orderBy(F.col("customer_revenue").desc_nulls_last(), F.col("customer_id").asc_nulls_last())
              .limit(k))
    w = F.row_number().over(Window.orderBy(F.col("customer_revenue").desc_nulls_last(),
                                           F.col("customer_id").asc_nulls_last()))
    return ranked.select(w.cast("int").alias("rank_no"), "customer_id", "customer_revenue")


def payment_pivot(payments: DataFrame, methods: list[str]) -> DataFrame:
    """One row per order: ``<method>_amount`` per listed method plus ``total_amount``.

    Methods match exactly. The total covers every payment whatever its method."""
    amount = cents_to_currency("amount_cents")
    aggs = [F.sum(F.when(F.col("payment_method") == F.lit(m), amount)).cast(MONEY).alias(f"{m}_amount")
            for m in methods]
    return payments.groupBy("order_id").agg(*aggs, F.sum(amount).cast(MONEY).alias("total_amount"))


def revenue_rollup(lines_fact: DataFrame) -> DataFrame:
    """Revenue and quantity by category, product and month, with product, category and grand
    subtotals. ``level`` counts the rolled-up columns, telling a real NULL from a subtotal."""
    return (lines_fact.withColumn("order_month", month_start("order_date"))
            .rollup("category_name", "product_id", "order_month")
            .agg(F.grouping_id().alias("_gid"),
                 F.sum("line_amount").cast(MONEY).alias("revenue"),
                 F.sum("quantity").cast("bigint").alias("quantity"))
            .select(F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1)
                    .when(F.col("_gid") == 3, 2).otherwise(3).cast("int").alias("level"),
                    "category_name", "product_id", "order_month", "revenue", "quantity"))


def order_status_mapping(orders: DataFrame) -> DataFrame:
    """Each raw status spelling with its canonical status and how many rows carry it."""
    return (orders.groupBy(F.col("status").alias("raw_status")).agg(F.count("*").alias("row_count"))
            .select("raw_status", normalize_status("raw_status").alias("canonical_status"), "row_count"))


def orders_current_state(orders: DataFrame) -> DataFrame:
    """One current row per order with normalized status and its number of distinct versions.

    The latest version and the version count come out of one aggregation."""
    packed = F.struct("updated_at", "customer_id", "order_date", "status", "total_amount")
    agg = (orders.groupBy("order_id")
           .agg(F.max(packed).alias("_cur"), F.count_distinct("updated_at").alias("version_count")))
    return agg.select("order_id", F.col("_cur.customer_id").alias("customer_id"),
                      F.col("_cur.order_date").alias("order_date"),
                      normalize_status(F.col("_cur.status")).alias("order_status"),
                      F.col("_cur.total_amount").alias("total_amount"),
                      F.col("_cur.updated_at").alias("updated_at"), "version_count")


def batch_window(df: DataFrame, date_col: str, from_date: str | None = None, to_date: str | None = None,
                 as_of: str | None = None) -> DataFrame:
    """Rows of a reload window, labelled with its bounds and load type.

    Both bounds given: ``RANGE_BATCH`` over the inclusive range; otherwise ``DAILY_BATCH`` for
    the single day ``as_of``."""
    if from_date is not None and to_date is not None:
        start, end, load_type = from_date, to_date, "RANGE_BATCH"
    elif as_of is not None:
        start, end, load_type = as_of, as_of, "DAILY_BATCH"
    else:
        raise ValueError("give both from_date and to_date, or as_of")
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    return (df.where(F.col(date_col).between(lo, hi))
            .withColumns({"range_start": lo, "range_end": hi, "load_type": F.lit(load_type)}))


# ---------------------------------------------------------------------------------------------
# Jobs over the raw tables of a data folder
# ---------------------------------------------------------------------------------------------

def _raw(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_raw(spark, data_dir, n) for n in names]


def build_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The line-level order fact."""
    lines, orders, products = _raw(spark, data_dir, "shop_order_lines", "shop_orders", "shop_products")
    return order_lines(lines, orders, products)


def build_fct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order fact from the raw tables (no write)."""
    return fct_orders(build_order_lines(spark, data_dir))


def build_fct_orders_cancel_aware(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order fact with cancelled orders at zero revenue and items."""
    return fct_orders_cancel_aware(build_order_lines(spark, data_dir))


def build_orders_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per order with normalized status and version count."""
    return orders_current_state(read_raw(spark, data_dir, "shop_orders"))


def build_order_status_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw order status spelling with its canonical status and row count."""
    return order_status_mapping(read_raw(spark, data_dir, "shop_orders"))


def build_payment_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card, bank transfer and gift card amounts and the total per order."""
    return payment_pivot(read_raw(spark, data_dir, "order_payments"), ["card", "bank_transfer", "gift_card"])


def build_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and quantity by category, product and month with subtotals."""
    return revenue_rollup(build_order_lines(spark, data_dir))


def build_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten customers with the highest revenue."""
    return top_customers(build_fct_orders(spark, data_dir), 10)


def build_range_batch_orders(spark: SparkSession, data_dir: str, from_date: str = "2026-01-01",
                             to_date: str = "2026-01-31") -> DataFrame:
    """Current orders of January 2026 labelled as a range reload."""
    cur = current_orders(read_raw(spark, data_dir, "shop_orders"))
    return batch_window(cur, "order_date", from_date, to_date).select(
        "order_id", "customer_id", "order_date", "status", "updated_at", "range_start", "range_end", "load_type")


ORDER_FACT_SQL = """
with cur as (
  select * from shop_orders
  qualify row_number() over (partition by order_id order by updated_at desc) = 1),
li as (select distinct * from shop_order_lines),
j as (
  select cur.order_id, cur.customer_id, cur.order_date, li.quantity,
         cast(li.quantity * li.unit_price as decimal(18,2)) as amt
  from li join cur on li.order_id = cur.order_id join shop_products p on li.product_id = p.product_id)
select order_id, customer_id, min(order_date) as order_date,
       cast(sum(amt) as decimal(18,2)) as gross_revenue, cast(sum(quantity) as bigint) as item_count
from j group by order_id, customer_id
"""

ORDER_LINES_SQL = """
with cur as (
  select * from shop_orders
  qualify row_number() over (partition by order_id order by updated_at desc) = 1),
li as (select distinct * from shop_order_lines)
select li.order_item_id, li.order_id, cur.customer_id, cur.order_date, lower(cur.status) as order_status,
       li.product_id, lower(p.category_name) as category_name, li.quantity, li.unit_price,
       cast(li.quantity * li.unit_price as decimal(18,2)) as line_amount
from li join cur on li.order_id = cur.order_id join shop_products p on li.product_id = p.product_id
"""

CANCEL_AWARE_ORDER_FACT_SQL = """
with lf as (""" + ORDER_LINES_SQL + """)
select order_id, customer_id, order_date,
       coalesce(bool_or(order_status in ('cancelled','canceled')), false) as is_cancelled,
       case when bool_or(order_status in ('cancelled','canceled')) then cast(0 as decimal(18,2))
            else cast(sum(line_amount) as decimal(18,2)) end as gross_revenue,
       case when bool_or(order_status in ('cancelled','canceled')) then cast(0 as bigint)
            else cast(sum(quantity) as bigint) end as item_count
from lf group by order_id, customer_id, order_date
"""

CURRENT_ORDER_STATE_SQL = """
with v as (select order_id, count(distinct updated_at) as version_count from shop_orders group by 1),
cur as (select * from shop_orders
        qualify row_number() over (partition by order_id order by updated_at desc) = 1)
select cur.order_id, customer_id, order_date,
  case when lower(status) in ('placed','created','new') then 'placed'
       when lower(status) in ('paid','captured') then 'paid'
       when lower(status) in ('cancelled','canceled') then 'cancelled'
       when lower(status) in ('shipped','in_transit') then 'shipped'
       when lower(status) in ('delivered','complete') then 'delivered'
       else 'unknown' end as order_status,
  total_amount, updated_at, v.version_count
from cur join v on cur.order_id = v.order_id
"""

STATUS_MAPPING_SQL = """
select status as raw_status,
  case when lower(status) in ('placed','created','new') then 'placed'
       when lower(status) in ('paid','captured') then 'paid'
       when lower(status) in ('cancelled','canceled') then 'cancelled'
       when lower(status) in ('shipped','in_transit') then 'shipped'
       when lower(status) in ('delivered','complete') then 'delivered'
       else 'unknown' end as canonical_status,
  count(*) as row_count
from shop_orders group by status
"""

PAYMENT_PIVOT_SQL = """
with p as (select order_id, payment_method,
                  cast(round(amount_cents / 100.0, 2) as decimal(18,2)) as amt from order_payments)
select order_id,
  cast(sum(amt) filter (where payment_method = 'card') as decimal(18,2)) as card_amount,
  cast(sum(amt) filter (where payment_method = 'bank_transfer') as decimal(18,2)) as bank_transfer_amount,
  cast(sum(amt) filter (where payment_method = 'gift_card') as decimal(18,2)) as gift_card_amount,
  cast(sum(amt) as decimal(18,2)) as total_amount
from p group by order_id
"""

REVENUE_ROLLUP_SQL = """
with lf as (""" + ORDER_LINES_SQL + """)
select cast(case grouping(category_name, product_id, order_month)
              when 0 then 0 when 1 then 1 when 3 then 2 else 3 end as int) as level,
       category_name, product_id, order_month,
       cast(sum(line_amount) as decimal(18,2)) as revenue, cast(sum(quantity) as bigint) as quantity
from (select *, cast(date_trunc('month', order_date) as date) as order_month from lf)
group by rollup (category_name, product_id, order_month)
"""

TOP_CUSTOMERS_SQL = """
with f as (""" + ORDER_FACT_SQL + """),
c as (select customer_id, cast(sum(gross_revenue) as decimal(18,2)) as customer_revenue from f group by 1)
select cast(row_number() over (order by customer_revenue desc nulls last, customer_id) as int) as rank_no,
       customer_id, customer_revenue
from c order by customer_revenue desc nulls last, customer_id limit 10
"""

RANGE_BATCH_ORDERS_SQL = """
select order_id, customer_id, order_date, status, updated_at,
       date '2026-01-01' as range_start, date '2026-01-31' as range_end, 'RANGE_BATCH' as load_type
from (select * from shop_orders
      qualify row_number() over (partition by order_id order by updated_at desc) = 1)
where order_date between date '2026-01-01' and date '2026-01-31'
"""


def build_stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order versions (one row per raw row)."""
    return stg_orders(read_raw(spark, data_dir, "shop_orders"))


def build_dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with cleaned segment and country."""
    return dim_customers(read_raw(spark, data_dir, "shop_customers"))


STG_ORDERS_SQL = """
select order_id, customer_id, order_date, lower(status) as order_status, total_amount, updated_at from shop_orders
"""

DIM_CUSTOMERS_SQL = """
select customer_id, first_name, last_name, lower(trim(customer_segment, ' ')) as customer_segment, signup_date,
       upper(trim(country_code, ' ')) as country_code
from shop_customers
"""
