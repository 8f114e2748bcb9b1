"""Orders whose recorded amount, lines and payments don't agree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions import MONEY, cents_to_currency
from martkit.plans.retail import current_orders, line_amount, stg_order_items
from martkit.session import new_run_dir
from martkit.sinks import materialize_table
from martkit.sources.tables import read_raw


def reconcile_orders(orders: DataFrame, lines: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per order found in any of the three tables, with the amount that each gives and the
    differences from the recorded one. Each table is summed per order before the joins."""
    recorded = current_orders(orders.select("order_id", "total_amount", "updated_at")).select(
        "order_id", F.lit(True).alias("known"), F.col("total_amount").cast(MONEY).alias("recorded_amount"))
    by_line = stg_order_items(lines).groupBy("order_id").agg(F.sum(line_amount()).cast(MONEY).alias("line_amount"))
    paid = payments.groupBy("order_id").agg(F.sum(cents_to_currency("amount_cents")).cast(MONEY).alias("paid_amount"))
    return recorded.join(by_line, "order_id", "full").join(paid, "order_id", "full").select(
        "order_id", F.coalesce("known", F.lit(False)).alias("in_orders"), "recorded_amount", "line_amount", "paid_amount",
        *[(F.col(f"{side}_amount") - F.col("recorded_amount")).cast(MONEY).alias(name)
          for side, name in (("line", "line_difference"), ("paid", "payment_difference"))])


def order_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all orders; those that don't agree are written to ``disputed_orders``, orders that exist
    only as lines or payments among them."""
    root = new_run_dir(spark, "order_payment_reconciliation")
    compared = materialize_table(reconcile_orders(*(read_raw(spark, data_dir, t) for t in ("shop_orders", "shop_order_lines", "order_payments"))),
                                 f"{root}/compared_orders")
    materialize_table(compared.where("not in_orders or line_difference != 0 or payment_difference != 0"), f"{root}/disputed_orders")
    return compared


ORDER_PAYMENT_RECONCILIATION_SQL = """
with o as (select order_id, true as known, total_amount as recorded_amount from shop_orders
           qualify row_number() over (partition by order_id order by updated_at desc) = 1),
l as (select order_id, cast(sum(cast(quantity * unit_price as decimal(18,2))) as decimal(18,2)) as line_amount
      from (select distinct * from shop_order_lines) group by 1),
p as (select order_id, cast(sum(amount_cents) / 100.0 as decimal(18,2)) as paid_amount from order_payments group by 1)
select order_id, coalesce(known, false) as in_orders, recorded_amount, line_amount, paid_amount,
       line_amount - recorded_amount as line_difference, paid_amount - recorded_amount as payment_difference
from o full join l using (order_id) full join p using (order_id)
"""
