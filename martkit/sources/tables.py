"""Declared schemas of the raw tables of the three tracks and a reader for them.

Raw tables land as parquet, one dataset per table, under a data folder. Reading with a declared
schema keeps types fixed (money is ``decimal(18,2)``, times are zone-less ``timestamp_ntz``) and
lets column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_SCHEMAS: dict[str, str] = {
    "shop_customers": "customer_id bigint, first_name string, last_name string, "
                      "customer_segment string, signup_date date, country_code string",
    "shop_products": "product_id bigint, product_name string, category_name string",
    "shop_orders": "order_id bigint, customer_id bigint, order_date date, status string, "
                   "total_amount decimal(18,2), updated_at timestamp_ntz",
    "shop_order_lines": "order_item_id bigint, order_id bigint, product_id bigint, quantity int, "
                        "unit_price decimal(18,2)",
    "order_payments": "payment_id bigint, order_id bigint, payment_method string, "
                      "amount_cents bigint, paid_at timestamp_ntz",
    "order_docs": "doc_id string, loaded_at timestamp_ntz, body string",
    "app_users": "user_id bigint, signup_at timestamp_ntz, country_code string",
    "app_events": "event_id string, user_id bigint, event_at timestamp_ntz, "
                  "event_ingested_at timestamp_ntz, event_name string, platform string, "
                  "session_id string, properties string",
    "billing_accounts": "account_id bigint, account_name string, signup_date date, segment string, "
                        "region string",
    "billing_plans": "plan_id string, plan_name string, plan_tier string, plan_code string, "
                     "billing_cadence string, monthly_amount decimal(18,2)",
    "subscription_feed": "subscription_id string, account_id bigint, plan_id string, status string, "
                         "started_at date, cancelled_at string, monthly_amount decimal(18,2), "
                         "updated_at timestamp_ntz, loaded_at timestamp_ntz",
    "billing_invoices": "invoice_id string, subscription_id string, invoice_date date, "
                        "amount decimal(18,2)",
}


def raw_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``data_dir`` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(raw_path(data_dir, name))
