"""Billing periods, trials and attribution at their edges, on rows made up here."""

import datetime as dt
from decimal import Decimal

from martkit.functions import register_sql_functions
from martkit.plans.billing_periods import billing_periods
from martkit.plans.trials import trial_conversion

FEED = "subscription_id string, account_id bigint, plan_id string, status string, monthly_amount decimal(18,2), updated_at timestamp_ntz"


def at(month, day, hour=0):
    return dt.datetime(2026, month, day, hour)


def test_periods_end_with_the_month_or_the_price(spark):
    register_sql_functions(spark)
    price, more = Decimal("31.00"), Decimal("49.17")
    feed = spark.createDataFrame([
        ("s", 1, "p", "Active", price, at(1, 11)), ("s", 1, "p", "ACTIVE", price, at(1, 20)),  # nothing changed
        ("s", 1, "p", "active", more, at(2, 3, 9)), ("s", 1, "p", "paused", more, at(2, 3, 10)),  # replaced the same day
        ("s", 1, "p", "active", None, at(3, 31)), ("t", 2, "p", None, price, at(1, 1))], FEED)
    rows = sorted(tuple(r)[3:] for r in billing_periods(feed, "2026-03-31").collect())
    assert rows == [(dt.date(2026, 1, 11), dt.date(2026, 1, 31), 21, price, Decimal("21.00")),
                    (dt.date(2026, 2, 1), dt.date(2026, 2, 2), 2, price, Decimal("2.21")),
                    (dt.date(2026, 3, 31), dt.date(2026, 3, 31), 1, None, None)]
    assert spark.sql("select prorated_amount(49.17, 15, date '2026-04-01')").first()[0] == Decimal("24.59")


def test_a_trial_converts_once_and_only_later(spark):
    feed = spark.createDataFrame([("a", 1, "p", "active", None, at(1, 1)), ("a", 1, "p", "Trialing", None, at(1, 2)),
                                  ("a", 1, "q", "trialing", None, at(1, 3)), ("a", 1, "q", "ACTIVE", None, at(2, 2, 12)),
                                  ("b", 1, "p", "trialing", None, at(1, 9)), ("c", 1, "p", "active", None, at(1, 9))], FEED)
    assert [tuple(r) for r in trial_conversion(feed).collect()] == [(dt.date(2026, 1, 1), "p", 2, 1, 0.5, 31.5)]
