"""Golden answers on tiny hand-written inputs: a four-order shop, a six-event app and a
three-subscription billing book over two days, plus three given/expect cases."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from martkit.operators.history import snapshot_check
from martkit.operators.quality import check_fanout
from martkit.plans import billing, events, maintenance, retail
from martkit.sources.tables import RAW_SCHEMAS

D = Decimal


def ts(day, h=0, m=0):
    return dt.datetime(2026, 4, day, h, m)


def shop(spark, day2=False):
    orders = [(5001, 101, dt.date(2026, 4, 1), "PLACED", None, ts(1, 9)),
              (5002, 102, dt.date(2026, 4, 1), "SHIPPED", None, ts(1, 9)),
              (5003, 103, dt.date(2026, 4, 2), "PLACED", None, ts(2, 9)),
              (5004, 101, dt.date(2026, 4, 3), "DELIVERED", None, ts(3, 9))]
    if day2:
        orders += [(5001, 101, dt.date(2026, 4, 1), "DELIVERED", None, ts(4, 9)),
                   (5003, 103, dt.date(2026, 4, 2), "SHIPPED", None, ts(4, 9))]
    lines = [(1, 5001, 1001, 1, D("18.00")), (2, 5001, 1003, 2, D("12.00")), (3, 5002, 1002, 3, D("5.00")),
             (4, 5003, 1001, 1, D("18.00")), (5, 5003, 1002, 2, D("5.50")), (6, 5004, 1003, 1, D("12.00"))]
    products = [(1001, "p1", "Books"), (1002, "p2", "Games"), (1003, "p3", "Toys")]
    return (spark.createDataFrame(orders, RAW_SCHEMAS["shop_orders"]),
            spark.createDataFrame(lines, RAW_SCHEMAS["shop_order_lines"]),
            spark.createDataFrame(products, RAW_SCHEMAS["shop_products"]))


def test_order_fact_goldens(spark):
    orders, lines, products = shop(spark, day2=True)
    fct = {r.order_id: (r.gross_revenue, r.item_count) for r in
           retail.fct_orders(retail.order_lines(lines, orders, products)).collect()}
    assert fct == {5001: (D("42.00"), 3), 5002: (D("15.00"), 3), 5003: (D("29.00"), 3), 5004: (D("12.00"), 1)}
    assert sum(v[0] for v in fct.values()) == D("98.00")


def test_join_ignoring_grain_inflates_revenue(spark):
    orders, lines, _ = shop(spark, day2=True)
    after = lines.join(orders.select("order_id"), "order_id")
    sides = {r.side: r.revenue_total for r in check_fanout(
        {"before": lines, "after": after}, "order_id", retail.line_amount()).collect()}
    assert sides == {"before": D("98.00"), "after": D("169.00")}


def test_unit_cases(spark):
    orders = spark.createDataFrame([(1, 1, dt.date(2026, 4, 1), "paid", None, ts(1))], RAW_SCHEMAS["shop_orders"])
    lines = spark.createDataFrame([(1, 1, 7, 1, D("100.00")), (2, 1, 7, 2, D("20.00"))], RAW_SCHEMAS["shop_order_lines"])
    products = spark.createDataFrame([(7, "p", "c")], RAW_SCHEMAS["shop_products"])
    row = retail.fct_orders(retail.order_lines(lines, orders, products)).first()
    assert (row.gross_revenue, row.item_count) == (D("140.00"), 3)

    cancelled = spark.createDataFrame([(2, 1, dt.date(2026, 4, 1), "cancelled", None, ts(1))], RAW_SCHEMAS["shop_orders"])
    one_line = spark.createDataFrame([(3, 2, 7, 1, D("16.00"))], RAW_SCHEMAS["shop_order_lines"])
    row = retail.fct_orders_cancel_aware(retail.order_lines(one_line, cancelled, products)).first()
    assert (row.is_cancelled, row.gross_revenue, row.item_count) == (True, D("0.00"), 0)

    feed = spark.createDataFrame([("s1", 1, "starter", "active", dt.date(2026, 4, 1), None, D("49.00"), ts(1), ts(1)),
                                  ("s2", 2, "starter", "cancelled", dt.date(2026, 4, 1), None, D("49.00"), ts(1), ts(1))],
                                 RAW_SCHEMAS["subscription_feed"])
    assert [tuple(r) for r in billing.fct_mrr(feed).collect()] == [("starter", 1, D("49.00"))]


def app_events(spark, day2):
    # (event, user, time, ingested); the late event e1010 belongs to 04-01 but arrives on 04-03
    rows = [("e1", 9001, ts(1, 9), ts(1, 9)), ("e2", 9001, ts(1, 9, 4), ts(1, 9, 4)),
            ("e3", 9002, ts(1, 10, 5), ts(1, 10, 5)), ("e4", 9003, ts(2, 11, 35), ts(2, 11, 35))]
    if day2:
        rows += [("e5", 9001, ts(3, 7, 10), ts(3, 7, 10)), ("e6", 9004, ts(3, 11, 20), ts(3, 11, 20)),
                 ("e1010", 9003, ts(1, 23, 50), ts(3, 9, 40))]
    full = [(e, u, t, i, "page_view", "web", "s", None) for e, u, t, i in rows]
    return spark.createDataFrame(full, RAW_SCHEMAS["app_events"])


def test_daily_active_users_with_late_event(spark, tmp_path):
    day1 = {r.event_date.day: r.dau for r in events.daily_active_users(app_events(spark, False)).collect()}
    assert day1 == {1: 2, 2: 1}
    path = str(tmp_path / "dau")
    maintenance.refresh_dau(spark, path, app_events(spark, False), lookback_days=2)
    out = maintenance.refresh_dau(spark, path, app_events(spark, True), lookback_days=2)
    assert {r.event_date.day: r.dau for r in out.collect()} == {1: 3, 2: 1, 3: 2}
    stale = str(tmp_path / "dau_no_lookback")
    maintenance.refresh_dau(spark, stale, app_events(spark, False), lookback_days=0)
    out = maintenance.refresh_dau(spark, stale, app_events(spark, True), lookback_days=0)
    assert {r.event_date.day: r.dau for r in out.collect()} == {1: 2, 2: 1, 3: 2}


def book(spark, day):
    day1 = [("sub_1", 7001, "starter", "active", D("49.00")), ("sub_2", 7002, "growth", "active", D("199.00")),
            ("sub_3", 7003, "enterprise", "trialing", D("799.00"))]
    day2 = [("sub_1", 7001, "growth", "active", D("199.00")), ("sub_2", 7002, "growth", "cancelled", D("199.00")),
            ("sub_3", 7003, "enterprise", "active", D("799.00"))]
    rows = [(s, a, p, st, dt.date(2026, 4, 1), None, amt, ts(1), ts(1)) for s, a, p, st, amt in day1]
    if day == 2:
        rows += [(s, a, p, st, dt.date(2026, 4, 1), None, amt, ts(5), ts(5)) for s, a, p, st, amt in day2]
    return spark.createDataFrame(rows, RAW_SCHEMAS["subscription_feed"])


def test_mrr_goldens_over_two_days(spark):
    day1 = {r.plan_id: (r.active_subscriptions, r.mrr) for r in billing.fct_mrr(book(spark, 1)).collect()}
    assert day1 == {"enterprise": (1, D("799.00")), "growth": (1, D("199.00")), "starter": (1, D("49.00"))}
    day2 = {r.plan_id: (r.active_subscriptions, r.mrr) for r in billing.fct_mrr(book(spark, 2)).collect()}
    assert day2 == {"enterprise": (1, D("799.00")), "growth": (1, D("199.00"))}

    cols = ["subscription_id", "plan_id", "status", "monthly_amount"]
    hist = None
    for day in (1, 2):
        cur = billing.current_subscriptions(book(spark, day)).select(*cols, "updated_at")
        hist = snapshot_check(hist, cur, "subscription_id", ["plan_id", "status", "monthly_amount"],
                              updated_at="updated_at").select(*cols, "valid_from", "valid_to")
        hist = spark.createDataFrame(hist.collect(), hist.schema)
    rows = hist.collect()
    assert len(rows) == 6 and sum(r.valid_to is None for r in rows) == 3


def test_committed_and_active_mrr_trace(spark):
    plans = spark.createDataFrame([("plan_basic", "Basic", "basic", "BASIC_01", "monthly", D("50.00"))],
                                  RAW_SCHEMAS["billing_plans"])
    day1 = [("sub_2001", "plan_basic", "active", D("50.00")), ("sub_2002", "plan_pro", "active", D("120.00")),
            ("sub_2003", "plan_basic", "trialing", D("50.00"))]
    day2 = [("sub_2001", "plan_basic", "canceled", D("50.00")), ("sub_2002", "plan_enterprise", "active", D("300.00")),
            ("sub_2003", "plan_basic", "active", D("50.00"))]

    def totals(rows, t):
        feed = spark.createDataFrame([(s, 1, p, st, dt.date(2026, 4, 1), None, a, t, t) for s, p, st, a in rows],
                                     RAW_SCHEMAS["subscription_feed"])
        v2 = billing.fct_mrr_v2(billing.mrr_basis(billing.current_subscriptions(feed), plans), "2026-04-08")
        return v2.agg(F.sum("committed_mrr"), F.sum("active_mrr")).first()

    assert tuple(totals(day1, ts(1))) == (D("220.00"), D("170.00"))
    assert tuple(totals(day2, ts(8))) == (D("350.00"), D("350.00"))
