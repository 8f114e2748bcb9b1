"""Subscription billing track: staging, MRR marts, MRR history and billing reconciliation.

``subscription_feed`` is a change feed: one row per subscription version (distinct
``subscription_id, updated_at``; rows sharing both are copies), loaded in ``loaded_at`` order.
Statuses come in mixed case, so every rule compares ``lower(status)``:

* committed - active or trialing
* active    - active only
* NULL or any other status counts for neither

A version's *active MRR* is its ``monthly_amount`` when active and not NULL, else 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from martkit.functions import MONEY, clean_lower, is_positive_int, is_valid_plan_code, month_start, register_sql_functions
from martkit.operators.dedup import latest_per_key, one_per_key
from martkit.operators.ordered import neighbour_values
from martkit.operators.temporal import asof_join, daily_state, state_as_of, version_intervals
from martkit.sources.tables import read_raw

def _zero() -> F.Column:
    return F.lit(0).cast(MONEY)


def status_flags(status_col: str = "status") -> dict[str, F.Column]:
    """``is_active`` and ``is_committed`` from a raw status (NULL counts for neither)."""
    s = F.lower(F.col(status_col))
    return {"is_active": F.coalesce(s == F.lit("active"), F.lit(False)),
            "is_committed": F.coalesce(s.isin("active", "trialing"), F.lit(False))}


def active_mrr(status_col: str = "status", amount_col: str = "monthly_amount") -> F.Column:
    """Monthly amount when the status is active (NULL amount as 0), else 0."""
    return F.when(F.lower(F.col(status_col)) == F.lit("active"), F.coalesce(F.col(amount_col), _zero())).otherwise(_zero())


# ---------------------------------------------------------------------------------------------
# Staging
# ---------------------------------------------------------------------------------------------

def stg_subscriptions(feed: DataFrame) -> DataFrame:
    """Typed subscription versions: ``subscription_status = lower(status)``; a blank or space-only
    ``cancelled_at`` becomes NULL before it is typed as a date."""
    cancelled = F.nullif(F.trim(F.col("cancelled_at").cast("string")), F.lit(""))
    return feed.select(
        "subscription_id", "account_id", "plan_id", F.lower("status").alias("subscription_status"),
        F.col("started_at").cast("date"), F.try_to_date(cancelled).alias("cancelled_at"),
        F.col("monthly_amount").cast(MONEY), F.col("updated_at").cast("timestamp_ntz"),
        F.col("loaded_at").cast("timestamp_ntz"))


def stg_accounts(accounts: DataFrame) -> DataFrame:
    """Accounts with typed signup date and lower-case segment."""
    return accounts.select("account_id", "account_name", F.col("signup_date").cast("date"),
                           F.lower("segment").alias("segment"), "region")


def stg_plans(plans: DataFrame) -> DataFrame:
    """Plans with lower-case name and tier; ``dim_plans`` publishes the same columns."""
    return plans.select("plan_id", F.lower("plan_name").alias("plan_name"), F.lower("plan_tier").alias("plan_tier"),
                        "plan_code", "billing_cadence", F.col("monthly_amount").cast(MONEY))


def subscription_versions(feed: DataFrame) -> DataFrame:
    """One row per distinct (subscription_id, updated_at)."""
    return one_per_key(feed, ["subscription_id", "updated_at"])


def current_subscriptions(feed: DataFrame) -> DataFrame:
    """One row per subscription: its version with the greatest ``updated_at``."""
    return latest_per_key(feed, "subscription_id", "updated_at")


def subscriptions_as_of(feed: DataFrame, as_of: str) -> DataFrame:
    """Each subscription's state at ``as_of``: its latest version updated at or before it."""
    return current_subscriptions(feed.where(F.col("updated_at") <= F.lit(as_of).cast("timestamp_ntz")))


# ---------------------------------------------------------------------------------------------
# MRR marts
# ---------------------------------------------------------------------------------------------

def fct_mrr(feed: DataFrame) -> DataFrame:
    """Live subscriptions (active or trialing) and their MRR per plan, from current states.
    A plan with no live subscription is absent."""
    cur = current_subscriptions(feed.select("subscription_id", "plan_id", "status", "monthly_amount", "updated_at"))
    return (cur.where(F.lower("status").isin("active", "trialing"))
            .groupBy("plan_id").agg(F.count("*").alias("active_subscriptions"),
                                    F.sum("monthly_amount").cast(MONEY).alias("mrr")))


def mrr_basis(states: DataFrame, plans: DataFrame) -> DataFrame:
    """Current states classified as committed and active, with the plan tier attached.

    The plan catalogue is a short fixed list, which the optimizer broadcasts by its size."""
    tiers = stg_plans(plans).select("plan_id", "plan_tier")
    flags = status_flags()
    return (states.join(tiers, "plan_id", "left")
            .withColumns({"subscription_status": F.lower("status"),
                          "contributes_to_committed_mrr": flags["is_committed"],
                          "contributes_to_active_mrr": flags["is_active"]}))


def fct_mrr_v1(basis: DataFrame) -> DataFrame:
    """Committed subscriptions and committed MRR per plan; a plan whose subscriptions are all
    cancelled keeps its row with zeros."""
    c = F.col("contributes_to_committed_mrr")
    return (basis.groupBy("plan_id")
            .agg(F.count_if(c).alias("committed_subscription_count"),
                 F.sum(F.when(c, F.col("monthly_amount")).otherwise(_zero())).cast(MONEY).alias("committed_mrr")))


def fct_mrr_v2(basis: DataFrame, as_of_date: str) -> DataFrame:
    """Version 1 plus the metric date and the active (paying) counterpart of each measure."""
    c, a = F.col("contributes_to_committed_mrr"), F.col("contributes_to_active_mrr")
    return (basis.groupBy("plan_id")
            .agg(F.count_if(c).alias("committed_subscription_count"),
                 F.count_if(a).alias("active_subscription_count"),
                 F.sum(F.when(c, F.col("monthly_amount")).otherwise(_zero())).cast(MONEY).alias("committed_mrr"),
                 F.sum(F.when(a, F.col("monthly_amount")).otherwise(_zero())).cast(MONEY).alias("active_mrr"))
            .select(F.lit(as_of_date).cast("date").alias("metric_date"), "plan_id", "committed_subscription_count",
                    "active_subscription_count", "committed_mrr", "active_mrr"))


# ---------------------------------------------------------------------------------------------
# MRR history
# ---------------------------------------------------------------------------------------------

def subscription_changes(feed: DataFrame) -> DataFrame:
    """One row per version with the previous status and plan, its active MRR and the change
    from the previous version (0 before the first). Per subscription the deltas sum to the last
    version's active MRR. The previous version is found per (subscription, day) with a daily
    summary carrying it across days, so a subscription with a huge history is still split."""
    v = subscription_versions(feed.select("subscription_id", "account_id", "plan_id", "status",
                                          "monthly_amount", "updated_at"))
    v = v.select("subscription_id", "account_id", F.col("updated_at").alias("changed_at"),
                 F.lower("status").alias("status"), "plan_id", active_mrr().alias("active_mrr"))
    v = neighbour_values(v, "subscription_id", "changed_at", ["status", "plan_id", "active_mrr"], "previous",
                         prefix="previous_")
    return v.select("subscription_id", "account_id", "changed_at", "status", "previous_status", "plan_id",
                    "previous_plan_id", "active_mrr",
                    (F.col("active_mrr") - F.coalesce(F.col("previous_active_mrr"), _zero())).cast(MONEY)
                    .alias("mrr_delta"),
                    (F.col("status") == F.lit("active")).alias("is_active"))


def subscription_daily(changes: DataFrame) -> DataFrame:
    """Per account, subscription and change date: net MRR change, whether any version that day
    was active, and the running MRR at the end of the date."""
    daily = (changes.groupBy("account_id", "subscription_id", F.to_date("changed_at").alias("snapshot_date"))
             .agg(F.sum("mrr_delta").cast(MONEY).alias("mrr_delta"),
                  F.coalesce(F.max(F.col("is_active").cast("int")), F.lit(0)).cast("boolean").alias("is_active")))
    w = (Window.partitionBy("subscription_id").orderBy("snapshot_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("ending_mrr", F.sum("mrr_delta").over(w).cast(MONEY))


def mrr_movements(changes: DataFrame) -> DataFrame:
    """Monthly MRR change split into new, reactivation, expansion, contraction and churn.

    A rise from 0 is *new* the first time the subscription ever pays and *reactivation* after;
    a fall to 0 is churn. The five parts add up to the net change."""
    # The first time each subscription pays is one aggregate per subscription (combined map-side);
    # a version is "paid before" when that time lies strictly before it.
    first_paid = (changes.where(F.col("active_mrr") > _zero()).groupBy("subscription_id")
                  .agg(F.min("changed_at").alias("_first_paid")))
    m = (changes.join(first_paid, "subscription_id", "left")
         .select("changed_at", F.col("active_mrr").alias("new"),
                 (F.col("active_mrr") - F.col("mrr_delta")).alias("prev"),
                 F.coalesce(F.col("_first_paid") < F.col("changed_at"), F.lit(False)).alias("paid_before"),
                 "mrr_delta"))
    new, prv, d = F.col("new"), F.col("prev"), F.col("mrr_delta")
    kind = (F.when(d == _zero(), F.lit("none"))
            .when((prv == _zero()) & (new > _zero()), F.when(F.col("paid_before"), F.lit("reactivation")).otherwise(F.lit("new")))
            .when((prv > _zero()) & (new > prv), F.lit("expansion"))
            .when((new > _zero()) & (new < prv), F.lit("contraction"))
            .when((prv > _zero()) & (new == _zero()), F.lit("churn")))

    def part(k: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == F.lit(k), d)), _zero()).cast(MONEY)

    return (m.withColumn("kind", kind).groupBy(month_start(F.to_date("changed_at")).alias("month_start"))
            .agg(part("new").alias("new_mrr"), part("reactivation").alias("reactivation_mrr"),
                 part("expansion").alias("expansion_mrr"), part("contraction").alias("contraction_mrr"),
                 part("churn").alias("churned_mrr"), F.coalesce(F.sum(d), _zero()).cast(MONEY).alias("net_change")))


def daily_mrr(feed: DataFrame, start: str, end: str) -> DataFrame:
    """Dense date x subscription MRR over ``start..end``, carrying the end-of-day version forward.
    Cancelled subscriptions keep rows with 0."""
    v = feed.select("subscription_id", "account_id", "plan_id", "status", "monthly_amount", "updated_at")
    return (daily_state(v, "subscription_id", "updated_at", start, end)
            .select("metric_date", "subscription_id", "account_id", "plan_id",
                    F.lower("status").alias("subscription_status"), active_mrr().alias("mrr_amount")))


def mrr_by_segment(feed: DataFrame, accounts: DataFrame, start: str, end: str) -> DataFrame:
    """Daily MRR summed per cleaned account segment, with the number of paying subscriptions.

    The segment is attached per version before the daily expansion, so the join sees versions,
    not subscription-days."""
    seg = accounts.select("account_id", clean_lower("segment").alias("segment"))
    v = (feed.select("subscription_id", "account_id", "status", "monthly_amount", "updated_at")
         .join(seg, "account_id", "left"))
    d = daily_state(v, "subscription_id", "updated_at", start, end).withColumn("mrr", active_mrr())
    return (d.groupBy("metric_date", "segment")
            .agg(F.sum("mrr").cast(MONEY).alias("mrr_amount"), F.count_if(F.col("mrr") > _zero()).alias("subscription_count")))


def churn_rate(feed: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """Per month start M and plan: accounts active on the plan at M, those with no active
    subscription on any plan at the next month start, and their ratio.

    The state at instant T is each subscription's version with the greatest ``updated_at < T``,
    so a version is in force at the month starts in ``(valid_from, valid_to]``; each version is
    expanded to those month starts only (a bounded fan-out), never joined to itself."""
    v = version_intervals(subscription_versions(
        feed.select("subscription_id", "account_id", "plan_id", "status", "updated_at")),
        "subscription_id", "updated_at").where(F.lower("status") == F.lit("active"))
    lo = F.lit(first_month).cast("date")
    hi = F.add_months(F.lit(last_month).cast("date"), 1)
    first_start = F.add_months(F.trunc(F.to_date("valid_from"), "month"), 1)
    last_start = F.when(F.col("valid_to").isNull(), hi).otherwise(F.trunc(F.to_date("valid_to"), "month"))
    # Month start M qualifies when valid_from < M <= valid_to.
    starts = (v.withColumn("_a", F.greatest(first_start, lo)).withColumn("_b", F.least(last_start, hi))
              .where(F.col("_a") <= F.col("_b"))
              .select("account_id", "plan_id",
                      F.explode(F.sequence("_a", "_b", F.expr("INTERVAL 1 MONTH"))).alias("month_start")))
    on_plan = starts.where(F.col("month_start") <= F.lit(last_month).cast("date")).distinct()
    active_any = starts.select("account_id", F.add_months("month_start", -1).alias("month_start")).distinct()
    churned = on_plan.join(active_any, ["account_id", "month_start"], "left_anti").withColumn("_churned", F.lit(1))
    return (on_plan.join(churned, ["account_id", "plan_id", "month_start"], "left")
            .groupBy("month_start", "plan_id")
            .agg(F.count("*").alias("active_accounts"), F.count("_churned").alias("churned_accounts"))
            .withColumn("churn_rate", (F.col("churned_accounts") / F.col("active_accounts")).cast("double")))


def billing_reconciliation(invoices: DataFrame, feed: DataFrame) -> DataFrame:
    """Billed amounts per subscription and month against the expected MRR.

    Invoices are summed per subscription and month *before* the join, so a subscription's
    versions never multiply its invoices. Expected MRR comes from the version in force just
    before the next month starts, found with an as-of join (no invoice is paired with every
    version of its subscription)."""
    billed = (invoices.groupBy("subscription_id", month_start("invoice_date").alias("invoice_month"))
              .agg(F.count("*").alias("invoice_count"), F.sum("amount").cast(MONEY).alias("billed_amount")))
    v = subscription_versions(feed.select("subscription_id", "status", "monthly_amount", "updated_at"))
    joined = asof_join(billed, v, "subscription_id", F.add_months("invoice_month", 1).cast("timestamp_ntz"),
                       "updated_at", ["status", "monthly_amount"])
    expected = F.when(F.col("_version_time").isNull(), F.lit(None).cast(MONEY)).otherwise(active_mrr())
    return (joined.select("subscription_id", "invoice_month", "invoice_count", "billed_amount",
                          expected.alias("expected_mrr"))
            .withColumn("difference", (F.col("billed_amount") - F.col("expected_mrr")).cast(MONEY)))


def invoice_plan_at_date(invoices: DataFrame, feed: DataFrame) -> DataFrame:
    """Every invoice row with the plan, status and price its subscription had on the invoice date
    (the latest version before the next day), found with an as-of join."""
    v = subscription_versions(feed.select("subscription_id", "plan_id", "status", "monthly_amount", "updated_at"))
    joined = asof_join(invoices, v, "subscription_id", F.date_add("invoice_date", 1).cast("timestamp_ntz"),
                       "updated_at", ["plan_id", "status", "monthly_amount"])
    return joined.select("invoice_id", "subscription_id", "invoice_date", "amount", "plan_id",
                         F.lower("status").alias("subscription_status"), F.col("monthly_amount").alias("plan_amount"))


def subscription_history(feed: DataFrame) -> DataFrame:
    """All versions as a history table with ``valid_from`` / ``valid_to``."""
    v = subscription_versions(feed.select("subscription_id", "account_id", "plan_id", "status",
                                          "monthly_amount", "updated_at"))
    return version_intervals(v, "subscription_id", "updated_at").withColumn(
        "subscription_status", F.lower("status"))


def subscription_state_as_of(feed: DataFrame, instant: str | None) -> DataFrame:
    """Versions valid at ``instant``, or the open versions when it is None."""
    return state_as_of(subscription_history(feed), instant).select(
        "subscription_id", "account_id", "plan_id", "subscription_status", "monthly_amount", "valid_from")


def distinct_plan_keys(feed: DataFrame, plans: DataFrame, as_of: str) -> DataFrame:
    """One stamped row per distinct non-NULL plan id, and whether the catalogue knows it. The
    keys stay a distributed DataFrame; nothing is looped over on the driver."""
    keys = feed.select("plan_id").where(F.col("plan_id").isNotNull()).distinct()
    cat = plans.select(F.col("plan_id").alias("_cat")).distinct()
    return (keys.join(cat, keys.plan_id == cat._cat, "left")
            .select("plan_id", F.lit(as_of).cast("date").alias("as_of_date"), F.col("_cat").isNotNull().alias("in_catalogue")))


def plan_code_validation(plans: DataFrame) -> DataFrame:
    """Plan codes checked with the SQL-callable validators ``is_valid_plan_code`` and
    ``is_positive_int`` (registered as temporary SQL functions on the session)."""
    register_sql_functions(plans.sparkSession)
    suffix = F.when(F.instr("plan_code", "_") > 0, F.substring_index("plan_code", "_", -1))
    return (plans.select("plan_id", "plan_code", suffix.alias("suffix"))
            .selectExpr("plan_id", "plan_code", "is_valid_plan_code(plan_code) AS code_is_valid", "suffix",
                        "is_positive_int(suffix) AS suffix_is_positive_int"))


def plan_code_checks(plans: DataFrame) -> DataFrame:
    """The same checks as column expressions, for callers that do not go through SQL."""
    suffix = F.when(F.instr("plan_code", "_") > 0, F.substring_index("plan_code", "_", -1))
    return plans.select("plan_id", "plan_code", is_valid_plan_code("plan_code").alias("code_is_valid"),
                        suffix.alias("suffix"), is_positive_int(suffix).alias("suffix_is_positive_int"))


# ---------------------------------------------------------------------------------------------
# Jobs over the raw tables of a data folder
# ---------------------------------------------------------------------------------------------

def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "subscription_feed")


def build_fct_mrr(spark, data_dir):
    """Live subscriptions and MRR per plan from current states."""
    return fct_mrr(_feed(spark, data_dir))


def build_fct_mrr_v1(spark, data_dir):
    """Committed subscriptions and committed MRR per plan."""
    return fct_mrr_v1(mrr_basis(current_subscriptions(_feed(spark, data_dir)),
                                read_raw(spark, data_dir, "billing_plans"))).select(
        "plan_id", "committed_subscription_count", "committed_mrr")


def build_subscription_changes(spark, data_dir):
    """One row per subscription version with previous values and the active-MRR change."""
    return subscription_changes(_feed(spark, data_dir))


def build_subscription_daily(spark, data_dir):
    """Net MRR change, activity and running MRR per subscription and change date."""
    return subscription_daily(subscription_changes(_feed(spark, data_dir)))


def build_mrr_movements(spark, data_dir):
    """Monthly MRR change split into new, reactivation, expansion, contraction and churn."""
    return mrr_movements(subscription_changes(_feed(spark, data_dir)))


def build_daily_mrr(spark, data_dir, start="2026-01-01", end="2026-03-31"):
    """Dense date by subscription MRR over the first quarter of 2026."""
    return daily_mrr(_feed(spark, data_dir), start, end)


def build_mrr_by_segment(spark, data_dir, start="2026-01-01", end="2026-03-31"):
    """Daily MRR and paying subscriptions per account segment."""
    return mrr_by_segment(_feed(spark, data_dir), read_raw(spark, data_dir, "billing_accounts"), start, end)


def build_churn_rate(spark, data_dir, first_month="2024-01-01", last_month="2026-02-01"):
    """Per month and plan: active accounts, churned accounts and the churn rate."""
    return churn_rate(_feed(spark, data_dir), first_month, last_month)


def build_billing_reconciliation(spark, data_dir):
    """Billed amounts against expected MRR per subscription and invoice month."""
    return billing_reconciliation(read_raw(spark, data_dir, "billing_invoices"), _feed(spark, data_dir))


def build_invoice_plan_at_date(spark, data_dir):
    """Every invoice with the plan, status and price in force on its date."""
    return invoice_plan_at_date(read_raw(spark, data_dir, "billing_invoices"), _feed(spark, data_dir))


def build_subscription_state_as_of(spark, data_dir, instant="2025-06-30 23:59:59"):
    """Subscription versions valid at 2025-06-30 23:59:59."""
    return subscription_state_as_of(_feed(spark, data_dir), instant)


def build_distinct_plan_keys(spark, data_dir, as_of="2026-03-31"):
    """Distinct plan ids used by subscriptions, stamped, with catalogue membership."""
    return distinct_plan_keys(_feed(spark, data_dir), read_raw(spark, data_dir, "billing_plans"), as_of)


def build_plan_code_validation(spark, data_dir):
    """Plan codes checked with the SQL-callable validators."""
    return plan_code_validation(read_raw(spark, data_dir, "billing_plans"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) used by the tests
# ---------------------------------------------------------------------------------------------

_CURRENT_SUBS = """(select * from subscription_feed
  qualify row_number() over (partition by subscription_id order by updated_at desc) = 1)"""

_VERSIONS = """(select distinct subscription_id, account_id, plan_id, status, monthly_amount, updated_at
  from subscription_feed)"""

FCT_MRR_SQL = """
select plan_id, count(*) as active_subscriptions, cast(sum(monthly_amount) as decimal(18,2)) as mrr
from """ + _CURRENT_SUBS + """ where lower(status) in ('active', 'trialing') group by 1
"""

FCT_MRR_V1_SQL = """
select plan_id, count(*) filter (where lower(status) in ('active','trialing')) as committed_subscription_count,
       cast(sum(case when lower(status) in ('active','trialing') then monthly_amount else 0 end) as decimal(18,2))
         as committed_mrr
from """ + _CURRENT_SUBS + """ group by 1
"""

SUBSCRIPTION_CHANGES_SQL = """
with v as (select *, lower(status) as st,
  case when lower(status) = 'active' then coalesce(monthly_amount, 0) else 0 end as am from """ + _VERSIONS + """)
select subscription_id, account_id, updated_at as changed_at, st as status,
  lag(st) over w as previous_status, plan_id, lag(plan_id) over w as previous_plan_id,
  cast(am as decimal(18,2)) as active_mrr, cast(am - coalesce(lag(am) over w, 0) as decimal(18,2)) as mrr_delta,
  st = 'active' as is_active
from v window w as (partition by subscription_id order by updated_at)
"""

SUBSCRIPTION_DAILY_SQL = """
with c as (""" + SUBSCRIPTION_CHANGES_SQL + """),
d as (select account_id, subscription_id, cast(changed_at as date) as snapshot_date,
             cast(sum(mrr_delta) as decimal(18,2)) as mrr_delta, coalesce(bool_or(is_active), false) as is_active
      from c group by 1, 2, 3)
select *, cast(sum(mrr_delta) over (partition by subscription_id order by snapshot_date) as decimal(18,2)) as ending_mrr
from d
"""

MRR_MOVEMENTS_SQL = """
with c as (""" + SUBSCRIPTION_CHANGES_SQL + """),
m as (select *, coalesce(lag(active_mrr) over w, 0) as prv,
        coalesce(max(active_mrr) over (w rows between unbounded preceding and 1 preceding), 0) > 0 as paid_before
      from c window w as (partition by subscription_id order by changed_at)),
k as (select *, case when mrr_delta = 0 then 'none'
        when prv = 0 and active_mrr > 0 then case when paid_before then 'reactivation' else 'new' end
        when prv > 0 and active_mrr > prv then 'expansion'
        when active_mrr > 0 and active_mrr < prv then 'contraction'
        when prv > 0 and active_mrr = 0 then 'churn' end as kind from m)
select cast(date_trunc('month', changed_at) as date) as month_start,
  cast(coalesce(sum(mrr_delta) filter (where kind = 'new'), 0) as decimal(18,2)) as new_mrr,
  cast(coalesce(sum(mrr_delta) filter (where kind = 'reactivation'), 0) as decimal(18,2)) as reactivation_mrr,
  cast(coalesce(sum(mrr_delta) filter (where kind = 'expansion'), 0) as decimal(18,2)) as expansion_mrr,
  cast(coalesce(sum(mrr_delta) filter (where kind = 'contraction'), 0) as decimal(18,2)) as contraction_mrr,
  cast(coalesce(sum(mrr_delta) filter (where kind = 'churn'), 0) as decimal(18,2)) as churned_mrr,
  cast(coalesce(sum(mrr_delta), 0) as decimal(18,2)) as net_change
from k group by 1
"""

DAILY_MRR_SQL = """
with d as (select cast(unnest(generate_series(date '2026-01-01', date '2026-03-31', interval 1 day)) as date) as metric_date),
s as (select d.metric_date, v.*, row_number() over (partition by d.metric_date, v.subscription_id
        order by v.updated_at desc) as rn
      from d join """ + _VERSIONS + """ v on v.updated_at < d.metric_date + interval 1 day)
select metric_date, subscription_id, account_id, plan_id, lower(status) as subscription_status,
  cast(case when lower(status) = 'active' then coalesce(monthly_amount, 0) else 0 end as decimal(18,2)) as mrr_amount
from s where rn = 1
"""

MRR_BY_SEGMENT_SQL = """
with m as (""" + DAILY_MRR_SQL + """)
select metric_date, lower(trim(a.segment, ' ')) as segment, cast(sum(mrr_amount) as decimal(18,2)) as mrr_amount,
       count(*) filter (where mrr_amount > 0) as subscription_count
from m left join billing_accounts a on m.account_id = a.account_id group by 1, 2
"""

CHURN_RATE_SQL = """
with ms as (select cast(unnest(generate_series(date '2024-01-01', date '2026-03-01', interval 1 month)) as date) as m),
st as (select ms.m, v.* from ms join """ + _VERSIONS + """ v on v.updated_at < ms.m
       qualify row_number() over (partition by ms.m, v.subscription_id order by v.updated_at desc) = 1),
act as (select distinct m, account_id, plan_id from st where lower(status) = 'active'),
any_act as (select distinct m, account_id from act)
select a.m as month_start, a.plan_id, count(*) as active_accounts,
  count(*) filter (where n.account_id is null) as churned_accounts,
  (count(*) filter (where n.account_id is null)) / count(*) as churn_rate
from act a left join any_act n on n.account_id = a.account_id and n.m = a.m + interval 1 month
where a.m <= date '2026-02-01' group by 1, 2
"""

BILLING_RECONCILIATION_SQL = """
with b as (select subscription_id, cast(date_trunc('month', invoice_date) as date) as invoice_month,
                  count(*) as invoice_count, cast(sum(amount) as decimal(18,2)) as billed_amount
           from billing_invoices group by 1, 2),
e as (select b.*, v.status, v.monthly_amount, v.updated_at from b left join """ + _VERSIONS + """ v
        on v.subscription_id = b.subscription_id and v.updated_at < b.invoice_month + interval 1 month
      qualify row_number() over (partition by b.subscription_id, b.invoice_month order by v.updated_at desc) = 1)
select subscription_id, invoice_month, invoice_count, billed_amount,
  cast(case when updated_at is null then null when lower(status) = 'active' then coalesce(monthly_amount, 0)
       else 0 end as decimal(18,2)) as expected_mrr,
  cast(billed_amount - case when updated_at is null then null when lower(status) = 'active'
       then coalesce(monthly_amount, 0) else 0 end as decimal(18,2)) as difference
from e
"""

INVOICE_PLAN_AT_DATE_SQL = """
with i as (select *, row_number() over () as rid from billing_invoices),
j as (select i.*, v.plan_id, v.status, v.monthly_amount from i left join """ + _VERSIONS + """ v
        on v.subscription_id = i.subscription_id and v.updated_at < i.invoice_date + interval 1 day
      qualify row_number() over (partition by i.rid order by v.updated_at desc) = 1)
select invoice_id, subscription_id, invoice_date, amount, plan_id, lower(status) as subscription_status,
       monthly_amount as plan_amount from j
"""

SUBSCRIPTION_STATE_AS_OF_SQL = """
select subscription_id, account_id, plan_id, lower(status) as subscription_status, monthly_amount,
       updated_at as valid_from
from """ + _VERSIONS + """ where updated_at <= timestamp '2025-06-30 23:59:59'
qualify row_number() over (partition by subscription_id order by updated_at desc) = 1
"""

DISTINCT_PLAN_KEYS_SQL = """
select distinct f.plan_id, date '2026-03-31' as as_of_date,
       f.plan_id in (select plan_id from billing_plans) as in_catalogue
from subscription_feed f where f.plan_id is not null
"""

PLAN_CODE_VALIDATION_SQL = """
select plan_id, plan_code, regexp_full_match(plan_code, '[A-Z]{2,8}_[0-9]{2}') as code_is_valid,
  case when strpos(plan_code, '_') > 0 then string_split(plan_code, '_')[-1] end as suffix,
  case when strpos(plan_code, '_') > 0 then regexp_full_match(string_split(plan_code, '_')[-1], '[0-9]+') end
    as suffix_is_positive_int
from billing_plans
"""


def stg_invoices(invoices: DataFrame) -> DataFrame:
    """Invoices with typed date and amount."""
    return invoices.select("invoice_id", "subscription_id", F.col("invoice_date").cast("date"),
                           F.col("amount").cast(MONEY))


def build_stg_subscriptions(spark, data_dir):
    """Typed subscription versions."""
    return stg_subscriptions(_feed(spark, data_dir))


def build_stg_accounts(spark, data_dir):
    """Typed billing accounts."""
    return stg_accounts(read_raw(spark, data_dir, "billing_accounts"))


def build_dim_plans(spark, data_dir):
    """The plan catalogue with lower-case name and tier."""
    return stg_plans(read_raw(spark, data_dir, "billing_plans"))


def build_stg_invoices(spark, data_dir):
    """Typed invoices."""
    return stg_invoices(read_raw(spark, data_dir, "billing_invoices"))


def build_mrr_basis(spark, data_dir, as_of="2026-03-31 23:59:59.999999"):
    """Subscription states at the end of 2026-03-31, classified as committed and active."""
    basis = mrr_basis(subscriptions_as_of(_feed(spark, data_dir), as_of), read_raw(spark, data_dir, "billing_plans"))
    return basis.select("subscription_id", "account_id", "plan_id", "plan_tier", "subscription_status",
                        "monthly_amount", "updated_at", "contributes_to_committed_mrr", "contributes_to_active_mrr")


def build_fct_mrr_v2(spark, data_dir, as_of="2026-03-31 23:59:59.999999"):
    """Committed and active counts and MRR per plan at 2026-03-31."""
    basis = mrr_basis(subscriptions_as_of(_feed(spark, data_dir), as_of), read_raw(spark, data_dir, "billing_plans"))
    return fct_mrr_v2(basis, as_of[:10])


STG_SUBSCRIPTIONS_SQL = """
select subscription_id, account_id, plan_id, lower(status) as subscription_status, started_at,
       try_cast(nullif(trim(cancelled_at, ' '), '') as date) as cancelled_at, monthly_amount, updated_at, loaded_at
from subscription_feed
"""

FCT_MRR_V2_SQL = """
with s as (select * from subscription_feed where updated_at <= timestamp '2026-03-31 23:59:59.999999'
           qualify row_number() over (partition by subscription_id order by updated_at desc) = 1)
select date '2026-03-31' as metric_date, plan_id,
  count(*) filter (where lower(status) in ('active', 'trialing')) as committed_subscription_count,
  count(*) filter (where lower(status) = 'active') as active_subscription_count,
  cast(sum(case when lower(status) in ('active', 'trialing') then monthly_amount else 0 end) as decimal(18,2))
    as committed_mrr,
  cast(sum(case when lower(status) = 'active' then monthly_amount else 0 end) as decimal(18,2)) as active_mrr
from s group by plan_id
"""
