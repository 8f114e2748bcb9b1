"""App event stream track: staging, sessions, daily activity and behavioural reports.

``app_events`` arrives in ingestion order with exact repeats and redeliveries of the same
``event_id`` at a later ingestion time. Models that count events keep each event once (its first
delivery); models that only take minima, maxima or distinct users skip that step, because
repeats cannot change them, which saves a shuffle.

Sessions come in two kinds: *client sessions* (the ``session_id`` the app reports, filled with
``missing_session_<user>`` when absent) and *gap sessions* (cut where a user is idle for more
than thirty minutes, see ``martkit.operators.sessions``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from martkit.functions import clean_lower, clean_upper, fill_session_id, format_duration, micros_between, week_start
from martkit.operators.dedup import earliest_per_key
from martkit.operators.sessions import sessionize
from martkit.sources.files import packaged_seed
from martkit.sources.tables import read_raw

FUNNEL_STEPS = ("page_view", "add_to_cart", "purchase")
EVENT_NAME_MAP_TYPES = "raw_event_name string, canonical_event_name string, event_group string"


# ---------------------------------------------------------------------------------------------
# Staging
# ---------------------------------------------------------------------------------------------

def stg_events(events: DataFrame) -> DataFrame:
    """Events at their own grain: typed times, event date, cleaned name and platform and a filled
    session id. Repeats and redeliveries are kept; ``properties`` is dropped."""
    return events.select(
        "event_id", "user_id", F.col("event_at").cast("timestamp_ntz"),
        F.col("event_ingested_at").cast("timestamp_ntz"), F.to_date("event_at").alias("event_date"),
        clean_lower("event_name").alias("event_name"), clean_lower("platform").alias("platform"),
        fill_session_id().alias("session_id"))


def unique_events(events: DataFrame, cols: list[str]) -> DataFrame:
    """Each event_id once: its first delivery (earliest ``event_ingested_at``), restricted to
    ``cols`` (plus ``event_id``) so that wide columns are pruned before the shuffle."""
    keep = ["event_id"] + [c for c in cols if c not in ("event_id", "event_ingested_at")]
    picked = earliest_per_key(events.select(*keep, "event_ingested_at"), "event_id", "event_ingested_at")
    return picked if "event_ingested_at" in cols else picked.drop("event_ingested_at")


def client_session_events(events: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Unique events with the filled client session; events whose session stays NULL (no session
    and no user) are dropped."""
    ev = unique_events(events, ["user_id", "event_at", "session_id", *extra])
    return ev.withColumn("session_id", fill_session_id()).where(F.col("session_id").isNotNull())


# ---------------------------------------------------------------------------------------------
# Client sessions
# ---------------------------------------------------------------------------------------------

def fct_sessions(events: DataFrame) -> DataFrame:
    """One row per client session: start, end, smallest user, smallest cleaned platform and the
    number of events. Aggregates combine map-side, so a session holding many events (the filled
    session of a heavy user) is reduced on every task before the shuffle."""
    ev = client_session_events(events, ("platform",))
    return (ev.groupBy("session_id")
            .agg(F.min("event_at").alias("session_started_at"), F.max("event_at").alias("session_ended_at"),
                 F.min("user_id").alias("user_id"), F.min(clean_lower("platform")).alias("platform"),
                 F.count("*").alias("event_count")))


def session_length_seconds(start: str = "session_started_at", end: str = "session_ended_at") -> F.Column:
    """Seconds from session start to end, with microsecond precision."""
    return micros_between(start, end).cast("double") / F.lit(1_000_000.0)


def session_kpis(sessions: DataFrame, by: str = "platform") -> DataFrame:
    """Session count, mean length in seconds and mean events per session, by platform (or by
    any other session column such as ``user_id``)."""
    return (sessions.groupBy(by)
            .agg(F.count("*").alias("session_count"),
                 F.avg(session_length_seconds()).alias("avg_session_seconds"),
                 F.avg(F.col("event_count").cast("double")).alias("avg_events_per_session")))


def session_durations(sessions: DataFrame) -> DataFrame:
    """Each session's length in microseconds and as HH:MM:SS.ffffff text."""
    return sessions.select("session_id",
                           micros_between("session_started_at", "session_ended_at").alias("duration_micros"),
                           format_duration("session_started_at", "session_ended_at").alias("duration_text"))


def session_duration_quantiles(sessions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile session length per platform.

    ``percentile_approx`` keeps a mergeable summary per group, returns values that occur in the
    data and bounds the rank error by ``n / accuracy``."""
    q = F.percentile_approx(session_length_seconds(), [0.5, 0.9, 0.99], accuracy)
    return (sessions.groupBy("platform").agg(F.count("*").alias("session_count"), q.alias("_q"))
            .select("platform", "session_count", F.col("_q")[0].alias("p50_seconds"),
                    F.col("_q")[1].alias("p90_seconds"), F.col("_q")[2].alias("p99_seconds")))


def sessions_by_day_platform(sessions: DataFrame) -> DataFrame:
    """Sessions per start date and platform."""
    return (sessions.groupBy(F.to_date("session_started_at").alias("session_date"), "platform")
            .agg(F.count("*").alias("sessions")))


def sessions_by_user_country(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Sessions sliced by the country of their user, reached through a one-hop left join."""
    dim = users.select("user_id", clean_upper("country_code").alias("country_code"))
    return (sessions.select("session_id", "user_id").join(dim, "user_id", "left")
            .groupBy("country_code")
            .agg(F.count("*").alias("sessions"), F.count_distinct("user_id").alias("users")))


def daily_event_counts(events: DataFrame, by: str = "user_session") -> DataFrame:
    """Events per date and either user and filled client session (``by="user_session"``) or
    cleaned event name (``by="event_name"``); each event once, NULL keys group together."""
    ev = unique_events(events, ["user_id", "event_at", "session_id", "event_name"])
    keys = ([F.col("user_id"), fill_session_id().alias("session_id")] if by == "user_session"
            else [clean_lower("event_name").alias("event_name")])
    return (ev.groupBy(F.to_date("event_at").alias("event_date"), *keys)
            .agg(F.count("*").alias("event_count")))


# ---------------------------------------------------------------------------------------------
# Gap sessions
# ---------------------------------------------------------------------------------------------

def sessionize_events(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each event once with its per-user gap-session number and start flag."""
    ev = unique_events(events, ["user_id", "event_at"])
    return sessionize(ev, gap_seconds=gap_minutes * 60).select(
        "event_id", "user_id", "event_at", "session_number", "is_session_start")


# ---------------------------------------------------------------------------------------------
# Daily activity
# ---------------------------------------------------------------------------------------------

def daily_active_users(events: DataFrame) -> DataFrame:
    """Distinct non-NULL users per event date; repeats cannot change a distinct count."""
    return (events.groupBy(F.to_date("event_at").alias("event_date"))
            .agg(F.count_distinct("user_id").alias("dau")))


def events_daily(events: DataFrame) -> DataFrame:
    """Per event date: distinct events and distinct users, in one aggregation."""
    return (events.groupBy(F.to_date("event_at").alias("event_date"))
            .agg(F.count_distinct("event_id").alias("event_count"), F.count_distinct("user_id").alias("dau")))


def weekly_active_users(events: DataFrame) -> DataFrame:
    """Distinct users over the seven days ending on each date with events.

    Each distinct user-day is fanned out to the seven windows it belongs to (a fixed factor of
    seven, not a self-join), then counted distinct per window end."""
    ev = events.select(F.to_date("event_at").alias("event_date"), "user_id")
    dates = ev.select("event_date").distinct()
    user_days = ev.where(F.col("user_id").isNotNull()).distinct()
    dau = user_days.groupBy("event_date").agg(F.count("*").alias("dau"))
    wau = (user_days.select(F.explode(F.sequence("event_date", F.date_add("event_date", 6))).alias("event_date"),
                            "user_id")
           .groupBy("event_date").agg(F.count_distinct("user_id").alias("wau")))
    return (dates.join(dau, "event_date", "left").join(wau, "event_date", "left")
            .select("event_date", F.coalesce("dau", F.lit(0)).cast("bigint").alias("dau"),
                    F.coalesce("wau", F.lit(0)).cast("bigint").alias("wau")))


def approx_daily_active_users(events: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Estimated distinct users per day from a Theta sketch.

    The sketch is exact while a day has fewer than 2^lg_nom_entries users and has a relative
    standard error of about 1/sqrt(2^lg_nom_entries) above that (0.8% at the default). It is
    built map-side and merged, so no task ever holds a day's user list, and daily sketches can
    be stored and unioned for longer ranges. NULL users are ignored."""
    return (events.groupBy(F.to_date("event_at").alias("event_date"))
            .agg(F.theta_sketch_estimate(F.theta_sketch_agg("user_id", lg_nom_entries)).cast("double")
                 .alias("dau_estimate")))


def latest_days(daily: DataFrame, n: int = 7) -> DataFrame:
    """The newest n rows of a daily mart, newest first (a top-n report)."""
    return daily.orderBy(F.col("event_date").desc()).limit(n)


def dau_by_platform(events: DataFrame, as_of: str, days: int = 28) -> DataFrame:
    """Distinct users per date and cleaned platform over the ``days`` days ending on ``as_of``."""
    end = F.lit(as_of).cast("date")
    return (events.select(F.to_date("event_at").alias("event_date"), "user_id",
                          clean_lower("platform").alias("platform"))
            .where(F.col("event_date").between(F.date_sub(end, days - 1), end))
            .groupBy("event_date", "platform").agg(F.count_distinct("user_id").alias("dau")))


# ---------------------------------------------------------------------------------------------
# Behaviour
# ---------------------------------------------------------------------------------------------

def conversion_funnel(events: DataFrame, steps: tuple[str, ...] = FUNNEL_STEPS) -> DataFrame:
    """Sessions reaching each step strictly after the previous step, with conversion rates.

    Only events of the funnel's steps are read. Each step is one aggregate per session (the first
    qualifying time) joined to the next step's events; repeats cannot move a minimum, so no
    deduplication is needed."""
    ev = (events.select(fill_session_id().alias("session_id"), "event_at", clean_lower("event_name").alias("name"))
          .where(F.col("session_id").isNotNull() & F.col("name").isin(*steps)))
    reached = ev.where(F.col("name") == steps[0]).groupBy("session_id").agg(F.min("event_at").alias("t"))
    counts = [reached.select(F.lit(1).alias("step_no"), F.count("*").alias("sessions"))]
    for i, step in enumerate(steps[1:], start=2):
        nxt = (ev.where(F.col("name") == step).join(reached, "session_id")
               .where(F.col("event_at") > F.col("t"))
               .groupBy("session_id").agg(F.min("event_at").alias("t")))
        counts.append(nxt.select(F.lit(i).alias("step_no"), F.count("*").alias("sessions")))
        reached = nxt
    spark = events.sparkSession
    names = spark.createDataFrame([(i + 1, s) for i, s in enumerate(steps)], "step_no int, step_name string")
    totals = counts[0]
    for c in counts[1:]:
        totals = totals.unionByName(c)
    w = Window.orderBy("step_no")
    # ``totals`` holds one row per funnel step, so broadcasting it is bounded by construction.
    return (names.join(F.broadcast(totals), "step_no", "left")
            .select("step_no", "step_name", F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"))
            .withColumn("_prev", F.coalesce(F.lag("sessions").over(w), F.col("sessions")))
            .withColumn("_first", F.first("sessions").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .select("step_no", "step_name", "sessions",
                    F.when(F.col("step_no") == 1, F.when(F.col("sessions") > 0, F.lit(1.0)))
                    .otherwise(F.try_divide(F.col("sessions").cast("double"),
                                            F.nullif(F.col("_prev"), F.lit(0)).cast("double")))
                    .alias("rate_from_previous"),
                    F.try_divide(F.col("sessions").cast("double"),
                                 F.nullif(F.col("_first"), F.lit(0)).cast("double")).alias("rate_from_first")))


def cohort_retention(events: DataFrame, grain: str = "week") -> DataFrame:
    """Users grouped by the period of their first event (Monday-based weeks, or months) and
    counted in each later period they were active. Works on distinct user-periods, a small
    fraction of the events; the per-user window holds one row per active period."""
    day = F.to_date("event_at")
    period = week_start(day) if grain == "week" else F.trunc(day, "month")
    col = f"cohort_{grain}"
    uw = (events.where(F.col("user_id").isNotNull())
          .select("user_id", period.alias("period")).distinct()
          .withColumn(col, F.min("period").over(Window.partitionBy("user_id"))))
    offset = ((F.datediff("period", col) / 7).cast("int") if grain == "week"
              else F.months_between("period", col).cast("int"))
    sizes = uw.groupBy(col).agg(F.count_distinct("user_id").alias("cohort_size"))
    active = (uw.withColumn(f"{grain}_offset", offset)
              .groupBy(col, f"{grain}_offset").agg(F.count("*").alias("active_users")))
    return (active.join(sizes, col)
            .select(col, f"{grain}_offset", "cohort_size", "active_users",
                    (F.col("active_users") / F.col("cohort_size")).cast("double").alias("retention")))


def event_name_canonical(events: DataFrame, name_map: DataFrame) -> DataFrame:
    """Distinct events per raw event-name spelling with its canonical name and group.

    The lookup matches the stored value exactly; unmatched names fall back to lower(trim(raw)).
    The optimizer broadcasts the lookup by its size."""
    counts = events.groupBy(F.col("event_name").alias("raw_event_name")).agg(
        F.count_distinct("event_id").alias("event_count"))
    return (counts.join(name_map, "raw_event_name", "left")
            .select("raw_event_name",
                    F.coalesce("canonical_event_name", clean_lower("raw_event_name")).alias("canonical_event_name"),
                    "event_group", "event_count"))


def check_arrival_lag(events: DataFrame, lookback_seconds: int = 7200) -> DataFrame:
    """Per event date: volume, change from the previous date present, worst ingestion lag (whole
    seconds, truncated) and the number of events arriving more than ``lookback_seconds`` late."""
    ev = unique_events(events, ["event_at", "event_ingested_at"])
    lag_us = micros_between("event_at", "event_ingested_at")
    daily = (ev.groupBy(F.to_date("event_at").alias("event_date"))
             .agg(F.count("*").alias("event_count"), F.max(lag_us).alias("_max_us"),
                  F.count_if(lag_us > F.lit(lookback_seconds * 1_000_000)).alias("late_events")))
    # One row per date: the window over the whole daily table is small by construction.
    w = Window.orderBy("event_date")
    return daily.select("event_date", "event_count",
                        (F.col("event_count") - F.lag("event_count").over(w)).alias("change_from_previous"),
                        (F.col("_max_us") / F.lit(1_000_000)).cast("bigint").alias("max_lag_seconds"),
                        "late_events")


# ---------------------------------------------------------------------------------------------
# Jobs over the raw tables of a data folder
# ---------------------------------------------------------------------------------------------

def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "app_events")


def build_stg_events(spark, data_dir):
    """Staged events, one row per raw row."""
    return stg_events(_events(spark, data_dir))


def build_fct_sessions(spark, data_dir):
    """One row per client session with start, end, user, platform and event count."""
    return fct_sessions(_events(spark, data_dir))


def build_sessionize_events(spark, data_dir):
    """Every event with its per-user gap-session number (idle over 30 minutes starts a session)."""
    return sessionize_events(_events(spark, data_dir))


def build_session_kpis(spark, data_dir):
    """Session count, mean length and mean events per session by platform."""
    return session_kpis(fct_sessions(_events(spark, data_dir)))


def build_session_durations(spark, data_dir):
    """Each client session's elapsed time in microseconds and as HH:MM:SS.ffffff."""
    return session_durations(fct_sessions(_events(spark, data_dir)))


def build_session_duration_quantiles(spark, data_dir):
    """Approximate median, 90th and 99th percentile session length per platform."""
    return session_duration_quantiles(fct_sessions(_events(spark, data_dir)))


def build_sessions_by_user_country(spark, data_dir):
    """Sessions and distinct users by the country of the session's user."""
    return sessions_by_user_country(fct_sessions(_events(spark, data_dir)), read_raw(spark, data_dir, "app_users"))


def build_events_daily(spark, data_dir):
    """Distinct events and distinct users per event date."""
    return events_daily(_events(spark, data_dir))


def build_daily_active_users(spark, data_dir):
    """Distinct users per event date."""
    return daily_active_users(_events(spark, data_dir))


def build_daily_event_counts(spark, data_dir):
    """Events per date, user and filled client session."""
    return daily_event_counts(_events(spark, data_dir))


def build_weekly_active_users(spark, data_dir):
    """Daily and seven-day distinct users per date with events."""
    return weekly_active_users(_events(spark, data_dir))


def build_approx_daily_active_users(spark, data_dir):
    """Sketch-based estimate of distinct users per event date."""
    return approx_daily_active_users(_events(spark, data_dir))


def build_conversion_funnel(spark, data_dir):
    """Sessions reaching page view, add to cart and purchase in order, with rates."""
    return conversion_funnel(_events(spark, data_dir))


def build_cohort_retention(spark, data_dir):
    """Active users per weekly first-activity cohort and week offset."""
    return cohort_retention(_events(spark, data_dir))


def build_event_name_canonical(spark, data_dir):
    """Distinct events per raw event-name spelling with its canonical name and group."""
    return event_name_canonical(_events(spark, data_dir), packaged_seed(spark, "event_name_map", EVENT_NAME_MAP_TYPES))


def build_check_arrival_lag(spark, data_dir):
    """Per event date: volume, day-over-day change, worst lag and events later than two hours."""
    return check_arrival_lag(_events(spark, data_dir))


def build_latest_days(spark, data_dir):
    """The seven newest days of the daily events mart."""
    return latest_days(events_daily(_events(spark, data_dir)), 7)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) used by the tests
# ---------------------------------------------------------------------------------------------

UNIQUE_EVENTS_SQL = """
select * from app_events
qualify row_number() over (partition by event_id order by event_ingested_at) = 1
"""

STAGED_EVENTS_SQL = """
select event_id, user_id, event_at, event_ingested_at, cast(event_at as date) as event_date,
       lower(trim(event_name, ' ')) as event_name, lower(trim(platform, ' ')) as platform,
       coalesce(session_id, 'missing_session_' || cast(user_id as varchar)) as session_id
from app_events
"""

CLIENT_SESSIONS_SQL = """
with u as (""" + UNIQUE_EVENTS_SQL + """),
s as (select *, coalesce(session_id, 'missing_session_' || cast(user_id as varchar)) as sid from u)
select sid as session_id, min(event_at) as session_started_at, max(event_at) as session_ended_at,
       min(user_id) as user_id, min(lower(trim(platform, ' '))) as platform, count(*) as event_count
from s where sid is not null group by sid
"""

SESSION_KPIS_SQL = """
with s as (""" + CLIENT_SESSIONS_SQL + """)
select platform, count(*) as session_count,
       avg(epoch_us(session_ended_at) - epoch_us(session_started_at)) / 1e6 as avg_session_seconds,
       avg(event_count) as avg_events_per_session
from s group by platform
"""

SESSION_DURATIONS_SQL = """
with s as (""" + CLIENT_SESSIONS_SQL + """), d as (
  select session_id, epoch_us(session_ended_at) - epoch_us(session_started_at) as us from s)
select session_id, us as duration_micros,
       printf('%02d:%02d:%02d.%06d', us // 3600000000, (us % 3600000000) // 60000000,
              (us % 60000000) // 1000000, us % 1000000) as duration_text
from d
"""

SESSIONS_BY_USER_COUNTRY_SQL = """
with s as (""" + CLIENT_SESSIONS_SQL + """)
select upper(trim(u.country_code, ' ')) as country_code, count(*) as sessions,
       count(distinct s.user_id) as users
from s left join app_users u on s.user_id = u.user_id group by 1
"""

EVENTS_DAILY_SQL = """
select cast(event_at as date) as event_date, count(distinct event_id) as event_count,
       count(distinct user_id) as dau
from app_events group by 1
"""

DAILY_ACTIVE_USERS_SQL = """
select cast(event_at as date) as event_date, count(distinct user_id) as dau from app_events group by 1
"""

DAILY_EVENT_COUNTS_SQL = """
with u as (""" + UNIQUE_EVENTS_SQL + """)
select cast(event_at as date) as event_date, user_id,
       coalesce(session_id, 'missing_session_' || cast(user_id as varchar)) as session_id, count(*) as event_count
from u group by all
"""

WEEKLY_ACTIVE_USERS_SQL = """
with d as (select distinct cast(event_at as date) as event_date from app_events),
ud as (select distinct cast(event_at as date) as event_date, user_id from app_events where user_id is not null)
select d.event_date,
       (select count(*) from ud where ud.event_date = d.event_date) as dau,
       (select count(distinct user_id) from ud
         where ud.event_date between d.event_date - interval 6 day and d.event_date) as wau
from d
"""

SESSIONIZE_SQL = """
with u as (select event_id, user_id, event_at from (""" + UNIQUE_EVENTS_SQL + """) where user_id is not null),
g as (select *, lag(event_at) over (partition by user_id order by event_at, event_id) as prev from u),
f as (select *, prev is null or event_at - prev > interval 30 minute as is_session_start from g)
select event_id, user_id, event_at,
       cast(sum(cast(is_session_start as int)) over (partition by user_id order by event_at, event_id
            rows between unbounded preceding and current row) as int) as session_number,
       is_session_start
from f
"""

CONVERSION_FUNNEL_SQL = """
with e as (select coalesce(session_id, 'missing_session_' || cast(user_id as varchar)) as sid, event_at,
                  lower(trim(event_name, ' ')) as name from app_events),
t1 as (select sid, min(event_at) as t from e where sid is not null and name = 'page_view' group by 1),
t2 as (select e.sid, min(e.event_at) as t from e join t1 on e.sid = t1.sid
       where e.name = 'add_to_cart' and e.event_at > t1.t group by 1),
t3 as (select e.sid, min(e.event_at) as t from e join t2 on e.sid = t2.sid
       where e.name = 'purchase' and e.event_at > t2.t group by 1),
c as (select 1 as step_no, 'page_view' as step_name, (select count(*) from t1) as sessions
      union all select 2, 'add_to_cart', (select count(*) from t2)
      union all select 3, 'purchase', (select count(*) from t3))
select step_no, step_name, sessions,
  case when step_no = 1 then case when sessions > 0 then 1.0 end
       else sessions / nullif(lag(sessions) over (order by step_no), 0) end as rate_from_previous,
  sessions / nullif(first_value(sessions) over (order by step_no), 0) as rate_from_first
from c
"""

COHORT_RETENTION_SQL = """
with uw as (select distinct user_id, date_trunc('week', cast(event_at as date)) as wk
            from app_events where user_id is not null),
c as (select user_id, min(wk) as cohort_week from uw group by 1),
sz as (select cohort_week, count(*) as cohort_size from c group by 1),
a as (select c.cohort_week, cast(datediff('day', c.cohort_week, uw.wk) / 7 as int) as week_offset,
             count(*) as active_users
      from uw join c on uw.user_id = c.user_id group by 1, 2)
select cast(a.cohort_week as date) as cohort_week, week_offset, cohort_size, active_users,
       active_users / cohort_size as retention
from a join sz on a.cohort_week = sz.cohort_week
"""

EVENT_NAME_CANONICAL_SQL = """
with m(raw, canonical, grp) as (values ('ViewItem', 'view_item', 'commerce'), ('view-item', 'view_item', 'commerce'),
       ('AddToCart', 'add_to_cart', 'commerce'), ('Purchase', 'purchase', 'commerce')),
c as (select event_name, count(distinct event_id) as event_count from app_events group by 1)
select c.event_name as raw_event_name, coalesce(m.canonical, lower(trim(c.event_name, ' '))) as canonical_event_name,
       m.grp as event_group, c.event_count
from c left join m on c.event_name = m.raw
"""

ARRIVAL_LAG_SQL = """
with u as (select event_id, min(event_at) as event_at, min(event_ingested_at) as ing from app_events group by 1),
d as (select cast(event_at as date) as event_date, count(*) as event_count,
             max(epoch_us(ing) - epoch_us(event_at)) as mx,
             count(*) filter (where epoch_us(ing) - epoch_us(event_at) > 7200000000) as late_events
      from u group by 1)
select event_date, event_count, event_count - lag(event_count) over (order by event_date) as change_from_previous,
       cast(trunc(mx / 1000000) as bigint) as max_lag_seconds, late_events
from d
"""

LATEST_DAYS_SQL = """
select * from (""" + EVENTS_DAILY_SQL + """) order by event_date desc limit 7
"""


def user_sessions(events: DataFrame, event_name: str | None = None) -> DataFrame:
    """Per filled client session and user: start, end, start date and number of events,
    optionally for one cleaned event name only (e.g. page views). NULL keys group together."""
    ev = events if event_name is None else events.where(clean_lower("event_name") == F.lit(event_name))
    ev = unique_events(ev, ["user_id", "event_at", "session_id"])
    return (ev.groupBy(fill_session_id().alias("session_id"), "user_id")
            .agg(F.min("event_at").alias("session_started_at"), F.max("event_at").alias("session_ended_at"),
                 F.count("*").alias("event_count"))
            .withColumn("session_date", F.to_date("session_started_at")))


def gap_session_table(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per user and gap session: first event, last event and number of events."""
    from martkit.operators.sessions import gap_sessions
    ev = unique_events(events, ["user_id", "event_at"])
    return gap_sessions(sessionize(ev, gap_seconds=gap_minutes * 60)).select(
        "user_id", "session_start", "session_end", "event_count")


def stg_users(users: DataFrame) -> DataFrame:
    """Typed users with the country upper-cased and trimmed."""
    return users.select("user_id", F.col("signup_at").cast("timestamp_ntz"), clean_upper("country_code").alias("country_code"))


def build_user_page_view_sessions(spark, data_dir):
    """Page-view totals per filled client session and user."""
    return user_sessions(_events(spark, data_dir), "page_view")


def build_gap_sessions(spark, data_dir):
    """One row per user and gap session."""
    return gap_session_table(_events(spark, data_dir))


def build_stg_users(spark, data_dir):
    """Typed app users with cleaned country."""
    return stg_users(read_raw(spark, data_dir, "app_users"))


USER_PAGE_VIEW_SESSIONS_SQL = """
with u as (select * from app_events where lower(trim(event_name, ' ')) = 'page_view'
           qualify row_number() over (partition by event_id order by event_ingested_at) = 1)
select coalesce(session_id, 'missing_session_' || cast(user_id as varchar)) as session_id, user_id,
       min(event_at) as session_started_at, max(event_at) as session_ended_at, count(*) as event_count,
       cast(min(event_at) as date) as session_date
from u group by 1, 2
"""

GAP_SESSIONS_SQL = """
with s as (""" + SESSIONIZE_SQL + """)
select user_id, min(event_at) as session_start, max(event_at) as session_end, count(*) as event_count
from s group by user_id, session_number
"""

STG_USERS_SQL = """
select user_id, signup_at, upper(trim(country_code, ' ')) as country_code from app_users
"""
