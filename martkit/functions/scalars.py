"""Scalar helpers: text clean-up, status mapping, money, keys, dates, durations and validators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"

# Canonical order statuses and the raw spellings that map to each (compared lower-cased,
# without trimming); every other value, NULL included, maps to 'unknown'.
ORDER_STATUS_SPELLINGS = {
    "placed": ["placed", "created", "new"],
    "paid": ["paid", "captured"],
    "cancelled": ["cancelled", "canceled"],
    "shipped": ["shipped", "in_transit"],
    "delivered": ["delivered", "complete"],
}

# Plan codes: two to eight upper-case ASCII letters, an underscore, exactly two digits.
PLAN_CODE_PATTERN = r"^[A-Z]{2,8}_[0-9]{2}\z"
# Positive-integer text: one or more ASCII digits and nothing else ('0' passes).
POSITIVE_INT_PATTERN = r"^[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def literal(value) -> Column:
    """A literal for a value read back from a table. Zone-less timestamps are passed as text and
    cast, so the driver's local time zone can never shift them; other values pass through."""
    if isinstance(value, dt.datetime):
        return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    return F.lit(value)


def money(c: str | Column) -> Column:
    """Cast to the money type, ``decimal(18,2)``."""
    return _col(c).cast(MONEY)


def clean_lower(c: str | Column) -> Column:
    """``lower(trim(c))``; trim removes leading and trailing spaces; NULL stays NULL."""
    return F.lower(F.trim(_col(c)))


def clean_upper(c: str | Column) -> Column:
    return F.upper(F.trim(_col(c)))


def normalize_status(c: str | Column) -> Column:
    """Map a raw order status to its canonical value, case-insensitively and without trimming."""
    low = F.lower(_col(c))
    expr = None
    for canonical, spellings in ORDER_STATUS_SPELLINGS.items():
        cond = low.isin(*spellings)
        expr = F.when(cond, F.lit(canonical)) if expr is None else expr.when(cond, F.lit(canonical))
    return expr.otherwise(F.lit("unknown"))


def fill_session_id(session_id: str | Column = "session_id", user_id: str | Column = "user_id") -> Column:
    """A NULL client session becomes ``missing_session_<user_id>`` (NULL when the user is NULL)."""
    return F.coalesce(_col(session_id),
                      F.concat(F.lit("missing_session_"), _col(user_id).cast("string")))


def cents_to_currency(c: str | Column, scale: int = 2) -> Column:
    """Integer cents to currency units, rounded to ``scale`` decimals, as decimal."""
    return F.round(_col(c).cast("decimal(20,0)") / F.lit(100).cast("decimal(3,0)"), scale).cast(
        f"decimal(18,{scale})")


def month_start(c: str | Column) -> Column:
    return F.trunc(_col(c), "month")


def week_start(c: str | Column) -> Column:
    """Monday on or before the date."""
    return F.trunc(_col(c).cast("date"), "week")


def surrogate_key(*cols: str | Column) -> Column:
    """Stable hash text of several columns.

    Each value is rendered as text and prefixed with its length, and NULL gets a marker that no
    rendered value can produce, so NULL, '' and 0 never collide and column boundaries cannot
    shift. The digest is SHA-256 over that encoding."""
    parts = []
    for c in cols:
        text = _col(c).cast("string")
        parts.append(F.when(text.isNull(), F.lit("N")).otherwise(
            F.concat(F.lit("V"), F.length(text).cast("string"), F.lit(":"), text)))
    return F.sha2(F.concat_ws("|", *parts), 256)


def epoch_micros(c: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp, independent of the session
    time zone (casting to a zoned timestamp would shift values around daylight-saving changes)."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                            _col(c).cast("timestamp_ntz"))


def micros_between(start: str | Column, end: str | Column) -> Column:
    return F.timestamp_diff("MICROSECOND", _col(start).cast("timestamp_ntz"), _col(end).cast("timestamp_ntz"))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (truncated toward zero), zone-independent."""
    return F.timestamp_diff("SECOND", _col(start).cast("timestamp_ntz"), _col(end).cast("timestamp_ntz"))


def format_duration(start: str | Column, end: str | Column) -> Column:
    """Elapsed time as ``HH:MM:SS.ffffff``; hours have at least two digits and may exceed 23."""
    return duration_text(micros_between(start, end))


def duration_text(micros: Column) -> Column:
    sign = F.when(micros < 0, F.lit("-")).otherwise(F.lit(""))
    m = F.abs(micros)
    hours = F.floor(m / F.lit(3_600_000_000))
    minutes = F.floor((m % F.lit(3_600_000_000)) / F.lit(60_000_000))
    seconds = F.floor((m % F.lit(60_000_000)) / F.lit(1_000_000))
    frac = m % F.lit(1_000_000)
    return F.concat(sign, F.format_string("%02d:%02d:%02d.%06d", hours, minutes, seconds, frac))


def load_stamp(df: DataFrame, as_of: str, tz: str = "Asia/Seoul", col: str = "last_updated") -> DataFrame:
    """Add ``col``: the UTC run instant ``as_of`` as wall-clock time in zone ``tz`` (zone-less)."""
    instant = F.to_utc_timestamp(F.lit(as_of).cast("timestamp_ntz").cast("string"), "UTC")
    return df.withColumn(col, F.from_utc_timestamp(instant, tz).cast("timestamp_ntz"))


def date_spine(spark: SparkSession, start: str, end: str, grain: str = "day", col: str = "date_day") -> DataFrame:
    """One row per calendar period from ``start`` to ``end`` inclusive (day, week or month)."""
    step = {"day": "1 day", "week": "7 days", "month": "1 month"}[grain]
    return spark.range(1).select(F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"),
                                                      F.expr(f"interval {step}"))).alias(col))


def is_positive_int(c: str | Column) -> Column:
    return _col(c).rlike(POSITIVE_INT_PATTERN)


def is_valid_plan_code(c: str | Column) -> Column:
    return _col(c).rlike(PLAN_CODE_PATTERN)


def register_sql_functions(spark: SparkSession) -> None:
    """Make the validators callable from SQL as ``is_positive_int(x)`` and ``is_valid_plan_code(x)``, and
    the share of a monthly amount that falls on some days of a month as ``prorated_amount(amount, days,
    month)``, rounded to cents with halves away from zero."""
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION prorated_amount(amount DECIMAL(18,2), days INT, month DATE) RETURNS DECIMAL(18,2) "
              "RETURN CAST(ROUND(amount * days / DAY(LAST_DAY(month)), 2) AS DECIMAL(18,2))")
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION is_positive_int(value STRING) RETURNS BOOLEAN "
              f"RETURN value RLIKE '{POSITIVE_INT_PATTERN.replace(chr(92), chr(92) * 2)}'")
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION is_valid_plan_code(value STRING) RETURNS BOOLEAN "
              f"RETURN value RLIKE '{PLAN_CODE_PATTERN.replace(chr(92), chr(92) * 2)}'")
