"""Type-2 (SCD2) history: versions valid over ``[valid_from, valid_to)``.

Two snapshot strategies, each a pure function giving the next history after one run:

* ``snapshot_check``     - a new version when any watched column changes (NULL-safe)
* ``snapshot_timestamp`` - a new version whenever ``updated_at`` advances

A changed key closes its open row at the change time and opens a new one; a new key opens a row;
a key missing from the source stays open; replaying a run changes nothing.

Replaying a feed one run per day with these functions is exact but costs one job per day. The
``replay_*`` functions compute the same final history in a single pass: they reduce the feed to
what each daily run would see (one row per key and day) and compare each day with the previous
one in a per-key window, whose size is the number of days a key changed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from martkit.operators.incremental import BatchRejected, validate_batch_keys


def _as_list(x: str | Sequence[str]) -> list[str]:
    return [x] if isinstance(x, str) else list(x)


def _apply(history: DataFrame | None, current: DataFrame, key: list[str], changed: Column, change_time: Column,
           value_cols: list[str], from_col: str, to_col: str) -> DataFrame:
    validate_batch_keys(current, key)
    cur = current.select(*key, *value_cols, change_time.cast("timestamp_ntz").alias("_t"))
    if history is None:
        return cur.select(*key, *value_cols, F.col("_t").alias(from_col), F.lit(None).cast("timestamp_ntz").alias(to_col))
    hist_cols = history.columns
    open_rows = history.where(F.col(to_col).isNull())
    closed = history.where(F.col(to_col).isNotNull())
    tracked = [c for c in value_cols if c in hist_cols]
    o = open_rows.select(*key, *[F.col(c).alias(f"_o_{c}") for c in tracked], F.col(from_col).alias("_o_from"))
    j = cur.join(o, key, "left")
    is_new = F.col("_o_from").isNull()
    flag = is_new | F.coalesce(changed, F.lit(False))
    j = j.withColumn("_open_new", flag)
    opened = j.where("_open_new").select(*key, *value_cols, F.col("_t").alias(from_col),
                                         F.lit(None).cast("timestamp_ntz").alias(to_col))
    closing = j.where(F.col("_open_new") & ~is_new).select(*key, F.col("_t").alias("_close_at"))
    still = (open_rows.join(closing, key, "left")
             .withColumn(to_col, F.coalesce(F.col("_close_at"), F.col(to_col))).drop("_close_at"))
    return closed.unionByName(still.select(*hist_cols)).unionByName(opened.select(*hist_cols))


def snapshot_check(history: DataFrame | None, current: DataFrame, key: str | Sequence[str],
                   check_cols: Sequence[str], updated_at: str | None = None, as_of: str | None = None,
                   from_col: str = "valid_from", to_col: str = "valid_to") -> DataFrame:
    """One run of the check strategy. ``current`` holds one row per key (repeats are refused).
    The change time is ``updated_at`` when given, else ``as_of``. Columns of ``current`` that
    the history does not keep (such as ``updated_at``) are only read, not stored."""
    keys = _as_list(key)
    value_cols = [c for c in current.columns if c not in keys]
    diff = None
    for c in check_cols:
        d = ~F.col(c).eqNullSafe(F.col(f"_o_{c}"))
        diff = d if diff is None else diff | d
    if updated_at is None and as_of is None:
        raise BatchRejected("give updated_at or as_of for the change time")
    t = F.col(updated_at) if updated_at else F.lit(as_of)
    return _apply(history, current, keys, diff, t, value_cols, from_col, to_col)


def snapshot_timestamp(history: DataFrame | None, current: DataFrame, key: str | Sequence[str],
                       updated_at: str, from_col: str = "valid_from", to_col: str = "valid_to") -> DataFrame:
    """One run of the timestamp strategy: a new version when ``updated_at`` is strictly later
    than the open version's ``valid_from``, whether or not any value changed."""
    keys = _as_list(key)
    value_cols = [c for c in current.columns if c not in keys]
    advanced = F.col(updated_at).cast("timestamp_ntz") > F.col("_o_from")
    return _apply(history, current, keys, advanced, F.col(updated_at), value_cols, from_col, to_col)


def snapshot_as_of(history: DataFrame, as_of: str | None = None, from_col: str = "valid_from",
                   to_col: str = "valid_to") -> DataFrame:
    """The state at an instant, or the open rows when none is given (NULL or sentinel ends)."""
    from martkit.operators.temporal import state_as_of
    return state_as_of(history, as_of, from_col, to_col)


def replay_check_daily(feed: DataFrame, key: str | Sequence[str], updated_at: str, check_cols: Sequence[str],
                       value_cols: Sequence[str], from_col: str = "valid_from", to_col: str = "valid_to",
                       runs: bool = False) -> DataFrame:
    """The history left by running ``snapshot_check`` once per calendar day of ``updated_at``,
    in order, each run seeing per key the row with the greatest ``updated_at`` up to that day's
    end. Changes within one day collapse to the day's last row. With ``runs``, the days of the runs
    that opened and closed a version are added as ``opened_on`` and ``closed_on``."""
    keys = _as_list(key)
    packed = F.struct(F.col(updated_at).alias("_u"), *[F.col(c) for c in value_cols])
    day_last = (feed.groupBy(*keys, F.to_date(updated_at).alias("_day")).agg(F.max(packed).alias("_r"))
                .select(*keys, "_day", F.col("_r._u").alias(from_col), *[F.col(f"_r.{c}").alias(c) for c in value_cols]))
    w = Window.partitionBy(*keys).orderBy("_day")
    diff = None
    for c in check_cols:
        d = ~F.col(c).eqNullSafe(F.lag(c).over(w))
        diff = d if diff is None else diff | d
    versions = (day_last.withColumn("_keep", F.lag("_day").over(w).isNull() | diff)
                .where("_keep").drop("_keep"))
    return _with_ends(versions, keys, value_cols, from_col, to_col, runs)


def replay_timestamp_daily(feed: DataFrame, key: str | Sequence[str], updated_at: str, loaded_at: str,
                           value_cols: Sequence[str], from_col: str = "valid_from",
                           to_col: str = "valid_to", runs: bool = False) -> DataFrame:
    """The history left by running ``snapshot_timestamp`` once per calendar day of ``loaded_at``,
    in order, each run seeing the rows loaded by that day's end. A row loaded late with an older
    ``updated_at`` than the open version is never recorded. ``runs`` is as in ``replay_check_daily``."""
    keys = _as_list(key)
    packed = F.struct(F.col(updated_at).alias("_u"), *[F.col(c) for c in value_cols])
    day_best = (feed.groupBy(*keys, F.to_date(loaded_at).alias("_day")).agg(F.max(packed).alias("_r"))
                .select(*keys, "_day", F.col("_r._u").alias(from_col), *[F.col(f"_r.{c}").alias(c) for c in value_cols]))
    w = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.max(from_col).over(w)
    versions = (day_best.withColumn("_seen", seen)
                .where(F.col("_seen").isNull() | (F.col(from_col) > F.col("_seen"))).drop("_seen"))
    return _with_ends(versions, keys, value_cols, from_col, to_col, runs)


def _with_ends(versions: DataFrame, keys: list[str], value_cols: Sequence[str], from_col: str, to_col: str, runs: bool) -> DataFrame:
    """Close each version where the key's next one begins."""
    following = Window.partitionBy(*keys).orderBy(from_col)
    days = [F.col("_day").alias("opened_on"), F.lead("_day").over(following).alias("closed_on")] if runs else []
    return versions.select(*keys, *value_cols, from_col, F.lead(from_col).over(following).alias(to_col), *days)
