"""Keep one row per key.

These are aggregations rather than ``row_number()`` windows: ``max(struct(order, rest))`` is
combined map-side before the shuffle, so a key holding a large share of the rows is reduced on
every task first instead of landing whole on one task, and the struct comparison gives a total
order (ties on the ordering columns fall back to the remaining columns), so the pick is
deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _as_list(x: str | Sequence[str]) -> list[str]:
    return [x] if isinstance(x, str) else list(x)


def _pick(df: DataFrame, key: str | Sequence[str], order_by: str | Sequence[str], newest: bool) -> DataFrame:
    keys, order = _as_list(key), _as_list(order_by)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)],
                      *[F.col(c).alias(f"r{i}") for i, c in enumerate(rest)])
    agg = F.max(packed) if newest else F.min(packed)
    picked = df.groupBy(*keys).agg(agg.alias("_pick"))
    out = [F.col(f"_pick.o{i}").alias(c) for i, c in enumerate(order)]
    out += [F.col(f"_pick.r{i}").alias(c) for i, c in enumerate(rest)]
    by_name = {c: e for c, e in zip(order + rest, out)}
    return picked.select(*[F.col(c) if c in keys else by_name[c] for c in df.columns])


def latest_per_key(df: DataFrame, key: str | Sequence[str], order_by: str | Sequence[str]) -> DataFrame:
    """The row with the greatest ``order_by`` per key, as a replacing table engine keeps it."""
    return _pick(df, key, order_by, newest=True)


def earliest_per_key(df: DataFrame, key: str | Sequence[str], order_by: str | Sequence[str]) -> DataFrame:
    """The row with the smallest ``order_by`` per key (e.g. the first delivery of an event)."""
    return _pick(df, key, order_by, newest=False)


def one_per_key(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """One row per key where rows sharing a key are copies in every column the caller keeps.

    Plain ``dropDuplicates`` is the cheapest form (a hash aggregate with a map-side combine);
    which copy survives does not matter because they are equal."""
    return df.dropDuplicates(_as_list(key))
