"""Incremental table maintenance as pure functions from (target, batch) to the next table state.

Each strategy states how a batch changes a table; writers in ``martkit.sinks`` persist the
result. Keeping the state transition pure makes every strategy testable against a full rebuild
and makes reruns safe: applying the same batch twice gives the same table (except for plain
appends and additive merges, which by definition add again).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martkit.functions.scalars import literal


class BatchRejected(Exception):
    """A batch that would corrupt the target (bad keys, rows outside the declared range,
    incompatible types) is refused before anything is written."""


def _as_list(x: str | Sequence[str]) -> list[str]:
    return [x] if isinstance(x, str) else list(x)


def align_to(batch: DataFrame, schema: StructType) -> DataFrame:
    """Match columns by name into the target's order and types (missing ones are NULL)."""
    have = set(batch.columns)
    return batch.select(*[(F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
                          for f in schema.fields])


def incremental_append(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Add the batch with no deduplication (rerunning a batch adds its rows again)."""
    return target.unionByName(align_to(batch, target.schema))


def truncate_insert(target_schema: StructType, batch: DataFrame) -> DataFrame:
    """Replace every row with the batch, keeping the target's declared column order and types."""
    return align_to(batch, target_schema)


def validate_batch_keys(batch: DataFrame, key: str | Sequence[str]) -> None:
    """Refuse a batch whose key is missing, NULL or repeated, checked with one aggregate."""
    keys = _as_list(key)
    missing = [k for k in keys if k not in batch.columns]
    if missing:
        raise BatchRejected(f"batch lacks key columns {missing}")
    any_null = None
    for k in keys:
        any_null = F.col(k).isNull() if any_null is None else any_null | F.col(k).isNull()
    stats = batch.agg(F.count_if(any_null).alias("nulls"), F.count_if(~any_null).alias("keyed"),
                      F.count_distinct(*[F.col(k) for k in keys]).alias("distinct")).first()
    if stats["nulls"]:
        raise BatchRejected(f"batch has {stats['nulls']} rows with a NULL key")
    if stats["distinct"] != stats["keyed"]:
        raise BatchRejected(f"batch repeats keys: {stats['keyed']} rows, {stats['distinct']} distinct keys")


def merge_upsert(target: DataFrame, batch: DataFrame, key: str | Sequence[str], validate: bool = True) -> DataFrame:
    """Matched keys take the batch row, new keys are inserted, other target rows stay.

    Expressed as an anti join of the target against the batch keys plus the batch, which is what
    a MERGE does on storage without row-level updates."""
    keys = _as_list(key)
    missing = [k for k in keys if k not in target.columns]
    if missing:
        raise BatchRejected(f"target lacks key columns {missing}")
    if validate:
        validate_batch_keys(batch, keys)
    aligned = align_to(batch, target.schema)
    kept = target.join(aligned.select(*keys), keys, "left_anti")
    return kept.unionByName(aligned).select(*target.columns)


def delete_insert(target: DataFrame, batch: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Remove every target row whose key occurs in the batch, then insert the whole batch.
    Keys may repeat on both sides."""
    keys = _as_list(key)
    aligned = align_to(batch, target.schema)
    kept = target.join(aligned.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(aligned).select(*target.columns)


def insert_overwrite(target: DataFrame, batch: DataFrame, partition_col: str) -> DataFrame:
    """Replace the partitions present in the batch; other partitions are untouched."""
    aligned = align_to(batch, target.schema)
    kept = target.join(aligned.select(partition_col).distinct(), partition_col, "left_anti")
    return kept.unionByName(aligned).select(*target.columns)


def replace_where(target: DataFrame, batch: DataFrame, predicate: Column) -> DataFrame:
    """Replace the rows matching ``predicate`` with the batch. An empty batch clears the range;
    a batch row outside the range is refused."""
    outside = batch.where(~F.coalesce(predicate, F.lit(False))).limit(1).collect()
    if outside:
        raise BatchRejected(f"batch row outside the replaced range: {outside[0].asDict()}")
    return target.where(~F.coalesce(predicate, F.lit(False))).unionByName(align_to(batch, target.schema))


def update_where(target: DataFrame, predicate: Column, assignments: dict[str, Column]) -> DataFrame:
    """Set columns on rows where ``predicate`` is true; false or NULL keeps every value."""
    hit = F.coalesce(predicate, F.lit(False))
    types = {f.name: f.dataType for f in target.schema.fields}
    return target.withColumns({c: F.when(hit, v.cast(types[c])).otherwise(F.col(c)) for c, v in assignments.items()})


def read_cursor(target: DataFrame | None, cursor_col: str, fallback: str = "1900-01-01 00:00:00"):
    """The target's newest cursor value as one scalar (a one-row aggregate), or ``fallback`` for
    an empty or missing target. Used as a literal it prunes the source scan."""
    if target is None:
        return F.lit(fallback).cast("timestamp_ntz")
    value = target.agg(F.max(cursor_col)).first()[0]
    dtype = target.schema[cursor_col].dataType
    return F.lit(fallback).cast(dtype) if value is None else literal(value).cast(dtype)


def evolve_schema(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Append the batch; new batch columns join the schema at the end, NULL for existing rows.
    A column whose type differs between target and batch is refused."""
    t_types = {f.name: f.dataType for f in target.schema.fields}
    changed = [f.name for f in batch.schema.fields if f.name in t_types and f.dataType != t_types[f.name]]
    if changed:
        raise BatchRejected(f"type change in columns {changed}")
    new_cols = [c for c in batch.columns if c not in t_types]
    order = target.columns + new_cols
    return target.unionByName(batch, allowMissingColumns=True).select(*order)


def additive_merge(totals: DataFrame, batch: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Fold partial sums and counts into stored totals per key (NULL keys match NULL keys),
    as a summing table engine would; equal to aggregating everything at once."""
    both = totals.select(*keys, *measures).unionByName(batch.select(*keys, *measures))
    return both.groupBy(*keys).agg(*[F.sum(m).cast(totals.schema[m].dataType).alias(m) for m in measures])


def split_by_age(df: DataFrame, date_col: str, as_of: str, keep_days: int) -> tuple[DataFrame, DataFrame]:
    """Rows still kept in detail (``date >= as_of - keep_days``) and rows that have expired."""
    cutoff = F.date_sub(F.lit(as_of).cast("date"), keep_days)
    return df.where(F.col(date_col) >= cutoff), df.where(F.col(date_col) < cutoff)


def incremental_by_cursor(target: DataFrame | None, source: DataFrame, cursor_col: str, key: str | Sequence[str],
                          lookback=None, fallback: str = "1900-01-01 00:00:00") -> DataFrame:
    """Next state of a target loaded by cursor: read source rows whose ``cursor_col`` is at or
    after the target's newest value minus ``lookback`` (an interval expression such as
    ``"INTERVAL 2 HOURS"``, or None) and upsert them by ``key``. A missing or empty target falls
    back to ``fallback``, i.e. a full build."""
    cursor = read_cursor(target, cursor_col, fallback)
    if lookback is not None:
        cursor = cursor - F.expr(lookback)
    batch = source.where(F.col(cursor_col) >= cursor)
    return batch if target is None else merge_upsert(target, batch, key)
