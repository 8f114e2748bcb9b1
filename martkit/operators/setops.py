"""Set operations: stacking relations by name, multiset differences and distinct keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_relations(frames: dict[str, DataFrame], source_column: str = "source_relation") -> DataFrame:
    """Stack relations by column name, NULL-filling missing columns, and tag each row's origin.
    Columns appear in first-seen order after the tag."""
    out = None
    for name, df in frames.items():
        tagged = df.select(F.lit(name).alias(source_column), *df.columns)
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def table_diff(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Rows whose copy counts differ between two tables, compared as multisets of whole rows
    (NULL equal to NULL): ``side`` is 'unexpected' when ``actual`` has more copies and 'missing'
    when ``expected`` has more; ``copies`` is the difference. Each side is counted per distinct
    row with a map-side combine, then the two counts are joined NULL-safely."""
    cols = actual.columns
    a = actual.groupBy(*cols).agg(F.count("*").alias("_a"))
    e = (expected.select(*[F.col(c).alias(f"_e{i}") for i, c in enumerate(cols)])
         .groupBy(*[f"_e{i}" for i in range(len(cols))]).agg(F.count("*").alias("_e")))
    cond = [F.col(c).eqNullSafe(F.col(f"_e{i}")) for i, c in enumerate(cols)]
    j = a.join(e, cond, "full_outer")
    vals = [F.coalesce(F.col(c), F.col(f"_e{i}")).alias(c) for i, c in enumerate(cols)]
    diff = F.coalesce(F.col("_a"), F.lit(0)) - F.coalesce(F.col("_e"), F.lit(0))
    return (j.select(*vals, diff.alias("_d")).where(F.col("_d") != 0)
            .select(F.when(F.col("_d") > 0, F.lit("unexpected")).otherwise(F.lit("missing")).alias("side"),
                    F.abs("_d").cast("bigint").alias("copies"), *cols))


def distinct_keys(df: DataFrame, key: str | Sequence[str], as_of: str | None = None,
                  stamp_column: str = "as_of_date") -> DataFrame:
    """One row per distinct non-NULL key, optionally stamped with a date, kept distributed so a
    downstream load can run per key without a driver loop."""
    keys = [key] if isinstance(key, str) else list(key)
    nn = None
    for k in keys:
        nn = F.col(k).isNotNull() if nn is None else nn & F.col(k).isNotNull()
    out = df.select(*keys).where(nn).distinct()
    return out if as_of is None else out.withColumn(stamp_column, F.lit(as_of).cast("date"))


def seed_lookup(df: DataFrame, seed: DataFrame, on: str, seed_key: str, mapped: dict[str, str],
                fallback: dict[str, Column] | None = None) -> DataFrame:
    """Map raw values to canonical ones through a small lookup (a seed), matching the stored
    value exactly. ``mapped`` names the seed columns to bring in (seed column -> output column);
    unmatched rows get ``fallback[output]`` when given, else NULL."""
    cols = [F.col(seed_key).alias("_seed_key")] + [F.col(c).alias(f"_seed_{c}") for c in mapped]
    joined = df.join(seed.select(*cols), df[on] == F.col("_seed_key"), "left")
    fallback = fallback or {}
    out = [F.col(c) for c in df.columns if c not in mapped.values()]
    for c, name in mapped.items():
        out.append(F.coalesce(F.col(f"_seed_{c}"), fallback.get(name, F.lit(None))).alias(name))
    return joined.select(*out)
