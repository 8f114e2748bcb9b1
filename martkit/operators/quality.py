"""Data-quality checks.

A check returns its failing rows (no rows means it passes), except the profiles at the end,
which return a small summary. ``quality_report`` turns any set of checks into one
pass / warn / error row each, counting failures with distributed aggregates only.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _as_list(x: str | Sequence[str]) -> list[str]:
    return [x] if isinstance(x, str) else list(x)


# ---------------------------------------------------------------------------------------------
# Row checks: each returns the failing rows
# ---------------------------------------------------------------------------------------------

def check_not_null(df: DataFrame, cols: str | Sequence[str]) -> DataFrame:
    """Rows with a NULL in any listed column."""
    cond = None
    for c in _as_list(cols):
        cond = F.col(c).isNull() if cond is None else cond | F.col(c).isNull()
    return df.where(cond)


def check_unique(df: DataFrame, cols: str | Sequence[str], count_col: str = "n_records") -> DataFrame:
    """Non-NULL keys that occur on more than one row, with how often. Counting combines map-side,
    so a heavily repeated key does not gather on one task."""
    keys = _as_list(cols)
    nn = None
    for c in keys:
        nn = F.col(c).isNotNull() if nn is None else nn & F.col(c).isNotNull()
    return (df.where(nn).groupBy(*keys).agg(F.count("*").alias(count_col))
            .where(F.col(count_col) > 1))


def check_accepted_values(df: DataFrame, col: str | Column, values: Sequence[str], name: str = "value",
                          count_col: str | None = "n_records") -> DataFrame:
    """Distinct non-NULL values outside the accepted list, with their row counts (or the failing
    rows themselves when ``count_col`` is None)."""
    c = F.col(col) if isinstance(col, str) else col
    bad = df.where(c.isNotNull() & ~c.isin(*values))
    if count_col is None:
        return bad
    return bad.groupBy(c.alias(name)).agg(F.count("*").alias(count_col))


def check_relationships(child: DataFrame, col: str, parent: DataFrame, field_name: str) -> DataFrame:
    """Child rows whose non-NULL foreign key has no parent row (an anti join)."""
    keys = parent.select(F.col(field_name).alias("_parent_key")).distinct()
    return (child.where(F.col(col).isNotNull())
            .join(keys, F.col(col) == F.col("_parent_key"), "left_anti"))


def check_expression(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where a rule is false; a rule that evaluates to NULL passes."""
    return df.where(~F.coalesce(predicate, F.lit(True)))


def check_not_future(df: DataFrame, col: str, as_of: str) -> DataFrame:
    """Rows stamped strictly after the check time."""
    return df.where(F.col(col) > F.lit(as_of).cast(df.schema[col].dataType))


# ---------------------------------------------------------------------------------------------
# Reports
# ---------------------------------------------------------------------------------------------

@dataclass
class Check:
    """One configured test: its failing rows, how to count them (``fail_calc``, default the row
    count), an optional ``where`` filter applied to the failing rows first, and how severe a
    failure is. ``warn_if`` / ``error_if`` are thresholds on the failure count."""
    name: str
    failing_rows: DataFrame
    severity: str = "error"
    fail_calc: Column | None = None
    warn_if: int = 0
    error_if: int = 0
    where: Column | None = None
    meta: dict = field(default_factory=dict)


def quality_report(checks: Sequence[Check]) -> DataFrame:
    """One row per check: ``test_name``, ``failures`` and ``status``.

    Each check's failures are counted by a one-row aggregate; the aggregates are stacked, so the
    report is one distributed job and nothing but the counts reaches the driver. A severity-error
    check over its ``error_if`` threshold is 'error', a failing warn check is 'warn' (a warn check
    never errors), else 'pass'."""
    parts = []
    for chk in checks:
        calc = chk.fail_calc if chk.fail_calc is not None else F.count(F.lit(1))
        sev = "warn" if chk.severity == "warn" else "error"
        failures = F.coalesce(calc.cast("bigint"), F.lit(0).cast("bigint"))
        rows = chk.failing_rows if chk.where is None else chk.failing_rows.where(chk.where)
        parts.append(rows.agg(failures.alias("failures")).select(
            F.lit(chk.name).alias("test_name"), "failures", F.lit(sev).alias("_sev"),
            F.lit(chk.warn_if).alias("_warn_if"), F.lit(chk.error_if).alias("_error_if")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    status = (F.when((F.col("_sev") == "error") & (F.col("failures") > F.col("_error_if")), F.lit("error"))
              .when(F.col("failures") > F.col("_warn_if"), F.lit("warn"))
              .otherwise(F.lit("pass")))
    return out.select("test_name", "failures", status.alias("status"))


def store_failures(failing_rows: DataFrame, path: str) -> str:
    """Save all failing rows of a check for triage, replacing the previous copy."""
    failing_rows.write.mode("overwrite").parquet(path)
    return path


class ContractViolation(Exception):
    """Raised when a model breaks its published contract or a gating test errors."""


def enforce_contract(df: DataFrame, contract: StructType | str, not_null: Sequence[str] = ()) -> DataFrame:
    """Compare a model with its contract, one row per rule: ``columns`` (names and order),
    ``types``, and ``not_null_<col>`` for each required column (violations = NULL rows, counted
    in a single aggregate). ``passed`` is ``violations = 0``."""
    spark = df.sparkSession
    want = StructType.fromDDL(contract) if isinstance(contract, str) else contract
    got_names, want_names = df.columns, [f.name for f in want.fields]
    columns_bad = int(got_names != want_names)
    got_types = {f.name: f.dataType for f in df.schema.fields}
    types_bad = int(any(got_types.get(f.name) != f.dataType for f in want.fields))
    rules = spark.createDataFrame([("columns", columns_bad), ("types", types_bad)], "rule string, violations bigint")
    if not_null:
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in not_null])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(f"not_null_{c}").alias("rule"), F.col(c).cast("bigint").alias("violations"))
            for c in not_null])).alias("r")).select("r.rule", "r.violations")
        rules = rules.unionByName(stacked)
    return rules.withColumn("passed", F.col("violations") == 0)


def assert_contract(report: DataFrame) -> None:
    """Refuse to publish when any contract rule failed."""
    failed = [r["rule"] for r in report.where(~F.col("passed")).select("rule").collect()]
    if failed:
        raise ContractViolation(f"contract rules failed: {failed}")


def presence_gate(df: DataFrame, probe: DataFrame, on_empty: str = "empty") -> DataFrame:
    """Publish ``df`` only when ``probe`` has a row; otherwise return zero rows with the same
    schema (``on_empty='empty'``) or stop (``'fail'``). The probe is tested with a one-row
    lookup, not a count."""
    if probe.isEmpty():
        if on_empty == "fail":
            raise ContractViolation("probe data has not arrived")
        return df.limit(0)
    return df


def check_freshness(sources: dict[str, tuple[DataFrame, str]], as_of: str, warn_after_seconds: int,
                    error_after_seconds: int) -> DataFrame:
    """Age of each source's newest load time at ``as_of``: ``error`` strictly over the error age,
    ``warn`` strictly over the warn age, else ``pass``; an empty source is an error."""
    t = F.lit(as_of).cast("timestamp_ntz")
    parts = []
    for name, (df, col) in sources.items():
        parts.append(df.agg(F.max(F.col(col).cast("timestamp_ntz")).alias("max_loaded_at"))
                     .select(F.lit(name).alias("source_name"), "max_loaded_at"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    age = F.timestamp_diff("SECOND", F.col("max_loaded_at"), t)

    def older_than(seconds: int) -> Column:  # to the microsecond, unlike the age in whole seconds
        return F.col("max_loaded_at") < t - F.expr(f"INTERVAL {seconds} SECONDS")

    return (out.withColumn("age_seconds", age)
            .withColumn("status", F.when(F.col("max_loaded_at").isNull(), F.lit("error"))
                        .when(older_than(error_after_seconds), F.lit("error"))
                        .when(older_than(warn_after_seconds), F.lit("warn"))
                        .otherwise(F.lit("pass"))))


def check_merge_key(sides: dict[str, DataFrame], key: str) -> DataFrame:
    """Per side: rows, non-NULL keys, distinct keys, whether the side has the key column and
    whether the key is unique there."""
    parts = []
    for name, df in sides.items():
        if key in df.columns:
            agg = df.agg(F.count("*").alias("row_count"), F.count(key).alias("non_null_keys"),
                         F.count_distinct(key).alias("distinct_keys")).withColumn("has_key", F.lit(True))
        else:
            agg = df.agg(F.count("*").alias("row_count")).withColumns(
                {"non_null_keys": F.lit(0).cast("bigint"), "distinct_keys": F.lit(0).cast("bigint"),
                 "has_key": F.lit(False)})
        parts.append(agg.select(F.lit(name).alias("side"), "row_count", "non_null_keys", "distinct_keys", "has_key"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("key_is_unique", F.col("has_key") & (F.col("distinct_keys") == F.col("row_count")))


def check_fanout(sides: dict[str, DataFrame], key: str, measure: Column, money_type: str = "decimal(18,2)") -> DataFrame:
    """Row count, distinct keys and the measure's total on each side of a join, to spot a join
    that multiplied rows."""
    parts = []
    for name, df in sides.items():
        parts.append(df.agg(F.count("*").alias("row_count"), F.count_distinct(key).alias("distinct_orders"),
                            F.sum(measure).cast(money_type).alias("revenue_total"))
                     .select(F.lit(name).alias("side"), "row_count", "distinct_orders", "revenue_total"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def join_fanout_profile(left: DataFrame, right: DataFrame, key: str, measure: Column, name: str = "after",
                        money_type: str = "decimal(18,2)") -> DataFrame:
    """Row count, distinct keys and measure total of ``left`` inner-joined to ``right`` on
    ``key`` - computed without forming the joined pairs. Each side is first reduced to one row
    per key (rows and measure sum on the left, rows on the right); a key then contributes
    ``left_rows * right_rows`` rows and ``left_sum * right_rows`` to the total. A key with many
    rows on both sides therefore costs one row, not their product."""
    lk = (left.where(F.col(key).isNotNull()).groupBy(key)
          .agg(F.count("*").alias("_ln"), F.sum(measure).alias("_ls")))
    rk = right.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_rn"))
    return (lk.join(rk, key)
            .agg(F.sum(F.col("_ln") * F.col("_rn")).cast("bigint").alias("row_count"),
                 F.count("*").alias("distinct_orders"),
                 F.sum(F.col("_ls") * F.col("_rn")).cast(money_type).alias("revenue_total"))
            .select(F.lit(name).alias("side"), "row_count", "distinct_orders", "revenue_total"))
