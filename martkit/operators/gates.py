"""Tests over whole tables, planned so that each table is read once.

All tests of a table are conditions on its rows. One pass marks every row that fails any of them and
stores the failing rows with the names of the tests they fail; the report is counted from those. The
rows a test looks at are narrowed first, so a key repeated inside and outside the range is unique.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.operators.quality import ContractViolation


@dataclass(frozen=True)
class RowTest:
    """Fails on rows where ``fails`` holds (NULL passes). ``per`` counts the distinct values of a column
    among them instead of the rows. ``parent`` names a table and its key: the test then fails on rows
    whose ``column`` isn't found there. ``unique`` fails on rows that share their ``column``."""

    name: str
    column: str | None = None
    fails: Column | None = None
    per: Column | None = None
    parent: tuple[DataFrame, str] | None = None
    unique: bool = False
    severity: str = "error"


def accepted(name: str, column: str, values: Sequence[str], severity: str = "error") -> RowTest:
    """Counts the distinct non-NULL values of ``column``, in lower case, that aren't accepted."""
    value = F.lower(column)
    return RowTest(name, column, ~value.isin(*values), value, severity=severity)


def found_in(name: str, column: str, parent: DataFrame, key: str, severity: str = "error") -> RowTest:
    """Counts the rows whose non-NULL ``column`` has no row in ``parent``."""
    return RowTest(name, column, parent=(parent, key), severity=severity)


def unique(name: str, column: str, severity: str = "error") -> RowTest:
    """Counts the non-NULL values of ``column`` that are on several rows."""
    return RowTest(name, column, per=F.col(column), unique=True, severity=severity)


def run_table_tests(rows: DataFrame, tests: Sequence[RowTest], failures_path: str, where: Column | None = None) -> DataFrame:
    """Run all tests of one table; failing rows are stored at ``failures_path`` with ``failed_tests``.
    Returns test_name, failures and status (pass, warn or error) per test."""
    columns, marked = rows.columns, rows if where is None else rows.where(where)
    conditions = []
    for i, test in enumerate(tests):
        fails = test.fails
        if test.parent is not None:
            parent, key = test.parent
            known = parent.select(F.col(key).alias(f"_key{i}")).where(F.col(f"_key{i}").isNotNull()).distinct()
            marked = marked.join(known, F.col(test.column) == F.col(f"_key{i}"), "left")
            fails = F.col(test.column).isNotNull() & F.col(f"_key{i}").isNull()
        elif test.unique:
            # Rows without a key pass and are spread out, or one task would get them all.
            spread = F.when(F.col(test.column).isNull(), F.xxhash64(*columns))
            marked = marked.withColumn(f"_copies{i}", F.count(F.lit(1)).over(Window.partitionBy(test.column, spread)))
            fails = F.col(test.column).isNotNull() & (F.col(f"_copies{i}") > 1)
        conditions.append(F.when(fails, F.lit(test.name)))
    failed = F.array_compact(F.array(*conditions))
    marked.select(*columns, failed.alias("failed_tests")).where(F.size("failed_tests") > 0).write.mode("overwrite").parquet(failures_path)
    stored = rows.sparkSession.read.parquet(failures_path)
    counts = stored.agg(*[
        (F.count_distinct(F.when(hit, test.per)) if test.per is not None else F.count_if(hit)).alias(f"c{i}")
        for i, test in enumerate(tests) for hit in [F.array_contains("failed_tests", test.name)]])
    report = F.explode(F.array(*[F.struct(F.lit(t.name).alias("test_name"), F.col(f"c{i}").cast("bigint").alias("failures"),
                                          F.lit(t.severity).alias("severity")) for i, t in enumerate(tests)]))
    return counts.select(report.alias("r")).select(
        "r.test_name", "r.failures", F.when(F.col("r.failures") == 0, "pass").otherwise(F.col("r.severity")).alias("status"))


def stop_on_errors(report: DataFrame) -> DataFrame:
    """Return a report of tests or sources unless one is in error; then the run stops here."""
    name = report.columns[0]
    errors = [r[0] for r in report.where(F.col("status") == "error").select(name).collect()]
    if errors:
        raise ContractViolation(f"in error: {', '.join(sorted(errors))}")
    return report


def stacked(spark: SparkSession, reports: Sequence[DataFrame]) -> DataFrame:
    """Several small reports as one table."""
    return spark.createDataFrame([tuple(r) for report in reports for r in report.collect()], reports[0].schema)
