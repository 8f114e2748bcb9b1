"""Writers: named views, whole-table replacement, partitioned tables, file exports and table
statistics.

Tables are parquet folders in shared storage. A table that is replaced as a whole is kept in versions
(``martkit.sinks.versions``), so that its next state can be computed from the one before and a failed
write leaves that one in place.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.sinks.versions import folder, materialize_table, read_table

__all__ = ["analyze_table", "append_rows", "file_export", "materialize_table", "materialize_view", "overwrite_partitions",
           "partitioned_write", "path_exists", "read_table", "table_exists", "table_stats"]


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = folder(spark, path)
    return bool(fs.exists(hpath))


def table_exists(spark: SparkSession, path: str) -> bool:
    """A parquet table exists when its folder holds a committed write."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS") or (
        path_exists(spark, path) and _has_data_files(spark, path))


def _has_data_files(spark: SparkSession, path: str) -> bool:
    fs, hpath = folder(spark, path)
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        name = it.next().getPath().getName()
        if name.endswith(".parquet"):
            return True
    return False


def materialize_view(df: DataFrame, name: str, aliases: Sequence[str] = ()) -> DataFrame:
    """Publish a query under a session view name; each alias (e.g. ``fct_mrr`` for
    ``fct_mrr_v2``) points at the same plan, so readers of the alias get the latest version."""
    df.createOrReplaceTempView(name)
    for alias in aliases:
        df.createOrReplaceTempView(alias)
    return df


def append_rows(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite); other
    partitions are left untouched."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def partitioned_write(df: DataFrame, path: str, partition_col: str, sort_by: Sequence[str] = (),
                      cluster_by: Sequence[str] = (), grain: str = "day", max_records_per_file: int = 5_000_000,
                      mode: str = "overwrite") -> None:
    """Write a table partitioned by day or month of ``partition_col`` with rows ordered inside.

    Months are kept in a column of their own, ``<partition_col>_month``; the dates stay as they are.

    Rows are rebalanced by the partition value: adaptive execution gives each partition value
    few, evenly sized tasks, splitting a hot day across several tasks and merging small days, so
    partitions get few files and no task carries a skewed day alone; ``maxRecordsPerFile`` bounds
    file size as well. Rows are sorted within each task by the partition value, then
    ``cluster_by`` and ``sort_by``, so each file is ordered and its min/max statistics prune."""
    name, out = partition_col, df
    if grain == "month":
        name = f"{partition_col}_month"
        out = df.withColumn(name, F.trunc(partition_col, "month"))
    ordered = out.hint("rebalance", name).sortWithinPartitions(name, *cluster_by, *sort_by)
    (ordered.write.mode(mode).option("maxRecordsPerFile", max_records_per_file)
     .partitionBy(name).parquet(path))


def file_export(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write a result as parquet, CSV (with header) or JSON lines, replacing an earlier export."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).csv(path)
    elif fmt == "json":
        writer.json(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unknown export format {fmt}")
    return path


def table_stats(spark: SparkSession, tables: dict[str, str], analyze: bool = True) -> DataFrame:
    """Row count, column count and number of data files per parquet table.

    Counts come from one aggregate per table over ``_metadata.file_path``; with ``analyze`` the
    optimizer's statistics are computed too and stay in the catalog (see ``analyze_table``)."""
    parts = []
    for name, path in tables.items():
        df = spark.read.parquet(path)
        ncols = len(df.columns)
        parts.append(df.select(F.col("_metadata.file_path").alias("_f"))
                     .agg(F.count("*").alias("row_count"), F.count_distinct("_f").alias("file_count"))
                     .select(F.lit(name).alias("table_name"), "row_count", F.lit(ncols).alias("column_count"),
                             "file_count"))
        if analyze:
            analyze_table(spark, name, path)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def analyze_table(spark: SparkSession, name: str, path: str) -> str:
    """Compute the optimizer's statistics, columns included, for the parquet files at ``path``.

    They belong to an external catalog table over these files, which stays. Its name, returned here, is
    ``name`` and a mark of the path; queries that read it by that name are planned with the statistics
    where ``spark.sql.cbo.enabled`` or ``spark.sql.cbo.planStats.enabled`` is on."""
    known = f"{name}_{zlib.crc32(path.encode()):08x}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {known} USING parquet LOCATION '{path}'")
    spark.sql(f"ANALYZE TABLE {known} COMPUTE STATISTICS FOR ALL COLUMNS")
    return known
