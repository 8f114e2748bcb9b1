"""Tables kept as complete versions.

Every write of a table goes into a folder of its own, which counts from the moment Spark marks it as
complete. Readers take the newest complete version. So a table is written once, may be computed from
its own earlier version, and stays readable when a write fails. Earlier versions are left in place
for readers that still use them and to go back to; let the storage expire them. One writer at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

PREFIX = "_v"  # plain readers of the folder skip such names and can't mix versions


def folder(spark: SparkSession, path: str):
    """The file system and Hadoop path of a location."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def numbered_folders(spark: SparkSession, path: str, prefix: str) -> dict[int, bool]:
    """Number of each folder ``<prefix><number>`` in ``path``, and whether its write was completed."""
    fs, root = folder(spark, path)
    if not fs.exists(root):
        return {}
    names = [status.getPath().getName() for status in fs.listStatus(root)]
    return {int(name[len(prefix):]): bool(fs.exists(folder(spark, f"{path}/{name}/_SUCCESS")[1]))
            for name in names if name.startswith(prefix) and name[len(prefix):].isdigit()}


def newest_version(spark: SparkSession, path: str) -> int:
    """Number of the newest complete version, 0 without one."""
    return max((n for n, complete in numbered_folders(spark, path, PREFIX).items() if complete), default=0)


def version_path(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/{PREFIX}{version:06d}"


def read_table(spark: SparkSession, path: str, version: int | None = None) -> DataFrame | None:
    """A version of the table at ``path``, the newest by default; None when there is none."""
    version = version or newest_version(spark, path)
    return spark.read.parquet(version_path(path, version)) if version else None


def materialize_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as the next version of the table at ``path`` and return it read back."""
    spark = df.sparkSession
    target = version_path(path, max(numbered_folders(spark, path, PREFIX), default=0) + 1)
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(target)
    return spark.read.parquet(target)
