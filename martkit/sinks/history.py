"""A type-2 history table in two parts.

``open`` holds the open version of every key and is replaced by each run that changes something.
``changes`` holds what each run changed, in a folder per run that is never touched again: the version
that was closed, with its end, and the one that replaced it. So a run writes in proportion to the open
versions and its own changes, however long the history has become.

A run writes its changes first. They count once the open versions of the same number are complete, so
a run that fails in between changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.incremental import validate_batch_keys
from martkit.sinks.versions import PREFIX, newest_version, numbered_folders, read_table, version_path

FAR_END = "9999-12-31 00:00:00"
VALIDITY = ("valid_from", "opened_on", "valid_to", "closed_on")


def load_history(versions: DataFrame, path: str) -> None:
    """Start a history from versions worked out before. Besides key and values they have
    ``valid_from``, ``valid_to`` (NULL while open) and the days of the runs that opened and closed
    them, ``opened_on`` and ``closed_on``."""
    number = _next_number(versions.sparkSession, path)
    values = [c for c in versions.columns if c not in VALIDITY]
    nothing = F.lit(None).cast(versions.select(F.struct(*values, "valid_from", "opened_on")).schema[0].dataType)
    (versions.where("valid_to is not null").select(*values, *VALIDITY, nothing.alias("next"))
     .write.parquet(version_path(f"{path}/changes", number)))
    (versions.where("valid_to is null").select(*values, "valid_from", "opened_on")
     .write.parquet(version_path(f"{path}/open", number)))


def run_snapshot(spark: SparkSession, path: str, seen: DataFrame, key: str | Sequence[str], day: dt.date,
                 watched: Sequence[str] | None = None, updated_at: str = "updated_at") -> int:
    """Record one run: ``seen`` has the current row of each key, with ``updated_at``.

    A key without an open version opens one at its ``updated_at``. With ``watched`` columns, a changed
    value (NULL equals NULL) closes the open version there and opens the next one; without them, a later
    ``updated_at`` does. Keys that aren't seen stay open. Returns the number of versions opened; when
    there are none, as in a repeated run, the table isn't touched."""
    keys = [key] if isinstance(key, str) else list(key)
    validate_batch_keys(seen, keys)
    number = _next_number(spark, path)
    current = read_table(spark, f"{path}/open")
    values = [c for c in seen.columns if c not in (*keys, updated_at)]
    new = F.struct(*[F.col(f"n.{c}").alias(c) for c in (*keys, *values)],
                   F.col(f"n.{updated_at}").cast("timestamp_ntz").alias("valid_from"), F.lit(day).cast("date").alias("opened_on"))
    if current is None:
        current = seen.select(*keys, *values, F.col(updated_at).cast("timestamp_ntz").alias("valid_from"),
                              F.lit(day).cast("date").alias("opened_on")).where("false")
    changed: Column = F.col("o.valid_from").isNull()
    if watched is None:
        changed |= F.col(f"n.{updated_at}") > F.col("o.valid_from")
    for c in watched or ():
        changed |= ~F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}"))
    same = [F.col(f"n.{k}") == F.col(f"o.{k}") for k in keys]
    ended = F.col("o.valid_from").isNotNull()
    changes_path = version_path(f"{path}/changes", number)
    (seen.alias("n").join(current.alias("o"), same, "left").where(changed)
     .select(*[F.col(f"o.{c}").alias(c) for c in (*keys, *values, "valid_from", "opened_on")],
             F.when(ended, F.col(f"n.{updated_at}").cast("timestamp_ntz")).alias("valid_to"),
             F.when(ended, F.lit(day).cast("date")).alias("closed_on"), new.alias("next"))
     .write.parquet(changes_path))
    changes = spark.read.parquet(changes_path)
    opened = changes.select("next.*")
    count = opened.count()
    if count:
        (current.join(opened.select(*keys), keys, "left_anti").select(*opened.columns).unionByName(opened)
         .write.parquet(version_path(f"{path}/open", number)))
    return count


def read_history(spark: SparkSession, path: str, after: dt.date | None = None, open_end: str | None = None) -> DataFrame:
    """All versions: key, values, ``valid_from`` and ``valid_to``, which is ``open_end`` (NULL by
    default) while a version is open. With ``after``, the table as the run of that day left it."""
    current = read_table(spark, f"{path}/open")
    runs = [n for n, complete in numbered_folders(spark, f"{path}/open", PREFIX).items() if complete]
    closed = spark.read.parquet(*[version_path(f"{path}/changes", n) for n in sorted(runs)]).where("valid_from is not null").drop("next")
    versions = closed.unionByName(current.withColumns({"valid_to": F.lit(None).cast("timestamp_ntz"), "closed_on": F.lit(None).cast("date")}))
    end = F.col("valid_to")
    if after is not None:
        versions = versions.where(F.col("opened_on") <= F.lit(after))
        end = F.when(F.col("closed_on") <= F.lit(after), end)
    return versions.withColumn("valid_to", F.coalesce(end, F.lit(open_end).cast("timestamp_ntz"))).drop("opened_on", "closed_on")


def history_exists(spark: SparkSession, path: str) -> bool:
    return newest_version(spark, f"{path}/open") > 0


def _next_number(spark: SparkSession, path: str) -> int:
    return max([0, *numbered_folders(spark, f"{path}/changes", PREFIX), *numbered_folders(spark, f"{path}/open", PREFIX)]) + 1
