"""A keyed table that takes its changes batch by batch.

A batch only appends its rows, in a folder under its number; ``fold`` turns rows of any batches into one
current row per key. Every so many batches the log is compacted: the folded table is written as a new
base, and readers take the newest base and the batches after it. A replayed batch replaces its own
folder, or is skipped when a base already has it, so it changes nothing.

A running stream removes the batch folders and bases that it wrote itself once two newer bases cover
them, which keeps the number of files bounded without taking any from under a reader.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.sinks.versions import PREFIX, folder, newest_version, numbered_folders, version_path

COMPACT_EVERY = 20
BATCH = "batch_id="


class ChangeLog:
    def __init__(self, spark: SparkSession, path: str, fold: Callable[[DataFrame], DataFrame], compact_every: int = COMPACT_EVERY):
        self.spark, self.path, self.fold, self.compact_every = spark, path.rstrip("/"), fold, compact_every
        self.made: dict[str, int] = {}  # folders written by this run, and the last batch in them

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Record the changes of one batch; compact when enough batches have come since the last base."""
        base = newest_version(self.spark, f"{self.path}/base")
        if batch_id < base:
            return
        (rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{self.path}/changes"))
        self.made[f"{self.path}/changes/{BATCH}{batch_id}"] = batch_id
        if len(self._batches(base, batch_id)) >= self.compact_every:
            self._compact(base, batch_id)

    def read(self, before: int | None = None) -> DataFrame | None:
        """One current row per key, from the batches before ``before`` (all by default); None when there
        are none yet."""
        base = newest_version(self.spark, f"{self.path}/base")
        parts = [f"{self.path}/changes/{BATCH}{b}" for b in self._batches(base, None if before is None else before - 1)]
        found = [self.spark.read.parquet(version_path(f"{self.path}/base", base))] if base else []
        found += [self.spark.read.parquet(*parts)] if parts else []
        return self.fold(found[0] if len(found) == 1 else found[0].unionByName(found[1])) if found else None

    def changes(self, batch_id: int) -> DataFrame | None:
        """What one batch recorded; None when it changed nothing."""
        return self.spark.read.parquet(f"{self.path}/changes/{BATCH}{batch_id}") if batch_id in self._batches(0, batch_id) else None

    def _batches(self, base: int, last: int | None = None) -> list[int]:
        return sorted(b for b in numbered_folders(self.spark, f"{self.path}/changes", BATCH) if b >= base and (last is None or b <= last))

    def _compact(self, base: int, batch_id: int) -> None:
        target = version_path(f"{self.path}/base", batch_id + 1)  # a base is numbered by the first batch it lacks
        if batch_id + 1 in numbered_folders(self.spark, f"{self.path}/base", PREFIX):
            return  # left by a run that failed; a later batch compacts
        self.read(batch_id + 1).write.parquet(target)
        for path in [p for p, last in self.made.items() if last < base]:
            fs, hpath = folder(self.spark, path)
            fs.delete(hpath, True)
            del self.made[path]
        self.made[target] = batch_id
