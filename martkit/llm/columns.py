"""Helpers shared by the text operators: Arrow-computed columns and staged tables."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.session import new_run_dir

_PARTITION_BITS = 33  # of a monotonically increasing id, the lower bits count the rows of a partition
PACKAGE_ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def map_arrow(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              schema: str | T.StructType) -> DataFrame:
    """``mapInArrow`` whose workers also look for this package where the caller found it, so that a
    checkout in a shared folder needs no installation. What a worker kept for an earlier stage is
    released first."""
    environment = df.sparkSession.sparkContext.environment
    paths = [p for p in environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    if PACKAGE_ROOT not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, PACKAGE_ROOT])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_earlier()
        yield from run(batches)

    return df.mapInArrow(task, schema)


def add_arrow_columns(df: DataFrame, schema: str, compute: Callable[[pa.RecordBatch], list],
                      most_rows: int = 1 << 30) -> DataFrame:
    """Append the columns of ``schema`` (a DDL string), computed batch by batch from Arrow data, at
    most ``most_rows`` at a time.

    ``compute`` returns one array per new column. An input column with the name of a new one is
    replaced, compared without case."""
    added = T.StructType.fromDDL(schema)
    taken = {f.name.lower() for f in added}
    keep = [i for i, f in enumerate(df.schema) if f.name.lower() not in taken]
    names = [df.schema[i].name for i in keep] + [f.name for f in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, max(1, batch.num_rows), most_rows):
                part = batch.slice(first, most_rows)
                yield pa.RecordBatch.from_arrays([part.column(i) for i in keep] + list(compute(part)), names)

    return map_arrow(df, run, T.StructType([df.schema[i] for i in keep] + list(added)))


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write a result once to the shared storage folder and return it read back, so that later
    steps neither compute it again nor depend on the executors that made it."""
    path = f"{new_run_dir(df.sparkSession, job)}/{job}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, order_by: list[str], name: str) -> DataFrame:
    """Stage the rows with a gapless number from 0 in ``order_by``, NULLs first.

    Rows are sorted by range; only one count per partition is summed in one place."""
    part, before = "__part", "__before"
    ranged = staged(df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
                    .withColumn(name, F.monotonically_increasing_id()), "numbered_rows")
    before_it = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    counts = (ranged.groupBy(F.shiftright(name, _PARTITION_BITS).alias(part)).agg(F.count(F.lit(1)).alias("rows"))
              .select(part, F.coalesce(F.sum("rows").over(before_it), F.lit(0)).alias(before)))
    within = F.col(name).bitwiseAND(F.lit((1 << _PARTITION_BITS) - 1))
    return (ranged.withColumn(part, F.shiftright(name, _PARTITION_BITS)).join(F.broadcast(counts), part)
            .withColumn(name, within + F.col(before)).select(*df.columns, name))


_built: dict[str, tuple[int, object]] = {}  # with the stage that used each last


def release_earlier() -> None:
    """Drop the objects that other stages built in this worker. Spark keeps workers for later stages,
    and a tokenizer with its caches would take their memory until then."""
    stage = TaskContext.get().stageId()
    for key in [k for k, (used_by, _) in _built.items() if used_by != stage]:
        del _built[key]


class Shared:
    """An object that each Python worker builds once per stage, from a broadcast value, and keeps between
    its tasks."""

    def __init__(self, spark: SparkSession, value: object, build: Callable, *args: object):
        self.key, self.value = uuid.uuid4().hex, spark.sparkContext.broadcast(value)
        self.build, self.args = build, args

    def get(self):
        if self.key not in _built:
            _built[self.key] = TaskContext.get().stageId(), self.build(self.value.value, *self.args)
        return _built[self.key][1]
