"""Contiguous shards of equal size, cut from global prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.columns import staged


def shard_by_size(df: DataFrame, shards: int, size: str, order_by: str, first_shard: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot`` so that shards are contiguous in ``order_by`` and near equal in size.

    Rows are sorted by range into partitions; each partition's total gives the global offset of the
    next one, and a row belongs to the shard in whose equal share of the whole its middle lies. So
    shards differ from the target by at most about one row. ``slot`` counts from 0 within a shard.
    Sizes below 0 or NULL count as 0; rows of equal order keep a fixed order by their other
    columns, and NULLs in ``order_by`` come first. Existing ``shard`` and ``slot`` columns are
    replaced. The rows are staged once, so keep texts out of ``df`` and join them by id.
    """
    part, before, total, row = "__shard_part", "__shard_before", "__shard_total", "__shard_row"
    df = df.select([c for c in df.columns if c.lower() not in ("shard", "slot")])
    rest = [c for c in df.columns if c != order_by]
    bytes_ = F.greatest(F.coalesce(F.col(size), F.lit(0)), F.lit(0)).cast("long")
    ranged = staged(df.repartitionByRange(order_by).withColumn(part, F.spark_partition_id()), "shard_rows")

    # One row per partition of the range sort: a few thousand at most, however many rows there are.
    totals = ranged.groupBy(part).agg(F.sum(bytes_).alias("bytes"), F.count(F.lit(1)).alias("rows")).orderBy(part)
    offsets, so_far, rows_so_far = [], 0, 0
    for t in totals.collect():
        offsets.append((t[part], so_far, rows_so_far))
        so_far, rows_so_far = so_far + t["bytes"], rows_so_far + t["rows"]
    starts = df.sparkSession.createDataFrame(offsets, f"{part} int, {before} long, {row} long")

    in_order = Window.partitionBy(part).orderBy(order_by, *rest)
    placed = (ranged.join(F.broadcast(starts), part)
              .withColumn(total, F.col(before) + F.sum(bytes_).over(in_order.rowsBetween(
                  Window.unboundedPreceding, Window.currentRow)) - bytes_ / 2)
              .withColumn(row, F.col(row) + F.row_number().over(in_order) - 1)
              .withColumn("shard", F.least(F.lit(shards - 1), F.floor(
                  F.col(total) * shards / F.lit(max(so_far, 1)))).cast("int")))
    counts = placed.groupBy("shard").agg(F.min(row).alias(before + "_row"))
    return (placed.join(F.broadcast(counts), "shard")
            .withColumn("slot", F.col(row) - F.col(before + "_row"))
            .select(*df.columns, (F.col("shard") + first_shard).cast("int").alias("shard"), "slot"))
