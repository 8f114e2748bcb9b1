"""Bounded-state streaming forms that rely on a watermark.

When lateness is known to be bounded, Spark's own stateful operators keep only the state that
can still change: deduplication within the watermark, tumbling daily windows in update mode and
gap sessions with ``session_window``. State older than the watermark is dropped, so rows later
than the bound are dropped too (use the table-backed jobs in ``martkit.streaming.jobs`` when
every late row must count). Watermarks need zoned timestamps, so zone-less times are read as
UTC wall-clock instants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martkit.functions import clean_lower


def as_instant(col: str) -> F.Column:
    """A zone-less timestamp as the UTC instant with the same wall-clock time."""
    return F.to_utc_timestamp(F.col(col).cast("string"), "UTC")


def dedup_within_watermark(stream: DataFrame, key: str = "event_id", time_col: str = "event_ingested_at",
                           delay: str = "3 days") -> DataFrame:
    """Each key once, as long as its repeats arrive within ``delay`` of the first copy (state for
    a key is kept until the watermark on ``time_col`` passes it)."""
    return (stream.withColumn("_wm", as_instant(time_col)).withWatermark("_wm", delay)
            .dropDuplicatesWithinWatermark([key]).drop("_wm"))


def _event_time_watermark(stream: DataFrame, delay: str) -> DataFrame:
    """One watermark on the event time for the whole query; each event is kept once while its
    event time is within the watermark (copies of an event share its event time)."""
    return (stream.withColumn("_t", as_instant("event_at")).withWatermark("_t", delay)
            .dropDuplicates(["event_id", "_t"]))


def windowed_daily_counts(stream: DataFrame, delay: str = "2 days") -> DataFrame:
    """Event counts per day and cleaned event name as a tumbling one-day window with a watermark
    on the event time, each event once; in update mode each trigger emits the days whose counts
    changed."""
    return (_event_time_watermark(stream, delay)
            .groupBy(F.window("_t", "1 day").alias("w"), clean_lower("event_name").alias("event_name"))
            .agg(F.count("*").alias("event_count"))
            .select(F.to_date(F.col("w.start")).alias("event_date"), "event_name", "event_count"))


def native_gap_sessions(stream: DataFrame, gap: str = "30 minutes", delay: str = "1 hour") -> DataFrame:
    """Gap sessions per user with ``session_window``, each event once: a session closes when the
    watermark passes its last event plus the gap, and is emitted once in append mode."""
    return (_event_time_watermark(stream.where(F.col("user_id").isNotNull()), delay)
            .groupBy("user_id", F.session_window("_t", gap).alias("s"))
            .agg(F.min("event_at").alias("session_start"), F.max("event_at").alias("session_end"),
                 F.count("*").alias("event_count"))
            .select("user_id", "session_start", "session_end", "event_count"))


def write_stream(df: DataFrame, path: str, checkpoint: str, mode: str = "append",
                 processing_time: str | None = None) -> StreamingQuery:
    """Sink a streaming result: append mode goes straight to parquet files; update mode is
    applied per micro-batch by appending each batch's updated rows with its batch id, so the
    newest row per key is the current value."""
    if mode == "append":
        writer = df.writeStream.format("parquet").option("path", path)
    else:
        def handle(batch: DataFrame, batch_id: int) -> None:
            batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)
        writer = df.writeStream.foreachBatch(handle)
    writer = writer.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    q = writer.start()
    if not processing_time:
        q.awaitTermination()
    return q
