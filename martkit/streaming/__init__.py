"""Continuously maintained tables on Structured Streaming.

Every job reads its source with ``readStream`` and a declared schema, keeps a checkpoint, and
applies each micro-batch with ``foreachBatch``. Micro-batch outputs are written to partitions
named by the batch id and overwritten on replay, so a batch that is re-run after a failure
replaces its own output instead of adding it twice, and a stopped query resumes from its
checkpoint without loss or repeats.

Deduplication state is kept as a table, not in executor memory: the events already seen are
stored partitioned by event date and batch id, and a batch is checked only against the dates it
touches (static partition pruning with the batch's own dates). Late events of any age are
therefore still exact. ``martkit.streaming.watermarked`` has the bounded-state forms built on
Spark's own stateful operators (watermarks, tumbling windows, ``session_window``) for sources
whose lateness is bounded.
"""

from martkit.streaming.jobs import (
    current_mrr_refresh,
    event_stream_ingest,
    read_stream,
    run_available,
    stream_daily_counts,
    stream_dau,
    stream_session_table,
    stream_sessionize,
)
from martkit.streaming.watermarked import dedup_within_watermark, native_gap_sessions, windowed_daily_counts

__all__ = ["current_mrr_refresh", "dedup_within_watermark", "event_stream_ingest", "native_gap_sessions",
           "read_stream", "run_available", "stream_daily_counts", "stream_dau", "stream_session_table",
           "stream_sessionize", "windowed_daily_counts"]
