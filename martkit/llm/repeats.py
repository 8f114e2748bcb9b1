"""Removes long passages that occur more than once in a corpus, down to the byte.

Every window of a fixed number of bytes has an anchor: the run of half its length with the smallest
hash inside it. Equal windows have equal anchors, wherever they are, so only texts around repeated
anchors need a closer look. All windows of one anchor form a stretch of text; where a whole stretch
is repeated, so are its windows. Where only the anchor is, the stretch is cut into blocks of
neighbouring windows, at the same distances from the anchor in every text. A block is judged like a
stretch, with the bytes that all its windows share in place of the anchor, and only blocks at the edges
of repeated passages are compared window by window. Everything is decided by counts per hash, which
are summed before each shuffle, so a passage that a third of all documents share costs no more than a
rare one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm import textscan
from martkit.llm.columns import add_arrow_columns, map_arrow, staged
from martkit.llm.similarity import SLOTS, _listed, _only, _slot

# Neighbouring windows of a text: a hash of what they have in common, one of all their bytes, the first
# one's offset, their number, the anchor's distance from the first, and whether all are known to be repeated.
STRETCHES = "doc long, key long, whole long, first int, n int, lead int, known boolean"
MOST_SLOTS = 1 << 28  # bits of a filter; with more keys than that it lets more rows through


class _Hashes:
    """Hashes of any byte range of a slice."""

    def __init__(self, part: textscan.Slice):
        n = len(part.data)
        self.total = np.zeros(n + 1, np.uint64)
        np.cumsum(textscan.BYTE_VALUE[part.data] * textscan.powers(textscan._BASE, n), out=self.total[1:])
        self.back = textscan.powers(textscan._INVERSE, n + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return textscan.mixed((self.total[end] - self.total[start]) * self.back[start] + (end - start).astype(np.uint64))


def stretches(part: textscan.Slice, width: int) -> tuple[np.ndarray, ...]:
    """Row, anchor hash, hash, first offset in the row, number of windows and distance from the first
    window's start to the anchor of each stretch."""
    n, half = len(part.data), width // 2
    none = np.zeros(0, np.int64)
    if n < width:
        return none, none, none, none, none, none
    hashes = _Hashes(part)
    at = np.arange(n - half + 1)
    anchor = hashes.of(at, at + half)
    bits = np.uint64((1 << int(n).bit_length()) - 1)
    low = anchor & ~bits | at.astype(np.uint64)  # the leftmost of equal hashes is the smallest
    reach, span = 1, width - half + 1
    while reach < span:  # minimum over span neighbours, doubling the reach
        step = min(reach, span - reach)
        low = np.minimum(low[:-step], low[step:])
        reach += step
    place = (low & bits).astype(np.int64)
    row = np.repeat(np.arange(len(part.starts)), part.ends - part.starts)
    whole = row[:n - width + 1] == row[width - 1:]
    change = np.ones(len(place), bool)
    change[1:] = (place[1:] != place[:-1]) | (row[1:len(place)] != row[:len(place) - 1]) | (whole[1:] != whole[:-1])
    first = np.flatnonzero(change)
    count = np.diff(np.append(first, len(place)))
    first, count = first[whole[first]], count[whole[first]]
    return (row[first], anchor[place[first]], hashes.of(first, first + count + width - 1), first - part.starts[row[first]],
            count, place[first] - first)


def blocks(first: np.ndarray, n: np.ndarray, lead: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Cut stretches into blocks of up to ``size`` windows, at multiples of ``size`` bytes from the anchor.

    Returns the stretch of each block, its first window, number of windows and distance to the anchor, and
    the start of the last window that such a block can have."""
    low, high = (lead - n + 1) // size, lead // size
    count = high - low + 1
    of = np.repeat(np.arange(len(n)), count)
    block = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count) + low[of]
    far, near = np.minimum(block * size + size - 1, lead[of]), np.maximum(block * size, (lead - n + 1)[of])
    anchor = (first + lead)[of]
    return of, anchor - far, far - near + 1, far, anchor - block * size


def _merged(spans: list[dict], length: int) -> np.ndarray:
    """Which bytes of a text some span covers."""
    edges = np.zeros(length + 1, np.int64)
    for span in spans:
        edges[span["first"]] += 1
        edges[span["last"]] -= 1
    return np.cumsum(edges[:-1]) > 0


def _table(*columns: np.ndarray) -> pa.RecordBatch:
    doc, key, whole, first, n, lead, known = columns
    return pa.record_batch([pa.array(doc), pa.array(key.view(np.int64)), pa.array(whole.view(np.int64)),
                            *[pa.array(x.astype(np.int32)) for x in (first, n, lead)], pa.array(known)],
                           ["doc", "key", "whole", "first", "n", "lead", "known"])


def _cut(rows: DataFrame, open_: DataFrame, width: int, size: int) -> DataFrame:
    """The blocks of ``size`` windows of all open stretches."""
    wanted = open_.groupBy("doc").agg(F.collect_list(F.struct("first", "n", "lead", "known")).alias("open"))
    texts = (_only(rows.select("doc", "text"), "doc", open_.select(_slot(F.col("doc")).alias("slot")))
             .join(wanted, "doc").dropDuplicates(["doc"]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, lists = batch.column(0).to_numpy(), batch.column(2)
            ends = np.cumsum(lists.value_lengths().to_numpy())
            first, n, lead, known = (x.to_numpy(zero_copy_only=False) for x in lists.flatten().flatten())
            for part in textscan.slices(batch.column(1)):
                hashes, last = _Hashes(part), part.first_row + len(part.starts)
                mine = slice(ends[part.first_row - 1] if part.first_row else 0, ends[last - 1])
                row = np.searchsorted(ends, np.arange(mine.start, mine.stop), "right")
                start = part.starts[row - part.first_row]
                of, begin, count, far, core = blocks(start + first[mine], n[mine].astype(np.int64), lead[mine].astype(np.int64), size)
                yield _table(docs[row[of]], hashes.of(core, core + width - size + 1), hashes.of(begin, begin + count + width - 1),
                             begin - start[of], count, far, known[mine][of])

    return staged(map_arrow(texts.select("doc", "text", "open"), cut, STRETCHES), "text_blocks")


def _compare(found: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """Spans of the stretches that are repeated as a whole, and one stretch of each kind that shares its
    key with other kinds."""
    keys = staged(found.groupBy("key").agg(F.count(F.lit(1)).alias("rows"), F.min("whole").alias("a"), F.max("whole").alias("b"))
                  .where("rows > 1").select("key", (F.col("a") < F.col("b")).alias("mixed")), "repeated_keys")
    n_slots = min(MOST_SLOTS, max(SLOTS, 8 * keys.count()))
    near = staged(_only(found, "key", keys.select(_slot(F.col("key"), n_slots).alias("slot")), n_slots).join(keys, "key"),
                  "near_stretches")
    kinds = staged(near.where("mixed").groupBy("key", "whole").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc", "first", "n", "lead", "known")).alias("one")), "open_kinds")
    new = near.where("not known").select("key", "whole", "mixed", "doc", "first", (F.col("first") + F.col("n") + width - 1).alias("last"))
    copied = new.where("mixed").join(kinds.where("copies > 1").select("key", "whole"), ["key", "whole"])
    whole = new.where("not mixed").select("doc", "first", "last").union(copied.select("doc", "first", "last"))
    open_ = kinds.select("one.doc", "one.first", "one.n", "one.lead", (F.col("one.known") | (F.col("copies") > 1)).alias("known"))
    return whole, open_


def drop_repeats(df: DataFrame, text: str = "text", row_id: str = "doc_id", width: int = 400) -> DataFrame:
    """Remove every byte that a ``width``-byte string covers which also starts anywhere else.

    Texts are compared as UTF-8 bytes; a string never crosses from one text into the next, overlaps
    count, and all strings are judged on the input. Returns one row per input row: the id, n_bytes,
    n_removed, n_spans (maximal removed runs) and ``kept`` (binary: the other bytes). NULL reads as
    empty. Rows count as separate texts also where ids repeat or are NULL; other columns are ignored.
    """
    rows = df.select(F.col(row_id).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("doc", F.xxhash64("id", "text"))  # equal rows lose the same bytes

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column(0).to_numpy()
            for part in textscan.slices(batch.column(1)):
                row, *columns = stretches(part, width)
                yield _table(docs[part.first_row + row], *columns, np.zeros(len(row), bool))

    found = staged(map_arrow(rows.select("doc", "text"), find, STRETCHES), "text_stretches")
    spans, open_ = _compare(found, width)
    for size in (math.isqrt(width // 2), 1):  # few blocks, and few windows in those that stay open
        more, open_ = _compare(_cut(rows, open_, width, size), width)
        spans = spans.union(more)
    spans = staged(spans.groupBy("doc").agg(F.collect_set(F.struct("first", "last")).alias("spans")), "repeated_spans")

    def remove(batch: pa.RecordBatch) -> list[pa.Array]:
        removed, runs, kept = [], [], []
        for value, found in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            data = np.frombuffer(value.encode(), np.uint8)
            gone = _merged(found or [], len(data))
            removed.append(int(gone.sum()))
            runs.append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
            kept.append(data[~gone].tobytes())
        return [pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())]

    # Texts without repeats stay where they are.
    listed = _listed(rows, "doc", spans.select(_slot(F.col("doc")).alias("slot")))
    with_spans = listed.where("__listed").join(spans, "doc", "left").select("id", "text", "spans")
    cut = add_arrow_columns(with_spans, "n_removed long, n_spans long, kept binary", remove).drop("spans")
    same = listed.where("not __listed").select("id", "text", F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"),
                                               F.col("text").cast("binary").alias("kept"))
    return cut.union(same).select(F.col("id").alias(row_id), F.octet_length("text").cast("long").alias("n_bytes"), "n_removed", "n_spans", "kept")
