"""Finds short test items inside long documents.

An item is looked for by its MinHash sketch: the smallest hashes of its shingles. A document that
contains most of the item contains most of that sketch, whatever the document's own length, so
sketches are only made of the short side. Items are partitioned by size; each partition has its own
sketch length and the number of hits that it asks for. Candidates are verified by the exact share
of the item's shingles that the document holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm import textscan
from martkit.llm.columns import add_arrow_columns

SHINGLE = 5
SKETCH = 16
BLOCK_SHINGLES = 1 << 20
FILTER_BITS = 20
MATCHES = "array<struct<item_id:long,containment:double>>"


class ItemBlock:
    """Items with their shingle sets, and an index from sketch hashes to items."""

    def __init__(self, ids: list[int], sets: list[np.ndarray], containment: float):
        self.ids, self.sets = np.array(ids, np.int64), sets
        self.size = np.array([len(s) for s in sets], np.int64)
        # Size partitions: up to 16 shingles the sketch is the whole set; larger sets have their 16
        # smallest hashes, of which a quarter must be found. A document with 0.8 of an item misses
        # that with a chance below one in ten million.
        sketches = [s[:SKETCH] for s in sets]
        length = np.array([len(s) for s in sketches], np.int64)
        self.hits = np.where(self.size <= SKETCH, np.ceil(containment * length), np.maximum(length // 4, 1)).astype(np.int64)
        owner = np.repeat(np.arange(len(sets)), length)
        hashes = np.concatenate(sketches)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.owner = hashes[order], owner[order]
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self.hashes >> np.uint64(64 - FILTER_BITS)] = True

    def search(self, shingles: np.ndarray, row: np.ndarray, containment: float) -> Iterator[tuple[int, int, float]]:
        """Row, item position and containment of each item found; ``row`` is ascending."""
        maybe = np.flatnonzero(self.filter[shingles >> np.uint64(64 - FILTER_BITS)])
        first, last = (np.searchsorted(self.hashes, shingles[maybe], side) for side in ("left", "right"))
        n = last - first
        maybe, first, n = maybe[n > 0], first[n > 0], n[n > 0]
        if not len(n):
            return
        entry = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        found = np.unique(np.stack([np.repeat(row[maybe], n), entry]), axis=1)  # each hash once a row
        pairs, hits = np.unique(np.stack([found[0], self.owner[found[1]]]), axis=1, return_counts=True)
        for at, item in pairs[:, hits >= self.hits[pairs[1]]].T.tolist():
            here = slice(*np.searchsorted(row, (at, at + 1)))
            share = np.isin(self.sets[item], shingles[here]).mean()
            if share >= containment - 1e-12:
                yield at, item, float(share)


def item_blocks(items: DataFrame, item_id: str, text: str, containment: float) -> Iterator[ItemBlock]:
    """Read the items in blocks of bounded size."""
    at = ["item_id", "text"]

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        sets: list[np.ndarray] = []
        for part in textscan.slices(batch.column(1)):
            row, hashes = textscan.shingles(textscan.words(part), SHINGLE)
            cuts = np.searchsorted(row, np.arange(len(part.starts) + 1))
            sets += [np.unique(hashes[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        return [pa.array([s.tobytes() for s in sets], pa.binary())]

    sets = add_arrow_columns(items.select(F.col(item_id).cast("long").alias(at[0]), F.col(text).alias(at[1])), "shingles binary", compute)
    ids, found, size = [], [], 0
    for row in sets.where(F.length("shingles") > 0).select("item_id", "shingles").toLocalIterator():
        ids.append(-1 if row["item_id"] is None else row["item_id"])
        found.append(np.frombuffer(row["shingles"], np.uint64))
        size += len(found[-1])
        if size >= BLOCK_SHINGLES:
            yield ItemBlock(ids, found, containment)
            ids, found, size = [], [], 0
    if ids:
        yield ItemBlock(ids, found, containment)


def find_items(df: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
               containment: float = 0.8) -> DataFrame:
    """Add ``matches``: the items of which a text holds at least ``containment`` of the distinct
    five-word shingles, with that share.

    Words are compared with A-Z lower-cased. Whole texts are searched, without a shuffle. Items are
    broadcast in blocks of about a million shingles, each block searched in one more step over the
    same rows, so their number isn't limited. Items under five words have no shingles and match
    nothing; an item without an id is reported as -1; a NULL text matches nothing. An input column
    ``matches`` is replaced."""
    df = df.select([c for c in df.columns if c.lower() != "matches"])
    at = df.columns.index(text)
    df = df.withColumn("matches", F.array().cast(MATCHES))
    for block in item_blocks(items, item_id, item_text, containment):
        df = _search_block(df, df.sparkSession.sparkContext.broadcast(block), at, containment)
    return df


def _search_block(df: DataFrame, shared, at: int, containment: float) -> DataFrame:
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("containment", pa.float64())]))
    earlier = df.columns.index("matches")

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        block, matches = shared.value, batch.column(earlier).to_pylist()
        for part in textscan.slices(batch.column(at)):
            row, hashes = textscan.shingles(textscan.words(part), SHINGLE)
            for k, item, share in block.search(hashes, row, containment):
                matches[part.first_row + k].append({"item_id": int(block.ids[item]), "containment": share})
        return [pa.array(matches, kind)]

    return add_arrow_columns(df, f"matches {MATCHES}", compute)
