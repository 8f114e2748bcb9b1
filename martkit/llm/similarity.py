"""Groups of texts whose word shingles overlap almost completely (a Jaccard similarity join).

Any two sets that are similar enough must share a shingle among their first few in a common order.
Rare shingles come first in that order. The prefix is one shingle longer than needed, so that two
similar sets share two shingles of it: a rare one is a key of its own, and frequent ones are keys
in pairs, which far fewer unrelated texts share. Candidates are verified on the whole sets.

Exact copies are one class from the start. Within a key, every class is first compared with a
single representative, the most typical text; after these links are joined into components, only classes that are still
in different components are compared with each other. So a large group of near copies costs
comparisons in proportion to its size, and no link between components is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm import textscan
from martkit.llm.columns import map_arrow, staged
from martkit.llm.components import connected_components

COUNTED = 1 << 22  # shingles counted at a time when looking for frequent ones
FREQUENT = 1 << 17  # frequent shingles known to every task
HOT = 128  # occurrences from which a shingle is only a key together with another
SHORT = 200  # up to this set size frequent shingles are paired
SKETCH = 4  # 64-bit words
LONG = 600  # set size from which a second sketch of 256 counts is kept
SLOTS = 1 << 22


class Frequent(NamedTuple):
    """Frequent shingles in ascending order and how often each was counted."""

    hashes: np.ndarray
    counts: np.ndarray

    def count(self, shingles: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.zeros(len(shingles), np.int64)
        at = np.minimum(np.searchsorted(self.hashes, shingles), len(self.hashes) - 1)
        return np.where(self.hashes[at] == shingles, self.counts[at], 0)


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, ascending. A text with fewer words than ``width``
    has its whole word sequence as one shingle; a text without words has none."""
    for part in textscan.slices(column):
        found = textscan.words(part)
        row, hashes = textscan.shingles(found, width)
        rows = np.arange(len(part.starts) + 1)
        cuts, word_cuts = np.searchsorted(row, rows).tolist(), np.searchsorted(found.row, rows).tolist()
        for a, b, c, d in zip(cuts[:-1], cuts[1:], word_cuts[:-1], word_cuts[1:], strict=True):
            if a == b and c < d:
                short = textscan.Words(*(x[c:d] for x in found))
                yield textscan.mixed(textscan.shingles(short, d - c)[1] + np.uint64(d - c))
            else:
                yield np.unique(hashes[a:b])


def frequent_shingles(df: DataFrame, text: str, width: int) -> Frequent:
    """The most frequent shingles of all texts. They only set the order of keys: any choice gives
    the same links, a good one fewer candidates."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            hashes, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *waiting]), return_counts=True)
            return pa.record_batch([pa.array(hashes[n > 1].view(np.int64)), pa.array(n[n > 1])], ["shingle", "n"])

        for batch in batches:
            for part in textscan.slices(batch.column(0)):
                waiting.append(textscan.shingles(textscan.words(part), width)[1])
                if sum(map(len, waiting)) >= COUNTED:
                    yield counted()
                    waiting = []
        yield counted()

    table = (map_arrow(df.select(text), count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
             .orderBy(F.desc("n"), "shingle").limit(FREQUENT).toArrow())
    hashes, counts = table["shingle"].to_numpy().view(np.uint64), table["n"].to_numpy()
    order = np.argsort(hashes)
    return Frequent(hashes[order], counts[order])


def prefix_keys(shingles: np.ndarray, counts: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Keys under which a set is filed, and for each the position of its first shingle."""
    n = len(shingles)
    spare = n - math.ceil(similarity * n - 1e-9)  # shingles that a similar set may lack
    order = np.argsort(counts, kind="stable")[:spare + 2]
    tokens, hot = shingles[order], counts[order] >= HOT
    keys, at = [], []
    if n <= SHORT:
        single = np.flatnonzero(~hot)
        a, b = np.triu_indices(int(hot.sum()), 1)
        a, b = a + len(single), b + len(single)
        keys += [tokens[single], textscan.mixed(tokens[a] * np.uint64(0x9E3779B97F4A7C15) + tokens[b])]
        at += [single, a]
    if n >= similarity * SHORT or similarity * n <= 1:  # long sets, those like them, and sets that may share just one
        keys.append(tokens[:spare + 1])
        at.append(np.arange(min(spare + 1, n)))
    keys, first = np.unique(np.concatenate(keys), return_index=True)
    return keys, np.concatenate(at)[first]


def _profiles(df: DataFrame, text: str, row_id: str, width: int, similarity: float, frequent) -> DataFrame:
    """One row per text: its set's size, class (a hash of the set), parity sketch and prefix keys."""
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, class_, sketch, counts, keys, at = [], [], [], [], [], []
            for s in shingle_sets(batch.column(1), width):
                size.append(len(s))
                class_.append(_class(s))
                odd = np.bincount((s & np.uint64(64 * SKETCH - 1)).astype(np.int64), minlength=64 * SKETCH) & 1
                sketch.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
                counts.append(_counts(s) if len(s) >= LONG else b"")
                k, first = prefix_keys(s, frequent.value.count(s), similarity) if len(s) else ((), ())
                keys.append(np.asarray(k, np.uint64).view(np.int64))
                at.append(np.asarray(first, np.int32))
            yield pa.record_batch([
                batch.column(0), pa.array(size, pa.int64()), pa.array(class_, pa.int64()), pa.array(sketch, pa.list_(pa.int64())),
                pa.array(counts, pa.binary()),
                pa.array(keys, pa.list_(pa.int64())), pa.array(at, pa.list_(pa.int32()))],
                ["doc_id", "n", "class", "sketch", "counts", "keys", "at"])

    return staged(map_arrow(df.select(F.col(row_id).cast("long").alias("doc_id"), text), profile, (
        "doc_id long, n long, class long, sketch array<long>, counts binary, keys array<long>, at array<int>")), "shingle_profiles")


def _class(shingles: np.ndarray) -> int | None:
    return int.from_bytes(blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True) if len(shingles) else None


def _counts(shingles: np.ndarray) -> bytes:
    return np.minimum(np.bincount((shingles >> np.uint64(56)).astype(np.int64), minlength=256), 65535).astype("<u2").tobytes()


def _slot(row_id: Column, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(row_id), F.lit(slots))


def _listed(df: DataFrame, row_id: str, slots: DataFrame, n_slots: int = SLOTS) -> DataFrame:
    """Add ``__listed``: whether a row's id falls into one of the slots, found with a bitmap of a bit for each."""
    bits = slots.groupBy(F.bitmap_bucket_number("slot").alias("__bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("__bits"))
    slot = _slot(F.col(row_id).cast("long"), n_slots)
    place = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring(F.col("__bits"), (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    return (df.withColumn("__bucket", F.bitmap_bucket_number(slot)).join(F.broadcast(bits), "__bucket", "left")
            .select(*df.columns, F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False)).alias("__listed")))


def _only(df: DataFrame, row_id: str, slots: DataFrame, n_slots: int = SLOTS) -> DataFrame:
    """Rows whose id falls into one of the slots."""
    return _listed(df, row_id, slots, n_slots).where("__listed").drop("__listed")


def _may_resemble(x: str, y: str, similarity: float) -> Column:
    """Whether two sets can be similar by their sizes and sketches.

    A sketch has a bit for each residue of the hashes, set when the set has an odd number of them.
    Each shingle that only one of two sets has flips one bit, so the sketches differ in at most as
    many bits as there are such shingles."""
    a, b = F.col(f"{x}n"), F.col(f"{y}n")
    flipped = reduce(Column.__add__, [F.bit_count(F.get(f"{x}sketch", F.lit(k)).bitwiseXOR(F.get(f"{y}sketch", F.lit(k))))
                                      for k in range(SKETCH)])
    return (F.least(a, b) >= similarity * F.greatest(a, b) - 1e-9) & (
        flipped <= (a + b) * ((1 - similarity) / (1 + similarity)) + 1e-6)


def _similar(pairs: DataFrame, classes: DataFrame, df: DataFrame, text: str, row_id: str, width: int,
             similarity: float) -> DataFrame:
    """Those pairs (a, b) of classes whose sets are similar."""
    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Counts of hashes by their first byte differ by at most the shingles that only one set has.
        for batch in batches:
            good = []
            for x, y, n in zip(*(batch.column(c).to_pylist() for c in ("a_counts", "b_counts", "n")), strict=True):
                x, y = (np.frombuffer(v or b"", "<u2").astype(np.int64) for v in (x, y))
                good.append(len(x) != len(y) or np.abs(x - y).sum() <= n * (1 - similarity) / (1 + similarity) + 1e-6)
            yield batch.filter(pa.array(good, pa.bool_())).select(["a", "b", "a_slot", "b_slot"])

    for side in "ab":
        pairs = pairs.join(classes.select(F.col("class").alias(side), *[F.col(c).alias(f"{side}_{c}") for c in ("n", "sketch", "slot")]), side)
    pairs = pairs.where(_may_resemble("a_", "b_", similarity)).select("a", "b", "a_slot", "b_slot", (F.col("a_n") + F.col("b_n")).alias("n"))
    for side in "ab":
        long_sets = classes.where(F.col("n") >= LONG).select(F.col("class").alias(side), F.col("counts").alias(f"{side}_counts"))
        pairs = pairs.join(long_sets, side, "left")
    pairs = staged(map_arrow(pairs, near, "a long, b long, a_slot long, b_slot long"), "candidate_pairs")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(shingle_sets(batch.column(0), width))
            yield pa.record_batch([pa.array(map(_class, found), pa.int64()), pa.array([s.tobytes() for s in found], pa.binary())],
                                  ["class", "shingles"])

    slots = pairs.select(F.col("a_slot").alias("slot")).union(pairs.select("b_slot")).distinct()
    wanted = pairs.select(F.col("a").alias("class")).union(pairs.select("b")).distinct()
    whole = staged(map_arrow(_only(df.select(text, row_id), row_id, slots).select(text), sets, "class long, shingles binary")
                   .join(wanted, "class", "left_semi").dropDuplicates(["class"]), "candidate_sets")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist(), strict=True):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                good.append(both >= similarity * (len(x) + len(y) - both) - 1e-9)
            yield batch.filter(pa.array(good, pa.bool_())).select(["a", "b"])

    both = pairs.select("a", "b").join(whole.toDF("a", "x"), "a").join(whole.toDF("b", "y"), "b")
    return staged(map_arrow(both, verify, "a long, b long"), "similar_pairs")


def similar_groups(df: DataFrame, text: str = "text", row_id: str = "doc_id", width: int = 5,
                   similarity: float = 0.8) -> DataFrame:
    """Group rows that are linked by similar texts: doc_id, n_shingles and component_id.

    Two texts are linked when the Jaccard similarity of their sets of ``width``-word shingles is at
    least ``similarity``; words are compared with A-Z lower-cased. ``component_id`` is the smallest
    id that can be reached over links. Texts without words are linked with nothing, not even with
    each other. ``row_id`` is a whole number; rows with equal ids each give a row. Other columns
    are ignored.
    """
    frequent = df.sparkSession.sparkContext.broadcast(frequent_shingles(df, text, width))
    profiles = _profiles(df, text, row_id, width, similarity, frequent)
    classes = (profiles.where("class is not null").groupBy("class")
               .agg(F.first("n").alias("n"), F.first("sketch").alias("sketch"),
                    F.first("counts").alias("counts"), F.min(_slot(F.col("doc_id"))).alias("slot")))
    filed = profiles.select("class", "n", F.explode(F.arrays_zip("keys", "at")).alias("k")).select(
        F.col("k.keys").alias("key"), "class", "n", F.col("k.at").alias("at"))
    # The representative has the fewest rarer shingles before the key, so it's the most typical text.
    shared = (filed.groupBy("key").agg(F.min(F.struct("at", "class")).alias("first"),
                                       F.min("class").alias("low"), F.max("class").alias("high"))
              .where("low < high").select("key", "first"))
    members = staged(filed.join(shared, "key").distinct(), "shared_keys")

    check = (classes, df, text, row_id, width, similarity)
    first = members.where(F.col("class") != F.col("first.class"))
    links = _similar(first.select(F.col("class").alias("a"), F.col("first.class").alias("b")).distinct(), *check)

    roots = connected_components(links)
    placed = members.drop("first").join(roots.withColumnRenamed("id", "class"), "class", "left").withColumn(
        "root", F.coalesce("root", "class"))
    # Two classes alone under a key have been compared already.
    open_keys = (placed.groupBy("key", "root").agg(F.count(F.lit(1)).alias("size")).groupBy("key")
                 .agg(F.max(F.struct("size", "root")).alias("most"), F.count(F.lit(1)).alias("roots"),
                      F.sum("size").alias("classes"))
                 .where("roots > 1 and classes > 2").select("key", F.col("most.root").alias("main")))
    placed = staged(placed.join(open_keys, "key").join(classes.select("class", "sketch"), "class"), "open_keys")
    x, y = placed.where("root != main").alias("x"), placed.alias("y")
    needed = similarity / (1 + similarity) * (F.col("x.n") + F.col("y.n"))
    rest = (x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.root") != F.col("y.root"))
                   & (F.least(F.col("x.n") - F.col("x.at"), F.col("y.n") - F.col("y.at")) >= needed - 1e-6)
                   & _may_resemble("x.", "y.", similarity))
            .select(F.least("x.class", "y.class").alias("a"), F.greatest("x.class", "y.class").alias("b")).distinct())
    more = _similar(rest, *check)
    if not more.isEmpty():
        roots = connected_components(links.union(more))

    filled = (profiles.where("class is not null").select("doc_id", "n", "class")
              .join(roots.withColumnRenamed("id", "class"), "class", "left").withColumn("root", F.coalesce("root", "class")))
    lowest = filled.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return (filled.join(lowest, "root").select("doc_id", F.col("n").alias("n_shingles"), "component_id")
            .union(profiles.where("class is null").select("doc_id", "n", "doc_id")))
