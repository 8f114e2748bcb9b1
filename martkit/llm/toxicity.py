"""Toxicity categories predicted by a classifier chain.

The chain has one linear model per category, in a fixed order. Each model sees the text's features
and the probabilities of all earlier categories. In training these are out-of-fold predictions, so
a later model learns how far it can trust the earlier ones on texts that they haven't seen.

A feature's value is how often a fragment occurs per length of text. Whether it occurs at all says
little: a long text holds many fragments by chance.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm import textscan
from martkit.llm.columns import add_arrow_columns, map_arrow, staged

WIDTH = 5  # letters in a feature
BITS = 20
FEATURES = 400  # per category
FOLDS = 4
PENALTY = 1.0
PER_BYTES = 1000  # fragments are counted per so many bytes
SHORT = 500  # bytes that a shorter text counts as, or one fragment would decide on it
TOGETHER = 256  # texts whose rates a task holds at once
_FOLD = np.arange(256, dtype=np.uint64)
_FOLD[ord("A"):ord("Z") + 1] += np.uint64(32)
_FOLD[[b for b in range(128) if not chr(b).isalpha()]] = 32


class Chain(NamedTuple):
    """Selected features and one weight vector (features, earlier categories, bias) per category."""

    categories: list[str]
    features: np.ndarray  # position of each hashed feature among the selected ones, or -1
    weights: list[np.ndarray]


def _features(part: textscan.Slice) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every run of five bytes, with anything but letters read as a space."""
    folded = _FOLD[part.data]
    n = len(folded) - WIDTH + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    code = np.zeros(n, np.uint64)
    for k in range(WIDTH):
        code = code << np.uint64(8) | folded[k:k + n]
    row = np.repeat(np.arange(len(part.starts)), part.ends - part.starts)
    inside = row[:n] == row[WIDTH - 1:]
    return row[:n][inside], (textscan.mixed(code[inside]) >> np.uint64(64 - BITS)).astype(np.int64)


def _rates(counts: np.ndarray, size: np.ndarray) -> np.ndarray:
    return PER_BYTES * counts / np.maximum(size, SHORT)


def _probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))


def _fit_linear(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression with a ridge penalty (none on the bias, the last column), by Newton steps."""
    weights, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], PENALTY)
    penalty[-1] = 1e-6
    for _ in range(12):
        p = _probability(x, weights)
        curve = (x * np.maximum(p * (1 - p), 1e-6)[:, None].astype(x.dtype)).T @ x
        step = np.linalg.solve(curve + np.diag(penalty), x.T @ (p - y) + penalty * weights)
        weights -= step
        if np.abs(step).max() < 1e-3:
            break
    return weights


def _with(x: np.ndarray, *more: np.ndarray) -> np.ndarray:
    return np.column_stack([x, *more, np.ones(len(x), x.dtype)]).astype(np.float32)


def train_chain(x: np.ndarray, labels: np.ndarray, chosen: np.ndarray, tied: list[np.ndarray], categories: Sequence[str]) -> Chain:
    """Train on the ``chosen`` features of texts with a 0/1 label per category; each model weighs the
    features ``tied`` to its own category."""
    n, y = len(x), labels.astype(float)
    features = np.full(1 << BITS, -1, np.int32)
    features[chosen] = np.arange(len(chosen))
    fold = np.arange(n) % FOLDS
    weights, earlier = [], []
    for k in range(len(categories)):
        own = np.r_[np.isin(chosen, tied[k]), np.ones(k + 1, bool)]
        z, out = _with(x, *earlier)[:, own], np.zeros(n)
        weights.append(np.zeros(len(own)))
        weights[k][own] = _fit_linear(z, y[:, k])
        for f in range(FOLDS):
            out[fold == f] = _probability(z[fold == f], _fit_linear(z[fold != f], y[fold != f, k]))
        earlier.append(out)
    return Chain(list(categories), features, weights)


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, on: str = "doc_id",
                    most_rows: int = 8000, others: Sequence[str] = ()) -> DataFrame:
    """Documents with a label: at most ``most_rows`` of them, half with label 1 and half with 0.
    ``others`` names further label columns to keep.

    The rows with the smallest hash of their id are taken, so the sample is the same on every run
    and small enough to be broadcast to the documents, whose texts aren't shuffled."""
    known = labels.where(F.col(on).isNotNull()).select(on, F.col(label).cast("int").alias(label), *others)
    halves = [known.where(F.col(label) == value).orderBy(F.xxhash64(on), on).limit(most_rows // 2) for value in (0, 1)]
    return documents.join(F.broadcast(halves[0].unionByName(halves[1])), on)


def fit(sample: DataFrame, categories: Sequence[str], text: str = "text") -> Chain:
    """Fit a chain on a bounded sample with a 0/1 (or boolean) column per category, NULL meaning 0.

    Fragments are counted where the texts are. One task trains, on the counts of at most
    ``FEATURES`` fragments per category and text; pass at most some ten thousand texts, of any length.
    Rows without text teach nothing, and an empty sample gives a chain that finds nothing toxic."""
    labels = [f"label{k}" for k in range(len(categories))]
    known = staged(sample.where(F.col(text).isNotNull()).select(
        F.col(text).alias("text"), *[F.coalesce(F.col(c).cast("int"), F.lit(0)).alias(x) for c, x in zip(categories, labels, strict=True)]),
        "labelled_texts")
    tied = _most_tied(known, labels)
    chosen = np.unique(np.concatenate(tied))
    position = np.full(1 << BITS, -1, np.int32)
    position[chosen] = np.arange(len(chosen))
    shared = known.sparkSession.sparkContext.broadcast(position)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rates = [row.tobytes() for _, x in _selected(batch.column(0), shared.value, len(chosen)) for row in x]
            yield pa.record_batch([pa.array(rates, pa.binary()), *batch.columns[1:]], ["rates", *labels])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [b for b in batches if b.num_rows]
        if found:
            table = pa.Table.from_batches(found)
            x = np.frombuffer(b"".join(table["rates"].to_pylist()), np.float32).reshape(table.num_rows, len(chosen))
            y = np.column_stack([c.to_numpy() for c in table.columns[1:]])
            # Mix the classes evenly over the folds, which take every fourth row.
            order = np.argsort(y[:, -1], kind="stable")
            chain = train_chain(x[order], y[order], chosen, tied, categories)
            yield pa.record_batch([pa.array([pickle.dumps(tuple(chain))], pa.binary())], ["chain"])

    measured = map_arrow(known, measure, "rates binary, " + ", ".join(f"{x} int" for x in labels))
    row = map_arrow(measured.repartition(1).sortWithinPartitions("rates"), train, "chain binary").first()
    if row is None:
        return Chain(list(categories), np.full(1 << BITS, -1, np.int32), [np.r_[np.zeros(k), -30.0] for k in range(len(categories))])
    return Chain(*pickle.loads(row["chain"]))


def _most_tied(known: DataFrame, labels: list[str]) -> list[np.ndarray]:
    """For each label, the hashed features most tied to the texts that have it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = np.zeros((len(labels) + 1, 1 << BITS), np.int32)  # with each label, and all
        for batch in batches:
            y = np.column_stack([c.to_numpy() for c in batch.columns[1:]] + [np.ones(batch.num_rows, int)])
            for part in textscan.slices(batch.column(0)):
                row, hashed = _features(part)
                pair = np.unique(row << BITS | hashed)
                has = y[(pair >> BITS) + part.first_row] > 0
                for k, total in enumerate(texts):
                    total += np.bincount((pair & (1 << BITS) - 1)[has[:, k]], minlength=1 << BITS).astype(np.int32)
        found = np.flatnonzero(texts[-1])
        yield pa.record_batch([pa.array(found), *[pa.array(t[found], pa.int64()) for t in texts]], ["feature", *labels, "texts"])

    columns = [*labels, "texts"]
    counts = staged(map_arrow(known, count, "feature long, " + ", ".join(f"{c} long" for c in columns))
                    .groupBy("feature").agg(*[F.sum(c).alias(c) for c in columns]), "feature_counts")
    total = known.agg(F.count(F.lit(1)).alias("texts"), *[F.coalesce(F.sum(x), F.lit(0)).alias(x) for x in labels]).first()
    tied = []
    for x in labels:
        share = (F.col(x) + 0.5) / (total[x] + 1)
        elsewhere = (F.col("texts") - F.col(x) + 0.5) / (total["texts"] - total[x] + 1)
        best = (counts.where((F.col(x) >= 3) & (share > elsewhere))
                .orderBy((F.col(x) * F.log(share / elsewhere)).desc(), "feature").limit(FEATURES))
        tied.append(np.array([r["feature"] for r in best.select("feature").collect()], np.int64))
    return tied


def _selected(texts: pa.Array, position: np.ndarray, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """The rates of the selected features for up to ``TOGETHER`` texts at a time, with the first one's row."""
    for part in textscan.slices(texts):
        row, hashed = _features(part)
        feature = position[hashed]
        row, feature = row[feature >= 0], feature[feature >= 0]
        for first in range(0, len(part.starts), TOGETHER):
            here = slice(*np.searchsorted(row, [first, first + TOGETHER]))
            size = (part.ends - part.starts)[first:first + TOGETHER, None]
            counts = np.bincount((row[here] - first) * width + feature[here], minlength=len(size) * width)
            yield part.first_row + first, _rates(counts.reshape(len(size), width), size).astype(np.float32)


def score(df: DataFrame, chain: Chain, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """Add ``toxicity`` (each category's probability) and ``toxic`` (whether the last category's
    reaches the threshold) from the whole text. A NULL or empty text isn't toxic. Input columns
    with the names of new ones are replaced."""
    at = df.columns.index(text)
    shared = df.sparkSession.sparkContext.broadcast(chain)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        chain, n = shared.value, batch.num_rows
        width = len(chain.weights[0]) - 1
        result = np.zeros((n, len(chain.categories)))
        for first, x in _selected(batch.column(at), chain.features, width):
            earlier: list[np.ndarray] = []
            for weights in chain.weights:
                earlier.append(_probability(_with(x, *earlier), weights))
            result[first:first + len(x)] = np.column_stack(earlier)
        result[[not v for v in pc.binary_length(batch.column(at)).to_pylist()]] = 0
        found = [list(zip(chain.categories, map(float, p), strict=True)) for p in result]
        return [pa.array(found, pa.map_(pa.string(), pa.float64())), pa.array(result[:, -1] >= threshold)]

    return add_arrow_columns(df, "toxicity map<string,double>, toxic boolean", compute)
