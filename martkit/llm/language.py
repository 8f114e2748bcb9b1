"""Language identification that treats a text as a mixture of languages.

Each language has a model of hashed byte trigrams. For a text, expectation-maximisation estimates
the share of every language from the likelihoods of the text's trigrams; sets of the strongest
languages are compared by penalised likelihood, so a language is only named when it explains more
than its parameter costs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm import textscan
from martkit.llm.columns import add_arrow_columns, map_arrow

SLOTS = 1 << 13
STEPS = 8  # expectation-maximisation steps per language set
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")

# Byte classes: A-Z lower-cased; every other ASCII byte that is no letter reads as a space.
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[ord("A"):ord("Z") + 1] += 32
_FOLD[[b for b in range(128) if not chr(b).isalpha()]] = 32


def _trigrams(part: textscan.Slice) -> tuple[np.ndarray, np.ndarray]:
    """Row and slot of each byte trigram of a slice; runs of spaces count once."""
    folded = _FOLD[part.data]
    n = len(folded) - 2
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    code = folded[:n] << 16 | folded[1:n + 1] << 8 | folded[2:]
    row = np.repeat(np.arange(len(part.starts)), part.ends - part.starts)
    good = (row[:n] == row[2:]) & ((folded[:n] != 32) | (folded[1:n + 1] != 32)) & ((folded[1:n + 1] != 32) | (folded[2:] != 32))
    slot = (code[good] * np.uint32(2654435761)) >> np.uint32(32 - 13)
    return row[:n][good], slot.astype(np.int64)


def fit(df: DataFrame, text: str = "text", language: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages and their log likelihoods per trigram slot, from every row with both columns.

    Each task sums the slots of its texts, so what is gathered is one vector of 8,192 counts per
    language. Rows with a NULL text or language teach nothing."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            labels = np.array(batch.column(1).to_pylist(), object)
            for part in textscan.slices(batch.column(0)):
                row, slot = _trigrams(part)
                names, code = np.unique(labels[part.first_row:part.first_row + len(part.starts)].astype(str), return_inverse=True)
                counts = np.bincount(code[row] * SLOTS + slot, minlength=len(names) * SLOTS).reshape(-1, SLOTS)
                for name, found in zip(names.tolist(), counts, strict=True):
                    totals[name] = totals.get(name, 0) + found
        for name, found in totals.items():
            filled = np.flatnonzero(found)
            yield pa.record_batch([pa.array([name] * len(filled), pa.string()), pa.array(filled.astype(np.int32)),
                                   pa.array(found[filled].astype(np.int64))], ["language", "slot", "n"])

    known = df.where(F.col(text).isNotNull() & F.col(language).isNotNull()).select(text, F.col(language).cast("string"))
    counts = (map_arrow(known, count, "language string, slot int, n long")
              .groupBy("language", "slot").agg(F.sum("n").alias("n"))
              .groupBy("language").agg(F.collect_list(F.struct("slot", "n")).alias("counts"))
              .orderBy("language").toLocalIterator())
    languages, rows = [], []
    for found in counts:
        vector = np.ones(SLOTS)
        for slot, n in found["counts"]:
            vector[slot] += n
        languages.append(found["language"])
        rows.append(np.log(vector / vector.sum()))
    return languages, np.array(rows).reshape(-1, SLOTS)


def mixtures(counts: np.ndarray, model: np.ndarray) -> np.ndarray:
    """Language shares of each text (rows of trigram counts) under the best language set.

    The sets tried are the strongest language, the two strongest, and so on while any text gains;
    strength is the share found with all languages. A set costs half a log of the trigram count
    per language, the Bayesian information criterion."""
    likelihood = np.exp(model).astype(np.float32)
    counts = counts.astype(np.float32)
    total = np.maximum(counts.sum(1, keepdims=True), 1)

    def estimate(share: np.ndarray, counts: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        for _ in range(STEPS):
            share = share * (counts / (share @ likelihood) @ likelihood.T) / total
            share /= np.maximum(share.sum(1, keepdims=True), 1e-30)
        return share, (counts * np.log(share @ likelihood)).sum(1)

    k = len(model)
    every, _ = estimate(np.full((len(counts), k), 1 / k, np.float32), counts, total)
    order = np.argsort(-every, axis=1, kind="stable")
    best = np.zeros_like(every)
    best[np.arange(len(counts)), order[:, 0]] = 1
    score = np.take_along_axis(counts @ model.T.astype(np.float32), order[:, :1], 1)[:, 0]
    open_ = np.arange(len(counts))
    for size in range(2, k + 1):
        share = np.zeros((len(open_), k), np.float32)
        np.put_along_axis(share, order[open_, :size], np.maximum(np.take_along_axis(every[open_], order[open_, :size], 1), 1e-6), 1)
        share, fit_ = estimate(share / share.sum(1, keepdims=True), counts[open_], total[open_])
        gains = fit_ - 0.5 * (size - 1) * np.log(total[open_, 0]) > score[open_]
        open_, share = open_[gains], share[gains]
        if not len(open_):
            break
        best[open_] = share
        score[open_] = fit_[gains] - 0.5 * (size - 1) * np.log(total[open_, 0])
    return best


def identify(df: DataFrame, languages: list[str], model: np.ndarray, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` (the language with the largest share), ``score`` (that share, 0 to 1) and
    ``lang_shares`` (every language of the chosen set with its share).

    Whole texts are judged. A NULL text, a text without a letter, or any text when nothing was
    learned is ``und`` with score 0. Columns with the names of new ones are replaced."""
    at = df.columns.index(text)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        column, n = batch.column(at), batch.num_rows
        known = np.array([bool(x and _LETTER.search(x)) for x in column.to_pylist()], bool)
        shares = np.zeros((n, max(len(languages), 1)), np.float32)
        for part in textscan.slices(column) if languages else ():
            row, slot = _trigrams(part)
            for first in range(0, len(part.starts), 256):
                here = slice(*np.searchsorted(row, (first, first + 256)))
                size = min(256, len(part.starts) - first)
                counts = np.bincount((row[here] - first) * SLOTS + slot[here], minlength=size * SLOTS).reshape(size, SLOTS)
                shares[part.first_row + first:part.first_row + first + size] = mixtures(counts, model)
        known &= bool(languages)
        top = shares.argmax(1)
        names = [languages[k] if ok else UNKNOWN for k, ok in zip(top, known, strict=True)]
        score = np.where(known, np.clip(shares[np.arange(n), top], 0, 1), 0).astype(float)
        chosen = [[(languages[k], float(share[k])) for k in np.flatnonzero(share)] if ok else []
                  for share, ok in zip(shares, known, strict=True)]
        return [pa.array(names, pa.string()), pa.array(score), pa.array(chosen, pa.map_(pa.string(), pa.float64()))]

    return add_arrow_columns(df, "lang_pred string, score double, lang_shares map<string,double>", compute)
