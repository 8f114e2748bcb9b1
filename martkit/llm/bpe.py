"""Byte-level BPE encoding and decoding with a rank file.

Each match of the split pattern (a pre-token) is merged on its own. The merges of a pre-token wait
in a rank queue: a bucket per merge rank holds the list positions whose pair has that rank, and a
two-level bitmap over the ranks finds the lowest filled bucket by its first set bit. Symbols form
a linked list; entries that a neighbouring merge has made stale are skipped when they come up. The
cost is a few steps per merge however long the pre-token is.

Most pre-tokens are short and many are new at once. Those share one queue, held in arrays: each step takes
the lowest filled block of ranks and makes in every pre-token the merge that is due there.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from martkit.llm.columns import Shared, add_arrow_columns

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK = 9  # ranks per bitmap block, as a power of two
LAST = (1 << BLOCK) - 1
SHORT = 64  # bytes of a pre-token that is merged together with others
TOGETHER = 50_000  # pre-tokens that share a queue
GROUP_SIZE = 1 << 22  # characters of texts that are encoded together


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one pre-token: always merge the leftmost pair of the lowest rank."""
    whole = ranks.get(piece)
    if whole is not None:
        return [whole]
    n, rank_of = len(piece), ranks.get
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))  # starts of the neighbouring symbols
    pair = [-1] * n  # the rank for which a position waits
    buckets: dict[int, list[int]] = {}
    blocks: dict[int, int] = {}
    filled = 0
    changed = range(n - 1)
    while True:
        for at in changed:
            if at < 0:
                continue
            end = after[at]
            rank = rank_of(piece[at:after[end]]) if end < n else None
            if rank is None:
                pair[at] = -1
                continue
            pair[at] = rank
            if rank in buckets:
                heappush(buckets[rank], at)
            else:
                buckets[rank] = [at]
                block = rank >> BLOCK
                blocks[block] = blocks.get(block, 0) | 1 << (rank & LAST)
                filled |= 1 << block
        while filled:
            block = (filled & -filled).bit_length() - 1
            bits = blocks[block]
            rank = (block << BLOCK) + (bits & -bits).bit_length() - 1
            bucket = buckets[rank]
            at = heappop(bucket)
            if not bucket:
                del buckets[rank]
                blocks[block] = bits = bits & bits - 1
                if not bits:
                    filled &= filled - 1
            if pair[at] == rank:
                break
        else:
            break
        gone = after[at]
        end = after[at] = after[gone]
        pair[gone] = -1
        if end < n:
            before[end] = at
        changed = (before[at], at)
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at:after[at]]])
        at = after[at]
    return ids


class Lists(NamedTuple):
    """Lists of different lengths: their values one after another, and where each begins and the last ends."""

    values: np.ndarray
    offsets: np.ndarray

    def take(self, index: np.ndarray) -> Lists:
        start = self.offsets[index]
        size = self.offsets[index + 1] - start
        offsets = _offsets(size)
        return Lists(self.values[np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], size)], offsets)


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


class Merger:
    """Merges many short pre-tokens at once, each as ``merge`` does."""

    NONE = 1 << 31  # the rank of a pair that is no token

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        symbols = {bytes([byte]): self.NONE + byte for byte in range(256)} | ranks
        self.of_byte = np.array([symbols[bytes([byte])] for byte in range(256)])
        pairs = sorted((symbols[token[:k]] << 32 | symbols[token[k:]], rank) for token, rank in ranks.items()
                       for k in range(1, len(token)) if token[:k] in symbols and token[k:] in symbols)
        self.pairs, self.pair_ranks = np.array([*pairs, ((1 << 63) - 1, self.NONE)]).T.copy()

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left << 32 | right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.pair_ranks[at], self.NONE)

    def merge(self, pieces: list[bytes]) -> Lists:
        """Token ids of each pre-token."""
        if not pieces:
            return Lists(np.zeros(0, np.int64), np.zeros(1, np.int64))
        # A gap before, between and after the pre-tokens is a symbol that forms no pair.
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) + 1
        piece = np.append(np.repeat(np.arange(len(pieces)), sizes), len(pieces))
        gaps = _offsets(sizes)
        symbol = self.of_byte[np.frombuffer(b"\0" + b"\0".join(pieces) + b"\0", np.uint8)]
        symbol[gaps] = self.NONE - 1
        n = len(symbol)
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        pair = np.full(n, self.NONE)  # the rank for which a position waits
        kept = np.ones(n, bool)
        kept[gaps] = False
        blocks: dict[int, list[np.ndarray]] = {}
        filled = 0
        changed = np.arange(n - 1)
        while True:
            pair[changed] = rank = self.rank(symbol[changed], symbol[after[changed]])
            changed, block = changed[rank < self.NONE], rank[rank < self.NONE] >> BLOCK
            order = np.argsort(block, kind="stable")
            changed, block = changed[order], block[order]
            first = np.flatnonzero(np.diff(block, prepend=-1))
            for key, waiting in zip(block[first].tolist(), np.split(changed, first[1:]), strict=False):
                blocks.setdefault(key, []).append(waiting)
                filled |= 1 << key
            if not filled:
                break
            lowest = (filled & -filled).bit_length() - 1
            filled &= filled - 1
            waiting = np.sort(np.concatenate(blocks.pop(lowest)))
            waiting = waiting[(pair[waiting] >> BLOCK == lowest) & (np.diff(waiting, prepend=-1) > 0)]
            due = pair[waiting] << 32 | waiting  # the lowest rank of each pre-token, leftmost first
            first = np.flatnonzero(np.diff(piece[waiting], prepend=-1))
            least = np.minimum.reduceat(due, first) if len(first) else due
            later = waiting[due != np.repeat(least, np.diff(np.append(first, len(due))))]
            if len(later):
                blocks[lowest] = [later]
                filled |= 1 << lowest
            at = least & (1 << 32) - 1
            gone = after[at]
            end = after[gone]
            symbol[at], after[at], before[end] = pair[at], end, at
            pair[gone], kept[gone] = self.NONE, False
            changed = np.concatenate([before[at], at])
        if (symbol[kept] >= self.NONE).any():
            raise KeyError("a byte is not in the vocabulary")
        return Lists(symbol[kept], _offsets(np.bincount(piece[:n][kept], minlength=len(pieces))))


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens."""

    # A space that has white space on both sides belongs to the run around it; any other space
    # opens a new pre-token, so a text can be cut there.
    UNCUT = regex.compile(r"\s \s|\s \Z")

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.merger = ranks, Merger(ranks)
        self.split = regex.compile(pattern).findall
        self.cut = pattern == SPLIT_PATTERN

    def encode_pieces(self, pieces: list[str]) -> Lists:
        """Token ids of different pre-tokens."""
        data = [piece.encode() for piece in pieces]
        whole = np.fromiter((self.ranks.get(piece, -1) for piece in data), np.int64, len(data))
        is_short = np.fromiter(map(len, data), np.int64, len(data)) <= SHORT
        known, short, long = np.flatnonzero(whole >= 0), np.flatnonzero((whole < 0) & is_short), np.flatnonzero((whole < 0) & ~is_short)
        found = [Lists(whole[known], np.arange(len(known) + 1))]
        for first in range(0, len(short), TOGETHER):
            found.append(self.merger.merge([data[k] for k in short[first:first + TOGETHER]]))
        for k in long:
            ids = np.array(merge(data[k], self.ranks))
            found.append(Lists(ids, np.array([0, len(ids)])))
        ids = Lists(np.concatenate([x.values for x in found]), _offsets(np.concatenate([np.diff(x.offsets) for x in found])))
        return ids.take(np.argsort(np.concatenate([known, short, long])))

    def encode(self, texts: Iterable[str | None]) -> Iterator[pa.Array]:
        """Ids of the texts in order, in one or more binary arrays."""
        group, size = [], 0
        for text in texts:
            group.append(text or "")
            size += len(group[-1])
            if size > GROUP_SIZE:
                yield self.encode_group(group)
                group, size = [], 0
        yield self.encode_group(group)

    def encode_group(self, texts: list[str]) -> pa.Array:
        """Cut the texts into chunks, and encode each different chunk once."""
        heads, rests = [], []
        for text in texts:
            head, space, rest = text.partition(" ") if self.cut and not self.UNCUT.search(text) else (text, "", "")
            heads.append(head)
            rests.append(rest if space else None)
        split = pc.split_pattern(pa.array(rests, pa.large_string()), " ")
        chunks = split.flatten().dictionary_encode()
        different = chunks.dictionary.to_pylist()

        # Chunks that don't begin with white space can be joined again and split into pre-tokens in one go.
        joins = np.fromiter((bool(chunk[:1].strip()) for chunk in different), bool, len(different))
        alone = [self.split(text) for text in chain(heads, (" " + different[k] for k in np.flatnonzero(~joins)))]
        joined = self.split("".join([" " + different[k] for k in np.flatnonzero(joins)]))
        begins = np.flatnonzero(np.fromiter((piece[0] == " " for piece in joined), bool, len(joined)))
        before = _offsets(np.fromiter(map(len, alone), np.int64, len(alone)))
        pieces = pa.array([*chain.from_iterable(alone), *joined], pa.large_string()).dictionary_encode()
        ids = self.encode_pieces(pieces.dictionary.to_pylist()).take(pieces.indices.to_numpy())
        ids = Lists(ids.values.astype("<u4"), ids.offsets[np.concatenate([before[:-1], before[-1] + begins, [len(pieces)]])])

        place = np.empty(len(different), np.int64)
        place[np.concatenate([np.flatnonzero(~joins), np.flatnonzero(joins)])] = len(texts) + np.arange(len(different))
        ends = _offsets(pc.fill_null(pc.list_value_length(split), 0).to_numpy())
        encoded = ids.take(np.insert(place[chunks.indices.to_numpy()], ends[:-1], np.arange(len(texts))))
        offsets = 4 * encoded.offsets[ends + np.arange(len(texts) + 1)]
        return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(encoded.values)]).cast(pa.binary())


class Decoder:
    """Turns little-endian unsigned 32-bit ids back into the bytes of the text."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = {rank: token for token, rank in ranks.items()}

    def decode(self, ids: bytes | None) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


def _binary(values: Iterable[bytes]) -> pa.Array:
    return pa.array(list(values), pa.binary())


def encode(df: DataFrame, ranks_path: str, text: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``n_tokens`` and ``token_ids`` (binary: little-endian unsigned 32-bit ids) to each row.

    Whole texts are encoded; a NULL or empty text has no tokens. Strings that look like special
    tokens are ordinary text. Input columns with the names of the new ones are replaced. The rank
    file (fixed size, read on the driver) is broadcast."""
    encoder = Shared(df.sparkSession, read_ranks(ranks_path), Encoder, pattern)
    at = df.columns.index(text)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        ids = pa.concat_arrays(encoder.get().encode(batch.column(at).to_pylist()))
        return [pc.divide(pc.binary_length(ids).cast(pa.int64()), 4), ids]

    return add_arrow_columns(df, "n_tokens long, token_ids binary", compute)


def decode(df: DataFrame, ranks_path: str, token_ids: str = "token_ids") -> DataFrame:
    """Add ``decoded`` (binary: the bytes of the text) to rows with encoded ids; NULL reads as no ids."""
    decoder = Shared(df.sparkSession, read_ranks(ranks_path), Decoder)
    at = df.columns.index(token_ids)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        return [_binary(map(decoder.get().decode, batch.column(at).to_pylist()))]

    return add_arrow_columns(df, "decoded binary", compute)
