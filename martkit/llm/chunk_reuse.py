"""BPE encoding that reuses the ids of chunks which documents share.

A rolling hash over the last bytes cuts every text where its own content says so. Texts that share a
passage are therefore cut alike inside it, wherever the passage stands, and each worker encodes such
a chunk once.

A chunk's outermost ids can't be trusted: the word at its border goes on in the next chunk. Only what
lies between its first and last white space is sure to get the ids that the whole text would give it.
So a join is repaired by encoding again from the last such place on its left to the first one on its
right. A chunk without white space offers no such place, and the repair runs on into the next chunk,
at worst over the whole text.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from martkit.llm import textscan
from martkit.llm.columns import Shared, add_arrow_columns

WINDOW = 48  # bytes that decide on a cut
CHUNK = 512  # bytes between cuts, on average
KEPT_BYTES = 48 << 20  # of chunks and their ids that a worker keeps, at most twice over
KEPT_WORDS, LONG_WORD = 400_000, 40
ROWS = 256
STEPS = ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"]
LATIN = regex.compile("[\t-\r -~\u00a1-\u024f]*")  # NFC leaves these as they are
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def cut_points(text: bytes, chunk: int = CHUNK, window: int = WINDOW) -> list[int]:
    """Offsets at which a text is cut; each depends on the ``window`` bytes before it alone."""
    data, found = np.frombuffer(text, np.uint8), []
    for first in range(0, len(data) - window + 1, textscan.SLICE_BYTES):
        part = data[first:first + textscan.SLICE_BYTES + window - 1]
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(textscan.BYTE_VALUE[part] * textscan.powers(_BASE, len(part)), out=total[1:])
        rolling = (total[window:] - total[:-window]) * textscan.powers(_INVERSE, len(part))[:len(part) - window + 1]
        found.append(np.flatnonzero(textscan.mixed(rolling) < np.uint64((1 << 64) // chunk)) + first + window)
    return np.concatenate(found).tolist() if found else []


def pieces(text: bytes, cuts: Iterable[int]) -> Iterator[bytes]:
    """The text in order as bodies of chunks and the stretches across their joins, which meet at
    white space and can be encoded one by one."""
    done = start = 0
    for end in [*cuts, len(text)]:
        chunk = text[start:end]
        first = min((at for at in (chunk.find(b" "), chunk.find(b"\n")) if at >= 0), default=-1)
        if first >= 0:
            last = max(chunk.rfind(b" "), chunk.rfind(b"\n"))
            yield text[done:start + first]
            yield chunk[first:last]
            done = start + last
        start = end
    yield text[done:]


class WordIds(dict):
    """Ids of the words that a tokenizer's pattern finds, each looked up in its vocabulary once."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.model = tokenizer.model
        # A byte's letter is its own character if that can be printed, else the next one from 256 on.
        printed = {*range(33, 127), *range(161, 173), *range(174, 256)}
        self.letters = dict(zip(sorted(set(range(256)) - printed), range(256, 512), strict=False))

    def __missing__(self, word: str) -> bytes:
        letters = word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
        tokens = self.model.tokenize(letters)
        ids = struct.pack(f"<{len(tokens)}I", *[token.id for token in tokens])
        if len(word) <= LONG_WORD:
            self[word] = ids
        return ids


class ReusingEncoder:
    """Encodes texts with a ``tokenizers`` definition, each piece that it remembers only once.

    The definition must lower-case, drop white space and split words by a pattern, as ``STEPS`` says."""

    def __init__(self, definition: str, kept_bytes: int = KEPT_BYTES):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        steps = json.loads(definition)
        found = [x["type"] for part, of in (("normalizer", "normalizers"), ("pre_tokenizer", "pretokenizers"))
                 for x in (steps[part] or {}).get(of, [{"type": None}])]
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        if found != STEPS or any(set(t) & set(" \n") for t in special):
            raise ValueError("the tokenizer must lower-case, drop white space and split words by a pattern")
        self.pattern = regex.compile(steps["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = regex.compile("|".join(map(regex.escape, special)) or "(?!)")
        self.words = WordIds(self.tokenizer)
        self.kept_bytes, self.size = kept_bytes, 0
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def encode_piece(self, piece: bytes) -> bytes:
        """Ids of a piece that isn't known yet."""
        text = piece.decode()
        if LATIN.fullmatch(text) and not self.special.search(text):
            return b"".join(map(self.words.__getitem__, self.pattern.findall(text.lower())))
        # Other scripts and special tokens are left to the library, which may know another Unicode version.
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: bytes) -> bytes:
        """Little-endian 32-bit ids of a text."""
        if self.size > self.kept_bytes:
            self.older, self.known, self.size = self.known, {}, 0
        if len(self.words) > KEPT_WORDS:
            self.words.clear()
        found = []
        for piece in pieces(text, cut_points(text)):
            ids = self.known.get(piece)
            if ids is None:
                ids = self.older.get(piece)
                self.known[piece] = ids = self.encode_piece(piece) if ids is None else ids
                self.size += len(piece) + len(ids)
            found.append(ids)
        return b"".join(found)


def encode(df: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens`` and ``token_ids`` (little-endian unsigned 32-bit), the ids that the tokenizer
    gives the whole text without special tokens around it.

    Texts aren't shuffled. A worker remembers the chunks that it met last, up to twice ``KEPT_BYTES``
    with their ids. A NULL or empty text has no ids; repeated rows stay. Columns named as the new ones
    are replaced."""
    with open(tokenizer_path, encoding="utf-8") as file:
        encoder = Shared(df.sparkSession, file.read(), ReusingEncoder)
    at = df.columns.index(text)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        ids = [encoder.get().encode(t or b"") for t in batch.column(at).cast(pa.large_binary()).to_pylist()]
        return [pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())]

    return add_arrow_columns(df, "n_tokens long, token_ids binary", compute, ROWS)


class Decoder:
    """Turns ids back into text as the tokenizer does."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokens = [self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size())]
        self.joins = self.tokenizer.decoder is None and None not in self.tokens

    def decode(self, token_ids: bytes) -> str:
        ids = np.frombuffer(token_ids, "<u4").tolist()
        if self.joins:  # without a decoder of its own, a tokenizer puts a space between tokens
            return " ".join(map(self.tokens.__getitem__, ids))
        return self.tokenizer.decode(ids, skip_special_tokens=False)


def decode(df: DataFrame, tokenizer_path: str, token_ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``: the text that the tokenizer makes of the ids, special tokens included. NULL or
    empty ids give an empty text. A column of that name is replaced."""
    with open(tokenizer_path, encoding="utf-8") as file:
        decoder = Shared(df.sparkSession, file.read(), Decoder)
    at = df.columns.index(token_ids)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([decoder.get().decode(x or b"") for x in batch.column(at).to_pylist()], pa.string())]

    return add_arrow_columns(df, "decoded string", compute, ROWS)
