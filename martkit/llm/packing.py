"""Token ids packed into equal-length sequences, stored as Arrow files.

A shard is one Arrow file whose record batches hold two fixed-size-list columns, ``ids`` and
``mask``: row k of the file is the k-th sequence, found without reading the others, and a memory
map hands its values out without copying. The last sequence of a shard is padded; its mask is 0
there. The file's footer metadata describes the documents: their ids and their first positions.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martkit.llm.chunk_reuse import KEPT_WORDS, LATIN, ReusingEncoder
from martkit.llm.columns import Shared, map_arrow, staged
from martkit.session import new_run_dir

SEQUENCE = 2048
BATCH = 512  # sequences in a record batch
ROWS = 2000  # encoded together
CACHED_CHUNKS = 300_000
CACHED_LENGTH = 48
WORD_BORDER = 0xFFFFFFFF  # no token has this id
MANIFEST = "shard int, file string, n_documents long, n_tokens long"


class ChunkedTokenizer:
    """Encodes texts with a ``tokenizers`` file, reusing the ids of chunks seen before.

    Texts are cut at spaces and newlines, which is exact for tokenizers that drop white space and
    never join across it. If the tokenizer's steps are known, a new chunk is put together from its
    words, so that one word costs the same with any case and punctuation."""

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        self.encode_batch = tokenizer.encode_batch_fast
        # A special token is found before anything else, so it keeps joined chunks apart.
        special = [(k, t.content) for k, t in tokenizer.get_added_tokens_decoder().items() if t.special]
        self.border_id, self.border = max(special, default=(-1, ""))
        try:
            self.by_word = ReusingEncoder(definition)
            self.pattern = regex.compile(f"\n|{self.by_word.pattern.pattern}")
            self.by_word.words["\n"] = np.array([WORD_BORDER], "<u4").tobytes()
        except ValueError:
            self.by_word = None
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _encode_chunks(self, chunks: list[str]) -> Iterator[bytes]:
        if not self.border or any(self.border in chunk for chunk in chunks):
            return (np.array(e.ids, "<u4").tobytes() for e in self.encode_batch(chunks, add_special_tokens=False))
        joined = self.encode_batch([self.border.join(chunks)], add_special_tokens=False)[0]
        return _split(np.array(joined.ids, "<u4").tobytes(), self.border_id)

    def _join_words(self, chunks: list[str]) -> Iterator[bytes]:
        words = self.pattern.findall("\n".join(chunks).lower())
        return _split(b"".join(map(self.by_word.words.__getitem__, words)), WORD_BORDER)

    def _ids(self, chunks: list[str]) -> list[bytes]:
        """Ids of distinct chunks."""
        if len(self.known) > CACHED_CHUNKS:
            self.older, self.known = self.known, {}
        if self.by_word is not None and len(self.by_word.words) > KEPT_WORDS:
            self.by_word.words.clear()
            self.by_word.words["\n"] = np.array([WORD_BORDER], "<u4").tobytes()
        found = list(map(self.known.get, chunks))
        fresh = []
        for k in [k for k, ids in enumerate(found) if ids is None]:
            found[k] = self.older.get(chunks[k])
            if found[k] is None:
                fresh.append(k)
            else:
                self.known[chunks[k]] = found[k]
        plain, others = [], []
        for k in fresh:
            by_word = self.by_word is not None and LATIN.fullmatch(chunks[k]) and not self.by_word.special.search(chunks[k])
            (plain if by_word else others).append(k)
        for group, encode in ((plain, self._join_words), (others, self._encode_chunks)):
            for first in range(0, len(group), 200):
                some = group[first:first + 200]
                for k, ids in zip(some, encode([chunks[k] for k in some]), strict=True):
                    found[k] = ids
                    if len(chunks[k]) <= CACHED_LENGTH:
                        self.known[chunks[k]] = ids
        return found

    def encode(self, texts: pa.Array, end_id: int) -> list[bytes]:
        """Little-endian 32-bit ids of each text, followed by ``end_id``."""
        spaced = pc.replace_substring(texts.cast(pa.large_string()).fill_null(""), "\n", " ")
        cut = pc.split_pattern(spaced, " ")
        coded = cut.flatten().dictionary_encode()
        ids = pa.array([*self._ids(coded.dictionary.to_numpy(zero_copy_only=False).tolist()), np.array([end_id], "<u4").tobytes()], pa.large_binary())
        ends = cut.offsets.to_numpy()[1:].astype(np.int64)
        _, offsets, data = ids.take(pa.array(np.insert(coded.indices.to_numpy(), ends, len(ids) - 1))).buffers()
        stops = np.frombuffer(offsets, np.int64)[ends + np.arange(1, len(ends) + 1)].tolist()
        return [data[a:b].to_pybytes() for a, b in zip([0, *stops], stops, strict=False)]


def _split(ids: bytes, border: int) -> Iterator[bytes]:
    start = 0
    for end in [*(4 * np.flatnonzero(np.frombuffer(ids, "<u4") == border)).tolist(), len(ids)]:
        yield ids[start:end]
        start = end + 4


class ShardWriter:
    """Writes one shard; keeps at most one record batch of ids in memory."""

    def __init__(self, path: str, length: int = SEQUENCE, value: pa.DataType = pa.uint32()):
        self.length, self.value = length, value
        self.schema = pa.schema([("ids", pa.list_(value, length)), ("mask", pa.list_(pa.uint8(), length))])
        store, at = fs.FileSystem.from_uri(path)
        store.create_dir(at.rpartition("/")[0], recursive=True)
        self.sink = store.open_output_stream(at)
        self.index_sink = store.open_output_stream(f"{at}.docs")
        self.file = pa.ipc.new_file(self.sink, self.schema)
        self.index = pa.ipc.new_file(self.index_sink, pa.schema([("doc_id", pa.int64()), ("end", pa.int64())]))
        self.waiting, self.n_waiting, self.n_tokens, self.n_documents = io.BytesIO(), 0, 0, 0

    def add(self, doc_ids: list[int | None], ids: list[bytes]) -> None:
        sizes = np.array([len(x) // 4 for x in ids], np.int64)
        self.index.write_batch(pa.record_batch(
            [pa.array(doc_ids, pa.int64()), pa.array(self.n_tokens + np.cumsum(sizes))], ["doc_id", "end"]))
        self.n_documents += len(ids)
        self.n_tokens += int(sizes.sum())
        for x in ids:
            self.waiting.write(x)
            self.n_waiting += len(x) // 4
            if self.n_waiting >= BATCH * self.length:
                self._flush(False)

    def _flush(self, last: bool) -> None:
        ids = np.frombuffer(self.waiting.getvalue(), "<u4")
        if last:  # pad the last sequence
            ids = np.concatenate([ids, np.zeros(-len(ids) % self.length, "<u4")])
        whole = self.length if last else BATCH * self.length
        full = len(ids) // whole * whole
        rest = ids[full:]
        mask = np.ones(full, np.uint8)
        mask[self.n_waiting:] = 0
        for at in range(0, full, BATCH * self.length):
            part = slice(at, min(full, at + BATCH * self.length))
            self.file.write_batch(pa.record_batch([
                pa.FixedSizeListArray.from_arrays(pa.array(values, kind), self.length)
                for values, kind in ((ids[part].astype(self.value.to_pandas_dtype()), self.value), (mask[part], pa.uint8()))
            ], schema=self.schema))
        self.waiting = io.BytesIO()
        self.waiting.write(rest.tobytes())
        self.n_waiting = len(rest)

    def close(self) -> None:
        self._flush(True)
        for x in (self.file, self.sink, self.index, self.index_sink):
            x.close()


class ShardReader:
    """Random access to the sequences and documents of a shard."""

    def __init__(self, path: str):
        store, at = fs.FileSystem.from_uri(path)
        local = isinstance(store, fs.LocalFileSystem)
        self.file = pa.ipc.open_file(pa.memory_map(at) if local else store.open_input_file(at))
        with store.open_input_file(f"{at}.docs") as index:
            self.documents = pa.ipc.open_file(index).read_all()
        self.length = self.file.schema.field("ids").type.list_size

    def sequence(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of the k-th sequence, without copying them."""
        batch = self.file.get_batch(k // BATCH)
        at = slice(k % BATCH * self.length, (k % BATCH + 1) * self.length)
        return tuple(batch.column(c).values.to_numpy()[at] for c in (0, 1))

    def read_documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Each document's id, first position and token ids, holding one record batch at a time."""
        held, first, batches = np.zeros(0, np.uint32), 0, iter(range(self.file.num_record_batches))
        start = 0
        for doc_id, end in zip(self.documents["doc_id"].to_pylist(), self.documents["end"].to_pylist(), strict=True):
            parts = [held]
            have = first + len(held)
            while have < end:
                more = self.file.get_batch(next(batches)).column(0).values.to_numpy()
                parts.append(more)
                have += len(more)
            if len(parts) > 1:
                held = np.concatenate(parts)
            yield doc_id, start, held[start - first:end - first]
            start = end
            if start - first > BATCH * self.length // 4:
                held, first = held[start - first:], start


def write_sequences(df: DataFrame, tokenizer_path: str, folder: str | None = None, text: str = "text",
                    order_by: str = "doc_id", end_id: int = 1, length: int = SEQUENCE) -> DataFrame:
    """Encode all texts in ascending ``order_by`` (a long) and write them as packed shards.

    Returns the manifest (shard, file, n_documents, n_tokens); together, the shards in order are
    one stream of ids in which every document ends with ``end_id``. A NULL text has only its end id;
    NULL ids come first; other columns are ignored. An empty table gives no shards. Each attempt of
    a task writes files of its own, and only those of the finished attempt are in the manifest."""
    spark = df.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    vocabulary = Tokenizer.from_str(definition).get_vocab_size()
    tokenizer = Shared(spark, definition, ChunkedTokenizer)
    folder = (folder or new_run_dir(spark, "token_shards")).rstrip("/")
    ordered = (df.select(F.col(order_by).cast("long").alias("doc_id"), F.col(text).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
               .select("doc_id", "text", F.spark_partition_id().alias("shard")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if writer is None:
                shard = batch.column(2)[0].as_py()
                path = f"{folder}/shard-{shard:06d}-{uuid.uuid4().hex}.arrow"
                writer = ShardWriter(path, length, pa.uint16() if vocabulary <= 1 << 16 else pa.uint32())
            for at in range(0, batch.num_rows, ROWS):
                rows = batch.slice(at, ROWS)
                writer.add(rows.column(0).to_pylist(), tokenizer.get().encode(rows.column(1), end_id))
        if writer is not None:
            writer.close()
            yield pa.record_batch([pa.array([shard], pa.int32()), pa.array([path]), pa.array([writer.n_documents], pa.int64()),
                                   pa.array([writer.n_tokens], pa.int64())], ["shard", "file", "n_documents", "n_tokens"])

    return staged(map_arrow(ordered, write, MANIFEST), "token_manifest")


def read_sequences(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """Read documents back from packed shards: doc_id, start (ids of all documents before it),
    n_tokens and token_ids (binary, little-endian unsigned 32-bit)."""
    # One manifest row per shard, as many as the write had tasks.
    starts, total = [], 0
    for row in manifest.orderBy("shard").collect():
        starts.append((row["file"], total))
        total += row["n_tokens"]
    shards = spark.createDataFrame(starts, "file string, first long").repartition(max(1, len(starts)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rows: list[tuple] = []
                for doc_id, start, ids in ShardReader(row["file"]).read_documents():
                    rows.append((doc_id, row["first"] + start, len(ids), ids.astype("<u4").tobytes()))
                    if len(rows) == 500:
                        yield _documents(rows)
                        rows = []
                yield _documents(rows)

    return map_arrow(shards, read, "doc_id long, start long, n_tokens long, token_ids binary")


def _documents(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) if rows else [[], [], [], []]
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)],
                           ["doc_id", "start", "n_tokens", "token_ids"])
