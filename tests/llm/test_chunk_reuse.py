"""Encoding with reused chunks against the tokenizer itself, on whole texts."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from martkit.llm import chunk_reuse, queries

ODD = [None, "", " ", "\n", "a", "don't STOP\t it's  x", "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>", "Été é ΟΔΟΣ İ \U0001f600 中文字　字",
       "x" * 5000, "é" * 4000 + " " + "yz" * 3000, "\n \n" * 900]


@pytest.fixture(scope="module")
def path():
    return queries.tokenizer_file(queries.WORD_TOKENIZER)


def texts():
    """Made-up texts that share long passages at different places, some of them inside a word."""
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefghié'.1", k=rng.randint(1, 9))) for _ in range(800)]
    shared = [" ".join(rng.choices(words, k=500)) for _ in range(4)]
    return ODD + [" ".join(rng.choices(words, k=rng.randint(0, 60))) + rng.choice(["", " ", "\n"]) + rng.choice(shared)
                  + "".join(rng.choices(words, k=3)) for _ in range(60)]


def test_ids_and_text_are_those_of_the_tokenizer(spark, path):
    rows = [(i // 2 if i else None, t, "old") for i, t in enumerate(texts())]
    df = spark.createDataFrame(rows, "doc_id long, text string, Token_IDs string")
    known = Tokenizer.from_file(path)
    found = chunk_reuse.decode(chunk_reuse.encode(df, path), path)
    assert found.columns == ["doc_id", "text", "n_tokens", "token_ids", "decoded"]
    found = found.collect()
    assert sorted((r.text or "") for r in found) == sorted((t or "") for _, t, _ in rows)
    for r in found:
        ids = known.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.token_ids, "<u4").tolist() == ids and r.n_tokens == len(ids)
        assert r.decoded == known.decode(ids, skip_special_tokens=False)
    assert chunk_reuse.encode(df.where("false"), path).count() == 0


def test_shared_passages_are_encoded_once_and_little_is_kept(path):
    with open(path, encoding="utf-8") as file:
        encoder = chunk_reuse.ReusingEncoder(file.read(), kept_bytes=20_000)
    encoded = []
    plain = encoder.encode_piece
    encoder.encode_piece = lambda piece: encoded.append(piece) or plain(piece)
    passage = " ".join(f"word{k * k}" for k in range(900)).encode()
    first = encoder.encode(passage)
    before = sum(map(len, encoded))
    encoder.encode(b"another beginning " + passage + b" and end")
    assert sum(map(len, encoded)) - before < len(passage) / 4
    for k in range(40):
        encoder.encode(" ".join(f"own{k}x{i}" for i in range(900)).encode())
        assert sum(map(len, encoder.known)) + sum(map(len, encoder.older)) < 4 * 20_000
    assert encoder.encode(passage) == first


def test_cuts_follow_the_content_across_slices(monkeypatch):
    text = np.random.default_rng(3).integers(97, 123, 30_000, np.uint8).tobytes()
    whole = chunk_reuse.cut_points(text)
    assert 20 < len(whole) < 120
    assert [c - 777 for c in whole if c >= 777 + chunk_reuse.WINDOW] == chunk_reuse.cut_points(text[777:])
    monkeypatch.setattr(chunk_reuse.textscan, "SLICE_BYTES", 1000)
    assert chunk_reuse.cut_points(text) == whole
    assert b"".join(chunk_reuse.pieces(text, whole)) == text


def test_tokenizers_that_keep_white_space_are_refused(path):
    kept = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json")).to_str()
    with pytest.raises(ValueError, match="white space"):
        chunk_reuse.ReusingEncoder(kept)
