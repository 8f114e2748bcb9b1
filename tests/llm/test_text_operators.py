"""The text operators against brute-force versions on small made-up rows, odd ones included."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martkit.llm import (bpe, columns, decontamination, language, line_dedup, packing, quality, queries, repeats, sharding,
                         similarity, toxicity)
from martkit.llm.components import connected_components

WHITE = " \t\n\x0b\x0c\r"
ODD_TEXTS = [None, "", " ", "\n\n", "a", "A  b\n \n c   d  ", "don't STOP it's\t x  y", "<|endoftext|> #1 99,5%",
             "x" * 3000 + " " * 50 + "yz" * 700, "Été éTÉ \U0001f600́ 中文\n", "same line\nsame line", "same line\nsame line"]


def frame(spark, texts, **more):
    """Rows (doc_id, text, ...) with every third id repeated and the last one NULL."""
    rows = [(None if i == len(texts) - 1 else i - (i % 3 == 2), t, *[v[i] for v in more.values()]) for i, t in enumerate(texts)]
    kinds = "".join(f", {k} {'string' if isinstance(v[0], str) else 'long'}" for k, v in more.items())
    return spark.createDataFrame(rows, f"doc_id long, text string{kinds}")


def made_up(n, seed=0, size=60, words=400):
    """Random texts over a small vocabulary."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeghilmnorstu", k=rng.randint(2, 8))) for _ in range(words)]
    return [" ".join(rng.choices(vocabulary, k=rng.randint(size // 2, size))) for _ in range(n)]


def all_empty(df):
    return df.where("false")


@pytest.fixture(scope="module")
def ranks():
    return queries.tokenizer_file(queries.RANKS)


def test_bpe_matches_tiktoken_and_decodes_to_the_text(spark, ranks):
    texts = ODD_TEXTS + made_up(20) + ["aaaa" * 50, "ab" * 333, "äöü" * 40, "  lead", "trail  ", "a \n  b", "a   b"]
    rows = bpe.decode(bpe.encode(frame(spark, texts), ranks), ranks).collect()
    known = tiktoken.Encoding("known", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(ranks), special_tokens={})
    assert len(rows) == len(texts)
    for row in rows:
        assert np.frombuffer(row.token_ids, "<u4").tolist() == known.encode_ordinary(row.text or "")
        assert row.n_tokens == len(row.token_ids) // 4
        assert row.decoded.decode() == (row.text or "")
    assert bpe.encode(all_empty(frame(spark, texts)), ranks).count() == 0


def test_workers_release_what_earlier_stages_built(spark, ranks):
    bpe.encode(spark.range(8).selectExpr("'some text' AS text"), ranks).collect()

    def held(batches):
        yield from (pa.record_batch([pa.array([len(columns._built)] * b.num_rows)], ["n"]) for b in batches)

    assert {r.n for r in columns.map_arrow(spark.range(8), held, "n long").collect()} == {0}


def test_bpe_merges_a_random_vocabulary_like_the_plain_rule():
    rng = random.Random(5)
    ranks = {bytes([i]): i for i in range(256)}
    for _ in range(300):  # tokens in any order, so that merges can lower the next rank
        ranks.setdefault(bytes(rng.choices(b"abc", k=rng.randint(2, 5))), len(ranks) + rng.randint(0, 90) * 1000)
    for _ in range(300):
        piece = bytes(rng.choices(b"abc", k=rng.randint(1, 40)))
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while piece not in ranks:
            found = [(ranks.get(a + b, 1 << 40), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False))]
            rank, i = min(found, default=(1 << 40, 0))
            if rank == 1 << 40:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        assert bpe.merge(piece, ranks) == ([ranks[piece]] if piece in ranks else [ranks[p] for p in parts])


def test_bpe_merges_many_new_pieces_together_like_each_alone():
    rng = random.Random(6)
    ranks = {bytes([i]): i for i in range(256)}
    for _ in range(300):  # tokens in any order, so that merges can lower the next rank
        ranks.setdefault(bytes(rng.choices(b"abc", k=rng.randint(2, 5))), len(ranks) + rng.randint(0, 90) * 1000)
    pieces = [bytes(rng.choices(b"abcd\0", (9, 9, 9, 1, 1), k=rng.randint(1, 40))) for _ in range(3000)]
    pieces = [piece for piece in pieces if piece not in ranks]
    together = bpe.Merger(ranks).merge(pieces)
    assert [ids.tolist() for ids in np.split(together.values, together.offsets[1:-1])] == [bpe.merge(piece, ranks) for piece in pieces]
    assert bpe.Merger(ranks).merge([]).offsets.tolist() == [0]


def test_bpe_encodes_groups_of_texts_like_each_alone(ranks, monkeypatch):
    monkeypatch.setattr(bpe, "TOGETHER", 20)
    monkeypatch.setattr(bpe, "GROUP_SIZE", 500)
    rng = random.Random(9)
    known = tiktoken.Encoding("known", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(ranks), special_tokens={})
    spaced = ["".join(rng.choices(["a", "Bc", "é", "7", "'s", ",", " ", " ", "\n", "\t", "\u00a0", "\u3000", "\x1c"], k=12)) for _ in range(2000)]
    texts = [*made_up(60, seed=8), *ODD_TEXTS, *spaced]
    encoded = pa.concat_arrays(bpe.Encoder(bpe.read_ranks(ranks)).encode(texts)).to_pylist()
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == [known.encode_ordinary(text or "") for text in texts]


def test_packed_files_give_back_every_document(spark):
    path = queries.tokenizer_file(queries.WORD_TOKENIZER)
    texts = ODD_TEXTS + made_up(40, seed=3)
    df = frame(spark, texts)
    manifest = packing.write_sequences(df, path, length=16)
    rows = packing.read_sequences(spark, manifest).orderBy("start").collect()
    encode = Tokenizer.from_file(path).encode
    given = sorted(((r.doc_id is not None, r.doc_id, r.text is not None, r.text) for r in df.collect()),
                   key=lambda r: (r[0], r[1] or 0, r[2], (r[3] or "").encode()))
    start = 0
    for row, (_, doc_id, _, text) in zip(rows, given, strict=True):
        ids = [*encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.doc_id, row.start, np.frombuffer(row.token_ids, "<u4").tolist()) == (doc_id, start, ids)
        start += len(ids)
    stream = []
    for shard in manifest.orderBy("shard").collect():
        reader = packing.ShardReader(shard.file)
        for k in reversed(range(-(-shard.n_tokens // 16))):
            ids, mask = reader.sequence(k)
            assert len(ids) == len(mask) == 16 and mask.sum() == min(16, shard.n_tokens - 16 * k)
        stream += [i for k in range(-(-shard.n_tokens // 16)) for i, m in zip(*reader.sequence(k), strict=True) if m]
    assert len(stream) == start
    assert packing.read_sequences(spark, packing.write_sequences(all_empty(df), path)).count() == 0


def test_a_word_is_encoded_once_with_any_case_and_punctuation():
    path = queries.tokenizer_file(queries.WORD_TOKENIZER)
    with open(path, encoding="utf-8") as file:
        tokenizer = packing.ChunkedTokenizer(file.read())
    texts = ["Grendolim, grendolim (GRENDOLIM) grendolim!\ngrendolim", "été İÉTÉ été's", "a<|endoftext|>grendolim 中文, x", "", None]
    encode = Tokenizer.from_file(path).encode
    want = [[*encode(t or "", add_special_tokens=False).ids, 1] for t in texts]
    for given in (texts, texts[::-1]):
        found = tokenizer.encode(pa.array(given), 1)
        assert [np.frombuffer(x, "<u4").tolist() for x in found] == [want[texts.index(t)] for t in given]
    assert {w for w in tokenizer.by_word.words if "gren" in w} == {"grendolim"}


def test_items_are_found_by_exact_containment(spark):
    texts = made_up(60, seed=1, size=300, words=3000)
    items = [" ".join(t.split()[k:k + size]) for k, (t, size) in enumerate(zip(texts, [5, 8, 20, 40, 60] * 12, strict=True))]
    texts[7] = texts[7].upper()
    cut = texts[9].split()
    texts[9] = " ".join(cut[:9 + 56] + ["new"] + cut[9 + 57:])
    cut = texts[14].split()
    texts[14] = " ".join(cut[:14 + 30] + ["new"] * 9 + cut[14 + 39:])
    texts += [*ODD_TEXTS, items[4] + " " + items[3]]
    items += [None, "", "too short an", items[3]]

    def grams(text):
        w = re.findall(rf"[^{WHITE}]+", (text or "").lower())
        return set(zip(*(w[k:] for k in range(5)), strict=False))

    df = frame(spark, texts, matches=list(range(len(texts))))
    want = Counter()
    for doc in df.collect():
        for i, item in enumerate(items):
            if grams(item) and len(grams(item) & grams(doc.text)) >= 0.8 * len(grams(item)):
                want[doc.doc_id, doc.text, i] += 1
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_items(df, table)
    assert found.columns == ["doc_id", "text", "matches"]
    assert Counter((r.doc_id, r.text, m.item_id) for r in found.collect() for m in r.matches) == want
    assert len(want) >= 60
    assert all(not r.matches for r in decontamination.find_items(df, all_empty(table)).collect())


def test_common_lines_are_dropped(spark):
    texts = [f"own {i}\n{'  Shared LINE\t' if i % 2 else 'shared line'}\n\nkept {i % 7}\nÉTÉ" for i in range(24)]
    texts += [*ODD_TEXTS, "shared line", "shared line\nshared line"]
    df = frame(spark, texts, n_lines=["x"] * len(texts))

    def keys(text):
        return [re.sub("[A-Z]", lambda m: m[0].lower(), x.strip(WHITE)) for x in (text or "").split("\n")]

    seen = Counter(k for t in texts for k in set(keys(t)))
    want = Counter()
    for row in df.collect():
        kept = [x for x, k in zip((row.text or "").split("\n"), keys(row.text), strict=True) if not k or seen[k] < 10]
        n = len(keys(row.text))
        want[row.doc_id, None if row.text is None else "\n".join(kept), n, n - len(kept)] += 1
    got = line_dedup.drop_common_lines(df)
    assert Counter(tuple(r) for r in got.select("doc_id", "text", "n_lines", "n_dropped").collect()) == want
    assert line_dedup.drop_common_lines(all_empty(df)).count() == 0


@pytest.mark.parametrize("width", [8, 40])
def test_repeated_passages_are_removed(spark, width):
    base = made_up(30, seed=6, size=60)
    texts = [*base, base[0], base[1][:90], "new " + base[2][7:] + base[3], base[4][:width], "é" * 60, "ab" * 50, *ODD_TEXTS]
    df = frame(spark, texts)
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + width] for d in data for i in range(len(d) - width + 1))
    want = Counter()
    for row, d in zip(df.collect(), data, strict=True):
        gone = {k for i in range(len(d) - width + 1) if seen[d[i:i + width]] > 1 for k in range(i, i + width)}
        want[row.doc_id, len(d), len(gone), sum(k - 1 not in gone for k in gone), bytes(c for k, c in enumerate(d) if k not in gone)] += 1
    assert Counter((*r[:4], bytes(r.kept)) for r in repeats.drop_repeats(df, width=width).collect()) == want
    assert repeats.drop_repeats(all_empty(df)).count() == 0


def test_few_windows_of_edited_copies_are_compared_one_by_one(spark, monkeypatch):
    width, rng, rows = 400, random.Random(9), Counter()
    base = made_up(1, seed=12, size=600)[0]
    texts = [base]
    for _ in range(12):  # made-up copies, each with three changed bytes
        copy = list(base)
        for at in rng.sample(range(len(base)), 3):
            copy[at] = "#"
        texts.append("".join(copy))
    stage = repeats.staged

    def counted(df, job):
        table = stage(df, job)
        rows[job] += table.count()
        return table

    monkeypatch.setattr(repeats, "staged", counted)
    found = {r.doc_id: r.n_removed for r in repeats.drop_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    seen = Counter(t[i:i + width] for t in texts for i in range(len(t) - width + 1))
    for k, t in enumerate(texts):
        assert found[k] == len({j for i in range(len(t) - width + 1) if seen[t[i:i + width]] > 1 for j in range(i, i + width)})
    assert sum(rows.values()) < len(seen) / 2


def test_shards_are_contiguous_and_balanced(spark):
    rng = random.Random(2)
    rows = [(i // 2 if i % 5 else None, rng.choice([None, 0, 1, 5, 90])) for i in range(2000)]
    df = spark.createDataFrame(rows, "doc_id long, size long")
    got = sharding.shard_by_size(df, 7, "size", "doc_id").collect()
    assert Counter((r.doc_id, r["size"]) for r in got) == Counter(rows)
    total = Counter()
    slots: dict[int, list] = {}
    for r in got:
        total[r.shard] += r["size"] or 0
        slots.setdefault(r.shard, []).append((r.slot, -1 if r.doc_id is None else r.doc_id))
    assert max(total.values()) - min(total.values()) <= 2 * 90
    last = -1
    for shard in range(7):
        placed = sorted(slots[shard])
        assert [s for s, _ in placed] == list(range(len(placed)))
        assert placed[0][1] >= last and [d for _, d in placed] == sorted(d for _, d in placed)
        last = placed[-1][1]
    assert sharding.shard_by_size(all_empty(df), 7, "size", "doc_id").count() == 0


def measures(text):
    """Repetition measures, counted plainly."""
    text = text or ""
    words = re.findall(rf"[^{WHITE}]+", text)
    windows = list(zip(words, words[1:], words[2:], strict=False))
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if x.strip(WHITE)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))


def test_quality_measures_and_verdicts(spark):
    english = "the cat and a dog are in the garden of that house with it as they sat on the wall for tea"
    rng = random.Random(4)
    good = [". ".join(" ".join(rng.sample(english.split(), 12)) for _ in range(12)) for _ in range(40)]
    noise = [" ".join(f"{w}%%%" for w in t.split()) for t in good[:3]] + [good[0].upper() + " !!"]
    texts = [*good, *noise, "word again now " * 40, *ODD_TEXTS]
    rows = quality.judge_quality(frame(spark, texts, lang=["en"] * len(texts), note=texts[:1] * len(texts))).collect()
    plain = frame(spark, texts).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert Counter((r.doc_id, *[r[n] for n in names]) for r in rows) == Counter((r.doc_id, *measures(r.text)) for r in plain)
    assert sum(r.kept for r in rows) == len(good)
    assert all(r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) for r in rows)
    assert quality.judge_quality(all_empty(frame(spark, texts, lang=["en"] * len(texts)))).count() == 0


def test_texts_without_common_words_are_not_kept(spark):
    rng = random.Random(5)
    common = quality.COMMON_WORDS["en"].split()
    every = {w for line in quality.COMMON_WORDS.values() for w in line.split()}
    others = sorted(set(" ".join(made_up(40)).split()) - every)

    def text(n, n_common):
        # As in real texts, the first common words are far more frequent than the last ones.
        words = rng.choices(common, [1 / k for k in range(1, len(common) + 1)], k=n_common) + rng.choices(others, k=n - n_common)
        return " ".join(rng.sample(words, n))

    prose = [text(n, n // 4) for n in (60, 100, 200, 400, 1000) for _ in range(20)]
    lists = [text(n, 0) for n in (60, 100, 200, 400, 1000)]
    rows = quality.judge_quality(spark.createDataFrame(
        [(i, t, "en") for i, t in enumerate(prose + lists)], "doc_id long, text string, lang string")).collect()
    assert not any(r.base_failed for r in rows)
    assert {r.doc_id for r in rows if r.kept} == set(range(len(prose)))


def brute_groups(rows, width, similarity_):
    """Component of each row by comparing all pairs."""
    def grams(text):
        w = re.findall(rf"[^{WHITE}]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return set(zip(*(w[k:] for k in range(width)), strict=False)) if len(w) >= width else {tuple(w)} if w else set()

    sets, root = [grams(r.text) for r in rows], list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) >= similarity_ * len(a | b) - 1e-9:
                root[find(i)] = find(j)
    lowest: dict[int, int] = {}
    for i, r in enumerate(rows):
        lowest[find(i)] = min(lowest.get(find(i), r.doc_id), r.doc_id)
    return Counter((r.doc_id, len(s), lowest[find(i)]) for i, (r, s) in enumerate(zip(rows, sets, strict=True)))


@pytest.mark.parametrize("width, limit, hot", [(3, 0.9, 128), (5, 0.8, 4), (1, 0.5, 4)])
def test_similar_groups_match_all_pairs(spark, monkeypatch, width, limit, hot):
    monkeypatch.setattr(similarity, "HOT", hot)
    monkeypatch.setattr(similarity, "LONG", 100)
    rng = random.Random(width)
    base = made_up(12, seed=width, size=260, words=900) + made_up(12, seed=9, size=9, words=40)
    texts = [*ODD_TEXTS[:-1], "a b", "A  b", "b a"]
    for text in base:
        for _ in range(12):  # near copies with some words replaced, at differing strength
            words = text.split()
            for k in rng.sample(range(len(words)), int(len(words) * rng.choice([0, 0.01, 0.02, 0.04, 0.1]))):
                words[k] = f"new{rng.randint(0, 50)}"
            texts.append(" ".join(words))
    df = spark.createDataFrame([(i - (i % 9 == 8), t) for i, t in enumerate(texts)], "doc_id long, text string").cache()
    got = similarity.similar_groups(df, width=width, similarity=limit).collect()
    assert Counter(tuple(r) for r in got) == brute_groups(df.collect(), width, limit)
    assert similarity.similar_groups(all_empty(df), width=width, similarity=limit).count() == 0


def test_near_copies_are_compared_with_a_typical_text(spark, monkeypatch):
    rng = random.Random(5)
    base = made_up(1, seed=5, size=300, words=900)[0].split()[:150]
    texts = [" ".join(base)]
    for i in range(300):  # made-up near copies: one or two words of the same text replaced
        words = list(base)
        for k in rng.sample(range(len(words)), rng.randint(1, 2)):
            words[k] = f"new{i}x{k}"
        texts.append(" ".join(words))
    compared, similar = [], similarity._similar

    def counted(pairs, *more):
        compared.append(pairs.count())
        return similar(pairs, *more)

    monkeypatch.setattr(similarity, "_similar", counted)
    got = similarity.similar_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), width=3, similarity=0.9)
    assert {r.component_id for r in got.collect()} == {0}
    assert compared[1] < len(texts)


def test_connected_components(spark):
    chain = [(i, i + 1) for i in range(0, 40)] + [(100 - i, 200) for i in range(9)] + [(7, 7), (None, 3), (300, 301), (301, 300)]
    got = {r.id: r.root for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys([*range(92, 101), 200], 92), 300: 300, 301: 300}


def test_toxicity_on_documents_that_were_not_learned(spark, sf, data_root):
    large = os.path.join(data_root, "sf0.1")
    documents, labels = (spark.read.parquet(f"{large}/{t}.parquet") for t in ("documents", "labels"))
    unseen = F.col("doc_id") % 4 == 0
    chain = queries.toxicity_chain(documents, labels.where(~unseen))
    rows = toxicity.score(documents.where(unseen).join(labels, "doc_id").drop("toxicity"), chain).select(
        "doc_id", "lang", F.col("toxicity")["low_quality"].alias("low_quality"), F.col("toxic").alias("found")).join(labels, "doc_id").collect()
    true = Counter((bool(r.toxic), r.found) for r in rows)
    # One in twenty of these labels is wrong.
    assert true[True, True] >= 0.75 * (true[True, True] + true[True, False])
    assert true[False, True] <= 0.02 * (true[False, True] + true[False, False])
    for lang in ("en", "de", "fr", "es"):
        found = [r.found for r in rows if r.toxic and r.lang == lang]
        assert sum(found) >= 0.85 * len(found) > 0, lang
    low = Counter((r.quality == 0, r.low_quality >= 0.5) for r in rows)
    assert low[True, True] >= 0.65 * (low[True, True] + low[True, False])
    assert low[False, True] <= 0.02 * (low[False, True] + low[False, False])
    odd = toxicity.score(frame(spark, ODD_TEXTS), chain).collect()
    assert len(odd) == len(ODD_TEXTS) and not any(r.toxic for r in odd)
    nothing = toxicity.fit(all_empty(documents).withColumn("toxic", F.lit(1)), ["toxic"])
    assert not toxicity.score(frame(spark, ODD_TEXTS), nothing).where("toxic").count()


def test_long_clean_texts_are_not_toxic(spark, data_root):
    large = os.path.join(data_root, "sf0.1")
    documents, labels = (spark.read.parquet(f"{large}/{t}.parquet") for t in ("documents", "labels"))
    unseen = F.col("doc_id") % 4 == 0
    chain = queries.toxicity_chain(documents, labels.where(~unseen))
    clean = documents.join(labels.where(unseen & (F.col("toxic") == 0)), "doc_id").where("text is not null").orderBy("doc_id")
    texts: dict[str, list[str]] = {}
    for r in clean.select("lang", "text").collect():
        texts.setdefault(r.lang, []).append(r.text)
    # Long texts are made up for the test by joining ten clean ones of a language.
    joined = [(lang, "\n".join(found[i:i + 10])) for lang, found in texts.items() for i in range(0, len(found) - 9, 10)]
    assert {lang for lang, _ in joined} >= {"en", "de", "fr", "es"}
    scored = toxicity.score(spark.createDataFrame(joined, "lang string, text string"), chain)
    assert [r.lang for r in scored.where("toxic").collect()] == []


def test_languages_of_held_out_and_mixed_texts(spark, sf):
    documents = spark.read.parquet(f"{sf}/documents.parquet")
    seen = F.col("doc_id") % 4 != 2
    languages, model = language.fit(documents.where(seen))
    rows = language.identify(documents.where(~seen), languages, model).where("lang is not null and length(text) > 40").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows)
    by = {r.lang: r.text for r in documents.where("length(text) > 3000").dropDuplicates(["lang"]).collect()}
    mixed = language.identify(frame(spark, [by["en"][:2000] + by["fr"][:1000], *ODD_TEXTS]), languages, model).collect()
    assert mixed[0].lang_pred == "en" and set(mixed[0].lang_shares) == {"en", "fr"} and 0.5 < mixed[0].score < 0.8
    assert all((r.lang_pred == "und") == (not re.search(r"[^\W\d_]", r.text or "")) for r in mixed)
    none, empty = language.fit(all_empty(documents))
    assert {r.lang_pred for r in language.identify(documents, none, empty).collect()} == {"und"}


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_queries_over_odd_tables(spark, odd):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    assert {r.doc_id: r.decoded_sha256 for r in queries.bpe_digests(spark, odd).collect()} == {i: digest(t) for i, t in texts.items()}
    shards = queries.balanced_shards(spark, odd).collect()
    assert {r.doc_id: (r["size"], r.text_crc32) for r in shards} == {i: (len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in texts.items()}
    for query in (queries.packed_documents, queries.line_dedup_digests, queries.toxic_documents, queries.quality_verdicts,
                  queries.near_duplicate_groups, queries.document_languages):
        assert query(spark, odd).count() == len(texts)
    assert queries.contaminated_documents(spark, odd).count() > 0
