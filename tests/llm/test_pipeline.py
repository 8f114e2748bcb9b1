"""The corpus pipeline on small made-up documents whose right treatment is known."""

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from martkit.llm import bpe, queries

FILL = "plain words about rivers hills bridges markets trains and quiet towns that nobody disputes at all today "


def test_each_stage_decides_as_it_should(spark, tmp_path):
    def own(i):
        return " ".join(f"w{i}x{k}" for k in range(60))

    item = " ".join(f"question{k}" for k in range(12))
    texts = {i: f"{own(i)}\nAll rights reserved\nend {i}" for i in range(40)}
    texts |= {50: texts[3], 51: texts[4] + " more", 52: own(52) + f" {item} " + own(53), 60: None, 61: "", 62: own(62)}
    texts |= {100 + i: f"{FILL} {own(100 + i)} made up insult: you idiot scum" for i in range(40)}
    docs = spark.createDataFrame([(i, t, "en", "s", 0, True) for i, t in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long, toxic boolean")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i >= 100)) for i in texts], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.schema == docs.schema
    rows = {r.doc_id: r for r in kept.collect()}
    assert not [i for i in rows if i >= 100] and 52 not in rows
    assert len({3, 50} & set(rows)) == 1 and len({4, 51} & set(rows)) == 1
    assert {*range(40)} - {3, 4} <= set(rows) and {60, 61, 62} <= set(rows)
    assert rows[7].text == texts[7].replace("\nAll rights reserved", "") and rows[7].n_chars == len(rows[7].text)

    tokens = corpus_pipeline.run(spark, str(tmp_path))
    decoder = bpe.Decoder(bpe.read_ranks(queries.tokenizer_file(queries.RANKS)))
    assert {r.doc_id: decoder.decode(r.token_ids).decode() for r in tokens.collect()} == {i: r.text or "" for i, r in rows.items()}
    assert tokens.where(F.col("n_tokens") != F.length("token_ids") / np.int32(4).item()).count() == 0
