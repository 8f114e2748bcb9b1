"""Jobs over the tables ``documents``, ``benchmark`` and ``labels``: each applies one operator to a
whole table and reports its result per document."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import (bpe, chunk_reuse, decontamination, language, line_dedup, packing, quality, repeats, sharding,
                         similarity, toxicity)

RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with byte-level BPE; digests of the ids and the bytes."""
    ranks = tokenizer_file(RANKS)
    encoded = bpe.encode(table(spark, data_dir, "documents").select("doc_id", "text"), ranks)
    decoded = bpe.decode(encoded.select("doc_id", "n_tokens", "token_ids"), ranks)
    return decoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def chunk_reuse_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, reusing shared chunks; digests of the ids and the text."""
    path = tokenizer_file(WORD_TOKENIZER)
    encoded = chunk_reuse.encode(table(spark, data_dir, "documents").select("doc_id", "text"), path)
    decoded = chunk_reuse.decode(encoded.select("doc_id", "n_tokens", "token_ids"), path)
    return decoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def repeat_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte passages from all documents; a digest of the bytes that stay."""
    return repeats.drop_repeats(table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document's ids into Arrow files and read the documents back from them."""
    manifest = packing.write_sequences(table(spark, data_dir, "documents"), tokenizer_file(WORD_TOKENIZER))
    return packing.read_sequences(spark, manifest).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found inside documents, one row per document and item."""
    found = decontamination.find_items(table(spark, data_dir, "documents").select("doc_id", "text"),
                                       table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.explode("matches").alias("match")).select("doc_id", "match.item_id", "match.containment")


def line_dedup_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the lines that ten or more documents share; a digest of what each document keeps."""
    kept = line_dedup.drop_common_lines(table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def toxicity_chain(documents: DataFrame, labels: DataFrame) -> toxicity.Chain:
    """A chain low_quality, toxic, fitted on a sample of the labelled documents. Without quality
    labels it has the category toxic alone."""
    if "quality" not in labels.columns:
        return toxicity.fit(toxicity.labelled_sample(documents.select("doc_id", "text"), labels, "toxic"), ["toxic"])
    labels = labels.withColumn("low_quality", F.col("quality") == 0)
    sample = toxicity.labelled_sample(documents.select("doc_id", "text"), labels, "toxic", others=["low_quality"])
    return toxicity.fit(sample, ["low_quality", "toxic"])


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity categories of every document and whether it is toxic."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score(documents, toxicity_chain(documents, table(spark, data_dir, "labels")))
    return scored.select("doc_id", *[F.col("toxicity")[c].alias(f"{c}_probability") for c in ("low_quality", "toxic")],
                         "toxic")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place all documents into eight contiguous shards of near equal bytes."""
    text = F.col("text")
    sizes = table(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"))
    return sharding.shard_by_size(sizes, 8, "size", "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures of every document and whether its distribution is that of its language."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return quality.judge_quality(documents).drop("lang")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a shingle similarity of 0.9 or more."""
    return similarity.similar_groups(table(spark, data_dir, "documents").select("doc_id", "text"), width=3, similarity=0.9)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    documents = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    languages, model = language.fit(documents.where(~F.coalesce(held_out, F.lit(False))))
    return language.identify(documents.select("doc_id", "text"), languages, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")
