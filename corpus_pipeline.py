"""Prepares a text corpus for training: from raw documents to token ids, in five stages.

Every stage reads the documents that the one before it kept, and all but the last return the columns
of ``documents``. ``run`` writes each stage's result to the shared storage folder, so a lost executor
costs at most the work of the stage it ran.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import bpe, decontamination, line_dedup, queries, similarity, toxicity
from martkit.llm.columns import staged


def _folded(docs: DataFrame) -> DataFrame:
    """The text beside one struct of all other columns, whose names then can't clash with new ones."""
    return docs.select("text", F.struct(*[c for c in docs.columns if c != "text"]).alias("rest"))


def _unfolded(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*["text" if c == "text" else F.col("rest")[c].alias(c) for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a classifier fitted on the labelled ones doesn't find toxic."""
    chain = queries.toxicity_chain(docs, queries.table(spark, data_dir, "labels"))
    return _unfolded(toxicity.score(_folded(docs), chain).where(~F.col("toxic")), docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents without the lines that ten or more of them share; n_chars follows the text."""
    folded = _folded(docs).withColumn("id", F.xxhash64("rest"))
    kept = _unfolded(line_dedup.drop_common_lines(folded, row_id="id"), docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of copies and near copies; which one is the same on every run."""
    rows = _folded(docs).withColumn("row", F.xxhash64("rest.doc_id", "text"))
    groups = similarity.similar_groups(rows, row_id="row")
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("row"))
    return _unfolded(rows.join(kept, "row", "left_semi").dropDuplicates(["row"]), docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = decontamination.find_items(_folded(docs), queries.table(spark, data_dir, "benchmark"))
    return _unfolded(found.where(F.size("matches") == 0), docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document (little-endian unsigned 32-bit) in place of its text."""
    columns = [c for c in ("doc_id", "lang", "source") if c in docs.columns]
    return bpe.encode(docs.select("text", *columns), queries.tokenizer_file(queries.RANKS)).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("similarity_join", keep_one_of_similar),
    ("decontamination", drop_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the last one's result."""
    docs = queries.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name)
    return docs
