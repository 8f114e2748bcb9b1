"""Removal of lines that many documents share (licence lines, navigation, boilerplate)."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.columns import staged

BLANKS = " \t\n\x0b\x0c\r"


def line_keys(text: Column) -> Column:
    """The key of each line of a text: outer white space removed, A-Z lower-cased."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.transform(F.split(lower, "\n", -1), lambda line: F.btrim(line, F.lit(BLANKS)))


def drop_common_lines(df: DataFrame, text: str = "text", min_documents: int = 10, min_length: int = 1,
                      row_id: str = "doc_id") -> DataFrame:
    """Remove every line whose key is found in at least ``min_documents`` rows.

    The text is replaced by its other lines, joined in their order; ``n_lines`` and ``n_dropped``
    are added (replacing columns of those names). Keys shorter than ``min_length`` code points
    are never dropped. A NULL text stays NULL and an empty text stays empty; both count as one
    empty line. Each row is a document of its own, also where ids repeat or are NULL.

    Lines are exploded with their positions and hashed to 128 bits; documents are counted per hash
    with a partial sum before the shuffle, so a line found everywhere costs no more than a rare
    one. Only positions travel back to the documents, whose text is shuffled once.
    """
    doc, gone, lines, result = "__line_doc", "__line_gone", "__line_all", "__line_text"
    out = [c for c in df.columns if c.lower() not in ("n_lines", "n_dropped")]
    identity = F.xxhash64(F.col(row_id), F.col(text))  # rows that agree in both lose the same lines
    hashes = [F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")]
    long_enough = F.length("key") >= max(1, min_length)
    filled = df.where(F.col(text).isNotNull())

    # Staged, so that the join below can split the rows of a line that is found everywhere.
    common = staged(filled.select(F.explode(F.array_distinct(line_keys(F.col(text)))).alias("key")).where(long_enough)
                    .groupBy(*hashes).agg(F.count(F.lit(1)).alias("documents"))
                    .where(F.col("documents") >= min_documents).select("h1", "h2"), "common_lines")
    dropped = (filled.select(identity.alias(doc), F.posexplode(line_keys(F.col(text))).alias("at", "key"))
               .where(long_enough).select(doc, "at", *hashes).join(common, ["h1", "h2"])
               .groupBy(doc).agg(F.collect_set("at").alias(gone)))
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(gone))
    return (df.select(*out, identity.alias(doc)).join(dropped, doc, "left")
            .withColumn(lines, F.split(F.col(text), "\n", -1))
            .withColumns({
                "n_lines": F.when(F.col(text).isNull(), 1).otherwise(F.size(lines)).cast("long"),
                "n_dropped": F.when(F.col(gone).isNull(), 0).otherwise(F.size(gone)).cast("long"),
                result: F.when(F.col(gone).isNull(), F.col(text)).otherwise(
                    F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")),
            })
            .select(*[F.col(result).alias(c) if c == text else F.col(c) for c in out], "n_lines", "n_dropped"))
