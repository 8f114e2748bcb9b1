"""Quality rules: repetition measures and the divergence of a text from its language's usual
distribution of character classes and common words."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.columns import staged

WHITE_SPACE = r"[ \t-\r]+"
SYMBOLS = "#*$%&|<>"

# Frequent function words of each language; they make up the word histogram.
COMMON_WORDS = {
    "en": "the of and to in a is that it for was on are with as by at be this from or have an not",
    "de": "der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als auch es an er",
    "fr": "de la le et les des en un du une que est pour qui dans par plus pas au sur ne se ce il avec sont",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o",
}

# Character classes, removed one after the other, so that each scan sees only what the last left.
CHARACTER_CLASSES = {
    "lower": "[a-zß-öø-ÿ]+",
    "space": WHITE_SPACE,
    "upper": "[A-ZÀ-ÖØ-Þ]+",
    "stop": r"[.,;:'\"()\-]+",
    "digit": "[0-9]+",
    "symbol": r"[#*$%&|<>!?@^_~+=/\\{}\[\]`]+",
}


def repetition_measures(df: DataFrame, text: str = "text") -> DataFrame:
    """Add word, symbol and repetition counts of each whole text (a NULL text has none).

    n_words and word_chars count words (runs without ASCII white space) and their code points;
    n_symbols counts the characters ``#*$%&|<>``; n_dup_lines counts lines with a word that equal
    an earlier line; n_repeat_words counts the words inside three-word windows that occur at
    least twice in the text.

    Repeated windows are found by sorting a text's window hashes with their positions, so a text
    of n words costs n log n and rows never leave their partition.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(whole, WHITE_SPACE), lambda w: w != "")
    lines = F.filter(F.split(whole, "\n", -1), lambda line: F.btrim(line, F.lit(" \t\x0b\x0c\r")) != "")
    df = df.withColumns({"__words": words, "__lines": lines})
    n = F.size("__words")
    windows = F.when(n >= 3, F.transform(F.sequence(F.lit(0), n - 3), lambda i: F.xxhash64(
        F.get("__words", i), F.get("__words", i + 1), F.get("__words", i + 2)))).otherwise(F.array().cast("array<bigint>"))
    df = df.withColumn("__windows", windows)
    # Only texts with a repeated window need their windows sorted with positions.
    df = df.withColumn("__sorted", F.when(
        F.size(F.array_distinct("__windows")) < F.size("__windows"),
        F.sort_array(F.transform("__windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    twice = F.filter(F.transform("__sorted", lambda x, i: F.when(
        (F.get("__sorted", i - 1)["h"] == x["h"]) | (F.get("__sorted", i + 1)["h"] == x["h"]), x["i"])),
        lambda i: i.isNotNull())
    covered = F.size(F.array_distinct(F.flatten(F.transform(twice, lambda i: F.array(i, i + 1, i + 2)))))
    return df.withColumns({
        "n_words": n.cast("long"),
        "word_chars": F.length(F.regexp_replace(whole, WHITE_SPACE, "")).cast("long"),
        "n_symbols": (F.length(whole) - F.length(F.translate(whole, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
        "n_repeat_words": F.when(F.col("__sorted").isNull(), 0).otherwise(covered).cast("long"),
    }).drop("__lines", "__windows", "__sorted")


def _histograms(df: DataFrame, text: str, vocabulary: list[str]) -> DataFrame:
    """Add ``class_share`` and ``word_share``: the shares of each character class and common word,
    each with a last entry for everything else."""
    whole = F.coalesce(F.col(text), F.lit(""))
    df = df.withColumn("__left0", whole)
    for k, characters in enumerate(CHARACTER_CLASSES.values()):
        df = df.withColumn(f"__left{k + 1}", F.regexp_replace(f"__left{k}", characters, ""))
    size = F.length("__left0")
    last = len(CHARACTER_CLASSES)
    classes = [F.length(f"__left{k}") - F.length(f"__left{k + 1}") for k in range(last)] + [F.length(f"__left{last}")]
    df = df.withColumn("class_share", F.when(size > 0, F.array(*[c / size for c in classes])))
    df = df.drop(*[f"__left{k}" for k in range(last + 1)])
    # The common words of a text as one string with a space on each side of each word: removing a
    # word shortens it by the word's occurrences.
    common = F.filter(F.split(F.lower(whole), WHITE_SPACE), lambda w: w.isin(vocabulary))
    df = df.withColumn("__common", F.concat(F.lit(" "), F.array_join(common, "  "), F.lit(" ")))
    n, size = F.size("__words"), F.octet_length("__common")
    counts = [(size - F.octet_length(F.replace("__common", F.lit(f" {w} "), F.lit("")))) / (len(w.encode()) + 2) for w in vocabulary]
    df = df.withColumn("__counts", F.array(*counts))
    total = F.aggregate("__counts", F.lit(0.0), lambda a, x: a + x)
    shares = F.transform(F.concat("__counts", F.array(n - total)), lambda c: c / n)
    return df.withColumn("word_share", F.when(n > 0, shares)).drop("__common", "__counts")


def _distance(share: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance (0 to 1) between a histogram and a reference one."""
    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(share, F.array(*map(F.lit, reference)), lambda p, q: part(p, q) + part(q, p))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, x: a + x) / 2))


def _distance_without_words(reference: list[float]) -> float:
    """Distance between a reference of common words and a text that has none of them."""
    rest = reference[-1]
    both = math.log2(2 / (1 + rest)) + (rest * math.log2(2 * rest / (1 + rest)) if rest else 0.0)
    return math.sqrt(max(0.0, both + sum(reference[:-1])) / 2)


def judge_quality(df: DataFrame, text: str = "text", language: str = "lang", min_words: int = 50,
                  max_repeated: int = 50, max_class_distance: float = 0.2, max_word_distance: float = 0.75) -> DataFrame:
    """Measure each row and decide whether its text is kept; texts themselves are not returned.

    ``base_failed`` holds for texts under ``min_words`` words or with over ``max_repeated`` percent
    of their words in repeated three-word windows. The other texts are compared with a reference
    per language, the mean histogram of all its texts that pass the base rules: a text whose
    character classes or common words lie further than the allowed Jensen-Shannon distance from
    every language's reference isn't kept. ``max_word_distance`` is a part of the distance at which a
    text without any common word lies from the same reference, and what chance adds to the distance
    of a text with few words isn't counted. A language without such texts has no reference; with no
    reference at all, the base rules decide. Columns of ``df`` with the names of new ones are
    replaced; NULL and empty texts have no words and fail the base rules.
    """
    vocabulary = sorted({w for line in COMMON_WORDS.values() for w in line.split()})
    rest = [c for c in df.columns if c != text]
    measured = _histograms(repetition_measures(df, text), text, vocabulary).drop("__words", text)
    measured = staged(measured.withColumn("base_failed", (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))), "text_measures")

    # References: one short vector per language of COMMON_WORDS, whatever the number of texts.
    usual = measured.where(~F.col("base_failed") & F.col(language).isin(list(COMMON_WORDS)))
    means = (usual.select(language, F.posexplode(F.concat("class_share", "word_share")).alias("at", "share"))
             .groupBy(language, "at").agg(F.avg("share").alias("share")).collect())
    references: dict[str, dict[int, float]] = {}
    for row in means:
        references.setdefault(row[language], {})[row["at"]] = row["share"]
    split = len(CHARACTER_CLASSES) + 1
    vectors = [[found[i] for i in sorted(found)] for found in references.values()]

    def distances(share: str, part: slice) -> list[Column]:
        return [_distance(F.col(share), v[part]) for v in vectors]

    def least(values: list[Column]) -> Column:
        return reduce(F.least, values[1:], values[0]) if values else F.lit(0.0)

    # A sample of n words lies, squared, about (different words - 1) / (8 n ln 2) from its own source.
    chance = (F.size(F.filter("word_share", lambda x: x > 0)) - 1) / (8 * math.log(2) * F.col("n_words"))
    words = slice(split, None)
    measured = measured.withColumn("__distances", F.array(*distances("word_share", words)).cast("array<double>"))
    near = [F.pow(F.get("__distances", F.lit(i)), 2) - chance <= (max_word_distance * _distance_without_words(v[words])) ** 2
            for i, v in enumerate(vectors)]
    return (measured.withColumns({"class_distance": least(distances("class_share", slice(0, split))),
                                  "word_distance": least([F.get("__distances", F.lit(i)) for i in range(len(vectors))])})
            .withColumn("kept", ~F.col("base_failed") & (F.col("class_distance") <= max_class_distance)
                        & reduce(Column.__or__, near, F.lit(not near)))
            .select(*[c for c in rest if c in measured.columns and c not in ("class_share", "word_share", "__distances")],
                    *[c for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                                  "class_distance", "word_distance", "kept") if c not in rest]))
