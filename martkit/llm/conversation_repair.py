"""Cheapest repair of conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation is empty, or an optional system turn followed by pairs of user and assistant.
Four points describe how far a conversation has got in that pattern: nothing said (0), system (1),
user (2) and assistant (3) spoke last. The repair grammar has a symbol for each pair of points, which
stands for all turns that lead from one to the other, and binary rules (p, q) -> (p, r) (r, q) only.

Parsing is bottom-up by span length: a span's cell holds, for each symbol, the cheapest edits of the
span's turns, and two neighbouring spans combine by the rules. As a symbol stands for every way
between its points, any place to split a span gives the same minimum, so one is enough. That keeps
the work in proportion to the number of turns and lets spans of one conversation be parsed on
different executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from martkit.llm.columns import map_arrow, numbered, staged

BLANKS = " \t\n\x0b\x0c\r"
SPAN_BITS = 8  # spans of up to 256 turns, then up to 256 spans, are combined in one task
DELETE, REROLE, INSERT, CUT_OFF = 4, 3, 3, 3  # costs; CUT_OFF is added for a cut-off turn that stays

# Edits as letters. Those for a user come before those for an assistant and both lie where the audit's
# own letters do, D < I < K < R, so that comparing them compares audits.
# D delete, I insert user, J insert assistant, K keep, R make user, S make assistant.
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
FINAL = (0, 3)
IN_ORDER = {"su", "ua", "au"}
FAULTS = ("blank", "duplicate", "truncated")
TURN_EDITS = "[IJ]*[DKRS](?:[IJ]+$)?"  # those of one turn, insertions before it included
SPAN = ("illegal long, initials array<string>, "
        "cell array<struct<start:int,goal:int,edits:struct<cost:bigint,letters:string,spans:array<string>>>>")

Edits = tuple[int, str, tuple[str, ...]]  # cost, letters, and the letters of each finished span
Cell = dict[tuple[int, int], Edits]


def combine(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans; of equally cheap edits, the ones whose letters sort first."""
    cell: Cell = {}
    for p, r, q in _rules():
        a, b = left.get((p, r)), right.get((r, q))
        if a and b:
            found, best = (a[0] + b[0], a[1] + b[1], a[2] + b[2]), cell.get((p, q))
            if best is None or found < best:
                cell[p, q] = found
    return cell


@cache
def _rules() -> list[tuple[int, int, int]]:
    """Binary rules whose symbols can be reached: a point is never left for an earlier one but 3 for 2."""
    ways = {(p, q) for p in range(4) for q in range(4) if p <= q or (p, q) == (3, 2)}
    return [(p, r, q) for p, r in sorted(ways) for q in range(4) if (r, q) in ways]


@cache
def _insertions() -> Cell:
    """The cell of no turns at all: what insertions alone can do."""
    cell: Cell = {(p, p): (0, "", ()) for p in range(4)}
    cell |= {(p, NEXT[p, role]): (INSERT, letter, ()) for role, letter in (("u", "I"), ("a", "J")) for p in range(4) if (p, role) in NEXT}
    while (more := combine(cell, cell)) != cell:
        cell = more
    return cell


@cache
def turn_cell(initial: str, fault: str | None) -> Cell:
    """The cell of one turn, by the first letter of its role, with any insertions around it."""
    cell: Cell = {(p, p): (DELETE, "D", ()) for p in range(4)}
    if fault not in ("blank", "duplicate"):
        cost = CUT_OFF if fault == "truncated" else 0
        for role, letter, price in (("a", "S", REROLE), ("u", "R", REROLE), (initial, "K", 0)):
            for p in range(4):
                if (p, role) in NEXT:
                    cell[p, NEXT[p, role]] = (cost + price, letter, ())
    return combine(combine(_insertions(), cell), _insertions())


def parse(cells: list[Cell]) -> Cell:
    """The cell of consecutive spans, combined in pairs until one is left."""
    while len(cells) > 1:
        pairs = [combine(a, b) for a, b in zip(cells[::2], cells[1::2], strict=False)]
        cells = pairs + cells[2 * len(pairs):]
    return cells[0]


class Repairs(NamedTuple):
    """``conversations``: one row per conversation with its faults and edits. ``turns``: the repaired
    turns, in order by ``row`` and ``part``."""

    conversations: DataFrame
    turns: DataFrame


def repair(df: DataFrame, conversation: str = "conv_id", order_by: str = "turn", role: str = "role", text: str = "text") -> Repairs:
    """Find the cheapest edits that make every conversation sound, and apply them.

    A turn's first fault counts: ``blank`` (nothing but white space), ``duplicate`` (role and text
    seen earlier in the conversation) or ``truncated`` (doesn't end in a full stop, exclamation or
    question mark). Blank and duplicate turns must go. ``illegal`` counts neighbours whose roles can't
    follow each other, by first letters. ``audit`` has a letter per edit in order: keep, rerole,
    delete, insert.

    Turns are taken by ``order_by``, NULLs first, equal ones by role and text. A NULL role or text
    counts as one space. Rows with a NULL conversation form one conversation. Other columns are
    ignored, and an empty table gives empty results. The turns are sorted by range and staged, so a
    conversation may be longer than a task can hold; only its audit has to fit into a row.
    """
    content = F.btrim("text", F.lit(BLANKS))
    fault = (F.when(content == "", "blank").when(F.col("again"), "duplicate")
             .when(~F.right(content, F.lit(1)).isin(".", "!", "?"), "truncated"))
    turns = numbered(df.select(F.col(conversation).alias("conversation"), F.col(order_by).alias("at"),
                               F.coalesce(role, F.lit(" ")).alias("role"), F.coalesce(text, F.lit(" ")).alias("text")),
                     ["conversation", "at", "role", "text"], "row")
    marked = turns.join(_repeated(turns), "row", "left").select(
        "conversation", "row", F.substring("role", 1, 1).alias("initial"), fault.alias("fault"))

    spans = staged(_parsed(
        marked.groupBy("conversation", F.shiftright("row", SPAN_BITS).alias("span"))
        .agg(F.min("row").alias("first_row"), *[F.count_if(F.col("fault") == f).alias(f) for f in FAULTS],
             F.sort_array(F.collect_list(F.struct("row", "initial", "fault"))).alias("parts")), _parse_turns), "turn_spans")
    same = Window.partitionBy("conversation")
    spans = spans.withColumns({"start": F.min("first_row").over(same), "span": F.col("span") - F.min("span").over(same)})

    whole, longest = spans.drop("first_row"), spans.agg(F.max("span")).first()[0] or 0
    while longest:
        whole = staged(_parsed(
            whole.withColumn("at", F.col("span")).withColumn("span", F.shiftright("span", SPAN_BITS))
            .groupBy("conversation", "start", "span")
            .agg(*[F.sum(f).alias(f) for f in FAULTS],
                 F.sort_array(F.collect_list(F.struct("at", "illegal", "initials", "cell"))).alias("parts")), _parse_spans), "wider_spans")
        longest >>= SPAN_BITS

    sound = F.filter("cell", lambda c: (c["start"] == 0) & c["goal"].isin(*FINAL))
    whole = whole.withColumn("best", F.array_min(F.transform(sound, lambda c: c["edits"])))
    edits = (whole.select("start", F.posexplode("best.spans").alias("span", "letters"))
             .join(spans.select("start", "span", "first_row"), ["start", "span"])
             .select("first_row", F.posexplode(F.regexp_extract_all("letters", F.lit(TURN_EDITS), F.lit(0))).alias("k", "letters"))
             .select((F.col("first_row") + F.col("k")).alias("row"), "letters"))
    return Repairs(
        whole.select(F.col("conversation").alias(conversation), *FAULTS, "illegal", "best.cost",
                     F.translate("best.letters", "JS", "IR").alias("audit")),
        _applied(turns, edits).withColumnRenamed("conversation", conversation))


def _repeated(turns: DataFrame) -> DataFrame:
    """Rows whose role and text came earlier in the conversation, with ``again`` set."""
    keys = turns.select("row", F.xxhash64("conversation", "role", "text").alias("h1"),
                        F.xxhash64(F.lit(1), "conversation", "role", "text").alias("h2"))
    # Staged, so that the join can split the rows of a turn that is repeated very often.
    firsts = staged(keys.groupBy("h1", "h2").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("copies"))
                    .where("copies > 1").drop("copies"), "repeated_turns")
    return keys.join(firsts, ["h1", "h2"]).where("row > first").select("row", F.lit(True).alias("again"))


def _parsed(groups: DataFrame, parse_group: Callable[[list[dict]], tuple[int, str, str, Cell]]) -> DataFrame:
    """Replace each group's ``parts`` by what parsing them gives."""
    at = groups.columns.index("parts")
    kept = [i for i in range(len(groups.columns)) if i != at]
    schema = T.StructType([groups.schema[i] for i in kept] + list(T.StructType.fromDDL(SPAN)))
    types = to_arrow_schema(T.StructType.fromDDL(SPAN))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 64):
                part = batch.slice(first, 64)
                found = [parse_group(parts) for parts in part.column(at).to_pylist()]
                made = [[illegal for illegal, *_ in found], [[a, b] for _, a, b, _ in found],
                        [[{"start": p, "goal": q, "edits": dict(zip(("cost", "letters", "spans"), edits, strict=True))}
                          for (p, q), edits in cell.items()] for *_, cell in found]]
                yield pa.RecordBatch.from_arrays([part.column(i) for i in kept] + [
                    pa.array(values, field.type) for values, field in zip(made, types, strict=True)], schema.names)

    return map_arrow(groups, run, schema)


def _parse_turns(parts: list[dict]) -> tuple[int, str, str, Cell]:
    initials = [p["initial"] for p in parts]
    cell = parse([turn_cell(i if i in ("s", "u", "a") else "", p["fault"]) for i, p in zip(initials, parts, strict=True)])
    return (sum(a + b not in IN_ORDER for a, b in pairwise(initials)), initials[0], initials[-1],
            {way: (cost, letters, (letters,)) for way, (cost, letters, _) in cell.items()})


def _parse_spans(parts: list[dict]) -> tuple[int, str, str, Cell]:
    cell = parse([{(c["start"], c["goal"]): (c["edits"]["cost"], c["edits"]["letters"], tuple(c["edits"]["spans"])) for c in p["cell"]}
                  for p in parts])
    between = sum(a["initials"][1] + b["initials"][0] not in IN_ORDER for a, b in pairwise(parts))
    return sum(p["illegal"] for p in parts) + between, parts[0]["initials"][0], parts[-1]["initials"][1], cell


def _applied(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """The turns that the edits leave or insert: conversation, row, part, role and text."""
    letter = F.col("letter")
    return (turns.join(edits, "row")
            .select("conversation", "row", "role", "text", F.posexplode(F.regexp_extract_all("letters", F.lit("."), F.lit(0))).alias("part", "letter"))
            .where(letter != "D")
            .select("conversation", "row", "part",
                    F.when(letter.isin("I", "R"), "user").when(letter.isin("J", "S"), "assistant").otherwise(F.col("role")).alias("role"),
                    F.when(letter.isin("I", "J"), "").otherwise(F.col("text")).alias("text")))
