"""Conversation repair against a search over all edits, and spans of any size against each other.

All turns are made up for the tests."""

import heapq
import random
import re
from itertools import product

import pytest

from martkit.llm import conversation_repair as cr

SOUND = re.compile("(s?(ua)+)?")


def faults(rows):
    """First fault of each (role, text)."""
    seen, found = set(), []
    for role, text in rows:
        content = text.strip(cr.BLANKS)
        found.append("blank" if not content else "duplicate" if (role, text) in seen else "truncated" if content[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def cheapest(rows):
    """Cost, audit and turns of the best repair, by a search in order of cost and audit."""
    marks = faults(rows)
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, roles, turns = heapq.heappop(heap)
        if at == len(rows) and SOUND.fullmatch(roles):
            return cost, audit, list(turns)
        state = (at, "" if not roles else "s" if roles == "s" else roles[-1] + "-")
        if state in done or not any(SOUND.fullmatch(roles + rest) for rest in ("", "a", "ua")):
            continue
        done.add(state)
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 3, audit + "I", at, roles + role[0], (*turns, (role, ""))))
        if at < len(rows):
            role, text = rows[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, roles, turns))
            if marks[at] in (None, "truncated"):
                cut = 3 if marks[at] else 0
                heapq.heappush(heap, (cost + cut, audit + "K", at + 1, roles + (role[:1] or "?"), (*turns, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + cut + 3, audit + "R", at + 1, roles + new[0], (*turns, (new, text))))
    raise AssertionError


def made_up(seed, most=9):
    rng = random.Random(seed)
    return [(rng.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]),
             rng.choice(["", " \n", "Yes.", "Why?", "And then", f"It is {rng.random()}.", f"Go on {rng.random()}"])) for _ in range(rng.randint(1, most))]


@pytest.fixture(params=[1, 8])
def span_bits(request, monkeypatch):
    monkeypatch.setattr(cr, "SPAN_BITS", request.param)


def test_repairs_are_the_cheapest(spark, span_bits):
    conversations = {i: made_up(i) for i in range(150)}
    rows = [(c, turn, role, text, "x", 1) for c, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, row string, cost int")
    repairs = cr.repair(df)
    turns = {}
    for r in repairs.turns.orderBy("row", "part").collect():
        turns.setdefault(r.conv_id, []).append((r.role, r.text))
    found = repairs.conversations.collect()
    assert len(found) == len(conversations)
    for r in found:
        given = conversations[r.conv_id]
        marks, initials = faults(given), [role[:1] for role, _ in given]
        assert (r.cost, r.audit, turns.get(r.conv_id, [])) == cheapest(given)
        assert [r.blank, r.duplicate, r.truncated] == [marks.count(f) for f in cr.FAULTS]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))


def test_any_split_of_a_span_gives_the_same_cell():
    for seed in range(40):
        given = made_up(seed, 6)
        cells = [cr.turn_cell(role[:1], fault) for (role, _), fault in zip(given, faults(given), strict=True)]
        table = {(i, i + 1): {cell: edits[:2] for cell, edits in c.items()} for i, c in enumerate(cells)}
        for length, i in product(range(2, len(cells) + 1), range(len(cells))):
            if i + length <= len(cells):
                ways = [cr.combine(*({k: (*v, ()) for k, v in table[part].items()} for part in ((i, m), (m, i + length))))
                        for m in range(i + 1, i + length)]
                assert all(way == ways[0] for way in ways)
                table[i, i + length] = {k: v[:2] for k, v in ways[0].items()}
        assert {k: v[:2] for k, v in cr.parse(cells).items()} == table[0, len(cells)]


def test_odd_rows(spark, span_bits):
    rows = [(None, None, None, "Hello."), (None, 1, "assistant", None), (7, None, "user", "a."), (7, None, "user", "a."), (7, 3, "assistant", "b.")]
    repairs = cr.repair(df := spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {r.conv_id: (r.cost, r.audit, r.blank, r.duplicate) for r in repairs.conversations.collect()}
    assert found == {None: (8, "DD", 1, 0), 7: (4, "KDK", 0, 1)}
    assert {(r.conv_id, r.role, r.text) for r in repairs.turns.collect()} == {(7, "user", "a."), (7, "assistant", "b.")}
    empty = cr.repair(df.where("false"))
    assert empty.conversations.count() == 0 and empty.turns.count() == 0


def test_a_long_conversation_is_parsed_in_spans(spark):
    roles = ["user", "assistant"]
    rows = [(1, i, "user" if i % 1000 == 501 else roles[i % 2], "same." if i % 500 == 0 else f"turn {i}.") for i in range(6000)]
    repairs = cr.repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = repairs.conversations.first()
    cell = cr.parse([cr.turn_cell(role[0], fault) for (*_, role, _), fault in zip(rows, faults([r[2:] for r in rows]), strict=True)])
    cost, letters, _ = min(cell[0, goal] for goal in cr.FINAL)
    assert (found.cost, found.audit) == (cost, letters.translate(str.maketrans("JS", "IR")))
    left = [r.role for r in repairs.turns.orderBy("row", "part").collect()]
    assert left == roles * (len(left) // 2) and len(left) == len(letters) - letters.count("D")
