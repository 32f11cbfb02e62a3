"""Conversation repair compared with a search over all edits.

All chat turns are made up for the tests.
"""

import heapq
import re
from collections import Counter
from itertools import product

import pytest

from ledgerline.llm.dialogue_repair import cheapest_edits, edited_turns, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost string, rows int"
COMPLETE, OPEN = re.compile("(s?(ua)+)?"), re.compile("s?(ua)*u?")


def cheapest_by_search(turns):
    """Cost, letters and roles of the best edits, trying ways in order of cost and letters."""
    todo, seen = [(0, "", 0, "")], set()
    while True:
        cost, letters, at, roles = heapq.heappop(todo)
        if at == len(turns) and COMPLETE.fullmatch(roles):
            return cost, letters, roles
        if (at, roles, letters) in seen:
            continue
        seen.add((at, roles, letters))
        ways = [(3, "I", at, roles + r) for r in "ua"]
        if at < len(turns):
            ways.append((4, "D", at + 1, roles))
            flaw = 3 * turns[at].isupper()
            if turns[at] != "x":
                ways.append((flaw, "K", at + 1, roles + turns[at].lower()))
                ways += [(3 + flaw, "R", at + 1, roles + r) for r in "ua"]
        for more, letter, then, all_roles in ways:
            if OPEN.fullmatch(all_roles):
                heapq.heappush(todo, (cost + more, letters + letter, then, all_roles))


@pytest.mark.parametrize("length", range(5))
def test_cheapest_edits(length):
    for turns in map("".join, product("suaUAox", repeat=length)):
        cost, letters, roles = cheapest_by_search(turns)
        assert cheapest_edits(turns) == (cost, letters), turns
        left = edited_turns(turns, letters)
        assert "".join((role or turns[at].lower())[0] for at, role in left) == roles


def test_long_conversations_need_no_recursion():
    cost, letters = cheapest_edits("ua" * 1000 + "a" * 500)
    # Of the assistant turns without a question, every second becomes one.
    assert (cost, Counter(letters)) == (250 * 3, {"K": 2250, "R": 250})


def test_repaired_conversations(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello!"), (1, 1, "user", "Hello!"), (1, 4, "assistant", "Good day"),
        (2, None, "user", "First?"), (2, 3, "tool", "42."), (2, 3, None, None),
        (3, None, None, " \t\n"),
        (None, 7, "assistant", "No id."), (None, 7, "assistant", "x" * 100_000 + "!"),
    ]
    table = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)
    found = {r["conv_id"]: r for r in repair_conversations(table.repartition(3)).collect()}
    counts = {c: tuple(r)[1:8] for c, r in found.items()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert counts[1] == (2, 0, 1, 1, 1, 7, "KKDK")
    assert counts[2] == (0, 1, 0, 0, 2, 7, "KDR")
    assert counts[3] == (0, 1, 0, 0, 0, 4, "D")
    assert counts[None] == (0, 0, 0, 0, 1, 3, "RK")
    assert [tuple(t) for t in found[1]["repaired"]] == [("system", "Be brief."), ("user", "Hello!"), ("assistant", "Good day")]
    assert [tuple(t) for t in found[2]["repaired"]] == [("user", "First?"), ("assistant", "42.")]
    assert found[3]["repaired"] == []
    assert [(t["role"], len(t["text"])) for t in found[None]["repaired"]] == [("user", 6), ("assistant", 100_001)]
    assert repair_conversations(table.limit(0)).count() == 0
