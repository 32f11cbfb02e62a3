"""Conversation repair: the cheapest edits after which user and assistant take turns.

Each turn may be kept, given another role or deleted, and empty turns may be
inserted.  A way through a conversation is weighed by a single integer: its high
digits are the cost of all edits, its low digits are the edits' letters in order.
The smallest integer is thus the cheapest way, and among equally cheap ones the
first in alphabetical order.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.line_dups import SPACE

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
# Digits of the letters in alphabetical order; 0 pads the end, so a shorter list comes first.
LETTERS = " DIKR"
DIGIT = 3

# Roles that may follow, by state: nothing yet, after the system turn, after a user, after an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
COMPLETE = (START, ASSISTANT)
ROLES = {"u": "user", "a": "assistant"}
# The role that an inserted or changed turn gets.
FITTING = ("u", "u", "a", "u")
MUST_GO, OTHER = "x", "o"


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and letters of the best edits: Delete, Insert, Keep and Rerole.

    ``turns`` has one character per turn: the initial of its role, ``o`` for a
    role that fits nowhere, in upper case if the text is truncated, or ``x`` if the
    turn must be deleted.
    """
    bits = DIGIT * (3 * len(turns) + 3)
    low = (1 << bits) - 1

    def edit(letter: str, cost: int, rest: int) -> int:
        """Weight of a way that starts with one more edit: its letter goes first, all others move on a place."""
        return ((rest >> bits) + cost) << bits | LETTERS.index(letter) << bits - DIGIT | (rest & low) >> DIGIT

    def with_inserts(direct: list[int | None]) -> list[int]:
        """The best of no, one or two inserted turns; more never pay."""
        best = []
        for state in range(4):
            after = NEXT[state][FITTING[state]]
            after_both = NEXT[after][FITTING[after]]
            ways = [direct[state]]
            if direct[after] is not None:
                ways.append(edit("I", INSERT, direct[after]))
            if direct[after_both] is not None:
                ways.append(edit("I", INSERT, edit("I", INSERT, direct[after_both])))
            best.append(min(w for w in ways if w is not None))
        return best

    best = with_inserts([0 if state in COMPLETE else None for state in range(4)])
    for turn in reversed(turns):
        direct = []
        for state in range(4):
            ways = [edit("D", DELETE, best[state])]
            if turn != MUST_GO:
                flaw = TRUNCATED if turn.isupper() else 0
                ways.append(edit("R", REROLE + flaw, best[NEXT[state][FITTING[state]]]))
                if turn.lower() in NEXT[state]:
                    ways.append(edit("K", KEEP + flaw, best[NEXT[state][turn.lower()]]))
            direct.append(min(ways))
        best = with_inserts(direct)
    digits = oct((best[START] & low) | 1 << bits)[3:].rstrip("0")
    return best[START] >> bits, "".join(LETTERS[int(d)] for d in digits)


def edited_turns(turns: str, letters: str) -> list[tuple[int | None, str | None]]:
    """What the edits leave: the number of the turn (none if inserted) and its new role (none if kept)."""
    state, at, result = START, 0, []
    for letter in letters:
        if letter == "K":
            result.append((at, None))
            state = NEXT[state][turns[at].lower()]
        elif letter != "D":
            fitting = FITTING[state]
            result.append((at if letter == "R" else None, ROLES[fitting]))
            state = NEXT[state][fitting]
        at += letter != "I"
    return result


def _repairs(codes: Column) -> Column:
    @F.pandas_udf("cost long, audit string, turns array<struct<source:int,role:string>>")
    def repair(codes: pd.Series) -> pd.DataFrame:
        solve = lru_cache(4096)(cheapest_edits)
        found = [solve(c) for c in codes]
        turns = [[{"source": s, "role": r} for s, r in edited_turns(c, f[1])] for c, f in zip(codes, found, strict=True)]
        return pd.DataFrame({"cost": [f[0] for f in found], "audit": [f[1] for f in found], "turns": turns})

    return repair(codes)


def repair_conversations(
    turns: DataFrame, *, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """Find the faults of every conversation and the cheapest edits that repair its structure.

    A repaired conversation is empty, or a system turn if there is one, followed by
    pairs of a user and an assistant turn.  Blank texts and repeats of an earlier
    turn are always deleted; keeping a text that ends without ``.``, ``!`` or ``?``
    costs extra.

    Returns one row per conversation: ``conv_id``, ``gaps`` (missing turn numbers),
    ``blank``, ``duplicate`` and ``truncated`` (turns by their first fault),
    ``illegal`` (neighbours whose roles do not follow each other), ``cost``,
    ``audit`` (initials of the edits in order) and ``repaired``, an array of ``role``
    and ``text``.

    Turns go by number, null first, then by role and text.  Null roles and texts
    count as empty, a null conversation id is a conversation, and other columns are
    ignored.  Faults are found turn by turn, and only one character per turn goes to
    the search; the result holds a whole conversation in one row.
    """
    empty = F.lit("")
    rows = turns.select(
        F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), empty).alias("role"), F.coalesce(F.col(text_col), empty).alias("text"),
    )
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("at")
    initial = F.substring("role", 1, 1)
    placed = rows.select(
        "*", F.row_number().over(in_order).alias("at"), initial.alias("initial"),
        F.concat(F.lag(initial).over(in_order), initial).alias("pair"), F.lag("turn").over(in_order).alias("last_turn"),
    ).withColumn("nth", F.row_number().over(same))
    trimmed = F.btrim("text", F.lit(SPACE))
    fault = (
        F.when(trimmed == "", "blank").when(F.col("nth") > 1, "duplicate")
        .when(~F.substring(trimmed, -1, 1).isin(".", "!", "?"), "truncated")
    )
    grouped = placed.withColumn("fault", fault).withColumn("code", _code()).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if(~F.col("turn").eqNullSafe(F.col("last_turn")) & F.col("turn").isNotNull()), F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")),
        F.count_if(~F.col("pair").isin("su", "ua", "au")).alias("illegal"),
        F.array_sort(F.collect_list(F.struct("at", "code", "role", "text"))).alias("rows"),
    )
    solved = grouped.withColumn("found", _repairs(F.array_join("rows.code", "")))

    def repaired(t: Column) -> Column:
        own = F.get("rows", t["source"])
        return F.struct(F.coalesce(t["role"], own["role"]).alias("role"), F.coalesce(own["text"], empty).alias("text"))

    return solved.select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "found.cost", "found.audit",
        F.transform("found.turns", repaired).alias("repaired"),
    )


def _code() -> Column:
    """The character of a turn for :func:`cheapest_edits`."""
    code = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise(OTHER)
    return (
        F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO)
        .when(F.col("fault") == "truncated", F.upper(code)).otherwise(code)
    )
