"""Secret scan: credential patterns, and random-looking strings found by their entropy.

Everything is a column expression, so a scan is one pass without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds in the order in which equal starts are listed: pattern, group that holds
# the secret, and its least length.
PATTERNS = {
    "assign": (
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
ENTROPY = "entropy"

# Character classes of random-looking strings, and the least entropy in bits per
# character of their most varied window.  Random strings of 20 characters have
# about 3.4 bits (hexadecimal), 3.8 bits (base32, base36) and 4.0 bits (base64).
# Classes without separators are also looked for in the runs between separators,
# such as the value in ``name=value``.
WINDOW = 20
CANDIDATE = rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}"
RUN = rf"[A-Za-z0-9]{{{WINDOW},}}"
RUN_CLASSES = {
    r"^(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f]+$": 2.9,
    r"^(?=.*[0-9])(?=.*[a-z])[0-9a-z]+$": 3.35,
    r"^(?=.*[0-9])(?=.*[A-Z])[0-9A-Z]+$": 3.35,
}
CLASSES = RUN_CLASSES | {r"^(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z]).+$": 3.7}
# Well-known harmless strings: UUIDs, counting sequences, documentation examples.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"(?i)0123456789|abcdefghij",
    r"(?i)example|placeholder|changeme",
)


# A scan of an array copies its state at every step, so long arrays are scanned in blocks.
BLOCK = 256
SPAN = "struct<start:int,place:int,end:int,kind:string,match:string>"
CANDIDATE_PLACE, RUN_PLACE = len(PATTERNS), len(PATTERNS) + 1


def find_secrets(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", allowed: Sequence[str] = ALLOWED
) -> DataFrame:
    """Find secrets in every whole text.

    Returns one row per input row: ``doc_id`` and ``spans``, an array of
    ``start``, ``place``, ``kind`` and ``end`` in code points (end exclusive),
    by start.  Matches of one pattern never overlap; those of different kinds
    may.  Random-looking strings (kind ``entropy``) are listed only where no
    pattern matched and nothing in ``allowed`` occurs; where only runs between
    separators look random, these are listed.  A null or empty text has no
    spans.  Null ids and repeated rows stay as they are, and other
    columns are ignored.

    The time grows in proportion to the text, also with a single string or
    hundreds of thousands of matches in it.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.select(
        F.col(id_col).alias("doc_id"),
        F.concat(*(pattern_spans(text, k, i, *rule) for i, (k, rule) in enumerate(PATTERNS.items()))).alias("known"),
        pattern_spans(text, ENTROPY, CANDIDATE_PLACE, CANDIDATE, 0, WINDOW, True).alias("strings"),
        pattern_spans(text, ENTROPY, RUN_PLACE, RUN, 0, WINDOW, True).alias("runs"),
    )
    random = F.when(F.size("strings") > 0, random_strings(F.col("known"), F.concat("strings", "runs"), allowed)).otherwise(F.array().cast(f"array<{SPAN}>"))
    spans = F.array_sort(F.concat("known", random))
    return found.select("doc_id", F.transform(spans, lambda s: s.dropFields("match")).alias("spans"))


def random_strings(known: Column, strings: Column, allowed: Sequence[str]) -> Column:
    """Of candidate strings and their runs, the spans that look random and overlap no known span.

    A run counts only if its string neither looks random nor is allowed.  Sorted by
    start, a span overlaps a known one if an earlier known span ends after its
    start, or the next known span starts before its end.
    """
    def is_known(span: Column) -> Column:
        return span["place"] < CANDIDATE_PLACE

    def apart(spans: Column) -> Column:
        ends = F.transform(spans, lambda s: F.when(is_known(s), s["end"]).otherwise(0))
        starts = F.transform(F.reverse(spans), lambda s: F.when(is_known(s), s["start"]).otherwise(1 << 30))
        last_end = running(ends, F.lit(0), F.greatest)
        next_start = F.reverse(running(starts, F.lit(1 << 30), F.least))
        placed = F.arrays_zip(spans.alias("span"), last_end.alias("last_end"), next_start.alias("next_start"))
        is_apart = F.transform(placed, lambda p: F.struct(
            p["span"].alias("span"), ((p["last_end"] <= p["span"]["start"]) & (p["next_start"] >= p["span"]["end"])).alias("apart")
        ))
        return F.filter(is_apart, lambda p: ~is_known(p["span"]))

    def judge(p: Column) -> Column:
        """Whether the span is listed, and for a whole string also whether that settles its runs."""
        whole, match = p["span"]["place"] == CANDIDATE_PLACE, p["span"]["match"]
        harmless = reduce(Column.__or__, (match.rlike(a) for a in allowed), F.lit(False))
        listed = F.when(whole, ~harmless & p["apart"] & looks_random(match, CLASSES)).otherwise(p["apart"])
        return F.struct(p["span"].alias("span"), listed.alias("listed"), F.when(whole, listed | harmless).alias("settled"))

    def choose(judged: Column) -> Column:
        settled = running(F.transform(judged, lambda j: j["settled"]), F.lit(None).cast("boolean"), lambda a, b: F.coalesce(b, a))
        pairs = F.arrays_zip(judged.alias("j"), settled.alias("settled"))
        left = F.filter(pairs, lambda p: p["j"]["listed"] & (
            (p["j"]["span"]["place"] == CANDIDATE_PLACE) | (~p["settled"] & looks_random(p["j"]["span"]["match"], RUN_CLASSES))
        ))
        return F.transform(left, lambda p: p["j"]["span"].withField("place", F.lit(CANDIDATE_PLACE)))

    return bind(bind(F.array_sort(F.concat(known, strings)), lambda spans: F.transform(apart(spans), judge)), choose)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running(values: Column, start: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """For each element of an array, ``start`` merged with all elements before it."""

    def scan(part: Column) -> Column:
        empty = F.slice(F.array(start), 1, 0)
        return F.aggregate(
            part, F.struct(start.alias("total"), empty.alias("before")),
            lambda s, x: F.struct(merge(s["total"], x).alias("total"), F.array_append(s["before"], s["total"]).alias("before")),
        )

    def join_blocks(blocks: Column) -> Column:
        offsets = scan(F.transform(blocks, lambda b: b["total"]))["before"]
        pairs = F.arrays_zip(blocks.alias("block"), offsets.alias("offset"))
        return F.flatten(F.transform(pairs, lambda p: F.transform(p["block"]["before"], lambda v: merge(p["offset"], v))))

    def in_blocks(values: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(BLOCK))
        return F.transform(firsts, lambda i: scan(F.slice(values, i, BLOCK)))

    return bind(bind(values, in_blocks), join_blocks)


def pattern_spans(
    text: Column, kind: str, place: int, pattern: str, group: int, least: int, keep_match: bool = False
) -> Column:
    """Leftmost matches of ``pattern`` that do not overlap and whose ``group`` has ``least`` characters.

    Regular expression functions return matches without their places.  The
    texts between matches come from a split by the same pattern, and running
    lengths of both give the places.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    secrets = matches if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(matches.alias("match"), secrets.alias("secret"), F.split(text, pattern, -1).alias("gap"))
    lengths = F.transform(parts, lambda x: F.struct(
        F.length(x["gap"]).alias("gap"), F.coalesce(F.length(x["match"]), F.lit(0)).alias("length"),
        F.length(x["secret"]).alias("secret"), (x["match"] if keep_match else F.lit(None).cast("string")).alias("match"),
    ))

    def place_all(lengths: Column) -> Column:
        before = running(F.transform(lengths, lambda x: x["gap"] + x["length"]), F.lit(0), lambda a, b: a + b)
        # The text after the last match has no secret, so it is left out here.
        long_enough = F.filter(F.arrays_zip(lengths.alias("x"), before.alias("before")), lambda p: p["x"]["secret"] >= least)
        return F.transform(long_enough, lambda p: bind(p["before"] + p["x"]["gap"], lambda start: F.struct(
            start.alias("start"), F.lit(place).alias("place"), (start + p["x"]["length"]).alias("end"),
            F.lit(kind).alias("kind"), p["x"]["match"].alias("match"),
        )))

    return F.when(text.rlike(pattern), bind(lengths, place_all)).otherwise(F.array().cast(f"array<{SPAN}>"))


def looks_random(string: Column, classes: Mapping[str, float] = CLASSES) -> Column:
    """Whether the string belongs to a character class and has a window of that class's entropy.

    Stretches of the string are tried one after another until one has such a window.
    A stretch of few different characters has none, as n of them make ``log2(n)`` bits
    at most.
    """
    least = F.coalesce(*(F.when(string.rlike(pattern), bits) for pattern, bits in classes.items()))
    firsts = F.sequence(F.lit(1), F.greatest(F.length(string) - WINDOW + 1, F.lit(1)), F.lit(BLOCK))

    def stretches(data: Column) -> Column:
        return F.transform(firsts, lambda i: F.substring(data, i, F.lit(BLOCK + WINDOW - 1)).cast("string"))

    def tried(least: Column) -> Column:
        def varied(s: Column) -> Column:
            return F.log2(F.size(F.array_distinct(F.split(s, "")))) >= least - 1e-9

        return F.exists(bind(string.cast("binary"), stretches), lambda s: varied(s) & (window_entropy(s) >= least))

    return bind(least, lambda bits: F.when(bits.isNotNull(), tried(bits)).otherwise(False))


def window_entropy(string: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits per character, of any window of an ASCII string.

    Counts per character follow the window, as the characters of a string.  At each
    step one character enters and one leaves; only their counts change, and with
    them their terms of ``sum(n * log2(n))``.  The entropy is
    ``log2(window) - sum / window``.
    """
    terms = F.array(*(F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 2)))

    def count(counts: Column, code: Column) -> Column:
        return F.ascii(F.substring(counts, code + 1, F.lit(1)))

    def change(state: Column, code: Column, by: int) -> Column:
        """State after the count of one character has changed by 1 or -1."""
        return bind(count(state["counts"], code), lambda n: F.struct(
            F.overlay(state["counts"], F.char(n + by), code + 1, F.lit(1)).alias("counts"),
            (state["total"] + F.get(terms, n + by) - F.get(terms, n)).alias("total"), state["least"].alias("least"),
        ))

    def slide(state: Column, i: Column) -> Column:
        entered = change(state, F.ascii(F.substring(string, i, F.lit(1))), 1)
        left = F.when(i > window, bind(entered, lambda s: change(s, F.ascii(F.substring(string, i - window, F.lit(1))), -1))).otherwise(entered)
        return bind(left, lambda s: s.withField("least", F.when(i >= window, F.least(s["least"], s["total"])).otherwise(s["least"])))

    start = F.struct(
        F.lit("\0" * 128).alias("counts"), F.lit(0.0).alias("total"), F.lit(float("inf")).alias("least")
    )
    steps = F.sequence(F.lit(1), F.greatest(F.length(string), F.lit(1)))
    return F.aggregate(steps, start, slide, lambda s: math.log2(window) - s["least"] / window)
