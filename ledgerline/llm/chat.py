"""Chat formatting: conversations become marked-up windows with a loss mask.

Running sums of turn tokens cut a conversation into spans of whole turns, within a
budget of tokens.
Every window repeats the system turn and a limited history before its own
turns; the loss mask covers only the assistant texts among its own turns, so
each target is learned once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Control strings of this and other common templates.  Inside texts a backslash
# after their first character disarms them; backslashes of the text are doubled.
CONTROL = r"([<\[])(\||/?s>|</?SYS>>|/?INST\])"
DISARMED = r"([<\[])\\(\||/?s>|</?SYS>>|/?INST\])"
TURNS_PER_BLOCK = 256
MARK_TOKENS = 3


def escape(text: Column) -> Column:
    """Disarm all control strings in a text, reversibly."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    armed = F.regexp_replace(text, DISARMED, "$1$2")
    return F.replace(armed, F.lit("\\\\"), F.lit("\\"))


def estimated_tokens(text: Column) -> Column:
    """Tokens of a turn: its marks, and one for every four characters begun."""
    return F.ceil(F.length(text) / 4) + MARK_TOKENS


def chat_windows(
    turns: DataFrame,
    *,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    budget_tokens: int = 1024,
    history_tokens: int = 256,
    tokens=estimated_tokens,
) -> DataFrame:
    """Format conversations as windows of whole turns.

    Returns one row per window: ``conv_id``, ``window`` (ascending along the
    conversation, with gaps), ``formatted``, ``repeated`` (leading turns that
    an earlier window holds as its own), ``window_tokens`` and ``loss``, an array of
    ``start`` and ``end`` in code points of ``formatted``.

    No window has more than ``budget_tokens``, unless a single turn has.  The budget
    less the system turn and the history is the length of a span of the
    conversation.  The turns within one span make a window, and a turn that crosses
    into another span is a window of its own.  Before a window's own turns stand
    the first system turn, if it is an earlier one, and the turns that start in
    the last ``history_tokens`` of the span.  A long turn that leaves no room for
    them goes without the history first, and then without the system turn.

    Turns go by ``turn``, null first, then by role and text; repeated rows are
    turns of their own.  Null roles and texts count as empty, a null
    conversation id is a conversation, and other columns are ignored.
    """
    if not 0 <= history_tokens <= budget_tokens // 2:
        raise ValueError("history_tokens must be between 0 and half of budget_tokens")
    empty = F.lit("")
    rows = turns.select(
        F.col(conv_col).alias("conv_id"),
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), empty).alias("role"),
        F.coalesce(F.col(text_col), empty).alias("text"),
    ).withColumn("tokens", tokens(F.col("text")).cast("long"))
    placed = _running_tokens(rows)
    system = placed.where("role = 'system'").groupBy("conv_id").agg(
        F.min(F.struct("before", "turn", "role", "text", "tokens", F.lit(False).alias("own"))).alias("system")
    ).withColumnRenamed("conv_id", "system_of")

    # Spans are short enough for the longest system turn and history that a window repeats.
    left = budget_tokens - history_tokens - F.coalesce("system.tokens", F.lit(0))
    span = F.greatest(left, F.lit(max(history_tokens, budget_tokens // 4, 1)))
    first, last = (F.floor(at / F.col("span")) for at in (F.col("before"), F.col("before") + F.greatest("tokens", F.lit(1)) - 1))
    spans = placed.join(system, F.col("conv_id").eqNullSafe(F.col("system_of")), "left").withColumn("span", span)
    spans = spans.withColumn("window", 2 * first + (last > first).cast("int"))

    # A turn near the end of its span is also offered to the turn that crosses that end, and to the next span.
    next_window, own_only = F.col("window") + 1, F.array("window")
    near_end = F.col("before") >= (first + 1) * F.col("span") - history_tokens
    offers = F.when(near_end, F.concat(own_only, F.sequence(next_window, 2 * first + 2))).otherwise(own_only)
    copies = spans.select("*", F.explode(offers).alias("offered"))
    item = F.struct("before", "turn", "role", "text", "tokens", (F.col("offered") == F.col("window")).alias("own"))
    windows = copies.groupBy("conv_id", F.col("offered").alias("window")).agg(
        F.array_sort(F.collect_list(item)).alias("turns"), F.min("system").alias("system")
    )
    own = F.filter("turns", lambda t: t["own"])
    windows = windows.where(F.exists("turns", lambda t: t["own"])).select(
        "conv_id", "window", "system", own.alias("own"), F.get(own, F.lit(0))["before"].alias("begins"),
        F.filter("turns", lambda t: ~t["own"] & (t["before"] >= F.get(own, F.lit(0))["before"] - history_tokens)).alias("history"),
    )
    return _within_budget(windows, budget_tokens).select("conv_id", "window", "window_tokens", *_rendered())


def _within_budget(windows: DataFrame, budget_tokens: int) -> DataFrame:
    """Choose what each window repeats: ``repeats``, with ``own`` and ``window_tokens``."""
    nothing = F.slice("history", 1, 0)
    ends = F.element_at("own", -1)
    own_tokens = ends["before"] + ends["tokens"] - F.col("begins")
    earliest = F.coalesce(F.get("history", F.lit(0))["before"], F.col("begins"))

    def system_tokens(start: Column) -> Column:
        """Tokens of the system turn if it stands before ``start``."""
        return F.when(F.col("system.before") < start, F.col("system.tokens")).otherwise(0)

    fits = own_tokens + F.col("begins") - earliest + system_tokens(earliest) <= budget_tokens
    chosen = windows.withColumn("start", F.when(fits, earliest).otherwise(F.col("begins")))
    total = own_tokens + F.col("begins") - F.col("start")
    with_system = (F.col("system.before") < F.col("start")) & (total + F.col("system.tokens") <= budget_tokens)
    return chosen.select(
        "conv_id", "window", "own",
        F.concat(F.when(with_system, F.array("system")).otherwise(nothing), F.when(F.col("start") < F.col("begins"), F.col("history")).otherwise(nothing)).alias("repeats"),
        (total + F.when(with_system, F.col("system.tokens")).otherwise(0)).alias("window_tokens"),
    )


def _running_tokens(rows: DataFrame) -> DataFrame:
    """Add ``before``, the tokens of all earlier turns of the conversation.

    Sums run over blocks of turns first and then within each block, so that a
    very long conversation is spread over many tasks.
    """
    rows = rows.withColumn("block", F.coalesce(F.floor(F.col("turn") / TURNS_PER_BLOCK), F.lit(-(1 << 62))))
    earlier = Window.unboundedPreceding, -1
    blocks = rows.groupBy("conv_id", "block").agg(F.sum("tokens").alias("block_tokens"))
    sums = F.sum("block_tokens").over(Window.partitionBy("conv_id").orderBy("block").rowsBetween(*earlier))
    starts = blocks.select(F.col("conv_id").alias("c"), F.col("block").alias("b"), F.coalesce(sums, F.lit(0)).alias("start"))
    in_block = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text").rowsBetween(*earlier)
    joined = rows.join(starts, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("block") == F.col("b")))
    before = F.col("start") + F.coalesce(F.sum("tokens").over(in_block), F.lit(0))
    return joined.withColumn("before", before).select("conv_id", "turn", "role", "text", "tokens", "before")


def _rendered() -> list[Column]:
    """Columns ``formatted``, ``repeated`` and ``loss`` from the turns ``repeats`` and ``own``."""

    def head(t: Column) -> Column:
        return F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT))

    def add(state: Column, t: Column) -> Column:
        start = state["at"] + F.length(head(t))
        end = start + F.length(escape(t["text"]))
        span = F.struct(start.alias("start"), end.alias("end"))
        target = t["own"] & (t["role"] == "assistant")
        spans = F.when(target, F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct((end + len(END)).alias("at"), spans.alias("spans"))

    turns = F.concat("repeats", "own")
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return [
        F.array_join(F.transform(turns, lambda t: F.concat(head(t), escape(t["text"]), F.lit(END))), "").alias("formatted"),
        F.size("repeats").alias("repeated"),
        F.aggregate(turns, start, add)["spans"].alias("loss"),
    ]


def read_turns(formatted: Column) -> Column:
    """Array of ``role`` and ``text``, read back from a formatted window."""
    pieces = F.filter(F.split(formatted, r"<\|end\|>"), lambda p: p != "")

    def parse(piece: Column) -> Column:
        parts = F.split(F.substring(piece, len(TURN) + 1, F.length(piece)), r"<\|text\|>")
        return F.struct(unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text"))

    return F.transform(pieces, parse)


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Read windows back and digest every conversation.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line break, text,
    line break per turn), ``loss_chars`` and ``loss_sha256`` (all text under the
    loss mask, unescaped) and ``formatted_chars``.  Repeated turns count once.
    """
    turns = F.slice(read_turns(F.col("formatted")), F.col("repeated") + 1, F.length("formatted"))
    learned = F.transform("loss", lambda s: unescape(F.substring("formatted", s["start"] + 1, s["end"] - s["start"])))
    parts = windows.select("conv_id", "window", "formatted", turns.alias("turns"), F.array_join(learned, "").alias("learned"))
    part = F.struct(
        "window",
        F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("turns"),
        "learned",
    )
    whole = parts.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.array_sort(F.collect_list(part)).alias("parts"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
    )
    turns, learned = F.array_join("parts.turns", ""), F.array_join("parts.learned", "")
    return whole.select(
        "conv_id", "n_turns", F.sha2(turns, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars",
    )
