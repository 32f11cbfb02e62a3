"""Event-time windows: tumbling, sliding and gap-based sessions.

All windows are half-open ``[start, end)`` and aligned to the Unix epoch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.numbers import added, exact_parts, exact_sum, merged_sum
from ledgerline.functions.times import bound_label
from ledgerline.operators.aggregates import ordered_list

_MERGE = {"sum": F.sum, "max": F.max, "min": F.min, "exact": merged_sum}


def seconds(duration: int) -> str:
    return f"{int(duration)} seconds"


def with_window_labels(
    df: DataFrame, window_col: str = "window", start: str = "window_start", end: str = "window_end"
) -> DataFrame:
    """Replace a window struct with ``YYYY-MM-DD HH:MM:SS UTC`` start and end labels."""
    w = F.col(window_col)
    cols = [c for c in df.columns if c != window_col]
    return df.select(*cols, bound_label(w.start).alias(start), bound_label(w.end).alias(end))


def sliding_window_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    size_seconds: int,
    slide_seconds: int,
    partials: dict[str, Column],
    merge: dict[str, str],
) -> DataFrame:
    """Aggregate over windows of ``size_seconds`` starting every ``slide_seconds``.

    A row at time t belongs to every window ``[s, s + size)`` with ``s`` a
    multiple of the slide and ``s <= t``.  Rows are first aggregated per key
    and slide slot (partial aggregates), and only those slot rows are fanned
    out to the ``size / slide`` windows covering the slot, then merged with
    ``merge[name]`` (``sum``, ``max``, ``min`` or, for exact sums, ``exact``).  Exact for any decomposable
    aggregate, and the fan-out costs slots rather than input rows.

    Returns ``keys``, ``window_start``, ``window_end`` and one column per partial.
    """
    if size_seconds % slide_seconds:
        raise ValueError("window size must be a multiple of the slide")
    fan_out = size_seconds // slide_seconds
    slide_us = slide_seconds * 1_000_000
    slots = df.groupBy(*keys, F.window(ts, seconds(slide_seconds)).start.alias("_slot")).agg(
        *[c.alias(n) for n, c in partials.items()]
    )
    fanned = slots.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(fan_out - 1))).alias("_i")
    ).withColumn(
        "window_start",
        F.timestamp_micros(F.unix_micros("_slot") - F.col("_i").cast("bigint") * F.lit(slide_us).cast("bigint")),
    )
    merged = fanned.groupBy(*keys, "window_start").agg(
        *[_MERGE[merge[n]](n).alias(n) for n in partials]
    )
    return merged.select(
        *keys,
        "window_start",
        F.timestamp_micros(F.unix_micros("window_start") + F.lit(size_seconds * 1_000_000).cast("bigint")).alias(
            "window_end"
        ),
        *partials.keys(),
    )


def sliding_window_lists(
    df: DataFrame, keys: Sequence[str], ts: str, size_seconds: int, slide_seconds: int, fields: Sequence[str], alias: str,
    slots_per_chunk: int = 48,
) -> DataFrame:
    """All rows of each sliding window as one list ``alias`` of structs of ``fields``, sorted by all fields.

    ``fields`` begins with ``ts``.  Rows are sorted into one list per key and
    slide slot.  Slots do not overlap in time, so a window's list is the lists
    of its slots in order, and rows are not copied before a shuffle.  Chunks of
    ``slots_per_chunk`` windows spread the history of a busy key over tasks; a
    chunk also sees the few slots after it into which its last windows reach.

    Returns ``keys``, ``window_start`` and ``alias``.
    """
    if size_seconds % slide_seconds:
        raise ValueError("window size must be a multiple of the slide")
    reach = size_seconds // slide_seconds - 1
    slide_us = F.lit(slide_seconds * 1_000_000).cast("bigint")

    def chunk(slot: Column) -> Column:
        return F.floor(slot / slots_per_chunk).cast("bigint")

    slot = F.col("_slot")
    slots = df.where(F.col(ts).isNotNull()).groupBy(*keys, F.floor(F.unix_micros(ts) / slide_us).cast("bigint").alias("_slot")).agg(
        ordered_list(fields, "_rows")
    )
    placed = slots.withColumn("_chunk", F.explode(F.sequence(chunk(slot - reach), chunk(slot))))
    by_slot = Window.partitionBy(*keys, "_chunk").orderBy("_slot")
    ahead = F.collect_list(F.struct("_slot", "_rows")).over(by_slot.rangeBetween(0, reach))
    # A slot also opens the windows that start in the empty slots before it.
    first = F.greatest(slot - reach, F.lag("_slot").over(by_slot) + 1)
    opened = placed.select(*keys, "_chunk", ahead.alias("_ahead"), F.sequence(first, slot).alias("_starts"))
    windows = opened.select("*", F.explode("_starts").alias("_start")).where(chunk(F.col("_start")) == F.col("_chunk"))
    covered = F.filter("_ahead", lambda s: s["_slot"] <= F.col("_start") + reach)
    return windows.select(
        *keys,
        F.timestamp_micros(F.col("_start") * slide_us).alias("window_start"),
        F.flatten(F.transform(F.array_sort(covered), lambda s: s["_rows"])).alias(alias),
    )


def merge_sessions(fragments: DataFrame, key: str, gap_seconds: int, session_col: str = "session_id") -> DataFrame:
    """Number gap-based sessions per ``key``; adds ``session_col`` (1, 2, ...).

    ``fragments`` has one row per key and window of ``gap_seconds`` that holds
    events, with their ``first`` and ``last`` time.  Events in one such window
    are less than the gap apart, so a fragment is never split, and a key has at
    most one row per window of history however many events it has.  A session
    starts when a fragment comes the gap or more after the previous one.
    """
    by_time = Window.partitionBy(key).orderBy("first")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(by_time))
    starts = F.coalesce(pause >= gap_seconds * 1_000_000, F.lit(True)).cast("bigint")
    return fragments.withColumn("_starts", starts).withColumn(session_col, F.sum("_starts").over(by_time)).drop("_starts")


def trailing_totals(df: DataFrame, key: str, ts: str, value: str, span_seconds: int, bucket_seconds: int = 3600) -> DataFrame:
    """Each row with the rows and the exact sum of ``value`` of its key in the last ``span_seconds``.

    Adds ``trailing_rows`` and ``trailing_sum``.  Times equal to the row's own
    count, those exactly a span earlier do not.  The span reaches back over part
    of the oldest time bucket, whole buckets, and part of the row's own bucket.
    Whole buckets are summed beforehand, so one task holds only two buckets of a
    key, not its history.  The input is read twice.
    """
    if span_seconds % bucket_seconds:
        raise ValueError("the span must be a multiple of the bucket")
    reach = span_seconds // bucket_seconds
    us = F.unix_micros(ts)
    width = F.lit(bucket_seconds * 1_000_000).cast("bigint")
    bucket, at = F.floor(us / width).cast("bigint"), F.pmod(us, width)
    parts = exact_parts(F.col(value))

    per_bucket = df.groupBy(F.col(key).alias("_key"), bucket.alias("_bucket")).agg(
        F.count("*").alias("_n"), exact_sum(F.col(value)).alias("_sum")
    )
    between = Window.partitionBy("_key").orderBy("_bucket").rangeBetween(1 - reach, -1)
    whole = per_bucket.select(
        "_key", "_bucket", F.lit(-1).cast("bigint").alias("_at"), F.lit(False).alias("_old"),
        F.sum("_n").over(between).alias("_n"), *(F.sum(f"_sum.{p}").over(between).alias(p) for p in parts),
    )
    # Every row counts in its own bucket and, until its time of day has passed, in the one a span later.
    rows = df.select(
        F.struct("*").alias("_row"), F.col(key).alias("_key"), bucket.alias("_first"), at.alias("_at"),
        F.lit(1).cast("bigint").alias("_n"), *(c.alias(p) for p, c in parts.items()),
        F.explode(F.array(F.lit(False), F.lit(True))).alias("_old"),
    )
    rows = rows.withColumn("_bucket", F.col("_first") + F.when(F.col("_old"), reach).otherwise(0)).withColumn(
        "_row", F.when(~F.col("_old"), F.col("_row"))
    )
    here = Window.partitionBy("_key", "_bucket")
    so_far = here.orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    still = here.orderBy(F.col("_at").desc()).rangeBetween(Window.unboundedPreceding, -1)

    def total(name: str, old: bool) -> Column:
        return F.sum(F.when(F.col("_old") == old, F.col(name))).over(still if old else so_far)

    summed = rows.drop("_first").unionByName(whole, allowMissingColumns=True).select(
        "_row",
        (total("_n", False) + F.coalesce(total("_n", True), F.lit(0))).alias("trailing_rows"),
        *(F.struct(*(total(p, old).alias(p) for p in parts)).alias(name) for name, old in (("_new", False), ("_left", True))),
    )
    return summed.where("_row IS NOT NULL").select(
        "_row.*", "trailing_rows", added(F.col("_new"), F.col("_left")).alias("trailing_sum")
    )
