"""Mergeable summaries: reduce each group to a small state before the shuffle, then merge the states.

A summary is three column functions, so callers can pass their own in place of
those given here.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Summary:
    """``add`` folds values into a state and ``merge`` folds states into one (both aggregates); ``result`` reads it."""

    add: Callable[[Column], Column]
    merge: Callable[[Column], Column]
    result: Callable[[Column], Column]


def summarize(df: DataFrame, keys: Sequence[str], value: Column, summary: Summary, alias: str, tasks: int = 64) -> DataFrame:
    """One row per group with ``rows`` and the result of ``summary`` over ``value``.

    States are built for up to ``tasks`` shares of each group, dealt by the value's
    hash, so that a group with most of the rows keeps many tasks busy even if its
    state cannot be combined before the shuffle.
    """
    share = F.pmod(F.xxhash64(value), F.lit(tasks)).alias("_share")
    states = df.groupBy(*keys, share).agg(F.count("*").alias("_rows"), summary.add(value).alias("_state"))
    merged = states.groupBy(*keys).agg(F.sum("_rows").alias("rows"), summary.merge(F.col("_state")).alias("_state"))
    return merged.select(*keys, "rows", summary.result(F.col("_state")).alias(alias))


def frequent_items(error: float, least_share: float) -> Summary:
    """Texts that make up ``least_share`` of a group or more, as an array of ``item`` and ``count``.

    Counts are off by at most ``error`` of the group's rows, whatever the order of
    rows and merges, and exact in groups of fewer than ``1 / error`` rows.
    """
    # A sketch of n counters is off by less than 3.5 / n.  It holds three quarters of a power of two.
    counters = int(4 / error)
    most = int(1 / least_share) + 1

    def call(name: str, *numbers: int) -> Callable[[Column], Column]:
        return lambda c: F.call_function(name, c, *map(F.lit, numbers))

    return Summary(call("approx_top_k_accumulate", counters), call("approx_top_k_combine", counters), call("approx_top_k_estimate", most))
