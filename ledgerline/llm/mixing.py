"""Mixing sources to target weights by balanced sampling with the cube method.

A source that should give ``f`` times its words takes every document
``floor(f)`` times and once more with probability ``f - floor(f)``.  The cube
method rounds these probabilities to 0 or 1 together: it moves them along
directions that change neither the words nor the number of documents taken,
until at most a few documents per source are undecided.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.scratch import Scratch

WORD = r"[^\x20\x09-\x0D]+"
SNAP = 1e-9
LANDING = 12


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float] = (1, 2, 3), most_repeats: int = 3) -> DataFrame:
    """Share the words of all sources by weight.

    ``sources`` has ``source`` and ``source_size``, one row per source.  In
    code point order, null last, the sources take ``weights`` in turn.  The
    result adds ``target``; a target stops at ``most_repeats`` times the
    source's size, and the rest is shared again by weight.

    All uncapped sources end at one multiple of their weight.  Sources are
    capped in order of size by weight; that multiple is the first that the next
    source in this order can still give.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    first_capped = Window.orderBy("ratio", "place").rowsBetween(Window.unboundedPreceding, -1)
    table = (
        sources.withColumn("place", place)
        .withColumn("weight", weight)
        .withColumn("cap", (F.col("source_size") * most_repeats).cast("double"))
        .withColumn("ratio", F.col("cap") / F.col("weight"))
        .withColumn("capped", F.coalesce(F.sum("cap").over(first_capped), F.lit(0.0)))
        .withColumn("capped_weight", F.coalesce(F.sum("weight").over(first_capped), F.lit(0.0)))
        .withColumn("words", F.sum("source_size").over(everything))
        .withColumn("all_weight", F.sum("weight").over(everything))
        .withColumn("level", (F.col("words") - F.col("capped")) / (F.col("all_weight") - F.col("capped_weight")))
    )
    fits = F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", "place"))
    level = F.min_by("level", fits).over(everything)
    target = F.least("cap", F.coalesce(level, F.lit(0.0)) * F.col("weight"))
    return table.withColumn("target", target).select("source", "source_size", "target")


def mix_sources(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = (1, 2, 3),
    most_repeats: int = 3,
    block_rows: int = 2_000,
    seed: int = 17,
) -> DataFrame:
    """Decide how often each document is taken, so that sources reach their targets.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` (words),
    ``source_size``, ``target`` (words the source should give) and
    ``repeats`` (0 to ``most_repeats``).  Null texts have size 0, null sources
    form a source of their own, and repeated rows or null ids count like any
    others.  Other columns are ignored.  Equal inputs give equal results.

    Each source is cut by hashed id into blocks of about ``block_rows``.  A
    block leaves at most two documents undecided; these form the next, far
    smaller input.  A source that fits one block is decided fully.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    sized = scratch.store(
        docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")),
        "sizes",
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    totals = scratch.store(totals, "totals")
    targets = scratch.store(source_targets(totals.drop("n_docs"), weights, most_repeats), "targets")
    share = F.coalesce(F.try_divide("target", F.col("source_size").cast("double")), F.lit(0.0))
    wanted = (
        _with_source(_with_source(sized, totals), targets.drop("source_size"))
        .withColumn("share", share)
        .withColumn("chance", F.col("share") - F.floor("share"))
        .withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "size"))
    )

    settled, turn = [], 0
    open_docs, largest = wanted.withColumn("rows", F.col("n_docs")), totals.agg(F.max("n_docs")).first()[0] or 0
    while True:
        last = largest <= block_rows
        blocks = F.ceil(F.col("rows") / block_rows)
        dealt = open_docs.withColumn("block", F.pmod(F.xxhash64("draw", F.lit(turn)), blocks))
        moved = dealt.groupBy("source", "block").applyInArrow(_flight(block_rows, seed), dealt.schema)
        moved = scratch.store(moved.drop("block", "rows"), f"flight-{turn}")
        decided = F.col("chance").isin(0.0, 1.0)
        settled.append(moved.where(decided))
        if last:
            break
        left = scratch.store(
            moved.where(~decided).groupBy("source").agg(F.count("*").alias("rows")), f"left-{turn}"
        )
        open_docs, largest = _with_source(moved.where(~decided), left), left.agg(F.max("rows")).first()[0] or 0
        turn += 1
    repeats = (F.floor("share") + F.col("chance")).cast("int")
    return reduce(DataFrame.union, settled).select(
        "doc_id", "source", "size", "source_size", "target", repeats.alias("repeats")
    )


def _with_source(docs: DataFrame, table: DataFrame) -> DataFrame:
    """Add the columns of a table with one row per source; a null source matches itself."""
    renamed = table.withColumnRenamed("source", "table_source")
    return docs.join(renamed, F.col("source").eqNullSafe(F.col("table_source"))).drop("table_source")


def _flight(block_rows: int, seed: int):
    def move(block: pa.Table) -> pa.Table:
        block = block.sort_by([("size", "descending"), ("draw", "ascending")])
        noise = np.random.default_rng([seed, block["draw"][0].as_py() & 0xFFFFFFFF, len(block)])
        whole_source = block["rows"][0].as_py() <= block_rows
        moved = balance(block["chance"].to_numpy(), block["size"].to_numpy().astype(float), noise, whole_source)
        return block.set_column(block.schema.get_field_index("chance"), "chance", pa.array(moved))

    return move


def balance(chances: np.ndarray, sizes: np.ndarray, noise: np.random.Generator, land: bool) -> np.ndarray:
    """Move probabilities to 0 or 1 while the expected words and documents stay equal.

    Three undecided documents always have such a direction; at most two stay
    undecided.  With ``land`` all are decided: the two left over and
    ``LANDING`` others of all sizes, held back from the flight, take the
    combination that comes closest to the expected words, then documents.
    """
    chances = np.where(chances < SNAP, 0.0, np.where(chances > 1 - SNAP, 1.0, chances)).astype(float)
    flying = np.flatnonzero((chances > 0) & (chances < 1))
    held = np.unique(np.linspace(0, len(flying) - 1, LANDING).astype(int)) if land and len(flying) else []
    landing = flying[held].tolist() if land and len(flying) else []
    draws = noise.random(len(flying))
    p, s = chances.tolist(), sizes.tolist()
    undecided: list[int] = []
    for i, draw in zip(np.delete(flying, held).tolist(), draws.tolist(), strict=False):
        undecided.append(i)
        if len(undecided) == 3:
            a, b, c = (s[k] for k in undecided)
            way = (b - c, c - a, a - b) if not a == b == c else (1.0, -1.0, 0.0)
            undecided = _move(p, undecided, way, draw)
    moved = np.array(p)
    if land and (last := undecided + landing):
        choices = (np.arange(1 << len(last))[:, None] >> np.arange(len(last))) & 1
        off = np.abs((choices - moved[last]) @ np.stack([sizes[last], np.ones(len(last))], axis=1))
        moved[last] = choices[np.lexsort((off[:, 1], off[:, 0].round(6)))[0]]
    return moved


def _move(p: list[float], units: list[int], way: Sequence[float], draw: float) -> list[int]:
    """Move ``units`` along ``way``, up or down at random with unchanged expectation, to a face of the cube."""
    up = min((1 - p[i]) / w if w > 0 else p[i] / -w for i, w in zip(units, way, strict=True) if w)
    down = min(p[i] / w if w > 0 else (1 - p[i]) / -w for i, w in zip(units, way, strict=True) if w)
    step = up if draw * (up + down) < down else -down
    for i, w in zip(units, way, strict=True):
        moved = p[i] + step * w
        p[i] = 0.0 if moved < SNAP else 1.0 if moved > 1 - SNAP else moved
    return [i for i in units if 0 < p[i] < 1]
