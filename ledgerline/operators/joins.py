"""Lookup joins.

A lookup is broadcast to every task only after its rows and bytes have been
checked against limits; a larger lookup falls back to a shuffle join, so
a growing lookup never overloads the driver or executors.  Lookups are made
unique per key before joining, so a fact row never multiplies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import scratch_root

# Lookups up to this many rows and bytes (as JSON text) are shipped to every task.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 256 << 20


def size_checked_broadcast(lookup: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Return ``lookup`` with a broadcast hint if it is small in rows and in bytes.

    Streaming inputs cannot be counted and are returned unchanged.
    """
    if lookup.isStreaming:
        return lookup
    row_bytes = F.octet_length(F.to_json(F.struct("*")))
    rows, size = lookup.agg(F.count("*"), F.coalesce(F.sum(row_bytes), F.lit(0))).first()
    return F.broadcast(lookup) if rows <= max_rows and size <= BROADCAST_BYTE_LIMIT else lookup


def join_lookup(
    fact: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Equi-join ``fact`` to a lookup that is unique on ``on``."""
    return fact.join(size_checked_broadcast(lookup, max_broadcast_rows), list(on), how)


def lookup_with_default(
    fact: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    defaults: dict[str, Column | float | str],
    max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Left lookup join where a miss takes ``defaults`` for the lookup columns.

    Exactly one output row per fact row, provided ``lookup`` is unique on ``on``.
    """
    joined = join_lookup(fact, lookup, on, "left", max_broadcast_rows)
    for name, value in defaults.items():
        default = value if isinstance(value, Column) else F.lit(value)
        joined = joined.withColumn(name, F.coalesce(F.col(name), default))
    return joined


def best_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], carry: Sequence[str]
) -> DataFrame:
    """One row per key: the row whose ``order`` tuple is smallest.

    Implemented as a ``min`` over a struct, which aggregates partially on the
    map side, so a heavily repeated key never gathers in one task.
    """
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in carry])
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    return best.select(*keys, *[F.col("_best").getField(c).alias(c) for c in carry])


def windowed_lookup_join(
    fact: DataFrame,
    observations: DataFrame,
    key: str,
    fact_time: str,
    observed_time: str,
    value: str,
    window: str = "1 hour",
    out_window: str = "hour_start",
    out_value: str = "window_value",
    default: float | None = None,
    max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Temporal lookup: each fact row sees the highest observation of its own window.

    Both sides are assigned to epoch-aligned windows of length ``window``; the
    observations are reduced to one value per key and window (a partial
    aggregate), then joined on key and window start.  Observations of other
    windows never apply.
    """
    reduced = (
        observations.filter(F.col(value).isNotNull())
        .groupBy(F.col(key), F.window(observed_time, window).start.alias(out_window))
        .agg(F.max(value).alias(out_value))
    )
    tagged = fact.withColumn(out_window, F.window(fact_time, window).start)
    joined = join_lookup(tagged, reduced, [key, out_window], "left", max_broadcast_rows)
    if default is not None:
        joined = joined.withColumn(out_value, F.coalesce(F.col(out_value), F.lit(default)))
    return joined


def asof_lookup_join(
    fact: DataFrame,
    observations: DataFrame,
    key: str,
    fact_time: str,
    observed_time: str,
    value: str,
    out_time: str = "asof_time",
    out_value: str = "asof_value",
    bucket: str = "1 hour",
    max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """As-of lookup: each fact row sees the latest observation of its key at or before its time.

    Observations are first reduced to one value per key and instant (the
    highest, when one instant repeats), and fact rows to their distinct
    ``(key, time)`` probes, so neither side is paired row by row.  Each
    probe is answered in two parts: the latest observation in its own
    time bucket (a running last-value over probes and observations of one
    key and bucket), else the latest observation of an earlier bucket (a
    running last-value over the per-bucket summaries, one row per key and
    bucket).  A busy key is thus spread over all of its buckets.  The
    answers, one per probe, are checkpointed and joined back to the fact
    rows; rows without an earlier observation get nulls.  Batch input only.
    """
    obs = (
        observations.filter(F.col(value).isNotNull() & F.col(observed_time).isNotNull())
        .groupBy(F.col(key).alias("_k"), F.col(observed_time).alias("_t"))
        .agg(F.max(value).alias("_v"))
        .withColumn("_b", F.window("_t", bucket).start)
    )
    probes = (
        fact.select(F.col(key).alias("_k"), F.col(fact_time).alias("_t")).distinct()
        .withColumn("_b", F.window("_t", bucket).start)
    )
    hit = F.struct(F.col("_t").alias("t"), F.col("_v").alias("v"))
    upto_here = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    # Latest observation at or before the probe inside the probe's own bucket;
    # an observation at the probe's instant sorts first and so applies.
    in_bucket = (
        obs.select("_k", "_b", "_t", hit.alias("_hit"), F.lit(0).alias("_kind"))
        .unionByName(probes.select("_k", "_b", "_t", F.lit(None).cast(_hit_type(obs)).alias("_hit"), F.lit(1).alias("_kind")))
        .withColumn("_own", F.last("_hit", ignorenulls=True).over(
            upto_here.partitionBy("_k", "_b").orderBy("_t", "_kind")))
        .filter(F.col("_kind") == 1)
        .select("_k", "_t", "_b", "_own")
    )

    # Latest observation of any earlier bucket: probe buckets sort before the
    # observation summary of the same bucket, so only earlier buckets count.
    bucket_last = obs.groupBy("_k", "_b").agg(F.max(F.struct(F.col("_t").alias("t"), F.col("_v").alias("v"))).alias("_hit"))
    carried = (
        bucket_last.select("_k", "_b", "_hit", F.lit(1).alias("_kind"))
        .unionByName(probes.select("_k", "_b").distinct().select(
            "_k", "_b", F.lit(None).cast(_hit_type(obs)).alias("_hit"), F.lit(0).alias("_kind")))
        .withColumn("_prior", F.last("_hit", ignorenulls=True).over(
            upto_here.partitionBy("_k").orderBy("_b", "_kind")))
        .filter(F.col("_kind") == 0)
        .select("_k", "_b", "_prior")
    )

    answers = in_bucket.join(carried, ["_k", "_b"], "left").select(
        F.col("_k").alias(key), F.col("_t").alias(fact_time),
        F.coalesce(F.col("_own"), F.col("_prior")).alias("_answer"),
    ).select(key, fact_time, F.col("_answer.t").alias(out_time), F.col("_answer.v").alias(out_value))
    # Written once to the shared checkpoint folder: the size check then reads
    # the stored answers instead of recomputing them from the fact rows.
    scratch_root(answers.sparkSession)
    answers = answers.checkpoint(eager=True)
    return join_lookup(fact, answers, [key, fact_time], "left", max_broadcast_rows)


def _hit_type(obs: DataFrame) -> str:
    """DDL type of the ``(t, v)`` struct an as-of probe carries."""
    return f"struct<t:{obs.schema['_t'].dataType.simpleString()},v:{obs.schema['_v'].dataType.simpleString()}>"
