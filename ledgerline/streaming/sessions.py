"""User sessions on a stream that reads many landed files per micro-batch.

A session closes between two files, and later events must not join it.  Inside a
micro-batch the files are therefore told apart: each one knows the time up to which
sessions were closed when it landed.  Open sessions are kept for the last two
micro-batches, so that a replayed batch starts from those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.numbers import exact_sum, merged_sum
from ledgerline.operators import aggregates as agg
from ledgerline.operators.joins import join_lookup
from ledgerline.plans import clicks
from ledgerline.streaming.io import ARRIVAL_LINE_SCHEMA, JSON_TIMESTAMP_FORMAT, Pace, await_done, read_landed_lines, start_batch_step
from ledgerline.streaming.lateness import ARRIVAL
from ledgerline.streaming.tables import small_table

MINUTE = 60_000_000
COUNTS = ("event_count", "cart_items_count", "purchases")
NEWEST_SCHEMA = "place int, newest bigint"


def run_sessions_by_file(
    spark: SparkSession, landing: str, output: str, checkpoint: str, gap_minutes: int, delay: str, finish, pace: Pace
) -> None:
    """Write each session to ``output`` once, when it closes; ``finish`` makes its columns.

    Before a file is read, the sessions that ended ``delay`` before the newest event of
    the files up to the last but one are closed.  To close all, land two last files whose
    events lie beyond every session.
    """
    gap = gap_minutes * MINUTE

    def step(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        before, now = (f"{checkpoint}-open/turn={i % 2}" for i in (batch_id - 1, batch_id))
        kind = F.col("event_type")
        cart = agg.is_cart(kind)
        events = clicks.valid_events(batch, ["file", *clicks.ACTIVITY_COLUMNS, "price"]).select(
            *ARRIVAL, "user_id", "event_ts", F.unix_micros("event_ts").alias("at"), cart.alias("cart"),
            agg.is_purchase(kind).alias("purchase"), F.when(cart, F.col("price")).alias("price"),
        ).persist()
        newest = events.groupBy(*ARRIVAL).agg(F.max("at").alias("newest"))
        files = batch.select(*ARRIVAL).distinct().join(newest, ARRIVAL, "left")
        if batch_id > 0:
            files = files.unionByName(session.read.parquet(f"{before}/newest"), allowMissingColumns=True)
        else:
            files = files.withColumn("place", F.lit(None).cast("int"))
        earlier = Window.orderBy(*ARRIVAL, "place").rowsBetween(Window.unboundedPreceding, -2)
        wait = F.unix_micros(F.timestamp_micros(F.lit(0)) + F.expr(f"INTERVAL {delay}"))
        files = files.withColumn("closed", F.max("newest").over(earlier) - wait).persist()
        *rest, last = files.select("newest").orderBy(*ARRIVAL, "place").collect()
        passed = max((r.newest for r in rest if r.newest is not None), default=None)

        timely = join_lookup(events, files.where("file IS NOT NULL").select(*ARRIVAL, "closed"), ARRIVAL).where(
            F.col("closed").isNull() | (F.col("at") + gap > F.col("closed"))
        )
        pieces = timely.groupBy("user_id", *ARRIVAL, "closed", session_gap(gap_minutes)).agg(
            F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("event_count"),
            F.count_if("cart").alias("cart_items_count"), F.count_if("purchase").alias("purchases"), exact_sum(F.col("price")).alias("value"),
        ).drop("session", *ARRIVAL)
        if batch_id > 0:
            pieces = pieces.unionByName(session.read.parquet(f"{before}/sessions"), allowMissingColumns=True)
        sessions = joined_pieces(pieces, gap).withColumn(
            "done", F.coalesce(F.col("last") + gap <= F.lit(passed).cast("bigint") - wait, F.lit(False))
        ).persist()
        closed = sessions.where("done").withColumns({
            "session_start": F.timestamp_micros("first"), "session_end": F.timestamp_micros(F.col("last") + gap),
        })
        finish(closed).write.mode("overwrite").option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(f"{output}/batch_id={batch_id}")
        sessions.where("NOT done").drop("done").write.mode("overwrite").parquet(f"{now}/sessions")
        places = [{"place": 0, "newest": passed}, {"place": 1, "newest": last.newest}]
        small_table(session, places, NEWEST_SCHEMA).write.mode("overwrite").parquet(f"{now}/newest")
        for kept in (sessions, files, events):
            kept.unpersist()

    lines = read_landed_lines(spark, landing, ARRIVAL_LINE_SCHEMA, pace.files_per_trigger)
    await_done(start_batch_step(lines, checkpoint, step, "append", pace))


def session_gap(gap_minutes: int):
    """Session window in which an event ``gap_minutes`` after the last one starts a new session."""
    # Spark joins sessions that touch, so its gap ends a microsecond earlier.
    return F.session_window("event_ts", f"{gap_minutes * 60 - 1} seconds 999999 microseconds").alias("session")


def joined_pieces(pieces: DataFrame, gap: int) -> DataFrame:
    """Sessions made of the pieces that single files hold of them, and of sessions that were open before.

    A user's session ends at an event if no other piece spans it and none starts within
    ``gap`` after it, or if all that do so landed when the session was closed already.
    Pieces landed in time, so everything that is new lies behind a closed session.
    """
    edges = pieces.withColumn("starts", F.explode(F.array(F.lit(True), F.lit(False)))).withColumn(
        "at", F.when(F.col("starts"), F.col("first")).otherwise(F.col("last"))
    )
    by_time = Window.partitionBy("user_id").orderBy("at")
    so_far = by_time.rangeBetween(Window.unboundedPreceding, 0)
    follows = F.min(F.when(F.col("starts"), F.coalesce("closed", F.lit(-(1 << 62))))).over(by_time.rangeBetween(1, gap - 1))
    edges = edges.withColumns({"spans": F.sum(F.when(F.col("starts"), 1).otherwise(-1)).over(so_far), "follows": follows})
    ends = ~F.col("starts") & (F.col("spans") == 0) & (F.col("follows").isNull() | (F.col("follows") >= F.col("at") + gap))
    numbered = edges.withColumn("ends", ends).withColumn(
        "number", F.count_if("ends").over(by_time.rangeBetween(Window.unboundedPreceding, -1))
    )
    return numbered.where("starts").groupBy("user_id", "number").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), *(F.sum(c).alias(c) for c in COUNTS), merged_sum("value").alias("value")
    ).drop("number")
