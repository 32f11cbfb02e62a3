"""Card transactions scored with a merchant risk that changes while the stream runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.plans import cards
from ledgerline.session import use_utc
from ledgerline.streaming.io import ARRIVAL_LINE_SCHEMA, Pace, await_done, read_landed_lines, start_batch_step
from ledgerline.streaming.tables import Clock, CurrentTable, exists

OBSERVATION_SCHEMA = "merchant_category string, risk_score double, observed_at timestamp"
HOUR_US = 3_600_000_000
HOUR_NAME = "yyyy-MM-dd-HH"
COPIED = ["file", "line_no", "transaction_id", "cardholder_id", "event_ts", "merchant_category", "amount"]
SCORES = ["first_score", "hourly_risk_score", "risk_tier"]
SCORED_SCHEMA = (
    "file string, line_no bigint, transaction_id bigint, cardholder_id string, event_ts timestamp, merchant_category string, "
    "amount double, first_score double, hourly_risk_score double, risk_tier string, landed_at timestamp, due timestamp"
)


def _scored(output: str) -> CurrentTable:
    """Transactions by the hour in which their scores are due to be final."""
    return CurrentTable(f"{output}/scored", SCORED_SCHEMA, ("due", "file", "line_no"), f"date_format(due, '{HOUR_NAME}')")


def _hourly(output: str) -> CurrentTable:
    """Per category and hour, the highest score and the latest observation."""
    schema = "merchant_category string, hour timestamp, highest double, latest struct<observed_at:timestamp,risk_score:double>"
    return CurrentTable(f"{output}/hourly", schema, ("merchant_category", "hour"), "date_format(hour, 'yyyy-MM-dd')")


def run_risk_scoring(
    spark: SparkSession, card_landing: str, risk_landing: str, output: str, checkpoint: str, pace: Pace = Pace()
) -> None:
    """Score each transaction when its file lands, and again when the risk of its own hour is known.

    ``first_score`` is the latest score of the merchant category observed before
    the file landed.  A row is due once observations have been read beyond both its
    own hour and its landing; it then gets ``hourly_risk_score``, the highest score
    of that hour, and its tier, and does not change again.  Categories without an
    observation score 0.50.

    Both landing folders are read by one query.  Observations are stored by hour
    and micro-batch, and scored rows by the hour in which they are due.  A
    micro-batch reads only the hours that it needs, and a replayed one finds the
    same observations.
    """
    use_utc(spark)
    lines = read_landed_lines(spark, card_landing, ARRIVAL_LINE_SCHEMA, pace.files_per_trigger)
    seen = read_landed_lines(spark, risk_landing, OBSERVATION_SCHEMA, pace.files_per_trigger)
    both = cards.parse_card_feed_lines(lines).select(*COPIED, "landed_at").unionByName(seen, allowMissingColumns=True)

    def score(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch = batch.persist()
        clock = Clock(f"{output}/clock")
        before = clock.before(session, batch_id)
        _store_observations(batch.where("observed_at IS NOT NULL"), output, batch_id)
        now = clock.advance(session, batch_id, batch.agg(F.max(F.unix_micros("observed_at"))).first()[0])

        hour_end = F.date_trunc("hour", "event_ts") + F.expr("INTERVAL 1 HOUR")
        landed = batch.where("landed_at IS NOT NULL").select(*COPIED, "landed_at", F.greatest(hour_end, "landed_at").alias("due"))
        rows = landed
        if now is not None:
            since, until = (F.date_format(F.timestamp_micros(F.lit(t)), HOUR_NAME) for t in (before or 0, now))
            waiting = _scored(output).read(session, F.col("part").between(since, until)).where("hourly_risk_score IS NULL")
            rows = landed.unionByName(waiting.where(F.unix_micros("due") <= now).select(*landed.columns))
        _scored(output).upsert(with_scores(rows, output, now))
        batch.unpersist()

    await_done(start_batch_step(both, checkpoint, score, "append", pace))


def _store_observations(observed: DataFrame, output: str, batch_id: int) -> None:
    """Keep the observations of a batch, and bring the hours that they fall in up to date."""
    session = observed.sparkSession
    known = observed.where("risk_score IS NOT NULL").select(
        "merchant_category", "risk_score", "observed_at", F.date_format("observed_at", HOUR_NAME).alias("hour"), F.lit(batch_id).alias("batch_id")
    )
    hours = [r.hour for r in known.select("hour").distinct().collect()]
    # The file with the end of the feed holds no score.
    if hours:
        known.write.partitionBy("hour", "batch_id").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(f"{output}/observations")
        latest = F.max(F.struct("observed_at", "risk_score")).alias("latest")
        _hourly(output).upsert(
            _observations(session, output, hours).groupBy("merchant_category", F.date_trunc("hour", "observed_at").alias("hour"))
            .agg(F.max("risk_score").alias("highest"), latest)
        )


def _observations(session: SparkSession, output: str, hours: list[str]) -> DataFrame:
    stored = session.read.schema(f"{OBSERVATION_SCHEMA}, hour string, batch_id bigint").parquet(f"{output}/observations")
    return stored.where(F.col("hour").isin(hours)).drop("hour", "batch_id")


def with_scores(rows: DataFrame, output: str, now: int | None) -> DataFrame:
    """Rows with their first score and, if they are due by ``now``, the score of their hour and its tier."""
    session = rows.sparkSession
    hourly = _hourly(output).read(session)
    asked = rows.select("merchant_category", F.col("landed_at").alias("at")).distinct()
    # Of hours in which no file landed, only the last observation can matter.
    hours = [r[0] for r in asked.select(F.date_format("at", HOUR_NAME)).distinct().collect()]
    observed = hourly.select("merchant_category", "latest.*")
    if exists(session, f"{output}/observations"):
        observed = observed.unionByName(_observations(session, output, hours))
    known = observed.groupBy("merchant_category", F.col("observed_at").alias("at")).agg(F.max("risk_score").alias("seen"))
    so_far = Window.partitionBy("merchant_category").orderBy("at", F.col("asks")).rowsBetween(Window.unboundedPreceding, 0)
    moments = known.withColumn("asks", F.lit(False)).unionByName(asked.withColumn("asks", F.lit(True)), allowMissingColumns=True)
    answers = moments.withColumn("first_score", F.last("seen", ignorenulls=True).over(so_far)).where("asks").select(
        "merchant_category", F.col("at").alias("landed_at"), "first_score"
    )

    own_hour = hourly.select("merchant_category", "hour", F.col("highest").alias("hourly_risk_score"))
    scored = rows.withColumn("hour", F.date_trunc("hour", "event_ts")).join(answers, ["merchant_category", "landed_at"], "left").join(
        own_hour, ["merchant_category", "hour"], "left"
    )
    final = F.unix_micros("due") <= F.lit(now)
    return scored.withColumns({
        "first_score": F.coalesce("first_score", F.lit(cards.DEFAULT_RISK)),
        "hourly_risk_score": F.when(final, F.coalesce("hourly_risk_score", F.lit(cards.DEFAULT_RISK))),
    }).withColumn("risk_tier", F.when(final, cards.risk_tier(F.col("hourly_risk_score"))))


def read_scored_transactions(spark: SparkSession, output: str) -> DataFrame:
    """Every transaction once; scores of its own hour are null while they are not known."""
    return _scored(output).read(spark).select(*COPIED, *SCORES)
