"""Card transactions: ingest, merchant-risk enrichment and cardholder analytics.

Transaction layout (10 fields; field 7 is never read): ``transaction_id,
amount, transaction_hour, merchant_category, foreign_transaction,
location_mismatch, device_trust_score, velocity_last_24h, cardholder_age,
is_fraud``.  Any malformed number in a full-width row fails the job.

The input names no cardholder or date, so both are derived from the id:
``cardholder = CARDHOLDER_<id mod 100 + 1>`` and the event time is
2024-06-01 00:00:00 UTC plus the hour, ``(id*7) mod 60`` minutes and
``(id*13) mod 60`` seconds.

Merchant-risk layout: ``merchant_category, risk_score[, risk_level]``; a
malformed score fails the job.  A category listed twice keeps its highest
score.  Tiers: ``HIGH`` from 0.70, ``MEDIUM`` from 0.35, else ``LOW``; an
unknown category scores 0.50.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.numbers import double_or_null, exact_sum, finite, parse_double, parse_long, rounded_ratio, rounded_total
from ledgerline.functions.times import parse_event_time
from ledgerline.operators.filters import fail_unless
from ledgerline.operators.joins import asof_lookup_join, best_per_key, join_lookup, lookup_with_default, windowed_lookup_join
from ledgerline.operators.reports import first_n
from ledgerline.operators.windows import sliding_window_aggregate, sliding_window_lists, trailing_totals
from ledgerline.plans.common import materialize
from ledgerline.session import use_utc
from ledgerline.sources.lines import read_fact_lines, read_table
from ledgerline.sources.records import field, n_fields, split_records

CARD_HEADERS = ("transaction_id",)
RISK_HEADERS = ("merchant_category",)
CARD_MIN_FIELDS = 10
FEED_MIN_FIELDS = 12
RISK_MIN_FIELDS = 2

# Derived timeline: base instant (2024-06-01 00:00:00 UTC) and the id mixers.
BASE_EPOCH_SECONDS = 1717200000
MINUTE_FACTOR, SECOND_FACTOR = 7, 13
CARDHOLDERS = 100
# Risk tiers and the score of a category missing from the lookup.
HIGH_FROM, MEDIUM_FROM = 0.70, 0.35
DEFAULT_RISK = 0.50

WINDOW_SIZE_SECONDS, WINDOW_SLIDE_SECONDS = 7200, 1800

INTEGER_FIELDS = {"transaction_id": 0, "transaction_hour": 2, "foreign_transaction": 4,
                  "location_mismatch": 5, "cardholder_age": 8, "is_fraud": 9}
DECIMAL_FIELDS = {"amount": 1, "device_trust_score": 6}
TRANSACTION_COLUMNS = [
    "file", "line_no", "transaction_id", "amount", "transaction_hour", "merchant_category",
    "foreign_transaction", "location_mismatch", "device_trust_score", "cardholder_age", "is_fraud",
    "cardholder_id", "event_ts",
]
RISK_COLUMNS = ["file", "line_no", "merchant_category", "risk_score", "risk_level"]
ENRICHED_COLUMNS = [
    "file", "line_no", "transaction_id", "cardholder_id", "event_ts", "merchant_category",
    "amount", "is_fraud", "merchant_risk_score", "risk_tier",
]
SUMMARY_COLUMNS = [
    "cardholder_id", "window_start", "window_end", "window_size_hours", "slide_period_minutes",
    "transaction_count", "total_amount", "rolling_avg_amount", "max_single_amount",
    "avg_merchant_risk", "fraud_events_in_window",
]


def cardholder_of(transaction_id: Column, buckets: int = CARDHOLDERS) -> Column:
    """``CARDHOLDER_001`` .. from a non-negative remainder of the id."""
    return F.format_string("CARDHOLDER_%03d", F.pmod(transaction_id, F.lit(buckets)) + 1)


def event_time_of(transaction_id: Column, hour: Column, base_epoch: int = BASE_EPOCH_SECONDS) -> Column:
    """Derived event time from the hour and the id (remainders taken before multiplying)."""
    r = F.pmod(transaction_id, F.lit(60))
    minute = F.pmod(r * MINUTE_FACTOR, F.lit(60))
    second = F.pmod(r * SECOND_FACTOR, F.lit(60))
    return F.timestamp_seconds(F.lit(base_epoch) + hour * 3600 + minute * 60 + second)


def risk_tier(score: Column) -> Column:
    return F.when(score >= HIGH_FROM, F.lit("HIGH")).when(score >= MEDIUM_FROM, F.lit("MEDIUM")).otherwise(F.lit("LOW"))


# ---------------------------------------------------------------- transactions

def parse_card_lines(lines: DataFrame) -> DataFrame:
    """Full-width transaction rows, typed; fails the job on any malformed number."""
    return flag_card_lines(lines).where("reject_reason IS NULL").select(*TRANSACTION_COLUMNS)


def parse_card_feed_lines(lines: DataFrame) -> DataFrame:
    """As :func:`parse_card_lines`, for lines that end with a cardholder and an event time.

    A malformed number fails the job; a row without a valid event time is dropped.
    ``landed_at`` is kept when the input has it.
    """
    extra = ["landed_at"] if "landed_at" in lines.columns else []
    return flag_card_feed_lines(lines).where("reject_reason IS NULL").select(*TRANSACTION_COLUMNS, *extra)


def flag_card_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its typed fields and ``reject_reason``: ``short``, or NULL for a transaction."""
    tid = F.col("transaction_id")
    return _checked_transactions(lines, CARD_MIN_FIELDS).withColumns({
        "cardholder_id": cardholder_of(tid), "event_ts": event_time_of(tid, F.col("transaction_hour"))
    })


def flag_card_feed_lines(lines: DataFrame) -> DataFrame:
    """As :func:`flag_card_lines`, for lines with an event time; ``reject_reason`` may be ``bad_time``."""
    timed = _checked_transactions(lines, FEED_MIN_FIELDS, {"cardholder_id": 10, "_event_time": 11})
    typed = materialize(timed, [c for c in timed.columns if c != "_event_time"], [parse_event_time(F.col("_event_time")).alias("event_ts")])
    bad_time = F.when(F.col("event_ts").isNull(), F.lit("bad_time"))
    return typed.withColumn("reject_reason", F.coalesce("reject_reason", bad_time))


def _checked_transactions(lines: DataFrame, min_fields: int, texts: dict[str, int] = {}) -> DataFrame:
    text_fields = {"merchant_category": 3, **texts}
    records = split_records(lines, CARD_HEADERS)
    texts = materialize(
        records,
        list(lines.columns),
        [
            n_fields().alias("n_fields"),
            *[field(i).alias(f"_{n}") for n, i in {**INTEGER_FIELDS, **DECIMAL_FIELDS}.items()],
            *[field(i).alias(n) for n, i in text_fields.items()],
        ],
    )
    raw = materialize(
        texts,
        [*lines.columns, "n_fields", *text_fields],
        [
            *[parse_long(F.col(f"_{n}")).alias(n) for n in INTEGER_FIELDS],
            *[double_or_null(F.col(f"_{n}")).alias(f"_{n}") for n in DECIMAL_FIELDS],
        ],
    )
    parsed = raw.select(
        *lines.columns, "n_fields", *INTEGER_FIELDS,
        *[finite(F.col(f"_{n}")).alias(n) for n in DECIMAL_FIELDS],
        *text_fields,
    )
    short = F.col("n_fields") < min_fields
    numbers_ok = F.lit(True)
    for n in [*INTEGER_FIELDS, *DECIMAL_FIELDS]:
        numbers_ok = numbers_ok & F.col(n).isNotNull()
    return fail_unless(
        parsed,
        F.lit(True),
        short | numbers_ok,
        F.concat(F.lit("malformed number in card transaction line "), F.col("file"), F.lit(":"), F.col("line_no").cast("string")),
    ).withColumn("reject_reason", F.when(short, F.lit("short")))


def card_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return parse_card_lines(read_fact_lines(spark, tables_dir, "card_lines"))


def ingest_card_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed card transactions with derived cardholder and event time."""
    return card_transactions(spark, tables_dir)


# ---------------------------------------------------------------- merchant risk

def parse_risk_lines(lines: DataFrame) -> DataFrame:
    """Lookup rows ``file, line_no, merchant_category, risk_score, risk_level``; a bad score fails."""
    return flag_risk_lines(lines).where("reject_reason IS NULL").select(*RISK_COLUMNS)


def flag_risk_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its fields and ``reject_reason``: ``short``, or NULL for a lookup row."""
    records = split_records(lines, RISK_HEADERS)
    parsed = materialize(
        records,
        list(lines.columns),
        [
            n_fields().alias("n_fields"),
            field(0).alias("merchant_category"),
            parse_double(field(1)).alias("risk_score"),
            field(2).alias("risk_level"),
        ],
    )
    short = F.col("n_fields") < RISK_MIN_FIELDS
    return fail_unless(
        parsed,
        F.lit(True),
        short | F.col("risk_score").isNotNull(),
        F.concat(F.lit("malformed risk score in line "), F.col("file"), F.lit(":"), F.col("line_no").cast("string")),
    ).withColumn("reject_reason", F.when(short, F.lit("short")))


def merchant_risk_lookup(lines: DataFrame) -> DataFrame:
    """One row per category with its highest score and the tier of that score."""
    best = lines.groupBy("merchant_category").agg(F.max("risk_score").alias("risk_score"))
    return best.withColumn("risk_tier", risk_tier(F.col("risk_score")))


def ingest_merchant_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merchant-risk lookup: one score and tier per category."""
    use_utc(spark)
    return merchant_risk_lookup(parse_risk_lines(read_table(spark, tables_dir, "risk_lines")))


def enrich_with_risk(transactions: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each transaction with its category's score (0.50 when unknown) and tier."""
    scores = lookup.select("merchant_category", F.col("risk_score").alias("merchant_risk_score"))
    joined = lookup_with_default(transactions, scores, ["merchant_category"], {"merchant_risk_score": DEFAULT_RISK})
    return joined.withColumn("risk_tier", risk_tier(F.col("merchant_risk_score")))


def enriched_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    tx = card_transactions(spark, tables_dir)
    return enrich_with_risk(tx, ingest_merchant_risk(spark, tables_dir))


def enrich_card_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid transactions with cardholder, event time, merchant risk score and tier."""
    return enriched_transactions(spark, tables_dir).select(*ENRICHED_COLUMNS)


def card_risk_left_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions left-joined to every lookup column, NULL where the category is unknown.

    A category listed on several lookup lines takes the line with the highest
    score, ties to the earliest ``(file, line_no)``.
    """
    tx = card_transactions(spark, tables_dir)
    risk = parse_risk_lines(read_table(spark, tables_dir, "risk_lines"))
    best = best_per_key(
        risk, ["merchant_category"], [-F.col("risk_score"), F.col("file"), F.col("line_no")],
        ["risk_score", "risk_level"],
    )
    joined = join_lookup(tx, best, ["merchant_category"], "left")
    return joined.select("file", "line_no", "transaction_id", "merchant_category", "amount", "risk_score", "risk_level")


# ---------------------------------------------------------------- rolling summary

def rolling_summary(enriched: DataFrame) -> DataFrame:
    """Spend, risk and fraud per cardholder over 2-hour windows sliding every 30 minutes.

    Transactions are pre-aggregated per cardholder and 30-minute slot before
    the 4-way window fan-out, so the fan-out multiplies slots, not rows.
    """
    from ledgerline.functions.times import bound_label

    windows = sliding_window_aggregate(
        enriched, ["cardholder_id"], "event_ts", WINDOW_SIZE_SECONDS, WINDOW_SLIDE_SECONDS,
        {
            "_n": F.count("*"),
            "_total": exact_sum(F.col("amount")),
            "_max": F.max("amount"),
            "_risk": exact_sum(F.col("merchant_risk_score")),
            "_fraud": F.sum("is_fraud"),
        },
        {"_n": "sum", "_total": "exact", "_max": "max", "_risk": "exact", "_fraud": "sum"},
    )
    return windows.select(
        "cardholder_id",
        bound_label(F.col("window_start")).alias("window_start"),
        bound_label(F.col("window_end")).alias("window_end"),
        F.lit(WINDOW_SIZE_SECONDS // 3600).cast("int").alias("window_size_hours"),
        F.lit(WINDOW_SLIDE_SECONDS // 60).cast("int").alias("slide_period_minutes"),
        F.col("_n").alias("transaction_count"),
        rounded_total(F.col("_total"), 2).alias("total_amount"),
        rounded_ratio(F.col("_total"), F.col("_n"), 2).alias("rolling_avg_amount"),
        F.round("_max", 2).alias("max_single_amount"),
        rounded_ratio(F.col("_risk"), F.col("_n"), 3).alias("avg_merchant_risk"),
        F.col("_fraud").cast("bigint").alias("fraud_events_in_window"),
    )


def cardholder_rolling_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cardholder, spend, merchant risk and fraud totals over sliding 2-hour windows."""
    return rolling_summary(enriched_transactions(spark, tables_dir))


def rolling_summary_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of cardholder windows, total window memberships and distinct cardholders."""
    summary = cardholder_rolling_summary(spark, tables_dir)
    return summary.agg(
        F.count("*").alias("window_rows"),
        F.coalesce(F.sum("transaction_count"), F.lit(0)).cast("bigint").alias("memberships"),
        F.count_distinct("cardholder_id").alias("cardholders"),
    )


def cardholder_timeline(spark: SparkSession, tables_dir: str, cardholder: str = "CARDHOLDER_001", count: int = 5) -> DataFrame:
    """One cardholder's first rolling windows in time order."""
    summary = cardholder_rolling_summary(spark, tables_dir)
    return first_n(summary.filter(F.col("cardholder_id") == cardholder), ["window_start"], count)


def high_spenders(spark: SparkSession, tables_dir: str, threshold: float = 500.0, count: int = 3) -> DataFrame:
    """First cardholder windows (in cardholder and time order) whose rounded average exceeds ``threshold``."""
    summary = cardholder_rolling_summary(spark, tables_dir)
    return first_n(summary.filter(F.col("rolling_avg_amount") > threshold), ["cardholder_id", "window_start"], count)


def peak_rolling_window_per_cardholder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cardholder's window with the largest total spend, ties to the earliest start."""
    summary = cardholder_rolling_summary(spark, tables_dir)
    return best_per_key(
        summary, ["cardholder_id"], [-F.col("total_amount"), F.col("window_start")],
        ["window_start", "window_end", "transaction_count", "total_amount", "rolling_avg_amount"],
    )


def cardholder_window_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transaction of each cardholder and sliding 2-hour window, as one ordered list."""
    lists = sliding_window_lists(
        card_transactions(spark, tables_dir), ["cardholder_id"], "event_ts", WINDOW_SIZE_SECONDS, WINDOW_SLIDE_SECONDS,
        ["event_ts", "transaction_id", "amount", "merchant_category"], "transactions",
    )
    size = F.size("transactions").cast("bigint").alias("transaction_count")
    return lists.select("cardholder_id", "window_start", size, "transactions")


# ---------------------------------------------------------------- hourly risk feed

def hourly_risk_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC hour, a map from merchant category to its highest observed score."""
    from ledgerline.operators.aggregates import map_per_group

    use_utc(spark)
    feed = read_table(spark, tables_dir, "risk_feed").filter(F.col("risk_score").isNotNull())
    hourly = feed.select(
        F.window("observed_at", "1 hour").start.alias("window_start"), "merchant_category", "risk_score"
    )
    return map_per_group(hourly, ["window_start"], "merchant_category", "risk_score", "risk_map")


def hourly_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    tx = card_transactions(spark, tables_dir)
    feed = read_table(spark, tables_dir, "risk_feed")
    joined = windowed_lookup_join(
        tx, feed, "merchant_category", "event_ts", "observed_at", "risk_score",
        out_window="hour_start", out_value="hourly_risk_score",
    )
    return joined.withColumn("defaulted", F.col("hourly_risk_score").isNull()).withColumn(
        "hourly_risk_score", F.coalesce(F.col("hourly_risk_score"), F.lit(DEFAULT_RISK))
    )


def hourly_risk_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each transaction with the highest risk observed for its category in its own hour (0.50 if none)."""
    return hourly_enriched(spark, tables_dir).select(
        "file", "line_no", "transaction_id", "cardholder_id", "event_ts", "merchant_category", "amount",
        "hour_start", "hourly_risk_score",
    )


def risk_feed_asof_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each transaction with the latest feed score of its category observed at or before its event time.

    Unlike the hourly lookup, an observation from any earlier hour still
    applies until a newer one arrives.  ``risk_observed_at`` is the instant
    of the applied observation; a transaction with no earlier observation
    scores 0.50 and has no instant.
    """
    tx = card_transactions(spark, tables_dir)
    feed = read_table(spark, tables_dir, "risk_feed")
    joined = asof_lookup_join(
        tx, feed, "merchant_category", "event_ts", "observed_at", "risk_score",
        out_time="risk_observed_at", out_value="asof_risk_score",
    )
    return joined.select(
        "file", "line_no", "transaction_id", "cardholder_id", "event_ts", "merchant_category", "amount",
        "risk_observed_at", F.coalesce(F.col("asof_risk_score"), F.lit(DEFAULT_RISK)).alias("asof_risk_score"),
    )


def duplicate_card_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card data lines delivered more than once, with their count and first position."""
    from ledgerline.operators.dedupe import repeated_lines

    return repeated_lines(read_fact_lines(spark, tables_dir, "card_lines"), CARD_HEADERS)


def cardholder_hourly_risk_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cardholder, spend, mean hour-specific risk and how many rows got the default."""
    rows = hourly_enriched(spark, tables_dir)
    return rows.groupBy("cardholder_id").agg(
        F.count("*").alias("transactions"),
        rounded_total(exact_sum(F.col("amount")), 2).alias("total_amount"),
        rounded_ratio(exact_sum(F.col("hourly_risk_score")), F.count("*"), 3).alias("avg_hourly_risk"),
        F.count_if("defaulted").alias("defaulted"),
    )


# ---------------------------------------------------------------- whole-input summaries

def approx_amount_quantiles_per_cardholder(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of amount per cardholder (mergeable sketches)."""
    tx = card_transactions(spark, tables_dir)
    grouped = tx.groupBy("cardholder_id").agg(
        F.count("*").alias("transactions"),
        F.percentile_approx("amount", [0.5, 0.95], accuracy).alias("_q"),
    )
    return grouped.select("cardholder_id", "transactions", F.col("_q")[0].alias("p50_amount"), F.col("_q")[1].alias("p95_amount"))


def transactions_per_risk_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions, spend and fraud flags per risk tier after enrichment."""
    rows = enriched_transactions(spark, tables_dir)
    return rows.groupBy("risk_tier").agg(
        F.count("*").alias("transactions"),
        rounded_total(exact_sum(F.col("amount")), 2).alias("total_amount"),
        F.sum("is_fraud").alias("fraud_events"),
    )


def hourly_card_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions, distinct cardholders, spend and fraud per one-hour window of event time."""
    tx = card_transactions(spark, tables_dir)
    return tx.groupBy(F.window("event_ts", "1 hour").start.alias("window_start")).agg(
        F.count("*").alias("transactions"),
        F.count_distinct("cardholder_id").alias("cardholders"),
        rounded_total(exact_sum(F.col("amount")), 2).alias("total_amount"),
        F.sum("is_fraud").alias("fraud_events"),
    )


def merchant_category_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per merchant category, transactions, spend and the risk score and tier applied."""
    rows = enriched_transactions(spark, tables_dir)
    return rows.groupBy("merchant_category").agg(
        F.count("*").alias("transactions"),
        rounded_total(exact_sum(F.col("amount")), 2).alias("total_amount"),
        F.max("merchant_risk_score").alias("merchant_risk_score"),
        F.max("risk_tier").alias("risk_tier"),
    )


def cardholder_fraud_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cardholder, transactions, spend, fraud flags, high-risk and foreign transactions."""
    rows = enriched_transactions(spark, tables_dir)
    return rows.groupBy("cardholder_id").agg(
        F.count("*").alias("transactions"),
        rounded_total(exact_sum(F.col("amount")), 2).alias("total_amount"),
        F.sum("is_fraud").alias("fraud_events"),
        F.count_if(F.col("risk_tier") == "HIGH").alias("high_risk_transactions"),
        F.count_if(F.col("foreign_transaction") == 1).alias("foreign_transactions"),
    )


def card_velocity_24h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each transaction with how often and for how much its cardholder paid in the last 24 hours."""
    use_utc(spark)
    rows = parse_card_feed_lines(read_fact_lines(spark, tables_dir, "card_feed_lines")).select(
        "file", "line_no", "transaction_id", "cardholder_id", "event_ts", "amount", "is_fraud"
    )
    return trailing_totals(rows, "cardholder_id", "event_ts", "amount", 86_400).select(
        *rows.columns, F.col("trailing_rows").alias("transactions_24h"),
        rounded_total(F.col("trailing_sum"), 2).alias("amount_24h"),
    )
