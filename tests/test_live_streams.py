"""Streams that keep current results, over made-up landed files."""

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from ledgerline.session import fresh_path
from ledgerline.streaming import  loading, risk
from ledgerline.streaming.io import ARRIVAL_LINE_SCHEMA, Pace

PACE = Pace(conf={"spark.sql.shuffle.partitions": "1"})
LINES = "file string, line_no bigint, line string"


@pytest.fixture
def folders(spark):
    root = fresh_path(spark, "live-test")
    return f"{root}/landing", f"{root}/out", f"{root}/checkpoint"


def _land(spark, landing, first, files, minutes=0):
    """One file per list of lines, numbered from ``first``, each landing ``minutes`` after the one before."""
    for number, lines in enumerate(files, first):
        df = spark.createDataFrame([(f"f{number}", i + 1, line) for i, line in enumerate(lines)], LINES)
        landed = dt.datetime(2025, 3, 1, 10) + dt.timedelta(minutes=minutes * number)
        df.select("*", F.lit(f"{landed} UTC").cast("timestamp").alias("landed_at")).coalesce(1).write.mode("append").parquet(landing)


def _forget_last_batch(spark, checkpoint):
    """Undo the commit of the last micro-batch, as if the stream had stopped right before it."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = spark._jvm.org.apache.hadoop.fs.FileSystem.getLocal(spark._jsc.hadoopConfiguration())
    last = max((f.getPath() for f in files.listStatus(path(f"{checkpoint}/commits"))), key=lambda p: int(p.getName()) if p.getName().isdigit() else -1)
    assert files.delete(last, False)


def _click(clock, kind, user="u", price=5):
    return f"2025-03-01 {clock}:00,{kind},p,1,toys,b,{price},{user},s"


def _minutes(rows, column):
    return [(r[column].strftime("%H:%M"), *(v for k, v in r.asDict().items() if k != column)) for r in rows]


def _card(number, clock, category="Toys"):
    return f"{number},9.5,10,{category},0,0,50,1,30,0,C,2025-03-01 {clock}:00"


def _observe(spark, landing, *rows):
    table = spark.createDataFrame([(c, s, f"2025-03-01 {t}:00 UTC") for c, s, t in rows], "merchant_category string, risk_score double, t string")
    table.select("merchant_category", "risk_score", F.col("t").cast("timestamp").alias("observed_at")).coalesce(1).write.mode("append").parquet(landing)


def test_first_scores_are_replaced_when_the_hour_is_over(spark, folders):
    landing, out, checkpoint = folders
    cards, observed = f"{landing}/cards", f"{landing}/risk"

    def scores():
        risk.run_risk_scoring(spark, cards, observed, out, checkpoint, pace=PACE)
        rows = risk.read_scored_transactions(spark, out).orderBy("transaction_id")
        return [tuple(r) for r in rows.select("transaction_id", "first_score", "hourly_risk_score", "risk_tier").collect()]

    _land(spark, cards, 0, [[_card(1, "09:50"), _card(2, "09:55", "toys"), "3,short"]])
    _observe(spark, observed, ("Toys", 0.2, "09:10"), ("Toys", 0.8, "09:20"), ("Toys", 0.3, "09:30"), ("Toys", None, "09:59"))
    assert scores() == [(1, 0.3, None, None), (2, 0.5, None, None)]
    _land(spark, cards, 1, [[_card(4, "10:05")]], minutes=30)
    _observe(spark, observed, ("Toys", 0.9, "10:40"), ("Toys", 0.4, "10:30"))
    assert scores() == [(1, 0.3, 0.8, "HIGH"), (2, 0.5, 0.5, "MEDIUM"), (4, 0.4, None, None)]
    _observe(spark, observed, ("Other", None, "11:00"))
    _land(spark, cards, 2, [[_card(5, "09:00"), _card(6, "11:30")]], minutes=30)
    assert scores() == [(1, 0.3, 0.8, "HIGH"), (2, 0.5, 0.5, "MEDIUM"), (4, 0.4, 0.9, "HIGH"), (5, 0.9, 0.8, "HIGH"), (6, 0.9, None, None)]
    _forget_last_batch(spark, checkpoint)
    assert scores() == [(1, 0.3, 0.8, "HIGH"), (2, 0.5, 0.5, "MEDIUM"), (4, 0.4, 0.9, "HIGH"), (5, 0.9, 0.8, "HIGH"), (6, 0.9, None, None)]


def test_a_bad_number_stops_the_load_before_its_file(spark, folders):
    landing, out, checkpoint = folders
    _land(spark, landing, 0, [["transaction_id,amount", _card(1, "10:00"), "2,short", _card(3, "25:00"), " "], [_card(4, "10:00"), _card("x", "10:00")]])
    with pytest.raises(Exception, match="malformed"):
        loading.run_load(spark, "card_transactions", landing, out, checkpoint, PACE)
    assert [tuple(r) for r in loading.read_load_counts(spark, out, "card_transactions").collect()] == [("card_transactions", "f0", 5, 2, 1, 2)]
    assert [r.transaction_id for r in loading.read_loaded(spark, out, "card_transactions").collect()] == [1]
    rejected = loading.read_loaded(spark, out, "card_transactions", "_rejected").orderBy("line_no").collect()
    assert [(r.line_no, r.reason) for r in rejected] == [(3, "short"), (4, "bad_time")]


def test_files_before_a_bad_number_are_loaded_from_a_shared_micro_batch(spark, folders):
    landing, out, checkpoint = folders
    _land(spark, landing, 0, [[_card(1, "10:00")], [_card(2, "10:00")], [_card(3, "10:00")], [_card("x", "10:00")], [_card(5, "10:00")]])
    with pytest.raises(Exception, match="malformed"):
        loading.run_load(spark, "card_transactions", landing, out, checkpoint, replace(PACE, files_per_trigger=10))
    assert sorted(r.transaction_id for r in loading.read_loaded(spark, out, "card_transactions").collect()) == [1, 2, 3]
    assert loading.read_load_counts(spark, out, "card_transactions").count() == 3


def test_a_load_stopped_between_its_tables_repeats_no_row(spark, folders):
    landing, out, checkpoint = folders
    _land(spark, landing, 0, [[_click("10:05", "cart"), "short"], [_click("10:06", "view"), ""]])
    for _ in range(2):
        loading.run_load(spark, "clickstream", landing, out, checkpoint, PACE)
        assert loading.read_loaded(spark, out, "clickstream").count() == 2
        assert [r.line for r in loading.read_loaded(spark, out, "clickstream", "_rejected").collect()] == ["short"]
        counts = loading.read_load_counts(spark, out, "clickstream").orderBy("file").collect()
        assert [tuple(r)[1:] for r in counts] == [("f0", 2, 0, 1, 1), ("f1", 2, 1, 1, 0)]
        _forget_last_batch(spark, checkpoint)


LATE_FILES = [
    [_click("10:05", "cart")], [_click("12:00", "view")], [_click("10:10", "cart", "w")], [_click("10:20", "purchase")],
    [_click("11:35", "cart", "v")], [_click("14:00", "view")], ["no event"], [_click("12:10", "cart", "v")],
]
