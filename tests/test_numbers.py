"""Money sums and event times at the edges of what the inputs may hold."""

import datetime

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.numbers import exact_sum, merged_sum, rounded_mean, rounded_total
from ledgerline.functions.times import parse_event_time


@pytest.mark.parametrize(
    ("values", "total", "mean"),
    [
        ([1e30, 5.0], 1e30, 5e29),
        ([1e30], 1e30, 1e30),
        ([1e21], 1e21, 1e21),
        ([0.00499999999999], 0.0, 0.0),
        ([0.005], 0.01, 0.01),
        ([-0.005], -0.01, -0.01),
        ([0.1] * 3, 0.3, 0.1),
        ([2_000_000_000.25, 0.5], 2_000_000_000.75, 1_000_000_000.38),
        ([1.0, None], 1.0, 1.0),
        ([None], None, None),
    ],
)
def test_sums_lose_no_finite_value(spark, values, total, mean):
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    one = rows.agg(rounded_total(exact_sum(F.col("v"))), rounded_mean(F.col("v"))).first()
    assert tuple(one) == (total, mean)
    parts = rows.groupBy("v").agg(exact_sum(F.col("v")).alias("part"))
    assert parts.agg(rounded_total(merged_sum("part"))).first()[0] == total


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("2024-03-01 10:00:00+19:00", datetime.datetime(2024, 2, 29, 15)),
        ("2024-03-01T10:00:00.5-23:59", datetime.datetime(2024, 3, 2, 9, 59, 0, 500_000)),
        ("2024-03-01 10:00:00 UTC", datetime.datetime(2024, 3, 1, 10)),
        ("2024-03-01 10:00:00+24:00", None),
        ("2024-02-30 10:00:00+01:00", None),
    ],
)
def test_offsets_are_honoured(spark, text, expected):
    rows = spark.createDataFrame([(text,)], "t string")
    found = rows.select(F.date_format(parse_event_time(F.col("t")), "yyyy-MM-dd HH:mm:ss.SSSSSS")).first()[0]
    assert found == (expected and expected.strftime("%Y-%m-%d %H:%M:%S.%f"))
