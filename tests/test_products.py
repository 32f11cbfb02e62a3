"""Frequent products against exact counts, and a summary supplied by the caller."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.summaries import Summary, frequent_items, summarize
from ledgerline.plans import products


@pytest.mark.parametrize("order", [1, 2])
def test_counts_of_frequent_items_stay_within_their_error(spark, order):
    pick = random.Random(order)
    values = [f"often{i}" for i in range(8) for _ in range(800 + 60 * i)] + [f"rare{pick.randrange(40_000)}" for _ in range(90_000)] + [""] * 1500
    pick.shuffle(values)
    df = spark.createDataFrame([("d", v) for v in values] + [("small", "x"), ("small", None)], "day string, item string").repartition(3 + order)
    found = {r.day: r for r in summarize(df, ["day"], F.col("item"), frequent_items(0.001, 0.008), "top", tasks=5).collect()}
    counts, n = Counter(values), len(values)
    assert found["d"].rows == n
    top = {t["item"]: t["count"] for t in found["d"].top}
    assert all(abs(c - counts[item]) <= n * 0.001 for item, c in top.items())
    assert {item for item, c in counts.items() if c >= n * 0.008} <= set(top)
    assert sorted(map(tuple, found["small"].top), key=str) == [("x", 1), (None, 1)]


def test_frequent_products_are_those_of_the_exact_counts(spark, tiny):
    exact = Counter()
    for r in products.click_events(spark, tiny, ["event_ts", "event_type", "product_id"]).where("event_type = 'view'").selectExpr("to_date(event_ts) AS day", "product_id").collect():
        exact[r.day, r.product_id] += 1
    days = Counter()
    for (day, _), n in exact.items():
        days[day] += n
    found = {(r.day, r.product_id): r for r in products.frequent_products_per_day(spark, tiny).collect()}
    assert {k for k, n in exact.items() if n >= 0.01 * days[k[0]]} <= set(found)
    for key, r in found.items():
        assert r.day_views == days[key[0]] and abs(r.views_approx - exact[key]) <= 0.001 * r.day_views
        assert exact[key] >= 0.008 * r.day_views


def test_callers_may_pass_their_own_summary(spark, tiny):
    heaviest = Summary(
        add=lambda c: F.max(c), merge=lambda c: F.max(c),
        result=lambda c: F.array(F.struct(c.alias("item"), F.lit(10**9).cast("bigint").alias("count"))),
    )
    last = {r.day: r.product_id for r in products.frequent_products_per_day(spark, tiny, heaviest).collect()}
    views = products.click_events(spark, tiny, ["event_ts", "event_type", "product_id"]).where("event_type = 'view'")
    assert last == {r[0]: r[1] for r in views.groupBy(F.to_date("event_ts")).agg(F.max("product_id")).collect()}
