"""Which products draw attention, and which are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import aggregates as agg
from ledgerline.operators.summaries import Summary, frequent_items, summarize
from ledgerline.plans.clicks import WINDOW, click_events
from ledgerline.session import scratch_root

# Shares of a day's views: the largest error of a count, the share that is always reported, and the least one.
ERROR, ALWAYS, LEAST = 0.001, 0.01, 0.008


def frequent_products_per_day(spark: SparkSession, tables_dir: str, summary: Summary | None = None) -> DataFrame:
    """Products with a notable share of each day's views, with approximate counts.

    The state per day is a fixed number of counters however many products there are.
    ``summary`` may be any other summary whose result is an array of ``item`` and
    ``count``.
    """
    views = click_events(spark, tables_dir, ["event_ts", "event_type", "product_id"]).where(F.col("event_type") == agg.VIEW_TYPE)
    views = views.select(F.to_date("event_ts").alias("day"), "product_id")
    days = summarize(views, ["day"], F.col("product_id"), summary or frequent_items(ERROR, LEAST), "top")
    top = days.select("day", F.col("rows").alias("day_views"), F.inline("top").alias("product_id", "views_approx"))
    # Halfway between both shares, an error can neither hide a frequent product nor let a rare one in.
    return top.where(F.col("views_approx") >= F.col("day_views") * ((ALWAYS + LEAST) / 2)).select("day", "product_id", "day_views", "views_approx")


def cart_product_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products put into the same cart, and how much more often than by chance (``lift``).

    A cart is what one user adds within one 30-minute window.  Carts are reduced to
    distinct products and stored once; a very large cart is joined with itself like
    any other key, so it can be split over tasks.
    """
    events = click_events(spark, tables_dir, ["event_ts", "user_id", "event_type", "product_id"]).where(agg.is_cart(F.col("event_type")))
    scratch_root(spark)
    items = events.select("user_id", F.window("event_ts", WINDOW)["start"].alias("window_start"), "product_id").distinct().checkpoint()
    baskets = items.select("user_id", "window_start").distinct().count()
    sold = items.groupBy("product_id").agg(F.count("*").alias("n"))

    basket = ["user_id", "window_start"]
    a, b = (items.select(*basket, F.col("product_id").alias(f"product_{side}")) for side in "ab")
    pairs = a.join(b, basket).where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("baskets_together"))
    for side in "ab":
        pairs = pairs.join(sold.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"baskets_{side}")), f"product_{side}")
    together, n_a, n_b = (F.col(c).cast("double") for c in ("baskets_together", "baskets_a", "baskets_b"))
    return pairs.select(
        "product_a", "product_b", "baskets_together", "baskets_a", "baskets_b", (together * baskets / (n_a * n_b)).alias("lift")
    )
