"""Connected components of a link table, by joins and minimum aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch, name: str = "components") -> DataFrame:
    """Give every node of ``links`` the smallest node it can reach.

    ``links`` has two ``long`` columns ``a`` and ``b``; direction, repeats and
    self-links do not matter, and rows with a null end are ignored.  Returns
    ``node`` and ``component``, one row per node.

    Every node starts with the label of its smallest neighbour.  In each round
    a smaller label crosses every link, both to the node and to the node's
    present label, and labels follow their own label.  Labels only fall, so an
    unchanged sum ends the rounds; their number grows with the logarithm of a
    component's size.  No group is gathered: a hub is only a skewed join key.
    """
    ends = links.where("a IS NOT NULL AND b IS NOT NULL").select("a", "b")
    both = scratch.store(
        ends.union(ends.select(F.col("b"), F.col("a"))).distinct(), f"{name}-links"
    )
    first = both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("component"))
    labels, total, turn = scratch.store(first, f"{name}-0"), None, 0
    while (now := _label_sum(labels)) != total:
        total, turn = now, turn + 1
        of_a = labels.select(F.col("node").alias("a"), F.col("component").alias("label_a"))
        of_b = labels.select(F.col("node").alias("b"), F.col("component").alias("label_b"))
        crossing = both.join(of_a, "a").join(of_b, "b").where("label_a < label_b")
        offers = crossing.select(
            F.explode(F.array("b", "label_b")).alias("node"), F.col("label_a").alias("component")
        )
        further = labels.select("node", F.col("component").alias("a")).join(of_a, "a")
        offers = offers.union(further.select("node", "label_a"))
        smaller = offers.groupBy("node").agg(F.min("component").alias("component"))
        labels = scratch.store(smaller, f"{name}-{turn}")
        scratch.drop(f"{name}-{turn - 1}")
    return labels


def _label_sum(labels: DataFrame):
    return labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
