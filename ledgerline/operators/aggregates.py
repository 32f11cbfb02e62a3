"""Aggregate expressions that jobs combine in a single ``groupBy``.

Everything here aggregates partially on the map side except the two list
builders, whose output row is the full list by definition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.numbers import exact_sum, rounded_total

# Event types that put an item in a cart, and the type that buys.
CART_TYPES = ("cart", "add_to_cart")
PURCHASE_TYPE = "purchase"
VIEW_TYPE = "view"


def is_cart(event_type: Column) -> Column:
    return event_type.isin(*CART_TYPES)


def is_purchase(event_type: Column) -> Column:
    return event_type == PURCHASE_TYPE


def cart_aggregates(
    event_type: str = "event_type",
    price: str = "price",
    product: str = "product_id",
    ts: str = "event_ts",
    with_products: bool = True,
    with_sequence: bool = True,
) -> list[Column]:
    """Cart and purchase statistics of one group of events.

    ``cart_items_count`` and ``_cart_value`` (exact) cover every cart event,
    repeats included; ``_purchases`` counts purchases; ``abandoned_products``
    is the sorted distinct set of carted products; ``session_events_sequence``
    lists every event type ordered by ``(ts, type)``.
    """
    et = F.col(event_type)
    cart = is_cart(et)
    cols = [
        F.count_if(cart).alias("cart_items_count"),
        exact_sum(F.when(cart, F.col(price))).alias("_cart_value"),
        F.count_if(is_purchase(et)).alias("_purchases"),
        exact_sum(F.when(is_purchase(et), F.col(price))).alias("_purchase_value"),
    ]
    if with_products:
        cols.append(F.sort_array(F.collect_set(F.when(cart, F.col(product)))).alias("abandoned_products"))
    if with_sequence:
        cols.append(
            F.transform(
                F.sort_array(F.collect_list(F.struct(F.col(ts).alias("t"), et.alias("e")))),
                lambda x: x.getField("e"),
            ).alias("session_events_sequence")
        )
    return cols


def abandoned(df: DataFrame) -> DataFrame:
    """Groups with at least one cart event and no purchase."""
    return df.filter((F.col("cart_items_count") > 0) & (F.col("_purchases") == 0))


def ordered_list(fields: Sequence[str], alias: str) -> Column:
    """Every row of the group as a struct of ``fields``, sorted by all fields."""
    return F.sort_array(F.collect_list(F.struct(*[F.col(f) for f in fields]))).alias(alias)


def grand_totals(df: DataFrame, value: str, count_alias: str, total_alias: str) -> DataFrame:
    """One row: the number of rows and the exact sum of ``value`` rounded to 2 places."""
    return df.agg(
        F.count("*").alias(count_alias),
        F.coalesce(rounded_total(exact_sum(F.col(value)), 2), F.lit(0.0)).alias(total_alias),
    )


def map_per_group(df: DataFrame, keys: Sequence[str], map_key: str, map_value: str, alias: str) -> DataFrame:
    """Fold ``map_key -> map_value`` pairs into one map per group.

    Pairs are first reduced to one value per map key (the highest), so the
    map is well defined and the per-group list holds one entry per key.
    """
    unique = df.groupBy(*keys, map_key).agg(F.max(map_value).alias(map_value))
    return unique.groupBy(*keys).agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct(F.col(map_key), F.col(map_value))))).alias(alias)
    )
