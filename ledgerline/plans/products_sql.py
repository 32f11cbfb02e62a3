"""Reference SQL (DuckDB) for the product queries, over a ``click_lines`` view."""

from __future__ import annotations

from ledgerline.plans.clicks_sql import VALID_CLICK_EVENTS

CART_PRODUCT_PAIRS_SQL = f"""
WITH items AS (SELECT DISTINCT user_id, w, product_id FROM ({VALID_CLICK_EVENTS}) WHERE event_type IN ('cart', 'add_to_cart')),
     sold AS (SELECT product_id, count(*) AS n FROM items GROUP BY product_id),
     pairs AS (
         SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets_together
         FROM items a JOIN items b ON a.user_id = b.user_id AND a.w = b.w AND a.product_id < b.product_id GROUP BY ALL
     )
SELECT product_a, product_b, baskets_together, a.n AS baskets_a, b.n AS baskets_b,
       baskets_together * (SELECT count(*) FROM (SELECT DISTINCT user_id, w FROM items)) / (a.n * b.n) AS lift
FROM pairs JOIN sold a ON product_a = a.product_id JOIN sold b ON product_b = b.product_id"""
