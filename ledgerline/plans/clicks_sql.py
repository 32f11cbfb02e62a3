"""Reference SQL (DuckDB) for the clickstream queries, over a ``click_lines`` view."""

from __future__ import annotations

from ledgerline.plans.sql_common import as_double, as_exact, event_time, label, records, trim, window_start

_CART = "event_type IN ('cart', 'add_to_cart')"
_BUY = "event_type = 'purchase'"

PARSED_CLICK_LINES = f"""
SELECT *, {event_time('event_time')} AS event_ts,
       CASE WHEN price_text = '' THEN 0.0 ELSE {as_double('price_text')} END AS price,
       CASE WHEN price_text = '' THEN CAST(0 AS DECIMAL(38,10)) ELSE {as_exact('price_text')} END AS price_exact
FROM (
  SELECT file, line_no, line, landed_at, n,
         CASE WHEN n >= 9 THEN v[1] ELSE v[2] END AS event_time,
         CASE WHEN n >= 9 THEN v[8] ELSE v[3] END AS user_id,
         lower(CASE WHEN n >= 9 THEN v[2] ELSE v[4] END) AS event_type,
         CASE WHEN n >= 9 THEN v[3] ELSE v[5] END AS product_id,
         CASE WHEN n >= 9 THEN v[5] ELSE v[6] END AS category,
         v[7] AS price_text
  FROM ({records('click_lines', ('event_time', 'event_id'), ', landed_at')})
)"""

VALID_CLICK_EVENTS = f"""
SELECT *, {window_start('event_ts', 1800)} AS w FROM ({PARSED_CLICK_LINES})
WHERE n >= 7 AND event_ts IS NOT NULL AND price IS NOT NULL"""

INGEST_CLICKSTREAM_SQL = f"""
SELECT file, line_no, event_time, event_ts, user_id, event_type, product_id, category, price
FROM ({VALID_CLICK_EVENTS})"""

REJECTED_CLICK_LINES_SQL = f"""
SELECT file, line_no, line,
       CASE WHEN n < 7 THEN 'short' WHEN event_ts IS NULL THEN 'bad_time' ELSE 'bad_price' END AS reason
FROM ({PARSED_CLICK_LINES})
WHERE n < 7 OR event_ts IS NULL OR price IS NULL"""

_GROUPS = f"""
SELECT user_id, w,
       count(*) FILTER (WHERE {_CART}) AS cart_items_count,
       sum(price_exact) FILTER (WHERE {_CART}) AS cart_value,
       count(*) FILTER (WHERE {_BUY}) AS purchases,
       sum(price_exact) FILTER (WHERE {_BUY}) AS purchase_value,
       list_sort(list_distinct(list(product_id) FILTER (WHERE {_CART}))) AS abandoned_products,
       list(event_type ORDER BY event_ts, event_type) AS session_events_sequence
FROM ({VALID_CLICK_EVENTS}) GROUP BY user_id, w"""

ABANDONED_CARTS_SQL = f"""
SELECT user_id, {label('w')} AS window_start, {label("w + INTERVAL 30 MINUTE")} AS window_end,
       30 AS window_duration_minutes, cart_items_count,
       CAST(round(cart_value, 2) AS DOUBLE) AS total_abandoned_value, abandoned_products, session_events_sequence
FROM ({_GROUPS}) WHERE cart_items_count > 0 AND purchases = 0"""

CONVERTED_CARTS_SQL = f"""
SELECT user_id, w AS window_start, cart_items_count, CAST(round(cart_value, 2) AS DOUBLE) AS cart_value,
       purchases, CAST(round(purchase_value, 2) AS DOUBLE) AS purchase_value
FROM ({_GROUPS}) WHERE cart_items_count > 0 AND purchases > 0"""

ABANDONED_CART_TOTALS_SQL = f"""
SELECT count(*) AS abandoned_windows,
       coalesce(CAST(round(sum(CAST(total_abandoned_value AS DECIMAL(38,10))), 2) AS DOUBLE), 0.0) AS total_value
FROM ({ABANDONED_CARTS_SQL})"""

FIRST_ABANDONED_CARTS_SQL = f"""
SELECT * FROM ({ABANDONED_CARTS_SQL}) ORDER BY window_start, total_abandoned_value DESC, user_id LIMIT 6"""

USER_ABANDONMENT_TOTALS_SQL = f"""
SELECT user_id, count(*) AS abandoned_windows, sum(cart_items_count) AS cart_items,
       CAST(round(sum(CAST(total_abandoned_value AS DECIMAL(38,10))), 2) AS DOUBLE) AS total_value,
       min(window_start) AS first_window_start
FROM ({ABANDONED_CARTS_SQL}) GROUP BY user_id"""

TOP_ABANDONED_PRODUCTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY abandoned_windows DESC, product_id) AS INTEGER) AS rank, product_id, abandoned_windows
FROM (SELECT p AS product_id, count(*) AS abandoned_windows
      FROM (SELECT unnest(abandoned_products) AS p FROM ({ABANDONED_CARTS_SQL})) GROUP BY p)
ORDER BY rank LIMIT 20"""

ABANDONMENT_RATE_PER_DAY_SQL = f"""
SELECT CAST(w AS DATE) AS day, count(*) AS cart_windows, count(*) FILTER (WHERE purchases = 0) AS abandoned_windows,
       count(*) FILTER (WHERE purchases = 0) / count(*) AS abandonment_rate
FROM ({_GROUPS}) WHERE cart_items_count > 0 GROUP BY day"""

_ABANDONED_CART_EVENTS = f"""
SELECT e.* FROM ({VALID_CLICK_EVENTS}) e
JOIN (SELECT user_id, w FROM ({_GROUPS}) WHERE cart_items_count > 0 AND purchases = 0) g USING (user_id, w)
WHERE e.{_CART}"""

ABANDONED_CART_PRODUCTS_SQL = f"""
SELECT user_id, {label('w')} AS window_start, product_id, count(*) AS cart_events,
       CAST(round(sum(price_exact), 2) AS DOUBLE) AS value
FROM ({_ABANDONED_CART_EVENTS}) GROUP BY user_id, w, product_id"""

ABANDONED_VALUE_PER_CATEGORY_SQL = f"""
SELECT CAST(w AS DATE) AS day, category, count(*) AS cart_events, CAST(round(sum(price_exact), 2) AS DOUBLE) AS abandoned_value
FROM ({_ABANDONED_CART_EVENTS}) GROUP BY day, category"""

DAILY_ABANDONED_CARTS_SQL = f"""
SELECT user_id, day, cart_items_count, CAST(round(cart_value, 2) AS DOUBLE) AS total_abandoned_value, abandoned_products
FROM (SELECT user_id, CAST(event_ts AS DATE) AS day,
             count(*) FILTER (WHERE {_CART}) AS cart_items_count,
             sum(price_exact) FILTER (WHERE {_CART}) AS cart_value,
             count(*) FILTER (WHERE {_BUY}) AS purchases,
             list_sort(list_distinct(list(product_id) FILTER (WHERE {_CART}))) AS abandoned_products
      FROM ({VALID_CLICK_EVENTS}) GROUP BY user_id, day)
WHERE cart_items_count > 0 AND purchases = 0"""

CLICK_COUNTS_PER_WINDOW_SQL = f"""
SELECT w AS window_start, event_type, count(*) AS events, count(DISTINCT user_id) AS users
FROM ({VALID_CLICK_EVENTS}) GROUP BY w, event_type"""

PRODUCT_FUNNEL_SQL = f"""
SELECT product_id, count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE {_CART}) AS cart_events, count(*) FILTER (WHERE {_BUY}) AS purchases,
       count(DISTINCT user_id) AS users
FROM ({VALID_CLICK_EVENTS}) GROUP BY product_id"""

CONVERSION_FUNNEL_PER_DAY_SQL = f"""
SELECT CAST(event_ts AS DATE) AS day, count(*) AS events,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'view') AS viewers,
       count(DISTINCT user_id) FILTER (WHERE {_CART}) AS carters,
       count(DISTINCT user_id) FILTER (WHERE {_BUY}) AS buyers
FROM ({VALID_CLICK_EVENTS}) GROUP BY day"""

USER_SLIDING_ACTIVITY_SQL = f"""
SELECT user_id, s AS window_start, s + INTERVAL 2 HOUR AS window_end, count(*) AS events,
       count(*) FILTER (WHERE {_CART}) AS cart_events, count(*) FILTER (WHERE {_BUY}) AS purchases
FROM (SELECT *, w - to_minutes(30 * k) AS s FROM ({VALID_CLICK_EVENTS}), range(4) t(k))
GROUP BY user_id, s"""

USER_WINDOW_PROFILE_SQL = f"""
SELECT user_id, w AS window_start, w + INTERVAL 30 MINUTE AS window_end, count(*) AS event_count,
       count(DISTINCT event_type) AS distinct_types,
       min({{'t': event_ts, 'e': event_type}}).e AS first_event_type,
       max({{'t': event_ts, 'e': event_type}}).e AS last_event_type,
       (epoch_us(max(event_ts)) - epoch_us(min(event_ts))) / 1000000.0 AS span_seconds
FROM ({VALID_CLICK_EVENTS}) GROUP BY user_id, w"""

_SESSIONS = f"""
SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY event_ts, line_no, file ROWS UNBOUNDED PRECEDING) AS sid
FROM (SELECT *, CASE WHEN lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts, line_no, file) IS NULL
                       OR event_ts - lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts, line_no, file) >= INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS starts
      FROM ({VALID_CLICK_EVENTS}))"""

USER_SESSIONS_SQL = f"""
SELECT user_id, min(event_ts) AS session_start, max(event_ts) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS event_count, count(DISTINCT product_id) AS distinct_products
FROM ({_SESSIONS}) GROUP BY user_id, sid"""

SESSION_ABANDONED_CARTS_SQL = f"""
SELECT user_id, session_start, session_end, cart_items_count, CAST(round(cart_value, 2) AS DOUBLE) AS total_abandoned_value,
       abandoned_products
FROM (SELECT user_id, min(event_ts) AS session_start, max(event_ts) + INTERVAL 30 MINUTE AS session_end,
             count(*) FILTER (WHERE {_CART}) AS cart_items_count, sum(price_exact) FILTER (WHERE {_CART}) AS cart_value,
             count(*) FILTER (WHERE {_BUY}) AS purchases,
             list_sort(list_distinct(list(product_id) FILTER (WHERE {_CART}))) AS abandoned_products
      FROM ({_SESSIONS}) GROUP BY user_id, sid)
WHERE cart_items_count > 0 AND purchases = 0"""

LATE_CLICK_EVENTS_SQL = f"""
WITH e AS ({VALID_CLICK_EVENTS}),
f AS (SELECT file, max(landed_at) AS landed_at, max(event_ts) AS newest FROM e GROUP BY file),
b AS (SELECT file, max(newest) OVER (ORDER BY landed_at, file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before FROM f)
SELECT file, line_no, event_ts, newest_before, (epoch_us(newest_before) - epoch_us(event_ts)) / 1000000.0 AS lag_seconds
FROM e JOIN b USING (file)
WHERE epoch_us(newest_before) - epoch_us(event_ts) > 900 * 1000000"""

DUPLICATE_CLICK_LINES_SQL = f"""
SELECT t AS line, count(*) AS copies,
       min({{'f': file, 'l': line_no}}).f AS first_file, min({{'f': file, 'l': line_no}}).l AS first_line_no
FROM (SELECT file, line_no, {trim("coalesce(line, '')")} AS t FROM click_lines)
WHERE t <> '' AND NOT starts_with(t, 'event_time') AND NOT starts_with(t, 'event_id')
GROUP BY t HAVING count(*) > 1"""

RECOVERED_CARTS_SQL = f"""
SELECT c.user_id, {label('c.w')} AS window_start, CAST(round(any_value(c.cart_value), 2) AS DOUBLE) AS total_abandoned_value,
       count(p.user_id) > 0 AS recovered, min(p.event_ts) AS recovered_at,
       coalesce(list_sort(list_distinct(list(p.product_id) FILTER (WHERE p.user_id IS NOT NULL))), []) AS recovered_products
FROM (SELECT * FROM ({_GROUPS}) WHERE cart_items_count > 0 AND purchases = 0) c
LEFT JOIN (SELECT * FROM ({VALID_CLICK_EVENTS}) WHERE {_BUY}) p
  ON p.user_id = c.user_id AND p.event_ts >= c.w + INTERVAL 30 MINUTE AND list_contains(c.abandoned_products, p.product_id)
GROUP BY c.user_id, c.w"""
