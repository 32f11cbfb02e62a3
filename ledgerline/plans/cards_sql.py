"""Reference SQL (DuckDB) for the card queries, over ``card_lines``, ``risk_lines`` and ``risk_feed`` views."""

from __future__ import annotations

from ledgerline.plans.sql_common import as_double, as_exact, as_long, event_time, label, records, round_ratio, trim, window_start

_R = "(((transaction_id % 60) + 60) % 60)"

CARD_TRANSACTIONS = f"""
SELECT *, 'CARDHOLDER_' || lpad(CAST((((transaction_id % 100) + 100) % 100) + 1 AS VARCHAR), 3, '0') AS cardholder_id,
       make_timestamp((1717200000 + transaction_hour * 3600 + (({_R} * 7) % 60) * 60 + (({_R} * 13) % 60)) * 1000000) AS event_ts
FROM (SELECT file, line_no, {as_long('v[1]')} AS transaction_id, {as_double('v[2]')} AS amount, {as_exact('v[2]')} AS amount_exact,
             {as_long('v[3]')} AS transaction_hour, v[4] AS merchant_category, {as_long('v[5]')} AS foreign_transaction,
             {as_long('v[6]')} AS location_mismatch, {as_double('v[7]')} AS device_trust_score,
             {as_long('v[9]')} AS cardholder_age, {as_long('v[10]')} AS is_fraud
      FROM ({records('card_lines', ('transaction_id',))}) WHERE n >= 10)"""

RISK_ROWS = f"""
SELECT file, line_no, v[1] AS merchant_category, {as_double('v[2]')} AS risk_score, {as_exact('v[2]')} AS risk_exact,
       v[3] AS risk_level
FROM ({records('risk_lines', ('merchant_category',))}) WHERE n >= 2"""

_TIER = "CASE WHEN {s} >= 0.70 THEN 'HIGH' WHEN {s} >= 0.35 THEN 'MEDIUM' ELSE 'LOW' END"

INGEST_MERCHANT_RISK_SQL = f"""
SELECT merchant_category, max(risk_score) AS risk_score, {_TIER.format(s='max(risk_score)')} AS risk_tier
FROM ({RISK_ROWS}) GROUP BY merchant_category"""

INGEST_CARD_TRANSACTIONS_SQL = f"""
SELECT file, line_no, transaction_id, amount, transaction_hour, merchant_category, foreign_transaction, location_mismatch,
       device_trust_score, cardholder_age, is_fraud, cardholder_id, event_ts FROM ({CARD_TRANSACTIONS})"""

_ENRICHED = f"""
SELECT t.*, coalesce(r.risk_score, 0.5) AS merchant_risk_score, coalesce(r.risk_exact, 0.5) AS risk_exact,
       {_TIER.format(s='coalesce(r.risk_score, 0.5)')} AS risk_tier
FROM ({CARD_TRANSACTIONS}) t
LEFT JOIN (SELECT merchant_category, max(risk_score) AS risk_score, max(risk_exact) AS risk_exact FROM ({RISK_ROWS}) GROUP BY 1) r
USING (merchant_category)"""

ENRICH_CARD_TRANSACTIONS_SQL = f"""
SELECT file, line_no, transaction_id, cardholder_id, event_ts, merchant_category, amount, is_fraud, merchant_risk_score, risk_tier
FROM ({_ENRICHED})"""

CARD_RISK_LEFT_JOIN_SQL = f"""
SELECT t.file, t.line_no, t.transaction_id, t.merchant_category, t.amount, r.risk_score, r.risk_level
FROM ({CARD_TRANSACTIONS}) t
LEFT JOIN (SELECT merchant_category, risk_score, risk_level FROM (
             SELECT *, row_number() OVER (PARTITION BY merchant_category ORDER BY risk_score DESC, file, line_no) AS rn
             FROM ({RISK_ROWS})) WHERE rn = 1) r
USING (merchant_category)"""

CARDHOLDER_ROLLING_SUMMARY_SQL = f"""
SELECT cardholder_id, {label('s')} AS window_start, {label('s + INTERVAL 2 HOUR')} AS window_end,
       2 AS window_size_hours, 30 AS slide_period_minutes, count(*) AS transaction_count,
       CAST(round(sum(amount_exact), 2) AS DOUBLE) AS total_amount,
       {round_ratio('sum(amount_exact)', 'count(*)', 2)} AS rolling_avg_amount,
       CAST(round(max(amount_exact), 2) AS DOUBLE) AS max_single_amount,
       {round_ratio('sum(risk_exact)', 'count(*)', 3)} AS avg_merchant_risk,
       sum(is_fraud) AS fraud_events_in_window
FROM (SELECT *, {window_start('event_ts', 1800)} - to_minutes(30 * k) AS s FROM ({_ENRICHED}), range(4) t(k))
GROUP BY cardholder_id, s"""

ROLLING_SUMMARY_TOTALS_SQL = f"""
SELECT count(*) AS window_rows, coalesce(sum(transaction_count), 0) AS memberships, count(DISTINCT cardholder_id) AS cardholders
FROM ({CARDHOLDER_ROLLING_SUMMARY_SQL})"""

CARDHOLDER_TIMELINE_SQL = f"""
SELECT * FROM ({CARDHOLDER_ROLLING_SUMMARY_SQL}) WHERE cardholder_id = 'CARDHOLDER_001' ORDER BY window_start LIMIT 5"""

HIGH_SPENDERS_SQL = f"""
SELECT * FROM ({CARDHOLDER_ROLLING_SUMMARY_SQL}) WHERE rolling_avg_amount > 500.0 ORDER BY cardholder_id, window_start LIMIT 3"""

PEAK_ROLLING_WINDOW_PER_CARDHOLDER_SQL = f"""
SELECT cardholder_id, window_start, window_end, transaction_count, total_amount, rolling_avg_amount FROM (
  SELECT *, row_number() OVER (PARTITION BY cardholder_id ORDER BY total_amount DESC, window_start) AS rn
  FROM ({CARDHOLDER_ROLLING_SUMMARY_SQL})) WHERE rn = 1"""

CARDHOLDER_WINDOW_TRANSACTIONS_SQL = f"""
SELECT cardholder_id, s AS window_start, count(*) AS transaction_count,
       list({{'event_ts': event_ts, 'transaction_id': transaction_id, 'amount': amount, 'merchant_category': merchant_category}}
            ORDER BY event_ts, transaction_id, amount, merchant_category) AS transactions
FROM (SELECT *, {window_start('event_ts', 1800)} - to_minutes(30 * k) AS s FROM ({CARD_TRANSACTIONS}), range(4) t(k))
GROUP BY cardholder_id, s"""

TRANSACTIONS_PER_RISK_TIER_SQL = f"""
SELECT risk_tier, count(*) AS transactions, CAST(round(sum(amount_exact), 2) AS DOUBLE) AS total_amount, sum(is_fraud) AS fraud_events
FROM ({_ENRICHED}) GROUP BY risk_tier"""

HOURLY_CARD_VOLUME_SQL = f"""
SELECT {window_start('event_ts', 3600)} AS window_start, count(*) AS transactions, count(DISTINCT cardholder_id) AS cardholders,
       CAST(round(sum(amount_exact), 2) AS DOUBLE) AS total_amount, sum(is_fraud) AS fraud_events
FROM ({CARD_TRANSACTIONS}) GROUP BY 1"""

MERCHANT_CATEGORY_SPEND_SQL = f"""
SELECT merchant_category, count(*) AS transactions, CAST(round(sum(amount_exact), 2) AS DOUBLE) AS total_amount,
       max(merchant_risk_score) AS merchant_risk_score, max(risk_tier) AS risk_tier
FROM ({_ENRICHED}) GROUP BY merchant_category"""

CARDHOLDER_FRAUD_SUMMARY_SQL = f"""
SELECT cardholder_id, count(*) AS transactions, CAST(round(sum(amount_exact), 2) AS DOUBLE) AS total_amount,
       sum(is_fraud) AS fraud_events, count(*) FILTER (WHERE risk_tier = 'HIGH') AS high_risk_transactions,
       count(*) FILTER (WHERE foreign_transaction = 1) AS foreign_transactions
FROM ({_ENRICHED}) GROUP BY cardholder_id"""

_HOURLY = f"""
SELECT t.*, {window_start('t.event_ts', 3600)} AS hour_start, coalesce(h.score, 0.5) AS hourly_risk_score,
       coalesce(h.score_exact, 0.5) AS hourly_exact, h.score IS NULL AS defaulted
FROM ({CARD_TRANSACTIONS}) t
LEFT JOIN (SELECT merchant_category, {window_start('observed_at', 3600)} AS hour_start, max(risk_score) AS score,
                  max(CAST(CAST(risk_score AS VARCHAR) AS DECIMAL(38,10))) AS score_exact
           FROM risk_feed WHERE risk_score IS NOT NULL GROUP BY 1, 2) h
ON t.merchant_category = h.merchant_category AND {window_start('t.event_ts', 3600)} = h.hour_start"""

HOURLY_RISK_ENRICHMENT_SQL = f"""
SELECT file, line_no, transaction_id, cardholder_id, event_ts, merchant_category, amount, hour_start, hourly_risk_score
FROM ({_HOURLY})"""

CARDHOLDER_HOURLY_RISK_SUMMARY_SQL = f"""
SELECT cardholder_id, count(*) AS transactions, CAST(round(sum(amount_exact), 2) AS DOUBLE) AS total_amount,
       {round_ratio('sum(hourly_exact)', 'count(*)', 3)} AS avg_hourly_risk, count(*) FILTER (WHERE defaulted) AS defaulted
FROM ({_HOURLY}) GROUP BY cardholder_id"""

HOURLY_RISK_MAP_SQL = f"""
SELECT hour_start AS window_start, map_from_entries(list({{'k': merchant_category, 'v': score}})) AS risk_map
FROM (SELECT {window_start('observed_at', 3600)} AS hour_start, merchant_category, max(risk_score) AS score
      FROM risk_feed WHERE risk_score IS NOT NULL GROUP BY 1, 2)
GROUP BY hour_start"""

RISK_FEED_ASOF_ENRICHMENT_SQL = f"""
SELECT t.file, t.line_no, t.transaction_id, t.cardholder_id, t.event_ts, t.merchant_category, t.amount,
       f.observed_at AS risk_observed_at, coalesce(f.score, 0.5) AS asof_risk_score
FROM ({CARD_TRANSACTIONS}) t
ASOF LEFT JOIN (SELECT merchant_category, observed_at, max(risk_score) AS score
                FROM risk_feed WHERE risk_score IS NOT NULL GROUP BY 1, 2) f
ON t.merchant_category = f.merchant_category AND t.event_ts >= f.observed_at"""

DUPLICATE_CARD_LINES_SQL = f"""
SELECT t AS line, count(*) AS copies,
       min({{'f': file, 'l': line_no}}).f AS first_file, min({{'f': file, 'l': line_no}}).l AS first_line_no
FROM (SELECT file, line_no, {trim("coalesce(line, '')")} AS t FROM card_lines)
WHERE t <> '' AND NOT starts_with(t, 'transaction_id')
GROUP BY t HAVING count(*) > 1"""

_FEED = f"""
SELECT * FROM (
  SELECT file, line_no, {as_long('v[1]')} AS transaction_id, v[11] AS cardholder_id, {event_time('v[12]')} AS event_ts,
         {as_double('v[2]')} AS amount, {as_exact('v[2]')} AS amount_exact, {as_long('v[10]')} AS is_fraud
  FROM ({records('card_feed_lines', ('transaction_id',))}) WHERE n >= 12)
WHERE event_ts IS NOT NULL"""

CARD_VELOCITY_24H_SQL = f"""
WITH feed AS (SELECT *, row_number() OVER () AS r FROM ({_FEED}))
SELECT a.file, a.line_no, a.transaction_id, a.cardholder_id, a.event_ts, a.amount, a.is_fraud,
       count(*) AS transactions_24h, CAST(round(sum(b.amount_exact), 2) AS DOUBLE) AS amount_24h
FROM feed a JOIN feed b
  ON a.cardholder_id = b.cardholder_id AND b.event_ts <= a.event_ts AND b.event_ts > a.event_ts - INTERVAL 24 HOUR
GROUP BY a.r, a.file, a.line_no, a.transaction_id, a.cardholder_id, a.event_ts, a.amount, a.is_fraud"""
