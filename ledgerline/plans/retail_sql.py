"""Reference SQL (DuckDB) for the retail queries, over a ``retail_lines`` view."""

from __future__ import annotations

from ledgerline.plans.sql_common import as_double, as_exact, records

_FIELDS = ["transaction_id", "date", "customer_id", "gender", "age", "product_category", "quantity", "price_per_unit", "total_amount"]

PARSED_RETAIL_LINES = f"""
SELECT *, {as_double('total_amount')} AS amount, {as_exact('total_amount')} AS amount_exact,
       CASE WHEN regexp_matches(date, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS sale_date
FROM (SELECT file, line_no, line, n, {", ".join(f"coalesce(v[{i + 1}], '') AS {f}" for i, f in enumerate(_FIELDS))}
      FROM ({records('retail_lines', ('Transaction ID',))}))"""

_USABLE = f"SELECT * FROM ({PARSED_RETAIL_LINES}) WHERE n >= 9 AND amount >= 0 AND sale_date IS NOT NULL"

INGEST_RETAIL_SALES_SQL = f"SELECT file, line_no, {', '.join(_FIELDS)} FROM ({PARSED_RETAIL_LINES}) WHERE n >= 9"

REJECTED_RETAIL_LINES_SQL = f"""
SELECT file, line_no, line,
       CASE WHEN n < 9 THEN 'short' WHEN amount IS NULL OR amount < 0 THEN 'bad_amount' ELSE 'bad_date' END AS reason
FROM ({PARSED_RETAIL_LINES}) WHERE n < 9 OR amount IS NULL OR amount < 0 OR sale_date IS NULL"""

VALID_RETAIL_AMOUNTS_SQL = f"""
SELECT file, line_no, transaction_id, date, product_category, amount FROM ({PARSED_RETAIL_LINES}) WHERE n >= 9 AND amount >= 0"""

RETAIL_MONTHLY_SALES_SQL = f"""
SELECT product_category, CAST(year(sale_date) AS INTEGER) AS year, strftime(sale_date, '%m') AS month,
       strftime(sale_date, '%B') AS month_name, CAST(round(sum(amount_exact), 2) AS DOUBLE) AS total_amount
FROM ({_USABLE}) GROUP BY ALL"""

RELOAD_MONTHLY_SALES_SQL = RETAIL_MONTHLY_SALES_SQL

MONTHLY_SALES_GRAND_TOTAL_SQL = f"""
SELECT count(*) AS group_count,
       coalesce(CAST(round(sum(CAST(total_amount AS DECIMAL(38,10))), 2) AS DOUBLE), 0.0) AS grand_total
FROM ({RETAIL_MONTHLY_SALES_SQL})"""

FIRST_MONTHLY_GROUPS_SQL = f"SELECT * FROM ({RETAIL_MONTHLY_SALES_SQL}) ORDER BY product_category, year, month LIMIT 10"

CATEGORY_MONTHLY_SALES_REPORT_SQL = f"""
SELECT f.*, t.group_count, t.grand_total FROM ({FIRST_MONTHLY_GROUPS_SQL}) f, ({MONTHLY_SALES_GRAND_TOTAL_SQL}) t"""

CUSTOMER_RETAIL_SPEND_SQL = f"""
SELECT customer_id, count(*) AS purchases, CAST(round(sum(amount_exact), 2) AS DOUBLE) AS total_amount,
       min(sale_date) AS first_date, max(sale_date) AS last_date
FROM ({_USABLE}) GROUP BY customer_id"""

RETAIL_REVENUE_PER_CATEGORY_SQL = f"""
SELECT product_category, count(*) AS sales, CAST(round(sum(amount_exact), 2) AS DOUBLE) AS total_amount
FROM ({_USABLE}) GROUP BY product_category"""

CUSTOMER_MONTHLY_SPEND_SQL = f"""
SELECT customer_id, CAST(year(sale_date) AS INTEGER) AS year, strftime(sale_date, '%m') AS month,
       count(*) AS purchases, CAST(round(sum(amount_exact), 2) AS DOUBLE) AS total_amount
FROM ({_USABLE}) GROUP BY ALL"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH sales AS (SELECT customer_id, CAST(date_trunc('month', sale_date) AS DATE) AS bought, amount_exact FROM ({_USABLE})),
     cohorts AS (SELECT customer_id, min(bought) AS cohort_month FROM sales GROUP BY customer_id),
     sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(datediff('month', cohort_month, bought) AS INTEGER) AS months_since, cohort_customers,
       count(DISTINCT customer_id) AS active_customers, count(DISTINCT customer_id) / cohort_customers AS retention,
       CAST(round(sum(amount_exact), 2) AS DOUBLE) AS total_amount
FROM sales JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_customers"""

CATEGORY_SALES_GROWTH_SQL = f"""
WITH monthly AS (
    SELECT product_category, make_date(year, CAST(month AS INTEGER), 1) AS month_start, total_amount FROM ({RETAIL_MONTHLY_SALES_SQL})
),
months AS (
    SELECT product_category, CAST(unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS DATE) AS month_start
    FROM monthly GROUP BY product_category
),
filled AS (
    SELECT product_category, month_start, coalesce(total_amount, 0) AS total_amount
    FROM months LEFT JOIN monthly USING (product_category, month_start)
),
compared AS (
    SELECT *,
           CAST(round(sum(CAST(total_amount AS DECIMAL(38,10))) OVER (PARTITION BY product_category, year(month_start) ORDER BY month_start), 2) AS DOUBLE) AS year_to_date,
           lag(total_amount) OVER by_month AS previous_month_amount,
           lag(total_amount, 12) OVER by_month AS last_year_amount
    FROM filled WINDOW by_month AS (PARTITION BY product_category ORDER BY month_start)
)
SELECT product_category, month_start, total_amount, year_to_date, previous_month_amount, last_year_amount,
       CASE WHEN previous_month_amount <> 0 THEN total_amount / previous_month_amount - 1 END AS month_growth,
       CASE WHEN last_year_amount <> 0 THEN total_amount / last_year_amount - 1 END AS year_growth
FROM compared"""
