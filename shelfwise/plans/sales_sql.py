"""Reference SQL (DuckDB dialect) for the sales and audit-log analyses."""

VALID_DAY = (
    "(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END)"
)
VALID_MONTH = f"(CASE WHEN {VALID_DAY} IS NOT NULL THEN substr(date, 1, 7) END)"
REVENUE = "sum(CASE WHEN NOT isnan(amount) THEN amount END)"

SALES_COUNTRY_MONTH_SQL = f"""
SELECT country, {VALID_MONTH} AS month, count(*) AS n_sales, {REVENUE} AS revenue,
       CAST(sum(boxes_shipped) AS BIGINT) AS boxes
FROM sales_feed GROUP BY ALL
"""

SALES_TOP_PRODUCTS_SQL = f"""
WITH per AS (SELECT country, product, {REVENUE} AS revenue FROM sales_feed GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY revenue DESC NULLS LAST,
                                          product ASC NULLS LAST) AS rank FROM per)
SELECT country, product, revenue, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 5
"""

SELLER_LEADERBOARD_SQL = f"""
WITH per AS (SELECT sales_person, count(*) AS n_sales, {REVENUE} AS revenue,
                    CAST(sum(boxes_shipped) AS BIGINT) AS boxes FROM sales_feed GROUP BY ALL)
SELECT *, CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, sales_person ASC NULLS LAST) AS INTEGER) AS rank
FROM per
"""

SALES_RUNNING_TOTAL_SQL = f"""
WITH daily AS (SELECT country, {VALID_DAY} AS day, {REVENUE} AS revenue FROM sales_feed
               WHERE {VALID_DAY} IS NOT NULL GROUP BY ALL)
SELECT country, day, revenue,
       sum(revenue) OVER (PARTITION BY country ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS cumulative_revenue
FROM daily
"""

SALES_MONTH_OVER_MONTH_SQL = f"""
WITH m AS (SELECT product, {VALID_MONTH} AS month, {REVENUE} AS revenue FROM sales_feed
           WHERE {VALID_MONTH} IS NOT NULL GROUP BY ALL)
SELECT a.product, a.month, a.revenue, b.revenue AS prev_revenue,
       CASE WHEN b.revenue <> 0 THEN a.revenue / b.revenue - 1 END AS growth
FROM m a LEFT JOIN m b ON a.product IS NOT DISTINCT FROM b.product
 AND b.month = strftime(CAST(a.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
"""

SALES_PRODUCT_SHARE_SQL = f"""
WITH per AS (SELECT country, product, {REVENUE} AS revenue FROM sales_feed GROUP BY ALL)
SELECT country, product, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY country) <> 0
            THEN revenue / sum(revenue) OVER (PARTITION BY country) END AS share
FROM per
"""

SALES_PRICE_PER_BOX_SQL = """
SELECT product, count(*) AS n_sales, sum(amount) AS revenue, CAST(sum(boxes_shipped) AS BIGINT) AS boxes,
       sum(amount) / sum(boxes_shipped) AS price_per_box
FROM sales_feed WHERE amount IS NOT NULL AND NOT isnan(amount) AND boxes_shipped > 0 GROUP BY ALL
"""

SALES_DUPLICATE_ROWS_SQL = """
SELECT sales_person, country, product, date, amount, boxes_shipped, _source_file, _loaded_at, count(*) AS copies
FROM sales_feed GROUP BY ALL HAVING count(*) > 1
"""

SALES_DATE_ANOMALIES_SQL = f"""
WITH tagged AS (
  SELECT _source_file,
         CASE WHEN date IS NULL OR date IN ('', 'NA') THEN 'missing'
              WHEN {VALID_DAY} IS NULL THEN 'unparsable'
              WHEN {VALID_DAY} > DATE '2024-01-31' THEN 'future'
              WHEN {VALID_DAY} < CAST(date_trunc('month', _loaded_at) AS DATE) - INTERVAL 1 MONTH THEN 'late'
         END AS reason
  FROM sales_feed
)
SELECT _source_file, reason, count(*) AS n_rows FROM tagged WHERE reason IS NOT NULL GROUP BY ALL
"""

SALES_QUARANTINE_SQL = """
WITH m AS (SELECT country, product, date, amount AS price, boxes_shipped FROM sales_feed),
r AS (
  SELECT *, list_sort(list_filter([
      CASE WHEN country IS NULL THEN 'country_not_null' END,
      CASE WHEN product IS NULL THEN 'product_not_null' END,
      CASE WHEN price IS NULL THEN 'price_not_null' END,
      CASE WHEN boxes_shipped IS NULL THEN 'boxes_shipped_not_null' END,
      CASE WHEN price < 0 THEN 'price_min_0' END,
      CASE WHEN boxes_shipped < 0 THEN 'boxes_shipped_min_0' END], lambda x: x IS NOT NULL)) AS reasons
  FROM m
)
SELECT *, len(reasons) > 0 AS quarantined FROM r
"""

INGESTION_SUMMARY_SQL = """
SELECT table_name, status, count(*) AS attempts, CAST(sum(rows_loaded) AS BIGINT) AS rows_loaded_total,
       max(loaded_at) AS last_attempt_at
FROM ingestion_log GROUP BY ALL
"""

INGEST_LATEST_STATUS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY loaded_at DESC, id DESC) AS r FROM ingestion_log
),
succ AS (SELECT table_name, max(loaded_at) FILTER (WHERE status = 'SUCCESS') AS last_success_at
         FROM ingestion_log GROUP BY table_name),
since AS (
  SELECT l.table_name, count(*) FILTER (WHERE s.last_success_at IS NULL OR l.loaded_at > s.last_success_at)
         AS attempts_since_success
  FROM ingestion_log l JOIN succ s USING (table_name) GROUP BY l.table_name
)
SELECT r.table_name, r.status AS last_status, r.rows_loaded AS last_rows_loaded, r.loaded_at AS last_loaded_at,
       s.last_success_at, n.attempts_since_success
FROM ranked r JOIN succ s USING (table_name) JOIN since n USING (table_name) WHERE r.r = 1
"""

SALES_LATE_ARRIVALS_SQL = f"""
WITH d AS (
  SELECT {VALID_DAY} AS day, amount,
         CAST(date_trunc('month', _loaded_at) AS DATE) - INTERVAL 1 MONTH AS covered FROM sales_feed
),
m AS (
  SELECT strftime(day, '%Y-%m') AS month, amount,
         CASE WHEN date_trunc('month', day) < covered
              THEN CAST(date_diff('month', date_trunc('month', day), covered) AS INTEGER) END AS late
  FROM d WHERE day IS NOT NULL
)
SELECT month, count(*) AS n_sales, count(late) AS n_late,
       sum(CASE WHEN late IS NOT NULL AND NOT isnan(amount) THEN amount END) AS late_revenue,
       max(late) AS max_months_late
FROM m GROUP BY month
"""
