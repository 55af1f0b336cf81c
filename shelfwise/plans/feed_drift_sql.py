"""DuckDB SQL that states what the drift report returns, each file against all earlier ones."""

SALES_FEED_DRIFT_SQL = """
WITH v AS (
  SELECT _source_file AS f, unnest(['sales_person', 'country', 'product']) AS c, unnest([sales_person, country, product]) AS v
  FROM sales_feed
),
n AS (SELECT f, c, v, count(*) AS n FROM v GROUP BY ALL),
o AS (SELECT _source_file AS f, row_number() OVER (ORDER BY min(_loaded_at), _source_file) AS r FROM sales_feed GROUP BY 1),
pairs AS (
  SELECT late.f, late.r, c, v, coalesce(sum(n) FILTER (early.r = late.r), 0) AS p, coalesce(sum(n) FILTER (early.r < late.r), 0) AS q
  FROM o late JOIN o early ON early.r <= late.r JOIN n ON n.f = early.f GROUP BY ALL
),
shares AS (
  SELECT *, p / sum(p) OVER w AS a, CASE WHEN r > 1 THEN q / sum(q) OVER w END AS b
  FROM pairs WINDOW w AS (PARTITION BY f, c)
),
terms AS (
  SELECT *, CASE WHEN a > 0 THEN a * log2(2 * a / (a + b)) ELSE 0 END + CASE WHEN b > 0 THEN b * log2(2 * b / (a + b)) ELSE 0 END AS t
  FROM shares
)
SELECT f AS source_file, c AS column_name, CAST(sum(p) AS BIGINT) AS n_rows,
       CAST(coalesce(sum(p) FILTER (q = 0), 0) AS BIGINT) AS n_new_rows, count(*) FILTER (p = 0) AS n_missing_values,
       CASE WHEN r > 1 THEN CASE WHEN sum(t) / 2 < 1e-9 THEN 0 ELSE sum(t) / 2 END END AS drift
FROM terms GROUP BY f, r, c
"""
