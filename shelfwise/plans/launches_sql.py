"""Reference SQL (DuckDB dialect) for cleaned sales, price history and the launch analyses."""

from .insights_sql import TOKENS_SQL, WHITE_SPACE
from .models_sql import COSMETICS_ENRICHED_SQL, INT_COSMETICS_PRE_MART_SQL, price_lenient_sql


def tidy_sql(column: str) -> str:
    return f"trim(regexp_replace(nfc_normalize({column}), '{WHITE_SPACE}+', ' ', 'g'))"


def _spelling_sql(column: str) -> str:
    votes = f"SELECT {tidy_sql(column)} AS t, count(*) AS n FROM sales_feed WHERE {column} IS NOT NULL GROUP BY ALL"
    return (f"SELECT lower(t) AS k, nullif(first(t ORDER BY n DESC, encode(t)), '') AS t FROM ({votes}) GROUP BY ALL")


SALES_CLEAN_SQL = f"""
WITH people AS ({_spelling_sql('sales_person')}), countries AS ({_spelling_sql('country')}),
products AS ({_spelling_sql('product')}),
dated AS (SELECT *, regexp_replace(date, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g') AS day FROM sales_feed)
SELECT DISTINCT people.t AS sales_person, countries.t AS country, products.t AS product,
       CASE WHEN regexp_full_match(day, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime(day, '%Y-%m-%d')
            WHEN regexp_full_match(day, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
            THEN try_strptime(day, '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(day, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN try_strptime(day, '%d/%m/%Y') END::DATE AS date,
       CASE WHEN NOT isnan(amount) THEN amount END AS price, boxes_shipped
FROM dated LEFT JOIN people ON people.k = lower({tidy_sql('sales_person')})
LEFT JOIN countries ON countries.k = lower({tidy_sql('country')})
LEFT JOIN products ON products.k = lower({tidy_sql('product')})
"""

CATALOG_PRICE_HISTORY_SQL = f"""
WITH rows_of AS (
  SELECT 'cosmetics' AS source, brand, name AS product_name, CAST(price AS DECIMAL(10,2)) AS price, _loaded_at FROM cosmetics_feed
  UNION ALL SELECT 'skincare', NULL, product_name, {price_lenient_sql('price')}, _loaded_at FROM skincare_feed
),
loads AS (SELECT source, brand, product_name, _loaded_at, min(price) AS price FROM rows_of GROUP BY ALL),
numbered AS (SELECT *, row_number() OVER w AS n, lag(price) OVER w AS earlier FROM loads
             WINDOW w AS (PARTITION BY source, brand, product_name ORDER BY _loaded_at))
SELECT source, brand, product_name, price, _loaded_at AS valid_from,
       lead(_loaded_at) OVER (PARTITION BY source, brand, product_name ORDER BY _loaded_at) AS valid_to
FROM (SELECT * FROM numbered WHERE n = 1 OR price IS DISTINCT FROM earlier)
"""

SALES_BY_SKIN_TYPE_SQL = f"""
WITH products AS (SELECT row_number() OVER () AS id, *, lower({tidy_sql('product_name')}) AS k FROM ({COSMETICS_ENRICHED_SQL})),
sizes AS (SELECT k, count(*) AS n FROM products GROUP BY k),
sales AS (SELECT lower({tidy_sql('product')}) AS k,
                 CASE WHEN amount IS NULL OR isnan(amount) THEN 0 ELSE amount END AS amount FROM sales_feed),
earned AS (SELECT p.id, sum(s.amount / z.n) AS revenue FROM products p JOIN sizes z USING (k) JOIN sales s USING (k) GROUP BY p.id),
types AS (SELECT unnest(['dry', 'oily', 'sensitive']) AS skin_type),
flagged AS (SELECT t.skin_type, e.revenue, CASE WHEN NOT isnan(p.rank) THEN p.rank END AS rank
            FROM products p JOIN earned e USING (id) CROSS JOIN types t
            WHERE CASE t.skin_type WHEN 'dry' THEN p.dry WHEN 'oily' THEN p.oily ELSE p.sensitive END = 1)
SELECT t.skin_type, count(f.revenue) AS n_products, coalesce(sum(f.revenue), 0) AS revenue,
       avg(f.revenue) AS revenue_per_product, avg(f.rank) AS mean_rank
FROM types t LEFT JOIN flagged f USING (skin_type) GROUP BY t.skin_type
UNION ALL SELECT 'unmatched', 0, coalesce(sum(amount), 0), NULL, NULL FROM sales ANTI JOIN sizes USING (k)
"""

LAUNCH_SCORECARD_SQL = f"""
WITH products AS (
  SELECT label_mapped AS category, CASE WHEN NOT isnan(rank) THEN rank END AS rank, price, list_distinct({TOKENS_SQL}) AS tokens
  FROM ({INT_COSMETICS_PRE_MART_SQL})
),
categories AS (SELECT category, avg(rank) AS mean_rank, avg(price) AS mean_price FROM products GROUP BY category),
scores AS (SELECT category, ingredient, count(*) AS n_products, avg(rank) AS mean_rank, avg(price) AS mean_price
           FROM (SELECT *, unnest(tokens) AS ingredient FROM products) GROUP BY ALL)
SELECT s.category, s.ingredient, s.n_products, s.mean_rank, c.mean_rank AS category_mean_rank, s.mean_price,
       s.mean_price / nullif(c.mean_price, 0) AS price_ratio,
       coalesce((SELECT list(DISTINCT risco ORDER BY encode(risco)) FROM risk_ingredients r
                 WHERE contains(s.ingredient, lower(r.ingrediente))), []) AS risks
FROM scores s JOIN categories c ON s.category IS NOT DISTINCT FROM c.category
"""

LAUNCH_COMBINATIONS_SQL = f"""
WITH products AS (
  SELECT row_number() OVER () AS id, CASE WHEN NOT isnan(rank) THEN rank END AS rank, price, list_distinct({TOKENS_SQL}) AS tokens
  FROM ({COSMETICS_ENRICHED_SQL})
),
least AS (SELECT count(*) AS total, count(*) / 20 AS n FROM products),
held AS (SELECT id, unnest(tokens) AS i FROM products),
singles AS (SELECT i, count(*) AS n FROM held GROUP BY i HAVING count(*) >= (SELECT n FROM least)),
kept AS MATERIALIZED (SELECT id, i, singles.n / total AS share FROM held JOIN singles USING (i), least),
twos AS MATERIALIZED (SELECT a.id, [a.i, b.i] AS s, b.i AS last, a.share * b.share AS share FROM kept a JOIN kept b ON a.id = b.id AND a.i < b.i),
threes AS MATERIALIZED (SELECT a.id, list_append(a.s, b.i) AS s, b.i AS last, a.share * b.share AS share
           FROM twos a JOIN kept b ON a.id = b.id AND a.last < b.i),
fours AS (SELECT a.id, list_append(a.s, b.i) AS s, b.i AS last, a.share * b.share AS share
          FROM threes a JOIN kept b ON a.id = b.id AND a.last < b.i)
SELECT s AS ingredients, count(*) AS n_products, count(*) / any_value(total) / any_value(share) AS lift,
       CAST(sum(CAST(rank AS DECIMAL(38,12))) AS DOUBLE) / count(rank) AS mean_rank, avg(price) AS mean_price
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours) JOIN products USING (id), least
GROUP BY s HAVING count(*) >= any_value(least.n)
"""
