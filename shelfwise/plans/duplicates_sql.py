"""Reference SQL (DuckDB dialect) for the exact near-duplicate pairs: a brute-force self-join.

The size condition in the join is exact pruning: sets whose sizes differ by more than the
threshold ratio cannot reach it.
"""

from .insights_sql import MART_TOKENS

INGREDIENT_DUPES_EXACT_SQL = f"""
WITH p AS (
  SELECT source, brand, product_name, list_sort(list_distinct(flatten(list(tokens)))) AS s
  FROM {MART_TOKENS} GROUP BY source, brand, product_name
),
k AS (
  SELECT *, source || chr(1) || (CASE WHEN brand IS NULL THEN '0' ELSE '1' || brand END) || chr(1) ||
            (CASE WHEN product_name IS NULL THEN '0' ELSE '1' || product_name END) AS ord
  FROM p WHERE len(s) >= 5
),
pairs AS (
  SELECT a.source AS left_source, a.brand AS left_brand, a.product_name AS left_name,
         b.source AS right_source, b.brand AS right_brand, b.product_name AS right_name,
         len(list_intersect(a.s, b.s)) / (len(a.s) + len(b.s) - len(list_intersect(a.s, b.s))) AS jaccard
  FROM k a JOIN k b ON a.ord < b.ord AND len(b.s) >= 0.8 * len(a.s) AND len(a.s) >= 0.8 * len(b.s)
)
SELECT * FROM pairs WHERE jaccard >= 0.8
"""
