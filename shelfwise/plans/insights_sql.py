"""Reference SQL (DuckDB dialect) for the mart analyses in ``insights``."""

from .models_sql import MART_UNIFIED_PRODUCTS_SQL

# Unicode white space (Java's White_Space property), no-break space included.
WHITE_SPACE = "[\\t\\n\\x{0B}\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"

TOKENS_SQL = (
    "list_filter(list_transform(string_split(ingredients_list, ','), "
    f"lambda t: lower(regexp_replace(t, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g'))), "
    "lambda t: t <> '' AND NOT regexp_matches(t, '^[0-9]+$'))"
)

MART_TOKENS = f"(SELECT *, {TOKENS_SQL} AS tokens FROM ({MART_UNIFIED_PRODUCTS_SQL}))"

INGREDIENT_POSITIONS_SQL = f"""
SELECT product_name, brand, product_type, price, rank, dry, oily, sensitive, source, ingredient,
       CAST(position AS INTEGER) AS position, CAST(n_ingredients AS INTEGER) AS n_ingredients
FROM (SELECT *, unnest(tokens) AS ingredient, generate_subscripts(tokens, 1) AS position,
             len(tokens) AS n_ingredients FROM {MART_TOKENS})
"""

_DISTINCT_TOKENS = f"(SELECT *, unnest(list_distinct(tokens)) AS ingredient FROM {MART_TOKENS})"

PREMIUM_INGREDIENTS_SQL = f"""
WITH per AS (
  SELECT source, ingredient, count(*) AS n_products, avg(CAST(price AS DOUBLE)) AS mean_price
  FROM {_DISTINCT_TOKENS} GROUP BY source, ingredient
),
means AS (SELECT source, avg(CAST(price AS DOUBLE)) AS source_mean FROM ({MART_UNIFIED_PRODUCTS_SQL}) GROUP BY source),
scored AS (
  SELECT p.*, m.source_mean, p.mean_price / m.source_mean AS ratio FROM per p JOIN means m USING (source)
  WHERE n_products >= 5
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source ORDER BY ratio DESC NULLS LAST, ingredient) AS rank FROM scored
)
SELECT source, ingredient, n_products, mean_price, source_mean, ratio, CAST(rank AS INTEGER) AS rank
FROM ranked WHERE rank <= 10
"""

TOP_INGREDIENTS_BY_SKIN_TYPE_SQL = f"""
WITH rated AS (SELECT * FROM {_DISTINCT_TOKENS} WHERE source = 'cosmetics' AND CAST(rank AS DOUBLE) >= 4.5),
typed AS (
  SELECT 'sensitive' AS skin_type, ingredient FROM rated WHERE sensitive = '1'
  UNION ALL SELECT 'oily', ingredient FROM rated WHERE oily = '1'
),
counts AS (SELECT skin_type, ingredient, count(*) AS n_products FROM typed GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY skin_type ORDER BY n_products DESC, ingredient) AS rank FROM counts)
SELECT skin_type, ingredient, n_products, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 10
"""

RANK_BY_SKIN_TYPE_SQL = f"""
WITH cos AS (SELECT * FROM ({MART_UNIFIED_PRODUCTS_SQL}) WHERE source = 'cosmetics'),
types AS (SELECT * FROM (VALUES ('dry'), ('oily'), ('sensitive')) v(skin_type))
SELECT t.skin_type,
       count(*) FILTER (WHERE CASE t.skin_type WHEN 'dry' THEN c.dry WHEN 'oily' THEN c.oily ELSE c.sensitive END = '1')
         AS n_products,
       count(*) FILTER (WHERE CASE t.skin_type WHEN 'dry' THEN c.dry WHEN 'oily' THEN c.oily ELSE c.sensitive END = '1'
                        AND c.rank IS NOT NULL) AS n_ranked,
       avg(CAST(c.rank AS DOUBLE)) FILTER (WHERE CASE t.skin_type WHEN 'dry' THEN c.dry WHEN 'oily' THEN c.oily
                        ELSE c.sensitive END = '1') AS mean_rank
FROM types t LEFT JOIN cos c ON true
GROUP BY t.skin_type
"""

NAMED_INGREDIENT_LOW_POSITION_SQL = f"""
SELECT product_name, brand, source, ingredient, position, n_ingredients, 2 * (position - 1) >= n_ingredients AS low
FROM ({INGREDIENT_POSITIONS_SQL})
WHERE length(ingredient) >= 4 AND contains(lower(product_name), ingredient)
"""

NAMED_INGREDIENT_MEAN_POSITION_SQL = f"""
SELECT ingredient, count(*) AS n_rows, avg(position) AS mean_position,
       avg(position / n_ingredients) AS mean_relative_position, avg(CAST(low AS DOUBLE)) AS low_share
FROM ({NAMED_INGREDIENT_LOW_POSITION_SQL}) GROUP BY ingredient
"""

INGREDIENT_FREQUENCY_SQL = f"""
WITH pos AS ({INGREDIENT_POSITIONS_SQL}),
tok AS {MART_TOKENS},
per_row AS (
  SELECT source, ingredient, count(*) AS n_occurrences, avg(position) AS mean_position FROM pos GROUP BY ALL
),
dist AS (SELECT source, ingredient, count(*) AS n_products FROM {_DISTINCT_TOKENS} GROUP BY ALL),
rows_any AS (SELECT source, count(*) AS n FROM tok WHERE len(tokens) > 0 GROUP BY source)
SELECT p.source, p.ingredient, d.n_products, p.n_occurrences, p.mean_position, d.n_products / r.n AS share
FROM per_row p JOIN dist d USING (source, ingredient) JOIN rows_any r USING (source)
"""

RISK_INGREDIENT_EXPOSURE_SQL = f"""
WITH tok AS {MART_TOKENS},
src AS (SELECT source, count(*) AS n FROM tok GROUP BY source),
exposed AS (
  SELECT t.source, r.ingrediente, count(*) AS n_products
  FROM tok t JOIN risk_ingredients r ON len(list_filter(t.tokens, lambda x: contains(x, lower(r.ingrediente)))) > 0
  GROUP BY ALL
)
SELECT s.source, r.ingrediente, r.risco, coalesce(e.n_products, 0) AS n_products,
       coalesce(e.n_products, 0) / s.n AS share
FROM src s CROSS JOIN risk_ingredients r LEFT JOIN exposed e ON e.source = s.source AND e.ingrediente = r.ingrediente
"""

UNMAPPED_LABELS_SQL = f"""
WITH keys AS (
  SELECT 'cosmetics' AS src, lower(raw) AS k FROM cosmetics_labels
  UNION SELECT 'skincare', lower(raw) FROM skincare_labels
)
SELECT source, product_type, count(*) AS n_products
FROM ({MART_UNIFIED_PRODUCTS_SQL}) m
WHERE NOT EXISTS (SELECT 1 FROM keys WHERE keys.src = m.source AND keys.k = lower(m.product_type))
GROUP BY ALL
"""

BRAND_PRICE_SUMMARY_SQL = f"""
SELECT source, brand, count(*) AS n_products, count(price) AS n_priced, min(price) AS min_price,
       max(price) AS max_price, avg(CAST(price AS DOUBLE)) AS mean_price
FROM ({MART_UNIFIED_PRODUCTS_SQL}) GROUP BY ALL
"""

_NOT_WS = "[^" + WHITE_SPACE[1:]

BRAND_PATTERN_GAPS_SQL = f"""
WITH j AS (
  SELECT s.product_name, coalesce(b.brand, 'unknown') AS brand
  FROM skincare_feed s LEFT JOIN brand_patterns b ON contains(lower(s.product_name), b.pattern)
)
SELECT regexp_extract(lower(product_name), '^{WHITE_SPACE}*({_NOT_WS}*)', 1) AS leading_word,
       count(*) AS n_rows, count(DISTINCT product_name) AS n_names
FROM j WHERE brand = 'unknown' AND product_name IS NOT NULL GROUP BY ALL
"""

FEED_OVERLAP_SQL = """
WITH cb AS (SELECT brand, name, count(*) AS n FROM cosmetics_feed WHERE brand IS NOT NULL AND name IS NOT NULL GROUP BY ALL),
ce AS (SELECT brand, name, count(*) AS n FROM cosmetics_extra WHERE brand IS NOT NULL AND name IS NOT NULL GROUP BY ALL),
sb AS (SELECT product_name, count(*) AS n FROM skincare_feed WHERE product_name IS NOT NULL GROUP BY ALL),
se AS (SELECT product_name, count(*) AS n FROM skincare_extra WHERE product_name IS NOT NULL GROUP BY ALL)
SELECT 'cosmetics' AS source, cb.brand, cb.name AS product_name, cb.n AS base_rows, ce.n AS extra_rows
FROM cb JOIN ce USING (brand, name)
UNION ALL
SELECT 'skincare', CAST(NULL AS VARCHAR), sb.product_name, sb.n, se.n FROM sb JOIN se USING (product_name)
"""

INGREDIENT_COOCCURRENCE_SQL = f"""
WITH sets AS (SELECT list_distinct(tokens) AS s FROM {MART_TOKENS}),
a AS (SELECT s, unnest(s) AS ingredient FROM sets),
pairs AS (SELECT ingredient, unnest(s) AS partner FROM a),
counts AS (SELECT ingredient, partner, count(*) AS n_products FROM pairs WHERE ingredient <> partner GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY ingredient ORDER BY n_products DESC, partner) AS rank FROM counts)
SELECT ingredient, partner, n_products, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 10
"""

BRAND_PATTERN_CONFLICTS_SQL = """
WITH j AS (
  SELECT s.product_name, b.pattern, b.brand
  FROM skincare_feed s JOIN brand_patterns b ON contains(lower(s.product_name), b.pattern)
),
per AS (
  SELECT product_name, list_sort(list_distinct(list(brand))) AS brands,
         list_sort(list_distinct(list(pattern))) AS patterns
  FROM j GROUP BY product_name
),
n AS (SELECT product_name, count(*) AS n_rows FROM skincare_feed GROUP BY product_name)
SELECT per.product_name, brands, patterns, n_rows FROM per JOIN n USING (product_name) WHERE len(brands) > 1
"""
