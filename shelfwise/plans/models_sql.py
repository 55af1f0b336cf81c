"""Reference SQL (DuckDB dialect) stating what the models and cleaning jobs return.

Each constant reads the stored tables as views under their own names. The
tests run these statements in DuckDB and compare their rows with the Spark
jobs' rows.
"""

# Cleaning rule for ingredient lists: drop [ ] ' * . and the white space after commas.
def clean_list_sql(col: str) -> str:
    return f"regexp_replace(translate({col}, '[]''*.', ''), ',[ \\t\\n\\r\\f\\x0B]+', ',', 'g')"


def price_lenient_sql(col: str) -> str:
    digits = f"regexp_replace({col}, '[^0-9.]', '', 'g')"
    return (
        f"CASE WHEN {digits} IS NULL OR NOT regexp_matches({digits}, '[0-9]') "
        f"OR regexp_matches({digits}, '\\..*\\.') THEN NULL "
        f"ELSE TRY_CAST({digits} AS DECIMAL(10,2)) END"
    )


def number_text_sql(col: str) -> str:
    return (
        f"CASE WHEN {col} IS NULL THEN NULL "
        f"WHEN {col} = floor({col}) THEN CAST(CAST({col} AS BIGINT) AS VARCHAR) "
        f"ELSE CAST({col} AS VARCHAR) END"
    )


def multi_item_sql(col: str) -> str:
    return f"coalesce(strpos({col}, ',') > 1, false)"


STG_COSMETICS_PRODUCTS_SQL = f"""
SELECT label, brand, name, price, rank, ingredients_list, combination, dry, normal, oily, sensitive
FROM (SELECT *, {clean_list_sql('ingredients')} AS ingredients_list FROM cosmetics_feed)
WHERE {multi_item_sql('ingredients_list')}
"""

STG_SKINCARE_PRODUCTS_SQL = f"""
SELECT product_name, product_type, ingredients_skc_list, {price_lenient_sql('price')} AS price_numeric, product_url
FROM (SELECT *, {clean_list_sql('clean_ingreds')} AS ingredients_skc_list FROM skincare_feed)
WHERE {multi_item_sql('ingredients_skc_list')}
"""

STG_SALES_DATA_SQL = """
SELECT sales_person, country, product, date, amount AS price, boxes_shipped FROM sales_feed
"""

COSMETICS_ENRICHED_SQL = f"""
SELECT name AS product_name, brand, label AS product_type, ingredients_list, price, rank, dry, oily, sensitive,
       'cosmetics' AS source
FROM (SELECT *, {clean_list_sql('ingredients')} AS ingredients_list FROM cosmetics_feed
      UNION ALL
      SELECT *, NULL, NULL, {clean_list_sql('ingredients')} AS ingredients_list FROM cosmetics_extra)
WHERE {multi_item_sql('ingredients_list')}
"""

INT_COSMETICS_ENRICHMENT_SQL = COSMETICS_ENRICHED_SQL

SKINCARE_ENRICHED_SQL = f"""
WITH stg AS ({STG_SKINCARE_PRODUCTS_SQL}),
branded AS (
  SELECT s.product_name, coalesce(b.brand, 'unknown') AS brand, s.product_type,
         s.ingredients_skc_list AS ingredients_list, s.price_numeric AS price
  FROM stg s LEFT JOIN brand_patterns b ON contains(lower(s.product_name), b.pattern)
),
extra AS (
  SELECT product_name, brand, product_type, {clean_list_sql('clean_ingreds')} AS ingredients_list,
         CAST(price AS DECIMAL(10,2)) AS price
  FROM skincare_extra
  WHERE {multi_item_sql(clean_list_sql('clean_ingreds'))}
)
SELECT product_name, brand, product_type, ingredients_list, price,
       CAST(NULL AS DOUBLE) AS rank, CAST(NULL AS BIGINT) AS dry, CAST(NULL AS BIGINT) AS oily,
       CAST(NULL AS BIGINT) AS sensitive, 'skincare' AS source
FROM (SELECT * FROM branded UNION ALL SELECT * FROM extra)
"""

INT_SKINCARE_ENRICHMENT_SQL = SKINCARE_ENRICHED_SQL

INT_SALES_ENRICHMENT_SQL = """
SELECT sales_person, country, product, date, amount AS price, boxes_shipped FROM sales_feed
UNION ALL
SELECT sales_person, country, product, strftime(date, '%Y-%m-%d'), amount, boxes_shipped FROM sales_extra
"""


def _pre_mart_sql(enriched: str, lookup: str, dedup: bool = False) -> str:
    keyed = f"SELECT lower(raw) AS k, lower(standard) AS s FROM {lookup}"
    if dedup:
        keyed = f"SELECT k, min(s) AS s FROM ({keyed}) GROUP BY k"
    return f"""
SELECT e.*, coalesce(m.s, lower(e.product_type)) AS label_mapped
FROM ({enriched}) e LEFT JOIN ({keyed}) m ON lower(e.product_type) = m.k
"""


INT_COSMETICS_PRE_MART_SQL = _pre_mart_sql(COSMETICS_ENRICHED_SQL, "cosmetics_labels")
INT_SKINCARE_PRE_MART_SQL = _pre_mart_sql(SKINCARE_ENRICHED_SQL, "skincare_labels")
LABEL_JOIN_DEDUP_SQL = _pre_mart_sql(SKINCARE_ENRICHED_SQL, "skincare_labels", dedup=True)


def _conformed(enriched: str) -> str:
    return f"""
SELECT product_name, brand, product_type, ingredients_list, CAST(price AS DECIMAL(10,2)) AS price,
       {number_text_sql('rank')} AS rank, CAST(dry AS VARCHAR) AS dry, CAST(oily AS VARCHAR) AS oily,
       CAST(sensitive AS VARCHAR) AS sensitive, source
FROM ({enriched})
"""


MART_UNIFIED_PRODUCTS_SQL = (
    _conformed(COSMETICS_ENRICHED_SQL) + " UNION ALL " + _conformed(SKINCARE_ENRICHED_SQL)
)

MART_SALES_SQL = "SELECT country, product, date, amount AS price, boxes_shipped FROM sales_feed"

CLEAN_LIST_STRING_SQL = f"""
SELECT 'cosmetics' AS source, ingredients AS raw, {clean_list_sql('ingredients')} AS cleaned FROM cosmetics_feed
UNION ALL
SELECT 'skincare', clean_ingreds, {clean_list_sql('clean_ingreds')} FROM skincare_feed
"""

PARSE_PRICE_LENIENT_SQL = f"""
SELECT price_text, {price_lenient_sql('price_text')} AS price_numeric
FROM (SELECT DISTINCT price AS price_text FROM skincare_feed)
"""

MULTI_ITEM_FILTER_SQL = f"""
SELECT * FROM skincare_feed WHERE {multi_item_sql(clean_list_sql('clean_ingreds'))}
"""

CAST_RANK_TEXT_SQL = f"""
SELECT rank, {number_text_sql('rank')} AS rank_text FROM (SELECT DISTINCT rank FROM cosmetics_feed)
"""

BRAND_PATTERN_JOIN_SQL = """
SELECT s.product_name, b.pattern, coalesce(b.brand, 'unknown') AS brand
FROM skincare_feed s LEFT JOIN brand_patterns b ON contains(lower(s.product_name), b.pattern)
"""

BRAND_LONGEST_MATCH_SQL = """
WITH names AS (SELECT DISTINCT lower(product_name) AS l FROM skincare_feed WHERE product_name IS NOT NULL),
pairs AS (
  SELECT n.l, b.pattern, b.brand,
         row_number() OVER (PARTITION BY n.l ORDER BY length(b.pattern) DESC, b.pattern) AS r
  FROM names n JOIN brand_patterns b ON contains(n.l, b.pattern)
)
SELECT s.product_name, p.pattern, coalesce(p.brand, 'unknown') AS brand
FROM skincare_feed s LEFT JOIN (SELECT * FROM pairs WHERE r = 1) p ON lower(s.product_name) = p.l
"""
