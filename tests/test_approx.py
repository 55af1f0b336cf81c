"""Sketch-based answers stay within their stated error of the exact ones."""

import pytest

from shelfwise.plans import insights
from shelfwise.plans.insights_sql import INGREDIENT_POSITIONS_SQL
from shelfwise.plans.models_sql import MART_UNIFIED_PRODUCTS_SQL
from tests.oracle import duckdb_rows

DISTINCT_SQL = f"SELECT brand, count(DISTINCT ingredient) FROM ({INGREDIENT_POSITIONS_SQL}) GROUP BY brand"

PRICES_SQL = f"""
SELECT source, product_type, list_sort(list(CAST(price AS DOUBLE)))
FROM ({MART_UNIFIED_PRODUCTS_SQL}) WHERE price IS NOT NULL GROUP BY ALL
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_ingredients_within_error(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    _, rows = duckdb_rows(DISTINCT_SQL, tables_dir)
    exact = {r[0]: r[1] for r in rows}
    got = {r["brand"]: r["est_distinct"] for r in insights.approx_distinct_ingredients_job(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    for brand, n in exact.items():
        if n <= 100:
            assert got[brand] == n
        else:
            assert abs(got[brand] - n) <= 0.05 * n


def _quantile(sorted_values, q):
    import math
    k = max(1, math.ceil(q * len(sorted_values)))
    return sorted_values[k - 1]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_quantiles_within_error(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    _, rows = duckdb_rows(PRICES_SQL, tables_dir)
    exact = {(r[0], r[1]): r[2] for r in rows}
    got = {(r["source"], r["product_type"]): r for r in insights.approx_price_quantiles_job(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    for key, values in exact.items():
        row = got[key]
        assert row["n_priced"] == len(values)
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            lo, hi = _quantile(values, max(q - 0.01, 1e-9)), _quantile(values, min(q + 0.01, 1.0))
            ex = _quantile(values, q)
            assert lo <= row[col] <= hi or abs(row[col] - ex) <= 0.05 * abs(ex)
