import pytest

from shelfwise.plans import insights
from shelfwise.plans import insights_sql as sql
from tests.oracle import assert_same_rows

CASES = [
    (insights.ingredient_positions_job, sql.INGREDIENT_POSITIONS_SQL),
    (insights.premium_ingredients_job, sql.PREMIUM_INGREDIENTS_SQL),
    (insights.top_ingredients_by_skin_type_job, sql.TOP_INGREDIENTS_BY_SKIN_TYPE_SQL),
    (insights.rank_by_skin_type_job, sql.RANK_BY_SKIN_TYPE_SQL),
    (insights.named_ingredient_low_position_job, sql.NAMED_INGREDIENT_LOW_POSITION_SQL),
    (insights.named_ingredient_mean_position_job, sql.NAMED_INGREDIENT_MEAN_POSITION_SQL),
    (insights.ingredient_frequency_job, sql.INGREDIENT_FREQUENCY_SQL),
    (insights.risk_ingredient_exposure_job, sql.RISK_INGREDIENT_EXPOSURE_SQL),
    (insights.unmapped_labels_job, sql.UNMAPPED_LABELS_SQL),
    (insights.brand_price_summary_job, sql.BRAND_PRICE_SUMMARY_SQL),
    (insights.brand_pattern_gaps_job, sql.BRAND_PATTERN_GAPS_SQL),
    (insights.feed_overlap_job, sql.FEED_OVERLAP_SQL),
    (insights.brand_pattern_conflicts_job, sql.BRAND_PATTERN_CONFLICTS_SQL),
    (insights.ingredient_cooccurrence_job, sql.INGREDIENT_COOCCURRENCE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, query):
    tables_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, tables_dir), query, tables_dir)


def test_risk_exposure_groups_lists_without_sorting_them(spark):
    mart = spark.createDataFrame([("a", "talc, water"), ("a", "water, talc"), ("a", "talc, water"), ("a", None), ("b", "water")],
                                 "source string, ingredients_list string")
    risk = spark.createDataFrame([("Talc", "high")], "ingrediente string, risco string")
    exposure = insights.risk_ingredient_exposure(mart, risk)
    assert {(r.source, r.n_products, r.share) for r in exposure.collect()} == {("a", 3, 0.75), ("b", 0, 0.0)}
    assert "SortAggregate" not in exposure._jdf.queryExecution().executedPlan().toString()
