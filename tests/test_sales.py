import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfwise.plans import audit, sales
from shelfwise.plans import sales_sql as sql
from tests.oracle import assert_same_rows

CASES = [
    (sales.sales_country_month_job, sql.SALES_COUNTRY_MONTH_SQL),
    (sales.sales_top_products_job, sql.SALES_TOP_PRODUCTS_SQL),
    (sales.seller_leaderboard_job, sql.SELLER_LEADERBOARD_SQL),
    (sales.sales_running_total_job, sql.SALES_RUNNING_TOTAL_SQL),
    (sales.sales_month_over_month_job, sql.SALES_MONTH_OVER_MONTH_SQL),
    (sales.sales_product_share_job, sql.SALES_PRODUCT_SHARE_SQL),
    (sales.sales_price_per_box_job, sql.SALES_PRICE_PER_BOX_SQL),
    (sales.sales_duplicate_rows_job, sql.SALES_DUPLICATE_ROWS_SQL),
    (sales.sales_date_anomalies_job, sql.SALES_DATE_ANOMALIES_SQL),
    (sales.sales_quarantine_job, sql.SALES_QUARANTINE_SQL),
    (sales.sales_late_arrivals_job, sql.SALES_LATE_ARRIVALS_SQL),
    (audit.ingestion_summary_job, sql.INGESTION_SUMMARY_SQL),
    (audit.ingest_latest_status_job, sql.INGEST_LATEST_STATUS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, query):
    tables_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, tables_dir), query, tables_dir)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitters_within_error(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    feed = spark.read.parquet(f"{tables_dir}/sales_feed.parquet")
    total = feed.count()
    exact = {r["product"]: r["n"] / total for r in feed.groupBy("product").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r["product"]: r["est_share"] for r in sales.sales_heavy_hitters_job(spark, tables_dir).collect()}
    for product, share in exact.items():
        if share >= 0.01:
            assert product in got
    for product, est in got.items():
        assert exact[product] >= 0.009
        assert abs(est - exact[product]) <= 0.001


def test_heavy_hitters_small_summary(spark):
    # Few counters force the summary to prune; the bound must still hold.
    from shelfwise.operators.sketches import heavy_hitters
    rows = [("a",)] * 500 + [("b",)] * 300 + [(f"x{i}",) for i in range(200)] + [(None,)] * 100
    df = spark.createDataFrame(rows, "product string").repartition(4)
    got = {r["product"]: r["est_share"] for r in heavy_hitters(df, "product", support=0.05, error=0.02).collect()}
    assert set(got) == {"a", "b", None}
    assert abs(got["a"] - 500 / 1100) <= 0.01


def test_repeated_rows_are_counted_after_the_shuffle(spark):
    row = ("Ana", None, "Gel", "2024-01-02", 0.0, 3, "a.csv", dt.datetime(2024, 2, 1))
    amounts = (0.0, -0.0, float("nan"), float("nan"), None, None, 1.0)
    rows = spark.createDataFrame([(*row[:4], a, *row[5:]) for a in amounts], (
        "sales_person string, country string, product string, date string, amount double, boxes_shipped bigint, "
        "_source_file string, _loaded_at timestamp"))
    repeated = sales.duplicate_rows(rows)
    # Grouped before the shuffle, nearly all rows of a large file would stay in one task's memory.
    plan = repeated._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.rindex("HashAggregate") < plan.index("Exchange")
    assert sorted((str(r.amount).strip("-"), r.copies) for r in repeated.collect()) == [("0.0", 2), ("None", 2), ("nan", 2)]
