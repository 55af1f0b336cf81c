import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfwise.plans import corrections, launches, price_history
from shelfwise.plans import launches_sql as sql
from shelfwise.sources.audit_log import read_log
from shelfwise.sources.store import read_table

SALES = "sales_person string, country string, product string, date string, amount double, boxes_shipped bigint"


def instant(day):
    return dt.datetime(2024, 1, day, 6)


def test_price_history_load_by_load(spark, sf001, tmp_path):
    feeds = [spark.read.parquet(f"{sf001}/{name}_feed.parquet") for name in ("cosmetics", "skincare")]
    whole = price_history.update_price_history(f"{tmp_path}/whole", *feeds)
    loads = sorted({r[0] for f in feeds for r in f.select("_loaded_at").distinct().collect()})
    for part in (loads[: len(loads) // 2], loads[len(loads) // 2:], loads[:1]):
        steps = price_history.update_price_history(f"{tmp_path}/steps", *(f.where(F.col("_loaded_at").isin(part)) for f in feeds))
    assert whole.exceptAll(steps).count() == steps.exceptAll(whole).count() == 0


def test_file_correction_restates_its_months_only(spark, tmp_path):
    rows = [("a", "UK", "x", "2023-01-02", 10.0, 1, "1.csv", instant(1)), ("a", "UK", "x", "2023-02-02", -5.0, 1, "2.csv", instant(2)),
            ("a", "UK", "x", "2023-01-09", 1.0, 1, "2.csv", instant(2)), ("b", None, "x", "NA", 7.0, None, "1.csv", instant(1))]
    sales = spark.createDataFrame(rows, f"{SALES}, _source_file string, _loaded_at timestamp")
    paths = [f"{tmp_path}/{name}" for name in ("sales", "totals", "log")]
    corrections.store_files(sales, paths[0])
    corrections.store_totals(sales, paths[1])
    fixed = sales.where("date = '2023-01-09'").withColumn("amount", F.lit(4.0))
    for delivery in (1, 2):
        totals = {tuple(r) for r in corrections.correct_file(fixed, "2.csv", *paths).collect()}
        assert totals == {("UK", "2023-01", 2, 14.0, 2, True), (None, None, 1, 7.0, None, False)}
        assert read_log(spark, paths[2]).count() == delivery
        assert corrections.read_sales(spark, paths[0]).count() == 3
    with pytest.raises(ValueError):
        corrections.correct_file(fixed, "3.csv", *paths)


def test_combinations_of_few_products(spark):
    schema = "ingredients_list string, rank double, price bigint"
    rows = [("Water,Salt,water", 4.0, 10), ("salt,WATER", float("nan"), None), ("oil,wax", None, 5), (None, 1.0, 1)]
    products = spark.createDataFrame(rows, schema)
    found = {tuple(r.ingredients): tuple(r)[1:] for r in launches.ingredient_combinations(products, percent=50).collect()}
    assert found == {("salt", "water"): (2, 2.0, 4.0, 10.0)}
    assert launches.ingredient_combinations(products.limit(0)).count() == 0
