"""Loads, reports and published relations that build on each other. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfwise.plans import checks, flows, layers, models
from shelfwise.sources import ingest, store
from tests.oracle import _rows

AT = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
SALES = "sales_person,country,product,date,amount,boxes_shipped\n"


def _load(spark, root, landing, *lines):
    (landing / "sales.csv").write_text(SALES + "".join(f"{line}\n" for line in lines))
    return flows.ingest_and_validate(spark, str(root), str(landing), [ingest.SourceSpec("sales.csv", "sales_feed")], AT, None,
                                     checks.DEFAULT_AS_OF)[0]


def test_report_covers_feeds_that_were_never_loaded(spark, tmp_path):
    report = _load(spark, tmp_path / "wh", tmp_path, "Ann,UK,Serum,2023-01-01,5.5,2")
    found = {(r.table_name, r.check_name, r.column_name): (r.row_count, r.success) for r in report.collect()}
    assert len(found) == 10
    assert found["sales_feed", "column_type", "boxes_shipped"] == (1, True)
    assert {v for k, v in found.items() if k[0] != "sales_feed"} == {(0, False)}


def test_views_follow_their_tables(spark, tmp_path):
    root = tmp_path / "wh"
    _load(spark, root, tmp_path, "Ann,UK,Serum,2023-01-01,5.5,2")
    path = store.current_version_path(spark, ingest.RawLayer(spark, str(root)).table_path("sales_feed"))
    extra = spark.createDataFrame([], "sales_person string, country string, product string, date date, amount double, boxes_shipped bigint")
    layers.build_sales_layers(spark, str(root), {"sales_feed": path}, {"sales_extra": extra})
    view, mart = spark.table("staging.stg_sales_data"), spark.table("marts.mart_sales")
    assert view.count() == mart.count() == 1
    _load(spark, root, tmp_path, "Ann,UK,Serum,2023-01-01,5.5,2", "Bo,UK,Serum,2023-01-02,7.5,1")
    assert spark.table("staging.stg_sales_data").count() == 2
    assert spark.table("marts.mart_sales").count() == 1
    path = store.current_version_path(spark, ingest.RawLayer(spark, str(root)).table_path("sales_feed"))
    rows = spark.createDataFrame(spark.read.parquet(path).collect() * 2, spark.read.parquet(path).schema)
    rows.write.mode("overwrite").parquet(path)
    assert spark.table("staging.stg_sales_data").count() == 4


def test_second_build_stores_tables_under_its_own_root(spark, sf001, tmp_path):
    raw, extras, lookups = layers._given(spark, sf001)
    for name in ("one", "two"):
        root = str(tmp_path / name)
        mart = layers.build_product_layers(spark, root, raw, extras, lookups)
        assert all(f"/{name}/" in f for f in mart.inputFiles())
    for view, model in (("stg_cosmetics_products", models.stg_cosmetics_products_job),
                        ("stg_skincare_products", models.stg_skincare_products_job)):
        expected = model(spark, sf001)
        stored = spark.table(f"staging.{view}").select(*expected.columns)
        assert _rows(map(tuple, stored.collect())) == _rows(map(tuple, expected.collect()))


def test_failed_table_stops_only_its_readers(spark, sf001, tmp_path):
    raw, extras, lookups = layers._given(spark, sf001)
    lookups["brand_patterns"] = lookups["brand_patterns"].withColumn("pattern", F.raise_error(F.lit("unreadable patterns")))
    root = tmp_path / "wh"
    with pytest.raises(Exception, match="unreadable patterns"):
        layers.build_product_layers(spark, str(root), raw, extras, lookups)
    stored = {p.parent.name for p in root.glob("*.db/*/_SUCCESS")}
    assert stored == {"int_cosmetics_enrichment", "int_cosmetics_pre_mart"}


def test_only_errors_fail_a_build(spark):
    schema = "severity string, success boolean"
    warned = spark.createDataFrame([("warn", False), ("error", True)], schema)
    assert tuple(checks.build_status(warned).first()) == (0, 1, False)
    assert tuple(checks.build_status(warned.unionAll(spark.createDataFrame([("error", False)], schema))).first()) == (1, 1, True)
