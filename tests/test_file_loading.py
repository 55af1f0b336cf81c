"""Files must load completely or not at all. All rows are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shelfwise.plans.learning import product_segments
from shelfwise.sources import ingest
from shelfwise.sources.audit_log import read_log

AT = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)


def test_stopped_run_keeps_finished_sources_in_the_log(spark, tmp_path, monkeypatch):
    (tmp_path / "a.csv").write_text("x\n1\n")
    (tmp_path / "b.csv").write_text("x\n2\n")
    layer = ingest.RawLayer(spark, str(tmp_path / "raw"))
    specs = [ingest.SourceSpec(table=t, file=f"{t}.csv") for t in ("a", "b")]
    load = ingest.load_source

    def stop_at_b(layer, folder, source, at):
        if source.table == "b":
            raise KeyboardInterrupt
        return load(layer, folder, source, at)

    monkeypatch.setattr(ingest, "load_source", stop_at_b)
    with pytest.raises(KeyboardInterrupt):
        ingest.run_ingestion(layer, str(tmp_path), specs, AT)
    assert [(r.table_name, r.status) for r in read_log(spark, layer.log_path).collect()] == [("a", "SUCCESS")]


def test_segments_average_prices_per_product_and_keep_every_product(spark):
    rows = [("cosmetics", "b", "two prices", 10.0, "aqua, glycerin"), ("cosmetics", "b", "two prices", 100.0, "a1, a2, a3, a4"),
            ("cosmetics", "b", "no price", None, "aqua, talc"), ("cosmetics", "b", "plain", 20.0, "talc, mica")]
    mart = spark.createDataFrame(rows, "source string, brand string, product_name string, price double, ingredients_list string") \
        .withColumn("price", F.col("price").cast("decimal(10,2)"))
    found = {r.product_name: r.mean_price for r in product_segments(mart, k=2).collect()}
    assert found == {"two prices": 55.0, "no price": None, "plain": 20.0}


def test_declared_columns_are_found_by_the_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Seller,Country,Extra,Amount\nAnn,UK,x,5\n")
    spec = ingest.SourceSpec(table="t", file="a.csv", schema="country string, seller string, amount bigint")
    spec.schema = spark.createDataFrame([], spec.schema).schema
    layer = ingest.RawLayer(spark, str(tmp_path / "raw"))
    assert ingest.load_source(layer, str(tmp_path), spec, AT).status == "SUCCESS"
    assert layer.read("t").select("country", "seller", "amount").collect() == [("UK", "Ann", 5)]
    (tmp_path / "a.csv").write_text("Seller,Nation,Amount\nBo,FR,7\n")
    refused = ingest.load_source(layer, str(tmp_path), spec, AT)
    assert refused.status == "FAILED" and "lacks country" in refused.error_message
    assert layer.read("t").count() == 1 and layer.read("t").first().seller == "Ann"
