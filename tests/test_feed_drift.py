"""Drift of sales files. The rows built here are made up for the tests."""

import datetime as dt

import pytest

from shelfwise.plans import feed_drift as drift
from shelfwise.plans.feed_drift_sql import SALES_FEED_DRIFT_SQL
from tests.oracle import assert_same_rows

SALES = "sales_person string, country string, product string, _source_file string, _loaded_at timestamp"


def file(name, day, people):
    return [(p, "UK", "Serum", name, dt.datetime(2024, 1, day)) for p in people]


def report(spark, path):
    found = drift.feed_drift(spark.read.schema(drift.PROFILE).parquet(path)).collect()
    return {(r.source_file, r.column_name): tuple(r)[2:] for r in found}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder):
    assert_same_rows(drift.sales_feed_drift_job(spark, f"{data_root}/{folder}"), SALES_FEED_DRIFT_SQL, f"{data_root}/{folder}")


def test_later_files_change_no_earlier_row(spark, tmp_path):
    path = str(tmp_path / "profiles")
    first = file("b", 1, ["Ann", "Ann", None, "Bo"]) + file("a", 2, ["Ann", "Ann", None, "Bo"] * 2)
    drift.add_profiles(spark.createDataFrame(first, SALES), path)
    before = report(spark, path)
    assert before["b", "sales_person"] == (4, 4, 0, None)
    assert before["a", "sales_person"] == (8, 0, 0, 0.0)
    last = spark.createDataFrame(file("c", 2, ["Cy", "Cy"]) + first, SALES)
    drift.add_profiles(last, path)
    after = report(spark, path)
    assert after["c", "sales_person"] == (2, 2, 3, 1.0)
    assert after["c", "country"] == (2, 0, 0, 0.0)
    assert {k: after[k] for k in before} == before


def test_no_files(spark, tmp_path):
    spark.createDataFrame([], SALES).write.parquet(str(tmp_path / "sales_feed.parquet"))
    assert drift.sales_feed_drift_job(spark, str(tmp_path)).count() == 0
