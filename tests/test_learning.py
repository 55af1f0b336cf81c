import math

import pytest
from pyspark.sql import functions as F

from shelfwise.plans import learning


def _rows(spark, tables_dir):
    return spark.read.parquet(f"{tables_dir}/cosmetics_feed.parquet")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_regression_beats_mean_baseline(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    feed = _rows(spark, tables_dir)
    train = feed.where((F.col("price") > 0) & F.col("ingredients").isNotNull() & F.col("name").isNotNull()).where(
        ~learning.is_test_row()
    )
    base = train.agg(F.avg(F.log(F.col("price").cast("double")))).first()[0]
    got = learning.price_regression(feed).collect()
    assert got and all(r["predicted"] > 0 for r in got)
    rmse = math.sqrt(sum((math.log(r["predicted"]) - math.log(r["price"])) ** 2 for r in got) / len(got))
    rmse0 = math.sqrt(sum((base - math.log(r["price"])) ** 2 for r in got) / len(got))
    assert rmse <= 0.9 * rmse0


def _auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = 0.0
    for p in pos:
        for n in neg:
            wins += 1.0 if p > n else 0.5 if p == n else 0.0
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_classifier_auc(spark, data_root, folder):
    got = learning.sensitive_classifier(_rows(spark, f"{data_root}/{folder}")).collect()
    assert all(0.0 <= r["score"] <= 1.0 for r in got)
    assert _auc([(r["score"], r["sensitive"]) for r in got]) >= 0.65


def test_test_rows_use_crc32(spark):
    import zlib

    names = ["Rose Day Cream", "Sève Oil", "Aloe Gel 50ml"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = {r["name"]: r["t"] for r in df.select("name", learning.is_test_row().alias("t")).collect()}
    assert got == {n: zlib.crc32(n.encode("utf-8")) % 5 == 0 for n in names}


def test_segments_cover_every_priced_product(spark, sf01):
    from shelfwise.catalog import Tables
    from shelfwise.plans import models

    mart = models.unified_products_from(Tables(spark, sf01))
    seg = learning.product_segments(mart, k=6)
    rows = seg.collect()
    assert rows
    assert {r["segment"] for r in rows} <= set(range(6))
    keys = [(r["source"], r["brand"], r["product_name"]) for r in rows]
    assert len(keys) == len(set(keys))
