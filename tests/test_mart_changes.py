"""The stored mart after every load against a mart built afresh."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from shelfwise.catalog import Tables
from shelfwise.plans import models
from shelfwise.plans.mart_changes import PRODUCT_COLUMNS, ProductMart, product_mart_changes_job
from shelfwise.session import fresh_work_dir


def test_changes_equal_the_difference_of_whole_marts(spark, data_root):
    """On tables with nulls and repeated rows."""
    folder = f"{data_root}/odd"
    t = Tables(spark, folder)
    found = Counter()
    for r in product_mart_changes_job(spark, folder).collect():
        found[r.loaded_at, *r[1:11]] = (r.copies_before, r.copies_after)
    feeds = {"cosmetics": t.cosmetics_feed, "skincare": t.skincare_feed}
    times = {name: sorted(r[0] for r in feed.select("_loaded_at").distinct().collect()) for name, feed in feeds.items()}
    expected, before = {}, None
    for at in [None, *sorted({x for v in times.values() for x in v})]:
        newest = {name: max((x for x in v if at and x <= at), default=None) for name, v in times.items()}
        now = {name: feed.where(F.col("_loaded_at") == F.lit(newest[name])) for name, feed in feeds.items()}
        mart = models.mart_unified_products(
            models.int_cosmetics_enrichment(now["cosmetics"], t.cosmetics_extra),
            models.int_skincare_enrichment(now["skincare"], t.skincare_extra, t.brand_patterns))
        rows = Counter(map(tuple, mart.select(*PRODUCT_COLUMNS).collect()))
        if before is not None:
            expected |= {(at, *row): (before[row], rows[row]) for row in before.keys() | rows.keys() if before[row] != rows[row]}
        before = rows
    assert len(expected) > 100 and found == expected


def _catalogs(spark, n_loads):
    """Made-up catalogs: every load of either feed has one new product, and one that all loads have twice."""
    cosmetics, skincare = [], []
    for i in range(n_loads):
        at = dt.datetime(2024, 1, 1 + i, tzinfo=dt.timezone.utc)
        for name in ("always", "always", f"only {i}"):
            cosmetics.append(("Cream", "Ora", name, 5, 4.0, "aqua, talc", 1, 1, 0, 0, 1, f"c{i}.csv", at))
            skincare.append((name, "Serum", "['aqua', 'talc']", "£2.50", "u", f"s{i}.csv", at))
    return {
        "cosmetics_feed": spark.createDataFrame(cosmetics, "label string, brand string, name string, price bigint, rank double, ingredients string, "
                                                "combination bigint, dry bigint, normal bigint, oily bigint, sensitive bigint, _source_file string, _loaded_at timestamp"),
        "skincare_feed": spark.createDataFrame(skincare, "product_name string, product_type string, clean_ingreds string, price string, "
                                               "product_url string, _source_file string, _loaded_at timestamp"),
    }


def _empty_mart(spark, feeds):
    extra = {name: feed.drop("_source_file", "_loaded_at").limit(0) for name, feed in feeds.items()}
    skincare = extra["skincare_feed"].withColumn("brand", F.lit("x")).withColumn("price", F.lit(None).cast("decimal(10,2)"))
    patterns = spark.createDataFrame([("only", "Only")], "pattern string, brand string")
    mart = ProductMart(spark, fresh_work_dir(spark, "mart"), extra["cosmetics_feed"], skincare, patterns)
    mart.create()
    return mart


def test_many_loads_take_no_more_jobs_than_few(spark):
    jobs = []
    for n in (2, 12):
        feeds = _catalogs(spark, n)
        mart = _empty_mart(spark, feeds)
        spark.sparkContext.setJobGroup(f"{n} loads", "")
        mart.load(feeds)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"{n} loads")))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert mart.changes().count() == 4 + 4 * (n - 1)
        assert {(r.product_name, r.copies) for r in mart.current().collect()} == {("always", 2), (f"only {n - 1}", 1)}
    assert jobs[1] < jobs[0] * 1.5


def test_later_loads_continue_the_log(spark):
    """The third load repeats the second one, so it leaves no trace in the log."""
    feeds = {name: feed.where("day(_loaded_at) < 3") for name, feed in _catalogs(spark, 4).items()}
    again = {name: feed.where("day(_loaded_at) = 2").withColumn("_loaded_at", F.expr("_loaded_at + INTERVAL 1 DAY")) for name, feed in feeds.items()}
    last = {name: feed.where("day(_loaded_at) = 4") for name, feed in _catalogs(spark, 4).items()}
    mart = _empty_mart(spark, feeds)
    mart.load({name: feed.unionByName(again[name]) for name, feed in feeds.items()})
    for _ in range(2):  # a repeated run changes nothing more
        mart.load({name: feed.unionByName(last[name]) for name, feed in again.items()}, dt.datetime(2024, 1, 3, tzinfo=dt.timezone.utc))
        counts = {r[0].day: r[1] for r in mart.changes().groupBy("loaded_at").count().collect()}
        assert counts == {1: 4, 2: 4, 4: 4}
        assert {(r.product_name, r.copies) for r in mart.current().collect()} == {("always", 2), ("only 3", 1)}
