"""Keep the stored product mart current by what each catalog load changes.

Every raw catalog row gives its mart rows by itself, so two catalogs differ in the
mart only where they differ as raw tables. A load is therefore compared with the
catalog that it replaces, and only rows that came or went pass through the models.
What they give is added to a log of changes. The mart is its first version plus the
log: rows that no load changes are not written again.

Loads that wait together are compared in one pass, so each raw row is read once,
however many loads there are. Their changes still enter the log load by load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..catalog import Tables
from ..session import fresh_work_dir
from ..sources.store import append_partitions, append_rows, read_table, replace_table
from .models import PRODUCT_COLUMNS, int_cosmetics_enrichment, int_skincare_enrichment, mart_unified_products

LOG_COLUMNS = ("loaded_at", *PRODUCT_COLUMNS, "copies_before", "copies_after")
#: What raw rows carry through the models: when their number changed, and by how much.
CHANGE = ("loaded_at", "change")


class ProductMart:
    """The stored mart under one folder, with the lookups and supplementary feeds that it is built from."""

    def __init__(self, spark: SparkSession, path: str, cosmetics_extra: DataFrame, skincare_extra: DataFrame,
                 brand_patterns: DataFrame):
        self.spark, self.path = spark, path.rstrip("/")
        self.extras = {"cosmetics_feed": cosmetics_extra, "skincare_feed": skincare_extra}
        self.brand_patterns = brand_patterns

    def build(self, feeds: dict[str, DataFrame], extras: dict[str, DataFrame], keep: tuple[str, ...] = ()) -> DataFrame:
        """Mart rows of raw feed rows and supplementary rows, with the columns ``keep`` of both."""
        return mart_unified_products(
            int_cosmetics_enrichment(feeds["cosmetics_feed"], extras["cosmetics_feed"], keep),
            int_skincare_enrichment(feeds["skincare_feed"], extras["skincare_feed"], self.brand_patterns, keep=keep), keep)

    def _no_rows(self) -> dict[str, DataFrame]:
        """Both raw feeds without rows."""
        none = {name: extra.limit(0) for name, extra in self.extras.items()}
        return none | {"skincare_feed": none["skincare_feed"].withColumn("price", F.lit(None).cast("string"))}

    def create(self) -> None:
        """Store the first version: the supplementary feeds alone."""
        first = self.build(self._no_rows(), self.extras)
        replace_table(first.groupBy(*PRODUCT_COLUMNS).agg(F.count(F.lit(1)).alias("copies")), f"{self.path}/first")
        empty = self.spark.createDataFrame([], "loaded_at timestamp").join(self._first().limit(0)).select(
            "loaded_at", *PRODUCT_COLUMNS, F.col("copies").alias("copies_before"), F.col("copies").alias("copies_after"))
        append_rows(empty, f"{self.path}/changes/load=0")

    def _first(self) -> DataFrame:
        return read_table(self.spark, f"{self.path}/first")

    def changes(self) -> DataFrame:
        """One row per load and mart row whose number of copies it changed."""
        return self.spark.read.parquet(f"{self.path}/changes").select(*LOG_COLUMNS)

    def _steps(self) -> DataFrame:
        """Mart rows with signed numbers of copies that add up to the current ones."""
        return self._first().unionByName(self.changes().select(
            *PRODUCT_COLUMNS, (F.col("copies_after") - F.col("copies_before")).alias("copies")))

    def current(self) -> DataFrame:
        """Distinct rows of the mart with their number of ``copies``."""
        return self._steps().groupBy(*PRODUCT_COLUMNS).agg(F.sum("copies").alias("copies")).where("copies > 0")

    def load(self, feeds: dict[str, DataFrame], after: dt.datetime | None = None) -> None:
        """Bring the mart up to date with every load of both feeds, in time order.

        The rows of a feed with the same ``_loaded_at`` are one load, and those of both
        feeds at one instant are taken together. If the mart has loads already, ``after`` is
        the instant of the newest, and ``feeds`` must hold each feed's newest one, for the next is
        compared with it. Loads in the log are left as they are, so a stopped run can be
        repeated. Lineage doesn't count as a difference.
        """
        logged = self.changes().select("loaded_at").distinct()
        new = F.lit(True) if after is None else F.col("loaded_at") > F.lit(after)
        differences = {name: changed_rows(feed).where(new).join(F.broadcast(logged), "loaded_at", "left_anti")
                       for name, feed in feeds.items()}
        none = {name: extra.limit(0).select("*", F.lit(None).cast("timestamp").alias("loaded_at"), F.lit(0).cast("bigint").alias("change"))
                for name, extra in self.extras.items()}
        change = self.build(differences, none, CHANGE).groupBy("loaded_at", *PRODUCT_COLUMNS).agg(F.sum("change").alias("change")) \
            .where("change != 0")
        # The stored copies have no instant and thus come first.
        earlier = self._steps().select(F.lit(None).cast("timestamp").alias("loaded_at"), *PRODUCT_COLUMNS, F.col("copies").alias("change"))
        copies = F.sum("change").over(Window.partitionBy(*PRODUCT_COLUMNS).orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, 0))
        log = earlier.unionByName(change).withColumn("copies_after", copies).where("loaded_at IS NOT NULL") \
            .withColumn("copies_before", F.col("copies_after") - F.col("change"))
        work = fresh_work_dir(self.spark, "mart-change")
        log.select(*LOG_COLUMNS).write.parquet(f"{work}/log")
        # Neighbouring ranges give few files per load, and a large load is written by many tasks.
        parts = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        self.spark.read.parquet(f"{work}/log").withColumn("load", F.unix_micros("loaded_at")) \
            .repartitionByRange(parts, "load", F.xxhash64("product_name", "ingredients_list")) \
            .write.partitionBy("load").parquet(f"{work}/loads")
        append_partitions(self.spark, f"{work}/loads", f"{self.path}/changes")


def changed_rows(feed: DataFrame) -> DataFrame:
    """Raw rows whose number a load changed: ``loaded_at``, the columns without lineage, and ``change``.

    Every row comes with its own load and goes with the next load of the feed.
    """
    columns = [c for c in feed.columns if c not in ("_source_file", "_loaded_at")]
    loads = feed.select("_loaded_at").distinct() \
        .select("_loaded_at", F.lead("_loaded_at").over(Window.orderBy("_loaded_at")).alias("_replaced_at"))  # one row per load
    steps = F.inline(F.array(F.struct(F.col("_loaded_at").alias("loaded_at"), F.lit(1).alias("change")),
                             F.struct(F.col("_replaced_at").alias("loaded_at"), F.lit(-1).alias("change"))))
    return feed.join(F.broadcast(loads), "_loaded_at").select(*columns, steps).where("loaded_at IS NOT NULL") \
        .groupBy("loaded_at", *columns).agg(F.sum("change").alias("change")).where("change != 0")


def product_mart_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay all catalog loads in time order on a stored mart, and return what each one changed."""
    t = Tables(spark, tables_dir)
    mart = ProductMart(spark, fresh_work_dir(spark, "product-mart"), t.cosmetics_extra, t.skincare_extra, t.brand_patterns)
    mart.create()
    mart.load({name: t.read(name) for name in mart.extras})
    return mart.changes()
