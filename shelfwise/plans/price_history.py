"""A dated history of product prices, kept while each load replaces the raw catalogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..catalog import Tables
from ..functions.text import parse_price_lenient
from ..session import fresh_work_dir
from ..sources.store import read_table, replace_table, table_exists
from .models import COSMETICS, SKINCARE

PRODUCT_KEY = ("source", "brand", "product_name")


def load_prices(cosmetics_feed: DataFrame, skincare_feed: DataFrame) -> DataFrame:
    """Each product's lowest price in each load (the rows of a feed with one load time)."""
    cosmetics = cosmetics_feed.select(
        F.lit(COSMETICS).alias("source"), "brand", F.col("name").alias("product_name"),
        F.col("price").cast("decimal(10,2)").alias("price"), F.col("_loaded_at").alias("valid_from"))
    skincare = skincare_feed.select(
        F.lit(SKINCARE).alias("source"), F.lit(None).cast("string").alias("brand"), "product_name",
        parse_price_lenient("price").alias("price"), F.col("_loaded_at").alias("valid_from"))
    return cosmetics.unionByName(skincare).groupBy(*PRODUCT_KEY, "valid_from").agg(F.min("price").alias("price"))


def price_versions(prices: DataFrame) -> DataFrame:
    """One row per product and price change, null being a price like any other."""
    in_time = Window.partitionBy(*PRODUCT_KEY).orderBy("valid_from")
    changed = prices.withColumn("_before", F.lag(F.struct("price")).over(in_time)).where(
        F.col("_before").isNull() | ~F.col("price").eqNullSafe(F.col("_before.price")))
    return changed.select(*PRODUCT_KEY, "price", "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"))


def update_price_history(path: str, cosmetics_feed: DataFrame, skincare_feed: DataFrame) -> DataFrame:
    """Add the loads in the raw catalogs to the stored history and return it.

    Loads must be added in time order, one by one or many together. One that was
    added before changes nothing, and a product that a load lacks keeps its price.
    """
    spark = cosmetics_feed.sparkSession
    prices = load_prices(cosmetics_feed, skincare_feed)
    if table_exists(spark, path):
        known = read_table(spark, path).drop("valid_to")
        prices = known.unionByName(prices).groupBy(*PRODUCT_KEY, "valid_from").agg(F.min("price").alias("price"))
    replace_table(price_versions(prices), path)
    return read_table(spark, path)


def catalog_price_history_job(spark, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return update_price_history(f"{fresh_work_dir(spark, 'price_history')}/price_history", t.cosmetics_feed, t.skincare_feed)
