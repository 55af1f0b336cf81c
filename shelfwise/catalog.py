"""Access to the stored input tables of one data folder.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``).
``Tables`` reads them lazily, so a job touches only what it uses and every
filter and projection is pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_FEEDS = ("cosmetics_feed", "skincare_feed", "sales_feed")
EXTRA_FEEDS = ("cosmetics_extra", "skincare_extra", "sales_extra")
LOOKUPS = ("brand_patterns", "cosmetics_labels", "skincare_labels", "risk_ingredients")


class Tables:
    """Lazy reader of the tables in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)
