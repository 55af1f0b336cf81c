"""End-to-end flows: load and validate, then build and test both marts.

These sequence distributed jobs; every step's rows stay in Spark.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources import ingest
from ..sources.store import current_version_path, read_table, replace_table
from . import checks, layers

RAW_FEEDS = ("cosmetics_feed", "skincare_feed", "sales_feed")


def publish(df: DataFrame, root: str, name: str) -> DataFrame:
    path = f"{root.rstrip('/')}/reports/{name}"
    replace_table(df, path)
    return read_table(df.sparkSession, path)


def ingest_and_validate(spark: SparkSession, root: str, landing_dir: str, catalog, loaded_at: dt.datetime,
                        reference_rows: DataFrame | None, as_of: dt.date, raise_on_failure: bool = True):
    """Load all sources, wait for the loaded tables, then report the raw checks.

    Failing checks never fail the run; a FAILED source does, after the report
    is published. Returns (report, ingestion result).
    """
    layer = ingest.RawLayer(spark, root)
    result = ingest.run_ingestion(layer, landing_dir, catalog, loaded_at, reference_rows)
    ingest.wait_until_visible(layer, result.loaded_tables)
    layers.follow_loads(layer, result.loaded_tables)
    # A feed that was never loaded has no columns, so its checks are reported as failed.
    absent = spark.createDataFrame([], T.StructType([]))
    raw = {t: layer.read(t) if layer.exists(t) else absent for t in RAW_FEEDS}
    report = publish(checks.raw_quality_report(raw["cosmetics_feed"], raw["skincare_feed"], raw["sales_feed"], as_of),
                     root, "raw_quality_report")
    if raise_on_failure:
        result.raise_if_failed()
    return report, result


def full_refresh(spark: SparkSession, root: str, landing_dir: str, catalog, loaded_at: dt.datetime,
                 reference_rows: DataFrame | None, extras: dict, lookups: dict, as_of: dt.date,
                 raise_on_failure: bool = True) -> DataFrame:
    """Load, check raw tables, build both marts over the fresh raw tables, test the marts.

    A FAILED load stops the flow before the build (only raw rows are
    reported); failing checks never stop it. ``reports/build_status`` says whether
    the build counts as failed, which only failed tests of severity error bring about.
    """
    raw_report, result = ingest_and_validate(spark, root, landing_dir, catalog, loaded_at, reference_rows, as_of,
                                             raise_on_failure=False)
    rows = raw_report.select(F.lit("raw").alias("stage"), *raw_report.columns)
    if result.failed:
        if raise_on_failure:
            result.raise_if_failed()
        return rows
    layer = ingest.RawLayer(spark, root)
    raw_paths = {t: current_version_path(spark, layer.table_path(t)) for t in RAW_FEEDS}
    built = layers.build_together(layers.product_steps(spark, root, raw_paths, extras, lookups)
                                  | layers.sales_steps(spark, root, raw_paths, extras))
    products, sales = built["mart_unified_products"], built["mart_sales"]
    mart_report = publish(checks.mart_quality_report(products, sales), root, "mart_quality_report")
    publish(checks.build_status(mart_report), root, "build_status")
    return rows.unionByName(mart_report.select(F.lit("mart").alias("stage"), *mart_report.columns))
