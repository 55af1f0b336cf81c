"""How each delivered sales file differs from all files before it.

A profile says how often each value of a column occurs in a file. Profiles are
stored, so that a new file is judged against earlier ones without reading their
rows again. A broken delivery shows as values that never occurred before, as
values that are missing, or as a distribution far from the usual one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..catalog import Tables
from ..session import fresh_work_dir
from ..sources.store import append_rows

COLUMNS = ("sales_person", "country", "product")
PROFILE = "source_file string, loaded_at timestamp, column_name string, value string, n bigint"


def add_profiles(rows: DataFrame, path: str, columns: tuple[str, ...] = COLUMNS) -> None:
    """Store the profiles of all files in ``rows``; files that have one keep it."""
    spark = rows.sparkSession
    append_rows(spark.createDataFrame([], PROFILE), path)
    known = spark.read.schema(PROFILE).parquet(path).select(F.col("source_file").alias("_source_file")).distinct()
    values = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns)))
    counted = rows.join(known, "_source_file", "left_anti").select("_source_file", "_loaded_at", values.alias("v")) \
        .groupBy(F.col("_source_file").alias("source_file"), "v.column_name", "v.value") \
        .agg(F.min("_loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("n"))
    append_rows(counted.select("source_file", "loaded_at", "column_name", "value", "n"), path)


def feed_drift(profiles: DataFrame) -> DataFrame:
    """One row per file and column, comparing the file with all earlier ones.

    Files are ordered by their first load, then by name. ``n_new_rows`` counts rows
    whose value no earlier file has, ``n_missing_values`` the values of earlier files
    that this one lacks. ``drift`` is the Jensen-Shannon divergence (base 2) between
    the shares of values in this file and in all earlier ones: 0 for equal shares, 1
    if they have no value in common, null for the first file. Null is a value.

    Values that only earlier files have add half their share to the divergence, and
    these shares are what the file's own values leave of 1. So each value needs its
    running total over the files that hold it, and never meets the other files.
    """
    order = Window.partitionBy("column_name").orderBy("loaded_at", "source_file")
    earlier_files = order.rowsBetween(Window.unboundedPreceding, -1)
    files = profiles.groupBy("source_file").agg(F.min("loaded_at").alias("loaded_at"))
    earlier = Window.partitionBy("column_name", "value").orderBy("loaded_at", "source_file") \
        .rowsBetween(Window.unboundedPreceding, -1)
    sizes = profiles.groupBy("source_file", "column_name").agg(F.sum("n").alias("n_rows")).join(files, "source_file") \
        .withColumn("n_before", F.sum("n_rows").over(earlier_files))
    values = profiles.drop("loaded_at").join(files, "source_file").withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))) \
        .join(sizes.select("source_file", "column_name", "n_rows", "n_before"), ["source_file", "column_name"])
    here, there = F.col("n") / F.col("n_rows"), F.col("before") / F.col("n_before")
    middle = (here + there) / 2
    apart = here * F.log2(here / middle) + F.when(there > 0, there * F.log2(there / middle)).otherwise(0.0) - there
    known = F.col("before") > 0
    compared = values.groupBy("source_file", "loaded_at", "column_name", "n_rows", "n_before").agg(
        F.sum(F.when(known, 0).otherwise(F.col("n"))).alias("n_new_rows"),
        F.count_if(known).alias("n_known"), F.count_if(~known).alias("n_first_seen"),
        ((1 + F.sum(apart)) / 2).alias("drift"))
    return compared.select(
        "source_file", "column_name", "n_rows", "n_new_rows",
        (F.coalesce(F.sum("n_first_seen").over(earlier_files), F.lit(0)) - F.col("n_known")).alias("n_missing_values"),
        F.when(F.col("n_before").isNotNull(), F.when(F.col("drift") < 1e-9, 0.0).otherwise(F.least("drift", F.lit(1.0)))).alias("drift"))


def sales_feed_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift of the files of ``sales_feed``: profiles of all but the newest file are there when that one arrives."""
    sales, path = Tables(spark, tables_dir).sales_feed, fresh_work_dir(spark, "sales-profiles") + "/profiles"
    newest = sales.groupBy("_source_file").agg(F.min("_loaded_at").alias("at")).orderBy(F.desc("at"), F.desc("_source_file")).first()
    if newest:
        add_profiles(sales.where(F.col("_source_file") != newest["_source_file"]), path)
        sales = sales.where(F.col("_source_file") == newest["_source_file"])
    add_profiles(sales, path)
    return feed_drift(spark.read.schema(PROFILE).parquet(path))
