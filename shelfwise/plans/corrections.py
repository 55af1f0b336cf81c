"""Replace single files of the stored sales and restate the monthly totals they touch.

The stored sales are partitioned by file, so a correction rewrites one
partition. The stored totals have a row per country and month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import valid_month
from ..session import setting
from ..sources.audit_log import SUCCESS, Attempt, append_attempts
from ..sources.store import read_table, replace_table
from .sales import SALES_RAW_COLUMNS, country_month

#: A task that meets more files than this sorts the rows of the others.
OPEN_FILES = 64
SALES_TYPES = ("sales_person string, country string, product string, date string, amount double, boxes_shipped bigint, "
               "_loaded_at timestamp, _source_file string")


def read_sales(spark: SparkSession, path: str) -> DataFrame:
    """The stored sales; the schema keeps file names text even where they look like numbers."""
    return spark.read.schema(SALES_TYPES).parquet(path).select(*SALES_RAW_COLUMNS)


def store_files(sales: DataFrame, path: str) -> None:
    """Write sales by file. A file that is stored already is replaced, all others stay untouched.

    A task keeps the files of up to ``OPEN_FILES`` deliveries open, else it would have to sort all its rows by file.
    """
    with setting(sales.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FILES)):
        sales.select(*SALES_RAW_COLUMNS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("_source_file").parquet(path)


def store_totals(sales: DataFrame, path: str) -> None:
    replace_table(country_month(sales).withColumn("restated", F.lit(False)), path)


def correct_file(corrected: DataFrame, file_name: str, sales_path: str, totals_path: str, log_path: str) -> DataFrame:
    """Put a file's corrected rows in place of its old ones and return the totals.

    Only months in which the old or new rows of the file lie are computed again;
    ``restated`` marks them. Each delivery adds one audit row. The totals are
    stored first: if the run stops before the file is replaced, its next
    delivery still finds the old rows and thus every month to restate.
    """
    spark = corrected.sparkSession
    corrected = corrected.where(F.col("_source_file") == file_name)
    rows = corrected.count()
    if not rows:
        raise ValueError(f"the correction has no rows of {file_name}")
    stored = read_sales(spark, sales_path)
    old = stored.where(F.col("_source_file") == file_name)
    after = stored.where(F.col("_source_file") != file_name).unionByName(corrected.select(*SALES_RAW_COLUMNS))
    month = valid_month("date")
    touched = old.unionByName(corrected.select(*SALES_RAW_COLUMNS)).select(
        F.col("country").alias("_country"), month.alias("_month")).distinct()

    def same_group(month_column):
        return F.col("country").eqNullSafe(F.col("_country")) & month_column.eqNullSafe(F.col("_month"))

    restated = country_month(after.join(touched, same_group(month), "left_semi")).withColumn("restated", F.lit(True))
    kept = read_table(spark, totals_path).join(touched, same_group(F.col("month")), "left_anti")
    replace_table(kept.withColumn("restated", F.lit(False)).unionByName(restated), totals_path)
    store_files(corrected, sales_path)
    append_attempts(spark, log_path, [
        Attempt("sales_feed", file_name, rows, SUCCESS, None, dt.datetime.now(dt.timezone.utc))])
    return read_table(spark, totals_path)
