"""Analyses of the load audit log: attempts by status and each table's latest load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..catalog import Tables

SUCCESS = "SUCCESS"


def ingestion_summary(log: DataFrame) -> DataFrame:
    return log.groupBy("table_name", "status").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.sum("rows_loaded").alias("rows_loaded_total"),
        F.max("loaded_at").alias("last_attempt_at"),
    )


def latest_status(log: DataFrame) -> DataFrame:
    """Per table: its latest attempt, its latest success, and attempts since then.

    Two partially-aggregated passes: the first finds each table's latest
    attempt and success, the second counts the attempts after that success
    (its input joined to the one-row-per-table summary).
    """
    latest = log.groupBy("table_name").agg(
        F.max_by(F.struct("status", "rows_loaded", "loaded_at"), F.struct("loaded_at", "id")).alias("_last"),
        F.max(F.when(F.col("status") == SUCCESS, F.col("loaded_at"))).alias("last_success_at"),
    )
    since = log.join(latest.select("table_name", "last_success_at"), "table_name").groupBy("table_name").agg(
        F.count_if(F.col("last_success_at").isNull() | (F.col("loaded_at") > F.col("last_success_at")))
        .cast("bigint").alias("attempts_since_success")
    )
    return latest.join(since, "table_name").select(
        "table_name",
        F.col("_last.status").alias("last_status"),
        F.col("_last.rows_loaded").alias("last_rows_loaded"),
        F.col("_last.loaded_at").alias("last_loaded_at"),
        "last_success_at",
        "attempts_since_success",
    )


def ingestion_summary_job(spark, tables_dir: str) -> DataFrame:
    return ingestion_summary(Tables(spark, tables_dir).ingestion_log)


def ingest_latest_status_job(spark, tables_dir: str) -> DataFrame:
    return latest_status(Tables(spark, tables_dir).ingestion_log)
