"""Jobs that exercise the raw-layer writers on the stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..catalog import Tables
from ..operators.columns import add_lineage
from ..session import fresh_work_dir
from ..sources.audit_log import read_log
from ..sources.ingest import RISK_TABLE, RawLayer, load_reference_rows
from ..sources.audit_log import append_attempts
from ..sources.store import read_table, replace_table

# Instant stamped on rows loaded by the jobs below.
RUN_INSTANT = dt.datetime(2024, 2, 1, 6, 0, 0, tzinfo=dt.timezone.utc)


def overwrite_with(first: DataFrame, second: DataFrame, path: str) -> DataFrame:
    """Store ``first``, replace it with ``second``; one row with the rows written."""
    replace_table(first, path)
    n = replace_table(second, path)
    return second.sparkSession.range(1).select(F.lit(n).cast("bigint").alias("rows_written"))


def table_overwrite_job(spark, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return overwrite_with(t.cosmetics_feed, t.cosmetics_extra, fresh_work_dir(spark, "table_overwrite") + "/table")


def risk_reference_load_job(spark, tables_dir: str) -> DataFrame:
    """Publish the risk reference rows as a raw table and log the load."""
    rows = Tables(spark, tables_dir).risk_ingredients.select("ingrediente", "categoria", "risco", "motivo")
    layer = RawLayer(spark, fresh_work_dir(spark, "risk_reference"))
    attempt = load_reference_rows(layer, rows, RUN_INSTANT)
    append_attempts(spark, layer.log_path, [attempt])
    return read_table(spark, layer.table_path(RISK_TABLE))


def add_lineage_job(spark, tables_dir: str) -> DataFrame:
    """Lineage of the supplementary sales; a table stored as several files names each row's own one."""
    rows = Tables(spark, tables_dir).sales_extra
    return add_lineage(rows, "sales_data_enrichment.csv", RUN_INSTANT, per_file=len(rows.inputFiles()) > 1)


def audit_rows(spark, root: str) -> DataFrame:
    return read_log(spark, RawLayer(spark, root).log_path)
