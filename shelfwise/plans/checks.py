"""The declared check suites over the raw feeds and the marts, and their reports.

Raw checks only report: a failing raw check never stops a load. Mart tests
carry a severity, and only failing ``error`` tests mark a build as failed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..catalog import Tables
from ..functions.dates import valid_day
from ..operators import quality as q
from ..session import fresh_work_dir
from . import models

# Day after which a sale counts as dated in the future, unless a caller passes one.
DEFAULT_AS_OF = dt.date(2024, 1, 31)

# Raw skincare prices: a pound sign, digits, optionally a dot and one or two
# digits, and nothing after (``\z`` also rejects a final newline).
POUND_PRICE_PATTERN = "^£[0-9]+(\\.[0-9]{1,2})?\\z"

REPORT_COLUMNS = ("table_name", "check_name", "column_name", "severity", "row_count", "unexpected_count", "success")


def raw_cosmetics_checks():
    return [
        q.not_null("name"), q.not_null("label"), q.value_range("price", min_value=0),
        q.column_exists("_source_file"), q.column_exists("_loaded_at"),
    ]


def raw_skincare_checks():
    return [q.column_type("clean_ingreds", "TEXT"), q.regex("price", POUND_PRICE_PATTERN), q.not_null("product_type")]


def raw_sales_checks(as_of: dt.date):
    return [q.column_type("boxes_shipped", "INTEGER"), q.max_between("date", as_of, parse=valid_day)]


def raw_quality_report(cosmetics_feed: DataFrame, skincare_feed: DataFrame, sales_feed: DataFrame,
                       as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The ten raw checks, one report row each; the report never raises."""
    parts = [
        q.run_checks(cosmetics_feed, "cosmetics_feed", raw_cosmetics_checks()),
        q.run_checks(skincare_feed, "skincare_feed", raw_skincare_checks()),
        q.run_checks(sales_feed, "sales_feed", raw_sales_checks(as_of)),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select(*REPORT_COLUMNS)


def product_mart_checks():
    return [
        q.not_null("product_type"), q.not_null("brand"), q.not_null("product_name"), q.not_null("price"),
        q.not_null_proportion("brand", 0.95, severity=q.WARN),
        q.unique_combination(("product_name", "brand")),
        q.expression("price >= 0"),
    ]


def sales_mart_checks():
    return [
        q.not_null("country"), q.not_null("product"), q.not_null("price"), q.not_null("boxes_shipped"),
        q.value_range("price", min_value=0), q.value_range("boxes_shipped", min_value=0),
    ]


def mart_quality_report(products: DataFrame, sales: DataFrame) -> DataFrame:
    """The mart tests with their severities, one report row each."""
    a = q.run_checks(products, "mart_unified_products", product_mart_checks())
    b = q.run_checks(sales, "mart_sales", sales_mart_checks())
    return a.unionByName(b).select(*REPORT_COLUMNS)


def build_status(report: DataFrame) -> DataFrame:
    """One row: failed tests by severity, and whether they fail the build (only those of severity error do)."""
    def failures(severity: str) -> F.Column:
        return F.count_if((F.col("severity") == severity) & ~F.col("success"))
    return report.agg(failures(q.ERROR).alias("errors"), failures(q.WARN).alias("warnings"),
                      (failures(q.ERROR) > 0).alias("failed"))


def publish_report(report: DataFrame, path: str) -> DataFrame:
    """Write a report as a table and return the stored rows."""
    report.write.mode("overwrite").parquet(path)
    return report.sparkSession.read.parquet(path)


# Single-check views over the stored tables.

def not_null_by_column(df: DataFrame) -> DataFrame:
    """Null count of every column, in one scan."""
    checks = [q.not_null(c) for c in df.columns]
    report = q.run_checks(df, "table", checks)
    return report.select(
        "column_name", "row_count", F.col("unexpected_count").alias("null_count"), "success"
    )


def range_report(pairs) -> DataFrame:
    """``pairs``: (table name, DataFrame, column, min, max) instances."""
    out = None
    for table, df, column, lo, hi in pairs:
        r = q.run_checks(df, table, [q.value_range(column, lo, hi)]).select(
            "table_name", "column_name",
            F.lit(lo).cast("double").alias("min_value"), F.lit(hi).cast("double").alias("max_value"),
            "unexpected_count", "success",
        )
        out = r if out is None else out.unionByName(r)
    return out


def check_not_null_job(spark, tables_dir: str) -> DataFrame:
    return not_null_by_column(Tables(spark, tables_dir).cosmetics_feed)


def check_range_job(spark, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    cos, sales = t.cosmetics_feed, t.sales_feed
    return range_report([
        ("cosmetics_feed", cos, "price", 0, None),
        ("cosmetics_feed", cos, "rank", 0, 5),
        ("sales_feed", sales, "amount", 0, None),
        ("sales_feed", sales, "boxes_shipped", 0, None),
    ])


def check_column_exists_job(spark, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    parts = []
    for name in ("cosmetics_feed", "cosmetics_extra"):
        df = t.read(name)
        checks = [q.column_exists("_source_file"), q.column_exists("_loaded_at")]
        parts.append(q.run_checks(df.limit(0), name, checks).select("table_name", "column_name", "success"))
    return parts[0].unionByName(parts[1])


def check_column_type_job(spark, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    instances = [
        ("skincare_feed", "clean_ingreds", "TEXT"),
        ("sales_feed", "boxes_shipped", "INTEGER"),
        ("sales_feed", "date", "DATE"),
        ("sales_extra", "date", "DATE"),
    ]
    out = None
    for table, column, family in instances:
        df = t.read(table)
        r = q.run_checks(df.limit(0), table, [q.column_type(column, family)]).select(
            "table_name", "column_name", F.lit(family).alias("expected"),
            F.col("observed").alias("actual"), "success",
        )
        out = r if out is None else out.unionByName(r)
    return out


def check_regex_job(spark, tables_dir: str) -> DataFrame:
    df = Tables(spark, tables_dir).skincare_feed
    return q.run_checks(df, "skincare_feed", [q.regex("price", POUND_PRICE_PATTERN)]).select(
        "table_name", "column_name", "row_count", "unexpected_count", "success"
    )


def max_dates(sales_feed: DataFrame, sales_extra: DataFrame, as_of: dt.date) -> DataFrame:
    def one(df, table, parse):
        observed = F.max(parse(F.col("date")))
        return df.agg(
            F.lit(table).alias("table_name"), F.lit("date").alias("column_name"),
            observed.alias("observed_max"),
            F.coalesce(observed <= F.lit(as_of), F.lit(True)).alias("success"),
        )
    return one(sales_feed, "sales_feed", valid_day).unionByName(one(sales_extra, "sales_extra", lambda c: c))


def check_max_between_job(spark, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return max_dates(t.sales_feed, t.sales_extra, DEFAULT_AS_OF)


def check_not_null_proportion_job(spark, tables_dir: str) -> DataFrame:
    mart = models.unified_products_from(Tables(spark, tables_dir))
    r = q.run_checks(mart, "mart_unified_products", [q.not_null_proportion("brand", 0.95)])
    return r.select("column_name", "row_count", F.col("observed").cast("double").alias("observed"),
                    "success", "severity")


def check_unique_combination_job(spark, tables_dir: str) -> DataFrame:
    mart = models.unified_products_from(Tables(spark, tables_dir))
    return q.duplicate_groups(mart, ("product_name", "brand"))


def check_expression_job(spark, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    marts = [
        ("mart_unified_products", models.unified_products_from(t)),
        ("mart_sales", models.mart_sales(models.stg_sales_data(t.sales_feed))),
    ]
    out = None
    for table, df in marts:
        r = q.run_checks(df, table, [q.expression("price >= 0")]).select(
            "table_name", F.col("column_name").alias("expression"), "row_count", "unexpected_count", "success"
        )
        out = r if out is None else out.unionByName(r)
    return out


def raw_row_checks():
    """Row-level raw checks whose offending rows are listed."""
    return [
        ("cosmetics_feed", [q.not_null("name"), q.not_null("label"), q.value_range("price", min_value=0)]),
        ("skincare_feed", [q.not_null("product_type"), q.regex("price", POUND_PRICE_PATTERN)]),
    ]


def offending_raw_rows(tables: Tables) -> DataFrame:
    out = None
    for table, checks in raw_row_checks():
        part = q.offending_rows(tables.read(table), table, checks)
        out = part if out is None else out.unionByName(part)
    return out


def unexpected_rows_job(spark, tables_dir: str) -> DataFrame:
    """Offending raw rows, written as a table and read back."""
    rows = offending_raw_rows(Tables(spark, tables_dir))
    return publish_report(rows, fresh_work_dir(spark, "unexpected_rows") + "/unexpected_rows")


def raw_quality_report_job(spark, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    report = raw_quality_report(t.cosmetics_feed, t.skincare_feed, t.sales_feed, DEFAULT_AS_OF)
    return publish_report(report, fresh_work_dir(spark, "raw_quality_report") + "/raw_quality_report")


def mart_quality_report_job(spark, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    products = models.unified_products_from(t)
    sales = models.mart_sales(models.stg_sales_data(t.sales_feed))
    report = mart_quality_report(products, sales)
    return publish_report(report, fresh_work_dir(spark, "mart_quality_report") + "/mart_quality_report")
