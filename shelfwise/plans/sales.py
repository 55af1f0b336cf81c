"""Sales dashboard analyses over the raw sales feed and the sales mart.

Revenue is the sum of non-null, non-NaN amounts. Dates count only when
they are real days written ``yyyy-MM-dd``. Every analysis aggregates first
(partial aggregation on each task, so a product or country holding a large
share of rows is pre-summed before the shuffle) and ranks or windows only
the aggregated rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..catalog import Tables
from ..functions.dates import is_missing_date, utc_month_start, valid_day, valid_month
from ..operators.ranking import global_rank, top_k_per_group
from ..operators.sketches import heavy_hitters
from ..session import fresh_work_dir
from . import models
from .checks import DEFAULT_AS_OF

SALES_KEY_COLUMNS = ("sales_person", "country", "product", "date", "amount", "boxes_shipped")
SALES_RAW_COLUMNS = SALES_KEY_COLUMNS + ("_source_file", "_loaded_at")


def quarantine_rules():
    """Quarantine rules of the sales mart, by name (NaN prices break none)."""
    return (
        ("country_not_null", F.col("country").isNull()),
        ("product_not_null", F.col("product").isNull()),
        ("price_not_null", F.col("price").isNull()),
        ("boxes_shipped_not_null", F.col("boxes_shipped").isNull()),
        ("price_min_0", F.col("price") < 0),
        ("boxes_shipped_min_0", F.col("boxes_shipped") < 0),
    )


def revenue(amount: str = "amount") -> Column:
    """Sum of amounts that are neither null nor NaN; null when there are none."""
    return F.sum(F.when(~F.isnan(F.col(amount)), F.col(amount)))


def country_month(sales: DataFrame) -> DataFrame:
    return sales.groupBy("country", valid_month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_sales"), revenue().alias("revenue"), F.sum("boxes_shipped").alias("boxes")
    )


def top_products(sales: DataFrame, k: int = 5) -> DataFrame:
    per = sales.groupBy("country", "product").agg(revenue().alias("revenue"))
    order = [F.col("revenue").desc_nulls_last(), F.col("product").asc_nulls_last()]
    return top_k_per_group(per, ["country"], order, k).select("country", "product", "revenue", "rank")


def seller_leaderboard(sales: DataFrame) -> DataFrame:
    per = sales.groupBy("sales_person").agg(
        F.count(F.lit(1)).alias("n_sales"), revenue().alias("revenue"), F.sum("boxes_shipped").alias("boxes")
    )
    order = [F.col("revenue").desc_nulls_last(), F.col("sales_person").asc_nulls_last()]
    return global_rank(per, order).select("sales_person", "n_sales", "revenue", "boxes", "rank")


def running_total(sales: DataFrame) -> DataFrame:
    daily = sales.withColumn("day", valid_day("date")).where(F.col("day").isNotNull()).groupBy(
        "country", "day"
    ).agg(revenue().alias("revenue"))
    w = Window.partitionBy("country").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative_revenue", F.sum("revenue").over(w))


def month_over_month(sales: DataFrame) -> DataFrame:
    monthly = sales.withColumn("month", valid_month("date")).where(F.col("month").isNotNull()).groupBy(
        "product", "month"
    ).agg(revenue().alias("revenue"))
    w = Window.partitionBy("product").orderBy("month")
    prev_month = F.date_format(F.add_months(F.to_date(F.concat(F.col("month"), F.lit("-01"))), -1), "yyyy-MM")
    prev = F.when(F.lag("month").over(w) == prev_month, F.lag("revenue").over(w))
    with_prev = monthly.withColumn("prev_revenue", prev)
    growth = F.when(F.col("prev_revenue") != 0, F.col("revenue") / F.col("prev_revenue") - 1)
    return with_prev.withColumn("growth", growth)


def product_share(sales: DataFrame) -> DataFrame:
    per = sales.groupBy("country", "product").agg(revenue().alias("revenue"))
    totals = per.groupBy("country").agg(F.sum("revenue").alias("_country_revenue"))
    joined = per.join(totals, per["country"].eqNullSafe(totals["country"]), "inner").drop(totals["country"])
    return joined.select(
        "country", "product", "revenue",
        F.when(F.col("_country_revenue") != 0, F.col("revenue") / F.col("_country_revenue")).alias("share"),
    )


def price_per_box(sales: DataFrame) -> DataFrame:
    kept = sales.where(F.col("amount").isNotNull() & ~F.isnan("amount") & (F.col("boxes_shipped") > 0))
    return kept.groupBy("product").agg(
        F.count(F.lit(1)).alias("n_sales"), F.sum("amount").alias("revenue"), F.sum("boxes_shipped").alias("boxes")
    ).withColumn("price_per_box", F.col("revenue") / F.col("boxes"))


def duplicate_rows(sales: DataFrame) -> DataFrame:
    """Rows delivered more than once (all columns equal, nulls and NaN equal).

    Few rows repeat, so counting them before they are shuffled would only fill the memory of
    tasks that read many rows.
    """
    return sales.repartition(*SALES_RAW_COLUMNS).groupBy(*SALES_RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def date_anomalies(sales: DataFrame, as_of: dt.date, session_time_zone: str = "UTC") -> DataFrame:
    day = valid_day("date")
    late_before = F.add_months(utc_month_start("_loaded_at", session_time_zone), -1)
    reason = (
        F.when(is_missing_date("date"), F.lit("missing"))
        .when(day.isNull(), F.lit("unparsable"))
        .when(day > F.lit(as_of), F.lit("future"))
        .when(day < late_before, F.lit("late"))
    )
    tagged = sales.select("_source_file", reason.alias("reason")).where(F.col("reason").isNotNull())
    return tagged.groupBy("_source_file", "reason").agg(F.count(F.lit(1)).alias("n_rows"))


def late_arrivals(sales: DataFrame, session_time_zone: str = "UTC") -> DataFrame:
    """Per month of sale: rows, rows that came in a later month's file, their revenue and delay.

    A file loaded in month M covers month M - 1, so a row is late when its
    valid day falls before that month; ``max_months_late`` is the largest gap.
    """
    day = valid_day("date")
    covered = F.add_months(utc_month_start("_loaded_at", session_time_zone), -1)
    sale_month = F.trunc(day, "month")
    months_late = F.months_between(covered, sale_month).cast("int")
    dated = sales.where(day.isNotNull()).select(
        F.date_format(sale_month, "yyyy-MM").alias("month"), "amount",
        F.when(sale_month < covered, months_late).alias("_late"),
    )
    return dated.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.count("_late").alias("n_late"),
        F.sum(F.when(F.col("_late").isNotNull() & ~F.isnan("amount"), F.col("amount"))).alias("late_revenue"),
        F.max("_late").alias("max_months_late"),
    )


def quarantine(mart: DataFrame) -> DataFrame:
    """Mart rows with the sorted names of the rules they break."""
    broken = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in quarantine_rules()])
    reasons = F.array_sort(F.filter(broken, lambda x: x.isNotNull()))
    return mart.withColumn("reasons", reasons).withColumn("quarantined", F.size("reasons") > 0)


def write_quarantine(mart: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write passing rows as the mart and quarantined rows, with reasons, separately."""
    tagged = quarantine(mart)
    tagged.where(~F.col("quarantined")).select(*mart.columns).write.mode("overwrite").parquet(clean_path)
    tagged.where(F.col("quarantined")).write.mode("overwrite").parquet(quarantine_path)


# Jobs over a folder of stored tables.

def sales_country_month_job(spark, tables_dir: str) -> DataFrame:
    return country_month(Tables(spark, tables_dir).sales_feed)


def sales_top_products_job(spark, tables_dir: str) -> DataFrame:
    return top_products(Tables(spark, tables_dir).sales_feed)


def seller_leaderboard_job(spark, tables_dir: str) -> DataFrame:
    return seller_leaderboard(Tables(spark, tables_dir).sales_feed)


def sales_running_total_job(spark, tables_dir: str) -> DataFrame:
    return running_total(Tables(spark, tables_dir).sales_feed)


def sales_month_over_month_job(spark, tables_dir: str) -> DataFrame:
    return month_over_month(Tables(spark, tables_dir).sales_feed)


def sales_product_share_job(spark, tables_dir: str) -> DataFrame:
    return product_share(Tables(spark, tables_dir).sales_feed)


def sales_price_per_box_job(spark, tables_dir: str) -> DataFrame:
    return price_per_box(Tables(spark, tables_dir).sales_feed)


def sales_duplicate_rows_job(spark, tables_dir: str) -> DataFrame:
    return duplicate_rows(Tables(spark, tables_dir).sales_feed)


def sales_date_anomalies_job(spark, tables_dir: str) -> DataFrame:
    tz = spark.conf.get("spark.sql.session.timeZone")
    return date_anomalies(Tables(spark, tables_dir).sales_feed, DEFAULT_AS_OF, tz)


def sales_heavy_hitters_job(spark, tables_dir: str) -> DataFrame:
    return heavy_hitters(Tables(spark, tables_dir).sales_feed, "product", support=0.01, error=0.001)


def sales_late_arrivals_job(spark, tables_dir: str) -> DataFrame:
    tz = spark.conf.get("spark.sql.session.timeZone")
    return late_arrivals(Tables(spark, tables_dir).sales_feed, tz)


def sales_quarantine_job(spark, tables_dir: str) -> DataFrame:
    """Write the passing and quarantined mart rows, then read both back."""
    mart = models.mart_sales(models.stg_sales_data(Tables(spark, tables_dir).sales_feed))
    root = fresh_work_dir(spark, "sales_quarantine")
    write_quarantine(mart, f"{root}/mart_sales", f"{root}/mart_sales_quarantine")
    clean = spark.read.parquet(f"{root}/mart_sales").withColumn(
        "reasons", F.array().cast("array<string>")
    ).withColumn("quarantined", F.lit(False))
    return clean.unionByName(spark.read.parquet(f"{root}/mart_sales_quarantine"))
