"""Monthly revenue forecasts per product, to plan stock and launches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .sales_star import sales_clean_job

ORIGIN = dt.date(2023, 10, 1)


def revenue_forecast(sales: DataFrame, origin: dt.date = ORIGIN, horizon: int = 3, spans: tuple[int, ...] = (3, 6, 12, 24)) -> DataFrame:
    """Forecast and actual revenue of every product for ``horizon`` months from ``origin`` on.

    A forecast is the product's mean monthly revenue over the last months before
    ``origin``. How many months to take is learned: of ``spans``, the one that would
    have forecast the last ``horizon`` known months with the least absolute error over
    all products. Months without sales count as 0, so a product that is new at
    ``origin`` gets 0. Sales without product, date or price take no part.
    """
    first = origin.year * 12 + origin.month - 1
    month = F.year("date") * 12 + F.month("date") - 1
    monthly = sales.where("product is not null and date is not null and price is not null") \
        .groupBy("product", month.alias("month")).agg(F.sum("price").alias("revenue"))

    def revenue(start: int, stop: int) -> Column:
        return F.coalesce(F.sum(F.when((F.col("month") >= start) & (F.col("month") < stop), F.col("revenue"))), F.lit(0.0))

    def months(start: int) -> Column:
        return F.array(*(revenue(m, m + 1) for m in range(start, start + horizon)))

    def levels(start: int) -> Column:
        return F.array(*(revenue(start - s, start) / s for s in spans))

    products = monthly.groupBy("product").agg(
        levels(first).alias("levels"), months(first).alias("actual"),
        levels(first - horizon).alias("past_levels"), months(first - horizon).alias("past_actual"))

    def missed(i: int) -> Column:
        errors = F.transform("past_actual", lambda x: F.abs(x - F.get("past_levels", F.lit(i))))
        return F.sum(F.aggregate(errors, F.lit(0.0), lambda total, x: total + x))

    misses = products.agg(*map(missed, range(len(spans)))).first()
    best = min(range(len(spans)), key=lambda i: misses[i] or 0.0)
    names = F.array(*(F.lit(f"{m // 12}-{m % 12 + 1:02d}") for m in range(first, first + horizon)))
    return products.select("product", F.get("levels", F.lit(best)).alias("forecast"),
                           F.explode(F.arrays_zip(names.alias("month"), F.col("actual"))).alias("m")) \
        .select("product", "m.month", "forecast", "m.actual")


def sales_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_forecast(sales_clean_job(spark, tables_dir))
