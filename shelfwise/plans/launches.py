"""Analyses that help choose the next product: what sells by skin type, and how ingredients score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import Tables
from ..functions.text import tidy_text
from ..operators.joins import substring_pairs
from ..session import fresh_work_dir
from . import models
from .insights import SKIN_TYPES, with_tokens


def _number(column: str) -> Column:
    """A column as double, NaN made null."""
    value = F.col(column).cast("double")
    return F.when(~F.isnan(value), value)


def sales_by_skin_type(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue of cosmetics per skin type they suit, and of sales that match no product.

    Sales name a product but no brand. Names meet in lower case, composed and
    with single spaces; a sale's amount is split equally among the catalog rows
    of that name. Both sides are summed per name before they are joined.
    """
    def by_name(frame: DataFrame, column: str, *sums: Column) -> DataFrame:
        per_text = frame.groupBy(F.col(column).alias("_text")).agg(*sums)
        names = per_text.withColumn("_name", F.lower(tidy_text("_text")))
        columns = [c for c in per_text.columns if c != "_text"]
        return names.groupBy("_name").agg(*(F.sum(c).alias(c) for c in columns))

    flagged = [c for s in SKIN_TYPES for c in (
        F.count_if(F.col(s) == 1).alias(f"_rows_{s}"),
        F.sum(F.when(F.col(s) == 1, _number("rank"))).alias(f"_ranks_{s}"),
        F.count(F.when(F.col(s) == 1, _number("rank"))).alias(f"_ranked_{s}"))]
    sold = by_name(sales, "product", F.sum(F.coalesce(_number("amount"), F.lit(0.0))).alias("_revenue"))
    catalog = by_name(products.where(F.col("product_name").isNotNull()), "product_name", F.count(F.lit(1)).alias("_rows"), *flagged)
    matched = sold.join(catalog, "_name", "left")
    part = F.col("_revenue") / F.col("_rows")

    def row(name: str, n: Column, revenue: Column, per_product: Column, mean_rank: Column) -> Column:
        return F.struct(F.lit(name).alias("skin_type"), n.cast("bigint").alias("n_products"),
                        F.coalesce(revenue, F.lit(0.0)).alias("revenue"), per_product.alias("revenue_per_product"),
                        mean_rank.alias("mean_rank"))

    rows = []
    for s in SKIN_TYPES:
        n, revenue = F.coalesce(F.sum(f"_rows_{s}"), F.lit(0)), F.sum(part * F.col(f"_rows_{s}"))
        rows.append(row(s, n, revenue, F.try_divide(revenue, n), F.try_divide(F.sum(f"_ranks_{s}"), F.sum(f"_ranked_{s}"))))
    nothing = F.lit(None).cast("double")
    rows.append(row("unmatched", F.lit(0), F.sum(F.when(F.col("_rows").isNull(), F.col("_revenue"))), nothing, nothing))
    return matched.agg(F.array(*rows).alias("_rows")).select(F.inline("_rows"))


def launch_scorecard(products: DataFrame, risks: DataFrame) -> DataFrame:
    """Per category and ingredient: products, rating and price against the category, and listed risks.

    ``products`` has the mapped category in ``label_mapped``. A product counts once per ingredient.
    """
    rows = with_tokens(products).select(
        F.col("label_mapped").alias("category"), F.array_distinct("tokens").alias("tokens"),
        _number("rank").alias("rank"), _number("price").alias("price"))
    categories = rows.groupBy(F.col("category").alias("_category")).agg(
        F.avg("rank").alias("category_mean_rank"), F.avg("price").alias("_category_price"))
    scores = rows.select("category", "rank", "price", F.explode("tokens").alias("ingredient")) \
        .groupBy("category", "ingredient").agg(
            F.count(F.lit(1)).alias("n_products"), F.avg("rank").alias("mean_rank"), F.avg("price").alias("mean_price"))
    needles = risks.select(F.lower("ingrediente").alias("_needle"), "risco")
    listed = substring_pairs(scores.select("ingredient").distinct(), "ingredient", needles, "_needle") \
        .groupBy("ingredient").agg(F.array_sort(F.collect_set("risco")).alias("risks"))
    return scores.join(categories, F.col("category").eqNullSafe(F.col("_category"))).join(listed, "ingredient", "left").select(
        "category", "ingredient", "n_products", "mean_rank", "category_mean_rank", "mean_price",
        F.try_divide("mean_price", "_category_price").alias("price_ratio"),
        F.coalesce("risks", F.array().cast("array<string>")).alias("risks"))


def sales_by_skin_type_job(spark, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sales_by_skin_type(t.sales_feed, models.int_cosmetics_enrichment(t.cosmetics_feed, t.cosmetics_extra))


def launch_scorecard_job(spark, tables_dir: str) -> DataFrame:
    return launch_scorecard(models.int_cosmetics_pre_mart_job(spark, tables_dir), Tables(spark, tables_dir).risk_ingredients)


def _exact_mean(column: str) -> Column:
    """Mean from an exact decimal sum, so that it doesn't depend on the order of rows."""
    return F.try_divide(F.sum(F.col(column).try_cast("decimal(38,12)")).cast("double"), F.count(column))


def ingredient_combinations(products: DataFrame, percent: int = 5, largest: int = 4) -> DataFrame:
    """Sets of two to ``largest`` ingredients that at least ``percent`` of all products contain together.

    ``lift`` compares how often the ingredients meet with how often they would if
    products chose them independently. Sets grow by one ingredient at a time and
    only from sets that are frequent themselves, since no larger set is more frequent
    than its parts. Their number depends on the length of lists, not on the number
    of products.
    """
    spark = products.sparkSession
    work = fresh_work_dir(spark, "combinations")
    lists = with_tokens(products).select(
        F.coalesce(F.array_sort(F.array_distinct("tokens")), F.array().cast("array<string>")).alias("rest"),
        _number("rank").alias("rank"), _number("price").alias("price"))
    total = lists.count()

    def frequent(n: Column) -> Column:
        return 100 * n >= percent * total

    singles = lists.select(F.explode("rest").alias("ingredient")).groupBy("ingredient").agg(F.count(F.lit(1)).alias("n")) \
        .where(frequent(F.col("n"))).collect()  # at most 100 / percent times the mean length of a list
    names = F.lit([s["ingredient"] for s in singles]).cast("array<string>")
    share = F.map_from_arrays(names, F.lit([s["n"] / total for s in singles]).cast("array<double>"))

    grown = lists.select(F.array().cast("array<string>").alias("ingredients"), F.array_intersect("rest", names).alias("rest"),
                         "rank", "price")
    for size in range(1, largest + 1):
        grown = grown.select("ingredients", "rest", "rank", "price", F.posexplode("rest").alias("place", "next")).select(
            F.array_append("ingredients", F.col("next")).alias("ingredients"),
            F.slice("rest", F.col("place") + 2, F.size("rest")).alias("rest"), "rank", "price")
        if size > 1:
            grown.groupBy("ingredients").agg(F.count(F.lit(1)).alias("n_products"), _exact_mean("rank").alias("mean_rank"),
                                             F.avg("price").alias("mean_price")) \
                .where(frequent(F.col("n_products"))).write.parquet(f"{work}/size={size}")
            grown = grown.join(spark.read.parquet(f"{work}/size={size}").select("ingredients"), "ingredients")
    by_chance = F.aggregate("ingredients", F.lit(1.0), lambda product, i: product * share[i])
    return spark.read.parquet(*(f"{work}/size={size}" for size in range(2, largest + 1))).select(
        "ingredients", "n_products", (F.col("n_products") / total / by_chance).alias("lift"), "mean_rank", "mean_price")


def launch_combinations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ingredient_combinations(models.int_cosmetics_enrichment(t.cosmetics_feed, t.cosmetics_extra))
