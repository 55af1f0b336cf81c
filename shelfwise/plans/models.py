"""The layered catalog and sales models, from raw feeds to the two marts.

Staging models clean one raw table each; intermediate models add the
supplementary feeds, brands and labels; the marts publish one product table
and one sales table. Each model is a pure function of DataFrames, so a mart
is a single logical plan that Catalyst optimizes end to end. None of them
shuffles: the lookups are broadcast and the unions are concatenations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..catalog import Tables
from ..functions.text import clean_list_string, has_multiple_items, number_text, parse_price
from ..operators.joins import brand_pattern_join, label_mapping_join

COSMETICS = "cosmetics"
SKINCARE = "skincare"

# Columns shared by both catalogs after enrichment, in publication order.
PRODUCT_COLUMNS = (
    "product_name", "brand", "product_type", "ingredients_list", "price",
    "rank", "dry", "oily", "sensitive", "source",
)

COSMETICS_STAGED = (
    "label", "brand", "name", "price", "rank", "ingredients_list",
    "combination", "dry", "normal", "oily", "sensitive",
)

SALES_COLUMNS = ("sales_person", "country", "product", "date", "price", "boxes_shipped")


def stage_cosmetics(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean the ingredient list, keep multi-item lists, drop lineage; columns named in ``keep`` stay, here and in later models."""
    cleaned = raw.withColumn("ingredients_list", clean_list_string("ingredients"))
    return cleaned.where(has_multiple_items("ingredients_list")).select(*COSMETICS_STAGED, *keep)


def stg_cosmetics_products(cosmetics_feed: DataFrame) -> DataFrame:
    return stage_cosmetics(cosmetics_feed)


def stg_skincare_products(skincare_feed: DataFrame, lenient_prices: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean lists, parse prices and keep multi-item lists of the skincare feed.

    Prices are read leniently by default (unreadable text becomes null); with
    ``lenient_prices=False`` an unreadable price in a kept row fails the job.
    """
    cleaned = skincare_feed.withColumn("ingredients_skc_list", clean_list_string("clean_ingreds"))
    kept = cleaned.where(has_multiple_items("ingredients_skc_list"))
    return kept.select(
        "product_name", "product_type", "ingredients_skc_list",
        parse_price("price", lenient=lenient_prices).alias("price_numeric"),
        "product_url", *keep,
    )


def stg_sales_data(sales_feed: DataFrame) -> DataFrame:
    """Every raw sale, date kept as its stored text and amount renamed price."""
    return sales_feed.select(
        "sales_person", "country", "product",
        F.col("date").cast("string").alias("date"),
        F.col("amount").alias("price"),
        "boxes_shipped",
    )


def _cosmetics_products(staged: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return staged.select(
        F.col("name").alias("product_name"), "brand", F.col("label").alias("product_type"),
        "ingredients_list", "price", "rank", "dry", "oily", "sensitive",
        F.lit(COSMETICS).alias("source"), *keep,
    )


def int_cosmetics_enrichment(cosmetics_feed: DataFrame, cosmetics_extra: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Staged cosmetics plus the supplementary feed staged the same way, repeats kept."""
    base = _cosmetics_products(stage_cosmetics(cosmetics_feed, keep), keep)
    extra = _cosmetics_products(stage_cosmetics(cosmetics_extra, keep), keep)
    return base.unionByName(extra)


def _skincare_padding() -> list:
    return [
        F.lit(None).cast("double").alias("rank"),
        F.lit(None).cast("bigint").alias("dry"),
        F.lit(None).cast("bigint").alias("oily"),
        F.lit(None).cast("bigint").alias("sensitive"),
        F.lit(SKINCARE).alias("source"),
    ]


def int_skincare_enrichment(skincare_feed: DataFrame, skincare_extra: DataFrame, brand_patterns: DataFrame,
                            lenient_prices: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Staged skincare with pattern brands, plus the supplementary feed's own brands.

    A staged product gets one row per brand pattern contained in its name
    ('unknown' when none). Supplementary rows keep their stored brand and
    numeric price; only their lists are cleaned and filtered.
    """
    staged = stg_skincare_products(skincare_feed, lenient_prices, keep)
    branded = brand_pattern_join(staged, brand_patterns, "product_name").select(
        "product_name", "brand", "product_type",
        F.col("ingredients_skc_list").alias("ingredients_list"),
        F.col("price_numeric").cast("decimal(10,2)").alias("price"),
        *_skincare_padding(), *keep,
    )
    extra = (
        skincare_extra.withColumn("ingredients_list", clean_list_string("clean_ingreds"))
        .where(has_multiple_items("ingredients_list"))
        .select(
            "product_name", "brand", "product_type", "ingredients_list",
            F.col("price").cast("decimal(10,2)").alias("price"),
            *_skincare_padding(), *keep,
        )
    )
    return branded.unionByName(extra)


def int_sales_enrichment(sales_feed: DataFrame, sales_extra: DataFrame) -> DataFrame:
    """Staged sales plus the supplementary sales, dates as ``yyyy-MM-dd`` text."""
    extra = sales_extra.select(
        "sales_person", "country", "product",
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        F.col("amount").alias("price"),
        "boxes_shipped",
    )
    return stg_sales_data(sales_feed).unionByName(extra)


def int_cosmetics_pre_mart(enriched: DataFrame, cosmetics_labels: DataFrame) -> DataFrame:
    return label_mapping_join(enriched, cosmetics_labels, "product_type")


def int_skincare_pre_mart(enriched: DataFrame, skincare_labels: DataFrame, dedup_keys: bool = False) -> DataFrame:
    return label_mapping_join(enriched, skincare_labels, "product_type", dedup_keys=dedup_keys)


def conform_products(products: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cast one catalog to the mart schema: price decimal, rank and flags as text."""
    return products.select(
        "product_name", "brand", "product_type", "ingredients_list",
        F.col("price").cast("decimal(10,2)").alias("price"),
        number_text("rank").alias("rank"),
        number_text("dry").alias("dry"),
        number_text("oily").alias("oily"),
        number_text("sensitive").alias("sensitive"),
        "source", *keep,
    )


def mart_unified_products(cosmetics: DataFrame, skincare: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Both enriched catalogs in one schema, cosmetics first, repeats kept."""
    return conform_products(cosmetics, keep).unionByName(conform_products(skincare, keep))


def mart_sales(staged_sales: DataFrame) -> DataFrame:
    """Staged sales without the seller; the supplementary feed is not included."""
    return staged_sales.select("country", "product", "date", "price", "boxes_shipped")


# Builders from a folder of stored tables.

def unified_products_from(tables: Tables, lenient_prices: bool = True) -> DataFrame:
    cos = int_cosmetics_enrichment(tables.cosmetics_feed, tables.cosmetics_extra)
    skc = int_skincare_enrichment(tables.skincare_feed, tables.skincare_extra, tables.brand_patterns, lenient_prices)
    return mart_unified_products(cos, skc)


def stg_cosmetics_products_job(spark, tables_dir: str) -> DataFrame:
    return stg_cosmetics_products(Tables(spark, tables_dir).cosmetics_feed)


def stg_skincare_products_job(spark, tables_dir: str) -> DataFrame:
    return stg_skincare_products(Tables(spark, tables_dir).skincare_feed)


def stg_sales_data_job(spark, tables_dir: str) -> DataFrame:
    return stg_sales_data(Tables(spark, tables_dir).sales_feed)


def int_cosmetics_enrichment_job(spark, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return int_cosmetics_enrichment(t.cosmetics_feed, t.cosmetics_extra)


def int_skincare_enrichment_job(spark, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return int_skincare_enrichment(t.skincare_feed, t.skincare_extra, t.brand_patterns)


def int_sales_enrichment_job(spark, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return int_sales_enrichment(t.sales_feed, t.sales_extra)


def int_cosmetics_pre_mart_job(spark, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return int_cosmetics_pre_mart(int_cosmetics_enrichment(t.cosmetics_feed, t.cosmetics_extra), t.cosmetics_labels)


def int_skincare_pre_mart_job(spark, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    enriched = int_skincare_enrichment(t.skincare_feed, t.skincare_extra, t.brand_patterns)
    return int_skincare_pre_mart(enriched, t.skincare_labels)


def label_join_dedup_job(spark, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    enriched = int_skincare_enrichment(t.skincare_feed, t.skincare_extra, t.brand_patterns)
    return int_skincare_pre_mart(enriched, t.skincare_labels, dedup_keys=True)


def mart_unified_products_job(spark, tables_dir: str) -> DataFrame:
    return unified_products_from(Tables(spark, tables_dir))


def mart_sales_job(spark, tables_dir: str) -> DataFrame:
    return mart_sales(stg_sales_data(Tables(spark, tables_dir).sales_feed))
