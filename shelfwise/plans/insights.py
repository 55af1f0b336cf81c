"""Ingredient, price and rating analyses over the unified product mart.

Every analysis starts from the mart's rows and the tokens of their cleaned
ingredient lists. Counting "once per mart row" uses per-row array functions
(``array_distinct``, ``array_position``) instead of row keys, so each
analysis is one scan plus one partially-aggregated shuffle on its group keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..catalog import Tables
from ..functions.text import ingredient_tokens, leading_word
from ..operators.joins import UNKNOWN_BRAND, brand_pattern_join, substring_pairs
from ..operators.ranking import top_k_per_group
from ..session import fresh_work_dir
from . import models

POSITION_COLUMNS = (
    "product_name", "brand", "product_type", "price", "rank", "dry", "oily", "sensitive", "source",
)

SKIN_TYPES = ("dry", "oily", "sensitive")


def with_tokens(mart: DataFrame) -> DataFrame:
    """Mart rows with ``tokens``, the kept ingredient tokens in list order."""
    return mart.withColumn("tokens", ingredient_tokens("ingredients_list"))


def ingredient_positions(mart: DataFrame) -> DataFrame:
    """One row per mart row and kept token, numbered from 1 in list order."""
    tok = with_tokens(mart)
    return tok.select(
        *POSITION_COLUMNS,
        F.posexplode("tokens").alias("_pos", "ingredient"),
        F.size("tokens").cast("int").alias("n_ingredients"),
    ).select(
        *POSITION_COLUMNS, "ingredient", (F.col("_pos") + 1).cast("int").alias("position"), "n_ingredients"
    )


def distinct_ingredients(mart: DataFrame, *keep: str) -> DataFrame:
    """One row per mart row and distinct token, with the ``keep`` columns."""
    tok = with_tokens(mart)
    return tok.select(*keep, F.explode(F.array_distinct("tokens")).alias("ingredient"))


def _mean_price() -> Column:
    """Mean price from the exact decimal sum, so that it doesn't depend on the order of rows."""
    return F.try_divide(F.sum("price").cast("double"), F.count("price"))


def _price_double(c: str = "price") -> Column:
    return F.col(c).cast("double")


def premium_ingredients(mart: DataFrame, min_products: int = 5, k: int = 10) -> DataFrame:
    """Per source, the k ingredients whose products cost most against the source mean."""
    per = distinct_ingredients(mart, "source", "price").groupBy("source", "ingredient").agg(
        F.count(F.lit(1)).alias("n_products"), _mean_price().alias("mean_price")
    )
    # One row per source tag, so the broadcast is bounded by the number of catalogs.
    source_means = mart.groupBy("source").agg(_mean_price().alias("source_mean"))
    scored = (
        per.where(F.col("n_products") >= min_products)
        .join(F.broadcast(source_means), "source")
        .withColumn("ratio", F.try_divide(F.col("mean_price"), F.col("source_mean")))
    )
    ranked = top_k_per_group(scored, ["source"], [F.col("ratio").desc_nulls_last(), F.col("ingredient").asc()], k)
    return ranked.select("source", "ingredient", "n_products", "mean_price", "source_mean", "ratio", "rank")


def top_ingredients_by_skin_type(mart: DataFrame, min_rank: float = 4.5, k: int = 10) -> DataFrame:
    """The k commonest ingredients of well-rated cosmetics for sensitive and for oily skin."""
    rated = mart.where((F.col("source") == models.COSMETICS) & (F.col("rank").cast("double") >= min_rank))
    typed = rated.withColumn(
        "skin_type",
        F.explode(F.filter(F.array(
            F.when(F.col("sensitive") == "1", F.lit("sensitive")),
            F.when(F.col("oily") == "1", F.lit("oily")),
        ), lambda x: x.isNotNull())),
    )
    counts = distinct_ingredients(typed, "skin_type").groupBy("skin_type", "ingredient").agg(
        F.count(F.lit(1)).alias("n_products")
    )
    ranked = top_k_per_group(counts, ["skin_type"], [F.col("n_products").desc(), F.col("ingredient").asc()], k)
    return ranked.select("skin_type", "ingredient", "n_products", "rank")


def rank_by_skin_type(mart: DataFrame) -> DataFrame:
    """Product count, ranked count and mean rank per skin type, in one global aggregate."""
    cos = mart.where(F.col("source") == models.COSMETICS)
    rank = F.col("rank").cast("double")
    stats = []
    for st in SKIN_TYPES:
        flagged = F.col(st) == "1"
        stats.append(F.struct(
            F.lit(st).alias("skin_type"),
            F.count_if(flagged).cast("bigint").alias("n_products"),
            F.count_if(flagged & rank.isNotNull()).cast("bigint").alias("n_ranked"),
            F.avg(F.when(flagged, rank)).alias("mean_rank"),
        ))
    return cos.agg(F.array(*stats).alias("_s")).select(F.inline("_s"))


def named_ingredient_low_position(positions: DataFrame, min_length: int = 4) -> DataFrame:
    """Rows whose product is named after the ingredient, flagged when it sits in the list's second half."""
    named = positions.where(
        (F.char_length("ingredient") >= min_length) & F.lower("product_name").contains(F.col("ingredient"))
    )
    return named.select(
        "product_name", "brand", "source", "ingredient", "position", "n_ingredients",
        (2 * (F.col("position") - 1) >= F.col("n_ingredients")).alias("low"),
    )


def named_ingredient_mean_position(named: DataFrame) -> DataFrame:
    return named.groupBy("ingredient").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("position").alias("mean_position"),
        F.avg(F.col("position") / F.col("n_ingredients")).alias("mean_relative_position"),
        F.avg(F.col("low").cast("double")).alias("low_share"),
    )


def ingredient_frequency(mart: DataFrame) -> DataFrame:
    """Per source and ingredient: rows containing it, occurrences, mean position and share."""
    tok = with_tokens(mart)
    exploded = tok.select("source", "tokens", F.posexplode("tokens").alias("_pos", "ingredient"))
    first = (F.col("_pos") + 1) == F.array_position(F.col("tokens"), F.col("ingredient"))
    per = exploded.groupBy("source", "ingredient").agg(
        F.count_if(first).cast("bigint").alias("n_products"),
        F.count(F.lit(1)).alias("n_occurrences"),
        F.avg(F.col("_pos") + 1).alias("mean_position"),
    )
    # One row per source tag: a bounded broadcast.
    with_any = tok.where(F.size("tokens") > 0).groupBy("source").agg(F.count(F.lit(1)).alias("_rows"))
    return per.join(F.broadcast(with_any), "source").select(
        "source", "ingredient", "n_products", "n_occurrences", "mean_position",
        (F.col("n_products") / F.col("_rows")).alias("share"),
    )


def risk_ingredient_exposure(mart: DataFrame, risk: DataFrame) -> DataFrame:
    """Per source and risk ingredient: mart rows with a token containing it, and their share.

    The lookup is searched once per different token, and rows with the same list count together.
    """
    lookup = risk.select("ingrediente", "risco", F.lower("ingrediente").alias("_needle"))
    # Lists are grouped as text: arrays of tokens would be sorted in memory, several times as large.
    spark, work = mart.sparkSession, fresh_work_dir(mart.sparkSession, "risk-exposure")
    mart.groupBy("source", "ingredients_list").agg(F.count(F.lit(1)).alias("_rows")).write.parquet(f"{work}/lists")
    lists = spark.read.parquet(f"{work}/lists")
    sets = with_tokens(lists).withColumn("_set", F.sha2("ingredients_list", 256))
    placed = sets.select("source", "_set", "_rows", F.explode("tokens").alias("_token"))
    matches = substring_pairs(placed.select("_token").distinct(), "_token", lookup.select("_needle").distinct(), "_needle")
    # Stored, so that its size is known: few tokens match, and the lists needn't move to meet them.
    matches.write.parquet(f"{work}/matches")
    counts = placed.join(spark.read.parquet(f"{work}/matches"), "_token").select("source", "_set", "_rows", "_needle").distinct() \
        .groupBy("source", "_needle").agg(F.sum("_rows").alias("n_products"))
    rows = lists.groupBy("source").agg(F.sum("_rows").alias("_rows"))
    # The output has every risk row for each catalog tag, of which there are a few.
    grid = lookup.crossJoin(F.broadcast(rows))
    return grid.join(counts, ["source", "_needle"], "left").select(
        "source", "ingrediente", "risco",
        F.coalesce(F.col("n_products"), F.lit(0)).cast("bigint").alias("n_products"),
        (F.coalesce(F.col("n_products"), F.lit(0)) / F.col("_rows")).alias("share"),
    )


def unmapped_labels(mart: DataFrame, cosmetics_labels: DataFrame, skincare_labels: DataFrame) -> DataFrame:
    """Product types, per source, that no label lookup key matches once lower-cased."""
    keys = (
        cosmetics_labels.select(F.lit(models.COSMETICS).alias("_src"), F.lower("raw").alias("_key"))
        .unionByName(skincare_labels.select(F.lit(models.SKINCARE).alias("_src"), F.lower("raw").alias("_key")))
        .distinct()
    )
    cond = (mart["source"] == F.col("_src")) & (F.lower(mart["product_type"]) == F.col("_key"))
    unmapped = mart.join(keys, cond, "left_anti")
    return unmapped.groupBy("source", "product_type").agg(F.count(F.lit(1)).alias("n_products"))


def brand_price_summary(mart: DataFrame) -> DataFrame:
    return mart.groupBy("source", "brand").agg(
        F.count(F.lit(1)).alias("n_products"),
        F.count("price").alias("n_priced"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        _mean_price().alias("mean_price"),
    )


def brand_pattern_gaps(skincare_feed: DataFrame, patterns: DataFrame) -> DataFrame:
    """Leading words of names that no brand pattern resolves, with row and name counts."""
    joined = brand_pattern_join(skincare_feed.select("product_name"), patterns)
    unknown = joined.where((F.col("brand") == UNKNOWN_BRAND) & F.col("product_name").isNotNull())
    return unknown.groupBy(leading_word("product_name").alias("leading_word")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("product_name").alias("n_names")
    )


def brand_pattern_conflicts(skincare_feed: DataFrame, patterns: DataFrame) -> DataFrame:
    """Names whose matching patterns point at more than one brand, to clean up the lookup."""
    joined = brand_pattern_join(skincare_feed.select("product_name"), patterns).where(F.col("pattern").isNotNull())
    per_name = joined.groupBy("product_name").agg(
        F.array_sort(F.collect_set("brand")).alias("brands"),
        F.array_sort(F.collect_set("pattern")).alias("patterns"),
    )
    rows = skincare_feed.groupBy("product_name").agg(F.count(F.lit(1)).alias("n_rows"))
    conflicts = per_name.where(F.size("brands") > 1)
    return conflicts.join(rows, "product_name").select("product_name", "brands", "patterns", "n_rows")


def feed_overlap(cosmetics_feed: DataFrame, cosmetics_extra: DataFrame, skincare_feed: DataFrame,
                 skincare_extra: DataFrame) -> DataFrame:
    """Product keys delivered by both a base feed and its supplementary feed."""
    def counts(df, keys, alias):
        present = F.lit(True)
        for key in keys:
            present = present & F.col(key).isNotNull()
        kept = df.where(present)
        return kept.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))

    cos = counts(cosmetics_feed, ["brand", "name"], "base_rows").join(
        counts(cosmetics_extra, ["brand", "name"], "extra_rows"), ["brand", "name"]
    ).select(F.lit(models.COSMETICS).alias("source"), "brand", F.col("name").alias("product_name"),
             "base_rows", "extra_rows")
    skc = counts(skincare_feed, ["product_name"], "base_rows").join(
        counts(skincare_extra, ["product_name"], "extra_rows"), ["product_name"]
    ).select(F.lit(models.SKINCARE).alias("source"), F.lit(None).cast("string").alias("brand"),
             "product_name", "base_rows", "extra_rows")
    return cos.unionByName(skc)


def approx_distinct_ingredients(positions: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct tokens per brand from mergeable HyperLogLog sketches (exact while small)."""
    return positions.groupBy("brand").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("ingredient", lg_config_k)).cast("double").alias("est_distinct")
    )


def approx_price_quantiles(mart: DataFrame, accuracy: int = 10_000) -> DataFrame:
    priced = mart.where(F.col("price").isNotNull())
    q = F.percentile_approx(_price_double(), [0.25, 0.5, 0.75], accuracy)
    return priced.groupBy("source", "product_type").agg(
        F.count(F.lit(1)).alias("n_priced"), q.alias("_q")
    ).select(
        "source", "product_type", "n_priced",
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"),
    )


def ingredient_cooccurrence(mart: DataFrame, k: int = 10) -> DataFrame:
    """For each ingredient, its k most frequent partners within one product's list.

    Identical token sets are merged first with their multiplicity, so a product
    delivered many times expands its pairs once; the pairs of one list are
    bounded by the square of its length.
    """
    sets = with_tokens(mart).select(F.array_sort(F.array_distinct("tokens")).alias("set"))
    weighted = sets.where(F.size("set") > 1).groupBy("set").agg(F.count(F.lit(1)).alias("w"))
    # Each pair is counted in one order; only the counts are turned round.
    pairs = weighted.select("w", "set", F.posexplode("set").alias("_at", "first")).select(
        "w", "first", F.explode(F.slice("set", F.col("_at") + 2, F.size("set"))).alias("second"))
    both = F.array(*(F.struct(F.col(a).alias("ingredient"), F.col(b).alias("partner")) for a, b in (("first", "second"), ("second", "first"))))
    counts = pairs.groupBy("first", "second").agg(F.sum("w").alias("n_products")).select(F.inline(both), "n_products")
    ranked = top_k_per_group(counts, ["ingredient"], [F.col("n_products").desc(), F.col("partner").asc()], k)
    return ranked.select("ingredient", "partner", "n_products", "rank")


# Jobs over a folder of stored tables.

def _mart(spark, tables_dir):
    return models.unified_products_from(Tables(spark, tables_dir))


def ingredient_positions_job(spark, tables_dir: str) -> DataFrame:
    return ingredient_positions(_mart(spark, tables_dir))


def premium_ingredients_job(spark, tables_dir: str) -> DataFrame:
    return premium_ingredients(_mart(spark, tables_dir))


def top_ingredients_by_skin_type_job(spark, tables_dir: str) -> DataFrame:
    return top_ingredients_by_skin_type(_mart(spark, tables_dir))


def rank_by_skin_type_job(spark, tables_dir: str) -> DataFrame:
    return rank_by_skin_type(_mart(spark, tables_dir))


def named_ingredient_low_position_job(spark, tables_dir: str) -> DataFrame:
    return named_ingredient_low_position(ingredient_positions(_mart(spark, tables_dir)))


def named_ingredient_mean_position_job(spark, tables_dir: str) -> DataFrame:
    return named_ingredient_mean_position(named_ingredient_low_position(ingredient_positions(_mart(spark, tables_dir))))


def ingredient_frequency_job(spark, tables_dir: str) -> DataFrame:
    return ingredient_frequency(_mart(spark, tables_dir))


def risk_ingredient_exposure_job(spark, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return risk_ingredient_exposure(models.unified_products_from(t), t.risk_ingredients)


def unmapped_labels_job(spark, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return unmapped_labels(models.unified_products_from(t), t.cosmetics_labels, t.skincare_labels)


def brand_price_summary_job(spark, tables_dir: str) -> DataFrame:
    return brand_price_summary(_mart(spark, tables_dir))


def brand_pattern_gaps_job(spark, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return brand_pattern_gaps(t.skincare_feed, t.brand_patterns)


def brand_pattern_conflicts_job(spark, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return brand_pattern_conflicts(t.skincare_feed, t.brand_patterns)


def feed_overlap_job(spark, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return feed_overlap(t.cosmetics_feed, t.cosmetics_extra, t.skincare_feed, t.skincare_extra)


def approx_distinct_ingredients_job(spark, tables_dir: str) -> DataFrame:
    return approx_distinct_ingredients(ingredient_positions(_mart(spark, tables_dir)))


def approx_price_quantiles_job(spark, tables_dir: str) -> DataFrame:
    return approx_price_quantiles(_mart(spark, tables_dir))


def ingredient_cooccurrence_job(spark, tables_dir: str) -> DataFrame:
    return ingredient_cooccurrence(_mart(spark, tables_dir))
