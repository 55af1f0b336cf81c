"""Models learned from ingredient lists with Spark ML.

Features are the ingredient tokens of a product's cleaned list, hashed into
a fixed-width sparse vector (no vocabulary pass, so the feature step is a
plain map over partitions). Rows are split into training and test sets by
the CRC-32 of the product name, so a name always lands on the same side and
the split needs no shuffle. Fitting is Spark ML's distributed optimizers.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, Normalizer, StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..catalog import Tables
from ..functions.text import clean_list_string, ingredient_tokens
from . import insights, models

NUM_FEATURES = 1 << 18


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn("tokens", ingredient_tokens(clean_list_string("ingredients")))


def is_test_row(name_col: str = "name") -> F.Column:
    """Held-out rows: CRC-32 of the UTF-8 name divisible by 5."""
    return F.crc32(F.col(name_col).cast("binary")) % 5 == 0


def _hashing() -> HashingTF:
    return HashingTF(inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES, binary=True)


def price_regression(cosmetics_feed: DataFrame, reg_param: float = 0.05) -> DataFrame:
    """Fit log(price) on training rows; predict prices of the held-out rows."""
    rows = _with_features(
        cosmetics_feed.where((F.col("price") > 0) & F.col("ingredients").isNotNull() & F.col("name").isNotNull())
    ).withColumn("label", F.log(F.col("price").cast("double"))).withColumn("_test", is_test_row())
    model = Pipeline(stages=[
        _hashing(),
        LinearRegression(featuresCol="features", labelCol="label", regParam=reg_param, elasticNetParam=0.0,
                         maxIter=50),
    ]).fit(rows.where(~F.col("_test")))
    scored = model.transform(rows.where(F.col("_test")))
    return scored.select("name", "brand", F.col("price").cast("double").alias("price"),
                         F.exp("prediction").alias("predicted"))


def sensitive_classifier(cosmetics_feed: DataFrame, reg_param: float = 0.02) -> DataFrame:
    """Fit P(sensitive = 1 | ingredients) on training rows; score the held-out rows.

    All tokens take part, hashed to 262,144 columns; an L1 penalty keeps the few
    that carry the signal, such as fragrances against soothing extracts.
    """
    rows = _with_features(
        cosmetics_feed.where(F.col("ingredients").isNotNull() & F.col("sensitive").isin(0, 1)
                             & F.col("name").isNotNull())
    ).withColumn("label", F.col("sensitive").cast("double")).withColumn("_test", is_test_row())
    model = Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=1 << 18, binary=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, elasticNetParam=1.0,
                           maxIter=100),
    ]).fit(rows.where(~F.col("_test")))
    scored = model.transform(rows.where(F.col("_test")))
    return scored.select("name", "brand", "sensitive", vector_to_array("probability")[1].alias("score"))


def product_segments(mart: DataFrame, k: int = 8, seed: int = 7, width: int = 1024) -> DataFrame:
    """Cluster products (distinct catalog, brand and name) by ingredient profile and price.

    A product's profile is the TF-IDF of all its distinct tokens, hashed to
    ``width`` columns (k-means centres are dense) and L2-normalized, next to its
    standardized log mean price. A product without a positive price stands at
    the usual price. Every product gets a segment.
    Returns the product key, mean price, token count and segment.
    """
    key = ["source", "brand", "product_name"]
    tok = insights.with_tokens(mart)
    # Prices are averaged over a product's rows, not over its tokens.
    products = tok.groupBy(*key).agg(
        F.array_distinct(F.flatten(F.collect_set("tokens"))).alias("tokens"),
        F.avg(F.when(F.col("price") > 0, F.col("price").cast("double"))).alias("mean_price"))
    usual = products.agg(F.avg(F.log("mean_price"))).first()[0] or 0.0
    products = products.withColumn("log_price", F.array(F.coalesce(F.log("mean_price"), F.lit(usual))))
    # Several estimators pass over the products; a checkpoint in the shared
    # folder keeps them from recomputing the mart and cuts the lineage.
    products = products.withColumn("log_price_vec", array_to_vector("log_price")).checkpoint()
    pipeline = Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=width, binary=True),
        IDF(inputCol="tf", outputCol="tfidf"),
        Normalizer(inputCol="tfidf", outputCol="profile", p=2.0),
        StandardScaler(inputCol="log_price_vec", outputCol="price_scaled", withMean=True, withStd=True),
        VectorAssembler(inputCols=["profile", "price_scaled"], outputCol="features"),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed, maxIter=20),
    ])
    model = pipeline.fit(products)
    return model.transform(products).select(
        "source", "brand", "product_name", "mean_price", F.size("tokens").alias("n_tokens"),
        F.col("segment").cast("int").alias("segment"),
    )


def price_ingredient_regression_job(spark, tables_dir: str) -> DataFrame:
    return price_regression(Tables(spark, tables_dir).cosmetics_feed)


def skin_type_classifier_job(spark, tables_dir: str) -> DataFrame:
    return sensitive_classifier(Tables(spark, tables_dir).cosmetics_feed)


def product_segments_kmeans_job(spark, tables_dir: str) -> DataFrame:
    return product_segments(models.unified_products_from(Tables(spark, tables_dir)))
