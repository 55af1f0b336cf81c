"""Publishing the models into layer namespaces of the session catalog.

``raw`` holds views of the stored raw feeds' files, which are listed anew by
every query; ``staging`` holds views over them, so they show later changes of
the tables they read; ``intermediate`` and ``marts`` hold stored tables, each written once
and read back by the layers above it. Tables that don't read each other are
built at the same time. Publishing again replaces every
relation and never appends.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import Tables
from ..session import fresh_work_dir
from ..sources.ingest import RawLayer
from ..sources.store import current_version_path
from . import models

RAW, STAGING, INTERMEDIATE, MARTS = "raw", "staging", "intermediate", "marts"

# Cleaning rules of the staging models, as Spark SQL (the same rules as
# ``shelfwise.functions.text``; the tests compare the views with the models).
_CLEAN = r"regexp_replace(translate({c}, '[]\'*.', ''), ',[ \\t\\n\\r\\f\\x0B]+', ',')"
_MULTI = "coalesce(instr({c}, ',') > 1, false)"
_DIGITS = r"regexp_replace({c}, '[^0-9.]', '')"
_PRICE = (
    "CASE WHEN {d} IS NULL THEN NULL WHEN NOT ({d} RLIKE '[0-9]') OR {d} RLIKE '\\\\..*\\\\.' THEN NULL "
    "ELSE try_cast({d} AS DECIMAL(10,2)) END"
)

STG_COSMETICS_PRODUCTS_VIEW = (
    "SELECT label, brand, name, price, rank, {clean} AS ingredients_list, combination, dry, normal, oily, sensitive "
    "FROM {src} WHERE {multi}"
).format(clean=_CLEAN.format(c="ingredients"), multi=_MULTI.format(c=_CLEAN.format(c="ingredients")), src="{src}")

STG_SKINCARE_PRODUCTS_VIEW = (
    "SELECT product_name, product_type, {clean} AS ingredients_skc_list, {price} AS price_numeric, product_url "
    "FROM {src} WHERE {multi}"
).format(
    clean=_CLEAN.format(c="clean_ingreds"),
    price=_PRICE.format(d=_DIGITS.format(c="price")),
    multi=_MULTI.format(c=_CLEAN.format(c="clean_ingreds")),
    src="{src}",
)

STG_SALES_DATA_VIEW = (
    "SELECT sales_person, country, product, CAST(date AS STRING) AS date, amount AS price, boxes_shipped FROM {src}"
)


def ensure_layers(spark: SparkSession, root: str) -> None:
    """Create the layer namespaces when absent."""
    for layer in (RAW, STAGING, INTERMEDIATE, MARTS):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{root.rstrip('/')}/{layer}.db'")


def register_raw(spark: SparkSession, table: str, path: str) -> str:
    """Point ``raw.<table>`` at stored Parquet files (the files are not copied)."""
    return publish_view(spark, RAW, table, f"SELECT * FROM parquet.`{path}`")


def follow_loads(layer: RawLayer, tables: list[str]) -> None:
    """Point ``raw.<table>`` at the newest version of each loaded table."""
    ensure_layers(layer.spark, layer.root)
    for table in tables:
        register_raw(layer.spark, table, current_version_path(layer.spark, layer.table_path(table)))


def publish_view(spark: SparkSession, layer: str, name: str, sql: str) -> str:
    full = f"{layer}.{name}"
    spark.sql(f"CREATE OR REPLACE VIEW {full} AS {sql}")
    return full


def publish_table(df: DataFrame, root: str, layer: str, name: str) -> DataFrame:
    """Store a relation under ``root``, wherever an earlier build of the session kept its own."""
    full = f"{layer}.{name}"
    df.write.mode("overwrite").option("path", f"{root.rstrip('/')}/{layer}.db/{name}").saveAsTable(full)
    return df.sparkSession.table(full)


#: A relation's builder and the names of the relations it takes, in order.
Steps = dict[str, tuple[Callable[..., DataFrame], tuple[str, ...]]]


def build_together(steps: Steps, threads: int = 4) -> dict[str, DataFrame]:
    """Build relations side by side, each once those it reads are there.

    ``steps`` lists relations after the ones they read. A relation that fails
    stops only those that read it; its error is raised once all others are built.
    """
    running: dict[str, Future] = {}
    with ThreadPoolExecutor(threads) as pool:
        for name, (build, reads) in steps.items():
            inputs = [running[r] for r in reads]
            running[name] = pool.submit(lambda build=build, inputs=inputs: build(*(i.result() for i in inputs)))
    return {name: result.result() for name, result in running.items()}


def _stored(root: str, layer: str, name: str, model: Callable[..., DataFrame], *given: DataFrame) -> Callable[..., DataFrame]:
    """A builder that stores what a model makes of the relations it reads and of given tables."""
    return lambda *inputs: publish_table(model(*inputs, *given), root, layer, name)


def product_steps(spark: SparkSession, root: str, raw_paths: dict[str, str], extras: dict[str, DataFrame],
                  lookups: dict[str, DataFrame]) -> Steps:
    """Publish the product views and say how the stored product tables are built on them."""
    ensure_layers(spark, root)
    cos_raw = register_raw(spark, "cosmetics_feed", raw_paths["cosmetics_feed"])
    skc_raw = register_raw(spark, "skincare_feed", raw_paths["skincare_feed"])
    publish_view(spark, STAGING, "stg_cosmetics_products", STG_COSMETICS_PRODUCTS_VIEW.format(src=cos_raw))
    publish_view(spark, STAGING, "stg_skincare_products", STG_SKINCARE_PRODUCTS_VIEW.format(src=skc_raw))
    cos, skc = "int_cosmetics_enrichment", "int_skincare_enrichment"
    return {
        cos: (_stored(root, INTERMEDIATE, cos, models.int_cosmetics_enrichment, spark.table(cos_raw),
                      extras["cosmetics_extra"]), ()),
        skc: (_stored(root, INTERMEDIATE, skc, models.int_skincare_enrichment, spark.table(skc_raw),
                      extras["skincare_extra"], lookups["brand_patterns"]), ()),
        "mart_unified_products": (_stored(root, MARTS, "mart_unified_products", models.mart_unified_products), (cos, skc)),
        "int_cosmetics_pre_mart": (_stored(root, INTERMEDIATE, "int_cosmetics_pre_mart", models.int_cosmetics_pre_mart,
                                           lookups["cosmetics_labels"]), (cos,)),
        "int_skincare_pre_mart": (_stored(root, INTERMEDIATE, "int_skincare_pre_mart", models.int_skincare_pre_mart,
                                          lookups["skincare_labels"]), (skc,)),
    }


def sales_steps(spark: SparkSession, root: str, raw_paths: dict[str, str], extras: dict[str, DataFrame]) -> Steps:
    """Publish the sales view and say how the stored sales tables are built."""
    ensure_layers(spark, root)
    sales_raw = register_raw(spark, "sales_feed", raw_paths["sales_feed"])
    staged = spark.table(publish_view(spark, STAGING, "stg_sales_data", STG_SALES_DATA_VIEW.format(src=sales_raw)))
    return {
        "int_sales_enrichment": (_stored(root, INTERMEDIATE, "int_sales_enrichment", models.int_sales_enrichment,
                                         spark.table(sales_raw), extras["sales_extra"]), ()),
        "mart_sales": (_stored(root, MARTS, "mart_sales", models.mart_sales, staged), ()),
    }


def build_product_layers(spark: SparkSession, root: str, raw_paths: dict[str, str], extras: dict[str, DataFrame],
                         lookups: dict[str, DataFrame]) -> DataFrame:
    """Publish the product models from staging to mart; returns the stored mart."""
    return build_together(product_steps(spark, root, raw_paths, extras, lookups))["mart_unified_products"]


def build_sales_layers(spark: SparkSession, root: str, raw_paths: dict[str, str], extras: dict[str, DataFrame]) -> DataFrame:
    """Publish the sales models; the supplementary feed reaches only the enriched table."""
    return build_together(sales_steps(spark, root, raw_paths, extras))["mart_sales"]


PUBLISHED = (
    (STAGING, "stg_cosmetics_products", "view"),
    (STAGING, "stg_skincare_products", "view"),
    (STAGING, "stg_sales_data", "view"),
    (INTERMEDIATE, "int_cosmetics_enrichment", "table"),
    (INTERMEDIATE, "int_skincare_enrichment", "table"),
    (INTERMEDIATE, "int_sales_enrichment", "table"),
    (INTERMEDIATE, "int_cosmetics_pre_mart", "table"),
    (INTERMEDIATE, "int_skincare_pre_mart", "table"),
    (MARTS, "mart_unified_products", "table"),
    (MARTS, "mart_sales", "table"),
)


def published_relations(spark: SparkSession) -> DataFrame:
    """One row per published relation with its kind and row count."""
    out = None
    for layer, name, kind in PUBLISHED:
        part = spark.table(f"{layer}.{name}").agg(
            F.lit(layer).alias("layer"), F.lit(name).alias("relation"), F.lit(kind).alias("kind"),
            F.count(F.lit(1)).alias("row_count"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def _given(spark, tables_dir):
    t = Tables(spark, tables_dir)
    raw_paths = {n: t.path(n) for n in ("cosmetics_feed", "skincare_feed", "sales_feed")}
    extras = {n: t.read(n) for n in ("cosmetics_extra", "skincare_extra", "sales_extra")}
    lookups = {n: t.read(n) for n in ("brand_patterns", "cosmetics_labels", "skincare_labels")}
    return raw_paths, extras, lookups


def product_mart_build_job(spark, tables_dir: str) -> DataFrame:
    raw_paths, extras, lookups = _given(spark, tables_dir)
    return build_product_layers(spark, fresh_work_dir(spark, "layers"), raw_paths, extras, lookups)


def sales_mart_build_job(spark, tables_dir: str) -> DataFrame:
    raw_paths, extras, _ = _given(spark, tables_dir)
    return build_sales_layers(spark, fresh_work_dir(spark, "layers"), raw_paths, extras)


def layer_materialize_job(spark, tables_dir: str) -> DataFrame:
    raw_paths, extras, lookups = _given(spark, tables_dir)
    root = fresh_work_dir(spark, "layers")
    build_together(product_steps(spark, root, raw_paths, extras, lookups) | sales_steps(spark, root, raw_paths, extras))
    return published_relations(spark)
