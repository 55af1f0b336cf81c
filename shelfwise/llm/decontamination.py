"""Benchmark decontamination with a distributed positional inverted index.

An item's windows are its runs of ``WINDOW`` words (a shorter item is one
window). A first pass counts how often the items' words occur in the corpus.
Every window is then searched by its two rarest words:

1. The postings (text, place) of these words are stored as a table.
2. A place minus the word's offset in the item is where the item would start.
   Texts where both rare words of a window agree on that start are candidates.
3. Candidates are compared word by word at that start. This gives exact windows,
   and near matches, where at least half of an item's words stand in place.

Common words are never looked up unless a window has nothing rarer. All steps
are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import Tables
from ..session import fresh_work_dir
from .word_columns import broadcast_if_bounded, n_words, words

WINDOW = 13
#: A text is contaminated from one hit word in this many on.
DILUTION = 20


def item_windows(items: DataFrame) -> DataFrame:
    """One row per different word sequence: ``item`` (its hash), ``item_words``, ``item_ids`` and ``length`` of a window."""
    return items.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text").cast("string")).alias("item_words")) \
        .where(F.size("item_words") > 0).groupBy("item_words").agg(F.collect_set("item_id").alias("item_ids")) \
        .select(F.xxhash64("item_words").alias("item"), "item_words", "item_ids",
                F.least(F.size("item_words"), F.lit(WINDOW)).alias("length"))


def _corpus_words(docs: DataFrame) -> DataFrame:
    return docs.select(F.xxhash64("text").alias("text_hash"),
                       F.posexplode(words(F.col("text").cast("string"))).alias("place", "word")) \
        .select("text_hash", "place", F.xxhash64("word").alias("term"))


def rare_pairs(windows: DataFrame, frequency: DataFrame) -> DataFrame:
    """Per item its ``pairs``: the offsets of the two rarest words of each window, equal ones once."""
    placed = windows.select("item", "length", F.posexplode("item_words").alias("offset", "word")) \
        .select("item", "length", "offset", F.xxhash64("word").alias("term")).join(frequency, "term", "left") \
        .groupBy("item", "length").agg(F.array_sort(F.collect_list(F.struct(
            "offset", F.coalesce("n", F.lit(0)).alias("n")))).alias("offsets"))

    def rarest(start: Column) -> Column:
        ranked = F.array_sort(F.transform(F.slice("offsets", start + 1, F.col("length")),
                                          lambda o: F.struct(o["n"].alias("n"), o["offset"].alias("offset"))))
        return F.struct(ranked[0]["offset"].alias("a"), F.coalesce(F.get(ranked, F.lit(1)), ranked[0])["offset"].alias("b"))

    starts = F.sequence(F.lit(0), F.size("offsets") - F.col("length"))
    return placed.select("item", F.array_distinct(F.transform(starts, rarest)).alias("pairs"))


def _standing(found: Column, start: Column, item_words: Column, length: Column) -> Column:
    """Places in the text where a window of the item begins, the item starting at ``start``."""
    offsets = F.sequence(F.lit(0), F.size(item_words) - length)
    return F.transform(
        F.filter(offsets, lambda o: (start + o >= 0) & (
            F.slice(found, F.greatest(start + o, F.lit(0)) + 1, length) == F.slice(item_words, o + 1, length))),
        lambda o: start + o)


def find_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Words of every whole text that stand inside a window of a benchmark item.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (such
    words), ``item_ids`` (sorted ids, as text, of items with a window in the text),
    ``near_ids`` (items of which half the words stand in place) and
    ``contaminated`` (at least one hit word in 20). Null and empty texts have no
    words. Items without words find nothing; an item without an id counts its hits
    but is not listed; equal items are searched once. Other columns are ignored.
    """
    spark = docs.sparkSession
    work = fresh_work_dir(spark, "decontamination")
    item_windows(items).write.parquet(f"{work}/items")
    windows = spark.read.parquet(f"{work}/items")
    terms = windows.select(F.explode("item_words").alias("word")).select(F.xxhash64("word").alias("term")).distinct()
    frequency = _corpus_words(docs).join(broadcast_if_bounded(terms), "term").groupBy("term").agg(F.count("*").alias("n"))
    rare_pairs(windows, frequency).join(windows, "item").write.parquet(f"{work}/pairs")
    pairs = spark.read.parquet(f"{work}/pairs")

    anchors = pairs.select("item", F.explode("pairs").alias("p"), "item_words") \
        .select("item", F.explode(F.array("p.a", "p.b")).alias("offset"), "item_words").distinct() \
        .select("item", "offset", F.xxhash64(F.get("item_words", F.col("offset"))).alias("term"))
    searched = anchors.select("term").distinct()
    _corpus_words(docs).join(broadcast_if_bounded(searched), "term").distinct().write.parquet(f"{work}/postings")
    starts = spark.read.parquet(f"{work}/postings").join(broadcast_if_bounded(anchors), "term") \
        .groupBy("text_hash", "item", (F.col("place") - F.col("offset")).alias("start")) \
        .agg(F.collect_set("offset").alias("agreed"))
    candidates = starts.join(pairs, "item").where(F.exists("pairs", lambda p: F.array_contains("agreed", p["a"])
                                                           & F.array_contains("agreed", p["b"])))
    candidates.groupBy("text_hash").agg(F.collect_list(F.struct("item", "start")).alias("starts")) \
        .write.parquet(f"{work}/candidates")
    suspects = spark.read.parquet(f"{work}/candidates")

    # Only texts with candidates are split again; copies of a text are compared once.
    texts = docs.select(F.xxhash64("text").alias("text_hash"), F.col("text").cast("string").alias("text")) \
        .join(suspects, "text_hash").groupBy("text_hash").agg(F.first("text").alias("text"), F.first("starts").alias("starts"))
    compared = texts.select("text_hash", words(F.col("text")).alias("found"), "starts") \
        .select("text_hash", "found", F.explode("starts").alias("s")) \
        .select("text_hash", "found", "s.item", "s.start").join(broadcast_if_bounded(windows), "item")
    in_place = F.size(F.filter(F.sequence(F.lit(0), F.size("item_words") - 1), lambda o: (F.col("start") + o >= 0) & F.coalesce(
        F.get("found", F.col("start") + o) == F.get("item_words", o), F.lit(False))))
    hits = compared.select("text_hash", "item_ids", "length", (2 * in_place >= F.size("item_words")).alias("near"),
                           _standing(F.col("found"), F.col("start"), F.col("item_words"), F.col("length")).alias("at"))
    hit_words = F.flatten(F.transform("at", lambda a: F.sequence(a, a + F.col("length") - 1)))
    per_text = hits.select("text_hash", F.array_distinct(hit_words).alias("hit"), "near", "item_ids") \
        .groupBy("text_hash").agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("hit")))).cast("bigint").alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.when(F.size("hit") > 0, F.col("item_ids")))))).alias("item_ids"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.when(F.col("near"), F.col("item_ids")))))).alias("near_ids"))
    per_text.write.parquet(f"{work}/hits")
    none = F.array().cast("array<string>")
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_hash"),
                       n_words(F.col("text").cast("string")).alias("n_words")) \
        .join(spark.read.parquet(f"{work}/hits"), "text_hash", "left") \
        .withColumn("n_hit", F.coalesce("n_hit", F.lit(0))).select(
            "doc_id", "n_words", "n_hit", F.coalesce("item_ids", none).alias("item_ids"),
            F.coalesce("near_ids", none).alias("near_ids"), "text_hash",
            ((F.col("n_hit") > 0) & (DILUTION * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs``, with all its columns, without contaminated texts."""
    spark = docs.sparkSession
    path = fresh_work_dir(spark, "contaminated") + "/texts"
    # Stored first, so that Spark knows how few they are when it plans the join.
    find_contamination(docs, items).where("contaminated").select(F.col("text_hash").alias("__hash")).distinct() \
        .write.parquet(path)
    return docs.withColumn("__hash", F.xxhash64("text")).join(spark.read.parquet(path), "__hash", "left_anti") \
        .select(*docs.columns)


def decontamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contamination of ``documents`` by the items of ``benchmark``."""
    t = Tables(spark, tables_dir)
    return find_contamination(t.documents, t.benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated",
        F.size("near_ids").cast("bigint").alias("n_near"))
