"""Mixing sources to target weights by systematic sampling.

Every source gets a target number of words. Within a source the documents stand in
order of size, their expected copies are summed up from one random offset between 0
and 1, and a document is taken once for every integer that the running sum passes.

Most documents of a source expect equally many copies. As neighbours in the order are
of similar size, the words taken then miss the target by less than the largest of
these documents has. Larger ones, with at least ``LARGE`` of the target, expect a
whole number of copies, so chance doesn't decide about them; the others make up for
the difference. So every source comes within ``LARGE`` of its target, as far as its
documents allow.

Ranks come from a distributed range sort over (source, size), so a source that holds
most rows is spread over all tasks.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..catalog import Tables
from ..session import fresh_work_dir
from .word_columns import count_between, row_key

#: Random offsets are multiples of this, so that sums with whole expected copies stay exact.
OFFSET_STEPS = 1 << 20
#: Share of the source's target from which a document's copies are a whole number.
LARGE = 0.02
#: Such documents also hold this share of the source's words, so there are at most a thousand per source.
LEAST_LARGE = 0.001


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: dict, weights: dict, most_copies: int) -> dict:
    """Share all words among the sources by weight, none above ``most_copies`` times its own size.

    What a source cannot take is shared again among the others by weight.
    """
    targets, open_sources, left = {}, [s for s in sizes if sizes[s] > 0], sum(sizes.values())
    while open_sources:
        unit = left / math.fsum(weights[s] for s in open_sources)
        full = [s for s in open_sources if unit * weights[s] > most_copies * sizes[s]]
        if not full:
            return targets | {s: unit * weights[s] for s in open_sources} | {s: 0.0 for s in sizes if not sizes[s]}
        for s in full:
            targets[s] = float(most_copies * sizes[s])
            left -= most_copies * sizes[s]
        open_sources = [s for s in open_sources if s not in full]
    return targets | {s: 0.0 for s in sizes if not sizes[s]}


def cycling_weights(sources: list, cycle: tuple = (1, 2, 3)) -> dict:
    """Weights 1, 2, 3, 1, ... for sources in code point order, a null source last."""
    ordered = sorted((s for s in sources if s is not None), key=lambda s: [ord(c) for c in s])
    return {s: cycle[i % len(cycle)] for i, s in enumerate(ordered + [None] * (None in sources))}


def whole_copies(large: list[int], words: int, target: float, most_copies: int) -> tuple[list[int], float]:
    """Copies of each large document (sizes from the largest down), and the expected copies of the other documents.

    Each large document takes the whole number of copies that keeps the running sum
    nearest to its share. ``words`` counts the whole source.
    """
    rate, due, taken, copies = target / words if words else 0.0, 0.0, 0, []
    for size in large:
        due += rate * size
        copies.append(min(max(round((due - taken) / size), 0), most_copies))
        taken += copies[-1] * size
    rest = words - sum(large)
    return copies, min(max((target - taken) / rest, 0.0), most_copies) if rest else rate


def mix_sources(docs: DataFrame, weights=cycling_weights, most_copies: int = 3, seed: int = 20) -> DataFrame:
    """Add to every document how many copies of it the mix takes.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. ``weights`` maps the list
    of sources (null included) to a weight each; sources are a list that fits the
    driver. Returns one row per document: ``doc_id``, ``row_key`` (a hash of the
    row), ``source``, ``size`` (words), ``source_size``, ``target`` (its source's
    words in the mix) and ``copies``. Documents without words have size 0 and are
    ranked with the others. Repeated rows are sampled one by one. Further columns
    of ``docs`` are ignored. The result depends on the rows and the seed alone.
    """
    spark = docs.sparkSession
    work = fresh_work_dir(spark, "source-mix")
    counted = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "source", row_key(docs).alias("row_key"),
                        word_count(F.col("text")).alias("size"))
    order = ["source", "size", "doc_id", "row_key"]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted.repartitionByRange(parts, *order).sortWithinPartitions(*order) \
        .withColumn("part", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id()) \
        .write.parquet(f"{work}/ordered")
    ordered = spark.read.parquet(f"{work}/ordered")
    # One row per source and partition: the sources are few, and a partition holds whole ranges of them.
    pieces = ordered.groupBy("source", "part").agg(
        F.count("*").alias("rows"), F.sum("size").alias("words"), F.min("row").alias("first_row"))
    by_source = pieces.groupBy("source").agg(F.sum("words").alias("words")).collect()
    sizes = {r["source"]: r["words"] for r in by_source}
    targets = source_targets(sizes, weights(list(sizes)), most_copies)
    goals = spark.createDataFrame([(s, sizes[s], float(targets[s])) for s in sizes], "of_source string, source_size bigint, target double")
    sized = ordered.join(goals, F.col("source").eqNullSafe(F.col("of_source")))
    large = defaultdict(list)
    for r in sized.where((F.col("size") >= LARGE * F.col("target")) & (F.col("size") >= LEAST_LARGE * F.col("source_size"))
                         & (F.col("size") > 0)).select("source", "size", "row").collect():
        large[r["source"]].append((-r["size"], r["row"]))
    whole, rates = [], []
    for s in sizes:
        rows = sorted(large[s])
        copies, rate = whole_copies([-size for size, _ in rows], sizes[s], targets[s], most_copies)
        whole += [(row, n) for (_, row), n in zip(rows, copies)]
        rates.append((s, rate))
    whole = spark.createDataFrame(whole, "row bigint, whole bigint")
    rates = spark.createDataFrame(rates, "rate_source string, rate double")
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0))) \
        .join(rates, F.col("source").eqNullSafe(F.col("rate_source"))) \
        .select(F.col("source").alias("start_source"), F.col("part").alias("start_part"), "before", "first_row", "rate")
    rank = F.col("before") + F.col("row") - F.col("first_row")
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(OFFSET_STEPS)) / F.lit(OFFSET_STEPS)
    passed = F.floor(F.col("rate") * (rank + 1) + offset) - F.floor(F.col("rate") * rank + offset)
    return sized.join(starts, (F.col("part") == F.col("start_part")) & F.col("source").eqNullSafe(F.col("start_source"))) \
        .join(whole, "row", "left") \
        .select("doc_id", "row_key", "source", "size", "source_size", "target", F.coalesce("whole", passed).alias("copies"))


def take_mix(docs: DataFrame) -> DataFrame:
    """The mixed corpus: ``docs``, with all its columns, each document as often as the mix takes it."""
    copies = mix_sources(docs).groupBy(F.col("row_key").alias("__row")).agg(F.sum("copies").cast("int").alias("__copies")) \
        .where("__copies > 0")
    return docs.withColumn("__row", row_key(docs)).dropDuplicates(["__row"]).join(copies, "__row") \
        .withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies"))).select(*docs.columns)


def source_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix ``documents`` with source weights 1, 2, 3 in turn; no source above three times its size."""
    return mix_sources(Tables(spark, tables_dir).documents).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
