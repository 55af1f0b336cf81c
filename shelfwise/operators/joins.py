"""Lookup joins: brand patterns by substring, labels by case-insensitive key.

A handful of patterns is compared with every text. All other joins are
equi-joins, so Spark picks the join type from the sizes of both sides: a small
lookup is sent to every task, a large one is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN_BRAND = "unknown"

#: A pattern is looked up by its first characters, at most this many.
KEY_CHARS = 3
#: Texts with the same piece are spread over this many join keys, so a common one does not load one task.
SPREAD = 16
#: Up to this many patterns are sent to every task and tried on every text, which costs less than cutting texts up.
TRIED_PATTERNS = 200
#: Numbers of 64 bits that mark which pieces are keys of patterns; a fixed size, whatever the number of patterns.
FILTER_WORDS = 1 << 14


def _bit(piece: Column) -> Column:
    return F.pmod(F.xxhash64(piece), F.lit(64 * FILTER_WORDS)).cast("int")


def _known_keys(patterns: DataFrame, pattern_col: str) -> Column:
    """Marks of all pattern keys: bit ``_bit(key)`` is set for each of them, as an array of 64-bit numbers."""
    bit = _bit(F.substring(F.col(pattern_col), 1, KEY_CHARS))
    marks = patterns.where(F.col(pattern_col).isNotNull()).groupBy((bit / 64).cast("int").alias("word")) \
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit % 64)).alias("bits"))
    words = patterns.sparkSession.range(FILTER_WORDS).select(F.col("id").cast("int").alias("word")).join(marks, "word", "left")
    return words.agg(F.sort_array(F.collect_list(F.struct("word", F.coalesce("bits", F.lit(0).cast("bigint")).alias("bits")))).alias("m")) \
        .select("m.bits").scalar()


def _is_known(piece: Column, known: Column) -> Column:
    """Whether a piece is marked in ``known``; pieces that only share a mark pass too."""
    return F.getbit(F.get(known, (_bit(piece) / 64).cast("int")), _bit(piece) % 64) == 1


def _pieces(text: Column) -> Column:
    """Distinct pieces of a text that can be the key of a pattern; the empty piece is among them."""
    starts = F.sequence(F.lit(1), F.greatest(F.char_length(text), F.lit(1)))

    def of_length(n: int) -> Column:
        return F.transform(starts, lambda i: F.substring(text, i, n))

    return F.array_distinct(F.flatten(F.array(*map(of_length, range(KEY_CHARS + 1)))))


def substring_pairs(texts: DataFrame, text_col: str, patterns: DataFrame, pattern_col: str) -> DataFrame:
    """Inner pairs of (text row, pattern row) where the text contains the pattern.

    ``texts`` should hold distinct texts. A few patterns are tried on every text.
    Otherwise a pattern's key is its first characters. Pieces of a text that are
    no pattern's key are dropped where they arise; the others meet the patterns
    with this key, and ``contains`` confirms. An empty pattern is part of
    every text, a null one of none.
    """
    contains = F.col(text_col).contains(F.col(pattern_col))
    if patterns.limit(TRIED_PATTERNS + 1).count() <= TRIED_PATTERNS:
        return texts.join(F.broadcast(patterns), contains)
    keyed = patterns.withColumn("_piece", F.substring(F.col(pattern_col), 1, KEY_CHARS)) \
        .withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    pieces = texts.where(F.col(text_col).isNotNull()) \
        .withColumn("_part", F.pmod(F.xxhash64(text_col), F.lit(SPREAD)).cast("int")) \
        .withColumn("_piece", F.explode(_pieces(F.col(text_col)))) \
        .where(_is_known(F.col("_piece"), _known_keys(patterns, pattern_col)))
    return pieces.join(keyed, ["_piece", "_part"]).where(contains).drop("_piece", "_part")


def brand_pattern_join(df: DataFrame, patterns: DataFrame, name_col: str = "product_name") -> DataFrame:
    """Left join every row to each pattern contained in its lower-cased name.

    Patterns are used exactly as stored (no lower-casing, trimming or word
    boundaries; ``%`` and ``_`` are ordinary characters). Each match gives one
    row, so a name matching two patterns appears twice. A row with no match,
    or a null name, keeps one row with ``pattern`` null and ``brand`` 'unknown'.
    Adds columns ``pattern`` and ``brand`` (replacing any ``brand`` in ``df``).
    """
    lookup = patterns.select(F.col("pattern").alias("_pattern"), F.col("brand").alias("_brand"))
    base = df.drop("brand") if "brand" in df.columns else df
    base = base.withColumn("_lname", F.lower(F.col(name_col)))
    pairs = substring_pairs(base.select("_lname").distinct(), "_lname", lookup, "_pattern")
    joined = base.join(pairs, "_lname", "left")
    return (
        joined.withColumn("pattern", F.col("_pattern"))
        .withColumn("brand", F.coalesce(F.col("_brand"), F.lit(UNKNOWN_BRAND)))
        .drop("_lname", "_pattern", "_brand")
    )


def brand_longest_match(df: DataFrame, patterns: DataFrame, name_col: str = "product_name") -> DataFrame:
    """Give each row exactly one brand: that of the longest contained pattern.

    Among equally long patterns the first in code-point order wins. Matching
    runs once per distinct lower-cased name, and the single winner per name is
    joined back, so repeated names cost nothing extra. No match or a null name
    gives ``pattern`` null and ``brand`` 'unknown'.
    """
    lookup = patterns.select(F.col("pattern").alias("_pattern"), F.col("brand").alias("_brand"))
    base = df.drop("brand") if "brand" in df.columns else df
    base = base.withColumn("_lname", F.lower(F.col(name_col)))
    pairs = substring_pairs(base.select("_lname").distinct(), "_lname", lookup, "_pattern")
    best = pairs.groupBy("_lname").agg(
        F.min(F.struct((-F.char_length("_pattern")).alias("neg_len"), F.col("_pattern").alias("p"),
                       F.col("_brand").alias("b"))).alias("_best")
    )
    joined = base.join(best, "_lname", "left")
    return (
        joined.withColumn("pattern", F.col("_best.p"))
        .withColumn("brand", F.coalesce(F.col("_best.b"), F.lit(UNKNOWN_BRAND)))
        .drop("_lname", "_best")
    )


def label_mapping_join(df: DataFrame, lookup: DataFrame, type_col: str = "product_type",
                       dedup_keys: bool = False) -> DataFrame:
    """Left join a label lookup on lower-cased keys and add ``label_mapped``.

    Each lookup row whose lower-cased ``raw`` equals the lower-cased type gives
    one row, so keys that repeat once lower-cased multiply rows. Nothing is
    trimmed. ``label_mapped`` is the matched ``standard`` lower-cased, else the
    lower-cased type (null for a null type). With ``dedup_keys`` the lookup first
    keeps, per lower-cased key, the standard first in code-point order, so every
    input row gives exactly one output row.
    """
    keyed = lookup.select(F.lower("raw").alias("_raw_key"), F.lower("standard").alias("_standard"))
    if dedup_keys:
        keyed = keyed.groupBy("_raw_key").agg(F.min("_standard").alias("_standard"))
    joined = df.join(keyed, F.lower(F.col(type_col)) == F.col("_raw_key"), "left")
    return joined.withColumn(
        "label_mapped", F.coalesce(F.col("_standard"), F.lower(F.col(type_col)))
    ).drop("_raw_key", "_standard")
