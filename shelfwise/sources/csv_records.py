"""Parallel reading of one large CSV file whose quoted fields hold line breaks.

Spark reads such a file in one task, because a task that starts in the middle
can't tell whether it stands within quotes. Here every task reads lines of its
own part of the file, which is cut into blocks of lines. Quotes come in pairs, so a line begins a record exactly if
an even number of quotes precedes it in the file. The number before each block
comes from one count per block, the number within a block from a running sum.
Only records that cross a block's end are put together across blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import fresh_work_dir

#: Lines that are numbered and put together by one task at a time; Spark's own blocks would each take hundreds of MB of memory.
BLOCK_LINES = 1 << 15
ALL_BEFORE = (Window.unboundedPreceding, -1)


def spans_blocks(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is one file that is larger than what a task reads at once; its content is not read."""
    sizes = spark.read.format("binaryFile").load(path).select("length").limit(2).collect()
    return len(sizes) == 1 and sizes[0]["length"] > spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def read_records(spark: SparkSession, path: str) -> DataFrame | None:
    """Records of a UTF-8 CSV file as text, one row each, without the header; None if its quotes don't pair up.

    Fields with quotes or line breaks must be quoted and their quotes doubled.
    If the first line ends with a carriage return and a line feed, these two count as a
    line feed everywhere. Empty lines are left out. The order of records is lost.
    """
    lines = spark.read.option("lineSep", "\n").text(path) \
        .select("value", F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("line"))
    # A line takes a byte at least, so the blocks that begin in a task's part are numbered below the start of the next part.
    in_part = F.col("line").bitwiseAND(F.lit((1 << 33) - 1))
    lines = lines.select("value", (F.col("start") + F.floor(in_part / BLOCK_LINES)).alias("block"), "line")
    quotes = F.char_length("value") - F.char_length(F.replace("value", F.lit('"'), F.lit("")))
    work = fresh_work_dir(spark, "csv-records")
    lines.groupBy("block").agg(F.sum(quotes).alias("quotes"), F.min("line").alias("first"),
                                F.min_by(F.endswith("value", F.lit("\r")), "line").alias("returns")).write.parquet(f"{work}/blocks")
    blocks = spark.read.parquet(f"{work}/blocks")
    n_quotes, returns = blocks.agg(F.sum("quotes"), F.min_by("returns", "block")).first()
    if (n_quotes or 0) % 2:
        return None
    if returns:
        lines = lines.withColumn("value", F.regexp_replace("value", "\r\\z", ""))

    by_block = Window.orderBy("block")  # one row per block
    opened = blocks.select("block", F.coalesce(F.sum("quotes").over(by_block.rowsBetween(*ALL_BEFORE)), F.lit(0)).alias("before"),
                           F.when(F.row_number().over(by_block) == 1, F.col("first")).alias("header"))
    in_block = Window.partitionBy("block").orderBy("line")
    before = F.col("before") + F.coalesce(F.sum(quotes).over(in_block.rowsBetween(*ALL_BEFORE)), F.lit(0))
    # Lines before a block's first record belong to a record of an earlier block and get no number.
    lines.join(opened, "block").withColumn("begins", F.when(before % 2 == 0, F.col("line"))) \
        .withColumn("record", F.last("begins", ignorenulls=True).over(in_block)) \
        .groupBy("block", "record").agg(F.sort_array(F.collect_list(F.struct("line", "value"))).alias("parts"),
                                        F.max("header").alias("header")) \
        .withColumn("edge", F.col("record").isNull() | (F.max("record").over(Window.partitionBy("block")) == F.col("record"))) \
        .select("block", "record", "edge", F.array_join("parts.value", "\n").alias("text"),
                F.coalesce(F.col("record") == F.col("header"), F.lit(False)).alias("is_header")) \
        .write.parquet(f"{work}/records")
    records = spark.read.parquet(f"{work}/records")

    # At most two pieces per block: the end of an earlier record, and the block's last record.
    in_file = Window.orderBy("block", F.asc_nulls_first("record"))
    joined = records.where("edge").withColumn("nth", F.count("record").over(in_file)) \
        .groupBy("nth").agg(F.sort_array(F.collect_list(F.struct("block", "record", "text"))).alias("parts"),
                            F.max("is_header").alias("is_header")) \
        .select(F.array_join("parts.text", "\n").alias("text"), "is_header")
    whole = records.where("not edge").select("text", "is_header").unionByName(joined)
    return whole.where("not is_header").select("text").where("text != ''")
