"""Frequent-item summaries that need bounded memory per task.

``heavy_hitters`` runs the Misra-Gries summary in every partition (one
pass, at most ``counters`` items kept, each count an undercount by at most
``rows / (counters + 1)``), then adds the partition summaries up. Summing
summaries keeps the error bound of one summary over all rows, so the merged
estimate undercounts an item by at most ``total / (counters + 1)``.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import checkpoint_root

SUMMARY_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("is_null", T.BooleanType()),
    T.StructField("count", T.LongType()),
])


def _summarize(column: str, counters: int):
    def run(batches):
        summary = pd.Series(dtype="int64")
        nulls = 0
        rows = 0
        for pdf in batches:
            values = pdf[column]
            rows += len(values)
            missing = values.isna()
            nulls += int(missing.sum())
            summary = summary.add(values[~missing].value_counts(), fill_value=0)
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary - cut
                summary = summary[summary > 0]
        out = pd.DataFrame({
            "kind": "item", "value": summary.index.astype(object), "is_null": False,
            "count": summary.astype("int64").values,
        })
        extra = pd.DataFrame({
            "kind": ["item", "total"], "value": [None, None], "is_null": [True, False], "count": [nulls, rows],
        })
        yield pd.concat([out, extra], ignore_index=True)
    return run


def heavy_hitters(df: DataFrame, column: str, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Values whose share of rows is at least ``support``, with an estimated share.

    Every value with a true share of at least ``support`` is reported, none
    below ``support - error``, and each estimate is within ``error / 2`` of the
    true share. A null value is tracked exactly as its own item.
    """
    counters = int(math.ceil(2.0 / error))
    summaries = df.select(F.col(column).cast("string").alias(column)).mapInPandas(
        _summarize(column, counters), SUMMARY_SCHEMA
    )
    merged = summaries.groupBy("kind", "value", "is_null").agg(F.sum("count").alias("count"))
    # Stored once: the items and their total come from a single pass over the rows.
    checkpoint_root(df.sparkSession)
    merged = merged.checkpoint()
    # The total is a single row: joining it to the merged items is a scalar lookup.
    total = merged.where(F.col("kind") == "total").select(F.col("count").alias("_total"))
    items = merged.where((F.col("kind") == "item") & (F.col("count") > 0))
    scored = items.crossJoin(F.broadcast(total)).select(
        F.col("value").alias(column), (F.col("count") / F.col("_total")).alias("est_share")
    )
    return scored.where(F.col("est_share") >= support - error / 2)
