"""Small lookup files (brand patterns, label mappings) read as text tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .csv import read_text_fields


def load_seed(spark: SparkSession, path: str) -> DataFrame:
    """Every field of a lookup CSV as text, byte for byte: nothing trimmed or de-duplicated."""
    raw, names = read_text_fields(spark, path, multi_line=True, spare=False)
    return raw.select(*[F.col(f"_c{i}").alias(n) for i, n in enumerate(names)])
