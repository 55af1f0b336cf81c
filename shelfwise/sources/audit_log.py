"""The load audit log: one row per load attempt, appended and never rewritten, by any number of loads at once."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from itertools import count, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .store import append_file, create_if_absent

LOG_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("table_name", T.StringType(), False),
    T.StructField("source_file", T.StringType(), False),
    T.StructField("rows_loaded", T.LongType(), True),
    T.StructField("status", T.StringType(), False),
    T.StructField("error_message", T.StringType(), True),
    T.StructField("loaded_at", T.TimestampType(), False),
])

SUCCESS, SKIPPED, FAILED = "SUCCESS", "SKIPPED", "FAILED"


@dataclass
class Attempt:
    table_name: str
    source_file: str
    rows_loaded: int | None
    status: str
    error_message: str | None
    loaded_at: dt.datetime


def ensure_log(spark: SparkSession, path: str) -> None:
    """Create the audit table, empty, when it does not exist yet."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def _new_ids(spark: SparkSession, path: str, n: int) -> list[int]:
    """The next ``n`` free ids. An id is taken by creating a file of its name, which only one writer can."""
    top = int(read_log(spark, path).agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"])
    free = (i for i in count(top + 1) if create_if_absent(spark, f"{path.rstrip('/')}/_ids/{i}"))
    return list(islice(free, n))


def append_attempts(spark: SparkSession, path: str, attempts: list[Attempt]) -> DataFrame:
    """Append attempts in list order with new ids, and return the rows written.

    An id is the previous greatest id (0 for an empty log) plus the attempt's
    1-based position, leaving out ids that other writers took in the meantime. The
    attempts of a call appear together. An attempt without table, file, status or
    time rejects the whole call before anything is written.
    """
    for a in attempts:
        missing = [k for k in ("table_name", "source_file", "status", "loaded_at") if getattr(a, k) is None]
        if missing:
            raise ValueError(f"audit attempt lacks {missing}: {a!r}")
    ensure_log(spark, path)
    if not attempts:
        return spark.createDataFrame([], LOG_SCHEMA)
    rows = [
        (i, a.table_name, a.source_file, a.rows_loaded, a.status, a.error_message, a.loaded_at)
        for i, a in zip(_new_ids(spark, path, len(attempts)), attempts)
    ]
    new = spark.createDataFrame(rows, LOG_SCHEMA)
    append_file(new, path)
    return new
