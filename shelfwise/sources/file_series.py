"""Loading a series of CSV files, whose headers change over the years, into one table.

Columns are found by each file's own header. A file that lacks one is refused as a
whole. Every file is a stored table of its own within the table's folder, so a
new delivery replaces the rows of its file only, and a refused one replaces nothing.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ..operators.columns import add_lineage, normalize_name
from .audit_log import FAILED, SUCCESS, Attempt, append_attempts
from .csv import header_names, read_csv_declared
from .ingest import RawLayer
from .store import read_members, replace_table

SALES_SCHEMA = T.StructType([
    *(T.StructField(name, T.StringType()) for name in ("sales_person", "country", "product", "date")),
    T.StructField("amount", T.DoubleType()), T.StructField("boxes_shipped", T.LongType()),
])


def load_file(layer: RawLayer, landing_dir: str, file: str, table: str, schema: T.StructType, loaded_at: dt.datetime) -> Attempt:
    """Load one file. The attempt's message names columns that were ignored, or says why the file is refused."""
    path = f"{landing_dir.rstrip('/')}/{file}"
    try:
        header = header_names(layer.spark, path, multi_line=True)
        ignored = [n for n in map(normalize_name, header) if n not in schema.names]
        rows = add_lineage(read_csv_declared(layer.spark, path, schema, multi_line=True, header=header), file, loaded_at)
        n = replace_table(rows, f"{layer.table_path(table)}/{file}")
    except Exception as error:
        return Attempt(table, file, 0, FAILED, str(error).strip().split("\n")[0][:500], loaded_at)
    return Attempt(table, file, n, SUCCESS, f"ignored columns: {', '.join(ignored)}" if ignored else None, loaded_at)


def load_files(layer: RawLayer, landing_dir: str, files: list[str], table: str, schema: T.StructType, loaded_at: dt.datetime,
               threads: int = 4) -> list[Attempt]:
    """Load files side by side and log one attempt for each, in the order of ``files``."""
    with ThreadPoolExecutor(threads) as pool:
        attempts = list(pool.map(lambda f: load_file(layer, landing_dir, f, table, schema, loaded_at), files))
    append_attempts(layer.spark, layer.log_path, attempts)
    return attempts


def read_files(layer: RawLayer, table: str, schema: T.StructType) -> DataFrame:
    """All rows of the loaded files, with the name of their file; no rows before the first load."""
    stored = read_members(layer.spark, layer.table_path(table))
    if stored is None:
        stored = layer.spark.createDataFrame([], T.StructType([*schema.fields, T.StructField("_source_file", T.StringType())]))
    return stored.select(*schema.names, "_source_file")
