"""Catalog-driven loading of raw feed files into raw tables, with an audit row per attempt.

For every catalogued source the loader reads the file as ``scan_csv`` does,
normalizes the headers, adds lineage and replaces the raw table, then logs
the attempt. A missing or unparsable file is ``SKIPPED`` and leaves the old
table untouched (the file is parsed in full before any write starts); an
error after that is ``FAILED``. One bad source never stops the others, and
the run as a whole fails at its end when any source failed. Each source is
one distributed read-and-write job; the Spark driver only sequences them.

A source with a declared schema skips type inference and is read once, as
it is written: a parse error aborts the write before it commits, which
keeps the old table just as the inference path does.
"""

from __future__ import annotations

import datetime as dt
from functools import partial, reduce
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.columns import add_lineage, normalize_columns
from .audit_log import FAILED, SKIPPED, SUCCESS, Attempt, append_attempts
from .csv import PARSE_ERROR_MARK, read_csv_declared, scan_csv
from .store import read_table, replace_table, table_exists

REFERENCE_SOURCE = "in-code reference"
RISK_TABLE = "ref_risk_ingredients"


@dataclass
class SourceSpec:
    """One catalogued file and the raw table it loads."""

    file: str
    table: str
    description: str = ""
    multi_line: bool = False
    sep: str = ","
    schema: object = None  # a StructType of the file's columns, in header order
    options: dict = field(default_factory=dict)


@dataclass
class IngestionResult:
    attempts: list[Attempt]
    audit: DataFrame

    @property
    def failed(self) -> bool:
        return any(a.status == FAILED for a in self.attempts)

    @property
    def loaded_tables(self) -> list[str]:
        return [a.table_name for a in self.attempts if a.status == SUCCESS]

    def raise_if_failed(self) -> None:
        if self.failed:
            bad = [(a.table_name, a.error_message) for a in self.attempts if a.status == FAILED]
            raise RuntimeError(f"ingestion failed for {bad}")


class RawLayer:
    """Locations of the raw tables and the audit log under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_path(self, table: str) -> str:
        return f"{self.root}/raw/{table}"

    @property
    def log_path(self) -> str:
        return f"{self.root}/raw/_ingestion_log"

    def read(self, table: str) -> DataFrame:
        return read_table(self.spark, self.table_path(table))

    def exists(self, table: str) -> bool:
        return table_exists(self.spark, self.table_path(table))


def _short(exc: Exception) -> str:
    text = str(exc).strip().splitlines()
    return f"{type(exc).__name__}: {text[0][:500] if text else ''}"


def load_source(layer: RawLayer, landing_dir: str, source: SourceSpec, loaded_at: dt.datetime) -> Attempt:
    """Load one catalogued file into its raw table and describe the attempt."""
    path = f"{landing_dir.rstrip('/')}/{source.file}"
    if source.schema is not None:
        return _load_declared(layer, path, source, loaded_at)
    scanned = scan_csv(layer.spark, path, multi_line=source.multi_line, sep=source.sep)
    if scanned.frame is None:
        return Attempt(source.table, source.file, 0, SKIPPED, None, loaded_at)
    try:
        shaped = add_lineage(normalize_columns(scanned.frame), source.file, loaded_at)
        rows = replace_table(shaped, layer.table_path(source.table))
    except Exception as exc:
        return Attempt(source.table, source.file, 0, FAILED, _short(exc), loaded_at)
    return Attempt(source.table, source.file, rows, SUCCESS, None, loaded_at)


def _load_declared(layer: RawLayer, path: str, source: SourceSpec, loaded_at: dt.datetime) -> Attempt:
    """Single-pass load of a source with a declared schema.

    The file is read once, while it is written; a parse error aborts the
    write before it commits, so the old table stays and the source is SKIPPED.
    """
    try:
        frame = read_csv_declared(layer.spark, path, source.schema, source.multi_line, source.sep)
        shaped = add_lineage(frame, source.file, loaded_at)
        rows = replace_table(shaped, layer.table_path(source.table))
    except Exception as exc:
        text = str(exc)
        if PARSE_ERROR_MARK in text or "PATH_NOT_FOUND" in text or "does not exist" in text:
            return Attempt(source.table, source.file, 0, SKIPPED, None, loaded_at)
        return Attempt(source.table, source.file, 0, FAILED, _short(exc), loaded_at)
    return Attempt(source.table, source.file, rows, SUCCESS, None, loaded_at)


def load_reference_rows(layer: RawLayer, rows: DataFrame, loaded_at: dt.datetime, table: str = RISK_TABLE) -> Attempt:
    """Publish literal reference rows as a raw table with lineage."""
    try:
        shaped = add_lineage(rows, REFERENCE_SOURCE, loaded_at)
        n = replace_table(shaped, layer.table_path(table))
    except Exception as exc:
        return Attempt(table, REFERENCE_SOURCE, 0, FAILED, _short(exc), loaded_at)
    return Attempt(table, REFERENCE_SOURCE, n, SUCCESS, None, loaded_at)


def run_ingestion(layer: RawLayer, landing_dir: str, catalog: list[SourceSpec], loaded_at: dt.datetime,
                  reference_rows: DataFrame | None = None) -> IngestionResult:
    """Load every source of the catalog; each one's audit row is appended as soon as it ends.

    A run that is stopped midway leaves the finished sources in the log.
    """
    loads = [partial(load_source, layer, landing_dir, s, loaded_at) for s in catalog]
    if reference_rows is not None:
        loads.append(partial(load_reference_rows, layer, reference_rows, loaded_at))
    attempts, written = [], []
    for load in loads:
        attempts.append(load())
        written.append(append_attempts(layer.spark, layer.log_path, attempts[-1:]))
    return IngestionResult(attempts, reduce(DataFrame.unionByName, written).drop("id", "loaded_at"))


def wait_until_visible(layer: RawLayer, tables: list[str], timeout_s: float = 60.0, poll_s: float = 0.5) -> None:
    """Block until every table has a committed version readable by the session."""
    import time

    deadline = time.monotonic() + timeout_s
    pending = list(tables)
    while pending:
        pending = [t for t in pending if not layer.exists(t)]
        if not pending:
            return
        if time.monotonic() > deadline:
            raise TimeoutError(f"raw tables not visible: {pending}")
        time.sleep(poll_s)


def stored_table_summary(layer: RawLayer, tables: list[str]) -> DataFrame:
    """Row count and distinct source files of each stored raw table."""
    out = None
    for t in tables:
        part = layer.read(t).agg(
            F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
            F.countDistinct("_source_file").alias("distinct_files"),
        )
        out = part if out is None else out.unionByName(part)
    return out
