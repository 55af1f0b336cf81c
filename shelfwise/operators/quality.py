"""Declarative data-quality checks evaluated as Spark aggregates.

A check is a small spec. ``run_checks`` turns all row-level checks on one
table into a single ``agg`` (one scan for the whole suite), reshapes the
result into one report row per check with ``inline``, and adds the
combination checks, which need their own grouped count. Schema checks read
only the schema. A check on a missing column fails alone; the others still
run. Nothing is collected: the report is a DataFrame to write or inspect.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ERROR = "error"
WARN = "warn"

REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("unexpected_count", T.LongType()),
    T.StructField("observed", T.StringType()),
    T.StructField("success", T.BooleanType()),
])

# Type families for schema checks.
TYPE_FAMILIES = {
    "TEXT": (T.StringType, T.VarcharType, T.CharType),
    "INTEGER": (T.ByteType, T.ShortType, T.IntegerType, T.LongType),
    "DATE": (T.DateType,),
    "NUMBER": (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType),
    "TIMESTAMP": (T.TimestampType, T.TimestampNTZType),
}


@dataclass
class Check:
    """One check on one table. ``columns`` holds the column (or key columns)."""

    kind: str
    columns: tuple
    severity: str = ERROR
    params: dict = field(default_factory=dict)

    @property
    def column_name(self) -> str:
        return ",".join(self.columns)


def not_null(column: str, severity: str = ERROR) -> Check:
    return Check("not_null", (column,), severity)


def value_range(column: str, min_value=None, max_value=None, severity: str = ERROR) -> Check:
    """Inclusive bounds, either optional; nulls pass, NaN sorts above every number."""
    return Check("range", (column,), severity, {"min_value": min_value, "max_value": max_value})


def column_exists(column: str, severity: str = ERROR) -> Check:
    return Check("column_exists", (column,), severity)


def column_type(column: str, family: str, severity: str = ERROR) -> Check:
    return Check("column_type", (column,), severity, {"family": family})


def regex(column: str, pattern: str, severity: str = ERROR) -> Check:
    """Non-null values must match ``pattern`` (Java syntax; use ``\\z`` for the very end)."""
    return Check("regex", (column,), severity, {"pattern": pattern})


def max_between(column: str, max_value, parse=None, severity: str = ERROR) -> Check:
    """The greatest value (after ``parse``, a Column function) must not exceed ``max_value``."""
    return Check("max_between", (column,), severity, {"max_value": max_value, "parse": parse})


def not_null_proportion(column: str, at_least: float, severity: str = WARN) -> Check:
    return Check("not_null_proportion", (column,), severity, {"at_least": at_least})


def unique_combination(columns, severity: str = ERROR) -> Check:
    return Check("unique_combination", tuple(columns), severity)


def expression(expr: str, severity: str = ERROR) -> Check:
    """A SQL row predicate that must never be false (unknown passes)."""
    return Check("expression", (expr,), severity)


def type_name(dt: T.DataType) -> str:
    return dt.simpleString()


def failing_condition(check: Check) -> Column:
    """Row-level condition that is true exactly for offending rows."""
    c = F.col(check.columns[0]) if check.kind != "expression" else None
    if check.kind == "not_null":
        return c.isNull()
    if check.kind == "range":
        lo, hi = check.params["min_value"], check.params["max_value"]
        cond = F.lit(False)
        if lo is not None:
            cond = cond | (c < F.lit(lo))
        if hi is not None:
            cond = cond | (c > F.lit(hi))
        return c.isNotNull() & F.coalesce(cond, F.lit(False))
    if check.kind == "regex":
        return c.isNotNull() & ~c.rlike(check.params["pattern"])
    if check.kind == "expression":
        return F.coalesce(~F.expr(check.columns[0]), F.lit(False))
    raise ValueError(f"{check.kind} is not a row-level check")


ROW_LEVEL = ("not_null", "range", "regex", "expression")


def _missing(df: DataFrame, check: Check) -> bool:
    if check.kind == "expression":
        return False
    return any(col not in df.columns for col in check.columns)


def _row(table: str, check: Check, row_count: Column, unexpected: Column, observed: Column,
         success: Column) -> Column:
    return F.struct(
        F.lit(table).alias("table_name"),
        F.lit(check.kind).alias("check_name"),
        F.lit(check.column_name).alias("column_name"),
        F.lit(check.severity).alias("severity"),
        row_count.cast("bigint").alias("row_count"),
        unexpected.cast("bigint").alias("unexpected_count"),
        observed.cast("string").alias("observed"),
        success.cast("boolean").alias("success"),
    )


#: Checks of the schema read no rows, so they never count unexpected ones.
SCHEMA_CHECKS = ("column_exists", "column_type")


def measure(df: DataFrame, check: Check) -> Column | None:
    """The aggregate over rows that decides a check, or None if it is decided without rows.

    Results for parts of a table merge into that of the whole (``merge_measures``).
    """
    if _missing(df, check) or check.kind in SCHEMA_CHECKS:
        return None
    if check.kind in ROW_LEVEL:
        return F.count_if(failing_condition(check))
    c = F.col(check.columns[0])
    if check.kind == "max_between":
        return F.max(check.params["parse"](c) if check.params.get("parse") else c)
    if check.kind == "not_null_proportion":
        return F.count(c)
    raise ValueError(check.kind)


def merge_measures(check: Check, parts: Column) -> Column:
    """A check's measure for a whole table from those of its parts."""
    return F.max(parts) if check.kind == "max_between" else F.coalesce(F.sum(parts), F.lit(0))


def report_row(df: DataFrame, table: str, check: Check, n: Column, measured: Column | None) -> Column:
    """Report row of one check, from the number of rows and the check's measure."""
    none = F.lit(None)
    if _missing(df, check):
        unexpected = F.lit(0) if check.kind in SCHEMA_CHECKS else none
        return _row(table, check, n, unexpected, F.lit("missing column"), F.lit(False))
    if check.kind in ROW_LEVEL:
        return _row(table, check, n, measured, none, measured == 0)
    if check.kind == "column_exists":
        return _row(table, check, n, F.lit(0), none, F.lit(True))
    if check.kind == "column_type":
        dt = df.schema[check.columns[0]].dataType
        ok = isinstance(dt, TYPE_FAMILIES[check.params["family"]])
        return _row(table, check, n, F.lit(0), F.lit(type_name(dt)), F.lit(ok))
    if check.kind == "max_between":
        ok = F.coalesce(measured <= F.lit(check.params["max_value"]), F.lit(True))
        return _row(table, check, n, F.when(ok, 0).otherwise(1), measured, ok)
    if check.kind == "not_null_proportion":
        share = F.try_divide(measured, n)
        ok = (n == 0) | (share >= F.lit(check.params["at_least"]))
        return _row(table, check, n, n - measured, share, ok)
    raise ValueError(check.kind)


def uniqueness_report(groups: DataFrame, table: str, check: Check) -> DataFrame:
    """Report row of a uniqueness check, from its keys with their number of ``_rows``."""
    bad, rows = F.count_if(F.col("_rows") > 1), F.coalesce(F.sum("_rows"), F.lit(0))
    return groups.agg(_row(table, check, rows, bad, F.lit(None), bad == 0).alias("_r")).select("_r.*")


def run_checks(df: DataFrame, table: str, checks) -> DataFrame:
    """Evaluate ``checks`` on ``df``; one report row per check (``REPORT_SCHEMA``)."""
    checks = list(checks)
    fused = [c for c in checks if c.kind != "unique_combination" or _missing(df, c)]
    parts = []
    if fused:
        n = F.count(F.lit(1))
        rows = [report_row(df, table, c, n, measure(df, c)) for c in fused]
        parts.append(df.agg(F.array(*rows).alias("_rows")).select(F.inline("_rows")))
    for c in checks:
        if c.kind == "unique_combination" and not _missing(df, c):
            parts.append(uniqueness_report(df.groupBy(*c.columns).agg(F.count(F.lit(1)).alias("_rows")), table, c))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_groups(df: DataFrame, columns) -> DataFrame:
    """Key combinations held by more than one row, with their row count (nulls group together)."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)


def value_text(c: Column) -> Column:
    return c.cast("string")


def offending_rows(df: DataFrame, table: str, checks) -> DataFrame:
    """Every failing (row, check) pair of the row-level checks, with the value as text.

    One pass over the table: each row carries an array of its failures, which
    is exploded, so a row failing two checks appears twice.
    """
    entries = []
    for c in checks:
        if c.kind not in ("not_null", "range", "regex") or _missing(df, c):
            continue
        value = F.lit(None).cast("string") if c.kind == "not_null" else value_text(F.col(c.columns[0]))
        entries.append(
            F.when(
                failing_condition(c),
                F.struct(F.lit(table).alias("table_name"), F.lit(c.kind).alias("check_name"),
                         F.lit(c.column_name).alias("column_name"), value.alias("value")),
            )
        )
    failures = F.filter(F.array(*entries), lambda x: x.isNotNull())
    return df.select(F.explode(failures).alias("_f")).select("_f.*")
