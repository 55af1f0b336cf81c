"""Each check kind passing and failing, nulls, NaN, empty tables and missing columns."""

import datetime as dt
from shelfwise.operators import quality as q
from shelfwise.plans.checks import POUND_PRICE_PATTERN


def report(df, checks):
    return {(r["check_name"], r["column_name"]): r for r in q.run_checks(df, "t", checks).collect()}


def test_range_and_nulls_and_nan(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),), (-1.0,)], "x double")
    r = report(df, [q.value_range("x", min_value=0)])
    assert r[("range", "x")]["unexpected_count"] == 1
    r = report(df, [q.value_range("x", 0, 5)])
    assert r[("range", "x")]["unexpected_count"] == 2


def test_regex_anchors(spark):
    values = ["£5", "£5.2", "5.20", "£5.200", "£5\n", "£ 14.00", None]
    df = spark.createDataFrame([(v,) for v in values], "p string")
    r = report(df, [q.regex("p", POUND_PRICE_PATTERN)])
    assert r[("regex", "p")]["unexpected_count"] == 4


def test_type_families(spark):
    df = spark.createDataFrame([(1, "a")], "n bigint, s string")
    r = report(df, [q.column_type("n", "INTEGER"), q.column_type("s", "TEXT"), q.column_type("s", "DATE")])
    assert r[("column_type", "n")]["success"]
    assert [v["success"] for k, v in r.items() if k[1] == "s"].count(False) == 1


def test_not_null_proportion(spark):
    def share(present, total):
        rows = [("b",)] * present + [(None,)] * (total - present)
        df = spark.createDataFrame(rows, "brand string")
        return report(df, [q.not_null_proportion("brand", 0.95)])[("not_null_proportion", "brand")]["success"]

    assert share(19, 20) is True
    assert share(18, 20) is False
    assert share(0, 0) is True


def test_unique_combination_counts_groups(spark):
    rows = [("a", None), ("a", None), ("a", "x"), ("b", "x"), ("b", "x"), ("b", "x")]
    df = spark.createDataFrame(rows, "n string, b string")
    r = report(df, [q.unique_combination(("n", "b"))])[("unique_combination", "n,b")]
    assert r["unexpected_count"] == 2 and r["row_count"] == 6


def test_expression_null_passes(spark):
    df = spark.createDataFrame([(1.0,), (None,), (-2.0,)], "price double")
    assert report(df, [q.expression("price >= 0")])[("expression", "price >= 0")]["unexpected_count"] == 1


def test_missing_column_fails_alone(spark):
    df = spark.createDataFrame([("x",)], "a string")
    r = report(df, [q.not_null("missing"), q.not_null("a"), q.unique_combination(("missing",))])
    assert r[("not_null", "missing")]["success"] is False
    assert r[("not_null", "a")]["success"] is True
    assert r[("unique_combination", "missing")]["success"] is False


def test_offending_rows_lists_each_failure(spark):
    df = spark.createDataFrame([(None, -1), ("a", 2)], "name string, price bigint")
    rows = q.offending_rows(df, "t", [q.not_null("name"), q.value_range("price", min_value=0)]).collect()
    assert sorted((r["check_name"], r["value"]) for r in rows) == [("not_null", None), ("range", "-1")]
