"""Edge cases of the cleaning functions, the lookup joins and the column helpers."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from shelfwise.functions import text
from shelfwise.operators import joins


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def evaluate(spark, values, fn, type_="string"):
    return [r[0] for r in one_col(spark, values, type_).select(fn(F.col("v"))).collect()]


def test_clean_list_string(spark):
    got = evaluate(spark, ["['water', 'glycerin']", "Aqua*, Alcohol Denat., 0.5% Retinol", "a , b", None,
                           "a, b", 'x, "y"'], text.clean_list_string)
    assert got == ["water,glycerin", "Aqua,Alcohol Denat,05% Retinol", "a ,b", None, "a, b", 'x,"y"']


def test_clean_list_string_is_idempotent(spark):
    values = ["['a', 'b']", "A*, B., C", "x ,\ty", None]
    once = evaluate(spark, values, text.clean_list_string)
    twice = evaluate(spark, once, text.clean_list_string)
    assert once == twice


def test_multi_item_test(spark):
    got = evaluate(spark, ["a,b", "a,", "1,2-Hexanediol", "Water", ",a", "", None], text.has_multiple_items)
    assert got == [True, True, True, False, False, False, False]


def test_parse_price_lenient(spark):
    got = evaluate(spark, ["£5.20", "£1,299.50", "€5,20", "-£3.00", "£1.005", "£.5", "£12.50\n", "free", "1.2.3",
                           "£123456789.00", "", None], text.parse_price_lenient)
    d = decimal.Decimal
    assert got == [d("5.20"), d("1299.50"), d("520.00"), d("3.00"), d("1.01"), d("0.50"), d("12.50"),
                   None, None, None, None, None]


def test_parse_price_strict_fails_on_bad_text(spark):
    with pytest.raises(Exception):
        evaluate(spark, ["£5.20", "free"], text.parse_price_strict)
    assert evaluate(spark, ["£5.20", None], text.parse_price_strict) == [decimal.Decimal("5.20"), None]


def test_number_text(spark):
    assert evaluate(spark, [4.0, 4.1, 0.0, None, 1e-05, 12345678.0], text.number_text, "double") == [
        "4", "4.1", "0", None, "0.00001", "12345678"]
    assert evaluate(spark, [0, 1, None], text.number_text, "bigint") == ["0", "1", None]


def test_ingredient_tokens(spark):
    got = evaluate(spark, ["Water,1,2-Hexanediol, , Aloe Vera ,123,Glycerin", None], text.ingredient_tokens)
    assert got == [["water", "2-hexanediol", "aloe vera", "glycerin"], None]


def _patterns(spark):
    # The OSKIA pattern ends in a Cyrillic letter, so it never matches Latin names.
    rows = [("clinique", "Clinique"), ("origins", "Origins"), ("natio", "Natio"), ("oski\u0430", "OSKIA"),
            ("nord", "Nord"), ("nordvik", "Nordvik"), ("Kestrel", "Kestrel Lab"), ("50%", "Half")]
    return spark.createDataFrame(rows, "pattern string, brand string")


def test_brand_pattern_join(spark):
    names = spark.createDataFrame([("Clinique x Origins Set",), ("Combination Skin Gel",), ("OSKIA Balm",), (None,),
                                   ("Kestrel Cream",), ("Nordvik Oil",), ("Gel 50% off",)], "product_name string")
    got = joins.brand_pattern_join(names, _patterns(spark)).collect()
    by_name = {}
    for r in got:
        by_name.setdefault(r["product_name"], []).append(r["brand"])
    assert sorted(by_name["Clinique x Origins Set"]) == ["Clinique", "Origins"]
    assert by_name["Combination Skin Gel"] == ["Natio"]
    assert by_name["OSKIA Balm"] == ["unknown"]
    assert by_name[None] == ["unknown"]
    assert by_name["Kestrel Cream"] == ["unknown"]
    assert sorted(by_name["Nordvik Oil"]) == ["Nord", "Nordvik"]
    assert by_name["Gel 50% off"] == ["Half"]


def test_many_patterns_match_like_a_search_in_every_text(spark):
    """50,000 patterns, among them an empty, a null and very short ones."""
    patterns = ["", None, "a", "7", "é", "ab", "99"] + [f"p{i}x" for i in range(49_993)]
    texts = ["", "a", "p12x and p49000x", "p1xp1xp12", "é p7", "abba 99 ab", "P12X"]
    pairs = joins.substring_pairs(spark.createDataFrame([(t,) for t in texts + [None]], "t string"), "t",
                                  spark.createDataFrame([(p,) for p in patterns], "p string"), "p")
    assert sorted(map(tuple, pairs.collect())) == sorted((t, p) for t in texts for p in patterns if p is not None and p in t)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_brand_longest_match(spark):
    names = spark.createDataFrame([("Nordvik Oil",), ("Nordvik Oil",), ("Plain",)], "product_name string")
    got = sorted((r["product_name"], r["brand"]) for r in joins.brand_longest_match(names, _patterns(spark)).collect())
    assert got == [("Nordvik Oil", "Nordvik"), ("Nordvik Oil", "Nordvik"), ("Plain", "unknown")]


def test_label_mapping_join(spark):
    lookup = spark.createDataFrame([("Moisturizer", "moisturizer"), ("moisturizer", "Moisturizer"),
                                    ("Moisturiser", "moisturizer")], "raw string, standard string")
    df = spark.createDataFrame([("Moisturizer",), ("Moisturiser",), ("Bath Salts",), (None,), (" Moisturizer",)],
                               "product_type string")
    got = sorted(((r["product_type"] or ""), r["label_mapped"] or "")
                 for r in joins.label_mapping_join(df, lookup).collect())
    assert got == [("", ""), (" Moisturizer", " moisturizer"), ("Bath Salts", "bath salts"),
                   ("Moisturiser", "moisturizer"), ("Moisturizer", "moisturizer"), ("Moisturizer", "moisturizer")]
    dedup = joins.label_mapping_join(df, lookup, dedup_keys=True)
    assert dedup.count() == df.count()
