"""Substring lookups against a plain search. Names and patterns are made up for the tests."""

import random

import pytest

from shelfwise.operators import joins


@pytest.mark.parametrize("n_patterns", [30, 50_000])
def test_pairs_equal_brute_force(spark, n_patterns):
    rng = random.Random(4)

    def text(letters, low, high):
        return "".join(rng.choice(letters) for _ in range(rng.randint(low, high)))

    patterns = ["", "a", "%", "é", "ab", None] + [text("abcdefghijklmnopqrstuvwxyzé %", 3, 7) for _ in range(n_patterns)]
    names = sorted({text("abcdefghijklmnopqrstuvwxyzé %", 0, 60) for _ in range(400)})
    known = set(patterns) - {None}
    pairs = {(name, name[i:j]) for name in names for i in range(len(name) + 1) for j in range(i, min(i + 7, len(name)) + 1)}
    expected = sorted((name, piece) for name, piece in pairs if piece in known)
    lookup = spark.createDataFrame([(p,) for p in known | {None}], "pattern string")
    texts = spark.createDataFrame([(n,) for n in [*names, None]], "name string")
    found = joins.substring_pairs(texts, "name", lookup, "pattern")
    assert sorted(map(tuple, found.collect())) == expected
