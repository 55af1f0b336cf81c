import random

import pytest

from shelfwise.operators import similarity as sim
from shelfwise.plans.duplicates_sql import INGREDIENT_DUPES_EXACT_SQL
from shelfwise.session import shuffles_removed

THRESHOLD_SQL = INGREDIENT_DUPES_EXACT_SQL.replace("WHERE jaccard >= 0.8", "WHERE jaccard >= 0.55").replace(
    "0.8 * len", "0.55 * len")


def _components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def test_connected_components_on_a_chain(spark):
    edges = spark.createDataFrame([(f"n{i:03d}", f"n{i + 1:03d}") for i in range(40)] + [("x1", "x2")], "a string, b string")
    got = {r["node"]: r["component"] for r in sim.connected_components(edges).collect()}
    assert all(got[f"n{i:03d}"] == "n000" for i in range(41))
    assert got["x2"] == "x1"


def _nodes(spark, sets):
    rows = [(f"set{i:04d}", sorted(s), len(s)) for i, s in enumerate(sets)]
    return spark.createDataFrame(rows, "set_id string, tokens array<string>, size int")


@pytest.mark.parametrize("threshold", [0.6, 0.8, 0.9])
def test_similar_sets_of_all_sizes_are_found(spark, threshold):
    draw = random.Random(3)
    sets = set()
    for size in (1, 2, 5, 8, 9, 13, 20, 34, 60, 150):
        for _ in range(6):
            base = [f"t{draw.randrange(400)}" for _ in range(size)]
            sets.add(frozenset(base))
            sets |= {frozenset(base[draw.randint(0, size // 5):] + [f"new{draw.randrange(9)}" for _ in range(draw.randint(0, size // 8))])
                     for _ in range(5)}
    sets = sorted((s for s in sets if s), key=sorted)
    expected = {(f"set{i:04d}", f"set{j:04d}") for i, a in enumerate(sets) for j, b in enumerate(sets)
                if i < j and len(a & b) >= threshold * len(a | b) - 1e-12}
    assert len(expected) > 50
    assert {(r.a, r.b) for r in sim.similar_set_pairs(_nodes(spark, sets), threshold).collect()} == expected


@pytest.mark.parametrize("search", [sim.similar_set_pairs, sim.minhash_set_pairs])
def test_sets_with_a_few_common_tokens_are_not_compared(spark, monkeypatch, search):
    compared = []
    verify = sim._verify

    def counted(cands, nodes, threshold):
        compared.append(cands.count())
        return verify(cands, nodes, threshold)

    monkeypatch.setattr(sim, "_verify", counted)
    # All sets share two tokens that are rare among the other sets' ones.
    sets = [{"rare1", "rare2", *(f"t{i}_{j}" for j in range(10))} for i in range(200)]
    assert search(_nodes(spark, sets), 0.8).count() == 0
    assert compared == [0]


@pytest.mark.parametrize("search", [sim.similar_set_pairs, sim.minhash_set_pairs])
def test_keys_of_sets_are_shuffled_in_shares(spark, monkeypatch, search):
    shares = []
    meet = sim._pairs_that_meet

    def counted(keyed, threshold):
        shares.append(keyed.count())
        return meet(keyed, threshold)

    monkeypatch.setattr(sim, "_pairs_that_meet", counted)
    sets = [{f"t{i}_{j}" for j in range(5 + i % 40)} for i in range(200)]
    assert search(_nodes(spark, sets), 0.8).count() == 0
    assert max(shares) < sum(shares) / 2


def test_removal_of_shuffles_ends_with_its_context(spark):
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    with pytest.raises(ValueError), shuffles_removed(spark):
        assert spark.conf.get(name) == "true"
        raise ValueError
    assert spark.conf.get(name, None) == before
