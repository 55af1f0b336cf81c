"""The manifest against one built leaf by leaf, over made-up documents."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from shelfwise.llm.merkle_manifest import fold_proof, missing_nodes, prove_documents


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def leaf_of(row, text):
    values = [row.doc_id, row.source, row.lang, row.n_chars, text]
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def levels_of(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i:i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def proof_of(levels, at):
    proof = []
    for level in levels[:-1]:
        first = at - at % 3
        proof += ["".join(level[first:at]), "".join(level[at + 1:first + 3])]
        at //= 3
    return proof


@pytest.fixture(scope="module")
def rows(spark, corpus):
    many = spark.range(100, 160).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("line\n"), "id").alias("text"), F.lit("en").alias("lang"),
        F.when(F.col("id") % 5 > 0, "hot").otherwise(F.concat(F.lit("é"), "id")).alias("source"))
    return corpus.unionByName(many, allowMissingColumns=True).withColumn("n_chars", F.char_length("text"))


@pytest.mark.parametrize("tile_levels", [1, 8])
def test_proofs_equal_a_plain_tree(rows, tile_levels):
    received = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    found = prove_documents(rows.withColumn("copy", received), "copy", keep_proofs=True, tile_levels=tile_levels).collect()
    by_source = {}
    for r in rows.withColumn("copy", received).collect():
        by_source.setdefault(r.source, []).append(r)
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for name in names:
        by_source[name].sort(key=lambda r: (r.doc_id is not None, r.doc_id or 0, leaf_of(r, r.text)))
        trees.append(levels_of([leaf_of(r, r.text) for r in by_source[name]]))
    top = levels_of([t[-1][0] for t in trees])
    expected = []
    for i, (name, tree) in enumerate(zip(names, trees)):
        for j, r in enumerate(by_source[name]):
            proof = proof_of(tree, j) + proof_of(top, i)
            folded = fold_proof(leaf_of(r, r.copy), proof)
            expected.append((r.doc_id, name, tree[0][j], tree[-1][0], top[-1][0], proof, folded, folded == top[-1][0]))
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
    assert 0 < sum(r.verified for r in found) < len(found)


def test_missing_nodes_are_as_few_as_possible():
    assert missing_nodes({0, 1, 2}, 0, 9) == [(1, 1), (1, 2)]
    assert missing_nodes({3}, 0, 4) == [(1, 0)]
    assert missing_nodes(set(range(9)), 0, 9) == []


def test_no_documents(rows):
    assert prove_documents(rows.limit(0)).count() == 0
