"""Set-similarity joins and connected components on ingredient sets.

Products with identical sets are merged first (one node per distinct set,
with its member products), so repeated or copied products never multiply
the candidate work; their mutual pairs come straight from the member lists.

``similar_set_pairs`` is exact. Sets with Jaccard at least ``t`` differ in few
tokens. Tokens are dealt by their hashes into more parts than that, so some
parts of two similar sets are equal. Sets meet on hashes of these parts.

``minhash_set_pairs`` lets sets meet by MinHash banding instead (``bands``
bands of ``rows`` hashes each): similar sets share a band key with high
probability, dissimilar ones rarely.

In both searches sets meet as rows of four numbers. One of these numbers has
64 bits that tell most sets apart that are not similar, so few pairs are
left whose tokens must be compared. These are compared exactly, so each
reported similarity is the true one. Sets meet in several turns, each on a
share of their keys, so that only this share has to be on disk at once.

``connected_components`` labels nodes by the smallest node id reachable,
by min-label propagation with pointer jumping, checkpointing each round
to the shared checkpoint folder so lineage stays short.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import fresh_work_dir

KEY = ("source", "brand", "product_name")


def _set_id(tokens: Column) -> Column:
    # Tokens never contain a comma (lists are split on commas), so the joined
    # sorted set is an unambiguous text key; its SHA-256 names the set.
    return F.sha2(F.concat_ws(",", F.array_sort(tokens)), 256)


def product_sets(products: DataFrame, min_tokens: int = 5) -> DataFrame:
    """One row per product key: its distinct tokens, size and set id.

    ``products`` has the key columns and ``tokens`` (one array per mart row);
    the set of a product is the union of its rows' tokens.
    """
    # collect_set de-duplicates on the map side, so even a key held by a large
    # share of rows ships at most its distinct tokens from each task.
    pairs = products.select(*KEY, F.explode("tokens").alias("token"))
    sets = pairs.groupBy(*KEY).agg(F.array_sort(F.collect_set("token")).alias("tokens"))
    sets = sets.withColumn("size", F.size("tokens")).where(F.col("size") >= min_tokens)
    return sets.withColumn("set_id", _set_id(F.col("tokens")))


def distinct_sets(sets: DataFrame) -> DataFrame:
    return sets.groupBy("set_id").agg(F.first("tokens").alias("tokens"), F.first("size").alias("size"))


def _jaccard(a: Column, b: Column) -> Column:
    inter = F.size(F.array_intersect(a, b))
    return inter / (F.size(a) + F.size(b) - inter)


#: Rounding slack of size limits.
EPS = 1e-9
#: Sets that may differ in at most this many tokens meet on two equal parts, larger ones on one.
TWO_PARTS_UP_TO = 5
#: Sets meet in this many turns.
TURNS = 8


def _verify(cands: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    # Stored, so that its size is known before the sets are joined with it: usually they needn't move.
    work = fresh_work_dir(nodes.sparkSession, "set-pairs")
    cands.write.parquet(f"{work}/met")
    met = nodes.sparkSession.read.parquet(f"{work}/met")
    # Most sets meet no other one; only those that do are joined with the pairs.
    ids = met.select(F.explode(F.array("a_id", "b_id")).alias("id")).distinct()
    nodes.withColumn("id", _short_id()).join(ids, "id", "left_semi").write.parquet(f"{work}/sets")
    sets = nodes.sparkSession.read.parquet(f"{work}/sets")
    a = sets.select(F.col("id").alias("a_id"), F.col("set_id").alias("a"), F.col("tokens").alias("ta"))
    b = sets.select(F.col("id").alias("b_id"), F.col("set_id").alias("b"), F.col("tokens").alias("tb"))
    scored = met.join(a, "a_id").join(b, "b_id").withColumn("jaccard", _jaccard(F.col("ta"), F.col("tb")))
    ordered = scored.where(F.col("jaccard") >= threshold).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "jaccard")
    ordered.write.parquet(f"{work}/similar")
    return nodes.sparkSession.read.parquet(f"{work}/similar")


def _short_id() -> Column:
    return F.xxhash64("set_id")


def _xor_all(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("bigint"), lambda x, y: x.bitwiseXOR(y))


def _token_bits(hashes: Column) -> Column:
    """64 bits of a set; those of two sets differ in at most as many places as the sets differ in tokens."""
    one = F.lit(1).cast("bigint")
    return _xor_all(F.transform(hashes, lambda h: F.call_function("shiftleft", one, F.shiftrightunsigned(h, 58).cast("int"))))


def _pairs_that_meet(keyed: DataFrame, threshold: float) -> DataFrame:
    """Pairs of sets with a common ``sig`` that may reach the threshold by their sizes and token bits.

    ``keyed`` has ``sig``, ``id``, ``size`` and ``bits``.
    """
    left = keyed.select("sig", *(F.col(c).alias(f"a_{c}") for c in ("id", "size", "bits")))
    right = keyed.select("sig", *(F.col(c).alias(f"b_{c}") for c in ("id", "size", "bits")))
    differing = (F.col("a_size") + F.col("b_size")) * F.lit((1 - threshold) / (1 + threshold)) + EPS
    return left.join(right, "sig").where(
        (F.col("a_id") < F.col("b_id"))
        & (F.col("b_size") >= F.col("a_size") * F.lit(threshold) - EPS)
        & (F.col("a_size") >= F.col("b_size") * F.lit(threshold) - EPS)
        & (F.bit_count(F.col("a_bits").bitwiseXOR(F.col("b_bits"))) <= differing)
    ).select("a_id", "b_id").distinct()


def _meet_in_turns(turns: Iterable[DataFrame], nodes: DataFrame, threshold: float) -> DataFrame:
    """Pairs that meet in any of the turns, each of which has the rows of ``_pairs_that_meet``."""
    met = f"{fresh_work_dir(nodes.sparkSession, 'met-sets')}/pairs"
    for keyed in turns:
        _pairs_that_meet(keyed, threshold).write.mode("append").parquet(met)
    return nodes.sparkSession.read.parquet(met).distinct()


def size_classes(threshold: float) -> list[tuple[int, int, int, int]]:
    """Ranges of set sizes, ``low`` to ``high``, each with a number of ``parts`` and how many are ``equal``.

    If the smaller one of two similar sets is in a range and tokens are dealt into its
    ``parts``, then at least ``equal`` parts of the two sets are equal.
    """
    classes, low, largest = [], 1, (1 << 31) - 1
    while low <= largest:
        high = min(largest, math.floor(low / threshold + EPS))
        differing = math.floor((high + high / threshold) * (1 - threshold) / (1 + threshold) + EPS)
        equal = 2 if differing <= TWO_PARTS_UP_TO else 1
        classes.append((low, high, differing + equal, equal))
        low = high + 1
    return classes


def similar_set_pairs(nodes: DataFrame, threshold: float) -> DataFrame:
    """Exact pairs (a < b) of distinct sets with Jaccard at least ``threshold``.

    Two such sets of sizes ``m`` and ``n`` differ in at most ``(1 - t) / (1 + t) * (m + n)``
    tokens. Each of these changes one part, and there are more parts. A set takes part in the
    range of its own size and in those of the smaller sets that it may be similar to. Each turn
    takes some of the ranges.
    """
    classes = size_classes(threshold)
    turns = (_keys_in_classes(nodes, classes[i::TURNS], threshold) for i in range(min(TURNS, len(classes))))
    return _verify(_meet_in_turns(turns, nodes, threshold), nodes, threshold)


def _keys_in_classes(nodes: DataFrame, size_ranges: list[tuple[int, int, int, int]], threshold: float) -> DataFrame:
    classes = nodes.sparkSession.createDataFrame(size_ranges, "low int, high int, parts int, equal int")
    hashed = nodes.select(_short_id().alias("id"), "size", F.transform("tokens", lambda t: F.xxhash64(t)).alias("hashes"))
    in_classes = hashed.withColumn("bits", _token_bits(F.col("hashes"))).join(
        F.broadcast(classes), (F.col("low") <= F.col("size")) & (F.col("high") >= F.col("size") * F.lit(threshold) - EPS))
    parts = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: F.xxhash64(
        "low", i, _xor_all(F.filter("hashes", lambda h: F.pmod(h, F.col("parts")) == i))))

    def signatures(p: Column) -> Column:
        two = F.flatten(F.transform(p, lambda x, i: F.transform(F.slice(p, i + 2, F.size(p)), lambda y: F.xxhash64(x, y))))
        return F.when(F.col("equal") == 2, two).otherwise(p)

    # As the variable of an outer lambda, the parts are hashed once and not for every pair of them.
    return in_classes.select("id", "size", "bits", F.explode(F.get(F.transform(F.array(parts), signatures), F.lit(0))).alias("sig"))


PRIME = (1 << 31) - 1


def minhash_signature(tokens: Column, n_hashes: int, seed: int, part: slice = slice(None)) -> Column:
    """``n_hashes`` MinHash values of a token array, or a ``part`` of them.

    Each token is hashed once; the values follow from it as ``(a * hash + b) mod PRIME``.
    """
    draw = random.Random(seed)
    a, b = ([draw.randrange(1, PRIME) for _ in range(n_hashes)][part] for _ in range(2))
    factors = F.arrays_zip(F.lit(a).cast("array<bigint>").alias("a"), F.lit(b).cast("array<bigint>").alias("b"))

    def signature(hashes: Column) -> Column:
        return F.transform(factors, lambda f: F.array_min(F.transform(hashes, lambda h: (h * f["a"] + f["b"]) % F.lit(PRIME))))

    hashed = F.transform(tokens, lambda t: F.pmod(F.xxhash64(F.lit(seed), t), F.lit(PRIME).cast("bigint")))
    # As the variable of an outer lambda, the hashes are computed once and not for every value.
    return F.get(F.transform(F.array(hashed), signature), F.lit(0))


def minhash_set_pairs(nodes: DataFrame, threshold: float, bands: int = 32, rows: int = 8,
                      seed: int = 17) -> DataFrame:
    """Pairs (a < b) of distinct sets found by MinHash banding, verified exactly.

    A pair with Jaccard ``J`` becomes a candidate with probability
    ``1 - (1 - J**rows)**bands``: above 0.99999998 at 0.9 with the defaults,
    about 0.002 at 0.3. Eight hashes per band keep the buckets selective even
    when most products share a few very common ingredients.
    """
    hashes = F.transform("tokens", lambda t: F.xxhash64(t))

    def keys(first: int, end: int) -> DataFrame:
        values = minhash_signature(F.col("tokens"), bands * rows, seed, slice(first * rows, end * rows))
        sig = nodes.select(_short_id().alias("id"), "size", _token_bits(hashes).alias("bits"), values.alias("values"))
        return sig.select("id", "size", "bits", F.explode(F.transform(
            F.sequence(F.lit(first), F.lit(end - 1)), lambda b: F.xxhash64(b, F.slice("values", (b - first) * rows + 1, rows)))).alias("sig"))

    step = math.ceil(bands / TURNS)
    turns = (keys(first, min(first + step, bands)) for first in range(0, bands, step))
    return _verify(_meet_in_turns(turns, nodes, threshold), nodes, threshold)


def _order_key(prefix: str) -> Column:
    """Code-point order of a product key, null brand (and null name) first."""
    return F.struct(
        F.col(f"{prefix}source"),
        F.col(f"{prefix}brand").isNotNull(), F.coalesce(F.col(f"{prefix}brand"), F.lit("")),
        F.col(f"{prefix}product_name").isNotNull(), F.coalesce(F.col(f"{prefix}product_name"), F.lit("")),
    )


def product_pairs(sets: DataFrame, set_pairs: DataFrame) -> DataFrame:
    """Expand set pairs (and same-set members) into oriented product pairs."""
    members = sets.select("set_id", *KEY)
    l = members.select(F.col("set_id").alias("a"), *[F.col(k).alias(f"x_{k}") for k in KEY])
    r = members.select(F.col("set_id").alias("b"), *[F.col(k).alias(f"y_{k}") for k in KEY])
    across = set_pairs.join(l, "a").join(r, "b").select(*[f"x_{k}" for k in KEY], *[f"y_{k}" for k in KEY], "jaccard")
    same = (
        l.join(r, F.col("a") == F.col("b"))
        .where(_order_key("x_") < _order_key("y_"))
        .select(*[f"x_{k}" for k in KEY], *[f"y_{k}" for k in KEY], F.lit(1.0).alias("jaccard"))
    )
    both = across.unionByName(same)
    x_first = _order_key("x_") < _order_key("y_")
    cols = []
    for side, (first, second) in (("left", ("x_", "y_")), ("right", ("y_", "x_"))):
        for k, out in zip(KEY, ("source", "brand", "name")):
            cols.append(F.when(x_first, F.col(f"{first}{k}")).otherwise(F.col(f"{second}{k}")).alias(f"{side}_{out}"))
    return both.select(*cols, "jaccard")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an undirected graph with the smallest node id in its component.

    ``edges`` has string columns ``a`` and ``b``. Each round takes, per node,
    the smallest label among itself and its neighbours, then jumps every
    label to its own label (pointer jumping), so chains collapse in a
    logarithmic number of rounds. Labels only ever decrease, so the loop
    ends; it runs until no label changes, with no round limit. Each round
    is checkpointed. Returns ``node`` and ``component``.
    """
    both = edges.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        edges.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    ).distinct().checkpoint()
    labels = both.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("label")).select(
        F.col("src").alias("node"), "label"
    ).checkpoint()
    while True:
        spread = both.join(labels.withColumnRenamed("node", "src"), "src").groupBy("dst").agg(
            F.min("label").alias("nl")
        ).select(F.col("dst").alias("node"), "nl")
        merged = labels.join(spread, "node", "left").select(
            "node", F.least("label", F.coalesce("nl", "label")).alias("label")
        )
        jumped = merged.alias("m").join(
            merged.select(F.col("node").alias("label"), F.col("label").alias("ll")), "label", "left"
        ).select("node", F.least("label", F.coalesce("ll", "label")).alias("label")).checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node").where(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))
