"""A Merkle manifest of documents, with proofs made in bulk by octopus multiproofs.

Every source has a tree whose leaves are its documents by ascending doc_id; the
roots of these trees are the leaves of one more tree, whose root stands for the
whole table. Every ``FAN`` consecutive nodes have one parent.

Leaves are dealt into packs: whole tiles (subtrees ``TILE_LEVELS`` high), as many
as start within one tile's length of the global order. A pack works out the
coordinates of all nodes that the proofs of its leaves need and that it can't
derive itself, each once. One join fetches them. The pack then derives the
interior nodes that its proofs share and expands them to one proof per leaf. So
a source of any size is spread over many tasks, and no task holds a whole tree.
"""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import fresh_work_dir

FAN = 3
#: Levels that one task builds at once: subtrees of at most 6,561 leaves.
TILE_LEVELS = 8
#: Number of the tree over the roots of all sources.
TOP_TREE = -1

NODES = "pack bigint, tree bigint, level int, index bigint, size bigint, digest string"
WANTED = "pack bigint, tree bigint, level int, index bigint"
PROOFS = ("doc_id bigint, source string, leaf string, subroot string, root string, proof array<string>, "
          "folded_root string, verified boolean")
_STRINGS = pa.list_(pa.string())


def row_digest(*values: Column) -> Column:
    """SHA-256 of values, each written as its number of bytes, a colon and its text, or as ``-`` when null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def join_digest(digests) -> str:
    """SHA-256 of hexadecimal digests written one after another."""
    return sha256("".join(digests).encode()).hexdigest()


def fold_proof(leaf: str, proof: list[str]) -> str:
    """The root that a leaf and its proof lead to; ``proof`` holds the left and right siblings of each level in turn."""
    for left, right in zip(proof[::2], proof[1::2]):
        leaf = sha256(f"{left}{leaf}{right}".encode()).hexdigest()
    return leaf


def _parents(digests: list[str]) -> list[str]:
    return [join_digest(digests[i:i + FAN]) for i in range(0, len(digests), FAN)]


def _height(size: int) -> int:
    height = 0
    while FAN**height < size:
        height += 1
    return height


def _tiles(rows: pa.Table, length: int, *columns: str):
    """Rows of each tile in the order of their index: (tree, tile, tree size, one list per column)."""
    rows = rows.sort_by([("tree", "ascending"), ("index", "ascending")])
    trees, places, sizes = (rows.column(c).to_pylist() for c in ("tree", "index", "size"))
    values = [rows.column(c).to_pylist() for c in columns]
    start = 0
    while start < len(trees):
        tile = places[start] // length
        stop = start + min(length, sizes[start] - tile * length)
        yield trees[start], tile, sizes[start], [v[start:stop] for v in values]
        start = stop


def _tile_tops(tile_levels: int):
    """Makes the top node of every tile of a pack."""
    def run(rows: pa.Table) -> pa.Table:
        pack, out = rows.column("pack")[0].as_py(), []
        for tree, tile, size, (digests,) in _tiles(rows, FAN**tile_levels, "leaf"):
            level = min(tile_levels, _height(size))
            for _ in range(level):
                digests = _parents(digests)
            out.append((pack, tree, level, tile, size, digests[0]))
        return _node_table(out)
    return run


def _node_table(rows: list[tuple]) -> pa.Table:
    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.string())
    names = ("pack", "tree", "level", "index", "size", "digest")
    columns = list(zip(*rows)) or [[]] * len(names)
    return pa.table({n: pa.array(c, k) for n, c, k in zip(names, columns, kinds)})


def _ancestors(level: int, tile_levels: int):
    """Makes all nodes up to ``tile_levels`` levels above neighbouring nodes of ``level``."""
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("index")
        first, size, tree = (rows.column(c)[0].as_py() for c in ("index", "size", "tree"))
        digests, out = rows.column("digest").to_pylist(), []
        for above in range(level + 1, min(level + tile_levels, _height(size)) + 1):
            digests, first = _parents(digests), first // FAN
            out += [(None, tree, above, first + i, size, d) for i, d in enumerate(digests)]
        return _node_table(out)
    return run


def _grow(nodes: DataFrame, level: int, largest: int, tile_levels: int, path: str) -> None:
    """Store ``nodes`` of one level of some trees, and all nodes above them, under ``path``."""
    spark = nodes.sparkSession
    nodes.write.parquet(f"{path}/from={level}")
    while FAN**level < largest:
        below = spark.read.schema(NODES).parquet(f"{path}/from={level}")
        below.where((F.col("level") == level) & (F.col("size") > FAN**level)) \
            .groupBy("tree", F.floor(F.col("index") / FAN**tile_levels)).applyInArrow(_ancestors(level, tile_levels), NODES) \
            .write.parquet(f"{path}/from={level + tile_levels}")
        level += tile_levels


def missing_nodes(known: set[int], level: int, size: int) -> list[tuple[int, int]]:
    """(level, index) of the fewest nodes that, with ``known`` ones of a level, give all their proofs in a tree."""
    missing = []
    while FAN**level < size:
        count = -(-size // FAN**level)
        parents = {i // FAN for i in known}
        missing += [(level, i) for p in sorted(parents) for i in range(FAN * p, min(FAN * p + FAN, count)) if i not in known]
        known, level = parents, level + 1
    return missing


def _wanted(n_trees: int):
    """Coordinates of all nodes that a pack needs from elsewhere, from the top nodes of its tiles."""
    def run(tops: pa.Table) -> pa.Table:
        tiles, about = defaultdict(set), {}
        for tree, level, index, size in zip(*(tops.column(c).to_pylist() for c in ("tree", "level", "index", "size"))):
            tiles[tree].add(index)
            about[tree] = level, size
        out = [(tree, *node) for tree, known in tiles.items() for node in missing_nodes(known, *about[tree])]
        out += [(TOP_TREE, *node) for node in missing_nodes(set(tiles), 0, n_trees)]
        columns = list(zip(*out)) or [[], [], []]
        return pa.table({"pack": pa.array([tops.column("pack")[0].as_py()] * len(out), pa.int64()),
                         "tree": pa.array(columns[0], pa.int64()), "level": pa.array(columns[1], pa.int32()),
                         "index": pa.array(columns[2], pa.int64())})
    return run


class _Shared:
    """Interior nodes above the tiles of a pack: each derived once, with the proof from there to the root."""

    def __init__(self, fetched: pa.Table, n_trees: int):
        columns = (fetched.column(c).to_pylist() for c in ("tree", "level", "index", "digest"))
        self.nodes = {(tree, level, index): digest for tree, level, index, digest in zip(*columns)}
        self.sizes = {TOP_TREE: n_trees}
        self.proofs: dict[tuple, tuple[str, list[str]]] = {}

    def derive(self, tree: int, level: int, known: set[int]) -> None:
        """Fill in all nodes of a tree above ``known`` ones of a level."""
        while FAN**level < self.sizes[tree]:
            known = {i // FAN for i in known}
            for i in known:
                self.nodes[tree, level + 1, i] = join_digest(self._run(tree, level, i))
            level += 1

    def _run(self, tree: int, level: int, parent: int) -> list[str]:
        count = -(-self.sizes[tree] // FAN**level)
        return [self.nodes[tree, level, i] for i in range(FAN * parent, min(FAN * parent + FAN, count))]

    def proof(self, tree: int, level: int, index: int) -> tuple[str, list[str]]:
        """Root of the node's own tree, and the proof from the node to the root of all."""
        key = tree, level, index
        if key not in self.proofs:
            if FAN**level < self.sizes[tree]:
                run, at = self._run(tree, level, index // FAN), index % FAN
                subroot, above = self.proof(tree, level + 1, index // FAN)
                self.proofs[key] = subroot, ["".join(run[:at]), "".join(run[at + 1:]), *above]
            else:
                self.proofs[key] = self.nodes[key], [] if tree == TOP_TREE else self.proof(TOP_TREE, 0, tree)[1]
        return self.proofs[key]


def _expand(n_trees: int, tile_levels: int, keep_proofs: bool):
    """Proofs of all leaves of a pack, from its rows and the nodes fetched for it."""
    def run(rows: pa.Table, fetched: pa.Table) -> pa.Table:
        shared, tiles, known = _Shared(fetched, n_trees), [], defaultdict(set)
        for tree, tile, size, columns in _tiles(rows, FAN**tile_levels, "leaf", "received", "doc_id", "source"):
            levels = [columns[0]]
            for _ in range(min(tile_levels, _height(size))):
                levels.append(_parents(levels[-1]))
            top = len(levels) - 1
            shared.nodes[tree, top, tile] = levels[-1][0]
            shared.sizes[tree] = size
            known[tree, top].add(tile)
            tiles.append((tree, top, tile, levels, columns))
        for (tree, top), places in known.items():
            shared.derive(tree, top, places)
            shared.nodes[TOP_TREE, 0, tree] = shared.nodes[tree, _height(shared.sizes[tree]), 0]
        shared.derive(TOP_TREE, 0, {tree for tree, _ in known})
        root = shared.nodes[TOP_TREE, _height(n_trees), 0]
        out = []
        for tree, top, tile, levels, columns in tiles:
            subroot, above = shared.proof(tree, top, tile)
            for i, (leaf, received, doc_id, source) in enumerate(zip(*columns)):
                proof, at = [], i
                for level in levels[:-1]:
                    first = at - at % FAN
                    proof += ["".join(level[first:at]), "".join(level[at + 1:first + FAN])]
                    at //= FAN
                proof += above
                folded = fold_proof(received, proof)
                out.append((doc_id, source, leaf, subroot, root, proof if keep_proofs else [join_digest(proof)],
                            folded, folded == root))
        kinds = (pa.int64(), pa.string(), pa.string(), pa.string(), pa.string(), _STRINGS, pa.string(), pa.bool_())
        names = ("doc_id", "source", "leaf", "subroot", "root", "proof", "folded_root", "verified")
        return pa.table({n: pa.array(c, k) for n, c, k in zip(names, zip(*out), kinds)})
    return run


def _place_sources(leaves: DataFrame, path: str) -> DataFrame:
    """Where each source begins in each partition of ``leaves``, and the numbers of sources and of leaves before it.

    ``leaves`` come sorted by source, with a column ``place`` that rises from row to
    row within a partition and holds the partition in its upper bits. The result has
    a row per partition and source, so it stays small; it is stored under ``path``.
    """
    spark, before = leaves.sparkSession, [Window.unboundedPreceding, -1]
    leaves.groupBy(F.shiftright("place", 33).alias("part"), F.col("source").alias("of")).agg(
        F.count(F.lit(1)).alias("n"), F.min("place").alias("first")).write.parquet(f"{path}/counts")
    counts, of_source = spark.read.parquet(f"{path}/counts"), Window.partitionBy("of")
    runs = counts.withColumn("size", F.sum("n").over(of_source)).withColumn("begins", F.min("part").over(of_source) == F.col("part"))
    earlier = Window.orderBy("part").rowsBetween(*before)  # one row per partition
    parts = runs.groupBy("part").agg(F.sum("n").alias("n"), F.count_if("begins").alias("sources")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("rows_before"),
        F.coalesce(F.sum("sources").over(earlier), F.lit(0)).alias("sources_before"))
    in_part = Window.partitionBy("part").orderBy("first").rowsBetween(*before)
    start = F.col("rows_before") + F.col("first") - F.shiftleft("part", 33)
    tree = F.col("sources_before") + F.coalesce(F.count_if("begins").over(in_part), F.lit(0))
    # A source's first run knows its number and start; its other runs take them over.
    runs.join(parts, "part").withColumn("begin", F.when(F.col("begins"), F.struct(tree.alias("tree"), start.alias("start")))) \
        .withColumn("begin", F.max("begin").over(of_source)) \
        .select("part", "of", "size", "begins", "begin.*", (start - F.col("first") - F.col("begin.start")).alias("shift")) \
        .write.parquet(f"{path}/runs")
    return spark.read.parquet(f"{path}/runs")


def _place_leaves(leaves: DataFrame, runs: DataFrame, tile: int) -> DataFrame:
    """Every leaf with its tree, its index in there, and its pack."""
    index = F.col("place") + F.col("shift")
    return leaves.withColumn("at", F.shiftright("place", 33)) \
        .join(runs, (F.col("at") == F.col("part")) & F.col("source").eqNullSafe(F.col("of"))) \
        .select("doc_id", "source", "leaf", "received", "tree", "size", index.alias("index"),
                F.floor((F.col("start") + index - index % tile) / tile).alias("pack"))


def prove_documents(docs: DataFrame, received: str | None = None, keep_proofs: bool = False,
                    tile_levels: int = TILE_LEVELS) -> DataFrame:
    """Build the manifest of ``docs`` and check every document's text, as received elsewhere, against its root.

    ``docs`` has ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``. ``received``
    names the column with the text as it was received (default: ``text`` itself);
    the other values are taken as they stand. Returns per document ``doc_id``,
    ``source``, its ``leaf``, the ``subroot`` of its source, the ``root`` of all, its
    ``proof``, the ``folded_root`` that the received document leads to with this
    proof, and ``verified``: whether that is ``root``. ``proof`` holds the left and the
    right siblings of each level in turn (as ``fold_proof`` takes them), or, unless
    ``keep_proofs``, one digest of them.

    A null value differs from an empty one, and null sources form a source of
    their own. Null doc_ids come first; rows with equal doc_ids are ordered by
    their digests. An empty table gives no rows. Other columns are ignored.
    """
    spark, path = docs.sparkSession, fresh_work_dir(docs.sparkSession, "merkle")
    about = [F.col(c).cast("string") for c in ("doc_id", "source", "lang", "n_chars")]
    order = [F.asc_nulls_first("source"), F.asc_nulls_first("doc_id"), F.asc("leaf"), F.asc("received")]
    docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), about[1].alias("source"),
                row_digest(*about, F.col("text")).alias("leaf"),
                row_digest(*about, F.col(received or "text")).alias("received")) \
        .repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order).sortWithinPartitions(*order) \
        .withColumn("place", F.monotonically_increasing_id()).write.parquet(f"{path}/leaves")
    leaves = spark.read.parquet(f"{path}/leaves")
    runs = _place_sources(leaves, path)
    n_trees, largest = runs.agg(F.count_if("begins"), F.coalesce(F.max("size"), F.lit(0))).first()
    placed = _place_leaves(leaves, runs, FAN**tile_levels)

    tops = placed.select("pack", "tree", "index", "size", "leaf").groupBy("pack").applyInArrow(_tile_tops(tile_levels), NODES)
    _grow(tops, tile_levels, largest, tile_levels, f"{path}/sources")
    stored = spark.read.schema(NODES).parquet(f"{path}/sources/from=*")
    is_root = (F.col("index") == 0) & (F.pow(F.lit(FAN), "level") >= F.col("size"))
    _grow(stored.where(is_root).select(
        F.lit(None).cast("bigint").alias("pack"), F.lit(TOP_TREE).cast("bigint").alias("tree"), F.lit(0).alias("level"),
        F.col("tree").alias("index"), F.lit(n_trees).cast("bigint").alias("size"), "digest"), 0, n_trees, tile_levels, f"{path}/top")

    wanted = spark.read.schema(NODES).parquet(f"{path}/sources/from={tile_levels}") \
        .groupBy("pack").applyInArrow(_wanted(n_trees), WANTED)
    nodes = stored.unionByName(spark.read.schema(NODES).parquet(f"{path}/top/from=*")).drop("pack", "size")
    fetched = wanted.join(nodes, ["tree", "level", "index"])
    return placed.groupBy("pack").cogroup(fetched.groupBy("pack")).applyInArrow(_expand(n_trees, tile_levels, keep_proofs), PROOFS)
