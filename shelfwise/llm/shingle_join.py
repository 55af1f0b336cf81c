"""N-gram Jaccard join of documents by vertical partitioning.

A document's set holds the distinct ``n``-word shingles of its whole text
(words between ASCII white space, A-Z lower-cased; a text with fewer words is
one shingle; a null text or one without words has an empty set and links
with nothing). Two documents link when the Jaccard similarity of their sets
is at least ``percent`` / 100, compared in integers.

The global shingle order (order of a 46-bit hash) is cut into fragments.

1. Every document sends each fragment the shingles that fall into it. A
   fragment knows all holders of its shingles, so it counts how many distinct
   sets share each one. Identical sets count once, however many copies exist.
2. Per set the shared shingles of all fragments are added up. A set with less
   than ``percent`` percent of shared shingles cannot link and leaves.
3. The survivors are ordered from rare to common shingles. Linked sets must
   share a shingle within a short prefix of that order, so connected
   components over prefix shingles give families outside of which no link
   exists. Large families are cut into blocks of ``block_sets`` sets, and every
   pair of blocks is one unit of work.
4. In a unit, overlaps are counted fragment by fragment (as products of 0/1
   matrices) and summed per pair. Only a spanning tree of the links and each
   set's number of links leave the task.

Nothing is capped: a family of any size is compared completely. Hash
collisions are the only approximation; with 46 bits a pair of 1,000-shingle
texts is miscounted by one shingle with a probability of about one in 70
million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import Tables
from ..operators.similarity import connected_components
from ..session import fresh_work_dir
from .word_columns import row_key
from .words import SLICE_ROWS, doc_ranges, group_sums, hash_strings, mix, split_words, text_slices

HASH_BITS = 46
DOC_BITS = SLICE_ROWS.bit_length() - 1
#: Shared-shingle counts above this are one frequency class of the global order.
COMMON = 255
#: Columns of the 0/1 matrix that are multiplied at once.
MATRIX_COLUMNS = 4096

SEGMENTS = ("fragment int, keys binary, sizes binary, counts binary, low binary, high binary, "
            "doc_ids array<bigint>, row_keys array<bigint>, set_ids array<bigint>, n_shingles array<bigint>")
SHARED = ("bucket int, keys binary, sizes binary, counts binary, hashes binary, holders binary, "
          "doc_ids array<bigint>, row_keys array<bigint>, set_ids array<bigint>, n_shingles array<bigint>")
SURVIVORS = "set_id bigint, size bigint, hashes binary, prefix array<bigint>"
LINKS = "a bigint, b bigint, links bigint"


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Size of each text's shingle set, and the sorted HASH_BITS-bit hashes of all sets in turn."""
    words = split_words(texts)
    hashes = hash_strings(words.distinct)[words.code]
    starts = doc_ranges(words.counts)
    place = np.arange(len(hashes)) - starts[words.doc]
    length = words.counts[words.doc]
    first = (place + n <= length) | (place == 0)
    at = np.flatnonzero(first)
    total = np.zeros(len(at), np.uint64)
    for j in range(n):
        inside = place[at] + j < length[at]
        part = hashes[np.minimum(at + j, max(len(hashes) - 1, 0))]
        # Odd multipliers per place keep word order; a missing word counts as a constant of its own.
        total = total * np.uint64(0xD6E8FEB86659FD93) + np.where(inside, part, np.uint64(j + 1))
    keys = (words.doc[at].astype(np.uint64) << np.uint64(HASH_BITS)) | (mix(total) >> np.uint64(64 - HASH_BITS))
    keys = np.sort(keys)
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    sizes = np.bincount((keys >> np.uint64(HASH_BITS)).astype(np.int64), minlength=len(texts))
    return sizes, keys & np.uint64((1 << HASH_BITS) - 1)


def _cut_into_fragments(n: int, fragment_bits: int):
    rest = HASH_BITS - fragment_bits

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch):
                sizes, hashes = shingle_sets(piece.column("text"), n)
                ids = mix(group_sums(mix(hashes), sizes) + sizes.astype(np.uint64)).view(np.int64)
                doc = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
                # One sort groups by fragment, then document: fragment | document | rest of the hash.
                order = ((hashes >> np.uint64(rest)) << np.uint64(rest + DOC_BITS)) | (doc << np.uint64(rest)) \
                    | (hashes & np.uint64((1 << rest) - 1))
                order = np.sort(order)
                cuts = np.searchsorted(order, np.arange((1 << fragment_bits) + 1, dtype=np.uint64)
                                       << np.uint64(rest + DOC_BITS))
                rows = []
                for f in range(1 << fragment_bits):
                    part = order[cuts[f]:cuts[f + 1]]
                    if len(part):
                        owner = ((part >> np.uint64(rest)) & np.uint64(SLICE_ROWS - 1)).astype(np.int64)
                        held = np.bincount(owner, minlength=len(sizes))
                        own = np.flatnonzero(held)
                        low = part & np.uint64((1 << rest) - 1)
                        rows.append((f, ids[own].tobytes(), sizes[own].astype(np.int32).tobytes(),
                                     held[own].astype(np.int32).tobytes(), low.astype(np.uint32).tobytes(),
                                     (low >> np.uint64(32)).astype(np.uint8).tobytes(), None, None, None, None))
                home = int(ids.view(np.uint64)[0] >> np.uint64(64 - fragment_bits)) if fragment_bits else 0
                rows.append((home, None, None, None, None, None, piece.column("doc_id").to_pylist(),
                             piece.column("row_key").to_pylist(), ids.tolist(), sizes.tolist()))
                yield _rows(rows, SEGMENT_TYPES)
    return run


_LIST = pa.list_(pa.int64())
SEGMENT_TYPES = {"fragment": pa.int32(), "keys": pa.binary(), "sizes": pa.binary(), "counts": pa.binary(),
                 "low": pa.binary(), "high": pa.binary(), "doc_ids": _LIST, "row_keys": _LIST, "set_ids": _LIST, "n_shingles": _LIST}
SHARED_TYPES = {"bucket": pa.int32(), "keys": pa.binary(), "sizes": pa.binary(), "counts": pa.binary(),
                "hashes": pa.binary(), "holders": pa.binary(), "doc_ids": _LIST, "row_keys": _LIST, "set_ids": _LIST,
                "n_shingles": _LIST}


def _rows(rows: list[tuple], types: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in types]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], names=list(types))


def _joined(rows: list[dict], name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(r[name] for r in rows), kind)


def _count_holders(fragment_bits: int, bucket_count: int):
    """Within a fragment: keep shingles that at least two different sets hold, with their number of holders."""
    rest = HASH_BITS - fragment_bits

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = []
        for batch in batches:
            for r in batch.to_pylist():
                if r["keys"] is None:
                    yield _rows([(0, None, None, None, None, None, r["doc_ids"], r["row_keys"], r["set_ids"],
                                  r["n_shingles"])], SHARED_TYPES)
                else:
                    packed.append(r)
        if not packed:
            return
        fragment = packed[0]["fragment"]
        keys, sizes, counts = (_joined(packed, c, k) for c, k in
                               (("keys", np.int64), ("sizes", np.int32), ("counts", np.int32)))
        values = _joined(packed, "low", np.uint32).astype(np.uint64) \
            | (_joined(packed, "high", np.uint8).astype(np.uint64) << np.uint64(32))
        packed.clear()
        _, first = np.unique(keys, return_index=True)
        once = np.zeros(len(keys), bool)
        once[first] = True
        values, keys, sizes, counts = values[np.repeat(once, counts)], keys[once], sizes[once], counts[once]
        found, holders = np.unique(values, return_counts=True)
        found, holders = found[holders > 1], holders[holders > 1]
        if not len(found):
            return
        at = np.minimum(np.searchsorted(found, values), len(found) - 1)
        shared = found[at] == values
        owner = np.repeat(np.arange(len(keys)), counts)[shared]
        hashes = values[shared] | np.uint64(fragment << rest)
        common = np.minimum(holders[at[shared]], COMMON).astype(np.uint8)
        bucket = (keys.view(np.uint64) % np.uint64(bucket_count)).astype(np.int64)
        order = np.argsort(bucket[owner], kind="stable")
        owner, hashes, common = owner[order], hashes[order], common[order]
        cuts = np.searchsorted(bucket[owner], np.arange(bucket_count + 1))
        rows = []
        for b in range(bucket_count):
            part = slice(cuts[b], cuts[b + 1])
            if cuts[b] < cuts[b + 1]:
                own, held = np.unique(owner[part], return_counts=True)
                rows.append((b, keys[own].tobytes(), sizes[own].tobytes(), held.astype(np.int32).tobytes(),
                             hashes[part].tobytes(), common[part].tobytes(), None, None, None, None))
        yield _rows(rows, SHARED_TYPES)
    return run


def _select_survivors(percent: int):
    """Within a bucket of sets: keep those with enough shared shingles; give the prefix in rare-first order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = [r for batch in batches for r in batch.to_pylist()]
        if not packed:
            return
        keys, sizes, counts = (_joined(packed, c, k) for c, k in
                               (("keys", np.int64), ("sizes", np.int32), ("counts", np.int32)))
        hashes, holders = _joined(packed, "hashes", np.uint64), _joined(packed, "holders", np.uint8)
        packed.clear()
        ids, first, inverse = np.unique(keys, return_index=True, return_inverse=True)
        size = sizes[first].astype(np.int64)
        shared = np.bincount(inverse, counts, len(ids)).astype(np.int64)
        keep = 100 * shared >= percent * size
        owner = np.repeat(inverse, counts)
        take = keep[owner]
        owner, hashes, holders = owner[take], hashes[take], holders[take]
        order = np.lexsort((hashes, holders, owner))
        owner, hashes = owner[order], hashes[order]
        cuts = np.searchsorted(owner, np.arange(len(ids) + 1))
        rows = []
        for i in np.flatnonzero(keep):
            own = hashes[cuts[i]:cuts[i + 1]]
            # Shingles that no other set holds come first in the order and fill part of the prefix.
            prefix = size[i] - -(-size[i] * percent // 100) + 1 - (size[i] - len(own))
            rows.append((int(ids[i]), int(size[i]), own.tobytes(), own[:prefix].view(np.int64).tolist()))
        types = {"set_id": pa.int64(), "size": pa.int64(), "hashes": pa.binary(), "prefix": _LIST}
        for start in range(0, len(rows), 1000):
            yield _rows(rows[start:start + 1000], types)
    return run


def _links_of_unit(rows: list[tuple], percent: int) -> pd.DataFrame:
    """Count overlaps between the sets of two blocks (or within one) and return tree edges and link counts."""
    ids = np.array([r[0] for r in rows], np.int64)
    size = np.array([r[1] for r in rows], np.int64)
    block = np.array([r[3] for r in rows])
    held = np.array([len(r[2]) // 8 for r in rows])
    _, column, holders = np.unique(np.frombuffer(b"".join(r[2] for r in rows), np.uint64), return_inverse=True,
                                   return_counts=True)
    owner = np.repeat(np.arange(len(ids)), held)
    useful = holders[column] > 1
    renumbered = np.cumsum(holders > 1) - 1
    owner, column = owner[useful], renumbered[column[useful]]
    overlap = np.zeros((len(ids), len(ids)), np.float32)
    for start in range(0, int((holders > 1).sum()), MATRIX_COLUMNS):
        inside = (column >= start) & (column < start + MATRIX_COLUMNS)
        fragment = np.zeros((len(ids), MATRIX_COLUMNS), np.float32)
        fragment[owner[inside], column[inside] - start] = 1
        overlap += fragment @ fragment.T
    common = overlap.astype(np.int64)
    linked = 100 * common >= percent * (size[:, None] + size[None, :] - common)
    np.fill_diagonal(linked, False)
    if block.min() != block.max():  # links within a block are counted in the block's own unit
        linked &= block[:, None] != block[None, :]
    root = np.arange(len(ids))
    while True:
        lowest = np.minimum(root, np.where(linked, root[None, :], len(ids)).min(axis=1))
        lowest = lowest[lowest]
        if (lowest == root).all():
            break
        root = lowest
    degree = linked.sum(axis=1)
    out = pd.DataFrame({"a": ids, "b": ids[root], "links": degree})
    return out[degree > 0]


def _join_units(percent: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, rows = None, []
        for frame in frames:
            for r in frame.itertuples(index=False):
                unit = (r.family, r.low, r.high)
                if unit != current:
                    if len(rows) > 1:
                        yield _links_of_unit(rows, percent)
                    current, rows = unit, []
                rows.append((r.set_id, r.size, r.hashes, r.block))
        if len(rows) > 1:
            yield _links_of_unit(rows, percent)
    return run


def _fragment_bits(spark: SparkSession) -> int:
    # Fragments follow the session's shuffle partitions; 2**6 to 2**14 of them keep the rest of a hash in 40 bits.
    wanted = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(14, max(6, (wanted - 1).bit_length()))


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80, block_sets: int = 128) -> DataFrame:
    """Group documents that are linked by similar word shingles.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (smallest doc_id reachable over links, its own included),
    ``set_id`` (equal for identical sets), ``n_links`` (number of different sets that
    its set links with), ``row_key`` (a hash of the row) and ``group`` (equal within a
    component, null for an empty set). Repeated rows are copies of each other. A
    null doc_id never names a component unless no member has an id. An empty
    table gives an empty result.
    """
    spark = docs.sparkSession
    work = fresh_work_dir(spark, "shingle-join")
    bits = _fragment_bits(spark)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    segments = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"),
                           row_key(docs).alias("row_key")) \
        .mapInArrow(_cut_into_fragments(n, bits), SEGMENTS)
    segments.repartitionById(1 << bits, F.col("fragment")).mapInArrow(_count_holders(bits, buckets), SHARED) \
        .write.parquet(f"{work}/shared")
    shared = spark.read.schema(SHARED).parquet(f"{work}/shared")
    members = shared.where("keys is null").select(F.explode(F.arrays_zip("doc_ids", "row_keys", "set_ids", "n_shingles")).alias("m")) \
        .select(F.col("m.doc_ids").alias("doc_id"), F.col("m.row_keys").alias("row_key"), F.col("m.set_ids").alias("set_id"),
                F.col("m.n_shingles").alias("n_shingles"))
    shared.where("keys is not null").drop("doc_ids", "row_keys", "set_ids", "n_shingles") \
        .repartitionById(buckets, F.col("bucket")).mapInArrow(_select_survivors(percent), SURVIVORS) \
        .write.parquet(f"{work}/survivors")
    survivors = spark.read.schema(SURVIVORS).parquet(f"{work}/survivors")

    held = survivors.select("set_id", F.explode("prefix").alias("shingle"))
    leaders = held.groupBy("shingle").agg(F.min("set_id").alias("leader"))
    meeting = held.join(leaders, "shingle").where("set_id != leader").select(
        F.col("set_id").alias("a"), F.col("leader").alias("b")).distinct()
    families = connected_components(meeting).select(F.col("node").alias("set_id"), F.col("component").alias("family"))
    blocks = families.groupBy("family").agg(F.ceil(F.count("*") / block_sets).cast("int").alias("blocks"))
    placed = survivors.select("set_id", "size", "hashes").join(families.join(blocks, "family"), "set_id") \
        .withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
    units = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "set_id", "size", "hashes", "block")
    keys = ["family", "low", "high"]
    units.repartition(buckets, *keys).sortWithinPartitions(*keys).mapInPandas(_join_units(percent), LINKS) \
        .write.parquet(f"{work}/links")
    links = spark.read.schema(LINKS).parquet(f"{work}/links")

    groups = connected_components(links.where("a != b").select("a", "b"))
    degrees = links.groupBy(F.col("a").alias("set_id")).agg(F.sum("links").alias("n_links"))
    sets = members.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("lowest")) \
        .join(groups.withColumnRenamed("node", "set_id"), "set_id", "left") \
        .withColumn("component", F.coalesce("component", "set_id")).join(degrees, "set_id", "left")
    lowest = sets.groupBy("component").agg(F.min("lowest").alias("component_id"))
    labelled = sets.join(lowest, "component").select("set_id", "component_id", F.col("component").alias("group"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    return members.join(labelled, "set_id", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        "set_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "row_key", "group")


def drop_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``docs``, with all its columns, reduced to one document of each group of near duplicates.

    The document with the smallest doc_id stays. Documents without words have no
    group and stay, except that equal rows count as one.
    """
    found = near_duplicates(docs, n, percent)
    group = F.when(F.col("n_shingles") > 0, F.struct(F.lit(0).alias("kind"), F.col("group").alias("id"))).otherwise(
        F.struct(F.lit(1).alias("kind"), F.col("row_key").alias("id")))
    kept = found.groupBy(group).agg(F.min_by("row_key", F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("__kept"))
    return docs.withColumn("__kept", row_key(docs)).join(kept.select("__kept"), "__kept", "left_semi") \
        .dropDuplicates(["__kept"]).select(*docs.columns)


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of ``documents`` whose 4-word shingle sets overlap by at least 85 percent."""
    return near_duplicates(Tables(spark, tables_dir).documents, n=4, percent=85).drop("row_key", "group")
