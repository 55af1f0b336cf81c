"""Exact top-k inner-product search over an impact-ordered index.

Components are quantised to the integers ``floor(256 * x)``, the impacts. The
index holds blocks of vectors. The postings of a block, one per vector and
component, are stored in segments of falling absolute impact. Each segment comes
with the length of what every vector has left in later ones. A search adds segments
to the scores of a block of queries in this order. What later segments can still
contribute is at most the length of the query times the length left in the vector
(Cauchy-Schwarz). Vectors whose upper bound is below the k-th best lower bound are
proven non-members. Once few possible members are left, later segments are not
read any more, and the possible members get their exact integer score from the
stored vectors.

Queries travel in blocks to all index blocks, and every pair of blocks returns
at most k rows a query. No result depends on the layout.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..catalog import Tables
from ..session import fresh_work_dir

SCALE = 256
BLOCK_VECTORS = 8_192
BLOCK_QUERIES = 1_024
SEGMENTS = 8
#: Segments are added until at most this share of a block's vectors are possible members.
ENOUGH = 0.02
#: Integers up to this size are exact in double precision.
EXACT = float(1 << 53)

INDEX = ("block bigint, dimensions int, ids binary, is_query binary, impacts binary, "
         "segments array<struct<places: binary, impacts: binary, left: binary>>")
_INDEX_TYPES = {"block": pa.int64(), "dimensions": pa.int32(), "ids": pa.binary(), "is_query": pa.binary(),
                "impacts": pa.binary(),
                "segments": pa.list_(pa.struct([(c, pa.binary()) for c in ("places", "impacts", "left")]))}
QUERIES = "q_dimensions int, q_ids binary, q_blocks binary, q_places binary, q_impacts binary"
_QUERY_TYPES = {"q_dimensions": pa.int32(), "q_ids": pa.binary(), "q_blocks": pa.binary(), "q_places": pa.binary(),
                "q_impacts": pa.binary()}
HITS = "q_block bigint, q_place bigint, query_id bigint, vec_id bigint, score bigint"


def _row(types: dict[str, pa.DataType], *values) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types.values())], names=list(types))


def pack(values: np.ndarray) -> bytes:
    """Whole numbers as 16-bit integers if they fit, else in double precision."""
    small = not values.size or np.abs(values).max() < 1 << 15
    return values.astype(np.int16 if small else np.float64).tobytes()


def unpack(packed: bytes, count: int) -> np.ndarray:
    """``count`` numbers that ``pack`` wrote."""
    return np.frombuffer(packed, np.int16 if len(packed) == 2 * count else np.float64).astype(np.float64)


def posting_segments(vectors: np.ndarray) -> list[dict[str, bytes]]:
    """Postings of a block by falling absolute impact, in segments of about equal length; zeros have none.

    ``places`` number the components of all vectors in turn, and ``left`` is the
    length of each vector's components in later segments.
    """
    flat = vectors.ravel()
    order = np.argsort(-np.abs(flat), kind="stable")[:np.count_nonzero(flat)]
    squares = (vectors ** 2).sum(axis=1)
    segments = []
    for places in np.array_split(order, SEGMENTS):
        squares -= np.bincount(places // max(vectors.shape[1], 1), flat[places] ** 2, len(vectors))
        segments.append({"places": places.astype(np.uint32).tobytes(), "impacts": pack(flat[places]),
                         "left": np.sqrt(np.maximum(squares, 0)).tobytes()})
    return segments


def _block_row(number: int, dimensions: int, ids: np.ndarray, asks: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
    return _row(_INDEX_TYPES, number, dimensions, ids.tobytes(), asks.tobytes(), pack(vectors), posting_segments(vectors))


def _build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    waiting: dict[int, list[tuple]] = {}
    for batch in batches:
        vectors = batch.column("vector")
        lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
        values = pc.fill_null(vectors.flatten(), np.nan).to_numpy(zero_copy_only=False)
        starts = np.concatenate([[0], np.cumsum(lengths)])
        present = vectors.is_valid().to_numpy(zero_copy_only=False)
        ids = batch.column("vec_id").to_numpy(zero_copy_only=False)
        asks = batch.column("is_query").to_numpy(zero_copy_only=False).astype(bool)
        for d in np.unique(lengths[present]):
            rows = np.flatnonzero(present & (lengths == d))
            part = values[starts[rows][:, None] + np.arange(d)]
            fine = np.isfinite(part).all(axis=1)
            waiting.setdefault(int(d), []).append(
                (ids[rows[fine]], asks[rows[fine]], np.floor(SCALE * part[fine].astype(np.float64))))
            while sum(len(w[0]) for w in waiting[int(d)]) >= BLOCK_VECTORS:
                merged = [np.concatenate(x) for x in zip(*waiting[int(d)])]
                waiting[int(d)] = [tuple(x[BLOCK_VECTORS:] for x in merged)]
                yield _block_row(number, d, *(x[:BLOCK_VECTORS] for x in merged))
                number += 1
    for d, parts in waiting.items():
        merged = [np.concatenate(x) for x in zip(*parts)]
        if len(merged[0]):
            yield _block_row(number, d, *merged)
            number += 1


def _build_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting: dict[int, list[tuple]] = {}

    def flush(d: int) -> Iterator[pa.RecordBatch]:
        merged = [np.concatenate(x) for x in zip(*waiting.pop(d))]
        for start in range(0, len(merged[0]), BLOCK_QUERIES):
            yield _row(_QUERY_TYPES, d, *(x[start:start + BLOCK_QUERIES].tobytes() for x in merged))

    for batch in batches:
        for r in batch.to_pylist():
            d = r["dimensions"]
            places = np.flatnonzero(np.frombuffer(r["is_query"], bool))
            impacts = unpack(r["impacts"], len(r["ids"]) // 8 * d).reshape(len(r["ids"]) // 8, d)
            waiting.setdefault(d, []).append((np.frombuffer(r["ids"], np.int64)[places],
                                              np.full(len(places), r["block"]), places, impacts[places]))
            if sum(len(w[0]) for w in waiting[d]) >= BLOCK_QUERIES:
                yield from flush(d)
    for d in list(waiting):
        yield from flush(d)


def possible_members(queries: np.ndarray, segments: list[dict[str, bytes]], barred: np.ndarray, k: int) -> tuple[np.ndarray, int]:
    """(query, vector) pairs that can't be ruled out of the top k, and the number of segments read to find them.

    ``barred`` marks pairs that are out of the question. A query with at most k
    vectors keeps them all.
    """
    possible, (n_queries, n_vectors) = ~barred, barred.shape
    if n_vectors <= k:
        return possible, 0
    scores = np.zeros((n_queries, n_vectors))
    length = np.sqrt((queries ** 2).sum(axis=1))[:, None]
    for n_read, segment in enumerate(segments, 1):
        places = np.frombuffer(segment["places"], np.uint32)
        part = np.zeros((n_vectors, queries.shape[1]))
        part.ravel()[places] = unpack(segment["impacts"], len(places))
        scores += queries @ part.T
        # Sums of rounded squares may be off by a little more than a rounded score.
        slack = length * (np.frombuffer(segment["left"]) + 1e-6)[None, :] * (1 + 1e-6) + 1e-9 * (1 + np.abs(scores))
        least = np.partition(np.where(barred, -np.inf, scores - slack), -k, axis=1)[:, -k][:, None]
        possible = ~barred & (scores + slack >= least)
        if possible.mean() <= ENOUGH:
            return possible, n_read
    return possible, len(segments)


def _exact_scores(queries: np.ndarray, vectors: np.ndarray) -> list[int] | np.ndarray:
    if queries.size and np.abs(queries).max() * np.abs(vectors).max() * queries.shape[1] >= EXACT:
        return [sum(int(a) * int(b) for a, b in zip(q, v)) for q, v in zip(queries, vectors)]
    return (queries * vectors).sum(axis=1).astype(np.int64)


def _search(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            r = batch.slice(i, 1).to_pylist()[0]
            ids, q_ids, q_blocks, q_places = (np.frombuffer(r[c], np.int64) for c in ("ids", "q_ids", "q_blocks", "q_places"))
            vectors = unpack(r["impacts"], len(ids) * r["dimensions"]).reshape(len(ids), -1)
            queries = np.frombuffer(r["q_impacts"], np.float64).reshape(len(q_ids), -1)
            barred = np.zeros((len(q_ids), len(ids)), bool)
            own = np.flatnonzero(q_blocks == r["block"])
            barred[own, q_places[own]] = True
            q, v = np.nonzero(possible_members(queries, r["segments"], barred, k)[0])
            scores = np.concatenate([_exact_scores(queries[q[s:s + 65536]], vectors[v[s:s + 65536]])
                                     for s in range(0, len(q), 65536)] or [np.zeros(0, np.int64)])
            order = np.lexsort((ids[v], -scores, q))
            q, v, scores = q[order], v[order], scores[order]
            best = np.arange(len(q)) - np.searchsorted(q, q) < k
            q, v, scores = q[best], v[best], scores[best]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (
                q_blocks[q], q_places[q], q_ids[q], ids[v], scores)],
                names=["q_block", "q_place", "query_id", "vec_id", "score"])


def search_top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` best other rows for every query row, by integer inner product of impacts.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` from
    1, ``vec_id`` and ``score``; equal scores go to the smaller vec_id. Vectors that
    are null or hold a null or non-finite component take no part, nor do rows
    without a vec_id. Only vectors with as many components as the query are
    candidates. Every row is a candidate of its own: a repeated vec_id can appear
    twice, and its rows find each other. Scores must fit 64 bits.
    """
    spark = vectors.sparkSession
    path = fresh_work_dir(spark, "top-k") + "/index"
    vectors.where("vec_id is not null").select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.coalesce(is_query, F.lit(False)).alias("is_query"),
        F.col("embedding").cast("array<double>").alias("vector")).mapInArrow(_build_blocks, INDEX).write.parquet(path)
    index = spark.read.schema(INDEX).parquet(path)
    blocks = max(index.select("block").count(), 1)
    shelf = index.withColumn("shelf", F.pmod(F.xxhash64("block"), F.lit(blocks))).drop("is_query")
    # Every query block visits every shelf, so it meets each index block once.
    queries = index.coalesce(max(1, blocks // 16)).mapInArrow(_build_queries, QUERIES) \
        .withColumn("shelf", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))) \
        .withColumn("shelf", F.col("shelf").cast("bigint"))
    hits = shelf.join(queries, (shelf["shelf"] == queries["shelf"]) & (F.col("dimensions") == F.col("q_dimensions"))) \
        .drop("shelf").mapInArrow(partial(_search, k), HITS)
    best = Window.partitionBy("q_block", "q_place").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def top_k_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest other vectors of ``embeddings`` for every row whose vec_id is divisible by 50."""
    return search_top_k(Tables(spark, tables_dir).embeddings, F.col("vec_id") % 50 == 0)
