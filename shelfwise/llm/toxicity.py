"""Toxicity classifier learned from confirmed toxic examples and unlabelled text.

Features say how a text uses a word or a word beginning (3 to 7 letters): at
all, or in at least a given share of its words. Out of all features of a
bounded training sample, those much commoner in toxic examples than in
unlabelled text are kept. A logistic model over them minimises the
non-negative positive-unlabelled risk

    prior * E_toxic[loss(+)] + max(0, E_unlabelled[loss(-)] - prior * E_toxic[loss(-)])

which needs no confirmed clean example. Labels of clean documents serve one
purpose only: the share of toxic ones among labelled documents is the prior.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import Tables
from ..session import fresh_work_dir
from .ppm_score import fold
from .words import Words, hash_strings, mix, split_words, text_slices

MAX_TOXIC = 6_000
MAX_UNLABELLED = 14_000
MAX_FEATURES = 4_096
PREFIXES = (3, 4, 5, 6, 7)
#: A feature is present from one use on, or from these shares of a text's words.
SHARES = (0.0, 0.005, 0.01, 0.02)
#: Share of toxic texts among those with a feature, estimated from the prior, from which on it is kept.
LEAST_PRECISION = 0.75
COUNT_FRAGMENTS = 16

COUNTS = "fragment int, features binary, toxic binary, unlabelled binary"
_COUNT_TYPES = {"fragment": pa.int32(), "features": pa.binary(), "toxic": pa.binary(), "unlabelled": pa.binary()}


def word_features(distinct: pa.StringArray) -> np.ndarray:
    """For each word the hashes of its letters and of their beginnings; 0 where it has none of that length."""
    letters = pc.replace_substring_regex(pc.utf8_lower(distinct), r"^[^\p{L}]+|[^\p{L}]+$", "")
    length = pc.utf8_length(letters).to_numpy(zero_copy_only=False)
    columns = [np.where(length > 0, hash_strings(letters), 0)]
    for n in PREFIXES:
        start = hash_strings(pc.utf8_slice_codeunits(letters, 0, n))
        columns.append(np.where(length >= n, mix(start + np.uint64(n)), 0))
    return np.stack(columns, axis=1).astype(np.uint64)


def text_features(words: Words, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every (document, feature) of a slice; ``features`` has a row of hashes per distinct word, 0 for none."""
    found, at = np.unique(features, return_inverse=True)
    at = at.reshape(features.shape)
    none = found[0] == 0 if len(found) else False
    useful = (features != 0).any(axis=1)[words.code]
    doc, rows = words.doc[useful], at[words.code[useful]]
    uses = (rows.astype(np.uint64) << np.uint64(14)) | doc[:, None].astype(np.uint64)
    uses = uses[rows > 0] if none else uses.ravel()
    uses = np.sort(uses)
    cuts = np.flatnonzero(np.concatenate([[True], uses[1:] != uses[:-1], [True]])) if len(uses) else np.zeros(1, int)
    uses, counts = uses[cuts[:-1]], np.diff(cuts)
    doc = (uses & np.uint64((1 << 14) - 1)).astype(np.int64)
    feature = found[(uses >> np.uint64(14)).astype(np.int64)] if len(uses) else np.zeros(0, np.uint64)
    docs, out = [], []
    for level, share in enumerate(SHARES):
        enough = counts >= share * words.counts[doc]
        docs.append(doc[enough])
        out.append(mix(feature[enough] + np.uint64(level)))
    return np.concatenate(docs), np.concatenate(out)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in text_slices(batch, 2 << 20):
            words = split_words(piece.column("text"))
            doc, feature = text_features(words, word_features(words.distinct))
            toxic = piece.column("toxic").to_numpy(zero_copy_only=False).astype(bool)
            found, at = np.unique(feature, return_inverse=True)
            positive = np.bincount(at, toxic[doc], len(found)).astype(np.int32)
            rest = np.bincount(at, ~toxic[doc], len(found)).astype(np.int32)
            owner = found >> np.uint64(60)
            parts = [owner == f for f in range(COUNT_FRAGMENTS)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(COUNT_FRAGMENTS), pa.int32())]
                + [pa.array([x[p].tobytes() for p in parts], pa.binary()) for x in (found, positive, rest)],
                names=list(_COUNT_TYPES))


def _select_features(n_toxic: int, n_unlabelled: int, prior: float,
                     batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features of a fragment that are clearly commoner in toxic examples, with the evidence for it."""
    rows = [r for batch in batches for r in batch.to_pylist()]
    if not rows:
        return
    features, toxic, rest = (np.concatenate([np.frombuffer(r[c], k) for r in rows]) for c, k in (
        ("features", np.uint64), ("toxic", np.int32), ("unlabelled", np.int32)))
    found, at = np.unique(features, return_inverse=True)
    toxic, rest = np.bincount(at, toxic, len(found)), np.bincount(at, rest, len(found))
    lift = ((toxic + 0.5) / (n_toxic + 1)) / ((rest + 0.5) / (n_unlabelled + 1))
    keep = (prior * lift >= LEAST_PRECISION) & (toxic >= max(3, 0.004 * n_toxic))
    evidence = toxic[keep] * np.log(lift[keep])
    yield pa.RecordBatch.from_arrays([pa.array(found[keep].view(np.int64)), pa.array(evidence)],
                                     names=["feature", "evidence"])


def _selected_of_piece(piece: pa.RecordBatch, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(document, place in ``chosen``) for the selected features of a slice."""
    words = split_words(piece.column("text"))
    features = word_features(words.distinct)
    base = np.isin(features, chosen["base"])
    doc, feature = text_features(words, np.where(base, features, 0))
    at = np.minimum(np.searchsorted(chosen["feature"], feature), max(len(chosen["feature"]) - 1, 0))
    hit = chosen["feature"][at] == feature if len(chosen["feature"]) else np.zeros(len(feature), bool)
    return doc[hit], at[hit]


def unmix(x: np.ndarray) -> np.ndarray:
    """The inverse of ``words.mix``."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(pow(0xBF58476D1CE4E5B9, -1, 1 << 64))
    x = x ^ (x >> np.uint64(29)) ^ (x >> np.uint64(58))
    x = x * np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
    return x ^ (x >> np.uint64(31)) ^ (x >> np.uint64(62))


def _sample_features(chosen, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in text_slices(batch):
            doc, at = _selected_of_piece(piece, chosen)
            lists = [at[doc == d].tolist() for d in range(piece.num_rows)]
            yield pa.RecordBatch.from_arrays([piece.column("toxic"), pa.array(lists, pa.list_(pa.int64()))],
                                             names=["toxic", "features"])


def fit_non_negative(toxic: list[list[int]], unlabelled: list[list[int]], n_features: int, prior: float,
                     steps: int = 600, rate: float = 0.1, decay: float = 1e-5) -> np.ndarray:
    """Weights (the last one is the constant) of the logistic model with the least non-negative risk.

    Whenever the estimated risk of the clean part falls below zero, the step
    goes up its gradient instead, which undoes overfitting to the examples.
    """
    rows = toxic + unlabelled
    counts = np.array([len(r) for r in rows], np.int64)
    owner, feature = np.repeat(np.arange(len(rows)), counts), np.array([f for r in rows for f in r], np.int64)
    positive = np.arange(len(rows)) < len(toxic)
    to_toxic, to_rest = prior / max(len(toxic), 1), 1 / max(len(unlabelled), 1)
    weights, first, second = np.zeros(n_features + 1), np.zeros(n_features + 1), np.zeros(n_features + 1)
    weights[-1] = np.log(prior / (1 - prior))
    for step in range(1, steps + 1):
        value = np.bincount(owner, weights[feature], len(rows)) + weights[-1]
        chance = 1 / (1 + np.exp(-np.clip(value, -40, 40)))
        as_clean = np.where(positive, -to_toxic, to_rest)
        clean_risk = (as_clean * np.logaddexp(0, value)).sum()
        slope = as_clean * chance
        slope = np.where(positive, to_toxic * (chance - 1), 0) + slope if clean_risk >= 0 else -slope
        gradient = np.append(np.bincount(feature, slope[owner], n_features), slope.sum()) + decay * weights
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient ** 2
        weights -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-9)
    return weights


def _scores(piece: pa.RecordBatch, chosen: dict[str, np.ndarray], weights: np.ndarray) -> np.ndarray:
    doc, at = _selected_of_piece(piece, chosen)
    value = np.bincount(doc, weights[at], piece.num_rows) + weights[-1]
    return 1 / (1 + np.exp(-np.clip(value, -40, 40)))


def _score(model, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in text_slices(batch):
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(_scores(piece, *model.value))],
                                             names=["doc_id", "score"])


def train(docs: DataFrame, labels: DataFrame, learn: Column, max_toxic: int = MAX_TOXIC,
          max_unlabelled: int = MAX_UNLABELLED) -> tuple[dict, np.ndarray]:
    """Fit the model on at most ``max_toxic`` confirmed and ``max_unlabelled`` other documents.

    ``learn`` is a condition on doc_id; rows outside of it give neither labels
    nor text. Both samples are picked by a hash of doc_id.
    """
    spark = docs.sparkSession
    path = fresh_work_dir(spark, "toxicity") + "/sample"
    known = labels.where(learn & F.col("toxic").isNotNull()).groupBy(F.col("doc_id").cast("bigint").alias("doc_id")) \
        .agg((F.max("toxic") == 1).alias("toxic"))
    share = known.agg(F.avg(F.col("toxic").cast("int"))).first()[0] or 0.0
    prior = min(max(share, 0.001), 0.5)
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    toxic = known.where("toxic").select("doc_id").orderBy(*order).limit(max_toxic).withColumn("toxic", F.lit(True))
    rest = docs.where(learn & F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("bigint").alias("doc_id")) \
        .distinct().orderBy(F.xxhash64(F.lit("unlabelled"), "doc_id"), "doc_id").limit(max_unlabelled) \
        .withColumn("toxic", F.lit(False))
    # At most max_toxic + max_unlabelled ids: a broadcast of known size.
    ids = spark.createDataFrame(toxic.unionAll(rest).collect(), "doc_id bigint, toxic boolean")
    docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .join(F.broadcast(ids), "doc_id").select("text", "toxic").write.parquet(path)
    sample = spark.read.schema("text string, toxic boolean").parquet(path)
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    selected = sample.mapInArrow(_count_features, COUNTS).repartitionById(COUNT_FRAGMENTS, F.col("fragment")) \
        .mapInArrow(partial(_select_features, sizes.get(True, 0), sizes.get(False, 0), prior),
                    "feature bigint, evidence double") \
        .orderBy(F.desc("evidence"), "feature").limit(MAX_FEATURES).toPandas()
    feature = np.sort(selected["feature"].to_numpy(np.int64).view(np.uint64))
    base = np.unique(np.concatenate([unmix(feature) - np.uint64(level) for level in range(len(SHARES))]))
    chosen = {"feature": feature, "base": base}
    rows = sample.mapInArrow(partial(_sample_features, chosen), "toxic boolean, features array<bigint>") \
        .toArrow().to_pylist()
    weights = fit_non_negative([r["features"] for r in rows if r["toxic"]],
                               [r["features"] for r in rows if not r["toxic"]], len(feature), prior)
    return chosen, weights


def score_toxicity(docs: DataFrame, labels: DataFrame, learn: Column) -> DataFrame:
    """Score every whole text; returns ``doc_id`` and ``score`` per row.

    ``labels`` has doc_id and toxic (0, 1 or null); repeated labels count as toxic
    if any is. Only rows that meet ``learn``, a condition on doc_id, are learned
    from. A null text is an empty one and gets the score of a text without any
    sign of toxicity. Without toxic examples every text scores low. Other columns
    of ``docs`` are dropped, whatever their names.
    """
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(train(docs, labels, learn))
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(partial(_score, model), "doc_id bigint, score double")


def _keep_clean(model, threshold: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in text_slices(batch):
            yield piece.filter(pa.array(_scores(piece, *model.value) < threshold))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``docs``, with all its columns, without the texts that score at least ``threshold``; learns from all labels."""
    model = docs.sparkSession.sparkContext.broadcast(train(docs, labels, F.lit(True)))
    return docs.mapInArrow(partial(_keep_clean, model, threshold), docs.schema)


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score ``documents``; every third (by hash of its id) is held out from learning."""
    t = Tables(spark, tables_dir)
    held_out = fold(F.col("doc_id"), 3) == 1
    return score_toxicity(t.documents, t.labels, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
