"""Language-model scores by prediction by partial matching (PPM) over bytes.

The model is a trie of byte contexts of up to five bytes, with the counts of
the byte that follows, taken from every training document. In a context, a
byte seen ``count`` times gets ``(2 * count - 1) / (2 * total)`` and the escape
gets ``different / (2 * total)``. After an escape the next shorter context
decides among the bytes that the longer one has not seen. The value 0xFF, which
no UTF-8 text contains, stands for the end of a text, so the probabilities of
all texts add up to one.

The trie grows with the corpus and is never held in one place. Contexts that
share their last three bytes lie in one fragment, and so do the places of the
texts that they predict; partial sums travel back to the documents. Only what
contexts of two bytes and less predict (at most 65,536 rows) goes to every task.

Beside it stands a baseline: the log probability of the words and one end
token under add-one smoothed counts of all training tokens. Word counts are
fragmented in the same way, by the hash of the word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import Tables
from ..session import fresh_work_dir
from .words import doc_ranges, hash_strings, plain_strings, split_words, text_slices

#: Bytes of the longest context.
ORDER = 5
END = b"\xff" * ORDER
#: An odd factor spreads the last three context bytes over 24 bits; its inverse restores them.
SPREAD, LOW_24 = 0x9E3779, (1 << 24) - 1
GATHER = pow(SPREAD, -1, 1 << 24)
#: Bits that number the documents of a piece.
DOC_BITS = 14
WORDS, BYTES = 0, 1
#: Sums come back for each document and fragment, so fragments are larger than the partitions of other shuffles.
PARTITIONS_PER_FRAGMENT = 2

FOLLOWERS = "code int, n bigint"
PARTS = "fragment int, piece bigint, kind int, items binary, trained binary, uses binary, docs binary, rows binary"
_PART_TYPES = {"fragment": pa.int32(), "piece": pa.int64(), "kind": pa.int32(), "items": pa.binary(),
               "trained": pa.binary(), "uses": pa.binary(), "docs": pa.binary(), "rows": pa.binary()}
SUMS = ("piece bigint, kind int, docs binary, sums binary, known binary, rows binary, "
        "train_tokens bigint, train_words bigint")
_SUM_TYPES = {"piece": pa.int64(), "kind": pa.int32(), "docs": pa.binary(), "sums": pa.binary(), "known": pa.binary(),
              "rows": pa.binary(), "train_tokens": pa.int64(), "train_words": pa.int64()}
SCORES = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, log_counts double, score double"
SUM_TYPES = {WORDS: np.float64, BYTES: np.float32}
#: What a piece keeps of each document until its sums arrive.
ROW = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("held_out", "?"), ("n_tokens", "<i8")])


def _batch(rows: list[tuple], types: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in types]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], names=list(types))


def pack(numbers: np.ndarray) -> bytes:
    """Compress whole numbers by their differences, one byte plane after the other."""
    steps = np.diff(numbers, prepend=numbers.dtype.type(0))
    planes = steps.view(np.uint8).reshape(-1, steps.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpack(packed: bytes, kind: type) -> np.ndarray:
    size = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], size, codec="zstd", asbytes=True), np.uint8)
    steps = np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()
    return np.cumsum(steps, dtype=kind)


def byte_stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts in one array with END before and after each, the places to predict, and the text of each place.

    A text's places are its bytes and the first byte of the mark after it.
    """
    parts = plain_strings(texts).cast(pa.binary()).to_pylist()
    data = np.frombuffer(END + b"".join(p + END for p in parts), np.uint8)
    sizes = np.array([len(p) + 1 for p in parts], np.int64)
    doc = np.repeat(np.arange(len(parts)), sizes)
    return data, np.arange(len(doc)) + ORDER + doc * (ORDER - 1), doc


def _before(data: np.ndarray, places: np.ndarray, *backs: int) -> np.ndarray:
    """The bytes so many places back, joined to one number, the first one highest."""
    joined = np.zeros(len(data) - ORDER, np.uint64)
    for back in backs:
        joined <<= np.uint64(8)
        joined |= data[ORDER - back:len(data) - back]
    return joined[places - ORDER]


def _count_followers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per piece of text: two context bytes and the byte that follows, as one number, with its count."""
    for batch in batches:
        for piece in text_slices(batch):
            data, places, _ = byte_stream(piece.column("text"))
            counts = np.bincount(_before(data, places, 2, 1, 0).astype(np.int64))
            codes = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(codes, pa.int32()), pa.array(counts[codes], pa.int64())], names=["code", "n"])


def _predict(levels: list[np.ndarray]) -> np.ndarray:
    """Probability of every byte, given the counts in its contexts from the longest to the empty one."""
    chance, left, free = np.zeros(levels[0].shape), 1.0, np.ones(levels[0].shape, bool)
    for counts in levels:
        usable = np.where(free, counts, 0)
        total, different = usable.sum(axis=1, keepdims=True), (usable > 0).sum(axis=1, keepdims=True)
        scale = 2 * np.maximum(total, 1)
        chance += np.where(usable > 0, left * (2 * usable - 1) / scale, 0)
        left = np.where(total > 0, left * different / scale, left)
        free &= usable == 0
    return chance + np.where(free, left / np.maximum(free.sum(axis=1, keepdims=True), 1), 0)


class ShortContexts:
    """Predictions from contexts of up to two bytes; at most 65,536 rows and one for each last byte."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray):
        contexts, at = np.unique(codes >> 8, return_inverse=True)
        two = np.zeros((len(contexts), 256))
        two[at, codes & 0xFF] = counts
        one = np.zeros((256, 256))
        np.add.at(one, contexts & 0xFF, two)
        none = one.sum(axis=0, keepdims=True)
        last = contexts & 0xFF
        parts = [_predict([one, np.repeat(none, 256, axis=0)])]
        parts += [_predict([two[i:i + 4096], one[last[i:i + 4096]], np.repeat(none, len(last[i:i + 4096]), axis=0)])
                  for i in range(0, len(two), 4096)]
        self.chance = np.vstack(parts)
        self.row = np.tile(np.arange(256), 256)
        self.row[contexts] = 256 + np.arange(len(contexts))


def train_short_contexts(texts: DataFrame) -> ShortContexts:
    """Count short contexts over the column ``text`` of all rows; their number is bounded, so the driver holds them."""
    found = texts.select(F.col("text").cast("string").alias("text")).mapInArrow(_count_followers, FOLLOWERS) \
        .groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    return ShortContexts(found["code"].to_numpy().astype(np.int64), found["n"].to_numpy())


def context_codes(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """For each place its context, nearest bytes first (the last three spread), and its own byte: 48 bits."""
    near = _before(data, places, 1, 2, 3) * np.uint64(SPREAD) & np.uint64(LOW_24)
    return near << np.uint64(24) | _before(data, places, 4, 5, 0)


def byte_chances(codes: np.ndarray, counts: np.ndarray, short: ShortContexts) -> np.ndarray:
    """Probability of the byte of each code in its context.

    ``codes`` are sorted and distinct, with their training counts (0 if only
    scored), and hold all that was seen in a context of three bytes or none of it.
    """
    byte = (codes & np.uint64(0xFF)).astype(np.int64)
    chance, waiting = np.ones(len(codes)), np.ones(len(codes), bool)

    def excluded(values: np.ndarray) -> np.ndarray:
        """Sum of a value over the bytes that the longer context of each code has seen."""
        return np.bincount(owner, values[example], context[-1] + 1)[context]

    context = owner = example = None
    for shift in (8, 16, 24):
        above = codes >> np.uint64(shift)
        group = np.cumsum(np.concatenate([[False], above[1:] != above[:-1]]))
        pairs, first, at = np.unique(group << 8 | byte, return_index=True, return_inverse=True)
        seen = np.bincount(at, counts, len(pairs))
        own = seen[at]
        total, different = np.bincount(group, counts)[group], np.bincount(pairs >> 8, seen > 0)[group]
        if context is not None:
            total, different = total - excluded(own), different - excluded(np.ones(len(codes)))
        scale = 2 * np.maximum(total, 1)
        hit = waiting & (own > 0)
        escape = np.where(total > 0, different / scale, 1)
        chance *= np.where(hit, (2 * own - 1) / scale, np.where(waiting, escape, 1))
        waiting &= ~hit
        context, owner, example = group, pairs[seen > 0] >> 8, first[seen > 0]
    near = (codes >> np.uint64(24)) * np.uint64(GATHER) & np.uint64(LOW_24)
    last_two = (near >> np.uint64(8) & np.uint64(0xFF)) << np.uint64(8) | near >> np.uint64(16)
    own = short.chance[short.row[last_two.astype(np.int64)], byte]
    return np.where(waiting, chance * own / np.maximum(1 - excluded(own), own), chance)


def _deal(kind: int, items: np.ndarray, uses: np.ndarray, number: int, held_out: np.ndarray, fragments: int) -> list[tuple]:
    """Deal sorted items to the fragments that own them, with their training count and the document of each use.

    ``uses`` are sorted and hold the rank of an item and, in the low bits, a document.
    """
    doc = (uses & np.uint64((1 << DOC_BITS) - 1)).astype(np.uint16)
    rank = (uses >> np.uint64(DOC_BITS)).astype(np.int64)
    used = np.bincount(rank, minlength=len(items)).astype(np.int32)
    trained = np.bincount(rank, ~held_out[doc], len(items)).astype(np.int32)
    owner = ((items >> np.uint64(32)) * np.uint64(fragments)) >> np.uint64(32)
    cuts, places = np.searchsorted(owner, np.arange(fragments + 1)), doc_ranges(used)
    return [(f, number, kind, pack(items[a:b]), pack(trained[a:b]), pack(used[a:b]),
             pack(doc[places[a]:places[b]]), None) for f, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]


def _deal_pieces(fragments: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for piece in text_slices(batch):
                held_out = piece.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
                yield _batch(_byte_parts(piece, number, held_out, fragments), _PART_TYPES)
                yield _batch(_word_parts(piece, number, held_out, fragments), _PART_TYPES)
                number += 1
    return run


def _byte_parts(piece: pa.RecordBatch, number: int, held_out: np.ndarray, fragments: int) -> list[tuple]:
    data, places, doc = byte_stream(piece.column("text"))
    uses = np.sort(context_codes(data, places) << np.uint64(DOC_BITS) | doc.astype(np.uint64))
    codes = uses >> np.uint64(DOC_BITS)
    new = np.concatenate([[True], codes[1:] != codes[:-1]])
    ranks = (np.cumsum(new) - 1).astype(np.uint64) << np.uint64(DOC_BITS)
    return _deal(BYTES, codes[new] << np.uint64(16), ranks | uses & np.uint64((1 << DOC_BITS) - 1), number, held_out, fragments)


def _word_parts(piece: pa.RecordBatch, number: int, held_out: np.ndarray, fragments: int) -> list[tuple]:
    words, ids = split_words(piece.column("text")), piece.column("doc_id")
    documents = np.zeros(piece.num_rows, ROW)
    documents["doc_id"] = pc.fill_null(ids, 0).to_numpy(zero_copy_only=False)
    documents["has_id"] = ids.is_valid().to_numpy(zero_copy_only=False)
    documents["held_out"], documents["n_tokens"] = held_out, words.counts + 1
    hashes = hash_strings(words.distinct)
    by_hash = np.argsort(hashes)
    rank = np.empty(len(by_hash), np.uint64)
    rank[by_hash] = np.arange(len(by_hash), dtype=np.uint64)
    uses = np.sort(rank[words.code] << np.uint64(DOC_BITS) | words.doc.astype(np.uint64))
    return _deal(WORDS, hashes[by_hash], uses, number, held_out, fragments) + [
        (number % fragments, number, WORDS, None, None, None, None, documents.tobytes())]


def _sum_fragments(short):
    """Add up the training counts of a fragment, then sum what they give over the documents of each piece."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = {WORDS: [], BYTES: []}
        for batch in batches:
            for r in batch.to_pylist():
                if r["rows"] is not None:
                    ends = int((~np.frombuffer(r["rows"], ROW)["held_out"]).sum())
                    yield _batch([(r["piece"], WORDS, None, None, None, r["rows"], ends, 0)], _SUM_TYPES)
                else:
                    parts[r["kind"]].append(r)
        for kind, rows in parts.items():
            if rows:
                yield from _sum_parts(kind, rows, short.value)
    return run


def _sum_parts(kind: int, parts: list[dict], short: ShortContexts) -> Iterator[pa.RecordBatch]:
    items = np.concatenate([unpack(r["items"], np.uint64) for r in parts])
    trained = np.concatenate([unpack(r["trained"], np.int32) for r in parts])
    found, at = np.unique(items, return_inverse=True)
    counts = np.bincount(at, trained, len(found))
    tokens = different = start = 0
    if kind == WORDS:
        tokens, different, values = int(counts.sum()), int((counts > 0).sum()), np.log10(counts + 1)
    else:
        values = np.log10(byte_chances(found >> np.uint64(16), counts, short))
    for r in parts:
        used, doc = unpack(r["uses"], np.int32), unpack(r["docs"], np.uint16)
        mine = at[start:start + len(used)]
        start += len(used)
        present = np.flatnonzero(np.bincount(doc)).astype(np.uint16)
        sums = np.bincount(doc, np.repeat(values[mine], used))[present].astype(SUM_TYPES[kind])
        known = pack(np.bincount(doc, np.repeat(counts[mine] > 0, used))[present].astype(np.int64)) if kind == WORDS else None
        yield _batch([(r["piece"], kind, pack(present), sums.tobytes(), known, None, tokens, different)], _SUM_TYPES)
        tokens = different = 0


def _collect_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the sums of all fragments to the documents of each piece."""
    documents, sums, known = {}, {}, {}
    for batch in batches:
        for r in batch.to_pylist():
            piece = r["piece"]
            if r["rows"] is not None:
                documents[piece] = np.frombuffer(r["rows"], ROW)
                continue
            if piece not in sums:
                sums[piece], known[piece] = np.zeros((2, 1 << DOC_BITS)), np.zeros(1 << DOC_BITS, np.int64)
            at = unpack(r["docs"], np.uint16)
            sums[piece][r["kind"], at] += np.frombuffer(r["sums"], SUM_TYPES[r["kind"]])
            if r["known"] is not None:
                known[piece][at] += unpack(r["known"], np.int64)
    for piece, rows in documents.items():
        n = len(rows)  # every text has an end to predict, so each piece has sums
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows["doc_id"], mask=~rows["has_id"]), pa.array(rows["held_out"]), pa.array(rows["n_tokens"]),
             pa.array(known[piece][:n]), pa.array(sums[piece][WORDS, :n]), pa.array(sums[piece][BYTES, :n])],
            names=["doc_id", "held_out", "n_tokens", "n_known", "log_counts", "score"])


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document: crc32 of its doc_id as text, modulo ``folds``; 0 for a null doc_id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0)).cast("int")


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every document with a model trained on those that are not held out.

    ``docs`` needs ``doc_id`` and ``text``; further columns serve ``held_out``
    only. Returns one row per input row: ``doc_id``, ``held_out``, ``n_tokens``
    (words and one end), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (word baseline) and ``score`` (PPM), both log10 probabilities.
    A null text is an empty one. Without training documents every byte is
    equally likely. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    fragments = -(-partitions // PARTITIONS_PER_FRAGMENT)
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    short = spark.sparkContext.broadcast(train_short_contexts(rows.where("not held_out").select("text")))
    path = fresh_work_dir(spark, "ppm-score") + "/sums"
    rows.mapInArrow(_deal_pieces(fragments), PARTS).repartitionById(fragments, F.col("fragment")) \
        .mapInArrow(_sum_fragments(short), SUMS).write.parquet(path)
    sums = spark.read.schema(SUMS).parquet(path)
    totals = sums.agg(F.sum("train_tokens"), F.sum("train_words"),
                      F.sum(F.when(F.col("rows").isNotNull(), F.col("train_tokens")))).first()
    tokens, words, ends = (int(x or 0) for x in totals)
    words += ends > 0  # the end of a text is a token of its own
    return sums.drop("train_tokens", "train_words").repartition(partitions, "piece") \
        .mapInArrow(_collect_pieces, SCORES).select(
            "doc_id", "held_out", "n_tokens", (F.col("n_known") + int(ends > 0)).alias("n_known"),
            F.lit(tokens).cast("bigint").alias("train_tokens"),
            (F.col("log_counts") + F.log10(F.lit(float(ends + 1)))
             - F.col("n_tokens") * F.log10(F.lit(float(tokens + words + 1)))).alias("base_score"), "score")


def text_score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score ``documents``; every seventh (by hash of its id) is held out from training."""
    return score_texts(Tables(spark, tables_dir).documents, fold(F.col("doc_id"), 7) == 2)
