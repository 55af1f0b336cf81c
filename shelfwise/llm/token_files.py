"""Token-id files compressed by a Re-Pair grammar, with random access to documents.

Documents are ordered by doc_id over range partitions, encoded, and packed
into blocks of whole documents. In a block, pairs of neighbouring symbols are
replaced by new symbols, the frequent ones first, until no pair occurs
``MIN_PAIRS`` times (or symbol numbers run out). A block stores

* ``alphabet``: the distinct ids, which are its first symbols,
* ``sequence``: what is left of the text, as unsigned 16 or 32-bit symbols,
* ``left`` and ``right``: the pair each new symbol stands for,
* ``lengths``: the number of ids each new symbol expands to,
* ``starts`` and ``n_tokens``: per document its first symbol and its ids.

No pair spans two documents, so one document decodes from its own symbols.
``lengths`` lead to any position inside it, and only the symbols that cover the ids
asked for are expanded (``read_ids``). Blocks are rows of a Parquet table, so they
are written and read by Spark's committed writers on any storage.
"""

from __future__ import annotations

import gc
import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..catalog import Tables
from ..session import fresh_work_dir
from .words import doc_ranges, plain_strings, split_words, text_slices

#: A rule takes 8 bytes and saves 2 with every pair it replaces, so fewer pairs don't pay for one.
MIN_PAIRS = 5
#: Least number of pairs in the first round; its new symbols then take part in later ones.
FIRST_ROUNDS = (64,)
END_ID = 1
#: Text that goes into a block.
BLOCK_BYTES = 7 << 20
BLOCKS = ("shard int, block int, total bigint, symbols int, alphabet binary, doc_ids array<bigint>, n_tokens binary, "
          "starts binary, sequence binary, left binary, right binary, lengths binary")
DIGESTS = "shard int, block int, place int, doc_id bigint, inside bigint, n_tokens bigint, ids_crc32 bigint"
_BLOCK_TYPES = {"shard": pa.int32(), "block": pa.int32(), "total": pa.int64(), "symbols": pa.int32(), "alphabet": pa.binary(),
                "doc_ids": pa.list_(pa.int64())} | {c: pa.binary() for c in (
                    "n_tokens", "starts", "sequence", "left", "right", "lengths")}


#: Words that are one piece for a tokenizer that separates letters from the rest: lower-case Latin-1 letters.
PLAIN = "^[a-z\u00df-\u00f6\u00f8-\u00ff]+$"
LATIN = "^[a-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+$"
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
#: Words whose ids a Python worker keeps between tasks.
KEPT_WORDS = 250_000
_kept: dict[int, dict[str, list[int]]] = {}


def _byte_letters() -> dict[int, str]:
    """How byte-level vocabularies spell the bytes of letters: printable bytes as themselves, others from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spelled = {b: chr(b) for b in printable}
    spelled |= {b: chr(0x100 + i) for i, b in enumerate(b for b in range(256) if b not in spelled)}
    return {c: "".join(spelled[b] for b in chr(c).encode()) for c in range(0xDF, 0x100)}


class WordEncoder:
    """Encodes texts with a tokenizer, once per distinct word where white space always ends a token.

    Whether it does, and whether a word of small letters and the punctuation
    after it are separate pieces for the tokenizer's model, is tried out on a
    few words. Otherwise whole texts are encoded. Either way the ids are those
    of the tokenizer for the whole text.
    """

    PROBES = ("the", "qzxjk", "information", "a", *(f"a{chr(c)}e{chr(c)}" for c in range(0xDF, 0x100) if c != 0xF7))

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.letters = _byte_letters()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.kept = _kept.setdefault(hash(tokenizer_json), {})
        words = self._whole(list(self.PROBES))
        marks = self._whole([PUNCTUATION])[0]
        self.by_word = (
            words == self._whole([p.upper() if p.isascii() else p for p in self.PROBES])
            and all(self._piece(w) == ids for w, ids in zip(self.PROBES, words))
            and self._whole(["\n\t ".join(w + PUNCTUATION for w in self.PROBES)])[0]
            == [i for ids in words for i in ids + marks]
        )

    def _whole(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _piece(self, word: str) -> list[int]:
        return [t.id for t in self.tokenizer.model.tokenize(word if word.isascii() else word.translate(self.letters))]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each text, and all ids in turn."""
        filled = plain_strings(texts)
        if not self.by_word or any(pc.any(pc.match_substring(filled, t, ignore_case=True)).as_py()
                                   for t in self.special):
            found = self._whole(filled.to_pylist())
            return np.array([len(x) for x in found], np.int64), np.array([i for x in found for i in x], np.int64)
        words = split_words(filled)
        trimmed = pc.ascii_rtrim(words.distinct, characters=PUNCTUATION)
        small = pc.utf8_lower(trimmed)
        plain = pc.match_substring_regex(trimmed, LATIN)
        # A plain word and the punctuation after it are separate pieces; anything else is encoded as it stands.
        tail = _after(words.distinct, pc.binary_length(pc.if_else(plain, trimmed, words.distinct))).dictionary_encode()
        core = pc.if_else(plain, small, words.distinct).dictionary_encode()
        core_sizes, core_ids = self._ids_of(core.dictionary)
        tail_sizes, tail_ids = self._ids_of(tail.dictionary)
        sizes, ids = np.concatenate([core_sizes, tail_sizes]), np.concatenate([core_ids, tail_ids])
        both = np.stack([core.indices.to_numpy(), tail.indices.to_numpy() + len(core_sizes)], axis=1)
        starts = doc_ranges(sizes)[:-1]
        word_sizes = sizes[both].sum(axis=1)
        word_ids = expand(both.ravel(), starts, sizes, ids)
        return (np.bincount(words.doc, word_sizes[words.code], len(filled)).astype(np.int64),
                expand(words.code, doc_ranges(word_sizes)[:-1], word_sizes, word_ids))

    def _ids_of(self, distinct: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        values, kept = distinct.to_pylist(), self.kept
        found = [kept.get(w) for w in values]
        gc.disable()  # hundreds of thousands of small lists, none of them garbage
        plain = pc.match_substring_regex(distinct, PLAIN).to_numpy(zero_copy_only=False)
        new = [i for i, ids in enumerate(found) if ids is None]
        for i in new:
            if plain[i]:
                found[i] = self._piece(values[i])
        rest = [i for i in new if not plain[i]]
        for i, ids in zip(rest, self._whole([values[i] for i in rest])):
            found[i] = ids
        if len(kept) < KEPT_WORDS:
            kept.update((values[i], found[i]) for i in new[:KEPT_WORDS - len(kept)])
        gc.enable()
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return sizes, np.fromiter(chain.from_iterable(found), np.int64, int(sizes.sum()))


def _after(strings: pa.StringArray, skip: pa.Array) -> pa.StringArray:
    """Each string without its first ``skip`` bytes (which end at a character)."""
    strings = plain_strings(strings)
    offsets = np.frombuffer(strings.buffers()[1], np.int32)[: len(strings) + 1]
    data = np.frombuffer(strings.buffers()[2], np.uint8)
    starts = offsets[:-1] + skip.to_numpy(zero_copy_only=False)
    sizes = offsets[1:] - starts
    kept = data[expand_ranges(starts, sizes)]
    return pa.StringArray.from_buffers(len(strings), pa.py_buffer(doc_ranges(sizes).astype(np.int32).tobytes()),
                                       pa.py_buffer(kept.tobytes()))


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integers of all ranges [start, start + size) in turn."""
    shift = starts - doc_ranges(sizes)[:-1]
    return np.repeat(shift, sizes) + np.arange(int(sizes.sum()))


def expand(symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Replace every symbol by its run of ids."""
    return ids[expand_ranges(starts[symbols], sizes[symbols])]


#: Up to this many pairs are chosen one by one, which finds more of them that fit together.
CHOSEN_SINGLY = 20_000


def _fitting_pairs(left: np.ndarray, right: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Which pairs to replace in one round, so that no symbol is left in one and right in another and none overlap."""
    if len(left) > CHOSEN_SINGLY:
        # A symbol takes the side on which it occurs more often.
        size = int(max(left.max(), right.max())) + 1
        is_left = np.bincount(left, counts, size) >= np.bincount(right, counts, size)
        return is_left[left] & ~is_left[right]
    fits = np.zeros(len(left), bool)
    side: dict[int, bool] = {}
    order = np.argsort(-counts, kind="stable")
    for i, a, b in zip(order.tolist(), left[order].tolist(), right[order].tolist()):
        if a != b and not side.get(a, False) and side.get(b, True):
            side[a], side[b] = False, True
            fits[i] = True
    return fits


def _frequent_pairs(symbols: np.ndarray, inside: np.ndarray, width: int, least: int, room: int) -> np.ndarray:
    """Pairs that occur at least ``least`` times and don't overlap, at most ``room`` of them."""
    codes = (symbols[:-1].astype(np.uint32 if width == 16 else np.uint64) << width) | symbols[1:]
    codes = np.sort(codes[inside])
    cuts = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1], [True]])) if len(codes) else np.zeros(1, int)
    counts = np.diff(cuts)
    often = counts >= least
    pairs, counts = codes[cuts[:-1]][often], counts[often]
    fits = _fitting_pairs((pairs >> width).astype(np.int64), (pairs & ((1 << width) - 1)).astype(np.int64), counts)
    pairs, counts = pairs[fits], counts[fits]
    if len(pairs) > room:
        pairs = pairs[np.argsort(-counts, kind="stable")[:room]]
    return np.sort(pairs)


def _alphabet(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids in order, and the place of every id among them."""
    if not len(ids) or int(ids.max()) >= 1 << 22:
        return np.unique(ids, return_inverse=True)
    present = np.bincount(ids) > 0
    return np.flatnonzero(present), (np.cumsum(present, dtype=np.int32) - 1)[ids]


def compress(ids: np.ndarray, counts: np.ndarray, least: int = MIN_PAIRS) -> dict:
    """Re-Pair grammar of a block: ``counts`` ids per document, all of them in ``ids``.

    Every round replaces all frequent pairs that cannot overlap each other.
    Equal neighbours (``a a``) are left to pairs that contain them once merged
    with others. Ids from 0 to 2**32 - 1 round-trip.
    """
    alphabet, symbols = _alphabet(ids)
    made = len(alphabet)
    width = 16 if made <= 1 << 15 else 32
    kind = np.uint16 if width == 16 else np.uint32
    symbols = symbols.astype(kind)
    ends = np.zeros(len(ids), bool)
    filled = counts[counts > 0]
    ends[np.cumsum(filled) - 1] = True
    lefts, rights = [], []
    bounds = [max(least, n) for n in FIRST_ROUNDS]
    while len(symbols) > 1 and made < 1 << width:
        bound = bounds.pop(0) if bounds else least
        pairs = _frequent_pairs(symbols, ~ends[:-1], width, bound, (1 << width) - made)
        if not len(pairs):
            if bound == least:
                break
            continue
        left, right = (pairs >> width).astype(kind), (pairs & ((1 << width) - 1)).astype(kind)
        is_left, is_right = np.zeros(made, bool), np.zeros(made, bool)
        is_left[left], is_right[right] = True, True
        at = np.flatnonzero(is_left[symbols[:-1]] & is_right[symbols[1:]] & ~ends[:-1])
        codes = (symbols[at].astype(pairs.dtype) << width) | symbols[at + 1]
        which = np.minimum(np.searchsorted(pairs, codes), len(pairs) - 1)
        hit = pairs[which] == codes
        at, which = at[hit], which[hit]
        symbols[at] = (made + which).astype(kind)
        ends[at] = ends[at + 1]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, ends = symbols[keep], ends[keep]
        lefts.append(left)
        rights.append(right)
        made += len(pairs)
    left = np.concatenate(lefts) if lefts else np.zeros(0, kind)
    right = np.concatenate(rights) if rights else np.zeros(0, kind)
    starts = np.zeros(len(counts) + 1, np.int64)
    per_doc = np.zeros(len(counts), np.int64)
    per_doc[counts > 0] = np.diff(np.concatenate([[0], np.flatnonzero(ends) + 1]))
    starts[1:] = np.cumsum(per_doc)
    return {"total": len(ids), "symbols": width, "alphabet": alphabet.astype(np.uint32).tobytes(),
            "n_tokens": counts.astype(np.int64).tobytes(), "starts": starts.tobytes(), "sequence": symbols.tobytes(),
            "left": left.tobytes(), "right": right.tobytes(),
            "lengths": rule_lengths(left, right, len(alphabet)).tobytes()}


def rule_lengths(left: np.ndarray, right: np.ndarray, first_new: int) -> np.ndarray:
    """How many ids each new symbol expands to."""
    lengths: list[int] = [1] * first_new
    for a, b in zip(left.tolist(), right.tolist()):
        lengths.append(lengths[a] + lengths[b])
    return np.array(lengths[first_new:], np.uint32)


class Grammar:
    """The symbols of a stored block."""

    def __init__(self, block: dict):
        kind = np.uint16 if block["symbols"] == 16 else np.uint32
        self.sequence, self.left, self.right = (np.frombuffer(block[c], kind) for c in ("sequence", "left", "right"))
        self.alphabet = np.frombuffer(block["alphabet"], np.uint32)
        self.starts = np.frombuffer(block["starts"], np.int64)
        self.sizes = np.concatenate([np.ones(len(self.alphabet), np.int64), np.frombuffer(block["lengths"], np.uint32)])


def read_ids(block: dict, place: int, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``stop`` of the document at ``place`` in a block; only rules that cover them are expanded."""
    g = Grammar(block)
    symbols = g.sequence[g.starts[place]:g.starts[place + 1]]
    ends = np.cumsum(g.sizes[symbols])
    total = int(ends[-1]) if len(ends) else 0
    stop = total if stop is None else min(stop, total)
    if start >= stop:
        return np.zeros(0, np.uint32)
    first, last = np.searchsorted(ends, [start, stop - 1], side="right")
    skipped = int(ends[first - 1]) if first else 0
    symbols = symbols[first:last + 1].astype(np.int64)
    while (rules := symbols >= len(g.alphabet)).any():
        at = np.flatnonzero(rules) + np.arange(int(rules.sum()))
        rule = symbols[rules] - len(g.alphabet)
        symbols = np.repeat(symbols, 1 + rules)
        symbols[at], symbols[at + 1] = g.left[rule], g.right[rule]
    return g.alphabet[symbols[start - skipped:stop - skipped]]


def read_block(block: dict) -> np.ndarray:
    """All ids of a block; every rule is expanded once."""
    g = Grammar(block)
    rules: list[list[int]] = [[i] for i in range(len(g.alphabet))]
    for a, b in zip(g.left.tolist(), g.right.tolist()):
        rules.append(rules[a] + rules[b])
    return g.alphabet[expand(g.sequence, doc_ranges(g.sizes)[:-1], g.sizes, np.fromiter(chain.from_iterable(rules), np.int64))]


def _encode_partition(tokenizer_json, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = None, 0
        for batch in batches:
            for piece in text_slices(batch, BLOCK_BYTES):
                encoder = encoder or WordEncoder(tokenizer_json.value)
                counts, ids = encoder.encode(piece.column("text"))
                ids = np.insert(ids.astype(np.uint32), np.cumsum(counts), end_id)
                block = compress(ids, counts + 1)
                row = {"shard": piece.column("shard")[0].as_py(), "block": number,
                       "doc_ids": piece.column("doc_id").to_pylist()} | block
                yield pa.RecordBatch.from_arrays([pa.array([row[c]], t) for c, t in _BLOCK_TYPES.items()],
                                                 names=list(_BLOCK_TYPES))
                number += 1
    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID) -> None:
    """Encode whole texts in ascending doc_id order and write their blocks to the folder ``path``.

    Null texts count as empty and hold only the end id. Null doc_ids come
    first; rows with equal doc_ids are ordered by their text's hash. An empty
    table writes no blocks. Other columns are ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = spark.sparkContext.broadcast(f.read())
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("doc_id"), F.col("text_hash")]
    docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"),
                F.xxhash64("text").alias("text_hash")) \
        .repartitionByRange(parts, *order).sortWithinPartitions(*order) \
        .select(F.spark_partition_id().alias("shard"), "doc_id", "text") \
        .mapInArrow(_encode_partition(tokenizer_json, end_id), BLOCKS).write.parquet(path)


def _digest_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            block = batch.slice(i, 1).to_pylist()[0]
            ids = read_block(block).astype("<u4")
            counts = np.frombuffer(block["n_tokens"], np.int64)
            at = doc_ranges(counts)
            view = memoryview(ids).cast("B")
            crcs = [zlib.crc32(view[4 * a:4 * b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
            where = [np.full(len(counts), block[c], np.int32) for c in ("shard", "block")]
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, where), pa.array(np.arange(len(counts), dtype=np.int32)),
                 pa.array(block["doc_ids"], pa.int64()), pa.array(at[:-1]), pa.array(counts),
                 pa.array(crcs, pa.int64())],
                names=["shard", "block", "place", "doc_id", "inside", "n_tokens", "ids_crc32"])


def token_digest(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back: per document its first position in the corpus, its length and a checksum.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    (end id included), ``ids_crc32`` (of the ids as little-endian 32-bit
    integers), and ``shard``, ``block`` and ``place`` where the document lies.
    """
    stored = spark.read.schema(BLOCKS).parquet(path)
    sizes = stored.select("shard", "block", "total")
    before = [Window.unboundedPreceding, -1]
    shards = sizes.groupBy("shard").agg(F.sum("total").alias("ids")).select(
        "shard", F.coalesce(F.sum("ids").over(Window.orderBy("shard").rowsBetween(*before)), F.lit(0)).alias("earlier"))
    in_shard = Window.partitionBy("shard").orderBy("block").rowsBetween(*before)
    starts = sizes.withColumn("first", F.coalesce(F.sum("total").over(in_shard), F.lit(0))).join(shards, "shard") \
        .select("shard", "block", (F.col("first") + F.col("earlier")).alias("first"))
    return stored.mapInArrow(_digest_blocks, DIGESTS).join(starts, ["shard", "block"]).select(
        "doc_id", (F.col("first") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32", "shard", "block", "place")


def encode_documents(docs: DataFrame, tokenizer_path: str, path: str | None = None) -> DataFrame:
    """Write ``docs`` as token files (to ``path`` or a new shared folder) and return their digest."""
    path = path or fresh_work_dir(docs.sparkSession, "token-files") + "/blocks"
    write_token_files(docs, path, tokenizer_path)
    return token_digest(docs.sparkSession, path)


def token_files_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode ``documents`` with the lower-casing word tokenizer of ``tokenizer_dir`` (default: TOKENIZER_DIR)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode_documents(Tables(spark, tables_dir).documents, os.path.join(folder, "word_bpe_49k.json"))
