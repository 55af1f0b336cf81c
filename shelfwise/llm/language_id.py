"""Language identification by words first, character n-grams second.

For every language the model has the relative frequency of its words and of
the character n-grams inside them (a word with a space on either side). A
known word scores its log frequency in each language. An unseen word scores
the mean log frequency of its n-grams of the greatest length of which any is
known, so ever shorter n-grams are tried. A text gets the language with the
highest sum over its words.

Words and n-grams are counted over all training texts. An entry is kept if it
makes up at least one in ``RARE`` of its language's words (or n-grams of that
length), which bounds the model however large the corpus is.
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
from .words import hash_strings, mix, split_words, text_slices

RARE = 200_000
LENGTHS = (5, 4, 3, 2, 1)
#: Count, in the language with most text, that stands for an entry which a language lacks but another has.
ABSENT = 0.05
NO_LANGUAGE = "und"
LETTERS = r"^[^\p{L}]+|[^\p{L}]+$"


def letters_of(distinct: pa.StringArray) -> pa.Array:
    """Words in lower case without what stands before their first and after their last letter."""
    return pc.replace_substring_regex(pc.utf8_lower(distinct), LETTERS, "")


def _count_words(languages: list[str], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in text_slices(batch):
            words = split_words(piece.column("text"))
            core = letters_of(words.distinct).dictionary_encode()
            language = pc.index_in(piece.column("lang"), pa.array(languages, pa.string())).to_numpy(zero_copy_only=False)
            code = core.indices.to_numpy()[words.code].astype(np.int64) * len(languages) + language[words.doc].astype(np.int64)
            counts = np.bincount(code, minlength=len(core.dictionary) * len(languages))
            used = np.flatnonzero(counts)
            word = core.dictionary.take(pa.array(used // len(languages)))
            out = pa.RecordBatch.from_arrays(
                [word, pa.array((used % len(languages)).astype(np.int32)), pa.array(counts[used])],
                names=["word", "language", "n"])
            yield out.filter(pc.not_equal(word, ""))


def word_grams(words: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams of the words, each with the place of its word; a word is framed by spaces."""
    text = " " + " \n ".join(words.to_pylist()) + " "
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    line = np.cumsum(codes == 10)
    if len(codes) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    last = len(codes) - n + 1
    total = np.full(last, n, np.uint64)
    for j in range(n):
        total = total * np.uint64(0x100000001B3) + mix(codes[j:j + last].astype(np.uint64))
    inside = (line[:last] == line[n - 1:]) & (codes[:last] != 10)
    return mix(total[inside]), line[:last][inside]


def _count_grams(n_languages: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = batch.column("word")
        language = batch.column("language").to_numpy().astype(np.int64)
        n_uses = batch.column("n").to_numpy()
        for n in LENGTHS:
            grams, at = word_grams(words, n)
            found, place = np.unique(grams, return_inverse=True)
            counts = np.bincount(place * n_languages + language[at], n_uses[at], len(found) * n_languages)
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(used), n, np.int32)), pa.array(found[used // n_languages].view(np.int64)),
                 pa.array((used % n_languages).astype(np.int32)), pa.array(counts[used].astype(np.int64))],
                names=["length", "entry", "language", "n"])


def _frequencies(entries: DataFrame, n_languages: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Per length the sorted entries that are frequent in some language, and their log10 frequency in each."""
    totals = entries.groupBy("length", "language").agg(F.sum("n").alias("total")).collect()
    total = {(r["length"], r["language"]): r["total"] for r in totals}
    if not total:
        return {}
    # One row per language and length.
    sizes = entries.sparkSession.createDataFrame([(k[0], k[1], v) for k, v in total.items()],
                                                 "length int, language int, total bigint")
    often = entries.join(F.broadcast(sizes), ["length", "language"]).where(F.col("n") * RARE >= F.col("total"))
    kept = often.select("length", "entry", "language", "n").toPandas()
    out = {}
    for length, rows in kept.groupby("length"):
        found, at = np.unique(rows["entry"].to_numpy(np.int64).view(np.uint64), return_inverse=True)
        sizes = np.array([total.get((length, i), 1) for i in range(n_languages)])
        shares = np.full((len(found), n_languages), ABSENT / sizes.max())
        language = rows["language"].to_numpy()
        shares[at, language] = rows["n"].to_numpy() / sizes[language]
        out[int(length)] = found, np.log10(shares)
    return out


def _look_up(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, values = table
    at = np.minimum(np.searchsorted(found, keys), len(found) - 1)
    return found[at] == keys, values[at]


def word_scores(words: pa.Array, model: dict, n_languages: int) -> np.ndarray:
    """Log10 frequency of each word in each language; zeros for an empty word."""
    scores = np.zeros((len(words), n_languages))
    open_words = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    if 0 in model:
        known, values = _look_up(model[0], hash_strings(words))
        known &= open_words
        scores[known] = values[known]
        open_words = open_words & ~known
    for n in LENGTHS:
        places = np.flatnonzero(open_words)
        if not len(places) or n not in model:
            continue
        grams, at = word_grams(words.take(pa.array(places)), n)
        known, values = _look_up(model[n], grams)
        counts = np.bincount(at[known], minlength=len(places))
        for i in range(n_languages):
            sums = np.bincount(at[known], values[known, i], len(places))
            scores[places, i] = np.where(counts > 0, sums / np.maximum(counts, 1), 0)
        open_words[places[counts > 0]] = False
    return scores


def _predict(model, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    languages, tables = model.value
    for batch in batches:
        for piece in text_slices(batch):
            words = split_words(piece.column("text"))
            core = letters_of(words.distinct).dictionary_encode()
            by_word = word_scores(core.dictionary, tables, len(languages))[core.indices.to_numpy()]
            sums = np.stack([np.bincount(words.doc, by_word[words.code, i], piece.num_rows)
                             for i in range(len(languages))], axis=1)
            has_letters = pc.not_equal(core.dictionary, "").to_numpy(zero_copy_only=False)[core.indices.to_numpy()]
            lettered = np.bincount(words.doc, has_letters[words.code], piece.num_rows) > 0
            best = sums.argmax(axis=1)
            share = 1 / (10.0 ** np.maximum(sums - sums.max(axis=1, keepdims=True), -300)).sum(axis=1)
            named = pa.array([languages[b] if ok else NO_LANGUAGE for b, ok in zip(best, lettered)])
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), named, pa.array(np.where(lettered, share, 0.0))],
                                             names=["doc_id", "lang_pred", "score"])


def identify_languages(docs: DataFrame, learn: Column) -> DataFrame:
    """Predict the language of every whole text.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; rows that meet ``learn`` and
    have a language are learned from. Returns one row per input row: ``doc_id``,
    ``lang_pred`` and ``score`` (the language's probability if all were equally
    likely before). A null text, one without letters, and every text where
    nothing could be learned get ``und`` and 0. Equal sums go to the first
    language in code point order. Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.col("lang").cast("string").alias("lang"), learn.alias("learn"))
    labelled = rows.where("learn and lang is not null").select("text", "lang")
    languages = sorted(r["lang"] for r in labelled.select("lang").distinct().collect())
    if not languages:
        return rows.select("doc_id", F.lit(NO_LANGUAGE).alias("lang_pred"), F.lit(0.0).alias("score"))
    path = fresh_work_dir(spark, "language-id")
    labelled.mapInArrow(partial(_count_words, languages), "word string, language int, n bigint") \
        .groupBy("word", "language").agg(F.sum("n").alias("n")).write.parquet(f"{path}/words")
    words = spark.read.parquet(f"{path}/words")
    words.mapInArrow(partial(_count_grams, len(languages)), "length int, entry bigint, language int, n bigint") \
        .groupBy("length", "entry", "language").agg(F.sum("n").alias("n")).write.parquet(f"{path}/grams")
    model = _frequencies(spark.read.parquet(f"{path}/grams"), len(languages)) | _word_table(words, len(languages))
    shared = spark.sparkContext.broadcast((languages, model))
    return rows.select("doc_id", "text").mapInArrow(partial(_predict, shared),
                                                    "doc_id bigint, lang_pred string, score double")


def _word_table(words: DataFrame, n_languages: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """The frequent words under length 0, keyed by their hash."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.zeros(batch.num_rows, np.int32)), pa.array(hash_strings(batch.column("word")).view(np.int64)),
                 batch.column("language"), batch.column("n")], names=["length", "entry", "language", "n"])
    return _frequencies(words.mapInArrow(hashed, "length int, entry bigint, language int, n bigint"), n_languages)


def language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of ``documents``; every fourth (by hash of its id) is held out from learning."""
    held_out = fold(F.col("doc_id"), 4) == 2
    return identify_languages(Tables(spark, tables_dir).documents, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
