"""Periodic runs of words: stretches in which the same words come back again and again.

A run is a maximal stretch with a period that fits into it at least twice.
Every run has a root that is the longest Lyndon word at its place, under one
order of the words or under the opposite one. ``lyndon_lengths`` finds these for
all places by the grouping phase of Baier's suffix sorter. Comparing what
follows and precedes a root with what lies one period on extends it to its run.

A run of at least n words holds a sequence of n/2 words again within the same
text. Stretches without such a sequence can't touch a run, so only the others are
grouped; this leaves out no run.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import doc_ranges, mix, plain_strings, split_words, text_slices

#: A run has at least so many words.
MIN_WORDS = 12
#: Bytes of text that a task works on at once.
PIECE_BYTES = 3 << 20

RUNS = "doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def lyndon_lengths(codes: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each place of ``codes``; words end before a code of 0.

    Codes from 0 to the largest one are in order of size. Places are grouped by
    the word known to start there. The greatest group is final: its word ends at
    the next place not yet final. The nearest open place to the left of a group
    of neighbours takes them over and moves to a new group, above the places that
    took over less.
    """
    n = len(codes)
    group = list(codes)
    members: list[list[int]] = [[] for _ in range(max(codes, default=0) + 1)]
    for i, code in enumerate(codes):
        members[code].append(i)
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    following, previous = list(range(1, n + 1)), list(range(-1, n - 1))
    lengths = [0] * n
    current = len(members) - 1
    while current > 0:
        final = [i for i in members[current] if group[i] == current]
        for i in final:
            lengths[i] = following[i] - i
        grown: dict[int, list[int]] = {}
        for i in final:
            left = previous[i]
            if left >= 0 and group[left] == current:
                continue
            count, right = 1, following[i]
            while right < n and group[right] == current:
                count, right = count + 1, following[right]
            if right < n:
                previous[right] = left
            if left >= 0:
                following[left] = right
                if codes[left]:
                    grown.setdefault(count, []).append(left)
        for count in sorted(grown, reverse=True):
            made: dict[int, int] = {}
            for i in grown[count]:
                old = group[i]
                new = made.get(old)
                if new is None:
                    new = made[old] = len(members)
                    members.append([])
                    below.append(old)
                    above.append(above[old])
                    below[above[old]] = above[old] = new
                group[i] = new
                members[new].append(i)
        current = below[current]
    return lengths


class CommonParts:
    """How far the sequences at two places agree, exactly, from names of all blocks of 1, 2, 4, ... codes."""

    def __init__(self, codes: np.ndarray):
        self.names = [codes]
        size = 1
        while len(codes) > size:
            name = self.names[-1]
            pairs = name[:-size].astype(np.int64) * (int(name.max()) + 1) + name[size:]
            distinct, name = np.unique(pairs, return_inverse=True)
            if len(distinct) == len(pairs):
                break
            self.names.append(name)
            size *= 2

    def after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal codes from places ``a`` and ``b`` on, a < b."""
        agreed = np.zeros(len(a), np.int64)
        for level in range(len(self.names) - 1, -1, -1):
            name = self.names[level]
            there = b + agreed
            inside = there < len(name)
            same = inside & (name[np.where(inside, a + agreed, 0)] == name[np.where(inside, there, 0)])
            agreed += same.astype(np.int64) << level
        return agreed

    def before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal codes before places ``a`` and ``b``, a < b."""
        agreed = np.zeros(len(a), np.int64)
        for level in range(len(self.names) - 1, -1, -1):
            name = self.names[level]
            here = a - agreed - (1 << level)
            inside = here >= 0
            same = inside & (name[np.where(inside, here, 0)] == name[np.where(inside, here + b - a, 0)])
            agreed += same.astype(np.int64) << level
        return agreed


def _runs_of(codes: np.ndarray, walls: np.ndarray, least: int) -> np.ndarray:
    """(start, length, period) of all runs of at least ``least`` codes; no run crosses a wall, whose code is 0."""
    apart = codes.copy()
    apart[walls] = codes.max(initial=0) + 1 + np.arange(len(walls))
    common = CommonParts(apart)
    found = []
    for ordered in (codes, np.where(codes > 0, codes.max(initial=0) + 1 - codes, 0)):
        period = np.array(lyndon_lengths(ordered.tolist()), np.int64)
        root = np.flatnonzero(period)
        period = period[root]
        keep = root + period < len(codes)
        root, period = root[keep], period[keep]
        back, on = common.before(root, root + period), common.after(root, root + period)
        rows = np.stack([root - back, back + period + on, period], axis=1)
        found.append(rows[rows[:, 1] >= np.maximum(least, 2 * period)])
    return np.unique(np.concatenate(found), axis=0)


def find_word_runs(doc: np.ndarray, code: np.ndarray, least: int = MIN_WORDS) -> np.ndarray:
    """Runs in texts given as one array of word codes: rows of (place of the first word, length, period).

    ``doc`` holds the text of each word. Places count from the first word of all texts.
    """
    size = max(1, (least + 1) // 2)
    none = np.zeros((0, 3), np.int64)
    if len(code) < least:
        return none
    n = len(code) - size + 1
    keys = mix(doc[:n].astype(np.uint64))
    for i in range(size):
        keys = mix(keys + code[i:i + n].astype(np.uint64))
    whole = np.flatnonzero(doc[:n] == doc[size - 1:])
    order = whole[np.argsort(keys[whole])]
    again = keys[order[1:]] == keys[order[:-1]]
    repeated = np.zeros(len(order), bool)
    repeated[1:] |= again
    repeated[:-1] |= again
    change = np.zeros(len(code) + 1, np.int64)
    np.add.at(change, order[repeated], 1)
    np.add.at(change, order[repeated] + size, -1)
    places = np.flatnonzero(np.cumsum(change)[:-1])
    if not len(places):
        return none
    # A wall before every stretch keeps runs within it.
    first = np.concatenate([[True], (np.diff(places) > 1) | (np.diff(doc[places]) != 0)])
    at = np.arange(len(places)) + np.cumsum(first)
    codes = np.zeros(len(places) + int(first.sum()), np.int64)
    codes[at] = np.unique(code[places], return_inverse=True)[1] + 1
    origin = np.zeros(len(codes), np.int64)
    origin[at] = places
    runs = _runs_of(codes, np.flatnonzero(codes == 0), least)
    runs[:, 0] = origin[runs[:, 0]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _describe(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch, PIECE_BYTES):
                texts = plain_strings(piece.column("text"))
                words = split_words(texts, lower=False)
                starts = doc_ranges(words.counts)
                runs = find_word_runs(words.doc, words.code, least)
                owner = words.doc[runs[:, 0]]
                change = np.zeros(len(words.doc) + 1, np.int64)
                np.add.at(change, runs[:, 0] + runs[:, 2], 1)
                np.add.at(change, runs[:, 0] + runs[:, 1], -1)
                kept = np.cumsum(change)[:-1] == 0
                with_runs = set(owner.tolist())
                collapsed = []
                for i, text in enumerate(texts.cast(pa.binary()).to_pylist()):
                    parts = text.split()
                    collapsed.append(b" ".join(compress(parts, kept[starts[i]:starts[i + 1]]) if i in with_runs else parts))
                runs[:, 0] -= starts[owner]
                lists = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)),
                    pa.StructArray.from_arrays([pa.array(runs[:, i].copy()) for i in range(3)], fields=list(_RUN)))
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), pa.array(words.counts.astype(np.int64)), lists,
                     pa.array(collapsed, pa.binary()).cast(pa.string())],
                    names=["doc_id", "n_words", "runs", "collapsed"])
    return run


def find_periodic_runs(docs: DataFrame, least: int = MIN_WORDS) -> DataFrame:
    """All runs of at least ``least`` words in every whole text, and the text with each run cut to its first period.

    Words lie between ASCII white space and are compared as they stand. Returns
    per row ``doc_id``, ``n_words``, ``runs`` (start word from 0, length and smallest
    period in words, by start and period) and ``collapsed``: the words that no run
    holds after its first period, joined by one space. A null or empty text has no
    words, no runs and an empty ``collapsed``. Repeated rows and null doc_ids are kept,
    an empty table gives no rows, and other columns are ignored.
    """
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(_describe(least), RUNS)


def run_digest(found: DataFrame) -> DataFrame:
    """One row per document of ``find_periodic_runs``: its longest run and digests of all runs and of the collapsed text.

    Among runs of equal length the first one counts, then the one with the smallest
    period. Without a run its columns are null. ``exponent_milli`` is a thousand times
    the number of periods in the run, rounded down.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    period = -F.col("longest.col3")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("longest.col2")).alias("start"),
        F.col("longest.length").alias("length"), period.alias("period"),
        F.floor(1000 * F.col("longest.length") / period).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
