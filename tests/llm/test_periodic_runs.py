"""Runs of words against a search over all periods, in made-up texts."""

import random

import numpy as np
import pytest

from shelfwise.llm.periodic_runs import find_periodic_runs, find_word_runs, lyndon_lengths, run_digest


def plain_runs(words, least):
    """Every maximal repetition, its smallest period first."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            length = stop - start + period
            if length >= max(least, 2 * period):
                found.setdefault((start, length), period)
            start = max(stop, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def plain_lyndon(codes, at):
    lengths = [n for n in range(1, len(codes) - at + 1)
               if 0 not in codes[at:at + n] and all(codes[at:at + n] < codes[at + k:at + n] for k in range(1, n))]
    return max(lengths, default=0)


def test_lyndon_words():
    rng = random.Random(1)
    for size in range(300):
        codes = [rng.randint(size % 2, rng.randint(1, 4)) for _ in range(size % 17)]
        assert lyndon_lengths(codes) == [plain_lyndon(codes, i) for i in range(len(codes))]


@pytest.mark.parametrize("least", [2, 5, 12])
def test_runs_equal_search_over_all_periods(least):
    rng = random.Random(least)
    for _ in range(300):
        texts = [[rng.randint(1, rng.randint(1, 5)) for _ in range(rng.randint(0, 40))] for _ in range(3)]
        doc = np.repeat(np.arange(3), [len(t) for t in texts])
        starts = np.cumsum([0, *map(len, texts)])
        expected = [(int(starts[i]) + a, n, p) for i, t in enumerate(texts) for a, n, p in plain_runs(t, least)]
        found = find_word_runs(doc, np.array([w for t in texts for w in t], np.int64), least)
        assert [tuple(r) for r in found.tolist()] == expected


def test_documents(spark, corpus, empty):
    more = [(20, "start " + "a b c " * 5 + "end", None, None, "clash", 2), (21, "  A a " * 4, None, None, None, None)]
    docs = corpus.unionByName(spark.createDataFrame(more, corpus.schema))
    found = find_periodic_runs(docs).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in found:
        words = [w.decode() for w in (texts[r.doc_id] or "").encode().split()]
        runs = plain_runs(words, 12) if r.doc_id != 8 else [(0, 30_000, 1)]
        assert [(x.start, x.length, x.period) for x in r.runs] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert len(found) == docs.count()
    digests = {r.doc_id: r for r in run_digest(find_periodic_runs(docs)).collect()}
    assert digests[20][1:6] == (1, 1, 15, 3, 5_000)
    assert digests[4][1:6] == (0, None, None, None, None)
    assert find_periodic_runs(empty).count() == 0
