"""Vectorised word splitting and hashing inside Arrow tasks.

The corpus operators that run in Python see a few megabytes of text at a
time (``text_slices``). Words are dictionary-encoded by Arrow, so per-word
work (hashing, tokenising, looking up a model) runs once per distinct word
of a slice, and everything per occurrence is a numpy gather.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 6 << 20
SLICE_ROWS = 1 << 14


def text_slices(batch: pa.RecordBatch, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a record batch so that each piece holds about ``size`` bytes of its column ``text`` and at most SLICE_ROWS rows.

    A longer text is a piece of its own; no text is ever cut. Memory that Arrow
    kept from one piece is given back before the next.
    """
    lengths = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = int(np.searchsorted(ends, before + size, side="right"))
        stop = min(max(stop, start + 1), start + SLICE_ROWS)
        yield batch.slice(start, stop - start)
        pa.default_memory_pool().release_unused()
        start = stop


@dataclass
class Words:
    """Words of a slice of texts: per text a count, per occurrence its text and its dictionary code."""

    counts: np.ndarray
    doc: np.ndarray
    code: np.ndarray
    distinct: pa.StringArray


def plain_strings(texts: pa.Array) -> pa.Array:
    """Texts as an offset-free string array with nulls as empty strings."""
    filled = pc.fill_null(texts, "").cast(pa.string())
    return pa.concat_arrays([filled, pa.array([], pa.string())]) if filled.offset else filled


def split_words(texts: pa.Array, lower: bool = True) -> Words:
    """Words between ASCII white space (space, tab to carriage return), A-Z lower-cased unless told not to."""
    filled = plain_strings(texts)
    lists = pc.ascii_split_whitespace(pc.ascii_lower(filled) if lower else filled)
    encoded = lists.flatten().dictionary_encode()
    code = encoded.indices.to_numpy(zero_copy_only=False)
    doc = np.repeat(np.arange(len(lists), dtype=np.int32), np.diff(lists.offsets.to_numpy()))
    empty = pc.index(encoded.dictionary, "").as_py()
    if empty >= 0:
        keep = code != empty
        doc, code = doc[keep], code[keep]
    return Words(np.bincount(doc, minlength=len(lists)), doc, code, encoded.dictionary)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of unsigned 64-bit integers (two xor-multiply steps)."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x9E3779B97F4A7C15)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
BASE = 0x5851F42D4C957F2D
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    values = np.full(n, base, np.uint64)
    values[:1] = 1
    return np.multiply.accumulate(values)


def hash_strings(strings: pa.StringArray) -> np.ndarray:
    """A 64-bit polynomial hash of each string's bytes, the same in every task."""
    strings = plain_strings(strings)
    offsets = np.frombuffer(strings.buffers()[1], np.int32)[: len(strings) + 1]
    if not len(strings) or offsets[-1] == offsets[0]:
        return np.zeros(len(strings), np.uint64)
    data = np.frombuffer(strings.buffers()[2], np.uint8)[offsets[0]: offsets[-1]]
    offsets = offsets - offsets[0]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * _powers(BASE, len(data)), out=sums[1:])
    inverse = _powers(BASE_INVERSE, len(data) + 1)
    return mix((sums[offsets[1:]] - sums[offsets[:-1]]) * inverse[offsets[:-1]] + np.diff(offsets).astype(np.uint64))


def doc_ranges(counts: np.ndarray) -> np.ndarray:
    """Start of each group in a concatenation of groups of the given sizes, with the total at the end."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def group_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of each group in a concatenation of groups; an empty group sums to 0."""
    out = np.zeros(len(counts), values.dtype)
    full = counts > 0
    if full.any():
        out[full] = np.add.reduceat(values, doc_ranges(counts)[:-1][full])
    return out
