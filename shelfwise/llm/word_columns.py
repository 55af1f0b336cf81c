"""Column functions that split texts into words of letters and digits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: ASCII characters other than digits and small letters.
SEPARATORS = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
#: The same before lower-casing, when capital letters are parts of words too.
SEPARATORS_ANY_CASE = "[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"
#: Lookups of at most this many rows of numbers are sent to every task.
BROADCAST_ROWS = 200_000


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, every other character as it is."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def words(text: Column) -> Column:
    """The words of a text in order, A-Z lower-cased; no words for null."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def count_between(text: Column, separators: str) -> Column:
    """Number of pieces between separators; splitting is several times faster than counting matches."""
    pieces = F.split(F.coalesce(text, F.lit("")), separators)
    return F.size(F.array_remove(pieces, "")).cast("bigint")


def n_words(text: Column) -> Column:
    """How many words ``words`` finds."""
    return count_between(text, SEPARATORS_ANY_CASE)


def broadcast_if_bounded(lookup: DataFrame) -> DataFrame:
    """Mark a lookup of numeric columns for broadcast once it is known to be small; else let Spark shuffle it."""
    return F.broadcast(lookup) if lookup.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else lookup


def row_key(docs: DataFrame) -> Column:
    """One number for all values of a row, nulls included."""
    def plain(name: str, kind: str) -> Column:
        column = docs[f"`{name}`"]
        return F.to_json(column) if "map<" in kind else column
    return F.xxhash64(*(x for name, kind in docs.dtypes for x in (docs[f"`{name}`"].isNull(), plain(name, kind))))
