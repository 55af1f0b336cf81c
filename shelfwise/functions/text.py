"""Column functions for cleaning catalog text.

They are built from Spark's own expressions, so they run inside whole-stage
code generation. Only ``tidy_text`` leaves the JVM; give it distinct texts.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters that raw ingredient lists carry as list syntax or footnote marks.
LIST_NOISE_CHARS = "[]'*."

# The white space that list cleaning removes after a comma: space, tab, line
# feed, carriage return, form feed and vertical tab (a no-break space stays).
ASCII_SPACE_CLASS = "[ \\t\\n\\r\\f\\x0B]"

# Unicode white space, no-break space included, for trimming list tokens.
UNICODE_SPACE_CLASS = "(?U)\\s"

# The same characters listed out (the Unicode White_Space property): tab, line
# feed, vertical tab, form feed, carriage return, space, next line, no-break
# space, ogham space mark, en quad to hair space, line separator, paragraph
# separator, narrow no-break space, medium mathematical space, ideographic space.
UNICODE_SPACE_CHARS = (
    "\t\n\u000b\f\r \u0085\u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_list_string(c) -> Column:
    """Clean a raw ingredient list into comma-joined text.

    Deletes every ``[``, ``]``, single quote, ``*`` and ``.``, then the run of
    white space right after each comma. Case, double quotes and spaces before a
    comma are kept, and null stays null. Cleaning twice equals cleaning once.
    """
    deleted = F.translate(_col(c), LIST_NOISE_CHARS, "")
    return F.regexp_replace(deleted, "," + ASCII_SPACE_CLASS + "+", ",")


def has_multiple_items(cleaned) -> Column:
    """True when a cleaned list has a comma with at least one character before it.

    Nulls, empty text, single items and lists that start with a comma fail.
    """
    c = _col(cleaned)
    # Written null-intolerant so that Catalyst pushes IsNotNull into the scan.
    return c.isNotNull() & (F.instr(c, ",") > 1)


def price_digits(c) -> Column:
    """Keep only the digits and dots of a price text."""
    return F.regexp_replace(_col(c), "[^0-9.]", "")


def _price_parts(c):
    digits = price_digits(c)
    number = digits.try_cast("decimal(10,2)")
    bad = digits.isNotNull() & (
        ~digits.rlike("[0-9]") | digits.rlike("\\..*\\.") | number.isNull()
    )
    return digits, number, bad


def parse_price_lenient(c) -> Column:
    """Read a price text as ``decimal(10,2)``, null when it cannot be read.

    Every character but digits and dots is dropped (so the sign and currency are
    lost and ``€5,20`` reads as 520.00), then the rest is rounded half away from
    zero. No digit, two dots, or more than eight integer digits give null.
    """
    _, number, bad = _price_parts(c)
    return F.when(bad, F.lit(None).cast("decimal(10,2)")).otherwise(number)


def parse_price_strict(c) -> Column:
    """As :func:`parse_price_lenient`, but a value that cannot be read raises."""
    digits, number, bad = _price_parts(c)
    return F.when(
        bad, F.raise_error(F.concat(F.lit("cannot read price text: "), _col(c)))
    ).otherwise(number).cast("decimal(10,2)")


def parse_price(c, lenient: bool = False) -> Column:
    return parse_price_lenient(c) if lenient else parse_price_strict(c)


def number_text(c) -> Column:
    """Render a number as the shortest plain decimal text, without exponent.

    ``4.0`` gives ``4``, ``4.1`` gives ``4.1``; integers keep their digits and
    null stays null. Values printed with an exponent are expanded through an
    exact decimal, then trailing zeros are stripped.
    """
    col = _col(c)
    text = col.cast("string")
    plain = F.regexp_replace(text, "\\.0$", "")
    expanded = F.regexp_replace(
        F.regexp_replace(text.try_cast("decimal(38,18)").cast("string"), "0+$", ""),
        "\\.$",
        "",
    )
    return F.when(text.contains("E"), F.coalesce(expanded, text)).otherwise(plain)


def ingredient_tokens(cleaned) -> Column:
    """Split a cleaned list into ingredient tokens, in list order.

    Splits at every comma, strips Unicode white space (no-break space included)
    at both ends, lower-cases, and drops empty tokens and tokens of ASCII digits
    only, so ``1,2-Hexanediol`` yields ``2-hexanediol``. Null gives null.
    """
    parts = F.split(_col(cleaned), ",", -1)
    trimmed = F.transform(parts, lambda t: F.lower(F.btrim(t, F.lit(UNICODE_SPACE_CHARS))))
    return F.filter(trimmed, lambda t: (t != "") & ~t.rlike("^[0-9]+$"))


def leading_word(c) -> Column:
    """Lower-cased text from the first non-space character up to the next space."""
    lowered = F.lower(_col(c))
    return F.regexp_extract(lowered, "^" + UNICODE_SPACE_CLASS + "*([^\\s]*)", 1)


@F.pandas_udf(T.StringType())
def tidy_text(texts: pd.Series) -> pd.Series:
    """Compose a text (Unicode NFC), make each run of Unicode white space one space, and trim it.

    Spark has no function for Unicode composition. Null stays null.
    """
    composed = texts.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore").astype("object")
    return composed.str.replace(f"[{UNICODE_SPACE_CHARS}]+", " ", regex=True).str.strip(" ")
