"""Parsing account ids out of text.

An id is an optional sign followed by ASCII digits that fit a signed 64-bit integer. Leading zeros
are allowed (``007`` is 7). Anything else -- letters, ``\\N``, full-width digits, an empty field --
is not an id and parses to null, so callers can drop the row with a null test.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, carriage return, form feed, vertical tab.
ASCII_SPACE_CLASS = "[ \\t\\n\\r\\f\\x0B]"
# Token separators of the whitespace tokenizer: space, tab, CR, LF and form feed.
TOKEN_SEPARATORS = "[ \\t\\r\\n\\f]+"
# A whole-string integer literal; \z anchors at the very end, not before a final newline.
INTEGER_PATTERN = "^[+-]?[0-9]+\\z"


def trim_ascii(col: Column | str) -> Column:
    """Strip ASCII white space from both ends (Spark's ``trim`` only strips spaces)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, f"^{ASCII_SPACE_CLASS}+|{ASCII_SPACE_CLASS}+$", "")


def strict_long(col: Column | str) -> Column:
    """Parse an exact integer literal to ``bigint``; null if malformed or out of 64-bit range."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("long"))


def parse_id(col: Column | str) -> Column:
    """Trim ASCII white space, then parse as :func:`strict_long`."""
    return strict_long(trim_ascii(col))
