"""Whitespace and missing-value handling as native Spark column expressions.

Spark's one-argument ``trim`` removes only the space character; exports carry
tabs and other Unicode blanks. Trimming therefore uses ``btrim`` with the
Unicode White_Space set (plus the ASCII separators that Python's ``str.strip``
also removes), which runs without a regular expression. Most values begin and
end with a printable ASCII character, which two comparisons each can tell, so
``btrim`` only runs on the others; it scans the set for every character. ``WHITESPACE_CLASS`` is the same set as a
character class valid in Java and RE2 regex syntax.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by trimming: ASCII controls \t \n \v \f \r, space, the
# ASCII separators 0x1C-0x1F, NEL, NBSP, OGHAM SPACE, EN QUAD..HAIR SPACE,
# LINE/PARAGRAPH SEPARATOR, NARROW NBSP, MEDIUM MATHEMATICAL SPACE, IDEOGRAPHIC SPACE.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# The same characters as a plain string, for ``btrim``.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r \x1c\x1d\x1e\x1f\x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Text values that spreadsheet-style exports use for "no value".
NULL_TOKENS = ("NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>")

# A trimmed value that counts as missing: empty or a null token.
_MISSING_TRIMMED = ("",) + NULL_TOKENS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind; null stays null."""
    c = _col(c)
    last = F.substring(c.cast("binary"), -1, 1)  # of bytes: the last character of a string is found by counting all of them
    # All white space sorts before "!" or after "~"; so do an empty value and other letters, which the trim leaves alone.
    edge = (c < "!") | (c >= "\x7f") | (last < F.lit(b"!")) | (last >= F.lit(b"\x7f"))
    return F.when(edge, F.btrim(c, F.lit(WHITESPACE_CHARS))).otherwise(c)


def search_key(c: Column | str) -> Column:
    """A text for comparison: trimmed, each run of white space as one blank, upper case."""
    return F.upper(F.regexp_replace(strip_ws(c), WHITESPACE_CLASS + "+", " "))


def is_null_token(c: Column | str) -> Column:
    """True when the value is null or exactly one of the null tokens (no trimming)."""
    c = _col(c)
    return c.isNull() | c.isin(*NULL_TOKENS)


def is_missing(c: Column | str) -> Column:
    """True when the value is null, empty after trimming, or a null token after trimming."""
    return _col(c).isNull() | strip_ws(c).isin(*_MISSING_TRIMMED)


def clean_text(c: Column | str) -> Column:
    """Trimmed value, or null when the value is missing."""
    return null_if_missing(strip_ws(c))


def is_missing_trimmed(t: Column | str) -> Column:
    """``is_missing`` for a value that is already trimmed (cheaper: no second trim).

    ``t`` stands in it once: a filter that is pushed below the trim repeats the trim for each mention.
    """
    return F.coalesce(_col(t), F.lit("")).isin(*_MISSING_TRIMMED)


def null_if_missing(t: Column | str) -> Column:
    """An already trimmed value, or null when it is missing."""
    return F.when(is_missing_trimmed(t), F.lit(None).cast("string")).otherwise(_col(t))


def blank_to_null(c: Column | str) -> Column:
    """Trimmed value, or null when it is null or empty after trimming."""
    s = strip_ws(c)
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)
