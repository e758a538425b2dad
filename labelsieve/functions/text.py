"""Column expressions for the three missing-key rules and related text tests.

Everything here returns a ``Column`` built from Spark's own functions, so the
rules run inside whole-stage code generation and push down where Spark can.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters that Python's ``str.strip()`` removes, as a Java/RE2
# character-class body: U+0009-U+000D, U+001C-U+0020, U+0085, U+00A0, U+1680,
# U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
# U+200B (zero-width space) and U+FEFF (byte-order mark) are not in it.
WHITESPACE_CLASS = (
    r"\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

# Matches any one character that is not whitespace.
NON_BLANK = "[^" + WHITESPACE_CLASS + "]"

# Missing-value tokens recognised by a typed CSV reader: the empty string and
# the 18 strings below. Matching is exact (case, spaces and Unicode count).
NA_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

BOM = "\ufeff"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_non_blank(c: Column | str) -> Column:
    """True when the value holds a character outside whitespace; NULL for NULL."""
    return _col(c).rlike(NON_BLANK)


def kept_by_null(c: Column | str) -> Column:
    """The NULL rule: keep every non-NULL value, blank or not. Never NULL."""
    return _col(c).isNotNull()


def kept_by_blank(c: Column | str) -> Column:
    """The blank rule: keep values with a non-whitespace character. Never NULL."""
    c = _col(c)
    return c.isNotNull() & F.coalesce(has_non_blank(c), F.lit(False))


def is_na_token(c: Column | str, tokens: tuple[str, ...] = NA_TOKENS) -> Column:
    """True when the value equals one of ``tokens`` exactly; False for NULL."""
    return F.coalesce(_col(c).isin(*tokens), F.lit(False))


def kept_by_na(c: Column | str) -> Column:
    """The NA rule: keep values that are neither NULL nor an NA token. Never NULL."""
    c = _col(c)
    return c.isNotNull() & ~is_na_token(c)


def na_to_null(c: Column | str, tokens: tuple[str, ...] = NA_TOKENS) -> Column:
    """The value, or NULL when it equals one of ``tokens`` (the NA tokens)."""
    c = _col(c)
    return F.when(~is_na_token(c, tokens), c)


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing whitespace (the 29 characters above)."""
    ws = "[" + WHITESPACE_CLASS + "]+"
    return F.regexp_replace(_col(c), "^" + ws + "|" + ws + "$", "")


def has_edge_whitespace(c: Column | str) -> Column:
    """True when the value starts or ends with whitespace; NULL for NULL."""
    ws = "[" + WHITESPACE_CLASS + "]"
    return _col(c).rlike("^" + ws + "|" + ws + "$")


def missing_kind(c: Column | str) -> Column:
    """Classify a key: 'null', 'empty', 'whitespace', 'na_token', or NULL if present."""
    c = _col(c)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(c == "", F.lit("empty"))
        .when(~has_non_blank(c), F.lit("whitespace"))
        .when(is_na_token(c), F.lit("na_token"))
    )


def strip_bom(c: Column | str) -> Column:
    """Drop one leading byte-order mark."""
    return F.regexp_replace(_col(c), "^" + BOM, "")
