"""Column expressions that read one CSV record held in a string column.

Delivered CSV files land as raw records, one per row, with quoted line breaks
kept inside the record. These helpers parse such records with Spark's own CSV
parser (``from_csv``) or with JVM regular expressions, so parsing runs on the
executors next to the data and needs no Python.

Dialect: comma separator; a field that starts with a double quote is quoted,
doubled quotes inside it stand for one quote, and it may hold commas and line
breaks; backslash is an ordinary character; spaces are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from labelsieve.functions.text import BOM

# Options for Spark's CSV parser that give the dialect above.
CSV_READ_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# One field, preceded by its separator: a quoted field (with doubled quotes and
# any text after the closing quote) or an unquoted run without commas.
# Possessive, so that a long quoted field is not matched by recursion.
_FIELD = r',("(?:[^"]|"")*+"[^,]*|[^,]*)'
_QUOTED = r'(?s)^"((?:[^"]|"")*+)"(.*)$'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_record(c: Column | str) -> Column:
    """All fields of a CSV record as ``array<string>``, unquoted, empty as ''.

    An empty record gives one empty field, as a CSV reader sees it.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), _col(c)), F.lit(_FIELD), 1)
    return F.transform(
        raw,
        lambda x: F.when(
            x.startswith('"'),
            F.concat(
                F.replace(F.regexp_extract(x, _QUOTED, 1), F.lit('""'), F.lit('"')),
                F.regexp_extract(x, _QUOTED, 2),
            ),
        ).otherwise(x),
    )


def record_fields(c: Column | str) -> Column:
    """As ``split_record``; a record without quotes is split at its commas, which
    is cheaper. Its cost depends on the record alone, not on the widest header."""
    return F.when(F.contains(_col(c), F.lit('"')), split_record(c)).otherwise(F.split(_col(c), ",", -1))


def field_count(c: Column | str) -> Column:
    """Number of fields in a CSV record; quoted commas do not separate."""
    stripped = F.regexp_replace(_col(c), r'(^|,)"(?:[^"]|"")*+"', "$1")
    return F.size(F.split(stripped, ",", -1))


def header_names(header: Column | str) -> Column:
    """Column names of a header line: one leading BOM removed, then split.

    NULL when the header is NULL.
    """
    h = _col(header)
    return F.when(h.isNotNull(), split_record(F.regexp_replace(h, "^" + BOM, "")))


def record_struct(c: Column | str, width: int) -> Column:
    """Parse a record with Spark's CSV parser into a struct ``c0..c{width-1}``.

    Missing fields are NULL, extra fields are dropped, and an empty field
    (quoted or not) is NULL.
    """
    schema = ", ".join(f"c{i} STRING" for i in range(max(width, 1)))
    return F.from_csv(_col(c), schema, CSV_READ_OPTIONS)


def record_values(c: Column | str, width: int) -> Column:
    """The first ``width`` fields of a record as ``array<string>``; NULL if empty."""
    s = record_struct(c, width)
    return F.array(*[s.getField(f"c{i}") for i in range(max(width, 1))])


def value_at(values: Column, position: Column) -> Column:
    """Element at a 1-based position, NULL when the position is 0 or out of range."""
    return F.when(position > 0, F.try_element_at(values, position))


def first_position(names: Column, name: str) -> Column:
    """1-based position of the first name equal to ``name`` exactly, else 0."""
    return F.coalesce(F.array_position(names, F.lit(name)), F.lit(0)).cast("int")


def mangle_names(names: Column) -> Column:
    """Make header names unique the way a typed reader does.

    An empty name at 0-based position i becomes ``Unnamed: i``; a repeated name
    gets ``.1``, ``.2``... appended to its second, third... occurrence.
    """
    named = F.transform(
        names,
        lambda x, i: F.when(x == "", F.concat(F.lit("Unnamed: "), i.cast("string"))).otherwise(x),
    )
    return F.transform(
        named,
        lambda x, i: F.when(
            F.size(F.filter(F.slice(named, 1, i), lambda y: y == x)) > 0,
            F.concat(x, F.lit("."), F.size(F.filter(F.slice(named, 1, i), lambda y: y == x)).cast("string")),
        ).otherwise(x),
    )
