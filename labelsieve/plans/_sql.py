"""Shared fragments of the reference SQL (DuckDB dialect) used by the jobs'
tests: the blank-key rule, the NA-token list and a CSV record split, spelled
as in the library."""

from __future__ import annotations

from labelsieve.functions.text import NA_TOKENS, WHITESPACE_CLASS

NON_BLANK_SQL = "[^" + WHITESPACE_CLASS + "]"
KEPT_SQL = f"(ImageID IS NOT NULL AND regexp_matches(ImageID, '{NON_BLANK_SQL}'))"
NA_LIST_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)

_QUOTED_RE = r"""'^"((?:[^"]|"")*)"(.*)$'"""


def split_record_sql(expr: str) -> str:
    """DuckDB: the fields of a CSV record held in ``expr``, unquoted."""
    return (
        f"""list_transform(regexp_extract_all(',' || {expr}, ',("(?:[^"]|"")*"[^,]*|[^,]*)', 1), """
        f"""lambda t: CASE WHEN starts_with(t, '"') THEN replace(regexp_extract(t, {_QUOTED_RE}, 1), '""', '"') """
        f"""|| regexp_extract(t, {_QUOTED_RE}, 2) ELSE t END)"""
    )
