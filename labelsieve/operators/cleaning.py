"""Row filters for missing keys, NA normalisation and quarantine.

Three rules for a missing key are in use, and they disagree:

* NULL rule: drop only NULL keys (whitespace and ``NA`` are kept);
* blank rule: drop NULL keys and keys with no character outside whitespace;
  kept keys are not trimmed;
* NA rule: drop NULL keys and keys equal to an NA token (exact match, the empty
  string included); whitespace-only keys are kept.

All are narrow filters, so they run inside the scan's code-generated stage and
never shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelsieve.functions.text import NA_TOKENS, kept_by_blank, kept_by_na, kept_by_null, na_to_null


def normalize_na(df: DataFrame, columns: list[str] | None = None, tokens: tuple[str, ...] = NA_TOKENS) -> DataFrame:
    """Replace NA tokens (exact matches of ``tokens``) with NULL in the given
    (default: all string) columns."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    targets = set(columns)
    return df.select(*[na_to_null(F.col(c), tokens).alias(c) if c in targets else F.col(c) for c in df.columns])


def drop_null_keys(df: DataFrame, key: str = "ImageID") -> DataFrame:
    """Keep rows whose key is not NULL."""
    return df.where(kept_by_null(key))


def drop_blank_keys(df: DataFrame, key: str = "ImageID") -> DataFrame:
    """Keep rows whose key has a character outside whitespace, untrimmed."""
    return df.where(kept_by_blank(key))


def drop_na_keys(df: DataFrame, key: str = "ImageID") -> DataFrame:
    """Keep rows whose key is neither NULL nor an NA token; other columns untouched."""
    return df.where(kept_by_na(key))


def rule_flags(df: DataFrame, key: str = "ImageID") -> DataFrame:
    """Add kept_by_null, kept_by_blank and kept_by_na for the key."""
    return df.withColumns(
        {
            "kept_by_null": kept_by_null(key),
            "kept_by_blank": kept_by_blank(key),
            "kept_by_na": kept_by_na(key),
        }
    )


def rule_disagreements(df: DataFrame, key: str = "ImageID") -> DataFrame:
    """Rows on which the three missing-key rules do not all agree."""
    flagged = rule_flags(df, key)
    n = F.col("kept_by_null")
    return flagged.where((n != F.col("kept_by_blank")) | (n != F.col("kept_by_na")))


def quarantine_reason(key: str = "ImageID"):
    """Why a row is set aside under the blank rule: 'null', 'empty', 'whitespace'."""
    k = F.col(key)
    return F.when(k.isNull(), "null").when(k == "", "empty").when(~kept_by_blank(k), "whitespace")


def row_status(key: str = "ImageID"):
    """'clean' for a row the blank rule keeps, else its quarantine reason."""
    return F.coalesce(quarantine_reason(key), F.lit("clean"))


def split_quarantine(df: DataFrame, key: str = "ImageID") -> tuple[DataFrame, DataFrame]:
    """Split rows into (clean, quarantine); the quarantine carries a reason."""
    clean = df.where(kept_by_blank(key))
    quarantine = df.where(~kept_by_blank(key)).withColumn("reason", quarantine_reason(key))
    return clean, quarantine
