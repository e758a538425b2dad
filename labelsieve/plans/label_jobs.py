"""Jobs over the stored label rows of the Parquet deliveries.

Each job takes a SparkSession and the folder holding the tables, and returns a
lazy DataFrame. The SQL constants state the same results for DuckDB over the
tables registered as views under their own names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelsieve.functions.text import WHITESPACE_CLASS, kept_by_blank
from labelsieve.operators import cleaning, stats
from labelsieve.plans._sql import KEPT_SQL, NA_LIST_SQL, NON_BLANK_SQL
from labelsieve.sources import tables
from labelsieve.sources.tables import LABEL_COLUMNS, LABEL_ROW_COLUMNS

_WS_EDGE_SQL = f"'^[{WHITESPACE_CLASS}]|[{WHITESPACE_CLASS}]$'"


def row_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of stored label rows, repeats included."""
    return stats.row_count(tables.label_rows(spark, root))


ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM label_rows"


def null_count(spark: SparkSession, root: str) -> DataFrame:
    """Label rows whose ImageID is NULL (empty strings are not NULL)."""
    return stats.null_count(tables.label_rows(spark, root), "ImageID")


NULL_COUNT_SQL = "SELECT count(*) FILTER (WHERE ImageID IS NULL) AS null_count FROM label_rows"


def filter_stats(spark: SparkSession, root: str) -> DataFrame:
    """Rows read, kept and dropped under the blank-key rule."""
    return stats.filter_stats(tables.label_rows(spark, root), kept_by_blank("ImageID"))


FILTER_STATS_SQL = f"""
SELECT count(*) AS initial_count,
       count(*) FILTER (WHERE {KEPT_SQL}) AS transformed_count,
       count(*) FILTER (WHERE NOT {KEPT_SQL}) AS filtered_count
FROM label_rows"""


def filter_stats_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Rows read, kept and dropped under the blank-key rule, per delivered file."""
    return stats.filter_stats_by(tables.label_rows(spark, root), ["file_id"], kept_by_blank("ImageID"))


FILTER_STATS_PER_FILE_SQL = f"""
SELECT file_id, count(*) AS initial_count,
       count(*) FILTER (WHERE {KEPT_SQL}) AS transformed_count,
       count(*) FILTER (WHERE NOT {KEPT_SQL}) AS filtered_count
FROM label_rows GROUP BY file_id"""


def filter_stats_by_source_month(spark: SparkSession, root: str) -> DataFrame:
    """Rows read, kept and dropped per delivery source and delivery month.

    Rows are first counted per file (a partial aggregate over the big table);
    only those per-file counts meet the manifest, so the join is tiny.
    """
    per_file = stats.filter_stats_by(tables.label_rows(spark, root), ["file_id"], kept_by_blank("ImageID"))
    files = tables.label_files(spark, root).select(
        "file_id", "source", F.trunc("delivered_at", "month").cast("date").alias("month")
    )
    return (
        per_file.join(files, "file_id")
        .groupBy("source", "month")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("initial_count").cast("bigint").alias("initial_count"),
            F.sum("transformed_count").cast("bigint").alias("transformed_count"),
            F.sum("filtered_count").cast("bigint").alias("filtered_count"),
        )
    )


FILTER_STATS_BY_SOURCE_MONTH_SQL = f"""
SELECT f.source, CAST(date_trunc('month', f.delivered_at) AS DATE) AS month,
       count(DISTINCT r.file_id) AS files, count(*) AS initial_count,
       count(*) FILTER (WHERE {KEPT_SQL}) AS transformed_count,
       count(*) FILTER (WHERE NOT {KEPT_SQL}) AS filtered_count
FROM label_rows r JOIN label_files f ON r.file_id = f.file_id
GROUP BY 1, 2"""


def null_count_per_column(spark: SparkSession, root: str) -> DataFrame:
    """NULLs in every column of the label rows, from one scan."""
    return stats.null_count_per_column(tables.label_rows(spark, root).select(*LABEL_ROW_COLUMNS))


NULL_COUNT_PER_COLUMN_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM label_rows"
    for c in LABEL_ROW_COLUMNS
)


def preview(spark: SparkSession, root: str) -> DataFrame:
    """The first five kept label rows in file order (file_id, then line_no)."""
    kept = cleaning.drop_blank_keys(tables.label_rows(spark, root)).select(
        "file_id", "line_no", *LABEL_COLUMNS
    )
    return stats.preview(kept, ["file_id", "line_no"], 5)


PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY file_id, line_no) AS INTEGER) AS rank,
       file_id, line_no, ImageID, LabelName, Confidence
FROM label_rows WHERE {KEPT_SQL}
ORDER BY file_id, line_no LIMIT 5"""


def normalize_na(spark: SparkSession, root: str) -> DataFrame:
    """Label rows with NA tokens in the text columns replaced by NULL."""
    return cleaning.normalize_na(tables.label_rows(spark, root), LABEL_COLUMNS)


NORMALIZE_NA_SQL = (
    "SELECT file_id, line_no, "
    + ", ".join(f"CASE WHEN {c} IN ({NA_LIST_SQL}) THEN NULL ELSE {c} END AS {c}" for c in LABEL_COLUMNS)
    + ", landed_at FROM label_rows"
)


def drop_null_keys(spark: SparkSession, root: str) -> DataFrame:
    """Label rows whose ImageID is not NULL."""
    return cleaning.drop_null_keys(tables.label_rows(spark, root))


DROP_NULL_KEYS_SQL = "SELECT * FROM label_rows WHERE ImageID IS NOT NULL"


def drop_blank_keys(spark: SparkSession, root: str) -> DataFrame:
    """Label rows whose ImageID has a character outside whitespace, untrimmed."""
    return cleaning.drop_blank_keys(tables.label_rows(spark, root))


DROP_BLANK_KEYS_SQL = f"SELECT * FROM label_rows WHERE {KEPT_SQL}"


def drop_na_keys(spark: SparkSession, root: str) -> DataFrame:
    """Label rows whose ImageID is neither NULL nor an NA token."""
    return cleaning.drop_na_keys(tables.label_rows(spark, root))


DROP_NA_KEYS_SQL = f"SELECT * FROM label_rows WHERE ImageID IS NOT NULL AND ImageID NOT IN ({NA_LIST_SQL})"


def filter_variant_disagreement(spark: SparkSession, root: str) -> DataFrame:
    """Label rows on which the NULL, blank and NA-token rules disagree."""
    rows = tables.label_rows(spark, root).select("file_id", "line_no", "ImageID")
    return cleaning.rule_disagreements(rows)


FILTER_VARIANT_DISAGREEMENT_SQL = f"""
SELECT * FROM (
  SELECT file_id, line_no, ImageID,
         ImageID IS NOT NULL AS kept_by_null,
         coalesce({KEPT_SQL}, false) AS kept_by_blank,
         (ImageID IS NOT NULL AND ImageID NOT IN ({NA_LIST_SQL})) AS kept_by_na
  FROM label_rows)
WHERE NOT (kept_by_null = kept_by_blank AND kept_by_null = kept_by_na)"""


def missing_key_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered file: rows by kind of missing ImageID."""
    return stats.missing_key_breakdown(tables.label_rows(spark, root))


MISSING_KEY_BREAKDOWN_SQL = f"""
SELECT file_id, count(*) AS rows,
       count(*) FILTER (WHERE ImageID IS NULL) AS null_keys,
       count(*) FILTER (WHERE ImageID = '') AS empty_keys,
       count(*) FILTER (WHERE ImageID <> '' AND NOT regexp_matches(ImageID, '{NON_BLANK_SQL}')) AS whitespace_keys,
       count(*) FILTER (WHERE ImageID <> '' AND ImageID IN ({NA_LIST_SQL})) AS na_token_keys
FROM label_rows GROUP BY file_id"""


def untrimmed_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Kept label rows whose ImageID carries leading or trailing whitespace."""
    rows = tables.label_rows(spark, root).select("file_id", "line_no", "ImageID")
    return stats.untrimmed_keys(rows)


UNTRIMMED_KEY_AUDIT_SQL = f"""
SELECT file_id, line_no, ImageID,
       regexp_replace(ImageID, '^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$', '', 'g') AS trimmed_key
FROM label_rows
WHERE {KEPT_SQL} AND regexp_matches(ImageID, {_WS_EDGE_SQL})"""


def na_token_census(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each NA token per text column of the label rows."""
    return stats.na_token_census(tables.label_rows(spark, root), LABEL_COLUMNS)


NA_TOKEN_CENSUS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS token, count(*) AS occurrences FROM label_rows "
    f"WHERE {c} IN ({NA_LIST_SQL}) GROUP BY {c}"
    for c in LABEL_COLUMNS
)


def quarantine_missing_keys_rows(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine of label rows with a blank ImageID, with the reason."""
    rows = tables.label_rows(spark, root).select("file_id", "line_no", *LABEL_COLUMNS)
    _, quarantine = cleaning.split_quarantine(rows)
    return quarantine


QUARANTINE_MISSING_KEYS_SQL = f"""
SELECT file_id, line_no, ImageID, LabelName, Confidence,
       CASE WHEN ImageID IS NULL THEN 'null' WHEN ImageID = '' THEN 'empty' ELSE 'whitespace' END AS reason
FROM label_rows WHERE NOT coalesce({KEPT_SQL}, false)"""


def parquet_scan(spark: SparkSession, root: str) -> DataFrame:
    """Stored label rows read back with their stored schema."""
    return tables.label_rows(spark, root)


PARQUET_SCAN_SQL = "SELECT * FROM label_rows"


def approx_distinct_images(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct ImageIDs among kept rows, per file and overall."""
    rows = tables.label_rows(spark, root)
    key = F.when(kept_by_blank("ImageID"), F.col("ImageID"))
    return stats.approx_distinct_by(rows, "file_id", key)
