"""Profiles of the stored label rows for monitoring deliveries: class balance,
repeated labels and late landings.

Each job is a grouped partial aggregate over the label rows, with at most a
per-file summary (one row per file) joined back after its size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelsieve.functions.text import WHITESPACE_CLASS, has_edge_whitespace, is_na_token, kept_by_blank
from labelsieve.operators.deliveries import BOOLEAN_VALUES, DECIMAL_PATTERN
from labelsieve.plans._sql import KEPT_SQL, NA_LIST_SQL
from labelsieve.sources import tables
from labelsieve.workspace import broadcast_if_small

# A row is late when it lands this long after the first row of its file.
LATE_AFTER_SECONDS = 3600


def class_code_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per class code among kept rows: rows, files and share of all kept rows.

    Shows class codes that hold an outsized share of the data. The total is a
    scalar computed first, so no step gathers all classes in one task.
    """
    kept = tables.label_rows(spark, root).where(kept_by_blank("ImageID")).select("file_id", "LabelName")
    total = kept.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    per_class = kept.groupBy("LabelName").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("file_id").alias("files")
    )
    return per_class.withColumn("share", (F.col("rows") / F.lit(max(total, 1))).cast("double"))


CLASS_CODE_PROFILE_SQL = f"""
SELECT LabelName, count(*) AS rows, count(DISTINCT file_id) AS files,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
FROM label_rows WHERE {KEPT_SQL} GROUP BY LabelName"""


def duplicate_label_report(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered file: rows, rows that are exact extra copies of a line, and
    kept lines that repeat an (ImageID, LabelName) pair of another line.

    Sizes the two kinds of duplication before training: delivery copies (same
    line twice) and the same image labelled twice with the same class.
    """
    # One scan and three ever smaller grouped aggregates, each combined inside
    # the tasks before its shuffle: copies per line, lines per (image, class)
    # pair, then the per-file sums.
    rows = tables.label_rows(spark, root).select("file_id", "line_no", "ImageID", "LabelName")
    lines = rows.groupBy("file_id", "line_no", "ImageID", "LabelName").agg(F.count(F.lit(1)).alias("copies"))
    pairs = lines.groupBy("file_id", "ImageID", "LabelName").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("lines")
    )
    per_file = pairs.groupBy("file_id").agg(
        F.sum("rows").alias("rows"),
        F.sum("lines").alias("lines"),
        F.sum(F.when(kept_by_blank("ImageID"), F.col("lines") - 1).otherwise(F.lit(0))).alias("repeated"),
    )
    return per_file.select(
        "file_id",
        F.col("rows").cast("bigint").alias("rows"),
        (F.col("rows") - F.col("lines")).cast("bigint").alias("copied_rows"),
        F.col("repeated").cast("bigint").alias("repeated_label_lines"),
    )


DUPLICATE_LABEL_REPORT_SQL = f"""
WITH f AS (SELECT file_id, count(*) AS rows, count(DISTINCT line_no) AS lines FROM label_rows GROUP BY file_id),
l AS (SELECT DISTINCT file_id, line_no, ImageID, LabelName FROM label_rows WHERE {KEPT_SQL}),
r AS (SELECT file_id, CAST(sum(n - 1) AS BIGINT) AS rep
      FROM (SELECT file_id, ImageID, LabelName, count(*) AS n FROM l GROUP BY ALL) GROUP BY file_id)
SELECT f.file_id, f.rows, f.rows - f.lines AS copied_rows, coalesce(r.rep, 0) AS repeated_label_lines
FROM f LEFT JOIN r ON f.file_id = r.file_id"""


def late_landing_report(spark: SparkSession, root: str, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per delivered file: rows, rows that landed more than ``late_after_seconds``
    after the file's first row, and the largest delay in hours."""
    rows = tables.label_rows(spark, root).select("file_id", "landed_at")
    first = rows.groupBy("file_id").agg(F.min("landed_at").alias("first_landed_at"))
    delay = F.timestamp_diff("MICROSECOND", F.col("first_landed_at"), F.col("landed_at")) / 1e6
    with_delay = rows.join(broadcast_if_small(first), "file_id").withColumn("_delay", delay)
    return with_delay.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_delay") > late_after_seconds).alias("late_rows"),
        (F.max("_delay") / 3600.0).alias("max_delay_hours"),
    )


LATE_LANDING_REPORT_SQL = f"""
WITH f AS (SELECT file_id, min(landed_at) AS first_landed_at FROM label_rows GROUP BY file_id),
d AS (SELECT r.file_id, date_diff('microsecond', f.first_landed_at, r.landed_at) / 1e6 AS delay
      FROM label_rows r JOIN f ON r.file_id = f.file_id)
SELECT file_id, count(*) AS rows, count(*) FILTER (WHERE delay > {LATE_AFTER_SECONDS}) AS late_rows,
       max(delay) / 3600.0 AS max_delay_hours
FROM d GROUP BY file_id"""


def confidence_kind(c: F.Column) -> F.Column:
    """What a Confidence value is, one kind per value, checked in this order:
    'missing' (NULL or empty), 'na_token', 'padded' (whitespace at either
    end), 'positive' ('1'), 'negative' ('0'), 'other_number' (any other
    decimal number, such as '1.0' or '0.87'), 'true_false' (a true/false
    word), else 'other'."""
    return (
        F.when(c.isNull() | (c == ""), "missing")
        .when(is_na_token(c), "na_token")
        .when(has_edge_whitespace(c), "padded")
        .when(c == "1", "positive")
        .when(c == "0", "negative")
        .when(c.rlike(DECIMAL_PATTERN), "other_number")
        .when(c.isin(*BOOLEAN_VALUES), "true_false")
        .otherwise("other")
    )


CONFIDENCE_KINDS = ["positive", "negative", "other_number", "true_false", "na_token", "missing", "padded", "other"]


def confidence_value_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered file: how its Confidence values split into kinds.

    Sizes the values outside the 1/0 convention, which decide whether a typed
    read makes Confidence an integer, a decimal or a string column. One
    grouped partial aggregate over the label rows.
    """
    kind = confidence_kind(F.col("Confidence"))
    rows = tables.label_rows(spark, root).select("file_id", kind.alias("kind"))
    return rows.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col("kind") == k).alias(k) for k in CONFIDENCE_KINDS],
    )


_WS_SQL = "[" + WHITESPACE_CLASS + "]"
_BOOLEAN_LIST_SQL = ", ".join(f"'{v}'" for v in BOOLEAN_VALUES)

CONFIDENCE_VALUE_PROFILE_SQL = f"""
WITH k AS (
  SELECT file_id, CASE
    WHEN Confidence IS NULL OR Confidence = '' THEN 'missing'
    WHEN Confidence IN ({NA_LIST_SQL}) THEN 'na_token'
    WHEN regexp_matches(Confidence, '^{_WS_SQL}|{_WS_SQL}$') THEN 'padded'
    WHEN Confidence = '1' THEN 'positive'
    WHEN Confidence = '0' THEN 'negative'
    WHEN regexp_matches(Confidence, '{DECIMAL_PATTERN}') THEN 'other_number'
    WHEN Confidence IN ({_BOOLEAN_LIST_SQL}) THEN 'true_false'
    ELSE 'other' END AS kind
  FROM label_rows)
SELECT file_id, count(*) AS rows,
       {", ".join(f"count(*) FILTER (WHERE kind = '{k}') AS {k}" for k in CONFIDENCE_KINDS)}
FROM k GROUP BY file_id"""
