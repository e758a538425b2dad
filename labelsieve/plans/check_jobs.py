"""Validation jobs: single checks, declared suites, per file and per stage.

Suites are read from the ``expectation_suites`` table; a suite is a handful of
declared rows, so it is read once on the driver and compiled into one
aggregate over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelsieve.functions.text import kept_by_blank
from labelsieve.operators import checks
from labelsieve.plans._sql import KEPT_SQL
from labelsieve.operators.deliveries import EXPECTED_COLUMNS, manifest_header_names
from labelsieve.sources import tables
from labelsieve.sources.records import csv_headers, plan_headers
from labelsieve.sources.tables import LABEL_COLUMNS

STRICT_SUITE = "labels_strict"
LANDING_SUITE = "labels_landing"

# Header names of each CSV delivery, for the reference SQL: one BOM removed,
# then split on commas (the delivered headers hold no quoted names).
_NAMES_SQL = "string_split(regexp_replace(header, '^' || chr(65279), ''), ',')"


def _check_row(check: DataFrame, *keys) -> DataFrame:
    return check.select(*keys, *[F.col("r")[f].alias(f) for f in checks.CHECK_FIELDS])


def require_columns(spark: SparkSession, root: str) -> DataFrame:
    """Per CSV delivery: does the header hold ImageID by exact name?"""
    names = manifest_header_names(tables.label_files(spark, root))
    r = checks.require_columns_expr(F.col("names"), ["ImageID"], "ImageID")
    return _check_row(names.select("file_id", r.alias("r")), "file_id")


REQUIRE_COLUMNS_SQL = f"""
SELECT file_id, 'require_columns' AS "check", 'ImageID' AS column_name,
       list_contains({_NAMES_SQL}, 'ImageID') AS success,
       array_to_string({_NAMES_SQL}, ',') AS observed,
       CAST(NULL AS BIGINT) AS element_count, CAST(NULL AS BIGINT) AS unexpected_count
FROM label_files WHERE format = 'csv'"""


def expect_columns_ordered(spark: SparkSession, root: str) -> DataFrame:
    """Per CSV delivery: are the header names exactly ImageID, LabelName, Confidence?"""
    names = manifest_header_names(tables.label_files(spark, root))
    r = checks.expect_columns_ordered_expr(F.col("names"), EXPECTED_COLUMNS)
    return _check_row(names.select("file_id", r.alias("r")), "file_id")


EXPECT_COLUMNS_ORDERED_SQL = f"""
SELECT file_id, 'expect_columns_ordered' AS "check", CAST(NULL AS VARCHAR) AS column_name,
       {_NAMES_SQL} = ['ImageID', 'LabelName', 'Confidence'] AS success,
       array_to_string({_NAMES_SQL}, ',') AS observed,
       CAST(NULL AS BIGINT) AS element_count, CAST(NULL AS BIGINT) AS unexpected_count
FROM label_files WHERE format = 'csv'"""


def _labels(spark: SparkSession, root: str) -> DataFrame:
    """The label columns that the table has; checks on an absent one fail."""
    rows = tables.label_rows(spark, root)
    return rows.select(*[c for c in LABEL_COLUMNS if c in rows.columns])


def expect_not_null(spark: SparkSession, root: str) -> DataFrame:
    """ImageID of the label rows has no NULL."""
    df = _labels(spark, root)
    return _check_row(df.agg(checks.expect_not_null(df.columns, "ImageID").alias("r")))


EXPECT_NOT_NULL_SQL = """
SELECT 'expect_not_null' AS "check", 'ImageID' AS column_name,
       count(*) FILTER (WHERE ImageID IS NULL) = 0 AS success, CAST(NULL AS VARCHAR) AS observed,
       count(*) AS element_count, count(*) FILTER (WHERE ImageID IS NULL) AS unexpected_count
FROM label_rows"""


def expect_row_count_between(
    spark: SparkSession, root: str, min_value: int | None = 1, max_value: int | None = None
) -> DataFrame:
    """The label rows number between the bounds (by default at least one)."""
    df = _labels(spark, root)
    return _check_row(df.agg(checks.expect_row_count_between(min_value, max_value).alias("r")))


EXPECT_ROW_COUNT_BETWEEN_SQL = """
SELECT 'expect_row_count_between' AS "check", CAST(NULL AS VARCHAR) AS column_name,
       count(*) >= 1 AS success, CAST(count(*) AS VARCHAR) AS observed,
       CAST(NULL AS BIGINT) AS element_count, CAST(NULL AS BIGINT) AS unexpected_count
FROM label_rows"""


def expect_column_type(spark: SparkSession, root: str) -> DataFrame:
    """ImageID, LabelName and Confidence of the label rows are stored as strings."""
    df = _labels(spark, root)
    results = F.array(*[checks.expect_column_type(df.schema, c, "str") for c in LABEL_COLUMNS])
    return spark.range(1).select(F.inline(results))


EXPECT_COLUMN_TYPE_SQL = " UNION ALL ".join(
    f"""SELECT 'expect_column_type' AS "check", '{c}' AS column_name, true AS success,
       'string' AS observed, CAST(NULL AS BIGINT) AS element_count, CAST(NULL AS BIGINT) AS unexpected_count"""
    for c in LABEL_COLUMNS
)


def validate_suite(spark: SparkSession, root: str, suite_name: str = STRICT_SUITE) -> DataFrame:
    """The declared strict suite on the label rows, one row per check."""
    suite = checks.load_suite(tables.expectation_suites(spark, root), suite_name)
    return checks.validate_suite(_labels(spark, root), suite)


_STRICT_ROWS_SQL = """
SELECT 1 AS position, 'expect_columns_ordered' AS "check", CAST(NULL AS VARCHAR) AS column_name,
       true AS success, 'ImageID,LabelName,Confidence' AS observed,
       CAST(NULL AS BIGINT) AS element_count, CAST(NULL AS BIGINT) AS unexpected_count
UNION ALL
SELECT 2, 'expect_not_null', 'ImageID', count(*) FILTER (WHERE {where} AND ImageID IS NULL) = 0, NULL,
       count(*) FILTER (WHERE {where}), count(*) FILTER (WHERE {where} AND ImageID IS NULL) {from_}
UNION ALL
SELECT 3, 'expect_row_count_between', NULL, count(*) FILTER (WHERE {where}) >= 1,
       CAST(count(*) FILTER (WHERE {where}) AS VARCHAR), NULL, NULL {from_}
UNION ALL SELECT 4, 'expect_column_type', 'ImageID', true, 'string', NULL, NULL
UNION ALL SELECT 5, 'expect_column_type', 'LabelName', true, 'string', NULL, NULL
UNION ALL SELECT 6, 'expect_column_type', 'Confidence', true, 'string', NULL, NULL"""

VALIDATE_SUITE_SQL = _STRICT_ROWS_SQL.format(from_="FROM label_rows", where="true")


def validate_suite_per_file(spark: SparkSession, root: str, suite_name: str = STRICT_SUITE) -> DataFrame:
    """The strict suite on each delivered Parquet file's label rows separately."""
    suite = checks.load_suite(tables.expectation_suites(spark, root), suite_name)
    rows = tables.label_rows(spark, root)
    df = rows.select("file_id", *[c for c in LABEL_COLUMNS if c in rows.columns])
    return checks.validate_suite_by(df, "file_id", suite)


VALIDATE_SUITE_PER_FILE_SQL = """
SELECT file_id, 1 AS position, 'expect_columns_ordered' AS "check", CAST(NULL AS VARCHAR) AS column_name,
       true AS success, 'ImageID,LabelName,Confidence' AS observed,
       CAST(NULL AS BIGINT) AS element_count, CAST(NULL AS BIGINT) AS unexpected_count
FROM label_rows GROUP BY file_id
UNION ALL
SELECT file_id, 2, 'expect_not_null', 'ImageID', count(*) FILTER (WHERE ImageID IS NULL) = 0, NULL,
       count(*), count(*) FILTER (WHERE ImageID IS NULL) FROM label_rows GROUP BY file_id
UNION ALL
SELECT file_id, 3, 'expect_row_count_between', NULL, count(*) >= 1, CAST(count(*) AS VARCHAR), NULL, NULL
FROM label_rows GROUP BY file_id
UNION ALL SELECT file_id, 4, 'expect_column_type', 'ImageID', true, 'string', NULL, NULL FROM label_rows GROUP BY file_id
UNION ALL SELECT file_id, 5, 'expect_column_type', 'LabelName', true, 'string', NULL, NULL FROM label_rows GROUP BY file_id
UNION ALL SELECT file_id, 6, 'expect_column_type', 'Confidence', true, 'string', NULL, NULL FROM label_rows GROUP BY file_id"""


def suite_on_raw_and_clean(spark: SparkSession, root: str, suite_name: str = STRICT_SUITE) -> DataFrame:
    """The strict suite before ('raw') and after ('clean') dropping blank keys,
    from one scan of the label rows."""
    suite = checks.load_suite(tables.expectation_suites(spark, root), suite_name)
    df = _labels(spark, root)
    return checks.validate_suite_stages(df, suite, {"raw": F.lit(True), "clean": kept_by_blank("ImageID")})


SUITE_ON_RAW_AND_CLEAN_SQL = (
    "SELECT 'raw' AS stage, * FROM ("
    + _STRICT_ROWS_SQL.format(from_="FROM label_rows", where="true")
    + ") UNION ALL SELECT 'clean' AS stage, * FROM ("
    + _STRICT_ROWS_SQL.format(from_="FROM label_rows", where=f"coalesce({KEPT_SQL}, false)")
    + ")"
)


def landing_suite_per_file(spark: SparkSession, root: str, suite_name: str = LANDING_SUITE) -> DataFrame:
    """The landing suite on every CSV delivery before ingest: the key column is
    in the header and the record count is within the declared bounds.

    Records are counted per file with a partial aggregate; nothing but the
    counts meets the manifest.
    """
    suite = checks.load_suite(tables.expectation_suites(spark, root), suite_name)
    return landing_suite(tables.label_files(spark, root), tables.label_lines(spark, root), suite)


def landing_suite(files: DataFrame, lines: DataFrame, suite: list[checks.Check]) -> DataFrame:
    """A landing suite (``require_columns`` and ``expect_row_count_between``
    checks) on every CSV delivery of a manifest, from the header and the
    record count; one row per file and check."""
    # Every CSV file is checked; one whose header or line separator is
    # missing has no readable records, so its count is 0.
    hdr = manifest_header_names(files).select("file_id", "names")
    plan = plan_headers(csv_headers(files).select("file_id"), F.lit(1))
    counts = (
        lines.where(F.col("text") != "")
        .join(plan.headers.select("file_id"), "file_id", "left_semi")
        .groupBy("file_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_file = hdr.join(counts, "file_id", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    results = []
    for c in suite:
        if c.check == "require_columns":
            required = c.params.get("columns", [c.column_name])
            reported = c.column_name or (required[0] if len(required) == 1 else None)
            r = checks.require_columns_expr(F.col("names"), required, reported)
        elif c.check == "expect_row_count_between":
            r = checks.row_count_between(F.col("n"), c.params.get("min_value"), c.params.get("max_value"))
        else:
            raise ValueError(f"check {c.check!r} does not apply to a delivery before ingest")
        results.append(F.struct(F.lit(c.position).cast("int").alias("position"), *[r[f].alias(f) for f in checks.CHECK_FIELDS]))
    return per_file.select("file_id", F.inline(F.array(*results)))


LANDING_SUITE_PER_FILE_SQL = f"""
WITH counts AS (SELECT file_id, count(*) AS n FROM label_lines WHERE text <> '' GROUP BY file_id),
f AS (SELECT l.file_id, coalesce({_NAMES_SQL}, []) AS names,
             CASE WHEN header IS NOT NULL AND line_sep IS NOT NULL THEN coalesce(c.n, 0) ELSE 0 END AS n
      FROM label_files l LEFT JOIN counts c ON l.file_id = c.file_id
      WHERE format = 'csv')
SELECT file_id, 1 AS position, 'require_columns' AS "check", 'ImageID' AS column_name,
       list_contains(names, 'ImageID') AS success, array_to_string(names, ',') AS observed,
       CAST(NULL AS BIGINT) AS element_count, CAST(NULL AS BIGINT) AS unexpected_count FROM f
UNION ALL
SELECT file_id, 2, 'expect_row_count_between', NULL, n >= 1 AND n <= 50000000, CAST(n AS VARCHAR), NULL, NULL FROM f"""
