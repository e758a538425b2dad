"""End-to-end cleaning runs over CSV deliveries.

Five run variants differ in what a missing key is and in how they check
their output:

* ``csv_label_etl``: one run per delivered CSV file; check the key column,
  drop blank keys, write versioned CSV, refresh the latest snapshot, report
  counts and a preview;
* ``csv_to_parquet_ingest``: all files in one run; drop NULL keys; overwrite
  one Parquet dataset; report counts;
* ``typed_etl_reconciled``: one run per file; NA tokens are missing values and
  columns get inferred types; drop missing keys; write versioned Parquet; read
  it back and reconcile the count (warn only);
* ``audited_ingest``: the ingest into a new versioned location, then a
  read-back audit of row count and NULL keys (warn only);
* ``validated_ingest``: the ingest into a new versioned location, then the
  declared strict suite on the read-back output, logged; any failure fails the
  run.

Every per-file variant runs all files in one distributed job: the runs are
``run_id`` partitions of one write, so a thousand deliveries cost one job, not
a thousand. Counts come from partial aggregates, and previews from a
row-number limit that Spark applies inside each task before the shuffle.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from labelsieve.functions.csvtext import first_position, record_fields, value_at
from labelsieve.functions.text import kept_by_blank, kept_by_null, na_to_null
from labelsieve.operators import checks, stats
from labelsieve.operators.deliveries import infer_column_types, manifest_header_names, typed_value
from labelsieve.plans._sql import split_record_sql
from labelsieve.sinks import files as sinks
from labelsieve.sources import tables
from labelsieve.sources.records import non_empty_records, read_delivered_csv
from labelsieve.sources.tables import LABEL_COLUMNS
from labelsieve.workspace import (
    broadcast_if_small,
    new_run_id,
    refuse_overlap,
    work_dir,
)

log = logging.getLogger(__name__)

KEY = "ImageID"


@dataclass(frozen=True)
class IngestReport:
    """Counts of one ingest run and where it wrote."""

    run_id: str
    output_path: str
    initial_count: int
    transformed_count: int
    filtered_count: int


def _per_file_run_ids(prefix: str) -> F.Column:
    return F.concat(F.lit(prefix + "_"), F.col("file_id").cast("string"))


def run_csv_label_etl(
    spark: SparkSession,
    files: DataFrame,
    lines: DataFrame,
    output_root: str,
    input_paths: list[str],
    key: str = KEY,
) -> DataFrame:
    """One cleaning run per delivered CSV file; returns the run reports.

    The key column is checked on each file's header before anything is
    written; files without it fail with an error naming the column. The kept
    rows of all other files are written in one job, each run to
    ``<output_root>/runs/run_id=<id>`` as CSV with a header, and the latest
    successful run (by delivery time) then replaces the snapshot at
    ``<output_root>/latest``. An output root overlapping an input is refused.

    Records are parsed once, into a work table; the write, the counts and the
    previews read that. Each run's files hold its rows in line order and follow
    each other by name. Counts are partial aggregates, and the preview's
    row-number limit cuts each file to five rows inside every task.
    """
    refuse_overlap(input_paths, output_root)
    runs_root, latest = f"{output_root}/runs", f"{output_root}/latest"
    prefix = new_run_id("csv")
    manifest = manifest_header_names(files).select(
        "file_id",
        F.array_contains("names", F.lit(key)).alias("has_key"),
        _per_file_run_ids(prefix).alias("run_id"),
    )
    good = files.join(manifest.where("has_key").select("file_id"), "file_id", "left_semi")

    parsed = f"{output_root}/work/{prefix}"
    read_delivered_csv(good, lines).write.parquet(parsed)
    rows = spark.read.parquet(parsed).withColumn("run_id", _per_file_run_ids(prefix))
    kept = rows.where(kept_by_blank(key))
    sinks.versioned_sink_many(kept.select("run_id", "line_no", *LABEL_COLUMNS), runs_root, fmt="csv", order_by=["line_no"])

    counts = stats.filter_stats_by(rows, ["file_id"], kept_by_blank(key))
    shown = kept.select("file_id", "line_no", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in LABEL_COLUMNS])
    samples = stats.first_rows_per_group(shown, "file_id", ["line_no"], LABEL_COLUMNS, 5).withColumnRenamed("rows", "sample_rows")
    ok = F.col("has_key")
    report = (
        manifest.join(counts, "file_id", "left")
        .join(samples, "file_id", "left")
        .select(
            "file_id",
            ok.alias("success"),
            *[F.when(ok, F.coalesce(F.col(c), F.lit(0))).cast("bigint").alias(c)
              for c in ("initial_count", "transformed_count", "filtered_count")],
            F.when(ok, F.coalesce("sample_rows", F.array().cast(_sample_rows_type()))).alias("sample_rows"),
            F.when(ok, F.concat(F.lit(runs_root + "/run_id="), F.col("run_id"))).alias("output_path"),
            F.when(~ok, F.lit(f"key column {key!r} not found in header")).alias("error"),
        )
    )
    report_path = f"{output_root}/reports/{prefix}"
    report.write.parquet(report_path)
    report = spark.read.parquet(report_path)

    # A run that kept no rows still gets its location, holding just the header.
    empty_runs = report.where("success AND transformed_count = 0").select(
        F.regexp_extract("output_path", "run_id=([^/]*)$", 1).alias("run_id")
    )
    sinks.write_header_only_runs(empty_runs, runs_root, LABEL_COLUMNS)

    last = (
        report.where("success")
        .join(files.select("file_id", "delivered_at"), "file_id")
        .agg(F.max(F.struct("delivered_at", "file_id", "output_path")).alias("m"))
        .first()["m"]
    )
    if last is not None:
        sinks.publish_latest(spark, last["output_path"], latest, fmt="csv")
    return report


def _sample_rows_type() -> str:
    return "array<struct<" + ",".join(f"{c}:string" for c in LABEL_COLUMNS) + ">>"


def csv_label_etl(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: the per-file CSV cleaning run over every CSV delivery."""
    return run_csv_label_etl(
        spark,
        tables.label_files(spark, root),
        tables.label_lines(spark, root),
        work_dir(spark, "csv_label_etl"),
        [tables.table_path(root, "label_files"), tables.table_path(root, "label_lines")],
    )


def ingest_csv(
    spark: SparkSession,
    files: DataFrame,
    lines: DataFrame,
    output_path: str,
    mode: str = "overwrite",
    run_id: str | None = None,
    key: str = KEY,
) -> IngestReport:
    """Parse all CSV deliveries, drop rows whose key is NULL and write the rest
    as one Parquet dataset (ImageID, LabelName, Confidence, in that order).

    Rows read and kept are observed on the write itself, so the records are
    scanned once.
    """
    parsed = read_delivered_csv(files, lines).select(*LABEL_COLUMNS)
    obs = Observation("ingest")
    observed = parsed.observe(
        obs, F.count(F.lit(1)).alias("read"), F.count_if(kept_by_null(key)).alias("kept")
    )
    observed.where(kept_by_null(key)).write.mode(mode).parquet(output_path)
    m = obs.get
    return IngestReport(run_id or "", output_path, m["read"], m["kept"], m["read"] - m["kept"])


def csv_to_parquet_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest all CSV deliveries into one Parquet dataset; the dataset read back."""
    out = work_dir(spark, "ingest")
    refuse_overlap([tables.table_path(root, "label_lines")], out)
    report = ingest_csv(spark, tables.label_files(spark, root), tables.label_lines(spark, root), out)
    log.info("read %d, kept %d, dropped %d", report.initial_count, report.transformed_count, report.filtered_count)
    return spark.read.parquet(out)


_INGESTED_SQL = f"""
WITH h AS (
  SELECT file_id, string_split(regexp_replace(header, '^' || chr(65279), ''), ',') AS names
  FROM label_files WHERE format = 'csv' AND header IS NOT NULL AND line_sep IS NOT NULL),
r AS (SELECT h.names, {{split}} AS f FROM label_lines l JOIN h ON l.file_id = h.file_id WHERE l.text <> ''),
v AS (SELECT {{picks}} FROM r)
SELECT * FROM v"""


def _ingested_sql() -> str:
    picks = ", ".join(f"nullif(f[coalesce(list_position(names, '{c}'), 0)], '') AS {c}" for c in LABEL_COLUMNS)
    return _INGESTED_SQL.format(split=split_record_sql("l.text"), picks=picks)


CSV_TO_PARQUET_INGEST_SQL = f"SELECT * FROM ({_ingested_sql()}) WHERE ImageID IS NOT NULL"


def audited_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest into a new versioned location, then audit the output read back:
    its row count and NULL-key count. Failed audits only warn."""
    out_root = work_dir(spark, "audited")
    run_id = new_run_id("parquet")
    path = sinks.run_location(out_root, run_id)
    report = ingest_csv(spark, tables.label_files(spark, root), tables.label_lines(spark, root), path, "errorifexists", run_id)
    back = spark.read.parquet(path).agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if(F.col(KEY).isNull()).alias("null_key_count")
    ).first()
    if back["null_key_count"] > 0:
        log.warning("run %s: %d rows with a NULL key in the output", run_id, back["null_key_count"])
    if back["row_count"] == 0:
        log.warning("run %s: the output has no rows", run_id)
    return spark.createDataFrame(
        [(report.initial_count, report.transformed_count, report.filtered_count, back["row_count"], back["null_key_count"], True)],
        "initial_count bigint, transformed_count bigint, filtered_count bigint, row_count bigint, null_key_count bigint, success boolean",
    )


AUDITED_INGEST_SQL = f"""
SELECT count(*) AS initial_count, count(ImageID) AS transformed_count,
       count(*) - count(ImageID) AS filtered_count, count(ImageID) AS row_count,
       CAST(0 AS BIGINT) AS null_key_count, true AS success
FROM ({_ingested_sql()})"""


def validated_ingest(spark: SparkSession, root: str, suite_name: str = "labels_strict") -> DataFrame:
    """Ingest into a new versioned location, validate the output read back with
    the declared suite, append the results to the validation log, and fail the
    run when any check fails. Returns the check results."""
    base = work_dir(spark, "validated")
    run_id = new_run_id("parquet")
    path = sinks.run_location(f"{base}/runs", run_id)
    ingest_csv(spark, tables.label_files(spark, root), tables.label_lines(spark, root), path, "errorifexists", run_id)
    suite = checks.load_suite(tables.expectation_suites(spark, root), suite_name)
    results = checks.validate_suite(spark.read.parquet(path), suite)
    log_path = f"{base}/validation_log"
    sinks.append_validation_log(results, log_path, run_id, suite_name)
    logged = spark.read.parquet(log_path).where(F.col("run_id") == run_id).drop("run_id", "suite_name", "evaluated_at")
    checks.enforce(checks.quality_gate(logged).first(), "fail")
    return logged.select("position", *checks.CHECK_FIELDS)


VALIDATED_INGEST_SQL = f"""
WITH v AS ({_ingested_sql()}), k AS (SELECT * FROM v WHERE ImageID IS NOT NULL)
SELECT 1 AS position, 'expect_columns_ordered' AS "check", CAST(NULL AS VARCHAR) AS column_name, true AS success,
       'ImageID,LabelName,Confidence' AS observed, CAST(NULL AS BIGINT) AS element_count,
       CAST(NULL AS BIGINT) AS unexpected_count
UNION ALL SELECT 2, 'expect_not_null', 'ImageID', true, NULL, count(*), 0 FROM k
UNION ALL SELECT 3, 'expect_row_count_between', NULL, count(*) >= 1, CAST(count(*) AS VARCHAR), NULL, NULL FROM k
UNION ALL SELECT 4, 'expect_column_type', 'ImageID', true, 'string', NULL, NULL
UNION ALL SELECT 5, 'expect_column_type', 'LabelName', true, 'string', NULL, NULL
UNION ALL SELECT 6, 'expect_column_type', 'Confidence', true, 'string', NULL, NULL"""


# What a typed run stores for every delivery, whatever columns it has.
_TYPED_ROW = "line_no bigint, {key} string, row variant, run_id string"


def run_typed_etl(
    spark: SparkSession, files: DataFrame, lines: DataFrame, output_root: str, key: str = KEY
) -> DataFrame:
    """One typed run per CSV file; returns the run reports.

    Each file's columns get their inferred types and NA tokens become NULL;
    rows whose key is then NULL are dropped and the rest written as Parquet to
    ``<output_root>/runs/run_id=<id>``. All files share one stored schema: the
    record's line number, the key as delivered, and ``row``, a VARIANT object that
    holds every column under its name with its type. So one write serves every
    delivery, however many headers and types there are. ``read_typed_run`` gives
    a run back as a table with the delivery's own columns.

    Each run's output is read back and its count reconciled with the count that
    type inference kept; a mismatch only warns. The report also previews each
    run's first five written rows, in line order, as JSON text (``sample_rows``).
    """
    prefix = new_run_id("parquet")
    runs_root, layouts_path = f"{output_root}/runs", f"{output_root}/layouts/batch={prefix}"
    _column_layouts(infer_column_types(files, lines), key).withColumn("run_id", _per_file_run_ids(prefix)).write.parquet(layouts_path)
    layouts = spark.read.parquet(layouts_path)

    readable = broadcast_if_small(layouts.where("key_position > 0").select("file_id", "run_id", "key_position", "columns"))
    records = non_empty_records(lines).join(readable, "file_id").select(
        "run_id", "line_no", "key_position", "columns", record_fields("text").alias("fields"))
    kept = records.select(
        "run_id", "line_no", na_to_null(value_at(F.col("fields"), F.col("key_position"))).alias(key),
        _typed_row(F.col("fields"), F.col("columns")).alias("row"),
    ).where(F.col(key).isNotNull())
    sinks.versioned_sink_many(kept, runs_root)

    # With a schema, since runs without any record leave an empty folder.
    back = spark.read.schema(_TYPED_ROW.format(key=f"`{key}`")).parquet(runs_root).where(F.col("run_id").startswith(prefix + "_"))
    counts = back.groupBy("run_id").agg(F.count(F.lit(1)).alias("validated_count"))
    place = F.row_number().over(Window.partitionBy("run_id").orderBy("line_no"))
    first_rows = F.sort_array(F.collect_list(F.struct("place", F.to_json("row").alias("row"))))
    previews = back.withColumn("place", place).where("place <= 5").groupBy("run_id").agg(
        F.transform(first_rows, lambda r: r["row"]).alias("sample_rows"))

    # Every CSV file gets a report row, also one whose header or line
    # separator is missing and so has no readable records or layout.
    every_file = manifest_header_names(files).select("file_id", F.array_contains("names", F.lit(key)).alias("success"))
    number = lambda c: F.when(F.col("success"), F.coalesce(c, F.lit(0))).cast("bigint").alias(c)
    report = (
        every_file.join(layouts.drop("run_id"), "file_id", "left")
        .withColumn("run_id", _per_file_run_ids(prefix))
        .join(counts, "run_id", "left")
        .join(previews, "run_id", "left")
        .select(
            "file_id",
            "success",
            *[number(c) for c in ("initial_count", "transformed_count", "filtered_count", "validated_count")],
            F.when(F.col("success"), _type_in_layout("ImageID")).alias("image_id_type"),
            F.when(F.col("success"), _type_in_layout("Confidence")).alias("confidence_type"),
            F.when(F.col("success"), F.concat(F.lit(f"{runs_root}/run_id="), "run_id")).alias("run_location"),
            F.when(F.col("success"), F.coalesce("sample_rows", F.array().cast("array<string>"))).alias("sample_rows"),
        )
    )
    report_path = f"{output_root}/reports/{prefix}"
    report.write.parquet(report_path)
    report = spark.read.parquet(report_path)
    mismatched = report.where("success AND validated_count <> transformed_count").count()
    if mismatched:
        log.warning("%d runs read back a different row count than they kept; see %s", mismatched, report_path)
    return report


def _column_layouts(types: DataFrame, key: str) -> DataFrame:
    """Per file: its columns in order (name, inferred_type, stored_type), the
    key's position from 1 (0: none), and rows read, kept and dropped."""
    column = F.struct("position", F.col("column_name").alias("name"), "inferred_type", "stored_type")
    missing = F.max(F.when(F.col("column_name") == key, F.col("null_count")))
    layouts = types.groupBy("file_id").agg(
        F.sort_array(F.collect_list(column)).alias("columns"),
        F.max("records").alias("initial_count"),
        missing.alias("filtered_count"))
    names = F.transform("columns", lambda c: c["name"])
    # Names can still repeat, as in "a,a,a.1". Such a file's columns are stored by their place.
    repeated = F.size(F.array_distinct(names)) < F.size("columns")
    stored = F.transform("columns", lambda c: F.struct(
        F.when(repeated, F.concat(F.lit("column "), c["position"] + 1)).otherwise(c["name"]).alias("stored_name"),
        c["name"].alias("name"), c["inferred_type"].alias("inferred_type"), c["stored_type"].alias("stored_type")))
    return layouts.select(
        "file_id", stored.alias("columns"), first_position(names, key).alias("key_position"), "initial_count",
        (F.col("initial_count") - F.col("filtered_count")).alias("transformed_count"), "filtered_count")


def _typed_row(fields: Column, columns: Column) -> Column:
    """A record's fields as a VARIANT object, each with its column's stored type."""

    def entry(column: Column, field: Column) -> Column:
        value = na_to_null(field)
        typed = lambda t: typed_value(value, t).cast("variant")
        kind = column["stored_type"]
        return F.struct(column["stored_name"], F.when(kind == "string", value.cast("variant"))
                        .when(kind == "bigint", typed("bigint")).when(kind == "double", typed("double")).otherwise(typed("boolean")))

    own = F.slice(fields, F.lit(1), F.size(columns))
    return F.call_function("to_variant_object", F.map_from_entries(F.zip_with(columns, own, entry)))


def read_typed_run(spark: SparkSession, output_root: str, run_id: str, key: str = KEY) -> DataFrame:
    """The rows of one typed run as a table: line_no, then the delivery's columns
    in their order with their inferred types."""
    layout = spark.read.parquet(f"{output_root}/layouts").where(F.col("run_id") == run_id).select("columns").first()
    if layout is None:
        raise FileNotFoundError(f"no typed run {run_id!r} under {output_root}")
    rows = spark.read.schema(_TYPED_ROW.format(key=f"`{key}`")).parquet(f"{output_root}/runs").where(F.col("run_id") == run_id)
    values = rows.select("line_no", F.col("row").cast("map<string,variant>").alias("values"))
    names = stored_names([c["name"] for c in layout["columns"]], key)
    return values.select("line_no", *[
        F.try_element_at("values", F.lit(c["stored_name"])).cast(c["stored_type"]).alias(name)
        for c, name in zip(layout["columns"], names)])


def stored_names(names: list[str], key: str = KEY) -> list[str]:
    """Column names a table can hold: names equal up to case, or equal to
    ``line_no``, get ``.1``, ``.2``... appended. The key keeps its name."""
    taken, out = {"line_no", key.lower()}, []
    for name in names:
        stored, n = name, 0
        while (stored != key or key in out) and stored.lower() in taken:
            n += 1
            stored = f"{name}.{n}"
        taken.add(stored.lower())
        out.append(stored)
    return out


def _type_in_layout(name: str) -> F.Column:
    """The inferred type of the column called ``name`` in a file's layout."""
    matches = F.filter("columns", lambda c: c["name"] == F.lit(name))
    return F.try_element_at(matches, F.lit(1))["inferred_type"]


def typed_etl_reconciled(spark: SparkSession, root: str) -> DataFrame:
    """Per CSV delivery: typed read, drop missing keys, versioned Parquet,
    read-back reconciliation."""
    report = run_typed_etl(
        spark, tables.label_files(spark, root), tables.label_lines(spark, root), work_dir(spark, "typed")
    )
    return report.select(
        "file_id",
        "success",
        "initial_count",
        "transformed_count",
        "filtered_count",
        "validated_count",
        "image_id_type",
        "confidence_type",
    )
