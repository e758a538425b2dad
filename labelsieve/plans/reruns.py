"""Rerun the inputs whose most recent logged run stopped or failed.

The run log names each run's input by path: the landing folder, then the
delivered file's name as the manifest holds it. A rerun cleans that delivery
again with the variant of its last run (that variant's missing-key rule and
output format) under a new run id, in a new location beside earlier runs and
never over them:

* ``csv``: blank keys dropped, versioned CSV; the latest snapshot is replaced
  only from a rerun that succeeded;
* ``typed``: the typed run, with inferred column types and a read-back count;
* ``ingest``, ``audited``, ``validated``: NULL keys dropped, versioned Parquet.
  The audit only warns; a failed check of the suite fails a validated rerun.

A CSV delivery is read from its records, a Parquet delivery from the label
rows. A delivery whose header lacks the key column fails its rerun and writes
nothing. All reruns of a kind are written in one distributed job, as ``run_id``
partitions, and counted with one grouped aggregate.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelsieve.functions.text import kept_by_blank, kept_by_null
from labelsieve.operators import checks, runlog, stats
from labelsieve.operators.deliveries import manifest_header_names
from labelsieve.plans.file_runs import STRICT_SUITE
from labelsieve.plans.pipelines import run_typed_etl
from labelsieve.sinks import files as sinks
from labelsieve.sources import tables
from labelsieve.sources.records import read_delivered_csv
from labelsieve.sources.tables import LABEL_COLUMNS
from labelsieve.workspace import (
    broadcast_if_small,
    new_run_id,
    path_exists,
    refuse_overlap,
    restrict_to_keys,
    work_dir,
)

log = logging.getLogger(__name__)

KEY = "ImageID"

# Where the cleaning jobs pick deliveries up; logged input paths start with it.
LANDING_FOLDER = "landing"


def keep_for_variant(variant: F.Column, key: str = KEY) -> F.Column:
    """The missing-key rule of an untyped run variant, as a keep predicate."""
    k = F.col(key)
    return F.when(variant == "csv", kept_by_blank(k)).otherwise(kept_by_null(k))


def _delivered_label_rows(files: DataFrame, lines: DataFrame, label_rows: DataFrame) -> DataFrame:
    """Label rows of the given deliveries, CSV and Parquet alike; the record
    and row tables are read only for those deliveries' file ids.

    Columns: file_id, line_no, ImageID, LabelName, Confidence.
    """
    csv_files = files.where(F.col("format") == "csv")
    from_csv = read_delivered_csv(csv_files, restrict_to_keys(lines, csv_files, "file_id"))
    parquet_ids = files.where(F.col("format") == "parquet").select("file_id")
    from_parquet = restrict_to_keys(label_rows, parquet_ids, "file_id")
    cols = ["file_id", "line_no", *LABEL_COLUMNS]
    return from_csv.select(*cols).unionByName(from_parquet.select(*cols))


def _as_csv_deliveries(files: DataFrame, lines: DataFrame, label_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Manifest and records of the given deliveries, with the label rows of
    Parquet deliveries as CSV records, so that the typed run reads both alike."""
    is_csv = F.col("format") == "csv"
    manifest = files.withColumns({
        "header": F.when(is_csv, F.col("header")).otherwise(sinks.csv_header_line(LABEL_COLUMNS)),
        "line_sep": F.when(is_csv, F.col("line_sep")).otherwise("\n"),
        "format": F.lit("csv"),
    })
    rows = restrict_to_keys(label_rows, files.where(~is_csv), "file_id").select(
        "file_id", "line_no", F.to_csv(F.struct(*LABEL_COLUMNS), sinks.CSV_WRITE_OPTIONS).alias("text"))
    records = restrict_to_keys(lines, files.where(is_csv), "file_id").select("file_id", "line_no", "text")
    return manifest, records.unionByName(rows)


def rerun_stopped_inputs(
    spark: SparkSession,
    runs: DataFrame,
    files: DataFrame,
    lines: DataFrame,
    label_rows: DataFrame,
    output_root: str,
    input_paths: list[str],
    landing: str = LANDING_FOLDER,
    key: str = KEY,
    suite: list[checks.Check] | None = None,
    suite_name: str = "labels_strict",
) -> DataFrame:
    """Rerun every input whose most recent run stopped or failed; returns one
    report row per rerun.

    Report columns: input_path, last_run_id, state, attempts, variant,
    file_id, run_id, success, initial_count, transformed_count,
    filtered_count, output_path, error. An input that matches no delivery
    gets success false and no file_id; of several deliveries under one name the
    last one counts. A validated rerun is checked with ``suite`` (the strict suite
    by default) and keeps its counts and location when a check fails.
    """
    refuse_overlap(input_paths, output_root)
    csv_prefix, parquet_prefix = new_run_id("csv"), new_run_id("parquet")
    csv_root, parquet_root = f"{output_root}/runs/csv", f"{output_root}/runs/parquet"

    candidates = runlog.restart_candidates(runs, with_variant=True)
    manifest = (
        files.groupBy(F.concat(F.lit(landing.rstrip("/") + "/"), F.col("file_name")).alias("input_path"))
        .agg(F.max(F.struct("delivered_at", "file_id", "format")).alias("last"))
        .select("input_path", "last.*")
    )
    headers = manifest_header_names(files).select(
        "file_id", F.array_contains("names", F.lit(key)).alias("csv_has_key")
    )
    targets = (
        candidates.join(manifest, "input_path", "left")
        .join(headers, "file_id", "left")
        .withColumn("has_key", F.col("file_id").isNotNull() & F.coalesce("csv_has_key", F.lit(True)))
        .withColumn(
            "run_id",
            F.when(
                F.col("file_id").isNotNull(),
                F.concat(
                    F.when(F.col("variant") == "csv", F.lit(csv_prefix)).otherwise(F.lit(parquet_prefix)),
                    F.lit("_"),
                    F.col("file_id").cast("string"),
                ),
            ),
        )
        .drop("csv_has_key")
    )
    targets_path = f"{output_root}/work/{csv_prefix}/targets"
    targets.write.parquet(targets_path)
    targets = spark.read.parquet(targets_path)

    runnable = targets.where("has_key").select("file_id", "run_id", "variant")
    typed = files.join(runnable.where("variant = 'typed'"), "file_id", "left_semi")
    typed_report = run_typed_etl(spark, *_as_csv_deliveries(typed, lines, label_rows), f"{output_root}/runs/typed", key)

    untyped = broadcast_if_small(runnable.where("variant <> 'typed'"))
    delivered = files.join(untyped.select("file_id"), "file_id", "left_semi")
    rows = _delivered_label_rows(delivered, lines, label_rows).join(untyped, "file_id")
    keep = keep_for_variant(F.col("variant"), key)
    kept = rows.where(keep)
    sinks.versioned_sink_many(
        kept.where(F.col("variant") == "csv").select("run_id", "line_no", *LABEL_COLUMNS), csv_root, fmt="csv", order_by=["line_no"])
    sinks.versioned_sink_many(kept.where(F.col("variant") != "csv").select("run_id", *LABEL_COLUMNS), parquet_root)

    stored = ", ".join(f"{c} string" for c in [*LABEL_COLUMNS, "run_id"])
    written = spark.read.schema(stored).parquet(parquet_root)
    _audit(written.join(runnable.where("variant = 'audited'"), "run_id", "left_semi"), key)
    verdicts = _validate(
        written, runnable.where("variant = 'validated'"), suite or STRICT_SUITE, f"{output_root}/validation_log", suite_name)

    names = ["initial_count", "transformed_count", "filtered_count"]
    location = F.concat(
        F.when(F.col("variant") == "csv", F.lit(csv_root)).otherwise(F.lit(parquet_root)), F.lit("/run_id="), F.col("run_id"))
    counts = stats.filter_stats_by(rows, ["file_id"], keep).select("file_id", *names).unionByName(
        typed_report.select("file_id", *names))
    typed_paths = typed_report.select("file_id", F.col("run_location").alias("typed_path"))
    ok, passed = F.col("has_key"), F.coalesce("passed", F.lit(True))
    report = (
        targets.join(counts, "file_id", "left").join(typed_paths, "file_id", "left").join(verdicts, "run_id", "left")
        .withColumn("run_id", F.coalesce(F.regexp_extract("typed_path", "run_id=([^/]*)$", 1), "run_id", F.concat(F.lit(csv_prefix + "_"), F.sha1("input_path"))))
        .select(
            "input_path",
            "last_run_id",
            "state",
            "attempts",
            "variant",
            "file_id",
            "run_id",
            (ok & passed).alias("success"),
            *[F.when(ok, F.coalesce(F.col(c), F.lit(0))).cast("bigint").alias(c) for c in names],
            F.when(ok, F.coalesce("typed_path", location)).alias("output_path"),
            F.when(F.col("file_id").isNull(), F.lit("input is not among the deliveries"))
            .when(~ok, F.lit(f"key column {key!r} not found in header"))
            .when(~passed, F.lit(f"a check of suite {suite_name} failed"))
            .alias("error"),
        )
    )
    report_path = f"{output_root}/reports/{csv_prefix}"
    report.write.parquet(report_path)
    report = spark.read.parquet(report_path)

    # A rerun that kept no rows still gets its location: a header-only CSV
    # (one write for all of them), or an empty Parquet dataset with the label
    # columns, written one by one since a partitioned write cannot make an
    # empty partition.
    empty = report.where("output_path IS NOT NULL AND transformed_count = 0")
    sinks.write_header_only_runs(empty.where("variant = 'csv'"), csv_root, LABEL_COLUMNS)
    empty_schema = ", ".join(f"{c} string" for c in LABEL_COLUMNS)
    for r in empty.where("variant <> 'csv'").select("output_path").toLocalIterator():
        if not path_exists(spark, r["output_path"]):
            spark.createDataFrame([], empty_schema).write.mode("errorifexists").parquet(r["output_path"])

    last_csv = (
        report.where("success AND variant = 'csv'")
        .join(files.select("file_id", "delivered_at"), "file_id")
        .agg(F.max(F.struct("delivered_at", "file_id", "output_path")).alias("m"))
        .first()["m"]
    )
    if last_csv is not None:
        sinks.publish_latest(spark, last_csv["output_path"], f"{output_root}/latest", fmt="csv")
    return report


def _audit(written: DataFrame, key: str) -> None:
    """Warn when rows read back from audited runs lack their key."""
    missing = written.where(F.col(key).isNull()).count()
    if missing:
        log.warning("%d rows with a NULL key in the output of audited reruns", missing)


def _validate(
    written: DataFrame, runs: DataFrame, suite: list[checks.Check], log_path: str, suite_name: str
) -> DataFrame:
    """Check the output of every run in ``runs``, log the results and return
    run_id and passed. A run without rows is checked as an empty table."""
    labels = written.select("run_id", *LABEL_COLUMNS).join(runs, "run_id", "left_semi")
    of_empty = checks.validate_suite(written.select(*LABEL_COLUMNS).limit(0), suite)
    values = F.array(*[F.struct(*[F.lit(r[f.name]).cast(f.dataType).alias(f.name) for f in of_empty.schema]) for r in of_empty.collect()])
    without_rows = runs.select("run_id").join(labels, "run_id", "left_anti").select("run_id", F.inline(values))
    results = checks.validate_suite_by(labels, "run_id", suite).unionByName(without_rows)
    sinks.append_validation_log(results, log_path, None, suite_name)
    logged = written.sparkSession.read.schema("run_id string, success boolean").parquet(log_path)
    return logged.join(runs, "run_id", "left_semi").groupBy("run_id").agg(F.bool_and("success").alias("passed"))


def _rerun_all(spark: SparkSession, root: str, out: str) -> DataFrame:
    suite_name = "labels_strict"
    return rerun_stopped_inputs(
        spark,
        tables.etl_runs(spark, root),
        tables.label_files(spark, root),
        tables.label_lines(spark, root),
        tables.label_rows(spark, root),
        out,
        [tables.table_path(root, t) for t in ("etl_runs", "label_files", "label_lines", "label_rows")],
        suite=checks.load_suite(tables.expectation_suites(spark, root), suite_name),
        suite_name=suite_name,
    )


def rerun_report(spark: SparkSession, root: str) -> DataFrame:
    """Every input whose most recent run stopped or failed, rerun under that
    run's variant: the outcome, row counts and output location of each rerun."""
    return _rerun_all(spark, root, work_dir(spark, "reruns")).select(
        "input_path", "variant", "run_id", "success", "initial_count", "transformed_count", "filtered_count", "output_path")


def restart_stopped_runs(spark: SparkSession, root: str) -> DataFrame:
    """Inputs whose most recent run stopped or failed, each rerun under a new
    run id; returns the inputs that needed it (input_path, last_run_id,
    last_started_at, state, attempts). The rerun reports are kept under the
    work root."""
    out = work_dir(spark, "reruns")
    report = _rerun_all(spark, root, out)
    summary = report.agg(F.count(F.lit(1)).alias("reruns"), F.count_if("success").alias("succeeded")).first()
    log.info("%d reruns, %d succeeded; reports under %s/reports", summary["reruns"], summary["succeeded"], out)
    return runlog.restart_candidates(tables.etl_runs(spark, root))
