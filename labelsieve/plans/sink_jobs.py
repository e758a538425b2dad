"""Jobs that write label tables and read them back: CSV and Parquet sinks,
versioned runs, the latest snapshot, the validation log, the quarantine and
the read-back reconciliation.

Each job writes under a new folder of the session's work root (see
``labelsieve.workspace``) and returns what reading the written data back gives.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from labelsieve.functions.text import kept_by_blank
from labelsieve.operators import checks, cleaning
from labelsieve.sinks import files as sinks
from labelsieve.sources import tables
from labelsieve.plans._sql import KEPT_SQL
from labelsieve.sources.tables import LABEL_COLUMNS
from labelsieve.workspace import new_run_id, restrict_to_keys, work_dir

log = logging.getLogger(__name__)

# Run 1 of the versioned-run jobs reads the files delivered before this time.
FIRST_RUN_DELIVERED_BEFORE = "2025-12-01 00:00:00"


def csv_sink(spark: SparkSession, root: str) -> DataFrame:
    """Write label rows as CSV (replacing the target) and read them back."""
    out = work_dir(spark, "csv_sink")
    rows = tables.label_rows(spark, root).select("file_id", "line_no", *LABEL_COLUMNS)
    sinks.csv_sink(rows, out)
    schema = ", ".join(f"{c} STRING" for c in rows.columns)
    return sinks.read_csv_files(spark, out, schema)


CSV_SINK_SQL = """
SELECT CAST(file_id AS VARCHAR) AS file_id, CAST(line_no AS VARCHAR) AS line_no,
       nullif(ImageID, '') AS ImageID, nullif(LabelName, '') AS LabelName,
       nullif(Confidence, '') AS Confidence
FROM label_rows"""


def parquet_sink(spark: SparkSession, root: str) -> DataFrame:
    """Write label rows as Parquet (replacing the target) and read them back."""
    out = work_dir(spark, "parquet_sink")
    sinks.parquet_sink(tables.label_rows(spark, root), out)
    return spark.read.parquet(out)


PARQUET_SINK_SQL = "SELECT * FROM label_rows"

_DOC_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def csv_scan_multiline(spark: SparkSession, root: str) -> DataFrame:
    """Round-trip the documents through CSV and read them back with quoted line
    breaks, quotes and surrounding spaces intact."""
    out = work_dir(spark, "csv_multiline")
    docs = tables.read_table(spark, root, "documents").select(*_DOC_COLUMNS)
    sinks.csv_sink(docs, out)
    return sinks.read_csv_files(spark, out, ", ".join(f"{c} STRING" for c in _DOC_COLUMNS))


CSV_SCAN_MULTILINE_SQL = """
SELECT CAST(doc_id AS VARCHAR) AS doc_id, nullif(text, '') AS text, nullif(lang, '') AS lang,
       nullif(source, '') AS source, CAST(n_chars AS VARCHAR) AS n_chars
FROM documents"""


def _kept_label_rows(spark: SparkSession, root: str, delivered_before: str | None = None) -> DataFrame:
    rows = cleaning.drop_blank_keys(tables.label_rows(spark, root)).select(
        "file_id", "line_no", *LABEL_COLUMNS
    )
    if delivered_before is None:
        return rows
    early = tables.label_files(spark, root).where(F.col("delivered_at") < F.lit(delivered_before).cast("timestamp_ntz"))
    return restrict_to_keys(rows, early, "file_id")


def _run_seq(spark: SparkSession, run_ids: list[str]) -> DataFrame:
    return spark.createDataFrame([(r, i + 1) for i, r in enumerate(run_ids)], "run_id string, run_seq int")


def _two_versioned_runs(spark: SparkSession, root: str, out_root: str) -> list[str]:
    run_ids = []
    for delivered_before in (FIRST_RUN_DELIVERED_BEFORE, None):
        run_id = new_run_id("parquet")
        sinks.versioned_sink(spark, _kept_label_rows(spark, root, delivered_before), out_root, run_id)
        run_ids.append(run_id)
    return run_ids


def versioned_sink(spark: SparkSession, root: str) -> DataFrame:
    """Two cleaning runs into their own versioned locations; the history read
    back gives the rows each run stored."""
    out_root = work_dir(spark, "versioned")
    run_ids = _two_versioned_runs(spark, root, out_root)
    history = sinks.read_history(spark, out_root).groupBy("run_id").agg(F.count(F.lit(1)).alias("row_count"))
    return history.join(F.broadcast(_run_seq(spark, run_ids)), "run_id").select("run_seq", "row_count")


VERSIONED_SINK_SQL = f"""
SELECT 1 AS run_seq, count(*) AS row_count FROM label_rows r
WHERE {KEPT_SQL} AND r.file_id IN (SELECT file_id FROM label_files WHERE delivered_at < TIMESTAMP '{FIRST_RUN_DELIVERED_BEFORE}')
UNION ALL
SELECT 2, count(*) FROM label_rows WHERE {KEPT_SQL}"""


class RunStopped(RuntimeError):
    """A run that stopped before it could publish."""


def publish_latest(spark: SparkSession, root: str) -> DataFrame:
    """Runs 1 and 2 publish their output as the latest snapshot; run 3 fails
    before publishing and leaves the snapshot untouched. Returns the snapshot."""
    base = work_dir(spark, "publish")
    out_root, latest = f"{base}/runs", f"{base}/latest"
    for run_id in _two_versioned_runs(spark, root, out_root):
        sinks.publish_latest(spark, sinks.run_location(out_root, run_id), latest)
    try:
        run_id = new_run_id("parquet")
        sinks.versioned_sink(spark, _kept_label_rows(spark, root), out_root, run_id)
        raise RunStopped(f"run {run_id} stopped before publishing")
    except RunStopped as stop:
        log.warning("%s; the latest snapshot is left as it was", stop)
    return sinks.read_latest(spark, latest)


PUBLISH_LATEST_SQL = f"SELECT file_id, line_no, ImageID, LabelName, Confidence FROM label_rows WHERE {KEPT_SQL}"


def validation_log(spark: SparkSession, root: str, suite_name: str = "labels_strict") -> DataFrame:
    """Two runs validate the label rows with the strict suite and append their
    results to one log; the log read back, one row per run and check."""
    path = work_dir(spark, "validation_log")
    suite = checks.load_suite(tables.expectation_suites(spark, root), suite_name)
    rows = tables.label_rows(spark, root)
    labels = rows.select(*[c for c in LABEL_COLUMNS if c in rows.columns])
    run_ids = []
    for _ in range(2):
        run_id = new_run_id("validate")
        results = checks.validate_suite(labels, suite)
        sinks.append_validation_log(results, path, run_id, suite_name)
        run_ids.append(run_id)
    logged = spark.read.parquet(path)
    return logged.join(F.broadcast(_run_seq(spark, run_ids)), "run_id").select(
        "run_seq", "suite_name", "position", "check", "column_name", "success"
    )


def quarantine_missing_keys(spark: SparkSession, root: str) -> DataFrame:
    """Split label rows into a clean table and a quarantine table (with the
    reason for each row) in one pass over the input, report both counts, and
    return the quarantine."""
    base = work_dir(spark, "quarantine")
    rows = tables.label_rows(spark, root).select("file_id", "line_no", *LABEL_COLUMNS)
    clean, held = sinks.split_sink(rows, base, cleaning.row_status("ImageID"))
    log.info("clean rows: %d, quarantined rows: %d", clean, held)
    return sinks.read_quarantine(spark, base).select("file_id", "line_no", *LABEL_COLUMNS, "reason")


def reconcile_counts(spark: SparkSession, root: str) -> DataFrame:
    """Write the rows kept by the blank rule, read them back and compare counts.

    The kept count is observed on the write itself, so the input is scanned
    once for both the output and the count.
    """
    out = work_dir(spark, "reconcile")
    rows = tables.label_rows(spark, root)
    obs = Observation("kept")
    kept = rows.where(kept_by_blank("ImageID")).observe(obs, F.count(F.lit(1)).alias("kept"))
    sinks.parquet_sink(kept, out)
    expected = obs.get["kept"]
    back = spark.read.parquet(out).agg(F.count(F.lit(1)).alias("n"))
    r = checks.reconcile_counts(F.col("n"), F.lit(expected).cast("bigint"))
    return back.select(*[r[f].alias(f) for f in checks.CHECK_FIELDS])


RECONCILE_COUNTS_SQL = f"""
SELECT 'reconcile_counts' AS "check", CAST(NULL AS VARCHAR) AS column_name, true AS success,
       CAST(count(*) AS VARCHAR) AS observed, count(*) AS element_count,
       CAST(NULL AS BIGINT) AS unexpected_count
FROM label_rows WHERE {KEPT_SQL}"""
