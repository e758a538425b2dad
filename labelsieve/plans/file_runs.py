"""Cleaning runs over CSV files on storage, one input path per run.

These are the five run variants for a caller who holds a CSV file (or a
folder of CSV files with one header layout) rather than a delivery manifest:

* ``csv_file_etl``: check the key column, drop blank keys, write a versioned
  CSV, refresh the latest snapshot, report counts and a preview;
* ``ingest_csv_file``: drop NULL keys and overwrite one Parquet dataset;
* ``typed_csv_file_etl``: NA tokens as missing values, inferred column types,
  drop missing keys, versioned Parquet, read-back reconciliation (warn only);
* ``audited_csv_file_ingest``: versioned ingest, then a read-back audit of row
  count and NULL keys (warn only);
* ``validated_csv_file_ingest``: versioned ingest, then a declared suite on the
  read-back output, logged; any failed check fails the run.

Every run returns a ``RunReport``; a failure becomes ``success=False`` with the
error, and nothing is published. Counts are observed on the write itself.
"""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from labelsieve.functions.text import kept_by_blank, kept_by_null
from labelsieve.operators import checks
from labelsieve.operators.deliveries import cast_to_types, infer_frame_types
from labelsieve.sinks import files as sinks
from labelsieve.sources.files import LINE_ORDER, scan_csv, with_line_order
from labelsieve.workspace import new_run_id, refuse_overlap

log = logging.getLogger(__name__)

KEY = "ImageID"

# The declared strict suite of the cleaned label table: exact column order,
# no NULL key, at least one row, and all three columns stored as strings.
STRICT_SUITE = [
    checks.Check(1, "expect_columns_ordered", None, {"column_list": ["ImageID", "LabelName", "Confidence"]}),
    checks.Check(2, "expect_not_null", "ImageID"),
    checks.Check(3, "expect_row_count_between", None, {"min_value": 1}),
    checks.Check(4, "expect_column_type", "ImageID", {"type_": "str"}),
    checks.Check(5, "expect_column_type", "LabelName", {"type_": "str"}),
    checks.Check(6, "expect_column_type", "Confidence", {"type_": "str"}),
]


@dataclass
class RunReport:
    """What a run tells its caller."""

    success: bool
    timestamp: str
    statistics: dict | None = None
    sample_rows: list[dict] | None = None
    output_path: str | None = None
    error: str | None = None
    checks: list[dict] = field(default_factory=list)

    def as_dict(self) -> dict:
        d = asdict(self)
        return {k: v for k, v in d.items() if v is not None and v != []}


def _now() -> str:
    return datetime.now(timezone.utc).isoformat()


def _counted_write(df: DataFrame, keep, write) -> tuple[int, int]:
    """Write the rows meeting ``keep`` through ``write`` and return (read, kept),
    both observed during that single pass."""
    obs = Observation("counts")
    observed = df.observe(obs, F.count(F.lit(1)).alias("read"), F.count_if(F.coalesce(keep, F.lit(False))).alias("kept"))
    write(observed.where(keep))
    m = obs.get
    return m["read"], m["kept"]


def read_input(spark: SparkSession, path: str, key: str, multiline: bool = True) -> DataFrame:
    """The CSV input of a run, with ``key`` among its columns.

    Files of a folder must share one header; others are refused, since columns are
    matched by position. Where the header repeats the key, its first column counts.
    """
    df = scan_csv(spark, path, multiline)
    if len(df.inputFiles()) > 1:
        df = scan_csv(spark, path, multiline, strict_headers=True)
    if key in df.columns:
        return df
    # Spark appends its place to every name that occurs more than once.
    repeated = [i for i, name in enumerate(df.columns) if name.lower() == f"{key}{i}".lower()]
    first = [i for i in repeated if df.columns[i] == f"{key}{i}"][:1]
    if len(repeated) < 2 or not first:
        raise KeyError(f"key column {key!r} not found in header {df.columns}")
    return df.withColumnRenamed(df.columns[first[0]], key)


def _sample(df: DataFrame, n: int = 5, blank_as_empty: bool = False) -> list[dict]:
    rows = [r.asDict() for r in df.limit(n).collect()]
    if blank_as_empty:
        rows = [{k: ("" if v is None else v) for k, v in r.items()} for r in rows]
    return rows


def csv_file_etl(
    spark: SparkSession, input_path: str, output_root: str, key: str = KEY, multiline: bool = True
) -> RunReport:
    """Clean one CSV input: drop rows whose key is blank, write the rest as a
    new versioned CSV under ``<output_root>/runs``, then make it the snapshot at
    ``<output_root>/latest``. The key column is checked before anything is
    written, and an output overlapping the input is refused."""
    try:
        refuse_overlap([input_path], output_root)
        df = read_input(spark, input_path, key, multiline)
        columns = df.columns
        run_id = new_run_id("csv")
        holder = {}

        def write(kept: DataFrame) -> None:
            holder["path"] = sinks.versioned_sink(spark, kept.select(*columns), f"{output_root}/runs", run_id, "csv")

        read, kept = _counted_write(df, kept_by_blank(key), write)
        ordered = with_line_order(df).where(kept_by_blank(key)).orderBy(*LINE_ORDER).select(*columns)
        sample = _sample(ordered, blank_as_empty=True)
        sinks.publish_latest(spark, holder["path"], f"{output_root}/latest", "csv")
        stats = {"initial_count": read, "transformed_count": kept, "filtered_count": read - kept}
        return RunReport(True, _now(), stats, sample, holder["path"])
    except Exception as e:
        log.error("run failed: %s", e)
        return RunReport(False, _now(), error=str(e))


def ingest_csv_file(spark: SparkSession, input_path: str, output_path: str, key: str = KEY) -> RunReport:
    """Read CSV, drop rows whose key is NULL and overwrite a Parquet dataset."""
    try:
        refuse_overlap([input_path], output_path)
        df = read_input(spark, input_path, key)
        read, kept = _counted_write(df, kept_by_null(key), lambda d: d.write.mode("overwrite").parquet(output_path))
        stats = {"initial_count": read, "transformed_count": kept, "filtered_count": read - kept}
        return RunReport(True, _now(), stats, output_path=output_path)
    except Exception as e:
        log.error("ingest failed: %s", e)
        return RunReport(False, _now(), error=str(e))


def typed_csv_file_etl(
    spark: SparkSession,
    input_path: str,
    output_root: str,
    key: str = KEY,
    string_columns: tuple[str, ...] = (),
) -> RunReport:
    """Typed run: NA tokens become NULL, columns get inferred types, rows whose
    key is NULL are dropped, the rest go to a new versioned Parquet location,
    which is read back and reconciled with the kept count (a mismatch only
    warns). The report carries the read-back count and a preview of the
    written rows."""
    try:
        refuse_overlap([input_path], output_root)
        raw = read_input(spark, input_path, key)
        types = infer_frame_types(raw, string_columns)
        typed = cast_to_types(raw, types)
        run_id = new_run_id("parquet")
        path = sinks.run_location(f"{output_root}/runs", run_id)
        read, kept = _counted_write(
            typed, F.col(key).isNotNull(), lambda d: sinks.versioned_sink(spark, d, f"{output_root}/runs", run_id)
        )
        back = spark.read.parquet(path)
        measured = back.agg(
            F.count(F.lit(1)).alias("n"),
            checks.reconcile_counts(F.count(F.lit(1)), F.lit(kept).cast("bigint")).alias("r"),
        ).first()
        validated, reconcile = measured["n"], measured["r"]
        if not reconcile["success"]:
            log.warning("run %s: %d rows read back, %d kept", run_id, validated, kept)
        ordered = with_line_order(typed).where(F.col(key).isNotNull()).orderBy(*LINE_ORDER).select(typed.columns)
        stats = {
            "initial_count": read,
            "transformed_count": kept,
            "filtered_count": read - kept,
            "validated_count": validated,
        }
        return RunReport(True, _now(), stats, _sample(ordered), path, checks=[reconcile.asDict()])
    except Exception as e:
        log.error("typed run failed: %s", e)
        return RunReport(False, _now(), error=str(e))


def _versioned_ingest(spark: SparkSession, input_path: str, output_root: str, key: str) -> tuple[str, str, int, int]:
    refuse_overlap([input_path], output_root)
    df = read_input(spark, input_path, key)
    run_id = new_run_id("parquet")
    read, kept = _counted_write(
        df, kept_by_null(key), lambda d: sinks.versioned_sink(spark, d, f"{output_root}/runs", run_id)
    )
    return run_id, sinks.run_location(f"{output_root}/runs", run_id), read, kept


def audited_csv_file_ingest(spark: SparkSession, input_path: str, output_root: str, key: str = KEY) -> RunReport:
    """Versioned ingest, then count rows and NULL keys in the output read back;
    a failed audit only warns."""
    try:
        run_id, path, read, kept = _versioned_ingest(spark, input_path, output_root, key)
        back = spark.read.parquet(path).agg(
            F.count(F.lit(1)).alias("row_count"), F.count_if(F.col(key).isNull()).alias("null_key_count")
        ).first()
        if back["null_key_count"] or not back["row_count"]:
            log.warning("run %s: %d rows, %d NULL keys in the output", run_id, back["row_count"], back["null_key_count"])
        stats = {
            "initial_count": read,
            "transformed_count": kept,
            "filtered_count": read - kept,
            "row_count": back["row_count"],
            "null_key_count": back["null_key_count"],
        }
        return RunReport(True, _now(), stats, output_path=path)
    except Exception as e:
        log.error("audited ingest failed: %s", e)
        return RunReport(False, _now(), error=str(e))


def validated_csv_file_ingest(
    spark: SparkSession,
    input_path: str,
    output_root: str,
    key: str = KEY,
    suite: list[checks.Check] | None = None,
    suite_name: str = "labels_strict",
) -> RunReport:
    """Versioned ingest, then the suite on the output read back; the results
    go to ``<output_root>/validation_log`` and any failed check fails the run."""
    try:
        run_id, path, read, kept = _versioned_ingest(spark, input_path, output_root, key)
        results = checks.validate_suite(spark.read.parquet(path), suite or STRICT_SUITE)
        sinks.append_validation_log(results, f"{output_root}/validation_log", run_id, suite_name)
        logged = spark.read.parquet(f"{output_root}/validation_log").where(F.col("run_id") == run_id)
        rows = [r.asDict() for r in logged.select("position", *checks.CHECK_FIELDS).orderBy("position").collect()]
        stats = {"initial_count": read, "transformed_count": kept, "filtered_count": read - kept}
        verdict = checks.quality_gate(logged).first()
        if not verdict["success"]:
            error = f"{verdict['failed']} of {verdict['evaluated']} checks failed"
            log.error("run %s: %s", run_id, error)
            return RunReport(False, _now(), stats, output_path=path, error=error, checks=rows)
        return RunReport(True, _now(), stats, output_path=path, checks=rows)
    except Exception as e:
        log.error("validated ingest failed: %s", e)
        return RunReport(False, _now(), error=str(e))
