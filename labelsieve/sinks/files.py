"""Writers for cleaned label tables: CSV, Parquet, versioned runs, the latest
snapshot and the validation log.

All writers are distributed Spark writes. Versioned runs go to their own
``run_id=<id>`` folder under one root, so the whole history reads back as one
partitioned table and a run can be picked by partition pruning.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from labelsieve.functions.csvtext import CSV_READ_OPTIONS
from labelsieve.workspace import new_run_id, path_exists

# Options for Spark's CSV writer: header line, minimal quoting with doubled
# quotes, and values written exactly as they are (no trimming).
CSV_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def csv_write_options(data_columns: int) -> dict:
    """Writer options for a CSV with this many data columns.

    With a single column, a NULL would otherwise be written as an empty line,
    which CSV readers skip, so the row would be lost; it is written as a
    quoted empty field instead (as Python's CSV writer does for a lone empty
    field), which reads back as NULL.
    """
    if data_columns == 1:
        return {**CSV_WRITE_OPTIONS, "nullValue": '""'}
    return CSV_WRITE_OPTIONS


def csv_sink(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write CSV with a header, replacing the target by default. Zero rows
    still give a header. NULL and the empty string both read back as NULL."""
    df.write.mode(mode).options(**csv_write_options(len(df.columns))).csv(path)


def read_csv_files(spark: SparkSession, path: str, schema: str | None = None, multiline: bool = True) -> DataFrame:
    """Read CSV files written with a header: every column a string, values
    untrimmed, quoted line breaks kept inside their field."""
    reader = spark.read.options(**CSV_READ_OPTIONS).option("header", "true").option("multiLine", str(multiline).lower())
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "false")
    return reader.csv(path)


def csv_header_line(columns: list[str]) -> str:
    """The header line of a CSV with these columns, quoted where needed."""
    return ",".join('"' + c.replace('"', '""') + '"' if any(ch in c for ch in ',"\r\n') else c for c in columns)


def write_header_only_runs(runs: DataFrame, root: str, columns: list[str], run_col: str = "run_id") -> None:
    """Give every run in ``runs`` its ``root/run_id=<id>`` location holding one
    CSV file with just the header line, all in one distributed write.

    For runs that kept no rows: a partitioned write makes no folder for an
    empty partition, so those runs would otherwise have no output at all.
    """
    (
        runs.select(run_col)
        .distinct()
        .select(run_col, F.lit(csv_header_line(columns)).alias("value"))
        .write.mode("append")
        .partitionBy(run_col)
        .text(root)
    )


def split_sink(df: DataFrame, path: str, status: Column, clean: str = "clean") -> tuple[int, int]:
    """Write clean rows to ``<path>/clean`` and the others, with their status as
    ``reason``, to ``<path>/quarantine``: two Parquet tables, each replaced.
    Returns (clean rows, set-aside rows), observed on the writes themselves.
    """
    rows = df.withColumn("reason", status)
    tables = {"clean": rows.where(F.col("reason") == clean).drop("reason"), "quarantine": rows.where(F.col("reason") != clean)}
    counts = []
    for name, table in tables.items():
        obs = Observation(name)
        table.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{name}")
        counts.append(obs.get["rows"])
    return counts[0], counts[1]


def read_clean(spark: SparkSession, path: str) -> DataFrame:
    """The clean table written by ``split_sink``."""
    return spark.read.parquet(f"{path.rstrip('/')}/clean")


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The set-aside rows written by ``split_sink``, with their ``reason``."""
    return spark.read.parquet(f"{path.rstrip('/')}/quarantine")


def parquet_sink(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write Parquet without partitioning, replacing the target by default."""
    df.write.mode(mode).parquet(path)


def run_location(root: str, run_id: str) -> str:
    """Where a versioned run's output lives under ``root``."""
    return f"{root.rstrip('/')}/run_id={run_id}"


def versioned_sink(
    spark: SparkSession, df: DataFrame, root: str, run_id: str | None = None, fmt: str = "parquet"
) -> str:
    """Write one run to its own location under ``root``; fail rather than
    overwrite an existing run. Without a ``run_id`` a new one is made from the
    format, the UTC start time and a unique suffix. Returns the run's location."""
    path = run_location(root, run_id or new_run_id(fmt))
    if path_exists(spark, path):
        raise FileExistsError(f"run output {path} already exists")
    writer = df.write.mode("errorifexists")
    if fmt == "csv":
        writer.options(**csv_write_options(len(df.columns))).csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")
    return path


def versioned_sink_many(
    df: DataFrame, root: str, run_col: str = "run_id", fmt: str = "parquet", order_by: list[str] | tuple[str, ...] = ()
) -> None:
    """Write many runs in one distributed job, each to ``root/run_id=<id>``.

    Run ids must be new; appending under fresh run ids never touches earlier
    runs' folders. Rows are gathered by run first, which keeps the files of a run
    few; Spark splits the partitions of large runs and merges those of small ones.

    With ``order_by``, the rows of a run are written in the order of those
    columns, which are not stored: its files, read by name, continue each other.
    """
    if order_by:
        # Never null, or Spark would rewrite the column for the folder names and sort by it again.
        placed = df.withColumn(run_col, F.coalesce(run_col, F.lit("")))
        placed = placed.repartitionByRange(run_col, *order_by).sortWithinPartitions(run_col, *order_by).drop(*order_by)
    else:
        placed = df.hint("rebalance", F.col(run_col))
    writer = placed.write.mode("append").partitionBy(run_col)
    if fmt == "csv":
        writer.options(**csv_write_options(len(placed.columns) - 1)).csv(root)
    elif fmt == "text":
        writer.text(root)
    else:
        writer.parquet(root)


def read_history(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Every run under ``root`` as one table with its ``run_id`` column."""
    if fmt == "csv":
        return (
            spark.read.options(**CSV_READ_OPTIONS)
            .option("header", "true")
            .option("multiLine", "true")
            .option("basePath", root)
            .csv(root)
        )
    return spark.read.option("basePath", root).parquet(root)


_PUBLICATION = "published_ns bigint, run_path string, fmt string"


def publish_latest(spark: SparkSession, run_path: str, latest_path: str, fmt: str = "parquet") -> None:
    """Make the output of one finished run the snapshot named by ``latest_path``.

    The folder at ``latest_path`` holds one small record for each publication,
    naming the run; no rows are copied. A record appears whole or not at all, so a
    stop at any moment leaves the snapshot before it readable (``read_latest``).
    """
    record = spark.createDataFrame([(time.time_ns(), run_path, fmt)], _PUBLICATION)
    record.coalesce(1).write.mode("append").parquet(latest_path)


def read_latest(spark: SparkSession, latest_path: str) -> DataFrame:
    """The rows of the run published last at ``latest_path``."""
    records = spark.read.schema(_PUBLICATION).parquet(latest_path)
    last = records.agg(F.max(F.struct("published_ns", "run_path", "fmt")).alias("last")).first()["last"]
    if last is None:
        raise FileNotFoundError(f"nothing has been published at {latest_path}")
    return read_csv_files(spark, last["run_path"]) if last["fmt"] == "csv" else spark.read.parquet(last["run_path"])


def append_validation_log(results: DataFrame, path: str, run_id: str | None, suite_name: str) -> None:
    """Append a run's check results, with its run id, suite name and time, to
    the log table at ``path``; earlier rows are never rewritten. Results of
    several runs carry their own ``run_id`` column, and ``run_id`` is then None."""
    (
        results.withColumns(
            {
                "run_id": F.col("run_id") if run_id is None else F.lit(run_id),
                "suite_name": F.lit(suite_name),
                "evaluated_at": F.current_timestamp(),
            }
        )
        .write.mode("append")
        .partitionBy("run_id")
        .parquet(path)
    )
