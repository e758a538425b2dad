"""Readers for the label-delivery tables kept as Parquet under one folder.

Every reader returns a lazy DataFrame over ``<root>/<name>.parquet``; column
pruning and filters reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LABEL_ROW_COLUMNS = ["file_id", "line_no", "ImageID", "LabelName", "Confidence", "landed_at"]
LABEL_COLUMNS = ["ImageID", "LabelName", "Confidence"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def label_rows(spark: SparkSession, root: str) -> DataFrame:
    """Image-label rows of the Parquet deliveries."""
    return read_table(spark, root, "label_rows")


def label_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per delivered label file (the delivery manifest)."""
    return read_table(spark, root, "label_files")


def csv_files(spark: SparkSession, root: str) -> DataFrame:
    """Manifest rows of the CSV deliveries."""
    return label_files(spark, root).where(F.col("format") == "csv")


def label_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw CSV records of the CSV deliveries, one row per record."""
    return read_table(spark, root, "label_lines")


def etl_runs(spark: SparkSession, root: str) -> DataFrame:
    """Run reports logged by the cleaning jobs."""
    return read_table(spark, root, "etl_runs")


def check_results(spark: SparkSession, root: str) -> DataFrame:
    """Validation log, one row per check evaluated in a run."""
    return read_table(spark, root, "check_results")


def expectation_suites(spark: SparkSession, root: str) -> DataFrame:
    """Declared checks, one row per suite and position."""
    return read_table(spark, root, "expectation_suites")
