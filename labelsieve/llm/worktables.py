"""Intermediate tables of one job run, kept in the shared work folder.

Writing a step and reading it back cuts its lineage: a lost executor costs a
re-read, never a rerun of the steps before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labelsieve.workspace import work_dir


class WorkTables:
    """Parquet tables under a new folder of this run."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = work_dir(spark, purpose)
        self._made = 0

    def folder(self, name: str) -> str:
        """A new folder path for files that tasks write themselves."""
        self._made += 1
        return f"{self.root}/{self._made:03d}-{name}"

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` written as a table and read back."""
        path = self.folder(name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
