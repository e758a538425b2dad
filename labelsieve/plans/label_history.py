"""The full history of image labels: what each label was at any time.

The stored history holds one row per image, class and delivery time with the value
delivered then. Versions and the table of a given time are read from it, so a
delivery may be added at any time, also one dated before others.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelsieve.functions.text import kept_by_blank
from labelsieve.plans.label_table import _DELIVERED_SQL, KEY, delivered_labels
from labelsieve.plans._sql import KEPT_SQL
from labelsieve.sinks import files as sinks
from labelsieve.sources import tables
from labelsieve.workspace import work_dir

_PAIR = [KEY, "LabelName"]
_VALUE = ["file_id", "line_no", "Confidence"]


def merge_history(*parts: DataFrame) -> DataFrame:
    """One row per image, class and delivery time: the value delivered then. Each part
    holds delivered labels or an earlier history; neither their order nor merging
    one twice makes a difference.

    Of files delivered at the same time the one with the greatest id counts, and of its
    rows the last. Rows with a blank key are dropped.
    """
    columns = [*_PAIR, "delivered_at", *_VALUE]
    every = parts[0].select(*columns)
    for part in parts[1:]:
        every = every.unionByName(part.select(*columns))
    # A partial aggregate: a label repeated very often crosses the network once for each task.
    last = every.where(kept_by_blank(KEY)).groupBy(*_PAIR, "delivered_at").agg(F.max(F.struct(*_VALUE)).alias("last"))
    return last.select(*_PAIR, "delivered_at", "last.*")


def label_versions(history: DataFrame) -> DataFrame:
    """The versions of every label: its first value and each that differs from the one
    before, NULL being a value too. ``valid_to`` is NULL for the latest."""
    in_time = Window.partitionBy(*_PAIR).orderBy("delivered_at")
    before = F.lag(F.struct("Confidence")).over(in_time)
    changed = history.withColumn("before", before).where(~F.struct("Confidence").eqNullSafe(F.col("before")))
    return changed.select(
        *_PAIR, "Confidence", "file_id", F.col("delivered_at").alias("valid_from"), F.lead("delivered_at").over(in_time).alias("valid_to"))


def labels_at(history: DataFrame, time: datetime) -> DataFrame:
    """The table of labels as it stood at ``time``: image, class, value and the file that delivered it last."""
    last = history.where(F.col("delivered_at") <= F.lit(time)).groupBy(*_PAIR).agg(F.max(F.struct("delivered_at", *_VALUE)).alias("last"))
    return last.select(*_PAIR, "last.Confidence", "last.file_id")


def label_history(spark: SparkSession, root: str) -> DataFrame:
    """The versions of all labels. The history is written from all deliveries but the
    first, which is then added to it as one that comes late."""
    files, out = tables.label_files(spark, root), work_dir(spark, "label_history")
    lines, rows = tables.label_lines(spark, root), tables.label_rows(spark, root)
    oldest = files.agg(F.min(F.struct("delivered_at", "file_id"))["file_id"].alias("id")).first()["id"]
    is_oldest = F.col("file_id").eqNullSafe(F.lit(oldest))
    first = sinks.versioned_sink(spark, merge_history(delivered_labels(files.where(~is_oldest), lines, rows)), out)
    late = delivered_labels(files.where(is_oldest), lines.where(is_oldest), rows.where(is_oldest))
    second = sinks.versioned_sink(spark, merge_history(spark.read.parquet(first), late), out)
    return label_versions(spark.read.parquet(second))


LABEL_HISTORY_SQL = f"""{_DELIVERED_SQL},
v AS (
  SELECT ImageID, LabelName, delivered_at, file_id, Confidence FROM d WHERE {KEPT_SQL}
  QUALIFY row_number() OVER (PARTITION BY ImageID, LabelName, delivered_at ORDER BY file_id DESC, line_no DESC) = 1),
c AS (
  SELECT *, lag(Confidence) OVER w AS before, row_number() OVER w AS n FROM v
  WINDOW w AS (PARTITION BY ImageID, LabelName ORDER BY delivered_at))
SELECT ImageID, LabelName, Confidence, file_id, delivered_at AS valid_from,
       lead(delivered_at) OVER (PARTITION BY ImageID, LabelName ORDER BY delivered_at) AS valid_to
FROM c WHERE n = 1 OR before IS DISTINCT FROM Confidence"""
