"""Questions about deliveries as they come in: which still wait, and which look odd."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelsieve.functions.text import kept_by_blank
from labelsieve.operators import runlog
from labelsieve.plans._sql import KEPT_SQL
from labelsieve.plans.label_table import _DELIVERED_SQL, KEY
from labelsieve.plans.reruns import LANDING_FOLDER
from labelsieve.sources import tables
from labelsieve.sources.records import csv_headers, non_empty_records, read_delivered_csv

# How far back a delivery is compared with others of its source.
USUAL_DAYS = 30


def status_of_deliveries(files: DataFrame, lines: DataFrame, label_rows: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per delivered file: status, runs since its delivery, first_success_at
    and pending_rows, the rows that no successful run started after.

    A file is ``processed`` or, with rows pending, ``incomplete`` once a run succeeded;
    else ``failed`` or ``stopped``, as its latest run did, or ``waiting`` without runs.
    Files of the same name share their runs. Pending rows are counted without parsing:
    a CSV delivery arrives whole, others by row.
    """
    named = files.withColumn("input_path", F.concat(F.lit(LANDING_FOLDER + "/"), "file_name"))
    every_run = runlog.unique_runs(runs).select("input_path", "run_id", "started_at", "success")
    read = every_run.where("success").groupBy("input_path").agg(F.max("started_at").alias("read_at"))
    since = named.select("file_id", "input_path", "delivered_at").join(every_run, "input_path").where("started_at >= delivered_at")
    of_file = since.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("runs"), F.min(F.when(F.col("success"), F.col("started_at"))).alias("first_success_at"),
        F.max(F.struct("started_at", "run_id", "success"))["success"].alias("last_success"))

    due = named.join(read, "input_path", "left").select("file_id", "format", "delivered_at", "read_at")
    unread = lambda arrival: F.coalesce(F.col("read_at") < F.col(arrival), F.lit(True))
    whole = due.where((F.col("format") == "csv") & unread("delivered_at")).join(csv_headers(files), "file_id", "left_semi")
    by_row = label_rows.join(due.where("format is null or format <> 'csv'"), "file_id").where(unread("landed_at"))
    pending = non_empty_records(lines).join(whole, "file_id", "left_semi").select("file_id").unionByName(by_row.select("file_id"))
    counts = pending.groupBy("file_id").agg(F.count(F.lit(1)).alias("pending_rows"))

    rows = files.select("file_id").join(of_file, "file_id", "left").join(counts, "file_id", "left").na.fill(0, ["runs", "pending_rows"])
    status = (
        F.when(F.col("first_success_at").isNotNull(), F.when(F.col("pending_rows") == 0, "processed").otherwise("incomplete"))
        .when(F.col("runs") == 0, "waiting")
        .when(F.col("last_success").isNull(), "stopped")
        .otherwise("failed"))
    return rows.select("file_id", status.alias("status"), "runs", "first_success_at", "pending_rows")


def delivery_status(spark: SparkSession, root: str) -> DataFrame:
    """Whether each delivered file has been processed, when, and how many rows still wait."""
    return status_of_deliveries(
        tables.label_files(spark, root), tables.label_lines(spark, root), tables.label_rows(spark, root), tables.etl_runs(spark, root))


def drift_of_deliveries(files: DataFrame, lines: DataFrame, label_rows: DataFrame, days: int = USUAL_DAYS) -> DataFrame:
    """One row per delivered file with its size, share of blank keys and mix of labels
    beside those of the same source's files delivered in the ``days`` before it.

    usual_row_count is their median; label_overlap is 1 for the same mix of labels and 0
    for none in common. A measure without files or rows to go by is NULL; no source is a
    source of its own. Rows landed twice count once. Rows are counted by file and label
    first; the windows then run over those counts only.
    """
    others = files.where("format is null or format <> 'csv'").select("file_id")
    landed = label_rows.join(others, "file_id", "left_semi").dropDuplicates(["file_id", "line_no"])
    labels = read_delivered_csv(files, lines).select("file_id", KEY, "LabelName").unionByName(landed.select("file_id", KEY, "LabelName"))
    of_label = labels.groupBy("file_id", "LabelName").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~kept_by_blank(KEY)).alias("blank"))

    before = lambda time: f"INTERVAL '{time}' DAY TO SECOND PRECEDING"
    recent = f"ORDER BY delivered_at RANGE BETWEEN {before(f'{days} 00:00:00')} AND {before('0 00:00:00.000001')}"
    over = lambda value, keys: F.expr(f"{value} OVER (PARTITION BY {keys} {recent})")
    delivered = files.select("file_id", "source", "delivered_at")
    of_file = of_label.groupBy("file_id").agg(F.sum("n").alias("row_count"), F.sum("blank").alias("blank"))
    sizes = delivered.join(of_file, "file_id", "left").na.fill(0, ["row_count", "blank"]).withColumns({
        "usual": F.array_sort(over("collect_list(row_count)", "source")),
        "usual_rows": over("sum(row_count)", "source"),
        "usual_blank": over("sum(blank)", "source")})
    mix = of_label.join(delivered, "file_id").withColumn("usual_n", over("sum(n)", "source, LabelName"))
    shared = mix.join(sizes.select("file_id", "row_count", "usual_rows"), "file_id").where("usual_rows > 0").groupBy("file_id").agg(
        F.sum(F.least(F.col("n") / F.col("row_count"), F.coalesce("usual_n", F.lit(0)) / F.col("usual_rows"))).alias("label_overlap"))

    middle = lambda offset: F.get("usual", F.floor((F.size("usual") - offset) / 2).cast("int"))
    share = lambda part, whole: F.try_divide(F.col(part), F.col(whole)).cast("double")
    return sizes.join(shared, "file_id", "left").select(
        "file_id", "row_count", ((middle(1) + middle(0)) / 2).alias("usual_row_count"), share("blank", "row_count").alias("blank_share"),
        share("usual_blank", "usual_rows").alias("usual_blank_share"), "label_overlap")


def delivery_drift(spark: SparkSession, root: str) -> DataFrame:
    """Each delivery compared with its source's recent ones, to catch truncated or odd ones."""
    return drift_of_deliveries(tables.label_files(spark, root), tables.label_lines(spark, root), tables.label_rows(spark, root))


DELIVERY_STATUS_SQL = f"""{_DELIVERED_SQL},
u AS (SELECT DISTINCT run_id, input_path, started_at, success FROM etl_runs),
j AS (SELECT f.file_id, u.* FROM label_files f JOIN u ON input_path = 'landing/' || file_name WHERE started_at >= delivered_at),
a AS (
  SELECT file_id, count(*) AS runs, min(started_at) FILTER (success) AS first_success_at,
         arg_max(coalesce(success::VARCHAR, 'none'), (started_at, run_id)) AS last FROM j GROUP BY file_id),
p AS (
  SELECT file_id, count(*) AS n FROM d WHERE NOT EXISTS (
    SELECT 1 FROM label_files f JOIN u ON input_path = 'landing/' || file_name
    WHERE f.file_id = d.file_id AND success AND started_at >= arrived_at) GROUP BY file_id)
SELECT file_id, CASE WHEN first_success_at IS NOT NULL THEN CASE WHEN n IS NULL THEN 'processed' ELSE 'incomplete' END
                     WHEN runs IS NULL THEN 'waiting' WHEN last = 'none' THEN 'stopped' ELSE 'failed' END AS status,
       coalesce(runs, 0) AS runs, first_success_at, coalesce(n, 0) AS pending_rows
FROM label_files LEFT JOIN a USING (file_id) LEFT JOIN p USING (file_id)"""

DELIVERY_DRIFT_SQL = f"""{_DELIVERED_SQL},
one AS (SELECT DISTINCT ON (file_id, line_no) file_id, LabelName, {KEPT_SQL} AS kept FROM d),
n AS (SELECT file_id, count(one.file_id) AS row_count, count(*) FILTER (NOT kept) AS blank FROM label_files LEFT JOIN one USING (file_id) GROUP BY file_id),
g AS (
  SELECT a.file_id, b.file_id AS other FROM label_files a JOIN label_files b
  ON a.source IS NOT DISTINCT FROM b.source AND b.delivered_at < a.delivered_at AND b.delivered_at >= a.delivered_at - INTERVAL 30 DAY),
s AS (
  SELECT g.file_id, median(row_count) AS usual_row_count, sum(blank) / nullif(sum(row_count), 0) AS usual_blank_share, sum(row_count) AS total
  FROM g JOIN n ON n.file_id = other GROUP BY g.file_id),
own AS (SELECT file_id, LabelName, count(*) AS c FROM one GROUP BY ALL),
theirs AS (SELECT g.file_id, LabelName, sum(c) AS c FROM g JOIN own ON own.file_id = other GROUP BY ALL),
o AS (
  SELECT own.file_id, sum(least(own.c / row_count, coalesce(theirs.c, 0) / total)) AS label_overlap
  FROM own JOIN n USING (file_id) JOIN s USING (file_id)
  LEFT JOIN theirs ON theirs.file_id = own.file_id AND theirs.LabelName IS NOT DISTINCT FROM own.LabelName WHERE total > 0 GROUP BY ALL)
SELECT file_id, row_count, usual_row_count, blank / nullif(row_count, 0) AS blank_share, usual_blank_share, label_overlap
FROM n LEFT JOIN s USING (file_id) LEFT JOIN o USING (file_id)"""
