"""Deliveries made usable: an ingest that repairs headers, image keys and class codes,
and CSV files cleaned of rows without a key but otherwise left as they came."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from labelsieve.functions.csvtext import CSV_READ_OPTIONS, first_position, record_fields, value_at
from labelsieve.functions.text import WHITESPACE_CLASS, kept_by_blank, strip_bom
from labelsieve.plans._sql import KEPT_SQL, split_record_sql
from labelsieve.sinks import files as sinks
from labelsieve.sources import tables
from labelsieve.sources.files import with_line_order
from labelsieve.sources.records import csv_headers, non_empty_records
from labelsieve.sources.tables import LABEL_COLUMNS
from labelsieve.workspace import broadcast_if_small, new_run_id, refuse_overlap, work_dir

log = logging.getLogger(__name__)

KEY = "ImageID"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# What a sound image key and class code look like.
SOUND_VALUES = {KEY: r"^[0-9a-f]{16}\z", "LabelName": r"^/m/[a-z0-9_]+\z"}


def _tidied(value: Column, also: str) -> Column:
    """Without whitespace and the characters of ``also`` at both ends, and A-Z in lower case."""
    edge = f"[{WHITESPACE_CLASS}{also}]+"
    return F.translate(F.regexp_replace(value, rf"^{edge}|{edge}\z", ""), _CAPITALS, _SMALL)


def repaired_value(column: str) -> Column:
    """The tidied value of an image key or class code where that makes a sound one, else the value as delivered."""
    tidied = _tidied(F.col(column), r"\x{200B}\x{FEFF}")
    return F.when(tidied.rlike(SOUND_VALUES[column]), tidied).otherwise(F.col(column))


def read_repaired_csv(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Label columns of all CSV deliveries, picked by exact header name or else by the
    first name that differs in case, padding or byte-order marks only."""
    tidied = F.transform("names", lambda n: _tidied(n, r"\x{FEFF}"))
    place = {c: F.when(first_position(F.col("names"), c) > 0, first_position(F.col("names"), c))
             .otherwise(F.coalesce(F.array_position(tidied, c.lower()), F.lit(0)).cast("int")) for c in LABEL_COLUMNS}
    headers = broadcast_if_small(csv_headers(files).select("file_id", *[p.alias(f"_{c}") for c, p in place.items()]))
    records = non_empty_records(lines).join(headers, "file_id").withColumn("fields", record_fields("text"))
    return records.select("file_id", *[F.nullif(value_at(F.col("fields"), F.col(f"_{c}")), F.lit("")).alias(c) for c in LABEL_COLUMNS])


def ingest_repaired(files: DataFrame, lines: DataFrame, label_rows: DataFrame, output_path: str) -> dict[str, int]:
    """Writes all deliveries' labels, repaired, to ``output_path``, which must be new;
    returns rows read, kept, dropped (blank key) and repaired, observed on the write."""
    others = files.where("format is null or format <> 'csv'").select("file_id")
    landed = label_rows.join(others, "file_id", "left_semi").select("file_id", *LABEL_COLUMNS)
    rows = read_repaired_csv(files, lines).unionByName(landed)
    changed = [~F.col(c).eqNullSafe(repaired_value(c)) for c in SOUND_VALUES]
    values = [repaired_value(c).alias(c) if c in SOUND_VALUES else F.col(c) for c in LABEL_COLUMNS]
    kept = kept_by_blank(KEY)
    seen = Observation("repairs")
    repaired = rows.select("file_id", *values, (changed[0] | changed[1]).alias("repaired")).observe(
        seen, F.count(F.lit(1)).alias("read"), F.count_if(kept).alias("kept"), F.count_if(kept & F.col("repaired")).alias("repaired"))
    repaired.where(kept).write.mode("errorifexists").parquet(output_path)
    counts = seen.get
    return {**counts, "dropped": counts["read"] - counts["kept"]}


def repaired_ingest(spark: SparkSession, root: str) -> DataFrame:
    """All labels with damaged headers, image keys and class codes repaired; ``repaired`` tells which changed."""
    path = sinks.run_location(work_dir(spark, "repaired"), new_run_id("parquet"))
    counts = ingest_repaired(tables.label_files(spark, root), tables.label_lines(spark, root), tables.label_rows(spark, root), path)
    log.info("read %(read)d, kept %(kept)d, dropped %(dropped)d, repaired %(repaired)d", counts)
    return spark.read.parquet(path)


def write_cleaned_files(files: DataFrame, lines: DataFrame, output_root: str, input_paths: list[str], key: str = KEY) -> str:
    """Writes each CSV delivery without its rows of blank key, else as it came, to
    ``<output_root>/run_id=<id>_<file_id>``; returns the new runs' common id.

    A file starts with its header, without a byte-order mark, and keeps its records'
    text and order. That of a large one is spread over several parts that continue each
    other by name. Files whose header lacks the key give no output.
    """
    refuse_overlap(input_paths, output_root)
    run = new_run_id("csv")
    run_id = F.concat(F.lit(run + "_"), F.col("file_id").cast("string")).alias("run_id")
    headers = csv_headers(files).withColumn("key_position", first_position(F.col("names"), key)).where("key_position > 0")
    records = non_empty_records(lines).join(broadcast_if_small(headers.select("file_id", "key_position")), "file_id")
    kept = records.where(kept_by_blank(value_at(record_fields("text"), F.col("key_position"))))
    first = headers.select(run_id, F.lit(0).cast("long").alias("line_no"), strip_bom("header").alias("text"))
    sinks.versioned_sink_many(
        first.unionByName(kept.select(run_id, F.col("line_no").cast("long"), "text")), output_root, fmt="text", order_by=["line_no"])
    return run


def read_cleaned_files(spark: SparkSession, output_root: str, run: str) -> DataFrame:
    """The files of one ``write_cleaned_files`` by record: file_id, row_no (0 for the header) and fields."""
    # One column only: Spark sets the text of any record with more of them aside, whatever their number.
    reader = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", "true").option("lineSep", "\n").option("columnNameOfCorruptRecord", "record")
    placed = with_line_order(reader.schema("value string, record string, run_id string").csv(output_root))
    placed = placed.where(F.col("run_id").startswith(run + "_"))
    parts = placed.groupBy("run_id", "_file").agg(F.min("_line").alias("first_line"), F.count(F.lit(1)).alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("run_id").orderBy("_file").rowsBetween(Window.unboundedPreceding, -1))
    starts = broadcast_if_small(parts.select("_file", "first_line", F.coalesce(before, F.lit(0)).alias("before")))
    fields = F.when(F.col("record").isNull(), F.array(F.coalesce("value", F.lit("")))).otherwise(record_fields("record"))
    return placed.join(starts, "_file").select(
        F.substring_index("run_id", "_", -1).cast("long").alias("file_id"),
        (F.col("before") + F.col("_line") - F.col("first_line")).alias("row_no"), fields.alias("fields"))


def cleaned_csv_files(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered CSV file without its rows of blank key, written and read back."""
    out = work_dir(spark, "cleaned_files")
    inputs = [tables.table_path(root, t) for t in ("label_files", "label_lines")]
    return read_cleaned_files(spark, out, write_cleaned_files(tables.label_files(spark, root), tables.label_lines(spark, root), out, inputs))


_EDGE_SQL = "[" + WHITESPACE_CLASS + r"\x{FEFF}%s]+"


def _tidied_sql(value: str, also: str = "") -> str:
    edge = _EDGE_SQL % also
    return f"translate(regexp_replace(regexp_replace({value}, '^{edge}', ''), '{edge}\\z', ''), '{_CAPITALS}', '{_SMALL}')"


def _repaired_sql(column: str) -> str:
    tidied = _tidied_sql(column, r"\x{200B}")
    return f"CASE WHEN regexp_matches({tidied}, '{SOUND_VALUES[column]}') THEN {tidied} ELSE {column} END"


REPAIRED_INGEST_SQL = f"""
WITH h AS (
  SELECT file_id, {split_record_sql("regexp_replace(header, '^' || chr(65279), '')")} AS names
  FROM label_files WHERE format = 'csv' AND header IS NOT NULL AND line_sep IS NOT NULL),
t AS (SELECT *, list_transform(names, lambda n: {_tidied_sql("n")}) AS tidied FROM h),
r AS (SELECT t.*, {split_record_sql("l.text")} AS f FROM label_lines l JOIN t USING (file_id) WHERE l.text <> ''),
d AS (
  SELECT file_id, {", ".join(f"nullif(f[coalesce(list_position(names, '{c}'), list_position(tidied, '{c.lower()}'), 0)], '') AS {c}" for c in LABEL_COLUMNS)} FROM r
  UNION ALL SELECT file_id, ImageID, LabelName, Confidence FROM label_rows JOIN label_files USING (file_id) WHERE format IS DISTINCT FROM 'csv'),
v AS (SELECT file_id, ImageID AS i, LabelName AS l, {_repaired_sql("ImageID")} AS ImageID, {_repaired_sql("LabelName")} AS LabelName, Confidence FROM d)
SELECT file_id, ImageID, LabelName, Confidence, i IS DISTINCT FROM ImageID OR l IS DISTINCT FROM LabelName AS repaired FROM v WHERE {KEPT_SQL}"""
