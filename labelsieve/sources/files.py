"""Reading delivered CSV and Parquet files directly from storage.

``scan_csv`` is Spark's CSV reader set to the delivery dialect: a header line,
every value a string and untrimmed, doubled quotes inside quoted fields,
backslash as an ordinary character, and (by default) quoted line breaks kept
inside their field. Files are matched to the header of the first file by
position, as Spark does; ``strict_headers`` makes Spark reject a file whose
header names differ instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelsieve.functions.csvtext import CSV_READ_OPTIONS

RAW_RECORD = "raw_record"


def _reader(spark: SparkSession, multiline: bool, strict_headers: bool):
    return (
        spark.read.options(**CSV_READ_OPTIONS)
        .option("header", "true")
        .option("inferSchema", "false")
        .option("multiLine", str(multiline).lower())
        .option("enforceSchema", str(not strict_headers).lower())
    )


def scan_csv(
    spark: SparkSession,
    paths: str | list[str],
    multiline: bool = True,
    strict_headers: bool = False,
    keep_raw_record: bool = False,
) -> DataFrame:
    """Read CSV files with a header, every column a string.

    A missing path is an error. With ``keep_raw_record`` a record whose field
    count differs from the header's keeps its original text in ``raw_record``
    (short records are padded with NULL, long ones cut to the header).
    """
    reader = _reader(spark, multiline, strict_headers)
    df = reader.csv(paths)
    if not keep_raw_record:
        return df
    schema = T.StructType([T.StructField(c, T.StringType()) for c in df.columns] + [T.StructField(RAW_RECORD, T.StringType())])
    return (
        _reader(spark, True, strict_headers)
        .option("columnNameOfCorruptRecord", RAW_RECORD)
        .schema(schema)
        .csv(paths)
    )


LINE_ORDER = ["_file", "_block", "_line"]


def with_line_order(df: DataFrame) -> DataFrame:
    """Add ``_file``, ``_block`` and ``_line``; ordering by ``LINE_ORDER``
    puts rows back in file order.

    A file is read in splits (one split when line breaks may be quoted), each
    split by one task, and a task reads its rows in file order. Splits are
    ordered by their start offset in the file, and rows within a split by the
    id Spark assigns, which increases within a task. The order of the tasks
    themselves does not matter.
    """
    return df.withColumns(
        {
            "_file": F.col("_metadata.file_path"),
            "_block": F.col("_metadata.file_block_start"),
            "_line": F.monotonically_increasing_id(),
        }
    )


def scan_parquet(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read Parquet files with their stored schema."""
    return spark.read.parquet(*([paths] if isinstance(paths, str) else paths))
