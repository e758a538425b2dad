"""Delivered CSV label files, read from their raw records.

A CSV delivery is its header line (kept in the delivery manifest) plus its
records, one row per record in a record table with the file id and the record's
position. Reading a delivery means joining every record to its file's header
names and picking columns by exact header name. The manifest has one row per
file, so it is broadcast after its size is measured; the record table is
scanned once and is not shuffled for parsing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelsieve.functions.csvtext import (
    field_count,
    first_position,
    header_names,
    record_values,
    value_at,
)
from labelsieve.functions.text import BOM
from labelsieve.sources.tables import LABEL_COLUMNS
from labelsieve.workspace import DEFAULT_BROADCAST_BYTES, estimated_bytes


def csv_headers(files: DataFrame) -> DataFrame:
    """Header names of the CSV deliveries that can be read.

    A file whose header or line separator is missing has no readable records
    and is left out. Columns: file_id, header, names, n_names, has_bom.
    """
    return (
        files.where(
            (F.col("format") == "csv") & F.col("header").isNotNull() & F.col("line_sep").isNotNull()
        )
        .select(
            "file_id",
            "header",
            header_names("header").alias("names"),
            F.col("header").startswith(BOM).alias("has_bom"),
        )
        .withColumn("n_names", F.size("names"))
    )


@dataclass(frozen=True)
class HeaderPlan:
    """Header names per file, ready to join, and the widest record to parse."""

    headers: DataFrame
    width: int


def plan_headers(headers: DataFrame, width_expr, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> HeaderPlan:
    """Measure the header table once: its estimated size decides the
    broadcast, and ``width_expr`` gives how many leading fields each record
    must be parsed into."""
    stats = headers.agg(estimated_bytes(headers).alias("b"), F.max(width_expr).alias("w")).first()
    size, w = stats["b"], stats["w"] or 1
    return HeaderPlan(F.broadcast(headers) if size <= max_bytes else headers, int(w))


def non_empty_records(lines: DataFrame) -> DataFrame:
    """Records with any text; empty records are skipped and not counted."""
    return lines.where(F.col("text") != "")


def read_delivered_csv(
    files: DataFrame,
    lines: DataFrame,
    columns: list[str] | tuple[str, ...] = tuple(LABEL_COLUMNS),
    with_raw_record: bool = False,
) -> DataFrame:
    """Parse every CSV delivery into label columns picked by exact header name.

    Each column takes the first field whose header name equals it exactly
    (after one leading BOM is removed); an absent name or a short record gives
    NULL, extra fields are ignored, values keep their spaces, and an empty field
    is NULL. Repeated records stay.

    Columns: file_id, line_no, the requested columns, and with
    ``with_raw_record`` also raw_record (the text of a record whose field count
    differs from its header's name count, else NULL).
    """
    hdr = csv_headers(files).select(
        "file_id",
        "n_names",
        *[first_position(F.col("names"), c).alias(f"_pos{i}") for i, c in enumerate(columns)],
    )
    plan = plan_headers(hdr, F.greatest(F.lit(1), *[F.col(f"_pos{i}") for i in range(len(columns))]))
    recs = non_empty_records(lines).join(plan.headers, "file_id")
    vals = record_values(F.col("text"), plan.width)
    picked = [value_at(vals, F.col(f"_pos{i}")).alias(c) for i, c in enumerate(columns)]
    extra = []
    if with_raw_record:
        extra = [F.when(field_count("text") != F.col("n_names"), F.col("text")).alias("raw_record")]
    return recs.select("file_id", "line_no", *picked, *extra)
