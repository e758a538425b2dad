"""Counts, previews and profiles of label rows.

Every count is a single aggregate whose partial step runs before the shuffle,
so a key holding a large share of the rows costs no more than any other key:
only one partial row per key and task crosses the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelsieve.functions.text import (
    NA_TOKENS,
    has_edge_whitespace,
    has_non_blank,
    is_na_token,
    kept_by_blank,
    strip_whitespace,
)


def _one():
    return F.lit(1)


def row_count(df: DataFrame) -> DataFrame:
    """One row: row_count, all rows counted (repeats included)."""
    return df.agg(F.count(_one()).alias("row_count"))


def null_count(df: DataFrame, column: str = "ImageID") -> DataFrame:
    """One row: null_count, the rows where ``column`` is NULL."""
    return df.agg(F.count_if(F.col(column).isNull()).alias("null_count"))


def filter_stats_columns(keep: Column) -> list[Column]:
    """Aggregates for rows read, kept and dropped under a keep predicate.

    Dropped is read minus kept, so a NULL predicate counts as dropped.
    """
    kept = F.count_if(F.coalesce(keep, F.lit(False)))
    return [
        F.count(_one()).alias("initial_count"),
        kept.alias("transformed_count"),
        (F.count(_one()) - kept).alias("filtered_count"),
    ]


def filter_stats(df: DataFrame, keep: Column) -> DataFrame:
    """One row: initial_count, transformed_count (kept) and filtered_count (dropped)."""
    return df.agg(*filter_stats_columns(keep))


def filter_stats_by(df: DataFrame, keys: list[str], keep: Column) -> DataFrame:
    """Rows read, kept and dropped per group of ``keys``."""
    return df.groupBy(*keys).agg(*filter_stats_columns(keep))


def null_count_per_column(df: DataFrame) -> DataFrame:
    """One row per column: column_name and null_count, from a single scan."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in df.columns]
    return counts.select(F.inline(F.array(*pairs)))


def preview(df: DataFrame, order_by: list[str], n: int = 5, pad: bool = False) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order, numbered from 1 as ``rank``.
    With ``pad``, NULL text values are shown as the empty string, as a run
    report shows absent fields.

    Runs as a bounded top-n: each task keeps its own first n rows and only
    those meet in the final merge.
    """
    head = df.orderBy(*order_by).limit(n)
    ranked = head.withColumn("rank", F.row_number().over(Window.orderBy(*order_by)).cast("int"))
    out = ranked.select("rank", *df.columns)
    if pad:
        text = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
        out = out.na.fill("", text)
    return out


def first_rows_per_group(
    df: DataFrame, group: str, order_by: list[str], columns: list[str], n: int = 5
) -> DataFrame:
    """The first ``n`` rows of each group as an ordered array of structs.

    The ``row_number() <= n`` filter lets Spark cut every group to n rows
    inside each task before the shuffle, so a huge group never lands whole in
    one task. Columns: the group key and ``rows``.
    """
    w = Window.partitionBy(group).orderBy(*order_by)
    top = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    # Quoted, so that names holding dots or spaces stay plain column names.
    fields = [F.col("`" + c.replace("`", "``") + "`").alias(c) for c in columns]
    rows = F.sort_array(F.collect_list(F.struct(F.col("_rn"), F.struct(*fields).alias("row"))))
    return top.groupBy(group).agg(F.transform(rows, lambda s: s["row"]).alias("rows"))


def missing_key_breakdown(df: DataFrame, key: str = "ImageID", group: str = "file_id") -> DataFrame:
    """Per group: rows, null_keys, empty_keys, whitespace_keys, na_token_keys."""
    k = F.col(key)
    return df.groupBy(group).agg(
        F.count(_one()).alias("rows"),
        F.count_if(k.isNull()).alias("null_keys"),
        F.count_if(k == "").alias("empty_keys"),
        F.count_if((k != "") & ~has_non_blank(k)).alias("whitespace_keys"),
        F.count_if((k != "") & is_na_token(k)).alias("na_token_keys"),
    )


def na_token_census(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column and NA token that occurs: occurrences (exact matches)."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("token")) for c in columns])
    hits = df.select(F.inline(F.filter(cells, lambda s: s["token"].isin(*NA_TOKENS))))
    return hits.groupBy("column_name", "token").agg(F.count(_one()).alias("occurrences"))


def untrimmed_keys(df: DataFrame, key: str = "ImageID") -> DataFrame:
    """Kept rows (blank rule) whose key starts or ends with whitespace, with the
    key trimmed of that whitespace as ``trimmed_key``."""
    k = F.col(key)
    return df.where(kept_by_blank(k) & has_edge_whitespace(k)).withColumn(
        "trimmed_key", strip_whitespace(k)
    )


# Sketch precision: 2^14 registers give a relative standard error near 0.8%.
HLL_LG_K = 14


def approx_distinct_by(df: DataFrame, group: str, value: Column) -> DataFrame:
    """Approximate distinct values per group and overall, from mergeable sketches.

    One HLL sketch is built per group; the overall figure merges those sketches
    instead of scanning again. Rows where ``value`` is NULL are ignored, so a
    group with none gives 0. The overall row has ``group`` NULL.
    """
    sketches = df.groupBy(group).agg(F.hll_sketch_agg(value, HLL_LG_K).alias("sketch"))
    per_group = sketches.select(
        F.col(group), F.hll_sketch_estimate("sketch").cast("double").alias("distinct_images")
    )
    overall = sketches.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).cast("double").alias("distinct_images")
    ).select(F.lit(None).cast(df.schema[group].dataType).alias(group), "distinct_images")
    return per_group.unionByName(overall)
