"""Declarative data-quality checks, evaluated as Spark aggregates.

A check compiles to one ``struct`` column with the fields of ``CHECK_FIELDS``.
Checks that only look at the schema compile to literals; checks that count
rows compile to aggregate expressions. A suite puts all of its checks into one
``agg`` and unpacks the result with ``inline``, so the data is scanned once
however many checks the suite has, and grouped suites (per file, per stage)
use the same expressions under ``groupBy``.

A check on an absent column yields a failed row instead of raising.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHECK_FIELDS = ["check", "column_name", "success", "observed", "element_count", "unexpected_count"]

# Declared type names and the Spark types they stand for.
DECLARED_TYPES = {
    "str": T.StringType(),
    "string": T.StringType(),
    "int": T.LongType(),
    "float": T.DoubleType(),
    "bool": T.BooleanType(),
}


def _result(
    check: str,
    column_name: str | None,
    success: Column,
    observed: Column | None = None,
    element_count: Column | None = None,
    unexpected_count: Column | None = None,
) -> Column:
    return F.struct(
        F.lit(check).alias("check"),
        F.lit(column_name).cast("string").alias("column_name"),
        success.cast("boolean").alias("success"),
        (observed if observed is not None else F.lit(None)).cast("string").alias("observed"),
        (element_count if element_count is not None else F.lit(None)).cast("bigint").alias("element_count"),
        (unexpected_count if unexpected_count is not None else F.lit(None))
        .cast("bigint")
        .alias("unexpected_count"),
    )


def require_columns(columns: list[str], required: list[str], reported: str | None = None) -> Column:
    """Passes when every required name is among ``columns`` (exact match)."""
    ok = all(c in columns for c in required)
    return _result("require_columns", reported, F.lit(ok), F.lit(",".join(columns)))


def require_columns_expr(names: Column, required: list[str], reported: str | None = None) -> Column:
    """``require_columns`` on a per-row array of header names."""
    ok = F.lit(True)
    for r in required:
        ok = ok & F.coalesce(F.array_contains(names, F.lit(r)), F.lit(False))
    return _result("require_columns", reported, ok, F.array_join(names, ","))


def expect_columns_ordered(columns: list[str], column_list: list[str]) -> Column:
    """Passes when the columns equal ``column_list`` exactly, in order."""
    return _result("expect_columns_ordered", None, F.lit(list(columns) == list(column_list)), F.lit(",".join(columns)))


def expect_columns_ordered_expr(names: Column, column_list: list[str]) -> Column:
    """``expect_columns_ordered`` on a per-row array of header names."""
    expected = F.array(*[F.lit(c) for c in column_list])
    ok = F.coalesce(names == expected, F.lit(False))
    return _result("expect_columns_ordered", None, ok, F.array_join(names, ","))


def _rows(where: Column | None) -> Column:
    return F.count(F.lit(1)) if where is None else F.count_if(where)


def expect_not_null(columns: list[str], column: str, where: Column | None = None) -> Column:
    """Passes when ``column`` has no NULL; blank strings and empty tables pass.

    With ``where``, only rows meeting it are examined.
    """
    if column not in columns:
        return _result("expect_not_null", column, F.lit(False))
    is_null = F.col(column).isNull()
    unexpected = F.count_if(is_null if where is None else where & is_null)
    return _result("expect_not_null", column, unexpected == 0, None, _rows(where), unexpected)


def expect_row_count_between(
    min_value: int | None = None, max_value: int | None = None, where: Column | None = None
) -> Column:
    """Passes when min_value <= row count <= max_value (either bound optional)."""
    return row_count_between(_rows(where), min_value, max_value)


def row_count_between(count: Column, min_value: int | None, max_value: int | None) -> Column:
    """``expect_row_count_between`` on an already computed count."""
    ok = F.lit(True)
    if min_value is not None:
        ok = ok & (count >= F.lit(min_value))
    if max_value is not None:
        ok = ok & (count <= F.lit(max_value))
    return _result("expect_row_count_between", None, ok, count.cast("string"))


def expect_column_type(schema: T.StructType, column: str, type_: str) -> Column:
    """Passes when ``column`` exists with the declared type; observed is its type name."""
    want = DECLARED_TYPES.get(type_)
    if column not in schema.fieldNames():
        return _result("expect_column_type", column, F.lit(False))
    got = schema[column].dataType
    return _result("expect_column_type", column, F.lit(want is not None and got == want), F.lit(got.simpleString()))


def reconcile_counts(read_back_count: Column, expected_count: Column) -> Column:
    """Passes when the rows read back equal the rows written."""
    return _result(
        "reconcile_counts",
        None,
        read_back_count == expected_count,
        read_back_count.cast("string"),
        expected_count,
    )


def reconcile_written(expected: DataFrame, written: DataFrame) -> DataFrame:
    """``reconcile_counts`` of two tables: the rows meant to be written and the
    rows read back. Both are counted in one aggregate over a tagged union (no
    join); one result row."""
    tagged = expected.select(F.lit(False).alias("_back")).unionByName(written.select(F.lit(True).alias("_back")))
    counts = tagged.agg(F.count_if("_back").alias("back"), F.count_if(~F.col("_back")).alias("expected"))
    r = reconcile_counts(F.col("back"), F.col("expected"))
    return counts.select(*[r[f].alias(f) for f in CHECK_FIELDS])


@dataclass(frozen=True)
class Check:
    """One declared check of a suite."""

    position: int
    check: str
    column_name: str | None = None
    params: dict = field(default_factory=dict)
    severity: str = "fail"


def suite_from_rows(rows) -> list[Check]:
    """Checks from rows of an expectation-suite table, in position order."""
    checks = [
        Check(
            int(r["position"]),
            r["check"],
            r["column_name"],
            json.loads(r["params"]) if r["params"] else {},
            r["severity"],
        )
        for r in rows
    ]
    return sorted(checks, key=lambda c: c.position)


def load_suite(suites: DataFrame, suite_name: str) -> list[Check]:
    """The checks of one suite. A suite is a handful of declared rows."""
    rows = suites.where(F.col("suite_name") == suite_name).dropDuplicates(["position"]).collect()
    return suite_from_rows(rows)


def compile_check(c: Check, schema: T.StructType, where: Column | None = None) -> Column:
    """The result struct of one check on a table with ``schema``; counting
    checks see only rows meeting ``where`` when it is given."""
    cols = schema.fieldNames()
    p = c.params
    if c.check == "expect_columns_ordered":
        return expect_columns_ordered(cols, p.get("column_list", []))
    if c.check == "require_columns":
        return require_columns(cols, p.get("columns", [c.column_name]), c.column_name)
    if c.check == "expect_not_null":
        return expect_not_null(cols, c.column_name, where)
    if c.check == "expect_row_count_between":
        return expect_row_count_between(p.get("min_value"), p.get("max_value"), where)
    if c.check == "expect_column_type":
        return expect_column_type(schema, c.column_name, p.get("type_", "str"))
    raise ValueError(f"check {c.check!r} needs more than one table")


def _is_aggregate_check(c: Check, schema: T.StructType) -> bool:
    if c.check == "expect_row_count_between":
        return True
    return c.check == "expect_not_null" and c.column_name in schema.fieldNames()


def suite_results_expr(suite: list[Check], schema: T.StructType, where: Column | None = None) -> Column:
    """An array of (position, result fields...) structs for the whole suite."""
    items = []
    for c in suite:
        r = compile_check(c, schema, where)
        items.append(F.struct(F.lit(c.position).cast("int").alias("position"), *[r[f].alias(f) for f in CHECK_FIELDS]))
    return F.array(*items)


def validate_suite(df: DataFrame, suite: list[Check]) -> DataFrame:
    """One row per check: position and the result fields, from one scan at most."""
    results = suite_results_expr(suite, df.schema)
    if any(_is_aggregate_check(c, df.schema) for c in suite):
        base = df.agg(results.alias("r"))
    else:
        base = df.sparkSession.range(1).select(results.alias("r"))
    return base.select(F.inline("r"))


def validate_suite_stages(df: DataFrame, suite: list[Check], stages: dict[str, Column]) -> DataFrame:
    """``validate_suite`` on several row subsets of one table, from one scan.

    ``stages`` maps a stage name to the predicate selecting its rows. Columns:
    stage, position and the result fields.
    """
    per_stage = [
        F.struct(F.lit(name).alias("stage"), suite_results_expr(suite, df.schema, where).alias("r"))
        for name, where in stages.items()
    ]
    return (
        df.agg(F.array(*per_stage).alias("s"))
        .select(F.inline("s"))
        .select("stage", F.inline("r"))
    )


def validate_suite_by(df: DataFrame, group: str, suite: list[Check]) -> DataFrame:
    """``validate_suite`` on each group of ``group`` separately, in one aggregate."""
    data = df.drop(group)
    results = suite_results_expr(suite, data.schema)
    return df.groupBy(group).agg(results.alias("r")).select(group, F.inline("r"))


def quality_gate(results: DataFrame) -> DataFrame:
    """Verdict over check results: success (all passed), evaluated, failed."""
    return results.agg(
        F.coalesce(F.bool_and("success"), F.lit(True)).alias("success"),
        F.count(F.lit(1)).alias("evaluated"),
        F.count_if(~F.col("success")).alias("failed"),
    )


class ValidationFailed(RuntimeError):
    """Raised when a suite run in fail mode has a failed check."""


def enforce(verdict_row, on_failure: str = "fail", warn=None) -> bool:
    """Apply a verdict: raise in ``fail`` mode, report through ``warn`` in
    ``warn`` mode. Returns the verdict."""
    ok = bool(verdict_row["success"])
    if not ok:
        msg = f"{verdict_row['failed']} of {verdict_row['evaluated']} checks failed"
        if on_failure == "fail":
            raise ValidationFailed(msg)
        if warn is not None:
            warn(msg)
    return ok


def results_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Check results built from already computed values (for logging)."""
    schema = "position int, check string, column_name string, success boolean, observed string, element_count bigint, unexpected_count bigint"
    return spark.createDataFrame(rows, schema)
