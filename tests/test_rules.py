"""The key rules, the CSV record parser and the checks on small rows built here,
odd rows included."""

from __future__ import annotations

import csv
import io
import os
import tempfile

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from labelsieve.functions import csvtext
from labelsieve.functions.text import kept_by_blank
from labelsieve.operators import checks, cleaning, stats
from labelsieve.sinks import files as sinks

# (key value, kept by the NULL rule, kept by the blank rule, kept by the NA rule)
TRUTH = [
    ("abc", True, True, True),
    (" abc ", True, True, True),
    (None, False, False, False),
    ("", True, False, False),
    ("   ", True, False, True),
    ("\t", True, False, True),
    ("\u00a0", True, False, True),
    ("\u3000", True, False, True),
    ("\u001c", True, False, True),
    ("\u200b", True, True, True),
    ("\ufeff", True, True, True),
    ("NA", True, True, False),
    ("null", True, True, False),
    ("#N/A", True, True, False),
    ("na", True, True, True),
    ("0", True, True, True),
    ("Null ", True, True, True),
    (" NA", True, True, True),
]


def test_rule_truth_table(spark):
    df = spark.createDataFrame([(i, k) for i, (k, *_) in enumerate(TRUTH)], "i int, ImageID string")
    got = {r.i: (r.kept_by_null, r.kept_by_blank, r.kept_by_na) for r in cleaning.rule_flags(df).collect()}
    for i, (_, *want) in enumerate(TRUTH):
        assert got[i] == tuple(want), TRUTH[i]


def test_filters_keep_values_untrimmed_and_repeats(spark):
    rows = [(" a ", 1), (" a ", 1), ("   ", 2), (None, 3)]
    df = spark.createDataFrame(rows, "ImageID string, n int")
    assert sorted(r.ImageID for r in cleaning.drop_blank_keys(df).collect()) == [" a ", " a "]
    assert cleaning.drop_null_keys(df).count() == 3
    assert cleaning.drop_na_keys(df).count() == 3


def test_filter_stats_on_empty_and_odd_rows(spark):
    empty = spark.createDataFrame([], "ImageID string")
    assert stats.filter_stats(empty, F.col("ImageID").isNotNull()).first().asDict() == {
        "initial_count": 0, "transformed_count": 0, "filtered_count": 0}
    df = spark.createDataFrame([(k,) for k, *_ in TRUTH], "ImageID string")
    r = stats.filter_stats(df, kept_by_blank("ImageID")).first()
    assert r.transformed_count + r.filtered_count == r.initial_count == len(TRUTH)
    assert r.transformed_count == sum(1 for _, _, b, _ in TRUTH if b)


def test_quarantine_reasons(spark):
    df = spark.createDataFrame([(None,), ("",), (" \t",), ("NA",), ("x",)], "ImageID string")
    clean, held = cleaning.split_quarantine(df)
    assert sorted((r.ImageID, r.reason) for r in held.collect() if r.ImageID is not None) == [
        ("", "empty"), (" \t", "whitespace")]
    assert [r.reason for r in held.collect() if r.ImageID is None] == ["null"]
    assert clean.count() + held.count() == df.count()


def test_normalize_na_is_exact(spark):
    df = spark.createDataFrame([("NA", "na", " NA", "")], "a string, b string, c string, d string")
    assert normalize_row(cleaning.normalize_na(df)) == (None, "na", " NA", None)


def normalize_row(df):
    return tuple(df.first())


# CSV records made up for the test, deliberately awkward: quoted commas and
# line breaks, doubled quotes, a trailing backslash, padding, short and long
# rows, and characters that look like whitespace.
ODD_RECORDS = [
    "a,b,c",
    '"a,1","b""q""",c',
    "  spaced  ,\tb,c ",
    'x,"line\nbreak",y',
    "trailing\\,b,c",
    '"",,',
    "short",
    "a,b,c,d,e",
    "   ",
    '"full","ly","quoted"',
    "\u00a0,\u200b,\ufeffz",
]


def _python_fields(record):
    return next(csv.reader(io.StringIO(record, newline="")))


def test_split_record_and_field_count_match_python_csv(spark):
    df = spark.createDataFrame([(r,) for r in ODD_RECORDS], "text string")
    got = df.select("text", csvtext.split_record("text").alias("f"), csvtext.field_count("text").alias("n")).collect()
    for r in got:
        assert list(r.f) == _python_fields(r.text), r.text
        assert r.n == len(_python_fields(r.text)), r.text


def test_record_values_match_python_csv(spark):
    df = spark.createDataFrame([(r,) for r in ODD_RECORDS], "text string")
    got = df.select("text", csvtext.record_values("text", 3).alias("v")).collect()
    for r in got:
        want = (_python_fields(r.text) + [None] * 3)[:3]
        assert list(r.v) == [x if x != "" else None for x in want], r.text


_field = st.text(alphabet=st.sampled_from(list('ab ,"\n\t\\\u00a0\u200bé')), max_size=6)


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(_field, min_size=1, max_size=5), min_size=1, max_size=8))
def test_parser_round_trips_python_writer(spark, rows):
    records = []
    for fields in rows:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(fields)
        if buf.getvalue() != "":
            records.append(buf.getvalue())
    if not records:
        return
    df = spark.createDataFrame([(r,) for r in records], "text string")
    for r in df.select("text", csvtext.split_record("text").alias("f")).collect():
        assert list(r.f) == _python_fields(r.text)


def test_header_names_and_mangling(spark):
    df = spark.createDataFrame(
        [("\ufeffImageID,ImageID,,Confidence,",), ("imageid, LabelName ,Confidence",), (None,)], "header string"
    )
    got = df.select(csvtext.header_names("header").alias("n")).select(
        "n", csvtext.mangle_names(F.col("n")).alias("m")).collect()
    assert list(got[0].n) == ["ImageID", "ImageID", "", "Confidence", ""]
    assert list(got[0].m) == ["ImageID", "ImageID.1", "Unnamed: 2", "Confidence", "Unnamed: 4"]
    assert list(got[1].n) == ["imageid", " LabelName ", "Confidence"]
    assert got[2].n is None


SUITE = [
    checks.Check(1, "expect_columns_ordered", None, {"column_list": ["ImageID", "LabelName", "Confidence"]}),
    checks.Check(2, "expect_not_null", "ImageID"),
    checks.Check(3, "expect_row_count_between", None, {"min_value": 1}),
    checks.Check(4, "expect_column_type", "ImageID", {"type_": "str"}),
    checks.Check(5, "expect_column_type", "LabelName", {"type_": "str"}),
    checks.Check(6, "expect_column_type", "Confidence", {"type_": "str"}),
]


def _failed(spark, df):
    return sorted((r.position, r.column_name) for r in checks.validate_suite(df, SUITE).collect() if not r.success)


def test_suite_cases(spark):
    clean = spark.createDataFrame([("a", "/m/1", "1")], "ImageID string, LabelName string, Confidence string")
    assert _failed(spark, clean) == []
    raw = spark.createDataFrame([(None, "/m/1", "1"), (" ", "/m/2", "0")], "ImageID string, LabelName string, Confidence string")
    assert _failed(spark, raw) == [(2, "ImageID")]
    reordered = clean.select("LabelName", "ImageID", "Confidence")
    assert _failed(spark, reordered) == [(1, None)]
    missing = clean.select("ImageID", "Confidence")
    assert _failed(spark, missing) == [(1, None), (5, "LabelName")]
    empty = spark.createDataFrame([], clean.schema)
    assert _failed(spark, empty) == [(3, None)]
    typed = clean.withColumn("Confidence", F.col("Confidence").cast("bigint"))
    assert _failed(spark, typed) == [(6, "Confidence")]
    res = {r.position: r for r in checks.validate_suite(typed, SUITE).collect()}
    assert res[6].observed == "bigint" and res[3].observed == "1"


def test_quality_gate_fail_and_warn(spark):
    res = checks.validate_suite(spark.createDataFrame([], "ImageID string, LabelName string, Confidence string"), SUITE)
    verdict = checks.quality_gate(res).first()
    assert verdict.success is False and verdict.failed == 1 and verdict.evaluated == 6
    with pytest.raises(checks.ValidationFailed):
        checks.enforce(verdict, "fail")
    warned = []
    assert checks.enforce(verdict, "warn", warned.append) is False and warned


def test_csv_sink_zero_rows_keeps_header(spark):
    out = os.path.join(tempfile.mkdtemp(), "empty")
    sinks.csv_sink(spark.createDataFrame([], "ImageID string, LabelName string"), out)
    text = "".join(open(os.path.join(out, f)).read() for f in os.listdir(out) if f.endswith(".csv"))
    assert text.splitlines()[0] == "ImageID,LabelName"


def test_versioned_sink_never_overwrites(spark):
    root = os.path.join(tempfile.mkdtemp(), "runs")
    df = spark.createDataFrame([("a",)], "ImageID string")
    sinks.versioned_sink(spark, df, root, "r1")
    with pytest.raises(FileExistsError):
        sinks.versioned_sink(spark, df, root, "r1")
    sinks.versioned_sink(spark, df.union(df), root, "r2")
    counts = {r.run_id: r["count"] for r in sinks.read_history(spark, root).groupBy("run_id").count().collect()}
    assert counts == {"r1": 1, "r2": 2}


def test_publish_latest_replaces_whole_snapshot(spark):
    base = tempfile.mkdtemp()
    root, latest = os.path.join(base, "runs"), os.path.join(base, "latest")
    sinks.versioned_sink(spark, spark.createDataFrame([("a",), ("b",)], "ImageID string"), root, "r1")
    sinks.versioned_sink(spark, spark.createDataFrame([("c",)], "ImageID string"), root, "r2")
    sinks.publish_latest(spark, sinks.run_location(root, "r1"), latest)
    assert sorted(r.ImageID for r in sinks.read_latest(spark, latest).collect()) == ["a", "b"]
    # A publication that stopped before it was committed leaves the snapshot as it was.
    os.makedirs(os.path.join(latest, "_temporary", "0"))
    assert sinks.read_latest(spark, latest).count() == 2
    sinks.publish_latest(spark, sinks.run_location(root, "r2"), latest)
    assert [r.ImageID for r in sinks.read_latest(spark, latest).collect()] == ["c"]


# Keys drawn from whitespace of every kind, look-alike characters, NA tokens
# and ordinary text, so that the rules meet their edge cases.
_key_chars = st.sampled_from(list(" \t\n\r\x0b\x0c\x1c\x1f\x85\xa0\u1680\u2000\u2003\u200a\u2028\u202f\u3000\u200b\ufeffaZ0#/"))
_keys = st.one_of(
    st.none(),
    st.sampled_from(["NA", "null", "NaN", "#N/A", "n/a", "", "na", "Null "]),
    st.text(_key_chars, max_size=6),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_keys, min_size=1, max_size=30))
def test_rules_match_python_and_are_idempotent(spark, keys):
    from labelsieve.functions.text import NA_TOKENS

    df = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "line_no long, ImageID string")
    blank = {r["line_no"] for r in cleaning.drop_blank_keys(df).collect()}
    na = {r["line_no"] for r in cleaning.drop_na_keys(df).collect()}
    assert blank == {i for i, k in enumerate(keys) if k is not None and k.strip() != ""}
    assert na == {i for i, k in enumerate(keys) if k is not None and k not in NA_TOKENS}
    twice = cleaning.drop_blank_keys(cleaning.drop_blank_keys(df))
    assert {r["line_no"] for r in twice.collect()} == blank


def test_per_file_counts_do_not_depend_on_partitioning(spark):
    rows = [(i % 7, i, None if i % 5 == 0 else (" " if i % 3 == 0 else f"k{i}")) for i in range(500)]
    df = spark.createDataFrame(rows, "file_id long, line_no long, ImageID string")
    keep = kept_by_blank("ImageID")

    def counts(d):
        return sorted(tuple(r) for r in stats.filter_stats_by(d, ["file_id"], keep).collect())

    assert counts(df.repartition(1)) == counts(df.repartition(13)) == counts(df.repartition(3, "file_id"))


def test_versioned_sink_names_a_new_run_when_none_is_given(spark):
    root = tempfile.mkdtemp(prefix="versioned-")
    df = spark.createDataFrame([("a",)], "ImageID string")
    first = sinks.versioned_sink(spark, df, root, fmt="csv")
    second = sinks.versioned_sink(spark, df, root, fmt="csv")
    assert first != second and os.path.basename(first).startswith("run_id=csv_")
    assert sinks.read_history(spark, root, "csv").count() == 2


def test_normalize_na_with_own_tokens(spark):
    df = spark.createDataFrame([("NA", "missing"), ("x", "?")], "a string, b string")
    got = cleaning.normalize_na(df, tokens=("missing", "?")).collect()
    assert [tuple(r) for r in got] == [("NA", None), ("x", None)]


def test_preview_pads_missing_text(spark):
    df = spark.createDataFrame([(2, None), (1, "a"), (3, "c")], "line_no long, ImageID string")
    got = stats.preview(df, ["line_no"], n=2, pad=True).collect()
    assert [tuple(r) for r in got] == [(1, 1, "a"), (2, 2, "")]


def test_reconcile_written_tables(spark):
    written = spark.createDataFrame([("a",), ("b",)], "ImageID string")
    ok = checks.reconcile_written(written, written).first()
    short = checks.reconcile_written(written, written.limit(1)).first()
    assert ok["success"] is True and ok["observed"] == "2" and ok["element_count"] == 2
    assert short["success"] is False and short["observed"] == "1"


def test_single_column_csv_keeps_null_and_empty_rows(spark):
    root = tempfile.mkdtemp(prefix="single-")
    df = spark.createDataFrame([(None,), ("",), ("a",), (" ",)], "ImageID string")
    sinks.csv_sink(df, root)
    back = sorted((r[0] for r in sinks.read_csv_files(spark, root, "ImageID STRING").collect()), key=str)
    assert back == sorted([None, None, "a", " "], key=str)
    runs = os.path.join(root, "runs")
    sinks.versioned_sink_many(df.withColumn("run_id", F.lit("r1")), runs, fmt="csv")
    assert sinks.read_history(spark, runs, "csv").count() == 4
