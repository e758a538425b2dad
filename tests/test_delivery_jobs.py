"""CSV delivery jobs against reference SQL and against Python's CSV reader."""

from __future__ import annotations

import csv
import io
import os
import re

import pytest
from tests.compare import duck


def _root(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _python_deliveries(root):
    """Brute force: rebuild each CSV file as text and parse it with Python's csv module."""
    _, files = duck(root, "SELECT file_id, header, line_sep FROM label_files WHERE format = 'csv'")
    _, lines = duck(root, "SELECT file_id, line_no, text FROM label_lines ORDER BY file_id, line_no")
    by_file = {}
    for fid, _, text in lines:
        by_file.setdefault(fid, []).append(text)
    out = {}
    for fid, header, sep in files:
        body = header + sep + "".join(t + sep for t in by_file.get(fid, []))
        records = list(csv.reader(io.StringIO(body, newline="")))
        names = records[0]
        if names and names[0].startswith("\ufeff"):
            names[0] = names[0][1:]
        out[fid] = (names, [r for r in records[1:] if r])
    return out


def _text_key(row):
    return tuple("" if x is None else str(x) for x in row)


INT = re.compile(r"^[ \t]*[+-]?[0-9]+[ \t]*\Z")
DEC = re.compile(r"^[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*\Z")
NA = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
      "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}


def _mangle(names):
    out, seen = [], {}
    for i, n in enumerate(names):
        n = n if n != "" else f"Unnamed: {i}"
        k = seen.get(n, 0)
        out.append(n if k == 0 else f"{n}.{k}")
        seen[n] = k + 1
    return out


def _python_types(root):
    """Brute force: (file_id, column, inferred type, missing values) per CSV
    delivery and header column, from Python's CSV reader."""
    want = []
    for fid, (names, records) in _python_deliveries(root).items():
        for i, name in enumerate(_mangle(names)):
            vals = [r[i] if i < len(r) else None for r in records]
            vals = [None if v is None or v in NA else v for v in vals]
            present = [v for v in vals if v is not None]
            if not present:
                t = "double"
            elif all(INT.match(v) for v in present):
                t = "bigint"
            elif all(DEC.match(v) for v in present):
                t = "double"
            elif all(v in ("True", "TRUE", "true", "False", "FALSE", "false") for v in present):
                t = "boolean"
            else:
                t = "string"
            want.append((fid, name, t, sum(v is None for v in vals)))
    return want


def _delivery(spark, headers, records):
    """Made-up CSV deliveries: one file per header, with its records."""
    files = [(i, f"{i}.csv", "csv", "human", h, "\n") for i, h in enumerate(headers)]
    lines = [(i, n + 1, text) for i, own in enumerate(records) for n, text in enumerate(own)]
    return (
        spark.createDataFrame(files, "file_id bigint, file_name string, format string, source string, header string, line_sep string"),
        spark.createDataFrame(lines, "file_id bigint, line_no bigint, text string"),
    )


def test_long_quoted_fields_are_counted(spark):
    from labelsieve.functions.csvtext import field_count, split_record

    long_field = 'x""' * 50_000
    row = spark.createDataFrame([(f'a,"{long_field}",b',)], "text string").select(
        field_count("text").alias("n"), split_record("text").alias("fields")).first()
    assert row.n == 3 and row.fields == ["a", long_field.replace('""', '"'), "b"]


def test_typed_run_keeps_large_keys_and_survives_any_header(spark, tmp_path):
    from labelsieve.plans.pipelines import run_typed_etl

    headers = ["ImageID,imageid", "file_id,ImageID,line_no,run_id", "ImageID,LabelName,Confidence", "LabelName"]
    key = "12345678901234567890"
    records = [[f"{key},1", "2,3"], ["1,a,2,3"], [f"{key},/m/a,1", "NA,/m/b,0"], ["x"]]
    files, lines = _delivery(spark, headers, records)
    got = {r.file_id: r for r in run_typed_etl(spark, files, lines, f"{tmp_path}/out").collect()}
    assert [(got[i].success, got[i].initial_count, got[i].transformed_count, got[i].validated_count) for i in range(4)] == [
        (True, 2, 2, 2), (True, 1, 1, 1), (True, 2, 1, 1), (False, None, None, None)]
    assert key in got[2].sample_rows[0]
    empty = run_typed_etl(spark, files, lines.limit(0), f"{tmp_path}/none").collect()
    assert [r.validated_count for r in sorted(empty, key=lambda r: r.file_id)] == [0, 0, 0, None]
