"""Runs over CSV files on disk, on files the tests write themselves."""

from __future__ import annotations

import hashlib
import os
import tempfile

import pytest

from labelsieve.plans import file_runs as fr
from labelsieve.sinks import files as sinks
from labelsieve.sources.files import scan_csv

EMPTY_KEY_ROWS = {26, 34, 50}


def _golden_rows():
    """50 label rows made up for the test, shaped like a small delivery; rows
    26, 34 and 50 lack a key."""
    rows = []
    for i in range(1, 51):
        key = "" if i in EMPTY_KEY_ROWS else hashlib.md5(str(i).encode()).hexdigest()[:16]
        rows.append((key, f"/m/0{i:03d}x", "1"))
    return rows


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", newline="", encoding="utf-8") as f:
        f.write(text)
    return path


@pytest.fixture()
def golden():
    base = tempfile.mkdtemp(prefix="golden-")
    rows = _golden_rows()
    text = "ImageID,LabelName,Confidence\n" + "\n".join(",".join(r) for r in rows)
    return _write(os.path.join(base, "in"), "labels.csv", text), base, rows


def test_golden_csv_run(spark, golden):
    path, base, rows = golden
    out = os.path.join(base, "out")
    first = fr.csv_file_etl(spark, path, out)
    assert first.success and first.error is None
    assert first.statistics == {"initial_count": 50, "transformed_count": 47, "filtered_count": 3}
    kept = [r for i, r in enumerate(rows, 1) if i not in EMPTY_KEY_ROWS]
    assert [tuple(s.values()) for s in first.sample_rows] == kept[:5]
    back = sinks.read_csv_files(spark, first.output_path).collect()
    assert sorted(tuple(r) for r in back) == sorted(kept)
    second = fr.csv_file_etl(spark, path, out)
    assert second.output_path != first.output_path
    assert sinks.read_csv_files(spark, first.output_path).count() == 47
    latest = sinks.read_latest(spark, os.path.join(out, "latest")).collect()
    assert sorted(tuple(r) for r in latest) == sorted(kept)
    assert set(first.as_dict()) == {"success", "timestamp", "statistics", "sample_rows", "output_path"}


def test_missing_key_fails_before_writing(spark):
    base = tempfile.mkdtemp()
    path = _write(os.path.join(base, "in"), "x.csv", "imageid,LabelName\na,b\n")
    report = fr.csv_file_etl(spark, path, os.path.join(base, "out"))
    assert not report.success and "ImageID" in report.error
    assert not os.path.exists(os.path.join(base, "out"))


def test_overlapping_output_is_refused(spark, golden):
    path, base, _ = golden
    report = fr.csv_file_etl(spark, os.path.dirname(path), os.path.join(os.path.dirname(path), "out"))
    assert not report.success and "overlaps" in report.error


def test_ingest_keeps_whitespace_and_na_keys(spark):
    base = tempfile.mkdtemp()
    path = _write(os.path.join(base, "in"), "x.csv", 'ImageID,LabelName\n"  ",a\nNA,b\n,c\nk,d\n')
    report = fr.ingest_csv_file(spark, path, os.path.join(base, "out"))
    assert report.statistics == {"initial_count": 4, "transformed_count": 3, "filtered_count": 1}
    assert sorted(r.ImageID for r in spark.read.parquet(os.path.join(base, "out")).collect()) == ["  ", "NA", "k"]


def test_typed_run_infers_types(spark):
    base = tempfile.mkdtemp()
    text = (
        "ImageID,ints,decimals,flags,dates,odd,ids\n"
        "a,1,1,True,2024-01-01,12d,007\n"
        "b,2,2.5,false,2024-01-02,y,008\n"
        "NA,NA,,TRUE,,n,009\n"
    )
    path = _write(os.path.join(base, "in"), "t.csv", text)
    report = fr.typed_csv_file_etl(spark, path, os.path.join(base, "out"), string_columns=("ids",))
    assert report.success, report.error
    assert report.statistics == {"initial_count": 3, "transformed_count": 2, "filtered_count": 1, "validated_count": 2}
    out = spark.read.parquet(report.output_path)
    types = dict(out.dtypes)
    assert types == {"ImageID": "string", "ints": "bigint", "decimals": "double", "flags": "boolean",
                     "dates": "string", "odd": "string", "ids": "string"}
    assert sorted(r.ints for r in out.collect()) == [1, 2]
    plain = fr.typed_csv_file_etl(spark, path, os.path.join(base, "out2"))
    assert dict(spark.read.parquet(plain.output_path).dtypes)["ids"] == "bigint"
    assert report.checks[0]["success"] is True


def test_audited_and_validated_runs(spark, golden):
    path, base, _ = golden
    audited = fr.audited_csv_file_ingest(spark, path, os.path.join(base, "audited"))
    assert audited.success and audited.statistics["row_count"] == 47 and audited.statistics["null_key_count"] == 0
    validated = fr.validated_csv_file_ingest(spark, path, os.path.join(base, "validated"))
    assert validated.success and all(c["success"] for c in validated.checks) and len(validated.checks) == 6


def test_validated_run_fails_on_extra_column(spark):
    base = tempfile.mkdtemp()
    path = _write(os.path.join(base, "in"), "x.csv", "ImageID,LabelName,Confidence,Source\na,b,1,h\n")
    report = fr.validated_csv_file_ingest(spark, path, os.path.join(base, "out"))
    assert not report.success
    assert [c["position"] for c in report.checks if not c["success"]] == [1]
    logged = spark.read.parquet(os.path.join(base, "out", "validation_log")).count()
    assert logged == 6


def test_scan_keeps_ragged_records(spark):
    base = tempfile.mkdtemp()
    path = _write(os.path.join(base, "in"), "r.csv", 'ImageID,LabelName,Confidence\na,b,1\nshort\nx,y,1,extra\n"q,1",z,0\n')
    rows = {r.ImageID: r for r in scan_csv(spark, path, keep_raw_record=True).collect()}
    assert rows["short"].LabelName is None and rows["short"].raw_record == "short"
    assert rows["x"].Confidence == "1" and rows["x"].raw_record == "x,y,1,extra"
    assert rows["a"].raw_record is None and rows["q,1"].raw_record is None


def test_strict_headers_reject_reordered_files(spark):
    base = tempfile.mkdtemp()
    folder = os.path.join(base, "in")
    _write(folder, "a.csv", "ImageID,LabelName\na,b\n")
    _write(folder, "b.csv", "LabelName,ImageID\nc,d\n")
    assert scan_csv(spark, folder).count() == 2
    with pytest.raises(Exception):
        scan_csv(spark, folder, strict_headers=True).collect()


def test_line_order_survives_split_files(spark, tmp_path):
    from pyspark.sql import functions as F

    from labelsieve.sources.files import LINE_ORDER, scan_csv, with_line_order

    # A made-up file large enough to be read in several splits.
    path = tmp_path / "big.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write("ImageID,LabelName,Confidence\n")
        for i in range(200_000):
            f.write(f"{i:016x},/m/{i % 97:05d},1\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        df = scan_csv(spark, str(path), multiline=False)
        assert df.rdd.getNumPartitions() > 2
        first = [r["ImageID"] for r in with_line_order(df).orderBy(*LINE_ORDER).limit(5).collect()]
        last = [r["ImageID"] for r in with_line_order(df).orderBy(*[F.desc(c) for c in LINE_ORDER]).limit(1).collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert first == [f"{i:016x}" for i in range(5)]
    assert last == [f"{199_999:016x}"]


def test_header_only_file_counts_zero_and_keeps_its_header(spark):
    base = tempfile.mkdtemp()
    path = _write(os.path.join(base, "in"), "h.csv", "ImageID,LabelName,Confidence\n")
    report = fr.csv_file_etl(spark, path, os.path.join(base, "out"))
    assert report.success, report.error
    assert report.statistics == {"initial_count": 0, "transformed_count": 0, "filtered_count": 0}
    assert report.sample_rows == []
    back = sinks.read_csv_files(spark, report.output_path)
    assert back.columns == ["ImageID", "LabelName", "Confidence"] and back.count() == 0
    validated = fr.validated_csv_file_ingest(spark, path, os.path.join(base, "validated"))
    failed = [c["check"] for c in validated.checks if not c["success"]]
    assert not validated.success and failed == ["expect_row_count_between"]


def test_zero_byte_file_and_missing_path_fail_without_writing(spark):
    base = tempfile.mkdtemp()
    empty = _write(os.path.join(base, "in"), "empty.csv", "")
    for path in (empty, os.path.join(base, "in", "absent.csv")):
        out = os.path.join(base, "out_" + os.path.basename(path))
        report = fr.csv_file_etl(spark, path, out)
        assert not report.success and report.error
        assert not os.path.exists(out)


def test_folder_with_reordered_headers_is_refused(spark):
    base = tempfile.mkdtemp()
    _write(os.path.join(base, "in"), "a.csv", "ImageID,LabelName\nk1,/m/a\n")
    _write(os.path.join(base, "in"), "b.csv", "LabelName,ImageID\n/m/b,k2\n")
    for run in (fr.csv_file_etl, fr.ingest_csv_file, fr.typed_csv_file_etl):
        report = run(spark, os.path.join(base, "in"), os.path.join(base, "out-" + run.__name__))
        assert not report.success and report.output_path is None
    _write(os.path.join(base, "same"), "a.csv", "ImageID,LabelName\nk1,/m/a\n")
    _write(os.path.join(base, "same"), "b.csv", "ImageID,LabelName\nk2,/m/b\n")
    assert fr.csv_file_etl(spark, os.path.join(base, "same"), os.path.join(base, "out")).statistics["transformed_count"] == 2


def test_first_of_repeated_keys_counts_and_preview_is_in_file_order(spark):
    base = tempfile.mkdtemp()
    text = "ImageID,LabelName,ImageID\n" + "".join(f"k{i},/m/a,\n" for i in range(9)) + ",/m/a,other\n"
    path = _write(os.path.join(base, "in"), "x.csv", text)
    for run in (fr.csv_file_etl, fr.typed_csv_file_etl):
        report = run(spark, path, os.path.join(base, run.__name__))
        assert report.success, report.error
        assert report.statistics["transformed_count"] == 9
        assert [r["ImageID"] for r in report.sample_rows] == [f"k{i}" for i in range(5)]
