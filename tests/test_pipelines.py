"""End-to-end cleaning runs over the CSV deliveries."""

from __future__ import annotations

import json
import os

import pytest

from labelsieve.plans import pipelines as p
from labelsieve.sinks import files as sinks
from tests.compare import assert_same_rows, duck
from tests.test_delivery_jobs import _mangle, _python_deliveries, _root

SQL_CASES = [
    (p.csv_to_parquet_ingest, p.CSV_TO_PARQUET_INGEST_SQL),
    (p.audited_ingest, p.AUDITED_INGEST_SQL),
    (p.validated_ingest, p.VALIDATED_INGEST_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


WS = set("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0     　") | {
    chr(c) for c in range(0x2000, 0x200B)
}


def _blank(v):
    return v is None or all(ch in WS for ch in v)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_csv_label_etl_report_and_outputs(spark, scale):
    root = _root(scale)
    report = {r["file_id"]: r for r in p.csv_label_etl(spark, root).collect()}
    deliveries = _python_deliveries(root)
    assert set(report) == set(deliveries)
    _, delivered = duck(root, "SELECT file_id, delivered_at FROM label_files WHERE format = 'csv'")
    order = sorted(delivered, key=lambda r: (r[1], r[0]))
    last_ok = None
    for fid, _ in order:
        names, records = deliveries[fid]
        r = report[fid]
        if "ImageID" not in names:
            assert r["success"] is False and "ImageID" in r["error"]
            assert r["initial_count"] is None and r["sample_rows"] is None
            continue
        last_ok = fid
        cols = [names.index(c) if c in names else None for c in ("ImageID", "LabelName", "Confidence")]
        vals = [[rec[i] if i is not None and i < len(rec) else "" for i in cols] for rec in records]
        kept = [v for v in vals if not _blank(v[0] if v[0] != "" else None)]
        assert r["success"] is True and r["error"] is None
        assert (r["initial_count"], r["transformed_count"], r["filtered_count"]) == (
            len(vals), len(kept), len(vals) - len(kept))
        assert [list(s) for s in r["sample_rows"]] == kept[:5]
        back = sinks.read_csv_files(spark, r["output_path"]).count()
        assert back == len(kept)
    latest = os.path.join(os.path.dirname(os.path.dirname(report[last_ok]["output_path"])), "latest")
    assert sinks.read_latest(spark, latest).count() == report[last_ok]["transformed_count"]


def test_csv_label_etl_refuses_overlapping_output(spark, sf001):
    from labelsieve.sources import tables

    with pytest.raises(ValueError):
        p.run_csv_label_etl(
            spark, tables.label_files(spark, sf001), tables.label_lines(spark, sf001),
            os.path.join(sf001, "label_lines.parquet", "out"), [os.path.join(sf001, "label_lines.parquet")],
        )


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_typed_etl_reconciled(spark, scale):
    from tests.test_delivery_jobs import DEC, INT, NA

    root = _root(scale)
    got = {r["file_id"]: r for r in p.typed_etl_reconciled(spark, root).collect()}
    for fid, (names, records) in _python_deliveries(root).items():
        r = got[fid]
        if "ImageID" not in names:
            assert r["success"] is False and r["initial_count"] is None
            continue
        mangled = _mangle(names)
        types = {}
        for i, name in enumerate(mangled):
            vals = [rec[i] if i < len(rec) else None for rec in records]
            present = [v for v in vals if v is not None and v not in NA]
            if not present:
                types[name] = "double"
            elif all(INT.match(v) for v in present):
                types[name] = "bigint"
            elif all(DEC.match(v) for v in present):
                types[name] = "double"
            elif all(v in ("True", "TRUE", "true", "False", "FALSE", "false") for v in present):
                types[name] = "boolean"
            else:
                types[name] = "string"
        k = mangled.index("ImageID")
        kept = [rec for rec in records if k < len(rec) and rec[k] not in NA]
        assert r["success"] is True
        assert (r["initial_count"], r["transformed_count"], r["filtered_count"], r["validated_count"]) == (
            len(records), len(kept), len(records) - len(kept), len(kept))
        assert r["image_id_type"] == types["ImageID"]
        assert r["confidence_type"] == types.get("Confidence")


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_typed_run_report_previews_first_written_rows(spark, tmp_path, scale):
    from tests.test_delivery_jobs import NA

    from labelsieve.sources import tables

    root = _root(scale)
    report = p.run_typed_etl(
        spark, tables.label_files(spark, root), tables.label_lines(spark, root), str(tmp_path / "typed")
    )
    got = {r["file_id"]: r for r in report.collect()}
    for fid, (names, records) in _python_deliveries(root).items():
        r = got[fid]
        if "ImageID" not in names:
            assert r["sample_rows"] is None
            continue
        k = _mangle(names).index("ImageID")
        kept = [rec for rec in records if k < len(rec) and rec[k] not in NA]
        preview = [json.loads(s) for s in r["sample_rows"]]
        assert len(preview) == min(5, len(kept))
        if r["image_id_type"] == "string":
            assert [row["ImageID"] for row in preview] == [rec[k] for rec in kept[:5]]
        assert r["validated_count"] == len(kept)


def _manifest_with_unreadable_files(spark, root):
    """The delivery manifest plus two CSV files made up for the test: one
    without a header line and one without a line separator."""
    import datetime as dt

    from labelsieve.sources import tables

    files = tables.label_files(spark, root)
    made_up = spark.createDataFrame(
        [
            (9_000_000_000_001, "made_up_no_header.csv", "csv", None, dt.datetime(2026, 1, 1), None, "\n"),
            (9_000_000_000_002, "made_up_no_sep.csv", "csv", None, dt.datetime(2026, 1, 1),
             "ImageID,LabelName,Confidence", None),
        ],
        files.schema,
    )
    return files.unionByName(made_up)


def test_every_csv_file_gets_a_report_row(spark, tmp_path):
    from labelsieve.sources import tables

    root = _root("odd")
    files = _manifest_with_unreadable_files(spark, root)
    lines = tables.label_lines(spark, root)
    for run in (
        lambda: p.run_typed_etl(spark, files, lines, str(tmp_path / "typed")),
        lambda: p.run_csv_label_etl(spark, files, lines, str(tmp_path / "csv"), [root]),
    ):
        got = {r["file_id"]: r for r in run().collect()}
        no_header, no_sep = got[9_000_000_000_001], got[9_000_000_000_002]
        assert no_header["success"] is False and no_header["initial_count"] is None
        assert no_sep["success"] is True
        assert (no_sep["initial_count"], no_sep["transformed_count"], no_sep["filtered_count"]) == (0, 0, 0)
        if "output_path" in no_sep:
            # A CSV run that kept nothing still has its location, with just the header.
            back = sinks.read_csv_files(spark, no_sep["output_path"])
            assert back.columns == ["ImageID", "LabelName", "Confidence"] and back.count() == 0


def test_rows_of_a_large_run_stay_in_line_order(spark, tmp_path):
    """Made-up deliveries, the first large enough for several output files."""
    n = 30_000
    files = spark.createDataFrame(
        [(1, "a.csv", "csv", "human", "ImageID,LabelName,Confidence", "\n", 1), (2, "b.csv", "csv", "human", "ImageID", "\n", 2)],
        "file_id bigint, file_name string, format string, source string, header string, line_sep string, delivered_at int",
    )
    lines = spark.range(n, 0, -1, 7).selectExpr("1L as file_id", "id as line_no", "concat(id, ',/m/a,1') as text").union(
        spark.sql("select 2L, 1L, 'x' union all select 2L, 2L, ' '"))
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        report = p.run_csv_label_etl(spark, files, lines, str(tmp_path / "out"), []).orderBy("file_id").collect()
    finally:
        spark.conf.unset(setting)
    assert [r.transformed_count for r in report] == [n, 1]
    parts = sorted(f for f in os.listdir(report[0].output_path) if f.endswith(".csv"))
    assert len(parts) > 1
    written = []
    for part in parts:
        with open(os.path.join(report[0].output_path, part)) as f:
            written += f.read().splitlines()[1:]
    assert written == [f"{i},/m/a,1" for i in range(1, n + 1)]


def test_typed_run_reads_back_with_its_own_columns(spark, tmp_path):
    from tests.test_delivery_jobs import _delivery

    headers = ["ImageID,score,imageid,ok", "a,a,a.1,ImageID", "line_no,ImageID"]
    records = [["x,1.5,7,true", "y,NA,8", "NA,2,9,false"], ["1,2,3,4"], ["5,6", "6,007"]]
    files, lines = _delivery(spark, headers, records)
    root = str(tmp_path / "typed")
    report = {r.file_id: r for r in p.run_typed_etl(spark, files, lines, root).collect()}
    assert [json.loads(r) for r in report[0].sample_rows] == [
        {"ImageID": "x", "score": 1.5, "imageid": 7, "ok": True}, {"ImageID": "y", "score": None, "imageid": 8, "ok": None}]

    def table(i):
        df = p.read_typed_run(spark, root, report[i].run_location.rpartition("=")[2])
        return df.dtypes, [tuple(r) for r in df.orderBy("line_no").collect()]

    assert table(0) == (
        [("line_no", "bigint"), ("ImageID", "string"), ("score", "double"), ("imageid.1", "bigint"), ("ok", "boolean")],
        [(1, "x", 1.5, 7, True), (2, "y", None, 8, None)])
    assert table(1)[1] == [(1, 1, 2, 3, 4)]
    assert table(2) == ([("line_no", "bigint"), ("line_no.1", "bigint"), ("ImageID", "bigint")], [(1, 5, 6), (2, 6, 7)])


def test_a_very_wide_header_does_not_stop_other_files(spark, tmp_path):
    from tests.test_delivery_jobs import _delivery

    files, lines = _delivery(spark, ["ImageID,b" + "," * 10_000, "ImageID,LabelName"], [["x,1", "y,2"], ["x,/m/a"]])
    got = {r.file_id: r for r in p.run_typed_etl(spark, files, lines, str(tmp_path / "typed")).collect()}
    assert [(got[i].success, got[i].validated_count) for i in (0, 1)] == [(True, 2), (True, 1)]
    assert len(json.loads(got[0].sample_rows[0])) == 10_002
