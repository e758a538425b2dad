"""Reruns of inputs whose most recent run stopped or failed."""

from __future__ import annotations

import datetime as dt

from labelsieve.operators import checks
from labelsieve.plans import pipelines, reruns
from labelsieve.sinks import files as sinks
from labelsieve.sources import tables
from tests.compare import duck
from tests.test_delivery_jobs import NA, _python_deliveries, _root
from tests.test_pipelines import _blank

RUN_SCHEMA = "run_id string, variant string, input_path string, started_at timestamp_ntz, success boolean"


def _pick_files(root):
    deliveries = _python_deliveries(root)
    _, files = duck(root, "SELECT file_id, file_name, format, delivered_at FROM label_files ORDER BY file_id")
    csv_ok = [f for f in files if f[2] == "csv" and "ImageID" in deliveries[f[0]][0]]
    csv_bad = [f for f in files if f[2] == "csv" and f[0] in deliveries and "ImageID" not in deliveries[f[0]][0]]
    parquet = [f for f in files if f[2] == "parquet"]
    return deliveries, csv_ok, csv_bad, parquet


def _made_up_log(spark, csv_ok, csv_bad, parquet):
    """A run log invented for the test: stopped and failed runs of real deliveries,
    an input whose last run succeeded, and an input that is not delivered."""
    t0 = dt.datetime(2026, 1, 1)
    rows = [
        ("csv_a_ok", "csv", "landing/" + csv_ok[0][1], t0, True),
        ("csv_a_stop", "csv", "landing/" + csv_ok[0][1], t0 + dt.timedelta(hours=1), None),
        ("csv_b_fail", "csv", "landing/" + csv_ok[1][1], t0, False),
        ("csv_b_fail", "csv", "landing/" + csv_ok[1][1], t0, False),
        ("typed_c", "typed", "landing/" + csv_ok[2][1], t0, None),
        ("ingest_d", "ingest", "landing/" + parquet[0][1], t0, False),
        ("typed_e", "typed", "landing/" + parquet[1][1], t0, None),
        ("csv_f_stop", "csv", "landing/" + csv_ok[3][1], t0, None),
        ("csv_f_ok", "csv", "landing/" + csv_ok[3][1], t0 + dt.timedelta(hours=2), True),
        ("audited_g", "audited", "landing/not_delivered.csv", t0, False),
    ]
    if csv_bad:
        rows.append(("csv_h", "validated", "landing/" + csv_bad[0][1], t0, False))
    return spark.createDataFrame(rows, RUN_SCHEMA)


def _expected_counts(root, deliveries, fid, fmt, variant):
    if fmt == "csv":
        names, records = deliveries[fid]
        k = names.index("ImageID")
        keys = [rec[k] if k < len(rec) and rec[k] != "" else None for rec in records]
    else:
        _, got = duck(root, f"SELECT ImageID FROM label_rows WHERE file_id = {fid}")
        keys = [r[0] for r in got]
    if variant == "csv":
        kept = [v for v in keys if not _blank(v)]
    elif variant == "typed":
        kept = [v for v in keys if v is not None and v not in NA]
    else:
        kept = [v for v in keys if v is not None]
    return len(keys), len(kept)


def test_reruns_each_stopped_input_with_its_variant(spark, tmp_path):
    root = _root("odd")
    deliveries, csv_ok, csv_bad, parquet = _pick_files(root)
    runs = _made_up_log(spark, csv_ok, csv_bad, parquet)
    out = str(tmp_path / "reruns")
    report = reruns.rerun_stopped_inputs(
        spark, runs, tables.label_files(spark, root), tables.label_lines(spark, root),
        tables.label_rows(spark, root), out, [root],
    )
    got = {r["input_path"]: r for r in report.collect()}
    by_path = {"landing/" + f[1]: f for f in csv_ok + csv_bad + parquet}
    expected_paths = {
        "landing/" + csv_ok[0][1], "landing/" + csv_ok[1][1], "landing/" + csv_ok[2][1],
        "landing/" + parquet[0][1], "landing/" + parquet[1][1], "landing/not_delivered.csv",
    } | ({"landing/" + csv_bad[0][1]} if csv_bad else set())
    assert set(got) == expected_paths

    logged_ids = {r["run_id"] for r in runs.collect()}
    for path, r in got.items():
        assert r["run_id"] not in logged_ids
        if path == "landing/not_delivered.csv":
            assert r["success"] is False and r["file_id"] is None and r["output_path"] is None
            continue
        fid, _, fmt, _ = by_path[path]
        if csv_bad and fid == csv_bad[0][0]:
            assert r["success"] is False and "ImageID" in r["error"] and r["initial_count"] is None
            continue
        read, kept = _expected_counts(root, deliveries, fid, fmt, r["variant"])
        assert r["success"] is True and r["error"] is None
        assert (r["initial_count"], r["transformed_count"], r["filtered_count"]) == (read, kept, read - kept)
        fmt_out = "csv" if r["variant"] == "csv" else "parquet"
        back = (sinks.read_csv_files(spark, r["output_path"]) if fmt_out == "csv"
                else spark.read.parquet(r["output_path"]))
        assert back.count() == kept
        if r["variant"] == "typed":
            back = pipelines.read_typed_run(spark, f"{out}/runs/typed", r["run_id"]).drop("line_no")
            assert back.count() == kept
        assert back.columns == ["ImageID", "LabelName", "Confidence"]

    assert got["landing/" + csv_ok[1][1]]["attempts"] == 1
    assert got["landing/" + csv_ok[0][1]]["state"] == "stopped"
    assert got["landing/" + csv_ok[1][1]]["state"] == "failed"

    # The latest snapshot holds the latest-delivered successful CSV rerun.
    csv_runs = [(by_path[p][3], by_path[p][0], r) for p, r in got.items()
                if r["success"] and r["variant"] == "csv"]
    last = max(csv_runs, key=lambda t: (t[0], t[1]))[2]
    latest = sinks.read_latest(spark, f"{out}/latest")
    assert latest.count() == last["transformed_count"]


def test_second_rerun_keeps_the_first(spark, tmp_path):
    root = _root("odd")
    _, csv_ok, csv_bad, parquet = _pick_files(root)
    runs = _made_up_log(spark, csv_ok, csv_bad, parquet)
    out = str(tmp_path / "reruns")
    args = (runs, tables.label_files(spark, root), tables.label_lines(spark, root), tables.label_rows(spark, root))

    def read_back(r):
        path = r["output_path"]
        return (sinks.read_csv_files(spark, path) if r["variant"] == "csv" else spark.read.parquet(path)).count()

    first = reruns.rerun_stopped_inputs(spark, *args, out, [root]).where("success").collect()
    second = reruns.rerun_stopped_inputs(spark, *args, out, [root]).collect()
    assert not {r["run_id"] for r in first} & {r["run_id"] for r in second}
    for r in first:
        assert read_back(r) == r["transformed_count"]


def test_restart_job_returns_the_candidates(spark, sf001):
    from tests.compare import assert_same_rows
    from labelsieve.plans.runlog_jobs import RESTART_STOPPED_RUNS_SQL

    assert_same_rows(reruns.restart_stopped_runs(spark, sf001), sf001, RESTART_STOPPED_RUNS_SQL)


def test_validated_rerun_with_a_failing_check_fails(spark, tmp_path):
    root = _root("odd")
    _, csv_ok, _, parquet = _pick_files(root)
    t0 = dt.datetime(2026, 1, 1)
    # A log made up for the test.
    log = [("a", "validated", "landing/" + csv_ok[0][1], t0, False), ("b", "ingest", "landing/" + csv_ok[1][1], t0, False)]
    runs = spark.createDataFrame(log, RUN_SCHEMA)
    impossible = [checks.Check(1, "expect_row_count_between", None, {"min_value": 10**9})]
    args = (runs, tables.label_files(spark, root), tables.label_lines(spark, root), tables.label_rows(spark, root))
    got = {r["variant"]: r for r in reruns.rerun_stopped_inputs(spark, *args, str(tmp_path), [root], suite=impossible).collect()}
    assert got["validated"]["success"] is False and "check" in got["validated"]["error"]
    assert spark.read.parquet(got["validated"]["output_path"]).count() == got["validated"]["transformed_count"] > 0
    assert got["ingest"]["success"] is True
