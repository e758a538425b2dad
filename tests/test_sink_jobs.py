"""Sink jobs: what is written reads back unchanged, runs stay apart, the
snapshot holds the last successful run, and the log keeps every run."""

from __future__ import annotations

import pytest

from labelsieve.plans import sink_jobs as s
from labelsieve.plans._sql import KEPT_SQL
from tests.compare import assert_same_rows

CASES = [
    (s.csv_sink, s.CSV_SINK_SQL),
    (s.parquet_sink, s.PARQUET_SINK_SQL),
    (s.csv_scan_multiline, s.CSV_SCAN_MULTILINE_SQL),
    (s.versioned_sink, s.VERSIONED_SINK_SQL),
    (s.publish_latest, s.PUBLISH_LATEST_SQL),
    (s.reconcile_counts, s.RECONCILE_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


def test_quarantine_holds_blank_keys(spark, sf001):
    from labelsieve.plans.label_jobs import QUARANTINE_MISSING_KEYS_SQL

    assert_same_rows(s.quarantine_missing_keys(spark, sf001), sf001, QUARANTINE_MISSING_KEYS_SQL)


def test_validation_log_keeps_both_runs(spark, sf001):
    rows = s.validation_log(spark, sf001).collect()
    assert sorted((r.run_seq, r.position) for r in rows) == [(q, p) for q in (1, 2) for p in range(1, 7)]
    by_run = {}
    for r in rows:
        by_run.setdefault(r.run_seq, {})[r.position] = (r.check, r.column_name, r.success)
    assert by_run[1] == by_run[2]
    assert all(r.suite_name == "labels_strict" for r in rows)
    assert KEPT_SQL


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_split_sink_writes_both_tables_in_one_pass(spark, tmp_path, scale):
    import os

    from labelsieve.operators import cleaning
    from labelsieve.sinks import files as sinks
    from labelsieve.sources import tables
    from tests.compare import duck

    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = tables.label_rows(spark, root).select("file_id", "line_no", "ImageID", "LabelName", "Confidence")
    path = str(tmp_path / "split")
    clean, held = sinks.split_sink(rows, path, cleaning.row_status("ImageID"))
    _, [(want_clean, want_all)] = duck(root, f"SELECT count(*) FILTER (WHERE {KEPT_SQL}), count(*) FROM label_rows")
    assert (clean, held) == (want_clean, want_all - want_clean)
    assert_same_rows(
        sinks.read_clean(spark, path), root,
        f"SELECT file_id, line_no, ImageID, LabelName, Confidence FROM label_rows WHERE {KEPT_SQL}",
    )
    assert sinks.read_clean(spark, path).columns == ["file_id", "line_no", "ImageID", "LabelName", "Confidence"]
    assert sinks.read_quarantine(spark, path).count() == held


def test_validation_log_appends_without_rewriting(spark, tmp_path):
    import os

    from labelsieve.operators import checks
    from labelsieve.sinks import files as sinks

    results = checks.results_frame(
        spark, [{"position": 1, "check": "expect_not_null", "column_name": "ImageID", "success": True,
                 "observed": None, "element_count": 3, "unexpected_count": 0}]
    )
    path = str(tmp_path / "log")
    sinks.append_validation_log(results, path, "run_a", "labels_strict")
    first_files = {
        os.path.join(d, f): os.path.getmtime(os.path.join(d, f))
        for d, _, fs in os.walk(path) for f in fs if f.endswith(".parquet")
    }
    sinks.append_validation_log(results, path, "run_b", "labels_strict")
    for f, mtime in first_files.items():
        assert os.path.getmtime(f) == mtime
    log = spark.read.parquet(path).collect()
    assert sorted(r["run_id"] for r in log) == ["run_a", "run_b"]
    assert all(r["evaluated_at"] is not None and r["suite_name"] == "labels_strict" for r in log)
