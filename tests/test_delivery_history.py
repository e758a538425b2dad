"""Label history, delivery monitoring, repaired ingest and cleaned CSV files."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from labelsieve.plans import delivery_monitor as monitor
from labelsieve.plans import label_history as history
from labelsieve.plans import repaired_deliveries as repaired
from labelsieve.sources import tables
from tests.compare import assert_same_rows, rows_of
from tests.test_delivery_jobs import _delivery, _python_deliveries, _root
from tests.test_pipelines import _blank

CASES = [
    (history.label_history, history.LABEL_HISTORY_SQL),
    (monitor.delivery_status, monitor.DELIVERY_STATUS_SQL),
    (monitor.delivery_drift, monitor.DELIVERY_DRIFT_SQL),
    (repaired.repaired_ingest, repaired.REPAIRED_INGEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert assert_same_rows(job(spark, root), root, sql) > 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cleaned_files_keep_everything_else(spark, scale):
    root, want = _root(scale), []
    for fid, (names, records) in _python_deliveries(root).items():
        if "ImageID" in names:
            k = names.index("ImageID")
            kept = [names, *[r for r in records if k < len(r) and not _blank(r[k])]]
            want += [(fid, i, tuple(r)) for i, r in enumerate(kept)]
    _, got = rows_of(repaired.cleaned_csv_files(spark, root))
    assert sorted(got) == sorted(want)


def test_cleaning_a_cleaned_file_changes_nothing(spark, tmp_path):
    """Made-up deliveries, the first large enough for several parts."""
    files, lines = _delivery(spark, ["﻿ImageID,b", "x,ImageID,ImageID", "a", 'ImageID'], [
        [], ['1,2', '1,a,b,c,"d\n,e"', '1,"",2', '""', '"q ""r""",s'], ["1"], ['"k\nl"', '" "', "m"]])
    lines = lines.unionByName(spark.range(1, 20_001).selectExpr("0L as file_id", "id as line_no", "concat(if(id % 10 = 0, ' ', string(id)), ',x') as text"))

    def cleaned(files, lines, name):
        run = repaired.write_cleaned_files(files, lines, str(tmp_path / name), [])
        return sorted(rows_of(repaired.read_cleaned_files(spark, str(tmp_path / name), run))[1])

    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        once = cleaned(files, lines, "once")
    finally:
        spark.conf.unset(setting)
    assert [r for r in once if r[0]] == [
        (1, 0, ("x", "ImageID", "ImageID")), (1, 1, ("1", "2")), (1, 2, ("1", "a", "b", "c", "d\n,e")), (1, 3, ('q "r"', "s")),
        (3, 0, ("ImageID",)), (3, 1, ("k\nl",)), (3, 2, ("m",))]
    assert [r[2][0] for r in once if not r[0]] == ["ImageID", *[str(i) for i in range(1, 20_001) if i % 10]]
    quoted = lambda fields: ",".join('"' + f.replace('"', '""') + '"' for f in fields)
    again = spark.createDataFrame([(i, n, quoted(f)) for i, n, f in once if n], "file_id long, line_no long, text string")
    assert cleaned(files, again, "twice") == once


DAY = dt.datetime(2026, 1, 1)


def test_history_in_any_order_and_restored(spark):
    """Made-up labels of one image, delivered on four days."""
    schema = "ImageID string, LabelName string, delivered_at timestamp_ntz, file_id long, line_no long, Confidence string"
    on = lambda day, file, value: spark.createDataFrame([("a", "x", DAY + dt.timedelta(day), file, 1, value)], schema)
    parts = [on(0, 1, "1"), on(1, 2, None), on(2, 3, None), on(3, 4, "1"), on(3, 5, "0")]
    one, other = history.merge_history(*parts), history.merge_history(history.merge_history(parts[4], parts[2], parts[0]), parts[3], parts[1], parts[1])
    versions = lambda h: [tuple(r) for r in history.label_versions(h).orderBy("valid_from").collect()]
    days = [DAY + dt.timedelta(i) for i in range(4)]
    assert versions(one) == versions(other) == [
        ("a", "x", "1", 1, days[0], days[1]), ("a", "x", None, 2, days[1], days[3]), ("a", "x", "0", 5, days[3], None)]
    assert [tuple(r) for r in history.labels_at(one, days[2]).collect()] == [("a", "x", None, 3)]
    assert history.labels_at(one, DAY - dt.timedelta(1)).count() == 0


def test_repairing_twice_changes_no_value(spark, tmp_path):
    root = _root("odd")
    files, lines, rows = tables.label_files(spark, root), tables.label_lines(spark, root), tables.label_rows(spark, root)
    counts = repaired.ingest_repaired(files, lines, rows, str(tmp_path / "a"))
    assert counts["read"] == counts["kept"] + counts["dropped"] and counts["repaired"] > 0
    as_rows = spark.read.parquet(str(tmp_path / "a"))
    assert repaired.ingest_repaired(files.selectExpr("file_id", "'parquet' as format", "header", "line_sep"), lines.limit(0), as_rows, str(tmp_path / "b")) == {
        "read": counts["kept"], "kept": counts["kept"], "dropped": 0, "repaired": 0}
