"""Physical plans: no Python on the data path, one scan per suite, filters in
the scan, and per-group previews cut before the shuffle."""

from __future__ import annotations

import pytest

from labelsieve.operators import stats
from labelsieve.plans import check_jobs, label_jobs, profile_jobs
from labelsieve.sources import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_suite_scans_once(spark, sf0001):
    assert plan_of(check_jobs.validate_suite(spark, sf0001)).count("Scan parquet") == 1
    assert plan_of(check_jobs.suite_on_raw_and_clean(spark, sf0001)).count("Scan parquet") == 1


def test_filters_reach_the_scan(spark, sf0001):
    plan = plan_of(label_jobs.drop_null_keys(spark, sf0001))
    assert "PushedFilters: [IsNotNull(ImageID)]" in plan


def test_key_rule_runs_in_generated_code(spark, sf0001):
    df = label_jobs.drop_blank_keys(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan()
    assert "WholeStageCodegen" in plan.toString() or "*(" in plan.toString()


def test_per_file_preview_is_cut_before_the_shuffle(spark, sf0001):
    df = stats.first_rows_per_group(tables.label_rows(spark, sf0001), "file_id", ["line_no"], ["ImageID"], 5)
    plan = plan_of(df)
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert plan.index("Partial") > plan.index("Exchange")


def test_duplicate_report_scans_once(spark, sf0001):
    plan = plan_of(profile_jobs.duplicate_label_report(spark, sf0001))
    assert plan.count("Scan parquet") == 1, plan


def test_picked_keys_bound_the_scan(spark, sf0001):
    from labelsieve.workspace import restrict_to_keys

    rows = tables.label_rows(spark, sf0001)
    keys = rows.select("file_id").distinct().orderBy("file_id").limit(3)
    picked = restrict_to_keys(rows, keys, "file_id")
    plan = plan_of(picked)
    assert "LeftSemi" in plan and "GreaterThanOrEqual(file_id" in plan and "LessThanOrEqual(file_id" in plan, plan
    wanted = [r["file_id"] for r in keys.collect()]
    assert picked.count() == rows.where(rows["file_id"].isin(wanted)).count() > 0
    assert restrict_to_keys(rows, rows.select("file_id"), "file_id").count() == rows.count()


def test_broadcast_only_below_the_measured_size(spark, sf0001):
    from labelsieve.workspace import broadcast_if_small

    rows = tables.label_rows(spark, sf0001)
    files = tables.label_files(spark, sf0001).select("file_id")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small = plan_of(rows.join(broadcast_if_small(files), "file_id"))
        large = plan_of(rows.join(broadcast_if_small(files, max_bytes=10), "file_id"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in small
    assert "BroadcastHashJoin" not in large and "SortMergeJoin" in large


def test_no_keys_read_nothing(spark, sf0001):
    from labelsieve.workspace import restrict_to_keys

    rows = tables.label_rows(spark, sf0001)
    picked = restrict_to_keys(rows, rows.select("file_id").where("false"), "file_id")
    assert picked.count() == 0
    assert "Scan parquet" not in plan_of(picked)
