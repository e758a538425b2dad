"""Validation and run-log jobs against their reference SQL, on the sf0.01 tables."""

from __future__ import annotations

import pytest

from labelsieve.plans import check_jobs as c
from labelsieve.plans import runlog_jobs as r
from tests.compare import assert_same_rows

CASES = [
    (c.require_columns, c.REQUIRE_COLUMNS_SQL),
    (c.expect_columns_ordered, c.EXPECT_COLUMNS_ORDERED_SQL),
    (c.expect_not_null, c.EXPECT_NOT_NULL_SQL),
    (c.expect_row_count_between, c.EXPECT_ROW_COUNT_BETWEEN_SQL),
    (c.expect_column_type, c.EXPECT_COLUMN_TYPE_SQL),
    (c.validate_suite, c.VALIDATE_SUITE_SQL),
    (c.validate_suite_per_file, c.VALIDATE_SUITE_PER_FILE_SQL),
    (c.suite_on_raw_and_clean, c.SUITE_ON_RAW_AND_CLEAN_SQL),
    (c.landing_suite_per_file, c.LANDING_SUITE_PER_FILE_SQL),
    (r.stopped_inputs, r.RESTART_STOPPED_RUNS_SQL),
    (r.run_history_daily, r.RUN_HISTORY_DAILY_SQL),
    (r.run_stats_consistency, r.RUN_STATS_CONSISTENCY_SQL),
    (r.current_latest_snapshot, r.CURRENT_LATEST_SNAPSHOT_SQL),
    (r.superseded_outputs, r.SUPERSEDED_OUTPUTS_SQL),
    (r.output_path_collisions, r.OUTPUT_PATH_COLLISIONS_SQL),
    (r.validation_failures_by_check, r.VALIDATION_FAILURES_BY_CHECK_SQL),
    (r.quality_gate, r.QUALITY_GATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, scale):
    import os

    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(job(spark, root), root, sql)
