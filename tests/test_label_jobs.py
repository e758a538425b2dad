"""Label-row jobs against their reference SQL, on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from labelsieve.plans import label_jobs as j
from labelsieve.plans._sql import KEPT_SQL
from tests.compare import assert_same_rows

CASES = [
    (j.row_count, j.ROW_COUNT_SQL),
    (j.null_count, j.NULL_COUNT_SQL),
    (j.filter_stats, j.FILTER_STATS_SQL),
    (j.filter_stats_per_file, j.FILTER_STATS_PER_FILE_SQL),
    (j.filter_stats_by_source_month, j.FILTER_STATS_BY_SOURCE_MONTH_SQL),
    (j.null_count_per_column, j.NULL_COUNT_PER_COLUMN_SQL),
    (j.normalize_na, j.NORMALIZE_NA_SQL),
    (j.drop_null_keys, j.DROP_NULL_KEYS_SQL),
    (j.drop_blank_keys, j.DROP_BLANK_KEYS_SQL),
    (j.drop_na_keys, j.DROP_NA_KEYS_SQL),
    (j.filter_variant_disagreement, j.FILTER_VARIANT_DISAGREEMENT_SQL),
    (j.missing_key_breakdown, j.MISSING_KEY_BREAKDOWN_SQL),
    (j.untrimmed_key_audit, j.UNTRIMMED_KEY_AUDIT_SQL),
    (j.na_token_census, j.NA_TOKEN_CENSUS_SQL),
    (j.quarantine_missing_keys_rows, j.QUARANTINE_MISSING_KEYS_SQL),
    (j.parquet_scan, j.PARQUET_SCAN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, scale):
    import os

    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(job(spark, root), root, sql)


def test_preview_in_file_order(spark, sf001):
    assert_same_rows(j.preview(spark, sf001), sf001, j.PREVIEW_SQL, ordered=True)


def test_approx_distinct_within_tolerance(spark, sf001):
    from tests.compare import duck

    got = {r["file_id"]: r["distinct_images"] for r in j.approx_distinct_images(spark, sf001).collect()}
    _, exact = duck(
        sf001,
        "SELECT file_id, count(DISTINCT CASE WHEN " + KEPT_SQL + " THEN ImageID END) FROM label_rows "
        "GROUP BY ROLLUP (file_id)",
    )
    assert len(got) == len(exact)
    for fid, n in exact:
        est = got[fid]
        assert abs(est - n) <= 0.05 * n, (fid, est, n)
