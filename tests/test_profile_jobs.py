"""Delivery profiles against their reference SQL."""

from __future__ import annotations

import os

import pytest

from labelsieve.plans import profile_jobs as pj
from tests.compare import assert_same_rows

CASES = [
    (pj.class_code_profile, pj.CLASS_CODE_PROFILE_SQL),
    (pj.duplicate_label_report, pj.DUPLICATE_LABEL_REPORT_SQL),
    (pj.late_landing_report, pj.LATE_LANDING_REPORT_SQL),
    (pj.confidence_value_profile, pj.CONFIDENCE_VALUE_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(job(spark, root), root, sql)


def test_confidence_kinds(spark):
    from pyspark.sql import functions as F

    values = ["1", "0", None, "", "NA", " 1", "1\u3000", "1.0", "0.87", "true", "FALSE", "yes", "\u200b1", "-", "+1", "1e3"]
    want = ["positive", "negative", "missing", "missing", "na_token", "padded", "padded", "other_number",
            "other_number", "true_false", "true_false", "other", "other", "other", "other_number", "other_number"]
    df = spark.createDataFrame([(v,) for v in values], "Confidence string")
    got = [r[0] for r in df.select(pj.confidence_kind(F.col("Confidence"))).collect()]
    assert got == want
