"""The command line runs a cleaning run and reports it as JSON."""

from __future__ import annotations

import json

import pytest

from labelsieve import cli

# A small delivery made up for the test: a padded key, a whitespace-only key,
# an empty key, an NA token and a quoted field holding a comma and a line break.
ROWS = [
    "ImageID,LabelName,Confidence",
    "000a1249af2bc5f0,/m/04bcr3,1",
    " 000a1249af2bc5f1 ,/m/0dzct,0",
    "\t,/m/01g317,1",
    ",/m/09j2d,1",
    "NA,/m/0jbk,1",
    '0013ea5d5e6d7d2a,"/m/0a,b\nc",1',
]


@pytest.fixture()
def delivery(tmp_path):
    path = tmp_path / "in" / "labels.csv"
    path.parent.mkdir()
    path.write_text("\n".join(ROWS) + "\n", encoding="utf-8")
    return str(path)


@pytest.mark.parametrize(
    "variant,kept",
    [("csv", 4), ("ingest", 5), ("typed", 4), ("audited", 5), ("validated", 5)],
)
def test_each_variant_reports_its_counts(spark, tmp_path, capsys, delivery, variant, kept):
    status = cli.main([variant, delivery, str(tmp_path / "out")], spark=spark)
    report = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert status == 0 and report["success"] is True
    stats = report["statistics"]
    assert (stats["initial_count"], stats["transformed_count"], stats["filtered_count"]) == (6, kept, 6 - kept)


def test_missing_key_column_fails_with_status_1(spark, tmp_path, capsys):
    path = tmp_path / "in" / "no_key.csv"
    path.parent.mkdir()
    path.write_text("imageid,LabelName\nabc,/m/0\n", encoding="utf-8")
    status = cli.main(["csv", str(path), str(tmp_path / "out")], spark=spark)
    report = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert status == 1 and report["success"] is False and "ImageID" in report["error"]


def test_module_entry_shows_usage():
    import os
    import subprocess
    import sys

    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run(
        [sys.executable, "-m", "labelsieve", "--help"], cwd=repo, capture_output=True, text=True, timeout=120
    )
    assert done.returncode == 0
    assert "csv" in done.stdout and "validated" in done.stdout
