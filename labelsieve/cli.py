"""Command line for the path-based cleaning runs.

    python -m labelsieve csv       INPUT OUTPUT_ROOT   # blank keys dropped, versioned CSV + latest
    python -m labelsieve ingest    INPUT OUTPUT_PATH   # NULL keys dropped, Parquet overwritten
    python -m labelsieve typed     INPUT OUTPUT_ROOT   # typed, NA keys dropped, reconciled
    python -m labelsieve audited   INPUT OUTPUT_ROOT   # versioned ingest, read-back audit
    python -m labelsieve validated INPUT OUTPUT_ROOT   # versioned ingest, strict suite, logged

On a cluster, submit this file with the package shipped alongside, so that
``spark-submit`` supplies the cluster settings:

    spark-submit --py-files labelsieve.zip labelsieve/cli.py csv INPUT OUTPUT_ROOT

The run report is printed as one JSON object; the exit status is 0 when the
run succeeded and 1 when it failed.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from labelsieve.plans import file_runs

RUNS = {
    "csv": file_runs.csv_file_etl,
    "ingest": file_runs.ingest_csv_file,
    "typed": file_runs.typed_csv_file_etl,
    "audited": file_runs.audited_csv_file_ingest,
    "validated": file_runs.validated_csv_file_ingest,
}


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="labelsieve", description="Clean a delivered CSV label file with Spark.")
    parser.add_argument("variant", choices=sorted(RUNS), help="which cleaning run to do")
    parser.add_argument("input", help="CSV file, or folder of CSV files sharing one header")
    parser.add_argument("output", help="output root (output path for ingest)")
    parser.add_argument("--key", default=file_runs.KEY, help="key column whose missing values drop a row")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one cleaning run and print its report; returns the exit status."""
    args = parse_args(argv)
    session = spark or SparkSession.builder.appName(f"labelsieve-{args.variant}").getOrCreate()
    report = RUNS[args.variant](session, args.input, args.output, key=args.key)
    print(json.dumps(report.as_dict(), default=str))
    return 0 if report.success else 1


if __name__ == "__main__":
    sys.exit(main())
