"""Jobs over the run log (``etl_runs``) and the validation log (``check_results``).

Each job takes a SparkSession and the folder holding the tables. The SQL
constants state the same results for DuckDB, for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labelsieve.operators import runlog
from labelsieve.sources import tables

_RUNS = "(SELECT DISTINCT ON (run_id) * FROM etl_runs)"


def stopped_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Inputs whose most recent run stopped or failed, to be rerun (the rerun
    itself is ``labelsieve.plans.reruns.restart_stopped_runs``)."""
    return runlog.restart_candidates(tables.etl_runs(spark, root))


RESTART_STOPPED_RUNS_SQL = f"""
WITH r AS {_RUNS},
last AS (SELECT input_path, arg_max(run_id, (started_at, run_id)) AS last_run_id,
                max(started_at) AS last_started_at,
                arg_max(success, (started_at, run_id)) AS s,
                arg_max(success IS NULL, (started_at, run_id)) AS stopped,
                count(*) AS attempts
         FROM r GROUP BY input_path)
SELECT input_path, last_run_id, last_started_at,
       CASE WHEN stopped THEN 'stopped' ELSE 'failed' END AS state, attempts
FROM last WHERE stopped OR NOT s"""


def run_history_daily(spark: SparkSession, root: str) -> DataFrame:
    """Runs, outcomes and row counts per day and job variant."""
    return runlog.run_history_daily(tables.etl_runs(spark, root))


RUN_HISTORY_DAILY_SQL = f"""
SELECT CAST(started_at AS DATE) AS day, variant, count(*) AS runs,
       count(*) FILTER (WHERE success) AS succeeded,
       count(*) FILTER (WHERE NOT success) AS failed,
       count(*) FILTER (WHERE success IS NULL) AS stopped,
       CAST(coalesce(sum(initial_count), 0) AS BIGINT) AS rows_read,
       CAST(coalesce(sum(transformed_count), 0) AS BIGINT) AS rows_kept,
       CAST(coalesce(sum(filtered_count), 0) AS BIGINT) AS rows_dropped
FROM {_RUNS} GROUP BY 1, 2"""


def run_stats_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Logged runs whose counts break kept + dropped = read or read-back = kept."""
    return runlog.run_stats_issues(tables.etl_runs(spark, root))


RUN_STATS_CONSISTENCY_SQL = f"""
SELECT run_id, variant, 'counts_do_not_add_up' AS issue FROM {_RUNS}
WHERE initial_count IS NOT NULL AND transformed_count IS NOT NULL AND filtered_count IS NOT NULL
  AND transformed_count + filtered_count <> initial_count
UNION ALL
SELECT run_id, variant, 'read_back_mismatch' FROM {_RUNS}
WHERE validated_count IS NOT NULL AND transformed_count IS NOT NULL AND validated_count <> transformed_count"""


def current_latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The run whose output the latest snapshot holds, by the run log."""
    return runlog.current_latest_snapshot(tables.etl_runs(spark, root))


CURRENT_LATEST_SNAPSHOT_SQL = f"""
SELECT run_id, output_path, finished_at FROM {_RUNS} WHERE published
ORDER BY finished_at DESC NULLS LAST, run_id DESC LIMIT 1"""


def output_path_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Versioned output locations that two or more runs wrote to."""
    return runlog.output_path_collisions(tables.etl_runs(spark, root))


OUTPUT_PATH_COLLISIONS_SQL = f"""
SELECT output_path, count(*) AS runs, list_sort(list(run_id)) AS run_ids
FROM {_RUNS} GROUP BY output_path HAVING count(*) >= 2"""


def superseded_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Versioned outputs that can be deleted, since later runs have replaced them."""
    return runlog.superseded_outputs(tables.etl_runs(spark, root))


SUPERSEDED_OUTPUTS_SQL = f"""
WITH r AS {_RUNS},
marked AS (
  SELECT *, EXISTS (SELECT 1 FROM r o WHERE o.success AND o.input_path IS NOT DISTINCT FROM r.input_path
    AND o.variant IS NOT DISTINCT FROM r.variant
    AND (o.started_at > r.started_at OR (o.started_at = r.started_at AND o.run_id > r.run_id))) AS replaced
  FROM r)
SELECT output_path, count(*) AS runs, max(started_at) AS last_started_at FROM marked
WHERE output_path IS NOT NULL
  AND output_path NOT IN (SELECT output_path FROM ({CURRENT_LATEST_SNAPSHOT_SQL}) WHERE output_path IS NOT NULL)
GROUP BY output_path HAVING bool_and(replaced)"""


def validation_failures_by_check(spark: SparkSession, root: str) -> DataFrame:
    """Logged checks ranked by how often they failed."""
    return runlog.validation_failures_by_check(tables.check_results(spark, root))


VALIDATION_FAILURES_BY_CHECK_SQL = """
SELECT suite_name, "check", column_name, count(*) AS evaluations,
       count(*) FILTER (WHERE NOT success) AS failures,
       CAST(count(*) FILTER (WHERE NOT success) AS DOUBLE) / count(*) AS failure_rate,
       min(evaluated_at) FILTER (WHERE NOT success) AS first_failed_at,
       max(evaluated_at) FILTER (WHERE NOT success) AS last_failed_at
FROM (SELECT DISTINCT * FROM check_results) GROUP BY 1, 2, 3"""


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """Verdict per logged run and suite: pass, warn or fail."""
    return runlog.run_verdicts(tables.check_results(spark, root), tables.expectation_suites(spark, root))


QUALITY_GATE_SQL = """
WITH pairs AS (
  SELECT run_id, suite_name, "check", column_name, bool_or(NOT success) AS pair_failed
  FROM (SELECT DISTINCT * FROM check_results) GROUP BY 1, 2, 3, 4),
declared AS (
  SELECT suite_name, "check", column_name, bool_or(severity = 'fail') AS declared_fail
  FROM expectation_suites GROUP BY 1, 2, 3),
per_run AS (
  SELECT p.run_id, p.suite_name, count(*) AS evaluated,
         count(*) FILTER (WHERE p.pair_failed) AS failed,
         coalesce(bool_or(p.pair_failed AND coalesce(d.declared_fail, true)), false) AS blocking
  FROM pairs p LEFT JOIN declared d
    ON p.suite_name = d.suite_name AND p."check" = d."check"
   AND p.column_name IS NOT DISTINCT FROM d.column_name
  GROUP BY 1, 2)
SELECT run_id, suite_name, evaluated, failed, failed = 0 AS success,
       CASE WHEN failed = 0 THEN 'pass' WHEN blocking THEN 'fail' ELSE 'warn' END AS action
FROM per_run"""
