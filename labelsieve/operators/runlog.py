"""Questions over the run log and the validation log.

Run reports can be logged twice (same run id, identical rows) and check rows
can repeat exactly, so each question first removes copies. All questions are
grouped aggregates; the ones that pick "the latest run" use ``max`` over a
struct instead of a window, so the pick is a partial aggregate that never
gathers one key's rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelsieve.workspace import broadcast_if_small


def _one():
    return F.lit(1)


def unique_runs(runs: DataFrame) -> DataFrame:
    """One row per run id (copies of a report are identical)."""
    return runs.dropDuplicates(["run_id"])


def restart_candidates(runs: DataFrame, with_variant: bool = False) -> DataFrame:
    """Inputs whose most recent run stopped (success NULL) or failed.

    Most recent is the latest started_at, ties broken by the greatest run_id.
    Columns: input_path, last_run_id, last_started_at, state, attempts, and
    with ``with_variant`` also the last run's variant.
    """
    last = unique_runs(runs).groupBy("input_path").agg(
        F.max(F.struct("started_at", "run_id", "success", "variant")).alias("last"),
        F.count(_one()).alias("attempts"),
    )
    extra = [F.col("last.variant").alias("variant")] if with_variant else []
    return last.where(F.coalesce(F.col("last.success"), F.lit(False)) == F.lit(False)).select(
        "input_path",
        F.col("last.run_id").alias("last_run_id"),
        F.col("last.started_at").alias("last_started_at"),
        F.when(F.col("last.success").isNull(), "stopped").otherwise("failed").alias("state"),
        "attempts",
        *extra,
    )


def run_history_daily(runs: DataFrame) -> DataFrame:
    """Per calendar day of started_at and variant: runs, outcomes and row sums."""
    s = F.col("success")

    def total(c: str):
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    return (
        unique_runs(runs)
        .withColumn("day", F.to_date("started_at"))
        .groupBy("day", "variant")
        .agg(
            F.count(_one()).alias("runs"),
            F.count_if(s).alias("succeeded"),
            F.count_if(~s).alias("failed"),
            F.count_if(s.isNull()).alias("stopped"),
            total("initial_count").alias("rows_read"),
            total("transformed_count").alias("rows_kept"),
            total("filtered_count").alias("rows_dropped"),
        )
    )


def run_stats_issues(runs: DataFrame) -> DataFrame:
    """Runs whose logged counts break the report's laws, one row per issue."""
    i, t, f, v = (F.col(c) for c in ("initial_count", "transformed_count", "filtered_count", "validated_count"))
    bad_sum = i.isNotNull() & t.isNotNull() & f.isNotNull() & (t + f != i)
    bad_read_back = v.isNotNull() & t.isNotNull() & (v != t)
    issues = F.array_compact(
        F.array(F.when(bad_sum, F.lit("counts_do_not_add_up")), F.when(bad_read_back, F.lit("read_back_mismatch")))
    )
    return unique_runs(runs).select("run_id", "variant", F.explode(issues).alias("issue"))


def current_latest_snapshot(runs: DataFrame) -> DataFrame:
    """The published run the latest snapshot holds: latest finished_at, then
    greatest run_id. No row when nothing was published."""
    best = (
        unique_runs(runs)
        .where(F.col("published"))
        .agg(F.max(F.struct("finished_at", "run_id", "output_path")).alias("b"))
    )
    return best.where(F.col("b").isNotNull()).select(
        F.col("b.run_id").alias("run_id"),
        F.col("b.output_path").alias("output_path"),
        F.col("b.finished_at").alias("finished_at"),
    )


def output_path_collisions(runs: DataFrame) -> DataFrame:
    """Output locations written by two or more runs, with their run ids sorted.

    Locations are counted first with a partial aggregate; only the colliding
    ones gather their run ids.
    """
    u = unique_runs(runs).select("output_path", "run_id")
    shared = u.groupBy("output_path").agg(F.count(_one()).alias("runs")).where(F.col("runs") >= 2)
    ids = u.join(shared.select("output_path"), "output_path", "left_semi").groupBy("output_path").agg(
        F.sort_array(F.collect_list("run_id")).alias("run_ids")
    )
    return shared.join(ids, "output_path")


def superseded_outputs(runs: DataFrame) -> DataFrame:
    """Output locations that later successful runs have replaced, with their
    number of runs and the latest start.

    A run is superseded by a successful one of the same input and variant that
    started later (or, at the same time, has a greater run id). A location counts
    only if all runs that wrote to it are superseded and the latest snapshot does
    not hold it.
    """
    u = unique_runs(runs).withColumn("at", F.struct("started_at", "run_id"))
    newest = u.where("success").groupBy("input_path", "variant").agg(F.max("at").alias("newest")).alias("n")
    same = F.col("u.input_path").eqNullSafe(F.col("n.input_path")) & F.col("u.variant").eqNullSafe(F.col("n.variant"))
    replaced = F.coalesce(F.col("at") < F.col("newest"), F.lit(False))
    outputs = (
        u.alias("u").join(newest, same, "left").where("output_path is not null").groupBy("output_path")
        .agg(F.count(_one()).alias("runs"), F.max("started_at").alias("last_started_at"), F.bool_and(replaced).alias("replaced"))
    )
    return outputs.where("replaced").drop("replaced").join(
        current_latest_snapshot(runs).select("output_path"), "output_path", "left_anti")


def validation_failures_by_check(results: DataFrame) -> DataFrame:
    """Per suite, check and column: evaluations, failures, failure rate and the
    first and last failure times."""
    failed = ~F.col("success")
    return (
        results.distinct()
        .groupBy("suite_name", "check", "column_name")
        .agg(
            F.count(_one()).alias("evaluations"),
            F.count_if(failed).alias("failures"),
            F.min(F.when(failed, F.col("evaluated_at"))).alias("first_failed_at"),
            F.max(F.when(failed, F.col("evaluated_at"))).alias("last_failed_at"),
        )
        .withColumn("failure_rate", (F.col("failures") / F.col("evaluations")).cast("double"))
        .select(
            "suite_name",
            "check",
            "column_name",
            "evaluations",
            "failures",
            "failure_rate",
            "first_failed_at",
            "last_failed_at",
        )
    )


def run_verdicts(results: DataFrame, suites: DataFrame) -> DataFrame:
    """Verdict per run and suite from logged check results.

    evaluated: distinct (check, column) pairs logged; failed: pairs that failed
    in some row; action: 'pass', 'fail' when a failed pair is declared with
    severity fail or not declared at all, else 'warn'.
    """
    # Exact repeats change neither the pairs nor whether one failed, so the
    # grouping itself removes them without a separate de-duplicating shuffle.
    pairs = results.groupBy("run_id", "suite_name", "check", "column_name").agg(
        F.bool_or(~F.col("success")).alias("pair_failed")
    )
    declared = suites.groupBy("suite_name", "check", "column_name").agg(
        F.bool_or(F.col("severity") == "fail").alias("declared_fail")
    )
    d = broadcast_if_small(declared).alias("d")
    joined = pairs.alias("p").join(
        d,
        (F.col("p.suite_name") == F.col("d.suite_name"))
        & (F.col("p.check") == F.col("d.check"))
        & F.col("p.column_name").eqNullSafe(F.col("d.column_name")),
        "left",
    )
    blocking = F.col("p.pair_failed") & F.coalesce(F.col("d.declared_fail"), F.lit(True))
    per_run = joined.groupBy(F.col("p.run_id").alias("run_id"), F.col("p.suite_name").alias("suite_name")).agg(
        F.count(_one()).alias("evaluated"),
        F.count_if(F.col("p.pair_failed")).alias("failed"),
        F.bool_or(blocking).alias("_blocking"),
    )
    return per_run.select(
        "run_id",
        "suite_name",
        "evaluated",
        "failed",
        (F.col("failed") == 0).alias("success"),
        F.when(F.col("failed") == 0, "pass").when(F.col("_blocking"), "fail").otherwise("warn").alias("action"),
    )
