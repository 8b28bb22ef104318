"""Model that predicts the failure probability of a planned recording from its booking data alone."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reeltrace.functions.quantities import timecode_seconds
from reeltrace.models.classifier import TRAIN_BEFORE, log_bin, score, train_classifier
from reeltrace.operators.joins import lookup
from reeltrace.plans.matching import COMPLETED, current_jobs, current_tasks
from reeltrace.sources.tables import FleetTables
from reeltrace.storage.scratch import materialize, scratch_folder

# No feature identifies a server or operator, so the model generalizes to new ones and these bins bound its size.
_FEATURES = {
    "kind": "task_kind",
    "preset": "profile_name",
    "time_of_day": "string(hour(planned_start) div 2)",
    "length": log_bin("duration_seconds"),
    "notice": log_bin("bigint(planned_start - created_at)"),
}


def _with_features(tasks: DataFrame, *passthrough_cols: str) -> DataFrame:
    with_duration = tasks.withColumn(
        "duration_seconds", timecode_seconds("duration_tc")
    )
    return with_duration.selectExpr(
        *passthrough_cols, *[f"{expr} AS {name}" for name, expr in _FEATURES.items()]
    )


def task_outcomes(jobs: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return the current tasks with a planned start whose job has ended, with a ``failed`` label."""
    ended_jobs = current_jobs(jobs).where(
        f"job_status IN ('{COMPLETED}', 'Failed', 'Aborted')"
    )
    outcomes = ended_jobs.selectExpr(
        "job_key", f"job_status != '{COMPLETED}' AS failed"
    )
    return lookup(
        current_tasks(tasks).where("planned_start IS NOT NULL"),
        outcomes,
        "job_key",
        "inner",
    )


def score_bookings(tasks: DataFrame, model_path: str) -> DataFrame:
    """Predict the failure ``risk`` of each current task, ended or not, using the model published at ``model_path``."""
    return score(
        _with_features(current_tasks(tasks), "task_key"),
        list(_FEATURES),
        model_path,
        "risk",
    ).drop(*_FEATURES)


def backtest_failures(
    jobs: DataFrame, tasks: DataFrame, train_before: date, output: str
) -> DataFrame:
    """Train on tasks planned before ``train_before`` and return the outcome and predicted ``risk`` of the rest."""
    train_flag_expr = f"date(planned_start) < DATE '{train_before}' AS earlier"
    examples = materialize(
        _with_features(
            task_outcomes(jobs, tasks), "task_key", "failed", train_flag_expr
        )
    )
    train_classifier(examples.where("earlier"), list(_FEATURES), "failed", output)
    return score(examples.where("NOT earlier"), list(_FEATURES), output, "risk").select(
        "task_key", "failed", "risk"
    )


def task_failure_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    train_before: date = TRAIN_BEFORE,
) -> DataFrame:
    """Return the predicted failure probability and actual outcome of tasks planned on or after ``train_before``."""
    fleet = FleetTables(spark, data_dir)
    return backtest_failures(
        fleet.jobs,
        fleet.tasks,
        train_before,
        output or scratch_folder(spark, "failure-model"),
    )
