"""Tests for model accuracy on held-out data."""

import itertools
import math
from datetime import date, datetime, timedelta
from statistics import mean

import pytest

from reeltrace.models.copies import copy_class_model, copy_size_model
from reeltrace.models.linking import (
    candidate_pairs,
    build_recording_features,
    build_task_features,
    learned_task_linking,
    link_recordings,
)
from reeltrace.models.task_failure import (
    backtest_failures,
    score_bookings,
    task_failure_model,
)
from reeltrace.sources.tables import FleetTables
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    fetch_sql_rows,
    write_tables,
)

CUTOFF = datetime(2025, 3, 31)
AFTER_CUTOFF_FILTER = f"registered_at >= TIMESTAMP '{CUTOFF}'"
NO_HISTORY_CUTOFF = date(2000, 1, 1)


def get_outcomes_after_cutoff(data_dir):
    statuses = dict(fetch_sql_rows(data_dir, "current_jobs", "job_key, job_status"))
    tasks = fetch_sql_rows(
        data_dir,
        "current_tasks",
        "task_key, job_key",
        f"planned_start >= TIMESTAMP '{CUTOFF}'",
    )
    terminal_statuses = ("Completed", "Failed", "Aborted")
    return [
        (task, statuses[job] != "Completed")
        for task, job in tasks
        if statuses.get(job) in terminal_statuses
    ]


def test_failure_model_meets_holdout_auc_threshold(spark, medium_data, output):
    rows = task_failure_model(spark, medium_data, output).collect()
    assert_same_rows([row[:2] for row in rows], get_outcomes_after_cutoff(medium_data))
    failed_risks, completed_risks = (
        [row.risk for row in rows if row.failed == outcome] for outcome in (True, False)
    )
    assert (
        mean(
            (pos > neg) + (pos == neg) / 2
            for pos, neg in itertools.product(failed_risks, completed_risks)
        )
        >= 0.65
    )

    rescored = dict(
        score_bookings(FleetTables(spark, medium_data).tasks, output).collect()
    )
    assert all(rescored[row.task_key] == row.risk for row in rows)


def test_risk_scores_are_independent_of_holdout_labels_and_partitioning(spark, output):
    def compute_risks(holdout_status: str, num_partitions: int):
        df = spark.range(400, numPartitions=num_partitions).selectExpr(
            "id", "id AS row_seq", "string(id) AS job_id"
        )
        tasks = df.selectExpr(
            "*",
            *[f"string(id) AS {name}" for name in ("task_id", "title")],
            *[
                f"string(id % {count}) AS {name}"
                for count, name in ((3, "task_kind"), (7, "profile_name"))
            ],
            "concat(id % 5, ':0:0') AS duration_tc",
            "TIMESTAMP_NTZ '2025-03-01' AS created_at",
            "created_at + INTERVAL 1 DAY * (id div 10) AS planned_start",
        )
        status_expr = f"CASE WHEN id >= 300 THEN '{holdout_status}' WHEN id % 6 = 0 THEN 'Failed' ELSE 'Completed' END"
        jobs = df.selectExpr("*", f"{status_expr} AS job_status")
        return collect_sorted_rows(
            backtest_failures(jobs, tasks, CUTOFF.date(), output), "task_key", "risk"
        )

    assert compute_risks("Completed", 1) == compute_risks("Failed", 7)


def test_copy_size_model_meets_holdout_error_tolerance(spark, medium_data):
    rows = copy_size_model(spark, medium_data).collect()
    columns = "file_key, location_path, size_bytes"
    assert_same_rows(
        [row[:3] for row in rows],
        fetch_sql_rows(
            medium_data,
            "measured_copies",
            columns,
            f"status = 'FINALIZADO' AND {AFTER_CUTOFF_FILTER}",
        ),
    )
    assert (
        mean(
            abs(row.predicted_bytes - row.size_bytes) <= 0.25 * row.size_bytes
            for row in rows
        )
        >= 0.5
    )


def test_copy_class_model_meets_holdout_accuracy_threshold(spark, medium_data):
    rows = copy_class_model(spark, medium_data).collect()
    scoring_filter = f"registered_at IS NOT NULL AND (location_class = 'OUTRA' OR {AFTER_CUTOFF_FILTER})"
    assert_same_rows(
        [row[:3] for row in rows],
        fetch_sql_rows(
            medium_data,
            "measured_copies",
            "file_key, location_path, location_class",
            scoring_filter,
        ),
    )
    assert (
        mean(
            row.predicted_class == row.location_class
            for row in rows
            if row.location_class != "OUTRA"
        )
        >= 0.8
    )


@pytest.mark.parametrize(
    "train_before", [CUTOFF.date(), NO_HISTORY_CUTOFF], ids=["odd past", "no past"]
)
@pytest.mark.parametrize(
    ("model", "is_valid"),
    [
        (task_failure_model, lambda risk: 0 <= risk <= 1),
        (copy_size_model, lambda size: 0 < size < math.inf),
        (copy_class_model, lambda label: label in ("ALTA", "BAIXA")),
    ],
    ids=["failure", "size", "class"],
)
def test_predictions_are_valid_on_edge_case_data(
    spark, odd_data, model, is_valid, train_before
):
    rows = model(spark, odd_data, train_before=train_before).collect()
    assert rows and all(is_valid(row[-1]) for row in rows)


def test_linking_recovers_masked_task_matches(spark, medium_data, output):
    fleet = FleetTables(spark, medium_data)
    labeled_df = build_recording_features(
        fleet.files, fleet.locations, fleet.tasks
    ).where("true_task IS NOT NULL")
    masked_df = labeled_df.selectExpr(
        "* EXCEPT (true_task)", "if(true_task % 2 = 0, true_task, NULL) AS true_task"
    )
    rows = link_recordings(
        masked_df, build_task_features(fleet.tasks), output
    ).collect()
    ground_truth = dict(
        fetch_sql_rows(medium_data, "matched_recordings", "file_key, file_guid")
    )
    assert len(rows) > 200
    assert mean(row.task_key == ground_truth[row.file_key] for row in rows) >= 0.9
    assert (
        mean(row.task_key == ground_truth[row.file_key] for row in rows if row.proposed)
        >= 0.95
    )


def test_linking_returns_one_row_per_unmatched_recording(spark, odd_data):
    unmatched = fetch_sql_rows(
        odd_data, "matched_recordings", "file_key, file_name", "matched_by = 'none'"
    )
    assert_same_rows(
        learned_task_linking(spark, odd_data).select("file_key", "file_name"), unmatched
    )


def test_candidate_pairs_include_all_tasks_in_window_when_buckets_are_split(
    spark, tmp_path
):
    noon = datetime(2025, 3, 10, 12)
    offset_minutes = {1: 0, 2: 0, 3: 1, 4: -2, 5: 180, 6: -180, 7: 181}
    tasks = [
        {
            "row_seq": seq,
            "server_id": 1,
            "task_id": str(seq),
            "planned_start": noon + timedelta(minutes=offset),
        }
        for seq, offset in offset_minutes.items()
    ]
    moved = [
        {
            "row_seq": 7 + server,
            "server_id": server,
            "task_id": "x",
            "planned_start": noon,
        }
        for server in (1, 2)
    ]
    other_server_task = {
        "row_seq": 20,
        "server_id": 2,
        "task_id": "y",
        "planned_start": noon,
    }
    files = [
        {"row_seq": seq, "server_id": 1, "file_id": str(seq), "created_at": noon}
        for seq in range(5)
    ]
    tables = {
        "result_files": files,
        "result_locations": [],
        "planned_tasks": [*tasks, *moved, other_server_task],
    }
    fleet = FleetTables(spark, write_tables(tmp_path, tables))
    recordings = build_recording_features(fleet.files, fleet.locations, fleet.tasks)
    pairs = candidate_pairs(
        recordings, build_task_features(fleet.tasks), block_recordings=2
    )
    assert_same_rows(
        pairs.select("recording", "task"),
        itertools.product(range(5), [1, 2, 3, 4, 5, 6, 9]),
    )
