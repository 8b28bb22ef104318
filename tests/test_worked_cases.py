"""Tests of analyses on small synthetic fleets against hand-computed results, including ties and boundary cases."""

from datetime import date, datetime, timedelta

import pytest

from reeltrace.jobs.reports import loss_causes
from reeltrace.plans.capacity import storage_growth
from reeltrace.plans.losses import stuck_jobs
from reeltrace.plans.match_review import nearest_task_matches
from reeltrace.plans.routing import misrouting_episodes, relocation_plan
from reeltrace.sources.tables import RECORD_TABLES
from tests.support import assert_same_rows, write_tables

RULES = [
    {"rule_id": 2, "codec": "MXF", "allowed_dir": "/master/"},
    {"rule_id": 1, "codec": "MXF", "allowed_dir": "/Vault/"},
    {"rule_id": 3, "codec": "MP4", "allowed_dir": "/proxy/"},
]


def table(columns: str, *rows: tuple) -> list[dict]:
    """Build row dicts, defaulting to row_seq in input order, server 1 and a fixed dump date."""
    records = (dict(zip(columns.split(), row, strict=True)) for row in rows)
    return [
        {"row_seq": seq, "server_id": 1, "dump_date": date(2025, 3, 10)} | row
        for seq, row in enumerate(records)
    ]


def make_march_datetime(day: int, hour: int = 0) -> datetime:
    return datetime(2025, 3, day, hour)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, **tables: list[dict]):
        input_tables = (
            dict.fromkeys(RECORD_TABLES.values(), [])
            | {"routing_rules": RULES}
            | tables
        )
        return query(spark, write_tables(tmp_path, input_tables))

    return run_query


def test_classifies_all_eight_loss_causes(run):
    tasks = [
        ("a", None, "A"),
        ("b", "unknown", "B"),
        ("c", "redone", "C"),
        ("d", "done", "Shared"),
        ("e", "done", "E"),
    ]
    tasks += [
        ("f", "done", "F"),
        ("g", "done", "G"),
        ("h", "done", "H"),
        ("i", " DONE", "shared.mxf"),
    ]
    copies = [
        ("g", "/master/g.mxf"),
        ("g", "/lost/g.mxf"),
        ("h", "/proxy/h.mp4"),
        *[("i", "/master/i.mxf")] * 2,
    ]
    jobs = [("done", "Completed"), ("redone", "Completed"), ("redone", "completed")]
    causes_df = run(
        loss_causes,
        planned_tasks=table("task_id job_id title", *tasks),
        capture_jobs=table("job_id job_status", *jobs),
        result_files=table(
            "file_id file_name",
            ("c", "c"),
            ("f", "f.mxf"),
            ("g", "g"),
            ("h", "h"),
            ("i", "SHARED"),
        ),
        result_locations=table("file_id location_path", *copies),
    )
    assert_same_rows(
        causes_df.select("task_key", "recordings", "copies", "cause"),
        [
            ("a", 0, 0, "no_job"),
            ("b", 0, 0, "no_job"),
            ("c", 1, 0, "job_not_completed"),
            ("d", 0, 0, "title_taken"),
            ("e", 0, 0, "no_file"),
            ("f", 1, 0, "no_copy"),
            ("g", 1, 2, "misrouted"),
            ("h", 1, 1, "no_high_quality"),
            ("i", 1, 1, "none"),
        ],
    )


def test_relocation_prefers_most_used_dir_on_server_then_lowest_rule_id(run):
    copies = [
        (1, "a", "/lost/a.mxf"),
        (1, "a", "\\MASTER\\a.mxf"),
        (2, "b", "/lost/b.mxf"),
        (3, "c", "/low/c.mxf"),
        (3, "c", "/master/c.mxf"),
        (3, "d", "/vault/d.mxf"),
    ]
    plan_df = run(
        relocation_plan,
        result_locations=table("server_id file_id location_path", *copies),
    )
    assert_same_rows(
        plan_df.select("location_path", "target_dir", "already_placed"),
        [
            ("/lost/a.mxf", "/master/", True),
            ("/lost/b.mxf", "/Vault/", False),
            ("/low/c.mxf", "/Vault/", False),
        ],
    )


def test_jobs_are_stuck_if_idle_three_calendar_days_as_of_latest_server_dump(run):
    jobs = table(
        "job_id job_status created_at updated_at",
        ("three", "Running", None, make_march_datetime(9, 23)),
        ("two", "Running", make_march_datetime(1), make_march_datetime(10)),
        ("never updated", "Scheduled", make_march_datetime(2), None),
        ("timeless", "Running", None, None),
        ("misspelt", "running", make_march_datetime(1), None),
        ("finished", "Running", make_march_datetime(1), None),
        ("finished", "Completed", make_march_datetime(1), None),
    )
    stuck_df = run(
        stuck_jobs,
        capture_jobs=[
            *jobs,
            {"row_seq": -1, "server_id": 1, "dump_date": date(2025, 3, 12)},
        ],
        planned_tasks=table("title job_id", ("news", "THREE")),
        result_files=table(
            "file_id file_name", ("a", "news.mxf"), ("b", "News"), ("B", "news")
        ),
    )
    assert_same_rows(
        stuck_df,
        [("three", 1, "Running", 3, 2), ("never updated", 1, "Scheduled", 10, 0)],
    )


def test_day_without_misrouted_copies_ends_episode(run):
    copies = [
        ("a", "/lost/1.mxf", make_march_datetime(1, 23)),
        ("a", "/lost/2.mxf", make_march_datetime(2)),
        ("b", "/master/b.mxf", make_march_datetime(2)),
        ("b", "/lost/b.avi", make_march_datetime(2)),
        ("c", "/master/c.mxf", make_march_datetime(3)),
        ("d", "/lost/d.mxf", make_march_datetime(3)),
        ("d", "/lost/d.mxf", make_march_datetime(4)),
        ("e", "/lost/e.mp4", make_march_datetime(6)),
        ("f", "/lost/f.mxf", None),
    ]
    episodes_df = run(
        misrouting_episodes,
        result_locations=table("file_id location_path registered_at", *copies),
    )
    assert_same_rows(
        episodes_df.selectExpr(
            "day(first_day)",
            "day(last_day)",
            "misrouted_copies",
            "judged_copies",
            "files",
        ),
        [(1, 2, 2, 3, 1), (4, 4, 1, 1, 1), (6, 6, 1, 1, 1)],
    )


def test_matches_nearest_task_on_same_server_within_one_day_breaking_ties_by_latest_row(
    run,
):
    noon = make_march_datetime(10, 12)
    tasks = [
        (1, "after", "tie", make_march_datetime(10, 13), None),
        (1, "before", "tie", make_march_datetime(10, 11), "done"),
        (2, "elsewhere", "tie", noon, None),
        (1, "on the bound", "bound", make_march_datetime(9, 12), None),
        (
            1,
            "beyond",
            "far",
            make_march_datetime(11, 12) + timedelta(seconds=1),
            "done",
        ),
    ]
    files = [
        ("1", "tie", noon),
        ("2", "bound", noon),
        ("3", "far", noon),
        ("4", "tie", None),
        ("5", "untitled", noon),
    ]
    matches_df = run(
        nearest_task_matches,
        planned_tasks=table("server_id task_id title planned_start job_id", *tasks),
        capture_jobs=table("job_id job_status", ("done", "Completed")),
        result_files=table("file_id file_name created_at", *files),
    )
    assert_same_rows(
        matches_df.drop("planned_start"),
        [
            ("1", "before", "FINALIZADO", "PENDENTE"),
            ("2", "on the bound", "PENDENTE", "PENDENTE"),
            ("3", None, "DESCONHECIDO", "FINALIZADO"),
            ("4", None, "DESCONHECIDO", "PENDENTE"),
        ],
    )


def test_storage_growth_uses_seven_day_rolling_window_and_deduplicates_copies(run):
    copies = [
        (1, "a", "p", "999", make_march_datetime(1)),
        (1, "a", "p", "100", make_march_datetime(1)),
        (1, "b", "p", "20", make_march_datetime(7)),
        (1, "c", "p", "-1", make_march_datetime(8)),
        (1, "d", "p", "5000", None),
        (2, "e", "p", "3", make_march_datetime(1)),
        (3, "f", "p", "4", make_march_datetime(1)),
    ]
    growth_df = run(
        storage_growth,
        result_locations=table(
            "server_id file_id location_path file_size registered_at", *copies
        ),
        capture_servers=table("server_id site_name", (1, "north"), (2, None)),
    )
    assert_same_rows(
        growth_df,
        [
            ("north", date(2025, 3, 1), 1, 100.0, 100.0, 100.0),
            ("north", date(2025, 3, 7), 1, 20.0, 120.0, 120.0),
            ("north", date(2025, 3, 8), 1, -1.0, 19.0, 119.0),
            (None, date(2025, 3, 1), 2, 7.0, 7.0, 7.0),
        ],
    )
