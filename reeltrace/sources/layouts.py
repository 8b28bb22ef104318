"""The four capture server tables that the audit reads, and the positions of the columns it uses."""

from typing import NamedTuple

FILES = "JobResultFiles"
LOCATIONS = "JobResultFileLocations"
JOBS = "Jobs"
TASKS = "PlannedTasks"


class ColumnBinding(NamedTuple):
    """A column's zero-based position in the standard layout, its source name on the server, and its target name."""

    position: int
    source_name: str
    name: str


# The columns that the audit selects from each table.
LAYOUTS = {
    FILES: (
        ColumnBinding(0, "Id", "file_id"),
        ColumnBinding(1, "FileName", "file_name"),
    ),
    LOCATIONS: (
        ColumnBinding(1, "FileSize", "file_size"),
        ColumnBinding(2, "JobResultFileId", "file_id"),
        ColumnBinding(4, "Location", "location_path"),
    ),
    JOBS: (
        ColumnBinding(0, "Id", "job_id"),
        ColumnBinding(8, "JobStatus", "job_status"),
        ColumnBinding(13, "StartTimecode", "start_timecode"),
        ColumnBinding(15, "StopTimecode", "stop_timecode"),
    ),
    TASKS: (
        ColumnBinding(0, "Id", "task_id"),
        ColumnBinding(3, "DurationTC", "duration_tc"),
        ColumnBinding(5, "JobId", "job_id"),
        ColumnBinding(11, "Title", "title"),
    ),
}

# The position of each table's free-text field (name, path, error text, title), which may contain unescaped delimiters.
FREE_TEXT_POSITIONS = {FILES: 1, LOCATIONS: 4, JOBS: 9, TASKS: 11}

BOUND_COLUMNS = tuple(
    dict.fromkeys(binding.name for bindings in LAYOUTS.values() for binding in bindings)
)
