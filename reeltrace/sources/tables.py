"""Schemas and readers for the fleet's tables, stored as ``TABLE.parquet`` files or folders in one data folder."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from reeltrace.errors import MissingInputError
from reeltrace.operators.rows import empty_dataframe
from reeltrace.session import tune_session
from reeltrace.sources.layouts import FILES, JOBS, LOCATIONS, TASKS
from reeltrace.storage.filesystem import Folder

# Every record table starts with these columns. "First" and "last" always refer to row_seq, the unique load order.
LINEAGE_COLUMNS = ("row_seq", "server_id", "dump_date")
_LINEAGE_SCHEMA = "row_seq bigint, server_id bigint, dump_date date"

SCHEMAS = {
    "result_files": f"{_LINEAGE_SCHEMA}, file_id string, file_name string, created_at timestamp_ntz",
    "result_locations": (
        f"{_LINEAGE_SCHEMA}, location_id string, file_size string, file_id string, registered_at timestamp_ntz, "
        "location_path string"
    ),
    "capture_jobs": (
        f"{_LINEAGE_SCHEMA}, job_id string, channel_no int, job_kind string, profile_name string, operator_code string, "
        "created_at timestamp_ntz, updated_at timestamp_ntz, priority_no int, job_status string, error_text string, "
        "dropped_frames int, is_manual boolean, frame_rate decimal(5,2), start_timecode string, "
        "timecode_source string, stop_timecode string"
    ),
    "planned_tasks": (
        f"{_LINEAGE_SCHEMA}, task_id string, channel_no int, planned_start timestamp_ntz, duration_tc string, "
        "task_kind string, job_id string, profile_name string, operator_code string, created_at timestamp_ntz, "
        "is_recurring boolean, notes string, title string"
    ),
    "dump_files": "file_path string, received_at timestamp_ntz, file_bytes binary",
    "dump_archives": "archive_id bigint, archive_name string, received_at timestamp_ntz, zip_bytes binary",
    "capture_servers": (
        "server_id bigint, client_name string, site_name string, delivery string, software_release string"
    ),
    "source_tables": "server_id bigint, table_name string, table_type string",
    "source_columns": (
        "server_id bigint, table_name string, ordinal_position int, column_name string, data_type string, "
        "max_length bigint"
    ),
    "routing_rules": "rule_id bigint, codec string, allowed_dir string",
    "server_databases": "server_id bigint, db_bytes binary",
}

# Maps each source table on the servers to the record table that stores its rows.
RECORD_TABLES = {
    FILES: "result_files",
    LOCATIONS: "result_locations",
    JOBS: "capture_jobs",
    TASKS: "planned_tasks",
}


@dataclass(frozen=True)
class Records:
    """The four record tables: a planned task starts a job, the job produces files, and a file is stored at locations.

    ``row_seq`` may be of any sortable type, so rows that were read from dump files are ordered by file and line.
    """

    files: DataFrame
    locations: DataFrame
    jobs: DataFrame
    tasks: DataFrame

    @classmethod
    def from_tables(cls, tables: dict[str, DataFrame]) -> "Records":
        """Build ``Records`` from DataFrames keyed by source table name."""
        return cls(tables[FILES], tables[LOCATIONS], tables[JOBS], tables[TASKS])

    def tables(self) -> dict[str, DataFrame]:
        """Return the four DataFrames keyed by source table name."""
        return {
            FILES: self.files,
            LOCATIONS: self.locations,
            JOBS: self.jobs,
            TASKS: self.tasks,
        }

    def where(self, condition: Column | str) -> "Records":
        """Filter each table by ``condition``."""
        return Records.from_tables(
            {name: df.where(condition) for name, df in self.tables().items()}
        )


class FleetTables:
    """Reader for the tables in a data folder. Each table is loaded lazily with its declared schema."""

    def __init__(self, spark: SparkSession, data_dir: str):
        tune_session(spark)
        self.spark = spark
        self._folder = Folder(spark, data_dir)

    def path(self, name: str) -> str:
        """Return the URI of the table ``name``."""
        return f"{self._folder.uri}/{name}.parquet"

    def has(self, name: str) -> bool:
        """Return whether the table ``name`` exists in the data folder."""
        return self._folder.has(f"{name}.parquet")

    def table(self, name: str, optional: bool = False) -> DataFrame:
        """Read the table ``name``. Return an empty DataFrame if it is missing and ``optional``."""
        if self.has(name):
            return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
        if optional:
            return empty_dataframe(self.spark, SCHEMAS[name])
        raise MissingInputError(f"there is no table {self.path(name)}")

    @cached_property
    def files(self) -> DataFrame:
        return self.table("result_files")

    @cached_property
    def locations(self) -> DataFrame:
        return self.table("result_locations")

    @cached_property
    def jobs(self) -> DataFrame:
        return self.table("capture_jobs", optional=True)

    @cached_property
    def tasks(self) -> DataFrame:
        return self.table("planned_tasks", optional=True)

    @cached_property
    def servers(self) -> DataFrame:
        return self.table("capture_servers")

    @cached_property
    def rules(self) -> DataFrame:
        return self.table("routing_rules")

    @property
    def records(self) -> Records:
        return Records(self.files, self.locations, self.jobs, self.tasks)
