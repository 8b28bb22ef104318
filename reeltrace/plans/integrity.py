"""Checks for referential integrity violations and key conflicts that the report silently ignores."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrace.functions.paths import path_key
from reeltrace.functions.quantities import size_bytes
from reeltrace.functions.text import clean_name, embedded_guid, normalize_key
from reeltrace.operators.joins import lookup
from reeltrace.operators.rows import computed_once, union_by_name
from reeltrace.plans.copies import keyed_locations
from reeltrace.plans.report import known_file_keys
from reeltrace.sources.tables import FleetTables, Records
from reeltrace.storage.scratch import materialize

# Link name -> (source role, target role). Each role is a key column; source keys are looked up in the target.
FOREIGN_KEY_LINKS = {
    "file_to_location": ("file", "located_file"),
    "location_to_file": ("located_file", "file"),
    "file_to_task": ("named_task", "task"),
    "task_to_job": ("planned_job", "job"),
    "job_to_task": ("job", "planned_job"),
}


def find_orphan_locations(files: DataFrame, locations: DataFrame) -> DataFrame:
    """Aggregate locations with no matching file row by file id. All null ids are grouped into one row."""
    orphans = lookup(
        keyed_locations(locations),
        known_file_keys(files),
        "file_key",
        "left_anti",
        salt_nulls_by="row_seq",
    )
    return orphans.groupBy("file_key").agg(
        F.count("*").alias("location_rows"),
        F.count_distinct("location_path").alias("paths"),
        F.max(size_bytes("file_size")).alias("max_bytes"),
        F.expr(
            "min_by(location_path, nvl2(location_path, row_seq, NULL)) AS first_path"
        ),
        F.max("dump_date").alias("last_dump"),
    )


def check_referential_integrity(records: Records) -> DataFrame:
    """Count checked rows, null keys and broken references per server for each of ``FOREIGN_KEY_LINKS``.

    All ids are counted in one shuffle by key and server, with one counter per key column, so the five links share a
    single join.
    """

    def unpivot_keys(df: DataFrame, **keys_by_role: Column) -> DataFrame:
        entries = [
            F.struct(F.lit(role).alias("role"), key.alias("key"))
            for role, key in keys_by_role.items()
        ]
        return df.select("server_id", F.inline(F.array(*entries)))

    key_rows = union_by_name(
        [
            unpivot_keys(
                records.files,
                file=normalize_key("file_id"),
                named_task=embedded_guid("file_name"),
            ),
            unpivot_keys(records.locations, located_file=normalize_key("file_id")),
            unpivot_keys(
                records.tasks,
                task=normalize_key("task_id"),
                planned_job=normalize_key("job_id"),
            ),
            unpivot_keys(records.jobs, job=normalize_key("job_id")),
        ]
    ).where("role != 'named_task' OR key IS NOT NULL")
    roles = sorted({role for link in FOREIGN_KEY_LINKS.values() for role in link})
    key_counts = materialize(
        key_rows.groupBy("key", "server_id").agg(
            *[F.expr(f"count_if(role = '{role}') AS {role}") for role in roles]
        )
    )
    key_presence = key_counts.groupBy("key").agg(
        *[F.expr(f"max({role}) > 0 AS is_{role}") for role in roles]
    )
    link_metrics = [F.expr(f"""named_struct(
                'link_name', '{name}',
                'checked', sum({source}),
                'null_keys', sum(if(key IS NULL, {source}, 0)),
                'broken', sum(if(NOT is_{target}, {source}, 0))
            )""") for name, (source, target) in FOREIGN_KEY_LINKS.items()]
    per_server = (
        lookup(key_counts, key_presence, "key")
        .groupBy("server_id")
        .agg(F.array(*link_metrics).alias("scores"))
    )
    return per_server.select("server_id", F.inline_outer("scores"))


def find_file_id_conflicts(files: DataFrame) -> DataFrame:
    """Return file ids with multiple cleaned names or servers, and the name the report keeps after deduplication."""
    return (
        files.where("file_id IS NOT NULL")
        .groupBy(normalize_key("file_id").alias("file_key"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(clean_name("file_name")).alias("names"),
            F.count_distinct("server_id").alias("servers"),
            F.min_by("file_name", "row_seq").alias("kept_name"),
            F.max_by("file_name", "row_seq").alias("last_name"),
        )
        .where("names > 1 OR servers > 1")
    )


def file_path_references(locations: DataFrame) -> DataFrame:
    """Return location rows that have a file id and a non-empty path, adding ``file_key`` and ``path_key``."""
    keyed = keyed_locations(locations.where("file_id IS NOT NULL"))
    return computed_once(
        keyed.withColumn("path_key", path_key("location_path")), "path_key"
    ).where("path_key != ''")


def find_path_collisions(locations: DataFrame) -> DataFrame:
    """Return paths referenced by multiple files, with the most recently registered file as ``surviving_key``."""
    refs = file_path_references(locations)
    # Nearly every path has one file. Filter those out with a cheap min/max comparison before the distinct counts.
    collisions = (
        refs.groupBy("path_key")
        .agg(F.expr("min(file_key) != max(file_key) AS contested"))
        .where("contested")
    )
    return (
        lookup(refs, collisions, "path_key", "left_semi")
        .groupBy("path_key")
        .agg(
            F.count_distinct("file_key").alias("files"),
            F.count_distinct("server_id").alias("servers"),
            F.max_by("file_key", F.struct("registered_at", "row_seq")).alias(
                "surviving_key"
            ),
            F.max("registered_at").alias("last_registered"),
        )
    )


def orphan_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored media with no matching file record."""
    fleet = FleetTables(spark, data_dir)
    return find_orphan_locations(fleet.files, fleet.locations)


def link_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count broken references between files, locations, tasks and jobs, per server."""
    return check_referential_integrity(FleetTables(spark, data_dir).records)


def file_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report file ids that were reused or cloned."""
    return find_file_id_conflicts(FleetTables(spark, data_dir).files)


def path_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report paths where a later recording probably overwrote an earlier one."""
    return find_path_collisions(FleetTables(spark, data_dir).locations)
