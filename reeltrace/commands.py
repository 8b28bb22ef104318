"""CLI command registry, grouped by topic, and entry points for inputs other than a data folder."""

import itertools
from collections.abc import Callable
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from reeltrace.dumps import (
    archives,
    audit,
    checks,
    coverage,
    discovery,
    lines,
    links,
    loading,
    restore,
    schemas,
)
from reeltrace.errors import ConfigurationError
from reeltrace.extract import databases, end_to_end, reconciliation, snapshots
from reeltrace.extract.lines import export_lines, export_losses
from reeltrace.extract.store import SnapshotStore
from reeltrace.jobs import changelog, live_report, reports, upserts
from reeltrace.models import copies, linking, task_failure
from reeltrace.plans import (
    capacity,
    catalog,
    copy_health,
    estimates,
    fields,
    integrity,
    kinship,
    losses,
    match_review,
    matching,
    report,
    routing,
    schedule,
)
from reeltrace.sources.databases import JdbcDatabase
from reeltrace.sources.folders import (
    as_archives,
    list_folder,
    read_archive_folder,
    read_dump_folder,
    read_listed_files,
)
from reeltrace.sources.tables import RECORD_TABLES, FleetTables, Records
from reeltrace.storage.scratch import scratch_folder
from reeltrace.storage.versions import Versions
from reeltrace.streaming import archives as archive_stream
from reeltrace.streaming import job_board, monitors
from reeltrace.streaming import report as report_stream
from reeltrace.streaming.feeds import watch
from reeltrace.streaming.inbox import Inbox

# The Spark driver connects to the JDBC sources, so long server lists are processed in batches.
_SERVERS_PER_GROUP = 256


def dump_database_files(
    spark: SparkSession, server_list: str, day: date, output: str
) -> DataFrame:
    """Snapshot the SQLite files listed in a CSV with the header ``server_id,client_name,database_path``."""
    schema = "server_id bigint, client_name string, database_path string"
    return databases.extract_embedded(
        spark.read.csv(server_list, schema, header=True, mode="FAILFAST"), day, output
    )


def pack_database_files(
    spark: SparkSession, server_list: str, day: date, output: str
) -> DataFrame:
    """Export the SQLite files listed in a CSV (see dump-database-files) to one ZIP per server."""
    return databases.hand_over(
        dump_database_files(spark, server_list, day, scratch_folder(spark, "dumps")),
        output,
    )


def pack_jdbc_databases(
    spark: SparkSession,
    server_list: str,
    day: date,
    output: str,
    connections: int = JdbcDatabase.connections,
    catalog_query: str | None = None,
    split_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Export one ZIP per JDBC source listed in a CSV with the header ``server_id,client_name,url,schema``.

    A table is read over parallel connections if it has a primary key, an index, or a split column specified as
    ``TABLE=COLUMN``. A catalog query is needed only for databases without an INFORMATION_SCHEMA.
    """
    splits = {
        table: column
        for table, _, column in (spec.partition("=") for spec in split_columns)
    }
    if not all(splits.values()):
        raise ConfigurationError("give each split column as TABLE=COLUMN")
    schema = "server_id bigint, client_name string, url string, schema string"
    servers = spark.read.csv(server_list, schema, header=True, mode="FAILFAST").fillna(
        "", "schema"
    )
    options = {
        "connections": connections,
        "catalog_query": catalog_query or JdbcDatabase.catalog_query,
    }
    sources = (
        JdbcDatabase(**row.asDict(), **options, split_columns=splits)
        for row in servers.toLocalIterator()
    )
    dumps_dir = scratch_folder(spark, "dumps")
    while batch := list(itertools.islice(sources, _SERVERS_PER_GROUP)):
        databases.extract_databases(spark, batch, day, dumps_dir)
    return databases.hand_over(SnapshotStore(spark, dumps_dir).manifest(), output)


def folder_spreadsheet(
    spark: SparkSession, folder: str, output: str, csv: bool = False
) -> DataFrame:
    """Export sorted audit workbooks or CSV files from a folder of dump files, ZIPs or both."""
    listing = list_folder(spark, folder)
    zips = as_archives(listing.where("endswith(lower(file_path), '.zip')"))
    records = audit.load_combined_records(read_listed_files(listing), zips, output)
    return (
        reports.export_report(records, output)
        if csv
        else reports.export_workbooks(records, output)
    )


def audit_folder(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Build the main report from the loose dump files in a folder, searched recursively."""
    return audit.audit_dump_files(read_dump_folder(spark, folder), output)


def audit_zips(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Build the main report from a folder of zipped dumps."""
    return audit.audit_archives(read_archive_folder(spark, folder), output)


def load_folder(
    spark: SparkSession, folder: str, output: str, by_name: bool = False
) -> DataFrame:
    """Load a folder of loose dump files into the four record tables and a quarantine table."""
    return loading.publish_tables(
        loading.load_dumps(read_dump_folder(spark, folder), by_name), output
    )


def report_version(
    spark: SparkSession, data_dir: str, run_time: datetime, output: str
) -> DataFrame:
    """Store the main report versioned by run time, and return the row count of each stored version."""
    reports.store_report_version(FleetTables(spark, data_dir).records, run_time, output)
    return reports.read_report_versions(spark, output).groupBy("run_id").count()


def merge_batch(
    spark: SparkSession, data_dir: str, number: int, output: str
) -> DataFrame:
    """Upsert a data folder containing only new rows into the stored job statuses, copy inventory and report."""
    fleet = FleetTables(spark, data_dir)
    batch = Records.from_tables(
        {
            name: fleet.table(table, optional=True)
            for name, table in RECORD_TABLES.items()
        }
    )
    upserts.merge_job_statuses(batch.jobs, f"{output}/job_statuses")
    upserts.merge_copies(batch.locations, f"{output}/copies")
    report_store = live_report.LiveReport(spark, f"{output}/audit")
    report_store.apply(batch, number)
    return report_store.read()


def score_bookings(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    """Predict the failure probability of each current task, using a model saved by task-failure-model."""
    return task_failure.score_bookings(FleetTables(spark, data_dir).tasks, model)


def list_versions(spark: SparkSession, folder: str) -> DataFrame:
    """List a stored table's version folders as live or superseded (safe to delete)."""
    versions = Versions(spark, folder)
    states = [(version.name, "live") for version in versions.live()]
    states += [(name, "superseded") for name in versions.superseded()]
    return spark.createDataFrame(states, "version string, state string")


def poll_inbox(
    spark: SparkSession, folder: str, output: str, settled_seconds: int = 60
) -> DataFrame:
    """Ingest new dump files and ZIPs from a folder, and return the file count of each poll so far."""
    inbox = Inbox(spark, folder, output)
    inbox.poll(timedelta(seconds=settled_seconds))
    return inbox.files().groupBy("offset").count().orderBy("offset")


def audit_inbox(
    spark: SparkSession, folder: str, output: str, settled_seconds: int = 60
) -> DataFrame:
    """Ingest new dump files and ZIPs from a folder, and publish the main report on all data ingested so far."""
    inbox = Inbox(spark, folder, output)
    inbox.poll(timedelta(seconds=settled_seconds))
    return reports.publish_report(inbox.records(), f"{output}/report")


def watch_report(
    spark: SparkSession, landing_dir: str, output: str, every: str | None = None
) -> DataFrame:
    """Update the main report as new files arrive in the four record tables."""
    streams = Records.from_tables(
        {
            name: watch(spark, landing_dir, table)
            for name, table in RECORD_TABLES.items()
        }
    )
    return report_stream.maintain_report(streams, output, every)


def watch_archives(
    spark: SparkSession, landing_dir: str, output: str, every: str | None = None
) -> DataFrame:
    """Load zipped dumps into the four record tables as they arrive."""
    store = archive_stream.ingest_archives(
        watch(spark, landing_dir, "dump_archives"), output, every
    )
    return archive_stream.count_ingested_rows(store)


def watch_jobs(
    spark: SparkSession, landing_dir: str, output: str, every: str | None = None
) -> DataFrame:
    """Update the job board as job rows arrive."""
    return job_board.maintain_job_board(
        watch(spark, landing_dir, "capture_jobs"), output, every
    )


def watch_routing(
    spark: SparkSession,
    landing_dir: str,
    data_dir: str,
    output: str,
    every: str | None = None,
) -> DataFrame:
    """Alert on misrouted copies as location rows arrive, using the routing rules in the data folder."""
    locations = watch(spark, landing_dir, "result_locations")
    return monitors.alert_on_misrouting(
        locations, FleetTables(spark, data_dir).rules, output, every
    )


def watch_intake(
    spark: SparkSession, landing_dir: str, output: str, every: str | None = None
) -> DataFrame:
    """Update the six-hour intake windows as location rows arrive."""
    return monitors.maintain_intake_windows(
        watch(spark, landing_dir, "result_locations"), output, every
    )


def watch_proxies(
    spark: SparkSession, landing_dir: str, output: str, every: str | None = None
) -> DataFrame:
    """Track late and missing proxy (low-quality) copies as file and location rows arrive."""
    files, locations = (
        watch(spark, landing_dir, table)
        for table in ("result_files", "result_locations")
    )
    return monitors.monitor_proxy_deadline(files, locations, output, every)


COMMANDS: dict[str, tuple[Callable[..., DataFrame], ...]] = {
    "The main report": (
        reports.recording_audit,
        reports.report_export,
        reports.report_workbooks,
        report_version,
        reports.report_versions,
        audit.dump_audit,
        audit.archive_audit,
        audit.fleet_audit,
        audit_folder,
        audit_zips,
        audit.dump_spreadsheet,
        folder_spreadsheet,
        end_to_end.export_and_audit,
        report.audit_changes,
    ),
    "The steps behind the report": (
        fields.file_keys,
        fields.planned_durations,
        fields.location_classes,
        fields.workflow_codec,
        matching.task_lookup,
        matching.recording_matches,
        report.location_pivot,
        report.recording_trail,
    ),
    "Making dumps": (
        databases.database_extract,
        databases.database_archives,
        dump_database_files,
        pack_database_files,
        pack_jdbc_databases,
        snapshots.snapshot_export,
        snapshots.snapshot_archives,
        export_lines,
        export_losses,
        catalog.catalog_inventory,
        snapshots.schema_ddl,
        catalog.schema_drift,
        catalog.position_check,
    ),
    "Reading dumps": (
        discovery.dump_discovery,
        lines.dump_rows,
        lines.dump_rejects,
        loading.dump_load,
        loading.dump_load_by_name,
        load_folder,
        restore.dump_restore,
        links.link_discovery,
        audit.misread_recordings,
        schemas.dump_schemas,
        checks.dump_input_check,
        checks.dump_width_check,
        checks.dump_line_repair,
        archives.archive_register,
        archives.archive_unpack,
        coverage.missing_dumps,
    ),
    "Lost and misrouted recordings": (
        losses.event_trace,
        reports.loss_causes,
        losses.missing_copies,
        losses.unrecorded_tasks,
        losses.stuck_jobs,
        reports.routing_audit,
        routing.relocation_plan,
        routing.misrouting_episodes,
        routing.misrouting_sources,
    ),
    "Soundness of the records": (
        reconciliation.source_reconciliation,
        integrity.orphan_locations,
        integrity.link_integrity,
        integrity.file_id_conflicts,
        integrity.path_collisions,
        copy_health.leftover_temp_files,
        copy_health.undersized_copies,
        copy_health.class_keyword_review,
        schedule.schedule_overlaps,
        schedule.duration_variance,
    ),
    "Soundness of the matching": (
        match_review.ambiguous_titles,
        match_review.match_conflicts,
        match_review.nearest_task_matches,
        estimates.frequent_file_names,
        kinship.fuzzy_title_matches,
        kinship.title_families,
        kinship.linked_recordings,
    ),
    "Totals and capacity": (
        capacity.status_rollup,
        capacity.directory_usage,
        capacity.workflow_storage_cube,
        capacity.storage_growth,
        capacity.largest_recordings,
        estimates.approx_file_counts,
        estimates.approx_size_quantiles,
    ),
    "Stored tables, batch by batch": (
        merge_batch,
        upserts.job_status_upsert,
        upserts.copy_inventory,
        live_report.audit_upsert,
        upserts.job_status_history,
        changelog.dump_changelog,
    ),
    "Streams from a landing folder": (
        poll_inbox,
        audit_inbox,
        watch_report,
        watch_archives,
        watch_jobs,
        watch_routing,
        watch_intake,
        watch_proxies,
    ),
    "The same streams, replaying a data folder": (
        report_stream.stream_recording_audit,
        archive_stream.stream_archive_ingest,
        job_board.stream_job_board,
        monitors.stream_routing_alerts,
        monitors.stream_intake_windows,
        monitors.stream_proxy_deadline,
    ),
    "Models": (
        task_failure.task_failure_model,
        score_bookings,
        copies.copy_size_model,
        copies.copy_class_model,
        linking.learned_task_linking,
    ),
    "Housekeeping": (list_versions,),
}
