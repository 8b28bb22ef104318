"""Select the current ZIP archive for each client and day, and extract its files."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrace.dumps.deliveries import IS_CURRENT, DeliveryStore
from reeltrace.functions.unl import parse_dump_name
from reeltrace.operators.joins import lookup
from reeltrace.operators.rows import first_per_key, union_by_name
from reeltrace.sources.dump_files import CHUNK_BYTES
from reeltrace.sources.tables import FleetTables
from reeltrace.sources.zips import PIECE_COLUMNS, unpack_archives, verify_archives
from reeltrace.storage.scratch import materialize, scratch_folder

BAD_ARCHIVES = "bad_archives"

_REGISTER_SCHEMA = (
    "archive_id bigint, archive_name string, received_at timestamp_ntz, entry_count int, client_name string, "
    "dump_date date, fault string, state string"
)
_UNPACKED_SCHEMA = (
    "file_path string, archive_id bigint, piece int, is_last boolean, file_bytes binary, byte_count bigint, "
    "sha256 string"
)


def inspect_archives(archives: DataFrame) -> DataFrame:
    """Return each archive's client, dump date, entry count and validation error (``fault``), if any."""
    parsed_name = parse_dump_name(
        F.regexp_extract("archive_name", r"\A([^/\\]{12,})\.zip\z", 1)
    )
    return (
        verify_archives(archives)
        .withColumn("dump", parsed_name)
        .selectExpr(
            "* EXCEPT (dump)",
            "dump.*",
            "CASE WHEN entry_count IS NULL THEN 'corrupt' WHEN dump IS NULL THEN 'misnamed' END AS fault",
        )
    )


def with_archive_state(inspected: DataFrame) -> DataFrame:
    """Add ``state``. Among valid archives with the same name, the last received is current and the rest replaced."""
    latest_id = F.max(F.struct("received_at", "archive_id"))["archive_id"].alias(
        "latest_id"
    )
    latest_by_name = (
        inspected.where("fault IS NULL").groupBy("archive_name").agg(latest_id)
    )
    state_expr = (
        "coalesce(fault, if(archive_id = latest_id, 'current', 'replaced')) AS state"
    )
    return lookup(inspected, latest_by_name, "archive_name").selectExpr(
        *inspected.columns, state_expr
    )


def register_archives(archives: DataFrame) -> DataFrame:
    """Return every archive with its ``state``. The inspection is materialized so each archive is opened only once."""
    return with_archive_state(materialize(inspect_archives(archives)))


def unpack_current_archives(
    archives: DataFrame, registry: DataFrame, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Extract the ``archives`` marked current in ``registry``, with file paths of the form ``DUMP/entry name``.

    Other archives are skipped. Pass a materialized registry so that Spark can decide whether to broadcast it.
    """
    current = archives.join(
        registry.where(IS_CURRENT).select("archive_id"), "archive_id", "left_semi"
    )
    path_expr = "concat(left(archive_name, length(archive_name) - length('.zip')), '/', entry_name) AS file_path"
    return (
        unpack_archives(current, chunk_bytes)
        .selectExpr(path_expr, "archive_id", *PIECE_COLUMNS)
        .drop("entry_name")
    )


class ArchiveStore(DeliveryStore):
    """Store for rows ingested from archives, where a newer archive fully replaces earlier ones for the same dump.

    Rows follow ``schema``, which must include ``archive_id``. Corrupt, misnamed and outdated archives are verified and
    recorded in the registry, but their contents are never stored, even temporarily.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str = _UNPACKED_SCHEMA,
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
    ):
        super().__init__(
            spark, root, _REGISTER_SCHEMA, schema, partition_by, cluster_by
        )

    def add(
        self,
        archives: DataFrame,
        build_rows: Callable[[DataFrame], DataFrame] = lambda files: files,
    ) -> None:
        """Register new ``archives``, apply ``build_rows`` to the files of the current ones, and store the result."""
        incoming = materialize(inspect_archives(archives))
        existing = self.entries().join(
            incoming.select("archive_name").distinct(), "archive_name", "left_semi"
        )
        # For an already registered archive, its latest entry takes precedence over the new inspection result.
        precedence = "CASE WHEN state = 'replaced' THEN 1 WHEN state IS NOT NULL THEN 2 ELSE 3 END AS precedence"
        merged = union_by_name([existing, incoming]).selectExpr(
            "* EXCEPT (state)", "state AS entered_as", precedence
        )
        changes = with_archive_state(
            first_per_key(merged, "archive_id", "precedence")
        ).where("NOT state <=> entered_as")
        self.commit(
            changes,
            lambda current: build_rows(unpack_current_archives(archives, current)),
        )

    def bad_archives(self) -> DataFrame:
        """Return the quarantined archives, each with its ``fault``."""
        return self.entries().where("fault IS NOT NULL").drop("state")


def unpack_to_store(archives: DataFrame, output: str) -> DataFrame:
    """Unpack ``archives`` into the store at ``output``, and return all its files; see ``unpack_archives``."""
    store = ArchiveStore(archives.sparkSession, output)
    store.add(archives)
    return store.rows()


def archive_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each archive as corrupt, misnamed, replaced or current. Corrupt archives never fail the job."""
    registry = register_archives(FleetTables(spark, data_dir).table("dump_archives"))
    return registry.select(
        "archive_id", "archive_name", "client_name", "dump_date", "state", "entry_count"
    )


def archive_unpack(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Unpack the fleet's current archives into one store, and list the dump files with size and checksum."""
    files = unpack_to_store(
        FleetTables(spark, data_dir).table("dump_archives"),
        output or scratch_folder(spark, "unpacked"),
    )
    return files.where("is_last").select(
        "file_path", "archive_id", "byte_count", "sha256"
    )
