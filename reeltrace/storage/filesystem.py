"""File system utilities that jobs need in addition to Spark's readers and writers."""

import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from functools import partial
from pathlib import Path
from typing import TypeVar
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from reeltrace.errors import ConfigurationError

T = TypeVar("T")

_RETRY_DELAYS_SECONDS = (0.05, 0.25)

# The URI schemes that Python tasks can open, and the Arrow equivalents of Hadoop-specific schemes.
TASK_SCHEMES = ("abfs", "abfss", "file", "gs", "hdfs", "s3", "s3a", "s3n", "viewfs")
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_LARGE_VALUE_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
    "parquet.block.size": str(32 * 1024 * 1024),
}

_filesystem_cache: dict[tuple[str, str], tuple[arrow_fs.FileSystem, str]] = {}


class Folder:
    """A folder on any file system that the session is configured for. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        folder_path = self._hadoop_path(str(path))
        self._fs = folder_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._fs.makeQualified(folder_path).toString()

    @property
    def task_uri(self) -> str:
        """The folder's ``uri``, validated for Python tasks, which use Arrow's file systems instead of the session's."""
        if self.uri.partition(":")[0] not in TASK_SCHEMES:
            supported = ", ".join(TASK_SCHEMES)
            raise ConfigurationError(
                f"tasks cannot open {self.uri}; they support the schemes {supported}"
            )
        return self.uri

    def _child(self, name: str):
        return self._hadoop_path(f"{self.uri}/{name}")

    def has(self, name: str) -> bool:
        """Return whether the file or subfolder ``name`` exists in this folder."""
        return self._fs.exists(self._child(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match ``pattern``, relative to this folder."""
        statuses = self._fs.globStatus(self._child(pattern)) or []
        return sorted(
            status.getPath().toString().removeprefix(f"{self.uri}/")
            for status in statuses
        )

    def size_of(self, name: str) -> int:
        """Return the total size in bytes of the file or subfolder ``name``."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read the file ``name`` as text. Intended for small files."""
        with closing(self._fs.open(self._child(name))) as stream:
            return stream.readAllBytes().decode()

    def create_text(self, name: str, text: str = "") -> bool:
        """Atomically create the small file ``name`` containing ``text``. Return False if it already exists."""
        temp_path = self._child(f"_{uuid.uuid4().hex}.tmp")
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(text.encode())
        return not self.has(name) and self._fs.rename(temp_path, self._child(name))

    def make_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits, and return its URI."""
        temp_dir = self._make_unique(prefix)
        self._fs.deleteOnExit(temp_dir)
        return temp_dir.toString()

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Like ``make_temporary``, but delete the subfolder when the context exits."""
        temp_dir = self._make_unique(prefix)
        try:
            yield temp_dir.toString()
        finally:
            self._fs.delete(temp_dir, True)

    def _make_unique(self, prefix: str):
        path = self._child(f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(path)
        return path


def parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer for ``rows`` that limits memory use when binary columns hold entire files.

    By default Parquet checks its buffer size only every 100 to 10,000 rows, which for such rows is many gigabytes.
    """
    has_binary_column = any(dtype == "binary" for _, dtype in rows.dtypes)
    return (
        rows.write.options(**_LARGE_VALUE_OPTIONS) if has_binary_column else rows.write
    )


def open_in_task(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a ``Folder.uri`` to an Arrow file system and path. Python tasks cannot access Hadoop file systems."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), "/" + rest.lstrip("/")
    authority = urlsplit(uri).netloc
    if (scheme, authority) not in _filesystem_cache:
        root_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
        _filesystem_cache[scheme, authority] = arrow_fs.FileSystem.from_uri(root_uri)
    filesystem, root = _filesystem_cache[scheme, authority]
    return filesystem, root.rstrip("/") + rest.removeprefix(f"//{authority}")


def mounted_path(location: str) -> Path | None:
    """Return the local path for a ``file:`` URI or a plain path, or None for any other scheme."""
    if location.startswith("file:"):
        return Path(open_in_task(location)[1])
    return None if "://" in location else Path(location).absolute()


def open_file(file: bytes | str | None) -> pa.NativeFile:
    """Open a path, a URI or raw bytes as a seekable input file. None is treated as an empty file."""
    if not isinstance(file, str):
        return pa.BufferReader(file or b"")
    local_path = mounted_path(file)
    filesystem, path = open_in_task(f"file:{local_path}" if local_path else file)
    return with_retries(partial(filesystem.open_input_file, path))


def get_access_error(operation: Callable[[], object]) -> str | None:
    """Run a file ``operation`` with retries. Return the error message if every attempt fails, otherwise None."""
    try:
        with_retries(operation)
    except OSError as error:
        return str(error)
    return None


def with_retries(operation: Callable[[], T]) -> T:
    """Run a file ``operation`` and return its result, retrying with a short backoff on ``OSError``."""
    for delay in _RETRY_DELAYS_SECONDS:
        try:
            return operation()
        except OSError:
            time.sleep(delay)
    return operation()
