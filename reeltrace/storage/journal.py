"""An append-only log of small entries, in which the latest entry is found without a directory listing."""

import bisect
import json

from pyspark.sql import SparkSession

from reeltrace.errors import ConcurrentWriteError
from reeltrace.storage.filesystem import Folder


class Journal:
    """A log of JSON values in files numbered consecutively from 1. Each entry is immutable and written atomically."""

    def __init__(self, spark: SparkSession, root: str):
        self._folder = Folder(spark, root)

    def length(self) -> int:
        """Return the number of entries, using an exponential search with O(log n) file lookups."""
        upper_bound = 1
        while self._folder.has(str(upper_bound)):
            upper_bound *= 2
        search_range = range(upper_bound // 2 + 1, upper_bound)
        return upper_bound // 2 + bisect.bisect_left(
            search_range, True, key=lambda n: not self._folder.has(str(n))
        )

    def entry(self, number: int, default: object = None) -> object:
        """Return the value of entry ``number``, or ``default`` if ``number`` is 0."""
        return json.loads(self._folder.read_text(str(number))) if number else default

    def last(self, default: object = None) -> object:
        """Return the latest value, or ``default`` if the journal is empty."""
        return self.entry(self.length(), default)

    def write(self, number: int, value: object) -> None:
        """Append entry ``number``, which must follow the last one the caller saw. Fail if another run wrote it first."""
        if not self._folder.create_text(str(number), json.dumps(value)):
            raise ConcurrentWriteError(
                f"another run has written to {self._folder.uri}; run this one again"
            )
