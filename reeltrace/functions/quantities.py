"""Column functions that parse stored sizes and durations and format them as report labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reeltrace.functions.base import column_function
from reeltrace.functions.text import WHITE_SPACE

BYTES_PER_GB = 1024**3
SECONDS_PER_DAY = 86_400

# Planned durations of a billion days or more are treated as invalid.
MAX_SECONDS = 8.64e13

# Spark's cast also accepts "7d", "NaN" and "0x1p3", so validate strings against this pattern first.
_DECIMAL = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_PLANNED_TIMECODE = rf"\A *+{_DECIMAL}(?: *+[:;] *+{_DECIMAL}){{2,3}} *+\z"
_DOTTED_SECONDS = r"\A((?:[^:;]*+[:;]){2}[^:;.]*+)\.([^:;.]*+)[^:;]*+\z"
_CLOCK_TIMECODE = r"\A[0-9]{2}(?:[:;][0-9]{2}){3}\z"


@column_function
def size_bytes(text: Column) -> Column:
    """Parse a size string as a double. Return 0 for null, overflow, or anything but a plain decimal number."""
    parsed = F.when(text.rlike(rf"\A\s*+{_DECIMAL}\s*+\z"), text.try_cast("double"))
    return F.when((parsed > float("-inf")) & (parsed < float("inf")), parsed).otherwise(
        0.0
    )


@column_function
def size_label(size: Column) -> Column:
    """Format a byte count as ``75,20 GB``, rounding half to even. Only null and zero return ``0 GB``."""
    gigabytes = F.format_string("%.2f GB", F.bround(size / BYTES_PER_GB, 2))
    return F.when(size != 0, F.translate(gigabytes, ".", ",")).otherwise("0 GB")


def _timecode_parts_to_seconds(timecode: Column) -> Column:
    parts = F.split(timecode, "[:;]")
    hours, minutes, seconds, hundredths = (
        F.get(parts, index).try_cast("double") for index in range(4)
    )
    return (
        hours * 3600 + minutes * 60 + seconds + F.coalesce(hundredths / 100, F.lit(0.0))
    )


@column_function
def timecode_seconds(timecode: Column) -> Column:
    """Convert a planned duration, ``h:m:s`` or ``h:m:s:f``, to seconds. Return 0 for invalid input.

    Both ``:`` and ``;`` are separators, and parts have no upper limit. The fourth part is hundredths of a second at any
    frame rate. A dot in the last of three parts is treated as another separator, so ``00:00:01.5`` is 1.05 seconds.
    """
    normalized = F.translate(timecode, WHITE_SPACE, " " * len(WHITE_SPACE))
    seconds = _timecode_parts_to_seconds(
        F.regexp_extract(
            F.regexp_replace(normalized, _DOTTED_SECONDS, "$1:$2"), _PLANNED_TIMECODE, 0
        )
    )
    return F.when(F.abs(seconds) < MAX_SECONDS, F.bround(seconds, 6)).otherwise(0.0)


@column_function
def clock_seconds(timecode: Column) -> Column:
    """Convert a job's start or stop time of day to seconds. Return null unless it is exactly ``hh:mm:ss:ff``."""
    return _timecode_parts_to_seconds(F.regexp_extract(timecode, _CLOCK_TIMECODE, 0))


@column_function
def duration_label(seconds: Column) -> Column:
    """Format seconds as ``2 horas e 5 min``, ``5 min`` or ``7 seg``. Negative durations wrap modulo one hour."""
    total_seconds = F.coalesce(F.rint(seconds).cast("long"), F.lit(0))
    hours = F.floor(total_seconds / 3600)
    minutes = F.floor(F.pmod(total_seconds, 3600) / 60)
    minutes_text = F.when(minutes > 0, F.concat(minutes, F.lit(" min")))
    hours_text = F.concat(hours, F.when(hours == 1, " hora").otherwise(" horas"))
    return F.coalesce(
        F.when(hours > 0, F.concat_ws(" e ", hours_text, minutes_text)),
        minutes_text,
        F.concat(F.pmod(total_seconds, 60), F.lit(" seg")),
    )


@column_function
def epoch_seconds(moment: Column) -> Column:
    """Convert a ``timestamp_ntz`` to exact decimal epoch seconds, independent of the session time zone."""
    return (moment - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast(
        "decimal(21,6)"
    )
