"""Column functions to classify, normalise and parse the paths of stored copies."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from reeltrace.functions.base import all_of, any_of, column_function, case_when
from reeltrace.functions.text import normalize_key, strip

HIGH, LOW, OTHER = "ALTA", "BAIXA", "OUTRA"

# Path keywords that determine a copy's quality class. The first matching rule applies.
CLASS_RULES = (
    (LOW, any_of, ("mam", "proxy", "baixa", "low")),
    (HIGH, any_of, ("alta", "clean", "master", "mxf")),
    (HIGH, all_of, ("mp4", "live")),
)

# Directory names that identify a workflow, and file extensions that identify a codec.
WORKFLOWS = ("Ingest", "Clip", "Live")
CODECS = ("MP4", "MXF")

# The extension of a file that is still being written.
TEMPORARY_EXTENSION = ".riptmp"


def _classify(has_keyword: Callable[[str], Column], rules: tuple) -> Column:
    return case_when(
        [
            (combine(map(has_keyword, keywords)), label)
            for label, combine, keywords in rules
        ],
        OTHER,
    )


def _has_suffix(path: Column, suffix: str) -> Column:
    return F.lower(F.substring(strip(path), -len(suffix), len(suffix))) == suffix


@column_function
def location_class(path: Column, rules: tuple = CLASS_RULES) -> Column:
    """Classify a path as high, low or other quality by substring match, so ``workflow`` matches ``low``."""
    return _classify(F.lower(path).contains, rules)


@column_function
def whole_word_class(path: Column, rules: tuple = CLASS_RULES) -> Column:
    """Classify a path's quality using only whole-word keyword matches."""
    words = F.concat(
        F.lit(" "), F.regexp_replace(F.lower(path), "[^a-z0-9]+", " "), F.lit(" ")
    )
    return _classify(lambda keyword: words.contains(f" {keyword} "), rules)


@column_function
def workflow(path: Column) -> Column:
    """Extract the workflow from the leftmost directory whose full name matches one of ``WORKFLOWS``."""
    workflow_pattern = "|".join(WORKFLOWS).lower()
    directory = F.regexp_extract(
        normalize_key(path), rf"(?:\A|[\\/])({workflow_pattern})[\\/]", 1
    )
    return F.coalesce(F.nullif(F.initcap(directory), F.lit("")), F.lit(OTHER))


@column_function
def codec(path: Column) -> Column:
    """Infer the codec from the file's last extension, ignoring directory names."""
    return case_when(
        [(_has_suffix(path, f".{name.lower()}"), name) for name in CODECS], OTHER
    )


@column_function
def is_temporary(path: Column) -> Column:
    """Check whether the path refers to a capture file that was never finalised."""
    return _has_suffix(path, TEMPORARY_EXTENSION)


@column_function
def fold_path(path: Column) -> Column:
    """Normalise a path for Windows-style comparison: lowercase, with backslash separators."""
    return F.replace(F.lower(path), F.lit("/"), F.lit("\\"))


@column_function
def path_key(path: Column) -> Column:
    """Normalise and trim a path into a key that identifies its storage location."""
    return strip(fold_path(path))


@column_function
def directories(path: Column) -> Column:
    """Return a path's non-empty directory segments in lowercase, starting with the host."""
    segments = F.split(fold_path(path), r"\\")
    return F.array_remove(F.slice(segments, 1, F.size(segments) - 1), "")
