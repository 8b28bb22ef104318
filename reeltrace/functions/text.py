"""Column functions that build normalized join keys for files, tasks and jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reeltrace.functions.base import column_function

# Unicode whitespace, plus the separator control characters U+001C to U+001F.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Media file extensions used by the capture servers, in the order they are removed from a name.
MEDIA_EXTENSIONS = (".mp4", ".mxf", ".mov", ".avi", ".riptmp")

# Matches a lowercase GUID: groups of 8, 4, 4, 4 and 12 hexadecimal digits.
GUID = "[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"


@column_function
def strip(text: Column) -> Column:
    """Strip all leading and trailing whitespace; Spark's ``trim`` only removes plain spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


@column_function
def normalize_key(text: Column) -> Column:
    """Lowercase and strip an ID for matching. Nulls are preserved, and a blank ID becomes an empty string."""
    return strip(F.lower(text))


@column_function
def clean_name(name: Column, extensions: tuple[str, ...] = MEDIA_EXTENSIONS) -> Column:
    """Normalize a file name or title for matching: lowercase it, remove media extensions and strip whitespace.

    Extensions are removed in order and from any position, because files still being written have several. As a result,
    both ``my.movie.mp4`` and the title ``my.movie`` become ``myie``. Null becomes an empty string.
    """
    cleaned = F.lower(name)
    for extension in extensions:
        cleaned = F.replace(cleaned, F.lit(extension))
    return F.coalesce(strip(cleaned), F.lit(""))


@column_function
def embedded_guid(text: Column) -> Column:
    """Extract the first GUID found anywhere in ``text``, lowercased. Return null if there is none."""
    return F.regexp_substr(F.lower(text), F.lit(GUID))
