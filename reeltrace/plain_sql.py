"""Reference SQL implementations of the queries, used to validate their results with DuckDB.

Each statement is a file in the ``sql`` folder next to the code it validates, and reads the fleet's tables as views of
the same name. A ``${other}`` placeholder expands to the statement in ``other.sql`` as a subquery.
"""

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}
_SUBQUERY = re.compile(r"\$\{(\w+)\}")


def plain_sql(name: str) -> str:
    """Load the SQL statement ``name``, recursively expanding its subquery placeholders."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return _SUBQUERY.sub(lambda match: f"(\n{plain_sql(match[1])})", template)
