"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that the operators use for their own intermediate and output columns.
CONFLICTING_COLUMNS = (
    "score",
    "size",
    "row",
    "count",
    "record",
    "topic",
    "n_tokens",
    "shard",
    "found",
    "host",
    "rank",
    "digest",
)

SYLLABLES = {
    "en": "th ing er and wh ly ed sh".split(),
    "de": "sch ung ein keit ü ver tz ich".split(),
    "fr": "eau é que oi ment è aux ou".split(),
    "es": "ción ñ ado os ll ez ía mi".split(),
}


def generate_words(rng: random.Random, count: int, language: str = "en") -> list[str]:
    """Generate ``count`` synthetic words from the syllables of ``language``."""
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def create_test_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from ``rows``, adding all ``CONFLICTING_COLUMNS`` to expose column name collisions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).withColumns(
        {name: F.lit("in the way") for name in CONFLICTING_COLUMNS}
    )
