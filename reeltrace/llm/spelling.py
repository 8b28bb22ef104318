"""Group spelling variants at edit distance 1 using a permuterm index.

Each word is suffixed with a terminator and expanded into all its rotations. The rotation of ``x c y`` that ends in the
character ``c`` is ``y $ x c``, and dropping that character leaves the prefix ``y $ x``. In sorted order, that prefix's
range contains the word with ``c`` deleted, whose rotation is the prefix itself, followed by the words with any
character in that position. A range has at most one word per character of the alphabet, and a single scan gives each
word its neighbour count and most frequent neighbour in the range, without enumerating pairs.
"""

import hashlib
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reeltrace.errors import ConfigurationError
from reeltrace.llm.corpus import ascii_lower
from reeltrace.operators.joins import lookup
from reeltrace.operators.rows import spread
from reeltrace.storage.scratch import materialize

WORD = r"[A-Za-zÀ-ÿ]+"
TERMINATOR = "\0"

MIN_LENGTH = 5
MIN_COUNT = 3
DOMINANCE_RATIO = 2

# What was dropped from a rotation to form its prefix. Deleting either letter of a doubled pair gives the same word, so
# only the first counts as an insertion.
_NOTHING, _LETTER, _REPEATED_LETTER = range(3)

_ROTATION_SCHEMA = pa.schema(
    {"prefix": pa.string(), "skipped": pa.int8(), "id": pa.int64()}
)
_BATCH_ROWS = 20_000
_BLOCK_CHARACTERS = 32


def word_occurrences(docs: DataFrame, pattern: str = WORD) -> DataFrame:
    """Return one ``(doc_id, word)`` row per match of ``pattern`` in the full text, after ASCII lowercasing.

    Null and empty texts produce no rows. Rows with null or duplicate ids are kept, and other columns are ignored.
    """
    words = F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(pattern), 0)
    return docs.select("doc_id", F.explode(words).alias("word"))


def group_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    dominance: float = DOMINANCE_RATIO,
) -> DataFrame:
    """Map each ``word`` with at least ``min_length`` code points and ``min_count`` occurrences to a canonical spelling.

    ``n`` is the word's frequency and ``n_near`` is its number of neighbours, meaning words that differ by one inserted,
    deleted or substituted code point. ``form`` is the most frequent neighbour, with ties broken by code point order,
    provided its frequency ``form_n`` is at least ``dominance`` times ``n``; otherwise both are null. ``root`` is the
    canonical spelling, found by following ``form`` transitively.

    Null words and words containing ``TERMINATOR`` are ignored. The cost per word is linear in its length. Other columns
    are ignored, and empty input produces an empty result.
    """
    if dominance <= 1:
        raise ConfigurationError(
            "dominance must be above 1, or two words could each be the form of the other"
        )
    eligible = occurrences.where(
        (F.length("word") >= min_length) & ~F.col("word").contains(TERMINATOR)
    )
    counts = materialize(
        eligible.groupBy("word")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= min_count)
    )
    # Assign ids in order of preference, so the minimum id identifies the preferred spelling.
    vocabulary = materialize(
        counts.orderBy(F.desc("n"), "word").withColumn(
            "id", F.monotonically_increasing_id()
        )
    )

    words = vocabulary.join(_find_neighbours(vocabulary), "id", "left").fillna(
        0, "n_near"
    )
    candidates = vocabulary.selectExpr("id AS best", "struct(id, word, n) AS offer")
    words = lookup(words, candidates, "best", salt_nulls_by="id")
    form = F.when(F.col("offer.n") >= dominance * F.col("n"), F.col("offer"))
    words = materialize(words.select("id", "word", "n", "n_near", form.alias("form")))
    return words.join(_resolve_roots(words), "id", "left").selectExpr(
        "word",
        "form.word AS form",
        "coalesce(root, word) AS root",
        "n",
        "n_near",
        "form.n AS form_n",
    )


def _find_neighbours(vocabulary: DataFrame) -> DataFrame:
    """For each ``id`` with neighbours, return their count (``n_near``) and the minimum id, self included (``best``)."""
    rotations = spread(vocabulary.select("id", "word"), "id").mapInArrow(
        _generate_rotation_batches, from_arrow_schema(_ROTATION_SCHEMA)
    )
    prefix_window = Window.partitionBy("prefix")
    skipped = F.col("skipped")
    prefix_stats = rotations.select(
        "id",
        "skipped",
        F.min("id").over(prefix_window).alias("best"),
        F.count_if(skipped == _NOTHING).over(prefix_window).alias("shorter"),
        F.count_if(skipped == _LETTER).over(prefix_window).alias("insertions"),
        F.count_if(skipped != _NOTHING).over(prefix_window).alias("longer"),
    )
    count_sql = f"CASE skipped WHEN {_NOTHING} THEN insertions WHEN {_LETTER} THEN longer - 1 + shorter ELSE longer - 1 END"
    matches = prefix_stats.withColumn("near", F.expr(count_sql)).where("near > 0")
    return matches.groupBy("id").agg(
        F.sum("near").alias("n_near"), F.min("best").alias("best")
    )


def _resolve_roots(words: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each ``id`` with a non-null ``form`` by pointer jumping.

    Frequencies grow geometrically along a chain, and each iteration halves the chain's length.
    """
    pointers = words.where("form IS NOT NULL").selectExpr(
        "id", "form.id AS root_id", "form.word AS root"
    )
    while True:
        next_hops = pointers.selectExpr(
            "id AS root_id", "root_id AS next_id", "root AS next_root"
        )
        joined = materialize(lookup(pointers, next_hops, "root_id"))
        if joined.where("next_id IS NOT NULL").isEmpty():
            return joined.select("id", "root")
        pointers = joined.selectExpr(
            "id",
            "coalesce(next_id, root_id) AS root_id",
            "coalesce(next_root, root) AS root",
        )


def _generate_rotation_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    words = (
        pair
        for batch in batches
        for pair in zip(*batch.to_pydict().values(), strict=True)
    )
    rows = itertools.chain.from_iterable(itertools.starmap(_generate_rotations, words))
    while columns := list(zip(*itertools.islice(rows, _BATCH_ROWS), strict=True)):
        yield pa.record_batch(columns, schema=_ROTATION_SCHEMA)


def _generate_rotations(word_id: int, word: str) -> Iterator[tuple[str, int, int]]:
    """Yield each rotation under its two prefix keys: the full rotation, and the rotation without its last character."""
    prefixes = _prefix_keys(word)
    suffixes = [
        f"{suffix[::-1]}{TERMINATOR}" for suffix in reversed(_prefix_keys(word[::-1]))
    ]
    yield suffixes[0], _NOTHING, word_id
    for i, (prev_char, char) in enumerate(itertools.pairwise(TERMINATOR + word)):
        yield suffixes[i + 1] + prefixes[i + 1], _NOTHING, word_id
        yield suffixes[i + 1] + prefixes[i], (
            _REPEATED_LETTER if char == prev_char else _LETTER
        ), word_id


def _prefix_keys(word: str) -> list[str]:
    """Return a key for every prefix of ``word``, shortest first.

    The full blocks of a long prefix are replaced by a chained hash one block long. Without this, the rotations of a
    million-character word would take a terabyte.
    """
    keys, digest = [], ""
    for start in range(0, len(word) + 1, _BLOCK_CHARACTERS):
        if start:
            hash_input = digest + word[start - _BLOCK_CHARACTERS : start]
            digest = hashlib.sha256(hash_input.encode()).hexdigest()[:_BLOCK_CHARACTERS]
        keys += [
            digest + word[start:end]
            for end in range(start, min(start + _BLOCK_CHARACTERS, len(word) + 1))
        ]
    return keys
