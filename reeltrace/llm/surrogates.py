"""Pseudonymize PII with keyed, format-preserving surrogates, using only built-in Spark operators.

An *entity* is a kind and a canonical value, such as a number's digits or a lowercased address or name. Each entity maps
to one surrogate across the corpus, so its mentions stay consistent. Candidates are generated from an HMAC of the entity
and checked for collisions with all real values and other surrogates, so distinct entities remain distinct.
"""

import hashlib
import hmac
import itertools
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrace.errors import ConfigurationError
from reeltrace.functions.base import interleave, bind_once
from reeltrace.llm.corpus import typed_literal, read_table
from reeltrace.llm.entities import EntityDetector
from reeltrace.operators.joins import lookup
from reeltrace.operators.rows import first_per_key, empty_dataframe, union_by_name
from reeltrace.storage.scratch import materialize

KEY_SETTING = "spark.reeltrace.surrogates.secret"

# Each character is replaced from the first alphabet that contains it, preserving script, case and pronounceability.
_VOWELS = ("aeiou", "áàâãäéèêíóôõöúü", "аеиоуыэюя", "αεηιουω")
_LETTER_CLASSES = (
    *_VOWELS,
    "bcdfghjklmnpqrstvwxyz",
    "бвгдзклмнпрстфхцчш",
    "βγδθκλμνπρστφχ",
)
_ALPHABETS = (
    string.digits,
    *_LETTER_CLASSES,
    *(letters.upper() for letters in _LETTER_CLASSES),
)
_HEX_ALPHABETS = (string.digits, "abcdef", "ABCDEF")
_INITIALS = (
    string.ascii_uppercase,
    "АБВГДЕЖЗИКЛМНОПРСТУФХЭЮЯ",
    "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΦΧ",
)

# Suffixes preserved in the surrogate: top-level domains and gendered surname endings.
_PRESERVED_SUFFIX_PATTERNS = {
    "email": r"\.\p{L}+$",
    "surname": r"(?<=..)(?:[ое]ва?|ина?|ск(?:ий|ая)|sk[ia]|ov[aá]?|ος|ου|ης)$",
}

# Entity kinds whose canonical form ignores punctuation and case, respectively.
_PUNCTUATED_KINDS = ("card", "iban", "mac", "national_id", "phone")
_CASE_INSENSITIVE_KINDS = ("email", "ipv6", "mac", "surname")

ATTEMPTS_PER_PASS = 4

# A nearly exhausted value space cannot yield unique surrogates, so add a character after this many attempts.
ATTEMPTS_PER_LENGTH = 16


def replace_entities(
    docs: DataFrame, key: bytes, detector: EntityDetector = EntityDetector()
) -> DataFrame:
    """Replace entities in ``docs(doc_id, text)`` with surrogates, adding ``n_entities`` and ``replacements``.

    ``replacements`` lists the ``kind`` and ``surrogate`` of each replaced part in order; originals are not returned.
    Numbers keep their punctuation and addresses their format. Cards keep their first digit and IBANs their country
    code, and both get valid check digits. Given names and initials map to another of the same script and gender through
    a keyed cyclic permutation of their list. An unlisted name whose title indicates gender gets an unused name from
    that list, or a hyphenated name once the list is exhausted. Output is deterministic for a given ``key`` and corpus.
    Values derived from the key appear in query plans, so treat event logs as being as sensitive as the key.

    Texts without entities, including null and empty texts, pass through unchanged without a shuffle. Texts are never
    truncated. Each row is rewritten independently, regardless of its ID. Other columns are dropped, and empty input
    produces empty output.
    """
    texts = docs.select("doc_id", "text")
    has_entities = detector.finds_any(F.col("text"))
    matched = texts.where(has_entities).withColumn(
        "pattern", detector.pattern_for(F.col("text"))
    )
    segmented = materialize(
        matched.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.split("text", F.col("pattern")).alias("gaps"),
            F.transform(
                F.regexp_extract_all("text", F.col("pattern"), 0), detector.parts
            ).alias("mentions"),
        )
    )
    parts = (
        segmented.select("row", F.posexplode("mentions").alias("mention", "parts"))
        .select("row", "mention", F.posexplode("parts").alias("place", "part"))
        .select("row", "mention", "place", "part.*")
        .withColumn("value", _canonicalize(F.col("kind"), F.col("surface")))
    )
    pii_parts = parts.where("kind IS NOT NULL")
    entities = pii_parts.groupBy("kind", "value").agg(
        F.min("name_list").alias("name_list")
    )
    surrogate_mapping = assign_surrogates(entities, key, detector)
    replaced = lookup(pii_parts, surrogate_mapping, ["kind", "value"])
    replaced = replaced.withColumn(
        "surface",
        _apply_surface_format(F.col("kind"), F.col("surface"), F.col("surrogate")),
    )

    rewritten = segmented.join(
        _collect_replacements(union_by_name([replaced, parts.where("kind IS NULL")])),
        "row",
    ).select(
        "doc_id",
        interleave(F.col("gaps"), F.col("fillings")).alias("text"),
        "replacements",
    )
    unchanged = texts.where(~has_entities).withColumn("replacements", F.array())
    return rewritten.unionByName(unchanged).select(
        "doc_id",
        "text",
        F.size("replacements").cast("long").alias("n_entities"),
        "replacements",
    )


def assign_surrogates(
    entities: DataFrame, key: bytes, detector: EntityDetector = EntityDetector()
) -> DataFrame:
    """Assign each of the distinct ``entities(kind, value)`` a ``surrogate`` that is unique within its kind.

    Each entity takes its first candidate that is neither a real value nor already assigned. On a collision, the
    smallest value wins and the others retry. Entities with a ``name_list`` sample from that list in ``detector``.
    """
    entities = materialize(
        union_by_name(
            [entities, empty_dataframe(entities.sparkSession, "name_list string")]
        )
    )
    name_mapping = typed_literal(
        _build_given_name_mapping(key, detector), "map<string, string>"
    )
    mapped_name = F.when(
        F.col("kind") == "given_name", F.try_element_at(name_mapping, "value")
    )
    assigned = [
        entities.select("kind", "value", mapped_name.alias("surrogate")).dropna()
    ]
    pending = entities.where(mapped_name.isNull())
    candidate = _generate_candidate(key, detector)
    for first_attempt in itertools.count(0, ATTEMPTS_PER_PASS):
        if pending.isEmpty():
            return union_by_name(assigned)
        attempts = F.explode(
            F.sequence(
                F.lit(first_attempt), F.lit(first_attempt + ATTEMPTS_PER_PASS - 1)
            )
        )
        candidates = materialize(
            pending.withColumn("attempt", attempts).withColumn("surrogate", candidate)
        )
        used = union_by_name(
            [entities.withColumn("surrogate", F.col("value")), *assigned]
        ).select("kind", "surrogate")
        proposals = first_per_key(
            candidates.join(used, ["kind", "surrogate"], "left_anti"),
            ["kind", "value"],
            "attempt",
        )
        assigned.append(
            materialize(
                proposals.groupBy("kind", "surrogate").agg(
                    F.min("value").alias("value")
                )
            )
        )
        pending = materialize(
            pending.join(assigned[-1], ["kind", "value"], "left_anti")
        )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents with their PII replaced by surrogates.

    The key is read from the session's ``KEY_SETTING``. It defaults to a digest of the original texts, which is
    deterministic and can only be computed from the full corpus. Set a key to get consistent surrogates across corpora.
    """
    docs = read_table(spark, data_dir, "documents")
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        hash_sums = [
            F.sum(F.xxhash64(F.lit(salt), "text").cast("decimal(38, 0)"))
            for salt in range(2)
        ]
        key = " ".join(map(str, docs.agg(*hash_sums).first()))
    return replace_entities(docs, key.encode())


def _canonicalize(kind: Column, surface: Column) -> Column:
    stripped = F.when(
        kind.isin(*_PUNCTUATED_KINDS), F.regexp_replace(surface, r"\P{Alnum}", "")
    ).otherwise(surface)
    return F.when(
        kind.isin(*_CASE_INSENSITIVE_KINDS, "given_name"), F.lower(stripped)
    ).otherwise(stripped)


def _apply_surface_format(kind: Column, surface: Column, surrogate: Column) -> Column:
    """Apply the punctuation and casing of the original ``surface`` form to a canonical ``surrogate``."""
    punctuated = interleave(
        F.split(surface, r"\p{Alnum}"), _split_characters(surrogate)
    )
    formatted = F.when(kind.isin(*_PUNCTUATED_KINDS), punctuated).otherwise(surrogate)
    cased = F.zip_with(
        _split_characters(surface),
        _split_characters(formatted),
        lambda old, new: F.when(old != F.lower(old), F.upper(new)).otherwise(new),
    )
    capitalised = F.array_join(
        F.transform(F.split(surrogate, "-"), lambda name: F.initcap(name)), "-"
    )
    name = F.when(surface == F.upper(surface), F.upper(surrogate)).otherwise(
        capitalised
    )
    return (
        F.when(kind == "given_name", name)
        .when(kind.isin(*_CASE_INSENSITIVE_KINDS), F.array_join(cased, ""))
        .otherwise(formatted)
    )


def _collect_replacements(parts: DataFrame) -> DataFrame:
    """Aggregate each text's rewritten mentions (``fillings``) and ``replacements`` into ordered arrays."""
    mentions = parts.repartition("row").groupBy("row", "mention")
    mentions = mentions.agg(
        F.expr("sort_array(collect_list(struct(place, kind, surface))) AS parts")
    )
    texts = mentions.groupBy("row").agg(
        F.expr("sort_array(collect_list(struct(mention, parts))).parts AS mentions")
    )
    pii_parts_sql = "filter(flatten(mentions), part -> part.kind IS NOT NULL)"
    return texts.selectExpr(
        "row",
        "transform(mentions, parts -> array_join(parts.surface, '')) AS fillings",
        f"transform({pii_parts_sql}, part -> struct(part.kind AS kind, part.surface AS surrogate)) AS replacements",
    )


def _build_given_name_mapping(key: bytes, detector: EntityDetector) -> dict[str, str]:
    """Map each given name to the next in its list, in cyclic HMAC order. A name in several lists uses the first."""
    mapping: dict[str, str] = {}
    for group, names in [*detector.given_names.items(), *enumerate(_INITIALS)]:
        unmapped_names = set(map(str.lower, names)) - set(mapping)
        ordered = sorted(
            unmapped_names, key=lambda name: hmac.digest(key, name.encode(), "sha256")
        )
        if len(ordered) == 1:
            raise ConfigurationError(
                f"the list {group!r} needs a second name, or its only one would replace itself"
            )
        mapping |= zip(ordered, ordered[1:] + ordered[:1], strict=True)
    return mapping


def _generate_candidate(key: bytes, detector: EntityDetector) -> Column:
    kind = F.col("kind")
    value = F.col("value")
    attempt = F.col("attempt")
    extra_length = F.floor(attempt / ATTEMPTS_PER_LENGTH).cast("int")
    suffixes = [
        F.when(kind == name, F.regexp_extract(value, pattern, 0))
        for name, pattern in _PRESERVED_SUFFIX_PATTERNS.items()
    ]
    suffix = F.coalesce(*suffixes, F.lit(""))
    padding = F.repeat(
        F.when(kind.isin(*_PRESERVED_SUFFIX_PATTERNS), "n").otherwise("0"), extra_length
    )
    stem = F.concat(F.left(value, F.length(value) - F.length(suffix)), padding)
    is_hex = kind.isin("ipv6", "mac") | (
        (kind == "secret") & value.rlike(r"^\p{XDigit}+$")
    )

    def to_iban(account: Column) -> Column:
        return _build_iban(F.left(value, F.lit(2)), account)

    def sample_given_name(seed: Column) -> Column:
        name_lists = {
            group: [name.lower() for name in names]
            for group, names in detector.given_names.items()
        }
        names = F.try_element_at(
            typed_literal(name_lists, "map<string, array<string>>"), "name_list"
        )
        indices = F.transform(
            F.sequence(F.lit(0), extra_length),
            lambda part: _random_below(F.size(names), seed, part),
        )
        return F.array_join(
            F.transform(indices, lambda index: F.get(names, index)), "-"
        )

    def generate_from_seed(seed: Column) -> Column:
        return (
            F.when(F.isnotnull("name_list"), sample_given_name(seed))
            .when(
                kind == "ip",
                F.concat(
                    _random_ipv4_address(value, seed),
                    _randomize_characters(padding, seed, _ALPHABETS),
                ),
            )
            .when(
                kind == "card",
                _append_luhn_digit(
                    F.concat(F.left(value, F.lit(1)), _random_card_digits(stem, seed))
                ),
            )
            .when(
                kind == "iban",
                bind_once(
                    _randomize_characters(F.substr(stem, F.lit(5)), seed, _ALPHABETS),
                    to_iban,
                ),
            )
            .when(is_hex, _randomize_characters(stem, seed, _HEX_ALPHABETS))
            .otherwise(F.concat(_randomize_characters(stem, seed, _ALPHABETS), suffix))
        )

    return bind_once(
        _hmac(key, F.concat_ws(" ", kind, attempt, value)), generate_from_seed
    )


def _hmac(key: bytes, message: Column) -> Column:
    """Compute HMAC-SHA-256 (RFC 2104) of ``message``, keyed with the SHA-256 digest of ``key``."""
    key_block = hashlib.sha256(key).digest().ljust(64, b"\0")
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in key_block)) for pad in (0x36, 0x5C)
    )
    return F.sha2(
        F.concat(
            outer_key, F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
        ),
        256,
    )


def _split_characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def _random_below(limit: Column | int, seed: Column, position: Column) -> Column:
    return F.pmod(F.xxhash64(seed, position), F.lit(limit)).cast("int")


def _randomize_characters(
    text: Column, seed: Column, alphabets: tuple[str, ...]
) -> Column:
    """Resample each character of ``text`` from its alphabet. Letters outside ``alphabets`` use nearby code points."""

    def randomize_character(character: Column, position: Column) -> Column:
        alphabet = F.get(
            F.filter(F.lit(list(alphabets)), lambda chars: chars.contains(character)), 0
        )
        sampled = bind_once(
            alphabet,
            lambda chars: F.substring(
                chars, 1 + _random_below(F.length(chars), seed, position), 1
            ),
        )
        code_point = F.ascii(character).bitwiseXOR(_random_below(16, seed, position))
        nearby_char = F.decode(F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32")
        fallback = F.when(
            character.rlike(r"\p{L}"),
            F.regexp_substr(nearby_char, F.lit(r"[\p{L}&&\P{Lu}]")),
        )
        return F.coalesce(sampled, fallback, character)

    return F.array_join(F.transform(_split_characters(text), randomize_character), "")


def _random_ipv4_address(address: Column, seed: Column) -> Column:
    """Generate an IPv4 address with the same number of digits per octet as ``address``."""

    def randomize_octet(octet: Column, position: Column) -> Column:
        minimum, range_size = (
            F.element_at(F.lit(by_width), F.length(octet))
            for by_width in ([0, 10, 100], [10, 90, 156])
        )
        return (minimum + _random_below(range_size, seed, position)).cast("string")

    return F.array_join(F.transform(F.split(address, r"\."), randomize_octet), ".")


def _build_iban(country: Column, account: Column) -> Column:
    """Build the IBAN for ``account`` with ISO 7064 check digits, where A to Z map to 10 to 35."""

    def mod97_step(acc: Column, character: Column) -> Column:
        return F.concat(acc.cast("string"), F.conv(character, 36, 10)).cast("int") % 97

    remainder = F.aggregate(
        _split_characters(F.concat(account, country, F.lit("00"))), F.lit(0), mod97_step
    )
    return F.concat(country, F.format_string("%02d", 98 - remainder), account)


def _random_card_digits(card_number: Column, seed: Column) -> Column:
    return _randomize_characters(F.substr(card_number, F.lit(3)), seed, _ALPHABETS)


def _append_luhn_digit(digits: Column) -> Column:
    """Append the Luhn check digit to ``digits``."""

    def luhn_value(digit: Column, position: Column) -> Column:
        return (
            F.when(position % 2 == 0, F.translate(digit, string.digits, "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    def append_check_digit(digits: Column) -> Column:
        total = F.aggregate(
            F.transform(_split_characters(F.reverse(digits)), luhn_value),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        return F.concat(digits, F.pmod(-total, F.lit(10)).cast("string"))

    return bind_once(digits, append_check_digit)
