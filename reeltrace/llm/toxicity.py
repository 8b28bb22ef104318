"""Score toxicity with a weighted lexicon, using Aho-Corasick matching on text normalized to undo obfuscation."""

import math
import re
import unicodedata
import zlib
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrace.errors import ConfigurationError
from reeltrace.llm.batches import decode_texts, pieces
from reeltrace.llm.corpus import binary_labels, in_fold, broadcast_if_small, read_table
from reeltrace.storage.scratch import materialize

THRESHOLD = 0.7

# Evidence is divided by sqrt(1 + word count / LENGTH_UNIT), so a match counts only gradually less in longer texts.
LENGTH_UNIT = 1000

MAX_TRAINING_DOCUMENTS = 20_000

# Every task holds the automaton, which takes a few hundred megabytes at this size. Learning more terms is an error.
MAX_LEXICON_TERMS = 1_000_000

# Cyrillic and Greek homoglyphs of Latin letters, and leetspeak digits and symbols.
# "l" and "1" both map to "i" because the three are used interchangeably.
_HOMOGLYPHS = dict(
    zip("авекмнорстухіјѕԁһԛԝαβεικνορτυχ", "abekmhopctyxijsdhqwabeikvoptux", strict=True)
)
_LEET_SUBSTITUTIONS = dict(zip("0134578@$!l", "oieastbasii", strict=True))

# Greek letters that resemble these Latin letters only in uppercase.
_CAPITAL_HOMOGLYPHS = str.maketrans("ΖΗΜΝΥ", "ZHMNY")

_NORMALIZATION_MAP = _HOMOGLYPHS | _LEET_SUBSTITUTIONS

# Invisible and combining characters that break matching while leaving a word readable.
_IGNORED_CHARACTERS = (
    "\N{COMBINING LOW LINE}",
    "\N{COMBINING SHORT STROKE OVERLAY}",
    "\N{COMBINING LONG STROKE OVERLAY}",
    "\N{SOFT HYPHEN}",
    "\N{ZERO WIDTH SPACE}",
    "\N{ZERO WIDTH NON-JOINER}",
    "\N{ZERO WIDTH JOINER}",
    "\N{WORD JOINER}",
    "\N{ZERO WIDTH NO-BREAK SPACE}",
)
_WORD = re.compile(r"[@$]?[^\W_]+(?:[@$!]{1,2}[^\W_]+)*")
_SYMBOL_PREFIXED_WORD = re.compile(r"[@$](?<![^\W_].)([^\W_]+(?:[@$!]{1,2}[^\W_]+)*)")
_LATIN = re.compile("[A-Za-z]")

_WORD_COUNT_COLUMNS = ("seen", "toxic", "contexts", "chosen")
_COUNT_BATCH_BYTES = 8 * 1024 * 1024
_COUNT_BATCH_ROWS = 8192
_CONFIDENT_TOXIC_RATE = 0.3
_CONFIDENT_PRIOR_WEIGHT = 1.5
_PRIOR_OCCURRENCES = 0.5
_NEGLIGIBLE_WEIGHT = 0.02
_EM_ITERATIONS = 400


def fold(text: str) -> list[str]:
    """Tokenize ``text`` into lowercase words, normalizing homoglyphs and leetspeak.

    Numbers are preserved, as are accents, which distinguish otherwise identical words in many languages.
    """
    text = unicodedata.normalize("NFKC", text)
    for character in _IGNORED_CHARACTERS:
        text = text.replace(character, "")
    if any(chr(code_point) in text for code_point in _CAPITAL_HOMOGLYPHS):
        # Treat words with no Latin letters as Greek: they must normalize identically in upper and lower case.
        text = _WORD.sub(
            lambda match: match[0].translate(
                _CAPITAL_HOMOGLYPHS if _LATIN.search(match[0]) else {}
            ),
            text,
        )
    words = _WORD.findall(text.lower())
    folded_text = " ".join(words)
    for character, letter in _NORMALIZATION_MAP.items():
        folded_text = folded_text.replace(character, letter)
    if not any(map(str.isdigit, words)):
        return folded_text.split()
    return [
        word if word.isdigit() else folded
        for word, folded in zip(words, folded_text.split(), strict=True)
    ]


@dataclass(frozen=True)
class Lexicon:
    """Term ``weights`` for words and phrases, plus ``exceptions``: benign phrases that suppress matches inside them.

    A text's score is ``1 - exp(-evidence)``, where evidence is the length-normalized sum of the matched weights.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()

    def assess(self, text: Column) -> Column:
        """Return a struct of the full text's ``score``, matched ``terms``, and their length-normalized ``counts``."""

        def assess_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            matcher = _LexiconMatcher(self)
            dtype = pa.struct(
                {
                    "score": pa.float64(),
                    "terms": pa.list_(pa.string()),
                    "counts": pa.list_(pa.float64()),
                }
            )
            for texts in batches:
                results = [
                    matcher.assess(text)
                    for chunk in pieces(texts)
                    for text in decode_texts(texts[chunk])
                ]
                yield pa.array(results, dtype)

        return F.arrow_udf(
            assess_batches, "score double, terms array<string>, counts array<double>"
        )(text)


# Seed lexicon of common English insults. One strong term or two mild terms make a short text toxic.
_STRONG_TERMS = (
    "asshole",
    "bastard",
    "bitch",
    "fuck you",
    "idiot",
    "imbecile",
    "kill yourself",
    "moron",
    "scum",
)
_MILD_TERMS = (
    "dumb",
    "jerk",
    "loser",
    "pathetic",
    "shut up",
    "stupid",
    "trash",
    "ugly",
    "worthless",
)
STARTER_LEXICON = Lexicon(
    dict.fromkeys(_STRONG_TERMS, 2.0) | dict.fromkeys(_MILD_TERMS, 0.8),
    (
        "idiot proof",
        "idiot savant",
        "jerk chicken",
        "knee jerk",
        "pond scum",
        "soap scum",
        "trash bag",
        "trash can",
    ),
)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    starter: Lexicon = STARTER_LEXICON,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
) -> Lexicon:
    """Extend and reweight ``starter`` from ``docs(doc_id, text)`` and ``labels(doc_id, label)``; label 1 is toxic.

    Words are counted over all labelled documents, and those associated with toxic documents are added to the starter
    terms. Weights are fitted jointly on a hash-based sample of at most ``max_documents`` labels, so a word that only
    co-occurs with an insult gets no weight. Null labels are ignored and conflicting labels resolve to 1. With no
    labels, the starter lexicon is returned unchanged.
    """
    labels = broadcast_if_small(binary_labels(labels))
    sample = broadcast_if_small(
        labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    )
    is_sampled = (
        F.xxhash64("doc_id") <= sample.agg(F.max(F.xxhash64("doc_id"))).first()[0]
    )
    texts = docs.select("doc_id", "text")
    starter_terms = {" ".join(fold(term)) for term in starter.weights}
    candidates = _find_candidate_words(
        texts.join(labels, "doc_id").withColumn("is_chosen", is_sampled)
    )
    new_weights = {
        word: weight for word, weight in candidates.items() if word not in starter_terms
    }
    prior_lexicon = replace(starter, weights=new_weights | dict(starter.weights))

    scored = texts.join(sample, "doc_id").select(
        "doc_id", "label", prior_lexicon.assess(F.col("text")).alias("found")
    )
    examples = scored.select("doc_id", "label", "found.terms", "found.counts")
    weights = _fit_weights(
        prior_lexicon.weights, examples.orderBy(*examples.columns).take(max_documents)
    )
    return replace(
        starter,
        weights={
            term: weight
            for term, weight in weights.items()
            if weight >= _NEGLIGIBLE_WEIGHT
        },
    )


def score_toxicity(docs: DataFrame, lexicon: Lexicon = STARTER_LEXICON) -> DataFrame:
    """Return a ``score`` from 0 to 1 and the matched lexicon ``terms`` for each row of ``docs(doc_id, text)``.

    Terms match whole words. Null and empty texts score 0, and texts are never truncated. Each row is scored
    independently, regardless of its ID. Other columns are ignored, and empty input produces empty output.
    """
    scored = docs.select("doc_id", lexicon.assess(F.col("text")).alias("found"))
    return scored.select("doc_id", "found.score", "found.terms")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a lexicon and score every document. One third of the documents are ``held_out`` from training."""
    held_out = in_fold(3, 1)
    docs = read_table(spark, data_dir, "documents")
    labels = (
        read_table(spark, data_dir, "labels")
        .where(~held_out)
        .selectExpr("doc_id", "toxic AS label")
    )
    return score_toxicity(docs, learn_lexicon(docs, labels)).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


class _LexiconMatcher:
    """Match terms and exceptions with one automaton. Keys are padded with spaces so only whole words match."""

    def __init__(self, lexicon: Lexicon):
        self._weights = lexicon.weights
        self._automaton = ahocorasick.Automaton()
        phrases = {term: term for term in lexicon.weights} | dict.fromkeys(
            lexicon.exceptions
        )
        for phrase, term in phrases.items():
            if key := " ".join(fold(phrase)):
                self._automaton.add_word(f" {key} ", (len(key), term))
        self._automaton.make_automaton()
        self._words = {word for key in self._automaton for word in key.split()}

    def _likelier_reading(self, match: re.Match) -> str:
        """Use the lexicon to decide whether a leading symbol is a letter (``$cum``) or a prefix (``@idiot``)."""
        return next(
            (
                variant
                for variant in match.group(0, 1)
                if self._words.issuperset(fold(variant))
            ),
            match[0],
        )

    def assess(self, text: str) -> tuple[float, list[str], list[float]]:
        words = fold(_SYMBOL_PREFIXED_WORD.sub(self._likelier_reading, text))
        matches = (
            list(self._automaton.iter(f" {' '.join(words)} "))
            if len(self._automaton)
            else []
        )
        # Sort by end offset and length, descending, so each exception is visited before the matches it contains.
        term_counts, exception_start = Counter(), math.inf
        for end, (length, term) in sorted(
            matches, key=lambda match: (match[0], match[1][0]), reverse=True
        ):
            if term is None:
                exception_start = min(exception_start, end - length)
            elif end - length < exception_start:
                term_counts[term] += 1
        terms = sorted(term_counts)
        counts = [
            term_counts[term] / math.sqrt(1 + len(words) / LENGTH_UNIT)
            for term in terms
        ]
        evidence = sum(
            self._weights[term] * count
            for term, count in zip(terms, counts, strict=True)
        )
        return 1 - math.exp(-evidence), terms, counts


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each word's total (``seen``) and ``toxic`` document frequency, in chunks of several megabytes.

    ``contexts`` is a bitmask: each toxic document sets one bit by hashing the preceding word, so duplicates set the
    same bit. ``chosen`` is the toxic document frequency within the training sample.
    """
    for batch in batches:
        for rows in (
            batch[chunk]
            for chunk in pieces(batch["text"], _COUNT_BATCH_BYTES, _COUNT_BATCH_ROWS)
        ):
            doc_freq, toxic_freq, context_masks, sampled_freq = counters = [
                Counter() for _ in _WORD_COUNT_COLUMNS
            ]
            row_flags = zip(
                rows["label"].to_pylist(), rows["is_chosen"].to_pylist(), strict=True
            )
            for (label, is_sampled), text in zip(
                row_flags, decode_texts(rows["text"]), strict=True
            ):
                words = fold(text)
                doc_freq.update(set(words))
                for word, previous_word in (
                    dict(zip(words, ["", *words], strict=False)).items()
                    if label
                    else ()
                ):
                    toxic_freq[word] += 1
                    context_masks[word] |= 1 << zlib.crc32(previous_word.encode()) % 63
                    sampled_freq[word] += is_sampled
            counts = [
                pa.array([counter.get(word, 0) for word in doc_freq], pa.int64())
                for counter in counters
            ]
            yield pa.record_batch(
                [pa.array(doc_freq, pa.string()), *counts],
                ["word", *_WORD_COUNT_COLUMNS],
            )


def _find_candidate_words(labelled_docs: DataFrame) -> dict[str, float]:
    """Return words found mostly in toxic documents, with a nonzero prior if the Wilson lower bound is high enough.

    The sample size is the number of distinct contexts, so duplicate documents do not inflate confidence.
    Low-confidence words absent from the sampled toxic documents would be fitted to 0, so they are dropped early.
    """
    schema = ", ".join(
        ["word string", *(f"{name} long" for name in _WORD_COUNT_COLUMNS)]
    )
    word_counts = labelled_docs.select("label", "is_chosen", "text").mapInArrow(
        _count_words, schema
    )
    agg_exprs = (
        "sum(toxic) / sum(seen) AS share",
        "bit_count(bit_or(contexts)) AS uses",
        "sum(chosen) AS chosen",
    )
    toxic_words = (
        word_counts.groupBy("word")
        .agg(*map(F.expr, agg_exprs))
        .where("uses >= 2 AND share > 0.5")
    )
    wilson_lower = "try_divide(uses + 4.5 - 3 * sqrt(uses * (1 - share) + 2.25), try_divide(uses, share) + 9)"
    candidates = toxic_words.withColumn(
        "is_sure", F.expr(wilson_lower) >= _CONFIDENT_TOXIC_RATE
    ).where("is_sure OR chosen > 0")
    candidates = materialize(candidates.select("word", "is_sure"))
    if candidates.count() > MAX_LEXICON_TERMS:
        raise ConfigurationError(
            f"over {MAX_LEXICON_TERMS} words lean to the toxic documents; no task can hold them"
        )
    return {
        word: _CONFIDENT_PRIOR_WEIGHT if is_confident else 0.0
        for word, is_confident in sorted(candidates.collect())
    }


def _fit_weights(priors: Mapping[str, float], examples: list) -> dict[str, float]:
    """Fit term weights by expectation-maximisation, regularizing each toward its prior.

    The score is a noisy-OR model: each occurrence has an independent chance of making a text toxic. Each iteration
    splits responsibility for a toxic text among its terms by weight, then divides each term's responsibility by its
    total occurrences. A background term, present in every text, absorbs toxicity that no word explains.
    """
    term_to_id = {term: term_id for term_id, term in enumerate([*priors, None])}
    labels = np.array([example.label for example in examples], float)
    row_ids = np.repeat(
        np.arange(len(examples)),
        np.array([len(example.terms) + 1 for example in examples], int),
    )
    term_ids = np.array(
        [term_to_id[term] for example in examples for term in (*example.terms, None)],
        int,
    )
    counts = np.array(
        [count for example in examples for count in (*example.counts, 1.0)]
    )

    pseudocounts = _PRIOR_OCCURRENCES * np.array([*priors.values(), 0.0])
    exposure = np.bincount(term_ids, counts, len(term_to_id)) + _PRIOR_OCCURRENCES
    weights = np.ones(len(term_to_id))
    for _ in range(_EM_ITERATIONS):
        evidence = np.bincount(row_ids, counts * weights[term_ids], len(examples))
        row_scale = labels / -np.expm1(-np.maximum(evidence, 1e-12))
        weights = (
            weights
            * np.bincount(term_ids, counts * row_scale[row_ids], len(term_to_id))
            + pseudocounts
        ) / exposure
    return dict(zip(priors, weights[:-1].round(6).tolist(), strict=True))
