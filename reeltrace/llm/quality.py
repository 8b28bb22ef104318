"""Document quality scoring with regularized quadratic discriminant analysis (QDA) over simple text statistics."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrace.llm.batches import (
    TokenizedTexts,
    decode_texts,
    map_characters,
    bounds_to_parent_indices,
    pieces,
    split_words,
    build_word_byte_mask,
)
from reeltrace.llm.corpus import binary_labels, in_fold, read_table
from reeltrace.storage.scratch import materialize

STATISTICS = (
    "words",
    "word_length",
    "line_length",
    "capitals",
    "digits",
    "symbols",
    "punctuation",
    "short_words",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "repeated_word_pairs",
    "repeated_lines",
)

# Shrinkage of each class's covariance toward the pooled covariance, then toward its own diagonal (Friedman, 1989).
POOLING = 0.05
DIAGONAL = 0.1
THRESHOLD = 0.3

# Short texts give noisy statistics, so smooth every text with a prior worth this many words of typical prose.
_PRIOR_WORDS = 20

_VARIANCE_FLOOR = 1e-3
_LOWER, _CAPITAL, _DIGIT, _SPACE, _PUNCTUATION, _SYMBOL = _CLASSES = range(6)
_WORD_BYTE_MASK = build_word_byte_mask(r"[^\x20\x09-\x0D]+")
_LINE_BYTE_MASK = build_word_byte_mask(r"[^\n\r]+")


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian. Caches its covariance's inverse Cholesky factor to whiten rows in one matmul."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> "Gaussian":
        """Factor ``covariance``, and combine its determinant and the ``prior`` into one constant."""
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(factor),
            float(np.log(prior) - np.log(np.diag(factor)).sum()),
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return ``log(prior * density)``, up to an additive constant shared by all classes."""
        return self.log_weight - 0.5 * np.square(
            (features - self.mean) @ self.whitening.T
        ).sum(axis=1)


@dataclass(frozen=True)
class QualityModel:
    """The feature distributions of ``poor`` and ``good`` documents."""

    poor: Gaussian
    good: Gaussian

    def score(self, statistics: Column) -> Column:
        """Return the probability that a document is good given its ``text_statistics``, or 0 if it has no words."""

        def compute_posterior(values: pa.Array) -> pa.Array:
            features = _to_feature_matrix(values)
            log_odds = self.good.log_density(features) - self.poor.log_density(features)
            return pa.array(
                (0.5 + 0.5 * np.tanh(log_odds / 2)).round(9)
                * (features[:, STATISTICS.index("words")] > 0)
            )

        return F.arrow_udf(compute_posterior, "double")(statistics)


def text_statistics(text: Column) -> Column:
    """Compute the ``STATISTICS`` of the full ``text`` as an array. Null is treated as empty.

    To stabilize variances, counts and lengths are log-transformed and proportions use the arcsine square root.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        features = [
            np.empty((0, len(STATISTICS))),
            *(_compute_statistics(texts[chunk]) for chunk in pieces(texts)),
        ]
        return pa.FixedSizeListArray.from_arrays(
            np.vstack(features).ravel(), len(STATISTICS)
        ).cast(pa.list_(pa.float64()))

    return F.arrow_udf(extract_features, "array<double>")(text)


def fit_quality_model(
    examples: DataFrame, pooling: float = POOLING, diagonal: float = DIAGONAL
) -> QualityModel:
    """Fit a model on all rows of ``examples(statistics, label)``; label 1 is good. Each task emits only its moments.

    A class with few rows is shrunk more toward the pooled covariance. If a class has no rows, both get the same
    distribution, and every score is the smoothed proportion of good rows (0.5 for an empty training set).
    """
    size = len(STATISTICS) + 1
    partial_moments = examples.select("label", "statistics").mapInArrow(
        _compute_moments, "cell long, total double"
    )
    moments = np.zeros(2 * size * size)
    for cell, total in partial_moments.groupBy("cell").sum("total").collect():
        moments[cell] = total
    moments = moments.reshape(2, size, size)
    priors = (moments[:, 0, 0] + 1) / (moments[:, 0, 0].sum() + 2)
    if not moments[:, 0, 0].all():
        moments[:] = moments.sum(axis=0)

    counts = np.maximum(moments[:, 0, 0], 1)
    means = moments[:, 0, 1:] / counts[:, None]
    scatters = moments[:, 1:, 1:] - np.einsum("c,ci,cj->cij", counts, means, means)
    pooled = scatters.sum(axis=0) / counts.sum()

    def shrink_covariance(scatter: np.ndarray, count: float) -> np.ndarray:
        covariance = (1 - pooling) * (scatter + size * pooled) / (
            count + size
        ) + pooling * pooled
        return (1 - diagonal) * covariance + np.diag(
            diagonal * np.diag(covariance) + _VARIANCE_FLOOR
        )

    return QualityModel(
        *map(Gaussian.of, means, map(shrink_covariance, scatters, counts), priors)
    )


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on ``labels(doc_id, label)`` and return a ``score`` for each row of ``docs(doc_id, text)``.

    Features come only from the text, which is never truncated. Null and blank texts score 0. Rows with a null or
    duplicate id are scored like any other. Null labels are ignored, and conflicting labels resolve to 1. Other
    columns are ignored, and empty input gives empty output.
    """
    features = materialize(
        docs.select("doc_id", text_statistics(F.col("text")).alias("statistics"))
    )
    model = fit_quality_model(features.join(binary_labels(labels), "doc_id"))
    return features.select("doc_id", model.score(F.col("statistics")).alias("score"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's quality score, with one of five folds ``held_out`` from training."""
    held_out = in_fold(5, 0)
    labels = (
        read_table(spark, data_dir, "labels")
        .where(~held_out)
        .selectExpr("doc_id", "quality AS label")
    )
    return score_quality(read_table(spark, data_dir, "documents"), labels).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def _to_feature_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))


def _compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Accumulate each class's count, sums and second moments as the Gram matrix of the features with a leading 1."""
    moments = np.zeros((2, len(STATISTICS) + 1, len(STATISTICS) + 1))
    for batch in batches:
        rows = np.column_stack(
            [np.ones(len(batch)), _to_feature_matrix(batch["statistics"])]
        )
        for label in (0, 1):
            class_rows = rows[batch["label"].to_numpy() == label]
            moments[label] += class_rows.T @ class_rows
    yield pa.record_batch({"cell": np.arange(moments.size), "total": moments.ravel()})


def _character_class(character: str) -> int:
    if character.isalpha():
        return _CAPITAL if character.isupper() else _LOWER
    if character.isspace():
        return _SPACE
    if character.isdigit():
        return _DIGIT
    return _PUNCTUATION if character in ".,;:?'\"-()" else _SYMBOL


def _compute_statistics(texts: pa.Array) -> np.ndarray:
    n_texts = len(texts)
    classes, bounds = map_characters(decode_texts(texts), _character_class)
    char_counts = np.bincount(
        bounds_to_parent_indices(bounds) * len(_CLASSES) + classes,
        minlength=n_texts * len(_CLASSES),
    )
    char_counts = char_counts.reshape(n_texts, -1).T
    n_nonspace = char_counts.sum(axis=0) - char_counts[_SPACE]

    words = split_words(texts, _WORD_BYTE_MASK)
    lines = split_words(texts, _LINE_BYTE_MASK)
    n_words = np.diff(words.bounds)
    n_lines = np.diff(lines.bounds)
    text_indices = bounds_to_parent_indices(words.bounds)
    bigram_starts = np.flatnonzero(text_indices[1:] == text_indices[:-1])
    first = words.codes[bigram_starts]
    second = words.codes[bigram_starts + 1]
    n_bigrams = np.maximum(n_words - 1, 0)
    distinct_words, max_word_counts = _distinct_and_max_counts(
        text_indices, words.codes, n_texts
    )
    distinct_bigrams, _ = _distinct_and_max_counts(
        text_indices[bigram_starts], first * len(words.vocabulary) + second, n_texts
    )
    distinct_lines, _ = _distinct_and_max_counts(
        bounds_to_parent_indices(lines.bounds), lines.codes, n_texts
    )

    def smooth_ratio(
        numerator: np.ndarray, denominator: np.ndarray, prior: float
    ) -> np.ndarray:
        weight = n_words / (n_words + _PRIOR_WORDS)
        return weight * numerator / np.maximum(denominator, 1) + (1 - weight) * prior

    def transform_proportion(
        numerator: np.ndarray, denominator: np.ndarray, prior: float = 0.0
    ) -> np.ndarray:
        return np.arcsin(np.sqrt(smooth_ratio(numerator, denominator, prior)))

    columns = {
        "words": np.log1p(n_words / _PRIOR_WORDS),
        "word_length": np.log(smooth_ratio(n_nonspace, n_words, 5)),
        "line_length": np.log(smooth_ratio(n_words, n_lines, 40)),
        "capitals": transform_proportion(char_counts[_CAPITAL], n_nonspace, 0.02),
        "digits": transform_proportion(char_counts[_DIGIT], n_nonspace),
        "symbols": transform_proportion(char_counts[_SYMBOL], n_nonspace),
        "punctuation": transform_proportion(
            char_counts[_PUNCTUATION], n_nonspace, 0.03
        ),
        "short_words": transform_proportion(
            np.bincount(text_indices, _is_short(words), n_texts), n_words, 0.35
        ),
        "distinct_words": transform_proportion(distinct_words, n_words, 0.85),
        "commonest_word": transform_proportion(
            np.maximum(max_word_counts - 1, 0), n_words, 0.05
        ),
        "doubled_words": transform_proportion(
            np.bincount(text_indices[bigram_starts], first == second, n_texts),
            n_bigrams,
        ),
        "repeated_word_pairs": transform_proportion(
            n_bigrams - distinct_bigrams, n_bigrams
        ),
        "repeated_lines": transform_proportion(n_lines - distinct_lines, n_lines),
    }
    return np.column_stack([columns[name] for name in STATISTICS])


def _is_short(words: TokenizedTexts) -> np.ndarray:
    """Flag words of up to three bytes, a proxy for function words in most alphabetic languages."""
    return (pc.binary_length(words.vocabulary).to_numpy() <= 3)[words.codes]


def _distinct_and_max_counts(
    text_indices: np.ndarray, codes: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of distinct ``codes`` and the count of the most frequent code for each text."""
    n_codes = codes.max(initial=0) + 1
    keys, counts = np.unique(text_indices * n_codes + codes, return_counts=True)
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_counts, keys // n_codes, counts)
    return np.bincount(keys // n_codes, minlength=n_texts), max_counts
