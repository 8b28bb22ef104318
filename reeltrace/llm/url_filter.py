"""Judging URLs by explicit rules and, where none fits, by logistic regression, in built-in operators only."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltrace.llm.corpus import ascii_lower, typed_literal
from reeltrace.operators.rows import computed_once

ALLOW, BLOCK = "allow", "block"

GRAM_LENGTHS = (3, 4, 5)
NUM_FEATURES = 1 << 16
MAX_TRAINING_URLS = 20_000

_L2_PENALTY = 1e-4
_GRADIENT_STEPS = 500


class Rule(NamedTuple):
    """A ``verdict`` for a ``host`` and its subdomains, on the paths that start with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


@dataclass(frozen=True)
class UrlModel:
    """A weight per hashed character n-gram, and an intercept."""

    weights: list[float]
    intercept: float

    def block_probability(self, host: Column, path: Column) -> Column:
        """How likely it is that a URL with this ``host`` and ``path`` should be blocked."""
        weights = typed_literal(self.weights, "array<double>")

        def weighed(grams: Column) -> Column:
            total = F.aggregate(
                grams, F.lit(0.0), lambda total, gram: total + F.get(weights, gram)
            )
            return total / F.sqrt(F.greatest(F.size(grams), F.lit(1)))

        margin = F.aggregate(
            _extract_features(host, path),
            F.lit(self.intercept),
            lambda total, part: total + weighed(part),
        )
        return 1 / (1 + F.exp(-margin))


def split_url(url: Column) -> list[Column]:
    """The ``host`` after the first ``://``, with A to Z lower-cased, and the ``path``. Both are empty without one."""
    text, pattern = F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)"
    host = F.regexp_extract(text, pattern, 1)
    path = F.regexp_extract(text, pattern, 2)
    return [ascii_lower(host).alias("host"), path.alias("path")]


def train_url_model(labelled: DataFrame, max_urls: int = MAX_TRAINING_URLS) -> UrlModel:
    """Fit ``labelled(url, verdict)``, of which at most ``max_urls`` distinct rows are taken, chosen by hash.

    Both verdicts weigh the same, however many rows each has. Rows with a null URL or another verdict are ignored.
    Without any row all probabilities are 0.5, which allows.
    """
    known = (
        labelled.select("url", "verdict")
        .where(F.isnotnull("url") & F.col("verdict").isin(ALLOW, BLOCK))
        .distinct()
    )
    sample = known.orderBy(F.xxhash64("url", "verdict"), "url", "verdict").limit(
        max_urls
    )
    examples = sample.select(*split_url(F.col("url")), "verdict")
    examples = examples.select(
        _extract_features(F.col("host"), F.col("path")), F.col("verdict") == BLOCK
    ).collect()
    if not examples:
        return UrlModel([0.0] * NUM_FEATURES, 0.0)
    # The last feature is the intercept.
    parts = [
        (row, part)
        for row, (features, _) in enumerate(examples)
        for part in (*features, [NUM_FEATURES])
        if part
    ]
    sizes = [len(part) for _, part in parts]
    weights = _fit_logistic(
        np.repeat([row for row, _ in parts], sizes),
        np.concatenate([part for _, part in parts]),
        np.repeat(np.power(sizes, -0.5), sizes),
        np.array([blocked for _, blocked in examples], int),
    )
    return UrlModel(weights[:-1].round(5).tolist(), float(weights[-1]))


def filter_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = RULES,
    threshold: float = 0.5,
) -> DataFrame:
    """Judge ``pages(page_id, url)``: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability``.

    The longest rule that fits decides; on a tie the one with the longer host, and then a block. Without one, ``rule``
    is null and the model blocks above ``threshold``. A null URL, or one without ``://``, has an empty host and path
    and is judged like any other. Each row is judged on its own, whatever its id, URLs of any length count whole, other
    columns are ignored, and no rows give no rows.
    """
    host, path = F.col("host"), F.col("path")
    ranked = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            -len(rule.host),
            rule.verdict != BLOCK,
        ),
    )
    fitting = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in ranked
    ]
    decided = F.coalesce(*fitting, F.lit(None).cast("array<string>"))
    parsed = computed_once(
        pages.select("page_id", *split_url(F.col("url"))), "host", "path"
    )
    scored = parsed.withColumns(
        {"decided": decided, "block_probability": model.block_probability(host, path)}
    )
    learned = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    return scored.select(
        "page_id",
        "host",
        "path",
        F.get("decided", 0).alias("rule"),
        F.coalesce(F.get("decided", 1), learned).alias("verdict"),
        "block_probability",
    )


def _extract_features(host: Column, path: Column) -> Column:
    """Two arrays of hashed n-grams, which are scaled apart, so that a long path cannot drown its host."""

    def grams(part: str, text: Column) -> Column:
        marked = F.concat(F.lit("^"), text, F.lit("$"))
        # A lookahead finds overlapping n-grams in one pass; substring would count from the start for each.
        found = [
            F.regexp_extract_all(marked, F.lit(f"(?s)(?=(.{{{length}}}))."), 1)
            for length in GRAM_LENGTHS
        ]
        return F.transform(
            F.concat(*found),
            lambda gram: F.pmod(F.hash(F.lit(part), gram), F.lit(NUM_FEATURES)),
        )

    return F.array(grams("host", host), grams("path", ascii_lower(path)))


def _fit_logistic(
    rows: np.ndarray, features: np.ndarray, values: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Ridge-penalised logistic regression on a sparse matrix, by accelerated gradient descent."""
    counts = np.bincount(labels)
    importance = 1 / (counts[labels] * np.count_nonzero(counts))
    # A quarter of the mean squared row length bounds the curvature of the loss.
    cells, cell_of = np.unique(
        rows * (NUM_FEATURES + 1) + features, return_inverse=True
    )
    step = 1 / (
        _L2_PENALTY
        + importance[cells // (NUM_FEATURES + 1)]
        @ np.bincount(cell_of, values) ** 2
        / 4
    )
    weights = ahead = np.zeros(NUM_FEATURES + 1)
    for number in range(_GRADIENT_STEPS):
        margins = np.bincount(rows, values * ahead[features])
        errors = importance * (0.5 + 0.5 * np.tanh(margins / 2) - labels)
        moved = ahead - step * (
            np.bincount(features, values * errors[rows], NUM_FEATURES + 1)
            + _L2_PENALTY * ahead
        )
        weights, ahead = moved, moved + number / (number + 3) * (moved - weights)
    return weights
