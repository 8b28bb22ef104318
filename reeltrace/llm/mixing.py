"""Resample a corpus to target mixture weights by iterative proportional fitting (raking), without UDFs.

Token counts are aggregated into cells, one per combination of source, language and topic. Raking finds a factor for
each of those values such that the cells, each scaled by the product of its factors, meet all the marginal targets at
once. That product is a document's sampling probability.

There may be millions of sources, so the cells stay in a DataFrame and each iteration runs an aggregation and a join per
column. To reduce iterations, the factors are warm-started from a fit to a bounded-size summary that pools the rare
values of each column.
"""

import logging
import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrace.llm.corpus import (
    typed_literal,
    broadcast_if_small,
    read_table,
    unit_hash,
)
from reeltrace.operators.joins import lookup, null_safe_lookup
from reeltrace.storage.scratch import materialize

log = logging.getLogger(__name__)

# Keywords used to infer a topic for corpora without a topic column.
TOPIC_KEYWORDS = {
    "legal": ("copyright", "license", "licensed", "patent", "rights", "warranty"),
    "technical": ("compiler", "database", "password", "server", "software", "token"),
    "science": ("experiment", "hypothesis", "molecule", "protein", "theorem"),
}
DEFAULT_TOPIC = "general"

MAX_ITERATIONS = 50
TOLERANCE = 1e-6

_SUMMARY_MAX_ITERATIONS = 1000
_SUMMARY_TOLERANCE = 1e-9

# Cap the factors, which would otherwise diverge when a target is infeasible.
_FACTOR_LIMIT = 1e12
_POOLED_LEVEL = 0


@dataclass(frozen=True)
class Target:
    """The target token distribution over the values of one column.

    A value's share is proportional to its entry in ``weights`` (or ``default``) times its token count raised to
    ``power``. Power 0 uses the weights directly, while 0.5 without weights flattens the corpus's own distribution.

    Every value has its own marginal, including null. ``max_levels`` only affects convergence speed: the warm-start
    summary keeps separate levels for the values in ``weights`` and the top ``max_levels`` values by token count.
    """

    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0
    power: float = 0.0
    max_levels: int = 64

    def claim(self, value: Column, n_tokens: Column) -> Column:
        """Return the unnormalized target weight of a ``value`` with ``n_tokens`` tokens, or 0 if it has none."""
        weight = F.try_element_at(
            typed_literal(dict(self.weights), "map<string, double>"), value
        )
        scaled_weight = F.coalesce(weight, F.lit(float(self.default))) * F.pow(
            n_tokens, float(self.power)
        )
        return F.when(n_tokens > 0, scaled_weight).otherwise(0.0)


TARGETS = {
    "source": Target(power=0.5),
    "lang": Target(power=0.7),
    "topic": Target(power=0.9),
}
TOKEN_SHARE = 0.6


@dataclass(frozen=True)
class Mixture:
    """Sampling rates for ``cells(stratum, n_tokens, factors)``, whose arrays have one element per target."""

    targets: Mapping[str, Target]
    tokens_per_claim: Mapping[str, float]
    max_epochs: float
    cells: DataFrame

    def draw(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Add ``rate`` and ``copies`` to ``docs``, replacing any existing columns with those names.

        The rate is a document's expected number of copies; up to 1, it is the sampling probability. ``copies`` is the
        rate stochastically rounded using a hash of ``doc_id`` and ``seed``. Both are 0 for cells unseen during fitting.
        """
        rates = broadcast_if_small(
            self.cells.select("stratum", self._rate("factors").alias("rate"))
        )
        record = F.struct("*").alias("record")
        docs_with_rates = lookup(
            docs.drop("rate", "copies").select(record, _stratum(self.targets)),
            rates,
            "stratum",
        )
        rate = F.coalesce("rate", F.lit(0.0))
        copies = F.ceil(
            rate - unit_hash("record.doc_id", F.lit(f"mixing-{seed}"))
        ).cast("int")
        return docs_with_rates.select(
            "record.*", rate.alias("rate"), copies.alias("copies")
        )

    def marginal(self, name: str) -> DataFrame:
        """Return the target (``wanted_tokens``) and the ``expected_tokens`` for each ``value`` of column ``name``."""
        target_weight = self.targets[name].claim(F.col("value"), F.sum("n_tokens"))
        target_tokens = (self.tokens_per_claim[name] * target_weight).alias(
            "wanted_tokens"
        )
        expected_tokens = F.sum(F.col("n_tokens") * self._rate("factors")).alias(
            "expected_tokens"
        )
        return (
            _with_stratum_value(self.cells, list(self.targets).index(name))
            .groupBy("value")
            .agg(target_tokens, expected_tokens)
        )

    def swept(self) -> tuple["Mixture", float]:
        """Run one raking iteration over all target columns. Return the updated mixture and the maximum rate change."""
        mixture = replace(self, cells=self.cells.withColumn("before", F.col("factors")))
        for position, name in enumerate(self.targets):
            cells = null_safe_lookup(
                _with_stratum_value(mixture.cells, position),
                mixture.marginal(name),
                "value",
            )
            ratio = F.coalesce(
                F.try_divide("wanted_tokens", "expected_tokens"), F.lit(1.0)
            )
            factors = [F.get("factors", i) for i in range(len(self.targets))]
            factors[position] = F.least(factors[position] * ratio, F.lit(_FACTOR_LIMIT))
            scaled_cells = cells.select(
                "stratum", "n_tokens", "before", F.array(factors).alias("factors")
            )
            mixture = replace(mixture, cells=materialize(scaled_cells))
        max_delta = mixture.cells.agg(
            F.max(F.abs(self._rate("factors") - self._rate("before")))
        ).first()[0]
        return replace(mixture, cells=mixture.cells.drop("before")), max_delta or 0.0

    def _rate(self, factors_col: str) -> Column:
        product = math.prod(
            F.get(factors_col, position) for position in range(len(self.targets))
        )
        return F.least(product, F.lit(float(self.max_epochs)))


def token_count(text: Column) -> Column:
    """Count the whitespace-separated tokens in ``text``, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def classify_topic(
    text: Column, keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> Column:
    """Return the topic with the most ``keywords`` matches in ``text``, or ``DEFAULT_TOPIC`` if there are none.

    Ties go to the topic listed first.
    """
    words = sorted({word for topic_words in keywords.values() for word in topic_words})
    first_chars = re.escape("".join(sorted({word[0] for word in words})))
    pattern = rf"(?=[{first_chars}])(?<!\p{{L}})(?:{'|'.join(map(re.escape, words))})(?!\p{{L}})"

    def select_topic(matches: Column) -> Column:
        def count_matches(topic_words: Sequence[str]) -> Column:
            return F.size(F.filter(matches, lambda word: word.isin(*topic_words)))

        counts = F.array(F.lit(0), *map(count_matches, keywords.values()))
        return F.get(
            F.lit([DEFAULT_TOPIC, *keywords]),
            (F.array_position(counts, F.array_max(counts)) - 1).cast("int"),
        )

    matches = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(pattern), 0
    )
    return F.transform(F.array(matches), select_topic)[0]


def with_strata(docs: DataFrame) -> DataFrame:
    """Add ``topic`` and ``n_tokens`` to ``docs``, replacing any existing columns with those names."""
    return docs.withColumns(
        {"topic": classify_topic(F.col("text")), "n_tokens": token_count(F.col("text"))}
    )


def fit_mixture(
    docs: DataFrame,
    targets: Mapping[str, Target] = TARGETS,
    token_share: float = TOKEN_SHARE,
    max_epochs: float = 1.0,
) -> Mixture:
    """Rake ``docs(n_tokens, ...)`` to ``targets``, for a sample with ``token_share`` of the corpus's tokens.

    Sampling rates are capped at ``max_epochs``; a value with too few tokens is sampled at the cap and falls short of
    its target. Null and negative token counts are treated as 0. Rows are not deduplicated, and rows with the same id
    (including null) get the same sampling hash. If the corpus has no tokens, every rate is ``token_share``. Other
    columns are ignored.
    """
    token_sum = F.sum(F.greatest("n_tokens", F.lit(0))).alias("n_tokens")
    cells = materialize(docs.groupBy(_stratum(targets)).agg(token_sum))
    mixture = _fit_summary(cells, targets, token_share, max_epochs)
    for _ in range(MAX_ITERATIONS):
        mixture, max_delta = mixture.swept()
        if max_delta < TOLERANCE:
            return mixture
    log.warning(
        "a rate still moved by %.2g in sweep %d; see the marginals for what is unmet",
        max_delta,
        MAX_ITERATIONS,
    )
    return mixture


def sample_mixture(
    docs: DataFrame,
    targets: Mapping[str, Target] = TARGETS,
    token_share: float = TOKEN_SHARE,
    seed: int = 0,
) -> DataFrame:
    """Sample ``docs(doc_id, text, ...)`` without replacement, using the rates from ``fit_mixture``.

    Each text is scanned once, without truncation. Texts are not shuffled unless the rate table is too large to
    broadcast.
    """
    required_cols = ["doc_id", "text", *(name for name in targets if name != "topic")]
    stratified_df = materialize(
        with_strata(docs.select(*required_cols, F.struct("*").alias("record"))).drop(
            "text"
        )
    )
    return (
        fit_mixture(stratified_df, targets, token_share)
        .draw(stratified_df, seed)
        .where("copies > 0")
        .select("record.*")
    )


def raked_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with its calibrated sampling ``probability`` and a ``sampled`` flag."""
    docs = with_strata(read_table(spark, data_dir, "documents"))
    docs = materialize(docs.select("doc_id", *TARGETS, "n_tokens"))
    docs_with_rates = fit_mixture(docs).draw(docs)
    return docs_with_rates.selectExpr(
        *docs.columns, "rate AS probability", "copies > 0 AS sampled"
    )


def _stratum(targets: Mapping[str, Target]) -> Column:
    return F.array([F.col(name).cast("string") for name in targets]).alias("stratum")


def _with_stratum_value(cells: DataFrame, position: int) -> DataFrame:
    return cells.withColumn("value", F.get("stratum", position))


def _fit_summary(
    cells: DataFrame,
    targets: Mapping[str, Target],
    token_share: float,
    max_epochs: float,
) -> Mixture:
    """Fit a warm-start mixture to the individual targets of frequent values and the pooled target of rare values."""
    levels, target_weights = [], []
    for position, target in enumerate(targets.values()):
        totals = (
            _with_stratum_value(cells, position)
            .groupBy("value")
            .agg(F.sum("n_tokens").alias("n_tokens"))
        )
        top_rows = (
            totals.dropna().orderBy(F.desc("n_tokens"), "value").take(target.max_levels)
        )
        values = sorted({*target.weights, *(row.value for row in top_rows)})
        levels.append(_level_index(F.get("stratum", position), values))
        target_weights.append(_pooled_target_weights(totals, target, values))

    summary = sorted(cells.groupBy(*levels).agg(F.sum("n_tokens")).collect())
    table = np.array(summary, np.int64).reshape(-1, len(targets) + 1)
    token_counts = table[:, -1].astype(float)
    scales = [
        float(token_share * token_counts.sum() / (weights.sum() or 1))
        for weights in target_weights
    ]
    fitted_factors = _rake(
        table[:, :-1].T,
        token_counts,
        list(map(np.multiply, scales, target_weights)),
        token_share,
        max_epochs,
    )
    factors = map(
        F.get,
        [
            typed_literal(level_factors.tolist(), "array<double>")
            for level_factors in fitted_factors
        ],
        levels,
    )
    initial_cells = cells.withColumn("factors", F.array(*factors))
    return Mixture(
        targets, dict(zip(targets, scales, strict=True)), max_epochs, initial_cells
    )


def _level_index(value: Column, values: list[str]) -> Column:
    return F.coalesce(
        F.array_position(typed_literal(values, "array<string>"), value),
        F.lit(_POOLED_LEVEL),
    ).cast("int")


def _pooled_target_weights(
    totals: DataFrame, target: Target, values: list[str]
) -> np.ndarray:
    value = F.col("value")
    weights = dict(
        totals.groupBy(_level_index(value, values))
        .agg(F.sum(target.claim(value, F.col("n_tokens"))))
        .collect()
    )
    return np.array([weights.get(level, 0.0) for level in range(len(values) + 1)])


def _rake(
    levels: np.ndarray,
    token_counts: np.ndarray,
    marginals: list[np.ndarray],
    initial_rate: float,
    max_epochs: float,
) -> list[np.ndarray]:
    """Scale each column's factors to its target marginal in turn, until the capped rates converge."""
    factors = [
        np.full(len(marginal), initial_rate ** (1 / len(marginals)))
        for marginal in marginals
    ]

    def compute_rates() -> np.ndarray:
        return np.minimum(math.prod(map(np.take, factors, levels)), max_epochs)

    for _ in range(_SUMMARY_MAX_ITERATIONS):
        previous_rates = compute_rates()
        for column, marginal in enumerate(marginals):
            expected_tokens = np.bincount(
                levels[column], token_counts * compute_rates(), len(marginal)
            )
            ratio = np.divide(
                marginal,
                expected_tokens,
                out=np.ones(len(marginal)),
                where=expected_tokens > 0,
            )
            factors[column] = np.minimum(factors[column] * ratio, _FACTOR_LIMIT)
        if np.abs(compute_rates() - previous_rates).max(initial=0) < _SUMMARY_TOLERANCE:
            break
    return factors
