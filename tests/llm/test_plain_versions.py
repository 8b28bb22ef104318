"""Tests comparing each operator with a plain Python reference implementation on synthetic data."""

import itertools
import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reeltrace.llm import quality
from reeltrace.llm.language import OneVsOneClassifier
from reeltrace.llm.mixing import Target, fit_mixture
from reeltrace.llm.sharding import assign_shards
from reeltrace.llm.toxicity import LENGTH_UNIT, Lexicon, score_toxicity
from reeltrace.llm.url_filter import (
    NUM_FEATURES,
    GRAM_LENGTHS,
    filter_urls,
    train_url_model,
)
from tests.llm.corpora import create_test_df, generate_words
from tests.support import assert_same_rows


def test_sharding_keeps_all_rows_with_colocated_duplicates_and_contiguous_positions(
    spark, output
):
    rng = random.Random(0)
    texts = [
        None,
        "",
        *(" ".join(generate_words(rng, rng.randint(1, 30), "es")) for _ in range(400)),
    ]
    docs = [*enumerate(rng.choices(texts, k=1000)), (None, None), *[(7, "")] * 2]
    assignments = assign_shards(
        create_test_df(spark, docs), output, shards=5, slots=256
    ).collect()
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    assert_same_rows(
        [(row.doc_id, row.size, row.text_crc32) for row in assignments],
        [
            (doc_id, len(content) + 8, zlib.crc32(content))
            for doc_id, content in encoded_docs
        ],
    )
    assert len({(row.text_crc32, row.shard) for row in assignments}) == len(
        {content for _, content in encoded_docs}
    )
    for shard in range(5):
        rows = [row for row in assignments if row.shard == shard]
        assert sorted(row.position for row in rows) == list(range(len(rows)))
        assert sum(row.size for row in rows) == pytest.approx(
            sum(row.size for row in assignments) / 5, rel=0.02
        )


def test_url_model_matches_ngram_reference_and_minimizes_loss(spark):
    rng = random.Random(0)
    url_labels = {
        (f"{host}.org", f"/{path}"): rng.random() < 0.3
        for host, path in (generate_words(rng, 2) for _ in range(60))
    }
    url_labels |= {("é.org", ""): True, ("", ""): False}

    def extract_ngrams(part: str, text: str) -> list[tuple[str, str]]:
        return [
            (part, f"^{text}$"[i : i + size])
            for size in GRAM_LENGTHS
            for i in range(len(text) + 3 - size)
        ]

    url_ngrams = {
        url: list(map(extract_ngrams, ("host", "path"), url)) for url in url_labels
    }
    ngrams_df = create_test_df(
        spark,
        {ngram for parts in url_ngrams.values() for part in parts for ngram in part},
        "a string, b string",
    )
    feature_index = dict(
        ngrams_df.select(
            F.struct("a", "b"), F.pmod(F.hash("a", "b"), F.lit(NUM_FEATURES))
        ).collect()
    )
    labelled = [
        (f"http://{host}{path}", "block" if blocked else "allow")
        for (host, path), blocked in url_labels.items()
    ]
    pages_df = create_test_df(spark, labelled, "url string, verdict string").withColumn(
        "page_id", F.lit(1)
    )
    model = train_url_model(pages_df)

    gradient = 1e-4 * np.array(model.weights)
    class_counts = Counter(url_labels.values())
    for row in filter_urls(pages_df, model, rules=()).collect():
        url = (row.host, row.path)
        features = [
            (feature_index[ngram], len(part) ** -0.5)
            for part in url_ngrams[url]
            for ngram in part
        ]
        margin = model.intercept + sum(
            model.weights[index] * value for index, value in features
        )
        assert row.block_probability == pytest.approx(1 / (1 + math.exp(-margin)))
        for index, value in features:
            gradient[index] += (
                value
                * (row.block_probability - url_labels[url])
                / (2 * class_counts[url_labels[url]])
            )
    assert np.abs(gradient).max() < 1e-4


def test_sampling_rates_match_per_document_raking(spark):
    rng = random.Random(0)
    values = (["web", "web", "books", None], ["en", "en", "fr"], "aaab")
    docs = [
        (doc_id, *map(rng.choice, values), rng.choice([None, 0, 5, 80]))
        for doc_id in range(500)
    ]
    powers = {"source": 0.5, "lang": 0.0, "topic": 0.9}
    tokens = np.array([doc[-1] or 0 for doc in docs])
    rates = np.ones(len(docs))
    for _, (col_index, power) in itertools.product(
        range(50), enumerate(powers.values(), 1)
    ):
        group_masks = [
            np.array([doc[col_index] == value for doc in docs])
            for value in set(values[col_index - 1])
        ]
        target_weights = [tokens[mask].sum() ** power for mask in group_masks]
        for mask, weight in zip(group_masks, target_weights, strict=True):
            rates[mask] *= (
                0.2
                * tokens.sum()
                * weight
                / sum(target_weights)
                / (tokens * rates)[mask].sum()
            )

    docs_df = create_test_df(
        spark, docs, "doc_id long, source string, lang string, theme string, words long"
    )
    docs_df = docs_df.withColumns({"topic": F.col("theme"), "n_tokens": F.col("words")})
    mixture = fit_mixture(
        docs_df,
        {name: Target(power=power) for name, power in powers.items()},
        token_share=0.2,
    )
    assert dict(
        mixture.draw(docs_df).select("doc_id", "rate").collect()
    ) == pytest.approx(dict(enumerate(rates)))


def test_quality_scores_match_regularized_discriminant_analysis(spark):
    num_features = len(quality.STATISTICS)
    rng = np.random.default_rng(0)
    class_samples = [
        rng.normal(9, 1.2, (40, num_features)),
        rng.normal(9.2, 1, (160, num_features)),
    ]
    features = np.vstack(class_samples)
    scatter_matrices = [
        len(samples) * np.cov(samples.T, bias=True) for samples in class_samples
    ]
    pooled_cov = sum(scatter_matrices) / len(features)
    densities = []
    for samples, scatter in zip(class_samples, scatter_matrices, strict=True):
        covariance = (
            0.7
            * (scatter + (num_features + 1) * pooled_cov)
            / (len(samples) + num_features + 1)
            + 0.3 * pooled_cov
        )
        covariance = 0.8 * covariance + np.diag(0.2 * np.diag(covariance) + 0.001)
        distances = np.array(
            [
                offset @ np.linalg.solve(covariance, offset)
                for offset in features - samples.mean(axis=0)
            ]
        )
        densities.append(
            (len(samples) + 1)
            * np.exp(-distances / 2)
            / np.sqrt(np.linalg.det(covariance))
        )

    examples = [
        (doc_id, row, int(doc_id >= 40)) for doc_id, row in enumerate(features.tolist())
    ]
    examples = create_test_df(
        spark, examples, "doc_id long, statistics array<double>, label int"
    ).repartition(3)
    model = quality.fit_quality_model(examples, pooling=0.3, diagonal=0.2)
    scores = dict(examples.select("doc_id", model.score(F.col("statistics"))).collect())
    assert scores == pytest.approx(
        dict(enumerate(densities[1] / sum(densities))), abs=1e-8
    )


def test_toxicity_automaton_matches_brute_force_phrase_search(spark):
    rng = random.Random(0)
    spellings = {
        "zork": ["zork", "Z0RK", "z\N{CYRILLIC SMALL LETTER O}rk"],
        "mab": ["m4b"],
        "zorks": ["zorks"],
    }
    lexicon = Lexicon(
        {"zork": 0.3, "zork zork": 0.2, "mab zork": 0.1}, ["zork mab", "zorks mab zork"]
    )
    docs = [rng.choices(list(spellings), k=rng.randint(0, 12)) for _ in range(200)]

    def find_spans(words: list[str], phrase: str) -> list[tuple[int, int]]:
        candidate_spans = itertools.combinations(range(len(words) + 1), 2)
        return [
            (start, end)
            for start, end in candidate_spans
            if words[start:end] == phrase.split()
        ]

    def score_by_brute_force(words: list[str]) -> tuple[float, list[str]]:
        exception_spans = [
            span for phrase in lexicon.exceptions for span in find_spans(words, phrase)
        ]
        matches = [
            term
            for term in lexicon.weights
            for start, end in find_spans(words, term)
            if not any(low <= start and end <= high for low, high in exception_spans)
        ]
        normalized_weight = sum(map(lexicon.weights.get, matches)) / math.sqrt(
            1 + len(words) / LENGTH_UNIT
        )
        return 1 - math.exp(-normalized_weight), sorted(set(matches))

    texts = [
        ", ".join(rng.choice(spellings[word]) for word in words) or None
        for words in docs
    ]
    assert_same_rows(
        score_toxicity(create_test_df(spark, enumerate(texts)), lexicon).select(
            "doc_id", "score", "terms"
        ),
        [(doc_id, *score_by_brute_force(words)) for doc_id, words in enumerate(docs)],
    )


def test_language_classifier_ranks_by_votes_then_margin_then_class_order():
    pairs = list(itertools.combinations(range(4), 2))
    outcomes = list(itertools.product([-2.0, -1.0, 0.0, 1.0], repeat=len(pairs)))

    def predict_class(margins: tuple[float, ...]) -> int:
        class_margins = defaultdict(list)
        for (first, second), margin in zip(pairs, margins, strict=True):
            class_margins[first].append(margin)
            class_margins[second].append(-margin)
        return max(
            class_margins,
            key=lambda label: (
                sum(margin > 0 for margin in class_margins[label]),
                sum(class_margins[label]),
                -label,
            ),
        )

    predictions, confidences = OneVsOneClassifier(
        ["ca", "es", "fr", "pt"], np.eye(len(pairs) + 1, len(pairs))
    ).decide(np.array(outcomes))
    assert predictions.tolist() == list(map(predict_class, outcomes))
    assert confidences[outcomes.index((0.0,) * len(pairs))] == 0.5
