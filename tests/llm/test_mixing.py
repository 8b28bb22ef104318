"""Tests that raking matches the target marginals and that sampling follows the fitted rates."""

import random

import pytest
from pyspark.sql import functions as F

from reeltrace.llm import corpus
from reeltrace.llm.mixing import (
    Target,
    fit_mixture,
    raked_mixture,
    sample_mixture,
    with_strata,
)
from tests.llm.corpora import create_test_df
from tests.support import assert_same_rows


def compute_token_shares(rows, group_col: str, weight_col: str) -> dict:
    total = sum(row.n_tokens for row in rows)
    values = {row[group_col] for row in rows}
    return {
        value: sum(
            row.n_tokens * row[weight_col] for row in rows if row[group_col] == value
        )
        / total
        for value in values
    }


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(0)
    sources = rng.choices(["web", "books", "code", None], [10, 3, 2, 2], k=20_000)
    langs_by_source = {"web": ["en", "fr", "en", "en", "en"]}
    rows = [
        (
            doc_id,
            source,
            rng.choice(langs_by_source.get(source, ["en", "fr"])),
            rng.choice("aab"),
            rng.randint(1, 99),
        )
        for doc_id, source in enumerate(sources)
    ]
    return spark.createDataFrame(
        rows, "doc_id long, source string, lang string, topic string, n_tokens long"
    )


def test_mixture_matches_all_target_marginals(skewed):
    targets = {
        "source": Target(max_levels=2),
        "lang": Target({"en": 3, "fr": 2}),
        "topic": Target(),
    }
    rows = fit_mixture(skewed, targets, token_share=0.2).draw(skewed).collect()
    for weight_col, tolerance in (("rate", 1e-6), ("copies", 0.006)):
        source_shares = compute_token_shares(rows, "source", weight_col)
        assert source_shares == pytest.approx(
            dict.fromkeys(["web", "books", "code", None], 0.05), abs=tolerance
        )
        assert source_shares["code"] + source_shares[None] == pytest.approx(
            0.1, abs=tolerance
        )
        assert compute_token_shares(rows, "lang", weight_col) == pytest.approx(
            {"en": 0.12, "fr": 0.08}, abs=tolerance
        )
        assert compute_token_shares(rows, "topic", weight_col) == pytest.approx(
            {"a": 0.1, "b": 0.1}, abs=tolerance
        )


def test_high_cardinality_source_matches_targets_without_broadcast(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", 0)
    docs_df = spark.range(2000).selectExpr(
        "id AS doc_id",
        "id div 2 AS source",
        "if(id % 2 = 0, 'en', 'fr') AS lang",
        "500 + id div 2 AS n_tokens",
    )
    rows = (
        fit_mixture(
            docs_df, {"source": Target(), "lang": Target({"en": 3})}, token_share=0.2
        )
        .draw(docs_df)
        .collect()
    )
    assert compute_token_shares(rows, "source", "rate") == pytest.approx(
        dict.fromkeys(range(1000), 0.0002)
    )
    assert compute_token_shares(rows, "lang", "rate") == pytest.approx(
        {"en": 0.15, "fr": 0.05}
    )


@pytest.mark.parametrize("max_epochs", [1, 3])
def test_caps_rare_source_at_max_epochs_and_excludes_zero_weight_sources(
    skewed, max_epochs
):
    mixture = fit_mixture(
        skewed, {"source": Target({"code": 1, "web": 1}, default=0)}, 0.9, max_epochs
    )
    rates = dict(mixture.draw(skewed).select("source", "rate").distinct().collect())
    assert (rates["code"], rates["books"], rates[None]) == (max_epochs, 0, 0)
    marginal = mixture.marginal("source").collect()
    expected = {row.value: row.expected_tokens for row in marginal}
    assert (
        expected["code"]
        < max(row.wanted_tokens for row in marginal)
        == pytest.approx(expected["web"])
    )


def test_with_strata_adds_topic_and_token_count(spark):
    docs = [
        (1, None),
        (2, ""),
        (3, "Server, TOKEN patent"),
        (4, "token patent"),
        (5, "tokens " * 100_000 + "theorem"),
    ]
    assert_same_rows(
        with_strata(create_test_df(spark, docs)).select("doc_id", "topic", "n_tokens"),
        [
            (1, "general", 0),
            (2, "general", 0),
            (3, "technical", 3),
            (4, "legal", 2),
            (5, "science", 100_001),
        ],
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, "a b"), (1, "a b"), (None, "c"), (2, "")]]
)
def test_full_token_share_preserves_edge_case_rows_and_all_columns(spark, rows):
    docs_df = create_test_df(spark, rows).withColumns(
        dict.fromkeys(["source", "lang"], F.lit(None).cast("string"))
    )
    assert_same_rows(sample_mixture(docs_df, token_share=1.0), docs_df)


def test_raking_flattens_language_distribution(spark, medium_data):
    rows = raked_mixture(spark, medium_data).withColumn("all", F.lit(1)).collect()
    tempered = {
        lang: share**0.7
        for lang, share in compute_token_shares(rows, "lang", "all").items()
    }
    expected = {
        lang: 0.6 * share / sum(tempered.values()) for lang, share in tempered.items()
    }
    assert compute_token_shares(rows, "lang", "probability") == pytest.approx(
        expected, abs=1e-5
    )
