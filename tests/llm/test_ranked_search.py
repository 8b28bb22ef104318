"""Tests comparing ranked search with brute-force scoring of every query-document pair."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from reeltrace.llm.ranked_search import TERM, build_search_index, search
from reeltrace.llm.top_k import (
    Postings,
    TopKCollector,
    accumulate_postings,
    traverse_postings,
)
from tests.llm.corpora import create_test_df, generate_words
from tests.support import assert_same_rows, get_physical_plan

QUERIES_SCHEMA = "query_id long, text string"


def count_terms(text: str | None) -> Counter:
    return Counter(re.findall(TERM, (text or "").encode().lower().decode()))


def rank_by_brute_force(
    texts: dict[int, str | None], queries: dict[int, str | None], k: int
) -> list[tuple]:
    docs = {
        doc_id: terms for doc_id, text in texts.items() if (terms := count_terms(text))
    }
    total_terms = sum(terms.total() for terms in docs.values())
    doc_freqs = Counter(term for terms in docs.values() for term in terms)

    def score(doc_terms: Counter, query_terms: Counter) -> int:
        length_norm = 50 + 50 * doc_terms.total() * len(docs) // total_terms
        idf = {
            term: math.floor(
                1000 * math.log((2 * len(docs) + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in query_terms
        }
        return sum(
            idf[term]
            * (10**9 * doc_terms[term] // (1000 * doc_terms[term] + 20 * length_norm))
            for term in query_terms
        )

    rows = []
    for query_id, text in queries.items():
        query_terms = count_terms(text)
        top_k = sorted(
            (-score(terms, query_terms), doc_id) for doc_id, terms in docs.items()
        )[:k]
        rows += [
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, start=1)
            if neg_score
        ]
    return rows


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(0)
    texts = [
        " ".join(generate_words(rng, rng.randint(1, 60), rng.choice(["en", "fr"])))
        for _ in range(400)
    ]
    texts += [texts[0]] * 200 + [
        None,
        "",
        "?!",
        "É_x É-9 é",
        "th " * 300_000 + "needle",
    ]
    return dict(zip(rng.sample(range(-1000, 1000), len(texts)), texts, strict=True))


@pytest.fixture(scope="module")
def index(spark, texts, tmp_path_factory):
    doc_id, text = next(iter(texts.items()))
    docs_df = create_test_df(
        spark, [*texts.items(), (doc_id, text), (doc_id, None), (None, "needle")]
    ).repartition(3)
    return build_search_index(
        docs_df, str(tmp_path_factory.mktemp("search") / "index"), segment_bytes=8000
    )


@pytest.mark.parametrize(("k", "block_terms"), [(3, 10_000), (50, 100)])
def test_ranking_matches_brute_force_with_ties_and_edge_cases(
    spark, texts, index, k, block_terms
):
    rng = random.Random(1)
    queries = [
        " ".join(generate_words(rng, rng.randint(1, 25), language))
        for language in ("en", "fr") * 10
    ]
    queries += [
        next(iter(texts.values())),
        None,
        "",
        "unknown",
        "NEEDLE É",
        "ing x " * 50_000,
    ]
    rows = [*enumerate(queries), (0, queries[0]), (None, "th"), (1, "needle")]
    queries[1] += " needle"
    result_df = search(
        index, create_test_df(spark, rows, QUERIES_SCHEMA), k, block_terms=block_terms
    )
    assert_same_rows(result_df, rank_by_brute_force(texts, dict(enumerate(queries)), k))


def test_short_query_terms_are_pushed_down_to_scan(spark, texts, index):
    result_df = search(index, create_test_df(spark, [(7, "Needle")], QUERIES_SCHEMA))
    assert re.search(
        r"PushedFilters: .*EqualTo\(term,needle\)",
        get_physical_plan(result_df, "formatted"),
    )
    assert_same_rows(result_df, rank_by_brute_force(texts, {7: "needle"}, 50))


def test_term_in_every_document_has_zero_weight(spark, output):
    index = build_search_index(create_test_df(spark, enumerate(["the"] * 600)), output)
    assert search(index, create_test_df(spark, [(1, "the")], QUERIES_SCHEMA)).isEmpty()


def test_empty_tables(spark, index, output):
    assert search(index, create_test_df(spark, [], QUERIES_SCHEMA)).isEmpty()
    assert search(
        build_search_index(create_test_df(spark, []), output),
        create_test_df(spark, [(1, "th")], QUERIES_SCHEMA),
    ).isEmpty()


def test_long_posting_list_is_probed_only_for_candidates_from_short_lists():
    class ReadCountingList(list):
        reads = 0

        def __getitem__(self, key):
            ReadCountingList.reads += (
                len(range(len(self))[key]) if isinstance(key, slice) else 1
            )
            return super().__getitem__(key)

    long_postings = Postings(list(range(10_000)), ReadCountingList([1, 2] * 5000), 2)
    collector = TopKCollector(2)
    accumulated_postings = accumulate_postings(
        np.array([7, 500, 9000, 500, 8001]), np.array([10, 6, 3, 6, 10]), collector
    )
    traverse_postings([accumulated_postings, long_postings], range(10_000), collector)
    assert sorted(collector.entries()) == [(7, 12), (500, 13)]
    assert ReadCountingList.reads == 3
