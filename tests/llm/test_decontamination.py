"""Tests of phrase search against a brute-force scan, and of the contamination rule's boundary conditions."""

import random

import pytest

from reeltrace.llm import corpus
from reeltrace.llm.decontamination import find_contamination
from reeltrace.llm.positional_index import (
    build_index,
    find_phrases,
    get_postings,
    read_index,
)
from tests.llm.corpora import create_test_df
from tests.support import assert_same_rows, sum_operator_metric

BENCHMARK_SCHEMA = "item_id long, text string"
ITEM_WORDS = [f"q{number}" for number in range(15)]


def find_phrase_matches(words: list[str], terms: list[str], slop: int):
    for start in range(len(words)):
        window_iter = iter(enumerate(words[start : start + len(terms) + slop], start))
        positions = [
            next((pos for pos, word in window_iter if word == term), None)
            for term in terms
        ]
        if positions and None not in positions and positions[0] == start:
            yield start, positions[-1] + 1


@pytest.mark.parametrize(
    ("slop", "broadcast_bytes"), [(0, corpus.BROADCAST_BYTES), (2, -1)]
)
def test_stored_index_search_matches_brute_force_scan(
    spark, output, monkeypatch, slop, broadcast_bytes
):
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(slop)
    docs = [rng.choices("aaabbcde", k=rng.randint(0, 40)) for _ in range(60)]
    phrases = [rng.choices("abcdez", k=rng.randint(0, 5)) for _ in range(40)]
    build_index(
        create_test_df(spark, enumerate(map(" ".join, docs))), output, segment_bytes=200
    )
    phrases_df = create_test_df(
        spark, enumerate(phrases), "phrase_id long, terms array<string>"
    )
    matches_df = find_phrases(
        read_index(spark, output), phrases_df, slop, phrases_per_block=10
    )
    expected = [
        (phrase_id, doc_id, *span)
        for phrase_id, terms in enumerate(phrases)
        for doc_id, words in enumerate(docs)
        for span in find_phrase_matches(words, terms, slop)
    ]
    assert_same_rows(matches_df.select("phrase_id", "doc_id", "start", "end"), expected)


def test_single_phrase_lookup_scans_small_fraction_of_index(spark):
    text_expr = "array_join(transform(sequence(0, 99), at -> concat('é', (id * 100 + at) * 7919 % 200000)), ' ') AS text"
    index_df = build_index(
        spark.range(0, 8000, numPartitions=4).selectExpr("id AS doc_id", text_expr)
    )
    terms = [f"é{pos * 7919}" for pos in (3, 4, 5)]
    scanned_rows = sum_operator_metric(
        get_postings(index_df, create_test_df(spark, zip(terms), "term string")),
        "Scan",
        "numOutputRows",
    )
    assert scanned_rows < 0.02 * index_df.count()
    matches_df = find_phrases(
        index_df,
        create_test_df(spark, [(0, terms)], "phrase_id long, terms array<string>"),
    )
    assert_same_rows(
        matches_df.select("doc_id", "start", "end"),
        [(doc_id, 3, 6) for doc_id in range(0, 8000, 2000)],
    )


def test_contamination_handles_edge_cases(spark):
    ngram = " ".join(ITEM_WORDS[:13])
    benchmark = [
        (9, " ".join(ITEM_WORDS)),
        (10, ngram),
        (10, ngram),
        (2, "Éa, B"),
        (None, "unnamed"),
        (3, None),
        (4, "?!"),
    ]
    docs = [
        (1, ngram.upper() + " x" * 247),
        (2, ngram + " x" * 248),
        (3, " ".join(ITEM_WORDS[:12])),
        (4, "x " * 300_000 + "-".join(ITEM_WORDS)),
        *[(5, "Éa_b éa b Éa b")] * 2,
        (None, "unnamed"),
        (6, None),
        (7, ""),
    ]
    result_df = find_contamination(
        create_test_df(spark, docs), create_test_df(spark, benchmark, BENCHMARK_SCHEMA)
    )
    assert_same_rows(
        result_df.selectExpr(
            "doc_id", "n_words", "n_hit", "item_ids", "spans.start", "contaminated"
        ),
        [
            (1, 260, 13, ["10", "9"], [0], True),
            (2, 261, 13, ["10", "9"], [0], False),
            (3, 12, 0, [], [], False),
            (4, 300_015, 15, ["10", "9"], [300_000], False),
            *[(5, 6, 4, ["2"], [0, 4], True)] * 2,
            (None, 1, 1, [], [0], True),
            (6, 0, 0, [], [], False),
            (7, 0, 0, [], [], False),
        ],
    )


@pytest.mark.parametrize(
    ("docs", "benchmark"), [([], [(1, "a")]), ([(1, "a"), (2, None)], [])]
)
def test_contamination_handles_empty_inputs(spark, docs, benchmark):
    result_df = find_contamination(
        create_test_df(spark, docs), create_test_df(spark, benchmark, BENCHMARK_SCHEMA)
    )
    assert_same_rows(
        result_df.select("doc_id", "contaminated"),
        [(doc_id, False) for doc_id, _ in docs],
    )
