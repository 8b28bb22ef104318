"""Tests for spelling variant grouping against a brute-force comparison of all word pairs."""

import random
from collections import Counter

import pytest

from reeltrace.errors import ConfigurationError
from reeltrace.llm.spelling import group_variants, word_occurrences
from tests.brute_force import edit_distance
from tests.llm.corpora import create_test_df
from tests.support import assert_same_rows


def group_by_brute_force(counts: dict[str, int]) -> list[tuple]:
    neighbors = {
        word: [other for other in counts if edit_distance(word, other, 1) == 1]
        for word in counts
    }
    top_neighbor = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
        if others
    }
    parents = {
        word: other
        for word, other in top_neighbor.items()
        if counts[other] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return [
        (
            word,
            parents.get(word),
            find_root(word),
            count,
            len(neighbors[word]),
            counts.get(parents.get(word)),
        )
        for word, count in counts.items()
    ]


def create_words_df(spark, counts: dict[str | None, int]):
    return create_test_df(spark, zip(Counter(counts).elements()), "word string")


def test_dense_vocabulary_with_double_letters_ties_and_long_words(spark):
    rng = random.Random(0)
    words = {
        "".join(rng.choices("abé😀", [5, 4, 1, 1], k=rng.randint(1, 6)))
        for _ in range(700)
    }
    # Long words are split into blocks, so cover edits at and around the block boundaries.
    for length in (31, 32, 33, 64, 65):
        base = "".join(rng.choices("xyz", k=length))
        words |= {
            base[:i] + replacement + base[i + 1 :]
            for i in (0, 30, 31, 32, length)
            for replacement in ("", "x", "yz")
        }
    counts = {word: rng.choice([1, 1, 2, 4, 9]) for word in sorted(words)}
    assert_same_rows(
        group_variants(create_words_df(spark, counts), 1, 1),
        group_by_brute_force(counts),
    )


def test_variant_chain_resolves_to_root(spark):
    counts = {"abcde" + "z" * step: 3 * 2**step for step in range(7)}
    ignored = {None: 9, "abcd": 900, "abcdf": 2, "abcde\0": 900}
    rows = group_variants(create_words_df(spark, counts | ignored)).collect()
    assert_same_rows(rows, group_by_brute_force(counts))
    assert {row.root for row in rows} == {"abcdezzzzzz"}


def test_edge_case_documents(spark):
    long_word = "".join(random.Random(0).choices("ab", k=60_000))
    typo = long_word[:777] + long_word[778:]
    docs = [
        (1, None),
        (2, ""),
        *[(None, "ÉCOLE école, Ecole-ecole×")] * 3,
        (3, f"{long_word} " * 6),
        *[(4, typo)] * 3,
    ]
    counts = {"École": 3, "école": 3, "ecole": 3, "ecole×": 3, long_word: 6, typo: 3}
    assert_same_rows(
        group_variants(word_occurrences(create_test_df(spark, docs))),
        group_by_brute_force(counts),
    )


def test_empty_table(spark):
    assert group_variants(word_occurrences(create_test_df(spark, []))).isEmpty()


def test_rejects_dominance_that_allows_cycles(spark):
    with pytest.raises(ConfigurationError, match="dominance"):
        group_variants(create_words_df(spark, {}), dominance=1)
