"""Tests for SetSketch properties and for near-duplicate groups against a brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from reeltrace.llm import near_duplicates
from reeltrace.llm.batches import sizes_to_bounds
from reeltrace.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from reeltrace.llm.setsketch import JointEstimate, merge, build_sketches
from reeltrace.llm.shingles import Sets
from tests.brute_force import find_connected_components
from tests.llm.corpora import create_test_df, generate_words
from tests.support import assert_same_rows


def compute_sketches(*sets: np.ndarray) -> np.ndarray:
    return build_sketches(
        Sets(np.concatenate(sets), sizes_to_bounds(np.array(list(map(len, sets)))))
    )


def generate_hashes(seed: int, count: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(2**64, size=count, dtype=np.uint64)


def test_merged_sketches_equal_union_sketch_regardless_of_batch():
    hashes = generate_hashes(0, 5000)
    left, right, empty = compute_sketches(hashes[:3], hashes[1:], hashes[:0])
    assert np.array_equal(merge(left, right), compute_sketches(hashes)[0])
    assert not empty.any()


@pytest.mark.parametrize(("union", "shared"), [(10, 8), (1000, 800), (1000, 300)])
def test_jaccard_estimate_is_accurate_with_no_false_negatives_at_threshold(
    union, shared
):
    estimates, candidate_flags = [], []
    for seed in range(100):
        hashes = generate_hashes(seed, union)
        size = (union + shared) // 2
        registers = compute_sketches(hashes[:size], hashes[-size:])
        estimate = JointEstimate(registers[0], size, registers[1:], np.array([size]))
        estimates.append(estimate.similarity()[0])
        candidate_flags.append(estimate.may_reach(0.8)[0])
    assert np.mean(estimates) == pytest.approx(shared / union, abs=0.01)
    assert np.std(estimates) < 0.04
    assert set(candidate_flags) == {shared / union >= 0.8}


@pytest.mark.parametrize("width", [2, 5])
def test_groups_match_brute_force_with_small_cell_size(spark, width):
    rng = random.Random(width)

    def replace_random_words(words: list[str], num_edits: int) -> list[str]:
        edit_positions = rng.sample(range(len(words)), num_edits)
        return [
            f"new{rng.random()}" if i in edit_positions else word
            for i, word in enumerate(words)
        ]

    original = generate_words(rng, 40 * width)
    shared_prefix = generate_words(rng, 100)
    texts = [replace_random_words(original, rng.randint(0, 7)) for _ in range(150)]
    texts += itertools.accumulate(
        [4] * 30, replace_random_words, initial=generate_words(rng, 40 * width)
    )
    texts += [
        shared_prefix + generate_words(rng, rng.randint(5, 40)) for _ in range(80)
    ]
    rng.shuffle(texts)

    shingles = [
        {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}
        for words in texts
    ]
    pairs = itertools.combinations_with_replacement(range(len(shingles)), 2)
    groups = find_connected_components(
        (a, b)
        for a, b in pairs
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    )
    assert 10 < len(groups) < 200
    docs_df = create_test_df(spark, enumerate(map(" ".join, texts)))
    assert_same_rows(
        find_near_duplicates(
            docs_df, SimilarityConfig(shingle_words=width, cell_bytes=40_000)
        ),
        [
            (doc_id, len(shingles[doc_id]), min(group), doc_id == min(group))
            for group in groups
            for doc_id in group
        ],
    )


def test_shared_template_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    row_counts = []
    original_merge_in_tiles = near_duplicates._merge_in_tiles

    def merge_in_tiles_spy(df, *args):
        row_counts.append(df.count())
        return original_merge_in_tiles(df, *args)

    monkeypatch.setattr(near_duplicates, "_merge_in_tiles", merge_in_tiles_spy)
    template = " ".join(map(str, range(100)))
    docs_df = create_test_df(
        spark,
        [
            (doc_id, template + "".join(f" {doc_id}-{i}" for i in range(15)))
            for doc_id in range(1000)
        ],
    )
    assert (
        find_near_duplicates(docs_df, SimilarityConfig(cell_bytes=40_000))
        .where("kept")
        .count()
        == 1000
    )
    assert sum(row_counts) < 2000


def test_hash_collisions_cause_no_false_or_missed_matches(spark, monkeypatch):
    original_sketch_texts = near_duplicates._sketch_texts

    def sketch_with_constant_digest(*args):
        for batch in original_sketch_texts(*args):
            yield batch.set_column(
                batch.schema.get_field_index("digest"),
                "digest",
                pa.repeat(b"same", len(batch)),
            )

    monkeypatch.setattr(near_duplicates, "_sketch_texts", sketch_with_constant_digest)
    texts = [
        "a b a",
        "a b a",
        "B  a b",
        "c d",
        "c d",
        "e f g h i",
        "e f g h i j",
        "a b",
    ]
    result_df = find_near_duplicates(
        create_test_df(spark, enumerate(texts)), SimilarityConfig(shingle_words=2)
    )
    assert_same_rows(
        result_df.select("doc_id", "component_id"), enumerate([0, 0, 0, 3, 3, 5, 5, 7])
    )


def test_edge_case_rows(spark):
    long_text = " ".join(map(str, range(200_000)))
    docs = [
        *[(1, "A b c d e f g h")] * 2,
        (2, "a\tb c d e f g\nh i"),
        (3, "b c d e f g h x"),
        (-4, "Éa"),
        (5, " ÉA "),
        (6, "éa"),
        *[(7, None), (8, None), (9, " "), (10, "")],
        (None, "Éa"),
        *[(11, long_text), (12, f"{long_text} more"), (13, long_text[:100_000])],
    ]
    rows = find_near_duplicates(create_test_df(spark, docs)).collect()
    assert_same_rows(
        [(row.doc_id, row.component_id, row.kept) for row in rows],
        [(2, 1, False), (5, -4, False), (12, 11, False)]
        + [
            (doc_id, doc_id, True)
            for doc_id in (1, 3, -4, 6, 7, 8, 9, 10, None, 11, 13)
        ],
    )
    assert {1: 4, 5: 1, 7: 0, 9: 0, 11: 199_996}.items() <= {
        row.doc_id: row.n_shingles for row in rows
    }.items()


def test_empty_table(spark):
    assert find_near_duplicates(create_test_df(spark, [])).isEmpty()
