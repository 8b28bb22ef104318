"""Tests that the filters for oversized buckets keep every similar pair and avoid all-pairs comparison of form texts."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from reeltrace.llm import near_duplicates
from reeltrace.llm.crowds import prefilter_tile, split_by_rare_shingles
from reeltrace.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from reeltrace.llm.shingles import hashed_shingles
from tests.brute_force import find_connected_components
from tests.llm.corpora import create_test_df
from tests.support import assert_same_rows


def generate_form_texts(count: int, num_similar: int) -> list[str]:
    """Generate forms of 20 fields, 30 choices each. The last ``num_similar`` copy about half of another's answers."""
    rng = random.Random(count)
    answers = [[rng.randrange(30) for _ in range(20)] for _ in range(count)]
    for similar_form in answers[count - num_similar :]:
        original = rng.choice(answers)
        for field in rng.sample(range(20), rng.randint(8, 12)):
            similar_form[field] = original[field]
    labels = [
        " ".join(f"label{field}-{word}" for word in range(8)) for field in range(20)
    ]
    return [
        " ".join(
            f"{labels[field]} choice{field}-{choice}"
            for field, choice in enumerate(row)
        )
        for row in answers
    ]


def generate_overlapping_texts(seed: int) -> list[str]:
    """Generate texts of 1 to 300 words with varying overlap and lengths on both sides of the bitmap size boundaries."""
    rng = random.Random(seed)
    sizes = [rng.choice([1, 5, 10, 36, 72, 140, 300]) for _ in range(250)]
    return [
        " ".join(
            map(str, rng.sample(range(size), rng.randint(-(-4 * size // 5), size)))
        )
        for size in sizes
    ]


def find_similar_pairs(
    texts: list[str], shingle_words: int, percent: int = 80
) -> set[tuple[int, int]]:
    shingles = [
        set(zip(*(text.split()[i:] for i in range(shingle_words)), strict=False))
        for text in texts
    ]
    pairs = itertools.combinations(range(len(shingles)), 2)
    return {
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b])
        >= percent * len(shingles[a] | shingles[b])
    }


def test_xor_of_bitmap_halves_is_consistent_with_shorter_bitmap():
    words = [f"word{i}" for i in range(33)]
    empty, short, long = hashed_shingles(
        pa.array(["", " ".join(words[:32]), " ".join(words)]), 1
    ).parities()
    assert (empty, len(short), len(long)) == (bytes(8), 8, 16)
    assert (
        int.from_bytes(long[:8]) ^ int.from_bytes(long[8:]) ^ int.from_bytes(short)
    ).bit_count() == 1


@pytest.mark.parametrize("percent", [50, 80, 100])
@pytest.mark.parametrize("cells", [1, 2])
def test_prefilter_colocates_every_similar_pair_in_bounded_tiles(percent, cells):
    texts = generate_overlapping_texts(percent)
    shingles = hashed_shingles(pa.array(texts), 1)
    ids = np.arange(len(texts))
    assignments = {
        "tile": ids * 0,
        "doc_id": ids,
        "group": ids,
        "cell": ids % cells,
        "partner": (ids + 1) % cells,
    }
    tile = pa.table(
        assignments
        | {
            "weight": ids * 0 + 10,
            "n_shingles": np.diff(shingles.bounds),
            "bitmap": shingles.parities(),
        }
    )
    candidate_tiles = (
        prefilter_tile(tile, percent, 200)
        .group_by(["low", "high"])
        .aggregate([("doc_id", "list")])
    )
    doc_ids_per_tile = candidate_tiles["doc_id_list"].to_pylist()
    candidate_pairs = {
        pair
        for doc_ids in doc_ids_per_tile
        for pair in itertools.combinations(sorted(doc_ids), 2)
    }
    assert {
        (a, b)
        for a, b in find_similar_pairs(texts, 1, percent)
        if (a + 1) % cells == b % cells
    } <= candidate_pairs
    assert max(map(len, doc_ids_per_tile)) <= 40


def test_similar_pairs_share_a_rare_shingle_bucket_where_one_is_active(spark):
    texts = generate_overlapping_texts(0) + generate_form_texts(60, 20)
    rows = [
        (doc_id, doc_id % 200, len(set(text.split())), text)
        for doc_id, text in enumerate(texts)
    ]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, group long, n_shingles long, text string"
    )
    buckets = [set() for _ in texts]
    active_buckets = [set() for _ in texts]
    for row in split_by_rare_shingles(docs_df, 1, 80).collect():
        buckets[row.doc_id].add(row.bucket)
        if row.active:
            active_buckets[row.doc_id].add(row.bucket)
    for a, b in find_similar_pairs(texts, 1):
        assert (
            a % 200 == b % 200
            or buckets[a] & active_buckets[b]
            or active_buckets[a] & buckets[b]
        )


def test_only_forms_with_a_candidate_match_are_reshuffled(spark, monkeypatch):
    row_counts = []
    merge_in_tiles = near_duplicates._merge_in_tiles

    def merge_spy(df, *args):
        row_counts.append(df.count())
        return merge_in_tiles(df, *args)

    monkeypatch.setattr(near_duplicates, "_merge_in_tiles", merge_spy)
    texts = generate_form_texts(700, 60)
    similar_pairs = find_similar_pairs(texts, 2)
    assert 20 < len(similar_pairs) < 60
    components = find_connected_components(
        [*similar_pairs, *((doc_id, doc_id) for doc_id in range(len(texts)))]
    )
    result_df = find_near_duplicates(
        create_test_df(spark, enumerate(texts)),
        SimilarityConfig(shingle_words=2, cell_bytes=40_000),
    )
    assert_same_rows(
        result_df.select("doc_id", "component_id"),
        [(doc_id, min(component)) for component in components for doc_id in component],
    )
    assert row_counts[1] <= 2 * 60 + 20
