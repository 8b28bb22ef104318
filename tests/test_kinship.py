"""Tests for fuzzy title matching and clustering against brute-force pairwise comparison."""

import itertools
from collections import Counter

from reeltrace.plans.kinship import fuzzy_title_matches, title_families
from tests.brute_force import edit_distance, find_connected_components
from tests.support import assert_same_rows, fetch_sql_rows


def test_fuzzy_title_matches_agree_with_brute_force(spark, any_data):
    unmatched_names = fetch_sql_rows(
        any_data, "matched_recordings", "file_key, clean_name", "matched_by = 'none'"
    )
    titles = fetch_sql_rows(any_data, "title_winners", "title_key, row_seq")
    expected = [
        (file_key, title, name, task_seq, distance)
        for (file_key, name), (title, task_seq) in itertools.product(
            unmatched_names, titles
        )
        if len(name) >= 8 and (distance := edit_distance(name, title, 2)) <= 2
    ]
    assert expected
    assert_same_rows(fuzzy_title_matches(spark, any_data), expected)


def test_title_families_agree_with_brute_force(spark, any_data):
    counts = Counter(
        title
        for (title,) in fetch_sql_rows(
            any_data, "keyed_tasks", "title_key", "title_key <> ''"
        )
    )
    pairs = itertools.combinations_with_replacement(counts, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if a == b or (min(len(a), len(b)) >= 8 and edit_distance(a, b, 1) == 1)
    ]
    expected = [
        (
            title,
            counts[title],
            min(component, key=lambda member: (-counts[member], member)),
            len(component),
        )
        for component in find_connected_components(edges)
        for title in component
    ]
    assert_same_rows(title_families(spark, any_data), expected)
