"""Tests for the relational operators against brute force, on skewed data where one hot key spans most partitions."""

import itertools
import random
import statistics
from collections import defaultdict

import pytest

from reeltrace.operators.components import connected_components
from reeltrace.operators.intervals import overlapping_pairs
from reeltrace.operators.joins import lookup, null_safe_lookup, left_join_details
from reeltrace.operators.ordered import (
    exact_median,
    bidirectional_asof_join,
    with_row_number,
    find_consecutive_runs,
)
from reeltrace.operators.rows import first_per_key, last_per_key, union_by_name
from reeltrace.operators.similarity import one_edit_edges, within_two_edits
from tests.brute_force import edit_distance, find_connected_components
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("many_partitions")

GROUPS = ["hot"] * 6 + [None, None, "a", "z"]


@pytest.fixture
def dice():
    return random.Random(1)


def group_rows(rows):
    grouped = defaultdict(list)
    for group, *values in rows:
        grouped[group].append(tuple(values))
    return grouped.items()


def collect_component_sets(components):
    return {
        frozenset(node for (node,) in nodes)
        for _, nodes in group_rows(components.select("component", "node").collect())
    }


def test_first_and_last_per_key_return_whole_rows_including_nulls(spark):
    df = spark.createDataFrame(
        [("k", 1, "a", None), ("k", 2, None, "b"), (None, 3, "c", "d")],
        ["key", "seq", "x", "y"],
    )
    assert_same_rows(
        first_per_key(df, "key", "seq"), [("k", 1, "a", None), (None, 3, "c", "d")]
    )
    assert_same_rows(
        last_per_key(df, "key", "seq"), [("k", 2, None, "b"), (None, 3, "c", "d")]
    )


def test_union_by_name_fills_missing_columns_with_null(spark):
    wide_df = spark.createDataFrame([(1, "a")], ["n", "x"])
    narrow_df = spark.createDataFrame([(1,), (1,)], ["n"])
    assert_same_rows(
        union_by_name([wide_df, narrow_df]), [(1, "a"), (1, None), (1, None)]
    )


def test_joins_differ_only_in_null_key_handling(spark):
    df = spark.createDataFrame([("k", 1), (None, 2), ("stray", 3)], ["key", "n"])
    lookup_df = spark.createDataFrame(
        [("k", "x"), (None, "y"), ("unused", "z")], ["key", "value"]
    )
    assert_same_rows(
        lookup(df, lookup_df, "key", salt_nulls_by="n"),
        [("k", 1, "x"), (None, 2, None), ("stray", 3, None)],
    )
    assert_same_rows(
        null_safe_lookup(df, lookup_df, "key"),
        [("k", 1, "x"), (None, 2, "y"), ("stray", 3, None)],
    )
    assert_same_rows(
        left_join_details(lookup_df, df, "key"),
        [("k", 1, "x"), (None, 2, "y"), ("unused", None, "z")],
    )


def test_with_row_number_matches_brute_force(spark, dice):
    rows = [(dice.choice(GROUPS), value) for value in dice.sample(range(10_000), 400)]
    numbered_df = with_row_number(
        spark.createDataFrame(rows, "g string, v int"), ["g"], ["v"], "n"
    )
    expected = [
        (g, *value, n)
        for g, values in group_rows(rows)
        for n, value in enumerate(sorted(values), start=1)
    ]
    assert_same_rows(numbered_df, expected)


def test_exact_median_matches_brute_force(spark, dice):
    rows = [
        (dice.choice(GROUPS), float(dice.choice([7, dice.randrange(300)])))
        for _ in range(500)
    ]
    rows += [
        ("one", 4.0),
        ("even", 1.0),
        ("even", 2.0),
        ("even", 5.0),
        ("even", 9.0),
        ("even", None),
    ]
    medians = exact_median(
        spark.createDataFrame(rows, "g string, v double"), ["g"], "v", "median"
    )
    expected = [
        (g, statistics.median(v for (v,) in values if v is not None))
        for g, values in group_rows(rows)
    ]
    assert_same_rows(medians, expected)


@pytest.mark.parametrize("mark_count", [4, 150])
def test_bidirectional_asof_join_matches_brute_force(spark, dice, mark_count):
    left_rows = [
        (dice.choice(GROUPS), dice.choice([50, dice.randrange(100)]), row_id)
        for row_id in range(300)
    ]
    right_rows = list(
        {(dice.choice(GROUPS), dice.randrange(100)) for _ in range(mark_count)}
    )
    joined_df = bidirectional_asof_join(
        spark.createDataFrame(left_rows, "g string, t int, id int"),
        spark.createDataFrame(right_rows, "g string, t int"),
        ["g"],
        "t",
        "id",
    )
    expected = [
        (
            row_id,
            max(
                (t for g, t in right_rows if g == group and t <= left_time),
                default=None,
            ),
            min(
                (t for g, t in right_rows if g == group and t > left_time), default=None
            ),
        )
        for group, left_time, row_id in left_rows
    ]
    assert_same_rows(joined_df.select("id", "before.t", "after.t"), expected)


@pytest.mark.parametrize("chance_of_change", [0.01, 0.6])
def test_find_consecutive_runs_matches_brute_force(spark, dice, chance_of_change):
    rows, value = [], None
    for seq in range(500):
        value = (
            dice.choice(["x", "y", None]) if dice.random() < chance_of_change else value
        )
        rows.append((dice.choice(GROUPS), seq // 40, seq, value))
    expected = []
    for group, members in group_rows(rows):
        runs = [
            list(run)
            for _, run in itertools.groupby(members, key=lambda member: member[2])
        ]
        starts = [run[0][0] for run in runs] + [None]
        expected += [
            (group, n + 1, run[0][2], starts[n], starts[n + 1], len(run))
            for n, run in enumerate(runs)
        ]
    df = spark.createDataFrame(
        dice.sample(rows, len(rows)), "g string, day int, seq int, value string"
    )
    assert_same_rows(
        find_consecutive_runs(df, ["g"], ["day", "seq"], "value"), expected
    )


def test_overlapping_pairs_matches_brute_force(spark, dice):
    starts = [dice.randrange(200) for _ in range(150)]
    rows = [
        (dice.choice("aaab"), n, start, start + dice.choice([1, 1, 2, 10, 10**12]))
        for n, start in enumerate(starts)
    ]
    pairs = overlapping_pairs(
        spark.createDataFrame(rows, "g string, id int, start long, end long"),
        ["g"],
        batch=7,
    )
    expected = [
        (
            a[1],
            b[1],
        )
        for a, b in itertools.permutations(rows, 2)
        if a[0] == b[0] and (a[2], a[1]) < (b[2], b[1]) and b[2] < a[3]
    ]
    assert_same_rows(pairs.select("first.id", "second.id"), expected)


@pytest.mark.parametrize(
    "finish_edges", [0, 1000], ids=["contracted to the end", "finished in one step"]
)
def test_connected_components_on_chain_star_and_sparse_graphs(
    spark, dice, settings, finish_edges
):
    settings({"spark.sql.shuffle.partitions": "3"})
    edges = [(n, n + 1) for n in range(200)] + [(1000, n) for n in range(1001, 1200)]
    edges += [tuple(dice.sample(range(2000, 2200), 2)) for _ in range(120)]
    edges_df = spark.createDataFrame(
        edges + edges[:9] + [(5000, 5000)], "node long, other long"
    )
    assert collect_component_sets(
        connected_components(edges_df, finish_edges)
    ) == find_connected_components(edges)


def test_connected_components_on_empty_graph(spark):
    assert connected_components(
        spark.createDataFrame([], "node long, other long")
    ).isEmpty()


def generate_misspellings(rng, count):
    texts = set()
    while len(texts) < count:
        chars = list(
            rng.choice(
                [
                    "série 🎥 000",
                    "série 🎥 000",
                    "ababababab",
                    "ab",
                    "um título bem mais longo " * 2,
                ]
            )
        )
        for _ in range(rng.randrange(4)):
            position = rng.choice(
                [rng.randrange(len(chars) + 1), max(len(chars) - rng.randrange(4), 0)]
            )
            chars[position : position + rng.randrange(2)] = rng.choice(
                ["", *"ab012é🎬"]
            )
        texts.add("".join(chars) or "a")
    return sorted(texts)


@pytest.mark.parametrize("block", [256, 5])
def test_one_edit_edges_yields_same_components_as_brute_force(spark, dice, block):
    texts = generate_misspellings(dice, 200)
    edges = one_edit_edges(
        spark.createDataFrame(list(enumerate(texts)), "id long, text string"), block
    ).collect()
    one_edit_pairs = [
        (a, b)
        for a, b in itertools.combinations(range(len(texts)), 2)
        if edit_distance(texts[a], texts[b], 1) == 1
    ]
    assert {tuple(sorted(edge)) for edge in edges} <= set(one_edit_pairs)
    assert find_connected_components(edges) == find_connected_components(one_edit_pairs)


@pytest.mark.parametrize(
    "pairs_per_row", [2.0, 0.02], ids=["compared at once", "narrowed repeatedly"]
)
def test_within_two_edits_finds_every_pair(spark, dice, pairs_per_row):
    probes = generate_misspellings(dice, 80)
    targets = generate_misspellings(dice, 200)
    probes_df, targets_df = (
        spark.createDataFrame(list(zip(texts)), "text string")
        for texts in (probes, targets)
    )
    expected = [
        (a, b, distance)
        for a in probes
        for b in targets
        if (distance := edit_distance(a, b, 2)) <= 2
    ]
    assert_same_rows(within_two_edits(probes_df, targets_df, pairs_per_row), expected)


def test_edits_are_detected_at_any_position_in_long_strings(spark, dice):
    text = "".join(dice.choices("abcdé ", k=3000))
    one_edit = text[:-1]
    two_edits = text[:1500] + "x" + text[1501:-1]
    three_edits = text[:-3] + "xyz"
    texts_df = spark.createDataFrame(
        list(enumerate([text, one_edit, two_edits, three_edits])),
        "id long, text string",
    )
    matches_df = within_two_edits(
        texts_df.where("id = 0").select("text"), texts_df.select("text")
    )
    assert_same_rows(
        matches_df.select("target", "distance"),
        [(text, 0), (one_edit, 1), (two_edits, 2)],
    )
    assert find_connected_components(one_edit_edges(texts_df).collect()) == {
        frozenset([0, 1, 2])
    }
