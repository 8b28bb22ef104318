"""Tests for shard balancing, row numbering and rebalancing."""

import random
import zlib
from collections import Counter, defaultdict

from reeltrace.llm.sharding import (
    SlotMapStore,
    _balance_shards,
    assign_shards,
    balanced_shards,
    write_shards,
)
from tests.llm.corpora import create_test_df, generate_words
from tests.support import assert_same_rows, read_rows


def assert_contiguous_positions(shard_positions):
    by_shard = defaultdict(list)
    for shard, position in shard_positions:
        by_shard[shard].append(position)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in by_shard.values()
    )


def assert_balanced(rows, num_shards: int):
    shard_sizes = Counter()
    for row in rows:
        shard_sizes[row.shard] += row["size"]
    assert set(shard_sizes) == set(range(num_shards))
    assert max(shard_sizes.values()) <= 1.02 * min(shard_sizes.values())


def test_shards_are_balanced_and_duplicates_are_colocated(spark, medium_data):
    rows = balanced_shards(spark, medium_data).collect()
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_rows(medium_data, "documents")
    }
    assert_same_rows(
        [row[:3] for row in rows],
        [(doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()],
    )
    assert_balanced(rows, 24)
    assert_contiguous_positions((row.shard, row.slot) for row in rows)
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )


def test_resharding_skewed_data_stays_balanced_and_limits_data_movement(
    spark, tmp_path, output
):
    rng = random.Random(0)
    texts = (
        [" ".join(generate_words(rng, 10)) for _ in range(2000)]
        + ["a third of all rows" * 4] * 2000
        + [None] * 2000
    )
    docs_df = create_test_df(spark, enumerate(texts))
    initial, scaled_up, scaled_down = (
        assign_shards(docs_df, output, num_shards).collect() for num_shards in (8, 9, 4)
    )
    for rows, num_shards in ((initial, 8), (scaled_up, 9), (scaled_down, 4)):
        assert_balanced(rows, num_shards)
        assert_contiguous_positions((row.shard, row.position) for row in rows)
    moved = [
        new
        for old, new in zip(sorted(initial), sorted(scaled_up), strict=True)
        if old.shard != new.shard
    ]
    assert sum(row["size"] for row in moved) <= 0.12 * sum(
        row["size"] for row in scaled_up
    )

    store = SlotMapStore(spark, output)
    assert store.versions() == [1, 2, 3]
    written_df = write_shards(docs_df, store.load(1), str(tmp_path / "shards"))
    expected = [
        (row.doc_id, texts[row.doc_id], row.shard, "in the way") for row in initial
    ]
    assert_same_rows(written_df.select("doc_id", "text", "shard", "size"), expected)


def test_edge_case_rows(spark, output):
    docs = [(1, None), (2, ""), (3, "é"), (3, "é"), (None, "x"), (4, "x" * 2_000_000)]
    rows = assign_shards(create_test_df(spark, docs), output, shards=2).collect()
    assert Counter(row["size"] for row in rows) == {8: 2, 10: 2, 9: 1, 2_000_008: 1}
    assert sorted(Counter(row.shard for row in rows).values()) == [1, 5]
    assert_contiguous_positions((row.shard, row.position) for row in rows)


def test_empty_table(spark, output):
    assert assign_shards(create_test_df(spark, []), output, shards=2, slots=4).isEmpty()
    assert SlotMapStore(spark, output).load().shard_of == [0, 1, 0, 1]


def test_slot_depends_only_on_record_and_hot_key_spans_fewest_shards(spark, tmp_path):
    rng = random.Random(0)
    duplicate_text = "x" * 700
    texts = [duplicate_text] * 100 + [
        " ".join(generate_words(rng, 35)) for _ in range(4000)
    ]
    skewed_rows, unique_rows = (
        sorted(
            assign_shards(
                create_test_df(spark, list(enumerate(texts))[start:]),
                str(tmp_path / str(start)),
            ).collect()
        )
        for start in (0, 99)
    )
    assert [row.virtual_slot for row in skewed_rows[99:]] == [
        row.virtual_slot for row in unique_rows
    ]
    assert 1 < 24 * 100 * 708 / sum(row["size"] for row in skewed_rows) < 2
    assert len({row.virtual_slot for row in skewed_rows[:100]}) == 1
    assert sorted(Counter(row.shard for row in skewed_rows[:100]).values()) in (
        [50, 50],
        [49, 51],
    )
    assert_balanced(skewed_rows, 24)


def test_breaks_ties_by_lowest_slot_and_shard():
    assert _balance_shards([0, 0, 0, 0], [5, 5, 5, 5], shards=3) == [1, 2, 0, 0]
