"""Tests for versioned publishing, merged tables, data skipping and scratch storage."""

import random
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow.parquet as pq
import pytest

from reeltrace.errors import ConcurrentWriteError, ConfigurationError, MissingInputError
from reeltrace.session import run_concurrently
from reeltrace.storage import skipping
from reeltrace.storage.filesystem import Folder
from reeltrace.storage.merged import MergedTable
from reeltrace.storage.scratch import (
    materialize,
    scratch_folder,
    scratch_scope,
    shared_root,
)
from reeltrace.storage.versions import (
    Versions,
    publish,
    publish_tables_atomically,
    read_published,
)
from tests.support import (
    assert_same_rows,
    inject_task_failure,
    uri_to_path,
    sum_operator_metric,
)


def test_failed_write_leaves_previous_version_readable(spark, output):
    with pytest.raises(MissingInputError):
        read_published(spark, output)
    publish(spark.range(2), output)
    with pytest.raises(Exception, match="made to fail"):
        publish(inject_task_failure(spark.range(9)), output)
    assert_same_rows(read_published(spark, output), [(0,), (1,)])

    publish(spark.range(7, 8), output)
    assert_same_rows(read_published(spark, output), [(7,)])
    assert len(Versions(spark, output).superseded()) == 2


def test_multi_table_publish_is_atomic(spark, output):
    publish_tables_atomically(spark, {"a": spark.range(1), "b": spark.range(1)}, output)
    with pytest.raises(Exception, match="made to fail"):
        publish_tables_atomically(
            spark,
            {"a": spark.range(5), "b": inject_task_failure(spark.range(5))},
            output,
        )
    assert read_published(spark, output, "a").count() == 1


def test_concurrent_write_conflict_aborts_commit(spark, output):
    with pytest.raises(ConcurrentWriteError), Versions(
        spark, output
    ).replacement() as folder:
        spark.range(5).write.parquet(folder)
        publish(spark.range(1), output)
    assert read_published(spark, output).count() == 1


def test_publish_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "various.txt").write_text("keep")
    for _ in range(2):
        publish(spark.range(1), str(tmp_path))
    assert (tmp_path / "various.txt").read_text() == "keep"


def test_merged_table_handles_compaction_duplicate_batches_and_failed_merge(
    spark, output
):
    schema = "key string, seq bigint, value string"
    table = MergedTable.keeping_last(
        spark, output, schema, ["key"], "seq", fold_at=3, sort_by=["key"]
    )
    assert table.read().isEmpty()
    batches = [
        [("a", 5, "x"), (None, 1, "n")],
        [("a", 2, "late")],
        [("b", 3, "y")],
        [(None, 9, None)],
        [("a", 2, "late")],
    ]
    for batch in batches + [[]]:
        table.merge(spark.createDataFrame(batch, schema))
    with pytest.raises(Exception, match="made to fail"):
        table.merge(
            inject_task_failure(spark.createDataFrame([("a", 99, "lost")], schema))
        )

    expected = [("a", 5, "x"), ("b", 3, "y"), (None, 9, None)]
    assert_same_rows(table.read(), expected)
    assert_same_rows(
        table.read(
            matching=spark.createDataFrame([(None,), ("b",), ("b",)], "key string")
        ),
        expected[1:],
    )
    assert len(Versions(spark, output).live()) < 3
    table.compact()
    assert_same_rows(
        read_published(spark, output).select("key", "seq", "value"), expected
    )


def test_key_lookup_prunes_row_groups_after_fifty_merges(spark, output, monkeypatch):
    monkeypatch.setattr(skipping, "GROUP_ROWS", 200)
    table = MergedTable.keeping_last(
        spark, output, "key bigint, seq int", ["key"], "seq", sort_by=["key"]
    )
    table.merge(spark.range(100_000).selectExpr("id AS key", "-1 AS seq"))
    for seq in range(50):
        table.merge(
            spark.range(seq % 20, seq % 20 + 1, numPartitions=1).selectExpr(
                "id AS key", f"{seq} AS seq"
            )
        )
    assert len(Versions(spark, output).live()) <= 6

    lookup_keys_df = spark.range(7, 100_000, 2500).toDF("key")
    assert lookup_keys_df.selectExpr("pmod(hash(key), 8)").distinct().count() == 8
    matched_df = table.read(matching=lookup_keys_df)
    assert (
        sum_operator_metric(matched_df, "Scan parquet", "numOutputRows")
        <= 40 * 200 + 50
    )
    assert_same_rows(
        matched_df, [(7, 47), *((key, -1) for key in range(2507, 100_000, 2500))]
    )


@pytest.mark.parametrize("step", [1, 20, 5000])
def test_covering_returns_all_lookup_keys_with_few_false_positives(spark, output, step):
    df = spark.range(20_000).selectExpr(
        "if(id = 0, NULL, md5(string(id))) AS key", "id AS seq"
    )
    skipping.write_sorted(df, ["key"], output)
    stored = skipping.SortedRows.read(spark, "key string, seq bigint", [output])
    actual = [
        row.seq
        for row in stored.covering(
            df.where(f"seq % {step} = 0").select("key")
        ).collect()
    ]
    expected = range(0, 20_000, step)
    assert set(expected) <= set(actual) and len(actual) == len(set(actual)) <= 2 * len(
        expected
    )


def test_write_sorted_compresses_hex_keys(spark, output):
    skipping.write_sorted(
        spark.range(5000, numPartitions=1).selectExpr("md5(string(id)) AS key"),
        ["key"],
        output,
    )
    (file,) = Path(output).glob("*.parquet")
    assert (
        pq.read_metadata(file).row_group(0).column(0).total_compressed_size
        < 0.7 * 32 * 5000
    )


@pytest.mark.parametrize("count", [0, 1, 30, 300, 30_000])
def test_pushdown_filter_has_bounded_size_and_matches_all_lookup_hashes(count):
    rng = random.Random(count)
    hashes = {rng.getrandbits(64) - 2**63 for _ in range(count)} | (
        {-(2**63), 2**63 - 1} if count > 1 else set()
    )
    buckets = {}
    for key_hash in hashes:
        buckets[key_hash >> 54] = None if key_hash >> 54 in buckets else key_hash
    condition = skipping.build_hash_filter(buckets, 54).replace("L", "")
    assert condition.count(" OR ") <= 32 and condition.count(",") < 300
    result = duckdb.execute(
        f"SELECT count(*) FROM unnest(?::BIGINT[]) t(key_hash) WHERE {condition}",
        [list(hashes)],
    )
    assert result.fetchone() == (len(hashes),)


def test_live_version_lookup_avoids_full_history_scan(spark, output, monkeypatch):
    versions = Versions(spark, output)
    for number in range(1, 71):
        with versions.replacement():
            pass
        assert [version.number for version in versions.live()] == [number]
    lookups, original_has = [], Folder.has
    monkeypatch.setattr(
        Folder,
        "has",
        lambda folder, name: lookups.append(name) or original_has(folder, name),
    )
    monkeypatch.delattr(Folder, "glob")
    assert versions.latest().number == 70
    assert len(lookups) <= 14


def test_scratch_folder_is_under_shared_root(spark):
    assert uri_to_path(scratch_folder(spark, "x")).is_relative_to(
        uri_to_path(shared_root(spark))
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[3,2,3000]"])
def test_shared_root_requires_checkpoint_dir_on_cluster(master):
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        shared_root(cluster)


def test_task_uri_rejects_unsupported_scheme(spark, output):
    folder = Folder(spark, output)
    assert folder.task_uri == folder.uri
    folder.uri = "wasbs://dumps@account/today"
    with pytest.raises(ConfigurationError, match="support the schemes abfs"):
        assert folder.task_uri


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    def write_scratch_file() -> Path:
        return uri_to_path(materialize(spark.range(1)).inputFiles()[0])

    unscoped_path = write_scratch_file()
    with scratch_scope(spark):
        scoped_paths = [
            write_scratch_file(),
            *run_concurrently(spark, [write_scratch_file]),
        ]
        assert all(path.exists() for path in scoped_paths)
    assert unscoped_path.exists() and not any(path.exists() for path in scoped_paths)
