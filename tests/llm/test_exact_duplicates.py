"""Tests for streaming exact deduplication across micro-batches, restarts and hash collisions."""

import hashlib
import random
import re
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from reeltrace.llm.exact_duplicates import DuplicateLedger, fetch_texts, sha256
from reeltrace.storage.versions import Versions
from tests.llm.corpora import create_test_df
from tests.support import assert_same_rows, sum_operator_metric

LONG_TEXT = "word " * 400_000


@pytest.mark.parametrize(
    "digest",
    [sha256, lambda text: F.length(text).cast("string")],
    ids=["sound", "colliding"],
)
def test_groups_duplicates_across_restart(spark, tmp_path, output, digest):
    source_path = str(tmp_path / "new arrivals")
    ledger = DuplicateLedger(spark, source_path, output, digest)
    create_test_df(
        spark, [(5, "a b"), (6, "a c"), (7, None), (8, LONG_TEXT + "x"), (9, "A b")]
    ).coalesce(1).write.parquet(source_path)
    ledger.update()
    # Simulate a crash right after the write: without its commit file, the micro-batch is considered incomplete.
    for commit_file in Path(output, "checkpoint", "commits").iterdir():
        commit_file.unlink()
    new_docs = [
        (1, "a \t\r\nb"),
        (10, "a\vc"),
        (11, ""),
        (12, LONG_TEXT + "y"),
        (None, "a c"),
        *[(13, " a b")] * 2,
    ]
    create_test_df(spark, new_docs).coalesce(2).write.parquet(
        source_path, mode="append"
    )
    ledger.update()

    assert_same_rows(
        ledger.groups().drop("digest"),
        [
            *[(1, 1, 2, True), (5, 1, 2, False)],
            *[(6, 6, 3, True), (10, 6, 3, False), (None, 6, 3, False)],
            *[(7, 7, 2, True), (11, 7, 2, False)],
            *[(13, 13, 2, True), (13, 13, 2, False)],
            *[(doc_id, doc_id, 1, True) for doc_id in (8, 9, 12)],
        ],
    )
    assert ledger.entries().where("doc_id = 1").first().first_id == 5

    create_test_df(spark, [(0, "not taken in yet")]).write.parquet(
        source_path, mode="append"
    )
    deduplicated_df = ledger.kept_documents()
    assert deduplicated_df.columns == create_test_df(spark, []).columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [
            (1, "a \t\r\nb"),
            (6, "a c"),
            (7, None),
            (8, LONG_TEXT + "x"),
            (9, "A b"),
            (12, LONG_TEXT + "y"),
            (13, " a b"),
        ],
    )


def test_empty_table(spark, tmp_path, output):
    create_test_df(spark, []).write.parquet(str(tmp_path / "none"))
    ledger = DuplicateLedger(spark, str(tmp_path / "none"), output)
    assert ledger.groups().isEmpty()
    ledger.update()
    assert ledger.groups().isEmpty()
    assert ledger.kept_documents().isEmpty()


def test_micro_batches_are_compacted_and_groups_match_reference(
    spark, tmp_path, output
):
    rng = random.Random(0)
    source_path = str(tmp_path / "arrivals")
    docs = [
        (rng.randint(-(2**63), 2**63 - 1), "".join(rng.choices("ab \t\n", k=6)))
        for _ in range(1000)
    ]
    create_test_df(spark, docs).repartition(5).write.parquet(source_path)
    ledger = DuplicateLedger(spark, source_path, output)
    ledger.update(files_per_increment=1)

    groups = defaultdict(list)
    for doc_id, text in docs:
        groups[hashlib.sha256(re.sub(r"\s+", " ", text).encode()).hexdigest()].append(
            doc_id
        )
    expected = [
        (doc_id, min(ids), len(ids), doc_id == min(ids), digest)
        for digest, ids in groups.items()
        for doc_id in ids
    ]
    assert_same_rows(ledger.groups(), expected)
    assert [
        segment.number for segment in Versions(spark, f"{output}/ledger").live()
    ] == [5]


def test_fetch_texts_reads_only_matching_parquet_pages(spark, tmp_path):
    source_path = str(tmp_path / "arrivals")
    docs_df = spark.range(0, 200_000, numPartitions=4).selectExpr(
        "id AS doc_id", "concat('text ', id) AS text"
    )
    docs_df.write.option("parquet.page.row.count.limit", 1000).parquet(source_path)
    locator_expr = (
        "struct(_metadata.file_path AS file, _metadata.row_index AS row) AS locator"
    )
    locators_df = (
        spark.read.parquet(source_path)
        .selectExpr("doc_id", locator_expr)
        .where("doc_id IN (7, 45678, 123456)")
    )
    texts_df = fetch_texts(source_path, locators_df)
    assert sum_operator_metric(texts_df, "Scan", "numOutputRows") <= 3 * 1000 + 3
    assert sorted(row.text for row in texts_df.collect()) == [
        "text 123456",
        "text 45678",
        "text 7",
    ]


def test_update_fails_when_ledger_is_missing_earlier_batches(
    spark, tmp_path, output, monkeypatch
):
    source_path = str(tmp_path / "arrivals")
    create_test_df(spark, [(1, "a"), (2, "a")]).repartitionByRange(
        2, "doc_id"
    ).write.parquet(source_path)
    monkeypatch.setattr(Versions, "live", lambda _: [])
    with pytest.raises(StreamingQueryException, match="lacks earlier increments"):
        DuplicateLedger(spark, source_path, output).update(files_per_increment=1)
