"""End-to-end tests of the corpus CLI commands, from argument parsing to published output."""

from functools import partial

import pytest

from reeltrace.cli import build_parser, main
from reeltrace.llm.commands import COMMANDS
from reeltrace.storage.versions import read_published
from tests.llm.corpora import create_test_df
from tests.support import assert_same_rows


@pytest.fixture
def run(spark, tmp_path):
    create_test_df(spark, [(1, "the quick brown fox"), (2, "a fox")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    return partial(main, spark=spark, parser=build_parser(COMMANDS))


def test_stored_index_supports_proximity_search(spark, run, tmp_path, output):
    index_path = str(tmp_path / "index")
    assert (
        run(["index-corpus", "--data-dir", str(tmp_path), "--output", index_path]) == 0
    )
    assert (
        run(
            [
                "search-index",
                "--index",
                index_path,
                "--phrase",
                "Quick fox!",
                "--slop",
                "1",
                "--result",
                output,
            ]
        )
        == 0
    )
    assert_same_rows(read_published(spark, output), [(1, 1, 4)])


def test_removes_exact_and_near_duplicates(spark, run, tmp_path):
    docs_path, exact_path, near_path = (
        str(tmp_path / name) for name in ("documents.parquet", "exact", "near")
    )
    create_test_df(
        spark, [(3, "a  fox"), (4, "the quick brown fox jumps")]
    ).write.parquet(docs_path, mode="append")
    assert (
        run(
            [
                "drop-copies",
                "--folder",
                docs_path,
                "--output",
                str(tmp_path / "ledger"),
                "--result",
                exact_path,
            ]
        )
        == 0
    )
    assert_same_rows(
        read_published(spark, exact_path).select("doc_id"), [(1,), (2,), (4,)]
    )
    assert (
        run(
            [
                "drop-near-copies",
                "--data-dir",
                str(tmp_path),
                "--shingle-words",
                "1",
                "--result",
                near_path,
            ]
        )
        == 0
    )
    assert_same_rows(
        read_published(spark, near_path).select("doc_id", "text"),
        [(1, "the quick brown fox"), (2, "a fox")],
    )


def test_shards_are_published(spark, run, tmp_path, output):
    assert (
        run(
            [
                "publish-shards",
                "--data-dir",
                str(tmp_path),
                "--output",
                output,
                "--shards",
                "2",
            ]
        )
        == 0
    )
    assert_same_rows(
        read_published(spark, f"{output}/shards").select("shard"), [(0,), (1,)]
    )


def test_stored_index_ranks_documents_for_a_query(spark, run, tmp_path, output):
    index_path = str(tmp_path / "index")
    assert (
        run(["index-for-ranking", "--data-dir", str(tmp_path), "--output", index_path])
        == 0
    )
    assert (
        run(
            [
                "rank-documents",
                "--index",
                index_path,
                "--query",
                "Quick fox!",
                "--result",
                output,
            ]
        )
        == 0
    )
    assert_same_rows(
        read_published(spark, output).select("rank", "doc_id"), [(1, 1), (2, 2)]
    )
