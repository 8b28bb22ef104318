"""Tests for each pipeline stage on synthetic cases, and for the full pipeline on empty input."""

import random

import pytest

import corpus_pipeline
from reeltrace.llm.corpus import DOCUMENT_COLUMNS, SCHEMAS
from reeltrace.llm.sharding import SlotMapStore
from reeltrace.storage.versions import read_published
from tests.llm.corpora import create_test_df, generate_words
from tests.support import assert_same_rows

LONG_TEXT = " ".join(map(str, range(100_000)))
EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, LONG_TEXT),
    (4, "a b"),
    (4, "a b"),
    (None, "c"),
]
EDGE_CASE_ROWS = [(doc_id, text, None, None, None) for doc_id, text in EDGE_CASE_TEXTS]


def write_corpus(spark, data_dir, docs: list[tuple], benchmark: list[tuple]) -> str:
    for name, rows in (("documents", docs), ("benchmark", benchmark)):
        create_test_df(spark, rows, SCHEMAS[name]).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_drops_expected_rows_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(0)
    languages = dict(enumerate(["en", "en", "de", "fr"] * 25))
    texts = {
        doc_id: " ".join(generate_words(rng, 200, language))
        for doc_id, language in languages.items()
    }
    benchmark_text = " ".join(generate_words(rng, 30))
    texts |= {
        100: None,
        101: "",
        102: "123",
        103: texts[0],
        104: f"{texts[1]} and",
        105: f"{benchmark_text} {texts[4][:500]}",
    }
    texts |= {
        106: " ".join(generate_words(rng, 100_000)),
        None: " ".join(generate_words(rng, 50)),
    }
    rows = [
        (doc_id, text, languages.get(doc_id), rng.choice(["web", None]), None)
        for doc_id, text in texts.items()
    ]
    rows.append(rows[5])
    data_dir = write_corpus(spark, tmp_path, [], [(1, benchmark_text)])

    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(
            spark, create_test_df(spark, rows, SCHEMAS["documents"]), data_dir
        )
        assert name == "sharding" or tuple(result_df.columns) == DOCUMENT_COLUMNS
        rows = rows_by_stage[name] = result_df.collect()
    ids_by_stage = {
        name: {row.doc_id for row in rows} for name, rows in rows_by_stage.items()
    }
    assert set(texts) - ids_by_stage["language_id"] == {100, 101, 102}
    assert {
        row.lang for row in rows_by_stage["language_id"] if row.doc_id not in languages
    } == {"en"}
    assert ids_by_stage["language_id"] - ids_by_stage["near_dedup"] == {103, 104}
    assert len(rows_by_stage["near_dedup"]) == len(ids_by_stage["near_dedup"])
    assert ids_by_stage["near_dedup"] - ids_by_stage["decontamination"] == {105}
    assert (
        set()
        < ids_by_stage["sharding"]
        == ids_by_stage["mixing"]
        < ids_by_stage["decontamination"]
    )


@pytest.mark.parametrize(
    ("name", "repeats"), [("near_dedup", 1), ("decontamination", 2)]
)
def test_filter_stage_keeps_null_empty_and_long_texts(spark, tmp_path, name, repeats):
    data_dir = write_corpus(spark, tmp_path, [], [(1, "another text")])
    filtered_df = dict(corpus_pipeline.STAGES)[name](
        spark, create_test_df(spark, EDGE_CASE_ROWS, SCHEMAS["documents"]), data_dir
    )
    assert_same_rows(filtered_df, EDGE_CASE_ROWS[: 3 + repeats] + EDGE_CASE_ROWS[5:])


def test_mixing_stage_samples_edge_case_rows_unchanged_and_duplicates_together(spark):
    sampled_rows = corpus_pipeline.mix(
        spark, create_test_df(spark, EDGE_CASE_ROWS, SCHEMAS["documents"]), ""
    ).collect()
    assert sampled_rows
    assert_same_rows(
        sampled_rows,
        [
            row
            for row in EDGE_CASE_ROWS
            if row[0] in {sampled.doc_id for sampled in sampled_rows}
        ],
    )


def test_sharding_stage_publishes_edge_case_rows_to_assigned_shards(spark, output):
    assignments_df = corpus_pipeline.shard(
        spark, create_test_df(spark, EDGE_CASE_ROWS, SCHEMAS["documents"]), "", output
    )
    published_df = read_published(spark, f"{output}/shards")
    assert_same_rows(published_df.drop("shard"), EDGE_CASE_ROWS)
    assert_same_rows(
        published_df.select("doc_id", "shard"), assignments_df.select("doc_id", "shard")
    )
    assert SlotMapStore(spark, f"{output}/slot-map").versions() == [1]


def test_pipeline_runs_on_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
