"""Build training shards from raw documents: language ID, deduplication, decontamination, mixing and sharding.

Each stage consumes the previous stage's output and processes texts of any length without truncation. Columns outside
the ``documents`` schema are dropped up front to avoid name collisions. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from reeltrace.llm.corpus import (
    DOCUMENT_COLUMNS,
    read_table,
    configure_corpus_session,
    exclude_documents,
)
from reeltrace.llm.decontamination import find_contamination
from reeltrace.llm.language import filter_by_language_score, train_language_model
from reeltrace.llm.mixing import sample_mixture
from reeltrace.llm.near_duplicates import drop_near_duplicates
from reeltrace.llm.sharding import SlotMapStore, assign_shards, write_shards
from reeltrace.storage.scratch import materialize, scratch_folder


def _select_document_columns(spark: SparkSession, docs: DataFrame) -> DataFrame:
    configure_corpus_session(spark)
    return docs.select(*DOCUMENT_COLUMNS)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters or has an ambiguous language, such as tied scores.

    Fills in missing ``lang`` values. The filter depends only on the text, so duplicates are kept or dropped together.
    """
    docs = _select_document_columns(spark, docs)
    return filter_by_language_score(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, using 5-word shingles and a similarity threshold of 0.8.

    For duplicate ids, the row that sorts highest is kept. Rows with null or blank text or a null id are all kept.
    """
    return drop_near_duplicates(_select_document_columns(spark, docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark.

    Rows with null or empty text or a null id are kept. If a row is dropped, so are all rows with the same id.
    """
    contamination = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return exclude_documents(
        _select_document_columns(spark, docs), contamination.where("contaminated")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to flatten the source, language and topic distributions. Null is treated as its own category.

    Null and empty texts have zero weight and are sampled at their stratum's rate. Rows with the same id get the same
    random draw, and topic ties resolve to the first topic.
    """
    return sample_mixture(_select_document_columns(spark, docs))


def shard(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Publish ``shards`` and their ``slot-map`` under ``output``, and return each row's shard and position.

    Every row is assigned, even with null text or a null or duplicate id. Identical rows get adjacent positions.
    """
    docs = _select_document_columns(spark, docs)
    output = output or scratch_folder(spark, "corpus")
    assignments = assign_shards(docs, f"{output}/slot-map")
    write_shards(
        docs, SlotMapStore(spark, f"{output}/slot-map").load(), f"{output}/shards"
    )
    return assignments.select(
        "doc_id", "size", "text_crc32", "virtual_slot", "shard", "position"
    )


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run ``STAGES`` on the documents in ``sf_dir``, materializing each result as Parquet for the next stage.

    Shards are written to ``output``, which defaults to a scratch folder that is removed when the application exits.
    """
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    docs = read_table(spark, sf_dir, "documents")
    for stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return materialize(final_stage(spark, docs, sf_dir, output))
