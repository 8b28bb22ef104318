"""Fuzzy matching and clustering of related titles and recordings that have no common join key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrace.operators.components import connected_components, star_edges
from reeltrace.operators.joins import lookup
from reeltrace.operators.similarity import one_edit_edges, within_two_edits
from reeltrace.plans.integrity import file_path_references
from reeltrace.plans.match_review import recordings_without_guid_match
from reeltrace.plans.matching import match_tasks, tasks_with_nonempty_key
from reeltrace.sources.tables import FleetTables
from reeltrace.storage.scratch import materialize

# In shorter strings, one or two edits are more likely to indicate a different word than a typo.
MIN_FUZZY_LENGTH = 8


def distinct_titles(tasks: DataFrame) -> DataFrame:
    """Return each non-empty cleaned title with its task row count and its latest ``row_seq`` as ``task_seq``."""
    titled_tasks = tasks_with_nonempty_key(tasks, "title_key")
    return titled_tasks.groupBy("title_key").agg(
        F.count("*").alias("row_count"), F.max("row_seq").alias("task_seq")
    )


def suggest_titles(files: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return every title within edit distance 2 of an unmatched recording's name.

    The search is exhaustive for names of at least ``MIN_FUZZY_LENGTH`` characters.
    """
    titles = materialize(distinct_titles(tasks))
    candidates = recordings_without_guid_match(files, tasks).where(
        f"length(clean_name) >= {MIN_FUZZY_LENGTH}"
    )
    unmatched = lookup(
        candidates,
        titles.selectExpr("title_key AS clean_name"),
        "clean_name",
        "left_anti",
    )
    unmatched = materialize(unmatched.select("file_key", "clean_name"))
    similar_pairs = within_two_edits(
        unmatched.selectExpr("clean_name AS text").distinct(),
        titles.selectExpr("title_key AS text"),
    ).toDF("clean_name", "title_key", "distance")
    return lookup(
        unmatched, lookup(similar_pairs, titles, "title_key"), "clean_name", "inner"
    ).select("file_key", "title_key", "clean_name", "task_seq", "distance")


def group_title_families(tasks: DataFrame) -> DataFrame:
    """Cluster titles transitively by edit distance 1, labelling each with its cluster's most frequent spelling."""
    titles = materialize(distinct_titles(tasks).withColumnRenamed("task_seq", "node"))
    nodes = titles.where(f"length(title_key) >= {MIN_FUZZY_LENGTH}").selectExpr(
        "node AS id", "title_key AS text"
    )
    members = titles.join(
        materialize(connected_components(one_edit_edges(nodes))), "node", "left"
    )
    clusters = (
        members.where("component IS NOT NULL")
        .groupBy("component")
        .agg(
            F.expr("min(struct(-row_count, title_key)).title_key AS family_title"),
            F.count("*").alias("family_size"),
        )
    )
    return lookup(members, clusters, "component", salt_nulls_by="node").selectExpr(
        "title_key",
        "row_count",
        "coalesce(family_title, title_key) AS family_title",
        "coalesce(family_size, 1) AS family_size",
    )


def cluster_related_recordings(
    files: DataFrame, locations: DataFrame, tasks: DataFrame
) -> DataFrame:
    """Assign each recording to a case: a connected component of recordings linked by shared task rows or paths."""
    # Recordings matched to the same task row share a node, so edges are only needed for shared paths.
    node_expr = (
        "nvl2(task_seq, concat('task ', task_seq), concat('file ', row_seq)) AS node"
    )
    recordings = materialize(
        match_tasks(files, tasks)
        .where("file_key IS NOT NULL")
        .selectExpr("file_key", node_expr)
    )
    path_refs = file_path_references(locations).select("path_key", "file_key")
    matched_refs = lookup(path_refs, recordings, "file_key", "inner")
    components = materialize(
        connected_components(star_edges(matched_refs, ["path_key"], "node"))
    )
    members = lookup(recordings, components, "node").selectExpr(
        "file_key", "coalesce(component, node) AS component"
    )
    cases = members.groupBy("component").agg(
        F.min("file_key").alias("case_key"), F.count("*").alias("case_size")
    )
    return lookup(members, cases, "component").drop("component")


def fuzzy_title_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest tasks for unmatched recordings whose name is a slightly misspelt title."""
    fleet = FleetTables(spark, data_dir)
    return suggest_titles(fleet.files, fleet.tasks)


def title_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the misspellings and numbered episodes of a title under one canonical spelling."""
    return group_title_families(FleetTables(spark, data_dir).tasks)


def linked_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group recordings into cases so that segments and overwritten files can be investigated together."""
    fleet = FleetTables(spark, data_dir)
    return cluster_related_recordings(fleet.files, fleet.locations, fleet.tasks)
