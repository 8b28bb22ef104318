"""Tests for the physical plan properties required to scale on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from reeltrace.dumps.lines import dump_rows
from reeltrace.operators.joins import lookup, null_safe_lookup
from reeltrace.operators.rows import last_per_key
from reeltrace.plans import routing
from reeltrace.plans.capacity import largest_recordings
from reeltrace.plans.report import build_report
from reeltrace.sources.tables import FleetTables
from tests.support import assert_same_rows, get_physical_plan, fetch_sql_rows


def test_report_plan_uses_native_partitioned_operators_without_broadcast(
    spark, small_data, many_partitions
):
    plan = get_physical_plan(build_report(FleetTables(spark, small_data).records))
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|SinglePartition|Window|Broadcast", plan
    )


def test_report_plan_prunes_columns_and_pushes_down_date_filter(spark, small_data):
    records = FleetTables(spark, small_data).records.where(
        "dump_date < DATE '2025-03-24'"
    )
    plan = get_physical_plan(build_report(records), "formatted")
    assert not re.search(
        "notes|error_text|created_at|server_id",
        "".join(re.findall("ReadSchema: .*", plan)),
    )
    pushed_filters = re.findall("PushedFilters: .*", plan)
    assert pushed_filters and all(
        "LessThan(dump_date,2025-03-24)" in filters for filters in pushed_filters
    )


def test_dump_parsing_uses_no_python_udfs_windows_or_joins(spark, small_data):
    assert not re.search(
        "Python|Arrow|Window|Join", get_physical_plan(dump_rows(spark, small_data))
    )


def test_top_n_limit_is_applied_before_shuffle(spark, small_data):
    assert re.search(
        r"WindowGroupLimit .*, 10, Partial",
        get_physical_plan(largest_recordings(spark, small_data)),
    )


@pytest.mark.parametrize("join", [lookup, null_safe_lookup])
def test_skewed_join_key_is_split_across_tasks(spark, settings, many_partitions, join):
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    ids_df = spark.range(90_000, numPartitions=12)
    skewed_df = ids_df.selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    lookup_df = last_per_key(ids_df.selectExpr("id AS key", "id AS seq"), "key", "seq")
    joined = (
        join(skewed_df, lookup_df, "key")
        .withColumn("task", F.spark_partition_id())
        .toArrow()
    )
    rows_per_task = (
        joined.group_by("task").aggregate([("seq", "count")])["seq_count"].to_pylist()
    )
    assert sum(rows_per_task) == 90_000
    assert max(rows_per_task) < 9_000


def test_rules_are_broadcast_only_within_row_limit(
    spark, odd_data, many_partitions, monkeypatch
):
    fleet = FleetTables(spark, odd_data)
    assert "Broadcast" in get_physical_plan(
        routing.find_misrouted(fleet.locations, fleet.rules)
    )
    monkeypatch.setattr(routing, "MAX_BROADCAST_RULES", 2)
    misrouted_df = routing.find_misrouted(fleet.locations, fleet.rules)
    assert "Broadcast" not in get_physical_plan(misrouted_df)
    assert_same_rows(misrouted_df, fetch_sql_rows(odd_data, "routing_audit"))
