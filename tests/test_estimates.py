"""Tests that sketch-based estimates stay within their documented error bounds."""

from collections import Counter, defaultdict

from reeltrace.plans import estimates
from tests.support import fetch_sql_rows


def test_approx_file_counts_are_within_tolerance(spark, any_data):
    exact = {row[:4]: row[4] for row in fetch_sql_rows(any_data, "exact_file_counts")}
    estimated = {
        row[:4]: row[4]
        for row in estimates.approx_file_counts(spark, any_data).collect()
    }
    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[group] - count) <= max(0.05 * count, 2)
        for group, count in exact.items()
    )


def test_file_is_counted_once_across_weeks_and_sites(spark):
    locations = spark.range(300_000).selectExpr(
        "id % 2 AS server_id",
        "DATE '2025-03-03' + int(id % 21) AS dump_date",
        "string(id % 50021) AS file_id",
    )
    servers = spark.createDataFrame([(0, "norte")], "server_id long, site_name string")
    counts = estimates.estimate_file_counts(
        estimates.sketch_files_per_week(locations, servers)
    )
    assert (
        abs(counts.where("grain = 'fleet'").first().approx_files - 50_021)
        <= 0.05 * 50_021
    )


def test_approx_size_quantiles_are_within_rank_error(spark, any_data):
    sizes_by_group = defaultdict(list)
    for *group, size in fetch_sql_rows(
        any_data,
        "current_copies",
        "codec, location_class, size_bytes",
        "size_bytes > 0",
    ):
        sizes_by_group[tuple(group)].append(size)
    rows = estimates.approx_size_quantiles(spark, any_data).collect()
    assert {row[:2]: row.copies for row in rows} == {
        group: len(sizes) for group, sizes in sizes_by_group.items()
    }
    for row in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            ranks = [
                rank
                for rank, size in enumerate(sorted(sizes_by_group[row[:2]]), start=1)
                if size == estimate
            ]
            assert (
                min(abs(rank - quantile * row.copies) for rank in ranks)
                <= 0.005 * row.copies + 1
            )


def assert_frequent_names(rows, exact_counts):
    total = exact_counts.total()
    assert {row.clean_name for row in rows} >= {
        name for name, count in exact_counts.items() if count >= 0.001 * total
    }
    for name, estimate, total_rows in rows:
        assert total_rows == total
        assert (
            exact_counts[name] >= 0.0005 * total >= abs(estimate - exact_counts[name])
        )


def test_frequent_name_counts_are_within_tolerance(spark, any_data):
    counts = Counter(
        name
        for (name,) in fetch_sql_rows(
            any_data, "keyed_files", "clean_name", "clean_name <> ''"
        )
    )
    assert_frequent_names(
        estimates.frequent_file_names(spark, any_data).collect(), counts
    )


def test_frequent_names_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    name_expr = "if(id % 2 = 0, concat('unique ', id), concat('series ', int(sqrt(pmod(xxhash64(id), 640000)))))"
    files = spark.range(400_000, numPartitions=5).selectExpr(
        f"{name_expr} AS file_name"
    )
    counts = Counter(files.toArrow()["file_name"].to_pylist())
    assert_frequent_names(
        estimates.estimate_frequent_names(files, 0.001).collect(), counts
    )


def test_frequent_names_result_is_empty_when_all_names_are_blank(spark):
    assert estimates.estimate_frequent_names(
        spark.createDataFrame([(" ",)], "file_name string"), 0.001
    ).isEmpty()
