"""Tests comparing queries that can be expressed in SQL with their reference SQL statements."""

import pytest

from reeltrace.llm.decontamination import benchmark_contamination
from reeltrace.llm.exact_duplicates import exact_duplicate_groups
from reeltrace.llm.near_duplicates import near_duplicate_groups
from reeltrace.llm.ranked_search import benchmark_rankings
from reeltrace.plain_sql import plain_sql
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    "query",
    [
        benchmark_contamination,
        benchmark_rankings,
        exact_duplicate_groups,
        near_duplicate_groups,
    ],
)
def test_query_matches_reference_sql(spark, medium_data, query):
    assert_matches_sql(
        query(spark, medium_data), medium_data, plain_sql(query.__name__)
    )
