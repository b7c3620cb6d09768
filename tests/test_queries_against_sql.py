"""Test each query against its DuckDB reference SQL, if it has one, on the sample forum with edge-case rows."""

import re

import pytest

from crowdtape.operators.ordered import HOT_GROUP_ROWS_KEY
from crowdtape.plans.catalog import get_duckdb_sql, has_sql, discover_queries
from tests.support import assert_matches_sql, get_physical_plan

QUERIES = discover_queries()


@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql(name)])
def test_query_matches_reference_sql(spark, forum_dir, name):
    result = QUERIES[name](spark, forum_dir)
    assert assert_matches_sql(result, forum_dir, get_duckdb_sql(name)) > 0
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
        get_physical_plan(result),
    )


@pytest.mark.parametrize(
    "name",
    [
        "vote_trajectories",
        "text_versions",
        "author_stance_flips",
        "sentiment_spread",
        "stream_vote_jumps",
    ],
)
def test_splitting_hot_groups_preserves_results(spark, forum_dir, configure, name):
    configure({HOT_GROUP_ROWS_KEY: "2"})
    assert_matches_sql(QUERIES[name](spark, forum_dir), forum_dir, get_duckdb_sql(name))
