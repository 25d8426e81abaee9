"""Validate every query with an exact result against its reference SQL or row-by-row Python implementation."""

import pytest

from tests.support import by_hand
from tests.support.awkward import write_tables
from tests.support.comparing import assert_matches_sql, assert_same_rows
from tests.support.frames import discover_queries
from wickyard.sql_files import get_query_sql

QUERIES = discover_queries()


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if get_query_sql(query)]
)
def test_query_matches_sql_reference(spark, data_dir, name):
    assert (
        assert_matches_sql(
            QUERIES[name](spark, data_dir), get_query_sql(QUERIES[name]), data_dir
        )
        > 0
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if hasattr(by_hand, name)])
def test_query_matches_python_reference(spark, data_dir, name):
    assert (
        assert_same_rows(
            QUERIES[name](spark, data_dir), getattr(by_hand, name)(data_dir)
        )
        > 0
    )


@pytest.mark.parametrize(
    "name",
    [
        "job_source_to_warehouse",
        "job_resume_loads",
        "rewrite_with_backup",
        "stream_feed_silences",
        "candle_revision_history",
        "comovement_groups",
        "similar_trading_days",
        "cluster_trading_days",
        "intraday_volume_components",
        "market_regimes",
    ],
)
def test_job_with_data_dependent_control_flow_handles_empty_input(
    spark, tmp_path, name
):
    assert QUERIES[name](spark, write_tables(tmp_path)).isEmpty()
