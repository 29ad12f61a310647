"""Test that every query with a SQL equivalent matches it, including on edge-case rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from pumpledger.cli import available_queries
from pumpledger.queries import layers, plain_sql, steps
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
    run_sql,
    station_key_of,
)

QUERIES = available_queries()
QUERIES_WITH_SQL = sorted(set(QUERIES) & set(plain_sql.names()))

UNSCALABLE_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.fixture(scope="module")
def answers(request, spark, odd_archive):
    """Yield a (rows, plan) future per selected query. They run concurrently as each uses few cores."""

    def run_query(name: str):
        result_df = QUERIES[name](spark, odd_archive)
        return result_df.toArrow(), get_physical_plan(result_df)

    dependent_tests = [
        item for item in request.session.items if "answers" in item.fixturenames
    ]
    query_names = [item.callspec.params["name"] for item in dependent_tests]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


def test_change_records_match_sql_and_include_station_key(spark, odd_archive):
    changes = layers.silver_station_changes(spark, odd_archive).toArrow()
    unkeyed_sql = plain_sql.load_statement("unkeyed_station_changes")
    assert_matches_sql(changes.drop_columns("forecourt_id"), odd_archive, unkeyed_sql)
    stations = changes.select(["forecourt_id", "postcode", "trading_name"])
    for key, postcode, name in collect_rows(stations):
        assert key == station_key_of(postcode, name)


def test_each_station_has_one_surrogate_key(spark, odd_archive):
    sql = plain_sql.inline_dependencies(
        "SELECT DISTINCT postcode, reported_name FROM feed_sightings"
    )
    stations = collect_rows(run_sql(odd_archive, sql))
    assert_rows_equal(
        steps.surrogate_key(spark, odd_archive),
        [(station_key_of(*station), *station) for station in stations],
    )
