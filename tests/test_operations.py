"""Test multi-run and legacy-rule queries against reference SQL over the data landed by each run."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pumpledger.operators.rules import RuleViolationError
from pumpledger.queries import layers, operations
from pumpledger.queries.plain_sql import inline_dependencies, load_statement
from tests.comparing import (
    create_modified_archive,
    assert_rows_equal,
    collect_rows,
    run_sql,
    station_key_of,
    write_archive,
)
from tests.test_refresh import make_feed_row


def test_rejected_price_blocks_publishing_until_corrected(spark, odd_archive, tmp_path):
    deliveries = run_sql(
        odd_archive, "SELECT DISTINCT landed_at FROM price_feed_sequel ORDER BY 1"
    )
    expected, published = [], None
    for run, (cutoff,) in enumerate(
        [(datetime(2000, 1, 1),), *collect_rows(deliveries)], start=1
    ):
        feed_sql = f"FROM price_feed UNION ALL FROM price_feed_sequel WHERE landed_at <= '{cutoff}'"
        snapshot = create_modified_archive(odd_archive, tmp_path, price_feed=feed_sql)
        fuels = collect_rows(run_sql(snapshot, load_statement("fuel_inventory")))
        is_rejected = any(violations for _, violations, *_ in fuels)
        published = (
            published if is_rejected else {fuel: stats for fuel, _, *stats in fuels}
        )
        expected += [
            (run, fuel, is_rejected, count, *published[fuel])
            for fuel, count, *_ in fuels
        ]
    assert {row[2] for row in expected} == {False, True}
    assert_rows_equal(
        operations.refresh_after_refused_price(spark, odd_archive), expected
    )


def test_price_history_rejects_invalid_price_unless_superseded(spark, tmp_path):
    def build_history(*prices: str):
        rows = [make_feed_row(1, "Alpha", "XQ1 2CD", price) for price in prices]
        feed = [
            row | {"landed_at": datetime(2025, 1, 1 + i)} for i, row in enumerate(rows)
        ]
        write_archive(tmp_path, price_feed=feed)
        return layers.silver_price_history(spark, str(tmp_path))

    assert_rows_equal(build_history("3", "140").select("price"), [(140.0,)])
    with pytest.raises(RuleViolationError, match="no_outrageous_prices"):
        build_history("3")


def test_sql_views_reflect_each_refresh(spark, odd_archive, tmp_path):
    source_tables = ("price_feed", "postcode_loads")
    initial_load_sql = {
        name: f"FROM {name} WHERE landed_at < '2025-03-20'" for name in source_tables
    }
    stages = {
        1: create_modified_archive(odd_archive, tmp_path, **initial_load_sql),
        2: odd_archive,
    }
    assert_rows_equal(
        operations.live_sql_views(spark, odd_archive),
        [
            (stage, *row)
            for stage, archive in stages.items()
            for row in collect_rows(
                run_sql(archive, load_statement("dashboard_request"))
            )
        ],
    )


def spaced_the_old_way(postcode: str | None) -> str | None:
    if (
        not postcode
        or len(postcode.strip(" ").split(" ")) > 1
        or set(postcode) & set("\t\r\n")
    ):
        return postcode and postcode.upper()
    inward = postcode[-1] if len(postcode) == 2 else postcode[-4:][:3]
    return f"{postcode[:-3]} {inward}".upper()


def test_legacy_refresh_metrics_use_legacy_keys(spark, odd_archive, tmp_path):
    stations_sql = inline_dependencies(
        "SELECT DISTINCT postcode, trading_name AS name FROM typed_feed"
    )
    stations = run_sql(odd_archive, stations_sql)
    postcodes = [spaced_the_old_way(postcode) for postcode, _ in collect_rows(stations)]
    keys = map(
        station_key_of, map(spaced_the_old_way, postcodes), stations["name"].to_pylist()
    )
    key_lookup = pa.table(
        [*stations.columns, postcodes, list(keys)], ["sent", "name", "spaced", "key"]
    )
    pq.write_table(key_lookup, tmp_path / "keys.parquet")
    sql = load_statement("migration_figures").replace(
        "legacy_keys", f"'{tmp_path}/keys.parquet'"
    )
    assert_rows_equal(
        operations.legacy_refresh(spark, odd_archive),
        collect_rows(run_sql(odd_archive, sql)),
    )
