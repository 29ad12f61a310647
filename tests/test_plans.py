"""Tests for the physical plan properties that jobs rely on at scale, and for empty inputs."""

from contextlib import contextmanager

import pytest
from pyspark.sql.functions import col, format_string, sha2, unhex, when, xxhash64

from pumpledger.cli import available_queries
from pumpledger.operators.joins import join_on
from pumpledger.plans import bronze, records
from pumpledger.schemas import PRICE_FEED, to_ddl
from pumpledger.sources.archive import Archive
from pumpledger.sources.tables import KeyedTable
from pumpledger.streaming.ingest import (
    DIGEST_COLUMN,
    append_new_feed_rows,
    get_new_rows,
)
from pumpledger.warehouse import Warehouse
from tests.comparing import create_df, get_physical_plan, write_archive
from tests.interruptions import count_shuffled_rows


@contextmanager
def settings(spark, values: dict[str, str]):
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_with_own_aggregate_uses_skew_join(spark, how):
    key = when(col("id") % 3 > 0, col("id"))
    df = (
        spark.range(90_000, numPartitions=8)
        .select(key, xxhash64("id"))
        .toDF("key", "load")
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_join_conf):
        joined_df = join_on(df, df.groupBy("key").count(), ["key"], how)
        summary_df = joined_df.groupBy().max()
        summary_df.collect()
        assert "skew=true" in get_physical_plan(summary_df)


def test_get_price_points_pushes_down_filters_and_prunes_columns(spark, odd_archive):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(
            records.get_price_points(Archive(spark, odd_archive).price_reports)
        )
    assert "GreaterThanOrEqual(price,50.0000)" in plan
    assert "partial_max" in plan
    assert "postcode" not in plan


def test_get_latest_station_states_prunes_unused_trailing_columns(spark, odd_archive):
    updates_df = Archive(spark, odd_archive).station_updates
    assert "phone_number" not in get_physical_plan(
        records.get_latest_station_states(updates_df, "brand_name")
    )


def test_selecting_entry_timestamp_prunes_other_feed_columns(spark, odd_archive):
    typed_df = bronze.typed_prices(Archive(spark, odd_archive).price_feed)
    plan = get_physical_plan(typed_df.select("entry_timestamp"))
    assert "ReadSchema: struct<forecourt_update_timestamp:string>" in plan
    assert "Exchange" not in plan


def test_get_new_rows_drops_duplicate_and_existing_rows_with_one_shuffle_per_side(
    spark,
):
    batch_df = spark.range(1_000).select((col("id") % 10).cast("string").alias("name"))
    digest = unhex(sha2(format_string('{"name":"%d"}', "id"), 256))
    existing_df = spark.range(7).select(digest.alias(DIGEST_COLUMN))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        new_df = get_new_rows(batch_df, existing_df)
        plan = get_physical_plan(new_df)
        assert sorted(row.name for row in new_df.collect()) == ["7", "8", "9"]
    assert plan.count("Exchange") == 2
    assert "partial_first" in plan


def test_feed_rows_are_deduplicated_in_one_shuffle(spark, tmp_path, monkeypatch):
    feed_df = create_df(
        spark, to_ddl(PRICE_FEED), [{"node_id": str(i % 300)} for i in range(400)]
    )
    table = Warehouse(spark, str(tmp_path)).bronze_prices
    appended_rows = []
    monkeypatch.setattr(
        table, "append", lambda df, _: appended_rows.extend(df.collect())
    )
    assert (
        count_shuffled_rows(spark, lambda: append_new_feed_rows(table, feed_df, 0))
        <= 400
    )
    assert sorted(int(row.forecourt_id) for row in appended_rows) == list(range(300))


def test_keyed_table_pushes_filters_down_to_file_scan(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), {"key": "int", "size": "int", "wide": "int"}, ["key"]
    )
    for batch_id in range(2):
        table.apply(
            create_df(spark, "key int, size int, wide int", [(1, batch_id, 0)]),
            batch_id,
        )
    stale_df = table.read().where("size < 1").select("key")
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(stale_df)
    assert "LessThan(size,1)" in plan
    assert "wide" not in plan
    assert stale_df.isEmpty()


@pytest.mark.parametrize("name", ["late_arrival_profile", "cheapest_by_area"])
def test_shared_subplan_is_materialized_once(spark, odd_archive, name):
    result_df = available_queries()[name](spark, odd_archive)
    assert get_physical_plan(result_df).count("FileScan") == 2
    assert (
        len(
            {file.rpartition("/")[0] for file in result_df.inputFiles()} - {odd_archive}
        )
        == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        *(
            "full_refresh",
            "stream_price_jump_alerts",
            "local_markets",
            "frequent_feed_values",
        ),
        *(
            "fair_price_model",
            "price_forecast",
            "supermarket_flag_model",
            "pricing_segments",
        ),
        *("legacy_refresh", "live_sql_views", "price_list_export"),
    ],
)
def test_empty_archive_returns_empty_result(spark, tmp_path, name):
    write_archive(tmp_path)
    assert available_queries()[name](spark, str(tmp_path)).isEmpty()
