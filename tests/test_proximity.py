"""Test radius searches against brute-force SQL in areas dense enough to trigger cell splitting."""

import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit

from pumpledger.folders import materialize
from pumpledger.functions.geo import to_point
from pumpledger.operators import proximity
from pumpledger.operators.proximity import CELL_CAPACITY, RadiusSearch
from pumpledger.plans.neighbourhoods import build_competitor_search
from pumpledger.queries import market, plain_sql
from tests.comparing import assert_matches_sql, get_physical_plan, write_archive


@pytest.fixture(scope="module")
def crowded_archive(spark, tmp_path_factory):
    """Write an archive with a town, a dense cluster, co-located stations and sparse outliers."""
    rng, now = random.Random(11), datetime(2025, 1, 1)
    clusters = [
        (51.0, 0.0, 0.08, 4),
        (51.02, 0.03, 0.002, 3),
        (51.2, 0.0, 0.0, 2),
        (51.1, 0.0, 0.3, 1),
    ]
    positions = [
        {
            "latitude": Decimal(f"{lat + rng.uniform(-spread, spread):.7f}"),
            "longitude": Decimal(f"{lon + rng.uniform(-spread, spread):.7f}"),
            "landed_at": now,
        }
        for lat, lon, spread, size_factor in clusters
        for _ in range(size_factor * CELL_CAPACITY)
    ]
    stations = [
        {
            "forecourt_id": forecourt_id,
            "entry_timestamp": now,
            "price_timestamp": now,
            "brand_name": rng.choice(["Acme", "Bolt", None]),
            "postcode": f"XQ{forecourt_id} 1AA",
            "fuel_type_code": rng.choice(["E10"] * 9 + ["HVO"]),
            "price": Decimal(rng.choice([140, 140, 140, 141, rng.randrange(100, 200)])),
            **position,
        }
        for forecourt_id, position in enumerate(positions)
    ]
    archive_dir = tmp_path_factory.mktemp("crowded")
    write_archive(
        archive_dir,
        station_updates=stations,
        price_reports=stations,
        postcode_loads=stations,
    )
    return str(archive_dir)


@pytest.mark.parametrize(
    "name", ["local_competition", "cheapest_near_postcode", "local_markets"]
)
def test_searches_are_exact_in_dense_areas(spark, crowded_archive, name):
    result_df = getattr(market, name)(spark, crowded_archive)
    assert_matches_sql(result_df, crowded_archive, plain_sql.load_statement(name))


def test_search_is_exact_above_broadcast_threshold(spark, crowded_archive, monkeypatch):
    monkeypatch.setattr(proximity, "BROADCAST_ROWS", 0)
    result_df = market.local_competition(spark, crowded_archive)
    assert_matches_sql(
        result_df, crowded_archive, plain_sql.load_statement("local_competition")
    )


def test_probe_side_is_not_broadcast_even_when_smaller(spark):
    position = to_point(51 + col("id") % 60 / 10, floor(col("id") / 60) / 10)
    points_df = spark.range(6000).withColumns(position | {"points": lit(1)})
    probes_df = materialize(points_df.where("id < 10").drop("points"), "probes")
    search = RadiusSearch(points_df, 5.0, {"points": F.sum})
    for matches_df in (
        search.within(probes_df, ["id"]),
        search.closest(probes_df, ["id"]),
    ):
        assert len(matches_df.collect()) == 10
        assert "BuildLeft" not in get_physical_plan(matches_df)


def test_cluster_within_radius_matches_as_few_aggregated_blocks(spark):
    size = 3000
    position = to_point(51 + col("id") % 60 / 6000, floor(col("id") / 60) / 4000)
    cluster_df = spark.range(size).withColumns(position)
    points_df = cluster_df.withColumn("points", lit(1))
    matches_df = RadiusSearch(points_df, 5.0, {"points": F.sum}).within(
        cluster_df, ["id"]
    )
    row_count, point_count = matches_df.agg(count("*"), F.sum("points")).first()
    assert point_count == size * size
    assert row_count <= 8 * size


def test_match_count_is_independent_of_competitor_price_cardinality(spark):
    position = to_point(51 + col("id") % 30 / 6000, floor(col("id") / 60) / 4000)
    cluster_df = spark.range(1200).withColumns(
        position | {"fuel_type_code": lit("E10")}
    )

    def count_matches(num_prices: int) -> int:
        prices_df = cluster_df.withColumn("price", col("id") % num_prices)
        return build_competitor_search(prices_df, 5.0).within(prices_df, ["id"]).count()

    assert count_matches(num_prices=1200) == count_matches(num_prices=1)
