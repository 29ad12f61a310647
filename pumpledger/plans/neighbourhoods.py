"""Radius searches and spatial clustering over stations and their prices."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    element_at,
    get,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from pumpledger.folders import materialize
from pumpledger.functions.geo import AXES, surface_to_chord_km, distance_km, to_point
from pumpledger.functions.stations import normalize_brand
from pumpledger.operators.components import connected_components, with_component
from pumpledger.operators.joins import join_on
from pumpledger.operators.medians import WEIGHT
from pumpledger.operators.proximity import RadiusSearch, grid_cell_indices
from pumpledger.plans import records
from pumpledger.plans.price_trends import PETROL
from pumpledger.schemas import SERIES_KEY


def _with_cartesian_coordinates(df: DataFrame) -> DataFrame:
    return df.withColumns(to_point(col("latitude"), col("longitude"))).drop(
        *records.COORDINATE_COLUMNS
    )


def _to_cumulative_histogram(tallies: DataFrame, place: list[str]) -> DataFrame:
    """Collect ascending prices and cumulative station counts (``up_to``) per ``place`` key."""
    cumulative_count = F.sum(WEIGHT).over(Window.partitionBy(*place).orderBy("price"))
    grouped = tallies.withColumn("up_to", cumulative_count).groupBy(*place)
    return grouped.agg(
        sort_array(collect_list(struct("price", "up_to"))).alias("ladder")
    )


def _count_cheaper_stations(bins: Column, price: Column) -> Column:
    """Count stations cheaper than ``price`` by binary search over cumulative histogram bins."""

    def advance(offset: Column, exponent: Column) -> Column:
        candidate = offset + F.pow(2, exponent).cast("int")
        return when(get(bins, candidate - 1)["price"] < price, candidate).otherwise(
            offset
        )

    last_bin = element_at(bins, -1)
    lower_bound = aggregate(sequence(ceil(log2(size(bins))), lit(0)), lit(0), advance)
    return (
        when(bins[0]["price"] >= price, 0)
        .when(last_bin["price"] < price, last_bin["up_to"])
        .otherwise(get(bins, lower_bound - 1)["up_to"])
    )


def build_competitor_search(prices: DataFrame, radius_km: float) -> RadiusSearch:
    """Build a radius search over cumulative price histograms (the ``ladder`` column).

    A probe matches one row per position or block, regardless of how many prices it contains.
    """
    competitors = prices.withColumn(WEIGHT, lit(1))
    fuel_key = ["fuel_type_code"]
    return RadiusSearch(
        competitors,
        radius_km,
        {WEIGHT: F.sum},
        same=fuel_key,
        apart=["price"],
        pack=_to_cumulative_histogram,
    )


def local_competition(
    reports: DataFrame, updates: DataFrame, radius_km: float = 5.0
) -> DataFrame:
    """Compare each current price with those of other open stations within ``radius_km``."""
    prices = materialize(
        _with_cartesian_coordinates(records.get_geolocated_prices(reports, updates)),
        "located-prices",
    )
    search = build_competitor_search(prices, radius_km)
    price = col("price")
    bins = col("ladder")
    includes_self = col("at_probe")
    station_count = element_at(bins, -1)["up_to"]
    is_sole_cheapest = (
        includes_self & (bins[0]["price"] == price) & (bins[0]["up_to"] == 1)
    )
    competitor_stats = (
        search.within(prices, SERIES_KEY)
        .groupBy(*SERIES_KEY, "price")
        .agg(
            (F.sum(station_count) - 1).alias("rivals"),
            F.sum(_count_cheaper_stations(bins, price)).alias("cheaper_rivals"),
            F.min(get(bins, is_sole_cheapest.cast("int"))["price"]).alias(
                "lowest_rival_price"
            ),
        )
    )
    has_competitor = (col("distance_km") > 0) | (station_count > 1)
    nearest = (
        search.closest(prices, SERIES_KEY)
        .groupBy(*SERIES_KEY)
        .agg(F.min(when(has_competitor, col("distance_km"))).alias("nearest_km"))
    )
    return competitor_stats.join(nearest, list(SERIES_KEY))


def cheapest_near_postcode(
    reports: DataFrame,
    updates: DataFrame,
    postcodes: DataFrame,
    fuel: str = PETROL,
    radius_km: float = 5.0,
) -> DataFrame:
    """Count open stations selling ``fuel`` near each geolocated postcode and find the cheapest."""
    prices = records.get_geolocated_prices(
        reports.where(col("fuel_type_code") == fuel), updates
    )
    stations = _with_cartesian_coordinates(prices).select(
        *AXES,
        lit(1).alias("stations"),
        struct("price", "forecourt_id", *AXES).alias("best"),
    )
    centroids = _with_cartesian_coordinates(
        records.filter_valid_coordinates(
            postcodes.select("postcode", *records.COORDINATE_COLUMNS)
        )
    )
    centroids = materialize(centroids, "postcode-centres")
    matches = (
        RadiusSearch(stations, radius_km, {"stations": F.sum, "best": F.min})
        .within(centroids, ["postcode"])
        .groupBy("postcode")
        .agg(F.sum("stations").alias("stations"), F.min("best").alias("best"))
    )
    centroid_point = {axis: col(axis) for axis in AXES}
    cheapest_point = {axis: col(f"best.{axis}") for axis in AXES}
    return centroids.join(matches, "postcode", "left").select(
        "postcode",
        coalesce("stations", lit(0)).alias("stations"),
        "best.forecourt_id",
        "best.price",
        distance_km(centroid_point, cheapest_point).alias("distance_km"),
    )


def local_markets(updates: DataFrame, link_km: float = 2.0) -> DataFrame:
    """Group open stations into markets by single-linkage clustering with threshold ``link_km``.

    Stations in a cubic grid cell whose diagonal spans that threshold are always connected. The
    graph therefore uses cells as nodes, which bounds node degree regardless of station density.
    """
    cell_id = concat_ws(
        " ", *grid_cell_indices(surface_to_chord_km(link_km) / math.sqrt(3))
    )
    open_stations = records.get_open_stations(
        updates, "brand_name", *records.COORDINATE_COLUMNS
    )
    stations = _with_cartesian_coordinates(
        records.filter_valid_coordinates(open_stations)
    ).withColumn("cube", cell_id)
    stations = materialize(stations, "located-stations")
    neighbours = stations.select(
        col("cube").alias("near_cube"), *AXES, lit(1).alias(WEIGHT)
    )
    search = RadiusSearch(neighbours, link_km, {WEIGHT: F.sum}, apart=["near_cube"])
    edges = search.within(stations.select("cube", *AXES).distinct(), AXES)
    components = connected_components(edges.select("cube", "near_cube"))
    members = with_component(stations, "cube", components).select(
        "forecourt_id", "component", normalize_brand(col("brand_name")).alias("brand")
    )
    members = materialize(members, "market-members")

    brand_stats = members.groupBy("component", "brand").agg(
        F.min("forecourt_id").alias("least_id"), count("*").alias("stations")
    )
    branded_count = when(col("brand").isNotNull(), col("stations")).otherwise(0)
    markets = brand_stats.groupBy("component").agg(
        F.min("least_id").alias("market_id"),
        F.sum("stations").alias("market_size"),
        count("brand").alias("brands"),
        F.max(branded_count).alias("top_brand_stations"),
    )
    return join_on(members, markets, ["component"]).drop("component", "brand")
