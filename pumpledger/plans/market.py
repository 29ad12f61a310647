"""Current price comparisons by brand and area, and grid aggregates for maps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lit

from pumpledger.folders import materialize
from pumpledger.functions.postcodes import postcode_area
from pumpledger.functions.stations import normalize_brand
from pumpledger.operators.joins import join_on
from pumpledger.operators.median_polish import fit_effects
from pumpledger.operators.medians import tally, weighted_count, weighted_median
from pumpledger.plans import records

_FUEL = "fuel_type_code"

# A median price has at most five decimal places, and a median of such values has at most six.
_MEDIAN_TYPE = "decimal(12,6)"


def brand_premium(reports: DataFrame, updates: DataFrame) -> DataFrame:
    """Compare open stations' prices with their area median, aggregated by brand and fuel."""
    stations = records.get_open_stations(updates, "brand_name", "postcode").select(
        "forecourt_id",
        normalize_brand(col("brand_name")).alias("brand"),
        postcode_area(col("postcode")).alias("area"),
    )
    price_counts = _build_price_counts(reports, stations.where(col("area").isNotNull()))
    price = col("price")
    area_medians = price_counts.groupBy("area", _FUEL).agg(
        weighted_median(price).cast(_MEDIAN_TYPE).alias("area_median")
    )
    premium = price - col("area_median")
    return (
        join_on(price_counts, area_medians, ["area", _FUEL])
        .groupBy("brand", _FUEL)
        .agg(
            weighted_count().alias("stations"),
            weighted_count(premium < 0).alias("cheaper"),
            weighted_median(price).alias("median_price"),
            weighted_median(premium).cast(_MEDIAN_TYPE).alias("median_premium"),
        )
    )


def brand_area_effects(
    reports: DataFrame, updates: DataFrame, iterations: int = 10
) -> DataFrame:
    """Estimate brand-adjusted area prices and area-adjusted brand prices using median polish."""
    stations = records.get_latest_station_states(
        updates, "brand_name", "postcode"
    ).select(
        "forecourt_id",
        col("brand_name").alias("brand"),
        postcode_area(col("postcode")).alias("area"),
    )
    counts = _build_price_counts(reports, stations.dropna())
    bases = counts.groupBy(_FUEL).agg(weighted_median(col("price")).alias("base"))
    residuals = join_on(counts, bases, [_FUEL]).withColumn(
        "excess", col("price") - col("base")
    )
    schedule = [(_FUEL, "area"), (_FUEL, "brand")] * iterations
    effects = fit_effects(materialize(residuals, "price-excesses"), "excess", schedule)

    def get_effects(factor: str) -> DataFrame:
        factor_effects = effects[_FUEL, factor].withColumnRenamed(
            factor, "factor_value"
        )
        return factor_effects.withColumn("factor", lit(factor))

    return join_on(
        get_effects("area").union(get_effects("brand")), bases, [_FUEL]
    ).select(
        _FUEL,
        "factor",
        "factor_value",
        col("size").alias("stations"),
        (col("base") + col("effect")).alias("adjusted_price"),
    )


def _build_price_counts(reports: DataFrame, stations: DataFrame) -> DataFrame:
    """Materialize station counts by fuel, area, brand and current price."""
    prices = records.get_current_prices(reports).join(stations, "forecourt_id")
    return materialize(tally(prices, _FUEL, "area", "brand", "price"), "price-cells")


def price_map_grid(
    reports: DataFrame, updates: DataFrame, zoom_levels: Sequence[int] = (1, 10, 50)
) -> DataFrame:
    """Aggregate open stations' current prices by zoom level (cells per degree), cell and fuel."""
    zoom = col("cells_per_degree")
    prices_by_zoom = records.get_geolocated_prices(reports, updates).withColumn(
        "cells_per_degree", explode(lit(list(zoom_levels)))
    )
    gridded_prices = prices_by_zoom.withColumns(
        {
            "cell_y": floor(col("latitude") * zoom).cast("int"),
            "cell_x": floor(col("longitude") * zoom).cast("int"),
        }
    )
    group_keys = ["cells_per_degree", "cell_y", "cell_x", _FUEL]
    return (
        tally(gridded_prices, *group_keys, "price")
        .groupBy(*group_keys)
        .agg(
            weighted_count().alias("stations"),
            F.min("price").alias("min_price"),
            weighted_median(col("price")).alias("median_price"),
            F.max("price").alias("max_price"),
        )
    )
