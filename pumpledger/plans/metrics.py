"""The two metric views that dashboards query, and reports on the underlying star schema."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, zeroifnull

from pumpledger.folders import materialize
from pumpledger.functions.prices import is_believable, is_unrepairable
from pumpledger.operators.joins import join_on
from pumpledger.operators.medians import (
    WEIGHT,
    tally,
    weighted_count,
    weighted_mean,
    weighted_median,
)
from pumpledger.operators.metric_view import Dimension, Lookup, Measure, MetricView
from pumpledger.schemas import EXACT_PENCE, POSTCODES, STATION_KEY, omit_columns

_FUEL = "fuel_type_description"

DASHBOARD_GRAINS = {
    "total": (),
    "fuel": (_FUEL,),
    "brand": (_FUEL, "brand_name", "forecourt_type"),
    "district": (_FUEL, "geographic_postcode", "outward_postcode"),
    "price": (_FUEL, "price"),
    "map": (_FUEL, "trading_name", "postcode", "latitude", "longitude"),
}
DRILL_LEVELS = {
    "country": (_FUEL,),
    "area": (_FUEL, "geographic_postcode"),
    "district": (_FUEL, "geographic_postcode", "outward_postcode"),
}
AREA_AND_FUEL = ("geographic_postcode", _FUEL)
MIGRATION_GRAINS = {
    "station": ("forecourt_id", "forecourt_type"),
    "area": AREA_AND_FUEL,
}

# Dimensions of the cleaned view, with their dashboard display names.
_DIMENSIONS = {
    "forecourt_id": Dimension("forecourt_id", "Forecourt Id"),
    "trading_name": Dimension("trading_name", "Trading Name"),
    "brand_name": Dimension("brand_name", "Brand Name"),
    "forecourt_type": Dimension("forecourt_type", "Forecourt Type"),
    "postcode": Dimension("station_postcode", "Postcode"),
    "fuel_type_description": Dimension("fuel_type_description", "Fuel Type"),
    "price": Dimension("price", "Price (pence per litre)", cast=EXACT_PENCE),
    "geographic_postcode": Dimension("geographic_postcode", "Postcode Area"),
    "outward_postcode": Dimension("outward_postcode", "Postcode District"),
    "latitude": Dimension("latitude", "Latitude"),
    "longitude": Dimension("longitude", "Longitude"),
}
_REPORTED_COLUMN_MAP = {
    "price": "original_price",
    "latitude": "reported_latitude",
    "longitude": "reported_longitude",
}


@dataclass(frozen=True)
class StarSchema:
    """Gold dimension tables to join to a fact table of latest prices.

    Prices for closed and test stations are retained with their area and null station columns. In
    legacy mode (``literal``), stations join on ``forecourt_id`` only and postcodes may repeat.
    """

    postcodes: DataFrame
    fuel_types: DataFrame
    active_forecourts: DataFrame
    literal: bool = False

    def cleaned_view(self, latest_prices: DataFrame) -> MetricView:
        """Build the count and median view of repaired prices, using postcode coordinates."""
        return self._view(latest_prices, _DIMENSIONS)

    def original_view(self, latest_original_prices: DataFrame) -> MetricView:
        """Build the count and median view of raw prices, using station-reported coordinates."""
        reported_dimensions = {
            name: replace(_DIMENSIONS[name], column=column, cast=None)
            for name, column in _REPORTED_COLUMN_MAP.items()
        }
        return self._view(latest_original_prices, _DIMENSIONS | reported_dimensions)

    def rows(self, price_facts: DataFrame) -> DataFrame:
        """Return the fact rows joined to all three dimensions.

        ``price_postcode`` comes from the fact table; ``postcode`` comes from the active station.
        """
        return (
            self.cleaned_view(price_facts)
            .star()
            .select(
                "forecourt_id",
                col("postcode").alias("price_postcode"),
                "reported_name",
                "fuel_type_code",
                "last_update",
                "price",
                "original_price",
                _FUEL,
                *omit_columns(POSTCODES, "postcode"),
                "trading_name",
                "brand_name",
                "forecourt_type",
                col("station_postcode").alias("postcode"),
                "reported_latitude",
                "reported_longitude",
            )
        )

    def _view(self, facts: DataFrame, dimensions: dict[str, Dimension]) -> MetricView:
        station_keys = ["forecourt_id"] if self.literal else STATION_KEY
        stations = self.active_forecourts.select(
            *station_keys,
            "trading_name",
            "brand_name",
            "forecourt_type",
            col("postcode").alias("station_postcode"),
            "reported_latitude",
            "reported_longitude",
        )
        lookups = (
            Lookup(self.fuel_types, ["fuel_type_code"]),
            Lookup(self.postcodes, ["postcode"], unique=not self.literal),
            Lookup(stations, station_keys),
        )
        measures = {
            "count": Measure(weighted_count, "Count"),
            "median_price": Measure(
                weighted_median, "Median Price", [dimensions["price"].column]
            ),
        }
        return MetricView(facts, lookups, dimensions, measures)


def drilldown(view: MetricView) -> DataFrame:
    """Return the count and median price of active stations at country, area and district level."""
    metrics = view.query_grains(
        DRILL_LEVELS, where={"forecourt_type": isnotnull}, label="drill_level"
    )
    return metrics.select("drill_level", *DRILL_LEVELS["district"], *view.measures)


def migration_figures(cleaned: MetricView, original: MetricView) -> DataFrame:
    """Compare both views per station and area, counting prices the legacy rule cannot repair."""
    keys = [
        "grain",
        *(name for dimensions in MIGRATION_GRAINS.values() for name in dimensions),
    ]
    raw_stats = original.query_grains(MIGRATION_GRAINS, ["median_price"])
    repair_failures = original.query_grains(
        MIGRATION_GRAINS, ["count"], {"price": is_unrepairable}
    )
    metrics = cleaned.query_grains(MIGRATION_GRAINS)
    metrics = join_on(
        metrics, raw_stats.withColumnRenamed("median_price", "median_original"), keys
    )
    metrics = join_on(
        metrics, repair_failures.withColumnRenamed("count", "beyond"), keys, "left"
    )
    unrepairable = zeroifnull("beyond").alias("unrepairable")
    return metrics.select(
        *keys, "count", unrepairable, "median_price", "median_original"
    )


def repair_impact(star: DataFrame) -> DataFrame:
    """Count prices changed by repair per brand and fuel, with statistics before and after."""
    original = col("original_price")
    cleaned = col("price").cast(EXACT_PENCE)
    return (
        tally(star, "brand_name", _FUEL, "original_price", "price")
        .groupBy("brand_name", _FUEL)
        .agg(
            weighted_count().alias("count"),
            weighted_count(cleaned.isNotNull() & ~is_believable(original)).alias(
                "rescaled"
            ),
            weighted_count(cleaned.isNull() & original.isNotNull()).alias("blanked"),
            weighted_median(original).alias("median_original"),
            weighted_median(cleaned).alias("median_cleaned"),
            weighted_mean(original).alias("mean_original"),
            weighted_mean(cleaned).alias("mean_cleaned"),
        )
    )


def cheapest_by_area(star: DataFrame, max_rank: int = 5) -> DataFrame:
    """Return the cheapest active stations per area and fuel, up to ``max_rank``, including ties.

    Ranks are computed over distinct prices to avoid sorting every row of a large area.
    """
    keys = ["geographic_postcode", "fuel_type_code"]
    columns = [
        "postcode",
        "reported_name",
        "trading_name",
        "brand_name",
        "price",
        "last_update",
    ]
    prices = star.dropna(subset=["price", "forecourt_type", "geographic_postcode"])
    prices = materialize(prices.select(*keys, _FUEL, *columns), "offers")
    market_window = Window.partitionBy(*keys)
    cheaper_count = F.sum(WEIGHT).over(market_window.orderBy("price")) - col(WEIGHT)
    ranks = tally(prices, *keys, "price").select(
        *keys,
        "price",
        (cheaper_count + 1).alias("price_rank"),
        F.sum(WEIGHT).over(market_window).alias("competitors"),
    )
    return join_on(
        prices, ranks.where(col("price_rank") <= max_rank), [*keys, "price"]
    ).select(*keys, _FUEL, col("price_rank").cast("int"), *columns, "competitors")
