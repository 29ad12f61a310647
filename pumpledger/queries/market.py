"""Reports on current prices by brand and location, and approximate aggregates over the archive."""

from pyspark.sql import DataFrame, SparkSession

from pumpledger.plans import market, neighbourhoods, sketches
from pumpledger.plans.layers import Layers
from pumpledger.sources.archive import Archive
from pumpledger.sources.tables import materialize


def brand_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's price premium or discount relative to the areas where it operates."""
    archive = Archive(spark, data_dir)
    return market.brand_premium(archive.price_reports, archive.station_updates)


def brand_area_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each brand's effect on price, controlling for area."""
    archive = Archive(spark, data_dir)
    return market.brand_area_effects(archive.price_reports, archive.station_updates)


def price_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stations and prices by map grid cell and fuel at three zoom levels."""
    archive = Archive(spark, data_dir)
    return market.price_map_grid(archive.price_reports, archive.station_updates)


def local_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each current price with competitor prices within five kilometres."""
    archive = Archive(spark, data_dir)
    return neighbourhoods.local_competition(
        archive.price_reports, archive.station_updates
    )


def cheapest_near_postcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cheapest regular petrol within five kilometres of each postcode."""
    archive = Archive(spark, data_dir)
    postcodes = Layers.of_archive(spark, data_dir).gold_postcodes
    return neighbourhoods.cheapest_near_postcode(
        archive.price_reports, archive.station_updates, postcodes
    )


def local_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster nearby open stations into connected components and measure brand concentration."""
    return neighbourhoods.local_markets(Archive(spark, data_dir).station_updates)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of reported prices per fuel, by month and over all time."""
    return sketches.estimate_price_quantiles(Archive(spark, data_dir).price_reports)


def approx_reporting_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate reporting station counts per area and trailing week from stored daily sketches."""
    daily_sketches = sketches.build_daily_station_sketches(
        Archive(spark, data_dir).price_reports
    )
    return sketches.estimate_rolling_station_counts(
        materialize(daily_sketches, "station-sketches")
    )


def frequent_feed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the provider IDs, postcodes and brands that occur in at least 1% of feed rows."""
    feed = Archive(spark, data_dir).price_feed
    return sketches.find_frequent_values(feed, ["node_id", "postcode", "brand_name"])
