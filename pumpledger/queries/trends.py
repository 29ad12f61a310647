"""Reports on how stations and prices changed over time."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pumpledger.plans import price_trends, station_timelines
from pumpledger.sources.archive import Archive
from pumpledger.sources.tables import materialize

_MONTH_STARTS = (
    datetime(2024, 12, 1),
    datetime(2025, 1, 1),
    datetime(2025, 2, 1),
    datetime(2025, 3, 1),
)


def station_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an audit log of station attribute changes with timestamps and old and new values."""
    return station_timelines.build_change_log(Archive(spark, data_dir).station_updates)


def station_history_compacted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a station dimension that adds a version only when attributes change."""
    updates = Archive(spark, data_dir).station_updates
    return materialize(
        station_timelines.build_compacted_history(updates), "compacted-stations"
    )


def closure_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station closure period and whether prices were reported during it."""
    archive = Archive(spark, data_dir)
    return station_timelines.find_closure_periods(
        archive.station_updates, archive.price_reports
    )


def rebrand_price_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a station's prices with the market in the two weeks before and after a rebrand."""
    archive = Archive(spark, data_dir)
    return station_timelines.compute_rebrand_price_effect(
        archive.price_reports, archive.station_updates
    )


def metrics_as_of(
    spark: SparkSession, data_dir: str, moments: Sequence[datetime] = _MONTH_STARTS
) -> DataFrame:
    """Return the count and median price by station type and fuel as of each given timestamp."""
    archive = Archive(spark, data_dir)
    return price_trends.compute_metrics_as_of(
        archive.price_reports, archive.station_updates, moments
    )


def brand_prices_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prices by month and brand, using each station's point-in-time brand."""
    archive = Archive(spark, data_dir)
    return price_trends.compute_monthly_brand_prices(
        archive.price_reports, archive.station_updates
    )


def daily_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fuel's daily market price, forward-filling prices on days without a report."""
    return price_trends.compute_daily_price_index(
        Archive(spark, data_dir).price_reports
    )


def time_weighted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-weighted monthly mean price per station and fuel."""
    return price_trends.compute_time_weighted_prices(
        Archive(spark, data_dir).price_reports
    )


def weekly_price_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frequency and size of price increases and decreases by week and fuel."""
    return price_trends.summarize_weekly_price_changes(
        Archive(spark, data_dir).price_reports
    )


def diesel_petrol_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each station's diesel-petrol price spread."""
    return price_trends.compute_fuel_spread(Archive(spark, data_dir).price_reports)


def price_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which brands lead local price cuts and how often others follow within a day."""
    archive = Archive(spark, data_dir)
    return price_trends.compute_price_leadership(
        archive.price_reports, archive.station_updates
    )
