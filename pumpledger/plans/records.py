"""Deduplicated views of the keyed station and price records.

Source records can be duplicated, late or conflicting. Every report builds on one of these views,
each a single aggregation that is partially aggregated before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from pumpledger.functions.geo import is_valid_position
from pumpledger.functions.prices import is_believable
from pumpledger.functions.stations import is_closed
from pumpledger.functions.times import day
from pumpledger.operators.joins import join_on
from pumpledger.operators.latest import greatest_per_key
from pumpledger.schemas import SERIES_KEY, STATION_ATTRIBUTES

CLOSURE_FLAGS = ("temporary_closure", "permanent_closure")
TYPE_FLAGS = ("motorway_service_station_flag", "supermarket_flag")
COORDINATE_COLUMNS = ("latitude", "longitude")


def filter_dated_reports(reports: DataFrame) -> DataFrame:
    """Return price reports with a non-null effective timestamp."""
    return reports.where(col("price_timestamp").isNotNull())


def filter_valid_reports(reports: DataFrame) -> DataFrame:
    """Return price reports with an effective timestamp and a price in the plausible range."""
    return filter_dated_reports(reports).where(is_believable(col("price")))


def get_price_points(reports: DataFrame) -> DataFrame:
    """Deduplicate valid reports by series and effective timestamp, keeping the highest price."""
    grouped = filter_valid_reports(reports).groupBy(*SERIES_KEY, "price_timestamp")
    return grouped.agg(F.max("price").alias("price"))


def with_market_index(points: DataFrame, market_points: DataFrame) -> DataFrame:
    """Add ``price_index``: the price divided by the mean of ``market_points`` for that fuel and date."""
    join_keys = ["fuel_type_code", "price_date"]
    date = day(col("price_timestamp"))
    mean = F.sum("price").cast("double") / count("*")
    market_means = (
        market_points.withColumn("price_date", date)
        .groupBy(*join_keys)
        .agg(mean.alias("_mean"))
    )
    joined = join_on(points.withColumn("price_date", date), market_means, join_keys)
    return joined.withColumn("price_index", col("price") / col("_mean")).drop("_mean")


def get_current_prices(reports: DataFrame) -> DataFrame:
    """Return the latest report per series if its price is plausible, with no fallback to older ones."""
    dated_reports = filter_dated_reports(reports).select(
        *SERIES_KEY, "price_timestamp", "price"
    )
    return greatest_per_key(dated_reports, SERIES_KEY).where(
        is_believable(col("price"))
    )


def get_latest_delivery_time(df: DataFrame) -> Column:
    """Return the latest ``landed_at`` as a scalar subquery. Reports use it as the current time."""
    return df.agg(F.max("landed_at")).scalar()


def get_dated_updates(updates: DataFrame, *attributes: str) -> DataFrame:
    """Return timestamped station records with all attributes up to the last one requested.

    Ties are broken by taking the greatest record in column order, so later columns cannot affect
    the requested attributes and can be pruned.
    """
    all_attributes = list(STATION_ATTRIBUTES)
    tiebreak_columns = all_attributes[: max(map(all_attributes.index, attributes)) + 1]
    dated_updates = updates.where(col("entry_timestamp").isNotNull())
    return dated_updates.select("forecourt_id", "entry_timestamp", *tiebreak_columns)


def station_versions(updates: DataFrame, *attributes: str) -> DataFrame:
    """Return the requested attributes, deduplicated by station and ``entry_timestamp``."""
    keys = ["forecourt_id", "entry_timestamp"]
    return greatest_per_key(get_dated_updates(updates, *attributes), keys).select(
        *keys, *attributes
    )


def get_latest_station_states(updates: DataFrame, *attributes: str) -> DataFrame:
    """Return the requested attributes from each station's latest record."""
    latest = greatest_per_key(get_dated_updates(updates, *attributes), ["forecourt_id"])
    return latest.select("forecourt_id", *attributes)


def get_open_stations(updates: DataFrame, *attributes: str) -> DataFrame:
    """Like ``get_latest_station_states``, but exclude stations whose latest record is marked closed."""
    states = get_latest_station_states(updates, *attributes, *CLOSURE_FLAGS)
    return states.where(~is_closed()).drop(*CLOSURE_FLAGS)


def filter_valid_coordinates(df: DataFrame) -> DataFrame:
    """Return rows with a valid ``latitude`` and ``longitude``."""
    return df.where(is_valid_position(col("latitude"), col("longitude")))


def get_geolocated_prices(reports: DataFrame, updates: DataFrame) -> DataFrame:
    """Return current prices and locations for open stations with valid coordinates."""
    stations = filter_valid_coordinates(get_open_stations(updates, *COORDINATE_COLUMNS))
    return (
        get_current_prices(reports)
        .drop("price_timestamp")
        .join(stations, "forecourt_id")
    )
