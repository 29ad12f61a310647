"""Gold layer: the current price fact table and its three dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pumpledger import schemas
from pumpledger.functions.postcodes import (
    normalise_postcode,
    postcode_area,
    postcode_district,
)
from pumpledger.functions.stations import forecourt_type, is_closed
from pumpledger.operators.latest import greatest_per_key


def with_area_and_district(df: DataFrame) -> DataFrame:
    """Add the postcode area (``geographic_postcode``) and district (``outward_postcode``)."""
    postcode = col("postcode")
    return df.withColumns(
        {
            "geographic_postcode": postcode_area(postcode),
            "outward_postcode": postcode_district(postcode),
        }
    )


def postcodes(df: DataFrame, *, literal: bool = False) -> DataFrame:
    """Build the postcode dimension from each normalised postcode's last ingested coordinates.

    Legacy mode (``literal``) keeps raw postcodes and all their historical coordinates, so a
    postcode whose coordinates changed duplicates the price rows joined to it.
    """
    if literal:
        locations = (
            df.where(col("postcode").isNotNull()).drop("ingestion_time").distinct()
        )
    else:
        cleaned = df.withColumn("postcode", normalise_postcode(col("postcode")))
        non_null = cleaned.where(col("postcode").isNotNull())
        locations = greatest_per_key(
            non_null, ["postcode"], ["ingestion_time", "latitude", "longitude"]
        )
    return with_area_and_district(locations).select(*schemas.POSTCODES)


def fuel_types(df: DataFrame) -> DataFrame:
    """Build the fuel dimension by deduplicating the lookup table."""
    return df.select(*schemas.FUEL_TYPES).distinct()


def filter_active_forecourts(forecourts: DataFrame) -> DataFrame:
    """Keep current versions that are not closed, without falling back to older versions."""
    return forecourts.where(col("end_at").isNull() & ~is_closed())


def active_forecourts(forecourts: DataFrame) -> DataFrame:
    """Build the station dimension: currently open stations with their forecourt type."""
    active = filter_active_forecourts(forecourts).withColumn(
        "forecourt_type", forecourt_type()
    )
    return active.select(*schemas.ACTIVE_FORECOURTS)


def price_facts(latest_prices: DataFrame) -> DataFrame:
    """Return the latest timestamped repaired and raw price per station and fuel, even if null."""
    timestamped = latest_prices.where(col("price_timestamp").isNotNull())
    return timestamped.withColumnRenamed("price_timestamp", "last_update").select(
        *(schemas.LATEST_PRICES | schemas.LATEST_ORIGINAL_PRICES)
    )
