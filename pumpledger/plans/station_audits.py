"""Data quality checks for station records and dimension coverage of prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from pumpledger.functions.geo import distance_km, is_valid_position, to_point
from pumpledger.functions.stations import is_closed, qa_outcome
from pumpledger.operators.joins import join_on
from pumpledger.plans import records
from pumpledger.schemas import STATION_KEY


def count_qa_outcomes(updates: DataFrame) -> DataFrame:
    """Count records and stations by delivery and test-station rule outcome (pass or failure reason)."""
    return updates.groupBy("landed_at", qa_outcome().alias("outcome")).agg(
        count("*").alias("row_count"), count_distinct("forecourt_id").alias("stations")
    )


def compute_dimension_coverage(
    latest_prices: DataFrame, forecourts: DataFrame, postcodes: DataFrame
) -> DataFrame:
    """Count latest prices by station and postcode status, to explain null groups in dashboards."""
    stations = latest_prices.groupBy(*STATION_KEY).agg(
        count("*").alias("prices"), count_if(col("price").isNull()).alias("null_prices")
    )
    station_statuses = forecourts.where(col("end_at").isNull()).select(
        *STATION_KEY,
        when(is_closed(), "closed").otherwise("active").alias("station_status")
    )
    has_coordinates = col("latitude").isNotNull() & col("longitude").isNotNull()
    postcode_statuses = postcodes.select(
        "postcode",
        when(has_coordinates, "located")
        .otherwise("unlocated")
        .alias("postcode_status"),
    )
    stations = join_on(stations, station_statuses, STATION_KEY, "left")
    stations = join_on(stations, postcode_statuses, ["postcode"], "left")
    unmatched_status = when(col("postcode").isNull(), "missing").otherwise("unknown")
    return stations.groupBy(
        coalesce("station_status", lit("test")).alias("station_status"),
        coalesce("postcode_status", unmatched_status).alias("postcode_status"),
    ).agg(
        F.sum("prices").alias("prices"),
        F.sum("null_prices").alias("null_prices"),
        count("*").alias("stations"),
    )


def audit_station_coordinates(
    updates: DataFrame, postcodes: DataFrame, tolerance_km: float = 2.0
) -> DataFrame:
    """Compute each station's distance from its postcode centroid and classify any mismatch."""
    states = records.get_latest_station_states(
        updates, "postcode", *records.COORDINATE_COLUMNS
    )
    centroids = postcodes.select("postcode", *records.COORDINATE_COLUMNS).toDF(
        "postcode", "north", "east"
    )

    reported = col("latitude"), col("longitude")
    swapped = reported[::-1]
    centroid = col("north"), col("east")
    distance = distance_km(to_point(*reported), to_point(*centroid))
    swapped_distance = distance_km(to_point(*swapped), to_point(*centroid))
    status = (
        when(~is_valid_position(*reported), "no_position")
        .when(~is_valid_position(*centroid), "no_reference")
        .when(col("distance_km") <= tolerance_km, "ok")
        .when(
            is_valid_position(*swapped) & (swapped_distance <= tolerance_km), "swapped"
        )
        .otherwise("far")
    )
    return (
        join_on(states, centroids, ["postcode"], "left")
        .withColumn(
            "distance_km",
            when(is_valid_position(*reported) & is_valid_position(*centroid), distance),
        )
        .select("forecourt_id", "postcode", "distance_km", status.alias("verdict"))
    )
