"""Queries that train the models on the archive and use them to score it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pumpledger.models import anomalies, fair_price, forecast, segments, supermarkets
from pumpledger.sources.archive import Archive


def fair_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current and expected prices, given each station's brand, type and location."""
    archive = Archive(spark, data_dir)
    return fair_price.expected_prices(archive.price_reports, archive.station_updates)


def price_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 2, 21)
) -> DataFrame:
    """Return the forecast and actual price of each series one week after the cutoff."""
    return forecast.forecast_prices(Archive(spark, data_dir).price_reports, cutoff)


def supermarket_flag_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each station is a supermarket, even if its flag is missing."""
    archive = Archive(spark, data_dir)
    return supermarkets.supermarket_probabilities(
        archive.station_updates, archive.price_reports
    )


def pricing_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into four segments by price level and reporting frequency."""
    return segments.pricing_segments(Archive(spark, data_dir).price_reports)


def price_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each price report's anomaly score relative to its station, brand and area."""
    archive = Archive(spark, data_dir)
    return anomalies.anomaly_scores(archive.price_reports, archive.station_updates)
