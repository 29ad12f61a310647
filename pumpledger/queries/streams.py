"""Queries that replay the archive through the streaming jobs and return their output tables."""

from pyspark.sql import DataFrame, SparkSession

from pumpledger.folders import materialize, create_scratch_dir
from pumpledger.plans.layers import Layers
from pumpledger.sources.archive import Archive
from pumpledger.streaming import current, timelines
from pumpledger.streaming.runner import StreamJob, replay


def _replay_and_read(job: StreamJob, source_df: DataFrame) -> DataFrame:
    replay(job.run, source_df)
    return job.read()


def stream_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 price history, maintained from the stream of price reports."""
    job = timelines.PriceHistory(spark, create_scratch_dir(spark, "live"))
    return _replay_and_read(job, Archive(spark, data_dir).price_reports)


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price per station and fuel, maintained by upserts."""
    job = current.LatestPrices(spark, create_scratch_dir(spark, "live"))
    return _replay_and_read(job, Archive(spark, data_dir).price_reports)


def stream_active_forecourts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active stations, inserted, updated and deleted as they open, change and close."""
    job = current.ActiveForecourts(spark, create_scratch_dir(spark, "live"))
    return _replay_and_read(job, Archive(spark, data_dir).station_updates)


def stream_area_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and exact median price per area and fuel, updated after each batch."""
    layers = Layers.of_archive(spark, data_dir)
    postcodes = materialize(layers.gold_postcodes, "postcodes")
    job_dir = create_scratch_dir(spark, "live")
    job = current.AreaMedians(spark, job_dir, postcodes, layers.gold_fuel_types)
    return _replay_and_read(job, Archive(spark, data_dir).price_reports)


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate repricing activity by hour and fuel, deduplicating resent reports."""
    job = timelines.HourlyActivity(spark, create_scratch_dir(spark, "live"))
    return _replay_and_read(job, Archive(spark, data_dir).price_reports)


def stream_price_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for price jumps of ten pence or more, revised for late-arriving reports."""
    job = timelines.PriceJumpAlerts(spark, create_scratch_dir(spark, "live"))
    return _replay_and_read(job, Archive(spark, data_dir).price_reports)


def stream_reporting_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each station's reports to reveal long reporting gaps."""
    job = timelines.ReportingSessions(spark, create_scratch_dir(spark, "live"))
    return _replay_and_read(job, Archive(spark, data_dir).price_reports)


def stream_prices_after_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match two streams to find prices that took effect within a day after a closure notice."""
    archive = Archive(spark, data_dir)
    job = timelines.PricesAfterClosure(spark, create_scratch_dir(spark, "live"))
    replay(
        lambda updates, reports: job.run(job.events(updates, reports)),
        archive.station_updates,
        archive.price_reports,
    )
    return job.read()
