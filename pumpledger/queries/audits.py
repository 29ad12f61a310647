"""Data-quality reports on the feed, the keyed records and the dimensions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pumpledger import schemas
from pumpledger.folders import create_scratch_dir
from pumpledger.functions.times import timestamp_literal
from pumpledger.operators.changes import ACTION, BEFORE, UPDATE
from pumpledger.operators.history import History
from pumpledger.operators.latest import rows_at_maximum
from pumpledger.plans import (
    feed_audits,
    gold,
    identity,
    price_audits,
    silver,
    station_audits,
)
from pumpledger.plans.layers import Layers
from pumpledger.sources.archive import Archive
from pumpledger.sources.tables import Table
from pumpledger.streaming.delivery_gate import DeliveryValidator
from pumpledger.streaming.history_table import HistoryTable


def feed_typing_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values that become null when cast, by delivery and column."""
    return feed_audits.typing_rejects(Archive(spark, data_dir).price_feed)


def feed_delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stations added, re-added, dropped and updated between consecutive deliveries."""
    return feed_audits.delivery_diff(Archive(spark, data_dir).price_feed)


def price_repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unit repairs and count prices that would fail a refresh under current or legacy rules."""
    return feed_audits.price_repair_audit(
        Layers.of_archive(spark, data_dir).bronze_prices
    )


def postcode_spacing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare current and legacy normalization of each raw postcode against the lookup table."""
    layers = Layers.of_archive(spark, data_dir)
    return feed_audits.postcode_spacing_audit(layers.price_feed, layers.gold_postcodes)


def postcode_all_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy postcode dimension with each postcode's fan-out when joined to prices."""
    bronze_postcodes = Layers.of_archive(spark, data_dir).bronze_postcodes
    return feed_audits.with_position_counts(
        gold.postcodes(bronze_postcodes, literal=True)
    )


def node_id_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations reported under multiple provider IDs, with the period in which each was used."""
    return identity.node_id_drift(Archive(spark, data_dir).price_feed)


def similar_station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate stations caused by spelling variations in their names."""
    return identity.similar_station_names(Archive(spark, data_dir).price_feed)


def station_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each station to its physical site across name and provider ID changes."""
    return identity.station_identity_clusters(Archive(spark, data_dir).price_feed)


def qa_rule_report(
    spark: SparkSession, data_dir: str, passed: Table | None = None
) -> DataFrame:
    """Count test-station rule outcomes per delivery and write the passing records to ``passed``."""
    updates = Archive(spark, data_dir).station_updates
    passed = passed or Table(
        spark, create_scratch_dir(spark, "passed"), schemas.STATION_UPDATES
    )
    passed.replace(silver.NO_QA_ENTRIES.drop(updates))
    return station_audits.count_qa_outcomes(updates)


def dimension_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many latest prices have no match in the station or postcode dimension, and why."""
    layers = Layers.of_archive(spark, data_dir)
    return station_audits.compute_dimension_coverage(
        layers.latest_prices, layers.current_forecourts, layers.gold_postcodes
    )


def coordinate_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each station's reported coordinates against its postcode centroid."""
    postcodes = Layers.of_archive(spark, data_dir).gold_postcodes
    return station_audits.audit_station_coordinates(
        Archive(spark, data_dir).station_updates, postcodes
    )


def price_gate_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish deliveries that pass the price rule and return each delivery's validation result."""
    validator = DeliveryValidator(spark, create_scratch_dir(spark, "gate"))
    validator.offer(Archive(spark, data_dir).price_reports)
    return validator.report().drop("refused_by")


def latest_reports_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports with the latest effective timestamp per station and fuel, including ties."""
    reports = Archive(spark, data_dir).price_reports
    return rows_at_maximum(reports, schemas.SERIES_KEY, "price_timestamp")


def price_history_merge(
    spark: SparkSession, data_dir: str, recent_from: datetime = datetime(2025, 2, 22)
) -> DataFrame:
    """Merge recent deliveries into the history and return the inserted, repriced or closed versions."""
    history = History(schemas.SERIES_KEY, "price_timestamp", values=("price",))
    columns = (
        schemas.pick_columns(schemas.PRICE_REPORTS, *schemas.SERIES_KEY, "price")
        | schemas.VALIDITY_FIELDS
    )
    table = HistoryTable(
        spark, create_scratch_dir(spark, "price-history"), columns, history
    )

    reports = Archive(spark, data_dir).price_reports
    is_recent = col("landed_at") >= timestamp_literal(recent_from)
    table.merge(reports.where(~is_recent), batch=0)
    table.merge(reports.where(is_recent), batch=1)
    changes = table.changes(batch=1).select(
        *history.version_key,
        col(ACTION).alias("merge_action"),
        "price",
        "end_at",
        col(f"{BEFORE}.price").alias("old_price"),
        col(f"{BEFORE}.end_at").alias("old_end_at"),
    )
    return changes.replace(UPDATE, "reprice", ["merge_action"])


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile new and out-of-order records per delivery, including how far back they rewrite history."""
    return price_audits.late_arrival_profile(Archive(spark, data_dir).price_reports)


def sequence_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price versions reported with conflicting prices, and the price the history retains."""
    return price_audits.sequence_conflicts(Archive(spark, data_dir).price_reports)


def stale_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current prices at open stations that have not been updated for over two weeks."""
    archive = Archive(spark, data_dir)
    return price_audits.find_stale_prices(
        archive.price_reports, archive.station_updates
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find in-range prices that deviate sharply from the station's preceding and following prices."""
    return price_audits.find_price_outliers(Archive(spark, data_dir).price_reports)
