"""Queries that build individual bronze, silver and gold tables."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress

from pyspark.sql import DataFrame, Observation, SparkSession

from pumpledger import refresh, schemas
from pumpledger.folders import passing_folder, create_scratch_dir
from pumpledger.operators.rules import RuleViolationError
from pumpledger.plans import bronze, gold, inventory, silver
from pumpledger.plans.layers import Layers
from pumpledger.sources.archive import Archive, split_into_batches
from pumpledger.sources.landing import Landing
from pumpledger.sources.tables import Table, materialize
from pumpledger.streaming.ingest import (
    append_new_feed_rows,
    ingest_fuel_types,
    ingest_postcodes,
    ingest_prices,
)
from pumpledger.streaming.runner import AppendJob
from pumpledger.warehouse import Warehouse

logger = logging.getLogger(__name__)


def _create_temp_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, create_scratch_dir(spark, "warehouse"))


@contextmanager
def _create_temp_landing(spark: SparkSession) -> Iterator[Landing]:
    with passing_folder(spark, "landing") as landing_dir:
        yield Landing(landing_dir, compress=True)


def _replay_bronze(
    spark: SparkSession, data_dir: str, follow: Callable[[Warehouse], None]
) -> Warehouse:
    """Load the archive into bronze in batches, calling ``follow`` after each batch."""
    warehouse = _create_temp_warehouse(spark)
    for batch_id, batch_df in enumerate(
        split_into_batches(Archive(spark, data_dir).price_feed)
    ):
        append_new_feed_rows(warehouse.bronze_prices, batch_df, batch_id)
        follow(warehouse)
    return warehouse


def bronze_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and ingest the feed as CSV batches, and return the typed, deduplicated rows."""
    warehouse = _create_temp_warehouse(spark)
    with _create_temp_landing(spark) as landing:
        for batch_df in split_into_batches(Archive(spark, data_dir).price_feed):
            landing.land_prices(batch_df)
            ingest_prices(
                landing, warehouse.bronze_prices, warehouse.damaged_price_lines
            )
    return warehouse.bronze_prices.read().select(*schemas.BRONZE_PRICES)


def bronze_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and ingest the postcode loads as CSV batches, and return all ingested rows."""
    warehouse = _create_temp_warehouse(spark)
    with _create_temp_landing(spark) as landing:
        for batch_df in split_into_batches(Archive(spark, data_dir).postcode_loads):
            landing.land_postcodes(batch_df)
            ingest_postcodes(
                landing, warehouse.bronze_postcodes, warehouse.damaged_postcode_lines
            )
    return warehouse.bronze_postcodes.read()


def silver_station_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keyed change records streamed from bronze."""
    sink = AppendJob(
        Table(spark, create_scratch_dir(spark, "changes"), schemas.STATION_CHANGES)
    )
    _replay_bronze(
        spark,
        data_dir,
        lambda warehouse: sink.run(refresh.stream_station_changes(warehouse)),
    )
    return sink.read()


def silver_station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored SCD Type 2 station history, merged incrementally from bronze."""
    warehouse = _replay_bronze(spark, data_dir, refresh.update_station_history)
    return warehouse.station_history.read().drop("forecourt_id")


def silver_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored SCD Type 2 price history per station and fuel, merged incrementally.

    An invalid price blocks merges until a later row supersedes it. The violation is only raised if
    it is still unresolved after the last batch.
    """

    def update_histories(warehouse: Warehouse) -> None:
        refresh.update_station_history(warehouse, then=[refresh.post_prices])
        with suppress(RuleViolationError):
            refresh.update_price_history(warehouse)

    warehouse = _replay_bronze(spark, data_dir, update_histories)
    refresh.update_price_history(warehouse)
    return warehouse.price_history.read().drop("forecourt_id")


def silver_forecourts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the station versions with defaults filled in and test entries dropped."""
    observation = Observation()
    history = Layers.of_archive(spark, data_dir).station_history
    forecourts = materialize(silver.forecourts(history, observation), "forecourts")
    logger.info("rule %s: %s", silver.NO_QA_ENTRIES.name, observation.get)
    return forecourts.drop("forecourt_id")


def silver_long_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize six repaired prices per station version, validating all before returning."""
    return materialize(
        Layers.of_archive(spark, data_dir).long_prices, "long-prices"
    ).drop("forecourt_id")


def gold_active_forecourts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the dimension of currently open stations."""
    stations = Layers.of_archive(spark, data_dir).active_forecourts
    return materialize(stations, "active-forecourts").drop("forecourt_id")


def gold_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the latest price per station and fuel, in pence."""
    prices = Layers.of_archive(spark, data_dir).latest_prices
    return materialize(prices, "latest-prices").drop("forecourt_id")


def gold_latest_original_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the latest price per station and fuel, as originally reported."""
    prices = Layers.of_archive(spark, data_dir).latest_original_prices
    return materialize(prices, "latest-original-prices").drop("forecourt_id")


def gold_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize all loaded postcode rows, then the postcode dimension built from them."""
    bronze_df = materialize(
        bronze.postcodes_with_ingestion_time(Archive(spark, data_dir).postcode_loads),
        "loaded",
    )
    return materialize(gold.postcodes(bronze_df), "postcodes")


def gold_fuel_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the fuel lookup as CSV, load it through all layers and return the fuel dimension."""
    warehouse = _create_temp_warehouse(spark)
    with _create_temp_landing(spark) as landing:
        landing.seed_fuel_types(Archive(spark, data_dir).fuel_types)
        ingest_fuel_types(landing, warehouse.bronze_fuel_types)
    refresh.publish_fuel_types(warehouse)
    return warehouse.gold_fuel_types.read()


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows in the archive and every layer to show where they collapse or fan out."""
    layers = Layers.of_archive(spark, data_dir, share_steps=True)
    return inventory.reconcile(
        {
            "price_feed": layers.price_feed,
            "postcode_loads": layers.postcode_loads,
            "fuel_types": layers.fuel_types,
            "bronze_prices": layers.bronze_prices,
            "bronze_postcodes": layers.bronze_postcodes,
            "silver_station_changes": layers.station_changes,
            "silver_station_history": layers.station_history,
            "silver_forecourts": layers.forecourts,
            "silver_long_prices": layers.long_prices,
            "silver_price_history": layers.price_history,
            "gold_postcodes": layers.gold_postcodes,
            "gold_fuel_types": layers.gold_fuel_types,
            "gold_active_forecourts": layers.active_forecourts,
            "gold_latest_prices": layers.latest_prices,
            "gold_latest_original_prices": layers.latest_original_prices,
        }
    )
