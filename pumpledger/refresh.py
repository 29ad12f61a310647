"""Scheduled job that loads newly landed files through bronze, silver and gold.

Every step is idempotent and reads the stored output of the previous step. A run interrupted at
any point is therefore completed by the next one, and the first run on empty storage is a full
build. Fully overwritten tables record their source's batch ID and are skipped if they are
already at that batch.
"""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from pumpledger.operators.changes import (
    ACTION,
    BEFORE,
    DELETE,
    INSERT,
    UPDATE,
    filter_changes,
    get_preimages,
)
from pumpledger.operators.history import CLOSE
from pumpledger.plans import gold, silver
from pumpledger.session import run_concurrently
from pumpledger.sources.landing import Landing
from pumpledger.streaming.ingest import (
    ingest_fuel_types,
    ingest_postcodes,
    ingest_prices,
)
from pumpledger.streaming.price_ledger import VERSIONS_COLUMN
from pumpledger.streaming.runner import process_available_batches
from pumpledger.warehouse import Warehouse

logger = logging.getLogger(__name__)

BatchStep = Callable[[Warehouse, int], None]


def refresh(landing: Landing, warehouse: Warehouse, *, strict: bool = False) -> None:
    """Bring every table up to date with the landed files.

    A price that violates ``no_outrageous_prices`` fails the run, leaving the price history and gold
    unchanged. Later files are still ingested, and the first run after the invalid row is superseded
    publishes the backlog. With ``strict``, unparseable values also fail the run. Corrupt records
    never do: they are quarantined with their source file names.
    """

    def load_prices() -> None:
        quarantine = warehouse.damaged_price_lines
        ingest_prices(landing, warehouse.bronze_prices, quarantine, strict=strict)
        update_station_history(warehouse, then=[clean_stations, post_prices])
        update_price_history(warehouse)

    def load_postcodes() -> None:
        ingest_postcodes(
            landing, warehouse.bronze_postcodes, warehouse.damaged_postcode_lines
        )

    load_fuel_types = partial(ingest_fuel_types, landing, warehouse.bronze_fuel_types)
    publishers = (
        publish_prices,
        publish_stations,
        publish_postcodes,
        publish_fuel_types,
    )
    try:
        run_concurrently(warehouse.spark, load_prices, load_postcodes, load_fuel_types)
        run_concurrently(
            warehouse.spark, *(partial(publish, warehouse) for publish in publishers)
        )
    finally:
        warehouse.renew_views()


def stream_station_changes(warehouse: Warehouse) -> DataFrame:
    """Stream the rows appended to bronze as change records, which are never published."""
    return silver.station_changes(
        warehouse.bronze_prices.follow(), literal=warehouse.literal
    )


def update_station_history(
    warehouse: Warehouse, then: Sequence[BatchStep] = ()
) -> None:
    """Merge each new batch of change records, quarantine undated ones and run ``then``."""
    history = warehouse.station_history
    quarantine = warehouse.undated_stations

    def merge_batch(changes: DataFrame, batch_id: int) -> None:
        history.merge(changes, batch_id)
        run_concurrently(
            warehouse.spark,
            partial(quarantine.append, history.history.undated(changes), batch_id),
            *(partial(step, warehouse, batch_id) for step in then),
        )
        logger.info("merged batch %d of the station changes", batch_id)

    process_available_batches(stream_station_changes(warehouse), history, merge_batch)


def clean_stations(warehouse: Warehouse, batch: int) -> None:
    """Apply a batch of station history changes to the cleaned stations and count dropped rows.

    A version that violates the rule becomes a delete, because it may replace one that passed.
    """
    rule = silver.NO_QA_ENTRIES
    changes = warehouse.station_history.changes(batch)
    filled = silver.fill_station_defaults(changes).withColumn(
        BEFORE, struct(f"{BEFORE}.end_at")
    )
    warehouse.forecourts.apply(filter_changes(filled, rule.holds()), batch)
    counts = rule.counts(changes.where(col(ACTION) != CLOSE))
    warehouse.rule_counts.append(counts.withColumn("batch", lit(batch)), batch)


def post_prices(warehouse: Warehouse, batch: int) -> None:
    """Add the prices of a batch's station versions to the ledger and retract superseded ones."""
    changes = warehouse.station_history.changes(batch)
    action = col(ACTION)
    upserts = changes.where(action != CLOSE)
    preimages = get_preimages(
        changes.where(action == UPDATE), warehouse.station_history.key
    )
    extract_prices = partial(silver.repaired_prices, literal=warehouse.literal)
    warehouse.price_ledger.post(
        extract_prices(upserts), extract_prices(preimages), batch
    )


def update_price_history(warehouse: Warehouse) -> None:
    """Merge ledger additions and retractions since the last merge, quarantining undated prices.

    Fails without writing as long as a station version that won its tie-break has an invalid price.
    """
    ledger = warehouse.price_ledger
    history = warehouse.price_history
    batch_id = ledger.last_batch()
    is_addition = col(VERSIONS_COLUMN) > 0
    silver.NO_OUTRAGEOUS_PRICES.check(ledger.violations())

    def merge_changes() -> None:
        if (last_batch_id := history.last_batch()) < batch_id:
            changes = ledger.since(last_batch_id)
            retraction = ledger.withdrawal(changes.where(~is_addition), history.history)
            history.merge(changes.where(is_addition), batch_id, retraction)

    def quarantine_undated() -> None:
        if (last_batch_id := warehouse.undated_prices.last_batch()) < batch_id:
            undated = history.history.undated(ledger.since(last_batch_id))
            action = when(is_addition, INSERT).otherwise(DELETE)
            warehouse.undated_prices.apply(undated.withColumn(ACTION, action), batch_id)

    run_concurrently(warehouse.spark, merge_changes, quarantine_undated)


def publish_prices(warehouse: Warehouse) -> None:
    """Refresh both fact tables from the current versions in the price history."""
    history = warehouse.price_history
    facts = gold.price_facts(history.read_open())
    batch_id = history.last_batch()
    tables = (warehouse.latest_prices, warehouse.latest_original_prices)
    run_concurrently(
        warehouse.spark, *(partial(table.replace, facts, batch_id) for table in tables)
    )


def publish_stations(warehouse: Warehouse) -> None:
    """Refresh the station dimension from the current versions of the cleaned stations."""
    active_stations = gold.active_forecourts(warehouse.forecourts.read_open())
    warehouse.active_forecourts.replace(
        active_stations, warehouse.forecourts.last_batch()
    )


def publish_postcodes(warehouse: Warehouse) -> None:
    """Refresh the silver copy of the postcode loads, then rebuild the dimension from it."""
    batch_id = warehouse.bronze_postcodes.last_batch()
    warehouse.silver_postcodes.replace(warehouse.bronze_postcodes.read(), batch_id)
    dimension = gold.postcodes(
        warehouse.silver_postcodes.read(), literal=warehouse.literal
    )
    warehouse.gold_postcodes.replace(dimension, batch_id)


def publish_fuel_types(warehouse: Warehouse) -> None:
    """Refresh the silver copy of the fuel lookup, then rebuild the dimension from it."""
    batch_id = warehouse.bronze_fuel_types.last_batch()
    warehouse.silver_fuel_types.replace(warehouse.bronze_fuel_types.read(), batch_id)
    warehouse.gold_fuel_types.replace(
        gold.fuel_types(warehouse.silver_fuel_types.read()), batch_id
    )
