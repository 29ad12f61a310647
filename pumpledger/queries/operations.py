"""Warehouse operations: refreshes, rejected prices, migration checks, SQL views and exports."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pumpledger.folders import materialize, passing_folder, create_scratch_dir
from pumpledger.functions.times import timestamp_literal
from pumpledger.operators.rules import RuleViolationError
from pumpledger.plans import exports, inventory
from pumpledger.plans.layers import Layers
from pumpledger.plans.metrics import AREA_AND_FUEL, migration_figures
from pumpledger.refresh import refresh
from pumpledger.session import run_concurrently
from pumpledger.sources.archive import Archive, split_by_delivery, split_into_batches
from pumpledger.sources.csv_files import read_export, write_csv
from pumpledger.sources.landing import Landing
from pumpledger.warehouse import Warehouse

logger = logging.getLogger(__name__)

# An analyst query over both metric views and the price history. Rows are pre-aggregated by price
# before computing the median, so that a large area is spread across tasks.
DASHBOARD_QUERY = """
WITH prices AS (
    SELECT 'cleaned' AS metric_view, * FROM cleaned_prices
    UNION ALL
    SELECT 'original', * FROM original_prices
), series AS (
    SELECT postcode, reported_name, fuel_type_code, count(*) AS versions
    FROM price_history
    GROUP BY ALL
), tallies AS (
    SELECT metric_view, geographic_postcode, forecourt_type, fuel_type_description, price,
        count(*) AS weight, count(latitude, longitude) AS located, sum(versions) AS versions
    FROM prices p
    JOIN series s ON s.postcode <=> p.price_postcode AND s.reported_name <=> p.reported_name
        AND s.fuel_type_code = p.fuel_type_code
    GROUP BY ALL
)
SELECT metric_view, geographic_postcode, forecourt_type, fuel_type_description,
    sum(weight) AS count, percentile(double(price), 0.5, weight) AS median_price,
    sum(located) AS located, sum(versions) AS price_versions
FROM tallies
GROUP BY ALL
"""


@contextmanager
def _create_refresh_runner(
    warehouse: Warehouse, archive: Archive
) -> Iterator[Callable[..., None]]:
    """Yield a function that lands feed rows and optional postcode rows as CSV, then refreshes."""
    with passing_folder(warehouse.spark, "landing") as landing_dir:
        landing = Landing(landing_dir, compress=True)
        pending_tasks = [partial(landing.seed_fuel_types, archive.fuel_types)]

        def run_refresh(feed: DataFrame, postcodes: DataFrame | None = None) -> None:
            if postcodes is not None:
                pending_tasks.append(partial(landing.land_postcodes, postcodes))
            run_concurrently(
                warehouse.spark, partial(landing.land_prices, feed), *pending_tasks
            )
            pending_tasks.clear()
            refresh(landing, warehouse)

        yield run_refresh


def _create_temp_warehouse(spark: SparkSession, *, literal: bool = False) -> Warehouse:
    return Warehouse(spark, create_scratch_dir(spark, "warehouse"), literal=literal)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every table in one refresh and return the count and median price by area and fuel."""
    archive = Archive(spark, data_dir)
    warehouse = _create_temp_warehouse(spark)
    with _create_refresh_runner(warehouse, archive) as run_refresh:
        run_refresh(archive.price_feed, archive.postcode_loads)
    return warehouse.cleaned_view().query(AREA_AND_FUEL)


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh once per batch of files, then summarize the stored data for each station."""
    archive = Archive(spark, data_dir)
    warehouse = _create_temp_warehouse(spark)
    with _create_refresh_runner(warehouse, archive) as run_refresh:
        for feed, postcodes in zip(
            split_into_batches(archive.price_feed),
            split_into_batches(archive.postcode_loads),
        ):
            run_refresh(feed, postcodes)
    return inventory.station_inventory(
        warehouse.station_history.read(),
        warehouse.forecourts.read(),
        warehouse.price_history.read(),
        warehouse.latest_prices.read(),
        warehouse.active_forecourts.read(),
        warehouse.gold_postcodes.read(),
    )


def refresh_after_refused_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the warehouse state after each run as invalid prices and their corrections arrive."""
    archive = Archive(spark, data_dir)
    warehouse = _create_temp_warehouse(spark)
    batches = [(archive.price_feed, archive.postcode_loads)]
    batches += [
        (delivery, None) for delivery in split_by_delivery(archive.price_feed_sequel)
    ]
    reports = []
    with _create_refresh_runner(warehouse, archive) as run_refresh:
        for run_number, (feed, postcodes) in enumerate(batches, start=1):
            rejected = False
            try:
                run_refresh(feed, postcodes)
            except RuleViolationError as exc:
                logger.warning("run %d was refused: %s", run_number, exc)
                rejected = True
            inventory_df = inventory.fuel_inventory(
                warehouse.price_ledger.violations(),
                warehouse.price_history.read(),
                warehouse.latest_prices.read(),
                warehouse.active_forecourts.read(),
            )
            fuel_col, *metric_cols = inventory_df.columns
            run_col, rejected_col = lit(run_number).alias("run_number"), lit(
                rejected
            ).alias("refused")
            reports.append(
                inventory_df.select(run_col, fuel_col, rejected_col, *metric_cols)
            )
    return reduce(DataFrame.union, reports)


def legacy_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station keys and dashboard metrics under the legacy rules to validate a migration."""
    archive = Archive(spark, data_dir)
    warehouse = _create_temp_warehouse(spark, literal=True)
    with _create_refresh_runner(warehouse, archive) as run_refresh:
        run_refresh(archive.price_feed, archive.postcode_loads)
    unrepairable_count = warehouse.price_ledger.count_unrepairable()
    logger.info(
        "%d prices of station versions would have stopped a legacy run",
        unrepairable_count,
    )
    return migration_figures(warehouse.cleaned_view(), warehouse.original_view())


def live_sql_views(
    spark: SparkSession,
    data_dir: str,
    second_stage_from: datetime = datetime(2025, 3, 20),
) -> DataFrame:
    """Run the same SQL query after each of two refreshes, registering the views only once."""
    archive = Archive(spark, data_dir)
    warehouse = _create_temp_warehouse(spark)
    is_first_stage = col("landed_at") < timestamp_literal(second_stage_from)

    def query_dashboard(stage: int) -> DataFrame:
        result = spark.sql(DASHBOARD_QUERY).select(lit(stage).alias("stage"), "*")
        return materialize(result, "dashboard")

    with _create_refresh_runner(warehouse, archive) as run_refresh:
        run_refresh(
            archive.price_feed.where(is_first_stage),
            archive.postcode_loads.where(is_first_stage),
        )
        warehouse.register_views()
        first_result = query_dashboard(stage=1)
        run_refresh(
            archive.price_feed.where(~is_first_stage),
            archive.postcode_loads.where(~is_first_stage),
        )
        return first_result.union(query_dashboard(stage=2))


def price_list_export(
    spark: SparkSession,
    data_dir: str,
    first_edition_until: datetime = datetime(2025, 4, 1),
) -> DataFrame:
    """Export the open stations' price list twice, then read it as an external consumer would."""
    archive = Archive(spark, data_dir)
    path = f"{create_scratch_dir(spark, 'export')}/price_list"
    initial_feed = archive.price_feed.where(
        col("landed_at") < timestamp_literal(first_edition_until)
    )
    for feed in (initial_feed, archive.price_feed):
        layers = Layers(feed, archive.postcode_loads, archive.fuel_types)
        write_csv(
            exports.price_list(layers.active_forecourts, layers.latest_prices), path
        )
    return read_export(spark, path, exports.PRICE_LIST)
