"""Individual refresh steps, each run in isolation on a full archived table.

Use these to inspect the output of one step when a downstream metric looks wrong.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pumpledger import schemas
from pumpledger.folders import passing_folder, create_scratch_dir
from pumpledger.functions.postcodes import literal_postcode, normalise_postcode
from pumpledger.functions.prices import literal_repair_price, repair_price
from pumpledger.functions.stations import forecourt_type
from pumpledger.operators.joins import join_on
from pumpledger.operators.latest import greatest_per_key
from pumpledger.plans import bronze, gold, silver
from pumpledger.plans.layers import Layers
from pumpledger.sources.archive import Archive, split_into_batches
from pumpledger.sources.csv_files import read_export, write_csv
from pumpledger.sources.landing import Landing
from pumpledger.sources.periods import PeriodTable
from pumpledger.sources.tables import Table
from pumpledger.streaming.ingest import (
    DIGEST_COLUMN,
    append_new_rows,
    ingest_raw_prices,
)
from pumpledger.streaming.runner import AppendJob, process_available_batches, replay


def csv_stream_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed feed files by their dotted headers and return the raw, uncast strings."""
    table = Table(spark, create_scratch_dir(spark, "raw-feed"), schemas.PRICE_FEED)
    quarantine = Table(
        spark, create_scratch_dir(spark, "damaged-lines"), schemas.CORRUPT_RECORDS
    )
    with passing_folder(spark, "landing") as landing_dir:
        landing = Landing(landing_dir)
        landing.land_prices(Archive(spark, data_dir).price_feed)
        ingest_raw_prices(landing, table, quarantine)
    return table.read()


def csv_overwrite_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a partial postcode dimension, overwrite it in full and read it back as plain CSV."""
    loads = Archive(spark, data_dir).postcode_loads
    path = f"{create_scratch_dir(spark, 'export')}/csv"
    for snapshot in (next(split_into_batches(loads)), loads):
        write_csv(gold.postcodes(bronze.postcodes_with_ingestion_time(snapshot)), path)
    return read_export(spark, path, schemas.POSTCODES)


def stream_append_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the price reports to a table over several streaming runs and return its rows."""
    job = AppendJob(
        Table(spark, create_scratch_dir(spark, "copy"), schemas.PRICE_REPORTS)
    )
    replay(job.run, Archive(spark, data_dir).price_reports)
    return job.read()


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed station records, regardless of how often or how late they are resent."""
    schema = schemas.omit_columns(schemas.STATION_UPDATES, "landed_at") | {
        DIGEST_COLUMN: "binary"
    }
    table = PeriodTable.by_time(
        spark, create_scratch_dir(spark, "distinct"), schema, "entry_timestamp"
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_new_rows(table, batch_df.drop("landed_at"), batch_id)

    updates = Archive(spark, data_dir).station_updates
    replay(
        lambda stream: process_available_batches(stream, table, append_batch), updates
    )
    return table.read().drop(DIGEST_COLUMN)


def _select_typed_columns(spark: SparkSession, data_dir: str, *kinds: str) -> DataFrame:
    typed_df = bronze.typed_prices(Archive(spark, data_dir).price_feed)
    return typed_df.select(
        *(field.column for field in schemas.FEED_FIELDS if field.kind in kinds)
    )


def clean_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed's four flag columns as booleans."""
    return _select_typed_columns(spark, data_dir, schemas.FLAG)


def clean_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed's seven time columns as UTC timestamps."""
    return _select_typed_columns(spark, data_dir, schemas.TIMESTAMP)


def cast_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the feed's coordinate and price columns to decimals."""
    return _select_typed_columns(spark, data_dir, schemas.COORDINATE, schemas.PRICE)


def _select_cleaned_postcodes(
    feed: DataFrame, clean_fn: Callable[[Column], Column]
) -> DataFrame:
    raw = col("postcode")
    return bronze.typed_prices(feed).select(
        raw.alias("sent"), clean_fn(raw).alias("postcode")
    )


def clean_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and cleaned postcode of every feed row."""
    return _select_cleaned_postcodes(
        Archive(spark, data_dir).price_feed, normalise_postcode
    )


def clean_postcodes_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and cleaned postcode of every feed row, using the legacy rule."""
    return _select_cleaned_postcodes(
        Archive(spark, data_dir).price_feed, literal_postcode
    )


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stable surrogate key of each station in the feed."""
    changes = silver.station_changes(
        bronze.typed_prices(Archive(spark, data_dir).price_feed)
    )
    return changes.select(*schemas.STATION_VERSION_KEY).distinct()


def unpivot_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each feed row into six rows, one per fuel, before any cleaning."""
    return silver.unpivot_reported_prices(
        bronze.typed_prices(Archive(spark, data_dir).price_feed)
    )


def _select_repaired_prices(
    prices: DataFrame, repair_fn: Callable[[Column], Column]
) -> DataFrame:
    original_price = col("original_price")
    return prices.select(
        "fuel_type_code", original_price, repair_fn(original_price).alias("price")
    )


def repair_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each original feed price and its repaired value in pence, without validation."""
    return _select_repaired_prices(unpivot_prices(spark, data_dir), repair_price)


def repair_prices_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each original feed price and its repaired value, using the legacy rule."""
    return _select_repaired_prices(
        unpivot_prices(spark, data_dir), literal_repair_price
    )


def postcode_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every loaded postcode row with its ingestion time and raw area and district."""
    return gold.with_area_and_district(
        Layers.of_archive(spark, data_dir).bronze_postcodes
    )


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing names and closure flags in the station records with defaults."""
    return silver.fill_station_defaults(Archive(spark, data_dir).station_updates)


def classify_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the forecourt type of each station record."""
    return Archive(spark, data_dir).station_updates.select(
        "forecourt_id", "entry_timestamp", forecourt_type().alias("forecourt_type")
    )


def expect_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop station records that fail the data quality rule against test entries."""
    return silver.NO_QA_ENTRIES.drop(Archive(spark, data_dir).station_updates)


def scd2_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station history in one batch. The incrementally merged table must match it."""
    history = Layers.of_archive(spark, data_dir).station_history
    return history.select(
        *schemas.omit_columns(schemas.STATION_HISTORY, "forecourt_id")
    )


def scd2_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the price history in one batch. The incrementally merged table must match it."""
    history = Layers.of_archive(spark, data_dir).price_history
    return history.select(*schemas.omit_columns(schemas.PRICE_HISTORY, "forecourt_id"))


def filter_current_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full cleaned record of each currently open station."""
    return gold.filter_active_forecourts(
        Layers.of_archive(spark, data_dir).current_forecourts
    ).drop("forecourt_id")


def semi_join_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station records whose postcode exists in the postcode dimension."""
    postcodes = Layers.of_archive(spark, data_dir).gold_postcodes.select("postcode")
    return join_on(
        Archive(spark, data_dir).station_updates, postcodes, ["postcode"], "left_semi"
    )


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the typed feed rows in one batch. The bronze table must match the result."""
    return Layers.of_archive(spark, data_dir).bronze_prices


def group_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest effective timestamp of each series, or null if it has none."""
    by_series = Archive(spark, data_dir).price_reports.groupBy(*schemas.SERIES_KEY)
    return by_series.agg(F.max("price_timestamp").alias("last_update"))


def group_max_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently loaded row for each raw postcode."""
    return greatest_per_key(
        Layers.of_archive(spark, data_dir).bronze_postcodes, ["postcode"]
    )


def measure_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current prices by station type and brand."""
    view = Layers.of_archive(spark, data_dir).cleaned_view()
    return view.query(["forecourt_type", "brand_name"], ["count"])


def measure_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median of current prices for each fuel."""
    view = Layers.of_archive(spark, data_dir).cleaned_view()
    return view.query(["fuel_type_description"], ["median_price"])
