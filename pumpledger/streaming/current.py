"""Streaming current-state tables: latest prices, active stations and median prices per area."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pumpledger import schemas
from pumpledger.functions.prices import plausible_price_or_null
from pumpledger.functions.stations import display_name, forecourt_type, is_closed
from pumpledger.functions.times import epoch_micros
from pumpledger.operators.changes import (
    ACTION,
    filter_changes,
    compute_upserts,
    get_preimages,
)
from pumpledger.operators.joins import join_on
from pumpledger.operators.medians import WEIGHT, count_and_median
from pumpledger.plans import records
from pumpledger.plans.metrics import AREA_AND_FUEL
from pumpledger.plans.silver import NO_QA_ENTRIES
from pumpledger.schemas import TIMESTAMP, PRICE, SERIES_KEY, TEXT
from pumpledger.sources.tables import KeyedTable, Table
from pumpledger.streaming.runner import StreamJob


class LatestPrices(StreamJob):
    """Tracks the latest report per series and its first arrival time. Older reports are ignored."""

    SCHEMA = schemas.pick_columns(schemas.PRICE_REPORTS, *SERIES_KEY) | {
        "last_update": TIMESTAMP,
        "postcode": TEXT,
        "price": PRICE,
        "first_landed": TIMESTAMP,
    }

    def __init__(self, spark: SparkSession, base_path: str):
        self.result = KeyedTable(
            spark, f"{base_path}/latest_prices", self.SCHEMA, SERIES_KEY
        )

    def handle(self, batch_df: DataFrame, batch: int) -> None:
        def select_in_precedence_order(reports: DataFrame) -> DataFrame:
            arrival_priority = (-epoch_micros(col("first_landed"))).alias("earliness")
            return reports.select(
                *SERIES_KEY,
                "last_update",
                "price",
                "postcode",
                arrival_priority,
                "first_landed",
            )

        incoming = records.filter_dated_reports(batch_df).withColumnsRenamed(
            {"price_timestamp": "last_update", "landed_at": "first_landed"}
        )
        existing = self.result.read_matching(incoming)
        self.result.apply(
            compute_upserts(
                select_in_precedence_order(existing),
                select_in_precedence_order(incoming),
                SERIES_KEY,
            ),
            batch,
        )


class ActiveForecourts(StreamJob):
    """Maintains the table of open stations, excluding test entries.

    The latest record for every station is stored in a separate state table, so that a
    late-arriving older record cannot reactivate a closed station.
    """

    SCHEMA = schemas.pick_columns(
        schemas.ACTIVE_FORECOURTS, "forecourt_id"
    ) | schemas.omit_columns(
        schemas.ACTIVE_FORECOURTS, "reported_name", *records.CLOSURE_FLAGS
    )

    def __init__(self, spark: SparkSession, base_path: str):
        state_schema = schemas.omit_columns(schemas.STATION_UPDATES, "landed_at")
        key = ["forecourt_id"]
        self.states = KeyedTable(
            spark, f"{base_path}/station_states", state_schema, key
        )
        self.result = KeyedTable(
            spark, f"{base_path}/active_forecourts", self.SCHEMA, key
        )

    def handle(self, batch_df: DataFrame, batch: int) -> None:
        incoming = records.get_dated_updates(batch_df, *schemas.STATION_ATTRIBUTES)
        existing = self.states.read_matching(incoming)
        self.states.apply(compute_upserts(existing, incoming, self.states.key), batch)
        is_active = ~is_closed() & NO_QA_ENTRIES.holds()
        changes = filter_changes(self.states.changes(batch), is_active).select(
            "forecourt_id",
            "entry_timestamp",
            display_name().alias("trading_name"),
            "brand_name",
            forecourt_type().alias("forecourt_type"),
            "postcode",
            col("latitude").alias("reported_latitude"),
            col("longitude").alias("reported_longitude"),
            ACTION,
        )
        self.result.apply(changes, batch)


class AreaMedians(StreamJob):
    """Maintains the count and exact median of the latest prices per area and fuel.

    A stored histogram holds the number of series at each price. Each batch decrements replaced
    prices and increments new ones, so medians never require a full scan of the series. The two
    dimension tables must therefore stay unchanged for the lifetime of the stored tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        postcodes: DataFrame,
        fuel_types: DataFrame,
    ):
        self._areas = postcodes.select("postcode", "geographic_postcode")
        self._fuel_types = fuel_types
        group_schema = dict.fromkeys(AREA_AND_FUEL, TEXT)
        self.latest = LatestPrices(spark, base_path)
        self.tally = Table(
            spark,
            f"{base_path}/price_tally",
            group_schema | {"price": PRICE, WEIGHT: "bigint"},
        )
        self.result = Table(
            spark,
            f"{base_path}/area_medians",
            group_schema | {"count": "bigint", "median_price": "double"},
        )

    def handle(self, batch_df: DataFrame, batch: int) -> None:
        def to_deltas(prices: DataFrame, weight: int) -> DataFrame:
            price = plausible_price_or_null(col("price")).alias("price")
            return prices.select(
                "postcode", "fuel_type_code", price, lit(weight).alias(WEIGHT)
            )

        self.latest.handle(batch_df, batch)
        changes = self.latest.result.changes(batch)
        deltas = to_deltas(changes, 1).union(
            to_deltas(get_preimages(changes, SERIES_KEY), -1)
        )
        deltas = join_on(deltas, self._areas, ["postcode"], "left")
        deltas = join_on(deltas, self._fuel_types, ["fuel_type_code"], "left")
        histogram = (
            self.tally.read()
            .union(deltas.select(*self.tally.schema))
            .groupBy(*AREA_AND_FUEL, "price")
            .agg(F.sum(WEIGHT).alias(WEIGHT))
        )
        self.tally.replace(histogram.where(col(WEIGHT) > 0), batch)
        self.result.replace(
            count_and_median(self.tally.read(), AREA_AND_FUEL, "price"), batch
        )
