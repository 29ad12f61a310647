"""Storage layout of the bronze, silver and gold tables."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from pumpledger import schemas
from pumpledger.operators.metric_view import MetricView
from pumpledger.plans import silver
from pumpledger.plans.metrics import StarSchema
from pumpledger.sources.periods import PeriodTable
from pumpledger.sources.tables import KeyedTable, Table
from pumpledger.streaming.history_table import HistoryTable, VersionTable
from pumpledger.streaming.ingest import DIGEST_COLUMN
from pumpledger.streaming.price_ledger import PriceLedger

# Session config key that records which warehouse the temp views refer to.
_VIEW_OWNER_CONF_KEY = "pumpledger.viewsOf"


class Warehouse:
    """The tables stored under one root directory. Each exposes its rows through ``read()``.

    With ``literal=True`` the legacy cleaning rules apply. Their silver and gold tables are stored
    in separate directories, because the two rule sets produce different station keys.
    """

    def __init__(self, spark: SparkSession, root: str, *, literal: bool = False):
        self.spark = spark
        self.literal = literal
        suffix = "_literal" if literal else ""
        bronze_path = f"{root}/bronze"
        silver_path = f"{root}/silver{suffix}"
        gold_path = f"{root}/gold{suffix}"

        def create_table(layer_path: str, name: str, schema: schemas.Schema) -> Table:
            return Table(spark, f"{layer_path}/{name}", schema)

        self._published = gold_path
        self.bronze_prices = PeriodTable.by_time(
            spark,
            f"{bronze_path}/prices",
            schemas.BRONZE_PRICES | {DIGEST_COLUMN: "binary"},
            "entry_timestamp",
        )
        self.bronze_postcodes = create_table(
            bronze_path, "postcodes", schemas.LOADED_POSTCODES
        )
        self.bronze_fuel_types = create_table(
            bronze_path, "fuel_types", schemas.FUEL_TYPES
        )
        self.damaged_price_lines = create_table(
            bronze_path, "damaged_price_lines", schemas.CORRUPT_RECORDS
        )
        self.damaged_postcode_lines = create_table(
            bronze_path, "damaged_postcode_lines", schemas.CORRUPT_RECORDS
        )

        station_spec, price_spec = silver.get_history_specs(literal=literal)
        station_keys = [key for key in price_spec.keys if key != "fuel_type_code"]
        self.station_history = HistoryTable(
            spark,
            f"{silver_path}/station_history",
            schemas.STATION_HISTORY,
            station_spec,
        )
        self.forecourts = VersionTable(
            spark,
            f"{silver_path}/forecourts",
            schemas.FORECOURTS,
            [*station_keys, "start_at"],
        )
        self.price_ledger = PriceLedger(spark, f"{silver_path}/price_ledger")
        self.price_history = HistoryTable(
            spark, f"{silver_path}/price_history", schemas.PRICE_HISTORY, price_spec
        )
        self.undated_stations = create_table(
            silver_path, "undated_stations", schemas.STATION_CHANGES
        )
        self.undated_prices = KeyedTable(
            spark,
            f"{silver_path}/undated_prices",
            schemas.LONG_PRICES,
            list(schemas.omit_columns(schemas.LONG_PRICES, "price", "price_timestamp")),
        )
        self.rule_counts = create_table(silver_path, "rule_counts", schemas.RULE_COUNTS)
        self.silver_postcodes = create_table(
            silver_path, "postcodes", schemas.LOADED_POSTCODES
        )
        self.silver_fuel_types = create_table(
            silver_path, "fuel_types", schemas.FUEL_TYPES
        )

        self.gold_postcodes = create_table(gold_path, "postcodes", schemas.POSTCODES)
        self.gold_fuel_types = create_table(gold_path, "fuel_types", schemas.FUEL_TYPES)
        self.active_forecourts = create_table(
            gold_path, "active_forecourts", schemas.ACTIVE_FORECOURTS
        )
        self.latest_prices = create_table(
            gold_path, "latest_prices", schemas.LATEST_PRICES
        )
        self.latest_original_prices = create_table(
            gold_path, "latest_original_prices", schemas.LATEST_ORIGINAL_PRICES
        )

    def tables(self) -> dict[str, Table | KeyedTable]:
        """Return all tables, keyed by attribute name."""
        members = vars(self).items()
        return {
            name: table
            for name, table in members
            if isinstance(table, (Table, KeyedTable))
        }

    def register_views(self) -> None:
        """Register temp views for each table, under its attribute name, and both metric views.

        ``cleaned_prices`` and ``original_prices`` have a row per price with the eleven dimensions,
        plus the history join keys ``price_postcode``, ``reported_name`` and ``fuel_type_code``.
        Refreshes in this session update the views; call this again after a refresh in another one.
        """
        for name, table in self.tables().items():
            table.read().createOrReplaceTempView(name)
        join_keys = (
            col("postcode").alias("price_postcode"),
            "reported_name",
            "fuel_type_code",
        )
        self.cleaned_view().rows(*join_keys).createOrReplaceTempView("cleaned_prices")
        self.original_view().rows(*join_keys).createOrReplaceTempView("original_prices")
        self.spark.conf.set(_VIEW_OWNER_CONF_KEY, self._published)

    def renew_views(self) -> None:
        """Re-register the session's temp views if they refer to this warehouse."""
        if self.spark.conf.get(_VIEW_OWNER_CONF_KEY, None) == self._published:
            self.register_views()

    def cleaned_view(self) -> MetricView:
        """Return the metric view of cleaned prices."""
        return self._star_schema().cleaned_view(self.latest_prices.read())

    def original_view(self) -> MetricView:
        """Return the metric view of prices as originally reported."""
        return self._star_schema().original_view(self.latest_original_prices.read())

    def _star_schema(self) -> StarSchema:
        return StarSchema(
            self.gold_postcodes.read(),
            self.gold_fuel_types.read(),
            self.active_forecourts.read(),
            literal=self.literal,
        )
