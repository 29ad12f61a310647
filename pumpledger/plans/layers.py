"""Bronze, silver and gold layers computed in batch, for reports that need no stored warehouse."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pumpledger import schemas
from pumpledger.folders import materialize
from pumpledger.functions.parsing import blank_to_null
from pumpledger.operators.metric_view import MetricView
from pumpledger.plans import bronze, gold, silver
from pumpledger.plans.metrics import StarSchema
from pumpledger.sources.archive import Archive


@dataclass(frozen=True)
class Layers:
    """The datasets that a refresh would persist for the given raw inputs.

    Each dataset runs only the transformations it needs. Gold tables use only the latest versions,
    so they skip building validity intervals. Set ``share_steps`` when reading from several layers
    to materialize expensive shared steps once.
    """

    price_feed: DataFrame
    postcode_loads: DataFrame
    fuel_types: DataFrame
    share_steps: bool = False

    @classmethod
    def of_archive(
        cls, spark: SparkSession, archive_dir: str, **options: bool
    ) -> "Layers":
        archive = Archive(spark, archive_dir)
        return cls(
            archive.price_feed, archive.postcode_loads, archive.fuel_types, **options
        )

    def _shared(self, df: DataFrame, label: str) -> DataFrame:
        return materialize(df, label) if self.share_steps else df

    @cached_property
    def typed_prices(self) -> DataFrame:
        return self._shared(bronze.parse_downloads(self.price_feed), "typed-prices")

    @cached_property
    def bronze_prices(self) -> DataFrame:
        return self.typed_prices.distinct()

    @cached_property
    def bronze_postcodes(self) -> DataFrame:
        return bronze.postcodes_with_ingestion_time(self.postcode_loads)

    @cached_property
    def station_changes(self) -> DataFrame:
        return silver.station_changes(self.bronze_prices)

    @cached_property
    def station_versions(self) -> DataFrame:
        changes = silver.station_changes(self.typed_prices)
        return self._shared(
            silver.STATION_HISTORY.versions(changes), "station-versions"
        )

    @cached_property
    def station_history(self) -> DataFrame:
        return silver.STATION_HISTORY.linked(self.station_versions)

    @cached_property
    def forecourts(self) -> DataFrame:
        return silver.forecourts(self.station_history)

    @cached_property
    def long_prices(self) -> DataFrame:
        return silver.long_prices(self.station_versions)

    @cached_property
    def price_history(self) -> DataFrame:
        return silver.PRICE_HISTORY.build(self.long_prices)

    @cached_property
    def gold_postcodes(self) -> DataFrame:
        return gold.postcodes(self.bronze_postcodes)

    @cached_property
    def gold_fuel_types(self) -> DataFrame:
        cleaned_columns = {
            name: blank_to_null(col(name)) for name in schemas.FUEL_TYPES
        }
        return gold.fuel_types(self.fuel_types.withColumns(cleaned_columns))

    @cached_property
    def current_stations(self) -> DataFrame:
        """One row per station, the source of both the fact table and the station dimension."""
        latest_versions = silver.current_stations(self.station_versions)
        return materialize(latest_versions, "current-stations")

    @cached_property
    def current_forecourts(self) -> DataFrame:
        return silver.forecourts(self.current_stations)

    @cached_property
    def active_forecourts(self) -> DataFrame:
        return gold.active_forecourts(self.current_forecourts)

    @cached_property
    def price_facts(self) -> DataFrame:
        return gold.price_facts(silver.long_prices(self.current_stations))

    @cached_property
    def latest_prices(self) -> DataFrame:
        return self.price_facts.select(*schemas.LATEST_PRICES)

    @cached_property
    def latest_original_prices(self) -> DataFrame:
        return self.price_facts.select(*schemas.LATEST_ORIGINAL_PRICES)

    @cached_property
    def star_schema(self) -> StarSchema:
        return StarSchema(
            self.gold_postcodes, self.gold_fuel_types, self.active_forecourts
        )

    @cached_property
    def price_star(self) -> DataFrame:
        return self.star_schema.rows(self.price_facts)

    def cleaned_view(self) -> MetricView:
        return self.star_schema.cleaned_view(self.latest_prices)

    def original_view(self) -> MetricView:
        return self.star_schema.original_view(self.latest_original_prices)
