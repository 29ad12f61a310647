"""Readers and writers for the three CSV landing directories: prices, postcodes and fuel types."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pumpledger.operators.joins import join_on
from pumpledger.schemas import (
    FEED_FIELDS,
    FUEL_TYPES,
    POSTCODE_LOADS,
    TEXT,
    to_ddl,
    omit_columns,
)
from pumpledger.sources.csv_files import (
    QuarantineHandler,
    read_landed_lines,
    read_by_header,
    read_by_position,
    refuse_damage,
    write_csv,
    write_deliveries,
)

# Fuel codes and their default display names for a new installation.
STANDARD_FUEL_TYPES = (
    ("E5", "Super Unleaded"),
    ("E10", "Unleaded"),
    ("B7S", "Diesel"),
    ("B7P", "Premium Diesel"),
    ("B10", "Biodiesel"),
    ("HVO", "Hydrogen"),
)


def create_standard_fuel_types(spark: SparkSession) -> DataFrame:
    """Create the fuel type lookup table used to seed a new landing area."""
    return spark.createDataFrame(STANDARD_FUEL_TYPES, to_ddl(FUEL_TYPES))


def with_feed_headers(feed_df: DataFrame) -> DataFrame:
    """Rename feed columns to the provider's dotted headers."""
    headers = {field.raw_column: field.header for field in FEED_FIELDS}
    return feed_df.toDF(*(headers.get(name, name) for name in feed_df.columns))


def with_plain_names(feed_df: DataFrame) -> DataFrame:
    """Rename feed columns to normalized names that need no quoting."""
    names = {field.header: field.raw_column for field in FEED_FIELDS}
    return feed_df.toDF(*(names.get(header, header) for header in feed_df.columns))


def parse_prices(
    lines_df: DataFrame, on_corrupt: QuarantineHandler = refuse_damage
) -> DataFrame:
    """Parse price file lines into string columns with normalized names, plus ``landed_at``."""
    raw_schema = {field.header: TEXT for field in FEED_FIELDS}
    return with_plain_names(read_by_header(lines_df, raw_schema, on_corrupt))


def parse_postcodes(
    lines_df: DataFrame, on_corrupt: QuarantineHandler = refuse_damage
) -> DataFrame:
    """Parse postcode file lines into typed columns, plus ``landed_at``."""
    return read_by_header(
        lines_df, omit_columns(POSTCODE_LOADS, "landed_at"), on_corrupt
    )


@dataclass(frozen=True)
class Landing:
    """A landing area. Files may be in subdirectories and must arrive atomically, e.g. by rename.

    With ``compress``, archived rows are written as ``.csv.gz``. Both formats are always read.
    """

    root: str
    compress: bool = False

    @property
    def prices(self) -> str:
        return f"{self.root}/prices"

    @property
    def postcodes(self) -> str:
        return f"{self.root}/postcode"

    @property
    def fuel_types(self) -> str:
        return f"{self.root}/fuel_types"

    def read_prices(self, spark: SparkSession) -> DataFrame:
        """Read all landed price files as raw strings."""
        return parse_prices(read_landed_lines(spark, self.prices))

    def read_postcodes(self, spark: SparkSession) -> DataFrame:
        """Read all landed postcode files."""
        return parse_postcodes(read_landed_lines(spark, self.postcodes))

    def read_fuel_types(self, spark: SparkSession) -> DataFrame:
        """Read the fuel type lookup, matching its two columns by position because headers vary."""
        return read_by_position(spark, self.fuel_types, FUEL_TYPES)

    def land_prices(self, feed_df: DataFrame) -> None:
        """Write archived feed rows, partitioned by their original download."""
        write_deliveries(
            with_feed_headers(feed_df), self.prices, compress=self.compress
        )

    def land_postcodes(self, loads_df: DataFrame) -> None:
        """Write archived postcode rows by load, omitting ``id`` for loads that had none."""
        id_load_times_df = (
            loads_df.where(col("id").isNotNull()).select("landed_at").distinct()
        )
        with_id_df = join_on(loads_df, id_load_times_df, ["landed_at"], "left_semi")
        without_id_df = join_on(
            loads_df, id_load_times_df, ["landed_at"], "left_anti"
        ).drop("id")
        for df in (with_id_df, without_id_df):
            write_deliveries(df, self.postcodes, compress=self.compress)

    def seed_fuel_types(self, fuel_types_df: DataFrame) -> None:
        """Write the fuel type lookup, replacing any existing one."""
        write_csv(
            fuel_types_df.select(*FUEL_TYPES).toDF("fuel_code", "fuel_name"),
            self.fuel_types,
        )
