"""Read the Parquet archive of all provider deliveries and replay it in arrival order."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx

from pumpledger.folders import escape_glob
from pumpledger.functions.times import timestamp_literal
from pumpledger.schemas import ARCHIVE_SCHEMAS, to_ddl

DEFAULT_NUM_BATCHES = 3


@dataclass(frozen=True)
class Archive:
    """A directory with one Parquet file or subdirectory per table. Rows include ``landed_at``."""

    spark: SparkSession
    folder: str

    def _read(self, table_name: str) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(ARCHIVE_SCHEMAS[table_name]))
        return reader.parquet(escape_glob(f"{self.folder}/{table_name}.parquet"))

    @property
    def price_feed(self) -> DataFrame:
        """Price feed downloads, as raw strings."""
        return self._read("price_feed")

    @property
    def price_feed_sequel(self) -> DataFrame:
        """Later downloads, some with invalid prices and their corrections."""
        return self._read("price_feed_sequel")

    @property
    def postcode_loads(self) -> DataFrame:
        """All loads of the postcode lookup table."""
        return self._read("postcode_loads")

    @property
    def fuel_types(self) -> DataFrame:
        """The fuel type lookup table."""
        return self._read("fuel_types")

    @property
    def station_updates(self) -> DataFrame:
        """Typed and keyed station records, unordered and including duplicates."""
        return self._read("station_updates")

    @property
    def price_reports(self) -> DataFrame:
        """Typed and keyed price records, unordered and including duplicates."""
        return self._read("price_reports")


def split_by_delivery(df: DataFrame) -> Iterator[DataFrame]:
    """Yield one DataFrame per delivery, oldest first."""
    delivery_times_df = df.select("landed_at").distinct().orderBy("landed_at")
    for (landed_at,) in delivery_times_df.select(
        col("landed_at").cast("string")
    ).collect():
        yield df.where(col("landed_at") == timestamp_literal(landed_at))


def split_into_batches(
    df: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES
) -> Iterator[DataFrame]:
    """Split rows into consecutive batches with roughly equal numbers of whole deliveries.

    Every row is in exactly one batch. With fewer deliveries than batches, some batches are empty.
    """
    landed_at = col("landed_at")
    remaining_df = df
    if num_batches > 1:
        quantiles = [i / num_batches for i in range(1, num_batches)]
        cutoffs_expr = percentile_approx(landed_at, quantiles).cast("array<string>")
        cutoffs = df.select(landed_at).distinct().agg(cutoffs_expr).first()[0]
        for cutoff in cutoffs or ["1970-01-01"] * len(quantiles):
            yield remaining_df.where(landed_at <= timestamp_literal(cutoff))
            remaining_df = df.where(landed_at > timestamp_literal(cutoff))
    yield remaining_df
