"""Record counts across the layers, per dataset, station and fuel."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit

from pumpledger.operators.joins import join_on
from pumpledger.schemas import EXACT_PENCE, FUELS


def reconcile(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return each dataset's row count and, for versioned datasets, its open row count."""

    def count_rows(name: str, df: DataFrame) -> DataFrame:
        is_versioned = "end_at" in df.columns
        open_rows = count_if(col("end_at").isNull()) if is_versioned else lit(None)
        return df.agg(
            lit(name).alias("dataset"),
            count("*").alias("row_count"),
            open_rows.cast("bigint").alias("open_rows"),
        )

    return reduce(
        DataFrame.union, (count_rows(name, df) for name, df in datasets.items())
    )


def station_inventory(
    station_history: DataFrame,
    forecourts: DataFrame,
    price_history: DataFrame,
    latest_prices: DataFrame,
    active_forecourts: DataFrame,
    postcodes: DataFrame,
) -> DataFrame:
    """Count each station's records in every layer, using a single aggregation."""
    keys = ["postcode", "reported_name"]

    def select_with_keys(df: DataFrame, **columns: Column) -> DataFrame:
        return df.select(
            *keys, *(column.alias(name) for name, column in columns.items())
        )

    versions = station_history.withColumnRenamed("trading_name", "reported_name")
    layers = (
        select_with_keys(versions, entry=col("entry_timestamp")),
        select_with_keys(forecourts, clean_entry=col("entry_timestamp")),
        select_with_keys(price_history, price_start=col("start_at")),
        select_with_keys(
            latest_prices, price=col("price"), last_update=col("last_update")
        ),
    )
    counts = (
        _union_layers(*layers)
        .groupBy(*keys)
        .agg(
            count("entry").alias("station_versions"),
            F.max("entry").alias("last_entry"),
            count("clean_entry").alias("clean_versions"),
            count("price_start").alias("price_versions"),
            count("price").alias("priced_fuels"),
            F.max("last_update").alias("last_update"),
        )
    )
    enriched = join_on(
        counts, active_forecourts.select(*keys, "forecourt_type"), keys, "left"
    )
    return join_on(
        enriched, postcodes.select("postcode", "outward_postcode"), ["postcode"], "left"
    )


def fuel_inventory(
    violations: DataFrame,
    price_history: DataFrame,
    latest_prices: DataFrame,
    active_forecourts: DataFrame,
) -> DataFrame:
    """Summarise price violations and published prices per feed fuel, including unsold fuels."""
    fuel_col = "fuel_type_code"
    station_count = active_forecourts.agg(count("*").alias("stations"))
    layers = _union_layers(
        station_count.withColumn(fuel_col, explode(lit(list(FUELS)))),
        violations.select(fuel_col, lit(True).alias("violation")),
        price_history.select(fuel_col, "start_at"),
        latest_prices.select(fuel_col, "price", "last_update"),
    )
    return layers.groupBy(fuel_col).agg(
        count("violation").alias("violations"),
        count("start_at").alias("price_versions"),
        count("last_update").alias("latest_prices"),
        F.sum(col("price").cast(EXACT_PENCE)).cast("double").alias("price_sum"),
        F.max("last_update").alias("last_update"),
        F.sum("stations").alias("active_stations"),
    )


def _union_layers(*layers: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), layers)
