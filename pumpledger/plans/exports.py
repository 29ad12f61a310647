"""Export tables for consumers outside the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from pumpledger import schemas
from pumpledger.operators.joins import join_on

PRICE_LIST = (
    schemas.pick_columns(
        schemas.ACTIVE_FORECOURTS, "postcode", "reported_name", "trading_name"
    )
    | schemas.pick_columns(schemas.ACTIVE_FORECOURTS, "brand_name", "forecourt_type")
    | schemas.pick_columns(
        schemas.ACTIVE_FORECOURTS, "reported_latitude", "reported_longitude"
    )
    | {schemas.price_column(fuel): schemas.EXACT_PENCE for fuel in schemas.FUELS}
    | {"last_update": schemas.TIMESTAMP}
)


def price_list(active_forecourts: DataFrame, latest_prices: DataFrame) -> DataFrame:
    """Pivot the latest prices to one row per active station, with exact pence for each fuel.

    Stations without prices are retained.
    """
    price_cols = (
        F.max(when(col("fuel_type_code") == fuel, col("price")))
        .cast(schemas.EXACT_PENCE)
        .alias(schemas.price_column(fuel))
        for fuel in schemas.FUELS
    )
    last_update = F.max("last_update").alias("last_update")
    pivoted_df = latest_prices.groupBy(*schemas.STATION_KEY).agg(
        *price_cols, last_update
    )
    return join_on(active_forecourts, pivoted_df, schemas.STATION_KEY, "left").select(
        *PRICE_LIST
    )
