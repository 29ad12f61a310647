"""Silver layer: cleaned and keyed records, station and price histories, and data quality rules.

``literal=True`` selects the legacy cleaning rules, including their known bugs. They produce
different station keys, so a history must never mix the two modes. Prices that the legacy rules
cannot repair become null, so historical results can be reproduced from any feed.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, forall, lit, transform

from pumpledger import schemas
from pumpledger.functions.postcodes import literal_postcode, normalise_postcode
from pumpledger.functions.prices import (
    plausible_price_or_null,
    is_believable,
    literal_repair_price,
    repair_price,
)
from pumpledger.functions.stations import (
    PASSED,
    display_name,
    is_set,
    qa_outcome,
    station_key,
)
from pumpledger.functions.structs import struct_of
from pumpledger.operators.history import History
from pumpledger.operators.reshape import unpivot_groups
from pumpledger.operators.rules import Rule

NO_QA_ENTRIES = Rule("no_qa_entries", lambda: qa_outcome() == PASSED)
NO_OUTRAGEOUS_PRICES = Rule(
    "no_outrageous_prices", lambda: col("price").isNull() | is_believable(col("price"))
)

STATION_HISTORY = History(
    keys=schemas.STATION_VERSION_KEY,
    time="entry_timestamp",
    values=tuple(
        schemas.omit_columns(schemas.STATION_CHANGES, *schemas.STATION_VERSION_KEY)
    ),
)
PRICE_HISTORY = History(
    keys=(*schemas.STATION_KEY, "fuel_type_code"),
    time="price_timestamp",
    values=("original_price", "price", "price_timestamp"),
)

# The legacy rules identify a station by forecourt_id alone, so its postcode and name can change.
LITERAL_STATION_HISTORY = replace(
    STATION_HISTORY,
    keys=("forecourt_id",),
    values=tuple(schemas.omit_columns(schemas.STATION_CHANGES, "forecourt_id")),
)
LITERAL_PRICE_HISTORY = replace(
    PRICE_HISTORY,
    keys=schemas.SERIES_KEY,
    values=(*PRICE_HISTORY.values, "postcode", "reported_name"),
)


def get_history_specs(*, literal: bool = False) -> tuple[History, History]:
    """Return the station and price history specifications."""
    if literal:
        return LITERAL_STATION_HISTORY, LITERAL_PRICE_HISTORY
    return STATION_HISTORY, PRICE_HISTORY


def station_changes(bronze_prices: DataFrame, *, literal: bool = False) -> DataFrame:
    """Build one change record per bronze row, with a normalized postcode and a stable station key.

    The legacy key applies postcode spacing twice, which alters very short and padded postcodes.
    """
    postcode = col("postcode")
    clean_postcode = literal_postcode if literal else normalise_postcode
    return (
        bronze_prices.withColumn("postcode", clean_postcode(postcode))
        .withColumn(
            "forecourt_id",
            station_key(clean_postcode(postcode) if literal else postcode),
        )
        .select(*schemas.STATION_CHANGES)
    )


def fill_station_defaults(versions: DataFrame) -> DataFrame:
    """Fill missing names and closure flags in station versions.

    The source name is preserved as ``reported_name`` because it is part of the station key.
    """
    column_renames = {
        "latitude": "reported_latitude",
        "longitude": "reported_longitude",
    }
    return versions.withColumnsRenamed(column_renames).withColumns(
        {
            "reported_name": col("trading_name"),
            "trading_name": display_name(),
            "temporary_closure": is_set("temporary_closure"),
            "permanent_closure": is_set("permanent_closure"),
        }
    )


def forecourts(
    versions: DataFrame, observation: Observation | None = None
) -> DataFrame:
    """Fill defaults and drop test entries, recording the dropped row count in ``observation``."""
    return NO_QA_ENTRIES.drop(
        fill_station_defaults(versions).select(*schemas.FORECOURTS), observation
    )


def unpivot_reported_prices(versions: DataFrame) -> DataFrame:
    """Unpivot raw prices to one row per station version and fuel, including fuels not sold."""
    return unpivot_groups(
        versions.withColumnRenamed("trading_name", "reported_name"),
        [*schemas.STATION_KEY, "entry_timestamp"],
        "fuel_type_code",
        {
            fuel: {
                "original_price": col(schemas.price_column(fuel)),
                "price_timestamp": col(schemas.price_time_column(fuel)),
            }
            for fuel in schemas.FUELS
        },
    )


def repaired_prices(versions: DataFrame, *, literal: bool = False) -> DataFrame:
    """Return the six prices of each station version, both raw and in pence, before validation."""
    raw_price = col("original_price")
    price = (
        plausible_price_or_null(literal_repair_price(raw_price))
        if literal
        else repair_price(raw_price)
    )
    return (
        unpivot_reported_prices(versions)
        .withColumn("price", price)
        .select(*schemas.LONG_PRICES)
    )


def long_prices(versions: DataFrame, *, literal: bool = False) -> DataFrame:
    """Like ``repaired_prices``, but fail the job if a price is still out of range after repair."""
    return NO_OUTRAGEOUS_PRICES.enforce(repaired_prices(versions, literal=literal))


def current_stations(versions: DataFrame) -> DataFrame:
    """Compute current station and price state in one aggregation, for consumers that need no history.

    Each row combines a station's latest version with the latest price per fuel from any version.
    Prices in all versions are validated, as they are when building the history.
    """

    def all_prices_plausible() -> Column:
        raw_prices = array(*map(schemas.price_column, schemas.FUELS))
        return coalesce(
            forall(transform(raw_prices, repair_price), is_believable), lit(True)
        )

    validated = replace(NO_OUTRAGEOUS_PRICES, condition=all_prices_plausible).enforce(
        versions
    )
    station_columns = [
        name for name in STATION_HISTORY.values if name not in schemas.FUEL_COLUMNS
    ]
    column_groups = {"station": ["start_at", *station_columns]}
    for fuel in schemas.FUELS:
        column_groups[fuel] = [
            schemas.price_time_column(fuel),
            schemas.price_column(fuel),
        ]
    latest = validated.groupBy(*STATION_HISTORY.keys).agg(
        *(
            F.max(struct_of(columns)).alias(group)
            for group, columns in column_groups.items()
        )
    )
    flattened = latest.select(
        *STATION_HISTORY.keys, *(f"{group}.*" for group in column_groups)
    )
    return flattened.withColumn("end_at", lit(None).cast(schemas.TIMESTAMP))
