"""Schemas for the provider's files and every stored table.

A schema is a plain mapping from column name to Spark SQL type, in column order. All timestamps are
UTC and timezone-naive, so no result depends on the session time zone.
"""

from collections.abc import Mapping
from typing import NamedTuple

Schema = Mapping[str, str]

TEXT = "string"
FLAG = "boolean"
TIMESTAMP = "timestamp_ntz"
PRICE = "decimal(10,4)"
EXACT_PENCE = "decimal(10,7)"
COORDINATE = "decimal(15,10)"

# Fuel codes in the price feed, in column order.
FUELS = ("E5", "E10", "B7P", "B7S", "B10", "HVO")


def pick_columns(schema: Schema, *names: str) -> dict[str, str]:
    """Return a schema with only the named columns, in the order given."""
    return {name: schema[name] for name in names}


def omit_columns(schema: Schema, *names: str) -> dict[str, str]:
    """Return a schema without the named columns."""
    return {name: data_type for name, data_type in schema.items() if name not in names}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a Spark DDL string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def price_column(fuel: str) -> str:
    """Return the name of the fuel's price column in the typed feed."""
    return fuel.lower()


def price_time_column(fuel: str) -> str:
    """Return the name of the typed feed column holding the fuel price's effective timestamp."""
    return f"{fuel.lower()}_timestamp"


class FeedField(NamedTuple):
    """A price feed field: its CSV header, target column name and data type."""

    header: str
    column: str
    kind: str

    @property
    def raw_column(self) -> str:
        """The normalized header: ``forecourts.fuel_price.E5`` becomes ``fuel_price_e5``."""
        name = self.header.removeprefix("forecourts.").removeprefix("location.")
        return name.replace(".", "_").lower()


def _fuel_fields(fuel: str) -> tuple[FeedField, FeedField]:
    time_header = f"forecourts.price_change_effective_timestamp.{fuel}"
    return (
        FeedField(f"forecourts.fuel_price.{fuel}", price_column(fuel), PRICE),
        FeedField(time_header, price_time_column(fuel), TIMESTAMP),
    )


# The provider's CSV headers, in file order. The dots are part of the names.
FEED_FIELDS = (
    FeedField("forecourt_update_timestamp", "entry_timestamp", TIMESTAMP),
    FeedField("forecourts.node_id", "forecourt_id", TEXT),
    FeedField("forecourts.trading_name", "trading_name", TEXT),
    FeedField("forecourts.brand_name", "brand_name", TEXT),
    FeedField(
        "forecourts.is_motorway_service_station", "motorway_service_station_flag", FLAG
    ),
    FeedField("forecourts.is_supermarket_service_station", "supermarket_flag", FLAG),
    FeedField("forecourts.public_phone_number", "phone_number", TEXT),
    FeedField("forecourts.temporary_closure", "temporary_closure", FLAG),
    FeedField("forecourts.permanent_closure", "permanent_closure", FLAG),
    FeedField("forecourts.location.postcode", "postcode", TEXT),
    FeedField("forecourts.location.address_line_1", "address_line_1", TEXT),
    FeedField("forecourts.location.address_line_2", "address_line_2", TEXT),
    FeedField("forecourts.location.city", "city", TEXT),
    FeedField("forecourts.location.county", "county", TEXT),
    FeedField("forecourts.location.country", "country", TEXT),
    FeedField("forecourts.location.latitude", "latitude", COORDINATE),
    FeedField("forecourts.location.longitude", "longitude", COORDINATE),
    *(field for fuel in FUELS for field in _fuel_fields(fuel)),
)

FUEL_COLUMNS = tuple(field.column for fuel in FUELS for field in _fuel_fields(fuel))

# A feed station's natural key is its postcode and name. ``forecourt_id`` is only a hash of the two:
# it comes first because it sorts fast, and the string columns guard against hash collisions.
STATION_VERSION_KEY = ("forecourt_id", "postcode", "trading_name")
STATION_KEY = ("forecourt_id", "postcode", "reported_name")

# In the keyed price records, one station's prices for one fuel form a time series.
SERIES_KEY = ("forecourt_id", "fuel_type_code")

VALIDITY_FIELDS = {"start_at": TIMESTAMP, "end_at": TIMESTAMP}
_COORDINATE_FIELDS = {"latitude": COORDINATE, "longitude": COORDINATE}
_REPORTED_COORDINATE_FIELDS = {
    "reported_latitude": COORDINATE,
    "reported_longitude": COORDINATE,
}
_STATION_FUEL_FIELDS = {
    "forecourt_id": "bigint",
    "postcode": TEXT,
    "reported_name": TEXT,
    "fuel_type_code": TEXT,
}

BRONZE_PRICES = {"last_update_string": TEXT} | {
    field.column: field.kind for field in FEED_FIELDS
}
LOADED_POSTCODES = {"ingestion_time": TIMESTAMP, "postcode": TEXT} | _COORDINATE_FIELDS
FUEL_TYPES = {"fuel_type_code": TEXT, "fuel_type_description": TEXT}

STATION_CHANGES = omit_columns(BRONZE_PRICES, "last_update_string") | {
    "forecourt_id": "bigint"
}
STATION_ATTRIBUTES = omit_columns(
    STATION_CHANGES, "entry_timestamp", "forecourt_id", *FUEL_COLUMNS
)
STATION_HISTORY = STATION_CHANGES | VALIDITY_FIELDS
FORECOURTS = (
    {"entry_timestamp": TIMESTAMP, "forecourt_id": "bigint", "reported_name": TEXT}
    | omit_columns(STATION_ATTRIBUTES, *_COORDINATE_FIELDS)
    | _REPORTED_COORDINATE_FIELDS
    | VALIDITY_FIELDS
)
LONG_PRICES = pick_columns(_STATION_FUEL_FIELDS, *STATION_KEY) | {
    "entry_timestamp": TIMESTAMP,
    "fuel_type_code": TEXT,
    "original_price": PRICE,
    "price": "double",
    "price_timestamp": TIMESTAMP,
}
PRICE_HISTORY = omit_columns(LONG_PRICES, "entry_timestamp") | VALIDITY_FIELDS
RULE_COUNTS = {"batch": "bigint", "rule": TEXT, "passed": "bigint", "dropped": "bigint"}

POSTCODES = {
    "postcode": TEXT,
    "geographic_postcode": TEXT,
    "outward_postcode": TEXT,
} | _COORDINATE_FIELDS
ACTIVE_FORECOURTS = (
    pick_columns(
        FORECOURTS, "entry_timestamp", "forecourt_id", "reported_name", "trading_name"
    )
    | pick_columns(FORECOURTS, "brand_name", "temporary_closure", "permanent_closure")
    | {"forecourt_type": TEXT, "postcode": TEXT}
    | _REPORTED_COORDINATE_FIELDS
)
LATEST_PRICES = {"last_update": TIMESTAMP} | _STATION_FUEL_FIELDS | {"price": "double"}
LATEST_ORIGINAL_PRICES = (
    {"last_update": TIMESTAMP} | _STATION_FUEL_FIELDS | {"original_price": PRICE}
)

_LANDING_FIELDS = {"landed_at": TIMESTAMP}
CORRUPT_RECORDS = {"file": TEXT} | _LANDING_FIELDS | {"reason": TEXT, "line": TEXT}
PRICE_FEED = {field.raw_column: TEXT for field in FEED_FIELDS} | _LANDING_FIELDS
POSTCODE_LOADS = (
    {"id": "bigint", "postcode": TEXT} | _COORDINATE_FIELDS | _LANDING_FIELDS
)
STATION_UPDATES = (
    {"forecourt_id": "bigint", "entry_timestamp": TIMESTAMP}
    | STATION_ATTRIBUTES
    | _LANDING_FIELDS
)
PRICE_REPORTS = (
    omit_columns(_STATION_FUEL_FIELDS, "reported_name")
    | {"price": PRICE, "price_timestamp": TIMESTAMP}
    | _LANDING_FIELDS
)
ARCHIVE_SCHEMAS = {
    "price_feed": PRICE_FEED,
    "price_feed_sequel": PRICE_FEED,
    "postcode_loads": POSTCODE_LOADS,
    "fuel_types": FUEL_TYPES,
    "station_updates": STATION_UPDATES,
    "price_reports": PRICE_REPORTS,
}
