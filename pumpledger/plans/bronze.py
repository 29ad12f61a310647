"""The bronze layer: raw provider data, typed but not cleaned."""

from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from pumpledger.functions.parsing import blank_to_null, parse
from pumpledger.operators.rules import Rule
from pumpledger.schemas import FEED_FIELDS, TEXT, FeedField

TYPED_FIELDS = tuple(field for field in FEED_FIELDS if field.kind != TEXT)


def typed_value(field: FeedField) -> Column:
    """Parse a raw feed column to its target type, returning null for unparseable values."""
    return parse(col(field.raw_column), field.kind)


def _is_rejected(field: FeedField) -> Column:
    """Check whether a raw feed value is non-blank but fails to parse."""
    return (
        blank_to_null(col(field.raw_column)).isNotNull() & typed_value(field).isNull()
    )


ALL_TEXT_PARSEABLE = Rule(
    "all_text_readable",
    lambda: reduce(and_, (~_is_rejected(field) for field in TYPED_FIELDS)),
)


def typed_prices(feed_df: DataFrame, *, strict: bool = False) -> DataFrame:
    """Parse the feed's flags, times and numbers, also keeping the raw update timestamp string.

    Unparseable values become null, or fail the job if ``strict`` is set.
    """
    df = ALL_TEXT_PARSEABLE.enforce(feed_df) if strict else feed_df
    return df.select(*_typed_columns())


@cache
def _typed_columns() -> tuple[Column, ...]:
    """Build the typed column expressions.

    Cached because every batch needs them and building them takes thousands of JVM calls.
    """
    return (
        blank_to_null(col("forecourt_update_timestamp")).alias("last_update_string"),
        *(typed_value(field).alias(field.column) for field in FEED_FIELDS),
    )


def parse_downloads(feed_df: DataFrame, *, strict: bool = False) -> DataFrame:
    """Deduplicate rows across downloads, then parse them with ``typed_prices``.

    Downloads mostly overlap and parsing costs more than a shuffle, so each distinct raw row is
    parsed only once.
    """
    return typed_prices(feed_df.drop("landed_at").distinct(), strict=strict)


def postcodes_with_ingestion_time(postcodes_df: DataFrame) -> DataFrame:
    """Return every raw postcode lookup row with its ingestion time."""
    return postcodes_df.select(
        col("landed_at").alias("ingestion_time"),
        blank_to_null(col("postcode")).alias("postcode"),
        "latitude",
        "longitude",
    )
