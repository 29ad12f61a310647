"""Parse feed strings into typed values. Malformed input becomes null instead of raising."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    get,
    length,
    lit,
    lower,
    regexp_extract,
    substring,
    try_to_timestamp,
    when,
    width_bucket,
)

from pumpledger.functions.times import to_utc
from pumpledger.schemas import FLAG, TIMESTAMP, TEXT

# The provider uses JavaScript's date format: "Mon Apr 07 2025 08:15:00 GMT+0100 (zone name)".
_TIME_PATTERN = r"^[A-Za-z]{3} [A-Za-z]{3} \d\d (?!0000)\d{4} \d\d:\d\d:\d\d GMT\+\d{4}"
_TIME_FORMAT = "MMM dd yyyy HH:mm:ss 'GMT'Z"
_TIME_POSITION, _TIME_LENGTH = 5, 29

_MANTISSA = r"^ *+[+-]?(?:\d++(?:\.\d*+)?|\.\d++)"
_PLAIN_NUMBER = rf"{_MANTISSA} *\z"
_WITH_EXPONENT = rf"{_MANTISSA}[eE]([+-]?\d++) *\z"
_ZERO_WITH_EXPONENT = r"^ *+[+-]?(?:0++(?:\.0*+)?|\.0++)[eE][+-]?\d++ *\z"
_MAX_DECIMAL_PRECISION = 38


def blank_to_null(text: Column) -> Column:
    """Convert empty strings to null. Other strings, even whitespace-only ones, are unchanged."""
    return when(text != "", text)


def parse_flag(text: Column) -> Column:
    """Parse ``true``/``false``, ignoring case. Unlike a cast, reject ``yes``, ``1`` and padding."""
    return when(lower(text).isin("true", "false"), text).cast(FLAG)


def parse_instant(text: Column) -> Column:
    """Parse a feed timestamp to UTC, ignoring the weekday and any text after the offset."""
    ts_text = when(
        text.rlike(_TIME_PATTERN), substring(text, _TIME_POSITION, _TIME_LENGTH)
    )
    return to_utc(try_to_timestamp(ts_text, lit(_TIME_FORMAT)))


def parse_decimal(text: Column, data_type: str) -> Column:
    """Parse a decimal, rounding half away from zero. Return null if it overflows the type.

    Exponents too extreme for the mantissa to offset short-circuit to zero or overflow, because
    expanding a value like 1e-999999999 in order to round it would stall the task.
    """
    exponent = regexp_extract(text, _WITH_EXPONENT, 1).try_cast("double")
    max_exponent = length(text) + _MAX_DECIMAL_PRECISION
    exponent_bucket = width_bucket(exponent, -max_exponent, max_exponent, 1).cast("int")
    return (
        when(text.rlike(_PLAIN_NUMBER) | text.isNull(), text)
        .when(text.rlike(_ZERO_WITH_EXPONENT), "0")
        .otherwise(get(array(lit("0"), text), exponent_bucket))
        .try_cast(data_type)
    )


def parse(text: Column, data_type: str) -> Column:
    """Parse a feed string as the given data type."""
    parsers = {TEXT: blank_to_null, FLAG: parse_flag, TIMESTAMP: parse_instant}
    return (
        parsers[data_type](text)
        if data_type in parsers
        else parse_decimal(text, data_type)
    )
