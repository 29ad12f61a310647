"""Repair prices reported in the wrong unit and validate them against a plausible range."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    greatest,
    least,
    length,
    lit,
    try_divide,
    when,
)

from pumpledger.schemas import EXACT_PENCE

# Plausible price range in pence per litre, inclusive.
LOWEST_PRICE, HIGHEST_PRICE = 50, 500

# Thresholds for detecting placeholders, prices in pounds and prices with extra digits.
PLACEHOLDER_BELOW = Decimal("0.5")
POUNDS_BELOW = Decimal("2.5")
HUGE_ABOVE = 1000


def is_believable(price: Column) -> Column:
    """Return whether a price in pence is in the plausible range; null for a null price."""
    return price.between(LOWEST_PRICE, HIGHEST_PRICE)


def plausible_price_or_null(price: Column) -> Column:
    """Return the price if it is in the plausible range, otherwise null."""
    return when(is_believable(price), price)


def _select_by_unit(reported: Column, **values_by_unit: Column) -> Column:
    """Select the value for the unit inferred from the reported price's magnitude."""
    return (
        when(is_believable(reported), values_by_unit["pence"])
        .when(reported > HUGE_ABOVE, values_by_unit["huge"])
        .when(reported > HIGHEST_PRICE, values_by_unit["tenths"])
        .when(reported >= POUNDS_BELOW, values_by_unit["tens"])
        .when(reported >= PLACEHOLDER_BELOW, values_by_unit["pounds"])
        .when(reported.isNotNull(), values_by_unit["placeholder"])
    )


def _count_integer_digits(reported: Column) -> Column:
    return length(floor(reported).cast("string"))


def infer_reported_unit(reported: Column) -> Column:
    """Return the name of the unit inferred for a reported price."""
    units = ("placeholder", "pounds", "tens", "pence", "tenths", "huge")
    return _select_by_unit(reported, **{unit: lit(unit) for unit in units})


def repair_price(reported: Column) -> Column:
    """Convert a price to pence: 1.387, 13.87 and 1387 all become 138.7; placeholders become null.

    Decimal arithmetic ensures that equal amounts yield identical doubles regardless of unit.
    """
    three_digit_factor = F.pow(10, 3 - _count_integer_digits(reported))
    factor = _select_by_unit(
        reported,
        placeholder=lit(None),
        pounds=lit(Decimal(100)),
        tens=lit(Decimal(10)),
        pence=lit(Decimal(1)),
        tenths=lit(Decimal("0.1")),
        huge=three_digit_factor.cast("decimal(4,3)"),
    )
    return (reported * factor).cast(EXACT_PENCE).cast("double")


def literal_repair_price(reported: Column) -> Column:
    """Apply the legacy repair, which never brings a price above 1000 into range.

    Such a price is divided by its integer digit count minus four. Division by zero yields
    infinity, so that the job fails on the range check rather than on an arithmetic error.
    """
    quotient = try_divide(reported.cast("double"), _count_integer_digits(reported) - 4)
    scaled_price = coalesce(quotient, lit(float("inf")))
    return when(reported > HUGE_ABOVE, scaled_price).otherwise(repair_price(reported))


def is_unrepairable(reported: Column) -> Column:
    """Return whether the legacy repair is out of range; null for a null or placeholder price."""
    return ~is_believable(literal_repair_price(reported))


def clamp_price(price: Column) -> Column:
    """Clamp an estimated price to the plausible range."""
    return least(greatest(price, lit(LOWEST_PRICE)), lit(HIGHEST_PRICE))
