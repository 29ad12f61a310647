"""Expressions over the standard columns of a station record."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, lower, trim, upper, when, xxhash64

PASSED = "passed"

# Lowercase markers that identify the provider's test stations.
TEST_NAME_SUBSTRING = "preprod"
TEST_NAME_SUFFIX = "-new"
TEST_BRAND_SUBSTRING = "pre-prod"


def is_set(flag_col: str) -> Column:
    """Return whether a nullable flag is true, treating null as false."""
    return coalesce(flag_col, lit(False))


def station_key(postcode: Column | str = "postcode") -> Column:
    """Hash the cleaned postcode and raw name into a surrogate key, as provider ids are unstable."""
    return xxhash64(postcode, "trading_name")


def display_name() -> Column:
    """Return the trading name, falling back to the brand name."""
    return coalesce("trading_name", "brand_name")


def normalize_brand(brand: Column) -> Column:
    """Trim and uppercase a brand name."""
    return upper(trim(brand))


def is_closed() -> Column:
    """Return whether either closure flag is true; never null."""
    return is_set("temporary_closure") | is_set("permanent_closure")


def forecourt_type() -> Column:
    """Classify as ``Motorway``, ``Supermarket`` or ``Other``, in order; null flags are false."""
    return (
        when(col("motorway_service_station_flag"), "Motorway")
        .when(col("supermarket_flag"), "Supermarket")
        .otherwise("Other")
    )


def qa_outcome() -> Column:
    """Return the first rule that flags a record as test data, or ``passed`` if none does."""
    name = lower(display_name())
    return (
        when(name.isNull(), "no_name")
        .when(name.contains(TEST_NAME_SUBSTRING), "name_preprod")
        .when(name.endswith(TEST_NAME_SUFFIX), "name_new")
        .when(lower("brand_name").contains(TEST_BRAND_SUBSTRING), "brand_pre_prod")
        .otherwise(PASSED)
    )
