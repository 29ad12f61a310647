"""Normalize UK-style postcodes and extract their area and district."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    overlay,
    regexp_replace,
    regexp_substr,
    substr,
    trim,
    upper,
    when,
)

# Postcode prefixes that identify the area ("XQ") and the district ("XQ1A").
AREA_PATTERN = "^[A-Z]{1,2}"
DISTRICT_PATTERN = "^[A-Z]{1,2}[0-9][0-9A-Z]?"

_INWARD_LENGTH = 3
_MIN_FULL_POSTCODE_LENGTH = 5

# Fast path: most postcodes arrive already normalized and are passed through unchanged.
_NORMALIZED_PATTERN = r"^[A-Z0-9]{2,} [A-Z0-9]{3}\z"


def normalise_postcode(text: Column) -> Column:
    """Uppercase a postcode, remove whitespace and insert a space before the last three characters.

    Values too short to be a full postcode get no space, and blank values become null.
    """
    compact = upper(regexp_replace(text, r"\s+", ""))
    formatted = overlay(compact, lit(" "), length(compact) - _INWARD_LENGTH + 1, 0)
    return (
        when(text.rlike(_NORMALIZED_PATTERN), text)
        .when(length(compact) >= _MIN_FULL_POSTCODE_LENGTH, formatted)
        .when(compact != "", compact)
    )


def literal_postcode(text: Column) -> Column:
    """Apply the legacy spacing rule, retained so that legacy keys can be reproduced.

    Values with internal whitespace keep their spacing. Otherwise the inward code is extracted one
    position too early, so ``xq1a2cd`` becomes ``XQ1A A2C`` and has no match in the lookup table.
    """
    split_at = length(text) - _INWARD_LENGTH
    formatted = concat(
        left(text, split_at), lit(" "), substr(text, split_at, lit(_INWARD_LENGTH))
    )
    return upper(when(trim(text).rlike(r"\s"), text).otherwise(formatted))


def postcode_area(postcode: Column) -> Column:
    """Extract the area (one or two leading letters), or null. There are at most 702 areas."""
    return regexp_substr(upper(postcode), lit(AREA_PATTERN))


def postcode_district(postcode: Column) -> Column:
    """Extract the district (area plus district number), or null."""
    return regexp_substr(upper(postcode), lit(DISTRICT_PATTERN))
