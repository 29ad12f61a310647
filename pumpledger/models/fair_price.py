"""Expected station prices based on fuel, forecourt type, area and brand.

The model is additive and fitted by median polish, so it is robust to mistyped prices. Effects of
small groups are shrunk toward zero, and an unseen brand or area has zero effect.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from pumpledger.folders import materialize
from pumpledger.functions.postcodes import postcode_area
from pumpledger.functions.prices import clamp_price
from pumpledger.functions.stations import forecourt_type, normalize_brand
from pumpledger.operators.median_polish import fit_effects, with_fitted
from pumpledger.operators.medians import tally
from pumpledger.plans import records
from pumpledger.schemas import SERIES_KEY

_FEATURE_COLUMNS = ("fuel_type_code", "forecourt_type", "area", "brand")
_FIT_ORDER = [()] + [(feature,) for feature in _FEATURE_COLUMNS] * 2
_SHRINKAGE = dict.fromkeys([("forecourt_type",), ("area",), ("brand",)], 5.0)


def is_held_out() -> Column:
    """Return whether a station is in the 20% holdout set used for testing."""
    return col("forecourt_id") % 5 == 0


def get_station_features(updates: DataFrame) -> DataFrame:
    """Return each station's current ``forecourt_type``, ``area`` and ``brand``."""
    return records.get_latest_station_states(
        updates, "brand_name", *records.TYPE_FLAGS, "postcode"
    ).select(
        "forecourt_id",
        forecourt_type().alias("forecourt_type"),
        postcode_area(col("postcode")).alias("area"),
        normalize_brand(col("brand_name")).alias("brand"),
    )


def expected_prices(reports: DataFrame, updates: DataFrame) -> DataFrame:
    """Return current and expected prices. Held-out stations are excluded from training."""
    prices = records.get_current_prices(reports).join(
        get_station_features(updates), "forecourt_id"
    )
    prices = materialize(
        prices.withColumn("held_out", is_held_out()), "priced-stations"
    )
    counts_df = materialize(
        tally(prices.where(~col("held_out")), *_FEATURE_COLUMNS, "price"), "price-cells"
    )
    effects = fit_effects(counts_df, "price", _FIT_ORDER, _SHRINKAGE)
    return with_fitted(prices, effects).select(
        *SERIES_KEY,
        "price",
        "held_out",
        clamp_price(col("fitted")).alias("expected_price")
    )
