"""Classification of supermarket stations by brand, name tokens and prices."""

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    transform,
    when,
)

from pumpledger.folders import materialize
from pumpledger.functions.stations import is_set, normalize_brand
from pumpledger.models.fair_price import is_held_out
from pumpledger.models.regression import with_probability
from pumpledger.models.segments import pricing_profiles
from pumpledger.plans import records

_TERM_BUCKETS = 2**14

# Clamp the price index to this range: values outside it are more likely typos than real prices.
_INDEX_RANGE = (0.9, 1.1)


def supermarket_probabilities(updates: DataFrame, reports: DataFrame) -> DataFrame:
    """Fit on the ``train`` split and predict each station's probability of being a supermarket."""
    label = col("supermarket_flag")
    split = (
        when(label.isNull(), "unlabelled")
        .when(is_held_out(), "test")
        .otherwise("train")
    )
    min_index, max_index = map(lit, _INDEX_RANGE)
    price_index = least(
        greatest(coalesce("price_index", lit(1.0)), min_index), max_index
    )

    # The feature columns precede the label in a record, so tie-breaking cannot leak the label.
    states = records.get_latest_station_states(
        updates, "trading_name", "brand_name", *records.TYPE_FLAGS
    )
    stations = states.join(pricing_profiles(reports), "forecourt_id", "left").select(
        "forecourt_id",
        label,
        split.alias("split"),
        _extract_terms().alias("terms"),
        is_set("motorway_service_station_flag").alias("on_motorway"),
        price_index.alias("price_index"),
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="hashed", numFeatures=_TERM_BUCKETS, binary=True
    )
    assembler = VectorAssembler(
        inputCols=["hashed", "on_motorway", "price_index"], outputCol="all"
    )
    features_df = assembler.transform(
        hashing_tf.transform(materialize(stations, "station-terms"))
    )
    scored_df = with_probability(
        features_df,
        "probability",
        training=col("split") == "train",
        features=col("all"),
        label=label,
        penalty=0.05,
    )
    return scored_df.select("forecourt_id", label, "split", "probability")


def _extract_terms() -> Column:
    """Return the normalised brand plus the brand and trading name tokens, prefixed by source."""

    def tokenize(column: str) -> Column:
        tokens = regexp_extract_all(lower(coalesce(column, lit(""))), lit(r"(\p{L}+)"))
        return transform(tokens, lambda token: concat(lit(f"{column}:"), token))

    brand = concat_ws(":", lit("brand"), normalize_brand(col("brand_name")))
    return concat(array(brand), tokenize("brand_name"), tokenize("trading_name"))
