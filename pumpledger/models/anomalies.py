"""Anomaly scoring of price reports against each station's expected price."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, median

from pumpledger.folders import materialize
from pumpledger.functions.prices import clamp_price
from pumpledger.functions.times import day, week_start
from pumpledger.models.fair_price import get_station_features
from pumpledger.operators.joins import join_on
from pumpledger.operators.median_polish import fit_effects, with_fitted
from pumpledger.operators.medians import WEIGHT
from pumpledger.plans.price_trends import get_daily_closing_prices
from pumpledger.schemas import SERIES_KEY

_FUEL = ("fuel_type_code",)
_AREA = ("area",)
_BRAND = ("brand",)
_WEEK = (*_FUEL, "week_start")
_DAY = (*_FUEL, "price_date")
_FIT_ORDER = (_FUEL, _WEEK, _AREA, _BRAND, SERIES_KEY, _DAY)
_SHRINKAGE = {_AREA: 5.0, _BRAND: 5.0, SERIES_KEY: 1.0, _DAY: 10.0}

# Converts a median absolute deviation to the standard deviation of a normal distribution.
_NORMAL_CONSISTENCY = 1.4826

# Prices move in one-penny steps, so each station's residual scale is floored at a penny.
_MIN_SCALE = 1.0

# Number of daily prices at which a station's own scale estimate gets 50% weight.
_SCALE_PRIOR_WEIGHT = 10


def anomaly_scores(
    reports: DataFrame, updates: DataFrame, threshold: float = 5.0
) -> DataFrame:
    """Return each report with its ``expected_price``, anomaly ``score`` and ``needs_review`` flag.

    The expected price is the fuel's daily market level plus area, brand and station effects, so
    a station with little history falls back on its brand and area. The score is the absolute
    residual divided by the station's residual scale (``scatter``), or null for a withdrawn price.

    The model is fitted on one price per series and day, so a station that reports very often
    cannot dominate the market estimate. Reports without a timestamp use their ``landed_at`` date.
    """
    features = materialize(
        get_station_features(updates).drop("forecourt_type"), "station-traits"
    )
    daily_prices = join_on(
        get_daily_closing_prices(reports), features, ["forecourt_id"], "left"
    )
    week = {"week_start": week_start(col("price_date"))}
    daily_prices = materialize(
        daily_prices.withColumns(week | {WEIGHT: lit(1)}), "daily-closes"
    )
    effects = fit_effects(daily_prices, "price", _FIT_ORDER, _SHRINKAGE)

    # Combine all per-series statistics first so that the reports need only one large join.
    market_effects = {factor: effects.pop(factor) for factor in (_WEEK, _DAY)}
    series = (
        reports.select(*SERIES_KEY).distinct().join(features, "forecourt_id", "left")
    )
    levels = with_fitted(series, effects).select(
        *SERIES_KEY, col("fitted").alias("level")
    )
    levels = materialize(levels, "series-levels")

    expected = clamp_price(col("level") + col("fitted"))
    abs_residual = F.abs(col("price") - expected)
    excess_scale = greatest(
        median(abs_residual) * _NORMAL_CONSISTENCY - _MIN_SCALE, lit(0.0)
    )
    scale_weight = count("*") / (count("*") + _SCALE_PRIOR_WEIGHT)
    station_scales = (
        with_fitted(daily_prices.join(levels, list(SERIES_KEY)), market_effects)
        .groupBy("forecourt_id")
        .agg((_MIN_SCALE + scale_weight * excess_scale).alias("scatter"))
    )

    stats_df = levels.join(station_scales, "forecourt_id", "left").fillna(
        _MIN_SCALE, ["scatter"]
    )
    dated_df = reports.withColumn(
        "price_date", day(coalesce("price_timestamp", "landed_at"))
    )
    score = abs_residual / col("scatter")
    return with_fitted(
        join_on(dated_df.withColumns(week), stats_df, SERIES_KEY), market_effects
    ).select(
        *SERIES_KEY,
        "price_timestamp",
        "landed_at",
        "price",
        expected.alias("expected_price"),
        score.alias("score"),
        coalesce(score > threshold, lit(False)).alias("needs_review"),
    )
