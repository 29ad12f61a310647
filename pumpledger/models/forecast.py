"""One-week-ahead price forecasts for each station.

A price is modelled as a per-series level plus a daily market effect for its fuel. The forecast
combines two models, both trained on all weeks before the cutoff: the probability that the station
reports, and the price change if it does.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    lead,
    least,
    lit,
    log,
    make_interval,
    max_by,
    pmod,
    sequence,
    when,
)

from pumpledger.folders import materialize
from pumpledger.functions.prices import clamp_price
from pumpledger.models.regression import (
    to_feature_vector,
    with_estimate,
    with_probability,
)
from pumpledger.operators.joins import join_on
from pumpledger.operators.median_polish import fit_effects
from pumpledger.operators.medians import WEIGHT
from pumpledger.plans.price_trends import get_daily_closing_prices
from pumpledger.schemas import SERIES_KEY

_WEEK = 7
_FUEL = "fuel_type_code"
_MARKET_KEYS = (_FUEL, "price_date")

# A new price at least this many pence from its expected level is treated as a typo and excluded
# when training the price change model.
_OUTLIER_THRESHOLD = 10


def forecast_prices(reports: DataFrame, cutoff: date) -> DataFrame:
    """Return each series' last pre-cutoff price and its actual and forecast prices a week later.

    Data dated on or after the cutoff never leaks into the forecast.
    """
    daily_prices = get_daily_closing_prices(reports).where(
        col("price_date") < cutoff + timedelta(days=_WEEK)
    )
    daily_prices = materialize(daily_prices, "daily-closes")
    day = col("price_date")
    week = date_sub(day, pmod(datediff(day, lit(cutoff)), _WEEK)).alias("week")

    train_df = daily_prices.where(day < cutoff).withColumn(WEIGHT, lit(1))
    rounding_only = {SERIES_KEY: 0, _MARKET_KEYS: 0}
    effects = fit_effects(
        train_df,
        "price",
        [SERIES_KEY, _MARKET_KEYS, SERIES_KEY],
        shrinkage=rounding_only,
    )
    levels = effects[SERIES_KEY].select(*SERIES_KEY, col("effect").alias("level"))
    examples = _build_examples(daily_prices, week, cutoff).join(
        levels, list(SERIES_KEY)
    )
    examples = join_on(
        examples,
        _build_market_features(effects[_MARKET_KEYS], week),
        [_FUEL, "origin"],
        "left",
    )
    examples = examples.withColumn(
        "gap", col("level") + col("market") - col("last_price")
    )
    examples = materialize(examples.fillna(0.0, ["gap", "trend"]), "forecast-cases")

    is_train = col("origin") < cutoff
    change = col("actual_price") - col("last_price")
    missed_reports = least(col("silent_days") * col("reports_per_day"), lit(10.0))
    examples = with_estimate(
        examples,
        "move",
        training=is_train
        & col("reported")
        & (F.abs(change - col("gap")) < _OUTLIER_THRESHOLD),
        features=to_feature_vector(["gap", "trend"]),
        label=change,
        penalty=0.001,
    )
    examples = with_probability(
        examples,
        "chance",
        training=is_train,
        features=to_feature_vector([log("reports_per_day"), missed_reports]),
        label=col("reported"),
        penalty=0.001,
    )

    # The median outcome minimises absolute error, so predict no change unless a report is likely.
    confidence = greatest(2 * col("chance") - 1, lit(0.0))
    forecast = clamp_price(col("last_price") + confidence * col("move"))
    return examples.where(~is_train).select(
        *SERIES_KEY, "last_price", "actual_price", forecast.alias("forecast_price")
    )


def _build_examples(daily_prices: DataFrame, week: Column, cutoff: date) -> DataFrame:
    """Build historical features and week-ahead labels for each series and forecast origin.

    Every week up to the cutoff is an origin. The window runs over one row per week with a report,
    and each row is forward-filled to every origin up to the next such week.
    """
    origin = col("origin")
    window = Window.partitionBy(*SERIES_KEY).orderBy("week")
    weekly_df = daily_prices.groupBy(*SERIES_KEY, week).agg(
        max_by("price", "price_date").alias("last_price"),
        F.min("price_date").alias("first_day"),
        F.max("price_date").alias("last_day"),
        count("*").alias("days"),
    )
    observed_days = datediff("last_day", F.min("first_day").over(window)) + _WEEK
    history_df = weekly_df.withColumns(
        {
            "reports_per_day": F.sum("days").over(window) / observed_days,
            "next_week": lead("week").over(window),
            "next_price": lead("last_price").over(window),
        }
    ).where(col("week") < cutoff)
    last_origin = coalesce("next_week", lit(cutoff))
    step = make_interval(weeks=lit(1))
    origins = explode(sequence(date_add("week", _WEEK), last_origin, step))
    reported = origin.eqNullSafe(col("next_week"))
    return history_df.withColumn("origin", origins).select(
        *SERIES_KEY,
        origin,
        "last_price",
        "reports_per_day",
        datediff(origin, "last_day").alias("silent_days"),
        when(reported, col("next_price"))
        .otherwise(col("last_price"))
        .alias("actual_price"),
        reported.alias("reported"),
    )


def _build_market_features(daily_effects: DataFrame, week: Column) -> DataFrame:
    """Return the prior week's mean ``market`` effect and weekly ``trend`` per fuel and origin."""

    def week_avg(weeks_ago: int) -> Column:
        return avg(when(col("weeks_ago") == weeks_ago, col("effect")))

    lagged_df = daily_effects.withColumn("weeks_ago", explode(lit([1, 2])))
    origin = date_add(week, col("weeks_ago") * _WEEK).alias("origin")
    per_origin = lagged_df.groupBy(_FUEL, origin)
    return per_origin.agg(
        week_avg(1).alias("market"), (week_avg(1) - week_avg(2)).alias("trend")
    )
