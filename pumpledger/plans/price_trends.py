"""Price trends over time by station, brand and market."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    exists,
    explode,
    greatest,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    substring_index,
    when,
    year,
)

from pumpledger.folders import materialize
from pumpledger.functions import times
from pumpledger.functions.prices import plausible_price_or_null
from pumpledger.functions.stations import forecourt_type, is_closed
from pumpledger.operators.joins import join_on
from pumpledger.operators.latest import greatest_per_key
from pumpledger.operators.medians import (
    WEIGHT,
    count_and_median,
    median_by_bands,
    tally,
    weighted_count,
    weighted_mean,
    weighted_median,
)
from pumpledger.operators.ordered import (
    with_running_values,
    collapse_runs,
    with_lag_lead,
)
from pumpledger.operators.reshape import unpivot_groups
from pumpledger.operators.temporal import as_of_join, snapshots
from pumpledger.plans import records
from pumpledger.schemas import TIMESTAMP, PRICE, SERIES_KEY

DIESEL, PETROL = "B7S", "E10"

_FUEL_COLUMN = "fuel_type_code"
_TIME_COLUMN = "price_timestamp"


def compute_metrics_as_of(
    reports: DataFrame, updates: DataFrame, as_of_times: Sequence[datetime]
) -> DataFrame:
    """Compute the count and median price by station type and fuel as of each timestamp.

    Late-arriving records apply from their effective time. Closed and unknown stations have a null type.
    """
    prices = snapshots(
        reports.select(*SERIES_KEY, _TIME_COLUMN, "price"),
        SERIES_KEY,
        _TIME_COLUMN,
        as_of_times,
    )
    flags = records.get_dated_updates(
        updates, *records.TYPE_FLAGS, *records.CLOSURE_FLAGS
    )
    station_types = (
        snapshots(flags, ["forecourt_id"], "entry_timestamp", as_of_times)
        .where(~is_closed())
        .select("forecourt_id", "as_of", forecourt_type().alias("forecourt_type"))
    )
    group_keys = ["as_of", "forecourt_type", _FUEL_COLUMN]
    prices_with_type = prices.join(station_types, ["forecourt_id", "as_of"], "left")
    price_counts = tally(
        prices_with_type,
        *group_keys,
        plausible_price_or_null(col("price")).alias("price"),
    )
    return count_and_median(price_counts, group_keys, "price")


def compute_monthly_brand_prices(reports: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute the monthly mean price by fuel and brand, using the brand as of each price's timestamp.

    Averages the per-station means, so stations have equal weight regardless of how often they report.
    """
    brands = records.station_versions(updates, "brand_name")
    points = as_of_join(
        records.get_price_points(reports),
        brands,
        ["forecourt_id"],
        _TIME_COLUMN,
        "entry_timestamp",
    )
    group_keys = ["month_start", "brand_name", _FUEL_COLUMN]
    station_means = (
        points.withColumn("month_start", times.month_start(col(_TIME_COLUMN)))
        .groupBy(*group_keys, "forecourt_id")
        .agg(count("*").alias("points"), avg(col("price").cast("double")).alias("mean"))
    )
    return station_means.groupBy(*group_keys).agg(
        F.sum("points").alias("points"),
        count("*").alias("stations"),
        avg("mean").alias("mean_price"),
    )


def get_daily_closing_prices(reports: DataFrame) -> DataFrame:
    """Return the last valid price per series and ``price_date``, omitting dates without one."""
    dated_prices = records.filter_valid_reports(reports).select(
        *SERIES_KEY,
        times.day(col(_TIME_COLUMN)).alias("price_date"),
        _TIME_COLUMN,
        "price",
    )
    return greatest_per_key(dated_prices, [*SERIES_KEY, "price_date"]).drop(
        _TIME_COLUMN
    )


def compute_daily_price_index(reports: DataFrame, carry_days: int = 30) -> DataFrame:
    """Compute daily market prices per fuel, forward-filling station prices for up to ``carry_days``.

    To avoid exploding every series to one row per day, count the series entering and leaving each
    price per day. Cumulative sums of those counts give the daily price distribution.
    """
    date = col("price_date")

    # The window processes one row per date, regardless of the number of reports in the series.
    next_close_date = lead(date).over(Window.partitionBy(*SERIES_KEY).orderBy(date))
    expiry_date = least(next_close_date, date_add(date, carry_days + 1))
    events = unpivot_groups(
        get_daily_closing_prices(reports).withColumn("given_up", expiry_date),
        [_FUEL_COLUMN, "price"],
        "move",
        {"taken": {"date": date}, "given": {"date": col("given_up")}},
    )
    is_start = col("move") == "taken"
    event_counts = events.groupBy(
        _FUEL_COLUMN, "price", col("date").alias("price_date")
    ).agg(count_if(is_start).alias("taken"), count_if(~is_start).alias("given"))
    price_window = Window.partitionBy(_FUEL_COLUMN, "price").orderBy(date)
    running_counts = event_counts.withColumns(
        {
            WEIGHT: F.sum(col("taken") - col("given")).over(price_window),
            "last_date": date_sub(lead(date).over(price_window), 1),
        }
    )
    daily_counts = running_counts.where(col(WEIGHT) > 0).select(
        _FUEL_COLUMN,
        "price",
        WEIGHT,
        "taken",
        posexplode(sequence(date, "last_date")).alias("days_held", "price_date"),
    )
    index = daily_counts.groupBy("price_date", _FUEL_COLUMN).agg(
        weighted_count().alias("stations"),
        F.sum(when(col("days_held") == 0, col("taken")).otherwise(0)).alias("fresh"),
        weighted_median(col("price")).alias("median_price"),
        weighted_mean(col("price")).alias("mean_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    has_reports = F.max("fresh").over(Window.partitionBy("price_date")) > 0
    return index.withColumn("charted", has_reports).where("charted").drop("charted")


def compute_time_weighted_prices(reports: DataFrame) -> DataFrame:
    """Compute the time-weighted monthly mean price per series, up to the latest delivery."""
    start = col(_TIME_COLUMN)
    end = col("until")
    month = col("month_start")
    points = with_lag_lead(
        records.get_price_points(reports),
        SERIES_KEY,
        _TIME_COLUMN,
        {"until": (_TIME_COLUMN, 1)},
    )
    periods = points.withColumn(
        "until", least(end, records.get_latest_delivery_time(reports))
    )

    first_month = times.month_start(start)
    last_month = times.month_start(end - timedelta(microseconds=1))
    max_month_offset = _month_number(last_month) - _month_number(first_month)
    overlap_seconds = times.seconds_between(
        greatest(start, month.cast(TIMESTAMP)),
        least(end, add_months(month, 1).cast(TIMESTAMP)),
    )
    monthly_periods = (
        periods.where(start < end)
        .withColumn("months_on", explode(sequence(lit(0), max_month_offset)))
        .withColumn("month_start", add_months(first_month, col("months_on")))
        .withColumn("seconds", overlap_seconds.cast("double"))
    )
    return monthly_periods.groupBy(*SERIES_KEY, "month_start").agg(
        (F.sum("seconds") / 3600).alias("hours"),
        (F.sum(col("seconds") * col("price")) / F.sum("seconds")).alias("mean_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def _month_number(date: Column) -> Column:
    return year(date) * 12 + F.month(date)


def summarize_weekly_price_changes(reports: DataFrame) -> DataFrame:
    """Summarize the count and size of price changes, and the time between them, by week and fuel."""
    periods = collapse_runs(
        records.get_price_points(reports), SERIES_KEY, _TIME_COLUMN, ["price"]
    )
    changes = periods.where(col("end_at").isNotNull()).select(
        times.week_start(col("end_at")).alias("week_start"),
        *SERIES_KEY,
        (col("following.price") - col("price")).cast("double").alias("step"),
        times.hours_between(col("start_at"), col("end_at")).alias("wait_hours"),
    )
    changes = materialize(changes, "price-moves")

    group_keys = ["week_start", _FUEL_COLUMN]
    price_delta = col("step")
    change_stats = changes.groupBy(*group_keys).agg(
        count_if(price_delta > 0).alias("rises"),
        count_if(price_delta < 0).alias("cuts"),
        count_distinct("forecourt_id").alias("stations"),
        avg(when(price_delta > 0, price_delta)).alias("mean_rise"),
        avg(when(price_delta < 0, -price_delta)).alias("mean_cut"),
    )
    return change_stats.join(
        median_by_bands(changes, group_keys, "wait_hours", width=1.0), group_keys
    )


def compute_fuel_spread(
    reports: DataFrame, fuel: str = DIESEL, base_fuel: str = PETROL
) -> DataFrame:
    """Return each station's periods of constant spread between two fuels, once both have a price."""

    def max_fuel_price(fuel_code: str) -> Column:
        return F.max(when(col(_FUEL_COLUMN) == fuel_code, col("price")))

    pivoted = (
        records.filter_valid_reports(reports)
        .where(col(_FUEL_COLUMN).isin(fuel, base_fuel))
        .groupBy("forecourt_id", _TIME_COLUMN)
        .agg(
            max_fuel_price(fuel).alias("first"),
            max_fuel_price(base_fuel).alias("second"),
        )
    )
    forward_filled = with_running_values(
        pivoted, ["forecourt_id"], _TIME_COLUMN, carry=["first", "second"]
    )
    spreads = forward_filled.withColumn(
        "spread", (col("first") - col("second")).cast(PRICE)
    )
    periods = collapse_runs(
        spreads.where(col("spread").isNotNull()),
        ["forecourt_id"],
        _TIME_COLUMN,
        ["spread"],
    )
    return periods.drop("following")


def compute_price_leadership(reports: DataFrame, updates: DataFrame) -> DataFrame:
    """Count price cuts, leading cuts and followed leading cuts by brand and fuel.

    A cut leads if no other station in the district cut that fuel in the previous 24 hours, and is
    followed if one does in the next 24. Each window spans the end of one date and the start of the
    next, so it contains a competitor cut if and only if it contains the first or last such cut of
    either date. Each cut is therefore compared with at most twelve boundary cuts in any district.
    """
    time = col(_TIME_COLUMN)
    window_duration = timedelta(hours=24)
    market_keys = ["district", _FUEL_COLUMN]
    points = with_lag_lead(
        records.get_price_points(reports),
        SERIES_KEY,
        _TIME_COLUMN,
        {"was": ("price", -1)},
    )
    stations = (
        records.get_latest_station_states(updates, "brand_name", "postcode")
        .withColumn("district", substring_index("postcode", " ", 1))
        .where(col("district") != "")
    )
    cuts = join_on(
        points.where(col("price") < col("was")), stations, ["forecourt_id"]
    ).select(
        *market_keys,
        "forecourt_id",
        "brand_name",
        _TIME_COLUMN,
        times.day(time).alias("date"),
    )
    cuts = materialize(cuts, "price-cuts")

    def has_competitor_cut(is_in_window) -> Column:
        return exists(
            "witnesses",
            lambda cut: (cut["forecourt_id"] != col("forecourt_id"))
            & is_in_window(cut["at"]),
        )

    flagged_cuts = join_on(
        cuts, _get_boundary_price_cuts(cuts, market_keys), [*market_keys, "date"]
    ).withColumns(
        {
            "leads": ~has_competitor_cut(
                lambda ts: ts.between(time - window_duration, time)
            ),
            "is_followed": has_competitor_cut(
                lambda ts: (ts > time) & (ts <= time + window_duration)
            ),
        }
    )
    return flagged_cuts.groupBy("brand_name", _FUEL_COLUMN).agg(
        count("*").alias("cuts"),
        count_if("leads").alias("leading_cuts"),
        count_if(col("leads") & col("is_followed")).alias("followed_leads"),
    )


def _get_boundary_price_cuts(cuts: DataFrame, market_keys: Sequence[str]) -> DataFrame:
    """For each market and date, collect the first and last cuts of that date and adjacent dates.

    Keeps two stations per boundary, so one remains after a station's own cut is excluded.
    """
    per_station = cuts.groupBy(*market_keys, "date", "forecourt_id").agg(
        F.min(_TIME_COLUMN).alias("first"), F.max(_TIME_COLUMN).alias("last")
    )
    midnight = col("date").cast(TIMESTAMP)
    boundary_cuts = unpivot_groups(
        per_station,
        [*market_keys, "date", "forecourt_id"],
        "end",
        {
            "first": {"at": col("first"), "order": col("first") - midnight},
            "last": {"at": col("last"), "order": midnight - col("last")},
        },
    )
    row_number = F.row_number().over(
        Window.partitionBy(*market_keys, "date", "end").orderBy("order", "forecourt_id")
    )
    nearby_dates = sequence(date_sub("date", 1), date_add("date", 1))
    return (
        boundary_cuts.withColumn("place", row_number)
        .where(col("place") <= 2)
        .withColumn("date", explode(nearby_dates))
        .groupBy(*market_keys, "date")
        .agg(collect_list(struct("forecourt_id", "at")).alias("witnesses"))
    )
