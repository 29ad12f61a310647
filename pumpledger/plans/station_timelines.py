"""Station timelines: attribute changes, compacted history, closures and rebrands."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, lit, struct, when

from pumpledger.folders import materialize
from pumpledger.functions.stations import (
    forecourt_type,
    is_closed,
    is_set,
    normalize_brand,
)
from pumpledger.functions.times import hours_between
from pumpledger.operators.joins import join_on
from pumpledger.operators.ordered import collapse_runs, with_lag_lead
from pumpledger.operators.reshape import unpivot_groups
from pumpledger.operators.temporal import sum_over_intervals
from pumpledger.plans import records
from pumpledger.schemas import SERIES_KEY

AUDITED_ATTRIBUTES = (
    "trading_name",
    "brand_name",
    *records.TYPE_FLAGS,
    "phone_number",
    *records.CLOSURE_FLAGS,
    "postcode",
    *records.COORDINATE_COLUMNS,
)

_STATION_KEY = ["forecourt_id"]


def build_change_log(updates: DataFrame) -> DataFrame:
    """Return one row per station version and audited attribute changed since the previous version."""

    def format_attribute(struct_name: str, attribute: str) -> Column:
        field_path = f"{struct_name}.{attribute}"
        if attribute in records.COORDINATE_COLUMNS:
            return expr(f"format_number({field_path}, '0.0000000000')")
        return col(field_path).cast("string")

    versions = records.station_versions(updates, *AUDITED_ATTRIBUTES).select(
        "forecourt_id",
        col("entry_timestamp").alias("changed_at"),
        struct(*AUDITED_ATTRIBUTES).alias("new"),
    )
    with_previous = with_lag_lead(
        versions, _STATION_KEY, "changed_at", {"old": ("new", -1)}
    )
    attributes = unpivot_groups(
        with_previous.where(col("old") != col("new")),
        ["forecourt_id", "changed_at"],
        "attribute",
        {
            name: {
                "old_value": format_attribute("old", name),
                "new_value": format_attribute("new", name),
            }
            for name in AUDITED_ATTRIBUTES
        },
    )
    return attributes.where(~col("old_value").eqNullSafe(col("new_value")))


def build_compacted_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 dimension that tracks only name, brand, type and open status."""
    name_columns = ["trading_name", "brand_name"]
    flag_columns = [*records.TYPE_FLAGS, *records.CLOSURE_FLAGS]
    versions = records.station_versions(
        updates, *name_columns, *flag_columns
    ).withColumns(
        {
            "forecourt_type": forecourt_type(),
            "is_open": ~is_closed(),
            "versions": lit(1),
        }
    )
    tracked_columns = [*name_columns, "forecourt_type", "is_open"]
    return collapse_runs(
        versions, _STATION_KEY, "entry_timestamp", tracked_columns, {"versions": F.sum}
    ).drop("following")


def find_closure_periods(updates: DataFrame, reports: DataFrame) -> DataFrame:
    """Find contiguous closure periods per station and count the prices that took effect in each."""
    versions = records.station_versions(updates, *records.CLOSURE_FLAGS).withColumns(
        {"closed": is_closed(), "permanent": is_set("permanent_closure")}
    )
    periods = collapse_runs(
        versions, _STATION_KEY, "entry_timestamp", ["closed"], {"permanent": bool_or}
    )
    closures = materialize(
        periods.where("closed").drop("closed", "following"), "closures"
    )

    first_closures = closures.groupBy(*_STATION_KEY).agg(
        F.min("start_at").alias("first_closed")
    )
    prices = (
        join_on(reports.where(col("price").isNotNull()), first_closures, _STATION_KEY)
        .where(col("price_timestamp") >= col("first_closed"))
        .select(*SERIES_KEY, "price_timestamp")
        .distinct()
        .withColumn("prices_meanwhile", lit(1))
    )
    return sum_over_intervals(
        closures, prices, _STATION_KEY, "price_timestamp", ["prices_meanwhile"]
    ).select(
        "forecourt_id",
        col("start_at").alias("closed_at"),
        col("end_at").alias("reopened_at"),
        hours_between(col("start_at"), col("end_at")).alias("hours"),
        "permanent",
        "prices_meanwhile",
    )


def find_rebrands(updates: DataFrame) -> DataFrame:
    """Find changes between non-empty brand names, ignoring case and leading or trailing spaces."""
    versions = records.station_versions(updates, "brand_name")
    versions = versions.toDF("forecourt_id", "rebranded_at", "new_brand")
    with_previous = with_lag_lead(
        versions, _STATION_KEY, "rebranded_at", {"old_brand": ("new_brand", -1)}
    )
    return with_previous.where(
        normalize_brand(col("old_brand")) != normalize_brand(col("new_brand"))
    )


def compute_rebrand_price_effect(
    reports: DataFrame, updates: DataFrame, period: timedelta = timedelta(days=14)
) -> DataFrame:
    """Compare a station's market-relative prices per fuel in the ``period`` before and after a rebrand."""
    rebrands = materialize(find_rebrands(updates), "rebrands")
    market_points = records.get_price_points(reports)
    station_points = records.get_price_points(
        join_on(reports, rebrands.select(*_STATION_KEY).distinct(), _STATION_KEY)
    )
    points = records.with_market_index(station_points, market_points).select(
        *SERIES_KEY,
        "price_timestamp",
        lit(1).alias("points"),
        col("price_index").cast("decimal(18,16)").alias("index_sum"),
    )
    points = materialize(points, "indexed-points")

    rebranded_at = col("rebranded_at")
    rebrand_keys = [
        "forecourt_id",
        "rebranded_at",
        "fuel_type_code",
        "old_brand",
        "new_brand",
    ]
    interval_bounds = {
        "before": {"start_at": rebranded_at - period, "end_at": rebranded_at},
        "after": {"start_at": rebranded_at, "end_at": rebranded_at + period},
    }
    rebrands_by_fuel = join_on(
        rebrands, points.select(*SERIES_KEY).distinct(), _STATION_KEY
    )
    intervals = unpivot_groups(rebrands_by_fuel, rebrand_keys, "side", interval_bounds)
    totals = sum_over_intervals(
        intervals, points, SERIES_KEY, "price_timestamp", ["points", "index_sum"]
    )

    metrics = {
        "points": col("points"),
        "index": col("index_sum").cast("double") / col("points"),
    }
    pivot_exprs = (
        F.max(when(col("side") == side, metric)).alias(f"{name}_{side}")
        for name, metric in metrics.items()
        for side in interval_bounds
    )
    effects = totals.where(col("points") > 0).groupBy(*rebrand_keys).agg(*pivot_exprs)
    return effects.dropna(subset=["points_before", "points_after"])
