"""Audits of the keyed price reports: late arrivals, conflicts, staleness and outliers."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    get,
    greatest,
    least,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from pumpledger.folders import materialize
from pumpledger.operators.joins import join_on
from pumpledger.operators.ordered import with_lag_lead
from pumpledger.plans import records
from pumpledger.schemas import SERIES_KEY


def late_arrival_profile(reports: DataFrame) -> DataFrame:
    """Count new price versions per delivery, and those that arrived after a newer version."""
    event_time = col("price_timestamp")
    report_counts = reports.groupBy(*SERIES_KEY, event_time, "landed_at").count()
    first_landed = F.min("landed_at").over(Window.partitionBy(*SERIES_KEY, event_time))
    is_new = event_time.isNotNull() & (col("landed_at") == first_landed)
    report_counts = materialize(
        report_counts.withColumn("is_new", is_new), "sent-versions"
    )
    new_versions = report_counts.where("is_new")

    # Both windows process one row per delivery, regardless of how many reports the series has.
    window = Window.partitionBy(*SERIES_KEY).orderBy("landed_at")
    high_watermark = F.max("newest").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    watermarks = (
        new_versions.groupBy(*SERIES_KEY, "landed_at")
        .agg(F.min(event_time).alias("oldest"), F.max(event_time).alias("newest"))
        .withColumn("frontier", high_watermark)
        .where(col("oldest") < col("frontier"))
    )
    is_late = col("is_new") & (event_time < col("frontier"))
    return (
        join_on(report_counts, watermarks, [*SERIES_KEY, "landed_at"], "left")
        .groupBy("landed_at")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(event_time.isNull(), col("count")).otherwise(0)).alias(
                "undated"
            ),
            count_if("is_new").alias("new_versions"),
            count_if(is_late).alias("late_versions"),
            F.min(when(is_late, event_time)).alias("oldest_late"),
        )
    )


def sequence_conflicts(reports: DataFrame) -> DataFrame:
    """Find versions with conflicting prices and flag where the history discards the last one sent.

    The history keeps the highest price, while the provider presumably intended the last one sent.
    """
    version_keys = [*SERIES_KEY, "price_timestamp"]
    price_counts = (
        records.filter_dated_reports(reports)
        .groupBy(*version_keys, "price")
        .agg(F.count("*").alias("rows"), F.max("landed_at").alias("landed_at"))
    )
    versions = price_counts.groupBy(*version_keys).agg(
        F.sum("rows").alias("row_count"),
        F.count("*").alias("price_count"),
        F.max("price").alias("kept_price"),
        F.max(struct("landed_at", "price"))["price"].alias("last_sent_price"),
    )
    is_overridden = ~col("kept_price").eqNullSafe(col("last_sent_price"))
    return versions.where(col("price_count") > 1).withColumn("overruled", is_overridden)


def find_stale_prices(
    reports: DataFrame, updates: DataFrame, max_age: timedelta = timedelta(days=14)
) -> DataFrame:
    """Find open stations' current prices older than ``max_age`` as of the latest delivery."""
    age = records.get_latest_delivery_time(reports) - col("price_timestamp")
    stale = (
        records.get_current_prices(reports)
        .withColumn("age", age)
        .where(col("age") > max_age)
    )
    stations = records.get_open_stations(updates, "trading_name", "brand_name")
    return stale.join(stations, "forecourt_id").select(
        *SERIES_KEY,
        "trading_name",
        "brand_name",
        "price",
        col("price_timestamp").alias("last_update"),
        col("age").cast("interval day").cast("bigint").alias("age_days"),
    )


def find_price_outliers(
    reports: DataFrame, half_window: int = 3, tolerance: int = 15
) -> DataFrame:
    """Find price points more than ``tolerance`` pence from the median of their neighbours.

    The rolling median uses up to ``half_window`` points on each side. Points with fewer than
    ``half_window`` neighbours in total are never flagged.
    """
    offsets = [offset for offset in range(-half_window, half_window + 1) if offset]
    shifts = {f"near_{i}": ("price", offset) for i, offset in enumerate(offsets)}
    points = with_lag_lead(
        records.get_price_points(reports), SERIES_KEY, "price_timestamp", shifts
    )

    # The median lies between the min and max, so most points can be filtered out without sorting.
    price = col("price")
    nearby = col("nearby")
    count = col("neighbours")
    max_deviation = greatest(price - least(*shifts), greatest(*shifts) - price)
    candidates = (
        points.where(max_deviation > tolerance)
        .withColumn("nearby", sort_array(array_compact(array(*shifts))))
        .withColumn("neighbours", size(nearby))
    )
    lower = get(nearby, shiftright(count - 1, 1))
    upper = get(nearby, shiftright(count, 1))
    median = (lower + upper) / 2
    return candidates.where(
        (count >= half_window) & (F.abs(price - median) > tolerance)
    ).select(
        *SERIES_KEY,
        "price_timestamp",
        "price",
        "neighbours",
        median.cast("double").alias("neighbour_median"),
        (price - median).cast("double").alias("deviation"),
    )
