"""Approximate aggregations using fixed-size sketches that can be merged across tasks and days."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    count,
    date_add,
    explode,
    inline,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from pumpledger.functions import times
from pumpledger.functions.postcodes import postcode_area
from pumpledger.operators.medians import tally, weighted_count
from pumpledger.operators.reshape import unpivot_groups
from pumpledger.plans import records

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# A station sketch retains 2**13 hashes: exact up to that many stations, about 1.1% error beyond.
SKETCH_SIZE_LOG2 = 13


def estimate_price_quantiles(
    reports: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate price quantiles of valid reports per fuel, by month and over all time (null month)."""
    fuel = col("fuel_type_code")
    month = col("month_start")
    prices = records.filter_valid_reports(reports).withColumn(
        "month_start", times.month_start(col("price_timestamp"))
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    aggregated = prices.groupingSets([[fuel, month], [fuel]], fuel, month).agg(
        count("*").alias("reports"),
        percentile_approx("price", probabilities, QUANTILE_ACCURACY).alias("price"),
    )
    quantiles = inline(arrays_zip(lit(list(percentiles)).alias("pct"), "price"))
    return aggregated.select(fuel, month, "reports", quantiles).select(
        fuel, month, "pct", "reports", "price"
    )


def build_daily_station_sketches(reports: DataFrame) -> DataFrame:
    """Count ``reports`` and build a theta sketch of distinct ``stations`` per area and date.

    Unlike HyperLogLog, merged theta sketches give an estimate that depends only on the set of
    stations, not on row order or duplicates.
    """
    dated_reports = records.filter_dated_reports(reports).select(
        postcode_area(col("postcode")).alias("area"),
        times.day(col("price_timestamp")).alias("report_date"),
        "forecourt_id",
    )
    return (
        tally(dated_reports, *dated_reports.columns)
        .groupBy("area", "report_date")
        .agg(
            weighted_count().alias("reports"),
            theta_sketch_agg("forecourt_id", SKETCH_SIZE_LOG2).alias("stations"),
        )
    )


def estimate_rolling_station_counts(
    daily_sketches: DataFrame, days: int = 7
) -> DataFrame:
    """Estimate distinct stations over a trailing ``days`` window for each area and date with reports."""
    exploded = daily_sketches.withColumn("age", explode(lit(list(range(days)))))
    merged_sketch = theta_union_agg("stations", SKETCH_SIZE_LOG2)
    rolling_counts = exploded.groupBy(
        "area", date_add("report_date", "age").alias("report_date")
    ).agg(
        F.sum(when(col("age") == 0, col("reports"))).alias("reports"),
        theta_sketch_estimate(merged_sketch).alias(f"stations_{days}d"),
    )
    return rolling_counts.where(col("reports").isNotNull())


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Find each column's non-empty strings with a relative frequency of at least ``min_support``.

    The first pass uses ``2 / min_support`` counters per column to find a superset of the frequent
    values. The second pass counts only those candidates, so other values are never shuffled. The
    candidates are safe to broadcast because their number is bounded by the number of counters.
    """
    frequent_items = df.freqItems(list(columns), min_support / 2).toDF(*columns)
    column_groups = {name: {"column_value": col(name)} for name in columns}
    candidates = (
        unpivot_groups(frequent_items, [], "column_name", column_groups)
        .withColumn("column_value", explode("column_value"))
        .where(col("column_value") != "")
    )
    join_keys = ["column_name", "column_value"]
    return (
        unpivot_groups(df, [], "column_name", column_groups)
        .join(broadcast(candidates), join_keys, "left_semi")
        .groupBy(*join_keys)
        .agg(count("*").alias("estimated_rows"))
        .withColumn("total_rows", df.agg(count("*")).scalar())
        .where(col("estimated_rows") / col("total_rows") >= min_support)
    )
