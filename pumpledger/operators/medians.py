"""Exact medians that avoid collecting all rows of a group in one partition.

Rows are first aggregated into a frequency table, which spreads a skewed group across the cluster.
Prices have low cardinality, so ``weighted_median`` can use that table directly. Durations have
high cardinality, so ``median_by_bands`` uses a histogram to locate the median first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    floor,
    lit,
    percentile,
    try_divide,
    when,
)

from pumpledger.operators.joins import join_on

WEIGHT = "weight"


def tally(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Build a frequency table of the columns, with each combination's row count as ``weight``."""
    return df.groupBy(*columns).agg(count("*").alias(WEIGHT))


def weighted_count(condition: Column | None = None) -> Column:
    """Sum the weights of a frequency table, optionally only where ``condition`` is true."""
    weight = col(WEIGHT) if condition is None else when(condition, col(WEIGHT))
    return coalesce(F.sum(weight), lit(0))


def weighted_median(value: Column) -> Column:
    """Compute the weighted median of non-null values, averaging the middle two for even counts."""
    return percentile(value.cast("double"), 0.5, col(WEIGHT))


def weighted_mean(value: Column) -> Column:
    """Compute the weighted mean of the non-null values in a frequency table."""
    total = F.sum(value * col(WEIGHT)).cast("double")
    return try_divide(total, weighted_count(value.isNotNull()))


def count_and_median(
    counts_df: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Aggregate a frequency table to ``count`` (including nulls) and ``median_<value>`` per key."""
    return counts_df.groupBy(*keys).agg(
        weighted_count().alias("count"),
        weighted_median(col(value)).alias(f"median_{value}"),
    )


def median_by_bands(
    df: DataFrame, keys: Sequence[str], value: str, width: float
) -> DataFrame:
    """Compute the exact ``median_<value>`` per key, regardless of cardinality.

    A histogram with bins of the given width identifies the one or two bins containing the median,
    and only their values are ranked. Keys with only null values are omitted.
    """
    weight = col(WEIGHT)
    count_below = col("_below")
    midpoint = col("_total") / 2
    contains_median = (count_below <= midpoint) & (count_below + weight >= midpoint)

    binned_df = df.where(col(value).isNotNull()).withColumn(
        "_band", floor(col(value) / width)
    )
    key_window = Window.partitionBy(*keys)
    histogram_df = tally(binned_df, *keys, "_band").withColumns(
        {
            "_total": F.sum(weight).over(key_window),
            "_below": F.sum(weight).over(key_window.orderBy("_band")) - weight,
        }
    )
    candidates_df = join_on(
        binned_df, histogram_df.where(contains_median).drop(WEIGHT), [*keys, "_band"]
    )
    bin_window = Window.partitionBy(*keys, "_band").orderBy(value)
    ranked_df = tally(
        candidates_df, *keys, "_band", "_total", "_below", value
    ).withColumn("_below", count_below + F.sum(weight).over(bin_window) - weight)
    return (
        ranked_df.where(contains_median)
        .groupBy(*keys)
        .agg(avg(value).alias(f"median_{value}"))
    )
