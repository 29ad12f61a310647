"""Temporal joins implemented by unioning both sides into a single timeline.

A join on the key with a time-range condition compares every pair of rows within a key. These
operators scale with the sum of the input sizes, not their product, and split hot keys by hour.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lead,
    lit,
    struct,
    when,
)

from pumpledger.functions.times import timestamp_literal
from pumpledger.operators.latest import greatest_per_key
from pumpledger.operators.ordered import with_running_values

_END_OF_TIME = "+100000-01-01"


def as_of_join(
    facts_df: DataFrame,
    versions_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    valid_from_col: str,
) -> DataFrame:
    """Join each fact to the latest version of its key at or before its ``time_col``.

    ``valid_from_col`` holds the time a version took effect and must be unique within a key. The
    added columns are null for facts that predate all versions.
    """
    value_cols = [
        name for name in versions_df.columns if name not in (*keys, valid_from_col)
    ]
    timeline_df = facts_df.withColumn("_is_fact", lit(True)).unionByName(
        versions_df.select(
            *keys,
            col(valid_from_col).alias(time_col),
            struct(*value_cols).alias("_version"),
            lit(False).alias("_is_fact"),
        ),
        allowMissingColumns=True,
    )
    filled_df = with_running_values(
        timeline_df, keys, time_col, then_by=["_is_fact"], carry=["_version"]
    )
    return filled_df.where("_is_fact").select(*facts_df.columns, "_version.*")


def sum_over_intervals(
    intervals_df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Sum ``sum_cols`` for each interval over its key's events in ``[start_at, end_at)``.

    Intervals must be distinct rows and may overlap; a null ``end_at`` is open-ended. Each sum is
    the running total at the end minus that at the start, so values should be integers or decimals.
    """
    end = coalesce("end_at", timestamp_literal(_END_OF_TIME))
    bounds = array(
        struct(col("start_at").alias(time_col), lit(False).alias("_is_end")),
        struct(end.alias(time_col), lit(True).alias("_is_end")),
    )
    interval_struct = struct(
        *(name for name in intervals_df.columns if name not in keys)
    )
    timeline_df = intervals_df.select(
        *keys, interval_struct.alias("_span"), inline(bounds)
    ).unionByName(
        events_df.select(*keys, time_col, *sum_cols), allowMissingColumns=True
    )
    timeline_df = timeline_df.withColumn("_is_event", col("_is_end").isNull())
    cumulative_df = with_running_values(
        timeline_df, keys, time_col, then_by=["_is_event"], add_up=sum_cols
    )
    is_end = col("_is_end")
    signed_totals = {
        name: when(is_end, col(name)).otherwise(-col(name)) for name in sum_cols
    }
    return (
        cumulative_df.where(~col("_is_event"))
        .select(*keys, "_span.*", "_is_end", *sum_cols)
        .groupBy(*intervals_df.columns)
        .agg(*(F.sum(total).alias(name) for name, total in signed_totals.items()))
    )


def snapshots(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    snapshot_times: Sequence[datetime],
) -> DataFrame:
    """Return each key's latest row at or before each snapshot time, which is added as ``as_of``.

    Ties resolve to the greatest row. Each row is assigned only to its earliest eligible snapshot,
    and the latest row is carried forward until superseded. This avoids replicating the input for
    every snapshot.
    """
    cutoffs = [
        timestamp_literal(timestamp) for timestamp in sorted(set(snapshot_times))
    ]
    first_snapshot_index = coalesce(
        *(when(col(time_col) <= cutoff, index) for index, cutoff in enumerate(cutoffs))
    )
    eligible_df = df.where(col(time_col) <= cutoffs[-1]).withColumn(
        "_first", first_snapshot_index
    )
    latest_df = greatest_per_key(eligible_df, [*keys, "_first"], [time_col])

    # Each window partition holds at most one row per snapshot.
    next_index = lead("_first", 1, len(cutoffs)).over(
        Window.partitionBy(*keys).orderBy("_first")
    )
    valid_cutoffs = F.slice(
        array(*cutoffs), col("_first") + 1, col("_replaced") - col("_first")
    )
    return latest_df.withColumn("_replaced", next_index).select(
        *df.columns, explode(valid_cutoffs).alias("as_of")
    )
