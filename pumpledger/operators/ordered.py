"""Skew-resistant window operations over each key's time series.

A window partitioned by station would sort all rows of a high-volume station in a single task.
These operators split each key into hourly buckets and work in two passes:

1. within each key and hour, which resolves all rows except the first and last few;
2. across those boundary rows of each key, of which there are only a few per hour.

Interior rows stay in their hourly subpartition during the second pass, so the plan is linear,
with no join, sampling or second scan of the input. Timestamps must be non-null and, unless
stated otherwise, unique within a key.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    first,
    lag,
    last,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from pumpledger.functions.times import epoch_hours

_HOUR = "_hour"
_LANE = "_lane"
_HEAD = "_head"
_TAIL = "_tail"


def _with_hour(df: DataFrame, time_col: str) -> DataFrame:
    return df.withColumn(_HOUR, epoch_hours(col(time_col)))


def _boundary_flags(
    time_col: str, hour_window: WindowSpec, num_rows: int = 1
) -> dict[str, Column]:
    """Build flags marking the first and the last ``num_rows`` rows of each hour."""
    return {
        _HEAD: lag(time_col, num_rows).over(hour_window).isNull(),
        _TAIL: lead(time_col, num_rows).over(hour_window).isNull(),
    }


def _with_subpartition(df: DataFrame) -> DataFrame:
    """Add a subpartition key: null for boundary rows and the hour for interior rows."""
    return df.withColumn(_LANE, when(~(col(_HEAD) | col(_TAIL)), col(_HOUR)))


def _cumulative_frame(window: WindowSpec, end: int = Window.currentRow) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end)


def with_lag_lead(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    offsets: Mapping[str, tuple[str, int]],
) -> DataFrame:
    """Add values from other rows of the same key, like ``lag`` and ``lead``.

    ``offsets`` maps each new column to a source column and an offset: ``("price", -1)`` is the
    previous row's price. The value is null if the key has no row at that offset.
    """

    def shift(source_col: str, offset: int) -> Column:
        return lead(source_col, offset) if offset > 0 else lag(source_col, -offset)

    max_offset = max(abs(offset) for _, offset in offsets.values())
    hour_window = Window.partitionBy(*keys, _HOUR).orderBy(time_col)
    subpartition_window = Window.partitionBy(*keys, _LANE).orderBy(time_col)
    hourly_exprs, boundary_exprs = {}, {}
    for name, (source_col, offset) in offsets.items():
        shifted = shift(source_col, offset)
        is_boundary = col(_TAIL if offset > 0 else _HEAD)
        hourly_exprs[name] = shifted.over(hour_window)
        boundary_exprs[name] = when(
            is_boundary, shifted.over(subpartition_window)
        ).otherwise(col(name))
    hourly_df = _with_hour(df, time_col).withColumns(
        hourly_exprs | _boundary_flags(time_col, hour_window, max_offset)
    )
    return (
        _with_subpartition(hourly_df)
        .withColumns(boundary_exprs)
        .drop(_HOUR, _LANE, _HEAD, _TAIL)
    )


def with_running_values(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    *,
    then_by: Sequence[str] = (),
    add_up: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Replace columns with their running values per key, including the current row.

    Columns in ``add_up`` become cumulative sums, and those in ``carry`` are forward-filled.
    A third pass propagates the result of earlier hours from each hour's first row to the rest.

    Timestamps may repeat. Ties are broken by ``then_by`` and then by all other columns, so the
    order is deterministic across passes and task retries.
    """

    def accumulate(name: str, value: Column) -> Column:
        return F.sum(value) if name in add_up else last(value, ignorenulls=True)

    def merge_prior(name: str, prior_value: Column) -> Column:
        if name in add_up:
            return coalesce(name, lit(0)) + coalesce(prior_value, lit(0))
        return coalesce(name, prior_value)

    other_cols = [
        name for name in df.columns if name not in (*keys, time_col, *then_by)
    ]
    hour_window = Window.partitionBy(*keys, _HOUR).orderBy(
        time_col, *then_by, *other_cols
    )
    subpartition_window = Window.partitionBy(*keys, _LANE).orderBy(_HOUR, "_place")
    position_window = Window.partitionBy(*keys, _HOUR).orderBy("_place")
    hourly_exprs = {"_place": row_number().over(hour_window)}
    prior_exprs = {}
    final_exprs = {}
    for name in (*add_up, *carry):
        prior_col = f"_earlier_{name}"
        hour_result = when(col(_TAIL), col(name))
        hourly_exprs[name] = accumulate(name, col(name)).over(
            _cumulative_frame(hour_window)
        )
        prior_exprs[prior_col] = accumulate(name, hour_result).over(
            _cumulative_frame(subpartition_window, -1)
        )
        final_exprs[name] = merge_prior(
            name, first(prior_col).over(_cumulative_frame(position_window))
        )
    hourly_df = _with_hour(df, time_col).withColumns(
        hourly_exprs | _boundary_flags(time_col, hour_window)
    )
    cross_hour_df = _with_subpartition(hourly_df).withColumns(prior_exprs)
    return cross_hour_df.withColumns(final_exprs).select(*df.columns)


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
    aggregations: Mapping[str, Callable[[str], Column]] | None = None,
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``value_cols`` into one (gaps and islands).

    Each run has its keys and values, ``start_at``, ``end_at`` (the next run's start, or null) and
    ``following``, a struct of the next run's values. ``aggregations`` maps columns to functions
    that can re-aggregate their own partial results, such as ``F.sum`` or ``F.max``.
    """
    aggregations = aggregations or {}
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in aggregations.items()]
    state = col("_state")

    def has_changed(window: WindowSpec) -> Column:
        return ~state.eqNullSafe(lag(state).over(window))

    def get_next_segment(window: WindowSpec) -> Column:
        return lead(struct("start_at", state)).over(window)

    def collapse(
        segments_df: DataFrame, partition_col: str, window: WindowSpec
    ) -> DataFrame:
        numbered_df = segments_df.withColumn(
            "_run", count_if("_opens").over(_cumulative_frame(window))
        )
        return numbered_df.groupBy(*keys, partition_col, "_run").agg(
            F.min("start_at").alias("start_at"),
            first(state).alias("_state"),
            max_by("_next", "start_at").alias("_next"),
            *agg_exprs,
        )

    hour_window = Window.partitionBy(*keys, _HOUR).orderBy("start_at")
    subpartition_window = Window.partitionBy(*keys, _LANE).orderBy("start_at")
    segments_df = _with_hour(df, time_col).select(
        *keys,
        _HOUR,
        col(time_col).alias("start_at"),
        struct(*value_cols).alias("_state"),
        *aggregations,
    )
    segments_df = segments_df.withColumns(
        {"_opens": has_changed(hour_window), "_next": get_next_segment(hour_window)}
    )
    segments_df = collapse(segments_df, _HOUR, hour_window).withColumns(
        {_HEAD: col("_run") == 1, _TAIL: col("_next").isNull()}
    )
    segments_df = _with_subpartition(segments_df).withColumns(
        {
            "_opens": ~col(_HEAD) | has_changed(subpartition_window),
            "_next": coalesce("_next", get_next_segment(subpartition_window)),
        }
    )
    return collapse(segments_df, _LANE, subpartition_window).select(
        *keys,
        "start_at",
        col("_next.start_at").alias("end_at"),
        "_state.*",
        *aggregations,
        col("_next._state").alias("following"),
    )
