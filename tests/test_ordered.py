"""Test that hour-bucketed operators match a sequential scan of each key's full timeline."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    last,
    lead,
    lit,
    spark_partition_id,
)

from pumpledger.functions.times import timestamp_literal
from pumpledger.operators.ordered import (
    with_running_values,
    collapse_runs,
    with_lag_lead,
)
from pumpledger.operators.temporal import as_of_join, snapshots, sum_over_intervals
from tests.comparing import assert_rows_equal, create_df

RECORD_SCHEMA = "key int, time timestamp_ntz, value int"
START = datetime(1969, 12, 31, 20)


def generate_timelines(seed: int) -> dict[int | None, list[tuple]]:
    """Generate time-ordered rows per key, with gaps ranging from minutes to hours."""
    rng = random.Random(seed)
    timelines = defaultdict(list)
    for key in [None, *range(40)]:
        time = START
        max_gap_minutes = rng.choice([2, 10, 30, 60, 200])
        values = rng.choice([[1], [1] * 9 + [None], [1, 2, None]])
        for _ in range(rng.choice([1, 2, 5, 80])):
            time += timedelta(minutes=rng.randint(1, max_gap_minutes))
            timelines[key].append((key, time, rng.choice(values)))
    return timelines


def flatten_timelines(timelines: dict) -> list[tuple]:
    return [row for timeline in timelines.values() for row in timeline]


@pytest.fixture(scope="module")
def rows(spark):
    return create_df(spark, RECORD_SCHEMA, flatten_timelines(generate_timelines(1)))


@pytest.mark.parametrize("offsets", [[1], [-1], [-3, -2, -1, 1, 2, 3]])
def test_with_lag_lead_matches_window_functions(rows, offsets):
    window = Window.partitionBy("key").orderBy("time")
    col_offsets = {f"near_{i}": offset for i, offset in enumerate(offsets)}
    assert_rows_equal(
        with_lag_lead(
            rows,
            ["key"],
            "time",
            {name: ("value", n) for name, n in col_offsets.items()},
        ),
        rows.withColumns(
            {name: lead("value", n).over(window) for name, n in col_offsets.items()}
        ),
    )


def test_running_values_match_window_aggregates(rows):
    window = Window.partitionBy("key").orderBy("time")
    input_df = rows.withColumn("last", col("value"))
    running_cols = {
        "value": coalesce(F.sum("value").over(window), lit(0)),
        "last": last("last", ignorenulls=True).over(window),
    }
    assert_rows_equal(
        with_running_values(
            input_df, ["key"], "time", add_up=["value"], carry=["last"]
        ),
        input_df.withColumns(running_cols),
    )


def test_running_values_break_timestamp_ties_by_column_values(rows):
    tied_df = rows.withColumn("value", explode(lit([3, 1, 2, 2, 5]))).repartition(5)
    window = Window.partitionBy("key").orderBy("time", "value")
    cumsum = F.sum("value").over(window.rowsBetween(Window.unboundedPreceding, 0))
    assert_rows_equal(
        with_running_values(tied_df, ["key"], "time", add_up=["value"]),
        tied_df.withColumn("value", cumsum),
    )


def test_collapse_runs_merges_across_hour_buckets(rows):
    expected = []
    for key, timeline in generate_timelines(1).items():
        runs = [list(run) for _, run in groupby(timeline, lambda row: row[2])]
        for run, next_run in zip(runs, [*runs[1:], None]):
            end, next_state = (
                (next_run[0][1], {"value": next_run[0][2]})
                if next_run
                else (None, None)
            )
            expected.append((key, run[0][1], end, run[0][2], len(run), next_state))
    input_df = rows.withColumn("size", lit(1))
    assert_rows_equal(
        collapse_runs(input_df, ["key"], "time", ["value"], {"size": F.sum}), expected
    )


def test_skewed_key_is_distributed_across_partitions(spark):
    time = timestamp_literal(START) + lit(timedelta(seconds=10)) * col("id")
    skewed_df = spark.range(200_000).select(lit(1).alias("key"), time.alias("time"))
    result_df = with_lag_lead(skewed_df, ["key"], "time", {"next": ("time", 1)})
    sizes_df = result_df.groupBy(spark_partition_id()).agg(count("next").alias("size"))
    max_size, total = sizes_df.agg(F.max("size"), F.sum("size")).first()
    assert total == 199_999
    assert max_size < total / 3


def test_as_of_join_matches_latest_version_at_or_before_each_fact(spark, rows):
    versions = generate_timelines(2)
    expected = [
        (
            key,
            time,
            value,
            next((v for _, since, v in versions[key][::-1] if since <= time), None),
        )
        for key, time, value in flatten_timelines(generate_timelines(1))
    ]
    versions_df = create_df(
        spark, "key int, since timestamp_ntz, state int", flatten_timelines(versions)
    )
    assert_rows_equal(as_of_join(rows, versions_df, ["key"], "time", "since"), expected)
    duplicated_df = rows.union(rows).union(rows)
    assert_rows_equal(
        as_of_join(duplicated_df, versions_df, ["key"], "time", "since"), expected * 3
    )


def test_sum_over_intervals_includes_start_and_excludes_end(spark, rows):
    rng = random.Random(3)
    timelines = generate_timelines(1)
    intervals = {(99, START, None)}
    for key, timeline in timelines.items():
        for _ in range(4):
            start, end = sorted(rng.choice(timeline)[1] for _ in range(2))
            intervals.add((key, start, rng.choice([end, end, None])))

    def sum_interval(key, start, end):
        return sum(
            v or 0
            for _, time, v in timelines[key]
            if start <= time < (end or datetime.max)
        )

    expected = [(*interval, sum_interval(*interval)) for interval in intervals]
    intervals_df = create_df(
        spark, "key int, start_at timestamp_ntz, end_at timestamp_ntz", intervals
    )
    assert_rows_equal(
        sum_over_intervals(intervals_df, rows, ["key"], "time", ["value"]), expected
    )


def test_snapshots_return_latest_row_per_key_as_of_each_time(rows):
    snapshot_times = [
        START + timedelta(minutes=minutes) for minutes in (600, 0, 5, 60, 61)
    ]
    expected = [
        (*history[-1], snapshot_time)
        for timeline in generate_timelines(1).values()
        for snapshot_time in snapshot_times
        if (history := [row for row in timeline if row[1] <= snapshot_time])
    ]
    assert_rows_equal(snapshots(rows, ["key"], "time", snapshot_times), expected)
