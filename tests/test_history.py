"""Test that stored SCD Type 2 history is independent of record order, batching and duplicates."""

from collections import defaultdict
from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as some
from pyspark.sql.functions import col, spark_partition_id

from pumpledger.folders import create_scratch_dir
from pumpledger.operators import sieve, traffic
from pumpledger.operators.history import History, Retraction
from pumpledger.schemas import VALIDITY_FIELDS
from pumpledger.streaming.history_table import HistoryTable
from tests.comparing import assert_rows_equal, create_df
from tests.interruptions import rows_in_opened_files, count_shuffled_rows
from tests.test_plans import settings as session_settings

HISTORY = History(keys=["key"], time="time", values=["value"])
RECORD_SCHEMA = "key int, time timestamp_ntz, value int"


def timestamp_at(minutes: int) -> datetime:
    return datetime(2025, 1, 1) + timedelta(minutes=minutes)


def create_history_table(spark, **options) -> HistoryTable:
    schema = {"key": "int", **VALIDITY_FIELDS, "value": "int"}
    return HistoryTable(
        spark, create_scratch_dir(spark, "history"), schema, HISTORY, **options
    )


def compute_expected_versions(records: list[tuple]) -> list[tuple]:
    timelines = defaultdict(lambda: defaultdict(list))
    for key, timestamp, value in records:
        if timestamp is not None:
            timelines[key][timestamp].append(value)
    return [
        (
            key,
            start,
            end,
            max((v for v in timeline[start] if v is not None), default=None),
        )
        for key, timeline in timelines.items()
        for start, end in zip(sorted(timeline), [*sorted(timeline)[1:], None])
    ]


@settings(max_examples=3, deadline=None, derandomize=True, database=None)
@given(rng=some.randoms(use_true_random=True))
def test_incremental_merges_match_full_rebuild(spark, rng):
    timestamps = [None, *(timestamp_at(20 * step) for step in range(12))]
    timestamps += [
        timestamp_at(days * 24 * 60)
        for days in (-20_000, -900, -100, -17, -16, 10, 11, 27, 200)
    ]
    keys, values = [None, *range(50)], [None, 1, 2, 3]
    table = create_history_table(spark, max_parts=3)
    all_records = []
    for batch_id in range(4):
        batch_size = rng.choice([0, 40, 200])
        records = [
            tuple(map(rng.choice, (keys, timestamps, values)))
            for _ in range(batch_size)
        ]
        table.merge(create_df(spark, RECORD_SCHEMA, records), batch_id)
        all_records += records
    assert_rows_equal(table.read(), compute_expected_versions(all_records))
    assert_rows_equal(
        table.read(), HISTORY.build(create_df(spark, RECORD_SCHEMA, all_records))
    )


def test_merge_writes_only_changed_versions(spark):
    table = create_history_table(spark)
    initial_records = [
        (1, timestamp_at(0), 1),
        (1, timestamp_at(100), 1),
        (1, timestamp_at(300), 1),
        (1, timestamp_at(400), 5),
        (2, timestamp_at(0), 1),
    ]
    updates_df = create_df(
        spark,
        RECORD_SCHEMA,
        [
            (1, timestamp_at(200), 7),
            (1, timestamp_at(300), 2),
            (1, timestamp_at(400), 4),
            (2, timestamp_at(0), 1),
        ],
    )
    table.merge(create_df(spark, RECORD_SCHEMA, initial_records), 0)
    table.merge(updates_df, 1)
    assert_rows_equal(
        table.changes(1).select("action", "start_at", "end_at", "value", "before.*"),
        [
            ("close", timestamp_at(100), timestamp_at(200), 1, timestamp_at(300), 1),
            ("insert", timestamp_at(200), timestamp_at(300), 7, None, None),
            ("update", timestamp_at(300), timestamp_at(400), 2, timestamp_at(400), 1),
        ],
    )
    table.merge(updates_df, 2)
    assert table.changes(2).isEmpty()


def test_retracted_versions_are_replaced_or_deleted(spark):
    table = create_history_table(spark)
    initial_records = [
        (1, timestamp_at(0), 1),
        (1, timestamp_at(10), 9),
        (1, timestamp_at(20), 9),
    ]
    initial_records += [
        (2, timestamp_at(0), 1),
        (2, timestamp_at(9), 1),
        (3, timestamp_at(0), 1),
    ]
    retracted = [
        (1, timestamp_at(10)),
        (1, timestamp_at(20)),
        (2, timestamp_at(9)),
        (3, timestamp_at(0)),
        (4, timestamp_at(0)),
    ]
    table.merge(create_df(spark, RECORD_SCHEMA, initial_records), 0)
    retraction = Retraction(
        create_df(spark, RECORD_SCHEMA, retracted),
        create_df(spark, RECORD_SCHEMA, [(1, timestamp_at(20), 2)]),
    )
    table.merge(create_df(spark, RECORD_SCHEMA, []), 1, retraction)
    remaining = [
        (1, timestamp_at(0), timestamp_at(20), 1),
        (1, timestamp_at(20), None, 2),
        (2, timestamp_at(0), None, 1),
    ]
    assert_rows_equal(table.read(), remaining)

    table.merge(create_df(spark, RECORD_SCHEMA, [(3, timestamp_at(0), None)]), 2)
    assert_rows_equal(table.read(), [*remaining, (3, timestamp_at(0), None, None)])


def test_merge_with_very_late_record_scans_small_fraction_of_history(spark):
    def generate_daily_rows(days):
        return [
            (key, timestamp_at(day * 24 * 60), 1) for key in range(20) for day in days
        ]

    table = create_history_table(spark)
    initial_records = generate_daily_rows(range(1000))
    new_records = generate_daily_rows([990, 1000]) + [(7, datetime(1970, 1, 1), 1)]
    table.merge(create_df(spark, RECORD_SCHEMA, initial_records), 0)
    table.compact()
    with rows_in_opened_files() as scanned_rows:
        table.merge(create_df(spark, RECORD_SCHEMA, new_records), 1)
        table.compact()
        assert table.read_open().count() == 20
    assert sum(scanned_rows.values()) < 0.04 * len(initial_records)
    assert_rows_equal(
        table.read(), compute_expected_versions(initial_records + new_records)
    )
    assert table.changes(1).where(col("action") == "insert").count() == 21


def create_daily_records(spark, days):
    return create_df(
        spark,
        RECORD_SCHEMA,
        [(key, timestamp_at(day * 24 * 60), 1) for key in range(50) for day in days],
    )


def test_merge_shuffles_new_records_once_and_skips_unaffected_versions(
    spark, monkeypatch
):
    table = create_history_table(spark)
    table.merge(create_daily_records(spark, range(40)), 0)
    new_records = [
        (key, timestamp_at(40 * 24 * 60 + minute), 2)
        for key in range(50)
        for minute in range(60)
    ]
    monkeypatch.setattr(table, "apply", lambda changes, _: changes.collect())
    shuffled_rows = count_shuffled_rows(
        spark, lambda: table.merge(create_df(spark, RECORD_SCHEMA, new_records), 1)
    )
    assert len(new_records) <= shuffled_rows < 1.5 * len(new_records)


def test_hot_keys_and_filter_slot_collisions_do_not_affect_versions(spark, monkeypatch):
    monkeypatch.setattr(traffic, "QUIET_ROWS", 50)
    monkeypatch.setattr(sieve, "SLOTS", 2)
    records = [(None, timestamp_at(17 * step), step % 3) for step in range(300)]
    records += [
        (step % 7, timestamp_at((step - 70) * 3001), step % 5) for step in range(140)
    ]
    records += [(key, timestamp, 2) for key, timestamp, _ in records[::4]]
    table = create_history_table(spark)
    for batch_id in range(3):
        table.merge(create_df(spark, RECORD_SCHEMA, records[batch_id::3]), batch_id)
    assert_rows_equal(table.read(), compute_expected_versions(records))


def test_hot_key_is_split_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(traffic, "QUIET_ROWS", 500)
    records_df = create_df(
        spark,
        RECORD_SCHEMA,
        [(int(n % 10 == 0), timestamp_at(n), 1) for n in range(3000)],
    )
    versions_df = traffic.SkewProfile(records_df, ["key"]).route(
        records_df, HISTORY.build
    )
    assignments = versions_df.select(
        "key", spark_partition_id().alias("task"), "end_at"
    ).collect()
    assert len({row.task for row in assignments if row.key == 0}) > 4
    assert len({row.task for row in assignments if row.key == 1}) == 1


def test_day_bitmask_wraps_modulo_64(spark):
    spans = [
        (start_day, days)
        for start_day in (-70, -1, 0, 60, 63)
        for days in (1, 2, 10, 63, 64, 500)
    ]
    epoch = datetime(1970, 1, 1, 12)
    rows = [
        (epoch + timedelta(start_day), epoch + timedelta(start_day + n - 1))
        for start_day, n in spans
    ]
    bitmask = sieve.day_bitmask(col("first"), col("last"))
    actual = (
        create_df(spark, "first timestamp_ntz, last timestamp_ntz", rows)
        .select(bitmask)
        .collect()
    )
    expected = [
        sum({1 << (start_day + day) % 64 for day in range(days)})
        for start_day, days in spans
    ]
    assert [bits % 2**64 for (bits,) in actual] == expected


def test_read_shuffles_only_updated_versions(spark):
    table, rows = create_history_table(spark), []
    table.merge(create_daily_records(spark, range(40)), 0)
    table.merge(create_daily_records(spark, [40]), 1)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffled_rows = count_shuffled_rows(
            spark, lambda: rows.extend(table.read().collect())
        )
    assert len(rows) == 50 * 41
    assert shuffled_rows < len(rows) / 5


def test_apply_does_not_shuffle_and_compaction_merges_files(spark):
    table = create_history_table(spark)
    versions = [
        (key, timestamp_at(0), timestamp_at(key + 1), 1, "insert") for key in range(200)
    ]
    schema = "key int, start_at timestamp_ntz, end_at timestamp_ntz, value int, action string"
    assert (
        count_shuffled_rows(
            spark, lambda: table.apply(create_df(spark, schema, versions), 0)
        )
        == 0
    )
    table.compact()
    assert len(table.read().inputFiles()) == 1
    assert_rows_equal(table.read(), [version[:-1] for version in versions])


def test_initial_load_shuffles_records_once(spark):
    table = create_history_table(spark)
    records_df = create_daily_records(spark, range(40))
    assert (
        count_shuffled_rows(spark, lambda: table.merge(records_df, 0))
        < 1.5 * records_df.count()
    )
    assert_rows_equal(table.read(), HISTORY.build(records_df))


def test_late_records_for_hot_key_fetch_only_adjacent_versions(spark, monkeypatch):
    monkeypatch.setattr(traffic, "QUIET_ROWS", 500)
    initial_records = [(1, timestamp_at(minute), 1) for minute in range(3 * 24 * 60)]
    late_records = [
        (1, timestamp_at(minute + offset), 2)
        for minute in range(0, 4000, 700)
        for offset in (0, 19.5)
    ]
    table = create_history_table(spark)
    table.merge(create_df(spark, RECORD_SCHEMA, initial_records), 0)
    assert (
        count_shuffled_rows(
            spark, lambda: table.merge(create_df(spark, RECORD_SCHEMA, late_records), 1)
        )
        < len(initial_records) / 3
    )
    assert_rows_equal(
        table.read(), compute_expected_versions(initial_records + late_records)
    )
