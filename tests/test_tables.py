"""Tests for idempotent batch writes and atomic commits in stored tables."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, upper, when

from pumpledger.folders import materialize, passing_folder, get_checkpoint_dir
from pumpledger.operators.changes import compute_changes
from pumpledger.sources.periods import PeriodTable
from pumpledger.sources.tables import KeyedTable, Table
from pumpledger.streaming.ingest import DIGEST_COLUMN, append_new_rows
from pumpledger.streaming.runner import AppendJob
from tests.comparing import assert_rows_equal, create_df
from tests.interruptions import rows_in_opened_files

SCHEMA = {"key": "int", "value": "string"}


@pytest.fixture
def rows(spark):
    return lambda *records: create_df(spark, "key int, value string", records)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"), SCHEMA)


def test_unwritten_table_is_empty(table):
    assert table.last_batch() == -1
    assert table.read().dtypes == list(SCHEMA.items())
    assert table.read().isEmpty()


def test_append_skips_replayed_batch_and_rejects_older_batch(table, rows):
    table.append(rows((1, "a")), 0)
    table.append(rows((2, "b")), 1)
    table.append(rows((2, "b")), 1)
    assert_rows_equal(table.read(), [(1, "a"), (2, "b")])
    with pytest.raises(ValueError, match="older batch"):
        table.append(rows((3, "c")), 0)


def test_stream_rejects_existing_table_without_checkpoint(spark, tmp_path, table, rows):
    table.append(rows((1, "a")))
    with pytest.raises(FileNotFoundError, match="checkpoint is missing"):
        AppendJob(table).run(Table(spark, str(tmp_path / "source"), SCHEMA).follow())


def test_append_rejects_missing_schema_column(table, rows):
    with pytest.raises(ValueError, match="lack value"):
        table.append(rows((1, "a")).drop("value"))


def test_failed_replace_preserves_existing_rows(spark, table, rows):
    table.replace(rows((1, "a")))
    value = when(col("id") < 99, "fine").otherwise(raise_error("lost"))
    with pytest.raises(PySparkException, match="lost"):
        table.replace(
            spark.range(100).select(col("id").alias("key"), value.alias("value"))
        )
    assert_rows_equal(table.read(), [(1, "a")])


def test_stream_reads_original_appends_and_ignores_overwrites(
    spark, tmp_path, table, rows
):
    copy_job = AppendJob(Table(spark, str(tmp_path / "copy"), SCHEMA))
    table.append(rows((1, "a"), (1, "a")))
    copy_job.run(table.follow())
    table.append(rows((2, "b")))
    table.replace(table.read().withColumn("value", upper("value")))
    table.replace(table.read().distinct())
    table.append(rows((3, "c")))
    copy_job.run(table.follow())
    copy_job.run(table.follow())

    assert_rows_equal(table.read(), [(1, "A"), (2, "B"), (3, "c")])
    assert_rows_equal(copy_job.read(), [(1, "a"), (1, "a"), (2, "b"), (3, "c")])
    assert len(table.superseded_folders()) == 3


@pytest.mark.parametrize("max_parts", [2, 16])
def test_keyed_table_applies_inserts_updates_and_deletes(
    spark, tmp_path, rows, max_parts
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], max_parts=max_parts)
    states = [
        [(1, "a"), (2, "b"), (None, "n")],
        [(1, None), (None, "m")],
        [(2, "c"), (None, "m")],
    ]
    for batch_id, state in enumerate(states):
        table.apply(compute_changes(table.read(), rows(*state), table.key), batch_id)
        assert_rows_equal(table.read(), state)
        assert len(table.log.live_parts()) < max_parts
    assert_rows_equal(
        table.changes(2).select("key", "action"), [(1, "delete"), (2, "insert")]
    )


def test_deduplication_scans_only_days_in_batch(spark, tmp_path):
    schema = {"time": "timestamp_ntz", DIGEST_COLUMN: "binary"}
    input_ddl = "time timestamp_ntz"
    table = PeriodTable.by_time(spark, str(tmp_path), schema, "time")
    stored = [
        (None,),
        (datetime(1970, 1, 1),),
        *((datetime(2025, 1, n),) for n in range(1, 31)),
    ]
    new = [(datetime(2025, 1, 30, 12),), (datetime(2025, 1, 31),)]
    append_new_rows(table, create_df(spark, input_ddl, stored), 0)
    with rows_in_opened_files() as opened:
        append_new_rows(table, create_df(spark, input_ddl, stored[:2] + new + new), 1)
    assert len(opened) == 3
    assert_rows_equal(table.read().select("time"), stored + new)


def test_intermediate_data_is_written_to_checkpoint_dir(spark, rows):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file
        for file in materialize(rows((1, "a")), "kept").inputFiles()
    )
    with passing_folder(spark, "brief") as temp_dir:
        assert Path(temp_dir).parent == Path(checkpoint_dir)
    assert not Path(temp_dir).exists()
    assert Path(checkpoint_dir).exists()


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
