"""Helpers for tracking a job's reads and shuffles and simulating a crash after each write."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest.mock import patch
from uuid import uuid4

import pyarrow.parquet as pq
from pyspark.sql import DataFrameReader, SparkSession

from pumpledger.folders import FileSystem

_INTERRUPT_MESSAGE = "stopped by the test"


def run_with_write_interruptions(run_job: Callable[[], None]) -> int:
    """Interrupt a job after each write, restart it until done, and return the interruption count.

    A job that repeats a write on every restart never completes, which fails the test.
    """
    original_publish = FileSystem.publish

    def publish_and_interrupt(
        fs: FileSystem, staging_path: str, target_path: str
    ) -> None:
        original_publish(fs, staging_path, target_path)
        raise InterruptedError(_INTERRUPT_MESSAGE)

    with patch.object(FileSystem, "publish", publish_and_interrupt):
        for num_interruptions in range(20):
            try:
                run_job()
                return num_interruptions
            except Exception as error:
                if _INTERRUPT_MESSAGE not in str(error):
                    raise
    raise AssertionError("the job makes no progress")


@contextmanager
def rows_in_opened_files() -> Iterator[dict[str, int]]:
    """Record the row count of each Parquet input file of DataFrames created in this context."""
    original_read = DataFrameReader.parquet
    row_counts = {}

    def read_and_record(reader: DataFrameReader, *paths: str, **options):
        df = original_read(reader, *paths, **options)
        row_counts.update(
            {file: pq.read_metadata(file).num_rows for file in df.inputFiles()}
        )
        return df

    with patch.object(DataFrameReader, "parquet", read_and_record):
        yield row_counts


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of shuffle records written by the Spark jobs that ``action`` triggers."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )
