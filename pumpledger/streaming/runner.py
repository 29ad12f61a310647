"""Run streaming jobs over all available data, resuming from the last checkpoint."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame

from pumpledger.folders import passing_folder
from pumpledger.sources.archive import DEFAULT_NUM_BATCHES, split_into_batches
from pumpledger.sources.tables import KeyedTable, Table

BatchHandler = Callable[[DataFrame, int], None]


def process_available_batches(
    stream: DataFrame,
    target: Table | KeyedTable,
    handler: BatchHandler,
    output_mode: str = "append",
) -> None:
    """Call ``handler`` with each unprocessed micro-batch and its batch ID, then stop.

    The checkpoint is stored with the ``target`` table. An interrupted batch is retried with the
    same rows and ID. Tables skip already committed IDs, which gives exactly-once semantics.
    """
    writer = stream.writeStream.foreachBatch(handler).trigger(availableNow=True)
    query = writer.start(
        outputMode=output_mode, checkpointLocation=target.checkpoint_folder()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


class StreamJob(ABC):
    """Base class for jobs that incrementally update the ``result`` table from a stream.

    These jobs accept arbitrarily late data, so a watermark could never evict streaming state.
    State is stored in tables instead, which lets a job resume with any number of executors.
    """

    result: Table | KeyedTable

    @abstractmethod
    def handle(self, batch_df: DataFrame, batch: int) -> None:
        """Process one micro-batch. Reprocessing the most recent batch is a no-op."""

    def run(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run."""
        process_available_batches(stream, self.result, self.handle)

    def read(self) -> DataFrame:
        """Read the result table."""
        return self.result.read()


class AppendJob(StreamJob):
    """Appends a stream's rows to a table."""

    def __init__(self, target: Table):
        self.result = target

    def handle(self, batch_df: DataFrame, batch: int) -> None:
        self.result.append(batch_df, batch)


def replay(
    run_job: Callable[..., None],
    *archived_dfs: DataFrame,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Backfill a job by replaying each archived table as a separate stream.

    Rows are replayed in batches, in their original order. ``run_job`` restarts for each batch.
    """
    spark = archived_dfs[0].sparkSession
    with passing_folder(spark, "inboxes") as temp_dir:
        staging_tables = [
            Table(spark, f"{temp_dir}/{index}", dict(df.dtypes))
            for index, df in enumerate(archived_dfs)
        ]
        for batch_dfs in zip(
            *(split_into_batches(df, num_batches) for df in archived_dfs)
        ):
            for table, df in zip(staging_tables, batch_dfs):
                table.append(df)
            run_job(*(table.follow() for table in staging_tables))
