"""Parquet tables that are written in numbered batches.

Plain Parquet has no transactions, so each write goes to a staging directory and is committed by
renaming it to the batch ID. Batch writes are therefore atomic and idempotent, and committed files
are immutable::

    <table>/appends/0000000007/          the rows that batch 7 added
    <table>/snapshots/0000000005-000001/ all rows as of batch 5

A table supports only one writer at a time.
"""

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from pumpledger.folders import FileSystem, create_scratch_dir, escape_glob
from pumpledger.operators.changes import ACTION, BEFORE, DELETE, INSERT, UPDATE
from pumpledger.operators.joins import join_on
from pumpledger.schemas import Schema, to_ddl, omit_columns

BATCH_COLUMN = "batch"

# Tombstone action for a row that is now stored in another directory.
MOVED = "moved"

# By default, Spark's file streams skip files over a week older than the newest one.
ANY_FILE_AGE = {"maxFileAge": "36500d"}


class Part(NamedTuple):
    """A committed directory and the ID of the latest batch it contains."""

    batch: int
    folder: str


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that lets the optimizer prune the joins and unions around it."""
    return spark.createDataFrame([], to_ddl(schema)).limit(0)


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast columns to match ``schema``, raising ``ValueError`` if any are missing."""
    if missing_columns := omit_columns(schema, *df.columns):
        raise ValueError(f"the rows lack {', '.join(missing_columns)}")
    return df.to(StructType.fromDDL(to_ddl(schema)))


class Table:
    """A table that supports appends, overwrites, batch reads and streaming reads."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema):
        self.spark = spark
        self.path = path
        self.schema = dict(schema)
        self._files = FileSystem(spark, path)

    def checkpoint_folder(self) -> str:
        """Return the checkpoint location for the stream that writes this table.

        Raises if the table has batches but no checkpoint: the stream would reuse committed batch
        IDs, and its new batches would be ignored.
        """
        checkpoint_dir = f"{self.path}/checkpoint"
        if not self._files.exists(checkpoint_dir) and self.last_batch() >= 0:
            raise FileNotFoundError(
                f"{self.path} holds batches, but its checkpoint is missing"
            )
        return checkpoint_dir

    def live_parts(self) -> list[Part]:
        """Return the latest snapshot and subsequent appends, oldest first."""
        return self._parts("snapshots")[-1:] + self.recent_appends()

    def recent_appends(self) -> list[Part]:
        """Return the appends not yet covered by a snapshot, oldest first."""
        snapshot_batch = max(
            (part.batch for part in self._parts("snapshots")), default=-1
        )
        return [part for part in self._parts("appends") if part.batch > snapshot_batch]

    def superseded_folders(self) -> list[str]:
        """Return directories that ``read`` no longer needs. Deletion is left to a retention policy."""
        live_parts = self.live_parts()
        parts = self._parts("snapshots") + self._parts("appends")
        return [part.folder for part in parts if part not in live_parts]

    def last_batch(self) -> int:
        """Return the latest batch ID, or -1 if nothing has been written."""
        parts = self._parts("snapshots") + self._parts("appends")
        return max((part.batch for part in parts), default=-1)

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Append rows as ``batch``, by default the next ID. Committed batches are never rewritten."""
        last_batch = self.last_batch()
        batch = last_batch + 1 if batch is None else batch
        if batch < last_batch:
            raise ValueError(
                f"{self.path} is at batch {last_batch}, but the older batch {batch} arrived"
            )
        if batch > last_batch:
            self._files.publish(self._stage(df), self._append_folder(batch))

    def replace(self, df: DataFrame, batch: int | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself.

        Batch readers see the old rows until the write commits; streaming readers see no change.
        If ``batch`` is given and the table has already reached it, nothing is written.
        """
        if snapshot_dir := self._snapshot_folder(batch):
            self._files.publish(self._stage(df), snapshot_dir)

    def read(self) -> DataFrame:
        """Read all rows as of the time of this call."""
        return self.read_parts(self.live_parts())

    def read_batch(self, batch: int) -> DataFrame:
        """Read the rows appended by one batch."""
        return self.read_parts([Part(batch, self._append_folder(batch))])

    def read_parts(self, parts: Sequence[Part]) -> DataFrame:
        """Read the rows in the given committed directories."""
        if not parts:
            return create_empty_df(self.spark, self.schema)
        paths = (escape_glob(part.folder) for part in parts)
        return self.spark.read.schema(to_ddl(self.schema)).parquet(
            *paths, recursiveFileLookup=True
        )

    def follow(self) -> DataFrame:
        """Stream appended rows as originally written, ignoring later overwrites."""
        self._files.make_folder(f"{self.path}/appends")
        reader = self.spark.readStream.schema(to_ddl(self.schema))
        reader = reader.options(recursiveFileLookup=True, **ANY_FILE_AGE)
        return reader.parquet(f"{escape_glob(self.path)}/appends")

    def _append_folder(self, batch: int) -> str:
        return f"{self.path}/appends/{batch:010d}"

    def _snapshot_folder(self, batch: int | None) -> str | None:
        """Return the next snapshot's path, or None if the table has already reached ``batch``."""
        last_batch = self.last_batch()
        if batch is not None and batch <= last_batch:
            return None
        snapshots = self._parts("snapshots")
        revision = int(snapshots[-1].folder.rpartition("-")[2]) + 1 if snapshots else 0
        return (
            f"{self.path}/snapshots/{max(last_batch, batch or 0):010d}-{revision:06d}"
        )

    def _parts(self, part_type: str) -> list[Part]:
        parent_dir = f"{self.path}/{part_type}"
        names = self._files.names_in(parent_dir)
        return [
            Part(int(name.partition("-")[0]), f"{parent_dir}/{name}") for name in names
        ]

    def _stage(self, df: DataFrame) -> str:
        staging_dir = f"{self.path}/staging/{uuid.uuid4().hex}"
        self._write(df, staging_dir)
        return staging_dir

    def _write(self, df: DataFrame, output_dir: str) -> None:
        conform_to_schema(df, self.schema).write.parquet(output_dir)


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a log of inserts, updates and deletes.

    Write cost scales with a batch's changes, not the table size; reads pick the latest change per
    key. Once a read would merge ``max_parts`` directories, they are compacted into a snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        key: Sequence[str],
        *,
        max_parts: int = 16,
    ):
        self.schema = dict(schema)
        self.key = list(key)
        self._max_parts = max_parts
        metadata_schema = {
            ACTION: "string",
            BEFORE: f"struct<{to_ddl(omit_columns(schema, *key))}>",
            BATCH_COLUMN: "bigint",
        }
        self.log = self._open_log(spark, path, self.schema | metadata_schema)

    def checkpoint_folder(self) -> str:
        """Return the change log's checkpoint location. See ``Table.checkpoint_folder``."""
        return self.log.checkpoint_folder()

    def last_batch(self) -> int:
        """Return the latest batch ID, or -1 if nothing has been written."""
        return self.log.last_batch()

    def superseded_folders(self) -> list[str]:
        """Return superseded directories, except the last batch's changes, which a replay needs."""
        last_append_suffix = f"/appends/{self.last_batch():010d}"
        return [
            path
            for path in self.log.superseded_folders()
            if not path.endswith(last_append_suffix)
        ]

    def apply(self, changes_df: DataFrame, batch: int) -> None:
        """Write a batch of changes, at most one per key. Without an action column, rows are upserts."""
        self.log.append(self._marked(changes_df, batch), batch)
        if len(self.log.recent_appends()) + 1 >= self._max_parts:
            self.compact()

    def compact(self) -> None:
        """Compact all changes into one snapshot."""
        self.log.replace(self._settled(self.read()))

    def changes(self, batch: int) -> DataFrame:
        """Read the changes made by one batch."""
        return self.log.read_batch(batch).drop(BATCH_COLUMN)

    def read(self) -> DataFrame:
        """Read the latest row for each key, excluding deleted keys.

        Predicate pushdown and column pruning work on the result as they do for a plain table.
        """
        return self.current(self.log.live_parts())

    def current(self, parts: Sequence[Part]) -> DataFrame:
        """Read the current rows in the given log parts, which must contain all their revisions."""
        return self._unrevised(self._written(parts), self._revisions(parts))

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Read the current rows that match ``keys_df`` on the key columns it contains."""
        join_keys = [name for name in self.key if name in keys_df.columns]
        return join_on(
            self.read(), keys_df.select(*join_keys).distinct(), join_keys, "left_semi"
        )

    def _written(self, parts: Sequence[Part]) -> DataFrame:
        """Read every row version in the parts with its batch ID, including superseded versions."""
        upserts_df = self.log.read_parts(parts).where(~col(ACTION).isin(DELETE, MOVED))
        return upserts_df.drop(ACTION, BEFORE)

    def _revisions(self, parts: Sequence[Part]) -> DataFrame:
        oldest_batch = min((part.batch for part in parts), default=0)
        changes_df = self.log.read_parts(
            [part for part in parts if part.batch > oldest_batch]
        )
        revisions_df = changes_df.where(col(ACTION) != INSERT)
        return revisions_df.select(*self.key, col(BATCH_COLUMN).alias("_revised_in"))

    def _unrevised(self, df: DataFrame, revisions_df: DataFrame) -> DataFrame:
        is_outdated = col(BATCH_COLUMN) < col("_revised_in")
        return join_on(
            df, revisions_df, self.key, "left_anti", only_if=is_outdated
        ).drop(BATCH_COLUMN)

    def _open_log(self, spark: SparkSession, path: str, schema: Schema) -> Table:
        return Table(spark, path, schema)

    def _marked(self, changes_df: DataFrame, batch: int) -> DataFrame:
        null_before_image = lit(None).cast(self.log.schema[BEFORE])
        metadata_defaults = {
            ACTION: lit(UPDATE),
            BEFORE: null_before_image,
            BATCH_COLUMN: lit(batch),
        }
        return changes_df.withColumns(
            omit_columns(metadata_defaults, *changes_df.columns)
        )

    def _settled(self, df: DataFrame) -> DataFrame:
        return self._marked(df.withColumn(ACTION, lit(INSERT)), self.last_batch())


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back."""
    spark = df.sparkSession
    table = Table(spark, create_scratch_dir(spark, label), dict(df.dtypes))
    table.replace(df)
    return table.read()
