"""Incremental exact deduplication using stateful streaming, with no Python on the executors.

Each file is hashed once on ingestion. A streaming aggregation tracks the ID and locator (file path
and row index) of the surviving row per digest. State lives in RocksDB with no watermark, so
duplicates are detected however late they arrive. To guard against hash collisions, every digest
match is verified byte for byte against the survivor. Only these candidates' texts are shuffled.

Texts are compared after lowercasing A-Z, with null treated as empty. Among duplicates, the row with
the largest ``doc_id`` survives (null sorts lowest). Exactly one row survives even if IDs tie.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamReader

from pumpledger.folders import materialize, create_scratch_dir, escape_glob
from pumpledger.llm.frames import ascii_lower, broadcast_if_small, with_positional_names
from pumpledger.operators.joins import join_on
from pumpledger.schemas import to_ddl
from pumpledger.sources.tables import ANY_FILE_AGE, Table
from pumpledger.streaming.runner import process_available_batches

FILES_PER_BATCH = 20_000
HITS_PER_TASK = 256

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
    f"{_STATE_STORE}.unloadOnCommit": "true",
}
_LOCATOR = "struct<file:string,row:bigint>"


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest as lowercase hex."""
    return sha2(text, 256)


class DedupIndex:
    """Deduplication index for the Parquet file or directory ``source``.

    The index is persisted in ``index_dir``, which must be on shared storage. The source must be
    append-only: locators reference existing files, so those must not be modified or deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        index_dir: str,
        digest: Callable[[Column], Column] = sha256,
    ):
        parent, slash, name = source.rstrip("/").rpartition("/")
        # The streaming file source only accepts a single file if it is given as a glob pattern.
        self._pattern = f"{escape_glob(parent)}{slash}{{{escape_glob(name)}}}"
        self._schema = spark.read.parquet(self._pattern).schema
        self._spark = spark
        self._digest = digest
        row_schema = {
            "doc_id": self._schema["doc_id"].dataType.simpleString(),
            "locator": _LOCATOR,
        }
        state_schema = {
            "digest": "string",
            "keeper": f"struct<{to_ddl(row_schema)}>",
            "group_size": "bigint",
        }
        self._arrivals = Table(
            spark, f"{index_dir}/arrivals", row_schema | {"digest": "string"}
        )
        self._states = Table(spark, f"{index_dir}/states", state_schema)

    def update(self) -> None:
        """Ingest new source files, resuming any interrupted run."""
        reader = self._spark.readStream.options(
            maxFilesPerTrigger=FILES_PER_BATCH, **ANY_FILE_AGE
        )
        digest = self._digest(ascii_lower(col("text"))).alias("digest")
        arrivals = self._located(reader).select("doc_id", "locator", digest)
        process_available_batches(arrivals, self._arrivals, self._arrivals.append)

        states = _select_survivors(self._arrivals.follow(), "digest")
        with _temporary_conf(self._spark, _ROCKSDB_STATE_CONF):
            process_available_batches(
                states, self._states, self._log_states, output_mode="update"
            )

    def decisions(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` per indexed row."""
        return self._checked().select(
            "doc_id",
            col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (col("locator") == col("keeper.locator")).alias("kept"),
            "digest",
        )

    def kept_rows(self) -> DataFrame:
        """Return the source rows, excluding known duplicates."""
        duplicates = self._checked().where(col("locator") != col("keeper.locator"))
        duplicates = materialize(duplicates.select("locator"), "copies")
        df = self._located(self._spark.read)
        locator_hashes = _hash_locators(duplicates)
        unmatched = df.join(locator_hashes, _matches_locator_hash(), "left_anti")
        false_positives = df.join(
            locator_hashes, _matches_locator_hash(), "left_semi"
        ).join(duplicates, "locator", "left_anti")
        return (
            unmatched.unionByName(false_positives)
            .drop("locator")
            .toDF(*self._schema.names)
        )

    def _log_states(self, states: DataFrame, batch: int) -> None:
        """Append state updates idempotently.

        A replayed batch may already be logged, but must still execute so the state store commits.
        """
        if batch > self._states.last_batch():
            self._states.append(states, batch)
        else:
            states.write.format("noop").mode("append").save()

    def _located(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        df = reader.schema(self._schema).parquet(self._pattern)
        metadata = df.metadataColumn("_metadata")
        locator = struct(
            metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
        )
        positional_names = with_positional_names(df, "doc_id", "text").columns
        return df.select("*", locator).toDF(*positional_names, "locator")

    def _checked(self) -> DataFrame:
        """Return each indexed row with the survivor and size of its verified duplicate group."""
        latest = F.max(struct("group_size", "keeper")).alias("state")
        states = (
            self._states.read()
            .where(col("group_size") > 1)
            .groupBy("digest")
            .agg(latest)
        )
        df = join_on(self._arrivals.read(), states, ["digest"], "left")
        singleton_state = struct(
            lit(1).alias("group_size"), _survivor_struct().alias("keeper")
        )
        df = df.withColumn("state", coalesce("state", singleton_state))
        df = materialize(df.select("doc_id", "locator", "digest", "state.*"), "matches")

        collisions = materialize(
            self._false_hits(df.where(col("group_size") > 1)), "strays"
        )
        return df if collisions.isEmpty() else _resolve_hash_collisions(df, collisions)

    def _false_hits(self, candidates: DataFrame) -> DataFrame:
        """Return candidates whose normalised text differs from their survivor's, with that text.

        The join is salted to avoid skew from large groups: each survivor's text is replicated once
        per ``HITS_PER_TASK`` candidates.
        """
        texts = self._located(self._spark.read).join(
            _hash_locators(candidates), _matches_locator_hash(), "left_semi"
        )
        candidate_texts = candidates.join(texts.select("locator", "text"), "locator")
        candidate_texts = materialize(
            candidate_texts.withColumn("text", ascii_lower(col("text"))), "hits"
        )

        num_salts = ceil(col("group_size") / HITS_PER_TASK)
        is_survivor = col("locator") == col("keeper.locator")
        survivors = candidate_texts.where(is_survivor).select(
            "digest",
            col("text").alias("original"),
            explode(sequence(lit(0), num_salts - 1)).alias("salt"),
        )
        duplicates = candidate_texts.where(~is_survivor).withColumn(
            "salt", pmod(xxhash64("locator"), num_salts)
        )
        joined = duplicates.join(survivors.hint("merge"), ["digest", "salt"])
        collisions = joined.where(col("text") != col("original"))
        return collisions.select("doc_id", "locator", "digest", "text")


def index_files(spark: SparkSession, source: str) -> DedupIndex:
    """Build an up-to-date index of a Parquet file or directory, kept until the application ends."""
    index = DedupIndex(spark, source, create_scratch_dir(spark, "dedup"))
    index.update()
    return index


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping all columns. The input is staged as Parquet for streaming."""
    source = f"{create_scratch_dir(docs.sparkSession, 'documents')}/rows"
    with_positional_names(docs, "doc_id", "text").write.parquet(source)
    return index_files(docs.sparkSession, source).kept_rows().toDF(*docs.columns)


def _survivor_struct() -> Column:
    return struct("doc_id", "locator")


def _select_survivors(df: DataFrame, key_col: str) -> DataFrame:
    survivor = F.max(_survivor_struct()).alias("keeper")
    return df.groupBy(key_col).agg(count("*").alias("group_size"), survivor)


def _hash_locators(df: DataFrame) -> DataFrame:
    """Return 8-byte locator hashes, broadcast if small to prefilter the source with no shuffle."""
    return broadcast_if_small(df.select(xxhash64("locator").alias("spot")))


def _matches_locator_hash() -> Column:
    return xxhash64("locator") == col("spot")


def _resolve_hash_collisions(df: DataFrame, collisions: DataFrame) -> DataFrame:
    """Remove colliding rows from their digest groups and regroup them by full text."""
    collision_counts = collisions.groupBy("digest").agg(count("*").alias("lost"))
    verified = join_on(
        df.join(collisions, "locator", "left_anti"),
        collision_counts,
        ["digest"],
        "left",
    )
    verified = verified.withColumn("group_size", col("group_size") - zeroifnull("lost"))
    regrouped = join_on(collisions, _select_survivors(collisions, "text"), ["text"])
    return verified.drop("lost").unionByName(regrouped.drop("text"))


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config, since the state store has no per-query options."""
    previous_conf = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
