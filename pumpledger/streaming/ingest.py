"""Incrementally ingest landed CSV files into the bronze tables. Each run reads only new files."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sha2, struct, to_json, unhex

from pumpledger.operators.joins import join_on
from pumpledger.plans import bronze
from pumpledger.sources.csv_files import stream_landed_lines
from pumpledger.sources.landing import Landing, parse_postcodes, parse_prices
from pumpledger.sources.periods import PeriodTable
from pumpledger.sources.tables import Table
from pumpledger.streaming.runner import process_available_batches

DIGEST_COLUMN = "row_digest"


def append_new_rows(table: PeriodTable, df: DataFrame, batch: int) -> None:
    """Append distinct rows, deduplicating against the table's entire history.

    Duplicates share a timestamp, so only the partitions present in the batch are read, and only
    their 32-byte ``row_digest`` column. There is no streaming state to outgrow the executors.
    """
    table.append(get_new_rows(df, table.read_like(df)), batch)


def append_new_feed_rows(
    table: PeriodTable, feed: DataFrame, batch: int, *, strict: bool = False
) -> None:
    """Like ``append_new_rows``, but for raw feed rows whose columns are still strings.

    Partitions are selected from the timestamp column alone, before full rows are compared. Rows
    are cast as they are read, to avoid shuffling the much larger raw strings.
    """
    existing = table.read_like(bronze.typed_prices(feed))
    typed = bronze.typed_prices(feed.drop("landed_at"), strict=strict)
    table.append(get_new_rows(typed, existing), batch)


def get_new_rows(df: DataFrame, existing: DataFrame) -> DataFrame:
    """Add ``row_digest`` and return the distinct rows whose digest is not in ``existing``.

    Deduplication and the anti join both key on the digest, so they share a single shuffle.
    """
    row_json = to_json(struct("*"), {"timestampNTZFormat": "yyyyMMddHHmmssSSSSSS"})
    hashed = df.withColumn(DIGEST_COLUMN, unhex(sha2(row_json, 256)))
    return hashed.dropDuplicates([DIGEST_COLUMN]).join(
        existing.select(DIGEST_COLUMN), DIGEST_COLUMN, "left_anti"
    )


def append_new_events(table: PeriodTable, events: DataFrame, batch: int) -> DataFrame:
    """Like ``append_new_rows``, for rows too narrow to need a digest. Return the appended rows."""
    existing = table.read_like(events)
    table.append(
        join_on(events.distinct(), existing, events.columns, "left_anti"), batch
    )
    return table.read_batch(batch)


def ingest_prices(
    landing: Landing, table: PeriodTable, quarantine: Table, *, strict: bool = False
) -> None:
    """Cast, deduplicate and append rows from new price files, quarantining corrupt records."""

    def append_batch(lines: DataFrame, batch: int) -> None:
        feed = parse_prices(lines, partial(quarantine.append, batch=batch))
        append_new_feed_rows(table, feed, batch, strict=strict)

    process_available_batches(
        stream_landed_lines(table.spark, landing.prices), table, append_batch
    )


def ingest_raw_prices(landing: Landing, table: Table, quarantine: Table) -> None:
    """Append well-formed rows from new price files as strings, quarantining corrupt records."""

    def append_batch(lines: DataFrame, batch: int) -> None:
        table.append(
            parse_prices(lines, partial(quarantine.append, batch=batch)), batch
        )

    process_available_batches(
        stream_landed_lines(table.spark, landing.prices), table, append_batch
    )


def ingest_postcodes(landing: Landing, table: Table, quarantine: Table) -> None:
    """Append rows from new postcode files with an ingestion time, quarantining corrupt records."""

    def append_batch(lines: DataFrame, batch: int) -> None:
        postcodes = parse_postcodes(lines, partial(quarantine.append, batch=batch))
        table.append(bronze.postcodes_with_ingestion_time(postcodes), batch)

    process_available_batches(
        stream_landed_lines(table.spark, landing.postcodes), table, append_batch
    )


def ingest_fuel_types(landing: Landing, table: Table) -> None:
    """Sync the table with the fuel lookup files, writing a new batch only if they differ."""
    landed = landing.read_fuel_types(table.spark)
    if table.last_batch() < 0 or not _has_same_rows(landed, table.read()):
        table.replace(landed, table.last_batch() + 1)


def _has_same_rows(left: DataFrame, right: DataFrame) -> bool:
    signed = left.withColumn("_sign", lit(1)).union(right.withColumn("_sign", lit(-1)))
    count_diffs = signed.groupBy(*left.columns).agg(F.sum("_sign").alias("_surplus"))
    return count_diffs.where(col("_surplus") != 0).isEmpty()
