"""Lossless CSV reading and writing, with columns resolved by each file's own header.

Spark applies one schema to all files by position, so a reordered download would put prices under
the wrong fuel, and it lets one unclosed quote consume the rest of a file. This module first makes
a quick pass over the lines to find each file's header and check its structure. Files are then
scanned in groups with the same layout, and no line is silently dropped: it is parsed, is
quarantined, or fails the job with its file name. A large file is split across tasks unless it is
compressed or one of its lines ends inside an open quote.
"""

import csv
import time
import uuid
from collections.abc import Callable, Iterable
from functools import cache, reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    get,
    isnull,
    left,
    length,
    lit,
    monotonically_increasing_id,
    rtrim,
    size,
    struct,
    substring_index,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from pumpledger.folders import FileSystem, materialize, escape_glob
from pumpledger.functions.parsing import parse_decimal
from pumpledger.functions.times import epoch_micros, from_epoch_micros, to_utc
from pumpledger.schemas import CORRUPT_RECORDS, TIMESTAMP, TEXT, Schema, to_ddl
from pumpledger.sources import csv_lines
from pumpledger.sources.tables import ANY_FILE_AGE, create_empty_df

# RFC 4180: quotes are escaped by doubling; backslashes and surrounding whitespace are literal.
_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# A file with multiline values is read by a single task, so keep output files small.
_WRITE_OPTIONS = _DIALECT | {"quoteAll": True, "maxRecordsPerFile": 200_000}

# Files are assigned to tasks by size on disk. Keep them small so decompressed rows fit in memory.
_GZIP_OPTIONS = _WRITE_OPTIONS | {"compression": "gzip", "maxRecordsPerFile": 25_000}

# Limits the file names one batch holds in memory. Remaining files go to later batches.
FILES_PER_BATCH = 20_000

UNREADABLE_HEADER = "unreadable_header"

_DELIVERY_PARTITION_COLUMN = "landed_micros"

# Callback that receives rejected lines, with the ``CORRUPT_RECORDS`` schema.
QuarantineHandler = Callable[[DataFrame], None]


class _FileGroup(NamedTuple):
    """Files with the same header and parsing flags. If ``is_regular``, every line is a valid record."""

    header: str
    is_regular: bool
    has_open_quote: bool
    files: list[str]

    @property
    def titles(self) -> list[str]:
        """The column names, or an empty list if the header could not be parsed."""
        return next(csv.reader([self.header]))


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame to ``path`` as CSV files with headers, replacing the previous export.

    The new version is staged first, so a failed write leaves the published one intact. The two are
    then swapped by renames, and the previous one is kept in ``_<name>.editions`` next to the path.
    """
    fs, path = FileSystem(df.sparkSession, path), path.rstrip("/")
    if not all(name.endswith(".csv") or name[0] in "_." for name in fs.names_in(path)):
        raise FileExistsError(f"{path} holds something other than an earlier export")
    parent, slash, name = path.rpartition("/")
    version_path = f"{parent}{slash}_{name}.editions/{time.time_ns()}"
    df.write.options(**_WRITE_OPTIONS).csv(f"{version_path}-new")
    if fs.exists(path):
        fs.publish(path, f"{version_path}-replaced")
    fs.publish(f"{version_path}-new", path)


def read_export(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a ``write_csv`` export using Spark's built-in CSV reader with standard quoting."""
    return spark.read.csv(
        escape_glob(path), to_ddl(schema), header=True, escape='"', multiLine=True
    )


def write_deliveries(df: DataFrame, path: str, *, compress: bool = False) -> None:
    """Append rows to a landing directory, partitioned by ``landed_at``.

    Each call writes to a unique subdirectory, so concurrent calls are safe.
    """
    deliveries_df = df.withColumn(
        _DELIVERY_PARTITION_COLUMN, epoch_micros(col("landed_at"))
    ).drop("landed_at")
    options = _GZIP_OPTIONS if compress else _WRITE_OPTIONS
    writer = deliveries_df.write.partitionBy(_DELIVERY_PARTITION_COLUMN).options(
        **options
    )
    writer.csv(f"{path}/{uuid.uuid4().hex}")


def read_landed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of all files under a directory, as input for ``read_by_header``."""
    return _load_lines(spark, spark.read, path)


def stream_landed_lines(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the lines of newly landed files, with the same columns as ``read_landed_lines``."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, **ANY_FILE_AGE
    )
    return _load_lines(spark, reader, path)


def refuse_damage(damaged: DataFrame) -> None:
    """Raise ``ValueError`` naming an affected file if there are any corrupt records."""
    if corrupt_row := damaged.select("file", "reason", left("line", lit(200))).first():
        raise ValueError("{} has a damaged line ({}): {}".format(*corrupt_row))


def read_by_header(
    lines_df: DataFrame, schema: Schema, on_corrupt: QuarantineHandler = refuse_damage
) -> DataFrame:
    """Read the ``schema`` columns by header name from the lines' source files, adding ``landed_at``.

    Columns missing from a file are null; extra columns and blank lines are ignored. ``landed_at``
    comes from the partition directory created by ``write_deliveries``, falling back to the file's
    modification time, so it does not depend on when the file is read.
    """

    def resolve_indices(header: list[str]) -> Iterable[int | None]:
        first_index_by_name = {
            name.lower(): index for index, name in reversed(list(enumerate(header)))
        }
        return (first_index_by_name.get(name.lower()) for name in schema)

    return _read(lines_df, schema, resolve_indices, on_corrupt)


def read_by_position(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read all files in a directory, applying ``schema`` by position and ignoring header names."""
    lines_df = read_landed_lines(spark, path)
    if not lines_df.inputFiles():
        raise FileNotFoundError(f"there is nothing to read in {path}")

    def resolve_indices(header: list[str]) -> Iterable[int | None]:
        return (index if index < len(header) else None for index in range(len(schema)))

    return _read(lines_df, schema, resolve_indices, refuse_damage).drop("landed_at")


def _load_lines(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    FileSystem(spark, path).make_folder(path)
    lines_df = reader.option("recursiveFileLookup", True).text(
        escape_glob(path), lineSep="\n"
    )
    return lines_df.select("_metadata.file_path", "_metadata.file_block_start", "value")


def _read(
    lines_df: DataFrame,
    schema: Schema,
    resolve_indices: Callable[[list[str]], Iterable[int | None]],
    on_corrupt: QuarantineHandler,
) -> DataFrame:
    spark = lines_df.sparkSession
    parsed_dfs, corrupt_dfs = [], []
    for group in _group_files_by_layout(lines_df):
        if group.is_regular:
            fields_df = _read_well_formed_files(spark, group)
        else:
            records_df = _read_and_validate_records(spark, group)
            corrupt_dfs.append(
                records_df.dropna(subset=["reason"]).select(*CORRUPT_RECORDS)
            )
            fields_df = _parse_valid_records(records_df, group)
        columns = zip(resolve_indices(group.titles), schema.items())
        typed_columns = (
            _cast_field(index, name, data_type) for index, (name, data_type) in columns
        )
        parsed_dfs.append(fields_df.select(*typed_columns, "landed_at"))
    if corrupt_dfs:
        on_corrupt(reduce(DataFrame.union, corrupt_dfs))
    return reduce(
        DataFrame.union,
        parsed_dfs or [create_empty_df(spark, {**schema, "landed_at": TIMESTAMP})],
    )


def _group_files_by_layout(lines_df: DataFrame) -> list[_FileGroup]:
    """Inspect files on the executors and collect their paths, grouped by header and parsing flags."""
    line, stripped = col("value"), col("bones")
    # Spark's reader would end a line at a bare carriage return, and drop a trailing NUL.
    has_bare_cr = line.contains("\r") & rtrim(line, lit("\r")).contains("\r")
    is_reader_safe = ~line.contains("\0") & ~has_bare_cr
    delimiter_count = when(
        csv_lines.is_well_formed(stripped) & is_reader_safe, length(stripped)
    ).otherwise(-1)
    indexed_line = struct(monotonically_increasing_id(), line)
    line_stats_df = lines_df.where(~csv_lines.is_blank(line)).withColumn(
        "bones", csv_lines.strip_valid_fields(line)
    )
    line_stats_df = line_stats_df.select(
        "file_path",
        when(col("file_block_start") == 0, indexed_line).alias("opening"),
        delimiter_count.alias("gaps"),
        csv_lines.has_unclosed_quote(stripped).alias("is_open"),
    )
    # Including collect_set makes Spark use hash aggregation. Otherwise it would sort all the text.
    file_stats_df = line_stats_df.groupBy("file_path").agg(
        F.min("opening")["value"].alias("header"),
        ((size(collect_set("gaps")) == 1) & (F.min("gaps") >= 0)).alias("is_regular"),
        bool_or("is_open").alias("has_open_quote"),
    )
    is_header_valid = csv_lines.is_well_formed(csv_lines.strip_valid_fields("header"))
    header = when(is_header_valid, col("header")).otherwise("")
    groups = file_stats_df.groupBy(header, "is_regular", "has_open_quote")
    return [
        _FileGroup(*group_key, [escape_glob(unquote(file)) for file in files])
        for *group_key, files in groups.agg(collect_list("file_path")).collect()
    ]


def _read_well_formed_files(spark: SparkSession, group: _FileGroup) -> DataFrame:
    raw_schema = {f"field_{index}": TEXT for index in range(len(group.titles))}
    df = spark.read.options(**_DIALECT).schema(to_ddl(raw_schema)).csv(group.files)
    return df.withColumn("landed_at", _landed_at())


def _read_and_validate_records(spark: SparkSession, group: _FileGroup) -> DataFrame:
    """Read records with the ``CORRUPT_RECORDS`` schema; ``reason`` is null for valid records."""
    records_df = spark.read.text(group.files, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        _landed_at().alias("landed_at"),
        struct("_metadata.file_block_start", monotonically_increasing_id()).alias(
            "place"
        ),
        col("value").alias("record"),
    )
    record = col("record")
    num_fields = len(group.titles)
    if num_fields and group.has_open_quote:
        records_df = materialize(
            csv_lines.merge_multiline_records(records_df, num_fields), "records"
        )
    reason = (
        csv_lines.get_rejection_reason(record, num_fields)
        if num_fields
        else lit(UNREADABLE_HEADER)
    )
    non_blank_df = records_df.where(~csv_lines.is_blank(record))
    return non_blank_df.select(
        "file", "landed_at", reason.alias("reason"), record.alias("line")
    )


def _parse_valid_records(records_df: DataFrame, group: _FileGroup) -> DataFrame:
    valid_df = records_df.where(isnull("reason") & (col("line") != group.header))
    raw_fields = {
        f"field_{index}": get("raw", index) for index in range(len(group.titles))
    }
    fields_df = valid_df.withColumn(
        "raw", csv_lines.split_raw_fields(col("line"))
    ).withColumns(raw_fields)
    return fields_df.withColumns(
        {name: csv_lines.unquoted(col(name)) for name in raw_fields}
    )


@cache
def _cast_field(place: int | None, name: str, kind: str) -> Column:
    if place is None:
        return lit(None).cast(kind).alias(name)
    raw_value = col(f"field_{place}")
    value = (
        parse_decimal(raw_value, kind)
        if kind.startswith("decimal")
        else raw_value.try_cast(kind)
    )
    return value.alias(name)


def _landed_at() -> Column:
    path_suffix = substring_index(
        "_metadata.file_path", f"/{_DELIVERY_PARTITION_COLUMN}=", -1
    )
    micros = substring_index(path_suffix, "/", 1)
    has_partition = col("_metadata.file_path").contains(
        f"/{_DELIVERY_PARTITION_COLUMN}="
    )
    delivered_at = from_epoch_micros(when(has_partition, micros).try_cast("bigint"))
    return coalesce(delivered_at, to_utc(col("_metadata.file_modification_time")))
