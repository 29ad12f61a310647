"""Shared, skew-safe DataFrame helpers. None of them shuffles a large group into a single task."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    length,
    lit,
    lower,
    map_from_arrays,
    octet_length,
    row_number,
    shiftrightunsigned,
    spark_partition_id,
    translate,
    when,
    xxhash64,
)

from pumpledger.folders import materialize, escape_glob
from pumpledger.operators.joins import join_on

BROADCAST_ROWS = 1_000_000
MAX_LABELS = 1_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from a corpus directory."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z and leave other characters unchanged. Null becomes an empty string."""
    text = coalesce(text, lit(""))
    letters = "abcdefghijklmnopqrstuvwxyz"
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, letters.upper(), letters)
    )


def uniform(*keys: Column | str) -> Column:
    """Hash the keys to a pseudorandom value in [0, 1) that is deterministic across retries."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(1 << 53)


def with_positional_names(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Rename all columns except ``keep_cols`` by position. Undo with ``toDF(*df.columns)``."""
    indexed_cols = enumerate(df.columns)
    return df.toDF(
        *(name if name in keep_cols else f"column_{i}" for i, name in indexed_cols)
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``BROADCAST_ROWS`` rows.

    This triggers a count, and assumes materialized rows of a few numeric columns. Broadcasting
    avoids shuffling the text side of a join. Above the threshold, the join shuffles.
    """
    return broadcast(df) if df.count() <= BROADCAST_ROWS else df


def with_running_total(
    df: DataFrame,
    group_cols: list[str],
    order_by: list[Column | str],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the running total of ``amount`` per group, excluding the current row.

    Rows are range-partitioned evenly regardless of group size. Each partition is summed separately,
    and only one subtotal per partition and group is combined across them. ``df`` is scanned twice.
    """
    partitioned = df.repartitionByRange(*group_cols, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    partition_cols = [*group_cols, "_range"]

    def sum_preceding(
        value: Column | str, keys: list[str], *sort_cols: Column | str
    ) -> Column:
        window = Window.partitionBy(*keys).orderBy(*sort_cols)
        total = F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
        return coalesce(total, lit(0))

    subtotals = partitioned.groupBy(partition_cols).agg(F.sum(amount).alias("_total"))
    offsets = subtotals.select(
        *partition_cols, sum_preceding("_total", group_cols, "_range").alias("_carried")
    )
    local_totals = partitioned.withColumn(
        "_within", sum_preceding(amount, partition_cols, *order_by)
    )
    total = col("_carried") + col("_within")
    return join_on(local_totals, offsets, partition_cols).select(
        *df.columns, total.alias(output_col)
    )


def sample_per_label(
    df: DataFrame, key_col: str, label_col: str, max_per_label: int
) -> DataFrame:
    """Deterministically sample up to ``max_per_label`` distinct rows per non-null label.

    The rows with the lowest key hashes are selected. Rows are downsampled before ranking, so a task
    sees about twice the limit regardless of label frequency. Raises ``ValueError`` if there are
    more than ``MAX_LABELS`` labels.
    """
    df = df.where(col(label_col).isNotNull())
    counts = df.groupBy(label_col).count().limit(MAX_LABELS + 1).collect()
    if len(counts) > MAX_LABELS:
        raise ValueError(f"{label_col} has more than {MAX_LABELS} values")
    if not counts:
        return df
    fractions = map_from_arrays(
        lit([value for value, _ in counts]),
        lit([(2 * max_per_label + 20) / count for _, count in counts]),
    )
    sampled = df.where(uniform(key_col) < fractions[col(label_col)]).distinct()
    rank = row_number().over(
        Window.partitionBy(label_col).orderBy(uniform(key_col), *df.columns)
    )
    return (
        sampled.withColumn("_rank", rank)
        .where(col("_rank") <= max_per_label)
        .drop("_rank")
    )
