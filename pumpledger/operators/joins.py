"""Equi-join helpers for null keys, skewed keys and high fan-out."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, xxhash64


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    only_if: Column | None = None,
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns.

    There is no broadcast hint: Spark broadcasts a side only if its size is under the session's
    threshold, and shuffles otherwise. Null-safe join keys force a separate shuffle on each side,
    even if one was just grouped by those keys. Adaptive query execution (AQE) needs this plan shape
    to split a skewed key across tasks.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    keys_match = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    condition = keys_match if only_if is None else keys_match & only_if
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by key across all shuffle partitions before a high fan-out join.

    AQE sizes tasks by input bytes, so it would otherwise use too few tasks for such a join.

    Partitioning on a hash of the keys ensures that later aggregations keep their own shuffle.
    Spark 4.1 would otherwise drop it after a union of such DataFrames, even if re-planning then
    repartitions an input.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, xxhash64(*keys))
