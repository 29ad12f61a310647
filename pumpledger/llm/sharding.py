"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

Shard assignment depends only on the key and shard count, so no hash ring or lookup table is needed.
Resharding from n to n + 1 shards moves about 1 / (n + 1) of the rows, all to the new shard.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, struct, xxhash64

from pumpledger.folders import materialize
from pumpledger.llm.frames import with_running_total, with_positional_names

# The multiplier of the algorithm's linear congruential generator.
_MULTIPLIER = 2862933555777941757


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Compute the shard ID of each unsigned 64-bit key in about ln(num_shards) iterations."""
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    while len(active_indices):
        keys = keys * _MULTIPLIER + 1
        next_shards = (shard_ids[active_indices] + 1.0) * (
            float(1 << 31) / ((keys >> 33) + 1)
        )
        in_range = next_shards < num_shards
        active_indices = active_indices[in_range]
        keys = keys[in_range]
        shard_ids[active_indices] = next_shards[in_range]
    return shard_ids


def shard_for_key(key: Column, num_shards: int) -> Column:
    """Return the zero-based shard ID. Keys hash as strings, so 7 matches "7". Null is a valid key."""
    if num_shards < 1:
        raise ValueError("there must be at least one shard")

    @arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), num_shards))

    return jump_hash_udf(xxhash64(key.cast("string")))


def assign_shards(df: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, the zero-based row number within the shard, ordered by key.

    Rows with duplicate keys get the same shard and consecutive slots. Existing ``shard`` and
    ``slot`` columns are replaced. All columns are shuffled, so drop unneeded text columns first.
    """
    df = df.drop("shard", "slot")
    renamed_df = with_positional_names(df, key)
    sharded_df = materialize(
        renamed_df.withColumn("shard", shard_for_key(col(key), num_shards)), "shards"
    )
    tiebreaker = xxhash64(struct(*renamed_df.columns).cast("string"))
    numbered_df = with_running_total(
        sharded_df, ["shard"], [key, tiebreaker], lit(1), "slot"
    )
    return numbered_df.toDF(*df.columns, "shard", "slot")


def get_reassigned_rows(
    df: DataFrame, num_shards: int, grown_to: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move to new shards when the shard count increases to ``grown_to``."""
    return df.where(shard_for_key(col(key), grown_to) >= num_shards)


def write_shards(
    df: DataFrame, path: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Write rows as Parquet to ``<path>/shard=<n>/``. The path must not already exist.

    Large shards are split across tasks and files, so the shard count does not limit parallelism.
    """
    sharded_df = df.withColumn("shard", shard_for_key(col(key), num_shards))
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
