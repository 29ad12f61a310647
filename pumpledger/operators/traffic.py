"""Skew handling: shuffle low-volume keys once and let hot keys use the usual shuffles."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pmod, xxhash64

# A key is hot if it exceeds both this row count and this share of all rows.
QUIET_ROWS = 20_000
HOT_KEY_SHARE_THRESHOLD = 0.001

_NUM_HASH_BUCKETS = 4096


class SkewProfile:
    """Detects hot keys that have too many rows for a single task.

    Rows are counted in a fixed number of hash buckets. A low-volume key that shares a bucket with
    a hot key is also treated as hot, which does not affect the results.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self._keys = list(keys)
        self._group = pmod(xxhash64(*keys), _NUM_HASH_BUCKETS)
        bucket_sizes = dict(df.groupBy(self._group).count().collect())
        threshold = max(
            QUIET_ROWS, HOT_KEY_SHARE_THRESHOLD * sum(bucket_sizes.values())
        )
        self._busy = sorted(
            bucket for bucket, size in bucket_sizes.items() if size > threshold
        )

    def is_busy(self) -> Column:
        """Return a non-null boolean column that is true for rows with a hot key."""
        return self._group.isin(self._busy)

    def route(
        self, df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``transform``, which must process each key independently.

        Low-volume keys are repartitioned by key first, so the transform's aggregations and windows
        need no further shuffle. Partitioning of hot keys is left to the transform.
        """
        if not self._busy:
            return transform(df.repartition(*self._keys))
        is_hot = self.is_busy()
        return transform(df.where(~is_hot).repartition(*self._keys)).union(
            transform(df.where(is_hot))
        )
