"""Change data capture (CDC) for tables with one row per key.

A change record is the row's post-image plus two columns: ``action`` is the change type, and
``before`` is a struct of the previous non-key values (the pre-image), null for an insert.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from pumpledger.functions.structs import struct_of

ACTION, BEFORE = "action", "before"
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"


def _pair_before_after(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Pair each key's greatest old row (``before``) with its greatest new row (``after``)."""
    values = struct_of(name for name in new_df.columns if name not in keys)
    union_df = old_df.select(*keys, values.alias(BEFORE)).unionByName(
        new_df.select(*keys, values.alias("after")), allowMissingColumns=True
    )
    return union_df.groupBy(*keys).agg(
        F.max(BEFORE).alias(BEFORE), F.max("after").alias("after")
    )


def _to_change_records(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    action = (
        when(isnull(BEFORE), INSERT).when(isnull("after"), DELETE).otherwise(UPDATE)
    )
    return pairs.select(*keys, "after.*", action.alias(ACTION), BEFORE)


def compute_changes(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the inserts, updates and deletes that turn ``old_df`` into ``new_df``."""
    changed_df = _pair_before_after(old_df, new_df, keys).where(
        ~col("after").eqNullSafe(col(BEFORE))
    )
    return _to_change_records(changed_df, keys)


def compute_upserts(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return upserts that keep each key's greatest row, compared in ``source_df`` column order."""
    should_upsert = col(BEFORE).isNull() | (col("after") > col(BEFORE))
    changed_df = _pair_before_after(target_df, source_df, keys).where(should_upsert)
    return _to_change_records(changed_df, keys)


def get_preimages(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the previous values of updated or deleted rows."""
    return changes.where(col(BEFORE).isNotNull()).select(*keys, f"{BEFORE}.*")


def filter_changes(changes: DataFrame, predicate: Column) -> DataFrame:
    """Adapt a change set for a copy of the table filtered by ``predicate``.

    Non-matching inserts are dropped, and other non-matching changes become deletes.
    """
    action = when(predicate, col(ACTION)).when(col(ACTION) != INSERT, DELETE)
    return changes.withColumn(ACTION, action).dropna(subset=[ACTION])
