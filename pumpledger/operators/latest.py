"""Operators that select the latest or greatest rows per key.

Both use map-side aggregation, so a hot key contributes one row per input partition to the
aggregation's shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pumpledger.functions.structs import struct_of
from pumpledger.operators.joins import join_on


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate to the greatest row per key, comparing ``order_by``, then the other columns.

    Nulls sort lowest. Ties are broken by every remaining column in schema order, so the result
    does not depend on row order.
    """
    sort_cols = [
        *order_by,
        *(name for name in df.columns if name not in (*keys, *order_by)),
    ]
    max_df = df.groupBy(*keys).agg(F.max(struct_of(sort_cols)).alias("_winner"))
    return max_df.select(*keys, "_winner.*").selectExpr(
        *(f"`{name}`" for name in df.columns)
    )


def rows_at_maximum(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return rows with their key's maximum non-null ``order_by``, including ties and duplicates."""
    non_null_df = df.where(col(order_by).isNotNull())
    max_df = non_null_df.groupBy(*keys).agg(F.max(order_by).alias(order_by))
    return join_on(non_null_df, max_df, [*keys, order_by], "left_semi")
