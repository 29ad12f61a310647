"""Unpivot groups of columns into rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct


def unpivot_groups(
    df: DataFrame,
    id_cols: Sequence[Column | str],
    label_col: str,
    groups: Mapping[str, Mapping[str, Column]],
) -> DataFrame:
    """Unpivot to one row per input row and group, keeping nulls and avoiding a shuffle.

    ``groups`` maps each value of the new ``label_col`` to the expressions for the other new
    columns. All groups must define the same columns in the same order.
    """
    structs = (
        struct(
            lit(group).alias(label_col),
            *(value.alias(name) for name, value in values.items())
        )
        for group, values in groups.items()
    )
    return df.select(*id_cols, inline(array(*structs)))
