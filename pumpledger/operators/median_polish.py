"""Tukey's median polish: additive effects of categorical factors, from alternating medians."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from pumpledger.folders import materialize
from pumpledger.operators.joins import join_on
from pumpledger.operators.medians import weighted_count, weighted_median

Factor = tuple[str, ...]
Effects = dict[Factor, DataFrame]

_MAX_LINEAGE_DEPTH = 4


def fit_effects(
    counts_df: DataFrame,
    value_col: str,
    fit_order: Sequence[Factor],
    shrinkage: Mapping[Factor, float] | None = None,
) -> Effects:
    """Fit an additive model with one effect per factor to a frequency table.

    A factor is a tuple of columns; the empty tuple is the intercept.

    Factors are fitted in ``fit_order``. Each level's ``effect`` is the weighted median residual
    after subtracting the other factors' effects, and ``size`` is its weighted row count.
    ``shrinkage`` gives per-factor pseudo-counts that shrink effects toward zero. ``counts_df`` is
    read once per step, so it should be materialised.
    """
    # With two factors the lineage is linear. With more, each result is read by several later
    # steps, so materialise every step.
    checkpoint_interval = _MAX_LINEAGE_DEPTH if len(set(fit_order)) <= 2 else 1
    effects: Effects = {}
    for step, factor in enumerate(fit_order, start=1):
        other_effects = {
            other: levels for other, levels in effects.items() if other != factor
        }
        effect = weighted_median(col(value_col) - col("fitted"))
        size = weighted_count()
        if shrinkage and factor in shrinkage:
            # Rounding limits the distinct residuals, which bounds each median's aggregation state.
            effect = F.round(effect * size / (size + shrinkage[factor]), 2)
        levels = with_fitted(counts_df, other_effects).groupBy(*factor)
        levels = levels.agg(effect.alias("effect"), size.alias("size"))
        effects[factor] = (
            levels if step % checkpoint_interval else materialize(levels, "effects")
        )
    return effects


def with_fitted(df: DataFrame, effects: Effects) -> DataFrame:
    """Add ``fitted``, the sum of each row's effects. Unseen levels contribute zero."""
    df = df.withColumn("fitted", lit(0.0))
    for factor, levels in effects.items():
        if factor:
            df = join_on(df, levels.select(*factor, "effect"), factor, "left")
        else:
            df = df.withColumn("effect", levels.select("effect").scalar())
        fitted = col("fitted") + coalesce("effect", lit(0.0))
        df = df.withColumn("fitted", fitted).drop("effect")
    return df
