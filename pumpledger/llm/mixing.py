"""Mixing sources to target weights by systematic sampling.

Each source gets a target word count, which determines the expected number of copies of each of its
documents. The running total of these values, shifted by one random offset per source, assigns each
document an interval. A document is sampled once per integer in its interval, so its copy count is
the floor or ceiling of the expected value. Documents are sorted by size, which keeps each source's
word count within one document of its target.

Sizes are counts of words delimited by ASCII whitespace. Null is treated as a separate source. Null
and empty texts have no words and are never sampled. Duplicate rows count as separate documents.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    when,
    xxhash64,
)

from pumpledger.folders import materialize
from pumpledger.llm.frames import (
    broadcast_if_small,
    with_running_total,
    uniform,
    with_positional_names,
)
from pumpledger.operators.joins import join_on

# Adds a ``weight`` column to a DataFrame with ``source`` and ``source_size`` columns.
Weighting = Callable[[DataFrame], DataFrame]

# Decimal sums are exact, so results do not depend on partitioning.
_COPIES_TYPE = "decimal(18,12)"


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weighting:
    """Weight sources by name, using ``default_weight`` for unlisted sources."""
    weight = coalesce(
        *(
            when(col("source").eqNullSafe(name), value)
            for name, value in weights.items()
        ),
        lit(default_weight),
    )
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_running_total(
            sources, [], [asc_nulls_last("source")], lit(1), "rank"
        )
        weight_index = (col("rank") % len(weights)).cast("int")
        return ranked.withColumn("weight", get(lit(list(weights)), weight_index)).drop(
            "rank"
        )

    return assign_weights


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("long")


def with_source_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add a ``target`` column that allocates ``share`` of the total word count by source weight.

    Targets are capped at ``max_copies`` times the source size, and any excess is redistributed by
    weight. Each iteration collects three sums; the loop ends when no more sources reach their cap.
    """
    sources = materialize(sources, "sources")
    weight = greatest(col("weight").cast("decimal(28,12)"), lit(0))
    max_target = col("source_size") * max_copies
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= max_target
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, max_target).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_estimate = (
            (share * total_words - capped_words) / float(uncapped_weight)
            if uncapped_weight
            else 0.0
        )
        if next_estimate <= words_per_weight:
            return sources.withColumn(
                "target", least(weight * words_per_weight, max_target)
            )
        words_per_weight = next_estimate


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    *,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0
) -> DataFrame:
    """Compute how many times to sample each row.

    Returns ``doc_id``, ``source``, ``size``, the per-source ``source_size`` and ``target``, and
    ``copies``. Texts are read once and never shuffled. The plan is deterministic for a given seed.
    """
    doc_sizes = docs.select("doc_id", "source", word_count(col("text")).alias("size"))
    doc_sizes = materialize(doc_sizes, "sizes")
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = with_source_targets(weighting(sources), share, max_copies).drop("weight")

    sampling_rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(
        0
    )
    expected_copies = sampling_rate.cast(_COPIES_TYPE)
    order_by = ["size", xxhash64(lit(seed), "doc_id"), "doc_id"]
    offsets = with_running_total(
        join_on(doc_sizes, targets, ["source"]),
        ["source"],
        order_by,
        expected_copies,
        "at",
    )
    start = col("at").cast("decimal(30,12)") + uniform(lit(seed), "source").cast(
        _COPIES_TYPE
    )
    copies = (floor(start + expected_copies) - floor(start)).cast("int")
    return offsets.withColumn("copies", copies).drop("at")


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    *,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0
) -> DataFrame:
    """Resample rows using the copy counts from ``plan_mix``, preserving all columns.

    The plan does not distinguish rows with the same ``doc_id``, source and size. Their copy counts
    are assigned in text hash order.
    """
    plan = plan_mix(docs, weighting, share=share, max_copies=max_copies, seed=seed)
    plan = materialize(plan.select("doc_id", "source", "size", "copies"), "plan")
    copies_by_id = plan.groupBy("doc_id").agg(
        when(count("*") == 1, F.max("copies")).alias("copies")
    )
    copies_by_id = materialize(copies_by_id, "copies")

    renamed_df = with_positional_names(docs, "doc_id", "text", "source")
    planned_df = join_on(renamed_df, broadcast_if_small(copies_by_id), ["doc_id"])
    has_duplicate_id = col("copies").isNull()
    if not copies_by_id.where(has_duplicate_id).isEmpty():
        duplicates_plan = join_on(
            plan, copies_by_id.where(has_duplicate_id), ["doc_id"], "left_semi"
        )
        duplicates_df = _assign_copies(
            planned_df.where(has_duplicate_id).drop("copies"), duplicates_plan
        )
        planned_df = planned_df.where(~has_duplicate_id).unionByName(duplicates_df)
    exploded_df = planned_df.withColumn(
        "copies", explode(array_repeat(lit(0), col("copies")))
    )
    return exploded_df.select(*renamed_df.columns).toDF(*docs.columns)


def _assign_copies(df: DataFrame, plan: DataFrame) -> DataFrame:
    """Join rows with duplicate IDs one-to-one to their plan entries."""
    join_keys = ["doc_id", "source", "size"]
    sized_df = df.withColumn("size", word_count(col("text")))
    ranked_docs = with_running_total(
        sized_df, join_keys, [xxhash64("text")], lit(1), "turn"
    )
    ranked_plan = with_running_total(plan, join_keys, ["copies"], lit(1), "turn")
    return join_on(ranked_docs, ranked_plan, [*join_keys, "turn"]).drop("size", "turn")
