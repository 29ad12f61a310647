"""Edit-distance similarity join that avoids comparing all pairs of strings.

One edit changes at most one of a string's non-overlapping n-grams (chunks). Of any k + 1 chunks,
one therefore occurs unchanged, shifted by at most k positions, in every string within k edits
(Qin et al., "Efficient exact edit similarity query processing with the asymmetric signature
scheme", SIGMOD 2011). Each string uses its rarest chunks as signatures.

Short strings, and those that are mostly boilerplate, have too few rare chunks. Strings sharing a
frequent chunk are joined on their deletion neighbourhoods instead: two strings within k edits
become equal after deleting up to k characters from each, none in their common prefix or suffix.
Both methods are exact. Each chunk uses the cheaper one, so the cost per string is bounded by its
length.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    coalesce,
    col,
    concat,
    explode,
    factorial,
    greatest,
    least,
    left,
    length,
    levenshtein,
    lit,
    overlay,
    reverse,
    row_number,
    sequence,
    substr,
    when,
    xxhash64,
)

from pumpledger.folders import materialize
from pumpledger.operators.joins import join_on, repartition_by_keys

_NGRAM_LENGTH = 3

# Up to this many signatures per n-gram, a direct join is cheaper regardless of string length.
_SMALL_GROUP_SIZE = 32


def similar_pairs(
    df: DataFrame, keys: Sequence[str], text_col: str, max_edits: int
) -> DataFrame:
    """Find all pairs of distinct strings with equal keys and edit distance up to ``max_edits``.

    The result has the keys, the strings as ``first`` and ``second`` (the greater), and ``edits``.
    """
    edit_distance = levenshtein("first", "second", max_edits)
    scored_df = candidate_pairs(df, keys, text_col, max_edits).withColumn(
        "edits", edit_distance
    )
    return scored_df.where(col("edits") >= 0).distinct()


def candidate_pairs(
    df: DataFrame, keys: Sequence[str], text_col: str, max_edits: int
) -> DataFrame:
    """Generate candidate pairs for ``similar_pairs`` to verify, possibly with duplicates."""
    num_signatures = max_edits + 1
    ngram_keys = [*keys, "_gram"]
    texts_df = df.select(*keys, col(text_col).alias("_text")).distinct()

    # Padding with a common suffix preserves edit distances and gives short strings enough chunks.
    padded_text = concat(
        "_text", lit("$" * (num_signatures * _NGRAM_LENGTH + max_edits))
    )
    max_chunk_start = greatest(length("_text") - 1, lit(max_edits * _NGRAM_LENGTH))
    ngrams_df = texts_df.withColumn(
        "_at", explode(sequence(lit(0), max_chunk_start + max_edits))
    )
    ngrams_df = ngrams_df.withColumn(
        "_gram", substr(padded_text, col("_at") + 1, lit(_NGRAM_LENGTH))
    )

    chunks_df = ngrams_df.where(
        (col("_at") % _NGRAM_LENGTH == 0) & (col("_at") <= max_chunk_start)
    )
    frequency_window = Window.partitionBy(*keys, "_text").orderBy("count", "_at")
    ranked_df = join_on(chunks_df, ngrams_df.groupBy(*ngram_keys).count(), ngram_keys)
    ranked_df = ranked_df.withColumn("_rarity", row_number().over(frequency_window))
    signatures_df = materialize(
        ranked_df.where(col("_rarity") <= num_signatures).select(ngrams_df.columns),
        "chunks",
    )

    large_groups_df = (
        signatures_df.groupBy(*ngram_keys)
        .count()
        .where(col("count") > _SMALL_GROUP_SIZE)
    )
    if large_groups_df.isEmpty():
        return _candidates_by_ngram(signatures_df, ngrams_df, keys, max_edits)
    frequent_df = materialize(
        _find_frequent_ngrams(
            join_on(ngrams_df, large_groups_df, ngram_keys), ngram_keys, max_edits
        ),
        "crowded",
    )
    rare_df = join_on(signatures_df, frequent_df, ngram_keys, "left_anti")
    fallback_df = (
        join_on(ngrams_df, frequent_df, ngram_keys)
        .select(*keys, "_text", "_head", "_tail")
        .distinct()
    )
    return _candidates_by_ngram(rare_df, ngrams_df, keys, max_edits).union(
        _candidates_by_deletion(fallback_df, keys, max_edits)
    )


def _candidates_by_ngram(
    signatures_df: DataFrame, ngrams_df: DataFrame, keys: Sequence[str], max_edits: int
) -> DataFrame:
    signatures_df = signatures_df.withColumnsRenamed(
        {"_text": "first", "_at": "_expected_at"}
    )
    index_df = ngrams_df.withColumnRenamed("_text", "second")
    matched_df = join_on(
        repartition_by_keys(signatures_df, [*keys, "first"]), index_df, [*keys, "_gram"]
    )
    shift = col("_at") - col("_expected_at")
    length_diff = length("second") - length("first")
    within_edit_bound = F.abs(shift) + F.abs(length_diff - shift) <= max_edits
    candidates_df = matched_df.where((col("first") < col("second")) & within_edit_bound)
    return candidates_df.select(*keys, "first", "second")


def _find_frequent_ngrams(
    ngrams_df: DataFrame, ngram_keys: Sequence[str], max_edits: int
) -> DataFrame:
    """Find n-grams whose signature count exceeds the estimated deletion variants per string.

    ``_head`` and ``_tail`` are the common prefix and suffix lengths of the strings containing the
    n-gram, derived from the lexicographic minimum and maximum. The variant count is estimated from
    a power mean of the string lengths, which weights each length by its cost.
    """
    text = col("_text")
    min_length = F.min(length("_text"))
    exponent = max(max_edits, 1)

    def common_prefix_length(value: Column) -> Column:
        min_value, max_value = F.min(value), F.max(value)
        lengths = sequence(lit(0), min_length)
        return array_max(
            F.filter(lengths, lambda n: left(min_value, n) == left(max_value, n))
        )

    stats_df = ngrams_df.groupBy(*ngram_keys, "count").agg(
        common_prefix_length(text).alias("_head"),
        least(
            common_prefix_length(reverse(text)), min_length - common_prefix_length(text)
        ).alias("_tail"),
        F.pow(avg(F.pow(length(text), exponent)), 1 / exponent).alias("_length"),
    )
    middle_length = col("_length") - col("_head") - col("_tail")
    estimated_variants = F.pow(middle_length, max_edits) / factorial(lit(max_edits))
    return stats_df.where(col("count") > estimated_variants).select(
        *ngram_keys, "_head", "_tail"
    )


def _candidates_by_deletion(
    texts_df: DataFrame, keys: Sequence[str], max_edits: int
) -> DataFrame:
    """Generate candidate pairs of strings that share a deletion variant.

    Characters are deleted from right to left, so each set of positions is generated only once.
    """
    position = col("_place")
    prefix_length = col("_head")
    variants_df = repartition_by_keys(texts_df, [*keys, "_text"]).withColumns(
        {"_rest": col("_text"), "_place": length("_text") - col("_tail") + 1}
    )
    for _ in range(max_edits):
        next_positions = sequence(prefix_length, greatest(position - 1, prefix_length))
        variant = when(position > prefix_length, overlay("_rest", lit(""), position, 1))
        variants_df = variants_df.withColumn("_place", explode(next_positions))
        variants_df = variants_df.withColumn("_rest", coalesce(variant, "_rest"))
    signatures_df = variants_df.select(
        *keys, xxhash64("_rest").alias("_sign"), "_text"
    ).distinct()
    join_sides = (
        signatures_df.withColumnRenamed("_text", side) for side in ("first", "second")
    )
    matched_df = join_on(
        *join_sides, [*keys, "_sign"], only_if=col("first") < col("second")
    )
    return matched_df.select(*keys, "first", "second")
