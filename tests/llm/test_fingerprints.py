"""Test MinHash estimates against the exact Jaccard similarity of the shingles."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from pumpledger.llm.fingerprints import MinHasher
from tests.comparing import create_df, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_words


def jaccard(words_a: list[str], words_b: list[str]) -> float:
    shingles_a, shingles_b = (
        {*zip(*(words[offset:] for offset in range(5)))} for words in (words_a, words_b)
    )
    return len(shingles_a & shingles_b) / len(shingles_a | shingles_b)


def estimate_similarities(spark, hasher: MinHasher, pairs: list[tuple]) -> np.ndarray:
    similarity = hasher.likeness(
        hasher.fingerprint(col("a")), hasher.fingerprint(col("b"))
    )
    return np.ravel(
        collect_rows(create_df(spark, "a string, b string", pairs).select(similarity))
    )


@pytest.mark.parametrize("length, bits", [(14, 4), (2000, 4), (300, 1), (300, 8)])
def test_similarity_estimate_is_unbiased_for_sparse_and_full_bins(spark, length, bits):
    rng, pairs = random.Random(length), []
    for _ in range(150):
        words = generate_words(rng, length)
        num_changed = rng.randint(1, length // 2)
        pairs.append((words, words[:-num_changed] + generate_words(rng, num_changed)))
    estimates = estimate_similarities(
        spark, MinHasher(bits=bits), [tuple(map(" ".join, pair)) for pair in pairs]
    )
    errors = estimates - [jaccard(*pair) for pair in pairs]
    assert abs(errors.mean()) < 0.015 and errors.std() < 0.065


def test_unrelated_short_texts_have_low_similarity(spark):
    estimates = estimate_similarities(
        spark, MinHasher(), [(f"one {n}", f"other {n}") for n in range(300)]
    )
    assert estimates.min() >= 0 and estimates.max() < 0.1


def test_similarity_ignores_case_and_whitespace_and_treats_null_as_empty(spark):
    pairs = [
        (None, " "),
        ("Élan  vital\n", "élan VITAL"),
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS),
    ]
    assert set(estimate_similarities(spark, MinHasher(), pairs)) == {1.0}


def test_fingerprints_are_independent_of_partitioning(spark):
    hasher = MinHasher()
    docs_df = create_documents_df(spark, EDGE_CASE_TEXTS)
    single_partition_rows = sorted(
        collect_rows(hasher.fingerprint_documents(docs_df.coalesce(1)))
    )
    assert single_partition_rows == sorted(
        collect_rows(hasher.fingerprint_documents(docs_df.repartition(8)))
    )
    assert {len(fingerprint) for _, fingerprint in single_partition_rows} == {128}


def test_long_text_fingerprint_is_independent_of_chunk_boundaries(spark):
    words = generate_words(random.Random(6), 40)
    assert (
        estimate_similarities(
            spark, MinHasher(), [(" ".join(words), (" " * 150_000).join(words))]
        )
        == 1
    )
