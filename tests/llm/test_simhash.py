"""Test SimHash fingerprints and clusters against brute force, and the covering mask guarantee."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import create_map, lit

from pumpledger.llm import queries
from pumpledger.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    find_spanning_edges,
)
from tests.comparing import assert_rows_equal, create_df, collect_rows
from tests.llm.corpora import generate_words, read_documents


def compute_expected_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def compute_expected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize("radius", [0, 2, 4])
def test_masks_cover_all_bit_flips_within_radius(radius):
    flips = [
        sum(bits) for bits in combinations([1 << bit for bit in range(64)], radius)
    ]
    flips = np.array(flips, np.uint64)
    masks = np.array(build_covering_masks(radius)).view(np.uint64)
    assert (flips[:, None] & masks == 0).any(axis=1).all()
    assert np.bitwise_count(masks).min() >= 32


def test_repeated_mask_refinement_reduces_free_bits_to_radius():
    mask, free_bit_counts = 0, [64]
    while free_bit_counts[-1] > 4 and len(free_bit_counts) < 9:
        mask = min(
            build_covering_masks(4, mask),
            key=lambda refined_mask: (refined_mask % 2**64).bit_count(),
        )
        free_bit_counts.append(64 - (mask % 2**64).bit_count())
    assert free_bit_counts[:4] == [64, 32, 16, 8] and free_bit_counts[-1] == 4


def test_clusters_match_all_pairs_comparison(spark, odd_corpus):
    fingerprints = {
        row["doc_id"]: compute_expected_fingerprint(row["text"])
        for row in read_documents(odd_corpus)
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    component_ids = compute_expected_components(fingerprints, edges)
    assert_rows_equal(
        queries.near_duplicates(spark, odd_corpus),
        [
            (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
            for doc_id in fingerprints
        ],
    )


@pytest.mark.parametrize("capacity", [24, 2048])
def test_spanning_edges_preserve_connectivity_in_dense_clusters_and_chains(
    spark, capacity
):
    rng = random.Random(4)

    def flip_bits(value: int, num_bits: int, positions: range = range(63)) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(positions, num_bits))

    fingerprints = [
        flip_bits(-12345, rng.randint(0, 9), range(0, 63, 3)) for _ in range(400)
    ] + [0]
    for _ in range(200):
        fingerprints.append(flip_bits(fingerprints[-1], rng.choice([4, 4, 4, 5])))
    near_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= 4
    ]

    fingerprints_df = create_df(
        spark, "fingerprint bigint", [(value,) for value in fingerprints]
    )
    edges = collect_rows(find_spanning_edges(fingerprints_df, 4, capacity).distinct())
    assert compute_expected_components(
        fingerprints, edges
    ) == compute_expected_components(fingerprints, near_pairs)


def test_keeps_one_row_per_cluster_with_duplicate_or_null_ids(spark):
    rng = random.Random(6)
    text_a, text_b, text_c, text_d = (
        " ".join(generate_words(rng, 200)) for _ in range(4)
    )
    expected = [(1, text_a), (2, text_b), (2, text_c), (None, text_d)]
    duplicates = [
        (1, text_a),
        (2, text_a.replace(" ", "\n")),
        (None, text_b),
        (None, text_d),
        (3, text_c),
    ]
    docs_df = create_df(spark, "doc_id bigint, text string", duplicates + expected)
    unorderable_col = create_map(lit("id"), "doc_id")
    assert_rows_equal(
        drop_near_duplicates(docs_df.withColumn("row", unorderable_col)).drop("row"),
        expected,
    )
