"""Test jump hashing against the published scalar algorithm, and the shard manifest invariants."""

import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from pumpledger.llm import queries
from pumpledger.llm.sharding import (
    assign_shards,
    jump_hash,
    get_reassigned_rows,
    shard_for_key,
    write_shards,
)
from tests.comparing import assert_rows_equal, create_df
from tests.llm.corpora import read_documents


def compute_expected_shard(doc_id: int, num_shards: int) -> int:
    key = xxhash.xxh64_intdigest(str(doc_id).encode(), 42)
    shard = -1
    next_shard = 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shards", [1, 2, 16, 100])
def test_adding_shard_stays_balanced_and_only_moves_keys_to_new_shard(shards):
    keys = np.random.default_rng(0).integers(2**64, size=400_000, dtype=np.uint64)
    before = jump_hash(keys, shards)
    after = jump_hash(keys, shards + 1)
    assert set(after[before != after]) == {shards}
    assert np.bincount(after) == pytest.approx(len(keys) / (shards + 1), rel=0.06)


def test_manifest_matches_reference_implementation(spark, odd_corpus):
    shard_counts, expected = Counter(), []
    for document in sorted(read_documents(odd_corpus), key=lambda row: row["doc_id"]):
        doc_id = document["doc_id"]
        content = (document["text"] or "").encode()
        shard = compute_expected_shard(doc_id, 16)
        shard_after_resize = compute_expected_shard(doc_id, 17)
        metadata = doc_id, len(content) + 1, zlib.crc32(content), "key"
        expected.append((*metadata, shard, shard_counts[shard], shard_after_resize))
        shard_counts[shard] += 1
    assert_rows_equal(queries.shard_manifest(spark, odd_corpus), expected)


def test_null_and_duplicate_keys_get_contiguous_slots(spark):
    df = create_df(
        spark, "doc_id bigint, slot string, _range string", [(None,)] * 3 + [(5,)] * 300
    )
    assert_rows_equal(
        assign_shards(df, 1).select("slot"), [(slot,) for slot in range(303)]
    )


def test_resharding_moves_only_rows_whose_shard_changes(spark, tmp_path):
    df = spark.range(500).toDF("doc_id")
    write_shards(df, str(tmp_path / "shards"), 4)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows_equal(
        written_df,
        [(doc_id, compute_expected_shard(doc_id, 4)) for doc_id in range(500)],
    )
    reassigned_df = written_df.where(
        shard_for_key(col("doc_id"), 6) != col("shard")
    ).drop("shard")
    assert_rows_equal(get_reassigned_rows(df, 4, grown_to=6), reassigned_df)
