"""SimHash near-deduplication with covering locality-sensitive hashing (Pagh, 2016).

Each bit position is assigned a non-zero vector of r + 1 bits. Each such vector v defines a hash
table whose mask selects the positions with an odd dot product with v. Any r positions span at most
r dimensions, so some v is orthogonal to all of them over GF(2) and its mask excludes them all. Two
fingerprints within Hamming distance r are therefore guaranteed to share a bucket.

Fingerprints are deduplicated before the search. Oversized buckets are split recursively on the bits
outside their mask. Each level roughly halves the remaining bits, so the search terminates with no
false negatives. Each bucket emits a spanning forest rather than all matching pairs.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    isnull,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    xxhash64,
)

from pumpledger.folders import materialize
from pumpledger.llm.batches import map_texts
from pumpledger.llm.frames import broadcast_if_small, with_positional_names
from pumpledger.operators.components import connected_components, with_component
from pumpledger.operators.joins import join_on, repartition_by_keys

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BUCKET_CAPACITY = 2048

_SHINGLES_PER_BATCH = 1 << 15


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit fingerprint by a strict bitwise majority of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, with A-Z lowercased, and every shingle occurrence counts.
    Text shorter than ``shingle_words`` forms a single shingle. Null or blank text returns 0.
    """

    def compute_fingerprint(content: bytes) -> int:
        words = content.lower().split()
        shifted_words = (
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
        digests = map(
            xxhash.xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(42)
        )
        bit_counts = np.zeros(64, np.int64)
        num_shingles = 0
        while batch := b"".join(islice(digests, _SHINGLES_PER_BATCH)):
            bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(-1, 64)
            bit_counts += bits.sum(axis=0, dtype=np.uint16)
            num_shingles += len(bits)
        return int.from_bytes(
            np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
        )

    return map_texts(
        text,
        lambda texts: [compute_fingerprint(content) for content in texts],
        "bigint",
    )


def build_covering_masks(radius: int, parent_mask: int = 0) -> list[int]:
    """Build signed masks extending ``parent_mask`` so any ``radius`` other bits are excluded by one.

    Odd-weight vectors are assigned first, starting with the unit vectors. As a result, every mask
    gains at least one bit if more than ``radius`` bits are free, and half of the free bits if there
    are ``2 ** radius`` of them.
    """
    vectors = sorted(
        range(1, 2 << radius), key=lambda v: (v.bit_count() % 2 == 0, v.bit_count())
    )
    free_bits = [bit for bit in range(64) if not parent_mask >> bit & 1]
    masks = set()
    for table_vector in vectors:
        mask = parent_mask
        for index, bit in enumerate(free_bits):
            if (vectors[index % len(vectors)] & table_vector).bit_count() % 2:
                mask |= -(1 << 63) if bit == 63 else 1 << bit
        masks.add(mask)
    return sorted(masks)


def find_spanning_edges(
    fingerprints: DataFrame, radius: int = MAX_DISTANCE, capacity: int = BUCKET_CAPACITY
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connectivity as all fingerprint pairs within radius.

    Buckets are limited to ``capacity`` fingerprints; this does not affect the resulting components.
    """
    if capacity < 1 << radius:
        raise ValueError("a bucket must have room for 2 ** radius fingerprints")
    spark = fingerprints.sparkSession
    bucket_keys = ["mask", "bits"]
    pending = fingerprints.select("fingerprint", lit(0).cast("long").alias("agreed"))
    parent_masks, forests = [0], []
    while parent_masks:
        mask_pairs = [
            (parent, child)
            for parent in parent_masks
            for child in build_covering_masks(radius, parent)
        ]
        masks = spark.createDataFrame(
            pa.table(list(zip(*mask_pairs)), names=["agreed", "mask"])
        )
        pending = repartition_by_keys(
            materialize(pending.distinct(), "pending"), ["fingerprint"]
        )
        entries = pending.join(broadcast_if_small(masks), "agreed").select(
            "fingerprint",
            "mask",
            col("fingerprint").bitwiseAND(col("mask")).alias("bits"),
        )
        oversized = (
            entries.groupBy(bucket_keys)
            .count()
            .where(col("count") > capacity)
            .drop("count")
        )
        oversized = materialize(oversized, "crowded")
        # Safe to collect: the mask count is bounded by the radius and depth, not the data size.
        parent_masks = [
            row.mask for row in oversized.select("mask").distinct().collect()
        ]
        oversized = broadcast_if_small(oversized)

        members = sort_array(collect_set("fingerprint")).alias("members")
        buckets = (
            entries.join(oversized, bucket_keys, "left_anti")
            .groupBy(bucket_keys)
            .agg(members)
        )
        candidates = buckets.where(size("members") > 1).select("members")
        forests.append(
            candidates.mapInArrow(
                lambda batches: _build_spanning_forests(batches, radius),
                "a bigint, b bigint",
            )
        )
        pending = entries.join(oversized, bucket_keys, "left_semi")
        pending = pending.select("fingerprint", col("mask").alias("agreed"))
    return reduce(DataFrame.union, forests)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum ID).

    Blank texts have fingerprint 0 and are matched like any other. Duplicate rows are preserved.
    ``component_id`` is null only if every ID in the group is null.
    """
    doc_components = _assign_components(docs, shingle_words, max_distance)
    component_ids = doc_components.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return join_on(doc_components, component_ids, ["component"]).drop("component")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one full row per near-duplicate group, choosing the smallest ID (nulls last).

    Ties are broken deterministically by row content. Texts are filtered by ID without a shuffle
    when the dropped IDs can be broadcast. Fingerprints are recomputed only for IDs shared by both
    retained and dropped rows.
    """
    doc_components = _assign_components(docs, shingle_words, max_distance)
    first_doc = F.min(struct(isnull("doc_id"), "doc_id", "fingerprint")).alias("first")
    representatives = (
        doc_components.groupBy("component")
        .agg(first_doc)
        .select("first.doc_id", "first.fingerprint")
    )
    flags = doc_components.select("doc_id", lit(False).alias("leads"))
    flags = flags.union(representatives.select("doc_id", lit(True)))
    counts_by_id = flags.groupBy("doc_id").agg(
        count_if("leads").alias("staying"), count_if(~col("leads")).alias("given")
    )
    affected_ids = materialize(
        counts_by_id.where(col("staying") < col("given")), "dropped"
    )

    renamed_df = with_positional_names(docs, "doc_id", "text")
    deduped_df = join_on(
        renamed_df,
        broadcast_if_small(affected_ids.select("doc_id")),
        ["doc_id"],
        "left_anti",
    )
    ambiguous_ids = affected_ids.where(col("staying") > 0).select("doc_id")
    if not ambiguous_ids.isEmpty():
        candidates = join_on(
            renamed_df, broadcast_if_small(ambiguous_ids), ["doc_id"], "left_semi"
        )
        deduped_df = deduped_df.unionByName(
            _select_representative_rows(candidates, representatives, shingle_words)
        )
    return deduped_df.toDF(*docs.columns)


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and connected ``component``."""
    fingerprint = simhash(col("text"), shingle_words).alias("fingerprint")
    fingerprints = materialize(docs.select("doc_id", fingerprint), "fingerprints")
    components = connected_components(find_spanning_edges(fingerprints, max_distance))
    return materialize(
        with_component(fingerprints, "fingerprint", components), "groups"
    )


def _select_representative_rows(
    df: DataFrame, representatives: DataFrame, shingle_words: int
) -> DataFrame:
    """Select one row per representative ID and fingerprint, reducing duplicates before the shuffle."""
    row = struct(*df.columns)
    min_hash_row = min_by(row, xxhash64(row.cast("string"))).alias("row")
    fingerprinted_df = df.withColumn("fingerprint", simhash(col("text"), shingle_words))
    deduped_df = fingerprinted_df.groupBy(representatives.columns).agg(min_hash_row)
    return join_on(
        deduped_df, representatives, representatives.columns, "left_semi"
    ).select("row.*")


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Run breadth-first search in each bucket, emitting edges from each root to reachable members."""
    for batch in batches:
        edges = set()
        for members in batch["members"]:
            unvisited = members.values.to_numpy()
            while len(unvisited) > 1:
                root = int(unvisited[0])
                frontier = unvisited[:1]
                unvisited = unvisited[1:]
                while len(frontier) and len(unvisited):
                    distances = np.bitwise_count(
                        (frontier[:, None] ^ unvisited).view(np.uint64)
                    )
                    within_radius = (distances <= radius).any(axis=0)
                    frontier = unvisited[within_radius]
                    unvisited = unvisited[~within_radius]
                    edges.update(zip(repeat(root), frontier.tolist()))
        if edges:
            yield pa.record_batch(list(zip(*edges)), names=["a", "b"])
