"""Compact document fingerprints using one-permutation MinHash.

Each shingle is hashed once and assigned to a bin, and each bin keeps its minimum hash (Li, Owen and
Zhang, 2012). Empty bins copy the first non-empty bin in a per-bin probe sequence, following the
optimal densification of Shrivastava (2017). Only the lowest bits of each bin are stored, and the
similarity estimate is corrected for random collisions (b-bit MinHash; Li and König, 2010).
"""

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, greatest, lit, when

from pumpledger.llm.batches import map_texts
from pumpledger.llm.words import SpanHashes, mix64, expand_counts, iter_word_chunks


@dataclass(frozen=True)
class MinHasher:
    """Computes ``bins * bits / 8``-byte fingerprints, comparable only under identical settings.

    Text is lowercased and tokenised on whitespace. A text with fewer than ``shingle_words`` words
    forms a single shingle, so null, empty and blank texts match each other but no other text.
    """

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self):
        if (
            not 1 <= self.bits <= 8
            or self.bins < 8
            or self.bins % 8
            or self.shingle_words < 1
        ):
            raise ValueError(
                "need 1 to 8 bits, bins in eights, and at least one word per shingle"
            )

    def fingerprint(self, text: Column) -> Column:
        """Return the packed fingerprint of ``text`` as a binary column."""
        return map_texts(text, self._fingerprints, "binary")

    def fingerprint_documents(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``fingerprint`` per row, including duplicates, with no shuffle."""
        return docs.select("doc_id", self.fingerprint(col("text")).alias("fingerprint"))

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprints. Null if either is null."""

        @arrow_udf("double")
        def bin_match_rate(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
            return pa.array(
                (self._unpack(left_batch) == self._unpack(right_batch))
                .all(axis=2)
                .mean(axis=1)
            )

        collision_prob = 0.5**self.bits
        corrected = (bin_match_rate(left, right) - collision_prob) / (
            1 - collision_prob
        )
        return when(left.isNotNull() & right.isNotNull(), greatest(corrected, lit(0.0)))

    def _shingles(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of every shingle."""
        counts = np.zeros(len(texts), np.int64)
        hashes = []
        for text_indices, words in iter_word_chunks(
            texts, lambda char: not char.isspace()
        ):
            np.add.at(counts, text_indices, words.counts)
            hashes.append(words.hashes)
        widths = np.minimum(counts, self.shingle_words)
        rows, starts = expand_counts(counts - widths + 1)
        starts += (counts.cumsum() - counts)[rows]
        return rows, SpanHashes(np.concatenate(hashes))(starts, starts + widths[rows])

    def _fingerprints(self, texts: list[bytes]) -> list[bytes]:
        rows, shingles = self._shingles(texts)
        bin_indices = rows * self.bins + ((shingles >> 32) * self.bins >> 32).astype(
            np.int64
        )
        min_hashes = np.full(len(texts) * self.bins, np.iinfo(np.uint64).max, np.uint64)
        np.minimum.at(min_hashes, bin_indices, shingles)
        is_filled = np.zeros(len(min_hashes), bool)
        is_filled[bin_indices] = True
        self._densify(min_hashes, is_filled)
        return self._pack(min_hashes.reshape(-1, self.bins))

    def _densify(self, min_hashes: np.ndarray, is_filled: np.ndarray) -> None:
        """Fill empty bins in place. Probes depend only on the bin and attempt, not the text."""
        empty_bins = np.flatnonzero(~is_filled)
        bins = np.arange(self.bins)
        seeds = self._bin_seeds()
        for attempt in count(1):
            if not len(empty_bins):
                return
            offsets = (mix64(seeds + attempt) % self.bins).astype(np.int64) - bins
            probed_bins = empty_bins + offsets[empty_bins % self.bins]
            found = is_filled[probed_bins]
            min_hashes[empty_bins[found]] = min_hashes[probed_bins[found]]
            empty_bins = empty_bins[~found]

    def _pack(self, min_hashes: np.ndarray) -> list[bytes]:
        """Rehash each bin with its own seed and pack the lowest bits.

        Without rehashing, bins densified from the same source would have correlated collisions.
        """
        low_bytes = mix64(min_hashes ^ self._bin_seeds()).astype(np.uint8)
        bits = np.unpackbits(low_bytes[:, :, None], axis=2)[:, :, -self.bits :]
        packed = np.packbits(bits.reshape(-1, self.bins * self.bits), axis=1)
        return [row.tobytes() for row in packed]

    def _unpack(self, fingerprints: pa.Array) -> np.ndarray:
        packed = b"".join(
            fingerprints.fill_null(bytes(self.bins * self.bits // 8)).to_pylist()
        )
        bits = np.unpackbits(np.frombuffer(packed, np.uint8))
        return bits.reshape(len(fingerprints), self.bins, self.bits)

    def _bin_seeds(self) -> np.ndarray:
        return mix64(np.arange(1, self.bins + 1, dtype=np.uint64))
