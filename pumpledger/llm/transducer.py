"""Byte-pair encoding (BPE) as a streaming transducer with bounded lookahead.

Future input can change earlier tokens only through a chain of merges of increasing rank, each
extending one token further left (Berglund and van der Merwe, 2023). The longest such chain in the
merge list bounds the required lookahead. The transducer buffers a window of about twice that many
bytes and emits the tokens that end before the lookahead region. Words of any length are encoded
exactly, in linear time and constant memory. The buffer is flushed at the end of each word.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice, pairwise, repeat

import numpy as np
import pandas as pd
import pyarrow as pa

# Token IDs of a merge rule: (left, right, merged).
Merge = tuple[int, int, int]


class Transducer:
    """Applies BPE merges to words given as byte token IDs, lowest rank first, then leftmost."""

    def __init__(self, merges: Sequence[Merge]):
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self._pairs = pd.Index(
            [left << 32 | right for left, right, _ in merges], np.int64
        )
        self._results = np.array([merged for _, _, merged in merges], np.int64)
        self._lengths: dict[int, int] = {}
        rank_by_token = {merged: rank for rank, (_, _, merged) in enumerate(merges)}
        for rank, (left, right, merged) in enumerate(merges):
            if max(rank_by_token.get(left, -1), rank_by_token.get(right, -1)) >= rank:
                raise ValueError(f"merge {rank} uses a token that a later merge makes")
            self._lengths[merged] = self._length(left) + self._length(right)
        self.lookahead = self._sufficient_lookahead(merges)
        self.window = 2 * self.lookahead + 2

    def stream(self, symbols: Iterable[int]) -> Iterator[int]:
        """Encode one word, yielding each token once further input can no longer change it."""
        symbols = iter(symbols)
        buffer = list(islice(symbols, self.window))
        while len(buffer) == self.window:
            emitted_bytes = 0
            for token in self._merged(buffer):
                if emitted_bytes + self._length(token) > self.window - self.lookahead:
                    break
                emitted_bytes += self._length(token)
                yield token
            buffer = buffer[emitted_bytes:] + list(islice(symbols, emitted_bytes))
        yield from self._merged(buffer)

    def encode_words(self, symbols: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        """Encode concatenated words, using a vectorised path for words shorter than the window."""
        word_indices = np.repeat(np.arange(len(lengths)), lengths)
        is_short = lengths < self.window
        chunks = list(
            self._flushed(
                symbols[is_short[word_indices]], word_indices[is_short[word_indices]]
            )
        )
        end_offsets = lengths.cumsum()
        for index in np.flatnonzero(~is_short):
            word_symbols = map(
                int, symbols[end_offsets[index] - lengths[index] : end_offsets[index]]
            )
            tokens = np.fromiter(self.stream(word_symbols), np.int64)
            chunks.append((tokens, np.full(len(tokens), index)))
        tokens, word_indices = np.hstack([np.zeros((2, 0), np.int64), *chunks])
        offsets = np.append(
            0, np.bincount(word_indices, minlength=len(lengths)).cumsum()
        )
        ordered_tokens = tokens[word_indices.argsort(stable=True)]
        return pa.ListArray.from_arrays(offsets, ordered_tokens.astype(np.int32))

    def _length(self, token: int) -> int:
        return self._lengths.get(token, 1)

    def _sufficient_lookahead(self, merges: Sequence[Merge]) -> int:
        """Bound the byte distance from the start of the first unstable token to the end of input.

        A token is unstable if further input could change it. ``distances`` tracks the bound for each
        token that could be the first unstable one. A merge either makes an unstable token's left
        neighbour unstable or extends an unstable token to the right.
        """
        distances: dict[int, int] = {}
        for left, right, merged in merges:
            distances[left] = max(
                distances.get(left, 0), distances.get(right, 0) + self._length(left)
            )
            distances[merged] = max(distances.get(merged, 0), distances[left])
        return max([0, *distances.values(), *self._lengths.values()])

    def _merged(self, buffer: Sequence[int]) -> list[int]:
        """Apply merges to a single window, ignoring any surrounding input."""
        get_rank = self._ranks.get
        no_merge_rank = len(self._results)
        tokens = [None, *buffer, None]
        ranks = list(map(get_rank, pairwise(tokens), repeat(no_merge_rank)))
        while (rank := min(ranks)) != no_merge_rank:
            index = ranks.index(rank)
            del tokens[index], ranks[index]
            tokens[index] = merged = self._results.item(rank)
            ranks[index - 1] = get_rank((tokens[index - 1], merged), no_merge_rank)
            ranks[index] = get_rank((merged, tokens[index + 1]), no_merge_rank)
        return tokens[1:-1]

    def _flushed(
        self, tokens: np.ndarray, word_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply one merge per word per iteration, yielding tokens and indices of finished words."""
        no_merge_rank = len(self._results)
        while len(tokens):
            word_starts = np.flatnonzero(np.diff(word_indices, prepend=-1))
            ranks = self._pairs.get_indexer(tokens << 32 | np.roll(tokens, -1))
            ranks[ranks < 0] = ranks[word_starts - 1] = no_merge_rank
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(tokens)), word_starts
            )
            can_merge = best_merges >> 32 != no_merge_rank
            is_active = np.repeat(can_merge, np.diff(word_starts, append=len(tokens)))
            yield tokens[~is_active], word_indices[~is_active]
            merge_indices = best_merges[can_merge] & 0xFFFFFFFF
            tokens[merge_indices] = self._results[ranks[merge_indices]]
            is_active[merge_indices + 1] = False
            tokens = tokens[is_active]
            word_indices = word_indices[is_active]
