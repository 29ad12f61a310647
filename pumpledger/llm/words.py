"""Vectorised tokenisation of text batches into flat arrays, with constant-time span hashing."""

import re
import unicodedata
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from pumpledger.llm.batches import SLICE_BYTES, slice_by_size

_CHUNK_PATTERN = re.compile(rb".{1,%d}\S*" % SLICE_BYTES, re.DOTALL)
_SPACE_CODE = ord(" ")
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand per-row item counts into each item's row index and position within that row."""
    rows = np.repeat(np.arange(len(counts)), counts)
    return rows, np.arange(len(rows)) - (np.cumsum(counts) - counts)[rows]


def is_letter_or_mark(character: str) -> bool:
    """Return whether the character is a Unicode letter or combining mark."""
    return unicodedata.category(character)[0] in "LM"


class SpanHashes:
    """Polynomial rolling hashes over a sequence. Equal spans have the same hash at any offset."""

    def __init__(self, symbols: np.ndarray):
        self._sums = np.full(len(symbols) + 1, _BASE, np.uint64).cumprod()
        self._sums[1:] *= symbols
        self._sums.cumsum(out=self._sums)
        self._shifts = np.full(len(symbols) + 1, _INVERSE_BASE, np.uint64).cumprod()

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._shifts[starts])


class Words:
    """A batch of texts tokenised into lower-case runs of characters that satisfy ``is_word_char``.

    The texts are concatenated. Word ``i`` spans the characters ``starts[i]:ends[i]``, and text
    ``t`` has the words ``offsets[t]:offsets[t + 1]``. Non-word characters are replaced by spaces,
    so extending a span one character beyond a word captures the word boundary.
    """

    def __init__(self, texts: Sequence[bytes], is_word_char: Callable[[str], bool]):
        self.texts = [text.decode(errors="replace") for text in texts]
        codes = np.frombuffer(
            f" {' '.join(self.texts)} ".encode("utf-32-le"), np.uint32
        )
        translation_table = np.full(codes.max() + 1, _SPACE_CODE, np.uint32)
        for character in filter(
            is_word_char, map(chr, np.flatnonzero(np.bincount(codes)))
        ):
            translation_table[ord(character)] = ord(character.lower()[0])
        codes = translation_table.take(codes)

        boundaries = np.flatnonzero(np.diff(codes != _SPACE_CODE)) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in self.texts)])
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)
        self.text_of = np.repeat(np.arange(len(texts)), self.counts)
        self.span_hashes = SpanHashes(codes)
        self.hashes = self.span_hashes(self.starts, self.ends)

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a representative index per distinct word, and the vocabulary ID of every word."""
        encoded = pa.array(self.hashes).dictionary_encode()
        vocab_ids = encoded.indices.to_numpy()
        unique_indices = np.empty(len(encoded.dictionary), np.int64)
        unique_indices[vocab_ids] = np.arange(len(vocab_ids))
        return unique_indices, vocab_ids

    def ngrams(self, indices: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return (positions in ``indices``, hashes) for the selected words' character n-grams."""
        starts = self.starts[indices]
        rows, offsets = expand_counts(
            np.maximum(self.ends[indices] - starts - length + 1, 0)
        )
        offsets += starts[rows]
        return rows, self.span_hashes(offsets, offsets + length)

    def prefixes(
        self, indices: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like ``ngrams``, but for prefixes. Words shorter than ``length`` are skipped."""
        rows = self._at_least(indices, length)
        starts = self.starts[indices[rows]]
        return rows, self.span_hashes(starts - 1, starts + length)

    def suffixes(
        self, indices: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like ``ngrams``, but for suffixes. Words shorter than ``length`` are skipped."""
        rows = self._at_least(indices, length)
        ends = self.ends[indices[rows]]
        return rows, self.span_hashes(ends - length, ends + 1)

    def _at_least(self, indices: np.ndarray, length: int) -> np.ndarray:
        return np.flatnonzero(self.ends[indices] - self.starts[indices] >= length)


def iter_word_chunks(
    texts: Sequence[bytes], is_word_char: Callable[[str], bool]
) -> Iterator[tuple[np.ndarray, Words]]:
    """Tokenise texts in batches of about 1-2 MB to limit memory use on long texts.

    Long texts are split at whitespace into chunks, which ``Words`` treats as separate texts.
    The array yielded with each batch maps its chunks to their source text indices.
    """
    splits = [
        _CHUNK_PATTERN.findall(text) if len(text) > SLICE_BYTES else [text]
        for text in texts
    ]
    text_indices = np.repeat(np.arange(len(texts)), list(map(len, splits)))
    chunks = [chunk for text_chunks in splits for chunk in text_chunks]
    for batch_slice in slice_by_size(
        pa.array(map(len, chunks), pa.int64()), 2 * SLICE_BYTES
    ):
        yield text_indices[batch_slice], Words(chunks[batch_slice], is_word_char)
