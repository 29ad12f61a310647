"""Word-level language identification with a linear-chain conditional random field (CRF).

Each word is scored per language using affix, character n-gram and lexicon features. Learned
transition weights link adjacent words, and forward-backward computes the marginal probabilities.
A text is assigned the language with the largest expected fraction of its words.

Labels are usually only available per document, so the CRF is trained on synthetic code-switched
sequences, built by splicing together runs of words from documents in different languages.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, pmod, substring, xxhash64

from pumpledger.llm.batches import map_texts, utf8_bytes
from pumpledger.llm.chains import forward_backward
from pumpledger.llm.frames import sample_per_label
from pumpledger.llm.linear import SparseRows, minimise, concat_features
from pumpledger.llm.words import (
    Words,
    is_letter_or_mark,
    expand_counts,
    iter_word_chunks,
)

UNDETERMINED = "und"

_HASH_BITS = 16
_NGRAMS = (1, 2, 3)
_AFFIXES = (1, 2, 3, 4)
_LEXICON_WORDS = 1_000
_LEXICON_MIN_COUNT = 4
_PREDICTION_SCHEMA = "struct<lang:string,score:double,spans:array<struct<lang:string,start:bigint,end:bigint>>>"


@dataclass(frozen=True)
class LanguageModel:
    """A fitted CRF. ``weights`` has a row per language: hashed features, then lexicon features."""

    languages: list[str]
    lexicons: list[np.ndarray]
    weights: np.ndarray
    transitions: np.ndarray

    def predict(self, text: Column) -> Column:
        """Return a struct of the dominant ``lang``, its word fraction ``score``, and ``spans``.

        Spans are runs of words in one language, as zero-based, end-exclusive code point offsets.
        If the text is null or has no letters, or the model has no languages, the result is ``und``
        with score 0 and no spans. Ties go to the first language in code point order. Multi-megabyte
        texts are processed in chunks, with the chain restarting after each megabyte.
        """
        return map_texts(text, self._predict_all, _PREDICTION_SCHEMA)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the fields of ``predict`` for every row, with no shuffle."""
        predictions = docs.select(
            "doc_id", self.predict(col("text")).alias("prediction")
        )
        return predictions.select("doc_id", "prediction.*")

    def features(self, words: Words, word_indices: np.ndarray) -> SparseRows:
        """Build a sparse feature matrix with one row per entry in ``word_indices``."""
        char_features = [words.ngrams(word_indices, length) for length in _NGRAMS]
        char_features += [words.prefixes(word_indices, length) for length in _AFFIXES]
        char_features += [words.suffixes(word_indices, length) for length in _AFFIXES]
        feature_groups = [
            (rows, (hashes >> 64 - _HASH_BITS).view(np.int64))
            for rows, hashes in char_features
        ]
        for column, lexicon in enumerate(self.lexicons, start=1 << _HASH_BITS):
            matched_rows = np.flatnonzero(np.isin(words.hashes[word_indices], lexicon))
            feature_groups.append((matched_rows, np.full(len(matched_rows), column)))
        return SparseRows(len(word_indices), *concat_features(feature_groups))

    def _predict_all(self, texts: list[bytes]) -> list[tuple]:
        totals = np.zeros((len(texts), len(self.languages)))
        has_letter = [False] * len(texts)
        spans = [[] for _ in texts]
        offsets = [0] * len(texts)
        for text_indices, words in iter_word_chunks(
            texts if self.languages else [], is_letter_or_mark
        ):
            marginals = self._marginals(words)
            for total, probabilities in zip(totals.T, marginals):
                total += np.bincount(
                    text_indices[words.text_of], probabilities, len(texts)
                )
            for text_index, chunk, runs in zip(
                text_indices, words.texts, _iter_label_runs(words, marginals)
            ):
                for label, start, end in runs + [
                    0,
                    offsets[text_index],
                    offsets[text_index],
                ]:
                    _add_span(spans[text_index], self.languages[label], start, end)
                has_letter[text_index] |= any(map(str.isalpha, chunk))
                offsets[text_index] += len(chunk)
        return [
            (
                (
                    self.languages[total.argmax()],
                    round(total.max() / total.sum(), 9),
                    text_spans,
                )
                if is_identifiable
                else (UNDETERMINED, 0.0, [])
            )
            for total, text_spans, is_identifiable in zip(totals, spans, has_letter)
        ]

    def _marginals(self, words: Words) -> np.ndarray:
        """Return per-word language probabilities, scoring each distinct word only once."""
        if not len(words.hashes):
            return np.zeros((len(self.languages), 0))
        unique_indices, inverse_indices = words.distinct()
        features = self.features(words, unique_indices)
        scores = np.stack(
            [features.times(weights)[inverse_indices] for weights in self.weights]
        )
        is_first = np.diff(words.text_of, prepend=-1) != 0
        return forward_backward(scores, self.transitions, is_first).marginals


def fit_language_model(
    docs: DataFrame,
    *,
    documents_per_language: int = 500,
    excerpt_characters: int = 1_000,
    steps: int = 120,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on rows with a non-null ``lang`` and at least one letter in ``text``.

    Training uses up to ``documents_per_language`` distinct texts per language, with one excerpt of
    up to ``excerpt_characters`` from each. Both the texts and excerpt offsets are chosen by hash.
    """
    text = col("text")
    max_offset = greatest(F.length(text) - excerpt_characters, lit(0))
    start = (pmod(xxhash64(text), max_offset + 1) + 1).cast("int")
    excerpts = docs.where(text.rlike(r"\p{L}")).select(
        col("lang").cast("string"),
        xxhash64(lit(seed), text).alias("key"),
        utf8_bytes(substring(text, start, excerpt_characters)).alias("excerpt"),
    )
    sample = sorted(
        sample_per_label(excerpts, "key", "lang", documents_per_language).collect()
    )

    languages = sorted({row.lang for row in sample})
    words = Words([row.excerpt for row in sample], is_letter_or_mark)
    labels = np.array([languages.index(row.lang) for row in sample], np.int64)[
        words.text_of
    ]
    initial_model = LanguageModel(
        languages,
        lexicons=[
            _build_lexicon(words.hashes[labels == label])
            for label in range(len(languages))
        ],
        weights=np.zeros((len(languages), (1 << _HASH_BITS) + len(languages))),
        transitions=np.zeros((len(languages), len(languages))),
    )
    return (
        _train_model(initial_model, words, labels, steps, seed)
        if len(labels)
        else initial_model
    )


def _iter_label_runs(words: Words, marginals: np.ndarray) -> Iterator[np.ndarray]:
    """Yield, per text, the (label, start, end) of each run of words with the same top label."""
    labels = marginals.argmax(axis=0)
    run_keys = words.text_of * len(marginals) + labels
    is_start = np.diff(run_keys, prepend=-1) != 0
    is_end = np.diff(run_keys, append=-1) != 0
    text_indices = words.text_of[is_start]
    bounds = (
        np.stack([words.starts[is_start], words.ends[is_end]])
        - words.text_starts[text_indices]
    )
    split_indices = np.searchsorted(text_indices, np.arange(1, len(words.texts)))
    yield from np.split(np.column_stack([labels[is_start], *bounds]), split_indices)


def _add_span(spans: list[tuple], language: str, start: int, end: int) -> None:
    """Append a span, merging it with the previous one if the language continues across chunks."""
    if spans and spans[-1][0] == language:
        start = spans.pop()[1]
    spans.append((language, start, end))


def _build_lexicon(hashes: np.ndarray) -> np.ndarray:
    unique_hashes, counts = np.unique(hashes, return_counts=True)
    top_indices = np.argsort(-counts, kind="stable")[:_LEXICON_WORDS]
    return unique_hashes[top_indices[counts[top_indices] >= _LEXICON_MIN_COUNT]]


def _sample_spliced_sequences(
    words: Words, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample sequences of four ~12-word runs. Return word indices and a sequence-start mask."""
    starts = rng.integers(len(words.hashes), size=256)
    max_lengths = words.offsets[words.text_of[starts] + 1] - starts
    run_indices, offsets = expand_counts(
        np.minimum(rng.geometric(1 / 12, len(starts)), max_lengths)
    )
    return starts[run_indices] + offsets, (offsets == 0) & (run_indices % 4 == 0)


def _train_model(
    initial_model: LanguageModel,
    words: Words,
    labels: np.ndarray,
    steps: int,
    seed: int,
) -> LanguageModel:
    """Maximise the conditional likelihood, sampling new spliced sequences at each step."""
    rng = np.random.default_rng(seed)
    num_languages, num_features = initial_model.weights.shape

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        weights, transitions = np.hsplit(parameters, [num_features])
        word_indices, is_first = _sample_spliced_sequences(words, rng)
        features = initial_model.features(words, word_indices)
        scores = np.stack([features.times(row) for row in weights])
        expected = forward_backward(scores, transitions, is_first)
        observed = np.eye(num_languages)[:, labels[word_indices]]
        observed_pairs = (observed[:, :-1] * ~is_first[1:]) @ observed[:, 1:].T
        weight_grad = [
            features.gradient(row, num_features)
            for row in expected.marginals - observed
        ]
        return np.hstack(
            [weight_grad + 0.02 * weights, expected.pairs - observed_pairs]
        )

    initial_params = np.hstack([initial_model.weights, initial_model.transitions])
    weights, transitions = np.hsplit(
        minimise(compute_gradient, initial_params, steps, rate=0.1), [num_features]
    )
    return replace(
        initial_model, weights=weights.copy(), transitions=transitions.copy()
    )
