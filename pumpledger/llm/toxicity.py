"""Toxicity grading with cumulative-link ordinal regression (McCullagh, 1980).

Each text is scored by a weighted sum of sparse word and word-stem counts. Ordered thresholds map
that score to cumulative probabilities: P(grade > k) = sigmoid(score - threshold k). Severity is the
expected grade.

There is no built-in word list, so the model can be trained on any language. Spark counts all words
and stems in the labelled sample and selects those associated with higher grades. Weights are sparse
and non-negative, so no added word can cancel out a toxic one.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, desc, sqrt, when, xxhash64

from pumpledger.folders import materialize
from pumpledger.llm.batches import map_texts, utf8_bytes
from pumpledger.llm.frames import sample_per_label
from pumpledger.llm.linear import SparseRows, minimise, sigmoid, concat_features
from pumpledger.llm.words import Words, is_letter_or_mark, iter_word_chunks

EXAMPLES_PER_GRADE = 4_000
MAX_FEATURES = 1_000

_STEM_LENGTHS = (3, 4, 5, 6, 7)
_PRIOR_WORDS = 100
_MIN_Z_SCORE = 2.0
_ASSESSMENT_SCHEMA = "struct<severity:double,probability:double,grade:int>"


@dataclass(frozen=True)
class ToxicityModel:
    """An ordinal model: sorted feature hashes, weights and thresholds between consecutive grades."""

    features: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def assess(self, text: Column) -> Column:
        """Score the full text. Null and empty texts have no features and get the lowest score.

        Returns a struct of ``severity`` (the expected grade), ``probability`` (P(grade > 0)) and
        ``grade`` (the median grade).
        """
        return map_texts(text, self._assess_all, _ASSESSMENT_SCHEMA)

    def score_documents(
        self, docs: DataFrame, max_probability: float = 0.5
    ) -> DataFrame:
        """Return ``doc_id``, a ``toxic`` flag and the ``assess`` fields for each row."""
        scored_df = docs.select("doc_id", self.assess(col("text")).alias("found"))
        is_toxic = col("found.probability") > max_probability
        return scored_df.select("doc_id", is_toxic.alias("toxic"), "found.*")

    def drop_toxic(self, docs: DataFrame, max_probability: float = 0.5) -> DataFrame:
        """Filter out toxic rows without shuffling or deduplicating."""
        return docs.where(self.assess(col("text"))["probability"] <= max_probability)

    def _assess_all(self, texts: list[bytes]) -> pa.Array:
        raw_scores, word_counts = np.zeros((2, len(texts)))
        for doc_indices, words in iter_word_chunks(texts, is_letter_or_mark):
            unique_indices, inverse = words.distinct()
            word_scores = _extract_known_features(
                words, unique_indices, self.features
            ).times(self.weights)[inverse]
            raw_scores += np.bincount(
                doc_indices[words.text_of], word_scores, len(texts)
            )
            word_counts += np.bincount(doc_indices, words.counts, len(texts))
        exceedance_probs = sigmoid(
            (raw_scores * _length_norm_factors(word_counts))[:, None] - self.thresholds
        )
        fields = {
            "severity": exceedance_probs @ np.diff(self.grades),
            "probability": exceedance_probs.max(axis=1, initial=0),
            "grade": self.grades[(exceedance_probs > 0.5).sum(axis=1)].astype(np.int32),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, examples_per_grade: int = EXAMPLES_PER_GRADE
) -> DataFrame:
    """Sample up to ``examples_per_grade`` documents per grade, returning ``text`` and ``grade``.

    ``labels`` has ``doc_id`` and an integer ``grade``, where 0 is non-toxic. Null and negative
    grades are dropped. Duplicates resolve to the maximum text per ID and maximum grade per text.
    """
    labels = labels.select("doc_id", col("grade").cast("int")).where(col("grade") >= 0)
    sampled_labels = broadcast(
        sample_per_label(labels, "doc_id", "grade", examples_per_grade)
    )
    labelled_docs = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    texts = labelled_docs.groupBy("doc_id", "grade").agg(F.max("text").alias("text"))
    return materialize(
        texts.groupBy("text").agg(F.max("grade").alias("grade")), "examples"
    )


def fit_toxicity_model(
    examples: DataFrame,
    *,
    max_features: int = MAX_FEATURES,
    penalty: float = 0.02,
    split_at: Sequence[float] = (),
) -> ToxicityModel:
    """Fit on a ``labelled_sample``, collecting counts for at most ``max_features`` features.

    For binary labels, ``split_at`` derives finer grades: an initial model scores the flagged
    examples, which are then binned at these quantiles. Unless the sample has both non-toxic and
    flagged examples, the model is empty and predicts severity 0 for every text.
    """
    features = _select_top_features(examples, max_features)
    if not len(features):
        return ToxicityModel(features, np.zeros(0), np.zeros(1, int), np.zeros(0))
    matrix, grades = _build_design_matrix(examples, features)
    model = _fit_elastic_net(features, matrix, grades, penalty)
    if not split_at:
        return model
    scores = matrix.times(model.weights)
    bin_edges = np.quantile(scores[grades > 0], sorted(split_at))
    return _fit_elastic_net(
        features,
        matrix,
        grades + (grades > 0) * np.searchsorted(bin_edges, scores),
        penalty,
    )


def _length_norm_factors(word_counts: np.ndarray) -> np.ndarray:
    """Return factors that downweight counts in long texts, which have more chance matches."""
    return np.sqrt(_PRIOR_WORDS / (word_counts + _PRIOR_WORDS))


def _extract_features(
    words: Words, word_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    unigrams = np.arange(len(word_indices)), words.hashes[word_indices]
    rows, hashes = concat_features(
        [unigrams, *(words.prefixes(word_indices, length) for length in _STEM_LENGTHS)]
    )
    return rows, hashes.view(np.int64)


def _extract_known_features(
    words: Words, word_indices: np.ndarray, features: np.ndarray
) -> SparseRows:
    rows, hashes = _extract_features(words, word_indices)
    columns = pc.index_in(hashes, pa.array(features)).fill_null(-1).to_numpy()
    return SparseRows(len(word_indices), rows[columns >= 0], columns[columns >= 0])


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies per feature. Long texts count once per passage."""
    for batch in batches:
        for doc_indices, words in iter_word_chunks(
            batch["text"].to_pylist(), is_letter_or_mark
        ):
            rows, hashes = _extract_features(words, np.arange(len(words.hashes)))
            postings = pa.table({"text": words.text_of[rows], "feature": hashes})
            postings = postings.group_by(
                ["text", "feature"], use_threads=False
            ).aggregate([])
            postings = postings.append_column(
                "flagged", batch["flagged"].take(doc_indices).take(postings["text"])
            )
            aggregations = [("flagged", "sum"), ("flagged", "count")]
            frequencies = postings.group_by("feature", use_threads=False).aggregate(
                aggregations
            )
            yield from frequencies.rename_columns(
                ["feature", "flagged", "texts"]
            ).to_batches()


def _select_top_features(examples: DataFrame, max_features: int) -> np.ndarray:
    """Select the features most overrepresented in flagged texts, as measured by z-score."""
    is_flagged = (col("grade") > 0).cast("long").alias("flagged")
    base_rate = examples.agg(avg(is_flagged)).first()[0]
    if base_rate in (None, 0, 1):
        return np.zeros(0, np.int64)
    df = examples.select(utf8_bytes(col("text")).alias("text"), is_flagged)
    df = df.mapInArrow(
        _count_document_frequencies, "feature bigint, flagged bigint, texts bigint"
    )
    num_flagged = F.sum("flagged")
    num_texts = F.sum("texts")
    z_score = (num_flagged - num_texts * base_rate) / sqrt(
        (num_texts + 2) * base_rate * (1 - base_rate)
    )
    feature_scores = df.groupBy("feature").agg(
        when(num_flagged > 1, z_score).alias("evidence")
    )
    ranked_features = feature_scores.where(col("evidence") > _MIN_Z_SCORE).orderBy(
        desc("evidence"), "feature"
    )
    return np.sort(ranked_features.limit(max_features).toArrow()["feature"].to_numpy())


def _build_design_matrix(
    examples: DataFrame, features: np.ndarray
) -> tuple[SparseRows, np.ndarray]:
    """Return a sparse matrix of length-normalised feature counts and each example's grade."""

    def count_features(texts: list[bytes]) -> list[tuple]:
        word_counts = np.zeros(len(texts), np.int64)
        flat_indices = []
        for doc_indices, words in iter_word_chunks(texts, is_letter_or_mark):
            matches = _extract_known_features(
                words, np.arange(len(words.hashes)), features
            )
            flat_indices.append(
                doc_indices[words.text_of[matches.rows]] * len(features)
                + matches.columns
            )
            np.add.at(word_counts, doc_indices, words.counts)
        unique_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        row_splits = np.searchsorted(
            unique_indices, np.arange(1, len(texts)) * len(features)
        )
        columns = np.split(unique_indices % len(features), row_splits)
        return list(zip(word_counts, columns, np.split(counts, row_splits)))

    schema = "struct<words:bigint,columns:array<bigint>,counts:array<bigint>>"
    feature_counts = map_texts(col("text"), count_features, schema).alias("counted")
    counts_df = examples.select("grade", xxhash64("text").alias("key"), feature_counts)
    table = counts_df.select("grade", "key", "counted.*").toArrow().sort_by("key")
    word_counts = table["words"].to_numpy()
    doc_indices = pc.list_parent_indices(table["counts"]).to_numpy()
    columns, counts = (
        pc.list_flatten(table[name]).to_numpy() for name in ("columns", "counts")
    )
    matrix = SparseRows(
        len(table),
        doc_indices,
        columns,
        counts * _length_norm_factors(word_counts)[doc_indices],
    )
    return matrix, table["grade"].to_numpy()


def _fit_elastic_net(
    features: np.ndarray, matrix: SparseRows, labels: np.ndarray, penalty: float
) -> ToxicityModel:
    """Fit by maximum likelihood with an elastic net penalty.

    Thresholds are parameterised as an initial value followed by positive increments.
    """
    grades, class_ids, class_counts = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    num_features = len(features)
    num_grades = len(grades)

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        weights = params[:num_features]
        increments = params[num_features:]
        bounds = np.concatenate([[-np.inf], increments.cumsum(), [np.inf]])
        scores = matrix.times(weights)
        prob_below = sigmoid(bounds[class_ids] - scores)
        prob_above = sigmoid(scores - bounds[class_ids + 1])
        weight_grads = matrix.gradient(
            prob_above - prob_below, num_features
        ) + penalty * (1 + weights / 2)
        threshold_grads = (
            np.bincount(class_ids, prob_below)[1:]
            - np.bincount(class_ids, prob_above)[:-1]
        )
        increment_grads = threshold_grads[::-1].cumsum()[::-1]
        increment_grads[1:] -= class_counts[1:-1] / np.expm1(increments[1:])
        return np.concatenate([weight_grads, increment_grads])

    initial_params = np.concatenate([np.zeros(num_features), np.ones(num_grades - 1)])
    lower_bounds = np.concatenate(
        [np.zeros(num_features + 1), np.full(num_grades - 2, 0.1)]
    )
    fitted_params = minimise(
        compute_gradient, initial_params, steps=600, rate=0.5, floor=lower_bounds
    )
    return ToxicityModel(
        features,
        fitted_params[:num_features],
        grades,
        fitted_params[num_features:].cumsum(),
    )
