"""Test forward-backward against brute force, and language ID on held-out and code-switched text."""

import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from pumpledger.llm import queries
from pumpledger.llm.chains import LANE_LENGTH, forward_backward
from pumpledger.llm.frames import read_table
from pumpledger.llm.language_id import fit_language_model
from tests.comparing import assert_rows_equal
from tests.llm.corpora import create_documents_df, read_documents


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = rng.integers(1, 6, size=100)
    scores = rng.normal(size=(3, lengths.sum()))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise([0, *lengths.cumsum()]):
        paths = np.array(list(product(range(3), repeat=end - start)))
        positions = np.arange(start, end)
        label_pairs = paths[:, :-1], paths[:, 1:]
        path_weights = np.exp(
            scores[paths, positions].sum(axis=1) + transitions[label_pairs].sum(axis=1)
        )[:, None]
        np.add.at(marginals, (paths, positions), path_weights / path_weights.sum())
        np.add.at(transition_counts, label_pairs, path_weights / path_weights.sum())

    is_sequence_start = np.isin(np.arange(lengths.sum()), lengths.cumsum() - lengths)
    posterior = forward_backward(scores, transitions, is_sequence_start)
    assert np.allclose(posterior.marginals, marginals) and np.allclose(
        posterior.pairs, transition_counts
    )


def test_evidence_propagates_across_lanes_with_strong_self_transitions():
    scores = np.zeros((2, 10 * LANE_LENGTH))
    scores[0, 700] = np.log(3)
    posterior = forward_backward(
        scores, 40 * np.eye(2), np.arange(scores.shape[1]) == 0
    )
    assert np.allclose(posterior.marginals[0], 0.75)


def test_identifies_held_out_documents_and_marks_non_alphabetic_as_undetermined(
    spark, odd_corpus
):
    predictions = {
        row.doc_id: row
        for row in queries.document_languages(spark, odd_corpus).collect()
    }
    is_correct = []
    for document in read_documents(odd_corpus):
        row = predictions.pop(document["doc_id"])
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert (row.lang_pred != "und") == any(map(str.isalpha, document["text"] or ""))
        assert 0 <= row.score <= 1
        if row.held_out and document["lang"]:
            is_correct.append(row.lang_pred == document["lang"])
    assert not predictions and np.mean(is_correct) >= 0.97


def test_detects_language_switch_within_a_few_words(spark, sample_archive):
    model = fit_language_model(
        read_table(spark, sample_archive, "documents").where("doc_id < 800")
    )
    held_out_docs = [
        row for row in read_documents(sample_archive) if row["doc_id"] >= 800
    ]
    lines_by_lang = {lang: [] for lang in model.languages}
    for row in held_out_docs:
        lines_by_lang[row["lang"]] += row["text"].split("\n")
    snippets = {
        lang: max(lines, key=len)[:299] + " " for lang, lines in lines_by_lang.items()
    }
    lang_order = ["en", "de", "fr", "en", "es"]
    prediction = model.identify(
        create_documents_df(spark, ["".join(snippets[lang] for lang in lang_order)])
    ).first()

    assert [span.lang for span in prediction.spans] == lang_order
    assert [span.start for span in prediction.spans] == pytest.approx(
        range(0, 1500, 300), abs=20
    )
    assert prediction.lang == "en" and 0.3 < prediction.score < 0.5

    long_doc_prediction = model.identify(
        create_documents_df(spark, [snippets["de"] * 8000 + snippets["fr"] * 4000])
    ).first()
    assert [span.lang for span in long_doc_prediction.spans] == ["de", "fr"]
    assert [span.end for span in long_doc_prediction.spans] == pytest.approx(
        [2_400_000, 3_600_000], abs=20
    )


def test_language_is_undetermined_without_training_labels(spark):
    docs_df = create_documents_df(spark, ["words without a label", None])
    assert_rows_equal(
        fit_language_model(docs_df).identify(docs_df),
        [(0, "und", 0.0, []), (1, "und", 0.0, [])],
    )
