"""Test license signatures on synthetic notices, keyword prefilters and overlap resolution."""

import random
import re
from re import _parser

from pumpledger.llm import queries
from pumpledger.llm.license_signatures import SIGNATURES, Signature
from pumpledger.llm.licenses import scan_licenses
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpora import create_documents_df, run_statement

NOTICES = {
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2"],
    " * the GNU Lesser General Public\n * License, version 2.1": ["lgpl-2.1"],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
    "See https://creativecommons.org/licenses/by-nc-sa/4.0/.": ["cc-by-nc-sa"],
    "Permission is hereby granted, free of charge, to any person obtaining a copy": [
        "mit"
    ],
    "Dual: MIT License or Apache License, Version 2.0": ["apache-2", "mit"],
    "© Tous droits réservés.": ["all-rights-reserved"],
    "Ich fahre mit dem Bus; the general public has a driving license; cc by Friday.": [],
    "Submit licenses to émit license": [],
    None: [],
}


def generate_matching_text(pattern: _parser.SubPattern, rng: random.Random) -> str:
    """Generate a random string that matches a parsed regex."""
    generators = {
        _parser.LITERAL: chr,
        _parser.RANGE: lambda bounds: chr(rng.randint(*bounds)),
        _parser.IN: lambda choices: generate_matching_text([rng.choice(choices)], rng),
        _parser.BRANCH: lambda branch: generate_matching_text(
            rng.choice(branch[1]), rng
        ),
        _parser.MAX_REPEAT: lambda repeat: generate_matching_text(repeat[2], rng)
        * rng.randint(*repeat[:2]),
    }
    return "".join(generators[opcode](argument) for opcode, argument in pattern)


def test_assigns_most_specific_labels_to_notices(spark):
    scans_df = scan_licenses(create_documents_df(spark, list(NOTICES)))
    assert_rows_equal(scans_df.select("doc_id", "labels"), enumerate(NOTICES.values()))


def test_keyword_prefilter_has_no_false_negatives():
    rng = random.Random(0)
    assert len(set(SIGNATURES)) > 250
    for signature in SIGNATURES:
        for _ in range(60):
            text = generate_matching_text(_parser.parse(signature.pattern), rng)
            assert re.fullmatch(signature.pattern, text)
            assert set(text.split()) & set(signature.keywords.split()), text


def test_resolves_overlaps_by_containment_then_priority_then_order(spark):
    signatures = [
        Signature("inner", "b", "b", 100),
        Signature("outer", "a", "a b c", 10),
        Signature("weak", "p", "p q", 20),
        Signature("strong", "q", "q r", 30),
        Signature("earlier", "y", "y z", 50),
        Signature("later", "x", "x y", 50),
        Signature("echo", "o", "o o", 5),
    ]
    scan = scan_licenses(
        create_documents_df(spark, ["a b c, p q r, x y z, o o o"]), signatures
    ).first()
    unsuppressed = [
        (hit.label, hit.start, hit.end) for hit in scan.detections if not hit.suppressed
    ]
    assert unsuppressed == [
        ("outer", 0, 3),
        ("strong", 4, 6),
        ("earlier", 7, 9),
        ("echo", 9, 11),
    ]
    assert len(scan.detections) == 8 and scan.score == 0.5


def test_base_phrases_match_reference_sql_and_keep_their_labels(spark, odd_corpus):
    report = queries.license_report(spark, odd_corpus).toArrow()
    expected = run_statement(odd_corpus, "base_phrases")
    assert_rows_equal(report.select(expected.column_names), collect_rows(expected))
    for base_labels, labels, score in collect_rows(
        report.select(["base_labels", "labels", "score"])
    ):
        assert set(base_labels.split(",")) - {""} <= set(labels.split(","))
        assert 0 < score <= 1 if labels else score == 0
