"""Test source mix targets against exact fractions, and the guarantees of systematic sampling."""

import math
from collections import defaultdict
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql.functions import col, lit, when

from pumpledger.llm import queries
from pumpledger.llm.frames import read_table
from pumpledger.llm.mixing import mix_sources, named_weights, plan_mix, cyclic_weights
from tests.comparing import assert_rows_equal, create_df
from tests.llm.corpora import DOCUMENT_SCHEMA, read_documents


def compute_expected_targets(sizes: dict) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([1, 2, 3])
        )
    )
    capped_targets = {}
    while True:
        rate = Fraction(
            sum(sizes.values()) - sum(capped_targets.values()), sum(weights.values())
        )
        over_cap = [
            source
            for source, weight in weights.items()
            if weight * rate > 3 * sizes[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: weight * rate for source, weight in weights.items()
            }
        for source in over_cap:
            capped_targets[source] = 3 * sizes[source]
            del weights[source]


def test_each_source_is_within_one_document_of_target(spark, odd_corpus):
    plan = queries.source_mix(spark, odd_corpus).collect()
    rows_by_source = defaultdict(list)
    texts = {
        row["doc_id"]: (row["text"] or "").encode()
        for row in read_documents(odd_corpus)
    }
    for row in plan:
        assert row.size == len(texts.pop(row.doc_id).split())
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    assert not texts

    for source, target in compute_expected_targets(sizes).items():
        rows, rate = rows_by_source[source], Fraction(target) / sizes[source]
        assert abs(sum(row.taken for row in rows) - target) <= max(
            row.size for row in rows
        )
        for row in rows:
            assert row.source_size == sizes[source] and row.target == pytest.approx(
                float(target)
            )
            assert row.taken in (
                math.floor(rate) * row.size,
                math.ceil(rate) * row.size,
            )

    repartitioned_df = read_table(spark, odd_corpus, "documents").repartition(5)
    mixed_df = mix_sources(repartitioned_df, cyclic_weights(queries.SOURCE_WEIGHTS))
    assert_rows_equal(
        mixed_df.select("doc_id"),
        [(row.doc_id,) for row in plan for _ in range(row.copies)],
    )


def test_named_weights_downsample_dominant_source_and_exclude_unlisted_sources(spark):
    source = (
        when(col("id") < 6000, "web").when(col("id") < 7000, "books").otherwise("spam")
    )
    docs_df = (
        spark.range(8000)
        .select("id", lit("a b"), source)
        .toDF("doc_id", "text", "source")
    )
    plan_df = plan_mix(docs_df, named_weights({"web": 3, "books": 1}), share=0.75)
    assert_rows_equal(
        plan_df.groupBy("source").sum("copies"),
        [("web", 4500), ("books", 1500), ("spam", 0)],
    )


def test_rows_with_duplicate_ids_are_sampled_separately(spark):
    rows = [(1, "a b", None, "big")] * 6 + [
        (1, "c d", None, None),
        (None, "e f", None, None),
    ]
    mixed_df = mix_sources(create_df(spark, DOCUMENT_SCHEMA, rows), cyclic_weights([1]))
    assert_rows_equal(mixed_df, rows[:4] + rows[-2:] * 2)


def test_corpus_without_words_produces_empty_mix(spark):
    plan_df = plan_mix(
        create_df(spark, DOCUMENT_SCHEMA, [(1, None), (2, " ")]), cyclic_weights([1])
    )
    assert_rows_equal(plan_df.select("target", "copies"), [(0.0, 0), (0.0, 0)])
