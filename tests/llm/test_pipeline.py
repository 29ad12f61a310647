"""Test the pipeline end to end, and each stage and report on edge-case and empty tables."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from pumpledger.llm import queries
from pumpledger.llm.fingerprints import MinHasher
from pumpledger.llm.language_id import fit_language_model
from pumpledger.llm.licenses import scan_licenses
from pumpledger.llm.sharding import assign_shards
from tests.comparing import (
    assert_rows_equal,
    create_df,
    get_physical_plan,
    collect_rows,
)
from tests.llm.corpora import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, generate_words
from tests.test_plans import settings

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    _metadata locator spot digest copies size fingerprint component ids score found scan prediction
    column_2 _range _right_doc_id dotted.name
""".split()

REPORTS = {
    "languages": lambda docs_df: fit_language_model(docs_df).identify(docs_df),
    "licenses": scan_licenses,
    "fingerprints": MinHasher().fingerprint_documents,
    "shards": lambda docs_df: assign_shards(docs_df, 3),
}


@pytest.fixture(scope="module")
def awkward(spark):
    """Return documents with nulls, duplicate rows, an ID with two texts and conflicting columns."""
    rows = [(doc_id, text, "en", "web") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        *rows[5:7],
        (5, "another text", None, None),
        (None, "no id", "de", "web"),
        (),
    ]
    return create_df(spark, DOCUMENT_SCHEMA, rows).select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_and_empty_input(
    spark, odd_corpus, awkward, name, stage
):
    result_df = stage(spark, awkward, odd_corpus)
    rows = collect_rows(result_df)
    if name == corpus_pipeline.STAGES[-1][0]:
        assert len(rows) == awkward.count()
    else:
        assert result_df.dtypes == awkward.dtypes
        assert rows and set(rows) <= set(collect_rows(awkward))
    assert stage(spark, awkward.limit(0), odd_corpus).isEmpty()


@pytest.mark.parametrize("name", REPORTS)
def test_report_returns_one_row_per_input_row(awkward, name):
    report = REPORTS[name](awkward).toArrow()
    assert_rows_equal(report.select(["doc_id"]), collect_rows(awkward.select("doc_id")))
    assert REPORTS[name](awkward.limit(0)).isEmpty()


def test_pipeline_deduplicates_filters_and_resamples_documents(spark, tmp_path):
    rng = random.Random(8)
    clean_texts = [" ".join(generate_words(rng, 3000)) for _ in range(12)]
    # "vryxx" is an insult made up for this test.
    toxic_texts = [" ".join(generate_words(rng, 40) + ["vryxx"] * 4) for _ in range(12)]
    texts = [
        *clean_texts,
        *toxic_texts,
        clean_texts[0].upper(),
        clean_texts[1].rpartition(" ")[0] + " changed",
    ]
    sources = ["b" if doc_id in (2, 3, 4, 5) else "a" for doc_id in range(len(texts))]
    documents = pa.table(
        {"doc_id": range(len(texts)), "text": texts, "source": sources}
    )
    pq.write_table(documents, tmp_path / "documents.parquet")
    labels = pa.table({"doc_id": range(22), "toxic": [0] * 12 + [1] * 10})
    pq.write_table(labels, tmp_path / "labels.parquet")

    tokens_df = corpus_pipeline.run(spark, str(tmp_path))
    copy_counts = dict(tokens_df.groupBy("doc_id").count().collect())
    assert [copy_counts.pop(doc_id) for doc_id in (2, 3, 4, 5)] == [2, 2, 2, 2]
    assert list(copy_counts.values()) == [1] * 4 and set(copy_counts) <= {
        24,
        1,
        *range(6, 12),
    }
    decoded = queries.load_standard_codec().decode(col("ids"), readable=True)
    for doc_id, text in tokens_df.select("doc_id", decoded).collect():
        assert text.strip() == texts[doc_id].lower()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[1:4])
def test_stage_returns_same_rows_with_broadcast_disabled(
    spark, odd_corpus, awkward, monkeypatch, name, stage
):
    expected = collect_rows(stage(spark, awkward, odd_corpus))
    monkeypatch.setattr("pumpledger.llm.frames.BROADCAST_ROWS", -1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = stage(spark, awkward, odd_corpus)
        assert_rows_equal(result_df, expected)
        assert "Broadcast" not in get_physical_plan(result_df)
