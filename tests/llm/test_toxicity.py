"""Test held-out accuracy on the sample corpus, and ordinal grades on texts with made-up insults."""

import random

import numpy as np
from pyspark.sql.functions import avg, col

from pumpledger.llm.frames import read_table
from pumpledger.llm.queries import SEVERITY_QUANTILES
from pumpledger.llm.toxicity import fit_toxicity_model, labelled_sample
from tests.comparing import assert_rows_equal, create_df, get_physical_plan
from tests.llm.corpora import create_documents_df, generate_words

LABEL_SCHEMA = "doc_id bigint, grade int"
INSULTS_BY_GRADE = ([], ["twyt"] * 2, ["zqurx"] * 2, ["vryxx"] * 2)


def generate_graded_texts(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    word_lists = [
        generate_words(rng, 30) + INSULTS_BY_GRADE[i % 4] for i in range(count)
    ]
    return [" ".join(rng.sample(words, len(words))) for words in word_lists]


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(
    spark, data_root
):
    corpus_dir = str(data_root / "sf0.1")
    docs_df = read_table(spark, corpus_dir, "documents")
    labels_df = read_table(spark, corpus_dir, "labels").withColumnRenamed(
        "toxic", "grade"
    )
    is_held_out = col("doc_id") % 5 == 0
    train_df = labelled_sample(docs_df, labels_df.where(~is_held_out))
    model = fit_toxicity_model(train_df, split_at=SEVERITY_QUANTILES)
    scored_df = (
        model.score_documents(docs_df.where(is_held_out))
        .drop("grade")
        .join(labels_df, "doc_id")
    )
    flag_rates = dict(
        scored_df.groupBy("grade").agg(avg(col("toxic").cast("int"))).collect()
    )
    assert flag_rates[1] > 0.9 and flag_rates[0] < 0.005
    assert model.grades.tolist() == [0, 1, 2, 3]


def test_ordinal_model_recovers_grades_with_increasing_thresholds(spark):
    labels_df = create_df(
        spark, LABEL_SCHEMA, [(doc_id, doc_id % 4) for doc_id in range(400)]
    )
    model = fit_toxicity_model(
        labelled_sample(
            create_documents_df(spark, generate_graded_texts(1, 400)), labels_df
        )
    )
    assert (np.diff(model.thresholds) > 0).all()

    toxic_suffix_text = (
        " ".join(generate_words(random.Random(3), 400))
        + " " * 3_000_000
        + "VRYXX, vryxxes!"
    )
    scored_df = model.score_documents(
        create_documents_df(
            spark, [*generate_graded_texts(2, 40), None, toxic_suffix_text]
        )
    )
    *graded_rows, null_text_row, toxic_suffix_row = sorted(scored_df.collect())
    assert [row.grade for row in graded_rows] == [0, 1, 2, 3] * 10
    assert np.allclose(
        [row.severity for row in graded_rows], [0, 1, 2, 3] * 10, atol=0.25
    )
    assert toxic_suffix_row.toxic and not null_text_row.toxic
    assert "Exchange" not in get_physical_plan(scored_df)


def test_sample_size_is_capped_per_grade(spark):
    labels_df = spark.range(3000).selectExpr("id AS doc_id", "int(id < 10) AS grade")
    docs_df = spark.range(3000).selectExpr("id AS doc_id", "string(id) AS text")
    sample_df = labelled_sample(
        docs_df.union(docs_df), labels_df, examples_per_grade=50
    )
    assert_rows_equal(sample_df.groupBy("grade").count(), [(0, 50), (1, 10)])


def test_model_without_positive_examples_flags_nothing(spark):
    docs_df = create_documents_df(spark, ["vryxx", None])
    for label_rows in ([], [(0, 0), (1, None)]):
        model = fit_toxicity_model(
            labelled_sample(docs_df, create_df(spark, LABEL_SCHEMA, label_rows))
        )
        assert_rows_equal(
            model.score_documents(docs_df).drop("doc_id"), [(False, 0.0, 0.0, 0)] * 2
        )
