"""Convert raw documents to training tokens: filter, deduplicate (exact and near), mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory. All but the
last preserve their input columns, including extra ones, and all accept an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from pumpledger.folders import materialize
from pumpledger.llm import queries
from pumpledger.llm.exact_dedup import drop_exact_duplicates
from pumpledger.llm.frames import read_table
from pumpledger.llm.mixing import mix_sources, cyclic_weights
from pumpledger.llm.simhash import drop_near_duplicates
from pumpledger.session import build_session


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the corpus labels. Keep null or empty texts."""
    return queries.standard_toxicity_model(spark, sf_dir).drop_toxic(docs)


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null is treated as empty."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per SimHash cluster (4-word shingles, Hamming distance at most 4)."""
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0 to 3 times to match the source weights. Drop texts with no words."""
    return mix_sources(docs, cyclic_weights(queries.SOURCE_WEIGHTS))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and add digests of the ids and decoded text."""
    return queries.round_trip(docs, queries.load_standard_codec())


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("simhash_near_dedup", without_near_copies),
    ("source_mixing", mixed),
    ("bpe_encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the tokens, as Parquet")
    options = parser.parse_args()
    run(build_session(), options.corpus).write.parquet(options.output)


if __name__ == "__main__":
    main()
