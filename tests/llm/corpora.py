"""Small test corpora. All texts are synthetic, including the insults."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from pumpledger.llm.queries import read_reference_sql
from tests.comparing import create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    *(
        None,
        None,
        "",
        " \t\n\x0b\x0c\r",
        "12 + 34 = 46!",
        "x",
        "Two words",
        "TWO WORDS",
        "́",
    ),
    *("École", "école", "İstanbul ΟΔΟΣ K ß", "é nbsp\xa0sep\x1c\x85 　end", "a\0b"),
    *(
        "日本語のテキスト 😀",
        "it's <|endoftext|> <|ENDOFTEXT|>x<|startoftext|>",
        "ha " * 3000,
    ),
    "Under the\nMIT-License; CC BY-NC-SA, cc by nc, Apache License, Version 2.0 écc by nc",
    "z" * 3000,
]


def generate_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]


def create_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame from the texts, with doc IDs starting at 0."""
    return create_df(spark, DOCUMENT_SCHEMA, enumerate(texts))


def write_edge_case_corpus(output_dir: Path, sample: Path) -> None:
    """Write the sample corpus plus edge-case texts, a very long text and nulls in other columns."""
    documents = pq.read_table(sample / "documents.parquet")
    long_text = " ".join(generate_words(random.Random(1), 220_000))
    edge_case_rows = [
        {"doc_id": -i, "text": text, "source": [None, "src1", "Ä"][i % 3]}
        for i, text in enumerate([*EDGE_CASE_TEXTS, long_text], start=1)
    ]
    documents = pa.concat_tables(
        [documents, pa.Table.from_pylist(edge_case_rows, documents.schema)]
    )
    pq.write_table(documents, output_dir / "documents.parquet")
    labels = pq.read_table(sample / "labels.parquet")
    edge_case_rows = [
        {"doc_id": -1, "toxic": 0},
        {"doc_id": -3},
        {"doc_id": 10**9, "toxic": 1},
        {"toxic": 1},
    ]
    labels = pa.concat_tables(
        [labels, pa.Table.from_pylist(edge_case_rows, labels.schema)]
    )
    pq.write_table(labels, output_dir / "labels.parquet")


def read_documents(data_dir: str | Path) -> list[dict]:
    return pq.read_table(f"{data_dir}/documents.parquet").to_pylist()


def run_statement(data_dir: str, name: str) -> pa.Table:
    """Run the named reference SQL query in DuckDB and return its result."""
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        return conn.sql(read_reference_sql(name)).to_arrow_table()
