"""Test streaming deduplication against reference SQL, across restarts and with hash collisions."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from pumpledger.llm import queries
from pumpledger.llm.exact_dedup import HITS_PER_TASK, DedupIndex
from tests.comparing import assert_rows_equal, get_physical_plan, collect_rows
from tests.interruptions import run_with_write_interruptions
from tests.llm.corpora import run_statement


def land(source_dir, filename: str, rows: list[tuple]) -> str:
    source_dir.mkdir(exist_ok=True)
    pq.write_table(
        pa.table(list(zip(*rows)), names=["doc_id", "text"]), source_dir / filename
    )
    return str(source_dir)


def test_decisions_match_reference_sql_without_python_udfs(spark, odd_corpus):
    decisions_df = queries.exact_duplicates(spark, odd_corpus)
    expected = run_statement(odd_corpus, "exact_duplicates")
    assert decisions_df.columns == expected.column_names
    assert_rows_equal(decisions_df, collect_rows(expected))
    assert "Python" not in get_physical_plan(decisions_df)


def test_state_persists_when_interrupted_after_each_write(spark, tmp_path):
    def open_index() -> DedupIndex:
        return DedupIndex(spark, source_dir, str(tmp_path / "index"))

    source_dir = land(
        tmp_path / "in [1]", "first.parquet", [(5, "Old"), (6, "other"), (7, None)]
    )
    open_index().update()
    land(
        tmp_path / "in [1]",
        "late.parquet",
        [(1, "OLD"), (9, "Other"), (9, "Other"), (None, "")],
    )
    assert run_with_write_interruptions(lambda: open_index().update()) == 2

    assert_rows_equal(
        open_index().decisions().drop("digest"),
        [(5, 5, 2, True), (1, 5, 2, False), (7, 7, 2, True), (None, 7, 2, False)]
        + [(6, 9, 3, False), (9, 9, 3, False), (9, 9, 3, True)],
    )
    assert_rows_equal(open_index().kept_rows(), [(5, "Old"), (7, None), (9, "Other")])
    assert "RocksDB" in (tmp_path / "index/states/checkpoint/offsets/1").read_text()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_hash_collisions_are_not_duplicates_even_in_large_group(spark, tmp_path):
    group_size = 4 * HITS_PER_TASK
    rows = [(doc_id, "aaa") for doc_id in range(group_size)] + [
        (-1, "bbb"),
        (-2, "BBB"),
        (-3, "ccc"),
    ]
    source_dir = land(tmp_path / "in", "rows.parquet", rows)
    index = DedupIndex(
        spark, source_dir, str(tmp_path / "index"), lambda text: F.hex(length(text))
    )
    index.update()
    expected = [
        (doc_id, group_size - 1, group_size, doc_id == group_size - 1)
        for doc_id in range(group_size)
    ]
    expected += [(-1, -1, 2, True), (-2, -1, 2, False), (-3, -3, 1, True)]
    assert_rows_equal(index.decisions().drop("digest"), expected)
