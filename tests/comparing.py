"""Test helpers for building small inputs and comparing results with DuckDB or expected rows."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pumpledger.schemas import ARCHIVE_SCHEMAS, to_ddl


def _to_arrow_table(schema: StructType, rows: Iterable[Sequence | dict]) -> pa.Table:
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    """Create a small DataFrame from tuples or dicts. Missing columns default to null."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_archive(output_dir: Path, **tables: Iterable[dict]) -> None:
    """Write an archive with the given rows. Unspecified tables are written empty."""
    for name, schema in ARCHIVE_SCHEMAS.items():
        table = _to_arrow_table(
            StructType.fromDDL(to_ddl(schema)), tables.get(name, [])
        )
        pq.write_table(table, output_dir / f"{name}.parquet")


def station_key_of(postcode: str | None, name: str | None) -> int:
    """Return the chained XXH64 hash of the postcode and name, which DuckDB cannot compute."""
    key = 42
    for text in (postcode, name):
        if text is not None:
            key = xxhash.xxh64_intdigest(text.encode(), seed=key)
    return int.from_bytes(key.to_bytes(8, "big"), "big", signed=True)


def create_modified_archive(data_dir: str, output_dir: Path, **queries: str) -> str:
    """Copy an archive, replacing each named table with the result of its query on the source."""
    output_dir.mkdir(exist_ok=True)
    for name in ARCHIVE_SCHEMAS:
        table = run_sql(data_dir, queries.get(name, f"FROM {name}"))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against an archive directory and return the result."""
    with duckdb.connect() as connection:
        for name in ARCHIVE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is final once the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as plain tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: Sequence) -> tuple:
    """Sort by exact values first, so that floating-point error cannot change the order."""
    exact_values = [
        (value is not None, 0 if isinstance(value, float) else value) for value in row
    ]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_equal(first: object, second: object) -> bool:
    if isinstance(first, float) and isinstance(second, float):
        return math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-9)
    return first == second


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert equal rows, including duplicates, in any order. DataFrame columns match by name."""
    if isinstance(expected, DataFrame):
        assert sorted(actual.columns) == sorted(expected.columns)
        expected = collect_rows(expected.select(*actual.columns))
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame | pa.Table, data_dir: str, sql: str) -> None:
    """Assert that the result has the same columns, types and rows as the DuckDB query result."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected_table = run_sql(data_dir, sql)
    assert actual_table.schema.names == expected_table.schema.names
    assert (
        actual_table.schema.types == expected_table.schema.types
    ), f"{actual_table.schema}\n!=\n{expected_table.schema}"
    assert_rows_equal(actual_table, collect_rows(expected_table))
