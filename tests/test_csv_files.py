"""Test that CSV files are parsed using per-file headers and that every character is preserved.

All test data is synthetic, including the corrupt records.
"""

import csv
import gzip
import os
import random
import re
from datetime import datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error, spark_partition_id, substring_index

from pumpledger import schemas
from pumpledger.sources.archive import split_into_batches
from pumpledger.sources.csv_files import (
    read_landed_lines,
    read_by_header,
    read_export,
    write_csv,
    write_deliveries,
)
from pumpledger.sources.landing import (
    STANDARD_FUEL_TYPES,
    Landing,
    create_standard_fuel_types,
)
from pumpledger.sources.tables import Table
from pumpledger.streaming.ingest import ingest_postcodes
from tests.comparing import assert_rows_equal, create_df, collect_rows
from tests.odd_rows import NAMES, TEXTS


@pytest.mark.parametrize(
    "absent", ["", "\r\n", "\r\n\0"], ids=["any", "one line", "splittable"]
)
def test_round_trip_preserves_special_characters(spark, tmp_path, absent):
    landed_at = datetime(2025, 3, 9, 2, 30, 0, 1)
    characters = ["", *'a ,"\\#\t\r\n\0\x1a\x85\ufeff\u2028']
    texts = {
        *TEXTS,
        *NAMES,
        "y" * 100_000,
        *map("".join, product(characters, repeat=3)),
    }
    texts = [text for text in texts if not set(text or "") & set(absent)]
    rows = [(text, text, landed_at) for text in texts]
    input_df = create_df(spark, "a string, b string, landed_at timestamp_ntz", rows)
    write_deliveries(input_df, str(tmp_path))
    result_df = read_by_header(
        read_landed_lines(spark, str(tmp_path)), {"a": "string", "b": "string"}
    )
    assert_rows_equal(
        result_df, [(text or None, text or None, landed_at) for text in texts]
    )


def test_landing_compression_preserves_rows_and_reduces_size(spark, tmp_path):
    metadata = {"landed_at": datetime(2025, 3, 9)}
    rows = [
        {"node_id": str(number), "city": "Xton"} | metadata for number in range(2000)
    ]
    rows += [{"city": 'two "quoted",\nlines'} | metadata]
    feed_df = create_df(spark, schemas.to_ddl(schemas.PRICE_FEED), rows)
    sizes = {}
    for compress in (False, True):
        landing_dir = tmp_path / str(compress)
        landing = Landing(str(landing_dir), compress=compress)
        landing.land_prices(feed_df)
        assert_rows_equal(landing.read_prices(spark), feed_df)
        sizes[compress] = sum(
            file.stat().st_size for file in landing_dir.rglob("part-*")
        )
    assert sizes[True] < sizes[False] / 4


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    files = {
        "plain.csv": b"price.a,price.b\n1,2\n",
        "reordered [copy] 100%.csv": b'"extra, quoted",price.b,price.a\r\nx,4,3\r\n',
        "marked.csv": "\ufeffPRICE.A\n5\n".encode(),
        "packed.csv.gz": gzip.compress(b"price.b,price.a,price.a\n8,7,0\n"),
        "wrapped.csv": '\ufeff"note",price.a\r\n"two\r\nlines",9\r\n'.encode(),
        "header only.csv": b"price.a,price.b\n",
        "empty.csv": b"",
        "blank.csv": b"\n  \n\r\n",
        "spaced out.csv": b"\nprice.a,price.b\n\n",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    schema = {"price.a": "int", "price.b": "int"}
    result_df = read_by_header(read_landed_lines(spark, str(tmp_path)), schema)
    assert_rows_equal(
        result_df.drop("landed_at"), [(1, 2), (3, 4), (5, None), (7, 8), (9, None)]
    )


@pytest.mark.parametrize("first", ["0,plain", '0,5" pipe', "0,plain\ntoo short"])
def test_large_file_is_split_across_partitions(spark, tmp_path, first):
    lines = (f'{number},"{"x" * 1000}"' for number in range(1, 20_000))
    (tmp_path / "large.csv").write_text("\n".join(["number,filler", first, *lines]))
    result_df = read_by_header(
        read_landed_lines(spark, str(tmp_path)), {"number": "int"}, lambda _: None
    )
    assert_rows_equal(
        result_df.select("number"), [(number,) for number in range(20_000)]
    )
    assert result_df.select(spark_partition_id()).distinct().count() > 1


def read_with_quarantine(spark, input_dir, *columns):
    """Return the valid rows and the quarantined lines from the files in a directory."""
    quarantined = []
    schema = dict.fromkeys(columns, "string")
    valid_df = read_by_header(
        read_landed_lines(spark, str(input_dir)), schema, quarantined.append
    )
    return valid_df.drop("landed_at"), quarantined[0]


def test_corrupt_lines_are_quarantined_without_losing_valid_rows(spark, tmp_path):
    valid_rows = [(str(number), "plain") for number in range(1000)]
    lines = ['"open', *map(",".join, valid_rows), 'a,5" pipe', "x", "x,x,x", '"a"b,c']
    lines += ['b,"two', "", 'lines"', 'c,"never closed']
    (tmp_path / "damaged.csv").write_text("\n".join(["a,b", *lines]))
    (tmp_path / "headless.csv").write_text('"a,b\n1,2\n')
    valid_df, corrupt_df = read_with_quarantine(spark, tmp_path, "a", "b")
    assert_rows_equal(valid_df, [*valid_rows, ("a", '5" pipe'), ("b", "two\n\nlines")])
    assert_rows_equal(
        corrupt_df.select(substring_index("file", "/", -1), "reason", "line"),
        [
            ("damaged.csv", "unclosed_quote", '"open'),
            ("damaged.csv", "unclosed_quote", 'c,"never closed'),
            ("damaged.csv", "wrong_field_count", "x"),
            ("damaged.csv", "wrong_field_count", "x,x,x"),
            ("damaged.csv", "malformed_field", '"a"b,c'),
            ("headless.csv", "unreadable_header", '"a,b'),
            ("headless.csv", "unreadable_header", "1,2"),
        ],
    )


def test_corrupt_line_without_quarantine_raises_with_file_name(spark, tmp_path):
    (tmp_path / "cut.csv").write_text('a,b\n"open\n1,2\n')
    with pytest.raises(ValueError, match="cut.csv has a damaged line"):
        read_by_header(read_landed_lines(spark, str(tmp_path)), {"a": "string"})


def test_parsing_random_text_matches_sequential_parser(spark, tmp_path):
    text = (
        "".join(random.Random(3).choices(['"', ",", "\n", "x", '"\n', '","'], k=6000))
        + "\n"
    )
    (tmp_path / "noise.csv").write_text(f"a,b\n{text}")
    field_pattern = r'(?:"(?:[^"]|"")*+"|(?!")[^,\n]*)'
    matches = re.findall(rf"({field_pattern},{field_pattern})\n|(.*)\n", text)
    records = [next(csv.reader([record])) for record, _ in matches if record]
    valid_df, corrupt_df = read_with_quarantine(spark, tmp_path, "a", "b")
    assert_rows_equal(valid_df, [(a or None, b or None) for a, b in records])
    assert_rows_equal(
        corrupt_df.select("line"), [(line,) for _, line in matches if line]
    )


def test_export_overwrite_is_atomic(spark, tmp_path):
    path = tmp_path / "list"
    schema = {"number": "int", "text": "string"}
    new_rows = list(enumerate(filter(None, TEXTS)))
    write_csv(
        create_df(spark, schemas.to_ddl(schema), [(-1, "first edition")]), str(path)
    )
    write_csv(create_df(spark, schemas.to_ddl(schema), new_rows), str(path))
    with pytest.raises(PySparkException, match="refused"):
        write_csv(spark.range(1).select(raise_error("refused").cast("int")), str(path))

    assert_rows_equal(read_export(spark, str(path), schema), new_rows)
    actual = []
    for file in path.rglob("*.csv"):
        with open(file, newline="", encoding="utf-8") as csv_file:
            actual += [
                (int(row["number"]), row["text"]) for row in csv.DictReader(csv_file)
            ]
    assert sorted(actual) == new_rows


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "thesis.txt").write_text("precious")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path))


def test_fuel_lookup_is_read_from_all_part_files(spark, tmp_path):
    create_standard_fuel_types(spark).repartition(3).write.csv(
        str(tmp_path / "fuel_types"), header=True
    )
    assert_rows_equal(
        Landing(str(tmp_path)).read_fuel_types(spark), STANDARD_FUEL_TYPES
    )


def test_ingests_only_new_postcode_files_regardless_of_mtime(spark, tmp_path):
    landing = Landing(str(tmp_path))
    table = Table(spark, str(tmp_path / "bronze"), schemas.LOADED_POSTCODES)
    quarantine_table = Table(spark, str(tmp_path / "damaged"), schemas.CORRUPT_RECORDS)
    ingest_postcodes(landing, table, quarantine_table)
    assert table.read().isEmpty()

    first_file = tmp_path / "postcode" / "first [1] 5%.csv"
    second_file = tmp_path / "postcode" / "second.csv"
    first_file.write_text("id,postcode,latitude,longitude\n1,XQ1 1AA,51.5,unknown\n")
    ingest_postcodes(landing, table, quarantine_table)
    second_file.write_text("longitude,latitude,postcode\n-1,52, xq22bb\n")
    os.utime(second_file, (1e9, 1e9))
    ingest_postcodes(landing, table, quarantine_table)
    ingest_postcodes(landing, table, quarantine_table)

    ingested_df = (
        table.read().where("ingestion_time IS NOT NULL").drop("ingestion_time")
    )
    assert_rows_equal(
        ingested_df, [("XQ1 1AA", Decimal("51.5"), None), (" xq22bb", 52, -1)]
    )


def test_seeding_overwrites_fuel_lookup(spark, tmp_path):
    landing = Landing(str(tmp_path))
    landing.seed_fuel_types(
        create_df(spark, schemas.to_ddl(schemas.FUEL_TYPES), [("OLD", "Gone")])
    )
    landing.seed_fuel_types(create_standard_fuel_types(spark))
    assert_rows_equal(landing.read_fuel_types(spark), STANDARD_FUEL_TYPES)


@pytest.mark.parametrize(
    "header", ["fuel_code,fuel_name", "fuel_type_code,fuel_type_description"]
)
def test_fuel_lookup_columns_are_resolved_by_position(spark, tmp_path, header):
    (tmp_path / "fuel_types").mkdir()
    (tmp_path / "fuel_types" / "fuel_types.csv").write_text(
        f'{header}\nE5,"Petrol, super"\n'
    )
    assert_rows_equal(
        Landing(str(tmp_path)).read_fuel_types(spark), [("E5", "Petrol, super")]
    )


@pytest.mark.parametrize(
    "days, expected",
    [
        ([1] * 9 + [2, 3, 4, 5, 6], [[1] * 9 + [2], [3, 4], [5, 6]]),
        ([1, 2, 3], [[1], [2], [3]]),
        ([1, 1], [[1, 1], [], []]),
        ([], [[], [], []]),
    ],
)
def test_batches_contain_complete_deliveries_in_order(spark, days, expected):
    input_df = create_df(
        spark, "landed_at timestamp_ntz", [(datetime(2025, 1, day),) for day in days]
    )
    batches = [
        sorted(landed_at.day for (landed_at,) in collect_rows(batch))
        for batch in split_into_batches(input_df)
    ]
    assert batches == expected
