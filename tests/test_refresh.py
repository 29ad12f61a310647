"""End-to-end refresh tests, from files to metrics, on a synthetic feed small enough to check by hand."""

import csv
import os
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from pumpledger.cli import main
from pumpledger.plans.layers import Layers
from pumpledger.refresh import refresh
from pumpledger.schemas import FEED_FIELDS
from pumpledger.sources.landing import Landing
from pumpledger.warehouse import Warehouse
from tests.comparing import assert_rows_equal, collect_rows, station_key_of
from tests.interruptions import run_with_write_interruptions


def day(day_of_month: int) -> datetime:
    return datetime(2024, 1, day_of_month)


def make_feed_row(
    updated_on: int,
    name: str,
    postcode: str,
    price: str,
    priced_on: int = 0,
    **overrides: str,
) -> dict:
    """Build a feed row for a station that sells only E10."""
    timestamp_format = "%a %b %d %Y %H:%M:%S GMT+0000 (UTC)"
    return {
        "forecourt_update_timestamp": day(updated_on).strftime(timestamp_format),
        "trading_name": name,
        "brand_name": "Acme",
        "postcode": postcode,
        "fuel_price_e10": price,
        "price_change_effective_timestamp_e10": day(priced_on or updated_on).strftime(
            timestamp_format
        ),
    } | overrides


UNDATED = {"price_change_effective_timestamp_e10": "Invalid Date"}
FIRST_FILE = [
    make_feed_row(1, "Alpha", "XQ1 2CD", "140.9"),
    make_feed_row(3, "Alpha", "XQ1 2CD", "1.439"),
    make_feed_row(1, "Beta", "XQ1 3EF", "13.59", is_supermarket_service_station="TRUE"),
    make_feed_row(1, "Gamma PreProd", "XQ2 1GH", "150"),
    make_feed_row(1, "Omega", "XQ2 2JK", "0", temporary_closure="true"),
]
DUPLICATE_AND_LATE_ROWS = [FIRST_FILE[0], make_feed_row(2, "Alpha", "XQ1 2CD", "141.9")]


class PipelineHarness:
    """Test harness with an empty warehouse and a landing area seeded with both lookups."""

    def __init__(self, spark, root: Path, literal: bool = False):
        self.files = root / "landing"
        self.tables = root / "warehouse"
        self.landing = Landing(str(self.files))
        self.warehouse = Warehouse(spark, str(self.tables), literal=literal)
        for folder in ("prices", "postcode", "fuel_types"):
            (self.files / folder).mkdir(parents=True)
        (self.files / "fuel_types/fuel_types.csv").write_text(
            "code,name\nE10,Unleaded\n"
        )
        self.load_postcodes(
            "first", "XQ1 2CD,51,0", "XQ1 3EF,52,0", "XQ2 1GH,53,0", "XQ2 2JK,54,0"
        )

    def load_postcodes(self, name: str, *lines: str) -> None:
        text = "\n".join(["postcode,latitude,longitude", *lines])
        (self.files / f"postcode/{name}.csv").write_text(text)

    def land(self, rows: list[dict]) -> None:
        file_index = len(list((self.files / "prices").iterdir()))
        with open(self.files / f"prices/{file_index}.csv", "w", newline="") as file:
            writer = csv.writer(file)
            writer.writerow(field.header for field in FEED_FIELDS)
            writer.writerows(
                [row.get(field.raw_column) for field in FEED_FIELDS] for row in rows
            )

    def refresh(self, rows: list[dict] | None = None, **options: bool) -> None:
        if rows:
            self.land(rows)
        refresh(self.landing, self.warehouse, **options)


@pytest.fixture
def site(spark, tmp_path) -> PipelineHarness:
    return PipelineHarness(spark, tmp_path)


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory) -> PipelineHarness:
    harness = PipelineHarness(spark, tmp_path_factory.mktemp("built"))
    harness.land(FIRST_FILE)
    harness.refresh(DUPLICATE_AND_LATE_ROWS)
    return harness


def test_late_row_splits_interval_and_duplicate_is_ignored(built):
    warehouse = built.warehouse
    alpha_df = warehouse.station_history.read().where("trading_name = 'Alpha'")
    assert_rows_equal(
        alpha_df.select("start_at", "end_at"),
        [(day(1), day(2)), (day(2), day(3)), (day(3), None)],
    )
    assert warehouse.bronze_prices.read().count() == 6
    assert warehouse.price_history.read().count() == 6


def test_qa_stations_are_dropped_and_counted(built):
    assert built.warehouse.forecourts.read().count() == 5
    assert_rows_equal(built.warehouse.rule_counts.read(), [(0, "no_qa_entries", 5, 1)])


def test_gold_contains_active_stations_and_prices_for_all_stations(spark, built):
    built.warehouse.register_views()
    assert_rows_equal(
        spark.sql("SELECT trading_name, forecourt_type FROM active_forecourts"),
        [("Alpha", "Other"), ("Beta", "Supermarket")],
    )
    assert_rows_equal(
        spark.sql("SELECT reported_name, price FROM latest_prices"),
        [("Alpha", 143.9), ("Beta", 135.9), ("Gamma PreProd", 150.0), ("Omega", None)],
    )


def test_both_metric_views_query_stored_tables(built):
    cleaned_view = built.warehouse.cleaned_view()
    assert_rows_equal(cleaned_view.query(), [(4, 143.9)])
    assert_rows_equal(
        cleaned_view.query(["forecourt_type"]),
        [("Other", 1, 143.9), ("Supermarket", 1, 135.9), (None, 2, 150.0)],
    )
    assert_rows_equal(built.warehouse.original_view().query(), [(4, 7.5145)])


def test_refresh_without_new_files_writes_no_data(built):
    files_before = set(built.tables.rglob("*.parquet"))
    main(["refresh", str(built.files), str(built.tables)])
    assert set(built.tables.rglob("*.parquet")) == files_before


def test_cli_queries_metric_view(spark, built, tmp_path):
    output_path = str(tmp_path / "answer")
    args = [
        "--by",
        "outward_postcode",
        "--where",
        "brand_name",
        "Acme",
        "--output",
        output_path,
    ]
    main(["metrics", str(built.tables), *args])
    assert_rows_equal(spark.read.parquet(output_path), [("XQ1", 2, 139.9)])


def assert_same_tables(actual: PipelineHarness, expected: PipelineHarness) -> None:
    """Assert that all tables match, except rule counts and the ledger, which depend on batching."""
    for name, table in actual.warehouse.tables().items():
        if name not in ("rule_counts", "price_ledger"):
            expected_df = expected.warehouse.tables()[name].read()
            assert_rows_equal(
                table.read().drop("ingestion_time"), expected_df.drop("ingestion_time")
            )


def test_runs_interrupted_after_every_write_match_single_run(built, site):
    site.refresh(FIRST_FILE)
    site.land(DUPLICATE_AND_LATE_ROWS)
    assert run_with_write_interruptions(site.refresh) >= 4
    assert_same_tables(site, built)
    assert_rows_equal(
        site.warehouse.rule_counts.read().drop("rule"), [(0, 4, 1), (1, 1, 0)]
    )


def test_row_superseded_in_later_tie_break_is_retracted(site):
    site.refresh(
        [
            make_feed_row(1, "Alpha", "XQ1 2CD", "140"),
            make_feed_row(2, "Alpha", "XQ1 2CD", "199", priced_on=1),
            make_feed_row(1, "Beta", "XQ1 3EF", "130"),
            make_feed_row(2, "Beta", "XQ1 3EF", "198", priced_on=9),
            make_feed_row(1, "Delta", "XQ2 1GH", "120"),
        ]
    )
    site.refresh(
        [
            make_feed_row(2, "Alpha", "XQ1 2CD", "141", brand_name="Pre-Prod"),
            make_feed_row(2, "Beta", "XQ1 3EF", "131", city="Xton", **UNDATED),
            make_feed_row(
                2, "Delta", "XQ2 1GH", "120", priced_on=1, brand_name="Pre-Prod"
            ),
            make_feed_row(
                2, "Nowhen", "XQ2 2JK", "150", forecourt_update_timestamp="Invalid Date"
            ),
        ]
    )
    warehouse = site.warehouse
    assert_rows_equal(
        warehouse.price_history.read().select(
            "reported_name", "price", "start_at", "end_at"
        ),
        [
            ("Alpha", 140.0, day(1), day(2)),
            ("Alpha", 141.0, day(2), None),
            ("Beta", 130.0, day(1), None),
            ("Delta", 120.0, day(1), None),
        ],
    )
    assert_rows_equal(
        warehouse.latest_prices.read().select("price"), [(141.0,), (130.0,), (120.0,)]
    )
    assert_rows_equal(
        warehouse.active_forecourts.read().select("trading_name"), [("Beta",)]
    )
    assert_rows_equal(
        warehouse.undated_prices.read().select("reported_name", "price"),
        [("Beta", 131.0)],
    )
    assert_rows_equal(
        warehouse.undated_stations.read().select("trading_name"), [("Nowhen",)]
    )


def test_invalid_price_fails_refresh_and_leaves_gold_unchanged(spark, site):
    site.refresh(FIRST_FILE)
    gold_files = set((site.tables / "gold").rglob("*"))
    site.load_postcodes("second", "XQ9 9ZZ,50,1")
    undated_row = make_feed_row(2, "Alpha", "XQ1 2CD", "3", **UNDATED)
    with pytest.raises(PySparkException, match="no_outrageous_prices"):
        site.refresh([make_feed_row(4, "Beta", "XQ1 3EF", "139"), undated_row])
    assert set((site.tables / "gold").rglob("*")) == gold_files
    assert site.warehouse.price_history.read().where(col("price") == 139).isEmpty()

    landing = site.landing
    layers = Layers(
        landing.read_prices(spark),
        landing.read_postcodes(spark),
        landing.read_fuel_types(spark),
    )
    for dataset in ("long_prices", "price_history", "latest_prices"):
        with pytest.raises(PySparkException, match="no_outrageous_prices"):
            getattr(layers, dataset).where("reported_name = 'Beta'").count()


def test_correction_publishes_all_blocked_rows(spark, site, tmp_path):
    def refresh_with_interruptions(rows: list[dict]) -> None:
        site.land(rows)
        run_with_write_interruptions(site.refresh)

    invalid = [
        make_feed_row(4, "Alpha", "XQ1 2CD", "3", **UNDATED),
        make_feed_row(4, "Beta", "XQ1 3EF", "139"),
    ]
    later_update = [make_feed_row(5, "Alpha", "XQ1 2CD", "145")]
    correction = [make_feed_row(4, "Alpha", "XQ1 2CD", "144")]
    site.refresh(FIRST_FILE)
    published_files = set(site.tables.glob("gold/**/*")) | set(
        site.tables.glob("*/price_history/**/*")
    )
    for rows in (invalid, later_update):
        with pytest.raises(PySparkException, match="no_outrageous_prices"):
            refresh_with_interruptions(rows)
        assert set(site.tables.glob("gold/**/*")) <= published_files
        assert set(site.tables.glob("*/price_history/**/*")) <= published_files
    refresh_with_interruptions(correction)

    single_run = PipelineHarness(spark, tmp_path / "whole")
    single_run.refresh(FIRST_FILE + invalid + later_update + correction)
    assert_same_tables(site, single_run)


def test_sql_views_reflect_refresh_despite_malformed_files(spark, site):
    sql_template = (
        "SELECT forecourt_type, count(*), median(double(price)) FROM {} GROUP BY ALL"
    )
    site.warehouse.register_views()
    assert spark.table("cleaned_prices").isEmpty()
    (site.files / "prices/blank.csv").write_text("\n\n")
    (site.files / "prices/cut.csv").write_text(
        'forecourts.node_id,forecourts.brand_name\n"cut off'
    )
    site.refresh(FIRST_FILE)

    views = {
        "cleaned": site.warehouse.cleaned_view(),
        "original": site.warehouse.original_view(),
    }
    for name, view in views.items():
        assert spark.table(f"{name}_prices").columns[:11] == list(view.dimensions)
        result_df = spark.sql(sql_template.format(f"{name}_prices"))
        assert_rows_equal(result_df, collect_rows(view.query(["forecourt_type"])))
    assert spark.table("price_history").count() == 5
    malformed_df = spark.sql("SELECT reason, line FROM damaged_price_lines")
    assert_rows_equal(malformed_df, [("unclosed_quote", '"cut off')])


def test_cli_exports_price_list(spark, built, tmp_path):
    main(["export", str(built.tables), str(tmp_path / "list")])
    exported_df = spark.read.csv(str(tmp_path / "list"), header=True).select(
        "trading_name", "e10", "e5"
    )
    assert_rows_equal(
        exported_df, [("Alpha", "143.9000000", None), ("Beta", "135.9000000", None)]
    )


@pytest.mark.parametrize("runs", [1, 2])
def test_postcode_uses_coordinates_from_latest_file_regardless_of_batching(site, runs):
    os.utime(site.files / "postcode/first.csv", (1e9, 1e9))
    if runs == 2:
        site.refresh()
    site.load_postcodes("second", "XQ1 2CD,50,0")
    site.refresh()
    updated_df = site.warehouse.gold_postcodes.read().where("postcode = 'XQ1 2CD'")
    assert_rows_equal(updated_df.select("latitude"), [(50,)])


def test_strict_mode_fails_on_unparseable_values(site):
    with pytest.raises(PySparkException, match="all_text_readable"):
        site.refresh([make_feed_row(1, "Alpha", "XQ1 2CD", "140,9")], strict=True)
    assert site.warehouse.bronze_prices.read().isEmpty()


def test_legacy_rules_miss_unspaced_postcodes_and_double_count_relocated_ones(
    spark, tmp_path
):
    harness = PipelineHarness(spark, tmp_path, literal=True)
    harness.load_postcodes("second", "XQ1 2CD,51.1,0")
    harness.refresh(
        [
            make_feed_row(1, "Alpha", "XQ1 2CD", "140"),
            make_feed_row(1, "Beta", "xq13ef", "130"),
        ]
    )
    view = harness.warehouse.cleaned_view()
    assert_rows_equal(view.query(), [(3, 140.0)])
    assert_rows_equal(
        view.query(["postcode", "outward_postcode"], ["count"]),
        [("XQ1 2CD", "XQ1", 2), ("XQ1 13E", None, 1)],
    )


def test_legacy_key_formats_postcode_twice_and_unrepairable_prices_become_null(
    spark, tmp_path
):
    harness = PipelineHarness(spark, tmp_path, literal=True)
    harness.refresh(
        [
            make_feed_row(1, "Alpha", "XI1", "1387"),
            make_feed_row(2, "Alpha", "XI1", "3"),
        ]
    )
    latest_df = harness.warehouse.latest_prices.read().select(
        "forecourt_id", "postcode", "price"
    )
    assert_rows_equal(latest_df, [(station_key_of("   XI", "Alpha"), " XI1", None)])
    assert harness.warehouse.price_ledger.count_unrepairable() == 2
