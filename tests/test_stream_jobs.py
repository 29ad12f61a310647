"""Test that streaming jobs handle out-of-order rows and recover from interruptions after every write."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from pumpledger import schemas
from pumpledger.plans.layers import Layers
from pumpledger.queries import plain_sql
from pumpledger.sources.archive import Archive
from pumpledger.sources.tables import Table
from pumpledger.streaming import current, timelines
from pumpledger.streaming.delivery_gate import DeliveryValidator
from tests.comparing import assert_matches_sql, assert_rows_equal, create_df
from tests.interruptions import run_with_write_interruptions


def assert_handles_out_of_order_batches(job, df, base_dir, archive, statement_name):
    """Run two overlapping random batches, repeatedly interrupting the second, and compare with SQL."""
    source_table = Table(df.sparkSession, str(base_dir / "inbox"), dict(df.dtypes))
    bucket = pmod(xxhash64(*df.columns), lit(10))
    source_table.append(df.where(bucket <= 5))
    job.run(source_table.follow())
    source_table.append(df.where(bucket >= 5))
    assert run_with_write_interruptions(lambda: job.run(source_table.follow())) > 0
    assert_matches_sql(job.read(), archive, plain_sql.load_statement(statement_name))


@pytest.mark.parametrize(
    "job_type, source, statement",
    [
        (timelines.PriceHistory, "price_reports", "stream_price_history"),
        (timelines.PriceJumpAlerts, "price_reports", "stream_price_jump_alerts"),
        (timelines.HourlyActivity, "price_reports", "stream_hourly_activity"),
        (timelines.ReportingSessions, "price_reports", "stream_reporting_spells"),
        (current.LatestPrices, "price_reports", "stream_latest_prices"),
        (current.ActiveForecourts, "station_updates", "stream_active_forecourts"),
    ],
)
def test_single_stream_jobs(spark, tmp_path, odd_archive, job_type, source, statement):
    df = getattr(Archive(spark, odd_archive), source)
    assert_handles_out_of_order_batches(
        job_type(spark, str(tmp_path)), df, tmp_path, odd_archive, statement
    )


def test_area_medians(spark, tmp_path, odd_archive):
    layers = Layers.of_archive(spark, odd_archive)
    job = current.AreaMedians(
        spark, str(tmp_path), layers.gold_postcodes, layers.gold_fuel_types
    )
    reports_df = Archive(spark, odd_archive).price_reports
    assert_handles_out_of_order_batches(
        job, reports_df, tmp_path, odd_archive, "stream_area_medians"
    )


def test_prices_after_closure(spark, tmp_path, odd_archive):
    archive = Archive(spark, odd_archive)
    job = timelines.PricesAfterClosure(spark, str(tmp_path))
    events_df = job.events(archive.station_updates, archive.price_reports)
    assert_handles_out_of_order_batches(
        job, events_df, tmp_path, odd_archive, "stream_prices_after_closure"
    )


def test_validator_publishes_each_valid_delivery_exactly_once(spark, tmp_path):
    def create_reports(*day_price_pairs):
        rows = [
            {"price": price and Decimal(price), "landed_at": datetime(2025, 1, day)}
            for day, price in day_price_pairs
        ]
        return create_df(spark, schemas.to_ddl(schemas.PRICE_REPORTS), rows)

    def get_results():
        return validator.report().select(
            F.day("landed_at"), "refused_by", "published_rows"
        )

    validator = DeliveryValidator(spark, str(tmp_path))
    reports_df = create_reports((1, 50), (1, None), (2, 140), (2, 501), (3, 500))
    validator.offer(reports_df)
    validator.offer(reports_df)
    assert_rows_equal(
        get_results(), [(1, None, 2), (2, "no_outrageous_prices", 0), (3, None, 1)]
    )

    validator.offer(create_reports((2, 140), (2, 150)))
    assert_rows_equal(get_results(), [(1, None, 2), (2, None, 2), (3, None, 1)])
