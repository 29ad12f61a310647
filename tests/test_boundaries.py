"""Test each report's window boundaries using synthetic rows and hand-calculated results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from pumpledger import schemas
from pumpledger.plans.feed_audits import delivery_price_totals, intake_totals
from pumpledger.queries import audits, streams, trends
from pumpledger.sources.tables import Table
from tests.comparing import assert_rows_equal, create_df, write_archive

START = datetime(2025, 1, 1)
DAY = timedelta(days=1)
TICK = timedelta(microseconds=1)


def report(
    station_id: int, timestamp: datetime, price: int | None, fuel: str = "E10"
) -> dict:
    values = station_id, None, fuel, price and Decimal(price), timestamp, START
    return dict(zip(schemas.PRICE_REPORTS, values))


def update(station_id: int, timestamp: datetime = START, **attributes) -> dict:
    return {
        "forecourt_id": station_id,
        "entry_timestamp": timestamp,
        "landed_at": START,
    } | attributes


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(query, updates=(), reports=(), **options):
        write_archive(tmp_path, station_updates=updates, price_reports=reports)
        return query(spark, str(tmp_path), **options)

    return run_query


def test_price_followers_use_one_day_window_and_simultaneous_cuts_have_no_leader(
    answer,
):
    cut_offsets = {
        "A": DAY,
        "B": 2 * DAY,
        "C": 3 * DAY + TICK,
        "D": 9 * DAY,
        "E": 9 * DAY,
    }
    updates = [
        update(ord(brand), brand_name=brand, postcode="XQ1 1AA")
        for brand in cut_offsets
    ]
    reports = [report(ord(brand), START, 150) for brand in cut_offsets]
    reports += [
        report(ord(brand), START + offset, 140) for brand, offset in cut_offsets.items()
    ]
    assert_rows_equal(
        answer(trends.price_followers, updates, reports).drop("fuel_type_code"),
        [
            ("A", 1, 1, 1),
            ("B", 1, 0, 0),
            ("C", 1, 1, 0),
            ("D", 1, 0, 0),
            ("E", 1, 0, 0),
        ],
    )


def test_closure_period_counts_prices_in_half_open_interval(answer):
    updates = [
        update(1, START, temporary_closure=True),
        update(1, START + DAY, permanent_closure=True),
        update(1, START + 2 * DAY),
        update(1, START + 3 * DAY, temporary_closure=True),
    ]
    timestamps = [START - TICK, START, START, START + 2 * DAY - TICK, START + 2 * DAY]
    reports = [*(report(1, ts, 140) for ts in timestamps), report(1, START + DAY, None)]
    assert_rows_equal(
        answer(trends.closure_spells, updates, reports),
        [
            (1, START, START + 2 * DAY, 48.0, True, 2),
            (1, START + 3 * DAY, None, None, False, 0),
        ],
    )


def test_price_index_forward_fills_for_thirty_days(answer):
    reports = [report(1, START, 90), report(1, START + DAY - TICK, 100)]
    reports += [report(2, START + 30 * DAY, 120), report(3, START + 31 * DAY, 150)]
    reports += [report(2, START + 31 * DAY, 501)]
    index_df = answer(trends.daily_price_index, reports=reports)
    assert_rows_equal(
        index_df.select("price_date", "stations", "fresh", "median_price"),
        [
            (date(2025, 1, 1), 1, 1, 100.0),
            (date(2025, 1, 31), 2, 1, 110.0),
            (date(2025, 2, 1), 2, 1, 135.0),
        ],
    )


def test_closure_notice_joins_later_prices_up_to_one_day_inclusive(answer):
    second_notice = START + DAY / 2
    updates = [update(1, ts, temporary_closure=True) for ts in (START, second_notice)]
    timestamps = [
        START,
        START + TICK,
        second_notice,
        START + DAY,
        START + DAY + TICK,
        second_notice + DAY + TICK,
    ]
    result_df = answer(
        streams.stream_prices_after_closure,
        updates,
        [report(1, ts, 140) for ts in timestamps],
    )
    assert_rows_equal(
        result_df.select("price_timestamp", "notices", "notice_at"),
        [
            (START + TICK, 1, START),
            (second_notice, 1, START),
            (START + DAY, 2, second_notice),
            (START + DAY + TICK, 1, second_notice),
        ],
    )


def test_stores_only_records_that_pass_qa_rule(spark, answer, tmp_path):
    names = ["Alpha", "", "Beta-new ", "Beta-NEW", "PreProd 7", None]
    passed_table = Table(spark, str(tmp_path / "passed"), schemas.STATION_UPDATES)
    answer(
        audits.qa_rule_report,
        [update(1, trading_name=name) for name in names],
        passed=passed_table,
    )
    assert_rows_equal(
        passed_table.read().select("trading_name"), [("Alpha",), ("",), ("Beta-new ",)]
    )


def test_control_totals_sum_parseable_raw_prices(spark):
    rows = [
        {"fuel_price_e5": "1.5", "fuel_price_hvo": "140", "trading_name": "Café"},
        {"fuel_price_e5": "n/a", "fuel_price_hvo": "1e1"},
    ]
    feed_df = create_df(
        spark,
        schemas.to_ddl(schemas.PRICE_FEED),
        [r | {"landed_at": START} for r in rows],
    )
    totals_df = delivery_price_totals(feed_df).where(
        "fuel_type_code IN ('E5', 'E10', 'HVO')"
    )
    expected = [("E5", 2, 1, 1.5), ("E10", 2, 0, None), ("HVO", 2, 2, 150)]
    assert_rows_equal(totals_df.drop("landed_at"), expected)

    corrupt_df = create_df(
        spark, schemas.to_ddl(schemas.CORRUPT_RECORDS), [{"landed_at": START + DAY}]
    )
    assert_rows_equal(
        intake_totals(feed_df, corrupt_df),
        [(START, 2, 0, 4, 151.5), (START + DAY, 0, 1, 0, 0)],
    )
