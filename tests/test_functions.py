"""Test column expression edge cases against hand-calculated results. Malformed text is synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from pumpledger.functions import geo, parsing, postcodes, prices, stations, times
from pumpledger.schemas import PRICE
from tests.comparing import assert_rows_equal, create_df


def assert_maps(spark, data_type, column_fn, cases):
    """Assert that ``column_fn`` maps each key in ``cases`` to its expected value."""
    input_df = create_df(spark, f"given {data_type}", [(key,) for key in cases])
    assert_rows_equal(input_df.select("given", column_fn(col("given"))), cases.items())


def test_parse_flag_accepts_only_case_insensitive_true_or_false(spark):
    valid = {"true": True, "TRUE": True, "False": False}
    invalid = dict.fromkeys(["yes", "1", "t", " true", "", None])
    assert_maps(spark, "string", parsing.parse_flag, valid | invalid)


def test_parse_instant_is_strict_and_converts_to_utc(spark):
    valid = {
        "Mon Jan 01 2024 08:00:00 GMT+0000 (Coordinated Universal Time)": datetime(
            2024, 1, 1, 8
        ),
        "Mon Jul 01 2024 00:30:00 GMT+0100 (British Summer Time)": datetime(
            2024, 6, 30, 23, 30
        ),
        "Xyz FEB 29 2024 08:00:00 GMT+0530\nanything": datetime(2024, 2, 29, 2, 30),
        "Thu Jan 01 1970 00:00:00 GMT+0100": datetime(1969, 12, 31, 23),
        "Sun Oct 10 1582 00:00:00 GMT+0000": datetime(1582, 10, 10),
    }
    invalid = [
        "Mon Jan 01 2024 08:00:00 GMT-0500",
        "Mon Jan 1 2024 08:00:00 GMT+0000",
        "Sat Feb 29 2025 08:00:00 GMT+0000",
        "Mon Foo 01 2024 08:00:00 GMT+0000",
        "Mon Jan 01 0000 08:00:00 GMT+0000",
        "Mon Jan 01 2024 08:00:00 GMT+9900",
        *("2024-01-01T08:00:00Z", "", None),
    ]
    assert_maps(spark, "string", parsing.parse_instant, valid | dict.fromkeys(invalid))


def test_parse_decimal_rounds_half_away_from_zero_and_nulls_invalid_input(spark):
    valid = {
        " 142.9 ": "142.9",
        "1.379e2": "137.9",
        "+.5": "0.5",
        "7.": "7",
        "139.89995": "139.9",
        "-0.00005": "-0.0001",
        "999999.99994": "999999.9999",
        "1e-400": "0",
        "1." + "0" * 60: "1",
    }
    invalid = [
        "999999.99995",
        "1e400",
        "141,9",
        "138.9p",
        "NaN",
        "1d",
        "١٤٠",
        ".",
        " ",
        None,
    ]
    cases = {text: Decimal(number) for text, number in valid.items()} | dict.fromkeys(
        invalid
    )
    assert_maps(spark, "string", lambda text: parsing.parse_decimal(text, PRICE), cases)


def test_parse_decimal_handles_extreme_exponents(spark):
    zeros = [
        "1e-9999",
        "1e-10000",
        "-7e-99999999999999999999",
        "0e50",
        "0.0E+999999999",
        "9e-6",
    ]
    numbers = {f"0.{'0' * 12_000}15e12003": "150", f"15{'0' * 12_000}e-12001": "1.5"}
    numbers["5e-5"] = "0.0001"
    cases = dict.fromkeys(zeros, Decimal(0)) | {
        text: Decimal(n) for text, n in numbers.items()
    }
    cases |= dict.fromkeys(["1e50", "1e10000", "1e" + "9" * 400, "1e", "e5"])
    assert_maps(spark, "string", lambda text: parsing.parse_decimal(text, PRICE), cases)


CLEANED_AND_LITERAL_POSTCODES = {
    "xq1a 1aa": ("XQ1A 1AA", "XQ1A 1AA"),
    "xq1a1aa": ("XQ1A 1AA", "XQ1A A1A"),
    "q11ae": ("Q1 1AE", "Q1 11A"),
    "q11ae ": ("Q1 1AE", "Q11 1AE"),
    " q1  1ae": ("Q1 1AE", " Q1  1AE"),
    "q1\t1ae": ("Q1 1AE", "Q1\t1AE"),
    "xq1a": ("XQ1A", "X XQ1"),
    "xq1": ("XQ1", " XQ1"),
    "xq": ("XQ", " Q"),
    " ": (None, "  "),
    None: (None, None),
}


@pytest.mark.parametrize(
    "position, clean",
    [(0, postcodes.normalise_postcode), (1, postcodes.literal_postcode)],
)
def test_postcode_cleaning(spark, position, clean):
    cases = {
        raw: expected[position]
        for raw, expected in CLEANED_AND_LITERAL_POSTCODES.items()
    }
    assert_maps(spark, "string", clean, cases)


def test_area_and_district_are_null_without_valid_prefix(spark):
    raw_postcodes = ["XQ1A 1AA", "q1 1ae", "Q11AE", "XQZ", "123", " XQ1"]
    areas = ["XQ", "Q", "Q", "XQ", None, None]
    districts = ["XQ1A", "Q1", "Q11", None, None, None]
    assert_maps(
        spark, "string", postcodes.postcode_area, dict(zip(raw_postcodes, areas))
    )
    assert_maps(
        spark,
        "string",
        postcodes.postcode_district,
        dict(zip(raw_postcodes, districts)),
    )


REPAIRED_PRICES = {
    **dict.fromkeys(["-1", "0", "0.4999"]),
    **dict.fromkeys(["1.459", "14.59", "145.9", "1459", "14590", "145900"], 145.9),
    **{
        "0.5": 50.0,
        "2.4999": 249.99,
        "2.5": 25.0,
        "4.9999": 49.999,
        "5": 50.0,
        "50": 50.0,
    },
    **{"500": 500.0, "500.01": 50.001, "1000": 100.0, "6000": 600.0, "10000": 100.0},
    "999999.9999": 999.9999999,
}
LITERAL_HUGE_PRICES = {
    "1459": float("inf"),
    "14590": 14590.0,
    "145900": 72950.0,
    "1000": 100.0,
}


@pytest.mark.parametrize(
    "repair, cases",
    [
        (prices.repair_price, REPAIRED_PRICES),
        (prices.literal_repair_price, LITERAL_HUGE_PRICES),
    ],
)
def test_price_repair(spark, repair, cases):
    assert_maps(
        spark, PRICE, repair, {Decimal(raw): pence for raw, pence in cases.items()}
    )


def test_equal_prices_in_different_units_normalise_to_identical_value(spark):
    amounts = [(Decimal(text),) for text in ("1.1", "11", "110", "1100")]
    input_df = create_df(spark, f"sent {PRICE}", amounts)
    assert input_df.select(prices.repair_price(col("sent"))).distinct().collect() == [
        (110.0,)
    ]


def test_qa_outcome_detects_test_records_by_coalesced_name_or_brand(spark):
    cases = [
        ("Alpha", None, "passed"),
        ("Alpha PreProd", "Pre-Prod", "name_preprod"),
        ("Alpha-NEW", "Acme", "name_new"),
        ("Alpha-Newport", "Acme", "passed"),
        ("Alpha Pre-Prod", "Acme", "passed"),
        ("Alpha", "Pre-Prod Fuels", "brand_pre_prod"),
        ("", "PreProd", "passed"),
        (None, "PreProd", "name_preprod"),
        (None, None, "no_name"),
    ]
    input_df = create_df(
        spark, "trading_name string, brand_name string", [case[:2] for case in cases]
    )
    assert_rows_equal(input_df.withColumn("outcome", stations.qa_outcome()), cases)


def test_timestamp_arithmetic_ignores_session_time_zone_dst_gap(spark):
    dst_gap_time = datetime(2025, 3, 9, 2, 30, 0, 5)
    time_col = col("time")
    result_df = create_df(spark, "time timestamp_ntz", [(dst_gap_time,)]).select(
        times.hour_start(time_col),
        times.hours_between(
            times.timestamp_literal("2025-03-09 01:00:00.000005"), time_col
        ),
        times.from_epoch_micros(times.epoch_micros(time_col)),
        times.week_start(time_col),
    )
    assert_rows_equal(
        result_df, [(datetime(2025, 3, 9, 2), 1.5, dst_gap_time, date(2025, 3, 3))]
    )


def test_distance_handles_antimeridian_and_poles(spark):
    km_per_degree = 111.19492664455873
    cases = [
        (0.0, 179.5, 0.0, -179.5, km_per_degree),
        (89.5, 0.0, 89.5, 180.0, km_per_degree),
        (51.0, 1.0, 51.0, 1.0, 0.0),
    ]
    points_df = create_df(
        spark, "a double, b double, c double, d double", [case[:4] for case in cases]
    )
    distance = geo.distance_km(
        geo.to_point(points_df.a, points_df.b), geo.to_point(points_df.c, points_df.d)
    )
    assert_rows_equal(points_df.withColumn("km", distance), cases)
