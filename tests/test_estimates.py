"""Test sketch error bounds, and compare median polish with a reference implementation."""

from bisect import bisect_left, bisect_right
from datetime import timedelta

from pyspark.sql.functions import coalesce, col, lit, when

from pumpledger.functions.times import timestamp_literal
from pumpledger.plans import sketches
from pumpledger.queries import market
from pumpledger.queries.plain_sql import inline_dependencies
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_rows, run_sql


def test_quantile_rank_error_is_within_one_percent(spark, odd_archive):
    sql = """
        SELECT fuel_type_code, date_trunc('month', price_timestamp)::DATE AS month,
            list(price ORDER BY price)
        FROM price_reports
        WHERE price_timestamp IS NOT NULL AND price BETWEEN 50 AND 500
        GROUP BY fuel_type_code, ROLLUP (month)
    """
    groups = {
        (fuel, month): prices
        for fuel, month, prices in collect_rows(run_sql(odd_archive, sql))
    }
    quantiles = collect_rows(market.approx_price_quantiles(spark, odd_archive))
    assert len({row[:3] for row in quantiles}) == len(quantiles) == 5 * len(groups)
    for fuel, month, percentile, report_count, price in quantiles:
        prices = groups[fuel, month]
        assert report_count == len(prices)
        assert 100 * bisect_left(prices, price) <= (percentile + 1) * report_count
        assert 100 * bisect_right(prices, price) >= (percentile - 1) * report_count


def test_station_counts_are_exact_at_low_cardinality(spark, odd_archive):
    sql = """
        WITH dated AS (
            SELECT nullif(regexp_extract(upper(postcode), '^[A-Z]{1,2}'), '') AS area,
                price_timestamp::DATE AS report_date, forecourt_id
            FROM price_reports
            WHERE price_timestamp IS NOT NULL
        )
        SELECT DISTINCT area, report_date,
            count(*) OVER (PARTITION BY area, report_date) AS reports,
            count(DISTINCT forecourt_id) OVER (PARTITION BY area ORDER BY report_date
                RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS stations_7d
        FROM dated
    """
    assert_matches_sql(
        market.approx_reporting_stations(spark, odd_archive), odd_archive, sql
    )


def test_high_cardinality_station_estimates_are_within_tolerance_and_ignore_duplicates(
    spark,
):
    timestamp = timestamp_literal("2025-01-01") + lit(timedelta(days=1)) * (
        col("id") % 10
    )
    reports_df = spark.range(200_000).select(
        col("id").alias("forecourt_id"),
        lit("XQ1 1AA").alias("postcode"),
        timestamp.alias("price_timestamp"),
    )
    weekly_df = sketches.estimate_rolling_station_counts(
        sketches.build_daily_station_sketches(reports_df)
    )
    for _, report_date, _, station_count in collect_rows(weekly_df):
        assert abs(station_count / (20_000 * min(report_date.day, 7)) - 1) < 0.05

    duplicated_df = reports_df.union(
        reports_df.where("forecourt_id % 3 = 0")
    ).repartition(5)
    recomputed_df = sketches.estimate_rolling_station_counts(
        sketches.build_daily_station_sketches(duplicated_df)
    )
    assert_rows_equal(recomputed_df.drop("reports"), weekly_df.drop("reports"))


def test_frequent_values_include_values_at_exact_minimum_support(spark):
    row_id = col("id")
    text = when(row_id % 100 == 0, "spread").when(row_id.between(1, 1010), "early")
    input_df = spark.range(100_000).select(
        coalesce(text, row_id.cast("string")).alias("text")
    )
    assert_rows_equal(
        sketches.find_frequent_values(input_df, ["text"]),
        [("text", "spread", 1000, 100_000), ("text", "early", 1000, 100_000)],
    )


def test_brand_area_effects_match_ten_median_polish_iterations(spark, odd_archive):
    sql = """
        SELECT fuel_type_code AS fuel, area, brand_name AS brand, price::DOUBLE AS price
        FROM current_prices
        WHERE area IS NOT NULL AND brand_name IS NOT NULL
    """
    expected = []
    for fuel, prices_pdf in (
        run_sql(odd_archive, inline_dependencies(sql)).to_pandas().groupby("fuel")
    ):
        baseline, effects = prices_pdf.price.median(), {"area": 0.0, "brand": 0.0}
        for factor, other_factor in [("area", "brand"), ("brand", "area")] * 10:
            residuals = prices_pdf.price - baseline - effects[other_factor]
            effects[factor] = residuals.groupby(prices_pdf[factor]).transform("median")
        expected += [
            (fuel, factor, level, len(level_effects), baseline + level_effects.iloc[0])
            for factor, effect in effects.items()
            for level, level_effects in effect.groupby(prices_pdf[factor])
        ]
    assert_rows_equal(market.brand_area_effects(spark, odd_archive), expected)
