"""Test that the models outperform simple baselines on held-out data without data leakage."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, when, xxhash64

from pumpledger.functions.times import timestamp_literal
from pumpledger.models import anomalies, fair_price, forecast, supermarkets
from pumpledger.queries import models
from pumpledger.queries.plain_sql import inline_dependencies
from pumpledger.schemas import PRICE
from pumpledger.sources.archive import Archive
from tests.comparing import assert_matches_sql, assert_rows_equal

CUTOFF = date(2025, 2, 21)

# Per model: reference SQL for the non-prediction columns, and the prediction column's valid range.
MODEL_INPUTS_AND_OUTPUTS = {
    "fair_price_model": (
        """SELECT forecourt_id, fuel_type_code, price, forecourt_id % 5 = 0 AS held_out
        FROM current_prices""",
        ("expected_price", 50, 500),
    ),
    "price_forecast": (
        """SELECT forecourt_id, fuel_type_code,
            arg_max(price, price_timestamp) FILTER (price_timestamp < '2025-02-21') AS last_price,
            arg_max(price, price_timestamp) FILTER (price_timestamp < '2025-02-28') AS actual_price
        FROM price_points GROUP BY ALL HAVING last_price IS NOT NULL""",
        ("forecast_price", 50, 500),
    ),
    "supermarket_flag_model": (
        """SELECT forecourt_id, supermarket_flag,
            CASE WHEN supermarket_flag IS NULL THEN 'unlabelled'
                WHEN forecourt_id % 5 = 0 THEN 'test' ELSE 'train' END AS split
        FROM station_states""",
        ("probability", 0, 1),
    ),
    "pricing_segments": (
        """SELECT forecourt_id, count(DISTINCT price_timestamp::DATE) AS report_days,
            avg(price_index) AS price_index
        FROM indexed_points GROUP BY forecourt_id""",
        ("segment", 0, 3),
    ),
}


@pytest.fixture(scope="module")
def archive(spark, sample_archive):
    return Archive(spark, sample_archive)


def to_sorted_pandas(df: DataFrame) -> pd.DataFrame:
    decimal_casts = {
        name: float for name, dtype in df.dtypes if dtype.startswith("decimal")
    }
    pdf = df.toArrow().to_pandas().astype(decimal_casts)
    return pdf.sort_values(df.columns[:2], ignore_index=True)


def with_prices_raised(reports_df: DataFrame, condition) -> DataFrame:
    """Add 30 pence to prices matching the condition, provided they stay in the valid range."""
    price = col("price")
    raised_price = when(condition & price.between(50, 470), price + 30).otherwise(price)
    return reports_df.withColumn("price", raised_price.cast(PRICE))


@pytest.mark.parametrize("name", MODEL_INPUTS_AND_OUTPUTS)
def test_edge_case_rows_get_predictions_in_range(spark, odd_archive, name):
    sql, (prediction_col, min_value, max_value) = MODEL_INPUTS_AND_OUTPUTS[name]
    result = getattr(models, name)(spark, odd_archive).toArrow()
    assert_matches_sql(
        result.drop_columns(prediction_col), odd_archive, inline_dependencies(sql)
    )
    assert all(
        min_value <= value <= max_value for value in result[prediction_col].to_pylist()
    )


def test_fair_price_model_beats_median_baseline_without_leakage(archive):
    reports_df = archive.price_reports
    updates_df = archive.station_updates
    pdf = to_sorted_pandas(fair_price.expected_prices(reports_df, updates_df))
    test = pdf[pdf.held_out]
    train = pdf[~pdf.held_out]
    baseline = test.fuel_type_code.map(train.groupby("fuel_type_code").price.median())
    mae = (test.price - test.expected_price).abs().mean()
    assert mae < 0.75 * (test.price - baseline).abs().mean()

    perturbed_df = with_prices_raised(reports_df, fair_price.is_held_out())
    assert to_sorted_pandas(
        fair_price.expected_prices(perturbed_df, updates_df)
    ).expected_price.equals(pdf.expected_price)


def test_forecast_beats_last_price_baseline_without_leakage(archive):
    pdf = to_sorted_pandas(forecast.forecast_prices(archive.price_reports, CUTOFF))
    mae = (
        pdf[["forecast_price", "last_price"]].sub(pdf.actual_price, axis=0).abs().mean()
    )
    assert mae.forecast_price < 0.9 * mae.last_price

    is_future = col("price_timestamp") >= timestamp_literal(str(CUTOFF))
    perturbed_df = forecast.forecast_prices(
        with_prices_raised(archive.price_reports, is_future), CUTOFF
    )
    assert np.allclose(
        to_sorted_pandas(perturbed_df).forecast_price,
        pdf.forecast_price,
        rtol=0,
        atol=1e-6,
    )


def test_forecast_beats_last_price_baseline_on_trend_reversal(archive):
    pdf = to_sorted_pandas(
        forecast.forecast_prices(archive.price_reports, date(2025, 1, 10))
    )
    mae = (
        pdf[["forecast_price", "last_price"]].sub(pdf.actual_price, axis=0).abs().mean()
    )
    assert mae.forecast_price < mae.last_price


def test_supermarket_classifier_has_high_auc_without_label_leakage(spark, data_root):
    archive = Archive(spark, str(data_root / "sf0.1"))
    updates_df = archive.station_updates
    reports_df = archive.price_reports
    pdf = to_sorted_pandas(
        supermarkets.supermarket_probabilities(updates_df, reports_df)
    )
    test = pdf[pdf.split == "test"].astype({"supermarket_flag": bool})
    scores = test.probability.values
    score_diffs = np.subtract.outer(
        scores[test.supermarket_flag], scores[~test.supermarket_flag]
    )
    assert (np.sign(score_diffs).mean() + 1) / 2 > 0.9

    label = col("supermarket_flag")
    flipped_df = updates_df.withColumn(
        "supermarket_flag", label != fair_price.is_held_out()
    )
    perturbed_pdf = to_sorted_pandas(
        supermarkets.supermarket_probabilities(flipped_df, reports_df)
    )
    assert np.allclose(perturbed_pdf.probability, pdf.probability, rtol=0, atol=1e-6)


def test_segments_are_compact_and_ordered_by_price(spark, sample_archive):
    pdf = to_sorted_pandas(models.pricing_segments(spark, sample_archive))
    features = pdf[["price_index", "report_days"]]
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(pdf.segment).mean()
    squared_distances = ((features.values[:, None] - centroids.values) ** 2).sum(axis=2)

    assert list(centroids.index) == [0, 1, 2, 3]
    assert centroids.price_index.is_monotonic_increasing
    assert (squared_distances.argmin(axis=1) == pdf.segment).mean() >= 0.98
    assert (
        squared_distances[pdf.index, pdf.segment].sum()
        <= (features.values**2).sum() / 2
    )


def test_flags_injected_anomalies_with_few_false_positives(archive):
    is_injected = (
        pmod(xxhash64("forecourt_id", "fuel_type_code", "price_timestamp"), 100) == 0
    )
    reports_df = with_prices_raised(archive.price_reports, is_injected)
    scored_df = anomalies.anomaly_scores(reports_df, archive.station_updates)
    pdf = to_sorted_pandas(scored_df.withColumn("planted", is_injected))
    flag_rates = pdf[pdf.price.between(50, 470)].groupby("planted").needs_review.mean()
    assert flag_rates[True] > 0.95
    assert flag_rates[False] < 0.01


def test_scores_every_edge_case_report_with_non_null_price(spark, odd_archive):
    scored_df = models.price_anomaly_scores(spark, odd_archive)
    reports_df = Archive(spark, odd_archive).price_reports
    input_cols = scored_df.columns[:5]
    assert_rows_equal(
        scored_df.select(*input_cols, (col("score") >= 0).alias("scored")),
        reports_df.select(*input_cols, (F.abs("price") >= 0).alias("scored")),
    )
