"""Tests for metric view queries and the underlying data quality rules and median operators."""

import random
import statistics
from dataclasses import replace

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col

from pumpledger.operators.medians import count_and_median, median_by_bands, tally
from pumpledger.operators.rules import Rule
from pumpledger.plans.layers import Layers
from pumpledger.plans.metrics import DASHBOARD_GRAINS
from pumpledger.queries.plain_sql import inline_dependencies
from tests.comparing import assert_matches_sql, assert_rows_equal, create_df


@pytest.fixture(scope="module")
def layers(spark, odd_archive):
    return Layers.of_archive(spark, odd_archive)


def test_filters_accept_values_lists_nulls_and_callables(layers, odd_archive):
    result_df = layers.original_view().query(
        by=["latitude", "brand_name"],
        measures=["median_price", "count"],
        where={
            "fuel_type_description": "Petrol, regular",
            "forecourt_type": ["Other", None],
            "price": lambda price: price > 1,
        },
    )
    sql = """
        SELECT reported_latitude AS latitude, brand_name,
            median(original_price::DOUBLE) AS median_price, count(*) AS count
        FROM price_star
        WHERE fuel_type_description = 'Petrol, regular' AND original_price > 1
            AND coalesce(forecourt_type, 'Other') = 'Other'
        GROUP BY ALL
    """
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, odd_archive, inline_dependencies(sql))


def test_group_counts_sum_to_total_for_every_dimension(layers):
    view = layers.cleaned_view()
    grains_df = view.query_grains({name: [name] for name in view.dimensions})
    total = layers.latest_prices.count()
    assert len(view.dimensions) == 11
    assert_rows_equal(
        grains_df.groupBy("grain").sum("count"),
        [(name, total) for name in view.dimensions],
    )


@pytest.mark.parametrize(
    "by, joins",
    [([], 0), (["price", "forecourt_id"], 0), (["brand_name", "latitude"], 2)],
)
def test_query_joins_only_required_lookups(layers, by, joins):
    plan = (
        layers.cleaned_view().query(by)._jdf.queryExecution().optimizedPlan().toString()
    )
    assert plan.count("Join LeftOuter") == joins


def test_result_schema_includes_display_names(layers):
    result_df = layers.cleaned_view().query(["fuel_type_description"])
    display_names = [field.metadata["display_name"] for field in result_df.schema]
    assert display_names == ["Fuel Type", "Count", "Median Price"]


@pytest.mark.parametrize(
    "asked", [{"by": ["x"]}, {"measures": ["x"]}, {"where": {"x": 1}}]
)
def test_unknown_names_raise_error_listing_valid_choices(layers, asked):
    with pytest.raises(ValueError, match="'x'; choose from"):
        layers.cleaned_view().query(**asked)


def test_empty_fact_table_returns_total_row(layers):
    empty_view = replace(layers.cleaned_view(), facts=layers.latest_prices.limit(0))
    assert_rows_equal(empty_view.query(), [(0, None)])
    grains_df = empty_view.query_grains(DASHBOARD_GRAINS)
    assert_rows_equal(
        grains_df.select("grain", "count", "median_price"), [("total", 0, None)]
    )


def test_both_median_operators_are_exact(spark):
    rng = random.Random(5)
    groups = {
        key: [rng.choice([rng.uniform(-9, 9), 2.0]) for _ in range(size)]
        for key, size in zip([None, *range(59)], [1, 2, 3, 4, 50, 51] * 10)
    }
    rows = [(key, value) for key, values in groups.items() for value in (*values, None)]
    input_df = create_df(spark, "key int, value double", rows)
    medians = [(key, statistics.median(values)) for key, values in groups.items()]
    assert_rows_equal(median_by_bands(input_df, ["key"], "value", width=2.0), medians)
    counts_df = tally(input_df, "key", "value")
    assert_rows_equal(
        count_and_median(counts_df, ["key"], "value").drop("count"), medians
    )


def test_null_condition_violates_rule(spark):
    rule = Rule("positive", lambda: col("value") > 0)
    observation = Observation()
    df = create_df(spark, "value int", [(1,), (0,), (None,)])
    assert rule.drop(df, observation).collect() == [(1,)]
    assert observation.get == {"passed": 1, "dropped": 2}
    assert_rows_equal(rule.violations(df), [(0,), (None,)])
