"""Metric view queries and reports on their underlying rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pumpledger.operators.metric_view import Filters
from pumpledger.plans import metrics
from pumpledger.plans.layers import Layers

_NON_MOTORWAY_FILTER = {"forecourt_type": ["Supermarket", "Other"]}


def price_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the latest prices to the postcode, fuel and station dimensions."""
    return Layers.of_archive(spark, data_dir).price_star.drop("forecourt_id")


def prices_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and exact median of current repaired prices by postcode area and fuel."""
    return (
        Layers.of_archive(spark, data_dir).cleaned_view().query(metrics.AREA_AND_FUEL)
    )


def metrics_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and median of repaired prices at each of the six dashboard grains."""
    return (
        Layers.of_archive(spark, data_dir)
        .cleaned_view()
        .query_grains(metrics.DASHBOARD_GRAINS)
    )


def metrics_original(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and median of original prices at each of the six dashboard grains."""
    return (
        Layers.of_archive(spark, data_dir)
        .original_view()
        .query_grains(metrics.DASHBOARD_GRAINS)
    )


def metric_adhoc_request(
    spark: SparkSession,
    data_dir: str,
    view: str = "cleaned",
    by: Sequence[str] = (
        "geographic_postcode",
        "forecourt_type",
        "fuel_type_description",
    ),
    measures: Sequence[str] | None = None,
    where: Filters = _NON_MOTORWAY_FILTER,
) -> DataFrame:
    """Run an ad hoc query against the ``cleaned`` or ``original`` view.

    The default query compares supermarkets with other non-motorway stations by area.
    """
    layers = Layers.of_archive(spark, data_dir)
    views = {"cleaned": layers.cleaned_view, "original": layers.original_view}
    if view not in views:
        raise ValueError(f"unknown view {view!r}; choose from {', '.join(views)}")
    return views[view]().query(by, measures, where)


def metric_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and median price of active stations at country, area and district level."""
    return metrics.drilldown(Layers.of_archive(spark, data_dir).cleaned_view())


def repair_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which brands send prices in the wrong unit and how repair affects their metrics."""
    return metrics.repair_impact(Layers.of_archive(spark, data_dir).price_star)


def cheapest_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five cheapest active stations per area and fuel, including ties."""
    return metrics.cheapest_by_area(Layers.of_archive(spark, data_dir).price_star)
