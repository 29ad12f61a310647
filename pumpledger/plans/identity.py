"""Entity resolution reports that identify feed stations belonging to the same physical site.

Provider IDs are unstable, so stations are keyed by postcode and name. As a result, a site gets a
new key whenever the spelling of its name changes. These reports show both effects.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    lower,
    regexp_replace,
)

from pumpledger.folders import materialize
from pumpledger.functions.parsing import blank_to_null
from pumpledger.functions.postcodes import normalise_postcode
from pumpledger.operators.components import connected_components, with_component
from pumpledger.operators.joins import join_on
from pumpledger.operators.similarity import similar_pairs

FEED_STATION_KEYS = ("postcode", "reported_name")


def with_station(feed: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the station key and the given columns from the raw feed."""
    return feed.select(
        normalise_postcode(col("postcode")).alias("postcode"),
        blank_to_null(col("trading_name")).alias("reported_name"),
        *columns,
    )


def node_id_drift(feed: DataFrame) -> DataFrame:
    """Report when and how often each provider ID was used, for stations with multiple IDs."""
    id_usage = (
        with_station(feed.where(col("node_id") != ""), "node_id", "landed_at")
        .groupBy(*FEED_STATION_KEYS, "node_id")
        .agg(
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
            count("*").alias("row_count"),
        )
    )
    id_usage = materialize(id_usage, "id-uses")
    id_counts = id_usage.groupBy(*FEED_STATION_KEYS).agg(count("*").alias("node_ids"))
    return join_on(id_usage, id_counts.where(col("node_ids") > 1), FEED_STATION_KEYS)


def similar_station_names(feed: DataFrame, max_edits: int = 3) -> DataFrame:
    """Find pairs of stations in the same postcode whose names are within ``max_edits`` edits.

    Names are normalised to lowercase ASCII letters and digits before comparison.
    """
    normalised_name = lower(regexp_replace("reported_name", "[^A-Za-z0-9]+", ""))
    stations = with_station(
        feed.select("postcode", "trading_name").distinct()
    ).distinct()
    names = materialize(stations.withColumn("plain", normalised_name), "names")
    names = names.where(col("postcode").isNotNull() & (col("plain") != ""))

    duplicate_names = names.groupBy("postcode", "plain").count().where(col("count") > 1)
    exact_matches = duplicate_names.select("postcode", "plain", "plain", lit(0))
    pairs = similar_pairs(names, ["postcode"], "plain", max_edits).union(exact_matches)
    for side in ("first", "second"):
        pairs = join_on(
            pairs, names.toDF("postcode", f"{side}_name", side), ["postcode", side]
        )
    is_canonical_pair = (col("edits") > 0) | (col("first_name") < col("second_name"))
    return pairs.where(is_canonical_pair).select(
        "postcode",
        least("first_name", "second_name").alias("name_a"),
        greatest("first_name", "second_name").alias("name_b"),
        "edits",
    )


def station_identity_clusters(feed: DataFrame) -> DataFrame:
    """Cluster stations into sites using connected components over shared provider IDs.

    The graph links each ID to its station's minimum ID (the anchor). A heavily skewed ID or
    station therefore adds one edge per station-ID pair, and the many single-ID stations add none.
    """
    node_id = blank_to_null(col("node_id")).alias("node_id")
    id_usage = materialize(with_station(feed, node_id).distinct(), "id-uses")
    anchors = id_usage.groupBy(*FEED_STATION_KEYS).agg(F.min("node_id").alias("anchor"))
    edges = join_on(id_usage, anchors, FEED_STATION_KEYS)
    components = connected_components(edges.select("node_id", "anchor"))

    # Each station has exactly one row whose ID equals its anchor, even if the anchor is null.
    members = materialize(with_component(edges, "node_id", components), "site-members")
    is_anchor = col("node_id").eqNullSafe(col("anchor"))
    grouped_by_id = members.where(col("node_id").isNotNull()).groupBy(
        "component", "node_id"
    )
    sites = (
        grouped_by_id.agg(count_if(is_anchor).alias("stations"))
        .groupBy("component")
        .agg(
            F.min("node_id").alias("site_node_id"),
            F.sum("stations").alias("site_stations"),
            count("*").alias("site_node_ids"),
        )
    )
    stations = members.where(is_anchor).select(*FEED_STATION_KEYS, "component")
    station_sites = join_on(stations, sites, ["component"], "left").drop("component")
    return station_sites.fillna({"site_stations": 1, "site_node_ids": 0})
