"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration reseeds the hash, relabels every node with the lowest-hash ID among itself and its
neighbours, and drops the resulting self-loops. The graph shrinks by a constant fraction per
iteration regardless of topology, so a chain of n edges needs about log n iterations, and fully
contracted components need no further work.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from pumpledger.folders import materialize
from pumpledger.operators.joins import join_on


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with its ``component``.

    A component is identified by one of its nodes. Nodes with only self-loops are omitted.
    """
    edges = _deduplicate_edges(edges.toDF("a", "b"))
    labels = edges.limit(0).toDF("node", "component")
    mappings = []
    while not edges.isEmpty():
        mapping_df = materialize(
            _get_min_neighbours(edges, seed=len(mappings)), "renaming"
        )
        mappings.append(mapping_df)
        for endpoint in ("a", "b"):
            relabelled_df = join_on(
                edges, mapping_df.toDF(endpoint, "_new"), [endpoint]
            )
            edges = relabelled_df.withColumn(endpoint, col("_new")).drop("_new")
        edges = _deduplicate_edges(edges)
    for mapping_df in reversed(mappings):
        labels = with_component(mapping_df, "name", labels).select("node", "component")
    return labels


def with_component(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's node. An isolated node is its own component."""
    labelled_df = join_on(
        df, components.toDF(node_col, "component"), [node_col], "left"
    )
    return labelled_df.withColumn("component", coalesce("component", node_col))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and duplicate undirected edges, then materialise to truncate the lineage."""
    valid_df = edges.where(col("a") != col("b"))
    canonical_df = valid_df.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(canonical_df.distinct(), "edges")


def _get_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    ranked = (
        struct(xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("name"))
        for endpoint in ("a", "b")
    )
    endpoints = edges.select(
        least(*ranked).alias("first"), explode(array("a", "b")).alias("node")
    )
    return endpoints.groupBy("node").agg(F.min("first")["name"].alias("name"))
