"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the node with the smallest hash among itself and its
neighbours. The graph shrinks by a constant factor on average, so even a chain of n nodes needs
about log n iterations.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelforge.operators.joins import join_spread
from reelforge.sinks.scratch import stage


def group_by_shared_keys(
    df: DataFrame, main_key: str, secondary_key: str, spread_by: Sequence[str]
) -> DataFrame:
    """Replace two key columns with a `component` ID shared by transitively linked rows.

    `main_key` is nullable, `secondary_key` is not, and their values must be disjoint. Only
    secondary keys that occur with multiple main keys produce edges, so the graph is usually tiny.
    """
    df = stage(df, "keyed-rows")
    anchors = df.groupBy(secondary_key).agg(F.min(main_key).alias("node"))
    anchored_df = stage(
        join_spread(df, anchors, [secondary_key], spread_by=spread_by), "anchored-rows"
    )
    components = connected_components(
        anchored_df.select("node", F.col(main_key).alias("other"))
    )
    labelled_df = join_spread(
        anchored_df, components, ["node"], spread_by=spread_by, how="left"
    )
    component = F.coalesce("component", "node", secondary_key)
    return labelled_df.withColumn("component", component).drop(
        "node", main_key, secondary_key
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated `node` with its `component`, identified by a representative node.

    `edges` holds undirected edges in the columns `node` and `other`. Edges with a null endpoint
    are ignored.
    """
    edges = _symmetrise_edges(edges)
    mappings = []
    while not edges.isEmpty():
        mapping = stage(_choose_representatives(edges, seed=len(mappings)), "merges")
        mappings.append(mapping)
        edges = _symmetrise_edges(_contract_edges(edges, mapping))
    if not mappings:
        return edges.toDF("node", "component")

    components = mappings.pop()
    for mapping in reversed(mappings):
        final_mapping = components.toDF("component", "final")
        joined_df = join_spread(
            mapping, final_mapping, ["component"], spread_by=["node"], how="left"
        )
        components = joined_df.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    valid_edges = edges.filter(F.col("node") != F.col("other"))
    directed_edges = valid_edges.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)"
    )
    return stage(directed_edges.distinct(), "edges")


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    node_priority, neighbour_priority = (
        F.struct(
            F.xxhash64(F.lit(seed), name).alias("priority"), F.col(name).alias("id")
        )
        for name in ("node", "other")
    )
    return edges.groupBy("node").agg(
        F.min(F.least(node_priority, neighbour_priority))["id"].alias("component")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their representatives."""
    canonical_edges = edges.filter(F.col("node") < F.col("other"))
    for endpoint in edges.columns:
        lookup = mapping.toDF(endpoint, f"new_{endpoint}")
        canonical_edges = join_spread(
            canonical_edges,
            lookup,
            [endpoint],
            spread_by=edges.columns,
            keys_like=edges,
        )
    return canonical_edges.selectExpr("new_node AS node", "new_other AS other")
