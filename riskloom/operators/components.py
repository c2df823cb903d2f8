"""Connected components of records that are transitively linked by shared values.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis",
2020): each node is merged into the neighbour with the smallest hash until no edges remain. Each
iteration uses only aggregations and joins, and removes a constant fraction of the nodes regardless
of the graph's diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.joins import lookup
from riskloom.storage.workspace import materialize


def add_component_id(df: DataFrame, member: str, link: str, name: str) -> DataFrame:
    """Add a component ID column `name`: the minimum `member` reachable through shared `link` values.

    Null links create no edges. `df` is read three times, so it should be materialized.
    """
    linked_df = df.where(F.isnotnull(link)).select(member, link)
    # Connect each member to one hub per link to keep the edge count linear; all pairs would be quadratic.
    hubs_df = linked_df.groupBy(link).agg(F.min(member).alias("hub"))
    edges = (
        lookup(linked_df, hubs_df, [link]).select(member, "hub").toDF("node", "other")
    )
    components_df = connected_components(edges).toDF(member, name)
    return lookup(df, components_df, [member], "left").withColumn(
        name, F.coalesce(name, member)
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in `edges` (`node`, `other`) to the `smallest` node in its component, ignoring self-loops."""
    edges = _deduplicate_edges(edges)
    contractions = []
    while not contractions or not edges.isEmpty():
        # Use each seed for two iterations so that a star fully contracts even if its centre's hash is not the smallest.
        leaders_df = materialize(_select_leaders(edges, seed=len(contractions) // 2))
        contractions.append(leaders_df)
        remapped_df = lookup(edges, leaders_df, ["node"]).selectExpr(
            "other AS node", "leader AS other"
        )
        edges = _deduplicate_edges(
            lookup(remapped_df, leaders_df, ["node"]).selectExpr(
                "leader AS node", "other"
            )
        )

    labelled_df = contractions.pop()
    for leaders_df in reversed(contractions):
        joined_df = lookup(
            leaders_df, labelled_df.toDF("leader", "last_leader"), ["leader"], "left"
        )
        labelled_df = joined_df.selectExpr(
            "node", "coalesce(last_leader, leader) AS leader"
        )
    labelled_df = materialize(labelled_df)
    min_nodes_df = labelled_df.groupBy("leader").agg(F.min("node").alias("smallest"))
    return lookup(labelled_df, min_nodes_df, ["leader"]).select("node", "smallest")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_df = edges.selectExpr(
        "least(node, other) AS node", "greatest(node, other) AS other"
    )
    return materialize(canonical_df.where("node != other").distinct())


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    endpoints_df = edges.selectExpr("array(node, other) AS ends").selectExpr(
        "explode(ends) AS node", "ends"
    )
    min_hash_node = F.min(F.struct(F.xxhash64("near", F.lit(seed)), "near"))["near"]
    return (
        endpoints_df.selectExpr("node", "explode(ends) AS near")
        .groupBy("node")
        .agg(min_hash_node.alias("leader"))
    )
