"""Connected components of records linked through shared attribute values.

Records and link values form a bipartite graph. Values shared by more than ``hub`` records are dropped first, so no value
ever gathers more than ``hub`` records in one group. Every round then replaces each node by the smallest node among itself
and its neighbours, in the order of a hash, and drops the edges that fall together. With hashed order a constant share of
the nodes disappears each round, also along chains, so the number of rounds grows with the logarithm of the graph. Lineage
is cut with a reliable checkpoint each round, and nothing is gathered on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root


def link_edges(records: DataFrame, id_col: str, link_cols: list[str], hub: int) -> DataFrame:
    """(id, link) pairs for non-null, non-empty link values held by at most ``hub`` records.

    Each link column is its own namespace.
    """
    parts = [
        records.select(F.col(id_col).alias("id"), F.concat(F.lit(f"{c}\u0001"), F.col(c)).alias("link")).where(
            F.col(c).isNotNull() & (F.col(c) != "")
        )
        for c in link_cols
    ]
    edges = parts[0]
    for p in parts[1:]:
        edges = edges.unionByName(p)
    edges = edges.where(F.col("id").isNotNull()).distinct()
    sizes = edges.groupBy("link").agg(F.count(F.lit(1)).alias("_n"))
    return edges.join(sizes.where(F.col("_n") <= hub).select("link"), "link")


def _ranked(node: Column) -> Column:
    return F.struct(F.xxhash64(node).alias("rank"), node.alias("node"))


def component_roots(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of `edges` (columns a, b of one type); connected nodes share their root.

    Repeated edges and loops do no harm; rows with a null end are ignored. An empty edge table gives an empty result.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.where("a is not null and b is not null").select("a", "b").distinct().checkpoint()
    roots = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct().select("node", F.col("node").alias("root"))
    edges = edges.where("a != b")
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min(_ranked(F.col("b"))).alias("near"))
        step = nearest.select(F.col("a").alias("old"), F.least(F.col("near"), _ranked(F.col("a")))["node"].alias("new")).checkpoint()
        roots = roots.join(step, roots.root == step.old, "left").select("node", F.coalesce("new", "root").alias("root")).checkpoint()
        first = edges.join(step, edges.a == step.old).select(F.col("new").alias("a"), "b")
        edges = first.join(step, first.b == step.old).select("a", F.col("new").alias("b")).where("a != b").distinct().checkpoint()
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Component label (smallest id) per id appearing in ``edges`` (text columns id, link)."""
    roots = component_roots(edges.select(F.concat(F.lit("i"), "id").alias("a"), F.concat(F.lit("l"), "link").alias("b")))
    ids = roots.where(F.col("node").startswith("i")).select(F.expr("substring(node, 2)").alias("id"), "root")
    return ids.join(ids.groupBy("root").agg(F.min("id").alias("label")), "root").select("id", "label")
