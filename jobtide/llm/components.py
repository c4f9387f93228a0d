"""Connected components of a graph stored as an edge list DataFrame."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from jobtide.llm.corpus import settle, settled


@settled
def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` in `edges` (`node`, `other`) to its component's minimum, `root`.

    Uses pointer jumping: in each iteration, every node picks its smallest neighbour as its parent.
    The edge to the parent is redirected to the grandparent, and all other edges are redirected to
    their endpoints' parents. Each iteration halves path lengths without collecting adjacency lists.
    """
    node, other = col("node"), col("other")
    edges = _orient_edges(edges, node, other, moved=lit(True))
    while not edges.where("moved").isEmpty():
        parents = settle(
            edges.groupBy("node").agg(F.min("other").alias("parent")), "parents"
        )
        neighbour_parents = parents.select(
            node.alias("other"), col("parent").alias("beyond")
        )
        is_parent_edge = other == col("parent")
        edges = _orient_edges(
            edges.join(parents, "node").join(neighbour_parents, "other", "left"),
            when(is_parent_edge, node).otherwise(col("parent")),
            coalesce("beyond", other),
            moved=~is_parent_edge | col("beyond").isNotNull(),
        )
    return edges.select("node", other.alias("root"))


def _orient_edges(df: DataFrame, src: Column, dst: Column, moved: Column) -> DataFrame:
    """Direct edges from the larger endpoint to the smaller, dropping duplicates and self-loops."""
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("other")
    edges = df.where(src != dst).select(*endpoints, moved.alias("moved"))
    return settle(
        edges.groupBy("node", "other").agg(F.max("moved").alias("moved")), "edges"
    )
