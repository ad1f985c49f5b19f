"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least

from flagstone.llm.frames import with_group_totals
from flagstone.sources.storage import resolve_output_dir
from flagstone.sources.tables import write_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` of the edges (`one`, `other`) to its `root`, the smallest node in its component.

    Both steps preserve connectivity and flatten each component until it is a star, which takes a few iterations even
    for long chains. Minima are pre-aggregated and joined back on salted keys to avoid skew from high-degree nodes.
    Every iteration is checkpointed to shared storage. Self-loops and edges with a null endpoint are ignored.
    """
    checkpoint_dir = resolve_output_dir(edges.sparkSession, None, "components")
    directed_edges = edges.select(
        greatest("one", "other").alias("node"), least("one", "other").alias("root")
    )
    for iteration in count():
        directed_edges = write_table(
            directed_edges.filter("node != root").distinct(),
            f"{checkpoint_dir}/{iteration}",
        )
        if _is_star_forest(directed_edges):
            return directed_edges
        directed_edges = _small_star(_large_star(directed_edges))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) as (node, neighbour)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours_df = with_group_totals(
        _symmetrize_edges(edges), "node", "neighbour", F.min("neighbour").alias("least")
    )
    return neighbours_df.filter("neighbour > node").selectExpr(
        "neighbour as node", "least(node, least) as root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    neighbours_df = with_group_totals(
        edges, "node", "root", F.min("root").alias("least")
    )
    return neighbours_df.selectExpr(
        "if(root = least, node, root) as node", "least as root"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees_df = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("neighbour").alias("least"))
    )
    return degrees_df.filter("least < node and degree > 1").count() == 0
