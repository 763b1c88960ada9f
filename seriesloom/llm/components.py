"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from seriesloom.llm.execution import salted_join, collect_salts
from seriesloom.sources.folders import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the smallest id in its component.

    Roots are omitted from the output, and edges with a null endpoint are ignored. The edge count never grows,
    and edges are materialized after each iteration, so losing an executor recomputes at most one iteration.
    There is no iteration limit; the number of iterations is logarithmic in the component size.
    """
    edges = edge_list.select(
        greatest(*edge_list.columns).alias("node"),
        least(*edge_list.columns).alias("root"),
    )
    while True:
        edges = materialize(
            edges.filter(col("node") != col("root")).distinct(), "links"
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (centre, other)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has degree 1."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("centre")
        .agg(F.min("other").alias("lowest"), count("*").alias("degree"))
    )
    return node_stats.filter("lowest < centre AND degree > 1").isEmpty()


def _with_min_neighbor(edges: DataFrame) -> DataFrame:
    """Add ``lowest`` to each edge: the minimum id among its ``centre`` node and that node's neighbors."""
    min_id = least("centre", F.min("other")).alias("lowest")
    return salted_join(
        edges,
        edges.groupBy("centre").agg(min_id, collect_salts("other")),
        "centre",
        "other",
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum id in its neighborhood, including itself."""
    larger_neighbors = _with_min_neighbor(_symmetrize_edges(edges)).filter(
        "other > centre"
    )
    return larger_neighbors.selectExpr("other AS node", "lowest AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum id among them."""
    smaller_neighbors = _with_min_neighbor(edges.toDF("centre", "other"))
    return smaller_neighbors.selectExpr(
        "IF(other = lowest, centre, other) AS node", "lowest AS root"
    )
