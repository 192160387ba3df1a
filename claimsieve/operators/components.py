"""Connected components by randomized contraction.

Each iteration maps every node to a representative, the first of itself and its neighbours in a
pseudo-random order, and relabels the edges accordingly (Bögeholz, Brand and Todor, ICDE 2020). The
graph shrinks by a constant factor per iteration, even along chains, so there are O(log n)
iterations of decreasing cost. Only partial aggregates and many-to-one joins are used, so the
neighbours of a high-degree node are never collected in a single task.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.operators.skew import lookup_join
from claimsieve.storage import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each connected `node` of a two-column edge list with its `component` ID.

    The ID is an arbitrary member of the component, but does not depend on input order.
    """
    edges = _symmetrize_edges(edge_list.toDF("node", "other"))
    mappings = []
    for iteration in count():
        if edges.isEmpty():
            break
        mappings.append(_choose_representatives(edges, iteration))
        relabelled_df = _relabel_nodes(
            _relabel_nodes(edges, mappings[-1], "node"), mappings[-1], "other"
        )
        edges = materialize(
            relabelled_df.filter(F.col("node") != F.col("other")).distinct()
        )

    # Later mappings have fewer nodes, so composing in reverse keeps each join's right side small.
    components = mappings.pop() if mappings else edges.toDF("node", "target")
    for mapping in reversed(mappings):
        components = _relabel_nodes(mapping, components, "target")
    return components.toDF("node", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions = (
        "inline(array(struct(node, other), struct(other AS node, node AS other)))"
    )
    return materialize(
        edges.filter(F.col("node") != F.col("other"))
        .selectExpr(both_directions)
        .distinct()
    )


def _choose_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to whichever of itself and its neighbours hashes lowest in this iteration."""
    node, neighbour = (
        F.struct(
            F.xxhash64(F.lit(iteration), name).alias("rank"), F.col(name).alias("id")
        )
        for name in ("node", "other")
    )
    return materialize(
        edges.groupBy("node").agg(F.min(F.least(node, neighbour))["id"].alias("target"))
    )


def _relabel_nodes(df: DataFrame, mapping: DataFrame, column: str) -> DataFrame:
    """Replace the nodes in `column` with their mapped targets, leaving unmapped nodes unchanged."""
    joined_df = lookup_join(df, mapping.toDF(column, "_moved"), [column], "left")
    return joined_df.withColumn(column, F.coalesce("_moved", column)).drop("_moved")
