"""Connected components for operators whose tasks each process many edges.

Each task reduces its edges to (node, local group) memberships, so dense clusters are never emitted
as pairs. Groups that share a node are then merged level by level, with one shuffle per level. A
node has at most one membership per task, regardless of its degree.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.llm.arrays import mix64
from claimsieve.operators.skew import salted_join
from claimsieve.storage import materialize

_MAX_PENDING_EDGES = 1 << 20


class UnionFind:
    """Vectorized union-find over nodes 0 to `size` - 1 that accepts edges in batches."""

    def __init__(self, size: int) -> None:
        self._parents = np.arange(size)
        self._pending: list[np.ndarray] = []
        self._pending_links = 0

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union each node in `left` with the corresponding node in `right`."""
        self._pending.append(np.stack([left, right]))
        self._pending_links += len(left)
        if self._pending_links > _MAX_PENDING_EDGES:
            self.roots()

    def roots(self) -> np.ndarray:
        """Apply pending edges and return each node's root, the smallest node in its component."""
        parents = self._parents
        edges = parents[np.hstack([np.empty((2, 0), np.int64), *self._pending])]
        while (edges := edges[:, edges[0] != edges[1]]).size:
            np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
            while not np.array_equal(grandparents := parents[parents], parents):
                parents = grandparents
            edges = parents[edges]
        self._parents, self._pending, self._pending_links = parents, [], 0
        return parents


def with_components(df: DataFrame, memberships: DataFrame) -> DataFrame:
    """Add a `component` column with the representative node of each `node`'s connected component.

    `memberships` has the long columns `node` and `group`, where each group is identified by one of
    its nodes. A node with no memberships forms a singleton component.
    """
    level_mappings = []
    for level in count():
        merge_partition = partial(_merge_groups, level=level)
        schema = "node long, group long, is_group boolean"
        merged = materialize(
            memberships.repartition("node").mapInArrow(merge_partition, schema)
        )
        level_mappings.append(merged.filter(~F.col("is_group")).select("node", "group"))
        memberships = merged.filter("is_group").select("node", "group")
        if memberships.isEmpty():
            break

    resolved = level_mappings.pop()
    for mapping in [*reversed(level_mappings), df.withColumn("group", F.col("node"))]:
        joined = salted_join(
            mapping, resolved.toDF("group", "merged"), ["group"], "left"
        )
        resolved = joined.withColumn("group", F.coalesce("merged", "group")).drop(
            "merged"
        )
    return resolved.withColumnRenamed("group", "component")


def with_component_id(df: DataFrame, id_column: str) -> DataFrame:
    """Replace `component` with `component_id`, the minimum id among the component's rows."""
    df = materialize(df)
    min_ids = df.groupBy("component").agg(F.min(id_column).alias("component_id"))
    return salted_join(df, min_ids, ["component"]).drop("component")


def _merge_groups(
    batches: Iterator[pa.RecordBatch], level: int
) -> Iterator[pa.RecordBatch]:
    """Assign one group to each node and emit the merged groups as the next level's nodes.

    A merged group keeps the id that comes first in a pseudo-random order. Unlike choosing the
    minimum id, this also shrinks sorted chains by a constant factor per level.
    """
    if not (batches := list(batches)):
        return
    table = pa.Table.from_batches(batches)
    nodes, first_node_rows, node_indices = np.unique(
        table["node"], return_index=True, return_inverse=True
    )
    groups = table["group"].to_numpy()
    hashes = mix64(mix64(groups.view(np.uint64)) + np.uint64(level))
    _, first_group_rows, group_indices = np.unique(
        mix64(hashes), return_index=True, return_inverse=True
    )
    group_ids = groups[first_group_rows]

    union_find = UnionFind(len(group_ids))
    union_find.link(group_indices, group_indices[first_node_rows][node_indices])
    roots = union_find.roots()
    is_merged = np.bincount(roots)[roots] > 1
    yield pa.record_batch(
        {
            "node": np.concatenate([nodes, group_ids[is_merged]]),
            "group": group_ids[
                np.concatenate(
                    [roots[group_indices[first_node_rows]], roots[is_merged]]
                )
            ],
            "is_group": np.arange(len(nodes) + is_merged.sum()) >= len(nodes),
        }
    )
