"""Train deep random forests on large datasets, with cost scaling by rows rather than nodes.

MLlib shuffles a histogram for every node and partition, although most nodes of a deep tree hold
only a few rows. This module does so only for large nodes (Panda et al., PLANET, VLDB 2009):

1. At each level, histograms for the large nodes are computed over all blocks and summed by Spark.
2. The remaining nodes are assigned to tasks, which grow each into a complete subtree. A task
   receives a bounded number of rows, each only once, even if several of its nodes contain it.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLWritable
from pyspark.sql import DataFrame, GroupedData, Row, SparkSession
from pyspark.sql import functions as F

from claimsieve.features.table import FEATURES
from claimsieve.models import gini
from claimsieve.models.binning import build_binned_blocks, row_dtype
from claimsieve.models.gini import ForestSettings, Level, BootstrapSample, Splitter
from claimsieve.models.outputs import as_model_output
from claimsieve.models.sampling import SHUFFLE_POSITION
from claimsieve.models.training_data import TrainingSet
from claimsieve.models.trees import BINS, NODE
from claimsieve.operators.vectors import (
    as_matrix,
    compress,
    decompress,
    pickle_module_by_value,
)
from claimsieve.schema import LABEL
from claimsieve.storage import checkpoint

# A single task grows the subtree of any node with at most this many bootstrap samples.
# The value does not affect the fitted trees.
SUBTREE_ROWS = 30_000

# Sample size for candidate split thresholds, similar to MLlib's. Histograms still use all rows.
_BINNING_SAMPLE_ROWS = 10_000

# Limits on task memory, task output and job result size.
_TREES_PER_BATCH = 100
_BLOCKS_PER_BATCH = 12
_ROWS_PER_READER = 100_000
_SAMPLES_PER_SUBTREE_TASK = 1_000_000

Batches = Iterator[pa.RecordBatch]

# Maps (tree ID, node path) to the ID of the task that grows the node's subtree.
SubtreeAssignments = dict[tuple[int, int], int]


class GiniForest(Transformer, MLWritable):
    """A fitted random forest as a persistable pipeline stage. Each tree is stored compressed."""

    def __init__(
        self, packed: Sequence[bytes], cuts: np.ndarray, splitter: Splitter
    ) -> None:
        super().__init__()
        self.packed = packed[: splitter.settings.trees]
        self.cuts = cuts
        self.splitter = splitter

    def cut_to(self, settings: ForestSettings) -> GiniForest:
        """Return the forest pruned as if it were trained with fewer trees or tighter limits."""
        splitter = Splitter(settings, self.splitter.width, self.splitter.class_weights)
        return GiniForest(self.packed, self.cuts, splitter)

    def trees(self) -> Iterator[np.ndarray]:
        """Return the decompressed trees, whose leaf values average to the class-1 probability."""
        return (
            _decompress_tree(tree, self.cuts, self.splitter) for tree in self.packed
        )

    def write(self) -> DefaultParamsWriter:
        """Return a writer that saves the forest as a Parquet table with one row per tree."""
        return _ForestWriter(self)

    @classmethod
    def load(cls, path: str) -> GiniForest:
        """Load a saved forest from `path`."""
        spark = SparkSession.active()
        metadata = DefaultParamsReader.loadMetadata(path, spark)
        settings = ForestSettings(*metadata["settings"])
        cuts = np.array(metadata["cuts"])
        packed = (
            spark.read.parquet(f"{path}/trees")
            .toArrow()
            .sort_by("tree")["nodes"]
            .to_pylist()
        )
        return cls(
            packed,
            cuts,
            Splitter(settings, len(cuts), tuple(metadata["class_weights"])),
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        packed = self.packed
        cuts = self.cuts
        splitter = self.splitter

        def predict_probability(features: pd.Series) -> pd.Series:
            matrix = np.stack(features.to_list())
            scores = (
                _predict_tree(_decompress_tree(tree, cuts, splitter), matrix)
                for tree in packed
            )
            return pd.Series(sum(scores) / len(packed))

        score = F.pandas_udf(predict_probability, "double")(
            vector_to_array(F.col(FEATURES))
        )
        return as_model_output(
            dataset.withColumn("_score", score), F.col("_score")
        ).drop("_score")


def grow_forest(
    train: TrainingSet, settings: ForestSettings, branch_rows: int = SUBTREE_ROWS
) -> GiniForest:
    """Train a random forest on bootstrap samples of all rows, with balanced class weights."""
    row_count = train.require_rows()
    cuts = _compute_bin_edges(train)
    class_weights = tuple(row_count / (2 * max(size, 1)) for size in train.sizes)
    splitter = Splitter(settings, len(cuts), class_weights)
    packed = []
    parallelism = train.rows.sparkSession.sparkContext.defaultParallelism
    blocks_df = build_binned_blocks(train, cuts)
    min_partitions = math.ceil(row_count / _ROWS_PER_READER)
    if blocks_df.rdd.getNumPartitions() < min_partitions:
        blocks_df = blocks_df.repartition(min_partitions)
    blocks_df = checkpoint(blocks_df.coalesce(max(parallelism, min_partitions)))
    for tree_ids in batched(range(settings.trees), _TREES_PER_BATCH):
        num_tasks = max(
            2 * parallelism,
            math.ceil(len(tree_ids) * row_count / _SAMPLES_PER_SUBTREE_TASK),
        )
        top_levels = _TopLevels(
            splitter, branch_rows, {tree_id: [] for tree_id in tree_ids}
        )
        packed += top_levels.grow(blocks_df, num_tasks)
    return GiniForest(packed, cuts, splitter)


@dataclass(frozen=True)
class _TopLevels:
    """Splittable nodes by tree and depth, down to those small enough for a single task."""

    splitter: Splitter
    branch_rows: int
    levels: dict[int, list[np.ndarray]]

    def grow(self, blocks_df: DataFrame, num_tasks: int) -> list[bytes]:
        """Grow the trees and return each tree's nodes, sorted by path and compressed."""
        tree_parts = {tree_id: [] for tree_id in self.levels}

        def add_level(tree_id: int, nodes: np.ndarray) -> None:
            is_splittable = self.splitter.settings.may_split(nodes)
            self.levels[tree_id].append(nodes[is_splittable])
            tree_parts[tree_id].append(compress(nodes[~is_splittable]))

        counts_df = blocks_df.mapInArrow(
            self._count_draws, "tree long, negatives long, positives long"
        )
        for tree_id, *class_counts in (
            counts_df.groupBy("tree").sum("negatives", "positives").collect()
        ):
            add_level(tree_id, gini.make_leaf_nodes(np.ones(1), np.array(class_counts)))
        while self._unfinished():
            histograms_df = blocks_df.mapInArrow(
                self._count_bins, "tree long, part binary"
            )
            for tree_id, node_bytes in _collect_nodes_per_group(
                histograms_df.groupBy("tree"), self._split
            ):
                last_level, nodes = self.levels[tree_id][-1], np.frombuffer(
                    node_bytes, gini.NODE_DTYPE
                )
                parents, children = np.split(nodes, [self._are_large(last_level).sum()])
                last_level[self._are_large(last_level)] = parents
                tree_parts[tree_id].append(compress(parents))
                add_level(tree_id, children)
        assignments = self._assign(num_tasks)
        routed_df = blocks_df.mapInArrow(
            partial(self._deal, assignments), "task int, part binary"
        )
        task_groups = routed_df.repartitionById(num_tasks, "task").groupBy("task")

        def grow_subtrees(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
            return self._finish(assignments, key[0].as_py(), batches)

        for tree_id, subtree in task_groups.applyInArrow(
            grow_subtrees, "tree long, nodes binary"
        ).collect():
            tree_parts[tree_id].append(subtree)
        trees = (
            np.concatenate([decompress(p, gini.NODE_DTYPE) for p in parts])
            for parts in tree_parts.values()
        )
        return [compress(nodes[np.argsort(nodes["path"])]) for nodes in trees]

    def _are_large(self, nodes: np.ndarray) -> np.ndarray:
        return nodes["drawn"].sum(axis=1) > self.branch_rows

    def _unfinished(self) -> list[int]:
        return [
            tree_id
            for tree_id, levels in self.levels.items()
            if self._are_large(levels[-1]).any()
        ]

    def _assign(self, num_tasks: int) -> SubtreeAssignments:
        """Assign subtrees to tasks, balancing the number of bootstrap samples per task.

        Nodes are sorted by class-1 fraction, since those with similar fractions tend to share rows.
        """
        small_nodes = sorted(
            (negatives / (negatives + positives), tree_id, path, negatives + positives)
            for tree_id, levels in self.levels.items()
            for nodes in (level[~self._are_large(level)] for level in levels)
            for path, (negatives, positives) in zip(
                nodes["path"].tolist(), nodes["drawn"].tolist()
            )
        )
        offsets = np.cumsum(
            [0, *(sample_count for *_, sample_count in small_nodes)]
        ).tolist()
        return {
            node[1:3]: offset * num_tasks // offsets[-1]
            for node, offset in zip(small_nodes, offsets)
        }

    def _rows(self, batches: Batches) -> Iterator[np.ndarray]:
        blocks = (block.as_py() for batch in batches for block in batch["rows"])
        for block_batch in batched(blocks, _BLOCKS_PER_BATCH):
            yield np.frombuffer(b"".join(block_batch), row_dtype(self.splitter.width))

    def _samples(
        self, batches: Batches, trees: Sequence[int]
    ) -> Iterator[tuple[int, BootstrapSample]]:
        return (
            sample
            for rows in self._rows(batches)
            for sample in _draw_bootstrap_samples(rows, trees)
        )

    def _walk(self, tree_id: int, sample: BootstrapSample) -> Iterator[Level]:
        root, *lower_levels = self.levels[tree_id]
        yield (level := Level.first(root, sample))
        for nodes in lower_levels:
            yield (level := level.descend(nodes, sample))

    def _count_draws(self, batches: Batches) -> Batches:
        for tree_id, sample in self._samples(batches, list(self.levels)):
            negatives, positives = map(int, np.bincount(sample.labels, sample.draws, 2))
            yield _single_row_batch(
                tree=tree_id, negatives=negatives, positives=positives
            )

    def _count_bins(self, batches: Batches) -> Batches:
        histograms = defaultdict(int)
        for tree_id, sample in self._samples(batches, self._unfinished()):
            *_, (nodes, row_idx, node_idx) = self._walk(tree_id, sample)
            is_large = self._are_large(nodes)
            level = Level(
                nodes[is_large],
                row_idx[is_large[node_idx]],
                is_large.cumsum()[node_idx[is_large[node_idx]]] - 1,
            )
            features = self.splitter.features(tree_id, level.nodes)
            histograms[tree_id] += self.splitter.count(level, features, sample)
        return (
            _single_row_batch(tree=tree_id, part=compress(counts))
            for tree_id, counts in histograms.items()
        )

    def _split(self, partial_histograms: Iterator[bytes], tree_id: int) -> bytes:
        counts = sum(decompress(part, "i8") for part in partial_histograms)
        nodes = self.levels[tree_id][-1][self._are_large(self.levels[tree_id][-1])]
        children = self.splitter.split(
            nodes, self.splitter.features(tree_id, nodes), counts
        )
        return np.concatenate([nodes, children]).tobytes()

    def _small_nodes(
        self, tree_id: int, sample: BootstrapSample
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the path and row indices of each node small enough for a single task."""
        for nodes, row_idx, node_idx in self._walk(tree_id, sample):
            for i in np.flatnonzero(~self._are_large(nodes)):
                yield int(nodes["path"][i]), row_idx[node_idx == i]

    def _deal(self, assignments: SubtreeAssignments, batches: Batches) -> Batches:
        for rows in self._rows(batches):
            # Bins compress best in column-major order, with similar rows adjacent.
            rows = rows[np.argsort(rows["bins"].sum(axis=1))]
            indices_by_task = defaultdict(list)
            for tree_id, sample in _draw_bootstrap_samples(rows, self.levels):
                for path, row_idx in self._small_nodes(tree_id, sample):
                    indices_by_task[assignments[tree_id, path]].append(row_idx)
            row_bytes = rows.view("u1").reshape(len(rows), rows.itemsize)
            for task_id, index_arrays in indices_by_task.items():
                row_idx = np.flatnonzero(np.bincount(np.concatenate(index_arrays)))
                if len(row_idx):
                    yield _single_row_batch(
                        task=np.int32(task_id), part=compress(row_bytes[row_idx].T)
                    )

    def _finish(
        self, assignments: SubtreeAssignments, task_id: int, batches: Batches
    ) -> Batches:
        dtype = row_dtype(self.splitter.width)
        parts = (
            decompress(part.as_py(), "u1")
            for batch in batches
            for part in batch["part"]
        )
        row_bytes = b"".join(
            part.reshape(dtype.itemsize, -1).T.tobytes() for part in parts
        )
        tree_ids = {
            tree_id
            for (tree_id, _), assigned_task in assignments.items()
            if assigned_task == task_id
        }
        for tree_id, sample in _draw_bootstrap_samples(
            np.frombuffer(row_bytes, dtype), tree_ids
        ):
            for path, row_idx in self._small_nodes(tree_id, sample):
                if assignments[tree_id, path] == task_id:
                    node_sample = BootstrapSample(
                        *(values.take(row_idx, axis=0) for values in sample)
                    )
                    yield _single_row_batch(
                        tree=tree_id,
                        nodes=compress(
                            self.splitter.finish(tree_id, path, node_sample)
                        ),
                    )


class _ForestWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        forest, spark = self.instance, self.sparkSession
        metadata = {
            "cuts": forest.cuts.tolist(),
            "settings": forest.splitter.settings,
            "class_weights": forest.splitter.class_weights,
        }
        self.saveMetadata(forest, path, spark, metadata)
        batches = (
            _single_row_batch(tree=tree_id, nodes=nodes)
            for tree_id, nodes in enumerate(forest.packed)
        )
        spark.createDataFrame(pa.Table.from_batches(list(batches))).write.parquet(
            f"{path}/trees"
        )


def _compute_bin_edges(train: TrainingSet) -> np.ndarray:
    """Compute approximately equal-frequency bin edges per feature, at midpoints between values."""
    modulus = max(1, sum(train.sizes) // _BINNING_SAMPLE_ROWS)
    sample_df = train.rows.where(
        F.pmod(F.xxhash64(LABEL, SHUFFLE_POSITION), modulus) == 0
    ).select(FEATURES)
    columns = np.sort(as_matrix(sample_df.toArrow()[0], len(train.table.names)).T)
    cuts = np.full((len(columns), BINS - 1), np.finfo(float).max)
    for feature_cuts, column in zip(cuts, columns):
        values, counts = np.unique(column[np.isfinite(column)], return_counts=True)
        split_idx = np.arange(len(values) - 1)
        if len(values) > BINS:
            # Cap each value's count at one bin's size so frequent values leave bins for the rest.
            cumulative_counts = np.minimum(counts, len(column) / BINS).cumsum()
            quantile_ranks = cumulative_counts[-1] * np.arange(1, BINS) / BINS
            split_idx = np.unique(
                np.minimum(
                    np.searchsorted(cumulative_counts, quantile_ranks), split_idx[-1]
                )
            )
        feature_cuts[: len(split_idx)] = (
            values[split_idx] / 2 + values[split_idx + 1] / 2
        )
    return cuts


def _draw_bootstrap_samples(
    rows: np.ndarray, trees: Iterable[int]
) -> Iterator[tuple[int, BootstrapSample]]:
    columns = [rows[name].copy() for name in ("bins", "label", "place")]
    return ((tree_id, BootstrapSample.of(tree_id, *columns)) for tree_id in trees)


def _decompress_tree(packed: bytes, cuts: np.ndarray, splitter: Splitter) -> np.ndarray:
    """Decompress a tree and prune it to the splitter's limits.

    Pruned nodes remain in the array but are unreachable.
    """
    nodes = decompress(packed, gini.NODE_DTYPE)
    tree = np.zeros(len(nodes), NODE)
    is_split = nodes["feature"] >= 0
    weights = nodes["drawn"] * splitter.class_weights
    tree["feature"] = np.maximum(nodes["feature"], 0)
    tree["threshold"] = cuts[tree["feature"], nodes["last_bin"]]
    tree["left"] = (2 * is_split.cumsum() - 1) * (
        is_split & splitter.settings.may_split(nodes)
    )
    tree["weight"] = weights.sum(axis=1)
    tree["value"] = weights[:, 1] / np.maximum(
        tree["weight"], min(splitter.class_weights)
    )
    return tree


def _predict_tree(tree: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Return the leaf value for each row of a feature matrix.

    Traversal is vectorized across rows, as a deep tree has too many nodes to visit individually.
    """
    feature, threshold, left = (
        tree[name].copy() for name in ("feature", "threshold", "left")
    )
    node_idx = np.zeros(len(matrix), np.intp)
    active_rows = np.arange(len(matrix))
    while len(active_rows := active_rows[left[node_idx[active_rows]] > 0]):
        nodes = node_idx[active_rows]
        node_idx[active_rows] = left[nodes] + ~(
            matrix[active_rows, feature[nodes]] <= threshold[nodes]
        )
    return tree["value"][node_idx]


def _collect_nodes_per_group(
    groups: GroupedData, build_nodes: Callable[..., bytes]
) -> list[Row]:
    """Apply `build_nodes` to each group's parts and keys, and collect the (tree, nodes) rows."""

    def process_group(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        parts = (part.as_py() for batch in batches for part in batch["part"])
        yield _single_row_batch(
            tree=key[0].as_py(),
            nodes=build_nodes(parts, *(value.as_py() for value in key)),
        )

    return groups.applyInArrow(process_group, "tree long, nodes binary").collect()


def _single_row_batch(**values: int | bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([values])


pickle_module_by_value(__name__)
