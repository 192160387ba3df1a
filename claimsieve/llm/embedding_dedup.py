"""Find near-duplicate embeddings by exact comparison of tiles in principal component order.

Identical vectors are collapsed into one weighted vector. The distinct vectors are sorted along the
first principal axis and split into tiles of bounded size. Two tiles are compared only if their gap
on that axis allows a match. Each task accumulates dot products starting from the leading
dimensions. The remaining dimensions contribute at most the product of their norms, so a vector is
pruned as soon as no candidate can reach the threshold. Tasks return link counts and local groups,
never pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsieve.functions.columns import or_zero
from claimsieve.llm.components import UnionFind, with_components, with_component_id
from claimsieve.llm.tasks import CachedBroadcast
from claimsieve.operators.ranking import running_sums
from claimsieve.operators.skew import salted_join
from claimsieve.operators.vectors import as_matrix
from claimsieve.storage import materialize

TILE_ROWS = 16_384

# High-dimensional vectors get fewer rows per tile, so task memory does not grow with the width.
_MAX_TILE_ELEMENTS = 1 << 22
_BLOCK_ROWS = 512
_BLOCKING_KEYS = ["label", "width"]
_DIGEST_COLUMNS = ["digest_low", "digest_high"]

# Vectors that cannot reach the threshold are pruned after these fractions of the dimensions.
_PRUNING_FRACTIONS = (0.3, 0.5, 0.75)

# Tolerances that relax the bounds well beyond any rounding error: applied once in double
# precision, and per summed term in single precision.
_SLACK, _SLACK_PER_TERM = 1e-7, 1e-6


class _VectorBlock:
    """A block of vectors with precomputed stages for bounding their dot products.

    Each stage holds a slice of principal coordinates, the residual norm of the remaining ones, and
    the previous stage's residual norm. With the last negated on one side, a single matrix product
    adds the slice's contribution to the upper bound and replaces the previous residual term with
    the new, smaller one. Bounds use single precision; matches are verified in double precision.
    """

    def __init__(self, rows: np.ndarray, vectors: np.ndarray, axes: np.ndarray) -> None:
        self.rows, self.vectors = rows, vectors[rows]
        self.squares = np.einsum("ij,ij->i", self.vectors, self.vectors)
        projected = _project_onto_axes(self.vectors, axes)
        stops = sorted(
            {
                math.ceil(fraction * projected.shape[1])
                for fraction in _PRUNING_FRACTIONS
            }
        )
        self.stages = []
        prev_residual_norms = np.zeros((len(rows), 1))
        for start, stop in pairwise([0, *stops]):
            residual_norms = np.linalg.norm(projected[:, stop:], axis=1, keepdims=True)
            self.stages.append(
                np.hstack(
                    [projected[:, start:stop], residual_norms, prev_residual_norms],
                    dtype=np.float32,
                )
            )
            prev_residual_norms = residual_norms
        self.slack = _SLACK_PER_TERM * sum(stage.shape[1] for stage in self.stages)

    def links(
        self, other: _VectorBlock, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row pairs from the two blocks with cosine similarity of at least `threshold`."""
        left, right = self._hopeful(other, threshold - self.slack)
        norms = np.sqrt(np.outer(self.squares[left], other.squares[right]))
        is_match = self.vectors[left] @ other.vectors[right].T / norms >= threshold
        rows, columns = np.nonzero(
            is_match & (left[:, None] < right) if self is other else is_match
        )
        return self.rows[left[rows]], other.rows[right[columns]]

    def _hopeful(
        self, other: _VectorBlock, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the candidate vectors in each block that pass all pruning stages."""
        left = np.arange(len(self.rows))
        right = np.arange(len(other.rows))
        bounds = None
        for left_stage, right_stage in zip(self.stages, other.stages):
            factors = left_stage[left]
            factors[:, -1] *= -1
            delta = factors @ right_stage[right].T
            bounds = delta if bounds is None else bounds + delta
            if self is other:
                bounds[left[:, None] >= right] = -np.inf
            row_mask = bounds.max(axis=1) >= threshold
            column_mask = (bounds[row_mask] >= threshold).any(axis=0)
            left = left[row_mask]
            right = right[column_mask]
            bounds = bounds[row_mask][:, column_mask]
            if not len(left):
                break
        return left, right


def similar_vector_groups(
    embeddings: DataFrame, threshold: float, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` (the component's minimum id) and `kept` per row.

    Two rows are linked if they have the same `label` and the cosine similarity of their
    `embedding`s, in double precision, is at least `threshold`. Rows with a null label, and vectors
    that are null, empty, zero or contain a null or non-finite value, are never linked; nor are
    vectors of different lengths. Duplicate rows are linked to each other. Rows with null ids can be
    linked, but never supply a component id and are not kept. Other columns are ignored, and empty
    input returns no rows. `tile_rows` controls task size and does not affect the result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine threshold must lie between -1 and 1")
    rows = embeddings.select(
        "vec_id", "label", "embedding", _is_comparable().alias("comparable")
    )
    valid_rows = rows.filter("comparable")
    distinct_vectors = materialize(
        valid_rows.groupBy("label", "embedding")
        .agg(F.count("*").alias("copies"))
        .withColumns(
            {"width": F.size("embedding"), "node": F.monotonically_increasing_id()}
        )
    )
    axes = CachedBroadcast(rows.sparkSession, _compute_principal_axes(distinct_vectors))

    def compare_tile_pair(tiles: pa.Table) -> pa.Table:
        return _compare_tiles(tiles, axes.value, threshold)

    tile_pairs = _explode_tile_pairs(
        distinct_vectors, axes, threshold, tile_rows
    ).groupBy(*_BLOCKING_KEYS, "low", "high")
    local_groups = materialize(
        tile_pairs.applyInArrow(compare_tile_pair, "node long, group long, links long")
    )
    link_counts = local_groups.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = distinct_vectors.select(*_build_digest_columns(), "node", "copies").join(
        link_counts, "node", "left"
    )
    nodes = nodes.withColumn("n_links", or_zero("links") + F.col("copies") - 1)
    nodes = with_components(nodes, local_groups.drop("links"))
    joined = salted_join(
        materialize(valid_rows.select("vec_id", *_build_digest_columns())),
        nodes,
        _DIGEST_COLUMNS,
    )

    clustered = with_component_id(
        joined.select("vec_id", "n_links", "component"), "vec_id"
    )
    invalid_rows = rows.filter(~F.col("comparable")).select(
        "vec_id", F.lit(0), "vec_id"
    )
    is_representative = F.coalesce(
        F.col("vec_id") == F.col("component_id"), F.lit(False)
    )
    return clustered.union(invalid_rows).withColumn("kept", is_representative)


def _build_digest_columns() -> list[Column]:
    """Build a 128-bit join key from the label and embedding, so joins need not carry either."""
    return [
        F.xxhash64(F.lit(name), "label", "embedding").alias(name)
        for name in _DIGEST_COLUMNS
    ]


def _is_comparable() -> Column:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    return F.coalesce(F.col("label").isNotNull() & is_finite & is_nonzero, F.lit(False))


def _compute_principal_axes(vectors: DataFrame) -> np.ndarray:
    """Return the principal axes of the normalized vectors as columns, largest eigenvalue first.

    Only vectors of the most common width are used. They are not centered, because only a rotation
    preserves cosine similarity. Each task emits a single matrix.
    """
    width = vectors.agg(F.mode("width", deterministic=True)).first()[0] or 0

    def sum_second_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((width, width))
        for batch in batches:
            unit_vectors = _l2_normalize(_to_scaled_matrix(batch["embedding"], width))
            sums += unit_vectors.T @ unit_vectors
        yield pa.record_batch({"cell": np.arange(sums.size), "moment": sums.ravel()})

    embeddings = vectors.filter(F.col("width") == width).select("embedding")
    cells = embeddings.mapInArrow(
        sum_second_moments, "cell long, moment double"
    ).groupBy("cell")
    sums = (
        cells.agg(F.sum("moment").alias("moment")).toArrow().sort_by("cell")["moment"]
    )
    return (
        np.linalg.eigh(sums.to_numpy().reshape(width, width))
        .eigenvectors[:, ::-1]
        .copy()
    )


def _explode_tile_pairs(
    vectors: DataFrame, axes: CachedBroadcast, threshold: float, tile_rows: int
) -> DataFrame:
    """Replicate each vector once per candidate tile pair (`low`, `high`) that includes its `tile`."""

    def project_onto_first_axis(embeddings: pa.Array) -> pa.Array:
        widths = pc.list_value_length(embeddings).to_numpy()
        projections = np.empty(len(widths))
        for width in np.unique(widths):
            matrix = _to_scaled_matrix(embeddings.filter(widths == width), width)
            projections[widths == width] = _project_onto_axes(
                matrix, axes.value[:, :1]
            )[:, 0]
        return pa.array(projections)

    projected = vectors.withColumn(
        "lead", F.arrow_udf(project_onto_first_axis, "double")("embedding")
    )
    numbered = running_sums(
        projected, _BLOCKING_KEYS, ["lead", "node"], {"number": F.lit(1)}
    )
    tile_size_expr = f"least({tile_rows}, ceil({_MAX_TILE_ELEMENTS} / width))"
    tiled = materialize(
        numbered.withColumn("tile", F.expr(f"(number - 1) DIV {tile_size_expr}"))
    )

    # Matching unit vectors are at most this far apart on any axis. Sweep along the axis and pair
    # each tile with itself and every later tile that starts within this distance of its end.
    max_distance = math.sqrt(2 * (1 - threshold + _SLACK))
    sweep_window = Window.partitionBy(*_BLOCKING_KEYS).orderBy("at")
    tile_pairs = (
        tiled.groupBy(*_BLOCKING_KEYS, "tile")
        .agg(
            F.min("lead").alias("begins"), (F.max("lead") + max_distance).alias("ends")
        )
        .unpivot([*_BLOCKING_KEYS, "tile"], ["begins", "ends"], "event", "at")
        .withColumn("last", F.max("tile").over(sweep_window))
        .filter(F.col("event") == "ends")
        .selectExpr(
            *_BLOCKING_KEYS, "tile AS low", "explode(sequence(tile, last)) AS high"
        )
        .withColumn("tile", F.explode(F.array_distinct(F.array("low", "high"))))
    )
    return tiled.drop("lead", "number").join(tile_pairs, [*_BLOCKING_KEYS, "tile"])


def _compare_tiles(tiles: pa.Table, axes: np.ndarray, threshold: float) -> pa.Table:
    """Return the local `group` and `links` count of each matched vector in one or two tiles."""
    vectors = _to_scaled_matrix(tiles["embedding"], tiles["width"][0].as_py())
    nodes, copies, tile_ids = (
        tiles[name].to_numpy() for name in ("node", "copies", "tile")
    )
    blocks_by_tile = []
    for tile_id in np.unique(tile_ids):
        rows = np.flatnonzero(tile_ids == tile_id)
        split_points = range(_BLOCK_ROWS, len(rows), _BLOCK_ROWS)
        blocks_by_tile.append(
            [
                _VectorBlock(block_rows, vectors, axes)
                for block_rows in np.split(rows, split_points)
            ]
        )

    union_find = UnionFind(len(nodes))
    link_counts = np.zeros(len(nodes), np.int64)
    for left_block, right_block in product(blocks_by_tile[0], blocks_by_tile[-1]):
        if len(blocks_by_tile) == 2 or left_block.rows[0] <= right_block.rows[0]:
            left, right = left_block.links(right_block, threshold)
            union_find.link(left, right)
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
    local_groups = pa.table(
        {"node": nodes, "group": nodes[union_find.roots()], "links": link_counts}
    )
    return local_groups.filter(link_counts > 0)


def _to_scaled_matrix(embeddings: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Return float64 rows, each scaled by a power of two so squares do not overflow or underflow."""
    vectors = as_matrix(embeddings, width).astype(np.float64)
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _project_onto_axes(vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Normalize vectors and project them onto the axes, skipping projection if the width differs."""
    return (
        _l2_normalize(vectors) @ axes
        if vectors.shape[1] == len(axes)
        else _l2_normalize(vectors)
    )
