"""Discretise features into one-byte bin indices and pack training rows into blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimsieve.features.table import FEATURES
from claimsieve.models.sampling import SHUFFLE_POSITION, stratified_fold_id
from claimsieve.models.training_data import TrainingSet
from claimsieve.operators.vectors import as_matrix, pickle_module_by_value
from claimsieve.schema import LABEL


def row_dtype(n_features: int) -> np.dtype:
    """Return the structured dtype of a row in a block."""
    return np.dtype(
        [
            ("bins", "u1", (n_features,)),
            ("label", "u1"),
            ("fold", "i2"),
            ("place", "i8"),
        ]
    )


def to_bins(values: np.ndarray, bin_edges: np.ndarray) -> np.ndarray:
    """Map each matrix value to its bin index, the number of its column's bin edges below it."""
    return np.column_stack(list(map(np.searchsorted, bin_edges, values.T))).astype("u1")


def build_binned_blocks(
    train: TrainingSet, bin_edges: np.ndarray, n_folds: int = 1
) -> DataFrame:
    """Return a binary column `rows` of serialised `row_dtype` arrays, without a shuffle."""

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.zeros(len(batch), row_dtype(len(bin_edges)))
            rows["bins"] = to_bins(as_matrix(batch[0], len(bin_edges)), bin_edges)
            rows["label"], rows["fold"], rows["place"] = map(
                np.asarray, batch.columns[1:]
            )
            yield pa.record_batch({"rows": [rows.tobytes()]})

    rows = train.rows.select(
        FEATURES,
        LABEL,
        stratified_fold_id(train.sizes, n_folds).alias("fold"),
        SHUFFLE_POSITION,
    )
    return rows.mapInArrow(pack_blocks, "rows binary")


pickle_module_by_value(__name__)
