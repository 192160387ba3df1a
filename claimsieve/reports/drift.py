"""Measure feature drift between a new batch and the training data."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsieve.features.table import FEATURES, FeatureTable
from claimsieve.functions.columns import population_stddev, literal_array, sum_or_zero
from claimsieve.operators.ranking import running_sums
from claimsieve.operators.vectors import (
    as_matrix,
    compress,
    decompress,
    pickle_module_by_value,
)
from claimsieve.storage import checkpoint

_DECIMALS = 2

# Each feature is sorted in ranges of about this many rows. Sampling affects only the range bounds.
_ROWS_PER_RANGE = 250_000
_SAMPLED_ROWS_PER_RANGE = 50
_CELLS_PER_TASK = 10_000_000

_RUNS_SCHEMA = "position long, range long, side long, cells binary"
_COUNTS_SCHEMA = "position long, value double, old long, new long"

Batches = Iterator[pa.RecordBatch]


def feature_drift(train: FeatureTable, upload: FeatureTable) -> DataFrame:
    """Return each feature's means, upload row counts outside the training range, and KS distance.

    `ks_distance` is the Kolmogorov-Smirnov statistic, computed exactly from running sums over the
    distinct values. Comparison metrics are null if either dataset is empty.
    """
    tables = [train.checkpoint(), upload.select(train.names).checkpoint()]
    train_count, upload_count = (table.rows.count() for table in tables)
    value, is_new = F.col("value"), F.col("is_new")
    rounded = F.expr(
        f"transform({FEATURES}, x -> if(x = rint(x), x, round(x, {_DECIMALS})))"
    )
    feature_dfs = [table.rows.select(rounded.alias(FEATURES)) for table in tables]
    # Identify features by position until the final join, since names would dominate the row size.
    train_df, upload_df = (
        df.select(F.posexplode(FEATURES).alias("position", "value"))
        for df in feature_dfs
    )
    values_df = train_df.withColumn("is_new", F.lit(False)).union(
        upload_df.withColumn("is_new", F.lit(True))
    )
    moments = values_df.groupBy("position").agg(
        F.avg(F.when(~is_new, value)).alias("train_mean"),
        F.avg(F.when(is_new, value)).alias("upload_mean"),
        population_stddev(F.when(~is_new, value)).alias("train_std_dev"),
    )

    def null_if_either_empty(metric: Column) -> Column:
        return F.when(F.lit(train_count > 0 and upload_count > 0), metric)

    counts = _count_feature_values(
        feature_dfs, (train_count, upload_count), len(train.names)
    )
    sum_columns = {"olds": F.col("old"), "news": F.col("new")}
    cdf_diff = F.col("olds") / max(train_count, 1) - F.col("news") / max(
        upload_count, 1
    )
    is_below = F.col("olds") == 0
    is_above = F.col("olds") - F.col("old") == train_count
    drift_metrics = (
        running_sums(counts, ["position"], ["value"], sum_columns)
        .groupBy("position")
        .agg(
            null_if_either_empty(sum_or_zero(F.when(is_below, F.col("new")))).alias(
                "below_range"
            ),
            null_if_either_empty(sum_or_zero(F.when(is_above, F.col("new")))).alias(
                "above_range"
            ),
            null_if_either_empty(F.max(F.abs(cdf_diff))).alias("ks_distance"),
        )
    )
    features = train.rows.sparkSession.range(0, 1, 1, 1).select(
        F.posexplode(literal_array(train.names)).alias("position", "feature"),
        F.lit(train_count).cast("bigint").alias("train_rows"),
        F.lit(upload_count).cast("bigint").alias("upload_rows"),
    )
    feature_stats = features.join(moments, "position", "left")
    return feature_stats.join(drift_metrics, "position", "left").drop("position")


def _count_feature_values(
    dfs: Sequence[DataFrame], row_counts: tuple[int, int], width: int
) -> DataFrame:
    """Return per-feature breakpoints with the `old` and `new` row counts since the previous one.

    The breakpoints include every value that can determine a drift metric. Values are shuffled as
    sorted, compressed runs, since one row per value would take many times the space.
    """
    bounds = _compute_range_bounds(dfs[0].union(dfs[1]), sum(row_counts), width)
    train_runs, upload_runs = (
        df.mapInArrow(partial(_run_length_encode, bounds, side), _RUNS_SCHEMA)
        for side, df in enumerate(dfs)
    )

    def compact_range(runs: pa.Table) -> pa.Table:
        return _compact_range_counts(runs, row_counts)

    parallelism = train_runs.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, math.ceil(sum(row_counts) * width / _CELLS_PER_TASK)
    )
    grouped_runs = (
        train_runs.union(upload_runs)
        .repartition(num_partitions, "position", "range")
        .groupBy("position", "range")
    )
    return checkpoint(grouped_runs.applyInArrow(compact_range, _COUNTS_SCHEMA))


def _compute_range_bounds(rows: DataFrame, row_count: int, width: int) -> np.ndarray:
    """Estimate each feature's range partition boundaries from a sample."""
    if row_count <= _ROWS_PER_RANGE:
        return np.zeros((width, 0))
    step = min(_SAMPLED_ROWS_PER_RANGE, _ROWS_PER_RANGE)
    sample = as_matrix(rows.sample(step / _ROWS_PER_RANGE, seed=0).toArrow()[0], width)
    return np.sort(sample.T)[:, step::step]


def _run_length_encode(bounds: np.ndarray, side: int, batches: Batches) -> Batches:
    """Yield compressed (value, count) pairs for each batch, feature and range."""
    for batch in batches:
        runs = []
        for position, column in enumerate(as_matrix(batch[0], len(bounds)).T):
            value_counts = np.column_stack(
                np.unique(column, return_counts=True)
            ).astype(float)
            offsets = np.searchsorted(value_counts[:, 0], bounds[position])
            for range_id, (start, stop) in enumerate(
                pairwise([0, *offsets, len(value_counts)])
            ):
                if start < stop:
                    # Transpose the bytes (byte stream split): sorted numbers compress far better.
                    run = compress(value_counts[start:stop].view("u1").T)
                    runs.append(
                        {
                            "position": position,
                            "range": range_id,
                            "side": side,
                            "cells": run,
                        }
                    )
        if runs:
            yield pa.RecordBatch.from_pylist(runs)


def _compact_range_counts(runs: pa.Table, row_counts: tuple[int, int]) -> pa.Table:
    """Bin a range's counts at its CDF difference extrema, training value bounds and last value."""
    chunks = [decompress(run.as_py(), "u1").reshape(16, -1) for run in runs["cells"]]
    value_counts = np.hstack(chunks).T.copy().view(float)
    sides = runs["side"].to_numpy().repeat([chunk.shape[1] for chunk in chunks])
    values, value_indices = np.unique(value_counts[:, 0], return_inverse=True)
    counts = np.bincount(
        2 * value_indices + sides, value_counts[:, 1], 2 * len(values)
    ).astype(np.int64)
    train_cumsum, upload_cumsum = counts.reshape(-1, 2).cumsum(axis=0).T
    cdf_diffs = train_cumsum / max(row_counts[0], 1) - upload_cumsum / max(
        row_counts[1], 1
    )
    first_train, last_train = np.searchsorted(train_cumsum, [1, train_cumsum[-1]])
    bin_ends = np.unique(
        [
            cdf_diffs.argmin(),
            cdf_diffs.argmax(),
            max(first_train - 1, 0),
            last_train,
            len(cdf_diffs) - 1,
        ]
    )
    train_counts, upload_counts = (
        np.diff(cumsum[bin_ends], prepend=0) for cumsum in (train_cumsum, upload_cumsum)
    )
    position = np.full(len(bin_ends), runs["position"][0].as_py())
    return pa.table(
        {
            "position": position,
            "value": values[bin_ends],
            "old": train_counts,
            "new": upload_counts,
        }
    )


pickle_module_by_value(__name__)
