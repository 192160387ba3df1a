"""Helpers for comparing Spark results with DuckDB or each other, and inspecting executed plans."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@cache
def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run DuckDB SQL with every Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(statement).arrow())


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    left, right = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in left.schema] == [
        (f.name, f.type) for f in right.schema
    ]
    assert left.num_rows == right.num_rows
    float_cols = [
        field.name for field in left.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(left.column_names, key=float_cols.__contains__)
    ]
    left, right = left.sort_by(sort_keys), right.sort_by(sort_keys)
    for name in left.column_names:
        if name in float_cols:
            assert left[name].is_null().equals(right[name].is_null()), name
            np.testing.assert_allclose(
                left[name], right[name], 1e-9, 1e-9, err_msg=name
            )
        elif not left[name].equals(right[name]):
            pairs = zip(left.to_pylist(), right.to_pylist())
            actual_row, expected_row = next(
                pair for pair in pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(
                f"{name} differs: {actual_row} instead of {expected_row}"
            )


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().executedPlan().toString()


def compute_f1(labels: np.ndarray, predictions: np.ndarray) -> float:
    """Compute the F1 score for the positive class (label 1)."""
    return (
        2 * np.sum(labels * predictions) / max(np.sum(labels) + np.sum(predictions), 1)
    )


def compute_roc_auc(labels: np.ndarray, probabilities: np.ndarray) -> float:
    """Compute ROC AUC as the probability that a positive row scores higher than a negative one."""
    labels = np.asarray(labels)
    probabilities = np.asarray(probabilities)
    differences = probabilities[labels == 1, None] - probabilities[labels == 0]
    return (np.sign(differences).mean() + 1) / 2
