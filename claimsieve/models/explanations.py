"""Compute feature attributions for each saved model's provider scores.

In a tree, every split on the provider's decision path attributes the change in output from node to
child to the split feature. An internal node's output is the mean of its leaves, weighted by
training weight (Saabas, 2014). In a logistic regression, a feature's effect is its coefficient
times its value after any scaling. The remainder is a baseline shared by all providers. No refitting
or shuffle is required.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import (
    GBTClassificationModel,
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsieve.features.table import FEATURES, FeatureTable
from claimsieve.functions.columns import flag, literal_array, quoted
from claimsieve.models.boosting import LeafwiseTrees
from claimsieve.models.forest_files import stored_nodes
from claimsieve.models.forests import GiniForest
from claimsieve.models.scaling import Standardizer
from claimsieve.models.store import SavedModel, load_models
from claimsieve.models.voting import majority_vote_columns
from claimsieve.operators.vectors import as_matrix, pickle_module_by_value

BASELINE = "baseline"

_ROWS_PER_CHUNK = 2_000

# A node's feature, threshold, left and right child (0 in a leaf), output and training weight.
Node = tuple[int, float, int, int, float, float]


class _Explainer(NamedTuple):
    """A model's attribution function (`effects`) and decision threshold (`even_odds`).

    `effects` maps a feature matrix to per-feature effects, with the baseline as an extra column.
    """

    effects: Callable[[np.ndarray], np.ndarray]
    even_odds: float


def explain_scores(table: FeatureTable, models_dir: str) -> DataFrame:
    """Return each model's effect and score, and the majority vote, per row and feature or baseline.

    Scores are class-1 probabilities for forests and log-odds for other models. Supports boosted
    trees, forests and logistic regressions; any other model in `models_dir` raises `ValueError`.
    """
    spark = table.rows.sparkSession
    n_features = len(table.names)
    models = load_models(spark, models_dir)
    explainers = [
        _build_explainer(spark, models[name], f"{models_dir}/{name}") for name in models
    ]
    feature_indices = [
        table.positions(model.feature_names) for model in models.values()
    ]

    def explain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.table(batch).to_batches(_ROWS_PER_CHUNK):
                values = as_matrix(chunk[FEATURES], n_features)
                effects = np.zeros((len(chunk), n_features + 1, len(explainers)))
                for i, (explainer, indices) in enumerate(
                    zip(explainers, feature_indices)
                ):
                    effects[:, [*indices, n_features], i] = explainer.effects(
                        values[:, indices]
                    )
                chunk = chunk.append_column(
                    "scores", _to_nested_list_array(effects.sum(axis=1))
                )
                yield chunk.append_column("effects", _to_nested_list_array(effects))

    schema = f"{table.rows.schema.toDDL()}, scores array<double>, effects array<array<double>>"
    votes = sum(
        flag(F.col("scores")[i] > explainer.even_odds)
        for i, explainer in enumerate(explainers)
    )
    exploded = table.rows.mapInArrow(explain_batches, schema).select(
        "*", F.posexplode("effects")
    )
    return exploded.select(
        *map(quoted, table.keys),
        F.get(literal_array([*table.names, BASELINE]), F.col("pos")).alias("feature"),
        F.get(FEATURES, F.col("pos")).alias("feature_value"),
        *(F.col("col")[i].alias(f"{name}_effect") for i, name in enumerate(models)),
        *(F.col("scores")[i].alias(f"{name}_score") for i, name in enumerate(models)),
        majority_vote_columns(votes, len(models))["Fraud_Flag"].alias("Fraud_Flag"),
    )


def _build_explainer(
    spark: SparkSession, model: SavedModel, model_dir: str
) -> _Explainer:
    match model.pipeline.stages:
        case [LeafwiseTrees() as boosted]:
            trees = _trees_to_node_lists(boosted.trees())
            return _Explainer(_make_tree_attribution_fn(trees, [1.0] * len(trees)), 0.0)
        case [GiniForest() as forest]:
            trees = _trees_to_node_lists(forest.trees())
            return _Explainer(
                _make_tree_attribution_fn(trees, [1 / len(trees)] * len(trees)), 0.5
            )
        case [GBTClassificationModel() as boosted]:
            trees = _load_mllib_trees(
                spark, model_dir, "prediction", "impurityStats[0]"
            )
            # MLlib's margins are half the log-odds.
            return _Explainer(
                _make_tree_attribution_fn(trees, [2 * w for w in boosted.treeWeights]),
                0.0,
            )
        case [RandomForestClassificationModel()]:
            weight = "(impurityStats[0] + impurityStats[1])"
            trees = _load_mllib_trees(
                spark, model_dir, f"try_divide(impurityStats[1], {weight})", weight
            )
            return _Explainer(
                _make_tree_attribution_fn(trees, [1 / len(trees)] * len(trees)), 0.5
            )
        case [Standardizer() as scaler, LogisticRegressionModel() as logistic]:
            return _Explainer(
                _make_linear_attribution_fn(logistic, *map(np.array, scaler.moments)),
                0.0,
            )
        case [LogisticRegressionModel() as logistic]:
            return _Explainer(
                _make_linear_attribution_fn(logistic, np.zeros(1), np.ones(1)), 0.0
            )
    raise ValueError(f"The scores of {model_dir} cannot be divided among its features")


def _trees_to_node_lists(trees: Iterable[np.ndarray]) -> list[list[Node]]:
    return [
        [
            (*split, left, left + 1, value, weight)
            for *split, left, value, weight in tree.tolist()
        ]
        for tree in trees
    ]


def _load_mllib_trees(
    spark: SparkSession, model_dir: str, output: str, weight: str
) -> list[list[Node]]:
    """Load a saved MLlib ensemble's nodes from its files, as the Python API doesn't expose them."""
    nodes: pd.DataFrame = (
        stored_nodes(spark, model_dir)
        .selectExpr(
            "treeID",
            "id",
            "split.featureIndex",
            "get(split.leftCategoriesOrThreshold, 0)",
            "greatest(leftChild, 0)",
            "rightChild",
            f"coalesce({output}, 0)",
            weight,
        )
        .toArrow()
        .to_pandas()
    )
    by_tree = nodes.set_index(["treeID", "id"]).sort_index().groupby("treeID")
    return [list(tree.itertuples(index=False, name=None)) for _, tree in by_tree]


def _make_tree_attribution_fn(
    trees: Sequence[list[Node]], tree_weights: Sequence[float]
) -> Callable[[np.ndarray], np.ndarray]:
    outputs = [
        weight * _compute_node_outputs(tree)
        for tree, weight in zip(trees, tree_weights)
    ]

    def compute_effects(values: np.ndarray) -> np.ndarray:
        effects = np.zeros((len(values), values.shape[1] + 1))
        for tree, output in zip(trees, outputs):
            effects[:, -1] += output[0]
            stack = [(0, np.arange(len(values)))]
            while stack:
                node, rows = stack.pop()
                feature, threshold, left, right, _, _ = tree[node]
                if left and len(rows):
                    goes_left = values[rows, feature] <= threshold
                    effects[rows, feature] += (
                        output[np.where(goes_left, left, right)] - output[node]
                    )
                    stack += [(left, rows[goes_left]), (right, rows[~goes_left])]
        return effects

    return compute_effects


def _compute_node_outputs(tree: list[Node]) -> np.ndarray:
    """Compute node outputs bottom-up, iterating in reverse since children follow their parents."""
    outputs, weights = np.array([node[4:] for node in tree]).T
    for node, (_, _, left, right, _, _) in reversed(list(enumerate(tree))):
        if left:
            weights[node] = weights[left] + weights[right]
            outputs[node] = (
                outputs[[left, right]] @ weights[[left, right]] / weights[node]
            )
    return outputs


def _make_linear_attribution_fn(
    logistic: LogisticRegressionModel, means: np.ndarray, stddevs: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    slopes = logistic.coefficients.toArray() / np.where(stddevs > 0, stddevs, np.inf)
    intercept = logistic.intercept
    return lambda values: np.insert(
        (values - means) * slopes, len(slopes), intercept, axis=1
    )


def _to_nested_list_array(values: np.ndarray) -> pa.Array:
    """Convert an n-dimensional NumPy array to a nested Arrow list array."""
    column = pa.array(values.ravel())
    for size in reversed(values.shape[1:]):
        column = pa.ListArray.from_arrays(
            np.arange(0, len(column) + 1, size, np.int32), column
        )
    return column


pickle_module_by_value(__name__)
