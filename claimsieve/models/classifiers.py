"""Fit individual classifiers and score rows with any fitted model.

A model is a `PipelineModel` that reads the vector `features` and adds MLlib's usual `probability`
and `prediction`. A *learner* is a function from a training set to such a model.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsieve.features.table import FEATURES
from claimsieve.functions.columns import flag
from claimsieve.models.forests import grow_forest
from claimsieve.models.gini import ForestSettings
from claimsieve.models.newton import solve_logistic
from claimsieve.models.oversampling import EXACT, oversample
from claimsieve.models.sampling import SEED, ClassSizes, by_class
from claimsieve.models.scaling import SCALED, Standardizer
from claimsieve.models.training_data import WEIGHT, TrainingSet
from claimsieve.operators.neighbours import Search
from claimsieve.schema import LABEL

Learner = Callable[[TrainingSet], PipelineModel]

# MLlib's maximum supported tree depth, used when no limit is requested.
UNLIMITED_DEPTH = 30

# MLlib's cost scales with node count, so use it only for forests with at most this many leaves
# per tree.
MAX_MLLIB_LEAVES = 20_000

# Row limit for MLlib's logistic regression, which makes a thousand passes over the data.
MAX_MLLIB_LOGISTIC_ROWS = 200_000

_COLUMN_PARAMS = {"featuresCol": FEATURES, "labelCol": LABEL, "weightCol": WEIGHT}


def fit_logistic(
    train: TrainingSet, weight: Column | None = None, max_iterations: int = 1_000
) -> PipelineModel:
    """Fit an L2-regularised logistic regression.

    Minimises summed log loss plus half the squared coefficients. Weights must average 1.
    """
    if _should_use_newton(train.sizes):
        return PipelineModel(
            [solve_logistic(train, weight, max_iterations)._set(**_COLUMN_PARAMS)]
        )
    # MLlib minimises the mean loss, so the penalty is divided by the number of rows as well.
    penalty = 1 / train.require_rows()
    estimator = LogisticRegression(
        maxIter=max_iterations,
        regParam=penalty,
        standardization=False,
        **_COLUMN_PARAMS,
    )
    # Clear the label metadata: if it declares two classes but the data has only class 0, MLlib
    # always predicts class 1.
    return PipelineModel([estimator.fit(train.vectors(weight).withMetadata(LABEL, {}))])


def fit_scaled_logistic(
    train: TrainingSet, max_iterations: int = 1_000
) -> PipelineModel:
    """Standardise features, then fit a logistic regression with balanced class weights."""
    scaler = Standardizer.fit(train.table)
    scaled = replace(train, table=scaler.scale(train.table))
    (logistic,) = fit_logistic(
        scaled, train.sizes.balanced_weight(), max_iterations
    ).stages
    return PipelineModel([scaler, logistic.setFeaturesCol(SCALED)])


def fit_oversampled_logistic(
    train: TrainingSet, search: Search = EXACT
) -> PipelineModel:
    """Standardise features, add synthetic minority-class rows, then fit a logistic regression."""
    scaler = Standardizer.fit(train.table)
    scaled = replace(train, table=scaler.scale(train.table))
    # The Newton solver reads its input once and converges to the same minimum for any row order.
    balanced = oversample(scaled, search, laid_out=not _should_use_newton(train.sizes))
    (logistic,) = fit_logistic(balanced).stages
    return PipelineModel([scaler, logistic.setFeaturesCol(SCALED)])


def fit_tree(train: TrainingSet) -> PipelineModel:
    """Fit a fully grown decision tree with Gini impurity and balanced class weights."""
    estimator = DecisionTreeClassifier(
        maxDepth=UNLIMITED_DEPTH, seed=SEED, **_COLUMN_PARAMS
    )
    rows = train.in_large_partitions().vectors(train.sizes.balanced_weight())
    return PipelineModel([estimator.fit(rows)])


def fit_forest(
    train: TrainingSet, trees: int = 100, max_depth: int = 0, min_split: int = 2
) -> PipelineModel:
    """Fit a class-balanced random forest. A `max_depth` of 0 means no limit.

    Uses `grow_forest` for deep trees on large datasets, and MLlib otherwise. MLlib constrains leaf
    size rather than split size, so its minimum leaf size is set to half of `min_split`.
    """
    settings = forest_settings(trees, max_depth, min_split)
    if has_many_leaves(train, settings):
        return PipelineModel([grow_forest(train, settings)])
    estimator = RandomForestClassifier(
        numTrees=trees,
        maxDepth=settings.max_depth,
        minInstancesPerNode=min_split // 2,
        featureSubsetStrategy="sqrt",
        cacheNodeIds=True,
        seed=SEED,
        **_COLUMN_PARAMS,
    )
    rows = train.in_large_partitions().vectors(train.sizes.balanced_weight())
    return PipelineModel([estimator.fit(rows)])


def fit_depthwise_boosting(
    train: TrainingSet,
    rounds: int = 100,
    max_depth: int = 6,
    learning_rate: float = 0.3,
) -> PipelineModel:
    """Fit gradient-boosted trees with log loss, reweighting class 1 to balance class 0."""
    estimator = GBTClassifier(
        maxIter=rounds,
        maxDepth=max_depth,
        stepSize=learning_rate,
        seed=SEED,
        **_COLUMN_PARAMS,
    )
    weight = by_class(1.0, train.sizes.negatives_per_positive or 1.0)
    return PipelineModel([estimator.fit(train.in_large_partitions().vectors(weight))])


def fraud_probability() -> Column:
    """Extract the class-1 probability from a model's output."""
    return vector_to_array(F.col("probability"))[1]


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Score rows with a feature array, adding a class-1 `probability` and a 0/1 `prediction`."""
    scored = model.transform(rows.withColumn(FEATURES, array_to_vector(FEATURES)))
    outputs = {
        "probability": fraud_probability(),
        "prediction": flag(fraud_probability() > 0.5),
    }
    return scored.withColumns(outputs).drop(FEATURES, SCALED, "rawPrediction")


def forest_settings(
    trees: int = 100, max_depth: int = 0, min_split: int = 2
) -> ForestSettings:
    """Convert `fit_forest` parameters to `ForestSettings`."""
    return ForestSettings(int(trees), int(max_depth) or UNLIMITED_DEPTH, int(min_split))


def has_many_leaves(train: TrainingSet, settings: ForestSettings) -> bool:
    """Return whether a tree could have more leaves than MLlib handles efficiently."""
    return min(sum(train.sizes), 2**settings.max_depth) > MAX_MLLIB_LEAVES


def _should_use_newton(sizes: ClassSizes) -> bool:
    return sum(sizes) > MAX_MLLIB_LOGISTIC_ROWS and min(sizes) > 0
