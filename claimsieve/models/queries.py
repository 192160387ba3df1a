"""Sampling, training and evaluation queries over a directory of Parquet tables.

The `train_` queries fit on 80% of the provider rows and score all of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from claimsieve.features.encoding import STANDARD_LEVELS
from claimsieve.features.provider import provider_features
from claimsieve.features.table import FeatureTable
from claimsieve.models import classifiers, inspection, sampling
from claimsieve.models.rules import RuleModels, provider_totals
from claimsieve.models.scaling import Standardizer
from claimsieve.models.store import save_model
from claimsieve.models.training_data import HoldOut, TrainingSet
from claimsieve.models.voting import with_run_timestamp
from claimsieve.sources.tables import read_claims, read_table, read_tables
from claimsieve.storage import scratch_path

VOTE_TIME = datetime(2025, 7, 1, 18, 5, 9)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider row count, proportion and imbalance ratio for each class."""
    return sampling.class_distribution(_load_provider_rows(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider row's weight under every scheme used in training and tuning."""
    return sampling.with_weights(_load_provider_rows(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a random 80/20 train/test split of the provider rows with exact stratification."""
    return sampling.split(_load_provider_rows(spark, data_dir))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign provider rows to three stratified cross-validation folds."""
    return sampling.assign_folds(_load_provider_rows(spark, data_dir))


def feature_class_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every provider feature by class."""
    return inspection.profile_features_by_class(_load_features(spark, data_dir))


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of a class-balanced logistic regression on standardised features."""
    return inspection.fit_logistic_coefficients(
        TrainingSet.of(_load_features(spark, data_dir))
    )


def standard_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standardised provider features in long format and save the scaler for reuse."""
    table = _load_features(spark, data_dir).checkpoint()
    scaler = Standardizer.fit(table)
    scaler.save(scratch_path(spark, "scaler"))
    return scaler.scale(table).long()


def train_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score providers with a plain logistic regression fitted on unscaled, unweighted rows."""
    return _fit_and_score(spark, data_dir, classifiers.fit_logistic)


def train_oversampled_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score providers with a logistic regression using scaling and minority oversampling."""
    return _fit_and_score(spark, data_dir, classifiers.fit_oversampled_logistic)


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score providers with a class-balanced random forest of 100 trees."""
    return _fit_and_score(spark, data_dir, classifiers.fit_forest)


def train_boosted_depthwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score providers with 100 boosted trees of depth six, upweighting the fraud class."""
    return _fit_and_score(spark, data_dir, classifiers.fit_depthwise_boosting)


def train_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score providers with a single class-balanced decision tree."""
    return _fit_and_score(spark, data_dir, classifiers.fit_tree)


def rule_model_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measure total and flag for each valid rule model and billing provider."""
    return _load_rules(spark, data_dir).flags(
        provider_totals(read_claims(spark, data_dir))
    )


def majority_vote(
    spark: SparkSession, data_dir: str, run_time: datetime = VOTE_TIME
) -> DataFrame:
    """Return the rule models' majority vote for each provider. Ties count as fraud."""
    totals_df = provider_totals(read_claims(spark, data_dir))
    return with_run_timestamp(_load_rules(spark, data_dir).votes(totals_df), run_time)


def flagged_provider_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank flagged providers by total reimbursement to prioritise investigations."""
    return _load_rules(spark, data_dir).work_list(read_claims(spark, data_dir))


def _load_provider_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.provider_rows(read_tables(spark, data_dir))


def _load_features(spark: SparkSession, data_dir: str) -> FeatureTable:
    return provider_features(read_tables(spark, data_dir), STANDARD_LEVELS)


def _fit_and_score(
    spark: SparkSession,
    data_dir: str,
    learner: classifiers.Learner,
    extra_cols: Iterable[str] = (),
) -> DataFrame:
    holdout = HoldOut.of(_load_features(spark, data_dir))
    scored_df = classifiers.predict(learner(holdout.train), holdout.rows)
    return scored_df.select(
        *sampling.ROW_KEY, "is_test", "probability", "prediction", *extra_cols
    )


def _load_rules(spark: SparkSession, data_dir: str) -> RuleModels:
    return RuleModels.usable(read_table(spark, data_dir, "rule_models"))


def _evaluate_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = read_tables(spark, data_dir)
    return _load_rules(spark, data_dir).outcomes(
        provider_totals(tables.claims), tables.labels
    )
