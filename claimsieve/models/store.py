"""Save and load fitted models, each in its own subfolder with the metadata needed for scoring."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param.shared import HasOutputCols
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
)
from pyspark.sql import DataFrame, SparkSession

from claimsieve import storage
from claimsieve.features.encoding import CATEGORIES, Levels, infer_levels_from_dummies
from claimsieve.features.table import FEATURES, FeatureTable
from claimsieve.models.forest_files import for_saving
from claimsieve.session import map_concurrently

log = logging.getLogger(__name__)

_MANIFEST = "manifest.json"


class NoModelError(RuntimeError):
    """Raised when no usable model is available for scoring."""


@dataclass(frozen=True)
class SavedModel:
    """A fitted pipeline with its ordered feature names and dummy-encoding levels."""

    pipeline: PipelineModel
    feature_names: tuple[str, ...]
    levels: Levels


class FeatureDisassembler(
    Transformer, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Split the feature vector into named columns for pipelines that assemble their own vector."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        values = vector_to_array(dataset[FEATURES])
        feature_columns = {
            name: values[index] for index, name in enumerate(self.getOutputCols())
        }
        return dataset.withColumns(feature_columns).drop(FEATURES)


def save_model(
    folder: str, name: str, pipeline: PipelineModel, train_table: FeatureTable
) -> None:
    """Save or overwrite the named model. The manifest is written last as a completion marker."""
    levels = train_table.levels or infer_levels_from_dummies(train_table.names)
    model = SavedModel(pipeline, train_table.names, levels)
    _save(train_table.rows.sparkSession, f"{folder}/{name}", model)


def import_model(
    spark: SparkSession,
    source: str,
    name: str,
    feature_names: Sequence[str],
    folder: str,
) -> None:
    """Import an externally saved MLlib classifier or pipeline into `folder` under a new name.

    The model may take a single vector ordered by `feature_names`, or one column per feature name.
    It is not refitted, and existing models are never overwritten.
    """
    if storage.exists(spark, f"{folder}/{name}"):
        raise FileExistsError(f"{folder} already has a model {name}")
    imported = DefaultParamsReader.loadParamsInstance(source, spark)
    first, *rest = (
        imported.stages if isinstance(imported, PipelineModel) else [imported]
    )
    if first.hasParam("featuresCol"):
        stages = [first.setFeaturesCol(FEATURES), *rest]
    elif first.hasParam("inputCols"):
        stages = [
            FeatureDisassembler()._set(outputCols=list(feature_names)),
            first,
            *rest,
        ]
    else:
        stages = [first.setInputCol(FEATURES), *rest]
    names = tuple(feature_names)
    model = SavedModel(PipelineModel(stages), names, infer_levels_from_dummies(names))
    _save(spark, f"{folder}/{name}", model)


def is_saved(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the named model has been completely saved."""
    return storage.exists(spark, f"{folder}/{name}/{_MANIFEST}")


def load_models(spark: SparkSession, folder: str) -> dict[str, SavedModel]:
    """Load all models by name, logging and skipping unreadable entries. Raise if none load.

    Loading executes the Python classes a pipeline references, so only load from trusted folders.
    """

    def try_load(name: str) -> SavedModel | None:
        try:
            manifest = storage.read_json(spark, f"{folder}/{name}/{_MANIFEST}")
            pipeline = PipelineModel.load(f"{folder}/{name}")
            return SavedModel(
                pipeline, tuple(manifest["feature_names"]), manifest["levels"]
            )
        except Exception as error:
            log.warning("Skipping model %s, which cannot be read: %.300s", name, error)
            return None

    names = storage.list_names(spark, folder)
    loaded = zip(names, map_concurrently(spark, try_load, names))
    models = {name: model for name, model in loaded if model is not None}
    if not models:
        raise NoModelError(f"{folder} holds no readable model")
    return models


def required_levels(models: Mapping[str, SavedModel]) -> Levels:
    """Return the union of the dummy-encoding levels the models were fitted on, per category."""
    return {
        category: sorted(
            {level for model in models.values() for level in model.levels[category]}
        )
        for category in CATEGORIES
    }


def _save(spark: SparkSession, path: str, model: SavedModel) -> None:
    for_saving(model.pipeline).write().overwrite().save(path)
    manifest = {"feature_names": model.feature_names, "levels": dict(model.levels)}
    storage.write_json_atomically(spark, f"{path}/{_MANIFEST}", manifest)
