"""Tests for scratch storage, keyed tables and the feature store."""

from dataclasses import replace
from unittest.mock import Mock

import pytest

from claimsieve import storage
from claimsieve.features.provider import GroupSums, provider_features
from claimsieve.operators.skew import HOT_KEY_ROWS_SETTING
from tests.support import settings


def test_materialize_writes_to_shared_directory(spark):
    materialized_df = storage.materialize(spark.range(3))
    assert materialized_df.count() == 3
    shared_dir = storage.shared_folder(spark).removeprefix("file:")
    assert all(shared_dir in path for path in materialized_df.inputFiles())


def test_cluster_requires_configured_checkpoint_directory():
    mock_spark = Mock(conf={})
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(mock_spark)
    mock_spark.conf["spark.checkpoint.dir"] = "hdfs:///scratch"
    assert storage.shared_folder(mock_spark) == "hdfs:///scratch"


def test_atomic_json_write_does_not_overwrite_existing_file(spark, tmp_path):
    storage.write_json_atomically(spark, f"{tmp_path}/a.json", {"name": "é"})
    with pytest.raises(FileExistsError):
        storage.write_json_atomically(spark, f"{tmp_path}/a.json", {})
    assert storage.read_json(spark, f"{tmp_path}/a.json") == {"name": "é"}
