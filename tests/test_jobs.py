"""Test scoring, training, the resumable pipeline run and the CLI."""

import shutil
from dataclasses import replace
from datetime import datetime

import pytest
from claimsieve.models.rules import RuleModels, provider_totals
from claimsieve.models.store import NoModelError, load_models
from claimsieve.sources.tables import read_table
from tests.samples import write_csv_delivery
from tests.support import assert_same_rows

FIXED_TIMESTAMP = datetime(2025, 1, 2, 12, 0, 5)


def test_scoring_requires_a_model(spark, odd_dir, tmp_path, caplog):
    with pytest.raises(NoModelError):
        load_models(spark, str(tmp_path))
    with pytest.raises(NoModelError):
        RuleModels.usable(
            read_table(spark, odd_dir, "rule_models").filter("Model LIKE 'no\\_%'")
        )
    assert "no_measure" in caplog.text and "no_threshold" in caplog.text


def test_every_skipped_rule_is_logged(spark, caplog):
    rules_df = spark.range(151).selectExpr(
        "concat('rule', id) AS Model",
        "if(id = 0, 'claims', 'typo') AS Measure",
        "id AS Threshold",
    )
    assert RuleModels.usable(rules_df).count == 1
    assert caplog.text.count("Skipping model rule") == 150


def test_rule_flags_match_with_and_without_broadcast(spark, odd_dir, odd_tables):
    rules = RuleModels.usable(read_table(spark, odd_dir, "rule_models"))
    totals_df = provider_totals(odd_tables.claims)
    assert_same_rows(
        replace(rules, count=10**6).flags(totals_df), rules.flags(totals_df)
    )
