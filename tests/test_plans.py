"""Test physical plan properties that affect performance at scale."""

import re

from claimsieve.features.encoding import STANDARD_LEVELS
from claimsieve.features.provider import build_feature_inputs, provider_features
from claimsieve.reports.queries import top_provider_diagnoses
from tests.support import NO_BROADCAST, get_executed_plan, settings


def extract_shuffle_keys(plan):
    exchanges = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    return [set(re.findall(r"(\w+)#", keys)) for keys in exchanges]


def test_provider_features_avoid_windows_and_patient_group_shuffles(spark, odd_tables):
    with settings(spark, NO_BROADCAST):
        plan = get_executed_plan(provider_features(odd_tables, STANDARD_LEVELS).rows)
    assert not re.search("Window|Cartesian|Broadcast|Python", plan)
    assert {"Provider"} in extract_shuffle_keys(plan)
    assert not any("key_1" in keys for keys in extract_shuffle_keys(plan))


def test_every_scan_of_materialized_claims_prunes_columns(spark, odd_tables):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "9999"}):
        plan = get_executed_plan(provider_features(odd_tables, STANDARD_LEVELS).rows)
    schemas = re.findall(r"/table-.*ReadSchema: struct<(.*)>", plan)
    column_counts = [len(schema.split(",")) for schema in schemas]
    assert min(column_counts) <= 3 and max(column_counts) < len(
        build_feature_inputs(odd_tables).columns
    )


def test_top_n_query_reads_two_columns_and_limits_groups_before_shuffle(spark, odd_dir):
    plan = get_executed_plan(top_provider_diagnoses(spark, odd_dir))
    read_schemas = set(re.findall(r"ReadSchema: struct<(.*)>", plan))
    assert read_schemas == {"Provider:string,ClmDiagnosisCode_1:string"}
    assert re.search(r"WindowGroupLimit .*, 5, Partial", plan)
