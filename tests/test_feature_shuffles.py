"""Test shuffle volume and partition sizes when building provider features from claims."""

import re
from itertools import groupby, product

from pyspark.sql import functions as F

from claimsieve.features import catalog
from claimsieve.features.encoding import STANDARD_LEVELS
from claimsieve.features.provider import build_feature_inputs, provider_features
from claimsieve.operators.packing import pack_texts, unpack_texts
from claimsieve.operators.skew import repartition_non_hot_keys
from tests.support import NO_BROADCAST, get_executed_plan, settings


def test_partition_size_stays_bounded_with_many_rows_to_explode(spark):
    df = spark.range(30_000).selectExpr("id % 5000 AS key")
    with settings(spark, {"spark.claimsieve.unfoldedRowsPerTask": "1000"}):
        non_hot_df, _ = repartition_non_hot_keys(df, ["key"])
    sizes = [
        size for _, size in non_hot_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 30_000 and max(sizes) < 1_500


def test_all_group_sums_share_one_claims_shuffle(spark, odd_tables):
    with settings(spark, NO_BROADCAST):
        plan = get_executed_plan(provider_features(odd_tables, STANDARD_LEVELS).rows)
    assert len(re.findall(r"- Exchange hashpartitioning.*REPARTITION", plan)) == 1


def test_claims_are_clustered_by_patient(odd_tables):
    bene_ids = [row.BeneID for row in build_feature_inputs(odd_tables).collect()]
    assert len(list(groupby(bene_ids))) == len(set(bene_ids))


def test_key_counts_follow_shared_sums_in_feature_order(odd_features):
    expected = tuple(
        catalog.names(catalog.SHARED_SUMS + catalog.PROVIDER_KEY_COUNTS[1:])
    )
    start = odd_features.names.index(expected[0])
    assert odd_features.names[start : start + len(expected)] == expected


def test_packed_strings_round_trip(spark):
    # Synthetic strings that resemble the delimiter, escape sequences and null marker.
    strings = [
        None,
        "",
        " ",
        "|",
        "||",
        "%",
        "%0",
        "%1",
        "%|",
        "%01",
        "a|b",
        "\\",
        "é\n",
        "4019",
    ]
    rows = [(row_id, *pair) for row_id, pair in enumerate(product(strings, repeat=2))]
    df = spark.createDataFrame(rows, "id int, a string, `b c` string")
    columns = ["a", "b c"]
    packed_df = pack_texts(df, columns).repartition(2, "id")
    assert len(packed_df.columns) == 2
    assert sorted(unpack_texts(packed_df, columns).collect()) == rows
