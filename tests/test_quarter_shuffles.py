"""Test that the most frequent codes are still broadcast when quarterly totals exceed the limit."""

from pyspark.sql import functions as F

from claimsieve.features import provider
from claimsieve.features.catalog import CODE_KEYS, HAS_CLAIM_ID, SHARED_KEYS
from claimsieve.operators import skew
from claimsieve.storage import materialize
from tests.support import assert_same_rows, get_executed_plan, settings


def test_partial_broadcast_joins_totals_for_frequent_and_rare_codes(spark, monkeypatch):
    join_keys = ["quarter", "grouping", "key_0"]
    key_exprs = [
        "id % 4 quarter",
        f"{SHARED_KEYS.index(CODE_KEYS[0])} grouping",
        "string(id % 7) key_0",
    ]
    provider_codes_df = materialize(
        spark.range(60).selectExpr("string(id % 5) Provider", *key_exprs)
    )
    totals_df = materialize(
        provider_codes_df.groupBy(*join_keys).agg(F.count("*").alias(HAS_CLAIM_ID))
    )
    non_skewed_df = provider_codes_df.filter("Provider > '0'").repartition(
        3, "quarter", "Provider"
    )
    group_sums = provider.GroupSums(
        [non_skewed_df, provider_codes_df.filter("Provider = '0'")], [], [], [], 3
    )
    monkeypatch.setattr(skew, "MAX_BROADCAST_TOTALS", 10)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        joined_df, hot_joined_df = provider._join_code_totals(
            group_sums, totals_df, ["quarter"]
        )
        plan = get_executed_plan(
            joined_df.groupBy("quarter", "Provider").sum(HAS_CLAIM_ID)
        )
    assert "BroadcastHashJoin" in plan
    assert plan.index("Union") < plan.index("Exchange")
    assert_same_rows(
        joined_df.union(hot_joined_df),
        provider_codes_df.join(totals_df, join_keys).select(joined_df.columns),
    )
