"""Test the generic operators against brute-force results and under key skew."""

import random
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from claimsieve.operators import skew
from claimsieve.operators.components import connected_components
from claimsieve.operators.group_totals import GroupTotal, attach_totals, lookup_totals
from claimsieve.operators.ranking import running_sums
from tests.support import NO_BROADCAST, get_executed_plan, settings

NO_COALESCE = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
SMALL_PARTITIONS = {
    **NO_BROADCAST,
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


def max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def create_skewed_df(spark, hot_key_sql):
    key_expr = f"if(id % 2 = 0, {hot_key_sql}, string(id % 1001)) AS key"
    return spark.range(0, 120_000, numPartitions=24).selectExpr("id", key_expr)


def test_lookup_join_splits_skewed_partition(spark):
    df = create_skewed_df(spark, "'hot'").withColumn("key", F.nullif("key", F.lit("1")))
    with settings(spark, SMALL_PARTITIONS):
        joined_df = skew.lookup_join(df, df.groupBy("key").agg(F.sum("id")), ["key"])
        assert "skew=true" in get_executed_plan(joined_df)
        assert max_partition_fraction(joined_df.checkpoint()) < 0.1


@pytest.mark.parametrize(("hot", "matches"), [("'hot'", 120_000), ("NULL", 60_000)])
def test_salted_join_distributes_duplicate_hot_key_rows_without_aqe(
    spark, hot, matches
):
    df = create_skewed_df(spark, hot).drop("id")
    totals_df = df.dropna().groupBy("key").agg(F.count("*").alias("total"))
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": "false",
        skew.HOT_KEY_ROWS_SETTING: "5000",
    }
    with settings(spark, {**SMALL_PARTITIONS, **no_aqe_conf}):
        joined_df = skew.salted_join(df, totals_df, ["key"], "left").checkpoint()
    assert max_partition_fraction(joined_df) < 0.1
    assert tuple(joined_df.selectExpr("count(*)", "count(total)").first()) == (
        120_000,
        matches,
    )


def test_only_hot_keys_are_isolated(spark):
    df = create_skewed_df(spark, "'hot'")
    with settings(spark, {skew.HOT_KEY_ROWS_SETTING: "5000"}):
        non_hot_df, hot_df = skew.repartition_non_hot_keys(df, ["key"])
        assert skew.repartition_non_hot_keys(non_hot_df, ["key"]).hot is None
    assert hot_df.groupBy("key").count().collect() == [("hot", 60_000)]
    assert non_hot_df.count() == 60_000


@pytest.mark.parametrize("with_totals", [attach_totals, lookup_totals])
def test_totals_support_numeric_keys_and_special_column_names_and_skip_missing_measures(
    spark, with_totals
):
    rows = [(1, 7, 0.5, 10), (2, 7, 0.5, 20), (3, 7, 2.0, 40), (4, None, 2.0, 80)]
    df = spark.createDataFrame(
        rows, "id int, `area no.` int, `dose?` double, `paid $` int"
    )
    total_specs = [
        GroupTotal("by area", ("area no.",), "paid $"),
        GroupTotal("by both", ("area no.", "dose?"), "paid $"),
        GroupTotal("never", ("dose?",), "absent"),
    ]
    with settings(spark, NO_BROADCAST):
        result_df = with_totals(df, ["id"], total_specs)
        assert result_df.columns == ["id", "by area", "by both"]
        assert sorted(result_df.collect()) == [
            (1, 70, 30),
            (2, 70, 30),
            (3, 70, 40),
            (4, 0, 0),
        ]


def test_running_sums_continue_across_range_partitions(spark):
    rng = random.Random(1)
    rows = sorted(
        (rng.choice("aaab"), number, rng.randint(-9, 9)) for number in range(500)
    )
    expected = []
    for _, group in groupby(rows, key=lambda row: row[0]):
        group_rows = list(group)
        sums = accumulate(value for *_, value in group_rows)
        expected += [
            (*row, *running_totals)
            for row, running_totals in zip(group_rows, enumerate(sums, 1))
        ]

    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "kind string, number int, value int")
    with settings(spark, NO_COALESCE):
        sum_exprs = {"place": F.lit(1), "sum": F.col("value")}
        result_df = running_sums(df, ["kind"], ["number"], sum_exprs)
        assert sorted(result_df.collect()) == expected
        assert "SinglePartition" not in get_executed_plan(result_df)


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = [(f"c{i}", f"c{i + 1}") for i in range(400)]
    star = [("h", f"h{i}") for i in range(400)]
    special_cases = [
        ("p1", "p2"),
        ("p2", "p1"),
        ("p1", "p1"),
        ("alone", "alone"),
        ("p1", None),
    ]
    components_df = connected_components(
        spark.createDataFrame(chain + star + special_cases, "a string, b string")
    )
    summary_df = components_df.groupBy("component").agg(
        F.collect_set(F.left("node", F.lit(1))), F.count("*")
    )
    assert sorted(row[1:] for row in summary_df.collect()) == [
        (["c"], 401),
        (["h"], 401),
        (["p"], 2),
    ]


def test_empty_edge_list_has_no_components(spark):
    assert connected_components(
        spark.createDataFrame([], "a string, b string")
    ).isEmpty()


def distance_matrix(points):
    distances = np.array(
        [np.sqrt(((points - point) ** 2).sum(axis=1)) for point in points]
    )
    np.fill_diagonal(distances, np.inf)
    return distances


def make_point_sets():
    rng = np.random.default_rng(3)
    heavy_tailed = rng.normal(size=(400, 6)) * rng.lognormal(size=(400, 1))
    return {
        "heavy tails": heavy_tailed,
        "a third are copies": np.vstack(
            [heavy_tailed[:200], np.tile(heavy_tailed[0], (100, 1))]
        ),
        "ties on a grid": rng.integers(0, 7, size=(250, 3)).astype(float),
        "tight and far from the origin": 1e4 + rng.normal(size=(150, 4)) * 1e-4,
        "fewer than k": heavy_tailed[:3],
        "all zero": np.zeros((8, 2)),
        "a single row": heavy_tailed[:1],
    }
