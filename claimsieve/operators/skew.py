"""Skew handling for joins and aggregations where one key may hold a large share of all rows.

A key is *hot* when it has roughly `spark.claimsieve.hotKeyRows` rows or more. Hot keys are detected
by sampling, which affects only how rows are partitioned, never the result.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsieve.functions.columns import quoted

log = logging.getLogger(__name__)

HOT_KEY_ROWS_SETTING = "spark.claimsieve.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# Only the N most frequent keys are treated as hot: any other key holds at most 1/N of the rows.
MAX_HOT_KEYS = 10_000

# Exploding a row into its groups takes a few kilobytes of task memory.
EXPLODED_ROWS_SETTING = "spark.claimsieve.unfoldedRowsPerTask"
DEFAULT_EXPLODED_ROWS = 60_000

# About 70 MB of memory, assuming a key and a dozen numeric columns per row.
MAX_BROADCAST_TOTALS = 500_000

_SAMPLED_ROWS_PER_HOT_KEY = 100


class HotKeySplit(NamedTuple):
    """Rows with non-hot keys, partitioned by key, and rows with hot keys, if any."""

    ordinary: DataFrame
    hot: DataFrame | None

    @property
    def parts(self) -> list[DataFrame]:
        """The DataFrames in this split that are not None."""
        return [part for part in self if part is not None]


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to the lookup `table` on `keys` using null-safe equality.

    No join hint is set, so Spark broadcasts `table` only after checking its size. Otherwise it
    shuffles both sides and adaptive query execution (AQE) splits skewed partitions. AQE can do that
    only for a join fed directly by two shuffles; null-safe equality guarantees this plan shape,
    even when `table` is an aggregate over the same keys.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{quoted(key)} <=> {quoted(aliases[key])}" for key in keys)
    )
    return rows.join(table.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Run a `lookup_join`, salting hot keys (including null) and replicating their `table` rows.

    AQE measures skew in compressed bytes, so it misses hot keys whose rows compress well.
    Detecting hot keys requires a scan of `rows`, or of `sample_from`, a cheaper source with the
    same keys, if given. Detection is skipped when Spark will broadcast `table`.
    """
    if will_be_broadcast(table):
        return lookup_join(rows, table, keys, how)
    return _join_with_salt(rows, table, keys, how, sample_from)


def salted_merge_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Run an inner `salted_join` as a sort-merge join, so rows with the same key are adjacent."""
    return _join_with_salt(rows, table.hint("merge"), keys, "inner", sample_from)


def _join_with_salt(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    sample_from: DataFrame | None,
) -> DataFrame:
    is_hot = hot_key_predicate(rows if sample_from is None else sample_from, keys)
    if is_hot is None:
        return lookup_join(rows, table, keys, how)

    # Salt by partition ID: unlike a hash, it also distributes exact duplicates, and unlike a random
    # number, it is stable across task retries.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = F.when(is_hot, num_partitions).otherwise(1)
    salted_df = rows.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated_df = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return lookup_join(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def repartition_non_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeySplit:
    """Repartition rows with non-hot keys by `keys`, leaving hot-key rows in their partitions.

    Any number of aggregations whose grouping keys include `keys` can then run on the `ordinary`
    part without another shuffle.
    """
    non_hot_df, hot_df = separate_hot_keys(rows, keys)
    return HotKeySplit(
        non_hot_df.repartition(explode_partition_count(non_hot_df), *map(quoted, keys)),
        hot_df,
    )


def separate_hot_keys(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split `rows` into non-hot and hot rows (None if no key is hot) without repartitioning."""
    is_hot = hot_key_predicate(rows, keys)
    return (
        (rows, None) if is_hot is None else (rows.filter(~is_hot), rows.filter(is_hot))
    )


def explode_partition_count(rows: DataFrame) -> int:
    """Enough partitions for each to get about `spark.claimsieve.unfoldedRowsPerTask` at most.

    Adaptive execution sizes partitions by their compressed bytes, and cannot know how much
    groupings will unfold them. So the rows are counted.
    """
    spark = rows.sparkSession
    rows_per_task = int(
        spark.conf.get(EXPLODED_ROWS_SETTING, str(DEFAULT_EXPLODED_ROWS))
    )
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(rows.count() / rows_per_task)
    )


def can_broadcast_totals(totals_df: DataFrame) -> bool:
    """Return whether broadcasting is enabled and the materialized totals fit its row limit."""
    max_rows = max_broadcast_totals(totals_df.sparkSession)
    return max_rows > 0 and totals_df.count() <= max_rows


def max_broadcast_totals(spark: SparkSession) -> int:
    """Return the row limit for broadcasting totals, or 0 if broadcasting is disabled."""
    return MAX_BROADCAST_TOTALS if spark._jconf.autoBroadcastJoinThreshold() >= 0 else 0


def will_be_broadcast(table: DataFrame) -> bool:
    """Return whether Spark's size estimate for `table` is within the auto-broadcast threshold."""
    estimated_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    threshold = table.sparkSession._jconf.autoBroadcastJoinThreshold()
    return int(str(estimated_bytes)) <= threshold


def hot_key_predicate(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching rows with hot keys, or None if no hot keys are detected."""
    hot_threshold = int(
        rows.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / hot_threshold)
    key_hash = F.xxhash64(*map(quoted, keys))
    hot_keys = (
        rows.select(key_hash.alias("digest"))
        .sample(fraction, seed=0)
        .groupBy("digest")
        .count()
        .filter(F.col("count") >= hot_threshold * fraction)
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS)
    )
    if len(hot_keys) == MAX_HOT_KEYS:
        log.warning(
            "Only the %d largest keys of %s are spread over tasks", MAX_HOT_KEYS, keys
        )
    return key_hash.isin([row.digest for row in hot_keys]) if hot_keys else None
