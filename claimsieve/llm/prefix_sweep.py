"""A sort-merge range join of keys with their prefixes, using only DataFrame operations.

The keys that start with a prefix form an interval in byte order, and any two such intervals are
nested or disjoint. Keys and intervals are sorted together and processed in one sweep-line pass. The
stack of open intervals has one slot per depth, holding the latest interval opened at that depth.

The events are range-partitioned evenly, so a hot prefix that matches most keys is spread over many
tasks. Each partition starts with the stack carried over from the preceding partitions. Neither
side is broadcast, and no key is replicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsieve.operators.ranking import running_sums
from claimsieve.storage import materialize

# This byte never occurs in UTF-8, so it sorts after every continuation of a prefix.
_UPPER_BOUND_SUFFIX = b"\xff"


def sweep_prefixes(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return each `probe` with a `stack` of the values of all prefixes of its key, shortest first.

    `probes` has columns `key` and `probe`. `prefixes` has columns `key` and `value`, and its keys
    must be unique. Keys must be strings, and no column may contain nulls.
    """
    intervals = _build_nested_intervals(prefixes)
    depths = range(1, (intervals.agg(F.max("depth")).first()[0] or 1) + 1)
    slots = {f"slot_{depth}": depth for depth in depths}
    interval = F.struct("key", "end", "value")
    start_events = intervals.select(
        "key",
        *(
            F.when(F.col("depth") == level, interval).alias(slot)
            for slot, level in slots.items()
        ),
    )
    probe_events = probes.select(F.col("key").cast("binary"), "probe")
    events = start_events.unionByName(probe_events, allowMissingColumns=True)

    # Nulls sort first: a partition's initial stack has a null key, and a start event a null probe.
    sort_cols = ["key", "probe"]
    partitioned = materialize(
        events.repartitionByRange(*sort_cols).withColumn(
            "range", F.spark_partition_id()
        )
    )
    preceding_window = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    initial_stacks = (
        partitioned.groupBy("range")
        .agg(*(F.max(slot).alias(slot) for slot in slots))
        .select(
            "range", *(F.max(slot).over(preceding_window).alias(slot) for slot in slots)
        )
    )
    running_window = (
        Window.partitionBy("range")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    latest = F.array(
        *(F.last(slot, ignorenulls=True).over(running_window) for slot in slots)
    )
    open_intervals = F.filter(
        "latest", lambda candidate: F.col("key") < candidate["end"]
    )
    return (
        partitioned.unionByName(initial_stacks, allowMissingColumns=True)
        .select("key", "probe", latest.alias("latest"))
        .filter(F.col("probe").isNotNull())
        .select("probe", open_intervals["value"].alias("stack"))
    )


def _build_nested_intervals(prefixes: DataFrame) -> DataFrame:
    """Return each prefix's interval `[key, end)` and its 1-based nesting `depth`."""
    start = F.col("key").cast("binary")
    intervals = prefixes.select(
        start, F.concat(start, F.lit(_UPPER_BOUND_SUFFIX)).alias("end"), "value"
    )
    bounds = intervals.selectExpr("*", "stack(2, key, 1, end, -1) AS (bound, step)")
    nested = running_sums(bounds, [], ["bound"], {"depth": F.col("step")})
    return materialize(nested.filter(F.col("step") == 1).drop("bound", "step"))
