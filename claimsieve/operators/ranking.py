"""Distributed row numbers and running sums for window partitions too large for a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsieve.functions.columns import or_zero
from claimsieve.operators.skew import lookup_join
from claimsieve.storage import checkpoint


def running_sums(
    rows: DataFrame,
    group_keys: Sequence[str],
    order: Sequence[Column | str],
    sums: Mapping[str, Column],
) -> DataFrame:
    """Add the named running sums within each `group_keys` group, including the current row.

    `order` must have no ties. Summing the constant 1 gives row numbers. Rows are range-partitioned;
    each partition is summed in its own task and offset by the totals of the preceding partitions,
    so only one subtotal row per partition and group is ever sent to a single task.
    """
    terms = {f"_term_{name}": value for name, value in sums.items()}
    # Checkpoint so that both passes below use the same sampled range boundaries.
    partitioned_df = checkpoint(
        rows.withColumns(terms)
        .repartitionByRange(*group_keys, *order)
        .withColumn("_range", F.spark_partition_id())
    )
    range_keys = [*group_keys, "_range"]
    offset_window = (
        Window.partitionBy(*group_keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy(*range_keys)
        .agg(*(F.sum(term).alias(term) for term in terms))
        .select(
            *range_keys,
            *(F.sum(t).over(offset_window).alias(f"_start{t}") for t in terms),
        )
    )
    running_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return lookup_join(partitioned_df, offsets_df, range_keys).select(
        *rows.columns,
        *(
            (or_zero(f"_start{term}") + F.sum(term).over(running_window)).alias(name)
            for name, term in zip(sums, terms)
        ),
    )
