"""Compute totals over any number of overlapping groupings in a fixed number of shuffles.

One window per grouping would sort the table each time and send a hot group to a single task.
Instead, each row is exploded into one narrow *membership* row per grouping, and all groupings
share a single aggregation. A row with a null key is excluded from groupings that use that key.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsieve.functions.columns import all_present, quoted
from claimsieve.operators.skew import (
    lookup_join,
    salted_join,
    repartition_non_hot_keys,
    will_be_broadcast,
)
from claimsieve.session import map_concurrently
from claimsieve.storage import materialize

Grouping = tuple[str, ...]


class GroupTotal(NamedTuple):
    """Specification of an output column `name` holding the sum of `measure` grouped by `keys`."""

    name: str
    keys: Grouping
    measure: str


def group_key_columns(groupings: Sequence[Grouping]) -> list[str]:
    """Return the `explode_groupings` output columns that identify a group."""
    return ["grouping", *(f"key_{i}" for i in range(max(1, *map(len, groupings))))]


def explode_groupings(
    rows: DataFrame, groupings: Sequence[Grouping], passthrough: Sequence[str]
) -> DataFrame:
    """Explode each input row into one row per grouping whose keys are all non-null.

    Returns the `passthrough` columns plus the grouping index and string keys (`group_key_columns`).
    """
    columns = list(dict.fromkeys(name for keys in groupings for name in keys))
    _, *key_columns = group_key_columns(groupings)

    # Encode each grouping as indices into one array of the row's key values. Index 0 holds a
    # constant that pads short groupings. This keeps the generated code small enough for the JVM to
    # compile. Exploding that array makes Spark build it once per row rather than per grouping.
    def format_key_indices(keys: Grouping) -> str:
        indices = [columns.index(name) + 1 for name in keys]
        return ", ".join(map(str, indices + [0] * (len(key_columns) - len(keys))))

    structs_sql = ", ".join(
        f"struct({i}, {format_key_indices(keys)})" for i, keys in enumerate(groupings)
    )
    values_sql = ", ".join(["''", *(f"string({quoted(name)})" for name in columns)])
    passthrough = [quoted(name) for name in passthrough]
    return (
        rows.selectExpr(*passthrough, f"explode(array(array({values_sql}))) AS _values")
        .selectExpr(
            "*", f"inline(array({structs_sql})) AS (grouping, {', '.join(key_columns)})"
        )
        .selectExpr(
            *passthrough,
            "grouping",
            *(f"_values[{key}] AS {key}" for key in key_columns),
        )
        .filter(all_present(key_columns))
    )


def attach_totals(
    rows: DataFrame, keep: Sequence[str], *batches: Sequence[GroupTotal]
) -> DataFrame:
    """Return each row's `keep` columns and group totals, using 0 where the row has no group.

    Totals in the same batch are computed together, so they should use the same measures. Totals
    whose measure column is missing from the input are skipped.
    """
    batches = [
        available for batch in batches if (available := _available_totals(rows, batch))
    ]
    specs = [spec for batch in batches for spec in batch]
    indexed_df = _with_row_ids(rows, keep, specs)
    result = indexed_df.selectExpr(*map(quoted, keep), "_row")
    for batch in batches:
        result = result.join(_totals_per_row(indexed_df, batch), "_row", "left")
    return _fill_missing_totals(result, keep, specs)


def lookup_totals(
    rows: DataFrame, keep: Sequence[str], specs: Sequence[GroupTotal]
) -> DataFrame:
    """Compute the `attach_totals` result with one join per grouping. Best for few groupings.

    The totals are materialized first so that Spark knows their sizes and broadcasts the small
    tables. For code columns all tables are small, so the input is not shuffled. Large tables are
    joined only to row IDs and non-null keys, so full rows are shuffled at most once.
    """
    specs = _available_totals(rows, specs)
    groupings = list(dict.fromkeys(spec.keys for spec in specs))
    indexed_df = _with_row_ids(rows, keep, specs)

    def aggregate_by(keys: Grouping) -> DataFrame:
        sums = (F.sum(quoted(s.measure)).alias(s.name) for s in specs if s.keys == keys)
        return materialize(
            indexed_df.filter(all_present(keys)).groupBy(*map(quoted, keys)).agg(*sums)
        )

    lookups = dict(
        zip(groupings, map_concurrently(rows.sparkSession, aggregate_by, groupings))
    )
    broadcast_groupings = [
        keys for keys in groupings if will_be_broadcast(lookups[keys])
    ]
    result = indexed_df
    for keys in (keys for keys in groupings if keys not in broadcast_groupings):
        keys_df = indexed_df.filter(all_present(keys)).select(
            "_row", *map(quoted, keys)
        )
        totals_df = salted_join(keys_df, lookups[keys], keys).drop(*keys)
        result = result.join(totals_df, "_row", "left")
    for keys in broadcast_groupings:
        result = lookup_join(result, lookups[keys], keys, "left")
    return _fill_missing_totals(result, keep, specs)


def _available_totals(rows: DataFrame, specs: Sequence[GroupTotal]) -> list[GroupTotal]:
    return [spec for spec in specs if spec.measure in rows.columns]


def _with_row_ids(
    rows: DataFrame, keep: Sequence[str], specs: Sequence[GroupTotal]
) -> DataFrame:
    """Add row IDs and materialize them so that a recomputed task cannot assign different ones."""
    input_columns = (name for spec in specs for name in (*spec.keys, spec.measure))
    required_columns = map(quoted, dict.fromkeys([*keep, *input_columns]))
    return materialize(
        rows.selectExpr(*required_columns, "monotonically_increasing_id() AS _row")
    )


def _fill_missing_totals(
    rows: DataFrame, keep: Sequence[str], specs: Sequence[GroupTotal]
) -> DataFrame:
    fill_exprs = (
        f"coalesce({quoted(spec.name)}, 0) AS {quoted(spec.name)}" for spec in specs
    )
    return rows.selectExpr(*map(quoted, keep), *fill_exprs)


def _totals_per_row(indexed_df: DataFrame, specs: Sequence[GroupTotal]) -> DataFrame:
    """Return one column per total for each row ID that belongs to at least one group.

    If all groupings share keys, rows are repartitioned by those keys before being exploded, so the
    much larger exploded data is aggregated within each partition. In that case, exploded rows are
    shuffled only for hot keys.
    """
    groupings = list(dict.fromkeys(spec.keys for spec in specs))
    measures = list(dict.fromkeys(spec.measure for spec in specs))
    common_keys = [
        key for key in groupings[0] if all(key in keys for keys in groupings)
    ]
    subgroupings = [
        tuple(key for key in keys if key not in common_keys) for keys in groupings
    ]
    group_keys = [*common_keys, *group_key_columns(subgroupings)]
    quoted_keys = [quoted(name) for name in group_keys]
    sums = {name: F.sum(quoted(name)) for name in measures}

    def sum_with_window(rows: DataFrame) -> DataFrame:
        # Lead with the hash so that the sort mostly compares numbers rather than strings.
        group_window = Window.partitionBy(F.xxhash64(*quoted_keys), *quoted_keys)
        exploded_df = explode_groupings(
            rows, subgroupings, [*common_keys, "_row", *measures]
        )
        return exploded_df.withColumns(
            {name: sums[name].over(group_window) for name in measures}
        )

    def sum_with_salted_join(rows: DataFrame) -> DataFrame:
        exploded_df = explode_groupings(
            rows, subgroupings, [*common_keys, "_row", *measures]
        )
        totals_df = exploded_df.groupBy(*quoted_keys).agg(
            *(sums[name].alias(name) for name in measures)
        )
        return salted_join(
            exploded_df.drop(*measures), totals_df, group_keys
        ).repartition("_row")

    def pivot_totals(exploded_df: DataFrame) -> DataFrame:
        pivot_exprs = (
            f"max(if(grouping = {groupings.index(keys)}, {quoted(measure)}, NULL)) AS {quoted(name)}"
            for name, keys, measure in specs
        )
        grouped = exploded_df.groupBy("_row", *map(quoted, common_keys))
        return grouped.agg(*map(F.expr, pivot_exprs)).drop(*common_keys)

    if not common_keys:
        return pivot_totals(sum_with_salted_join(indexed_df))
    non_hot_df, hot_df = repartition_non_hot_keys(
        indexed_df.filter(all_present(common_keys)), common_keys
    )
    result = pivot_totals(sum_with_window(non_hot_df))
    return (
        result
        if hot_df is None
        else result.union(pivot_totals(sum_with_salted_join(hot_df)))
    )
