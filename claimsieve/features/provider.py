"""Build one feature row per provider and label.

A provider feature is the sum of a claim-level feature over the provider's joined claims. Most
claim-level features are totals of a group that the claim belongs to, so

    feature(provider) = sum over groups of (provider's claim count in group) x (group total).

This needs only aggregations: there are no window functions, and neither the wide claim-level table
nor the joined claims are ever built. Features are computed for a single row of the provider in the
labels table, then multiplied by the provider's row count for each label.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsieve.features import catalog
from claimsieve.features.catalog import (
    CODE_KEYS,
    HAS_CLAIM_ID,
    MEASURES,
    PATIENT_KEYS,
    SHARED_KEYS,
)
from claimsieve.features.encoding import (
    PATIENT_CATEGORIES,
    Levels,
    collect_levels,
    build_dummy_columns,
    get_numeric_input_columns,
    count_levels,
)
from claimsieve.features.enrichment import claim_measures
from claimsieve.features.table import FEATURES, FeatureTable
from claimsieve.features.weighting import (
    get_patients_with_ages,
    weighted_claim_sum,
    join_label_counts,
    compute_beneficiary_weights,
)
from claimsieve.functions.claims import fraud_flag, renal_flag
from claimsieve.functions.columns import all_present, or_zero, quoted, sum_or_zero
from claimsieve.operators.group_totals import (
    Grouping,
    group_key_columns,
    explode_groupings,
)
from claimsieve.operators.packing import pack_texts, unpack_texts
from claimsieve.operators.skew import (
    HotKeySplit,
    can_broadcast_totals,
    lookup_join,
    max_broadcast_totals,
    separate_hot_keys,
    salted_merge_join,
    repartition_non_hot_keys,
    explode_partition_count,
)
from claimsieve.schema import (
    ANNUAL_AMOUNTS,
    BENEFICIARY,
    INPATIENT,
    LABEL,
    LABELS,
    PHYSICIAN_ROLES,
)
from claimsieve.sources.tables import ClaimTables
from claimsieve.storage import materialize

# Values are summed as fixed-point hundredths stored in doubles. Sums cannot overflow and are exact
# to the cent, and therefore independent of row order, up to about 90 trillion.
_FIXED_POINT_SCALE = 100

# Group totals times group sizes exceed that range, so high and low parts are summed separately.
_LOW_PART_MODULUS = 2**26

# Extra input columns are aliased with this prefix and their hex-encoded name to avoid collisions.
_EXTRA_COLUMN_PREFIX = "_further_"

_DURATION_COLUMNS = ("Claim_Duration", "Admitted_Duration")
_SHARED_GROUPINGS = [(key,) for key in SHARED_KEYS]
_PATIENT_GROUPINGS = [spec.keys[len(PATIENT_KEYS) :] for spec in catalog.PATIENT_COUNTS]
_SHARED_GROUP_KEYS = group_key_columns(_SHARED_GROUPINGS)

# SQL predicates that select the shared groups keyed by a code or by a physician.
_OF_CODE, _OF_PHYSICIAN = (
    f"grouping IN ({', '.join(str(SHARED_KEYS.index(key)) for key in keys)})"
    for keys in (CODE_KEYS, PHYSICIAN_ROLES)
)


class GroupSums(NamedTuple):
    """Partial group aggregates for a set of claims.

    `shares` holds each provider's claim counts per physician or code group, `repeats` the output
    of `sum_patient_group_sizes`, and `claims` the providers' claims. Each is split into DataFrames
    with disjoint providers. The first holds the non-hot providers, in `partitions` partitions.
    `totals` holds the group totals across all providers: first for physicians, then for codes.
    """

    shares: Sequence[DataFrame]
    totals: Sequence[DataFrame]
    repeats: Sequence[DataFrame]
    claims: Sequence[DataFrame]
    partitions: int

    @classmethod
    def of(cls, inputs: DataFrame, batch_keys: Sequence[str] = ()) -> GroupSums:
        """Explode and aggregate the materialized output of `build_feature_inputs`.

        Within one query, all sums reuse a single shuffle.
        """
        provider_keys = [*batch_keys, "Provider"]
        inputs = inputs.drop("Admitted")
        non_hot, hot = separate_hot_keys(
            inputs.filter(all_present(provider_keys)), provider_keys
        )
        num_partitions = explode_partition_count(inputs)
        split = HotKeySplit(
            _repartition_by_provider(non_hot, provider_keys, num_partitions), hot
        )
        null_key_claims = inputs.filter(
            " OR ".join(f"{name} IS NULL" for name in provider_keys)
        )
        all_claims = reduce(DataFrame.unionByName, [*split.parts, null_key_claims])
        totals = [
            _aggregate_group_totals(all_claims, _OF_PHYSICIAN, batch_keys),
            _aggregate_group_totals(inputs, _OF_CODE, batch_keys),
        ]
        size_sums = [sum_patient_group_sizes([split.ordinary], provider_keys)]
        if split.hot is not None:
            by_patient = repartition_non_hot_keys(split.hot, [*provider_keys, "BeneID"])
            size_sums.append(sum_patient_group_sizes(by_patient.parts, provider_keys))
        group_sizes = (
            _count_group_members([part], provider_keys, _SHARED_GROUPINGS)
            for part in split.parts
        )
        group_counts = [
            part.filter(f"{_OF_PHYSICIAN} OR {_OF_CODE}") for part in group_sizes
        ]
        return cls(group_counts, totals, size_sums, split.parts, num_partitions)

    @classmethod
    def merged(
        cls,
        group_counts: DataFrame,
        totals: DataFrame,
        size_sums: DataFrame,
        claims: DataFrame,
    ) -> GroupSums:
        """Merge the partial aggregates of several sets of claims into a single batch."""
        num_partitions = explode_partition_count(claims)

        def sum_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
            value_cols = (name for name in df.columns if name not in keys)
            return df.groupBy(*keys).agg(
                *(F.sum(name).alias(name) for name in value_cols)
            )

        def split_hot_providers(df: DataFrame) -> list[DataFrame]:
            non_hot, hot = separate_hot_keys(
                df.filter("Provider IS NOT NULL"), ["Provider"]
            )
            return HotKeySplit(
                non_hot.repartition(num_partitions, "Provider"), hot
            ).parts

        return cls(
            [
                sum_by_keys(part, ["Provider", *_SHARED_GROUP_KEYS])
                for part in split_hot_providers(group_counts)
            ],
            [
                sum_by_keys(totals.filter(predicate), _SHARED_GROUP_KEYS)
                for predicate in (_OF_PHYSICIAN, _OF_CODE)
            ],
            [size_sums],
            split_hot_providers(claims),
            num_partitions,
        )

    def reunite(
        self, parts: Iterable[DataFrame], provider_keys: Sequence[str]
    ) -> DataFrame:
        """Union DataFrames that have one row per provider, shuffling only the hot providers."""
        non_hot, *hot = parts
        repartitioned = (
            part.repartition(self.partitions, *provider_keys) for part in hot
        )
        return reduce(DataFrame.union, repartitioned, non_hot)


def provider_features(
    tables: ClaimTables, levels: Levels | None = None, batch_keys: Sequence[str] = ()
) -> FeatureTable:
    """Build one feature row per non-null provider and 0/1 label that has joined claims.

    Without a labels table there is no label column, and every billing provider gets a row. Category
    levels are inferred from the claims unless `levels` is given. `batch_keys` names claim columns
    that split the claims into independent batches, which are all computed in the same pass.
    """
    inputs = materialize(build_feature_inputs(tables, batch_keys), "zstd")
    return aggregate_provider_features(
        inputs, GroupSums.of(inputs, batch_keys), tables, levels, batch_keys
    )


def build_feature_inputs(
    tables: ClaimTables, batch_keys: Sequence[str] = ()
) -> DataFrame:
    """Return weighted claims with only the columns needed to compute the features.

    No row depends on another claim. Rows are clustered by patient, so repeated values compress well
    in files and shuffles, and patient totals are partially aggregated before the shuffle.
    """
    tables = _alias_extra_columns(tables, batch_keys)
    passthrough_cols = (*batch_keys, "Provider", *SHARED_KEYS, HAS_CLAIM_ID, "Admitted")
    claim_numeric_cols = (
        *_get_numeric_claim_columns(tables, batch_keys),
        *_DURATION_COLUMNS,
    )
    projected = tables.claims.withColumns(claim_measures()).select(
        *passthrough_cols, *claim_numeric_cols
    )
    with_label_counts = join_label_counts(projected, tables.labels)
    beneficiary_weights = compute_beneficiary_weights(tables.beneficiary)
    string_cols = ("Provider", *PHYSICIAN_ROLES, *CODE_KEYS)
    joined = salted_merge_join(
        pack_texts(with_label_counts, string_cols),
        beneficiary_weights,
        ["BeneID"],
        sample_from=projected,
    )
    claims = unpack_texts(joined, string_cols)
    numeric_cols = (*claim_numeric_cols, *ANNUAL_AMOUNTS)
    return claims.selectExpr(
        *passthrough_cols,
        "double(persons) AS persons",
        "double(listings) AS listings",
        *(
            f"{_to_hundredths_sql(claims, name)} AS {quoted(name)}"
            for name in numeric_cols
        ),
    )


def aggregate_provider_features(
    inputs: DataFrame,
    sums: GroupSums,
    tables: ClaimTables,
    levels: Levels | None,
    batch_keys: Sequence[str] = (),
) -> FeatureTable:
    """Aggregate the materialized output of `build_feature_inputs` into provider features.

    Beneficiaries and labels are taken from `tables`.
    """
    provider_keys = [*batch_keys, "Provider"]
    tables = _alias_extra_columns(tables, batch_keys)
    claim_numeric_cols = _get_numeric_claim_columns(tables, batch_keys)
    patient_numeric_cols = get_numeric_input_columns(tables.beneficiary)
    patients = get_patients_with_ages(inputs, tables.beneficiary, batch_keys)
    patients = patients.withColumn("RenalDiseaseIndicator", renal_flag())
    levels = levels or collect_levels(count_levels(patients))
    claim_exprs = _build_claim_columns(claim_numeric_cols)
    patient_exprs = _build_patient_columns(patients, patient_numeric_cols, levels)

    visits = [
        _aggregate_by_provider_patient(part, claim_exprs, provider_keys)
        for part in sums.claims
    ]
    patient_sums = _aggregate_patient_sums(
        visits, inputs, patients, patient_exprs, batch_keys
    )
    if tables.labels is not None:
        patient_sums = patient_sums.join(_aggregate_labels(tables.labels), "Provider")
    physician_sums, code_sums = _aggregate_shared_totals(sums, batch_keys)
    size_sums = (
        _collect_provider_map(part, provider_keys, "sum(repeats)", "_patient")
        for part in sums.repeats
    )
    shared_map_sql = "coalesce(map_concat(_physicians, _codes), _physicians, _codes)"
    totals = (
        sums.reunite(
            (
                _aggregate_claim_sums(part, claim_exprs, provider_keys)
                for part in visits
            ),
            provider_keys,
        )
        .join(code_sums, provider_keys, "left")
        .join(sums.reunite(size_sums, provider_keys), provider_keys, "left")
        .join(physician_sums, provider_keys, "left")
        .join(patient_sums, provider_keys)
        .withColumn("_shared", F.expr(shared_map_sql))
    )
    for name, dummy in build_dummy_columns(levels, ["Admitted"]).items():
        admission_counts = (
            inputs.filter(dummy == 1)
            .groupBy(*provider_keys)
            .agg(F.sum("persons").alias(name))
        )
        totals = totals.join(admission_counts, provider_keys, "left").withColumn(
            name, or_zero(quoted(name))
        )

    blocks = _build_feature_blocks(
        [*claim_numeric_cols, *patient_numeric_cols], list(build_dummy_columns(levels))
    )
    features_sql = f"concat({', '.join(block_sql for _, block_sql in blocks)})"
    table = FeatureTable(
        rows=totals.withColumn(FEATURES, F.expr(features_sql)),
        names=tuple(name for names, _ in blocks for name in names),
        levels=levels,
    )
    if tables.labels is None:
        table = table.with_rows(table.rows.select(*provider_keys, FEATURES))
    else:
        table = _scale_by_label_count(
            table, get_numeric_input_columns(tables.labels), provider_keys
        )
    names = tuple(map(_decode_column_name, table.names))
    return replace(table, names=names).select(list(dict.fromkeys(names)))


def sum_patient_group_sizes(
    parts: Iterable[DataFrame], provider_keys: Sequence[str]
) -> DataFrame:
    """Sum the size of each claim's group, per provider and provider-patient grouping."""
    group_sizes = _count_group_members(
        parts, [*provider_keys, "BeneID"], _PATIENT_GROUPINGS
    )
    # Use a conditional sum: a filter would be pushed below the shuffle and prevent exchange reuse.
    size_sum_sql = "sum(if(BeneID IS NULL, 0, members * counted)) AS repeats"
    return group_sizes.groupBy(*provider_keys, "grouping").agg(F.expr(size_sum_sql))


def compute_group_size_deltas(
    existing_claims: DataFrame, new_claims: DataFrame
) -> list[DataFrame]:
    """Compute the increments to `sum_patient_group_sizes` caused by `new_claims`.

    `existing_claims` holds the earlier claims of the same patients.
    """
    claims = existing_claims.selectExpr("*", "1 AS _old").unionByName(
        new_claims.selectExpr("*", "0 AS _old")
    )
    non_hot, hot = repartition_non_hot_keys(claims, ["Provider"])
    parts = (
        [non_hot]
        if hot is None
        else [non_hot, *repartition_non_hot_keys(hot, PATIENT_KEYS).parts]
    )
    delta_sql = f"""sum(persons) * sum(persons * {HAS_CLAIM_ID})
        - sum(_old * persons) * sum(_old * persons * {HAS_CLAIM_ID}) AS repeats"""
    return [
        explode_groupings(
            part, _PATIENT_GROUPINGS, [*PATIENT_KEYS, "persons", HAS_CLAIM_ID, "_old"]
        )
        .groupBy(*PATIENT_KEYS, *group_key_columns(_PATIENT_GROUPINGS))
        .agg(F.expr(delta_sql))
        .groupBy("Provider", "grouping")
        .agg(F.sum("repeats").alias("repeats"))
        for part in parts
    ]


def _repartition_by_provider(
    inputs: DataFrame, provider_keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Repartition claims by provider with a single shuffle that all consumers reuse.

    Spark reuses a shuffle only among consumers that read the same columns, so the shared keys are
    packed into one column and the numeric values into another.
    """
    numeric_cols = [
        quoted(name)
        for name in inputs.columns
        if name not in (*provider_keys, *SHARED_KEYS)
    ]
    packed = inputs.select(
        *provider_keys, *SHARED_KEYS, F.array(*numeric_cols).alias("_numbers")
    )
    repartitioned = pack_texts(packed, SHARED_KEYS).repartition(
        num_partitions, *provider_keys
    )
    unpack_exprs = (f"_numbers[{i}] AS {name}" for i, name in enumerate(numeric_cols))
    return unpack_texts(repartitioned, SHARED_KEYS).selectExpr(
        *provider_keys, *SHARED_KEYS, *unpack_exprs
    )


def _alias_extra_columns(tables: ClaimTables, batch_keys: Sequence[str]) -> ClaimTables:
    """Alias each table's extra numeric columns and drop its other extra columns."""

    def alias_columns(df: DataFrame, kind: str, known_cols: Iterable[str]) -> DataFrame:
        passthrough_cols = [name for name in df.columns if name in known_cols]
        extra_cols = (
            name for name in get_numeric_input_columns(df) if name not in known_cols
        )
        aliases = (
            f"{quoted(name)} AS {_EXTRA_COLUMN_PREFIX}{kind}_{name.encode().hex()}"
            for name in extra_cols
        )
        return df.selectExpr(*passthrough_cols, *aliases)

    return ClaimTables(
        alias_columns(
            tables.claims, INPATIENT.kind, [*INPATIENT.columns, "Admitted", *batch_keys]
        ),
        alias_columns(tables.beneficiary, BENEFICIARY.kind, BENEFICIARY.columns),
        (
            None
            if tables.labels is None
            else alias_columns(tables.labels, LABELS.kind, LABELS.columns)
        ),
    )


def _decode_column_name(name: str) -> str:
    return (
        bytes.fromhex(name.rpartition("_")[2]).decode()
        if name.startswith(_EXTRA_COLUMN_PREFIX)
        else name
    )


def _get_numeric_claim_columns(
    tables: ClaimTables, batch_keys: Sequence[str]
) -> list[str]:
    return [
        name
        for name in get_numeric_input_columns(tables.claims)
        if name not in batch_keys
    ]


def _to_hundredths_sql(df: DataFrame, name: str) -> str:
    if df.schema[name].dataType.typeName() == "decimal":
        return f"double({quoted(name)} * {_FIXED_POINT_SCALE})"
    return f"double({quoted(name)}) * {_FIXED_POINT_SCALE}"


def _build_claim_columns(numeric_cols: Sequence[str]) -> dict[str, Column]:
    """Build a claim's value expressions for one label row, summed over matching beneficiaries."""
    claim_cols = (HAS_CLAIM_ID, *numeric_cols, *_DURATION_COLUMNS)
    weighted = {"_claims": F.col("persons")} | {
        n: F.expr(f"persons * {quoted(n)}") for n in claim_cols
    }
    return weighted | {name: F.col(name) for name in ANNUAL_AMOUNTS}


def _build_patient_columns(
    patients: DataFrame, numeric_cols: Sequence[str], levels: Levels
) -> dict[str, Column]:
    """Build patient value expressions, excluding the annual amounts already on the claims."""
    patient_cols = (name for name in numeric_cols if name not in ANNUAL_AMOUNTS)
    return {
        "age_tenths": F.expr("double(age_tenths)"),
        **{name: F.expr(_to_hundredths_sql(patients, name)) for name in patient_cols},
        **build_dummy_columns(levels, PATIENT_CATEGORIES),
    }


def _aggregate_by_provider_patient(
    claims: DataFrame, value_exprs: Mapping[str, Column], provider_keys: Sequence[str]
) -> DataFrame:
    """Count claims and sum `value_exprs` per provider and patient."""
    return claims.groupBy(*provider_keys, "BeneID").agg(
        F.expr("count(*) AS _visits"),
        F.expr("max(listings) AS listings"),
        *(F.sum(expr).alias(name) for name, expr in value_exprs.items()),
    )


def _aggregate_claim_sums(
    visits: DataFrame, value_cols: Iterable[str], provider_keys: Sequence[str]
) -> DataFrame:
    return visits.groupBy(*provider_keys).agg(
        F.expr("max(listings) AS listings"),
        F.expr(f"sum(if(BeneID IS NULL, 0, _claims * {HAS_CLAIM_ID})) AS _revisits"),
        *(sum_or_zero(quoted(name)).alias(name) for name in value_cols),
    )


def _aggregate_patient_sums(
    visits: Iterable[DataFrame],
    inputs: DataFrame,
    patients: DataFrame,
    value_exprs: Mapping[str, Column],
    batch_keys: Sequence[str],
) -> DataFrame:
    """Aggregate patient `value_exprs`, distinct birth years and patient totals per provider.

    `visits` has at most one row per provider and patient. The join key is never null, so plain
    equi-joins also match patients without an ID and avoid reshuffling the patient aggregates.
    """
    provider_keys = [*batch_keys, "Provider"]
    join_keys = [*batch_keys, "_patient_key"]
    patient_key = F.expr("coalesce(concat(BeneID, '.'), '')").alias("_patient_key")
    patient_attributes = patients.groupBy(*batch_keys, patient_key).agg(
        F.collect_set(F.year("DOB")).alias("_born"),
        *(F.sum(expr).alias(name) for name, expr in value_exprs.items()),
    )
    patient_totals = (
        inputs.filter("BeneID IS NOT NULL")
        .groupBy(*batch_keys, patient_key)
        .agg(*(weighted_claim_sum(name).alias(name) for name in MEASURES))
    )
    return (
        reduce(DataFrame.union, visits)
        .select(
            *provider_keys, patient_key, "_visits", F.col("_claims").alias("members")
        )
        .join(patient_attributes, join_keys)
        .join(patient_totals, join_keys, "left")
        .groupBy(*provider_keys)
        .agg(
            F.expr(
                "bigint(size(array_distinct(flatten(collect_set(_born))))) AS birth_years"
            ),
            F.expr(f"{_weighted_totals_sql()} AS _patient_totals"),
            *(
                sum_or_zero(F.expr(f"_visits * {quoted(name)}")).alias(name)
                for name in value_exprs
            ),
        )
    )


def _aggregate_shared_totals(
    sums: GroupSums, batch_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Build per-provider maps from each physician key and each code key to its group aggregates.

    Each entry holds the number of claims with a non-null key, the number of distinct key values,
    the summed group sizes within the provider and across all providers, and the summed totals.

    Codes are handled separately from physicians. They account for most rows of `sums.shares` but
    have few totals, which are materialized to check whether they can be broadcast.
    """
    provider_keys = [*batch_keys, "Provider"]
    group_keys = [*batch_keys, *_SHARED_GROUP_KEYS]
    entry_sql = f"""struct(
        sum(members) AS filled,
        count(*) AS variety,
        sum(members * counted) AS repeats,
        sum(members * {HAS_CLAIM_ID}) AS workload,
        {_weighted_totals_sql()} AS sums)"""
    physician_totals = sums.totals[0]
    code_totals = materialize(sums.totals[1])
    # Each group has at most one row per provider. A plain join avoids reshuffling the totals.
    physician_counts = reduce(DataFrame.union, sums.shares).filter(_OF_PHYSICIAN)
    code_parts = _join_code_totals(sums, code_totals, batch_keys)
    return (
        _collect_provider_map(
            physician_counts.join(physician_totals, group_keys),
            provider_keys,
            entry_sql,
            "_physicians",
        ),
        sums.reunite(
            (
                _collect_provider_map(part, provider_keys, entry_sql, "_codes")
                for part in code_parts
            ),
            provider_keys,
        ),
    )


def _join_code_totals(
    sums: GroupSums, totals: DataFrame, batch_keys: Sequence[str]
) -> list[DataFrame]:
    """Join the code groups in each part of `sums.shares` to their materialized totals.

    Each batch has its own totals, so the table can be too large to broadcast. The most frequent
    codes are still broadcast, so only the few rows for the remaining codes are shuffled.
    """
    provider_keys = [*batch_keys, "Provider"]
    group_keys = [*batch_keys, *_SHARED_GROUP_KEYS]
    parts = [part.filter(_OF_CODE) for part in sums.shares]
    if can_broadcast_totals(totals):
        return [lookup_join(part, F.broadcast(totals), group_keys) for part in parts]
    broadcast_limit = max_broadcast_totals(totals.sparkSession)
    if broadcast_limit == 0:
        return [lookup_join(part, totals, group_keys) for part in parts]
    frequent_totals = F.broadcast(
        materialize(totals.orderBy(F.desc(HAS_CLAIM_ID)).limit(broadcast_limit))
    )
    frequent_parts = [lookup_join(part, frequent_totals, group_keys) for part in parts]
    rare_parts = [
        lookup_join(
            lookup_join(part, frequent_totals, group_keys, "left_anti"),
            totals,
            group_keys,
        )
        for part in parts
    ]
    return [
        sums.reunite([frequent_parts[0], rare_parts[0]], provider_keys),
        *map(DataFrame.union, frequent_parts[1:], rare_parts[1:]),
    ]


def _weighted_totals_sql() -> str:
    """Return a SQL aggregate that sums each measure's group totals, weighted by `members`."""
    high_parts = {
        name: f"rint({name} / {_LOW_PART_MODULUS}) * {_LOW_PART_MODULUS}"
        for name in MEASURES
    }
    sums_sql = ", ".join(
        f"coalesce(sum(members * {high}) + sum(members * ({name} - {high})), 0) / {_FIXED_POINT_SCALE}"
        for name, high in high_parts.items()
    )
    return f"array({sums_sql})"


def _aggregate_group_totals(
    claims: DataFrame, predicate: str, batch_keys: Sequence[str]
) -> DataFrame:
    measures = (HAS_CLAIM_ID, *MEASURES)
    return (
        explode_groupings(
            claims, _SHARED_GROUPINGS, [*batch_keys, "persons", "listings", *measures]
        )
        .filter(predicate)
        .groupBy(*batch_keys, *_SHARED_GROUP_KEYS)
        .agg(*(weighted_claim_sum(name).alias(name) for name in measures))
    )


def _count_group_members(
    parts: Iterable[DataFrame], base_keys: Sequence[str], groupings: Sequence[Grouping]
) -> DataFrame:
    """Count joined claims (`members`) and those with an ID (`counted`) per group and label row."""
    group_sizes = (
        explode_groupings(part, groupings, [*base_keys, "persons", HAS_CLAIM_ID])
        .groupBy(*base_keys, *group_key_columns(groupings))
        .agg(
            F.expr("sum(persons) AS members"),
            F.expr(f"sum(persons * {HAS_CLAIM_ID}) AS counted"),
        )
        for part in parts
    )
    return reduce(DataFrame.union, group_sizes)


def _collect_provider_map(
    groups: DataFrame, provider_keys: Sequence[str], entry_sql: str, name: str
) -> DataFrame:
    return (
        groups.groupBy(*provider_keys, "grouping")
        .agg(F.expr(f"{entry_sql} AS entry"))
        .groupBy(*provider_keys)
        .agg(
            F.expr(f"map_from_entries(collect_list(struct(grouping, entry))) AS {name}")
        )
    )


def _build_feature_blocks(
    numeric_cols: Sequence[str], dummy_names: Sequence[str]
) -> list[tuple[Sequence[str], str]]:
    """Return blocks of feature names, each paired with a SQL array expression for their values.

    Values are computed for a single label row. A provider-level aggregate covers all of the
    provider's label rows (`listings`) and is counted once per joined claim (`_claims`).
    """

    def shared_field_sql(key: str, field: str) -> str:
        return f"coalesce(_shared[{SHARED_KEYS.index(key)}].{field}, 0)"

    def sum_roles_sql(field: str) -> str:
        return (
            "("
            + " + ".join(shared_field_sql(role, field) for role in PHYSICIAN_ROLES)
            + ")"
        )

    def transform_sql(indices: Iterable[int], element_sql: str) -> str:
        return f"transform(array({', '.join(map(str, indices))}), no -> {element_sql})"

    provider_count_spec, patient_count_spec, *key_count_specs = (
        catalog.PROVIDER_KEY_COUNTS
    )
    scalar_exprs = {
        **{name: f"{quoted(name)} / {_FIXED_POINT_SCALE}" for name in numeric_cols},
        "Bene_Age": "age_tenths / 10",
        **{name: f"{name} / {_FIXED_POINT_SCALE}" for name in _DURATION_COLUMNS},
        **{
            name: shared_field_sql(role, "workload")
            for name, (role,), _ in catalog.WORKLOADS
        },
        catalog.TOTAL_WORKLOAD: sum_roles_sql("workload"),
        catalog.FILLED_PHYSICIAN_SLOTS: f"_claims * listings * {sum_roles_sql('filled')}",
        **{
            n: f"_claims * {shared_field_sql(key, 'variety')}"
            for n, key in catalog.DISTINCT_CODES.items()
        },
        catalog.DISTINCT_BIRTH_YEARS: "_claims * birth_years",
        catalog.AGE_SUM: "_claims * listings * age_tenths / 10",
        **{
            name: f"_claims * listings * {source_col} / {_FIXED_POINT_SCALE}"
            for name, source_col in catalog.PROVIDER_SUMS.items()
        },
        provider_count_spec.name: f"_claims * listings * {HAS_CLAIM_ID}",
    }
    group_sums_sql = transform_sql(
        range(1, len(SHARED_KEYS)),
        f"coalesce(_shared[no].sums, array_repeat(0D, {len(MEASURES)}))",
    )
    key_counts_sql = transform_sql(
        (SHARED_KEYS.index(spec.keys[-1]) for spec in key_count_specs),
        "listings * coalesce(_shared[no].repeats, 0)",
    )
    patient_counts_sql = transform_sql(
        range(len(_PATIENT_GROUPINGS)), "listings * coalesce(_patient[no], 0)"
    )
    return [
        (list(scalar_exprs), f"array({', '.join(scalar_exprs.values())})"),
        (
            catalog.names(catalog.SHARED_SUMS),
            f"concat(_patient_totals, flatten({group_sums_sql}))",
        ),
        ([patient_count_spec.name], "array(listings * _revisits)"),
        (catalog.names(key_count_specs), key_counts_sql),
        (catalog.names(catalog.PATIENT_COUNTS), patient_counts_sql),
        (dummy_names, f"array({', '.join(map(quoted, dummy_names))})"),
    ]


def _aggregate_labels(labels: DataFrame) -> DataFrame:
    extra_sums = (
        sum_or_zero(quoted(name)).alias(name)
        for name in get_numeric_input_columns(labels)
    )
    grouped = labels.groupBy("Provider", fraud_flag().alias(LABEL))
    return grouped.agg(F.count("*").alias("_copies"), *extra_sums)


def _scale_by_label_count(
    table: FeatureTable, extra_cols: Sequence[str], provider_keys: Sequence[str]
) -> FeatureTable:
    """Multiply features by the provider's row count for each label and append `extra_cols` sums.

    The rows must already be joined to the output of `_aggregate_labels`.
    """
    extra_sums_sql = ", ".join(f"_claims * {quoted(name)}" for name in extra_cols)
    features_sql = f"concat(transform({FEATURES}, x -> x * _copies), array({extra_sums_sql})) AS {FEATURES}"
    scaled = table.rows.selectExpr(*provider_keys, LABEL, features_sql)
    return replace(table, rows=scaled, names=(*table.names, *extra_cols))
