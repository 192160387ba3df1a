"""Networks of providers connected, directly or transitively, by shared physicians."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.functions.claims import fraud_flag
from claimsieve.functions.columns import sum_or_zero
from claimsieve.operators.components import connected_components
from claimsieve.operators.skew import salted_join
from claimsieve.schema import PHYSICIAN_ROLES
from claimsieve.storage import materialize


def find_provider_networks(claims: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each billing provider's network with its size, total reimbursement and fraud count.

    A network is a connected component, identified by its minimum provider ID. A physician's
    providers are each linked only to the one with the minimum ID (the hub, in column `home`),
    so the edge count stays linear even for a physician who serves a million providers.
    """
    provider_claims = claims.filter(F.col("Provider").isNotNull())
    provider_physicians = materialize(
        provider_claims.select(
            "Provider", F.explode(F.array(*PHYSICIAN_ROLES)).alias("physician")
        )
        .filter(F.col("physician").isNotNull())
        .distinct()
    )
    hubs = provider_physicians.groupBy("physician").agg(F.min("Provider").alias("home"))
    edges = salted_join(provider_physicians, hubs, ["physician"]).select(
        "Provider", "home"
    )
    components = connected_components(edges).withColumnRenamed("node", "Provider")

    # Each physician has exactly one hub, so counting by hub avoids double counting in a network.
    physician_counts = hubs.groupBy(F.col("home").alias("Provider")).agg(
        F.count("*").alias("physicians")
    )
    fraud_flags = labels.groupBy("Provider").agg(F.max(fraud_flag()).alias("fraud"))
    provider_stats = materialize(
        provider_claims.groupBy("Provider")
        .agg(sum_or_zero("InscClaimAmtReimbursed").alias("reimbursed"))
        .join(physician_counts, "Provider", "left")
        .join(fraud_flags, "Provider", "left")
        .join(components, "Provider", "left")
        .withColumn("component", F.coalesce("component", "Provider"))
    )
    network_totals = provider_stats.groupBy("component").agg(
        F.min("Provider").alias("network"),
        F.count("*").alias("network_providers"),
        sum_or_zero("physicians").alias("network_physicians"),
        sum_or_zero("reimbursed").alias("network_reimbursed"),
        sum_or_zero("fraud").alias("network_fraud_providers"),
    )
    provider_components = provider_stats.select("Provider", "component")
    return salted_join(provider_components, network_totals, ["component"]).drop(
        "component"
    )
