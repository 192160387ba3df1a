"""Hand-written single-rule models that flag a provider when a measure total exceeds a threshold."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsieve.functions.claims import claim_days, fraud_flag, stay_days
from claimsieve.functions.columns import flag, sum_or_zero
from claimsieve.models.evaluation import count_outcomes
from claimsieve.models.sampling import by_class
from claimsieve.models.store import NoModelError
from claimsieve.models.voting import majority_vote_columns
from claimsieve.operators.ranking import running_sums
from claimsieve.operators.skew import lookup_join
from claimsieve.schema import LABEL
from claimsieve.storage import checkpoint

log = logging.getLogger(__name__)

RULE_MEASURES = (
    "claims",
    "admissions",
    "reimbursed",
    "deductible",
    "claim_days",
    "stay_days",
)

_MAX_BROADCAST_RULES = 10_000


def rule_measures() -> dict[str, Column]:
    """Return the per-claim column expression for each measure."""
    amounts = (F.col("InscClaimAmtReimbursed"), F.col("DeductibleAmtPaid"))
    values = (F.lit(1), F.col("Admitted"), *amounts, claim_days(), stay_days())
    return dict(zip(RULE_MEASURES, values))


def provider_totals(claims_df: DataFrame) -> DataFrame:
    """Sum each measure by billing provider. Also supports streaming DataFrames."""
    sum_exprs = (
        sum_or_zero(value).alias(name) for name, value in rule_measures().items()
    )
    return (
        claims_df.filter(F.col("Provider").isNotNull())
        .groupBy("Provider")
        .agg(*sum_exprs)
    )


@dataclass(frozen=True)
class RuleModels:
    """The valid rules, as rows of `Model`, `Measure` and `Threshold`, and their count."""

    rules: DataFrame
    count: int

    @classmethod
    def usable(cls, rules_df: DataFrame) -> RuleModels:
        """Log and skip rules with a null threshold or unknown measure. Raise if none remain."""
        is_valid = flag(
            F.col("Measure").isin(*RULE_MEASURES) & F.col("Threshold").isNotNull()
        )
        for rule in rules_df.filter(is_valid == 0).toLocalIterator():
            log.warning(
                "Skipping model %s: %s over %s",
                rule.Model,
                rule.Measure,
                rule.Threshold,
            )
        valid_df = rules_df.filter(is_valid == 1).select(
            "Model", "Measure", "Threshold"
        )
        count = valid_df.count()
        if count == 0:
            raise NoModelError("None of the rule models is usable")
        return cls(valid_df, count)

    def flags(self, totals_df: DataFrame, *extra_cols: str) -> DataFrame:
        """Return each model's measure `total` and `flag` for every row of `provider_totals`."""
        map_entries = ", ".join(f"'{name}', {name}" for name in RULE_MEASURES)
        unpivoted_df = totals_df.selectExpr(
            "*", f"explode(map({map_entries})) AS (Measure, total)"
        )
        exceeds_threshold = flag(F.col("total") > F.col("Threshold"))
        if self.count <= _MAX_BROADCAST_RULES:
            joined_df = lookup_join(unpivoted_df, F.broadcast(self.rules), ["Measure"])
        else:
            # The join key has only six values, so salt by provider and replicate the rules.
            num_salts = int(
                totals_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            replicated_df = self.rules.selectExpr(
                "*", f"explode(sequence(0, {num_salts - 1})) AS _salt"
            )
            salted_df = unpivoted_df.withColumn(
                "_salt", F.pmod(F.hash("Provider"), num_salts)
            )
            joined_df = lookup_join(salted_df, replicated_df, ["Measure", "_salt"])
        return joined_df.select(
            "Provider", *extra_cols, "Model", "total", exceeds_threshold.alias("flag")
        )

    def votes(self, totals_df: DataFrame, *extra_cols: str) -> DataFrame:
        """Return each provider's vote count, the models that flag it, and the majority vote."""
        flagged_by = F.collect_list(F.when(F.col("flag") == 1, F.col("Model")))
        return (
            self.flags(totals_df, *extra_cols)
            .groupBy("Provider", *extra_cols)
            .agg(
                F.sum("flag").cast("int").alias("votes"),
                F.array_join(F.sort_array(flagged_by), ",").alias("flagged_by"),
            )
            .withColumns(majority_vote_columns(F.col("votes"), self.count))
        )

    def outcomes(self, totals_df: DataFrame, labels_df: DataFrame) -> DataFrame:
        """Return confusion counts per model. Each label row for a billing provider is one case."""
        flags_df = self.flags(_join_label_counts(totals_df, labels_df), LABEL, "cases")
        counts_df = flags_df.groupBy("Model").agg(
            *count_outcomes(LABEL, "flag", F.col("cases"))
        )
        return self._for_every_model(counts_df)

    def fold_outcomes(
        self, totals_df: DataFrame, labels_df: DataFrame, num_folds: int
    ) -> DataFrame:
        """Return `outcomes` per `fold`, using contiguous stratified folds in provider order."""
        cases_df = checkpoint(_join_label_counts(totals_df, labels_df))
        sizes_df = cases_df.agg(
            *(sum_or_zero(F.when(F.col(LABEL) == c, F.col("cases"))) for c in (0, 1))
        )
        boundaries = zip(
            *(_fold_boundaries(size, num_folds) for size in sizes_df.first())
        )

        # A provider's cases are consecutive, so its count in a fold is the overlap of two ranges.
        case_end = F.col("last")
        case_start = F.col("last") - F.col("cases")
        overlaps = (
            F.least(case_end, by_class(*fold_end))
            - F.greatest(case_start, by_class(*fold_start))
            for fold_start, fold_end in pairwise(boundaries)
        )
        fold_cases_df = (
            running_sums(cases_df, [LABEL], ["Provider"], {"last": F.col("cases")})
            .select("*", F.posexplode(F.array(*overlaps)).alias("fold", "share"))
            .filter(F.col("share") > 0)
        )
        flags_df = self.flags(fold_cases_df, LABEL, "fold", "share")
        counts_df = flags_df.groupBy("Model", "fold").agg(
            *count_outcomes(LABEL, "flag", F.col("share"))
        )
        return self._for_every_model(counts_df)

    def work_list(self, claims_df: DataFrame) -> DataFrame:
        """Rank providers flagged by the majority vote by reimbursement, with a running total."""
        patients_df = claims_df.groupBy("Provider").agg(
            F.count_distinct("BeneID").alias("patients")
        )
        flagged_df = checkpoint(
            self.votes(provider_totals(claims_df), "claims", "reimbursed")
            .filter(F.col("Fraud_Flag") == 1)
            .join(patients_df, "Provider")
            .select("Provider", "votes", "claims", "patients", "reimbursed")
        )
        sum_exprs = {"priority": F.lit(1), "running_reimbursed": F.col("reimbursed")}
        return running_sums(
            flagged_df, [], [F.desc("reimbursed"), "Provider"], sum_exprs
        )

    def _for_every_model(self, counts_df: DataFrame) -> DataFrame:
        return self.rules.select("Model").join(counts_df, "Model", "left").fillna(0)


def _join_label_counts(totals_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    grouped_labels = labels_df.groupBy("Provider", fraud_flag().alias(LABEL))
    return totals_df.join(grouped_labels.agg(F.count("*").alias("cases")), "Provider")


def _fold_boundaries(size: int, num_folds: int) -> list[int]:
    """Return the boundary offsets of contiguous folds, with the larger folds first."""
    return list(
        accumulate(
            (size // num_folds + (i < size % num_folds) for i in range(num_folds)),
            initial=0,
        )
    )
