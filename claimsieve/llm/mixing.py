"""Mix sources to target weights, with a cap on how often any document is repeated.

Targets are allocated by capped water-filling: sources that would exceed the maximum number of
epochs are clamped, and the excess is redistributed by weight until none exceeds its cap. Each
document is included once per full epoch, and a seeded sample covers the fractional epoch.

Documents are never sorted. The sampling plan uses aggregated sizes and has one row per source.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsieve.functions.columns import (
    flag,
    literal_array,
    or_zero,
    divide_or_zero,
    sum_or_zero,
)
from claimsieve.llm.tasks import limit_partitions
from claimsieve.operators.ranking import running_sums
from claimsieve.operators.skew import lookup_join, salted_join
from claimsieve.storage import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Low bits of the sampling hash (`draw`) ignored by each cutoff search pass: coarse, then exact.
_IGNORED_BITS = (48, 0)


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of `share` times the corpus word count, capped at `max_epochs` epochs.

    `weights` maps source names to weights, and unlisted sources get 0. A sequence is instead
    assigned round-robin to the sources in code point order, nulls last.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 42

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.share, self.max_epochs) < 0:
            raise ValueError(
                "A recipe needs weights, and none of its numbers may be negative"
            )


def mix_report(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's `doc_id`, `size`, `source_size`, `target`, words `taken` and `copies`.

    Sizes count words separated by ASCII whitespace; null or empty text has size 0. Documents are
    never split, so a source can miss its target by up to half a document. If the caps sum to less
    than the requested share, every weighted source stops at its cap. Null is treated as its own
    source. Duplicate rows are counted separately but share a sampling hash. Other columns are
    ignored, empty input returns no rows, and the result is independent of row order and
    partitioning.
    """
    doc_sizes = _compute_doc_sizes(docs, config)
    planned = salted_join(
        doc_sizes, _build_sampling_plan(doc_sizes, config), ["source"]
    ).withColumn("copies", _copies())
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return planned.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed corpus: each full input row, repeated `copies` times (see `mix_report`)."""
    doc_sizes = _compute_doc_sizes(docs, config)
    rows = docs.select(*_build_sampling_columns(config), F.struct("*").alias("row"))
    planned = salted_join(
        rows, _build_sampling_plan(doc_sizes, config), ["source"], sample_from=doc_sizes
    )
    repeats = F.explode(F.array_repeat(F.lit(0), _copies().cast("int")))
    return planned.select("row", repeats).select("row.*")


def allocate_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add a `target` column, computed from `source_size` and `weight` by capped water-filling."""
    cap = F.col("source_size") * max_epochs
    weight = F.col("weight")
    budget = share * sources.agg(sum_or_zero("source_size")).first()[0]
    level = 0.0
    while True:
        clamped = weight * level > cap
        sums = sources.agg(
            sum_or_zero(F.when(clamped, cap)), sum_or_zero(F.when(~clamped, weight))
        )
        allocated, unclamped_weight = sums.first()
        if not unclamped_weight or (budget - allocated) / unclamped_weight <= level:
            return sources.withColumn(
                "target", F.least(weight * level, cap.cast("double"))
            )
        level = (budget - allocated) / unclamped_weight


def _build_sampling_columns(config: MixConfig) -> list[Column]:
    sampling_hash = F.xxhash64(F.lit(config.seed), "doc_id", "text")
    return [F.col("source").cast("string"), sampling_hash.alias("draw")]


def _compute_doc_sizes(docs: DataFrame, config: MixConfig) -> DataFrame:
    size = or_zero(F.regexp_count("text", F.lit(_WORD_PATTERN))).cast("long")
    return materialize(
        docs.select("doc_id", *_build_sampling_columns(config), size.alias("size"))
    )


def _copies() -> Column:
    sampling_hash = F.col("draw")
    return F.col("epochs") + flag(
        (sampling_hash < F.col("cutoff")) | (sampling_hash == F.col("closing_draw"))
    )


def _with_source_weights(
    sources: DataFrame, weights: Mapping | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [(name, float(weight)) for name, weight in weights.items()]
        weight_lookup = sources.sparkSession.createDataFrame(
            rows, "source string, weight double"
        )
        return lookup_join(sources, weight_lookup, ["source"], "left").fillna(
            {"weight": 0.0}
        )
    numbered = running_sums(
        sources, [], [F.asc_nulls_last("source")], {"number": F.lit(1)}
    )
    index = ((F.col("number") - 1) % len(weights)).cast("int")
    return numbered.withColumn(
        "weight", literal_array([*map(float, weights)])[index]
    ).drop("number")


def _build_sampling_plan(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's full `epochs` and the sampling hashes that get one extra copy.

    Extra copies go to all hashes below `cutoff`, the first hash that would exceed the target, and
    to `closing_draw`, the hash of the document whose size is closest to the remaining gap.
    """
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    num_sources = doc_sizes.agg(F.approx_count_distinct("source")).first()[0]

    def checkpoint(per_source: DataFrame) -> DataFrame:
        return materialize(limit_partitions(per_source, num_sources))

    sources = checkpoint(_with_source_weights(checkpoint(sources), config.weights))
    epochs = F.floor(divide_or_zero("target", "source_size"))
    sources = allocate_targets(sources, config.share, config.max_epochs).withColumn(
        "epochs", epochs
    )
    full_range = [f"{-(2**63)}L AS cutoff", f"{2**63 - 1}L AS limit"]
    gaps = sources.selectExpr(
        "source", "target - epochs * source_size AS gap", *full_range
    )
    gaps = gaps.filter(F.col("gap") > 0)
    for ignored_bits in _IGNORED_BITS:
        gaps = checkpoint(_narrow_cutoff_range(doc_sizes, gaps, ignored_bits))

    error = F.abs(F.col("gap") - F.col("size"))
    reduces_gap = (F.col("draw") >= F.col("cutoff")) & (error < F.col("gap"))
    best_fit = F.min(F.when(reduces_gap, F.struct(error, "draw")))["draw"].alias(
        "closing_draw"
    )
    cutoffs = (
        salted_join(doc_sizes, gaps, ["source"])
        .groupBy("source", "cutoff", "gap")
        .agg(best_fit)
    )

    # Duplicate rows share a sampling hash, so their combined size may be too large for the gap.
    size = sum_or_zero(F.when(F.col("draw") == F.col("closing_draw"), F.col("size")))
    validated_fit = F.when(size < 2 * F.max("gap"), F.max("closing_draw")).alias(
        "closing_draw"
    )
    cutoffs = salted_join(doc_sizes, checkpoint(cutoffs), ["source"]).groupBy(
        "source", "cutoff"
    )
    return checkpoint(
        lookup_join(sources, checkpoint(cutoffs.agg(validated_fit)), ["source"], "left")
    )


def _narrow_cutoff_range(
    doc_sizes: DataFrame, gaps: DataFrame, ignored_bits: int
) -> DataFrame:
    """Narrow each source's `[cutoff, limit]` to the hash bucket where running size passes `gap`."""
    bucket = F.shiftleft(F.shiftright("draw", ignored_bits), ignored_bits).alias("cell")
    running_size = F.sum("size").over(Window.partitionBy("source").orderBy("cell"))
    return (
        salted_join(doc_sizes, gaps, ["source"])
        .filter(F.col("draw").between(F.col("cutoff"), F.col("limit")))
        .groupBy("source", "gap", bucket)
        .agg(F.sum("size").alias("size"))
        .withColumn("gap", F.col("gap") - (running_size - F.col("size")))
        .filter((F.col("gap") >= 0) & (F.col("gap") < F.col("size")))
        .selectExpr(
            "source", "gap", "cell AS cutoff", f"cell + {2**ignored_bits - 1} AS limit"
        )
    )
