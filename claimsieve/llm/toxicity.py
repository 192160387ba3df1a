"""Score documents for toxicity with a bag-of-subwords classifier trained on their labels.

Executors count the subwords in the labelled texts, so training only needs sparse bags of the
selected subwords from a bounded number of rows. Scoring is map-only and requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsieve.functions.columns import or_zero
from claimsieve.llm.arrays import lengths_to_offsets
from claimsieve.llm.documents import as_text
from claimsieve.llm.subword_bag import (
    BUCKET_BITS,
    SubwordBags,
    SubwordModel,
    Vocabulary,
    distinct_subwords,
    train,
)
from claimsieve.llm.tasks import (
    CachedBroadcast,
    limit_partitions,
    map_texts,
    text_chunk_slices,
)
from claimsieve.llm.words import alphabet
from claimsieve.storage import materialize

THRESHOLD = 0.5

# Critical value of the G statistic at p = 0.001.
_CHI2_CRITICAL_VALUE = 10.83

# Minimum effect size. In large samples, even tiny effects such as that of text length make common
# subwords statistically significant.
_MIN_LOG_ODDS_RATIO = 1.0


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters and size limits for training.

    At most `max_rows` labelled documents are sampled by a seeded hash of their id. The most
    informative subwords get embeddings of size `dimensions`. The vocabulary is capped at
    `max_subwords`, and further so that the training bags fit in `max_entries` 8-byte entries.
    """

    max_rows: int = 20_000
    max_subwords: int = 20_000
    max_entries: int = 4_000_000
    dimensions: int = 8
    steps: int = 100
    weight_decay: float = 0.01
    seed: int = 42


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> SubwordModel:
    """Train a classifier on `docs` and `labels`, which has `doc_id` and `toxic` (0 or 1).

    Null labels and labels with no matching document are ignored. Texts are deduplicated, and a text
    is toxic if any of its labels is. Unless both classes are present, the model predicts a constant
    score, which is below `THRESHOLD` unless every example is toxic.
    """
    sampled_labels = (
        labels.filter(F.col("toxic").isin(0, 1))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64(F.lit(settings.seed), "doc_id"))
        .limit(settings.max_rows)
    )
    labelled = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy(as_text("text").alias("text"))
        .agg(F.max("toxic").alias("toxic"))
    )
    examples = materialize(limit_partitions(labelled, settings.max_rows))
    vocabulary = _select_informative_subwords(examples, settings)
    hyperparams = (
        settings.dimensions,
        settings.steps,
        settings.weight_decay,
        settings.seed,
    )
    return train(vocabulary, *_collect_bags(examples, vocabulary), *hyperparams)


def score_toxicity(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Return each row's `doc_id` and `score`, the probability that its full `text` is toxic.

    Null and empty texts score the same as a text with no in-vocabulary subwords. Null ids and
    duplicate rows are preserved, other columns are not read, and empty input returns no rows.
    """
    return docs.select("doc_id", _score(docs, model).alias("score"))


def drop_toxic(
    docs: DataFrame, model: SubwordModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving all columns."""
    return docs.filter(_score(docs, model) < threshold)


def _score(docs: DataFrame, model: SubwordModel) -> Column:
    model_bc = CachedBroadcast(docs.sparkSession, model)
    return map_texts(
        as_text("text"), lambda texts: model_bc.value.score(texts), "double"
    )


def _select_informative_subwords(
    examples: DataFrame, settings: TrainingSettings
) -> Vocabulary:
    """Select the subwords whose document frequency differs most between classes, using a G-test."""
    normalizer_bc = CachedBroadcast(examples.sparkSession, alphabet())

    def count_subwords(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 << BUCKET_BITS, np.int32)
        for rows in (
            batch[part]
            for batch in batches
            for part in text_chunk_slices(batch["text"])
        ):
            row_ids, buckets = distinct_subwords(normalizer_bc.value, rows["text"])
            np.add.at(
                counts,
                rows["toxic"].to_numpy()[row_ids] << BUCKET_BITS | buckets,
                np.int32(1),
            )
        clean, toxic = counts.reshape(2, -1)
        seen = np.flatnonzero(clean | toxic)
        yield pa.record_batch(
            {"bucket": seen, "clean": clean[seen], "toxic": toxic[seen]}
        )

    def log_likelihood(doc_freq: Column, total: int) -> Column:
        return sum(
            or_zero(n * F.log(n / max(total, 1))) for n in (doc_freq, total - doc_freq)
        )

    def log_odds(doc_freq: Column, total: int) -> Column:
        return F.log((doc_freq + 0.5) / (total - doc_freq + 0.5))

    class_counts = examples.selectExpr("count_if(toxic = 0)", "count_if(toxic = 1)")
    num_clean, num_toxic = class_counts.first()
    clean, toxic = F.sum("clean"), F.sum("toxic")
    alt_ll = log_likelihood(clean, num_clean) + log_likelihood(toxic, num_toxic)
    null_ll = log_likelihood(clean + toxic, num_clean + num_toxic)
    effect = F.abs(log_odds(toxic, num_toxic) - log_odds(clean, num_clean))
    evidence = F.when(
        effect >= _MIN_LOG_ODDS_RATIO, 2 * (alt_ll - null_ll) - _CHI2_CRITICAL_VALUE
    )
    by_bucket = examples.mapInArrow(
        count_subwords, "bucket long, clean int, toxic int"
    ).groupBy("bucket")
    scored = by_bucket.agg(evidence.alias("evidence"), (clean + toxic).alias("entries"))
    ranked = (
        scored.filter(F.col("evidence") > 0)
        .orderBy(F.desc("evidence"), "bucket")
        .limit(settings.max_subwords)
        .toArrow()
    )
    selected = ranked.filter(
        np.cumsum(ranked["entries"]) <= settings.max_entries
    ).sort_by("bucket")
    return Vocabulary(
        alphabet(), selected["bucket"].to_numpy(), selected["evidence"].to_numpy()
    )


def _collect_bags(
    examples: DataFrame, vocabulary: Vocabulary
) -> tuple[SubwordBags, np.ndarray]:
    """Collect subword bags and labels to the driver, in an order independent of partitioning."""
    vocabulary_bc = CachedBroadcast(examples.sparkSession, vocabulary)

    def encode_bags(texts: pa.Array) -> pa.Array:
        sizes, subwords, weights = vocabulary_bc.value.bags(texts)
        entries = pa.StructArray.from_arrays([subwords, weights], ["subword", "share"])
        return pa.ListArray.from_arrays(
            lengths_to_offsets(sizes).astype(np.int32), entries
        )

    bag = map_texts(
        F.col("text"), encode_bags, "array<struct<subword: int, share: float>>"
    )
    rows = examples.select(
        bag.alias("bag"), "toxic", F.xxhash64("text").alias("digest")
    )
    rows = rows.toArrow().sort_by("digest")
    bags = rows["bag"].combine_chunks()
    columns = (bags.value_lengths(), *bags.flatten().flatten())
    return (
        SubwordBags(*(column.to_numpy() for column in columns)),
        rows["toxic"].to_numpy(),
    )
