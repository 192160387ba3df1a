"""Five-stage pipeline that converts raw documents into training tokens.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the `labels`
and `benchmark` tables. All but the last return rows of `docs` with all columns preserved. Null and
empty texts pass the filters and count as duplicates of each other. Duplicate rows are reduced to
one, null sources are mixed as a separate source, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimsieve.llm import queries
from claimsieve.llm.decontamination import drop_contaminated
from claimsieve.llm.mixing import mix_sources
from claimsieve.llm.simhash import drop_near_duplicates
from claimsieve.llm.toxicity import drop_toxic
from claimsieve.sources.tables import read_table
from claimsieve.storage import materialize, scratch_path


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop every document it flags."""
    return drop_toxic(docs, queries.toxicity_model(docs, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of every group of SimHash near duplicates."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match each source's target weight."""
    return mix_sources(docs, queries.MIX_CONFIG)


def as_token_files(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the token files, and return each document's position, length and checksum in them."""
    return queries.export_tokens(docs, out_dir or scratch_path(spark, "tokens"))


STAGES = [
    ("toxicity", without_toxic),
    ("simhash_near_dedup", without_near_duplicates),
    ("benchmark_decontamination", without_benchmark_items),
    ("source_mixing", mixed),
    ("token_id_output", as_token_files),
]


def run(spark: SparkSession, sf_dir: str, token_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, materializing intermediate results as Parquet.

    Without a `token_dir`, the token files go to a scratch path that is deleted when Spark exits.
    """
    docs = read_table(spark, sf_dir, "documents")
    *transform_stages, (_, output_stage) = STAGES
    for _, stage in transform_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return output_stage(spark, docs, sf_dir, token_dir)
