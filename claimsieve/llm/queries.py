"""Corpus operators with production settings, exposed as functions of `(spark, data_dir)`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsieve.functions.columns import flag
from claimsieve.llm.decontamination import find_leaks
from claimsieve.llm.embedding_dedup import similar_vector_groups
from claimsieve.llm.main_text import extract_main_text, fit_block_classifier
from claimsieve.llm.mixing import MixConfig, mix_report
from claimsieve.llm.repeats import remove_repeats
from claimsieve.llm.simhash import near_duplicate_groups
from claimsieve.llm.subword_bag import SubwordModel
from claimsieve.llm.token_files import read_token_files, write_token_files
from claimsieve.llm.tokenizer import count_tokens, resolve_tokenizer_path
from claimsieve.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity
from claimsieve.llm.url_filter import ALLOW, BLOCK, classify_urls, create_rule_table
from claimsieve.sources.tables import read_table
from claimsieve.storage import scratch_path

SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
COUNTING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
OUTPUT_TOKENIZER, END_ID = "word_bpe_49k.json", 2
MIN_REPEAT_BYTES = 100
MIN_COSINE = 0.93
MIX_CONFIG = MixConfig(weights=(5, 2, 1), share=1.0, max_epochs=3)
URL_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    docs = read_table(spark, data_dir, "documents")
    counts = count_tokens(docs, resolve_tokenizer_path(COUNTING_TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark item count and best match."""
    docs = read_table(spark, data_dir, "documents")
    return find_leaks(docs, read_table(spark, data_dir, "benchmark")).selectExpr(
        "doc_id",
        "contaminated",
        "similarity",
        "size(leaks) AS n_items",
        "get(leaks, 0).item_id AS item_id",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% holdout labels."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_toxicity(docs, toxicity_model(docs, data_dir))
    predicted = flag(F.col("score") >= THRESHOLD).alias("predicted")
    return scores.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier text, with a hash of what remains."""
    deduplicated = remove_repeats(
        read_table(spark, data_dir, "documents"), MIN_REPEAT_BYTES
    )
    return deduplicated.selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and return a per-document summary of the output."""
    return export_tokens(
        read_table(spark, data_dir, "documents"), scratch_path(spark, "tokens")
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, and its group."""
    return similar_vector_groups(read_table(spark, data_dir, "embeddings"), MIN_COSINE)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the mix."""
    return mix_report(read_table(spark, data_dir, "documents"), MIX_CONFIG)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, data_dir, "pages")
    texts = extract_main_text(pages, fit_block_classifier(pages))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, along with the matching rule."""
    return classify_urls(
        read_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


def toxicity_model(docs: DataFrame, data_dir: str) -> SubwordModel:
    """Train a toxicity model on the labelled documents, excluding the holdout set."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity(docs, labels.filter(~_is_held_out()))


def export_tokens(docs: DataFrame, output_dir: str) -> DataFrame:
    """Write token files and read back each document's offset, length and checksum."""
    write_token_files(
        docs, output_dir, resolve_tokenizer_path(OUTPUT_TOKENIZER), END_ID
    )
    stored = read_token_files(docs.sparkSession, output_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
