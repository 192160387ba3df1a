"""Per-stage and end-to-end tests for the corpus pipeline."""

import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from claimsieve.sources.tables import read_table
from claimsieve.storage import materialize
from tests.llm.corpus import to_multiset, make_edge_case_rows, table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def collect_stage_results(spark, docs_df, data_dir):
    stage_dfs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    return [df.collect() for df in stage_dfs]


def ids(rows):
    return to_multiset([row.doc_id] for row in rows)


def test_every_stage_takes_effect_and_preserves_clean_documents(spark, small_dir):
    docs_df = read_table(spark, small_dir, "documents")
    raw, toxicity_filtered, deduplicated, decontaminated, mixed, exported = (
        collect_stage_results(spark, docs_df, small_dir)
    )

    labels_df = read_table(spark, small_dir, "labels")
    non_toxic_ids, toxic_ids = (
        ids(labels_df.filter(F.col("toxic") == label).collect()) for label in (0, 1)
    )
    assert len(toxic_ids & ids(toxicity_filtered)) < 0.3 * len(toxic_ids)
    assert len(non_toxic_ids & ids(toxicity_filtered)) > 0.98 * len(non_toxic_ids)

    assert (
        len({row.text for row in deduplicated})
        == len(deduplicated)
        > 0.8 * len(toxicity_filtered)
    )
    benchmark = read_table(spark, small_dir, "benchmark").collect()
    items = [re.sub(r"\W", "", row.text) for row in benchmark]
    contaminated = [
        row
        for row in deduplicated
        if any(map(re.sub(r"\W", "", row.text).count, items))
    ]
    assert contaminated and ids(decontaminated) == ids(deduplicated) - ids(contaminated)

    assert (
        set(mixed) < set(decontaminated) < set(raw)
        and 1 < max(ids(mixed).values()) <= 3
    )
    word_counts = [
        sum(len(row.text.split()) for row in rows) for rows in (mixed, decontaminated)
    ]
    assert word_counts[0] == pytest.approx(word_counts[1], rel=0.01)
    assert ids(exported) == ids(mixed)
    assert to_multiset(corpus_pipeline.run(spark, small_dir)) == to_multiset(exported)


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(20_000), []], ids=["odd", "empty"]
)
def test_handles_edge_case_and_empty_input(spark, tiny_dir, rows):
    docs_df = table(spark, [(*row, None, None, None) for row in rows], SCHEMA)
    raw, toxicity_filtered, deduplicated, decontaminated, mixed, exported = (
        collect_stage_results(spark, docs_df, tiny_dir)
    )
    assert to_multiset(toxicity_filtered) == to_multiset(raw)
    assert len(deduplicated) == len({(text or "").strip() for _, text in rows})
    assert to_multiset(deduplicated) == to_multiset(decontaminated) and ids(
        exported
    ) == ids(mixed) == ids(decontaminated)
