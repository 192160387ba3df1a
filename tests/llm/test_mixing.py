"""Tests for water-filling allocation (against hand-computed values and SQL) and source sampling."""

from collections import Counter

import pytest

from claimsieve.llm import queries, sql
from claimsieve.llm.mixing import MixConfig, allocate_targets, mix_report, mix_sources
from claimsieve.sources.tables import read_table
from tests.llm.corpus import to_multiset, make_edge_case_rows, generate_text, table
from tests.support import NO_BROADCAST, assert_same_rows, run_sql, settings

SCHEMA = "doc_id long, text string, source string"
SOURCES = [
    "hot",
    "Zeta",
    "hot",
    None,
    "é",
    "hot",
    "",
    "\N{REPLACEMENT CHARACTER}",
    "🙂",
]


@pytest.fixture(scope="module")
def rows():
    doc_rows = make_edge_case_rows(5_000) + [
        (doc_id, generate_text(doc_id, doc_id % 90)) for doc_id in range(100, 700)
    ]
    rows_with_source = [
        (*row, SOURCES[(row[0] or 0) % len(SOURCES)]) for row in doc_rows
    ]
    return rows_with_source + [(900, "tiny source", "tiny"), (901, None, "wordless")]


@pytest.mark.parametrize(
    "sizes, weights, share, targets",
    [
        ([500, 500], [3, 1], 1, [750, 250]),
        ([10, 120, 870], [1, 1, 1], 1, [30, 360, 610]),
        ([0, 100, 100], [5, 0, 1], 0.5, [0, 0, 100]),
        ([10, 990], [1, 0], 1, [30, 0]),
        ([10, 20], [1, 1], 5, [30, 60]),
    ],
)
def test_allocation_redistributes_excess_within_caps(
    spark, sizes, weights, share, targets
):
    rows = [
        (i, size, float(weight)) for i, (size, weight) in enumerate(zip(sizes, weights))
    ]
    sources_df = spark.createDataFrame(
        rows, "source int, source_size long, weight double"
    )
    allocations = sorted(allocate_targets(sources_df.coalesce(1), share, 3).collect())
    assert [row.target for row in allocations] == pytest.approx(targets)


def test_sampled_source_sizes_are_close_to_targets(spark, small_dir):
    report_df = queries.source_mix(spark, small_dir)
    assert_same_rows(
        report_df.drop("taken", "copies"), run_sql(small_dir, sql.MIX_TARGETS)
    )
    joined_pdf = report_df.join(
        read_table(spark, small_dir, "documents"), "doc_id"
    ).toPandas()
    totals = joined_pdf.groupby("source").agg({"taken": "sum", "target": "first"})
    assert ((totals.taken - totals.target).abs() < 0.05 * totals.target).all()
    assert (
        (joined_pdf.copies - joined_pdf.target / joined_pdf.source_size).abs() < 1
    ).all()
    assert 1 < joined_pdf.copies.max() <= 3


def test_edge_case_rows_match_sql_regardless_of_order_and_join_strategy(
    spark, rows, tmp_path
):
    docs_df = table(spark, rows, SCHEMA)
    docs_df.toArrow().to_pandas(integer_object_nulls=True).to_parquet(
        tmp_path / "documents.parquet"
    )
    report = mix_report(docs_df, queries.MIX_CONFIG).toArrow()
    assert_same_rows(
        report.drop(["taken", "copies"]), run_sql(str(tmp_path), sql.MIX_TARGETS)
    )
    with settings(spark, {**NO_BROADCAST, "spark.claimsieve.hotKeyRows": "100"}):
        assert_same_rows(
            mix_report(table(spark, rows[::-1], SCHEMA), queries.MIX_CONFIG), report
        )


def test_mix_replicates_rows_according_to_report(spark, rows):
    docs_df = table(spark, rows, SCHEMA)
    config = MixConfig({"hot": 1, None: 2, "tiny": 1}, share=0.3)
    copy_counts = Counter()
    for row in mix_report(docs_df, config).collect():
        copy_counts[(row.doc_id,)] += row.copies
    mixed_df = mix_sources(docs_df, config)
    assert mixed_df.columns == docs_df.columns
    assert (
        to_multiset(mixed_df.select("doc_id")) == +copy_counts
        and copy_counts[(900,)] == 3
    )
    assert {row.source for row in mixed_df.collect()} == {"hot", None, "tiny"}
    reseeded_df = mix_sources(docs_df, MixConfig(config.weights, share=0.3, seed=1))
    assert to_multiset(reseeded_df.select("doc_id")) != +copy_counts


def test_empty_input_returns_empty_report(spark):
    assert mix_report(table(spark, [], SCHEMA), queries.MIX_CONFIG).collect() == []


@pytest.mark.parametrize("weights", [[], [1, -1], {"a": -2}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        MixConfig(weights)
