"""Tests for seed matching and alignment, using brute-force references and synthetic leaks."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimsieve.llm import queries
from claimsieve.llm.alignment import align, score_bounds
from claimsieve.llm.decontamination import drop_contaminated, find_leaks
from claimsieve.llm.words import alphabet
from claimsieve.sources.tables import read_table
from tests.llm.corpus import (
    to_multiset,
    create_documents_df,
    replace_every_nth_word,
    make_edge_case_rows,
    generate_text,
    table,
)

SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=14)
TEMPLATE = "Answer the following question with one word"
BENCHMARK_ITEMS = {
    1: generate_text("item", 30),
    2: generate_text("long item", 400),
    3: "to be or not to be",
    4: "次の文を読んで正しい答えを一つ選びなさい",
    **{
        item_id: f"{TEMPLATE} {generate_text(item_id, 25)}" for item_id in range(10, 40)
    },
}
EDGE_CASE_ITEMS = [
    (50, None),
    (51, ""),
    (52, "Two WORDS"),
    (53, BENCHMARK_ITEMS[1]),
    (None, generate_text("unnamed", 20)),
]


def smith_waterman(pattern, text):
    best_score, prev_row = 0, [0] * (len(text) + 1)
    for pattern_word in pattern:
        row = [0]
        for i, text_word in enumerate(text):
            diagonal = prev_row[i] + (2 if pattern_word == text_word else -1)
            row.append(max(0, diagonal, prev_row[i + 1] - 1, row[i] - 1))
        best_score, prev_row = max(best_score, *row), row
    return best_score


def tokenize_words(text):
    return re.findall(r"[^\W_]+", text.lower())


def embed_in_filler_text(passage):
    return f"{generate_text(passage, 40)} {passage} {generate_text(passage[::-1], 40)}"


def create_items_df(spark, rows):
    return table(spark, rows, "item_id long, text string")


@pytest.fixture(scope="module")
def planted():
    """Map each synthetic text to the ids of the benchmark items it contains."""
    words = BENCHMARK_ITEMS[1].split()
    variants = [
        BENCHMARK_ITEMS[1],
        BENCHMARK_ITEMS[1].replace("a", "A").replace(" ", " — "),
        replace_every_nth_word(BENCHMARK_ITEMS[1], 5),
    ]
    variants += [
        " ".join(words[:12] + ["by", "the", "way"] + words[14:]),
        " ".join(words[8:]),
    ]
    cases = {embed_in_filler_text(variant): [1] for variant in variants}
    cases |= {
        embed_in_filler_text(" ".join(BENCHMARK_ITEMS[2].split()[150:210])): [2],
        f"前置き。{BENCHMARK_ITEMS[4]}。以上": [4],
    }
    cases |= {
        embed_in_filler_text("To be, or not to be?"): [3],
        f"{BENCHMARK_ITEMS[11]}\n{BENCHMARK_ITEMS[10]}": [10, 11],
    }
    cases |= {
        embed_in_filler_text(generate_text("unnamed", 20)): [None],
        "to be or to not " * 30_000: [],
    }
    clean_texts = [
        " ".join(words[:8]),
        " ".join(sorted(words)),
        TEMPLATE,
        "to be or not",
    ]
    return cases | {embed_in_filler_text(text): [] for text in clean_texts}


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(SEQUENCES, SEQUENCES), min_size=1, max_size=5))
def test_alignment_matches_reference_smith_waterman(pairs):
    patterns = np.array([pattern + [-2] * (14 - len(pattern)) for pattern, _ in pairs])
    words = np.concatenate([text for _, text in pairs])
    offsets = np.cumsum([0, *(len(text) for _, text in pairs)])
    alignments = zip(*align(patterns, words, offsets[:-1], offsets[1:]))
    for (pattern, text), (score, start, stop) in zip(pairs, alignments):
        assert score == smith_waterman(pattern, text)
        assert score == smith_waterman(pattern, words[start:stop])
    for pair, upper_bound in zip(
        pairs, score_bounds(patterns, words, offsets[:-1], offsets[1:])
    ):
        assert upper_bound >= smith_waterman(*pair)


def test_tokenization_ignores_case_and_punctuation_and_splits_ideographs():
    texts = ["Él, él… “ÉL”", "", "x2 漢字ab", "!"]
    words = alphabet().words(pa.array(texts))
    assert words.offsets.tolist() == [0, 3, 3, 7, 7]
    spans = zip(words.starts[3:], words.ends[3:])
    assert [texts[2][start:end] for start, end in spans] == ["x2", "漢", "字", "ab"]
    assert len(set(words.hashes[:3])) == 1 and len(set(words.hashes)) == 5


@pytest.mark.parametrize("block_bytes", [1 << 20, 4_000])
def test_detects_injected_leaks_without_false_positives(spark, planted, block_bytes):
    rows = make_edge_case_rows(20_000) + list(enumerate(planted, 100))
    items_df = create_items_df(spark, [*BENCHMARK_ITEMS.items(), *EDGE_CASE_ITEMS])
    results = find_leaks(
        create_documents_df(spark, rows), items_df, block_bytes=block_bytes
    ).collect()
    actual = (
        (r.doc_id, r.contaminated, *sorted(leak.item_id for leak in r.leaks))
        for r in results
    )
    expected = (
        (doc_id, bool(planted.get(text)), *planted.get(text, []))
        for doc_id, text in set(rows)
    )
    assert to_multiset(actual) == to_multiset(expected)

    item_words = tokenize_words(BENCHMARK_ITEMS[1])
    texts_by_id = dict(rows)
    for row in (row for row in results if row.doc_id in range(100, 105)):
        matched_text = texts_by_id[row.doc_id][row.leaks[0].start : row.leaks[0].end]
        for text in (texts_by_id[row.doc_id], matched_text):
            assert row.similarity == smith_waterman(
                item_words, tokenize_words(text)
            ) / (2 * len(item_words))


@pytest.mark.parametrize("block_bytes", [1 << 20, 100])
def test_drops_contaminated_documents_when_most_contain_the_same_item(
    spark, block_bytes
):
    clean_rows = make_edge_case_rows(100)
    contaminated_rows = [
        (doc_id, f"{generate_text(doc_id, 5)} {BENCHMARK_ITEMS[1]}")
        for doc_id in range(100, 900)
    ]
    docs_df = create_documents_df(
        spark,
        [
            *clean_rows,
            *contaminated_rows,
            (None, BENCHMARK_ITEMS[1]),
            (50, BENCHMARK_ITEMS[1]),
            (50, BENCHMARK_ITEMS[1]),
        ],
    )
    clean_df = drop_contaminated(
        docs_df,
        create_items_df(spark, [(1, BENCHMARK_ITEMS[1])]),
        block_bytes=block_bytes,
    )
    assert clean_df.columns == docs_df.columns
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(clean_rows)


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_leaks(
            create_documents_df(spark, []),
            create_items_df(spark, [(1, BENCHMARK_ITEMS[1])]),
        ).collect()
        == []
    )
    leaks_df = find_leaks(
        create_documents_df(spark, [(1, BENCHMARK_ITEMS[1]), (2, None)]),
        create_items_df(spark, []),
    )
    assert sorted(map(tuple, leaks_df.collect())) == [
        (1, False, 0.0, []),
        (2, False, 0.0, []),
    ]


def test_flags_exactly_the_sample_documents_containing_benchmark_items(
    spark, small_dir
):
    def read_normalized_texts(table_name):
        rows = read_table(spark, small_dir, table_name).collect()
        return {row[0]: " ".join(tokenize_words(row.text)) for row in rows}

    items = read_normalized_texts("benchmark").values()
    expected_ids = {
        doc_id
        for doc_id, text in read_normalized_texts("documents").items()
        if any(item in text for item in items)
    }
    flagged_rows = (
        queries.benchmark_leaks(spark, small_dir).filter("contaminated").collect()
    )
    assert expected_ids and {row.doc_id for row in flagged_rows} == expected_ids


def get_leak_similarities(spark, texts, items, **options):
    """Return the similarities reported by `find_leaks`, keyed by (text index, item index)."""
    docs_df = create_documents_df(spark, list(enumerate(texts)))
    items_df = create_items_df(spark, list(enumerate(items)))
    rows = find_leaks(docs_df, items_df, **options).collect()
    return {
        (row.doc_id, leak.item_id): leak.similarity
        for row in rows
        for leak in row.leaks
    }


def reference_similarity(item, text):
    return smith_waterman(tokenize_words(item), tokenize_words(text)) / (
        2 * len(tokenize_words(item))
    )


@pytest.mark.parametrize("count", [16, 17, 3_000])
def test_detects_all_items_differing_by_one_word(spark, count):
    # Synthetic benchmark items from one template, plus a near duplicate of them.
    words = [f"word{i}" for i in range(40)]
    *items, near_duplicate = (
        " ".join([*words[:20], str(n), *words[21:]]) for n in range(count + 1)
    )
    similarities = get_leak_similarities(
        spark, [embed_in_filler_text(near_duplicate)], items
    )
    expected = reference_similarity(items[0], near_duplicate)
    assert len(similarities) == count
    assert similarities == {(0, item_id): expected for item_id in range(count)}


@pytest.mark.parametrize("repeats", [1, 20_000])
def test_detects_near_duplicate_regardless_of_word_frequency(spark, repeats):
    # Synthetic example: "one of the" is the only trigram that the edits leave intact.
    item = "a1 a2 a3 a4 a5 a6 one of the b1 b2 b3 b4 b5 b6"
    near_duplicate = "a1 a2 xx a4 a5 xx one of the xx b2 b3 xx b5 b6"
    similarities = get_leak_similarities(
        spark, [near_duplicate, "the of one " * repeats], [item]
    )
    assert similarities == {(0, 0): reference_similarity(item, near_duplicate)}


@pytest.mark.parametrize("size", [59, 200])
def test_detects_long_passage_covering_less_than_half_of_item(spark, size):
    words = [f"word{i}" for i in range(size)]
    texts = [
        embed_in_filler_text(" ".join(words[25 : 25 + length]))
        for length in (12, 13, 29)
    ]
    chunk_size = min(size, 64)
    assert get_leak_similarities(spark, texts, [" ".join(words)]) == {
        (1, 0): 13 / chunk_size,
        (2, 0): 29 / chunk_size,
    }


@pytest.mark.parametrize("block_bytes", [1 << 20, 1_500])
def test_shared_instructions_do_not_count_towards_passage_length(spark, block_bytes):
    # The instructions and questions are synthetic.
    instructions = [f"rule{i}" for i in range(16)]
    items = [
        [*instructions, *(f"q{item_id}w{i}" for i in range(48))]
        for item_id in range(12)
    ]
    texts = [
        embed_in_filler_text(" ".join(items[3][: 16 + num_question_words]))
        for num_question_words in (0, 12, 13)
    ]
    similarities = get_leak_similarities(
        spark, texts, map(" ".join, items), block_bytes=block_bytes
    )
    assert similarities == {(2, 3): 29 / 64}
