"""Tests for Burrows-Wheeler transform merging and substring deduplication, against brute force."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimsieve.llm import queries, repeats
from claimsieve.llm.anchors import find_passages
from claimsieve.llm.burrows_wheeler import build_bwt, merge_bwt
from claimsieve.llm.documents import DOC_KEY, key_columns
from claimsieve.llm.repeats import remove_repeats
from claimsieve.sources.tables import read_table
from tests.llm.corpus import (
    to_multiset,
    create_documents_df,
    replace_every_nth_word,
    make_edge_case_rows,
    generate_text,
)

BYTE_STRINGS = st.lists(st.sampled_from(b"\x00ab\xff"), max_size=40).map(bytes)


def brute_force_remove_repeats(ordered_rows, window):
    """Map each distinct row to its id, size in bytes, removed spans and remaining bytes."""
    seen, results = set(), {}
    for doc_id, text in ordered_rows:
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans = tuple(match.span() for match in re.finditer(b"\1+", duplicate_mask))
        remaining_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id, text] = (doc_id, len(data), spans, remaining_bytes)
    return results


def assert_matches_brute_force(spark, rows, window, **options):
    docs_df = create_documents_df(spark, rows)
    ordered_df = (
        docs_df.select("doc_id", "text", *key_columns())
        .distinct()
        .orderBy(*DOC_KEY)
        .drop(*DOC_KEY)
    )
    expected = brute_force_remove_repeats(ordered_df.collect(), window)
    results = remove_repeats(docs_df, window, **options).collect()
    actual = (
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept))
        for r in results
    )
    assert to_multiset(actual) == to_multiset(expected[row] for row in rows)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(BYTE_STRINGS, min_size=1, max_size=4), min_size=1),
    st.integers(1, 45),
)
def test_merge_bwt_sorts_all_suffixes_and_computes_lcp(shards, depth):
    strings = [string for shard in shards for string in shard]
    sizes = [np.array([*map(len, values)]) for values in (strings, shards)]
    merged = merge_bwt(
        build_bwt(np.frombuffer(b"".join(strings), np.uint8), *sizes), depth
    )
    assert to_multiset(zip(merged.strings, merged.lengths)) == to_multiset(
        (i, size) for i, string in enumerate(strings) for size in range(len(string) + 1)
    )
    prefixes = [
        strings[i][len(strings[i]) - size :][:depth] for i, size in zip(*merged[:2])
    ]
    assert prefixes == sorted(prefixes)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert merged.common_prefixes.tolist() == expected_lcp


@pytest.mark.parametrize(
    "window, anchor_bytes", [(1, 1), (9, 3), (30, 9), (30, 30), (100, 32)]
)
def test_passages_cover_every_window_once_and_equal_windows_share_an_anchor(
    window, anchor_bytes
):
    texts = [
        "",
        generate_text(1, 6_000),
        "ab" * 300,
        generate_text(1, 6_000)[7:],
        "short",
        generate_text(2, 5) * 9,
    ]
    texts = [text.encode() for text in texts]
    anchor_by_window, positions = {}, []
    for anchor, text_index, start, count, is_periodic in zip(
        *find_passages(pa.array(texts), window, anchor_bytes)
    ):
        windows = [
            texts[text_index][offset : offset + window]
            for offset in range(start, start + count)
        ]
        assert all(
            anchor_by_window.setdefault(content, anchor) == anchor
            for content in windows
        )
        assert is_periodic or len(set(windows)) == count
        positions += [(text_index, offset) for offset in range(start, start + count)]
    assert positions == [
        (i, offset)
        for i, text in enumerate(texts)
        for offset in range(len(text) - window + 1)
    ]


def test_edge_case_rows_match_brute_force(spark):
    passage = generate_text("passage", 80)
    ascii_text = passage.encode("ascii", "ignore").decode()
    texts = [
        f"{generate_text(1, 30)} {passage} {generate_text(2, 30)} {passage}",
        replace_every_nth_word(passage, 30),
        passage,
    ]
    texts += [
        "a" * 100,
        "a" * 101,
        "é" * 5_000,
        "abc" * 34,
        "xyz" * 35,
        f"<{ascii_text[:100]}>",
    ]
    texts += [
        f"({ascii_text[:99]})",
        f"[{ascii_text[:100]}]",
        ascii_text[:50],
        ascii_text[50:100],
        2 * ascii_text[:100],
    ]
    assert_matches_brute_force(
        spark, make_edge_case_rows(60_000) + list(enumerate(texts, 100)), 100
    )


def test_short_windows_over_binary_alphabet_match_brute_force(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choices("ab", k=rng.randrange(90))) for _ in range(150)]
    assert_matches_brute_force(
        spark, list(enumerate(texts))[::-1], 14, bucket_bytes=2_000
    )


def test_frequent_line_is_spread_across_buckets_to_avoid_skew(spark, monkeypatch):
    bytes_per_anchor = []
    original_runs = repeats._original_runs

    def spy_original_runs(passages_df, *args):
        bytes_per_anchor.extend(
            num_bytes
            for _, num_bytes in passages_df.groupBy("anchor").sum("length").collect()
        )
        return original_runs(passages_df, *args)

    monkeypatch.setattr(repeats, "_original_runs", spy_original_runs)
    shared_line = generate_text("line", 22)
    rows = [
        (n, f"{generate_text(n, 15)} {shared_line} {generate_text(-n, 15)}")
        for n in range(1, 300)
    ]
    assert_matches_brute_force(spark, rows, 100, bucket_bytes=8_000)
    assert max(bytes_per_anchor) <= 8_000


def test_sample_documents_match_brute_force(spark, tiny_dir):
    rows = sorted(
        read_table(spark, tiny_dir, "documents").select("doc_id", "text").collect()
    )
    assert to_multiset(queries.repeated_spans(spark, tiny_dir)) == to_multiset(
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, size, spans, remaining_bytes in brute_force_remove_repeats(
            rows, 100
        ).values()
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "nothing repeats"), (2, generate_text(2, 50))]]
)
def test_input_without_repeats_is_unchanged(spark, rows):
    assert_matches_brute_force(spark, rows, 100)
