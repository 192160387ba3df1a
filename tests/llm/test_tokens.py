"""Tests for token counts and token files, using the tokenizers library and round trips."""

import json
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from claimsieve.llm import queries
from claimsieve.llm.addressable_codes import AddressableCodes, encode
from claimsieve.llm.token_files import (
    TokenFile,
    read_token_files,
    read_tokens_at,
    write_token_files,
)
from claimsieve.llm.tokenizer import (
    LookupTierConfig,
    TwoTierEncoder,
    count_tokens,
    resolve_tokenizer_path,
)
from claimsieve.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)

COUNTING = queries.COUNTING_TOKENIZER
OUTPUT = queries.OUTPUT_TOKENIZER
FRAGMENTS = [
    *"".join(filter(None, EDGE_CASE_TEXTS[:12])),
    "<|endoftext|>",
    "'ll",
    " the",
    "\n\n",
]
ANY_FRAGMENT = st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")


def reference_token_ids(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(
    "name, add_space", [(COUNTING, False), (COUNTING, True), (OUTPUT, None)]
)
def test_two_tier_encoder_matches_reference_tokenizer(name, add_space):
    tokenizer_config = json.loads(Path(resolve_tokenizer_path(name)).read_text("utf-8"))
    if add_space:
        tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer = Tokenizer.from_str(json.dumps(tokenizer_config))
    frequent_pieces = pa.array([" the", ".", "'ll"])
    encoder = TwoTierEncoder(
        tokenizer.to_str(),
        frequent_pieces,
        LookupTierConfig(cached_pieces=50),
        keep_ids=True,
    )

    @settings(max_examples=400, deadline=None)
    @given(st.lists(st.lists(ANY_FRAGMENT), min_size=1))
    def assert_matches_reference(fragments):
        texts = ["".join(parts) for parts in fragments]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        lengths, ids = encoder.encode(pa.array(texts))
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])
        ] == expected

    assert_matches_reference()


@pytest.mark.parametrize("tiers", [LookupTierConfig(), LookupTierConfig(20, 5, 100)])
def test_counts_match_reference_tokenizer_on_edge_case_rows(spark, tiers):
    rows = make_edge_case_rows()
    token_ids = reference_token_ids(COUNTING, (text for _, text in rows))
    expected = [
        (doc_id, len((text or "").encode()), len(ids))
        for (doc_id, text), ids in zip(rows, token_ids)
    ]
    assert to_multiset(
        count_tokens(
            create_documents_df(spark, rows), resolve_tokenizer_path(COUNTING), tiers
        )
    ) == to_multiset(expected)


def test_counts_sample_document_tokens_without_a_shuffle(spark, tiny_dir):
    texts_by_id = dict(
        read_table(spark, tiny_dir, "documents").select("doc_id", "text").collect()
    )
    expected = dict(
        zip(texts_by_id, map(len, reference_token_ids(COUNTING, texts_by_id.values())))
    )
    counts_df = queries.token_counts(spark, tiny_dir)
    assert "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()
    assert to_multiset(counts_df.drop("n_bytes")) == to_multiset(
        (doc_id, n, n > 1024) for doc_id, n in expected.items()
    )


@settings(deadline=None)
@given(st.integers(0, 3_000), st.integers(0, 32), st.integers(0, 2**32))
def test_addressable_codes_round_trip_with_random_access(count, bits, seed):
    rng = np.random.default_rng(seed)
    values = rng.integers(0, 1 << bits, count) >> rng.integers(0, bits + 1, count)
    codes = AddressableCodes(encode(values))
    positions = rng.permutation(count)
    start, stop = sorted(rng.integers(0, count + 1, 2))
    assert codes.take(positions).tolist() == values[positions].tolist()
    assert codes.between(start, stop).tolist() == values[start:stop].tolist()
    with pytest.raises(IndexError):
        codes.take([count])


def test_encoding_compresses_small_ids():
    values = np.minimum(np.random.default_rng(0).zipf(1.3, 50_000), 49_407)
    encoded = encode(values)
    assert len(AddressableCodes(encoded).widths) > 1
    assert len(encoded) < 0.5 * values.astype(np.uint16).nbytes


def test_token_files_store_edge_case_rows_in_order_and_support_random_access(
    spark, tmp_path
):
    rows = make_edge_case_rows(30_000) + [
        (doc_id, generate_text(doc_id, 40)) for doc_id in range(100, 300)
    ]
    output_dir = str(tmp_path / "with space")
    manifest_df = write_token_files(
        create_documents_df(spark, rows),
        output_dir,
        resolve_tokenizer_path(OUTPUT),
        2,
        1_500,
    )
    assert manifest_df.count() > 10
    # Simulate a partial file left behind by a failed task attempt.
    (Path(output_dir) / "tokens-00000000-000000-lost.dac").write_bytes(b"half a file")

    stored_rows = read_token_files(spark, output_dir).orderBy("start").collect()
    token_ids = [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows]
    expected_token_ids = reference_token_ids(OUTPUT, (text for _, text in rows))
    assert to_multiset(
        (row.doc_id, *ids) for row, ids in zip(stored_rows, token_ids)
    ) == to_multiset(
        (doc_id, *ids, 2) for (doc_id, _), ids in zip(rows, expected_token_ids)
    )
    sort_keys = [(row.doc_id is None, row.doc_id or 0) for row in stored_rows]
    assert sort_keys == sorted(sort_keys)
    assert [row.start + row.n_tokens for row in stored_rows] == np.cumsum(
        [*map(len, token_ids)]
    ).tolist()

    token_stream = np.concatenate(token_ids).tolist()
    positions_df = spark.range(-37, len(token_stream) + 100, 37).toDF("position")
    assert dict(read_tokens_at(positions_df, output_dir).collect()) == dict(
        list(enumerate(token_stream))[::37]
    )
    first_file = TokenFile(f"{output_dir}/{manifest_df.orderBy('start').first().file}")
    assert first_file.tokens.take([999, 3]).tolist() == [
        token_stream[999],
        token_stream[3],
    ]
    with pytest.raises(ValueError, match="not a token file"):
        TokenFile(f"{output_dir}/tokens-00000000-000000-lost.dac")


def test_sample_documents_round_trip_with_matching_checksums(spark, tiny_dir):
    rows = sorted(
        read_table(spark, tiny_dir, "documents").select("doc_id", "text").collect()
    )
    expected, offset = [], 0
    for row, ids in zip(rows, reference_token_ids(OUTPUT, (row.text for row in rows))):
        expected.append(
            (row.doc_id, offset, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4")))
        )
        offset += len(ids) + 1
    assert to_multiset(queries.token_id_files(spark, tiny_dir)) == to_multiset(expected)


def test_empty_input_returns_no_tokens(spark, tmp_path):
    assert (
        count_tokens(
            create_documents_df(spark, []), resolve_tokenizer_path(COUNTING)
        ).collect()
        == []
    )
    assert (
        queries.export_tokens(create_documents_df(spark, []), str(tmp_path)).collect()
        == []
    )
