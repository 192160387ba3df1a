"""Tests for SimHash, vantage-point tree search and connected components, against brute force."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from claimsieve.llm.components import with_components, with_component_id
from claimsieve.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from claimsieve.llm.vantage_tree import ShardTree, find_close_pairs
from tests.llm.corpus import (
    to_multiset,
    create_documents_df,
    replace_every_nth_word,
    find_connected_components,
    make_edge_case_rows,
    generate_text,
    min_non_null_id,
)
from tests.support import NO_BROADCAST, settings

NO_BROADCAST_OR_COALESCE = {
    **NO_BROADCAST,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_pairs(points, max_distance):
    is_close = np.triu(np.bitwise_count(points[:, None] ^ points) <= max_distance, 1)
    return set(map(tuple, np.argwhere(is_close).tolist()))


def make_clustered_points(count):
    """Generate random 64-bit points, chains of near neighbors and one dense cluster."""
    rng = random.Random(1)
    points = [rng.getrandbits(64) for _ in range(count)]
    for _ in range(count // 2):
        bit_flips = {1 << rng.randrange(64) for _ in range(rng.randint(1, 3))}
        points.append(rng.choice(points) ^ sum(bit_flips))
    points += [points[0] ^ rng.getrandbits(14) for _ in range(count // 3)]
    return np.array(list(set(points)), np.uint64)


@pytest.fixture(scope="module")
def rows():
    base_texts = [generate_text(seed, 900) for seed in range(6)]
    near_duplicates = [
        replace_every_nth_word(text, n)
        for text in base_texts
        for n in (40, 300, 450, 600, 800, 899)
    ]
    return make_edge_case_rows(90_000) + list(
        enumerate(near_duplicates + base_texts, 100)
    )


@pytest.fixture(scope="module")
def expected(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    pairs = combinations(enumerate(fingerprints), 2)
    groups = find_connected_components(
        len(rows), ((a, b) for (a, x), (b, y) in pairs if (x ^ y).bit_count() <= 2)
    )
    assert any(len({fingerprints[i] for i in group}) > 1 for group in groups)
    return fingerprints, groups


def test_groups_match_brute_force(spark, rows, expected):
    expected_rows = [
        (doc_id, f"{fingerprint:016x}", min_non_null_id(rows[i][0] for i in group))
        for (doc_id, _), fingerprint, group in zip(rows, *expected)
    ]
    assert to_multiset(
        near_duplicate_groups(create_documents_df(spark, rows), shard_points=1)
    ) == to_multiset(expected_rows)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(
    spark, rows, expected
):
    docs_df = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    groups = set(map(frozenset, expected[1]))
    expected_ids = [[min_non_null_id(rows[i][0] for i in group)] for group in groups]
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(expected_ids)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("reach", [0, 2, 5])
def test_close_pairs_match_brute_force(reach):
    points = make_clustered_points(2_000)
    actual = {
        pair
        for left, right in find_close_pairs(points, reach)
        for pair in zip(left, right)
    }
    assert actual == brute_force_pairs(points, reach)


def test_shards_have_bounded_size_and_colocate_close_pairs():
    points = make_clustered_points(2_000)
    shards_by_point = {int(point): set() for point in points}
    for routed_points, shard_ids in ShardTree.fit(points[::4], 2, 100).route(points):
        for point, shard_id in zip(routed_points.tolist(), shard_ids.tolist()):
            shards_by_point[point].add(shard_id)
    assert all(
        shards_by_point[points[a]] & shards_by_point[points[b]]
        for a, b in brute_force_pairs(points, 2)
    )
    assert (
        max(
            to_multiset(
                [shard_id] for shards in shards_by_point.values() for shard_id in shards
            ).values()
        )
        < 1_000
    )


def test_components_are_merged_across_shards(spark):
    points = make_clustered_points(400)
    signed_points = points.view(np.int64).tolist()
    nodes_df = spark.createDataFrame(
        list(enumerate(signed_points)), "id long, node long"
    )
    with settings(spark, NO_BROADCAST_OR_COALESCE):
        memberships_df = link_fingerprints(nodes_df, 2, shard_points=100)
        actual = to_multiset(
            with_component_id(with_components(nodes_df, memberships_df), "id").drop(
                "node"
            )
        )
    components = find_connected_components(len(points), brute_force_pairs(points, 2))
    assert actual == to_multiset(enumerate(map(min, components)))


def test_finds_components_of_long_sorted_chain_and_star_graph(spark):
    chain = [(node + step, node) for node in range(1_000) for step in (0, 1)]
    star = [(node, leaf) for leaf in range(2_001, 3_000) for node in (leaf, 2_000)]
    memberships_df = spark.createDataFrame(chain + star, "node long, group long")
    with settings(spark, NO_BROADCAST_OR_COALESCE):
        components_df = with_component_id(
            with_components(spark.range(3_000).toDF("node"), memberships_df), "node"
        )
        expected_component_ids = {
            node: 0 if node <= 1_000 else min(node, 2_000) for node in range(3_000)
        }
        assert dict(components_df.collect()) == expected_component_ids
