"""Tests for URL filtering rules, against SQL and brute force. All URLs are synthetic."""

import random

import pytest

from claimsieve.llm import queries, sql
from claimsieve.llm.prefix_sweep import sweep_prefixes
from claimsieve.llm.url_filter import drop_blocked, classify_urls, create_rule_table
from tests.llm.corpus import to_multiset, table
from tests.support import NO_BROADCAST, assert_same_rows, run_sql, settings

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"
NO_BROADCAST_OR_COALESCE = {
    **NO_BROADCAST,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.net/en/",
        "://",
        "http://net",
        "http://net/",
        "http://.net/?q",
    ),
    *(
        "HTTP://WWW.Example.NET/en/A",
        "http://example.net/EN/",
        "http://ÄB.example.net/en",
    ),
    *("http://notexample.net/en/", "http://example.net.evil.test/", "http://internet/"),
    *(
        "http://a.net:80/",
        "http://a.net./",
        "http://a.org?/fr/",
        "http://a.org/fr/#x?y",
    ),
    *(
        "http://a.test/?u=http://b.net/",
        "a/b://example.com/de/\nx",
        "http://example.com/de/🙂",
    ),
    "http://" + "a." * 20_000 + "net/" + "b" * 100_000,
]


def test_url_verdicts_match_sql(spark, small_dir, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_URLS),
        (None, "http://a.net/"),
        *[(7, "http://a.net/")] * 30,
    ]
    pages_pdf = table(spark, rows, PAGES).toArrow().to_pandas(integer_object_nulls=True)
    pages_pdf.to_parquet(tmp_path / "pages.parquet")
    for data_dir in (small_dir, str(tmp_path)):
        assert_same_rows(
            queries.url_verdicts(spark, data_dir), run_sql(data_dir, sql.URL_VERDICTS)
        )


def test_sweep_finds_all_matching_prefixes_across_range_partitions(spark):
    rng = random.Random(0)
    keys = [
        "".join(rng.choices("aé", k=rng.randrange(8))) for _ in range(400)
    ] + 200 * ["aaa"]
    prefixes = sorted(set(keys[:40]), key=len)
    probes_df = spark.createDataFrame(list(enumerate(keys)), "probe int, key string")
    prefixes_df = spark.createDataFrame(
        list(zip(prefixes, prefixes)), "key string, value string"
    )
    with settings(spark, NO_BROADCAST_OR_COALESCE):
        actual = dict(sweep_prefixes(probes_df, prefixes_df).collect())
    assert actual == {
        i: list(filter(key.startswith, prefixes)) for i, key in enumerate(keys)
    }


def test_nested_and_tied_rules_match_brute_force(spark):
    rng = random.Random(1)

    def generate_host_and_path(max_labels, max_segments):
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_labels)))
        return host, "".join(
            rng.choices(["/x", "/y", "/"], k=rng.randint(0, max_segments))
        )

    url_parts = [generate_host_and_path(4, 4) for _ in range(1_500)]
    rules = [
        (*generate_host_and_path(3, 3), rng.choice(["allow", "block"]))
        for _ in range(80)
    ]
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
            for rule_host, rule_path, verdict in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        *_, verdict, rule = max(matching_rules, default=("block", None))
        expected.append((page_id, host, path, rule, verdict))

    unnormalized_rules = [
        (host.upper(), path or None, verdict) for host, path, verdict in rules
    ]
    invalid_rules = [
        (None, "/", "allow"),
        ("", "/", "allow"),
        ("a", "/x/x", None),
        ("b", "/y/y", "maybe"),
    ]
    pages_df = table(
        spark,
        [(page_id, f"x://{''.join(parts)}") for page_id, parts in enumerate(url_parts)],
        PAGES,
    )
    with settings(spark, NO_BROADCAST_OR_COALESCE):
        assert to_multiset(
            classify_urls(
                pages_df,
                table(spark, unnormalized_rules + invalid_rules, RULES),
                "block",
            )
        ) == to_multiset(expected)


@pytest.mark.parametrize("default, kept_ids", [("allow", {1, 2}), ("block", {1})])
def test_drop_blocked_keeps_allowed_rows_and_preserves_columns(
    spark, default, kept_ids
):
    pages_df = table(
        spark, list(enumerate(["x://a.net/", "x://example.net/en/", None])), PAGES
    )
    allowed_df = drop_blocked(
        pages_df, create_rule_table(spark, queries.URL_RULES), default
    )
    assert allowed_df.columns == pages_df.columns
    assert {row.page_id for row in allowed_df.collect()} == kept_ids


def test_handles_empty_pages_or_rules(spark):
    assert (
        classify_urls(
            table(spark, [], PAGES), create_rule_table(spark, queries.URL_RULES)
        ).collect()
        == []
    )
    classified_df = classify_urls(
        table(spark, [(1, "x://a.net/b")], PAGES), create_rule_table(spark, {})
    )
    assert to_multiset(classified_df) == to_multiset(
        [(1, "a.net", "/b", None, "allow")]
    )
