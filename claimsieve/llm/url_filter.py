"""Allow or block URLs by host and path rules, using sort-merge range joins.

A host's canonical key has its labels reversed, so `net.example.` is a prefix of the keys of all
subdomains of `example.net`. One prefix sweep finds the rule hosts that match each address, and a
second finds the matching rule paths for each of those hosts. Rules are an ordinary DataFrame, so a
single host may have millions. No Python runs on the executors.
"""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsieve.llm.prefix_sweep import sweep_prefixes
from claimsieve.operators.skew import salted_join
from claimsieve.storage import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_ADDRESS_COLUMNS = ["host", "path"]


def create_rule_table(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """A table of a few rules that are written as `{"example.net/en/": "allow"}`."""
    rules = [
        F.struct(F.lit(host), F.lit(slash + path), F.lit(verdict))
        for rule, verdict in verdicts.items()
        for host, slash, path in [rule.partition("/")]
    ]
    rule_array = F.array(*rules).cast(
        "array<struct<host: string, path: string, verdict: string>>"
    )
    return spark.range(0, 1, 1, 1).select(F.inline(rule_array))


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return each row's `page_id`, the `host` and `path` of its `url`, its `rule` and `verdict`.

    The host runs from the first `://` to `/`, `?`, `#` or the end, and is ASCII-lowercased. The
    path runs from there to `?`, `#` or the end. Both are empty for a null URL or one without `://`.

    `rules` has `host`, `path` and `verdict`. A rule matches URLs on its host or any subdomain whose
    path starts with the rule's path. The longest rule takes precedence; ties go to the longer host,
    then to block over allow. If no rule matches, `rule` is null and the verdict is `default`. A
    null rule path is treated as empty. Rules without a host, or with a verdict other than allow or
    block, are ignored.

    Null ids and duplicate rows are preserved, other columns are ignored, and either table may be
    empty.
    """
    addresses = materialize(pages.select("page_id", *_parse_url()))
    classified = salted_join(
        addresses, _match_rules(addresses, rules), _ADDRESS_COLUMNS, "left"
    )
    return classified.fillna({"verdict": default})


def drop_blocked(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Return the rows that `classify_urls` allows, preserving all columns."""
    addresses = materialize(pages.select(*_parse_url()))
    overrides = materialize(
        _match_rules(addresses, rules).filter(F.col("verdict") != default)
    )
    rows = pages.select(*_parse_url(), F.struct("*").alias("row"))
    how = "left_anti" if default == ALLOW else "left_semi"
    return salted_join(
        rows, overrides, _ADDRESS_COLUMNS, how, sample_from=addresses
    ).select("row.*")


def _parse_url() -> list[Column]:
    url = F.coalesce("url", F.lit(""))
    host, path = (F.regexp_extract(url, _HOST_PATH_PATTERN, group) for group in (1, 2))
    return [_ascii_lower(host).alias("host"), path.alias("path")]


def _ascii_lower(host: Column | str) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _host_key() -> Column:
    return F.concat(F.array_join(F.reverse(F.split("host", r"\.")), "."), F.lit("."))


def _path_key(host_key: Column | str, path: str) -> Column:
    """Build a composite key delimited by `?`, which cannot occur in a URL's host or path."""
    return F.concat(host_key, F.lit("?"), path)


def _match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence `rule` and `verdict` for each distinct address with a match."""
    rules = materialize(
        rules.filter((F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK))
        .groupBy(
            _ascii_lower("host").alias("host"),
            F.coalesce("path", F.lit("")).alias("path"),
        )
        .agg(F.max("verdict").alias("verdict"))
    )
    distinct = addresses.select(*_ADDRESS_COLUMNS).distinct()
    host_matches = sweep_prefixes(
        distinct.select(
            _host_key().alias("key"), F.struct(*_ADDRESS_COLUMNS).alias("probe")
        ),
        rules.select(_host_key().alias("key"), _host_key().alias("value")).distinct(),
    )
    candidates = materialize(
        host_matches.select("probe", F.explode("stack").alias("rule_host"))
    )

    rule_name = F.concat("host", "path")
    precedence = F.struct(
        F.length(rule_name), F.length("host"), "verdict", rule_name.alias("rule")
    )
    path_matches = sweep_prefixes(
        candidates.select(_path_key("rule_host", "probe.path").alias("key"), "probe"),
        rules.select(
            _path_key(_host_key(), "path").alias("key"), precedence.alias("value")
        ),
    )
    return (
        path_matches.filter(F.size("stack") > 0)
        .groupBy("probe.host", "probe.path")
        .agg(F.max(F.element_at("stack", -1)).alias("winner"))
        .select(*_ADDRESS_COLUMNS, "winner.rule", "winner.verdict")
    )
