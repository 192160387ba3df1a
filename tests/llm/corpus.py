"""Synthetic corpora and shared helpers for the tests."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsieve.storage import materialize

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va wé zi ßa ño".split()

# Column names that the operators also use, for testing name collisions.
COLLIDING_COLUMN_NAMES = (
    "row rank digest node group component component_id fingerprint bytes runs start size draw "
    "copies taken target score toxic leaks n_tokens n_bytes split host path rule verdict key"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "ÀÉÎ İstanbul ΣΊΣΥΦΟΣ straße",
    "don't we'll I'M 'tis it's'",
    "a\N{NO-BREAK SPACE} b\N{IDEOGRAPHIC SPACE}\n\nc \N{EM SPACE}  d\x85 e\x1f f",
    "end<|endoftext|> <|startoftext|>x <|endoftext| <|ENDOFTEXT|>",
    "漢字とかなの文には空白がない。 次 の 文",
    "e\N{COMBINING ACUTE ACCENT} a=\N{COMBINING LONG SOLIDUS OVERLAY}b 🙂🙂 3.14, x_y",
    "nul\0inside \0",
    "x" * 31 + " " + "x" * 30 + " " + "x" * 31 + " " + "x" * 32 + " " + "x" * 500,
    "trailing space  ",
]


def generate_text(seed: object, num_words: int) -> str:
    """Generate punctuated text from random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(word + rng.choice(["", "", "", ",", "."]) for word in words)


def replace_every_nth_word(text: str, n: int) -> str:
    """Replace every nth word of the text with a placeholder."""
    words = text.split()
    return " ".join("zzz" if i % n == n - 1 else word for i, word in enumerate(words))


def make_edge_case_rows(
    long_text_words: int = 150_000,
) -> list[tuple[int | None, str | None]]:
    """Build rows with edge-case and very long texts, null ids, and duplicate ids, texts and rows."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (-5, generate_text("long", long_text_words)),
        (2**62, None),
    ]
    rows += [
        (None, generate_text("no id", 60)),
        (None, generate_text("nor this", 60)),
        (None, None),
    ]
    rows += [(50, generate_text("first", 60)), (50, generate_text("second", 60))]
    return (
        rows
        + 3 * [(60, generate_text("repeated", 60))]
        + [(61, generate_text("repeated", 60))]
    )


def table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Materialize the rows as a DataFrame, adding columns whose names collide or need quoting."""
    df = spark.createDataFrame(rows, schema).coalesce(3)
    extra_columns = [
        name for name in [*COLLIDING_COLUMN_NAMES, "a.b c"] if name not in df.columns
    ]
    return materialize(
        df.select("*", *(F.lit("extra").alias(name) for name in extra_columns))
    )


def create_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) rows using `table`."""
    return table(spark, rows, "doc_id long, text string")


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def find_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    """Return the connected component of each node from 0 to `num_nodes` - 1."""
    components = [{node} for node in range(num_nodes)]
    for left, right in edges:
        if right not in components[left]:
            components[left] |= components[right]
            for node in list(components[right]):
                components[node] = components[left]
    return components


def min_non_null_id(ids: Iterable[int | None]) -> int | None:
    """Return the smallest non-null id, or None if there is none."""
    return min((value for value in ids if value is not None), default=None)
